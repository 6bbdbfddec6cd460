"""Open calls against a plain loop over the same tables; routes by brute force and their laws."""

from __future__ import annotations

import itertools
import math
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from coilwise import jobs
from coilwise.plans import dispatch
from coilwise.functions.sqltext import current_calls_sql
from tests.conftest import duck, rows_of


def miles(a, b):
    (lat1, lon1), (lat2, lon2) = [map(math.radians, p) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3961 * math.asin(math.sqrt(min(1.0, h)))


def assigned_one_by_one(data):
    places = {r[0]: r[1:] for r in duck(data, "SELECT customer_id, latitude, longitude FROM customers")}
    homes = duck(data, "SELECT technician_id, home_latitude, home_longitude, skills FROM technicians")
    load, free = defaultdict(int), defaultdict(float)
    for technician, day, hours in duck(data, """SELECT technician_id, shift_date, planned_hours
            FROM technician_shifts WHERE lower(trim(status)) <> 'cancelled'"""):
        free[technician, day] += float(hours)
    for technician, day, hours in duck(data, f"""SELECT technician_id, service_date, estimated_hours
            FROM {current_calls_sql()} WHERE lower(trim(status)) <> 'cancelled' AND technician_id IS NOT NULL"""):
        free[technician, day] -= float(hours)
        load[technician, day] += 1
    found = {}
    for call, customer, day, hours, skills in duck(data, f"""
            SELECT service_call_id, customer_id, service_date, estimated_hours, required_skills
            FROM {current_calls_sql()} WHERE lower(trim(status)) = 'scheduled' AND technician_id IS NULL
              AND service_date >= DATE '2024-12-15' ORDER BY service_date, priority_score DESC, service_call_id"""):
        place, offers = places.get(customer, (None, None)), []
        if None not in place:
            for technician, lat, lon, has in homes:
                km = miles(place, (lat, lon)) * 1.60934
                if km <= 50 and free[technician, day] >= float(hours) - 1e-6:
                    match = len(set(skills or []) & set(has or []))
                    offers.append((km + 10 * load[technician, day] - match, technician, km))
        found[call] = (None, None, None)
        if offers:
            score, technician, km = min(offers)
            free[technician, day] -= float(hours)
            load[technician, day] += 1
            found[call] = (technician, km, score)
    return found


@pytest.fixture
def with_shifts(monkeypatch, request):
    """The tables that the plain loop reads, shifts included."""
    monkeypatch.setattr("tests.conftest.RAW", ("customers", "technicians", "service_calls", "technician_shifts"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_open_calls_match_a_plain_loop(spark, request, with_shifts, folder):
    data = request.getfixturevalue(folder)
    got = {r[0]: r[1:] for r in rows_of(jobs.dispatch_open_calls(spark, data))}
    expected = assigned_one_by_one(data)
    assert got.keys() == expected.keys() and len(got) > 0
    for call, (technician, km, score) in expected.items():
        assert got[call][0] == technician
        assert technician is None or got[call][1:] == pytest.approx((km, score), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_routes_keep_their_laws(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {r[:2]: r[2:] for r in rows_of(jobs.optimize_routes(
        spark, data, warehouse=tempfile.mkdtemp(prefix="coilwise-wh-")))}
    homes = {r[0]: r[1:] for r in duck(data, "SELECT technician_id, home_latitude, home_longitude FROM technicians")}
    days = defaultdict(list)
    for technician, day, call, lat, lon in duck(data, f"""
            SELECT technician_id, service_date, service_call_id, latitude, longitude
            FROM {current_calls_sql()} LEFT JOIN customers USING (customer_id)
            WHERE lower(trim(status)) <> 'cancelled' ORDER BY priority_score DESC, service_call_id"""):
        if technician in homes:
            days[technician, day].append((call, (lat, lon)))
    assert got.keys() == days.keys()
    length = lambda stops: sum(miles(a, b) for a, b in itertools.pairwise(stops))
    for (technician, day), stops in days.items():
        route, unlocated, total, before = got[technician, day]
        places = {call: place for call, place in stops if None not in place}
        assert sorted(route) == sorted(places)
        assert list(unlocated) == sorted(call for call, place in stops if None in place)
        home, way = homes[technician], [places[call] for call in route]
        assert total == pytest.approx(length([home, *way]), abs=1e-6)
        assert before == pytest.approx(length([home, *places.values()]), abs=1e-6) and total <= before + 1e-9
        for i, j in itertools.combinations(range(len(way) + 1), 2):
            assert length([home, *way[:i], *way[i:j][::-1], *way[j:]]) > total - 1e-3
        for i, j in itertools.product(range(len(way)), repeat=2):
            rest = way[:i] + way[i + 1:]
            assert length([home, *rest[:j], way[i], *rest[j:]]) > total - 1e-3


def test_short_routes_are_close_to_the_best():
    rng = np.random.default_rng(3)
    ratios = []
    for _ in range(30):
        points = np.radians(rng.uniform([40, -75], [41, -74], (7, 2)))
        best = min(dispatch.route_miles(points[[0, *order]]) for order in itertools.permutations(range(1, 7)))
        ratios.append(dispatch.route_miles(points[dispatch.shorten_route(points)]) / best)
    assert np.mean(ratios) < 1.05


def test_routes_of_one_place_and_none():
    assert list(dispatch.shorten_route(np.zeros((1, 2)))) == [0]
    assert sorted(dispatch.shorten_route(np.ones((5, 2)))) == [0, 1, 2, 3, 4]


def test_best_technicians_of_a_dense_city(spark):
    """Every offer equals the best of all technicians, copies and ties included; no pairs are joined."""
    rng = np.random.default_rng(5)
    place = lambda: {"lat": float(40 + rng.normal(0, 0.2)), "lon": float(-75 + rng.normal(0, 0.2))}
    skills = ["Ductwork", "Electrical", "Refrigeration"]
    crew = [(0, i // 2, skills[:i % 4], int(rng.integers(0, 900)), int(rng.integers(0, 3)), [place()]) for i in range(600)]
    calls = [(0, i, skills[i % 3:], int(rng.integers(0, 500)), [place(), place()]) for i in range(300)]
    kind = "day long, id long, skills array<string>, hours long, "
    got = dispatch.best_technicians(
        spark.createDataFrame(crew, kind + "calls long, points array<struct<lat: double, lon: double>>"),
        spark.createDataFrame(calls, kind + "points array<struct<lat: double, lon: double>>"), "day", 30.0, book=True,
        order=("id",))
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    got = {r.id: (r.technician_id, r.km, r.score) for r in got.collect()}
    taken, hours_taken = defaultdict(int), defaultdict(int)
    for _, call, needed, hours, points in calls:
        offers = []
        for _, technician, has, free, load, (home,) in crew:
            km = min(miles(tuple(p.values()), tuple(home.values())) for p in points) * 1.60934
            if km <= 30 and free - hours_taken[technician] >= hours:
                offers.append((km + 10 * (load + taken[technician]) - len(set(needed) & set(has)), technician, km))
        assert (call in got) == bool(offers)
        if offers:
            score, technician, km = min(offers)
            assert got[call] == (technician, pytest.approx(km), pytest.approx(score))
            taken[technician] += 1
            hours_taken[technician] += hours
