"""Who takes an open call, and in which order a technician drives to the day's jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import EARTH_RADIUS_MILES, KM_PER_MILE, date_lit, same_label
from coilwise.operators.spatial import Places, chord_of, in_cells, located, on_sphere, search_by_group
from coilwise.plans.field import day_jobs
from coilwise.plans.service import DEFAULT_DAY, daily_technician_workload
from coilwise.plans.staging import active_calls, current_service_calls

DISPATCH_FROM = dt.date(2024, 12, 15)
#: Miles that a change must save, so that rounding can't keep a search going.
LEAST_GAIN = 5e-4


# ---------------------------------------------------------------- who takes a call


class Crew:
    """Technicians with their hours and calls, to find a call's best one without rating all.

    They stand in balls of neighbours. A ball's distance, least number of calls and most
    free hours say whether anyone in it can do better than the best offer so far.
    """

    def __init__(self, rows: pa.Table, radius_km: float):
        column = lambda name: rows[name].to_numpy()
        lat, lon = column("lat"), column("lon")
        self.places = Places(lat, lon, 32)
        order = self.places.order
        self.radius, self.reach = radius_km / KM_PER_MILE, chord_of(radius_km / KM_PER_MILE) + 1e-12
        self.homes = np.radians(np.stack([lat, lon], axis=1))[order]
        self.ids, self.free, self.calls = (column(n)[order] for n in ("id", "hours", "calls"))
        self.by_id = np.argsort(self.ids)
        self.sorted_ids = self.ids[self.by_id]
        sets: dict[frozenset, int] = {}
        kinds = [sets.setdefault(frozenset(s or ()), len(sets)) for s in rows["skills"].to_pylist()]
        self.kind = np.array(kinds)[order]
        self.matches = lru_cache(1024)(lambda needed: np.array([len(needed & has) for has in sets]))
        self.least_calls = np.minimum.reduceat(self.calls, self.places.first)
        self.most_free = np.maximum.reduceat(self.free, self.places.first)

    def offer(self, lat: float, lon: float, skills: list | None, hours: int) -> tuple | None:
        """Lowest score within the radius with its technician (the lowest id on a tie) and km."""
        needed, here = frozenset(skills or ()), np.radians([lat, lon])
        apart = np.linalg.norm(self.places.centre - on_sphere(lat, lon), axis=1) - self.places.reach
        balls = np.flatnonzero((apart <= self.reach) & (self.most_free >= hours))
        # A straight line through the earth is never longer than the way around.
        least = np.maximum(apart[balls], 0) * EARTH_RADIUS_MILES * KM_PER_MILE \
            + 10 * self.least_calls[balls] - len(needed)
        order = np.argsort(least)
        balls, least = balls[order], least[order]
        best, start, step = None, 0, 4
        while start < len(balls) and (best is None or least[start] <= best[0] + 1e-6):
            rows = self.places.members(balls[start:start + step])
            rows = rows[self.free[rows] >= hours]
            miles = _miles(here, self.homes[rows])
            rows, km = rows[miles <= self.radius], miles[miles <= self.radius] * KM_PER_MILE
            if len(rows):
                score = km + 10 * self.calls[rows] - self.matches(needed)[self.kind[rows]]
                i = np.lexsort((self.ids[rows], score))[0]
                offer = float(score[i]), int(self.ids[rows[i]]), float(km[i])
                best = min(best or offer, offer)
            start, step = start + step, step * 4
        return best

    def book(self, technician: int, hours: int) -> None:
        """One more call of a technician, which takes some of the free hours."""
        rows = self.by_id[slice(*np.searchsorted(self.sorted_ids, (technician, technician + 1)))]
        self.calls[rows] += 1
        self.free[rows] -= hours
        for ball in set(rows // self.places.size):
            own = slice(ball * self.places.size, (ball + 1) * self.places.size)
            self.least_calls[ball], self.most_free[ball] = self.calls[own].min(), self.free[own].max()


def best_technicians(crew: DataFrame, waiting: DataFrame, group: str, radius_km: float, book: bool = False,
                     order: tuple = ()) -> DataFrame:
    """The best technician for each call, among those of its group, as (id, technician_id, km, score).

    Crew rows have ``id``, ``skills``, ``hours`` (free), ``calls`` and one of the ``points``; calls
    have ``id``, ``skills``, ``hours`` (needed) and the customer's ``points``. With ``book``, calls are
    given out one after another in the given order and each adds to its technician's load.
    """
    def answer(crew: Crew, batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for call, points, skills, hours in zip(*(batch.column(n).to_pylist()
                                                 for n in ("id", "points", "skills", "hours"))):
            best = min(filter(None, (crew.offer(p["lat"], p["lon"], skills, hours) for p in points)), default=None)
            if best:
                found.append((call, best[1], best[2], best[0]))
                if book:
                    crew.book(best[1], hours)
        kinds = {"id": pa.int64(), "technician_id": pa.int64(), "km": pa.float64(), "score": pa.float64()}
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    def prepare(rows: pa.Table) -> Crew:
        point = pc.list_flatten(rows["points"])
        return Crew(rows.append_column("lat", pc.struct_field(point, "lat"))
                    .append_column("lon", pc.struct_field(point, "lon")), radius_km)

    columns = [group, F.col("id").cast("long").alias("id"), "skills", F.col("hours").cast("long").alias("hours"),
               F.col("calls").cast("long").alias("calls"), "points"]
    none = F.lit(0)
    crew = crew.filter(F.col("id").isNotNull())
    extra = [c for c in waiting.columns if c not in (group, "id", "skills", "hours", "points")]
    return search_by_group(
        crew.select(*columns, *[F.lit(None).cast(waiting.schema[c].dataType).alias(c) for c in extra]),
        waiting.withColumn("calls", none).select(*columns, *extra), group,
        "id long, technician_id long, km double, score double", prepare, answer, order)


def _point(lat: str, lon: str) -> Column:
    return F.struct(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))


def dispatch_open_calls(calls: DataFrame, customers: DataFrame, technicians: DataFrame, shifts: DataFrame,
                        as_of: dt.date | str = DISPATCH_FROM, radius_km: float = 50.0) -> DataFrame:
    """Assign each scheduled call without a technician, the most urgent of a day first.

    A candidate lives within ``radius_km`` and has rostered hours left for the call. The
    lowest distance in km + 10 × calls that day − matching skills wins, then the lowest
    id. Days don't affect each other, so each is worked through in one task, which holds
    the day's technicians while its calls pass by. Hours and loads of all days are found by
    joins and sums.
    """
    current = current_service_calls(calls).filter(F.col("service_date") >= date_lit(as_of))
    waiting = (current.filter(same_label("status", "Scheduled") & F.col("technician_id").isNull())
               .select("service_call_id", "customer_id", "service_date", "priority_score",
                       (F.col("estimated_hours") * 100).cast("long").alias("needed"), "required_skills"))
    booked = (active_calls(current).filter(F.col("technician_id").isNotNull())
              .select("technician_id", "service_date", F.lit(1).alias("calls"),
                      (-F.col("estimated_hours") * 100).cast("long").alias("hours")))
    rostered = (shifts.filter(~same_label("status", "Cancelled") & (F.col("shift_date") >= date_lit(as_of)))
                .select("technician_id", F.col("shift_date").alias("service_date"), F.lit(0).alias("calls"),
                        (F.col("planned_hours") * 100).cast("long").alias("hours")))
    loads = booked.union(rostered).groupBy("technician_id", "service_date").agg(
        F.sum("calls").alias("calls"), F.sum("hours").alias("hours"))
    day = F.unix_date("service_date").cast("long").alias("day")
    days = waiting.groupBy("service_date").agg(F.min("needed").alias("least"))
    crew = (located(technicians, "home_latitude", "home_longitude").crossJoin(F.broadcast(days))
            .join(loads, ["technician_id", "service_date"], "left").fillna(0, ["hours", "calls"])
            # Free hours only shrink while calls are given out.
            .filter(F.col("hours") >= F.col("least"))
            .select(day, F.col("technician_id").alias("id"), "skills", "hours", "calls",
                    F.array(_point("home_latitude", "home_longitude")).alias("points")))
    points = located(customers, "latitude", "longitude").groupBy("customer_id").agg(
        F.collect_set(_point("latitude", "longitude")).alias("points"))
    asked = waiting.filter(F.col("needed").isNotNull()).join(points, "customer_id").select(
        day, F.col("service_call_id").alias("id"), F.col("required_skills").alias("skills"),
        F.col("needed").alias("hours"), "points", "priority_score")
    given = best_technicians(crew, asked, "day", radius_km, book=True, order=(F.desc("priority_score"), "id"))
    return waiting.select("service_call_id").join(
        given.withColumnRenamed("id", "service_call_id"), "service_call_id", "left").select(
        "service_call_id", F.col("technician_id").alias("assigned_technician_id"),
        F.col("km").alias("distance_km"), "score")


def assign_technicians(calls: DataFrame, customers: DataFrame, technicians: DataFrame,
                       day: dt.date | str = DEFAULT_DAY, radius_km: float = 50.0) -> DataFrame:
    """Best technician per job of a day: distance in km + 10 × that day's calls − skill match.

    Each job is scored independently; ties go to the lowest technician id. Jobs meet the
    technicians of their neighbourhood, so no pair leaves its task.
    """
    jobs = (day_jobs(calls, day).select("service_call_id", "customer_id", "required_skills")
            .join(customers.select("customer_id", "latitude", "longitude"), "customer_id", "left"))
    load = daily_technician_workload(technicians, calls, day).select("technician_id", "calls_that_day")
    asked, crew = in_cells(jobs, technicians.join(load, "technician_id"), radius_km / KM_PER_MILE,
                           ("latitude", "longitude"), ("home_latitude", "home_longitude"), parts=2)
    none = F.lit(0).alias("hours")
    best = best_technicians(
        crew.select("cell", F.col("technician_id").alias("id"), "skills", none, F.col("calls_that_day").alias("calls"),
                    F.array(_point("home_latitude", "home_longitude")).alias("points")),
        asked.select("cell", F.col("service_call_id").alias("id"), F.col("required_skills").alias("skills"), none,
                     F.array(_point("latitude", "longitude")).alias("points")), "cell", radius_km) \
        .groupBy(F.col("id").alias("service_call_id")).agg(F.min(F.struct("score", "technician_id")).alias("best"))
    return (jobs.select("service_call_id").join(best, "service_call_id", "left")
            .select("service_call_id", F.col("best.technician_id").alias("assigned_technician_id"), "best.score"))


# ---------------------------------------------------------------- routes


def _points(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def _miles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle miles between points given as latitude and longitude in radians."""
    half = np.sin((b - a) / 2) ** 2
    inner = half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1]
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(inner, 1.0)))


def route_miles(points: np.ndarray) -> float:
    """Length of the way from the first point to the last."""
    return float(_miles(points[:-1], points[1:]).sum())


def _by_nearest(points: np.ndarray) -> np.ndarray:
    """Always drive to the nearest stop that is left."""
    order, left = [0], np.arange(1, len(points))
    while len(left):
        at = _miles(points[order[-1]], points[left]).argmin()
        order.append(left[at])
        left = np.delete(left, at)
    return np.array(order)


def shorten_route(points: np.ndarray) -> np.ndarray:
    """A short order of visits that starts at the first point and ends anywhere.

    Starts from the better of the given order and the nearest-stop order. Then stretches
    are reversed and single stops moved until neither saves ``LEAST_GAIN`` miles.
    """
    order = min(np.arange(len(points)), _by_nearest(points), key=lambda o: route_miles(points[o]))
    shorter = True
    while shorter:
        shorter = False
        for i in range(1, len(order)):
            here = points[order]
            # Reverse the stops from i to any later one; the last stop has no way onwards.
            change = _miles(here[i - 1], here[i:]) - _miles(here[i - 1], here[i])
            change[:-1] += _miles(here[i], here[i + 1:]) - _miles(here[i:-1], here[i + 1:])
            last = change.argmin()
            if change[last] < -LEAST_GAIN:
                order[i:i + last + 1] = order[i:i + last + 1][::-1].copy()
                shorter = True
            # Take stop i out and put it behind the stop where it adds least.
            rest, stop = np.delete(order, i), order[i]
            added = _miles(points[rest], points[stop])
            added[:-1] += added[1:] - _miles(points[rest[:-1]], points[rest[1:]])
            after = added.argmin()
            if added[after] < added[i - 1] - LEAST_GAIN:
                order = np.insert(rest, after + 1, stop)
                shorter = True
    return order


def _plan_routes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        routes, miles, before = [], [], []
        for lat, lon, h_lat, h_lon, ids in zip(batch.lats, batch.lons, batch.h_lat, batch.h_lon, batch.ids):
            points = np.radians(np.column_stack([np.append(h_lat, lat), np.append(h_lon, lon)]).astype(float))
            order = shorten_route(points)
            routes.append(np.asarray(ids, dtype=np.int64)[order[1:] - 1])
            miles.append(route_miles(points[order]))
            before.append(route_miles(points))
        yield batch[["technician_id", "service_date"]].assign(
            route=routes, unlocated=batch.unlocated, miles=miles, priority_miles=before)


def optimize_routes(calls: DataFrame, customers: DataFrame, technicians: DataFrame) -> DataFrame:
    """A short route from home through each technician's jobs of each day.

    ``priority_miles`` is the way by priority, then call id. Jobs without a known place
    are listed apart. A task holds one technician's day at a time.
    """
    homes = technicians.select("technician_id", F.col("home_latitude").alias("h_lat"),
                               F.col("home_longitude").alias("h_lon"))
    jobs = (active_calls(current_service_calls(calls)).filter(F.col("technician_id").isNotNull())
            .select("service_call_id", "customer_id", "technician_id", "service_date", "priority_score")
            .join(_points(customers), "customer_id", "left"))
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    stop = F.struct((-F.col("priority_score")).alias("rank"), F.col("service_call_id").alias("id"), "lat", "lon")
    days = jobs.groupBy("technician_id", "service_date").agg(
        F.sort_array(F.collect_list(F.when(located, stop))).alias("stops"),
        F.sort_array(F.collect_list(F.when(~located, F.col("service_call_id")))).alias("unlocated"))
    return days.join(homes, "technician_id").select(
        "technician_id", "service_date", F.col("stops.id").alias("ids"), F.col("stops.lat").alias("lats"),
        F.col("stops.lon").alias("lons"), "h_lat", "h_lon", "unlocated",
    ).mapInPandas(_plan_routes, "technician_id long, service_date date, route array<long>, "
                                "unlocated array<long>, miles double, priority_miles double")
