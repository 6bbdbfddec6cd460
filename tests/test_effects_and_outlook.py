"""Plans, satisfaction and payments against SQL and numpy; customer value by its laws."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.plans import effects, outlook
from coilwise.plans.staging import STAGE_SERVICE_CALLS_SQL
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("name, sql", [("plan_effects", effects.PLAN_EFFECTS_SQL),
                                       ("forecast_receipts", outlook.FORECAST_RECEIPTS_SQL)])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, sql, folder):
    data = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, name)(spark, data))
    assert got
    assert_same_rows([tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in got],
                     [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in duck(data, sql)])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_drivers_match_numpy(spark, request, folder):
    data = request.getfixturevalue(folder)
    ratings = "technician_rating, timeliness_rating, quality_rating, value_rating"
    rows = duck(data, f"""SELECT service_type, {ratings}, CAST(duration_hours AS DOUBLE), overall_satisfaction
        FROM (SELECT DISTINCT ON (feedback_id) * FROM customer_feedback) f
        JOIN ({STAGE_SERVICE_CALLS_SQL}) c USING (service_call_id)
        WHERE least({ratings}, overall_satisfaction) >= 1 AND greatest({ratings}, overall_satisfaction) <= 10
          AND technician_rating + timeliness_rating + quality_rating + value_rating + overall_satisfaction > 0""")
    expected = []
    for group in {r[0] for r in rows} | {"All"}:
        table = np.array([r[1:] for r in rows if group in (r[0], "All")], dtype=float)
        x, y = np.column_stack([np.ones(len(table)), table[:, :-1]]), table[:, -1]
        unique = np.linalg.matrix_rank(x) == x.shape[1] and y.std() > 0
        fit = np.linalg.lstsq(x, y, rcond=None)[0][1:] if unique else [None] * len(effects.DRIVERS)
        for i, driver in enumerate(effects.DRIVERS):
            relative = fit[i] * table[:, i].std() / y.std() if unique else None
            expected.append((group, driver, len(table), fit[i], relative))
    got = {r[:2]: r[2:] for r in rows_of(jobs.satisfaction_drivers(spark, data))}
    assert got.keys() == {r[:2] for r in expected}
    for group, driver, n, effect, relative in expected:
        assert got[group, driver] == (n, effect and pytest.approx(effect, abs=1e-8),
                                      relative and pytest.approx(relative, abs=1e-8))


def test_fit_is_none_unless_unique():
    def sums(rows):
        table = [(1, *r) for r in rows]
        return [[sum(r[i] * r[j] for r in table) for j in range(len(table[0]))] for i in range(len(table[0]))]

    assert effects.least_squares(sums([(0, 1), (1, 3), (2, 5)])) == [(2.0, 1.0)]
    assert effects.least_squares(sums([(1, 1), (1, 3)])) is None
    assert effects.least_squares(sums([(1, 3), (2, 3), (4, 3)])) is None


def test_later_plans_come_first_and_earlier_ones_resume(spark):
    day = lambda n: dt.date(2024, 1, n)
    subscriptions = spark.createDataFrame([
        (1, 7, "Basic", day(1), day(20), 1, "Active"), (2, 7, "Gold", day(5), day(8), 1, " active "),
        (3, 7, "Plus", day(5), day(6), 1, "Expired"), (4, 7, "Void", day(1), day(31), 1, "CANCELLED"),
    ], "subscription_id long, customer_id long, service_plan string, start_date date, end_date date, "
       "contract_months int, status string")
    got = sorted(rows_of(effects.plan_spans(subscriptions, day(3), day(11))))
    assert got == [(7, day(3), day(5), "Basic"), (7, day(5), day(7), "Plus"), (7, day(7), day(9), "Gold"),
                   (7, day(9), day(11), "Basic")]


def test_no_invoices_bring_nothing(spark, sf01):
    t = jobs.Tables(spark, sf01)
    got = rows_of(outlook.forecast_receipts(t.invoices.filter(F.lit(False)), t.payments))
    assert len(got) == 13 and all(r[2:] == (0.0, 0.0) for r in got)


def test_customer_value(spark, sf01):
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    got = {r[0]: r[1:] for r in rows_of(jobs.forecast_customer_value(spark, sf01, warehouse=wh))}
    actual = {r[0]: float(r[1]) for r in duck(sf01, f"""
        SELECT customer_id, coalesce(sum(total_cost) FILTER (service_date BETWEEN DATE '2024-01-02'
            AND DATE '2024-12-31'), 0) FROM ({STAGE_SERVICE_CALLS_SQL}) WHERE service_date < DATE '2025-01-01'
        GROUP BY 1 HAVING min(service_date) < DATE '2024-01-02'""")}
    assert {c: r[2] for c, r in got.items() if r[2] is not None} == pytest.approx(actual)
    assert all(r[0] >= 0 and (r[1] is None) == (r[2] is None) and (r[1] or 0) >= 0 for r in got.values())
    figures = spark.read.parquet(f"{wh}/customer_value_metrics").first()
    assert figures.customers == len(actual)
    assert figures.mean_absolute_error == pytest.approx(np.mean([abs(got[c][1] - a) for c, a in actual.items()]))
