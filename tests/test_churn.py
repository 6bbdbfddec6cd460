"""Churn scores: the promised laws, and no look at what a cutoff can't know."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.plans import churn
from tests.conftest import rows_of


def test_backtest_beats_the_usual_share(spark, sf01):
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    got = {r.customer_id: r for r in jobs.churn_risk_model(spark, sf01, warehouse=wh).collect()}
    visits = jobs.stage_service_calls(spark, sf01).select("customer_id", "service_date").collect()
    now, then = dt.date(2025, 1, 1), dt.date(2025, 1, 1) - dt.timedelta(days=180)
    assert got.keys() == {v.customer_id for v in visits if v.service_date < now}
    earlier = {v.customer_id for v in visits if v.service_date < then}
    stayed = {v.customer_id for v in visits if then <= v.service_date < now}
    assert {c: r.backtest_churned for c, r in got.items() if r.backtest_churned is not None} \
        == {c: c not in stayed for c in earlier}
    assert all(0 <= r.churn_probability <= 1 for r in got.values())
    figures = spark.read.parquet(f"{wh}/churn_risk_metrics").first()
    assert figures.customers == len(earlier) and figures.log_loss < figures.usual_log_loss


def test_later_records_and_row_order_change_nothing(spark):
    day, later = dt.date(2024, 7, 5), dt.date(2025, 3, 1)
    # Made-up visits of customers who come more or less often.
    visits = [(c, day - dt.timedelta(days=d), "Repair", float(c)) for c in range(60)
              for d in range(c, 900, 20 + 9 * (c % 30))]
    ratings = [(c, dt.datetime(2023, 1, 1), c % 10 + 1) for c in range(0, 60, 3)]

    def scores(visits, ratings):
        calls = spark.createDataFrame(visits, "customer_id long, service_date date, service_type string, total_cost double")
        said = spark.createDataFrame(ratings, "customer_id long, submitted_at timestamp_ntz, overall_satisfaction int")
        return sorted(rows_of(churn.churn_risk_model(calls, said, dt.date(2024, 7, 5))[0]))

    known = scores(visits, ratings)
    assert known == scores(visits[::-1] + [(1, later, "Repair", 9.0)], ratings[::-1] + [(2, dt.datetime(2025, 1, 1), 1)])


def test_without_history(spark):
    calls = spark.createDataFrame([(1, dt.date(2024, 12, 1), None, None)],
                                  "customer_id long, service_date date, service_type string, total_cost double")
    said = spark.createDataFrame([], "customer_id long, submitted_at timestamp_ntz, overall_satisfaction int")
    assert rows_of(churn.churn_risk_model(calls, said, "2025-01-01")[0]) == [(1, 0.5, None, None)]
    assert rows_of(churn.churn_risk_model(calls.filter(F.lit(False)), said, "2025-01-01")[0]) == []
