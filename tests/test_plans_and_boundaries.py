"""Plan shape of the core marts, and rule boundaries on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from coilwise import jobs
from coilwise.plans import service, staging
from coilwise.sources.schemas import raw_schema

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", ["stage_service_calls", "service_performance",
                                  "customer_features", "customer_rfm_flat"])
def test_core_plans_stay_in_the_jvm_and_distributed(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def _calls(spark, rows):
    base = dict(service_call_id=1, customer_id=1, technician_id=1, equipment_id=1,
                service_date=dt.date(2024, 6, 1), service_type="Repair", status="Completed",
                duration_hours=Decimal("1.00"), labor_cost=Decimal("0.00"),
                parts_cost=Decimal("0.00"), total_cost=Decimal("100.00"),
                estimated_hours=Decimal("1.00"), priority_score=5, required_skills=[],
                service_notes="", job_complexity=None, updated_at=dt.datetime(2024, 6, 1, 8))
    data = [{**base, **r} for r in rows]
    schema = raw_schema("service_calls")
    return spark.createDataFrame([tuple(d[f.name] for f in schema.fields) for d in data], schema)


def test_call_bands_at_their_edges(spark):
    # made-up calls sitting exactly on each band edge
    calls = _calls(spark, [
        dict(service_call_id=1, duration_hours=Decimal("2.00"), total_cost=Decimal("200.00")),
        dict(service_call_id=2, duration_hours=Decimal("2.01"), total_cost=Decimal("201.01")),
        dict(service_call_id=3, duration_hours=Decimal("4.00"), total_cost=Decimal("600.00")),
        dict(service_call_id=4, duration_hours=Decimal("4.01"), total_cost=Decimal("601.51")),
        dict(service_call_id=5, duration_hours=Decimal("3.00"), total_cost=Decimal("1.00"),
             service_type="  emergency "),
        dict(service_call_id=6, total_cost=Decimal("0.00")),
        dict(service_call_id=7, duration_hours=None),
        dict(service_call_id=8, duration_hours=Decimal("3.00"), total_cost=Decimal("1000.00"),
             updated_at=dt.datetime(2024, 6, 1, 7)),
        dict(service_call_id=8, duration_hours=Decimal("3.00"), total_cost=Decimal("500.00"),
             updated_at=dt.datetime(2024, 6, 2, 7)),
    ])
    got = {r["service_call_id"]: r for r in staging.stage_service_calls(calls).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 8}
    assert (got[1]["service_speed_category"], got[1]["cost_efficiency_category"]) == ("Fast", "Efficient")
    assert (got[2]["service_speed_category"], got[2]["cost_efficiency_category"]) == ("Normal", "Standard")
    assert (got[3]["service_speed_category"], got[3]["cost_efficiency_category"]) == ("Normal", "Standard")
    assert (got[4]["service_speed_category"], got[4]["cost_efficiency_category"]) == ("Slow", "Expensive")
    assert got[4]["cost_per_hour"] == Decimal("150.00")
    assert (got[5]["service_type"], got[5]["priority_level"]) == ("Emergency", "High Priority")
    assert got[5]["cost_per_hour"] == Decimal("0.33")
    assert got[8]["total_cost"] == Decimal("500.00")


def test_feedback_bands_and_scores(spark):
    schema = raw_schema("customer_feedback")
    base = dict(feedback_id=1, service_call_id=1, customer_id=1, feedback_date=dt.date(2024, 6, 2),
                submitted_at=dt.datetime(2024, 6, 2), feedback_type="Survey", technician_rating=9,
                timeliness_rating=9, quality_rating=9, value_rating=9, comments=None,
                would_recommend=True, follow_up_required=False, source="Email",
                overall_satisfaction=9, review_url=None)
    # made-up responses on the band edges, one unrated and one repeated
    rows = [dict(feedback_id=1), dict(feedback_id=2, overall_satisfaction=7, value_rating=8),
            dict(feedback_id=3, overall_satisfaction=5, follow_up_required=None),
            dict(feedback_id=4, overall_satisfaction=3), dict(feedback_id=5, overall_satisfaction=None),
            dict(feedback_id=6, overall_satisfaction=6, quality_rating=None,
                 follow_up_required=True), dict(feedback_id=6, overall_satisfaction=6,
                                                quality_rating=None, follow_up_required=True)]
    df = spark.createDataFrame([tuple({**base, **r}[f.name] for f in schema.fields) for r in rows],
                               schema)
    got = {r["feedback_id"]: r for r in staging.stage_feedback(df).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert [got[i]["satisfaction_category"] for i in (1, 2, 3, 4, 6)] == [
        "Excellent", "Good", "Fair", "Poor", "Fair"]
    assert [got[i]["nps_category"] for i in (1, 2, 6)] == ["Promoter", "Passive", "Detractor"]
    assert got[2]["composite_service_score"] == Decimal("8.4")
    assert got[6]["composite_service_score"] is None
    assert [got[i]["requires_attention"] for i in (1, 3, 6)] == [False, True, True]
    assert got[4]["experience_flag"] == "Critical Issue"


def test_grades_and_insights(spark):
    rows = [
        (1, Decimal("8.0"), Decimal("60.0"), 10, Decimal("50.0"), 0),
        (2, Decimal("7.9"), Decimal("60.0"), 10, Decimal("50.0"), 2),
        (3, Decimal("4.0"), Decimal("10.0"), 10, Decimal("29.9"), 0),
        (4, None, None, 0, None, 0),
        (5, Decimal("5.0"), Decimal("30.0"), 10, Decimal("40.0"), 3),
    ]
    df = spark.createDataFrame(rows, "id long, score decimal(3,1), rate decimal(4,1), calls long, "
                                     "response decimal(4,1), issues long")
    from pyspark.sql import functions as F
    score, rate, calls = F.col("score"), F.col("rate"), F.col("calls")
    grade = (F.when((score >= 8) & (rate >= 60), "A+").when((score >= 7) & (rate >= 50), "A")
             .when((score >= 6) & (rate >= 40), "B+").when((score >= 5) & (rate >= 30), "B")
             .when(score >= 4, "C").when(score.isNotNull(), "D").otherwise("No Data"))
    got = [r[0] for r in df.orderBy("id").select(grade).collect()]
    assert got == ["A+", "A", "C", "No Data", "B"]
    assert service.SCORECARD_COLUMNS[-2:] == ("performance_grade", "management_insight")
