"""Staging and the technician scorecard against their SQL statements."""

from __future__ import annotations

import pytest

from coilwise import jobs
from coilwise.plans import service, staging
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    ("current_service_calls", staging.CURRENT_SERVICE_CALLS_SQL),
    ("stage_service_calls", staging.STAGE_SERVICE_CALLS_SQL),
    ("stage_technicians", staging.STAGE_TECHNICIANS_SQL),
    ("stage_feedback", staging.STAGE_FEEDBACK_SQL),
    ("service_performance", service.SERVICE_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_staging_matches_sql(spark, sf01, name, sql):
    df = getattr(jobs, name)(spark, sf01)
    assert_same_rows(rows_of(df), duck(sf01, sql))


def test_scorecard_matches_sql(spark, sf01, scratch_dir):
    df = jobs.technician_scorecard(spark, sf01, warehouse=scratch_dir)
    assert tuple(df.columns) == service.SCORECARD_COLUMNS
    assert_same_rows(rows_of(df), duck(sf01, service.TECHNICIAN_SCORECARD_SQL))


def test_scorecard_keeps_every_technician(spark, odd, scratch_dir):
    df = jobs.technician_scorecard(spark, odd, warehouse=scratch_dir + "/odd")
    techs = spark.read.parquet(odd + "/technicians.parquet").count()
    assert df.count() == techs
    assert df.select("technician_id").distinct().count() == techs
    ranks = sorted(r[0] for r in df.select("performance_rank").collect())
    assert ranks == list(range(1, techs + 1))
