"""Customer metrics, features and personas against their SQL statements."""

from __future__ import annotations

import pytest

from coilwise import jobs
from coilwise.plans.customers import CUSTOMER_SQL, FEATURE_COLUMNS
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("name", sorted(CUSTOMER_SQL))
def test_customer_job_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same_rows(rows_of(df), duck(sf01, CUSTOMER_SQL[name]))


@pytest.mark.parametrize("name", ["customer_features", "customer_service_metrics"])
def test_customer_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd) if name != "customer_features" else \
        jobs.customer_features(spark, odd, validate=False)
    assert_same_rows(rows_of(df), duck(odd, CUSTOMER_SQL[name]))


def test_features_have_every_customer_once(spark, sf01):
    df = jobs.customer_features(spark, sf01)
    assert tuple(df.columns) == FEATURE_COLUMNS
    n = spark.read.parquet(sf01 + "/customers.parquet").count()
    assert df.count() == n == df.select("customer_id").distinct().count()
    assert jobs.feature_consistency_violations(spark, sf01).count() == 0
