"""Streams, series, derivations and raw validation against SQL statements."""

from __future__ import annotations

import tempfile

import pytest

from coilwise import jobs
from coilwise.plans import demand, quality, records
from coilwise.streaming import feeds
from tests.conftest import assert_same_rows, duck, rows_of

CASES = {**feeds.STREAMING_SQL, **records.DERIVATION_SQL,
         "rolling_demand_stats": demand.DEMAND_SQL["rolling_demand_stats"],
         "seasonal_decompose": demand.DEMAND_SQL["seasonal_decompose"],
         "validate_raw_tables": quality.VALIDATE_RAW_TABLES_SQL}
WRITES = {"bill_uninvoiced_calls": "target"}


def _run(spark, name, folder):
    fn = getattr(jobs, name)
    if name.startswith("stream_") or name == "validate_raw_tables":
        return fn(spark, folder, warehouse=tempfile.mkdtemp(prefix="coilwise-wh-"))
    if name in WRITES:
        return fn(spark, folder, target=tempfile.mkdtemp(prefix="coilwise-out-") + "/t")
    return fn(spark, folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf01, name):
    assert_same_rows(rows_of(_run(spark, name, sf01)), duck(sf01, CASES[name]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(rows_of(_run(spark, name, odd)), duck(odd, CASES[name]))
