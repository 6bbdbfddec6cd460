"""Segments, customer statistics, snapshots and dashboards against SQL statements."""

from __future__ import annotations

import tempfile

import pytest

from coilwise import jobs
from coilwise.plans import customers, feeds
from tests.conftest import assert_same_rows, duck, rows_of


def _run(spark, name, folder):
    fn = getattr(jobs, name)
    if name in ("customer_segments", "merge_call_changes", "ingest_raw_tables"):
        return fn(spark, folder, warehouse=tempfile.mkdtemp(prefix="coilwise-wh-"))
    if name == "append_call_batch":
        return fn(spark, folder, target=tempfile.mkdtemp(prefix="coilwise-app-") + "/calls")
    return fn(spark, folder)


def test_call_stream_matches_sql(spark, sf01):
    got = jobs.stream_call_changes(spark, sf01, warehouse=tempfile.mkdtemp(prefix="coilwise-wh-"))
    assert_same_rows(rows_of(got), duck(sf01, feeds.FEEDS_SQL["stream_call_changes"]))
