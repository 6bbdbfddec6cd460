"""Segment analysis and advice against their SQL statements."""

from __future__ import annotations

import tempfile

import pytest

from coilwise import jobs
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quality_report_matches_sql(spark, request, folder):
    from coilwise.plans import quality

    data = request.getfixturevalue(folder)
    df = jobs.quality_report(spark, data, warehouse=tempfile.mkdtemp(prefix="coilwise-wh-"))
    assert_same_rows(rows_of(df), duck(data, quality.QUALITY_REPORT_SQL))
