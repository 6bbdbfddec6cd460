"""Response times, backlog, restatements and retention against SQL over the same tables."""

from __future__ import annotations

import pytest

from coilwise import jobs
from coilwise.plans import trends
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("name", sorted(trends.TRENDS_SQL))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, name)(spark, data))
    assert got
    assert_same_rows(got, duck(data, trends.TRENDS_SQL[name]))
