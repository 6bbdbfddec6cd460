"""More jobs against their SQL statements, at sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from coilwise import jobs
from coilwise.plans import demand, records, reliability, service
from tests.conftest import assert_same_rows, duck, rows_of

CASES = {**service.SERVICE_MORE_SQL, **reliability.RELIABILITY_SQL, **demand.DEMAND_SQL,
         "review_url_parts": records.REVIEW_URL_PARTS_SQL,
         "contact_directory": records.CONTACT_DIRECTORY_SQL,
         "blank_to_null_strings": records.BLANK_TO_NULL_STRINGS_SQL}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf01, name):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, sf01)), duck(sf01, CASES[name]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, odd)), duck(odd, CASES[name]))
