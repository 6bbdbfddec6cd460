"""Note search, note fields and job records against SQL statements."""

from __future__ import annotations

import pytest

from coilwise import jobs
from coilwise.plans import notes, records
from tests.conftest import assert_same_rows, duck, rows_of

CASES = {"similar_notes": notes.SIMILAR_NOTES_SQL,
         "extract_note_fields": notes.EXTRACT_NOTE_FIELDS_SQL,
         "job_records": records.JOB_RECORDS_SQL}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, data)), duck(data, CASES[name]))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["maintenance_alerts", "outreach_queue", "price_quotes"])
def test_messages_and_quotes_match_sql(spark, request, folder, name):
    from coilwise.plans import reliability

    sql = records.PRICE_QUOTES_SQL if name == "price_quotes" else reliability.RELIABILITY_SQL[name]
    data = request.getfixturevalue(folder)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, data)), duck(data, sql))
