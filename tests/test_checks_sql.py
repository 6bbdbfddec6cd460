"""Data-check and record jobs against their SQL statements at sf0.01."""

from __future__ import annotations

import pytest

from coilwise import jobs
from coilwise.plans import quality, records
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    ("duplicate_invoice_ids", quality.DUPLICATE_INVOICE_IDS_SQL),
    ("orphan_payments", quality.ORPHAN_PAYMENTS_SQL),
    ("rating_range_violations", quality.RATING_RANGE_VIOLATIONS_SQL),
    ("unaccepted_service_types", quality.UNACCEPTED_SERVICE_TYPES_SQL),
    ("repeated_call_versions", quality.REPEATED_CALL_VERSIONS_SQL),
    ("overlapping_subscriptions", quality.OVERLAPPING_SUBSCRIPTIONS_SQL),
    ("weather_day_gaps", quality.WEATHER_DAY_GAPS_SQL),
    ("stale_technician_pings", quality.STALE_TECHNICIAN_PINGS_SQL),
    ("rating_completeness_by_source", quality.RATING_COMPLETENESS_BY_SOURCE_SQL),
    ("invoice_call_rowcount_by_month", quality.INVOICE_CALL_ROWCOUNT_BY_MONTH_SQL),
    ("contract_terms", records.CONTRACT_TERMS_SQL),
    ("inventory_status", records.INVENTORY_STATUS_SQL),
    ("mailing_addresses", records.MAILING_ADDRESSES_SQL),
    ("equipment_type_slugs", records.EQUIPMENT_TYPE_SLUGS_SQL),
    ("feedback_surrogate_keys", records.FEEDBACK_SURROGATE_KEYS_SQL),
    ("cost_histogram", records.COST_HISTOGRAM_SQL),
    ("pivot_calls_by_type", records.PIVOT_CALLS_BY_TYPE_SQL),
    ("column_value_frequencies", records.COLUMN_VALUE_FREQUENCIES_SQL),
    ("unpivot_technician_skills", records.UNPIVOT_TECHNICIAN_SKILLS_SQL),
    ("contact_list", records.CONTACT_LIST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf01, name, sql):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, sf01)), duck(sf01, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, odd)), duck(odd, sql))
