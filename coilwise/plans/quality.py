"""Data-quality jobs: checks on the raw feeds and the declared suite on the marts.

The suite folds every row-level test of a table (not-null, accepted values,
ranges, expressions) into a single aggregation over that table, then stacks the
set-level tests (uniqueness and the hand-written consistency tests) beside it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import same_label, timestamp_ntz_lit
from coilwise.operators import checks
from coilwise.plans.customers import feature_violations
from coilwise.plans.segments import segment_violations
from coilwise.plans.staging import (
    RATING_COLUMNS, current_service_calls, distinct_feedback,
)

SERVICE_TYPES = ("Maintenance", "Repair", "Installation", "Emergency", "Inspection")


# ---------------------------------------------------------------- raw-feed checks


def duplicate_invoice_ids(invoices: DataFrame) -> DataFrame:
    """Invoice ids used by more than one invoice row, with the calls they cover."""
    return (invoices.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("service_call_id").alias("distinct_calls"))
            .filter(F.col("rows") > 1))


def orphan_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Payment rows whose invoice id matches no invoice."""
    return checks.check_relationships(payments, "invoice_id", invoices, "invoice_id").select(
        "payment_id", "invoice_id", "payment_date", "amount")


def rating_range_violations(feedback: DataFrame, low: int = 1, high: int = 10) -> DataFrame:
    """Every rating of a response outside [low, high]; NULL passes."""
    fb = distinct_feedback(feedback)
    long = fb.select("feedback_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("rating_name"), F.col(c).alias("rating_value"))
        for c in RATING_COLUMNS])).alias("r")).select("feedback_id", "r.*")
    return long.filter(checks.accepted_range_violation("rating_value", low, high))


def overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Per customer, subscriptions that are empty, unbounded or overlap the next."""
    bad = checks.check_exclusive_ranges(subscriptions, "start_date", "end_date", ["customer_id"],
                                        tie_break=["subscription_id"])
    return bad.select("subscription_id", "customer_id", "start_date", "end_date",
                      F.col("next_lower").alias("next_start"), "reason")


def weather_day_gaps(weather: DataFrame) -> DataFrame:
    """Days missing from, or delivered twice in, the daily weather feed."""
    bad = checks.check_sequential_days(weather, "weather_date", 1)
    return bad.select("weather_date", F.col("previous_value").alias("previous_date"),
                      F.col("gap_days").cast("int").alias("gap_days"))


def stale_technician_pings(locations: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Technicians whose latest ping is older than ``days`` before as_of."""
    cutoff = timestamp_ntz_lit(as_of) - F.make_interval(days=F.lit(days))
    return checks.check_recency(locations, "reported_at", cutoff, ["technician_id"]).select(
        "technician_id", F.col("latest").alias("last_reported_at"))


def invoice_call_rowcount_by_month(staged_calls: DataFrame, invoices: DataFrame) -> DataFrame:
    """Staged calls and their invoices counted per service month, with the difference."""
    calls = staged_calls.select("service_call_id", F.trunc("service_date", "month").alias("month"))
    inv = invoices.select("service_call_id").join(calls, "service_call_id")
    return checks.check_equal_rowcount(calls, inv, ["month"], "calls", "invoices").select(
        "month", "calls", "invoices", "difference")


def rating_completeness_by_source(feedback: DataFrame, at_least: float = 0.9,
                                  at_most: float = 1.0) -> DataFrame:
    """Feedback sources whose share of rated responses is outside the bounds."""
    fb = distinct_feedback(feedback)
    return checks.check_not_null_proportion(fb, "overall_satisfaction", at_least, at_most,
                                            ["source"]).select(
        "source", F.col("rows").alias("responses"), F.col("share").alias("rated_share"))


def unaccepted_service_types(calls: DataFrame) -> DataFrame:
    """Stored service types outside the five exact labels, with their row counts."""
    return checks.check_accepted_values(calls, "service_type", SERVICE_TYPES)


def repeated_call_versions(calls: DataFrame) -> DataFrame:
    """(call id, change time) pairs delivered more than once."""
    return checks.check_unique_combination(calls, ["service_call_id", "updated_at"], "copies")


# ---------------------------------------------------------------- raw validation


def raw_validation_checks(t) -> dict[str, tuple[str, DataFrame]]:
    """The offending rows of each row-level validation of the raw tables."""
    cur = current_service_calls(t.service_calls)
    fb = distinct_feedback(t.customer_feedback)
    rating_bad = reduce(lambda a, b: a | b, [
        checks.accepted_range_violation(c, 1, 10) for c in RATING_COLUMNS])
    dup_ids = checks.check_unique(t.invoices, "invoice_id").select("invoice_id")
    first_issue = t.invoices.groupBy("invoice_id").agg(F.min("issue_date").alias("_first_issue"))
    return {
        "unknown_customer": ("service_calls", checks.check_relationships(
            cur, "customer_id", t.customers, "customer_id")),
        "unknown_technician": ("service_calls", checks.check_relationships(
            cur, "technician_id", t.technicians, "technician_id")),
        "completed_without_cost": ("service_calls", cur.filter(
            same_label("status", "Completed") & F.col("total_cost").isNull())),
        "rating_out_of_range": ("customer_feedback", fb.filter(rating_bad)),
        "duplicate_invoice_id": ("invoices", t.invoices.join(dup_ids, "invoice_id", "left_semi")),
        "unknown_invoice": ("payments", checks.check_relationships(
            t.payments, "invoice_id", t.invoices, "invoice_id")),
        "paid_before_issue": ("payments", t.payments.join(first_issue, "invoice_id")
                              .filter(F.col("payment_date") < F.col("_first_issue"))
                              .drop("_first_issue")),
        "end_before_start": ("subscriptions", t.subscriptions.filter(
            F.col("end_date") < F.col("start_date"))),
    }


# ---------------------------------------------------------------- declared suite


@dataclass
class Test:
    """One declared data test: what it checks, on which table, and how it is judged.

    ``where`` limits the rows the test looks at; ``warn_after`` and
    ``error_after`` override the report's failure thresholds for this test.
    """
    name: str
    model: str
    kind: str
    column: str | None = None
    params: dict = field(default_factory=dict)
    severity: str = "error"
    where: str | None = None
    warn_after: int | None = None
    error_after: int | None = None


def _column_tests(model: str, column: str, *specs) -> list[Test]:
    out = []
    for spec in specs:
        kind, params = (spec, {}) if isinstance(spec, str) else spec
        out.append(Test(f"{kind}_{model}_{column}", model, kind, column, params))
    return out


def _growing_range(model: str, column: str, top: int) -> Test:
    """A range that a growing business outgrows, so passing it only warns."""
    return Test(f"accepted_range_{model}_{column}", model, "accepted_range", column,
                {"min": 0, "max": top}, severity="warn")


def declared_suite() -> list[Test]:
    """The 62 declared tests on the feature, segment and segment-analysis tables."""
    f, s, a = "customer_features", "customer_segments", "segment_analysis"
    rng = "accepted_range"
    av = "accepted_values"
    tests: list[Test] = []
    tests += _column_tests(f, "customer_id", "not_null", "unique")
    tests += _column_tests(f, "customer_name", "not_null")
    tests += _column_tests(f, "customer_type", "not_null",
                           (av, {"values": ["residential", "commercial"]}))
    tests += _column_tests(f, "days_since_last_service", "not_null", (rng, {"min": 0, "max": 10000}))
    tests += _column_tests(f, "total_service_calls", "not_null")
    tests += _column_tests(f, "lifetime_value", "not_null")
    tests += [_growing_range(f, "total_service_calls", 1000),
              _growing_range(f, "lifetime_value", 1_000_000)]
    for c in ("avg_satisfaction",):
        tests += _column_tests(f, c, (rng, {"min": 1.0, "max": 10.0}))
    for c in ("emergency_ratio", "maintenance_ratio", "late_payment_ratio"):
        tests += _column_tests(f, c, (rng, {"min": 0.0, "max": 1.0}))
    tests += _column_tests(f, "preliminary_segment", "not_null", (av, {"values": [
        "New Customer", "Inactive", "VIP", "High Maintenance", "Proactive", "Standard"]}))
    tests.append(Test("features_completeness", f, "features_consistency"))

    tests += _column_tests(s, "customer_id", "not_null", "unique")
    tests += _column_tests(s, "segment_name", "not_null", (av, {"values": [
        "Champions", "Loyal Customers", "New Customers", "At Risk", "Lost Customers",
        "Potential Loyalists", "Unclassified"]}))
    tests += _column_tests(s, "marketing_persona", "not_null", (av, {"values": [
        "VIP Premium", "Proactive Maintainer", "High Maintenance", "New Customer - First Time",
        "Win Back Candidate", "Key Account", "Standard Customer"]}))
    tests += _column_tests(s, "risk_category", "not_null", (av, {"values": [
        "High Churn Risk", "Medium Churn Risk", "Payment Risk", "Reputation Risk", "Low Risk"]}))
    tests += _column_tests(s, "value_tier", "not_null", (av, {"values": [
        "Platinum", "Gold", "Silver", "Bronze", "Basic"]}))
    tests += _column_tests(s, "business_cluster", "not_null", (rng, {"min": 1, "max": 6}))
    tests += _column_tests(s, "lifetime_value", "not_null")
    tests.append(_growing_range(s, "lifetime_value", 1_000_000))
    for c in ("normalized_frequency", "normalized_monetary", "normalized_recency"):
        tests += _column_tests(s, c, "not_null", (rng, {"min": 0.0, "max": 1.0}))
    tests += _column_tests(s, "is_anomaly", "not_null", (av, {"values": [True, False]}))
    tests += _column_tests(s, "segmentation_date", "not_null")
    tests.append(Test("segments_lifetime_value_non_negative", s, "expression",
                      params={"expression": "lifetime_value >= 0"}))
    tests.append(Test("segments_calls_non_negative", s, "expression",
                      params={"expression": "total_service_calls >= 0"}))
    tests.append(Test("segment_integrity", s, "segment_integrity"))
    tests.append(Test("segment_logic_consistency", s, "champion_consistency"))

    tests += _column_tests(a, "segment_name", "not_null")
    tests += _column_tests(a, "customer_count", "not_null")
    tests.append(_growing_range(a, "customer_count", 10_000))
    tests += _column_tests(a, "segment_percentage", "not_null", (rng, {"min": 0.0, "max": 100.0}))
    tests += _column_tests(a, "avg_lifetime_value", "not_null")
    tests.append(_growing_range(a, "avg_lifetime_value", 1_000_000))
    tests += _column_tests(a, "segment_health_score", "not_null", (rng, {"min": 0, "max": 100}))
    tests += _column_tests(a, "avg_satisfaction", (rng, {"min": 1.0, "max": 10.0}))
    tests += _column_tests(a, "segment_health_status", "not_null", (av, {"values": [
        "Excellent", "Good", "Needs Attention", "Critical"]}))
    for c in ("primary_recommendation", "marketing_strategy", "analysis_date"):
        tests += _column_tests(a, c, "not_null")
    tests.append(Test("analysis_customer_count_positive", a, "expression",
                      params={"expression": "customer_count > 0"}, severity="warn"))
    tests.append(Test("analysis_lifetime_value_non_negative", a, "expression",
                      params={"expression": "avg_lifetime_value >= 0"}))
    return tests


def _row_violation(test: Test) -> Column | None:
    p = test.params
    if test.kind == "not_null":
        return checks.not_null_violation(test.column)
    if test.kind == "accepted_values":
        return checks.accepted_values_violation(test.column, p["values"])
    if test.kind == "accepted_range":
        return checks.accepted_range_violation(test.column, p.get("min"), p.get("max"),
                                               p.get("inclusive", True))
    if test.kind == "expression":
        return checks.expression_violation(p["expression"])
    return None


def _set_failures(test: Test, table: DataFrame) -> DataFrame:
    if test.where:
        table = table.filter(F.expr(test.where))
    if test.kind == "unique":
        v = checks.check_unique(table, test.column)
    elif test.kind == "features_consistency":
        v = feature_violations(table)
    elif test.kind == "segment_integrity":
        v = segment_violations(table).filter(F.col("reason") == "duplicate_customer")
    elif test.kind == "champion_consistency":
        v = segment_violations(table).filter(F.col("reason") == "weak_champion")
    else:
        raise ValueError(f"unknown test kind {test.kind}")
    return v.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(test.name).alias("test_name"), "failures")


def quality_report(tables: dict[str, DataFrame], tests: list[Test] | None = None,
                   warn_after: int = 0, error_after: int = 0) -> DataFrame:
    """Failures, severity and status per declared test.

    Status is 'error' when an error-severity test fails more than ``error_after``
    rows, 'warn' when a test fails more than ``warn_after`` rows otherwise, and
    'pass' else.
    """
    tests = tests or declared_suite()
    parts = []
    for model, table in tables.items():
        own = [t for t in tests if t.model == model]
        row_tests = [(t, _row_violation(t)) for t in own]
        row_level = [(t, v if not t.where else F.expr(t.where) & v)
                     for t, v in row_tests if v is not None]
        if row_level:
            folded = table.agg(*[
                F.count(F.when(v, F.lit(1))).cast("long").alias(f"t{i}")
                for i, (_, v) in enumerate(row_level)])
            names = F.array(*[F.struct(F.lit(t.name).alias("test_name"),
                                       F.col(f"t{i}").alias("failures"))
                              for i, (t, _) in enumerate(row_level)])
            parts.append(folded.select(F.explode(names).alias("r")).select("r.*"))
        for t, v in row_tests:
            if v is None:
                parts.append(_set_failures(t, table))
    failures = reduce(DataFrame.unionByName, parts)
    meta = failures.sparkSession.createDataFrame(
        [(t.name, t.model, t.column, t.kind, t.severity,
          warn_after if t.warn_after is None else t.warn_after,
          error_after if t.error_after is None else t.error_after) for t in tests],
        "test_name string, model string, column_name string, test_type string, severity string, "
        "_warn bigint, _error bigint")
    report = meta.join(failures, "test_name")
    status = (F.when((F.col("severity") == "error") & (F.col("failures") > F.col("_error")), "error")
              .when(F.col("failures") > F.col("_warn"), "warn").otherwise("pass"))
    return report.withColumn("status", status).select(
        "test_name", "model", "column_name", "test_type", "severity", "failures", "status")


# ---------------------------------------------------------------- SQL statements of the results
# Plain SQL statements of the checks over the raw tables as views; the tests
# compare the jobs with them.

DUPLICATE_INVOICE_IDS_SQL = """
SELECT invoice_id, count(*) AS rows, count(DISTINCT service_call_id) AS distinct_calls
FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
"""

ORPHAN_PAYMENTS_SQL = """
SELECT p.payment_id, p.invoice_id, p.payment_date, p.amount FROM payments p
WHERE p.invoice_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id)
"""

RATING_RANGE_VIOLATIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM customer_feedback),
l AS (UNPIVOT f ON overall_satisfaction, technician_rating, timeliness_rating, quality_rating,
      value_rating INTO NAME rating_name VALUE rating_value)
SELECT feedback_id, rating_name, rating_value FROM l
WHERE rating_value < 1 OR rating_value > 10
"""

UNACCEPTED_SERVICE_TYPES_SQL = """
SELECT service_type AS value, count(*) AS rows FROM service_calls
WHERE service_type IS NOT NULL
  AND service_type NOT IN ('Maintenance', 'Repair', 'Installation', 'Emergency', 'Inspection')
GROUP BY service_type
"""

REPEATED_CALL_VERSIONS_SQL = """
SELECT service_call_id, updated_at, count(*) AS copies FROM service_calls
GROUP BY service_call_id, updated_at HAVING count(*) > 1
"""

OVERLAPPING_SUBSCRIPTIONS_SQL = """
WITH s AS (
  SELECT *, lead(start_date) OVER (PARTITION BY customer_id
            ORDER BY start_date NULLS LAST, end_date NULLS LAST, subscription_id) AS next_start
  FROM subscriptions)
SELECT subscription_id, customer_id, start_date, end_date, next_start,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'null_bound'
            WHEN end_date <= start_date THEN 'not_increasing'
            WHEN next_start IS NOT NULL AND end_date > next_start THEN 'overlap' END AS reason
FROM s
WHERE start_date IS NULL OR end_date IS NULL OR end_date <= start_date
   OR (next_start IS NOT NULL AND end_date > next_start)
"""

WEATHER_DAY_GAPS_SQL = """
WITH w AS (SELECT weather_date, lag(weather_date) OVER (ORDER BY weather_date) AS previous_date
           FROM weather_daily)
SELECT weather_date, previous_date, CAST(weather_date - previous_date AS INTEGER) AS gap_days
FROM w WHERE previous_date IS NOT NULL AND weather_date - previous_date <> 1
"""

STALE_TECHNICIAN_PINGS_SQL = """
SELECT technician_id, max(reported_at) AS last_reported_at FROM technician_locations
GROUP BY technician_id HAVING max(reported_at) < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY
"""

RATING_COMPLETENESS_BY_SOURCE_SQL = """
WITH f AS (SELECT DISTINCT * FROM customer_feedback)
SELECT source, count(*) AS responses,
       count(overall_satisfaction)::DOUBLE / count(*)::DOUBLE AS rated_share
FROM f GROUP BY source
HAVING count(overall_satisfaction)::DOUBLE / count(*)::DOUBLE < 0.9
    OR count(overall_satisfaction)::DOUBLE / count(*)::DOUBLE > 1.0
"""


def _rowcount_sql() -> str:
    from coilwise.plans.staging import STAGE_SERVICE_CALLS_SQL

    return f"""
WITH sc AS ({STAGE_SERVICE_CALLS_SQL}),
a AS (SELECT date_trunc('month', service_date)::DATE AS month, count(*) AS calls FROM sc GROUP BY 1),
b AS (SELECT date_trunc('month', sc.service_date)::DATE AS month, count(*) AS invoices
      FROM invoices i JOIN sc ON i.service_call_id = sc.service_call_id GROUP BY 1)
SELECT a.month, calls, invoices, abs(calls - invoices) AS difference
FROM a JOIN b ON a.month = b.month
"""


INVOICE_CALL_ROWCOUNT_BY_MONTH_SQL = _rowcount_sql()

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in (
        "customers", "technicians", "service_calls", "customer_feedback", "invoices", "payments",
        "subscriptions", "technician_locations", "equipment_types", "inventory", "weather_daily",
        "economic_monthly"))


def _validation_sql() -> str:
    from coilwise.functions.sqltext import current_calls_sql

    cur = current_calls_sql()
    ratings = " OR ".join(f"({c} < 1 OR {c} > 10)" for c in RATING_COLUMNS)
    parts = {
        "unknown_customer": ("service_calls", f"SELECT count(*) FROM {cur} AS c WHERE customer_id "
                             "IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)"),
        "unknown_technician": ("service_calls", f"SELECT count(*) FROM {cur} AS c WHERE technician_id "
                               "IS NOT NULL AND technician_id NOT IN "
                               "(SELECT technician_id FROM technicians)"),
        "completed_without_cost": ("service_calls", f"SELECT count(*) FROM {cur} AS c WHERE "
                                   "lower(trim(status)) = 'completed' AND total_cost IS NULL"),
        "rating_out_of_range": ("customer_feedback", "SELECT count(*) FROM (SELECT DISTINCT * FROM "
                                f"customer_feedback) WHERE {ratings}"),
        "duplicate_invoice_id": ("invoices", "SELECT count(*) FROM invoices WHERE invoice_id IN "
                                 "(SELECT invoice_id FROM invoices GROUP BY invoice_id "
                                 "HAVING count(*) > 1)"),
        "unknown_invoice": ("payments", "SELECT count(*) FROM payments WHERE invoice_id IS NOT NULL "
                            "AND invoice_id NOT IN (SELECT invoice_id FROM invoices)"),
        "paid_before_issue": ("payments", "SELECT count(*) FROM payments p JOIN (SELECT invoice_id, "
                              "min(issue_date) AS d FROM invoices GROUP BY invoice_id) i "
                              "ON i.invoice_id = p.invoice_id WHERE p.payment_date < i.d"),
        "end_before_start": ("subscriptions", "SELECT count(*) FROM subscriptions "
                             "WHERE end_date < start_date"),
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, '{table}' AS table_name, ({q}) AS failures, "
        f"CASE WHEN ({q}) = 0 THEN 'pass' ELSE 'fail' END AS status"
        for name, (table, q) in parts.items())


VALIDATE_RAW_TABLES_SQL = _validation_sql()


def _sql_literal(v) -> str:
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v)


def _violation_sql(t: Test) -> str | None:
    c, p = t.column, t.params
    if t.kind == "not_null":
        return f"{c} IS NULL"
    if t.kind == "accepted_values":
        return f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(_sql_literal(v) for v in p['values'])})"
    if t.kind == "accepted_range":
        parts = []
        if p.get("min") is not None:
            parts.append(f"{c} < {p['min']}")
        if p.get("max") is not None:
            parts.append(f"{c} > {p['max']}")
        return f"{c} IS NOT NULL AND ({' OR '.join(parts)})"
    if t.kind == "expression":
        return f"NOT coalesce({p['expression']}, TRUE)"
    return None


def _quality_report_sql() -> str:
    from coilwise.plans.customers import CUSTOMER_SQL
    from coilwise.plans.segments import SEGMENTS_SQL

    tables = {"customer_features": CUSTOMER_SQL["customer_features"],
              "customer_segments": SEGMENTS_SQL["customer_segments"],
              "segment_analysis": SEGMENTS_SQL["segment_analysis"]}
    aliases = {"customer_features": "tf", "customer_segments": "ts", "segment_analysis": "ta"}
    counts = []
    for t in declared_suite():
        src = aliases[t.model]
        v = _violation_sql(t)
        if v is not None:
            q = f"SELECT count(*) FROM {src} WHERE {v}"
        elif t.kind == "unique":
            q = (f"SELECT count(*) FROM (SELECT {t.column} FROM {src} WHERE {t.column} IS NOT NULL "
                 f"GROUP BY {t.column} HAVING count(*) > 1)")
        elif t.kind == "features_consistency":
            q = (f"SELECT count(*) FROM {src} WHERE (total_service_calls > 0 AND lifetime_value = 0)"
                 " OR (total_service_calls = 0 AND days_since_last_service < 9999)"
                 " OR total_service_calls < 0 OR lifetime_value < 0")
        elif t.kind == "segment_integrity":
            q = (f"SELECT count(*) FROM (SELECT customer_id FROM {src} GROUP BY customer_id "
                 "HAVING count(*) > 1)")
        else:
            q = (f"SELECT count(*) FROM {src} WHERE segment_name = 'Champions' AND "
                 "(lifetime_value < 1000 OR avg_satisfaction < 7 OR total_service_calls < 2)")
        column = "NULL" if t.column is None else _sql_literal(t.column)
        counts.append(
            f"SELECT {_sql_literal(t.name)} AS test_name, {_sql_literal(t.model)} AS model, "
            f"{column} AS column_name, {_sql_literal(t.kind)} AS test_type, "
            f"{_sql_literal(t.severity)} AS severity, ({q}) AS failures")
    with_tables = ", ".join(f"{aliases[m]} AS ({sql})" for m, sql in tables.items())
    return (f"WITH {with_tables}, r AS ({' UNION ALL '.join(counts)}) "
            "SELECT *, CASE WHEN severity = 'error' AND failures > 0 THEN 'error' "
            "WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM r")


QUALITY_REPORT_SQL = _quality_report_sql()
