"""Small text helpers for the SQL statements kept beside the jobs.

The SQL statements state, in plain DuckDB SQL, what several jobs return; the
tests run it over the same tables and compare. Exact half-up rounding is
spelled out in integer arithmetic so both sides round identically.
"""

from __future__ import annotations


def half_up_sql(num: str, den: str, places: int, scale: int = 0, precision: int = 20) -> str:
    """SQL for ``round(num / 10**scale / den, places)``, halves away from zero, exact."""
    n = f"(({num})::HUGEINT * {10 ** places})"
    d = f"(({den})::HUGEINT * {10 ** scale})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST({q} * {unit} AS DECIMAL({precision},{places})) END)")


def mean_half_up_sql(expr: str, places: int, scale: int = 0, precision: int = 20) -> str:
    """SQL aggregate: exact half-up mean of an integer or decimal expression."""
    unscaled = f"CAST(({expr}) * {10 ** scale} AS HUGEINT)" if scale else f"({expr})"
    return half_up_sql(f"sum({unscaled})", f"count({expr})", places, scale, precision)


def current_calls_sql(where: str = "TRUE") -> str:
    """SQL of the current call rows: latest updated_at per service_call_id."""
    return (
        "(SELECT * EXCLUDE (_pick) FROM (SELECT *, row_number() OVER ("
        "PARTITION BY service_call_id ORDER BY updated_at DESC) AS _pick "
        f"FROM service_calls) WHERE _pick = 1 AND ({where}))"
    )


def service_type_sql(expr: str = "service_type") -> str:
    """SQL of the normalized service type."""
    t = f"trim({expr})"
    cases = " ".join(
        f"WHEN lower({t}) = '{v.lower()}' THEN '{v}'"
        for v in ("Maintenance", "Repair", "Installation", "Emergency", "Inspection"))
    return f"(CASE {cases} ELSE {t} END)"


DISTINCT_FEEDBACK_SQL = "(SELECT DISTINCT * FROM customer_feedback)"
