"""SQL surface: the column expressions as temporary SQL functions, and a table
function for similar-note search, so analysts can use them from ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from coilwise.functions.columns import EARTH_RADIUS_MILES

# name -> (parameters, return type, body) of each scalar SQL function.
SCALAR_FUNCTIONS: dict[str, tuple[str, str, str]] = {
    "safe_divide": ("numerator DOUBLE, denominator DOUBLE", "DOUBLE",
                    "try_divide(numerator, denominator)"),
    "haversine_miles": (
        "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE", "DOUBLE",
        f"2 * {EARTH_RADIUS_MILES} * asin(sqrt(least(1.0, pow(sin(radians(lat2 - lat1) / 2), 2)"
        " + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))"),
    "month_boundaries": ("start_date DATE, end_date DATE", "INT",
                         "(year(end_date) - year(start_date)) * 12"
                         " + (month(end_date) - month(start_date))"),
    "url_host": ("url STRING", "STRING",
                 "split_part(split_part(replace(replace(replace(url, 'android-app://', ''),"
                 " 'https://', ''), 'http://', ''), '/', 1), '?', 1)"),
    "slugify": ("txt STRING", "STRING",
                "regexp_replace(regexp_replace(regexp_replace(lower(coalesce(txt, '')),"
                " '[ -]+', '_'), '[^a-z0-9_]', ''), '^([0-9])', '_$1')"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the scalar SQL functions in the session; returns their names."""
    for name, (params, returns, body) in SCALAR_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(SCALAR_FUNCTIONS)


def register_similar_notes_function(spark: SparkSession, similar_view: str,
                                    name: str = "similar_notes_above") -> str:
    """A table function over a view of scored note pairs (query_call_id,
    match_call_id, similarity, rank): the pairs above a threshold, 0.8 by default."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(threshold DOUBLE DEFAULT 0.8) "
        "RETURNS TABLE (query_call_id BIGINT, match_call_id BIGINT, similarity DOUBLE, rank INT) "
        f"RETURN SELECT query_call_id, match_call_id, similarity, rank FROM {similar_view} "
        "WHERE similarity > threshold")
    return name
