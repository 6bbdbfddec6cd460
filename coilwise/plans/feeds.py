"""Operations on the call feed: snapshot upserts, renumbered batches and samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, timestamp_ntz_lit
from coilwise.operators.ordering import latest_per_key
from coilwise.plans.staging import current_service_calls
from coilwise.sources.sinks import continue_ids

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, 0, 0, 0)
DEFAULT_BATCH_START = dt.date(2024, 12, 1)


def merge_upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changes`` replace target rows with the same key; new keys are inserted.

    Target rows without a change pass through unchanged, so applying the same
    changes twice gives the same snapshot. Both sides are shuffled once on the
    keys: an anti join keeps the untouched target rows.
    """
    untouched = target.join(changes.select(*keys), keys, "left_anti")
    return untouched.unionByName(changes)


def merge_call_changes(calls: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Current calls before ``cutoff``, upserted with the latest change per call after it."""
    cut = timestamp_ntz_lit(cutoff)
    target = current_service_calls(calls.filter(F.col("updated_at") < cut))
    batch = latest_per_key(calls.filter(F.col("updated_at") >= cut), ["service_call_id"],
                           [F.col("updated_at").desc()])
    return merge_upsert(target, batch, ["service_call_id"])


def renumber_call_batch(calls: DataFrame, batch_start: dt.date | str = DEFAULT_BATCH_START,
                        appended: DataFrame | None = None) -> DataFrame:
    """Current calls from ``batch_start`` on, numbered after the highest earlier call id.

    ``appended`` has the calls that earlier batches have added; their ids count too.
    """
    cur = current_service_calls(calls)
    start = date_lit(batch_start)
    existing = cur.filter(F.col("service_date") < start).select("service_call_id")
    if appended is not None:
        existing = existing.unionByName(appended.select("service_call_id"))
    batch = cur.filter(F.col("service_date") >= start).select(
        F.col("service_call_id").alias("source_call_id"), "service_date", "customer_id")
    numbered = continue_ids(existing, batch, "service_call_id",
                            [F.col("service_date").asc(), F.col("source_call_id").asc()],
                            "new_service_call_id")
    return numbered.select("new_service_call_id", "source_call_id", "service_date", "customer_id")


def renumbered_calls(calls: DataFrame, batch: DataFrame) -> DataFrame:
    """The calls of a renumbered batch as whole rows of the calls table, under their new ids."""
    ids = batch.select(F.col("source_call_id").alias("service_call_id"), "new_service_call_id")
    return current_service_calls(calls).join(ids, "service_call_id").withColumn(
        "service_call_id", F.col("new_service_call_id")).select(*calls.columns)


def sample_calls(calls: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """A fixed-size, repeatable sample of current calls.

    Calls are ranked by a seeded hash of their id and the first n are kept, so
    the choice depends only on the seed and the ids, never on row order or
    partitioning, and any call can be chosen. Planned as a distributed top-n.
    """
    cur = current_service_calls(calls)
    key = F.xxhash64(F.lit(seed), F.col("service_call_id"))
    return (cur.withColumn("_key", key).orderBy("_key", "service_call_id").limit(n)
            .drop("_key"))


def _feeds_sql() -> dict[str, str]:
    from coilwise.functions.sqltext import current_calls_sql

    current = f"SELECT * FROM {current_calls_sql()} AS c"
    columns = ("service_call_id, customer_id, technician_id, equipment_id, service_date, "
               "service_type, status, duration_hours, labor_cost, parts_cost, total_cost, "
               "estimated_hours, priority_score, required_skills, service_notes, job_complexity, "
               "updated_at")
    return {
        "merge_call_changes": current,
        "stream_call_changes": current,
        "verify_merged_snapshot": f"SELECT {columns}, 'a_minus_b' AS which_diff "
                                  "FROM service_calls WHERE FALSE",
        "append_call_batch": f"""
WITH cur AS ({current}),
m AS (SELECT coalesce(max(service_call_id), 0) AS base FROM cur WHERE service_date < DATE '2024-12-01')
SELECT base + row_number() OVER (ORDER BY service_date, service_call_id) AS new_service_call_id,
       service_call_id AS source_call_id, service_date, customer_id
FROM cur CROSS JOIN m WHERE service_date >= DATE '2024-12-01'""",
    }


FEEDS_SQL = _feeds_sql()
