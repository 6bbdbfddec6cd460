"""Structured Streaming jobs over the change feeds.

Every job reads its feed incrementally with the declared schema and keeps its
progress in a checkpoint, so a restart resumes without losing or repeating
rows, and a trigger with no new files does no work.

What a stream keeps current is a plain table that each micro-batch replaces with
the next complete version (:class:`CurrentTable`). Late or repeated rows cannot
displace newer ones, because rows of one key are ordered by event time, not by
arrival. Counts over all calls, responses and pings are running sums: Spark's
stream state holds each key's newest event, and a changed key takes back what its
old event had added (:func:`changed_figures`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coilwise.functions.columns import date_lit, normalize_label, same_label
from coilwise.operators.ordering import latest_per_key
from coilwise.plans.customers import build_customer_features
from coilwise.plans.segments import (
    SEGMENT_COLUMNS, customer_segments, score_segments, segment_statistics,
)
from coilwise.session import warehouse_dir
from coilwise.sources.schemas import raw_schema
from coilwise.sources.tables import Tables, stored_table, table_path


def call_order() -> list[Column]:
    """Newest change of a call first."""
    return [F.col("updated_at").desc()]


def ping_order() -> list[Column]:
    """Newest reported ping first, the higher ping id winning a tie."""
    return [F.col("reported_at").desc(), F.col("ping_id").desc()]


def source_path(data_dir: str, name: str) -> str:
    """Stream source for a raw table, which may be a folder or one file.

    A stream only takes a single file that a pattern has found, hence the brackets.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """Incremental reader of a raw table's files with its declared schema."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_root(spark: SparkSession, name: str, source: str, warehouse: str | None) -> str:
    """Folder holding a stream's checkpoint and tables, one per source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/streams/{name}/{tag}"


class CurrentTable:
    """A table that every batch of a stream replaces with its next version.

    Batches with even and odd numbers write to two plain Parquet tables in turn. Each
    reads the one that the batch before it has written, which stays as it is until the
    batch after has begun. So a batch that is repeated after a crash starts from the same
    rows, and its result is the same. ``first`` is the version before the first batch.
    """

    def __init__(self, spark: SparkSession, path: str, first: DataFrame):
        self.spark, self.path, self.first = spark, path, first

    def _version(self, batch_id: int) -> DataFrame | None:
        return stored_table(self.spark, f"{self.path}/{'odd' if batch_id % 2 else 'even'}")

    def before(self, batch_id: int) -> DataFrame:
        """The version that the batch before this one has written."""
        found = self._version(batch_id - 1) if batch_id else None
        return self.first if found is None else found.drop("batch_id")

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the version that this batch makes, and return it as stored."""
        path = f"{self.path}/{'odd' if batch_id % 2 else 'even'}"
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).drop("batch_id")

    def newest(self) -> DataFrame:
        """The newest version, once the stream has stopped."""
        found = [v for v in map(self._version, (0, 1)) if v is not None]
        dated = [(v.agg(F.max("batch_id")).first()[0], v) for v in found]
        dated = [(n, v) for n, v in dated if n is not None]
        return max(dated, key=lambda x: x[0])[1].drop("batch_id") if dated else self.first


def empty_like(stream: DataFrame) -> DataFrame:
    """No rows, with a stream's columns."""
    return stream.sparkSession.createDataFrame([], stream.schema)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        mode: str = "append", processing_time: str | None = None):
    """Run a foreachBatch stream; by default process what is available, then stop."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- current state


def keep_latest(spark: SparkSession, stream: DataFrame, root: str, keys: Sequence[str],
                order: Sequence[Column]) -> DataFrame:
    """Keep a table of the newest row per key of a feed; returns that table."""
    table = CurrentTable(spark, f"{root}/current", empty_like(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.replace(latest_per_key(table.before(batch_id).unionByName(batch), keys, order), batch_id)

    run_until_caught_up(stream, handle, f"{root}/checkpoint")
    return table.newest()


def stream_call_changes(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Current state of every call, kept up to date from the change feed."""
    src = source_path(data_dir, "service_calls")
    root = stream_root(spark, "call_changes", src, warehouse)
    return keep_latest(spark, read_feed(spark, src, "service_calls", max_files), root,
                       ["service_call_id"], call_order())


def stream_technician_positions(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Latest reported status and position per technician from location pings."""
    src = source_path(data_dir, "technician_locations")
    root = stream_root(spark, "technician_positions", src, warehouse)
    pings = read_feed(spark, src, "technician_locations", max_files).select(
        "technician_id", "ping_id", "reported_at", "status", "longitude", "latitude")
    return keep_latest(spark, pings, root, ["technician_id"], ping_order())


# ---------------------------------------------------------------- KPIs


def stream_daily_satisfaction(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """One mean-satisfaction row per feedback day, upserted as responses stream in.

    Spark's stream state drops repeated responses and holds each day's sum; a batch
    brings the new figures of the days that it touches, which replace their rows in the
    KPI table. Late responses update their own day however late, so the state keeps
    every day (one small row each) and every response id seen.
    """
    src = source_path(data_dir, "customer_feedback")
    root = stream_root(spark, "daily_satisfaction", src, warehouse)
    rated = (read_feed(spark, src, "customer_feedback", max_files)
             .dropDuplicates(["feedback_id"])
             .filter(F.col("overall_satisfaction").isNotNull()))
    daily = rated.groupBy(F.col("feedback_date").alias("metric_date")).agg(
        F.avg("overall_satisfaction").alias("metric_value"), F.count(F.lit(1)).alias("responses")).select(
        "metric_date", F.lit("daily_satisfaction").alias("metric_name"),
        F.lit("DAILY").alias("granularity"), "metric_value", "responses")
    table = CurrentTable(spark, f"{root}/kpi", empty_like(daily))

    def handle(batch: DataFrame, batch_id: int) -> None:
        untouched = table.before(batch_id).join(batch.select("metric_date"), "metric_date", "left_anti")
        table.replace(untouched.unionByName(batch), batch_id)

    run_until_caught_up(daily, handle, f"{root}/checkpoint", mode="update")
    return table.newest().select("metric_date", "metric_value", "responses")


#: What one event adds to its day's sums; money in cents and hours in hundredths.
FIGURES = ("calls_in_progress", "calls_dispatched", "calls_completed", "emergencies", "revenue", "hours",
           "timed_calls", "satisfaction", "responses", "technicians", "busy", "available")
_EVENT = ("at", "tie", "day", *FIGURES)
_LONG_AGO = -(1 << 62)
#: Neighbouring keys whose newest events share one value of the stream's state.
KEYS_TOGETHER = 4096


def _events(df: DataFrame, kind: str, key: str, at: str, tie: Column | None = None, day: str | None = None,
            **figures: Column) -> DataFrame:
    """Rows of a feed as keyed events with the figures that each adds to its day."""
    number = lambda c: F.coalesce(c.cast("long"), F.lit(0).cast("long"))
    return df.select(
        F.lit(kind).alias("kind"), number(F.col(key)).alias("key"),
        F.coalesce(F.unix_micros(F.col(at).cast("timestamp")), F.lit(_LONG_AGO)).alias("at"),
        number(F.lit(0) if tie is None else tie).alias("tie"),
        F.coalesce(F.unix_date(day).cast("long") if day else F.lit(0).cast("long"),
                   F.lit(_LONG_AGO)).alias("day"),
        *[number(figures.get(name, F.lit(0))).alias(name) for name in FIGURES])


def call_events(calls: DataFrame) -> DataFrame:
    done = same_label("status", "Completed")
    return _events(
        calls, "call", "service_call_id", "updated_at", day="service_date",
        calls_in_progress=same_label("status", "In Progress"), calls_dispatched=same_label("status", "Dispatched"),
        calls_completed=done, emergencies=normalize_label("service_type") == "Emergency",
        revenue=F.when(done, F.col("total_cost") * 100), hours=F.when(done, F.col("duration_hours") * 100),
        timed_calls=done & F.col("duration_hours").isNotNull())


def feedback_events(feedback: DataFrame) -> DataFrame:
    return _events(feedback, "feedback", "feedback_id", "submitted_at", day="feedback_date",
                   satisfaction=F.col("overall_satisfaction"), responses=F.col("overall_satisfaction").isNotNull())


def ping_events(pings: DataFrame) -> DataFrame:
    return _events(pings, "ping", "technician_id", "reported_at", F.col("ping_id"), technicians=F.lit(1),
                   busy=same_label("status", "Busy"), available=same_label("status", "Available"))


def newest_events(held: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Newest events of all keys, those among them that are new, and the held ones they replace.

    An event is a row of its key and the ``_EVENT`` columns. Of equally new events the first stays.
    """
    events = np.concatenate([held, new])
    arrival = np.arange(len(events))
    order = np.lexsort((-arrival, events[:, 2], events[:, 1], events[:, 0]))
    newest = order[np.append(events[order[1:], 0] != events[order[:-1], 0], True)]
    changed = events[newest[newest >= len(held)]]
    return events[newest], changed, held[np.isin(held[:, 0], changed[:, 0])]


def _lay_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a batch's events of ``KEYS_TOGETHER`` neighbouring keys into one value, as they came in."""
    for batch in batches:
        events = np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in ("key", *_EVENT)], axis=1)
        kinds = batch.column("kind").dictionary_encode()
        kind, keys = kinds.indices.to_numpy(), events[:, 0] // KEYS_TOGETHER
        order = np.lexsort((keys, kind))
        events, kind, keys = events[order], kind[order], keys[order]
        first = np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]) | (keys[1:] != keys[:-1])))[:len(batch)]
        yield pa.RecordBatch.from_arrays(
            [kinds.dictionary.take(pa.array(kind[first])), pa.array(keys[first]),
             pa.array([events[a:b].tobytes() for a, b in zip(first, [*first[1:], len(events)])], pa.binary())],
            ["kind", "keys", "events"])


def changed_figures(events: DataFrame) -> DataFrame:
    """What a batch changes in the sums: a changed key's old figures taken back, its new ones added.

    The stream's state holds the newest event of each key, ``KEYS_TOGETHER`` neighbouring
    keys in one compressed value. Ids are mostly handed out in sequence and changes are
    mostly recent, so a batch costs about as much as the keys in it, however long the
    history is. Events are laid together before they are shuffled, so that the state's
    function gets a few arrays and not a row for each event.
    """
    columns, width = ["day", *FIGURES], len(_EVENT) + 1

    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(zlib.decompress(state.get[0]) if state.exists else b"", np.int64)
        held = held.reshape(width, -1).T
        new = np.frombuffer(b"".join(block for part in parts for block in part["events"]), np.int64)
        newest, added, replaced = newest_events(held, new.reshape(-1, width))
        if len(added):
            state.update((zlib.compress(newest.T.tobytes(), 1),))
            replaced[:, 4:] *= -1
            yield pd.DataFrame(np.concatenate([replaced, added])[:, 3:], columns=columns) \
                .groupby("day", as_index=False).sum()

    longs = ", ".join(f"{n} long" for n in columns)
    return events.mapInArrow(_lay_together, "kind string, keys long, events binary").groupBy("kind", "keys") \
        .applyInPandasWithState(run, longs, "newest binary", "update", GroupStateTimeout.NoTimeout)


def keep_daily_sums(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Keep every day's sums over the newest event of each key; returns that table.

    A batch reads its own events and the sums, which are one row a day.
    """
    changes = changed_figures(events)
    table = CurrentTable(spark, f"{root}/daily", empty_like(changes))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.replace(table.before(batch_id).unionByName(batch).groupBy("day").agg(
            *[F.sum(name).alias(name) for name in FIGURES]), batch_id)

    run_until_caught_up(changes, handle, f"{root}/checkpoint", mode="update")
    return table.newest().withColumn("day", F.when(F.col("day") != _LONG_AGO, F.date_from_unix_date(
        F.col("day").cast("int"))))


def stream_live_kpis(spark: SparkSession, data_dir: str, day: dt.date | str = dt.date(2024, 12, 20),
                     warehouse: str | None = None, max_files: int | None = None) -> DataFrame:
    """Calls active on a day and the share of busy technicians, one snapshot per batch.

    Both feeds are read as one stream of keyed events. Each batch renews the daily sums
    and appends the two figures to the snapshots; a repeated batch replaces its own.
    """
    calls_src = source_path(data_dir, "service_calls")
    pings_src = source_path(data_dir, "technician_locations")
    root = stream_root(spark, "live_kpis", f"{calls_src}|{pings_src}|{day}", warehouse)
    changes = changed_figures(
        call_events(read_feed(spark, calls_src, "service_calls", max_files)).unionByName(
            ping_events(read_feed(spark, pings_src, "technician_locations", max_files))))
    sums = CurrentTable(spark, f"{root}/daily", empty_like(changes))
    today = (dt.date.fromisoformat(str(day)) - dt.date(1970, 1, 1)).days
    none = spark.createDataFrame([], "metric_name string, metric_value double, snapshot long")
    snapshots = CurrentTable(spark, f"{root}/snapshots", none)

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = sums.replace(sums.before(batch_id).unionByName(batch).groupBy("day").agg(
            *[F.sum(name).alias(name) for name in FIGURES]), batch_id)
        active = F.coalesce(F.sum(F.when(F.col("day") == today, F.col("calls_in_progress")
                                         + F.col("calls_dispatched"))), F.lit(0)).cast("double")
        busy = F.try_divide(F.sum("busy") * F.lit(100.0), F.sum("technicians").cast("double"))
        metrics = now.agg(F.array(
            F.struct(F.lit("active_jobs").alias("metric_name"), active.alias("metric_value")),
            F.struct(F.lit("technicians_busy_pct").alias("metric_name"), busy.alias("metric_value"))).alias("m"))
        snapshot = metrics.select(F.inline("m")).withColumn("snapshot", F.lit(batch_id).cast("long"))
        snapshots.replace(snapshots.before(batch_id).unionByName(snapshot), batch_id)

    run_until_caught_up(changes, handle, f"{root}/checkpoint", mode="update")
    taken = snapshots.newest()
    last = taken.agg(F.max("snapshot").alias("snapshot"))
    return taken.join(F.broadcast(last), "snapshot").select("metric_name", "metric_value")


def stream_operations_summary(spark: SparkSession, data_dir: str,
                              as_of: dt.date | str = dt.date(2024, 12, 20),
                              warehouse: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Keep the one-row operations summary current as calls, feedback and pings stream in.

    All three feeds are read as one stream of keyed events that renews the daily sums;
    the summary adds up the days that it covers.
    """
    sources = [source_path(data_dir, n) for n in ("service_calls", "customer_feedback", "technician_locations")]
    root = stream_root(spark, "operations_summary", "|".join(sources), warehouse)
    events = (call_events(read_feed(spark, sources[0], "service_calls", max_files))
              .unionByName(feedback_events(read_feed(spark, sources[1], "customer_feedback", max_files)))
              .unionByName(ping_events(read_feed(spark, sources[2], "technician_locations", max_files))))
    day = date_lit(as_of)
    today, month = F.col("day") == day, F.col("day").between(F.trunc(day, "month"), day)
    week = F.col("day").between(F.date_sub(day, 7), day)
    total = lambda name, when=F.lit(True): F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))
    money = lambda cents: (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    mean = lambda a, b, when: F.try_divide(total(a, when).cast("double"), total(b, when).cast("double"))
    return keep_daily_sums(spark, events, root).agg(
        total("calls_in_progress").alias("active_jobs"),
        total("calls_completed", today).alias("completed_today"),
        total("emergencies", today).alias("emergencies_today"),
        money(total("revenue", today)).alias("revenue_today"),
        (mean("hours", "timed_calls", today) / 100).alias("avg_duration_today"),
        money(total("revenue", month)).alias("revenue_this_month"),
        mean("satisfaction", "responses", week).alias("avg_satisfaction_7d"),
        total("available").alias("available_technicians"))


# ---------------------------------------------------------------- segment refresh


def stream_segment_refresh(spark: SparkSession, data_dir: str,
                           as_of: dt.date | str = dt.date(2025, 1, 1),
                           run_ts: dt.datetime | str = dt.datetime(2025, 1, 1),
                           warehouse: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Rescore the segment of customers whose calls change, updating rows in place.

    A full segmentation is built once from the raw tables, together with its
    global statistics. Each batch of call changes then rescores only the
    customers it touches that already have a segment (it never inserts),
    against those frozen statistics and keeping their RFM quintile. A call that moves to
    another customer touches both. A periodic full rebuild refreshes the statistics.
    """
    t = Tables(spark, data_dir)
    calls_src = source_path(data_dir, "service_calls")
    root = stream_root(spark, "segment_refresh", calls_src, warehouse)
    base_path, stats_path = f"{root}/base", f"{root}/statistics"
    base = stored_table(spark, base_path)
    if base is None:
        features = build_customer_features(t.customers, t.service_calls, t.invoices, t.payments,
                                           t.customer_feedback, as_of)
        segment_statistics(features).write.mode("overwrite").parquet(stats_path)
        customer_segments(features, run_ts).write.mode("overwrite").parquet(base_path)
        base = spark.read.parquet(base_path)
    stats = spark.read.parquet(stats_path)
    feed = read_feed(spark, calls_src, "service_calls", max_files)
    calls = CurrentTable(spark, f"{root}/calls", empty_like(feed))
    segments = CurrentTable(spark, f"{root}/segments", base.select(*SEGMENT_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        known, scored = calls.before(batch_id), segments.before(batch_id)
        now = calls.replace(latest_per_key(known.unionByName(batch), ["service_call_id"], call_order()), batch_id)
        changed = batch.select("service_call_id").distinct()
        owners = batch.select("customer_id").unionByName(
            known.join(changed, "service_call_id", "left_semi").select("customer_id"))
        touched = owners.distinct().join(scored.select("customer_id"), "customer_id", "left_semi")
        features = build_customer_features(
            t.customers.join(touched, "customer_id", "left_semi"), now.join(touched, "customer_id", "left_semi"),
            t.invoices, t.payments, t.customer_feedback, as_of)
        rescored = (score_segments(features, stats, run_ts)
                    .join(scored.select("customer_id", "rfm_cluster"), "customer_id")
                    .select(*SEGMENT_COLUMNS))
        segments.replace(scored.join(touched, "customer_id", "left_anti").unionByName(rescored)
                         .select(*SEGMENT_COLUMNS), batch_id)

    run_until_caught_up(feed, handle, f"{root}/checkpoint")
    return segments.newest().select(*SEGMENT_COLUMNS)


# ---------------------------------------------------------------- SQL statements of the results
# What each stream's table holds once all input has arrived, stated over the
# raw tables as views with the default parameters.

_LATEST_PINGS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY technician_id
    ORDER BY reported_at DESC, ping_id DESC) AS _p FROM technician_locations) WHERE _p = 1)"""


def _streaming_sql() -> dict[str, str]:
    from coilwise.functions.sqltext import current_calls_sql
    from coilwise.plans.field import FIELD_SQL

    ops = FIELD_SQL["operations_summary"].replace(
        "FROM technicians)", f"FROM {_LATEST_PINGS} AS lp)")
    return {
        "stream_technician_positions": f"""
SELECT technician_id, ping_id, reported_at, status, longitude, latitude FROM {_LATEST_PINGS} AS lp""",
        "stream_daily_satisfaction": """
SELECT feedback_date AS metric_date, avg(overall_satisfaction) AS metric_value, count(*) AS responses
FROM (SELECT DISTINCT * FROM customer_feedback) WHERE overall_satisfaction IS NOT NULL
GROUP BY feedback_date""",
        "stream_live_kpis": f"""
SELECT 'active_jobs' AS metric_name,
       CAST(count(*) FILTER (WHERE service_date = DATE '2024-12-20'
            AND lower(trim(status)) IN ('in progress', 'dispatched')) AS DOUBLE) AS metric_value
FROM {current_calls_sql()} AS c
UNION ALL
SELECT 'technicians_busy_pct', 100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'busy') / count(*)
FROM {_LATEST_PINGS} AS lp""",
        "stream_operations_summary": ops,
    }


STREAMING_SQL = _streaming_sql()
