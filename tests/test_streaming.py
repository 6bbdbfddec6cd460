"""Streaming jobs: several batches, arbitrary order, repeats and a restart equal the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.streaming import feeds
from tests.conftest import assert_same_rows, rows_of


def _split_feed(spark, src_dir: str, dst_dir: str, table: str, parts: int, seed: int = 5) -> None:
    """Write a raw table as several files in shuffled order, each part its own file."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet").withColumn(
        "_part", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in
                                                     spark.read.parquet(f"{src_dir}/{table}.parquet").columns[:2]]),
                        F.lit(parts)))
    for p in range(parts):
        (df.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{dst_dir}/_stage/{table}/{p}"))
        for name in os.listdir(f"{dst_dir}/_stage/{table}/{p}"):
            if name.endswith(".parquet"):
                os.makedirs(f"{dst_dir}/{table}.parquet", exist_ok=True)
                shutil.copy(f"{dst_dir}/_stage/{table}/{p}/{name}",
                            f"{dst_dir}/{table}.parquet/part-{p:03d}.parquet")


def _feed_dir(spark, src: str, tables, parts: int) -> str:
    dst = tempfile.mkdtemp(prefix="coilwise-feed-")
    for t in tables:
        _split_feed(spark, src, dst, t, parts)
    return dst


def test_call_changes_stream_equals_batch(spark, sf001, scratch_dir):
    feed = _feed_dir(spark, sf001, ["service_calls"], 4)
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    got = feeds.stream_call_changes(spark, feed, warehouse=wh, max_files=1)
    want = jobs.current_service_calls(spark, sf001)
    assert_same_rows(rows_of(got), rows_of(want))
    # a restart with nothing new does no work and changes nothing
    again = feeds.stream_call_changes(spark, feed, warehouse=wh, max_files=1)
    assert_same_rows(rows_of(again), rows_of(want))


def test_call_changes_stream_survives_redelivery(spark, sf001):
    feed = _feed_dir(spark, sf001, ["service_calls"], 3)
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    first = feeds.stream_call_changes(spark, feed, warehouse=wh, max_files=1)
    # the same rows delivered again in a new file change nothing
    shutil.copy(f"{feed}/service_calls.parquet/part-000.parquet",
                f"{feed}/service_calls.parquet/part-900.parquet")
    second = feeds.stream_call_changes(spark, feed, warehouse=wh, max_files=1)
    assert_same_rows(rows_of(second), rows_of(first))


def test_positions_and_daily_satisfaction_equal_batch(spark, sf001):
    feed = _feed_dir(spark, sf001, ["technician_locations", "customer_feedback"], 3)
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    pos = feeds.stream_technician_positions(spark, feed, warehouse=wh, max_files=1)
    pings = spark.read.parquet(f"{sf001}/technician_locations.parquet")
    want = pings.groupBy("technician_id").agg(F.max(F.struct("reported_at", "ping_id")).alias("m"))
    want = want.select("technician_id", "m.ping_id")
    assert sorted(rows_of(pos.select("technician_id", "ping_id"))) == sorted(rows_of(want))

    sat = feeds.stream_daily_satisfaction(spark, feed, warehouse=wh, max_files=1)
    fb = spark.read.parquet(f"{sf001}/customer_feedback.parquet").dropDuplicates(["feedback_id"])
    want = (fb.filter(F.col("overall_satisfaction").isNotNull()).groupBy("feedback_date")
            .agg(F.avg("overall_satisfaction"), F.count(F.lit(1))))
    assert_same_rows(rows_of(sat), rows_of(want))


def test_live_kpis_final_snapshot(spark, sf001):
    feed = _feed_dir(spark, sf001, ["service_calls", "technician_locations"], 2)
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    got = {r["metric_name"]: r["metric_value"] for r in
           feeds.stream_live_kpis(spark, feed, warehouse=wh, max_files=1).collect()}
    cur = jobs.current_service_calls(spark, sf001)
    active = cur.filter((F.col("service_date") == F.lit("2024-12-20").cast("date"))
                        & F.lower(F.trim("status")).isin("in progress", "dispatched")).count()
    assert got["active_jobs"] == active
    assert 0.0 <= got["technicians_busy_pct"] <= 100.0


def test_segment_refresh_over_the_same_calls_matches_the_full_build(spark, sf001):
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    refreshed = feeds.stream_segment_refresh(spark, sf001, warehouse=wh)
    full = jobs.customer_segments(spark, sf001, warehouse=tempfile.mkdtemp(prefix="coilwise-wh-"))
    assert_same_rows(rows_of(refreshed), rows_of(full))


STREAMS = ["stream_call_changes", "stream_technician_positions", "stream_daily_satisfaction",
           "stream_live_kpis", "stream_operations_summary", "stream_segment_refresh"]


def test_a_call_that_moves_to_another_customer(spark, sf001):
    """Both customers are rescored: the one that loses the call and the one that gets it."""
    feed = _feed_dir(spark, sf001, ["service_calls"], 2)
    for table in ("customers", "invoices", "payments", "customer_feedback"):
        os.symlink(f"{sf001}/{table}.parquet", f"{feed}/{table}.parquet")
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    before = {r.customer_id: r for r in feeds.stream_segment_refresh(spark, feed, warehouse=wh).collect()}
    calls = jobs.stage_service_calls(spark, feed).groupBy("customer_id").agg(
        F.count("*").alias("n"), F.max("service_call_id").alias("call")).collect()
    giver = next(r for r in calls if r.n == 2 and r.customer_id in before)
    taker = next(r for r in calls if r.n > 2 and r.customer_id in before)
    # A correction made up for this test: the call belongs to another customer.
    moved = jobs.current_service_calls(spark, feed).filter(F.col("service_call_id") == giver.call) \
        .withColumn("customer_id", F.lit(taker.customer_id)) \
        .withColumn("updated_at", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    moved = spark.createDataFrame(moved.collect(), moved.schema)
    moved.coalesce(1).write.mode("append").parquet(f"{feed}/service_calls.parquet")
    after = {r.customer_id: r for r in feeds.stream_segment_refresh(spark, feed, warehouse=wh).collect()}
    assert after.keys() == before.keys()
    features = {r.customer_id: r for r in jobs.customer_features(spark, feed).collect()}
    for customer in (giver.customer_id, taker.customer_id):
        calls = after[customer].total_service_calls
        assert calls == features[customer].total_service_calls != before[customer].total_service_calls


def test_running_sums_take_back_old_figures(spark):
    """A key's newer event replaces what its old one had added; late and repeated ones add nothing."""
    folder = tempfile.mkdtemp(prefix="coilwise-feed-")
    columns = "kind string, key long, " + ", ".join(f"{n} long" for n in feeds._EVENT)
    event = lambda key, at, day, revenue: ("call", key, at, 0, day, 0, 0, 1, 0, revenue, *[0] * 7)
    batches = [[event(1, 10, 5, 100), event(2, 10, 5, 30), event(1, 10, 5, 100)],
               [event(1, 20, 6, 70), event(2, 5, 9, 999)], [event(3, 1, 6, 1), event(1, 15, 7, 5)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        events = spark.readStream.schema(columns).parquet(f"{folder}/in")
        sums = feeds.keep_daily_sums(spark, events, f"{folder}/out")
    got = {r.day.toordinal() - 719163: (r.calls_completed, r.revenue) for r in sums.collect()}
    assert got == {5: (1, 30), 6: (2, 71)}


def test_neighbouring_keys_share_a_value_of_the_state(spark):
    folder = tempfile.mkdtemp(prefix="coilwise-feed-")
    columns = "kind string, key long, " + ", ".join(f"{n} long" for n in feeds._EVENT)
    rows = spark.range(-1000, 4000).select(
        F.lit("call").alias("kind"), F.col("id").alias("key"), F.lit(1).cast("long").alias("at"),
        *[F.lit(1).cast("long").alias(n) for n in feeds._EVENT[1:]])
    rows.coalesce(1).write.parquet(f"{folder}/in")
    changes = feeds.changed_figures(spark.readStream.schema(columns).parquet(f"{folder}/in"))
    found = []
    query = feeds.run_until_caught_up(
        changes, lambda batch, _: found.extend(batch.groupBy("day").sum("revenue").collect()),
        f"{folder}/checkpoint", mode="update")
    assert [tuple(r) for r in found] == [(1, 5000)]
    held = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
    assert held <= 5000 // feeds.KEYS_TOGETHER + 2


def test_newest_events_of_keys():
    """Later events win, of equally new ones the first stays, and replaced ones are given back."""
    held = np.array([[1, 10, 0, 5], [2, 10, 3, 5]])
    new = np.array([[2, 10, 3, 6], [1, 11, 0, 7], [1, 11, 0, 8], [3, 1, 1, 9], [2, 9, 9, 9]])
    newest, changed, replaced = feeds.newest_events(held, new)
    assert newest.tolist() == [[1, 11, 0, 7], [2, 10, 3, 5], [3, 1, 1, 9]]
    assert changed.tolist() == [[1, 11, 0, 7], [3, 1, 1, 9]]
    assert replaced.tolist() == [[1, 10, 0, 5]]


def test_events_of_neighbouring_keys_are_laid_together():
    """Few values leave a batch, each with its kind's events in the order in which they came."""
    n, width = feeds.KEYS_TOGETHER, len(feeds._EVENT) + 1
    keys = [3, n + 1, 3, -1, 5, 3]
    kinds = ["call", "call", "ping", "call", "call", "call"]
    columns = {"kind": kinds, "key": keys} | {name: list(range(6)) for name in feeds._EVENT}
    made = [row for b in feeds._lay_together([pa.RecordBatch.from_pydict(columns)]) for row in b.to_pylist()]
    got = {(r["kind"], r["keys"]): np.frombuffer(r["events"], np.int64).reshape(-1, width)[:, :2].tolist()
           for r in made}
    assert len(made) == 4 and got == {
        ("call", -1): [[-1, 3]], ("call", 0): [[3, 0], [5, 4], [3, 5]], ("call", 1): [[n + 1, 1]], ("ping", 0): [[3, 2]]}
