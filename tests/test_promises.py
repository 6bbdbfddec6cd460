"""Promised behaviours: schema drift fails, upserts are idempotent, reruns are identical."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.plans import feeds, records
from coilwise.plans.staging import current_service_calls
from coilwise.sources.tables import SchemaMismatch, read_table
from tests.conftest import assert_same_rows, rows_of


def _copy_tables(src: str) -> str:
    dst = tempfile.mkdtemp(prefix="coilwise-raw-")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(dst, name))
    return dst


def test_ingest_fails_on_missing_column_or_changed_type(spark, sf001):
    folder = _copy_tables(sf001)
    eq = spark.read.parquet(f"{sf001}/equipment_types.parquet")
    os.remove(f"{folder}/equipment_types.parquet")
    eq.drop("brand").coalesce(1).write.parquet(f"{folder}/equipment_types.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "equipment_types")
    os.remove(f"{folder}/inventory.parquet")
    inv = spark.read.parquet(f"{sf001}/inventory.parquet")
    inv.withColumn("current_stock", F.col("current_stock").cast("double")).coalesce(1) \
        .write.parquet(f"{folder}/inventory.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "inventory")


def test_upsert_twice_is_the_same_snapshot(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/service_calls.parquet")
    cut = F.to_timestamp_ntz(F.lit("2024-07-01 00:00:00"))
    target = current_service_calls(calls.filter(F.col("updated_at") < cut))
    batch = current_service_calls(calls.filter(F.col("updated_at") >= cut))
    once = feeds.merge_upsert(target, batch, ["service_call_id"])
    twice = feeds.merge_upsert(once, batch, ["service_call_id"])
    assert_same_rows(rows_of(twice), rows_of(once))
    assert_same_rows(rows_of(once), rows_of(current_service_calls(calls)))


def test_refresh_reruns_write_identical_tables(spark, sf001):
    wh = tempfile.mkdtemp(prefix="coilwise-wh-")
    jobs.refresh_marts(spark, sf001, warehouse=wh)
    first = {n: rows_of(spark.read.parquet(f"{wh}/{n}"))
             for n in ("technician_scorecard", "customer_segments", "segment_analysis")}
    jobs.refresh_marts(spark, sf001, warehouse=wh)
    for name, rows in first.items():
        assert_same_rows(rows_of(spark.read.parquet(f"{wh}/{name}")), rows)


def test_appended_batches_accumulate(spark, sf001):
    target = tempfile.mkdtemp(prefix="coilwise-app-") + "/calls"
    one = jobs.append_call_batch(spark, sf001, target=target).count()
    again = jobs.append_call_batch(spark, sf001, target=target)
    calls = spark.read.parquet(target)
    assert calls.count() == calls.select("service_call_id").distinct().count() == 2 * one
    assert again.agg(F.max("new_service_call_id")).first() == calls.agg(F.max("service_call_id")).first()
    assert calls.columns == spark.read.parquet(f"{sf001}/service_calls.parquet").columns


def test_a_second_billing_run_drafts_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="coilwise-raw-")
    for name in ("service_calls", "invoices"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    invoices = f"{folder}/invoices.parquet"
    before = spark.read.parquet(invoices).count()
    drafts = jobs.bill_uninvoiced_calls(spark, folder, target=invoices).count()
    assert drafts > 0 and spark.read.parquet(invoices).count() == before + drafts
    assert jobs.bill_uninvoiced_calls(spark, folder, target=invoices).count() == 0
    # A call that is delivered later (made up for this test) gets the next number.
    calls = spark.read.parquet(f"{folder}/service_calls.parquet")
    done = jobs.stage_service_calls(spark, folder).select("service_call_id").limit(1)
    calls.join(done, "service_call_id", "left_semi").withColumn("service_call_id", F.lit(10**9).cast("long")) \
        .select(*calls.columns).write.mode("append").parquet(f"{folder}/service_calls.parquet")
    late = jobs.bill_uninvoiced_calls(spark, folder, target=invoices).collect()
    assert [r.invoice_number for r in late] == [f"INV-2025-{drafts + 1:04d}"]
    new = spark.read.parquet(invoices).filter(F.col("notes") == records.DRAFT_NOTE)
    assert new.select("invoice_id").distinct().count() == drafts + 1


def test_labels_and_names_lose_white_space_of_any_kind(spark):
    from coilwise.plans import records
    # Made-up customer with tabs and line breaks at the ends.
    people = spark.createDataFrame([(1, "\tAnn B. Lee \n", "1 Main St\nTown\t", "a@example.com", "1")],
                                   "customer_id long, customer_name string, address string, email string, phone string")
    assert records.mailing_addresses(people).first().mailing_label == "Ann B. Lee, 1 Main St, Town"
    got = records.contact_list(people).first()
    assert (got.first_name, got.last_name) == ("Ann", "Lee")
