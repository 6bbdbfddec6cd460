"""Results written by hand for cases where rounding, gaps or size once changed them."""

from __future__ import annotations

import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.plans import records, service
from coilwise.sources.tables import table_row_counts


def test_simple_score_of_a_very_busy_technician(spark):
    # Ten million visits: products of the counts no longer fit 64-bit integers.
    visits = spark.range(10_000_000).select(
        F.lit(1).cast("long").alias("technician_id"), F.lit(8).alias("overall_satisfaction"),
        F.lit(Decimal("2.00")).alias("duration_hours"), F.lit(Decimal("100.00")).alias("cost_per_hour"),
        (F.col("id") % 2 == 0).alias("would_recommend"))
    people = spark.createDataFrame([(1, "Ann Lee")], "technician_id long, technician_name string")
    row = service.technician_simple_score(people, visits).first()
    assert row.simple_score == Decimal("7.0") and row.recommendation_rate == Decimal("50.0")


def test_every_completed_call_is_costed_and_recorded(spark, sf001):
    calls = jobs.current_service_calls(spark, sf001)
    done = calls.filter(F.lower(F.trim("status")) == "completed")
    costs = jobs.cost_calls(spark, sf001)
    assert costs.count() == done.count()
    urgent = done.filter(F.lower(F.trim("service_type")) == "emergency").count()
    got = jobs.job_records(spark, sf001).filter("record_type = 'incident'").count()
    assert got == urgent
    one = calls.limit(1).withColumns({"status": F.lit("Completed"), "technician_id": F.lit(-1).cast("long")})
    row = records.cost_calls(one, spark.read.parquet(f"{sf001}/technicians.parquet")).first()
    assert row.computed_labor_cost is None and row.computed_total_cost is None and row.labor_differs is None


def test_absent_tables_have_no_row_count(spark, sf001, tmp_path):
    shutil.copy(f"{sf001}/customers.parquet", tmp_path)
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        assert [r.table_name for r in table_row_counts(spark, folder).collect()] == ["customers"]


def test_a_failed_refresh_keeps_the_published_marts(spark, sf001, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    jobs.refresh_marts(spark, sf001, warehouse=warehouse)
    before = sorted(p.name for p in Path(warehouse, "customer_segments").iterdir())
    assert spark.table("staged_service_calls").count() > 0
    raw = tmp_path / "raw"
    raw.mkdir()
    for table in Path(sf001).glob("*.parquet"):
        if table.name != "customers.parquet":
            (raw / table.name).symlink_to(table)
    # A made-up customer type that no test accepts.
    spark.read.parquet(f"{sf001}/customers.parquet").withColumn("customer_type", F.lit("industrial")) \
        .write.parquet(str(raw / "customers.parquet"))
    with pytest.raises(ValueError, match="customer_type"):
        jobs.refresh_marts(spark, str(raw), warehouse=warehouse)
    assert sorted(p.name for p in Path(warehouse, "customer_segments").iterdir()) == before
