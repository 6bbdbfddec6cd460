"""Building blocks, SQL functions, CSV round trips and record derivations."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.functions import sql_functions
from coilwise.operators import  reshape
from coilwise.sources import sinks
from coilwise.sources.csv import load_typed_csv
from tests.conftest import assert_same_rows, rows_of


def test_sql_functions(spark):
    sql_functions.register_sql_functions(spark)
    row = spark.sql("SELECT safe_divide(1, 0) AS a, round(haversine_miles(0, 0, 0, 1), 3) AS b, "
                    "month_boundaries(DATE'2024-01-31', DATE'2024-02-01') AS c, "
                    "url_host('https://x.example:81/p?q=1') AS d, slugify('Heat Pump-2') AS e").first()
    assert row["a"] is None and row["b"] == 69.132 and row["c"] == 1
    assert row["d"] == "x.example:81" and row["e"] == "heat_pump_2"
    pairs = spark.createDataFrame([(1, 2, 0.9, 1), (1, 3, 0.85, 2)],
                                  "query_call_id long, match_call_id long, similarity double, rank int")
    pairs.createOrReplaceTempView("scored_pairs")
    name = sql_functions.register_similar_notes_function(spark, "scored_pairs")
    assert spark.sql(f"SELECT * FROM {name}()").count() == 2
    assert spark.sql(f"SELECT * FROM {name}(0.88)").count() == 1


def test_scorecard_csv_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="coilwise-csv-")
    out = jobs.export_scorecard_csv(spark, sf001, path=os.path.join(folder, "card")).first()
    card = jobs.technician_scorecard(spark, sf001, warehouse=folder + "/wh")
    back = load_typed_csv(spark, out["path"], card.schema)
    assert out["row_count"] == card.count()
    assert_same_rows(rows_of(back), rows_of(card))


def test_typed_csv_reads_integers_written_as_decimals(spark):
    folder = tempfile.mkdtemp(prefix="coilwise-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        # made-up rows: an id written as 3.0, an empty field and a quoted line break
        fh.write('id,name,amount\n3.0,"two\nlines",1.50\n,,\n')
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL("id bigint, name string, amount decimal(10,2)")
    rows = load_typed_csv(spark, path, schema).collect()
    assert rows[0]["id"] == 3 and rows[0]["name"] == "two\nlines" and rows[0]["amount"] == Decimal("1.50")
    assert rows[1]["id"] is None and rows[1]["amount"] is None


def test_derivations(spark, sf01, odd):
    costs = jobs.cost_calls(spark, sf01)
    bad = costs.filter(F.col("computed_total_cost") != F.col("computed_labor_cost")
                       + F.coalesce("parts_cost", F.lit(0))).count()
    assert bad == 0
    settle = jobs.expected_settlements(spark, sf01)
    assert settle.filter((F.col("status") == "Paid")
                         & (F.col("expected_amount") != F.col("total_amount"))).count() == 0
    records = jobs.job_records(spark, odd)
    kinds = {r[0]: r[1] for r in records.groupBy("record_type").count().collect()}
    assert kinds["appointment"] == kinds["work_order"]
    assert records.select("record_type", "record_number").distinct().count() == records.count()
    sinks.append_batch(records.limit(3), tempfile.mkdtemp(prefix="coilwise-app-") + "/t")


def test_recommended_settings_scale_with_input():
    from coilwise.session import recommended_settings

    small = recommended_settings(10 << 20, 8)
    big = recommended_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
