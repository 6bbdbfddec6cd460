"""Operators against brute-force versions on small frames built here."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coilwise.functions import columns as C
from coilwise.operators import ordering, reshape


def test_global_row_number_matches_window(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.randint(0, 5), rnd.choice([None, 1.5, 2.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k int, v double").repartition(7)
    order = [F.col("k").desc(), F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = ordering.global_row_number(df, order, "rn").select("id", "rn").collect()
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_ntile_matches_sql_ntile(spark):
    for n in range(0, 24):
        df = spark.range(n).withColumn("g", F.lit(1))
        want = df.select("id", F.ntile(5).over(Window.orderBy("id")).alias("b")).collect()
        got = ordering.global_ntile(df, [F.col("id").asc()], 5, "b").select("id", "b").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want)), n


def test_exact_median_with_a_hot_group_and_nulls(spark):
    rnd = random.Random(2)
    rows = [(1, rnd.randint(0, 1000)) for _ in range(3000)]  # one key holds most rows
    rows += [(k, rnd.choice([None, rnd.randint(0, 50)])) for k in range(2, 40) for _ in range(k)]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    want = pdf.groupby("k")["v"].median().to_dict()
    got = {r["k"]: r["m"] for r in ordering.exact_median(df, ["k"], "v", "m").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k]), k


def test_half_up_ratio_rounds_halves_away_from_zero(spark):
    cases = [(1, 8, 2, Decimal("0.13")), (-1, 8, 2, Decimal("-0.13")), (5, 2, 0, Decimal("3")),
             (7, 3, 1, Decimal("2.3")), (2, 0, 1, None), (1005, 1000, 2, Decimal("1.01"))]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "a long, b long")
    for (a, b, p, want), row in zip(cases, df.collect()):
        got = df.filter((F.col("a") == a) & (F.col("b") == b)).select(
            C.half_up_ratio("a", "b", p).alias("r")).first()["r"]
        assert got == want, (a, b, p, got)


def test_url_parts_and_slugs(spark):
    # made-up review links
    links = ["android-app://com.example.reviews/biz/hvac-1?xutm_source=app&utm_source=qr",
             "https://reviews.example.test/biz/hvac-2?utm_source=&utm_campaign=x",
             "http://reviews.example.test:8080/biz/hvac-3/write?rating=8&utm_source=sms",
             "reviews.example.test/biz/hvac-4#top", "reviews.example.test?utm_source=mail",
             "reviews.example.test"]
    df = spark.createDataFrame([(u,) for u in links], "u string")
    got = df.select(C.url_host("u"), C.url_path("u"), C.url_parameter("u", "utm_source")).collect()
    assert [tuple(r) for r in got] == [
        ("com.example.reviews", "/com.example.reviews/biz/hvac-1", "app"),
        ("reviews.example.test", "biz/hvac-2", None),
        ("reviews.example.test:8080", "biz/hvac-3/write", "sms"),
        ("reviews.example.test", "biz/hvac-4#top", None),
        ("reviews.example.test", "", "mail"),
        ("reviews.example.test", "reviews.example.test", None)]
    names = spark.createDataFrame([("Ductless Mini-Split",), ("3 Ton  Unit!",), (None,)], "s string")
    assert [r[0] for r in names.select(C.slugify("s")).collect()] == [
        "ductless_mini_split", "_3_ton_unit", ""]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (99.99,), (100.0,), (1999.99,), (2000.0,)], "v double")
    assert [r[0] for r in df.select(C.width_bucket("v", 0, 2000, 20)).collect()] == [0, 1, 1, 2, 20, 21]


def test_reshape_pivot_unpivot_union(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], "k long, t string")
    wide = {r["k"]: (r["x"], r["y"]) for r in
            reshape.pivot_values(df, ["k"], "t", ["x", "y"]).collect()}
    assert wide == {1: (1, 1), 2: (1, 0)}
    w = spark.createDataFrame([(1, 5, None)], "id long, a int, b int")
    long = reshape.unpivot_columns(w, ["id"]).collect()
    assert sorted((r["field_name"], r["value"]) for r in long) == [("a", "5"), ("b", None)]
    u = reshape.union_tables({"one": w.select("id", "a"), "two": w.select("id", "b")}, "src")
    assert u.columns == ["id", "a", "b", "src"] and u.count() == 2
    blank = spark.createDataFrame([("", " ", None)], "a string, b string, c string")
    assert tuple(reshape.blank_strings_to_null(blank).first()) == (None, " ", None)


def test_rank_columns_equal_plain_windows(spark):
    rnd = random.Random(4)
    df = spark.createDataFrame([(i, rnd.choice([None, 1.0, 2.0, 3.0]), rnd.random()) for i in range(300)],
                               "id long, a double, b double")
    ranks = {"ra": [F.col("a").desc_nulls_last(), F.col("id").asc()],
             "rb": [F.col("b").asc(), F.col("id").asc()]}
    plain = df.select("id", *[F.row_number().over(Window.orderBy(*o)).alias(n) for n, o in ranks.items()]).collect()
    big = ordering.rank_columns(df, ranks).select("id", "ra", "rb").collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, big))
    assert sorted(r["ra"] for r in big) == list(range(1, 301))
