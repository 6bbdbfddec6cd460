"""Columns of the input that are called like an operator's own ones come out as they went in."""

from __future__ import annotations

from coilwise.llm import repeats

PASSAGE = "This passage is longer than fifty bytes and stands in several documents."


def test_cut_repeats_keeps_clashing_columns_and_drops_blank_leftovers(spark):
    rows = [(1, PASSAGE, 10, "a", "x"), (2, f"\n{PASSAGE}\t\n", 20, "b", "y"), (3, f"own {PASSAGE}", 30, "c", "z"),
            (4, " \n", 2, "d", None), (5, None, None, "e", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string, n_spans string")
    got = repeats.cut_repeats(df)
    assert got.columns == df.columns
    # The second document has only line breaks left; the fourth came without any word.
    assert sorted(map(tuple, got.collect())) == [rows[0], (3, "own ", 4, "c", "z"), *rows[3:]]
