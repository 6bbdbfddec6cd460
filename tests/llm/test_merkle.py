"""The dataset's Merkle tree equals one built in plain Python, also over several blocks and groups."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from coilwise.llm import merkle

SCHEMA = "doc_id long, lang string, text string, path string, size int"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _tree(df):
    return merkle.dataset_tree(df, ["doc_id", "text"], altered={"text": F.upper("text")},
                               where=F.col("doc_id") % 2 == 0)


def test_equals_a_plain_tree_and_proves_every_row(spark):
    # A group of over 8 ** 3 rows needs two jobs' levels, one of a single row none.
    rows = [(i, "en", f"text {i}") for i in range(1300)] + [(i, None, None) for i in range(5000, 5009)] \
        + [(9000, "é", ""), (None, "en", "no id"), (7, "en", "text 7")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(7)
    got = _tree(df).withColumn("proved", merkle.root_from("leaf")) \
        .withColumn("forged", merkle.root_from(F.coalesce("altered_leaf", "leaf"))).collect()
    groups = {g: sorted(((i, _leaf(i, t)) for i, lang, t in rows if lang == g),
                        key=lambda x: (x[0] is not None, x[0] or 0, x[1])) for g in (None, "en", "é")}
    trees = {g: _levels([leaf for _, leaf in own]) for g, own in groups.items()}
    root = _levels([t[-1][0] for t in trees.values()])[-1][0]
    assert sorted((r.doc_id or -1, r.leaf, r.subroot) for r in got) == sorted(
        (i or -1, leaf, trees[g][-1][0]) for g, own in groups.items() for i, leaf in own)
    assert {r.root for r in got} == {r.proved for r in got} == {root}
    assert all(r.forged == r.version_root for r in got)
    altered = {r.doc_id for r in got if r.version_root != root}
    assert altered == {i for i, _, t in rows if i is not None and i % 2 == 0 and t}


@pytest.mark.parametrize("n", [0, 1])
def test_small_tables(spark, n):
    df = spark.createDataFrame([(1, None, None, "", 0)][:n], SCHEMA)
    got = _tree(df).collect()
    assert [(r.leaf, r.root, r.path) for r in got] == [(_leaf(1, None), _leaf(1, None), [])][:n]


def test_a_version_shares_all_nodes_but_the_ancestors():
    top = merkle.grow([_digest(str(i)) for i in range(100)], 3)
    other = merkle.with_leaf(top, 77, 3, _digest("x"))
    assert [a is b for a, b in zip(top.below, other.below)] == [True, False]
    assert [a is b for a, b in zip(top.below[1].below, other.below[1].below)] == [True, False, True, True, True]
    assert other.digest == merkle.climb(_digest("x"), merkle.path_to(top, 77, 3))
