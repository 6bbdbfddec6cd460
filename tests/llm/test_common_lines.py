"""Dropped lines equal those of a plain count; the line index answers exactly."""

from __future__ import annotations

from collections import Counter

import numpy as np

from coilwise.llm import common_lines

SCHEMA = "doc_id long, text string, kept string, common string"


def _plain(texts: list[str | None], at_least: int, min_chars: int) -> list[tuple]:
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or seen[key(x)] < at_least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_equals_a_plain_count(spark):
    texts = [None, "", "\n", "\n \n", "ÄB\näb\nÄb", "x" * 50_000] + [
        f"Header\n{i}\n  menu {i % 7}\t\n{'é' * (i % 3)}\n\x1codd \r\n{'Home ' * (i % 2)}" for i in range(60)]
    texts += ["HEADER\nheader \nown"] * 3
    rows = [(None if i % 11 == 0 else i % 50, t, "old", "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for at_least, min_chars in ((5, 1), (2, 2), (300, 1)):
        got = common_lines.drop_common_lines(df, at_least, min_chars)
        assert got.columns == ["doc_id", "text", "common", "n_lines", "n_dropped", "kept"]
        want = sorted((t or "", *x) for t, x in zip(texts, _plain(texts, at_least, min_chars)))
        assert sorted((r.text or "", r.n_lines, r.n_dropped, r.kept) for r in got.collect()) == want


def test_empty_table(spark):
    assert common_lines.drop_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_is_minimal_and_exact():
    rng = np.random.default_rng(3)
    hashes = np.unique(rng.integers(0, 1 << 64, 20_000, np.uint64))
    counts = rng.integers(1, 40, len(hashes))
    index = common_lines.LineIndex.unpack(common_lines.LineIndex.build(hashes, counts, 10).pack())
    assert sorted(index.places(hashes)) == list(range(len(hashes)))
    assert (index.count(hashes) == np.minimum(counts, 10)).all()
    others = rng.integers(0, 1 << 64, 5_000, np.uint64)
    assert (index.count(others) > 0).mean() < 0.001
