"""Operators on pairs of texts, against brute force over small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash

from coilwise.llm import fingerprints, near_copies, repeats

SCHEMA = "doc_id long, text string, note string"


def made_up_texts(seed: int = 3) -> list[tuple]:
    """Random texts with shared passages, copies, repeated rows, nulls and non-ASCII letters."""
    draw = random.Random(seed)
    words = [draw.choice("abcdéfgß") * draw.randint(1, 3) + str(draw.randint(0, 40)) for _ in range(200)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [text(20) for _ in range(4)]
    rows = [(i, text(draw.randint(1, 30)) + draw.choice(shared) + text(draw.randint(0, 20)), "x") for i in range(60)]
    rows += [(100, rows[3][1], "x"), (3, rows[3][1], "x"), (3, rows[5][1], "x"), (101, None, "x"), (102, "", "x"),
             (103, "ab" * 200, "x"), (104, "ab" * 90, "x"), (None, rows[7][1], "x")]
    draw.shuffle(rows)
    return rows


def test_cut_passages_equal_brute_force(spark):
    rows = made_up_texts()
    last = 1 << 62
    first: dict[bytes, int] = {}
    order = lambda r: last if r[0] is None else r[0]
    for r in rows:
        data = (r[1] or "").encode()
        for i in range(len(data) - 49):
            s = data[i:i + 50]
            first[s] = min(first.get(s, last), order(r))

    def left(r):
        data = (r[1] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < order(r):
                gone[i:i + 50] = b"\1" * 50
        return bytes(b for b, g in zip(data, gone) if not g)

    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda x: (str(x[0]), x[1] or "", x[2])
    assert sorted(((r.doc_id, r.text, bytes(r.kept)) for r in got), key=key) \
        == sorted(((r[0], r[1], left(r)) for r in rows), key=key)
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_task_holds_the_runs_of_two_parts(spark, monkeypatch):
    compare = repeats._compare_runs

    def alone(batches):
        batches = list(batches)
        assert len({part for batch in batches for part in batch.column(0).to_pylist()}) <= 1
        return compare(batches)

    monkeypatch.setattr(repeats, "_compare_runs", alone)
    rows = made_up_texts()
    assert repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)


def test_the_array_family_keeps_few_levels_and_finds_late_smaller_documents():

    index, found = repeats.SuffixArrays(), 0
    for doc in reversed(range(64)):  # each batch holds a smaller document with the same ten suffixes
        n = np.arange(10)
        found += len(index.add({"head": n.astype(np.uint64), "digest": n.astype(np.uint64),
                                "start": n.astype(np.uint32), "run": np.ones(10, np.uint8),
                                "doc": np.full(10, doc), "print": np.zeros(10, np.int32)})["doc"])
    assert found == 630 and len(index.levels) <= 8


def test_near_copies_equal_brute_force(spark):
    rows = made_up_texts()
    prints = [near_copies.simhash(r[1], 3) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
                for g in group}
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.simhash, str(r["first"].id)) for r in got) \
        == sorted((str(r[0]), p, str(smallest[g])) for r, p, g in zip(rows, prints, group))
    kept = near_copies.keep_first_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "note"] and kept.count() == len(set(group))


def test_simhash_takes_the_majority_of_each_bit():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert near_copies.simhash("A  b\nc D", 3) & (1 << 64) - 1 == hashes[0] & hashes[1]
    assert near_copies.simhash(None, 3) == near_copies.simhash(" ", 3) == 0


def test_every_close_pair_meets_in_crowded_buckets(spark):
    # Made up: 600 fingerprints that differ in a few low bits share most masked values.
    prints = sorted({(1 << 40) + (i * 37 & 0xFFF) for i in range(600)})
    want = {(a, b) for i, b in enumerate(prints) for a in prints[:i] if (a ^ b).bit_count() <= 2}
    got = near_copies.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), 2).collect()
    assert {(r.a, r.b) for r in got} == want and len(got) == len(want)


def test_fingerprints_and_next_documents(spark):
    rows = [(i, f"{i} " * 9, "x") for i in range(50)] + [(None, None, "x")]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[12].edited == ("12 " * 9)[:18] + ("11 " * 9)[:9]
    assert got[0].edited == ("0 " * 9)[:12]  # the next document is the one without an id
    assert got[None].edited == "" and len(got) == 51
    same = fingerprints.compare_with_edits(spark.createDataFrame([(1, "a b", "x"), (2, "A  b", "x")], SCHEMA)).collect()
    assert same[0].own == same[1].own
    assert fingerprints.compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_contain_their_short_passages(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(10**6)}" for _ in range(500)]
        at, size = rng.randrange(400), 10 + i % 21
        rows.append((" ".join(words), " ".join(words[at:at + size])))
    docs = spark.createDataFrame(rows, "whole string, passage string")
    for name in ("whole", "passage"):
        docs = fingerprints.add_fingerprint(docs, docs[name], f"{name}_print")
    got = [r[0] for r in docs.select(fingerprints.likeness("whole_print", "passage_print")).collect()]
    assert sum(x == 1 for x in got) >= 0.99 * len(got)


def test_spans_of_many_texts_are_cut_together():
    """Overlapping and touching spans are one run, and texts side by side don't mix."""
    texts = ["a" * 60 + "b" * 60, None, "", "c" * 50, "é" * 40]
    spans = [[(10, 1), (0, 11), (60, 2)], None, None, [(0, 1)], [(1, 1)]]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("run", pa.int32())]))
    rows = pa.array([s and [{"start": a, "run": n} for a, n in s] for s in spans], kind)
    for whole, last in ((False, (b"\xc3" + ("é" * 40).encode()[51:], 50, 1)), (True, ("é".encode() * 14, 52, 1))):
        got = list(zip(*[c.to_pylist() for c in repeats._cut(pa.array(texts), rows, whole)]))
        assert got == [(b"b" * 9, 111, 1), (b"", 0, 0), (b"", 0, 0), (b"", 50, 1), last]
