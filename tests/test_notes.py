"""Technician-note jobs: brute-force similarity, extraction rules and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.plans import notes


def test_similar_notes_equals_brute_force(spark, sf01):
    got = jobs.similar_notes(spark, sf01).collect()
    rows = notes.note_rows(spark.read.parquet(sf01 + "/service_calls.parquet")).collect()
    bags = {r["service_call_id"]: Counter(re.findall(r"[^\W\d_]+", r["note"].lower())) for r in rows}
    queries = [r["service_call_id"] for r in rows if str(r["service_date"]) == "2024-12-20"]

    def cos(a, b):
        dot = sum(v * b.get(k, 0) for k, v in a.items())
        return dot / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))

    want = []
    for q in queries:
        sims = sorted(((cos(bags[q], bags[c]), c) for c in bags if c != q), key=lambda x: (-x[0], x[1]))
        kept = [(s, c) for s, c in sims if s > 0.8][:10]
        want += [(q, c, i + 1) for i, (s, c) in enumerate(kept)]
    assert sorted((r["query_call_id"], r["match_call_id"], r["rank"]) for r in got) == sorted(want)


def test_similar_notes_among_many_copies(spark):
    # made-up notes: two texts with many copies each, one reordered, one unlike, one without words
    texts = (["coil leak fixed today"] * 9 + ["coil leak fixed today again"] * 7
             + ["Today fixed: leak, coil"] * 2 + ["fan belt replaced", "123", "fan"])
    rows = [(i * 7 % 23, dt.date(2024, 12, 20 if i % 3 else 19), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "service_call_id long, service_date date, note string")
    got = notes.similar_notes(df, "2024-12-20", threshold=0.8, k=4).collect()
    bags = {i: Counter(re.findall(r"[^\W\d_]+", t.lower())) for i, _, t in rows}

    def cos(a, b):
        norms = math.sqrt(sum(v * v for v in a.values())) * math.sqrt(sum(v * v for v in b.values()))
        return sum(v * b[k] for k, v in a.items()) / norms if norms else 0.0

    want = []
    for q, day, _ in rows:
        sims = sorted((-cos(bags[q], bags[c]), c) for c in bags if c != q)
        want += [(q, c, rank) for rank, (s, c) in enumerate(sims[:4], 1)
                 if -s > 0.8 and day.day == 20]
    assert sorted((r["query_call_id"], r["match_call_id"], r["rank"]) for r in got) == sorted(want)


def test_only_the_best_matches_of_a_part_leave_it(monkeypatch):
    """Common and rare words, a few vectors at a time, give the same matches as whole products."""
    monkeypatch.setattr(notes, "PRODUCTS", 70)
    rnd = np.random.default_rng(3)
    counts = rnd.poisson([2.0] * 4 + [0.05] * 30, (90, 34))
    counts[:, 0] += 1
    ids = np.concatenate([np.arange(100, 110), rnd.permutation(80)])
    row, word = np.nonzero(counts)
    got = list(zip(*[x.tolist() for x in notes._best_pairs(ids, row, word, counts[row, word], 10, 0.7, 3)]))
    norm = np.sqrt((counts ** 2).sum(axis=1))
    cosine = counts @ counts.T / (norm[:, None] * norm)
    want = []
    for i in range(10):
        near = sorted((-cosine[i, j], ids[j]) for j in range(10, 90) if cosine[i, j] > 0.7)
        want += [(ids[i], j, -c) for c, j in near[:3]]
    assert len(want) == 30 and [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_summary_picks_the_rarest_sentences_in_order(spark):
    # made-up notes
    rows = [(1, "Arrived on site. Compressor seized! Arrived on site. Capacitor burnt."),
            (2, "Arrived on site."), (3, "  Arrived on site.   42. "), (4, "...")]
    df = spark.createDataFrame(rows, "service_call_id long, note string")
    got = {r[0]: r[1] for r in notes.summarize_notes(df, n=2).collect()}
    assert got == {1: "Compressor seized! Capacitor burnt.", 2: "Arrived on site.",
                   3: "Arrived on site. 42.", 4: "..."}


def test_extract_and_sentiment_on_made_up_notes(spark):
    # made-up technician notes
    df = spark.createDataFrame([
        (1, "Replaced  CAPACITOR; thermostat ok.\nGas smell checked, customer pleased & happy"),
        (2, "Refrigerant\tleak at coil, customer upset and ANGRY, late arrival"),
        (3, "Routine visit, nothing found"),
    ], "service_call_id long, note string")
    got = {r["service_call_id"]: r for r in notes.extract_note_fields(df).collect()}
    assert got[1]["primary_issue"] == "capacitor"
    assert got[1]["parts_mentioned"] == ["capacitor", "thermostat"]
    assert got[1]["safety_concern"] is True
    assert got[2]["primary_issue"] == "refrigerant leak" and got[2]["parts_mentioned"] == ["coil"]
    assert got[3]["primary_issue"] is None and got[3]["parts_mentioned"] == []
    s = {r["service_call_id"]: r for r in notes.note_sentiment(df).collect()}
    assert (s[1]["positive_hits"], s[1]["negative_hits"], s[1]["sentiment_score"]) == (2, 0, 1.0)
    assert (s[2]["positive_hits"], s[2]["negative_hits"], s[2]["sentiment_score"]) == (0, 3, -1.0)
    assert s[3]["sentiment_score"] is None


def test_classifier_beats_majority_label(spark, sf01):
    rows = notes.note_rows(spark.read.parquet(sf01 + "/service_calls.parquet"))
    labels, accuracy, baseline = notes.classify_notes(rows, seed=7)
    assert accuracy > baseline
    assert labels.count() == rows.count()
    assert {r[0] for r in labels.select("predicted_complexity").distinct().collect()} <= set(
        notes.COMPLEXITY_LABELS)
    again, _, _ = notes.classify_notes(rows.orderBy(F.rand(3)), seed=7)
    a = {r[0]: r[1] for r in labels.select("service_call_id", "predicted_complexity").collect()}
    b = {r[0]: r[1] for r in again.select("service_call_id", "predicted_complexity").collect()}
    assert a == b


def test_embeddings_are_unit_length(spark, sf001):
    emb = jobs.embed_notes(spark, sf001, dims=64).collect()
    assert {len(r["embedding"]) for r in emb} == {64}
    assert all(abs(math.sqrt(sum(x * x for x in r["embedding"])) - 1) < 1e-9
               for r in emb if any(r["embedding"]))


def test_embedding_reads_the_notes_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up notes.
    rows = [(i, f"Frozen coil {i}, replaced the capacitor") for i in range(20)]
    df = spark.createDataFrame(rows, "service_call_id long, note string")
    got = notes.embed_notes(df.mapInArrow(counted, df.schema), dims=16).collect()
    assert sorted(r["entity_key"] for r in got) == sorted([*map(str, range(20)), "frozen"])
    assert read.value == 20


def test_summaries_use_sentences_of_their_note(spark, sf01):
    rows = notes.note_rows(spark.read.parquet(sf01 + "/service_calls.parquet"))
    summary = {r[0]: r[1] for r in notes.summarize_notes(rows, n=2).collect()}
    texts = {r[0]: r[1] for r in rows.select("service_call_id", "note").collect()}
    assert set(summary) <= set(texts)
    for cid, text in list(summary.items())[:500]:
        parts = re.split(r"(?<=[.!?])\s+", text.strip())
        source = [s for s in re.split(r"(?<=[.!?])\s+", texts[cid].strip()) if s.strip()]
        assert len(parts) <= 2 or len(source) >= len(parts)
        assert all(p in texts[cid] for p in parts)


def test_sample_is_fixed_size_unique_and_order_free(spark, sf01):
    a = jobs.sample_calls(spark, sf01, n=300, seed=7)
    calls = spark.read.parquet(sf01 + "/service_calls.parquet")
    ids = [r[0] for r in a.select("service_call_id").collect()]
    assert len(ids) == 300 == len(set(ids))
    from coilwise.plans import feeds
    shuffled = feeds.sample_calls(calls.orderBy(F.rand(9)).repartition(5), n=300, seed=7)
    assert sorted(ids) == sorted(r[0] for r in shuffled.select("service_call_id").collect())
    other = {r[0] for r in jobs.sample_calls(spark, sf01, n=300, seed=8).collect()}
    assert other != set(ids)


def test_summaries_never_broadcast_the_terms_of_all_notes(spark, sf001):
    summaries = notes.summarize_notes(notes.note_rows(spark.read.parquet(sf001 + "/service_calls.parquet")))
    assert "BuildLeft" not in summaries._jdf.queryExecution().executedPlan().toString()
