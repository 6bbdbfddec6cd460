"""Operators that look at one text at a time, against the libraries and plain versions."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coilwise.llm import language, licenses, mixing, piece_codec, token_counts, url_rules

# Fragments made up to hit splits, merges, special tokens and odd white space.
PARTS = ["'re", "'r", "'s", " ", "  ", "\n", "\t", "a", "the", " the", "ing", "é", "ß", "日本", "🎉", "▁", "1", "23",
         "!", "...", "<|endoftext|>", "<|endof", "don't", "\xa0", "x" * 50, "\x00", "<s>"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=9).map("".join)
ODD = [(1, None, None), (2, "", "en"), (3, " \n ", None), (3, " \n ", None), (None, "one word", "en"),
       (4, "long " * 30_000, "en"), (5, "12 34 !!", "xx")]


@cache
def counter() -> token_counts.PrefixCounter:
    return token_counts.PrefixCounter(open(tokenizer("byte_bpe_50k.json")).read())


@cache
def codec() -> piece_codec.PieceCodec:
    return piece_codec.PieceCodec(open(tokenizer("piece_bpe_32k.model"), "rb").read())


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, blanks, repeated rows, a long text and extra columns with clashing names."""
    rows = [(*r, "kept", 7) for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, N_Tokens int")


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_every_prefix_has_the_librarys_token_count(text):
    size = lambda t: len(counter().library.encode(t, add_special_tokens=False).ids)
    assert counter().counts(text).tolist() == [size(text[:i]) for i in range(len(text) + 1)]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_pieces_are_the_librarys(text):
    assert codec().encode([text])[0].tolist() == codec().library.encode(text, add_eos=True)


def test_budget_questions_are_answered_from_stored_counts(spark, odd_docs):
    rows = token_counts.prefix_token_counts(odd_docs, tokenizer("byte_bpe_50k.json"))
    got = rows.select("doc_id", token_counts.tokens_of_prefix(3).alias("n"),
                      token_counts.longest_prefix_within(10).alias("fits")).collect()
    assert len(got) == len(ODD)
    by_id = {r.doc_id: (r.n, r.fits) for r in got}
    assert by_id[1] == (0, 0) and by_id[2] == (0, 0)
    assert by_id[4][1] == len(" ".join(["long"] * 10))  # a space at the end would be one token more


def test_encoding_odd_rows_round_trips(odd_docs):
    got = piece_codec.encode_pieces(odd_docs, tokenizer("piece_bpe_32k.model")).collect()
    assert [r.decoded for r in got] == [r.text or "" for r in got]
    assert all(r.ids[-1] == 2 for r in got)


def test_held_out_languages_are_told_apart(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("out", language.held_out(F.col("doc_id")))
    model = language.train_languages(docs.filter("not out"))
    got = language.identify_languages(docs.filter("out"), model).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)


def test_language_of_odd_rows_and_empty_tables(odd_docs):
    assert language.train_languages(odd_docs.limit(0)).predict(["text"]) == (["und"], [0.0], [True])
    model = language.train_languages(odd_docs)
    got = language.identify_languages(odd_docs, model).collect()
    assert {r.lang_pred for r in got if not (r.text or "").strip() or r.doc_id == 5} == {"und"}


def test_codewords_differ_widely():
    for n in (2, 4, 6, 9, 40):
        code = language.codewords(n)
        apart = min((a != b).sum() for i, a in enumerate(code) for b in code[:i])
        assert len(code) == n and apart >= code.shape[1] // 3


def test_licences_names_passages_and_places(spark):
    texts = [None, "", "x. Released under the MIT License. MIT-license", "Licensed under CC BY-NC 4.0.",
             "the GNU, general PUBLIC license, version 3", "apache licenses", "cc  by\ncc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licences(docs).collect()}
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (2, 4, 6, "mit")
    assert got[3].labels == "cc-by,cc-by-nc" and got[4].base_labels == "gpl"
    assert got[5].n_base == 0 and got[5].first_word is None and got[6].n_base == 2
    assert got[0].n_words == got[1].n_words == 0
    assert licenses.scan_licences(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["http://A.example.org/es/1", "https://example.org/en/12?x", "http://x.com/de", "http://x.com/de/",
            "http://org", "http://notorg/", "no scheme", None, None, "http://x.org/es/a"]
    want = ["example.org/es/", "example.org/en/1", None, "com/de/", None, None, None, None, None, "org/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = sorted(url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect(), key=lambda r: r.page_id)
    assert [r.rule for r in got] == want
    assert [r.verdict for r in got][:4] == ["block", "block", "allow", "block"]
    assert (got[0].host, got[0].path, got[7].host, got[7].path) == ("a.example.org", "/es/1", "", "")


def test_raking_meets_all_targets():
    tokens = np.array([[[4.0, 1], [2, 3]], [[5, 5], [1, 9]]])
    targets = [np.array([0.5, 0.5]), np.array([0.3, 0.7]), np.array([0.6, 0.4])]
    weights, gap = mixing.rake(tokens, targets)
    assert gap < 1e-9
    for axis, target in enumerate(targets):
        assert np.allclose(weights.sum(axis=tuple(a for a in range(3) if a != axis)), target)


def test_the_sample_meets_given_targets(spark, sf01, odd_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = mixing.mix_documents(docs, targets={"lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}).collect()
    expected = {}
    for r in got:
        expected[r.lang] = expected.get(r.lang, 0) + r.n_tokens * r.probability
    total = sum(expected.values())
    assert abs(expected["en"] / total - 0.4) < 1e-3 and abs(expected["es"] / total - 0.2) < 1e-3
    assert all(0 <= r.probability <= 1 for r in got) and any(r.sampled for r in got)
    assert mixing.mix_documents(odd_docs).count() == len(ODD)
    assert mixing.mix_documents(odd_docs.limit(0)).count() == 0


def test_a_tiny_class_does_not_shrink_the_sample(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang", "source")
    # Made-up documents: one of a new source, one without a language.
    tiny = spark.createDataFrame([(-1, "word " * 100, "en", "tiny"), (-2, "word " * 20, None, "src1")], docs.schema)
    got = {r.doc_id: r for r in mixing.mix_documents(docs.union(tiny)).collect()}
    drawn = sum(r.n_tokens * r.probability for r in got.values()) / sum(r.n_tokens for r in got.values())
    assert abs(drawn - mixing.SAMPLE_SHARE) < 0.01
    assert got[-1].probability == got[-2].probability == 1


def test_raking_keeps_scarce_values_whole():
    tokens = np.array([[0.001, 0.0], [0.499, 0.5]])
    goals = [mixing.fill(tokens.sum(axis=1), np.array([0.3, 0.7]), 0.5), np.array([0.3, 0.2])]
    assert np.allclose(goals[0], [0.001, 0.499])
    weights, gap = mixing.rake(tokens, goals, tokens)
    assert gap < 1e-9 and (weights <= tokens).all() and np.allclose(weights, [[0.001, 0], [0.299, 0.2]])


def test_small_sources_have_marginals_of_their_own(spark):
    rows = [("hot", lang, f"t{t}", 40_000 + 9_000 * t) for lang in ("en", None) for t in range(3)] \
        + [(f"s{i}", lang, f"t{i % 3}", 10 + 10 * i) for i in range(40) for lang in ("en", None)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens long")
    columns, aims = ["source", "lang", "topic"], {"source": {"hot": 0.918, "s39": 0.002, "s38": 0.08}}
    mixes = [mixing.fit_mix(cells, columns, sample_share=0.3, driver_cells=n) for n in (1 << 18, 0)]
    local, spread = ({tuple(r[:3]): r.probability for r in m.chances.collect()} for m in mixes)
    assert len(local) == len(spread) == len(rows) and abs(mixes[0].gap - mixes[1].gap) < 1e-3
    assert max(abs(local[k] - spread[k]) for k in local) < 0.01
    for n in (1 << 18, 0):
        mix = mixing.fit_mix(cells, columns[:1], aims, sample_share=0.05, driver_cells=n)
        got = {r[0]: r.probability for r in mix.chances.collect()}
        assert got["s0"] == 0 and 0 < got["s39"] < 1 and got["s38"] == 1
        assert abs(got["s39"] * 800 / (0.05 * sum(r[3] for r in rows)) - 0.002) < 1e-4


def test_a_rare_language_is_learned(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    spanish = docs.filter("lang = 'es'").orderBy("doc_id")
    few, others = spanish.limit(4), docs.filter("lang != 'es'")
    common = others.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(6)))).drop("copy")
    model = language.train_languages(common.union(few))  # under 0.1 % of the rows
    got = language.identify_languages(spanish.offset(4), model).select("lang_pred").collect()
    assert sum(r.lang_pred == "es" for r in got) >= 0.95 * len(got)


def test_many_languages_share_a_bounded_model(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("text", "lang").limit(300)
    # Made-up labels with made-up words, besides the real ones.
    made = spark.range(40).select(F.repeat(F.concat(F.lit(" "), F.translate(F.sha2(F.col("id").cast("string"), 256),
                                  "0123456789", "ghijklmnop")), 20).alias("text"), F.concat(F.lit("x"), "id").alias("lang"))
    model = language.train_languages(docs.union(made), most=1 << 20)
    assert len(model.languages) == 44 and model.weights.size <= 1 << 20
    got = language.identify_languages(docs.union(made), model).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)


def test_texts_without_spaces_have_their_weight(spark):
    docs = spark.createDataFrame([(1, "\u6587" * 2000), (2, "word " * 1200), (3, None), (4, "")],
                                 "doc_id long, text string")
    assert [r.n_tokens for r in mixing.add_cells(docs).orderBy("doc_id").collect()] == [1500, 1500, 0, 0]
