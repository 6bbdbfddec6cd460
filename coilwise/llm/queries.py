"""Corpus jobs over a folder of tables: each reads whole tables and returns digests or verdicts."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwise.llm import (
    alignment, common_lines, fingerprints, language, licenses, merkle, mixing, near_copies,
    piece_codec, repeats, token_counts, url_rules,
)

TOKEN_LIMIT = 1024


def _documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(*columns)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance to enter a mix that evens out sources, languages and topics."""
    docs = _documents(spark, sf_dir, "doc_id", "text", "lang", "source")
    return mixing.mix_documents(docs).drop("text")


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token count of every document, and whether it is over the limit."""
    docs = _documents(spark, sf_dir, "doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    rows = token_counts.prefix_token_counts(
        docs.withColumn("n_bytes", n_bytes), _tokenizer("byte_bpe_50k.json"))
    return rows.select("doc_id", "n_bytes", F.element_at("prefix_tokens", -1).cast("long").alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    rows = fingerprints.compare_with_edits(_documents(spark, sf_dir, "doc_id", "text"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("own").alias("fingerprint"),
        fingerprints.as_text("edited_print").alias("edited_fingerprint"),
        fingerprints.likeness("own", "edited_print").alias("near_edited"),
        fingerprints.likeness("own", "next_print").alias("near_next"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    rows = piece_codec.encode_pieces(_documents(spark, sf_dir, "doc_id", "text"),
                                     _tokenizer("piece_bpe_32k.model"))
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = _documents(spark, sf_dir, "doc_id", "text", "lang") \
        .withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.train_languages(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    rows = repeats.remove_repeats(_documents(spark, sf_dir, "doc_id", "text"))
    return rows.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       "n_removed", F.col("n_spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the first document of its group."""
    rows = near_copies.near_copy_groups(_documents(spark, sf_dir, "doc_id", "text"), shingle=3, radius=2)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                       F.col("first.id").alias("component_id"))


def find_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or carries."""
    return licenses.scan_licences(_documents(spark, sf_dir, "doc_id", "text")).drop("text")


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark)) \
        .select("page_id", "host", "path", "rule", "verdict")


def prove_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in the Merkle tree of all, with every third one's text altered as a test."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = merkle.dataset_tree(
        _documents(spark, sf_dir, *columns), columns, altered={"text": lowered},
        where=F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0)
    beside = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return rows.select("doc_id", "leaf", "subroot", "root",
                       F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                       F.col("version_root").alias("folded_root"),
                       (F.col("version_root") == F.col("root")).alias("verified"))


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover the same bytes of every document."""
    rows = alignment.align_tokens(_documents(spark, sf_dir, "doc_id", "text"),
                                  _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return rows.select("doc_id", *alignment.FIGURES, F.when(F.col("groups") == "", "")
                       .otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def drop_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more have."""
    rows = common_lines.drop_common_lines(_documents(spark, sf_dir, "doc_id", "text"), at_least=10, min_chars=1)
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
