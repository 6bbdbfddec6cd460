"""Corpus stages: whole documents in, the kept documents with the same columns out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwise.llm import language, mixing, near_copies, piece_codec, repeats
from coilwise.llm.storage import stored


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Keep texts whose language is clear, and fill in a missing language.

    The model learns from the labelled documents at hand. Null texts, texts without
    a letter and ambiguous ones go; without any labelled document all go.
    """
    model = language.train_languages(docs)
    marked = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    kept = language.identify_languages(marked, model).filter(~F.col("ambiguous"))
    return kept.select(*[F.coalesce(F.col("doc.lang"), "lang_pred").alias(c) if c == "lang"
                         else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.keep_first_copies(docs, shingle=3, radius=2)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Cut passages that stand in an earlier document; documents with nothing left go."""
    return repeats.cut_repeats(docs)


def sample_mix(docs: DataFrame) -> DataFrame:
    """Draw the documents of a mix that evens out sources, languages and topics."""
    marked = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang", "source")
    return mixing.mix_documents(marked).filter("sampled").select("doc.*")


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Replace each text by its piece ids: ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``ids``.

    Stored here, so that texts go to the encoder in batches as small as it works on.
    """
    rows = piece_codec.encode_pieces(docs.select("doc_id", "lang", "source", "text"), model_file)
    return stored(rows.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"),
                  piece_codec.ENCODED_BYTES)
