"""Document fingerprints that stay comparable between very unequal texts.

A fingerprint keeps every word shingle whose hash falls below one fixed fraction
of the hash range. Its size follows the text, so fingerprints can be merged by
union, and the share of a short text's hashes that a long one has estimates how
much of the short text the long one contains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
#: High enough that a passage of ten words has several hashes below the limit.
FRACTION = 3 / 4
_LOWEST = -(1 << 63)


def add_fingerprint(df: DataFrame, text: Column, name: str, shingle: int = SHINGLE,
                    fraction: float = FRACTION) -> DataFrame:
    """Add a text's sorted, distinct shingle hashes below ``fraction`` of their range.

    Case does not count and any white space parts words. A text with fewer words
    than a shingle is one shingle, as are null and empty texts. A text too short to
    have a hash below the limit keeps its smallest one, so no fingerprint is empty.
    """
    limit = F.lit(_LOWEST + int(fraction * (1 << 64)))
    words, hashes = f"__{name}_words", f"__{name}_hashes"
    return (df.withColumn(words, F.split(F.lower(F.trim(F.coalesce(text, F.lit("")))), r"\s+"))
            .withColumn(hashes, F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle - 1), F.lit(1))),
                lambda i: F.xxhash64(F.slice(words, i, shingle))))
            .withColumn(name, F.filter(hashes, lambda h: h < limit))
            .withColumn(name, F.when(F.size(name) > 0, F.sort_array(F.array_distinct(name)))
                        .otherwise(F.array(F.array_min(hashes))))
            .drop(words, hashes))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the smaller fingerprint that the other one has, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(fingerprint, F.hex), "")


def with_next(df: DataFrame, id_col: str, columns: dict[str, str], tie: str,
              derive: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add columns of the next row by descending id; the last row's next is the first.

    ``columns`` maps new names to columns. ``derive`` adds columns once the rows are dealt
    out, so that they need not be sent. Rows are dealt into id ranges that end at
    ids found in the table, and each range's first row is also sent to the range
    before it: one exchange, and no task that sees all rows. Rows without an id come
    last and equal ids follow ``tie``.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    df = df.withColumn("__key", F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST)))
    ends = df.agg(F.percentile_approx("__key", [i / parts for i in range(1, parts)], 20 * parts),
                  F.max("__key")).first()
    if ends[1] is None:
        ends = [], 0
    cuts = sorted({*ends[0], ends[1]})
    table = F.array(*[F.lit(c).cast("long") for c in cuts])
    # How many range ends lie below the id, by halving.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    home = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("__cuts", at + step - 1) < F.col("__key"), at + step).otherwise(at))
    place = lambda part, guest, wraps: F.struct(
        part.alias("part"), F.lit(guest).alias("guest"), F.lit(wraps).alias("wraps"))
    places = F.array_compact(F.array(
        place(F.col("__home"), False, False),
        F.when(F.get("__cuts", "__home") == F.col("__key"), place(F.col("__home") + 1, True, False)),
        F.when(F.col("__key") == F.lit(cuts[-1]), place(F.lit(0), True, True))))
    order = Window.partitionBy("__at.part").orderBy("__at.wraps", F.desc("__key"), tie)
    dealt = (df.withColumn("__cuts", table).withColumn("__home", home)
             .withColumn("__at", F.explode(places)).drop("__cuts", "__home").repartition("__at.part"))
    return (derive(dealt).withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
            .filter(~F.col("__at.guest")).drop("__at", "__key"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited version of it, and the next document.

    The edited version ends in the beginning of the next document (by descending
    id) instead of its own last third. Returns ``id_col``, ``n_chars``, ``edited``
    (the text), the fingerprints ``own``, ``edited_print`` and ``next_print``. Null
    texts count as empty; repeated rows stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("tie", F.xxhash64("text")), "id",
                     {"next_text": "text", "next_print": "own"}, "tie",
                     lambda dealt: add_fingerprint(dealt, F.col("text"), "own"))
    third = F.floor(F.length("text") / 3).cast("int")
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third)))
    rows = add_fingerprint(rows.drop("text", "next_text"), F.col("edited"), "edited_print")
    return rows.select(F.col("id").alias(id_col), "n_chars", "edited", "own", "edited_print", "next_print")
