"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The cells' token weights
are scaled to one set of target shares after the other, again and again, until all
three sets hold at once. Each document is then drawn with its cell's weight over
the tokens that the cell has, so the sample meets the targets with as little change
to the corpus as possible. Scarce values do not limit the sample: what has less text
than its share asks for is kept whole, and the others make up the rest.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Exponent that draws shares together: 1 leaves the corpus as it is, 0 makes all equal.
TEMPER = 0.7
#: Largest table of cells, empty ones included, that is raked on the driver and broadcast.
DRIVER_CELLS = 1 << 18
TOPIC_BITS = 3
#: Usual length of a token in subword vocabularies.
BYTES_PER_TOKEN = 4
#: Part of the corpus's tokens that a sample has unless told otherwise.
SAMPLE_SHARE = 0.5


def add_cells(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``topic`` (``t0`` to ``t7``).

    A token stands for four bytes of UTF-8, so texts without spaces get their weight too.
    The topic says on which side of three random planes a text's long words lie: texts
    that share their rarer vocabulary share their topic. No model is needed, and every
    document is placed on its own.
    """
    words = F.filter(F.split(F.coalesce(text_col, F.lit("")), r"\s+"), lambda w: w != "")
    side = lambda b: F.when(2 * F.size(F.filter("__hashes", lambda h: h.bitwiseAND(F.lit(1 << b)) != 0))
                            > F.size("__hashes"), 1 << b).otherwise(0)
    return docs.withColumn("__words", words) \
        .withColumn("__hashes", F.transform(F.filter("__words", lambda w: F.length(w) > 6),
                                            lambda w: F.xxhash64(F.lower(w)))) \
        .withColumn("n_tokens", F.ceil(F.octet_length(F.coalesce(text_col, F.lit(""))) / BYTES_PER_TOKEN)) \
        .withColumn("topic", F.concat(F.lit("t"), reduce(Column.__add__, map(side, range(TOPIC_BITS)))
                                      .cast("string"))).drop("__words", "__hashes")


def fill_level(parts: Callable[[float], tuple[float, float]], size: float) -> float:
    """How much of ``size`` an aim of 1 gets if no value takes more than it has.

    ``parts`` gives, for a level, what the values that are short at it have, and the
    sum of the other values' aims. What scarce values cannot take goes to the others.
    """
    level = 0.0
    while True:
        held, rest = parts(level)
        higher = (size - held) / rest if rest > 0 else level
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def fill(have: np.ndarray, aim: np.ndarray, size: float) -> np.ndarray:
    """Deal ``size`` out in proportion to ``aim``, but to no value more than it has."""
    def parts(level: float) -> tuple[float, float]:
        short = have <= level * aim
        return have[short & (aim > 0)].sum(), aim[~short].sum()

    return np.minimum(have, fill_level(parts, size) * aim)


def rake(tokens: np.ndarray, targets: list[np.ndarray], most: np.ndarray | None = None,
         rounds: int = 10_000, gap: float = 1e-9) -> tuple[np.ndarray, float]:
    """Scale a table of cells until its sums along every axis are the targets.

    No weight gets above its cell in ``most``; values whose target is all they have are
    kept whole. Returns the weights and the largest distance of a sum from its target.
    It is above ``gap`` only if empty or full cells make the targets impossible.
    """
    most = np.full(tokens.shape, np.inf) if most is None else most
    weights = tokens / max(tokens.sum(), 1e-300)
    axes = range(tokens.ndim)
    along = lambda table, axis: table.sum(axis=tuple(a for a in axes if a != axis))
    spread = lambda values, axis: values.reshape([-1 if a == axis else 1 for a in axes])
    for axis, target in enumerate(targets):
        weights = np.where(spread(target >= along(most, axis) * (1 - 1e-9), axis) & (tokens > 0), np.inf, weights)
    for axis, target in enumerate(targets):
        weights = np.where(spread(target > 0, axis), weights, 0.0)
    away = np.inf
    for turn in range(rounds):
        for axis, target in enumerate(targets):
            full = weights >= most
            held, free = along(np.where(full, most, 0.0), axis), along(np.where(full, 0.0, weights), axis)
            # Full cells stay full while the others can meet the target; else all shrink.
            exact = (target > held) & (free > 0)
            scale = np.divide(np.where(exact, target - held, target), np.where(exact, free, held + free),
                              out=np.ones_like(held), where=held + free > 0)
            weights = weights * spread(scale, axis)
        drawn = np.minimum(weights, most)
        before, away = away, max(np.abs(along(drawn, axis) - target).max(initial=0)
                                 for axis, target in enumerate(targets))
        if away <= gap or turn > 50 and away > 0.999 * before:
            break
    return np.minimum(weights, most), away


def _rake_on_driver(sums: DataFrame, keys: list[str], targets: list[Mapping | None],
                    sample_share: float) -> tuple[DataFrame, float]:
    table = sums.toArrow()
    coded = [table[k].combine_chunks().dictionary_encode("encode") for k in keys]
    at = tuple(c.indices.to_numpy(zero_copy_only=False) for c in coded)
    tokens = np.zeros([len(c.dictionary) for c in coded])
    tokens[at] = table["n"].to_numpy()
    along = lambda cells: [cells.sum(axis=tuple(a for a in range(cells.ndim) if a != axis))
                           for axis in range(cells.ndim)]
    haves, aims = along(tokens), []
    for c, given, have in zip(coded, targets, haves):
        aim = np.array([given.get(v, 0.0) for v in c.dictionary.to_pylist()]) if given else have ** TEMPER
        aims.append(aim / max(aim.sum(), 1e-300))
    size = min([sample_share, *(have[aim > 0].sum() for have, aim in zip(haves, aims))])
    weights, _ = rake(tokens, [fill(have, aim, size) for have, aim in zip(haves, aims)], tokens)
    gap = max(np.abs(got / max(weights.sum(), 1e-300) - aim).max(initial=0)
              for got, aim in zip(along(weights), aims))
    chances = pa.table({k: table[k] for k in keys} | {"probability": weights[at] / tokens[at]})
    return sums.sparkSession.createDataFrame(chances), float(gap)


def _rake_in_spark(sums: DataFrame, keys: list[str], targets: list[Mapping | None], sample_share: float,
                   rounds: int = 50, close: float = 1e-5) -> tuple[DataFrame, float]:
    """The same as ``_rake_on_driver`` with joins and sums, up to a distance of ``close``."""
    spark = sums.sparkSession
    match = lambda left, right, key, how="inner": left.join(
        right.withColumnRenamed(key, "other"), F.col(key).eqNullSafe(F.col("other")), how).drop("other")
    values, sizes = [], [sample_share]
    for k, given in zip(keys, targets):
        have = sums.groupBy(k).agg(F.sum("n").alias("have"))
        if given:
            asked = spark.createDataFrame([(v, float(x)) for v, x in given.items()], f"{k} string, aim double")
            have = match(have, asked, k, "left").fillna(0.0, ["aim"])
        else:
            have = have.withColumn("aim", F.pow("have", F.lit(TEMPER)))
        have = have.checkpoint()
        aims, there = have.agg(F.sum("aim"), F.sum(F.when(F.col("aim") > 0, F.col("have")))).first()
        values.append(have.withColumn("aim", F.col("aim") / max(aims, 1e-300)))
        sizes.append(there or 0.0)
    for i, (k, have) in enumerate(zip(keys, values)):
        def parts(level: float) -> tuple[float, float]:
            short = F.col("have") <= F.lit(level) * F.col("aim")
            held, rest = have.agg(F.sum(F.when(short & (F.col("aim") > 0), F.col("have"))),
                                  F.sum(F.when(~short, F.col("aim")))).first()
            return held or 0.0, rest or 0.0

        goal = F.least("have", F.lit(fill_level(parts, min(sizes))) * F.col("aim"))
        sums = match(sums, have.select(k, F.col("aim").alias(f"aim{i}"), goal.alias(f"goal{i}"),
                                       (goal >= F.col("have") * (1 - 1e-9)).alias(f"whole{i}")), k)
    axes = range(len(keys))
    either = lambda tests: reduce(Column.__or__, tests)
    sums = sums.withColumn("weight", F.when(either(F.col(f"goal{i}") <= 0 for i in axes), 0.0)
                           .when(either(F.col(f"whole{i}") for i in axes), float("inf"))
                           .otherwise(F.col("n"))).checkpoint()
    full, drawn = F.col("weight") >= F.col("n"), F.least("weight", "n")
    farthest = lambda table, aim, size: reduce(DataFrame.union, [
        table.groupBy(k).agg(F.abs(F.sum(drawn) / size - F.first(f"{aim}{i}")).alias("away")).select("away")
        for i, k in enumerate(keys)]).agg(F.max("away")).first()[0]
    away = math.inf
    for turn in range(rounds):
        for i, k in enumerate(keys):
            goal, held, free = F.col("goal"), F.col("held"), F.col("free")
            scale = F.when((goal > held) & (free > 0), (goal - held) / free)                 .when(held + free > 0, goal / (held + free)).otherwise(1.0)
            by = sums.groupBy(k).agg(F.first(f"goal{i}").alias("goal"),
                                     F.sum(F.when(full, F.col("n")).otherwise(0.0)).alias("held"),
                                     F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("free"))
            sums = match(sums, by.select(k, scale.alias("scale")), k)                 .withColumn("weight", F.col("weight") * F.col("scale")).drop("scale")
        sums = sums.checkpoint()
        before, away = away, farthest(sums, "goal", 1.0)
        if away <= close or turn > 10 and away > 0.99 * before:
            break
    size = max(sums.agg(F.sum(drawn)).first()[0], 1e-300)
    return sums.select(*keys, (drawn / F.col("n")).alias("probability")), farthest(sums, "aim", size)


@dataclass
class Mix:
    """``chances`` has a row per cell, with the values of ``columns`` as ``__0``, ``__1`` and so on.

    ``gap`` is the largest distance of a value's share in the sample from its target.
    """

    columns: list[str]
    chances: DataFrame
    gap: float


def fit_mix(cells: DataFrame, columns: list[str], targets: Mapping[str, Mapping[str, float]] | None = None,
            sample_share: float = SAMPLE_SHARE, driver_cells: int = DRIVER_CELLS) -> Mix:
    """Fit every cell's chance of being drawn.

    ``cells`` has ``n_tokens`` and ``columns``. ``targets`` gives shares by column and
    value; columns without any get the corpus's own shares raised to ``TEMPER``. Every
    value is a class of its own, and so is null. Tables of more than ``driver_cells``
    cells are raked in Spark. The sample has ``sample_share`` of all tokens, or less if
    values with a target have less.
    """
    keys = [f"__{i}" for i in range(len(columns))]
    sums = cells.groupBy(*[F.col(c).cast("string").alias(k) for c, k in zip(columns, keys)]) \
        .agg(F.sum("n_tokens").cast("double").alias("n")).filter("n > 0").checkpoint()
    total, *sizes = sums.agg(F.sum("n"), *[F.count_distinct(k) for k in keys]).first()
    small = math.prod(n + 1 for n in sizes) <= driver_cells or not total
    chances, gap = (_rake_on_driver if small else _rake_in_spark)(
        sums.withColumn("n", F.col("n") / F.lit(total or 1.0)), keys,
        [(targets or {}).get(c) for c in columns], sample_share)
    if gap > 0.01:
        logging.getLogger(__name__).warning("Shares of the sample are up to %.3f away from their targets", gap)
    return Mix(columns, F.broadcast(chances) if small else chances, gap)


def add_chances(cells: DataFrame, mix: Mix, key: Column, seed: int = 1) -> DataFrame:
    """Add ``probability`` and ``sampled`` to rows that have the mix's columns.

    A row is drawn by a hash of ``key``, so a repeated run draws the same rows. Rows
    without tokens are in no cell's sum; they have the chance of their cell, or 1.
    """
    same = reduce(Column.__and__, [F.col(c).cast("string").eqNullSafe(F.col(f"__{i}"))
                                   for i, c in enumerate(mix.columns)])
    lot = (F.xxhash64(F.lit(seed), key) / F.lit(float(1 << 64))) + F.lit(0.5)
    return cells.join(mix.chances, same, "left").drop(*[f"__{i}" for i in range(len(mix.columns))]) \
        .withColumn("probability", F.coalesce("probability", F.lit(1.0))) \
        .withColumn("sampled", lot < F.col("probability"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  lang_col: str = "lang", **fit) -> DataFrame:
    """Add ``n_tokens``, ``topic``, ``probability`` and ``sampled`` to every document.

    Null is a source or language like any other. Null and empty texts have no tokens and
    the chance of their cell. Repeated rows share their fate. Columns of these names are
    replaced.
    """
    made = {"n_tokens", "topic", "probability", "sampled"}
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in made])
    cells = add_cells(rows, text_col)
    mix = fit_mix(cells.select("n_tokens", source_col, lang_col, "topic"), [source_col, lang_col, "topic"], **fit)
    return add_chances(cells, mix, F.struct(F.col(id_col), F.xxhash64(text_col)))
