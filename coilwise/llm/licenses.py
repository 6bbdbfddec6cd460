"""Licence scans with a positional index of rare licence words.

The index holds each licence passage's words and where they stand in it. In a
document only the licence words matter, rarest in the corpus first: wherever a
passage's rarest word stands, the other rare words vote for the passage if they
stand at the same distance from it as in the index. A passage with enough votes
counts once its mandatory phrases are found in place.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from coilwise.llm.batches import add_text_columns, text_slices

#: Short names of licences and the label each stands for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Label, mandatory phrases, and a passage that only texts under the licence carry.
PASSAGES = [
    ("mit", ["permission is hereby granted free of charge"],
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files, to deal in the Software without restriction"),
    ("apache", ["licensed under the apache license"],
     "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
     "with the License"),
    ("gpl", ["under the terms of the gnu general public license"],
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation"),
    ("gpl-3", ["gnu general public license version 3"],
     "licensed under the GNU General Public License, version 3"),
    ("lgpl", ["gnu lesser general public license"],
     "under the terms of the GNU Lesser General Public License"),
    ("bsd", ["redistribution and use in source and binary forms"],
     "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("cc-by-nc", ["cc by nc"], "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", ["cc by sa"], "Licensed under CC BY-SA 4.0"),
    ("cc-by", ["creative commons attribution"],
     "licensed under a Creative Commons Attribution International License"),
    ("mpl", ["mozilla public license"],
     "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
#: Share of a passage's word weight that has to stand in place.
LEAST_VOTES = 0.6
#: Rarest words of a passage that are looked up in a document.
ANCHORS = 3

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other alphabets' characters."""
    return (text or "").encode().translate(_WORDS).split()


def _places(words: list[bytes], at: dict[bytes, list[int]], phrase: list[bytes], rare: int) -> list[int]:
    """Where a phrase starts, looked up by its word number ``rare``."""
    return [i - rare for i in at.get(phrase[rare], ())
            if i >= rare and words[i - rare:i - rare + len(phrase)] == phrase]


class LicenceIndex:
    """``frequency`` has the number of documents of each licence word, ``total`` that of all."""

    def __init__(self, names: Mapping[str, str], passages, frequency: Mapping[bytes, int], total: int):
        weight = lambda w: math.log((total + 1) / (frequency.get(w, 0) + 1)) + 1e-6
        rarest = lambda words: max(range(len(words)), key=lambda i: weight(words[i]))
        self.names = [(own := words_of(n), rarest(own), label) for n, label in names.items()]
        self.passages = []
        for label, phrases, text in passages:
            own = words_of(text)
            weights = [weight(w) for w in own]
            anchors = sorted(range(len(own)), key=lambda i: (-weights[i], i))[:ANCHORS]
            must = [(p, rarest(p)) for p in map(words_of, phrases)]
            self.passages.append((label, must, own, weights, anchors))
        looked_up = {own[r] for own, r, _ in self.names} | {
            own[i] for _, _, own, _, anchors in self.passages for i in anchors} | {
            p[r] for _, must, *_ in self.passages for p, r in must}
        self.looked_up = frozenset(looked_up)

    def scan(self, text: str | None) -> tuple:
        words = words_of(text)
        if self.looked_up.isdisjoint(words):
            return len(words), 0, None, None, "", "", 0.0
        at: dict[bytes, list[int]] = {}
        for i, w in enumerate(words):
            if w in self.looked_up:
                at.setdefault(w, []).append(i)
        found, base, score = [], set(), 0.0
        for phrase, rare, label in self.names:
            if places := _places(words, at, phrase, rare):
                found += places
                base.add(label)
                score = 1.0
        labels = set(base)
        for label, must, own, weights, anchors in self.passages:
            if not all(_places(words, at, p, r) for p, r in must):
                continue
            total = sum(weights)
            for start in {i - a for a in anchors for i in at.get(own[a], ())}:
                votes = sum(x for k, (w, x) in enumerate(zip(own, weights))
                            if 0 <= start + k < len(words) and words[start + k] == w)
                if votes >= LEAST_VOTES * total:
                    labels.add(label)
                    score = max(score, votes / total)
        return (len(words), len(found), min(found, default=None), max(found, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(score, 1.0))


def licence_index(docs: DataFrame, text_col: str = "text", names: Mapping[str, str] = NAMES,
                  passages=PASSAGES) -> LicenceIndex:
    """Build the index; word weights come from document counts over the whole table.

    Only counts of the licences' own words (as many as the passages have) are
    collected.
    """
    own = frozenset(w for t in [*names, *(p for _, _, p in passages), *(x for _, m, _ in passages for x in m)]
                    for w in words_of(t))

    def count(batches):
        seen, total = dict.fromkeys(own, 0), 0
        for whole in batches:
            for batch in text_slices(whole, 0):
                for text in batch.column(0).to_pylist():
                    total += 1
                    for w in own.intersection(words_of(text)):
                        seen[w] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(["", *(w.decode() for w in seen)]), pa.array([total, *seen.values()], pa.int64())],
            ["word", "n"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word.encode(): r.n for r in rows}
    return LicenceIndex(names, passages, counts, counts.pop(b"", 0))


def scan_licences(docs: DataFrame, text_col: str = "text", **licences) -> DataFrame:
    """Add what licences a document names or carries.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often one of the
    short names stands in the text, and the first and last word number where one
    starts (null without any); ``base_labels``: their labels; ``labels``: these and
    the labels of passages found; ``score``: 1 for a name, else the best passage's
    share of words in place. Null and empty texts have no words. Rows, repeated ones
    too, stay; columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(licence_index(docs, text_col, **licences))
    fields = StructType([
        StructField("n_words", LongType()), StructField("n_base", LongType()),
        StructField("first_word", LongType()), StructField("last_word", LongType()),
        StructField("base_labels", StringType()), StructField("labels", StringType()),
        StructField("score", DoubleType())])
    return add_text_columns(docs, text_col, fields,
                            lambda: lambda texts: list(map(list, zip(*map(shared.value.scan, texts)))))
