"""Exact removal of passages that an earlier document already has.

A byte goes if it lies in a stretch of 50 bytes that also occurs in a document with
a smaller id. All such stretches are found with sparse suffix arrays:

1. The least hash of the 32-byte strings inside a 50-byte stretch depends on the
   stretch alone. Neighbouring stretches mostly share it and form one run, so about
   one suffix in ten stands for all. Runs with the same least hash meet in one task.
   A run that a smaller document has in full is settled there; where texts agree in
   part only, the run goes on to the second step.
2. The suffixes of these runs are indexed one by one in a family of suffix arrays:
   each new batch is sorted, scanned side by side with the arrays there are, and
   becomes a level; levels of about equal size merge, so there are never more than
   a logarithm of them.

Suffixes are ordered by a digest of their first 50 bytes, which brings equal ones
together as text order would, and deals them out evenly. Before anything is sent,
a batch drops what one of its own smaller documents has too, so a passage that a
third of all documents share costs each task one entry a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from coilwise.llm.batches import text_slices
from coilwise.llm.storage import release_shuffles, stored

LENGTH = 50
SEED = 32
REACH = LENGTH - SEED + 1
#: Different runs with one least hash in a batch beyond which all go to the second step.
COMMON = 64
#: Text hashed at once; each byte takes about 50 more while it is.
HASHED_BYTES = 1 << 20
#: Texts or blocks of runs that a worker gets at once.
SENT_BYTES = 4 << 20
#: Shares of a part's runs, by least hash, that are sorted one after the other.
SHARES = 4
#: Blocks of suffixes that make one batch for the index; fewer, larger ones merge faster.
INDEXED_BYTES = 16 << 20
_P = 0x9E3779B97F4A7C15
_NOWHERE = 0xFFFFFFFF
#: One entry: two digests, where it starts, how many suffixes it stands for, and its document.
_COLUMNS = {"head": np.uint64, "digest": np.uint64, "start": np.uint32, "run": np.uint8, "doc": np.int64,
            "print": np.int32}
_BLOCK = "part int, settled boolean, head binary, digest binary, start binary, run binary, " \
         "doc binary, print binary, sizes binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _digests(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 50 bytes from each position on."""
    n = len(data) - LENGTH + 1
    power = lambda k: np.uint64(pow(_P, k, 1 << 64))
    h = {1: _mix((data.astype(np.uint64) + np.uint64(1)) * np.uint64(_P))}
    for k in (1, 2, 4, 8, 16):
        h[2 * k] = h[k][:-k] * power(k) + h[k][k:]
        if k not in (2, 16):
            del h[k]
    whole = (h[32][:n] * power(16) + h[16][32:32 + n]) * power(2) + h[2][48:48 + n]
    return h[SEED], _mix(whole)


def _least(h: np.ndarray, n: int) -> np.ndarray:
    """Least hash of the 32-byte strings in each of ``n`` stretches."""
    m, k = _mix(h), 1
    while 2 * k <= REACH:
        m, k = np.minimum(m[:-k], m[k:]), 2 * k
    return np.minimum(m[:n], m[REACH - k:REACH - k + n])


class _Texts:
    """Texts of a batch laid end to end, with ids and a short print of each text."""

    def __init__(self, docs, prints, texts):
        self.docs = np.array(docs, np.int64)
        self.prints = np.array(prints, np.int32)
        data = [t.encode() for t in texts]
        self.ends = np.cumsum([len(d) for d in data])
        self.starts = np.concatenate(([0], self.ends[:-1]))
        self.bytes = np.frombuffer(b"".join(data), np.uint8)

    def entries(self, head, digest, at, run) -> dict[str, np.ndarray]:
        own = np.searchsorted(self.ends, at, side="right")
        return {"head": head, "digest": digest, "start": (at - self.starts[own]).astype(np.uint32),
                "run": run.astype(np.uint8), "doc": self.docs[own], "print": self.prints[own]}


def _runs(texts: _Texts) -> dict[str, np.ndarray] | None:
    """Runs of stretches with the same least hash, each with a digest of all its bytes."""
    if len(texts.bytes) < LENGTH:
        return None
    h, whole = _digests(texts.bytes)
    least = _least(h, len(whole))
    inside = np.zeros(len(whole) + 1, np.int32)
    long = texts.ends - texts.starts >= LENGTH
    np.add.at(inside, texts.starts[long], 1)
    np.add.at(inside, texts.ends[long] - LENGTH + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(at):
        return None
    own = least[at]
    first = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1))))
    size = np.diff(first, append=len(at))
    pieces = -(-size // REACH)  # a text that repeats itself can have longer runs
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first, pieces) + piece * REACH
    run = np.minimum(np.repeat(size, pieces) - piece * REACH, REACH)
    a, b = at[start], at[start] + run - 1
    digest = _mix(whole[a] * np.uint64(3) + _mix(whole[b] + run.astype(np.uint64)))
    return texts.entries(_mix(own[start]), digest, a, run)


def _take(entries: dict, which) -> dict:
    return {k: v[which] for k, v in entries.items()}


def _join(parts: list[dict]) -> dict:
    return {k: np.concatenate([p[k] for p in parts]) for k in _COLUMNS}


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Group number of each row of sorted keys."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _ordered(entries: dict) -> tuple[dict, np.ndarray]:
    """Entries in suffix order, equal ones by document, and which have a smaller equal."""
    order = np.lexsort((entries["doc"], entries["digest"], entries["head"]))
    entries = _take(entries, order)
    if not len(order):
        return entries, np.zeros(0, bool)
    group = _groups(entries["head"], entries["digest"])
    first = np.flatnonzero(np.diff(group, prepend=-1))
    return entries, entries["doc"] > entries["doc"][first][group]


class SuffixArrays:
    """A family of suffix arrays of geometrically growing sizes.

    Each level holds, for every suffix it knows, the entries of the smallest document
    that has it. ``add`` takes a batch in any order and returns the entries, new or
    old, of which it now turns out that a smaller document has them too.
    """

    def __init__(self):
        self.levels: list[dict] = []

    def add(self, batch: dict) -> dict:
        new, repeated = _ordered(batch)
        found = [_take(new, repeated)]
        new = _take(new, ~repeated)
        beaten = np.zeros(len(new["doc"]), bool)
        for i, level in enumerate(self.levels):
            beaten |= self._scan(new, level)
            old = self._scan(level, new)
            found.append(_take(level, old))
            self.levels[i] = _take(level, ~old)
        found.append(_take(new, beaten))
        self.levels.append(_take(new, ~beaten))
        size = lambda level: len(level["doc"])
        while len(self.levels) > 1 and size(self.levels[-2]) < 2 * size(self.levels[-1]):
            merged, _ = _ordered(_join([self.levels.pop(), self.levels.pop()]))
            self.levels.append(merged)
        return _join(found)

    @staticmethod
    def _scan(mine: dict, other: dict) -> np.ndarray:
        """Which of my entries a smaller document has in the other array."""
        if not len(other["doc"]):
            return np.zeros(len(mine["doc"]), bool)
        key = lambda e: e["head"] << np.uint64(32) | e["digest"] >> np.uint64(32)
        at = np.minimum(np.searchsorted(key(other), key(mine)), len(other["doc"]) - 1)
        return (other["head"][at] == mine["head"]) & (other["digest"][at] == mine["digest"]) \
            & (other["doc"][at] < mine["doc"])


def _pack(values: np.ndarray) -> bytes:
    """Values as bytes, those of equal rank side by side, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _blocks(entries: dict, parts: int, settled: bool) -> Iterator[pa.RecordBatch]:
    """Pack entries into one row for each part; documents are named once a block.

    The low half of the head's hash chooses the part, the high half goes along.
    """
    part = (entries["start"] if settled else entries["head"] & np.uint64(0xFFFFFFFF)).astype(np.int64) % parts
    entries = entries | {"head": (entries["head"] >> np.uint64(32)).astype(np.uint32)}
    order = np.lexsort((entries["start"], entries["print"], entries["doc"], part))
    entries, part = _take(entries, order), part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        own = _take(entries, slice(a, b))
        first = np.flatnonzero(np.diff(_groups(own["doc"], own["print"]), prepend=-1))
        sizes = np.diff(first, append=b - a).astype(np.uint32)
        rows.append((int(part[a]), settled, *[_pack(own[k]) for k in ("head", "digest", "start", "run")],
                     _pack(own["doc"][first]), _pack(own["print"][first]), _pack(sizes)))
    if rows:
        kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 7]
        names = [c.split()[0] for c in _BLOCK.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _unpack(row: dict) -> dict:
    sizes = _values(row["sizes"], np.uint32)
    entries = {k: _values(row[k], np.uint32 if k == "head" else kind) for k, kind in _COLUMNS.items()}
    entries["head"] = entries["head"].astype(np.uint64)
    return entries | {k: np.repeat(entries[k], sizes) for k in ("doc", "print")}


_FOUND = "doc long, print int, start int, run int, whole boolean"


def _found(entries: dict, whole: bool) -> pa.RecordBatch:
    entries = _take(entries, entries["start"] != _NOWHERE)
    n = len(entries["doc"])
    return pa.RecordBatch.from_arrays(
        [pa.array(entries["doc"]), pa.array(entries["print"]), pa.array(entries["start"].astype(np.int32)),
         pa.array(entries["run"].astype(np.int32)), pa.array(np.full(n, whole))],
        ["doc", "print", "start", "run", "whole"])


def _rows(batches) -> Iterator[dict]:
    """Rows one by one, so that a batch of blocks isn't held twice."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _send_runs(parts: int):
    def send(batches):
        for whole in batches:
            for batch in text_slices(whole, 2, HASHED_BYTES):
                runs = _runs(_Texts(*[c.to_pylist() for c in batch.columns]))
                if runs is None:
                    continue
                runs, repeated = _ordered(runs)
                yield from _blocks(_take(runs, repeated), parts, True)
                runs = _take(runs, ~repeated)
                # Of a phrase with many surroundings one notice goes out; see _compare_runs.
                group = _groups(runs["head"])
                common = np.bincount(group)[group] > COMMON
                some = _take(runs, common)
                yield from _blocks(some | {"run": some["run"] | np.uint8(128)}, parts, True)
                notice = _take(some, np.flatnonzero(np.diff(_groups(some["head"]), prepend=-1)))
                notice |= {"start": np.full_like(notice["start"], _NOWHERE), "digest": ~notice["digest"],
                           "doc": np.full_like(notice["doc"], np.iinfo(np.int64).max)}
                yield from _blocks(_join([_take(runs, ~common), notice]), parts, False)
    return send


def _compare_runs(batches):
    """Settle runs that a smaller document has in full; pass on those that differ in part."""
    held = [[] for _ in range(SHARES)]
    for row in _rows(batches):
        entries = _unpack(row)
        if not row["settled"]:
            share = entries["head"] % np.uint64(SHARES)
            for i, own in enumerate(held):
                own.append(_take(entries, share == i))
            continue
        partly = entries["run"] >= 128
        yield _found(_take(entries, ~partly), True)
        some = _take(entries, partly)
        yield _found(some | {"run": some["run"] & np.uint8(127)}, False)
    while held:
        own = held.pop()
        if not sum(len(entries["head"]) for entries in own):
            continue
        entries, repeated = _ordered(_join(own))
        yield _found(_take(entries, repeated), True)
        head = _groups(entries["head"])
        different = np.bincount(head[np.diff(_groups(entries["head"], entries["digest"]), prepend=-1) > 0])
        yield _found(_take(entries, ~repeated & (different[head] > 1)), False)


def _send_suffixes(parts: int):
    def send(batches):
        for whole in batches:
            for batch in text_slices(whole, 2, HASHED_BYTES):
                docs, prints, texts, marks = (c.to_pylist() for c in batch.columns)
                some = [i for i, m in enumerate(marks) if m]
                if not some:
                    continue
                texts = _Texts([docs[i] for i in some], [prints[i] for i in some], [texts[i] for i in some])
                start = np.array([s + m["start"] for i, s in zip(some, texts.starts) for m in marks[i]])
                run = np.array([m["run"] for i in some for m in marks[i]])
                at = np.repeat(start, run) + np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
                half, digest = _digests(texts.bytes)
                head = _mix(half[at] + _mix(half[at + LENGTH - SEED]))
                suffixes, repeated = _ordered(texts.entries(head, digest[at], at, np.ones(len(at))))
                yield from _blocks(_take(suffixes, repeated), parts, True)
                yield from _blocks(_take(suffixes, ~repeated), parts, False)
    return send


def _index_suffixes(batches):
    """Run the suffixes of one part through a family of suffix arrays, batch by batch."""
    index = SuffixArrays()
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["settled"]:
                yield _found(_unpack(row), True)
        if new := [_unpack(row) for row in rows if not row["settled"]]:
            yield _found(index.add(_join(new)), True)


def _cut(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> list[pa.Array]:
    """What is left of each text without its spans, how many bytes went, and in how many runs."""
    data = [(text or "").encode() for text in texts.to_pylist()]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    # A zero byte after each text keeps runs of different texts apart.
    joined = np.frombuffer(b"".join(part for text in data for part in (text, b"\0")), np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    own = np.repeat(np.arange(len(data)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
    span = spans.flatten()
    start = ends[own] - sizes[own] + span.field("start").to_numpy()
    end = start + span.field("run").to_numpy() - 1 + LENGTH
    if whole_characters:
        inside = lambda at: joined[at] & 0xC0 == 0x80
        for _ in range(3):
            start, end = start - inside(start), end + inside(end)
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))[:len(start)]
    start, end, own = start[first], end[np.append(first[1:], len(end)) - 1] if len(end) else end, own[order][first]
    edges = np.zeros(len(joined) + 1, np.int8)
    edges[start], edges[end] = 1, -1
    left = np.cumsum(edges[:-1], dtype=np.int8) == 0
    left[ends] = False
    removed = np.bincount(own, end - start, len(data)).astype(np.int64)
    places = np.concatenate(([0], np.cumsum(sizes - removed))).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(places), pa.py_buffer(joined[left])])
    return [kept, pa.array(removed), pa.array(np.bincount(own, minlength=len(data)).astype(np.int32))]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Add ``kept`` (the bytes left), ``n_removed`` and ``n_spans`` to every document.

    Texts are taken as UTF-8 and judged as they come in, not by what is left of them.
    Matches never cross documents; what repeats only inside a document, or among
    documents of one id, stays. Null texts count as empty, and documents without an id
    come after all others. Rows, repeated ones too, and other columns stay; columns
    with these names are replaced. With ``whole_characters``, a character of which a
    byte goes is cut altogether, so that what is left is text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    made = {"kept", "n_removed", "n_spans", "__doc", "__print", "__spans"}
    keyed = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in made]) \
        .withColumn("__doc", F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))) \
        .withColumn("__print", F.hash(text_col))
    texts = keyed.select("__doc", "__print", F.coalesce(text_col, F.lit("")).alias("text"))
    runs = stored(texts.mapInArrow(_send_runs(parts), _BLOCK).repartitionById(parts, F.col("part"))
                  .mapInArrow(_compare_runs, _FOUND), SENT_BYTES)
    release_shuffles(docs.sparkSession)
    by_doc = lambda rows, name: rows.groupBy(F.col("doc").alias("__doc"), F.col("print").alias("__print")) \
        .agg(F.collect_list(F.struct("start", "run")).alias(name))
    partly = by_doc(runs.filter("not whole"), "marks")
    suffixes = stored(texts.join(partly, ["__doc", "__print"])
                      .mapInArrow(_send_suffixes(parts), _BLOCK).repartitionById(parts, F.col("part"))
                      .mapInArrow(_index_suffixes, _FOUND), INDEXED_BYTES)
    release_shuffles(docs.sparkSession)
    spans = by_doc(runs.filter("whole").union(suffixes), "__spans")
    rows = keyed.join(spans, ["__doc", "__print"], "left").drop("__doc", "__print")
    fields = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()),
                         StructField("n_spans", IntegerType())])
    return _add_cuts(rows, text_col, fields, whole_characters)


def _add_cuts(rows: DataFrame, text_col: str, fields: StructType, whole_characters: bool) -> DataFrame:
    at, spans = rows.columns.index(text_col), rows.columns.index("__spans")
    schema = StructType([*rows.drop("__spans").schema.fields, *fields.fields])

    def cut(batches):
        for whole in batches:
            for batch in text_slices(whole, at):
                columns = [c for i, c in enumerate(batch.columns) if i != spans]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *_cut(batch.column(at), batch.column(spans), whole_characters)], schema.names)

    return rows.mapInArrow(cut, schema)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                size_col: str = "n_chars") -> DataFrame:
    """The documents with their texts cut, in the same columns.

    ``size_col`` follows the new text. A document of which nothing but white space is
    left goes, unless it came that way.
    """
    # Numbered columns can't clash with those that the removal adds.
    place = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    rows = remove_repeats(docs.toDF(*place.values()), place[id_col], place[text_col], whole_characters=True)
    cut = F.col("n_removed") > 0
    rows = rows.withColumn("kept", F.when(cut, F.col("kept").cast("string")).otherwise(F.col(place[text_col]))) \
        .filter(~cut | F.col("kept").rlike(r"(?U)\S"))
    new = {text_col: F.col("kept")}
    if size_col in place:
        new[size_col] = F.when(cut, F.length("kept").cast("long")).otherwise(F.col(place[size_col]))
    return rows.select(*[new.get(c, F.col(place[c])).alias(c) for c in docs.columns])
