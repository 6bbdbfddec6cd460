"""Alignment of two tokenizers' tokens over the same texts.

Tokens of both tokenizers are intervals of a text's bytes. Merging the two sorted
lists of token ends shows which tokens overlap and where both end, which cuts the text
into groups that cover the same bytes. The merge is split by merge paths: a binary
search on each diagonal finds where a piece of a fixed number of ends starts in both
lists, so pieces of equal work are merged side by side. Each emits its overlaps; a group
that runs from one piece into the next is put together when the pieces are joined.

Both tokenizers cut a text before a single space between two other characters, so a
block of documents is taken apart into distinct words and each word is aligned once.
How often a pair of tokens is linked is counted over the whole corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwise.llm.batches import broadcast_file, text_slices
from coilwise.llm.storage import stored
from coilwise.llm.token_counts import SPLIT, byte_alphabet

#: Text of one block; its distinct words are aligned together.
BLOCK_BYTES = 2 << 20
#: Ends that one piece of a merge takes.
PIECE = 256
_FAR = np.iinfo(np.int64).max


def piece_starts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` are merged before each piece; of equal ends ``a``'s comes first."""
    diagonal = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low = np.where(open_ & taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of tokens that share bytes, in text order, from their ends."""
    i, j = piece_starts(a, b, piece)
    a, b = np.append(a, _FAR), np.append(b, _FAR)
    at = np.maximum(np.where(i > 0, a[i - 1], 0), np.where(j > 0, b[j - 1], 0))
    left, right = np.empty((piece, len(i)), np.int64), np.empty((piece, len(i)), np.int64)
    shared = np.empty((piece, len(i)), bool)
    for step in range(piece):
        end_a, end_b = a[i], b[j]
        first = end_a <= end_b
        end = np.where(first, end_a, end_b)
        left[step], right[step], shared[step] = i, j, (end > at) & (end != _FAR)
        at = end
        i, j = np.minimum(i + first, len(a) - 1), np.minimum(j + ~first, len(b) - 1)
    shared = shared.T.ravel()
    return left.T.ravel()[shared], right.T.ravel()[shared]


class TokenPair:
    """Both tokenizers and the bytes of their tokens, from the bytes of their files."""

    def __init__(self, tokenizer_json: bytes, model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.a = Tokenizer.from_str(json.dumps(spec))
        self.a.encode_special_tokens = True
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        size = max(vocab.values()) + 1
        self.a_bytes = [b""] * size
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else b""
        # The same merges in another library, which is faster; it numbers tokens by their merge.
        order = [vocab[c] for c in alphabet]
        for merge in spec["model"]["merges"]:
            order.append(vocab["".join(merge.split(" ") if isinstance(merge, str) else merge)])
        self.numbers = np.array(order, np.int64)
        self.fast = tiktoken.Encoding("merges", pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks={self.a_bytes[t]: k for k, t in enumerate(order)})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(regex.search("[^▁]▁", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that run past a word's end")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes = np.fromiter(map(len, self.a_bytes), np.int64)
        self.b_sizes = np.fromiter(map(len, self.b_bytes), np.int64)
        self.cut = regex.compile(r"(?<=\S) (?=\S)")
        self.odd = regex.compile(r"\s | \s|^ | $")

    def words(self, text: str) -> list[str]:
        """A text with one more space before it, cut where both tokenizers cut it."""
        parts = self.cut.split(text) if self.odd.search(text) else text.split(" ")
        return list(map(" ".__add__, parts))

    def encode(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words that both tokenizers give back byte by byte, and their tokens, word after word."""
        own = self.b.encode([w[1:] for w in words], num_threads=1)
        ids = list(chain.from_iterable(own))
        if b"".join(map(self.b_bytes.__getitem__, ids)) != "".join(words).encode():
            same = [b"".join(map(self.b_bytes.__getitem__, o)) == w.encode() for w, o in zip(words, own)]
            words = [w for w, s in zip(words, same) if s]
            ids = list(chain.from_iterable(o for o, s in zip(own, same) if s))
        # Words that begin or end in white space aren't cut alike once they are joined, and
        # newer alphabets are classed by the named library alone.
        joined = [len(w) > 1 and not w[1].isspace() and not w[-1].isspace() and (w.isascii() or max(w) < "Ͱ")
                  for w in words]
        words = [w for w, j in zip(words, joined) if j] + [w for w, j in zip(words, joined) if not j]
        if not all(joined):
            ids = list(chain.from_iterable(self.b.encode([w[1:] for w in words], num_threads=1)))
        n = sum(joined)
        a = self.numbers[np.array(self.fast.encode_ordinary("".join(words[:n])), np.int64)]
        rest = [x.ids for x in self.a.encode_batch_fast(words[n:], add_special_tokens=False)]
        a = np.concatenate([a, *map(np.array, rest)]).astype(np.int64)
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != "".join(words).encode():
            raise ValueError("the byte-level vocabulary doesn't give back its input")
        return words, a, np.array(ids, np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit integers with their like bytes together, which compresses well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def align_block(pair: TokenPair, texts: list[str | None]) -> dict[str, object]:
    """Distinct words of many texts with the links between their tokens.

    ``sizes`` has the number of words of each text and ``words`` their numbers. ``links``
    point into ``pairs`` (both ids in one number), ``ends`` says how many links come before
    the end of each word and ``new`` whether a link begins a token of A (1), of B (2).
    """
    parts = [pair.words(t) if t else [] for t in texts]
    words, a, b = pair.encode(list(dict.fromkeys(chain.from_iterable(parts))))
    number = {w: i for i, w in enumerate(words)}
    found = [list(map(number.get, own)) for own in parts]
    found = [[] if None in own else own for own in found]  # a word that isn't given back spoils its text
    flat = np.fromiter(chain.from_iterable(found), np.int32)
    ends_a, ends_b = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    i, j = overlaps(ends_a, ends_b) if len(a) else (np.zeros(0, np.int64),) * 2
    new = np.ones(len(i), np.uint8) * 3
    new[1:] = (i[1:] != i[:-1]) + 2 * (j[1:] != j[:-1]).astype(np.uint8)
    word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)))
    word = np.searchsorted(word_ends, ends_a[i])
    pairs, links = np.unique(a[i] << 32 | b[j], return_inverse=True)
    uses = np.bincount(flat, minlength=len(words))
    return {"sizes": list(map(len, found)), "words": _pack(flat),
            "links": _pack(links), "new": new.tobytes(),
            "ends": _pack(np.cumsum(np.bincount(word, minlength=len(words)))),
            "pairs": pairs, "times": np.bincount(links, uses[word], len(pairs)).astype(np.int64)}


def _notations(new: np.ndarray, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Each word's groups as ``a1,a2|b1;``: ids of A, a bar, ids of B and a semicolon."""
    group = np.cumsum(new == 3)
    new_a, new_b = (new & 1).astype(bool), (new & 2).astype(bool)
    place = np.concatenate([2 * group[new_a], 2 * group[new_b] + 1])
    order = np.argsort(place, kind="stable")
    place, ids = place[order], np.concatenate([a[new_a], b[new_b]])[order]
    follows = np.append(place[1:], -1)
    mark = np.where(follows == place, 0, np.where(place % 2 == 0, 1, 2))
    kinds, at = np.unique(ids * 3 + mark, return_inverse=True)
    texts = [b"%d%c" % (k // 3, b",|;"[k % 3]) for k in kinds.tolist()]
    stops = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))[at])))
    tokens = np.concatenate(([0], np.cumsum(new_a.astype(np.int64) + new_b)))[ends]
    whole = b"".join(map(texts.__getitem__, at.tolist()))
    cuts = [0, *stops[tokens].tolist()]
    return [whole[s:e] for s, e in zip(cuts, cuts[1:])]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of runs of values that end before ``ends``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])


def count_documents(row: dict, counts: np.ndarray, best: np.ndarray) -> list[pa.Array]:
    """Token, group and link figures of a block's texts, given each pair's corpus-wide count."""
    links, words, ends = (_unpack(row[n]) for n in ("links", "words", "ends"))
    new = np.frombuffer(row["new"], np.uint8)
    text_ends = np.cumsum(np.array(row["sizes"], np.int64))
    pairs = np.array(row["pairs"], np.int64)[links]
    notations = _notations(new, pairs >> 32, pairs & 0xFFFFFFFF, ends)
    figures = [new & 1, new >> 1, new == 3, np.ones(len(new), np.int64), best[links], counts[links]]
    texts = [b"".join(map(notations.__getitem__, words[s:e].tolist()))[:-1].decode()
             for s, e in zip([0, *text_ends], text_ends)]
    return [*[pa.array(_sums(_sums(f.astype(np.int64), ends)[words], text_ends)) for f in figures],
            pa.array(texts, pa.string())]


FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a sentencepiece model (B).

    A reads each text with one more space before it, as B does by itself; strings of
    special tokens are ordinary text. Returns ``id_col``, the numbers of tokens of A and B
    (``n_a``, ``n_b``), of ``groups`` and of links (pairs of tokens that share bytes),
    ``n_best`` (links whose pair is the most frequent one of its token of B, ties included),
    ``count_sum`` (how often the links' pairs are linked in the whole corpus, summed over the
    links) and ``groups``, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor have texts that B doesn't give back byte by
    byte. Repeated rows count each; null ids are allowed and other columns are left out.
    """
    spark = docs.sparkSession
    a_file, b_file = broadcast_file(spark, tokenizer_file), broadcast_file(spark, model_file)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["sizes", "words", "links", "new", "ends", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(a_file.value, b_file.value)
        for whole in batches:
            for batch in text_slices(whole, 1, BLOCK_BYTES):
                made = align_block(pair, batch.column(1).to_pylist())
                ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([ids, *[pa.array([made[n]]) for n in names]], ["ids", *names])

    blocks = stored(rows.mapInArrow(
        align, f"ids array<{id_type}>, sizes array<long>, words binary, links binary, new binary, "
               "ends binary, pairs array<long>, times array<long>")
        .withColumn("block", F.monotonically_increasing_id()), large_rows=True)

    each = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "p"))
    counts = stored(each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count")))
    token_b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # At most one row for each token of B.
    highest = counts.groupBy(token_b.alias("b")).agg(F.max("count").alias("highest"))
    rated = counts.withColumn("b", token_b).join(F.broadcast(highest), "b") \
        .select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = each.select("block", "at", F.col("p.pairs").alias("pair")).join(rated, "pair") \
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("found"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i].as_py() for n in names[:-1]}
                found = batch.column("found")[i].values
                values = [found.field(n).to_numpy(zero_copy_only=False) for n in ("count", "best")] \
                    if found is not None else [np.zeros(0, np.int64), np.zeros(0, bool)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, *count_documents(row, *values)], ["id", *FIGURES, "groups"])

    figures = ", ".join(f"{n} long" for n in FIGURES)
    return blocks.drop("times").join(answers, "block", "left") \
        .mapInArrow(count, f"id {id_type}, {figures}, groups string").withColumnRenamed("id", id_col)
