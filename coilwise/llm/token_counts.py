"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

Whether a token sequence is the tokenizer's own encoding can be told from its
neighbouring pairs alone, so the encoding of a prefix is the encoding of some
shorter prefix plus one token. One left-to-right pass over a word therefore
gives the token count at each of its prefixes, and a running sum carries the
counts through the whole text. With them stored, truncation ("how many tokens
are the first 500 characters?") and budgets ("how much text fits 1,024 tokens?")
need no further encoding.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from coilwise.llm.batches import add_text_columns, broadcast_file

#: How byte-level BPE vocabularies split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Up to this many bytes, the tokens of many pieces are found side by side.
SHORT_PIECE = 40
_NEVER = 1 << 60
#: Base of the hashes that name byte strings, and the factor that spreads them over tables.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
#: Bits of a slot number in the tables of token hashes and of known neighbours.
_HASH_BITS, _PAIR_BITS = 20, 21


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts tokens at every prefix of a text, from the text of a tokenizer's JSON file."""

    def __init__(self, tokenizer_json: str | bytes):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        before = spec["pre_tokenizer"] or {}
        plain = (spec["model"]["type"] == "BPE" and before.get("type") == "ByteLevel"
                 and before.get("use_regex", True) and not before.get("add_prefix_space")
                 and not spec["normalizer"] and not spec["model"].get("ignore_merges"))
        added = spec.get("added_tokens", [])
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
        self.library = Tokenizer.from_str(json.dumps(spec))
        alphabet = byte_alphabet()
        self.ids = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                    if all(c in alphabet for c in token)}
        self.longest = max(map(len, self.ids))
        self.rank: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        vocab = spec["model"]["vocab"]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            made.setdefault(vocab[left + right], (*pair, rank))
        self.made = made
        self.ends: dict[int, list[tuple[int, int]]] = {}
        self.starts: dict[int, list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT)
        self.gap = regex.compile(r"\s{2,}")
        self.single_space = regex.compile(r"(?<=\S) (?=\S)")
        self.odd_space = regex.compile(r"\s | \s|^ | $")
        self.words: dict[str, bytes] = {}
        # Tokens by the hash of their bytes, with a table that rules out most other strings.
        named = [(self._hash(token), i, len(token)) for token, i in self.ids.items() if len(token) <= SHORT_PIECE]
        self.hashes, self.tokens, self.sizes = (
            np.array(x, t) for x, t in zip(zip(*sorted(named)), (np.uint64, np.int64, np.int64)))
        self.likely = np.zeros(1 << _HASH_BITS, bool)
        self.likely[self._slot(self.hashes, _HASH_BITS)] = True
        self.pairs = np.full(1 << _PAIR_BITS, -1, np.int64)
        self.pair_fits = np.zeros(1 << _PAIR_BITS, bool)

    @staticmethod
    def _hash(text: bytes) -> int:
        value = 0
        for byte in text:
            value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    @staticmethod
    def _slot(numbers: np.ndarray, bits: int) -> np.ndarray:
        return ((numbers * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts a token shows at one edge while it is merged, with the rank that ends each."""
        parts, gone = [], _NEVER
        while True:
            parts.append((token, gone))
            if token not in self.made:
                return parts
            *halves, gone = self.made[token]
            token = halves[side]

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding.

        They cannot if parts of them that exist at the same time merge across
        the border before either is used up inside its own token. Of equal
        merges the leftmost comes first.
        """
        if (known := self.fits.get((left, right))) is not None:
            return known
        ends = self.ends.get(left) or self.ends.setdefault(left, self._edge(left, 1))
        starts = self.starts.get(right) or self.starts.setdefault(right, self._edge(right, 0))
        rank = self.rank
        fits = not any((r := rank.get((a, b))) is not None and r < gone_a and r <= gone_b
                       for a, gone_a in ends for b, gone_b in starts)
        if len(self.fits) > 4 * REMEMBERED_WORDS:
            self.fits.clear()
        self.fits[left, right] = fits
        return fits

    def _all_neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_neighbours`` for many pairs; a table holds those asked for lately."""
        pair = left << 32 | right
        slot = self._slot(pair.view(np.uint64), _PAIR_BITS)
        fits, new = self.pair_fits[slot], self.pairs[slot] != pair
        if new.any():
            asked, at = np.unique(pair[new], return_inverse=True)
            found = np.fromiter((self._neighbours(p >> 32, p & 0xFFFFFFFF) for p in asked.tolist()), bool, len(asked))
            fits[new] = found[at]
            slot = self._slot(asked.view(np.uint64), _PAIR_BITS)
            self.pairs[slot], self.pair_fits[slot] = asked, found
            # Where two of them share a slot, only the one that was written last is known.
            self.pair_fits[slot] = np.where(self.pairs[slot] == asked, found, self.pair_fits[slot])
        return fits

    def _count_short(self, texts: list[bytes]) -> list[bytes]:
        """Token counts at every byte of many short pieces, which are ordered from long to short.

        All pieces take one end position at a time. The last token of a piece's beginning is
        the longest one that can stand behind the last token before it.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        width = int(sizes[0])
        chars = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
        hashes = np.zeros((width + 1, len(texts)), np.uint64)
        power = np.append(np.uint64(1), np.cumprod(np.full(width, _BASE)))
        for i in range(width):
            hashes[i + 1] = hashes[i] * _BASE + chars[:, i] + np.uint64(1)
        last, count = np.zeros((width + 1, len(texts)), np.int64), np.zeros((width + 1, len(texts)), np.int32)
        for end in range(1, width + 1):
            left = np.arange(np.searchsorted(-sizes, -end, "right"))
            for start in range(end):
                value = hashes[end, left] - hashes[start, left] * power[end - start]
                likely = self.likely[self._slot(value, _HASH_BITS)]
                at, value = left[likely], value[likely]
                found = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                fits = (self.hashes[found] == value) & (self.sizes[found] == end - start)
                at, token = at[fits], self.tokens[found[fits]]
                if start and len(at):
                    fits = self._all_neighbours(last[start, at], token)
                    at, token = at[fits], token[fits]
                if len(at):
                    last[end, at], count[end, at] = token, count[start, at] + 1
                    left = left[count[end, left] == 0]
                    if not len(left):
                        break
            else:
                raise ValueError("the vocabulary lacks a byte")
        ends = np.searchsorted(-sizes, -np.arange(width + 2), "right")
        made: list[bytes] = []
        for size in range(width, 0, -1):
            rows = count[1:size + 1, ends[size + 1]:ends[size]].T.tobytes()
            made += [rows[i:i + 4 * size] for i in range(0, len(rows), 4 * size)]
        return made

    def _count(self, pieces: set[str]) -> dict[str, bytes]:
        """Token counts at every character of many split-off pieces, as 32-bit integers."""
        texts = sorted(((p.encode(), p) for p in pieces), key=lambda x: -len(x[0]))
        long = sum(len(t) > SHORT_PIECE for t, _ in texts)
        made = {p: array("i", counts).tobytes()
                for p, counts in self._count_long([p for _, p in texts[:long]]).items()}
        if short := texts[long:]:
            for (text, piece), counts in zip(short, self._count_short([t for t, _ in short])):
                if len(text) != len(piece):
                    each = array("i", counts)
                    counts = array("i", [each[e - 1] for e in accumulate(len(c.encode()) for c in piece)]).tobytes()
                made[piece] = counts
        return made

    def _count_long(self, pieces: list[str]) -> dict[str, list[int]]:
        """The same for pieces of any length, one by one.

        Taken in order, neighbours share their beginnings, and the counts of a
        shared beginning are kept.
        """
        ids, longest, neighbours = self.ids, self.longest, self._neighbours
        before, last, count, made = b"", [-1], [0], {}
        for piece in sorted(pieces):
            text = piece.encode()
            same = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                same += 1
            del last[same + 1:], count[same + 1:]
            for end in range(same + 1, len(text) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(text[start:end])
                    if token is not None and (not start or neighbours(last[start], token)):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
                else:
                    raise ValueError("the vocabulary lacks a byte")
            before = text
            if len(text) == len(piece):
                made[piece] = count[1:]
            else:
                ends = np.cumsum([len(c.encode()) for c in piece]).tolist()
                made[piece] = [count[e] for e in ends]
        return made

    def _pieces(self, text: str) -> list[str]:
        # Later alphabets are classed by the library itself: Unicode versions differ there.
        if text.isascii() or max(text) < "Ͱ":
            return self.split.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, stretches: list[str]) -> None:
        """Remember the counts at every character of stretches without special tokens."""
        simple, others = [], []
        for s in stretches:
            (simple if s[1:].isalpha() and s.isascii() and s[0] == " " else others).append(s)
        pieces = {s: self._pieces(s) for s in others}
        gaps = {s: [g.span() for g in self.gap.finditer(s)] for s in others
                if len(s.split(None, 1)) != 1 or s[-1].isspace() or s[:2].isspace()}
        known = self._count({*simple, *(p for own in pieces.values() for p in own),
                             *(s[a:b] for s, spans in gaps.items() for a, b in spans)})
        self.words.update((s, known[s]) for s in simple)
        for s, own in pieces.items():
            if len(own) == 1 and own[0] not in CONTRACTIONS:
                self.words[s] = known[s]
                continue
            counts = array("i")
            base = 0
            for piece in own:
                local = array("i", known[piece])
                if piece in CONTRACTIONS and len(piece) == 3:
                    local = [1, 2, local[2]]  # cut short, the apostrophe stands alone
                counts.extend([base + x for x in local] if base else local)
                base = counts[-1]
            for a, b in gaps.get(s, ()) if len(own) > 1 else ():
                # A text that ends inside white space has it in one piece.
                before = counts[a - 1] if a else 0
                counts[a:b] = array("i", [before + x for x in array("i", known[s[a:b]])])
            self.words[s] = counts.tobytes()

    def _stretches(self, text: str) -> list[str]:
        """Cut a text before its single spaces; no piece or gap crosses such a cut."""
        parts = self.single_space.split(text) if self.odd_space.search(text) else text.split(" ")
        return [parts[0], *map(" ".__add__, parts[1:])]

    def _plain(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        parts = self._stretches(text)
        if new := set(parts).difference(self.words):
            self._learn(new)
        local = np.frombuffer(b"".join(map(self.words.__getitem__, parts)), np.int32)
        ends = np.fromiter(accumulate(map(len, parts)), np.int64, len(parts))
        totals = local[ends - 1].cumsum()
        return local + np.repeat(np.concatenate(([0], totals[:-1])),
                                 np.diff(ends, prepend=0)).astype(np.int32)

    def prepare(self, texts: list[str]) -> None:
        """Work out the words of many texts together, which costs less than one by one."""
        words: set[str] = set()
        for text in texts:
            words.update(self._stretches(text))
        words.discard("")
        if len(self.words) > REMEMBERED_WORDS:  # common words are likely to be among these texts'
            self.words = {w: self.words[w] for w in words if w in self.words}
        self._learn(words.difference(self.words))

    def counts(self, text: str) -> np.ndarray:
        """Entry i is the token count of the first i characters."""
        whole, base, at = [np.zeros(1, np.int32)], 0, 0
        for found in self.special.finditer(text) if self.special else ():
            # Cut short, a special token is ordinary text that joins what stands before it.
            part = self._plain(text[at:found.end() - 1])
            inner = found.start() - at
            total = base + (int(part[inner - 1]) if inner else 0) + 1
            whole += [part + base, np.array([total], np.int32)]
            base, at = total, found.end()
        whole.append(self._plain(text[at:]) + base)
        return np.concatenate(whole).astype(np.int32, copy=False)


@lru_cache(maxsize=1)
def _worker_counter(tokenizer_json: bytes) -> PrefixCounter:
    """The counter of this Python worker; its words serve one task after another."""
    return PrefixCounter(tokenizer_json)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``prefix_tokens``: entry i is the token count of the text's first i characters.

    The counts are those of the ``tokenizers`` library without added begin or end
    tokens; strings of special tokens inside a text count as one token each, as the
    library reads them. A null text counts as empty and has the one entry 0. Rows,
    repeated ones too, and other columns stay; a column already called
    ``prefix_tokens`` is replaced.
    """
    file = broadcast_file(docs.sparkSession, tokenizer_file)

    def start():
        counter = _worker_counter(file.value)

        def kernel(texts):
            texts = [t or "" for t in texts]
            counter.prepare(texts)
            counts = [counter.counts(t) for t in texts]
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(counts))]

        return kernel

    fields = StructType([StructField("prefix_tokens", ArrayType(IntegerType()))])
    return add_text_columns(docs, text_col, fields, start)


def tokens_of_prefix(n_chars: Column | int, prefixes: Column | str = "prefix_tokens") -> Column:
    """Tokens of the first ``n_chars`` characters (of the whole text if it is shorter)."""
    prefixes = F.col(prefixes) if isinstance(prefixes, str) else prefixes
    n = n_chars if isinstance(n_chars, Column) else F.lit(n_chars)
    return F.get(prefixes, F.least(n, F.size(prefixes) - 1)).cast("long")


def longest_prefix_within(budget: int, prefixes: Column | str = "prefix_tokens") -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens.

    Counts can fall as a text grows (a longer word may be one token), so the last
    entry within the budget is meant, not the first one beyond it.
    """
    prefixes = F.col(prefixes) if isinstance(prefixes, str) else prefixes
    fits = F.reverse(F.transform(prefixes, lambda n: n <= F.lit(budget)))
    return (F.size(prefixes) - F.array_position(fits, True)).cast("long")
