"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Every stretch of a text starts as single characters. Its adjacent pairs that form
a piece stand on an agenda ordered by score, then from left to right; the first
is merged, the pairs beside it are renewed, and so on until the agenda is empty.
Pieces never run past a word's end, so words are encoded once and remembered.
In each Arrow batch the words that are new are also encoded by the sentencepiece
library, and a single difference stops the job.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from coilwise.llm.batches import add_text_columns, broadcast_file

SPACE = "▁"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Up to this length, the agendas of many words are worked off side by side.
SHORT_WORD = 40
#: Text encoded at once; its words, one by one, take many times the room.
ENCODED_BYTES = 1 << 19
_NONE = np.iinfo(np.int64).max


class PieceCodec:
    """Encodes with a merge agenda; ``model`` holds the bytes of a sentencepiece model file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = {sp.id_to_piece(i): i for i in range(len(sp))
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        if any(regex.search(f"[^{SPACE}]{SPACE}", piece) for piece in known):
            raise ValueError("this vocabulary has pieces that run past a word's end")
        self.size = len(sp)
        self.end = sp.eos_id()
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # A character without a piece of its own gets a number past the vocabulary.
        self.symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in known.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        number = lambda part: int(self.symbol[ord(part)]) if len(part) == 1 else known.get(part)
        order = {s: k for k, s in enumerate(sorted({sp.get_score(i) for i in known.values()},
                                                   reverse=True))}
        pairs = {}
        for piece, i in known.items():
            for cut in range(1, len(piece)):
                left, right = number(piece[:cut]), number(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = order[sp.get_score(i)], i
        self.pairs = pairs
        self.keys = np.array(sorted(pairs) or [-1], np.int64)
        self.ranks = np.array([pairs.get(k, (0, 0))[0] for k in self.keys.tolist()], np.int64)
        self.merged = np.array([pairs.get(k, (0, 0))[1] for k in self.keys.tolist()], np.int64)
        self.words: dict[str, bytes] = {}
        self.stretch = regex.compile(f"{SPACE}+[^{SPACE}]*")

    def _long(self, symbols: list[int]) -> list[int]:
        """Work off the agenda of one stretch of any length."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def note(i: int) -> None:
            if i >= 0 and after[i] < n:
                pair = symbols[i] << 32 | symbols[after[i]]
                if pair in self.pairs:
                    heapq.heappush(agenda, (self.pairs[pair][0], i, pair, after[i]))

        for i in range(n - 1):
            note(i)
        while agenda:
            _, i, pair, j = heapq.heappop(agenda)
            if symbols[i] < 0 or after[i] != j or symbols[i] << 32 | symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = self.pairs[pair][1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            note(before[i])
            note(i)
        return [s for s in symbols if s >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)

    def _short(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Work off many agendas at once, one merge in each per step."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        done_symbols, done_words = [], []
        pair = np.full(len(symbols), -1)
        same = np.flatnonzero(word[1:] == word[:-1])
        pair[same] = self._rank(symbols[same], symbols[same + 1])
        while len(symbols):
            place = np.arange(len(symbols))
            order = np.where(pair >= 0, self.ranks[pair] << 32 | place, _NONE)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(order, first)
            open_ = np.repeat(best != _NONE, np.diff(first, append=len(word)))
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            at = best[best != _NONE] & 0xFFFFFFFF
            symbols[at] = self.merged[pair[at]]
            keep = open_
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            at = moved[at]
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            for i in (at, at[at > 0] - 1):
                last = i + 1 >= len(word)
                j = np.where(last, i, i + 1)
                pair[i] = np.where(~last & (word[i] == word[j]),
                                   self._rank(symbols[i], symbols[j]), -1)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(sizes))

    def _ids(self, symbols: list[int]) -> list[int]:
        """Piece ids; a character without a piece becomes the ids of its bytes."""
        out: list[int] = []
        for s in symbols:
            out += [s] if s < self.size else [self.bytes[b] for b in chr(s - self.size).encode()]
        return out

    def learn(self, words: set[str]) -> None:
        """Encode new words (each with its leading spaces) and check them with the library."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        words = list(words.difference(self.words))
        made: dict[str, list[int]] = {}
        short = [w for w in words if len(w) <= SHORT_WORD]
        if short:
            points = np.frombuffer("".join(short).encode("utf-32-le"), np.uint32)
            symbols, sizes = self._short(self.symbol[points], np.fromiter(map(len, short), np.int64))
            ends, flat = np.cumsum(sizes).tolist(), symbols.tolist()
            start = 0
            for w, end in zip(short, ends):
                made[w] = flat[start:end]
                start = end
        for w in words:
            if len(w) > SHORT_WORD:
                made[w] = self._long([int(self.symbol[ord(c)]) for c in w])
        for w, symbols in made.items():
            if max(symbols) >= self.size:
                made[w] = self._ids(symbols)
        # The library puts one space before a text by itself.
        for w, ids in zip(words, self.library.encode([w[1:] for w in words], num_threads=1)):
            if ids != made[w] and w != SPACE:
                raise RuntimeError(f"the library encodes {w!r} as {ids}, not {made[w]}")
            self.words[w] = np.array(made[w], np.int32).tobytes()

    def stretches(self, text: str) -> list[str]:
        """The words of a text, each with the spaces before it."""
        if not text:
            return []
        if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            return self.stretch.findall(SPACE + text.replace(" ", SPACE))
        return [SPACE + w for w in text.split(" ")]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with an end id."""
        parts = [self.stretches(t) for t in texts]
        self.learn(set().union(*parts))
        end = np.array([self.end], np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, own)) + end, np.int32)
                for own in parts]


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (the text's piece ids and an end id) and ``decoded`` (the text read back).

    ``ids`` are those of the sentencepiece library for the same model; ``decoded``
    is its ``decode(ids)``. A null text counts as empty: its only id is the end id.
    Rows, repeated ones too, and other columns stay; columns already called ``ids``
    or ``decoded`` are replaced.
    """
    file = broadcast_file(docs.sparkSession, model_file)

    def start():
        codec = PieceCodec(file.value)

        def kernel(texts):
            ids = codec.encode([t or "" for t in texts])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            decoded = [codec.library.decode(i.tolist()) for i in ids]
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids)), decoded]

        return kernel

    fields = StructType([StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return add_text_columns(docs, text_col, fields, start, ENCODED_BYTES)
