"""Alignments equal a merge of both tokenizers' whole encodings."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coilwise.llm import alignment
from coilwise.llm.token_counts import byte_alphabet


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain(texts, files):
    """Counts, links and groups of every text, from the libraries' encodings of whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    one, other = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    alphabet = byte_alphabet()
    made = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = one.encode(whole.decode(), add_special_tokens=False).ids, other.encode(text or "")
        parts = [bytes(alphabet[c] for c in one.id_to_token(i)) for i in a], [
            bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i)
            else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or any(b"".join(p) != whole for p in parts):
            made.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        links, groups, i, j = [], [([], [])], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = ends[0][i], ends[1][j]
            if x <= y:
                groups[-1][0].append(a[i])
                i += 1
            if y <= x:
                groups[-1][1].append(b[j])
                j += 1
            if x == y:
                groups.append(([], []))
        made.append((a, b, links, groups[:-1]))
    count = Counter(x for m in made for x in m[2])
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(count[x] == best[x[1]] for x in links),
             sum(count[x] for x in links),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
            for a, b, links, groups in made]


TEXTS = [None, "", " ", "  two  spaces  ", "a\n\n b \t c", "it's we'll 'tis", "naïve café Ångström",
         "Привет мир 你好 世界 שלום", "emoji 👩‍👩‍👧 ok", "x▁y spoils this text only", "x and this one stays",
         "<|endoftext|> and </s> <s> <unk> <0x41>", "12345 67,89 -- ... !!", "\x00 \x1c   　 \u0085 end",
         "word " * 3000 + "end", "unbroken" * 2000, " lead", "trail ", "trail ", "zero​width ﻿ bom"]


def test_equals_a_merge_of_whole_encodings(spark, files):
    rows = [(None if i == 3 else i % 15, t, i) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    got = alignment.align_tokens(df, *files).collect()
    want = [(r[0], *w) for r, w in zip(rows, _plain(TEXTS, files))]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark, files):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 5), min_size=1, max_size=60), st.randoms(), st.integers(1, 9))
def test_pieces_of_any_size_give_all_overlaps(sizes, rnd, piece):
    a = np.cumsum(sizes)
    total = int(a[-1])
    b = np.array(sorted(rnd.sample(range(1, total), rnd.randint(0, total - 1)) + [total])) if total > 1 else a
    spans = lambda ends: list(zip([0, *ends.tolist()], ends.tolist()))
    want = [(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if max(s, t) < min(e, f)]
    left, right = alignment.overlaps(a, b, piece)
    assert list(zip(left.tolist(), right.tolist())) == want
