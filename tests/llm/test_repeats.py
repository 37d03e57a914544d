from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldbook.llm import byte_repeats, word_repeats
from invented import ODD_TEXTS, invented_texts


def gone(texts, length):
    """By hand: which items of each text lie in a window that also starts elsewhere."""
    windows = Counter(tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        marks = [False] * len(t)
        for i in range(len(t) - length + 1):
            if windows[tuple(t[i : i + length])] > 1:
                marks[i : i + length] = [True] * length
        out.append(marks)
    return out


def tricky_texts():
    random_ = random.Random(4)
    base = invented_texts(12, seed=2, words=200)
    texts = [*ODD_TEXTS, *base, base[3], "é" * 150 + "x", "ab" * 130, "ab" * 130 + "c", "z" * 200, "w " * 34, "w " * 35, "w " * 36]
    for _ in range(60):  # passages of all lengths around the window, in other surroundings
        t = random_.choice(base)
        a = random_.randrange(len(t) - 100)
        texts.append(invented_texts(1, random_.random(), 30)[0] + t[a : a + random_.randrange(150, 400)] + f" {random_.random()} tail")
    return texts


def test_bytes_match_counting_all_windows(documents):
    texts = tricky_texts()
    data = [(t or "").encode() for t in texts]
    rows = byte_repeats.without_repeats(documents(texts)).collect()
    assert len(rows) == len(texts)
    want = gone(data, 200)
    for row in rows:
        marks, own = want[row.doc_id], data[row.doc_id]
        kept = bytes(b for b, m in zip(own, marks, strict=True) if not m)
        spans = sum(m and not before for m, before in zip(marks, [False, *marks], strict=False))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), sum(marks), spans), texts[row.doc_id]
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_words_match_counting_all_windows(documents):
    texts = tricky_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    rows = word_repeats.without_repeats(documents(texts)).collect()
    assert len(rows) == len(texts)
    want = gone(words, 35)
    for row in rows:
        marks, own = want[row.doc_id], words[row.doc_id]
        kept = " ".join(w for w, m in zip(own, marks, strict=True) if not m)
        assert (row.n_words, row.n_removed, row.kept) == (len(own), sum(marks), kept), texts[row.doc_id]
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("module", [byte_repeats, word_repeats])
def test_no_documents(documents, module):
    assert module.without_repeats(documents([])).count() == 0


def test_backward_search_counts_matches():
    random_ = np.random.default_rng(3)
    for top in (1, 3, 40):
        symbols = np.append(random_.integers(1, top + 1, 300), 0)
        ends = np.arange(30, 300)
        got = word_repeats.Index(symbols, 24).matching(symbols, ends, np.full(len(ends), 20))
        runs = [tuple(symbols[i : i + n]) for n in range(1, 21) for i in range(300 - n + 1)]
        times = Counter(runs)
        want = [max([n for n in range(1, 21) if times[tuple(symbols[e - n + 1 : e + 1])] > 1], default=0) for e in ends]
        assert got.tolist() == want


def test_wavelet_rank():
    symbols = np.random.default_rng(0).integers(0, 37, 1000)
    tree = word_repeats.WaveletTree(symbols)
    at = np.arange(0, 1001, 7)
    for symbol in (0, 5, 36):
        assert tree.rank(np.full(len(at), symbol), at).tolist() == [int((symbols[:x] == symbol).sum()) for x in at]


def test_segments_given_out_of_order_are_compared():
    said = pa.array([b"q" * 40 + b"r" * 200, b"s" * 3 + b"r" * 200], pa.binary())
    assert byte_repeats.repeated_in(said, np.array([40, 3])).tolist() == [False] * 40 + [True] + [False] * 3 + [True]
