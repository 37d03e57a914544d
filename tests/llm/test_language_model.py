from __future__ import annotations

import math
import re
import tempfile
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from fieldbook.llm import language_model as lm
from fieldbook.session import checkpoint_root
from invented import ODD_TEXTS, invented_texts


@pytest.mark.parametrize("values", [[], [0], [5, 6, 7, 900, 901, 10**9], list(range(300)), [2**40, 2**50]])
def test_elias_fano_finds_what_it_holds(values):
    held = lm.EliasFano.of(np.array(values, np.int64))
    asked = np.array(sorted({*values, *(v + 1 for v in values), *(v - 1 for v in values), 3, 2**55}), np.int64)
    want = [values.index(v) if v in values else -1 for v in asked]
    assert held.find(asked).tolist() == want


def tokens(t):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


@pytest.mark.parametrize("share", [lm.LOOKUP_SHARE, 1 / 300])
def test_base_scores_and_held_out_fold(documents, monkeypatch, share):
    monkeypatch.setattr(lm, "LOOKUP_SHARE", share)  # the second leaves most words to the join
    monkeypatch.setattr(lm, "NGRAM_SHARE", max(share, lm.NGRAM_SHARE))
    texts = ODD_TEXTS + invented_texts(60)
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    seen = Counter(w for i, t in enumerate(texts) if i not in held for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    rows = lm.held_out_scores(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(own), n)
        assert row.n_known == sum(seen[w] > 0 for w in own)
        assert math.isclose(row.base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert row.score < 0


def test_probabilities_after_a_context_sum_to_one(documents):
    docs = documents(["a b a b c", "a b c a", "b c a b"] * 5)
    model, _ = lm.train(docs)
    words = ["a", "b", "c", None]
    block = next(lm.text.blocks(lm.pa.array(["a b c"])))
    _, hashes = lm.tokens(block)
    code = dict(zip(words, hashes, strict=True))
    for context in ["a"], ["b"], ["a", "b"], ["c", "b"], ["b", "c"]:
        total = 0.0
        for word in words:
            run = np.array([*(code[w] for w in context), code[word]], np.uint64)
            count, number = model.look_up(run)
            single = np.log10((np.maximum(count, 0) + 1) / (model.total + model.distinct + 1))
            total += 10 ** model.log_probabilities(np.zeros(len(run), int), number, single)[-1]
        assert 0.95 < total <= 1.01  # what lacks is the share of unseen words, and rounding


def test_context_helps_on_unseen_texts(documents):
    """Sentences of a fixed order: the model must beat single words on the held-out fold."""
    parts = [["the", "a"], ["cat", "dog", "bird"], ["sees", "hears"], ["it", "us"]]
    texts = [" ".join(p[(i // 3**k + k) % len(p)] for k in range(4) for p in [parts[k]]) + " " for i in range(300)]
    rows = lm.held_out_scores(documents([t * 3 for t in texts])).filter("held_out").collect()
    assert rows and all(r.score > r.base_score + 2 for r in rows)


@pytest.mark.parametrize("bits", [2, 5, 8])
def test_rare_runs_count_as_well(documents, monkeypatch, bits):
    """However few n-grams the trie has room for, scores are those of the whole model."""
    texts = ODD_TEXTS + [t for t in invented_texts(30, words=60) for _ in range(3)]
    whole = {r.doc_id: r for r in lm.held_out_scores(documents(texts)).collect()}
    monkeypatch.setattr(lm, "NGRAM_SHARE", 2.0**-bits)
    for row in lm.held_out_scores(documents(texts)).collect():
        assert abs(row.score - whole[row.doc_id].score) < 0.001 * row.n_tokens + 1e-6


@pytest.mark.parametrize("size", [30, 400])
def test_parts_agree_with_the_whole(documents, monkeypatch, size):
    """However many parts the corpus and its most frequent words are dealt to, scores are the same."""
    texts = ODD_TEXTS + [t for t in invented_texts(30, words=60) for _ in range(3)]
    monkeypatch.setattr(lm, "NGRAM_SHARE", 2.0**-7)
    monkeypatch.setattr(lm, "LOOKUP_SHARE", 2.0**-9)
    whole = {r.doc_id: r for r in lm.held_out_scores(documents(texts)).collect()}
    monkeypatch.setattr(lm, "PART_TOKENS", size)
    for row in lm.held_out_scores(documents(texts)).collect():
        assert row.n_known == whole[row.doc_id].n_known
        assert math.isclose(row.score, whole[row.doc_id].score, rel_tol=1e-6)


def test_scoring_takes_little_disk(spark, documents, monkeypatch):
    """What lies on disk while scores are read are some bytes a token, not some rows."""
    monkeypatch.setattr(lm, "NGRAM_SHARE", 2.0**-10)  # most n-grams are not in the trie
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, 500) % 50_000) for _ in range(400)]  # made up for the test

    def files():
        folders = [*Path(tempfile.gettempdir()).glob("blockmgr-*"), Path(checkpoint_root(spark).removeprefix("file:"))]
        return {f: f.stat().st_size for folder in folders for f in folder.rglob("*") if f.is_file()}

    docs, before = documents(texts), files()
    rows = lm.held_out_scores(docs).toLocalIterator()
    next(rows)
    took = sum(size for f, size in files().items() if f not in before)
    assert took < 15 * 400 * 501
    assert sum(1 for _ in rows) == 399


def test_no_documents(documents):
    assert lm.held_out_scores(documents([])).count() == 0
