"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from fieldbook.llm import collocations
from invented import ODD_TEXTS, invented_texts

SCHEMA = "lang string, text string, phrase long, n string"


def plain_collocations(rows, max_words, least, most):
    counts = defaultdict(Counter)
    for lang, text, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        hidden = {
            p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 50 * found[p[i:j]]
        }
        rows = []
        for p, a in candidates.items():
            if p not in hidden:
                score, _, l, r = min(
                    (10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))
                )
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])}
    return out


def made_up_rows():
    random_ = random.Random(3)
    few = ["new", "york", "City", "of", "the", "the", "é", "a", "b", "x1"]
    texts = [" ".join(random_.choices(few, k=30)).replace(" of", random_.choice([" of", ", of", "\tof", "  of"])) for _ in range(80)]
    texts += invented_texts(20) + ODD_TEXTS * 12
    return [(random_.choice(["en", "en", "fr", None, "und"]), t, i, "x") for i, t in enumerate(texts)]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for max_words, least, most in ((3, 10, 2000), (4, 5, 15)):
        got = collocations.collocations(docs, max_words, least, most).collect()
        assert len(got) == len(set(got)) > 20
        assert {tuple(r) for r in got} == plain_collocations(rows, max_words, least, most)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_equal_fingerprints_are_told_apart_by_their_text(monkeypatch):
    monkeypatch.setattr(
        collocations.Stretch, "fingerprints", lambda self, length: np.zeros(max(0, len(self.piece) - length + 1), np.uint64)
    )
    rows = [{"lang": "en", "text": "a b a b c, a b"}, {"lang": "fr", "text": "a b"}, {"lang": None, "text": None}]
    everything = np.full(collocations.FILTER_BITS // 64, 2**64 - 1, np.uint64)
    counts = Counter()
    for part in collocations.spelled_phrases(iter([pa.RecordBatch.from_pylist(rows)]), [2, 3], everything):
        for row in part.to_pylist():
            counts[row["key"]] += row["n"]
    assert counts == {
        "en\t": 7, "en\ta b": 3, "en\tb a": 1, "en\tb c": 1, "fr\t": 2, "fr\ta b": 1, "en\ta b a": 1, "en\tb a b": 1,
        "en\ta b c": 1, "und\t": 0,
    }


def test_fingerprints_are_handed_on_in_few_bytes(spark):
    """Frequent ones are found whatever share they fall to, though no task hands on a row for each."""
    rows = [("en", t, i, "x") for i, t in enumerate(invented_texts(300))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).select("lang", "text")
    counts = Counter()
    for stretch, _ in collocations._stretches(iter(docs.toArrow().to_batches())):
        counts.update((stretch.fingerprints(1) & collocations._COUNTED).tolist())
    for least in (2, 12, 300):
        found = collocations.frequent_fingerprints(docs, [1], least)
        assert sorted(r.fingerprint for r in found.collect()) == sorted(f for f, n in counts.items() if n >= least)
    numbers = np.sort(np.random.default_rng(1).integers(0, 1 << 32, 100_000, np.uint32))
    packed = collocations._packed(numbers)
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 3.3 * len(numbers)
    assert (collocations._unpacked(pa.array([packed]), numbers.dtype) == numbers).all()
