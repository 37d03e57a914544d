"""Source comparison against a plain version with Python's unbounded whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fieldbook.llm import divergence
from invented import ODD_TEXTS, invented_texts

SCHEMA = "doc_id long, text string, lang string, source string, rank int, p double"


def plain_audit(rows, least_docs=3, most=200):
    found, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        found[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = sorted(s for x, s in groups if x == lang)
        whole = sum((found[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, q = {s: shares(found[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if found[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items)}
    return out


def test_equals_a_plain_version(spark):
    random_ = random.Random(4)
    texts = invented_texts(60, words=60) + ODD_TEXTS * 2 + ["Straße ÉTÉ Été x2y don't"] * 4
    rows = [
        (i, t, random_.choice(["en", "en", "en", "fr", None]), random_.choice(["a", "a", "b", "é", "z", "", None]), 7, 0.5)
        for i, t in enumerate(texts)
    ]
    rows += [(900, "alone", "xx", "a", 1, 1.0), (901, None, "xx", "b", 1, 1.0), (902, "only", "yy", "a", 1, 1.0)]
    docs, expected = spark.createDataFrame(rows, SCHEMA), plain_audit(rows, most=30)
    got = divergence.divergence_audit(docs, most_terms=30).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected
    # Many small cells give what one large cell gives.
    pairs = divergence.source_distances(*divergence.term_shares(docs), sources_per_block=2, cell_rows=40).collect()
    assert {tuple(r) for r in pairs} == {(lang, s, item, value) for lang, s, part, item, value, _ in expected if part == "pair"}


def test_empty_table(spark):
    assert divergence.divergence_audit(spark.createDataFrame([], SCHEMA)).count() == 0
