from __future__ import annotations

import hashlib
import re

import pytest

from fieldbook.llm import decontamination
from invented import ODD_TEXTS, invented_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(t):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))


def by_hand(t, items):
    own, hit, names = words(t), set(), set()
    for name, item in items:
        w = words(item)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            for i in range(len(own) - n + 1):
                if own[i : i + n] == w[k : k + n]:
                    hit.update(range(i, i + n))
                    names.add(str(name))
    joined = ",".join(sorted(names))
    return len(own), len(hit), len(names), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 500])
def test_matches_plain_search(spark, documents, pass_bytes):
    items = list(enumerate(invented_texts(12, seed=5, words=40)))
    items += [(12, None), (13, ""), (14, "Zyx, wvu"), (15, "only-here"), (16, items[3][1]), (17, "same same same same same same same same same same same same")]
    texts = ODD_TEXTS + invented_texts(30, seed=6)
    texts += [
        texts[20] + " " + items[2][1].upper() + texts[21], items[3][1], "x " * 400 + " ".join(words(items[4][1])[3:15]),
        "so ZYX wvu", "only here", "same " * 40, " ".join(words(items[5][1])[:9]), " ".join(words(items[5][1])[:10]),
    ]
    rows = decontamination.contamination(
        documents(texts), spark.createDataFrame(items, "item_id int, text string"), pass_bytes
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == by_hand(texts[row.doc_id], items), texts[row.doc_id]


def test_clean_documents(spark, documents):
    items = spark.createDataFrame([(1, "a passage of the benchmark that nobody should have learnt by heart")], "item_id int, text string")
    docs = documents(["clean", None, "Here: a passage of the benchmark that nobody should have learnt by heart."])
    kept = decontamination.clean_documents(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    nameless = items.selectExpr("CAST(NULL AS INT) AS item_id", "text")
    assert sorted(r.doc_id for r in decontamination.clean_documents(docs, nameless).collect()) == [0, 1]
    hits = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in decontamination.contamination(docs, nameless).collect()}
    assert hits == {0: (0, 0, False), 1: (0, 0, False), 2: (12, 0, True)}
    assert decontamination.clean_documents(docs, items.limit(0)).count() == 3
    assert decontamination.contamination(docs.limit(0), items).count() == 0
