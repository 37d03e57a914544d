from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
import pytest

from fieldbook.llm import quality
from invented import ODD_TEXTS, invented_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(t):
    t = t or ""
    words = WORD.findall(t)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, x in enumerate(triples) if triples.count(x) > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in t.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
        len(repeated), failed,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fifth is abusive, every seventh is table junk."""
    texts, rows = invented_texts(400, seed=3), []
    for i in range(len(texts)):
        if i % 5 == 1:
            texts[i] = texts[i][:200] + " you nasty scoundrel, vile brute " + texts[i][200:]
        if i % 7 == 2:
            texts[i] = texts[i].replace(" ", " | ")
        rows.append((i, int(i % 7 != 2), int(i % 5 == 1)))
    return texts, spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_counts_match_plain_python(documents, labelled):
    texts = ODD_TEXTS + invented_texts(20) + ["a b c " * 100, "$ # <b> |\n$ # <b> |"]
    rows = quality.quality_report(documents(texts), labelled[1].limit(0)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:7] == by_hand(texts[row.doc_id])
        assert row.kept == (not row.base_failed)  # without labels nothing more is rejected


def test_classifier_rejects_unseen_bad_documents(documents, labelled):
    texts, labels = labelled
    rows = quality.quality_report(documents(texts), labels.filter("doc_id < 300")).filter("doc_id >= 300").collect()
    wrong = [r.doc_id for r in rows if not r.base_failed and r.kept != (r.doc_id % 5 != 1 and r.doc_id % 7 != 2)]
    assert len(wrong) <= 2


def test_every_labelled_document_is_learnt_from(documents, labelled):
    """Fitted in two parts, neither of which holds all examples."""
    texts, labels = labelled
    docs, known = documents(texts), labels.filter("doc_id < 300")
    judged = docs.select("doc_id", quality.judge(quality.train(docs, known, 150)).alias("j")).select("doc_id", "j.*")
    rows = judged.filter("doc_id >= 300 and not base_failed").collect()
    wrong = [r.doc_id for r in rows if r.kept != (r.doc_id % 5 != 1 and r.doc_id % 7 != 2)]
    assert len(wrong) <= 5


def test_good_documents_keep_their_columns(documents, labelled):
    texts, labels = labelled
    docs = documents(texts + [None])
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} <= {i for i in range(400)}


def test_empty_table(documents, labelled):
    docs = documents([])
    assert quality.quality_report(docs, labelled[1]).count() == 0


def test_texts_without_a_label_are_not_shuffled_for_training(spark, documents, labelled):
    """Even where the labels are too many to send to every task."""
    texts, labels = labelled
    docs, known = documents(texts), labels.filter("doc_id < 40")
    passed = {r.doc_id for r in quality._maybe_labelled(docs, known).collect()}
    assert passed >= set(range(40)) and len(passed) <= 42


def test_a_part_is_fitted_in_little_memory():
    """Its features take a few times the room of its texts, and the steps of the fit hardly more."""
    texts = invented_texts(3000, words=400)
    part = pa.table({
        "doc_id": range(3000), "text": texts, "low_quality": [i % 3 == 0 for i in range(3000)],
        "toxic": [i % 5 == 0 for i in range(3000)],
    })
    quality._log_odds(part.slice(0, 10))  # tables that are made once
    tracemalloc.start()
    try:
        assert quality._log_odds(part).num_rows
        assert tracemalloc.get_traced_memory()[1] < 75e6
    finally:
        tracemalloc.stop()
