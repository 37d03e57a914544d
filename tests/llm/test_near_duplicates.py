from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fieldbook.llm import near_duplicates as nd
from fieldbook.llm.components import components
from invented import ODD_TEXTS, invented_texts


def shingle_set(t, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def by_hand(texts, width):
    sets = [shingle_set(t, width) for t in texts]
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(root)
        for i, x in enumerate(sets):
            for j in range(i):
                if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    return sets, root


def edited(t, n, random_):
    words = t.split()
    for _ in range(n):
        words[random_.randrange(len(words))] = f"new{random_.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(documents, width):
    random_ = random.Random(1)
    base = invented_texts(25, seed=9)
    texts = ODD_TEXTS + base + [edited(random_.choice(base), random_.randrange(8), random_) for _ in range(90)]
    texts += [base[0].upper(), base[0] + "\n", "one two", "One  two", "a"]
    texts += [edited(base[1], random_.randrange(12), random_) for _ in range(60)]  # a large group
    sets, root = by_hand(texts, width)
    rows = nd.near_duplicates(documents(texts), width).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root[row.doc_id]), texts[row.doc_id]
        assert row.kept == (row.component_id == row.doc_id)


def test_long_posting_lists_lose_no_link(documents, monkeypatch):
    """Made-up texts that share most words, in groups whose only links may lie across parts of a list."""
    monkeypatch.setattr(nd, "LIST_PART", 2)
    random_ = random.Random(5)
    base = invented_texts(1, seed=4, words=200)[0]
    texts = [base]
    for _ in range(70):
        texts.append(edited(random_.choice(texts[-4:]), random_.randrange(1, 9), random_))
    _, root = by_hand(texts, 2)
    assert 1 < len(set(root)) < 35
    assert {r.doc_id: r.component_id for r in nd.near_duplicates(documents(texts), 2).collect()} == dict(enumerate(root))


def test_copies_meet_whatever_shares_their_block(documents):
    """Made-up texts: exact and near copies, one half among many short texts and the other half alone."""
    random_ = random.Random(3)
    base = invented_texts(12, seed=6, words=300)
    texts = base + [f"short {i}" for i in range(3000)]
    crowded = documents(texts).select("doc_id", "text").coalesce(1)
    copies = [t if i % 2 else edited(t, 2, random_) for i, t in enumerate(base)]
    alone = documents(copies).coalesce(1).selectExpr("doc_id + 10000 as doc_id", "text")
    rows = nd.near_duplicates(crowded.union(alone)).collect()
    assert {r.doc_id - 10000: r.component_id for r in rows if r.doc_id >= 10000} == {i: i for i in range(len(base))}


def test_comparing_many_texts_takes_little_memory():
    """Made-up texts of 4 MB, in pairs of which every second one is alike."""
    texts = [t for t in invented_texts(3000, seed=8, words=200) for _ in range(2)]
    texts[1::4] = [f"other {t[::-1]}" for t in texts[1::4]]
    ids = np.arange(len(texts))
    rows = pa.table({"list": ids // 2, "id": ids, "component": ids, "text": texts})
    tracemalloc.start()
    links = nd._joining_links(rows, 5, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links["u"].to_pylist() == ids[2::4].tolist()
    assert peak < 100e6


def test_one_document_of_each_group_stays(documents):
    docs = documents(["same words here " * 3, None, "same words here " * 3, "", "other"])
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]
    assert nd.near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = [*random.Random(2).sample(chain, len(chain)), (7, 5), (5, 9), (9, 7), (3, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, 7: 5, 9: 5}
