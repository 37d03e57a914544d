from __future__ import annotations

import numpy as np

from fieldbook.llm import pieces, token_counts
from invented import ODD_TEXTS, invented_texts


def test_round_trip_of_odd_and_long_texts(documents):
    texts = ODD_TEXTS + invented_texts(20) + ["▁ literal ▁▁", "tab\tnew\nline  two", "漢字 ok" * 3000, "<0x0A> <s>"]
    rows = pieces.piece_encodings(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.round_trip
        assert row.n_pieces == len(row.piece_ids or [])
        assert bool(row.n_pieces) == bool(texts[row.doc_id])


def test_best_segmentation_is_the_best_of_all():
    vocabulary = (("", False), *((f"<0x{i:02X}>", True) for i in range(256)))
    vocabulary += tuple((x, False) for x in [" ", "a", "b", "ab", " ab", "ba", "bab", " a", "aab"])
    coder = pieces.PieceCoder(vocabulary)
    score = {piece: own for piece, (_, _, own) in coder.automaton.items()}

    def best(t):
        return max([score[t[:k]] + best(t[k:]) for k in range(1, len(t) + 1) if t[:k] in score], default=-1e9) if t else 0.0

    for t in ["ab", "abab", "aabbab", "bababa ab", "a b ab aab"]:
        ids = coder.encode(t)
        assert coder.decode(ids).decode() == t
        assert np.isclose(sum(score[vocabulary[i][0]] for i in ids), best(" " + t))


def test_texts_only_fall_apart_where_no_piece_reaches():
    text = "ab, cd  ef.gh\n²x 12"
    assert pieces.segment_pattern(["ab", "c", " ef", ",", "12"]).findall(text) == [
        "ab", ",", " cd", "  ef", ".", "gh", "\n", "²x", " 12"
    ]
    # A piece joins h to the point, and another g to h, so neither is taken from the sign before it.
    assert pieces.segment_pattern([".h", "gh", "ab"]).findall(text)[3:6] == ["  ef", ".gh\n", "²x"]
    assert "".join(pieces.segment_pattern([]).findall(text)) == text


def test_histogram_answers_every_limit(documents):
    texts = ODD_TEXTS + invented_texts(40)
    ranks = token_counts.rank_file()
    lengths = [len(token_counts._encoding(ranks).encode_ordinary(t or "")) for t in texts]
    sums = token_counts.token_count_report(documents(texts)).cache()
    for row in sums.collect():
        limit = row.n_tokens
        assert row.n_docs == lengths.count(limit)
        assert row.truncated_total == sum(min(x, limit) for x in lengths)
        assert (row.longer_docs, row.longer_tokens) == (sum(x > limit for x in lengths), sum(x for x in lengths if x > limit))
        assert np.isclose(row.quantile, np.mean([x <= limit for x in lengths]))
    limits = [0, 1, 50, 77, 10**6]
    got = {r.context_limit: r.truncated_total for r in token_counts.truncated_totals(sums, limits).collect()}
    assert got == {x: sum(min(n, x) for n in lengths) for x in limits}
    assert token_counts.token_count_report(documents([])).count() == 0


def test_long_white_space_counts_as_encoded_at_once():
    ranks = token_counts.rank_file()
    run = token_counts.LONG_RUN
    for text in ["a" + " " * run + "b", "a" + " \n" * run + " ", "\t" * (run + 1) + "x  y" + "\n" * run + ".", " " * run, " " * (run - 1) + "é"]:
        assert token_counts.count_tokens(ranks, text) == len(token_counts._encoding(ranks).encode_ordinary(text))
    # Too long to be split by the pattern.
    assert token_counts.count_tokens(ranks, "a" + " " * 1_000_001 + "b" + "\n" * 2_000_000) > 2


def test_suffix_sums_cross_pages(spark):
    lengths = [0, 5, 4095, 4096, 4097, 9000, 9000, 50000]
    histogram = spark.createDataFrame([(x, lengths.count(x)) for x in set(lengths)], "n_tokens long, n_docs long")
    for row in token_counts.with_suffix_sums(histogram).collect():
        assert row.truncated_total == sum(min(x, row.n_tokens) for x in lengths)
