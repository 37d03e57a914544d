"""Packing: every id once and in order, hardly any padding, ids equal to the tokenizer's own."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fieldbook.llm import packing
from invented import ODD_TEXTS, invented_texts

SIGNS = [
    "don't I'LL we've, 'tis ,'s x'-s 'S it's.", "a,b.c;d -- (e) [f] {g} <h> #1 $2,000.50", "é, “q” ça—là é! ≠ x≠",
    "<|endoftext|> a<|startoftext|>b", "12345 ²³ ½ x²", "ﬁn İstanbul ΣΑΣ ẞ K", "tab\tnew\r\nline\x0b\x0c\x1c\x85\xa0end",
]


def whole_ids(tokenizer, texts):
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoding_by_words_equals_encoding_whole_texts():
    random_ = random.Random(2)
    letters = "abcXYZéÖİŉǅªĳ ’'',.;-()12 \t\nßΣ\u0327\u0301 漢<|>="
    texts = SIGNS + ODD_TEXTS + ["".join(random_.choices(letters, k=random_.randint(1, 60))) for _ in range(3000)]
    file = packing.tokenizer_file()
    tokenizer = Tokenizer.from_str(file)
    tokenizer.encode_special_tokens = True
    got = list(packing.WordEncoder(file).texts(packing.pa.array(texts)))
    for text, ids, expected in zip(texts, got, whole_ids(tokenizer, texts), strict=True):
        assert ids.tolist() == expected, repr(text)


def test_first_fit_is_that_of_a_plain_search():
    random_ = random.Random(1)
    for _ in range(50):
        lengths = sorted((random_.randint(1, 100) for _ in range(random_.randint(1, 80))), reverse=True)
        plain: list[list[int]] = []
        for length in lengths:
            for parts in plain:
                if sum(parts) + length <= 100:
                    parts.append(length)
                    break
            else:
                plain.append([length])
        assert [[b for _, _, b in parts] for parts in packing.first_fit(lengths, 100)] == plain


def test_every_id_lies_in_one_piece(spark):
    texts = ODD_TEXTS + invented_texts(150, words=900) + ["one two three. " * 9000, "same text"] * 2 + SIGNS
    rows = [(i if i % 40 else None, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, ids string")
    file = packing.tokenizer_file()
    tokenizer = Tokenizer.from_str(file)
    tokenizer.encode_special_tokens = True
    expected = {i: ids + [2] for i, ids in enumerate(whole_ids(tokenizer, texts)) if i % 40}
    packed = packing.pack_documents(docs, file, group_bytes=200_000, with_ids=True)
    pieces = packed.collect()
    found, laid = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length > 0
        laid[p.sequence_id][p.offset] = p.length
        if p.doc_id is not None:
            assert p.doc_tokens == len(expected[p.doc_id])
            found[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
    assert {i: sum((found[i][s] for s in sorted(found[i])), []) for i in found} == expected
    for i, parts in found.items():
        assert all(start == sum(len(parts[s]) for s in parts if s < start) for start in parts)
    for parts in laid.values():
        length = sum(parts.values())
        assert all(offset == sum(parts[o] for o in parts if o < offset) for offset in parts)
        assert length <= packing.SEQUENCE and length & (length - 1) == 0
    assert len(laid) > 3
    for row in packing.sequences(packed).collect():
        assert len(row.ids) == 4 * row.n_tokens == 4 * sum(laid[row.sequence_id].values())


def test_lengths_that_do_not_fit_together_are_cut():
    bins = packing.fill_up(packing.first_fit([51] * 11, 100), 100)
    sizes = [sum(b - a for _, a, b in parts) for parts in bins]
    assert sizes == [100] * 5 + [32, 16, 8, 4, 1]
    assert packing.fill_up([], 100) == []


def test_empty_table_and_padding(spark):
    file = packing.tokenizer_file()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, file).count() == 0
    odd = spark.createDataFrame([(1, 0, b"\x07\0\0\0", 1), (1, 1, b"\x08\0\0\0\x09\0\0\0", 2)], "sequence_id long, offset long, ids binary, length long")
    row = packing.sequences(odd, padding=5).first()
    assert row.n_tokens == 3 and np.frombuffer(row.ids, "<u4").tolist() == [7, 8, 9] + [5] * 4093
