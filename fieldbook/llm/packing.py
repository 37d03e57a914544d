"""Packs encoded documents into training sequences of a fixed length with next to no padding.

Documents are dealt at random into groups of a few megabytes and every group is packed on its own, so
the work spreads over any number of tasks and no task grows with the corpus.  Within a group pieces go
into bins by first-fit decreasing: longest first, each into the first bin with room for it, which a
tournament tree over the bins' free room finds in a logarithmic number of steps.  What room is left over
is filled by cutting up the emptiest bins.  The rest of a group, less than one sequence, becomes sequences
whose lengths are powers of two; these need no padding either.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fieldbook.llm.text import LOWER, _byte_class, blocks
from fieldbook.llm.vocabulary import first_bytes, spelled

SEQUENCE = 4096
#: About how much text, and what each document counts besides its text, makes a group.
GROUP_BYTES, ROW_BYTES = 1 << 24, 100
#: Encoded words a task remembers, and the longest word it does.
REMEMBERED, LONGEST = 300_000, 60
_BLOCK_BYTES = 1 << 22
_SPACED = _byte_class((0x20, 0x20), (0x09, 0x0D))
_LETTER = ~_byte_class((0x41, 0x5A), (0x61, 0x7A))
_SIGN = ~_byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_PIECE = "doc_id long, start long, doc_tokens long, ids binary"
_PACKED_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer with word ends in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word; equal to encoding them whole, for a tokenizer that drops white space.

    Its pre-tokenizer parts letters from signs, so a word is also cut between an ASCII letter and an ASCII
    sign.  Apostrophes are left alone, since some endings (``'s``) take theirs along.
    """

    def __init__(self, tokenizer: str):
        self.whole = Tokenizer.from_str(tokenizer)
        self.whole.encode_special_tokens = True
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.remembered = lru_cache(REMEMBERED)(self.word)

    def word(self, word: str) -> bytes:
        lowered = word.lower()
        if lowered.isalpha() and max(lowered) < "\u0250":
            # Latin letters are one word to the pre-tokenizer, and lower case is their only normal form.
            if not lowered.isascii():
                (lowered, _), = self.bytes.pre_tokenize_str(lowered)
            ids = [token.id for token in self.whole.model.tokenize(lowered)]
        else:
            ids = self.whole.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for block in blocks(column, _BLOCK_BYTES):
            data = LOWER[block.data]
            inside, letter, sign = _SPACED[data], _LETTER[data], _SIGN[data]
            first = first_bytes(block, inside)
            first[1:] |= (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
            starts = np.flatnonzero(first)
            words = spelled(data, inside, starts)
            coded = [
                self.remembered(w) if len(w) <= LONGEST else self.word(w)
                for w in words.dictionary.to_numpy(zero_copy_only=False)
            ]
            sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            ids, places = np.frombuffer(b"".join(coded), "<u4"), np.cumsum(sizes) - sizes
            codes = words.indices.to_numpy(zero_copy_only=False)
            tokens = np.concatenate([[0], np.cumsum(sizes[codes])])
            bounds = tokens[np.searchsorted(starts, block.offsets)]
            shift = np.repeat(places[codes] - tokens[:-1], sizes[codes])
            encoded = ids[np.arange(tokens[-1]) + shift]
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield encoded[a:b]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _piece_table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    types = {"doc_id": pa.int64(), "start": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def encoded_pieces(docs: DataFrame, tokenizer: str, end: int = 2) -> DataFrame:
    """Each document's ids with ``end`` after them, cut every ``SEQUENCE`` ids: doc_id, start, doc_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null text is an empty one: just the end.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.texts(batch["text"])):
                data, total = ids.astype("<u4").tobytes() + end.to_bytes(4, "little"), len(ids) + 1
                for start in range(0, total, SEQUENCE):
                    rows.append((doc_id, start, total, data[4 * start : 4 * (start + SEQUENCE)]))
                    held += SEQUENCE
                    if held > 1 << 22:
                        yield _piece_table(rows)
                        rows, held = [], 0
            yield _piece_table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECE)


class Tournament:
    """Bins of equal size; finds the first one with room for a piece."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [room] * (2 * self.leaves)

    def place(self, need: int) -> int:
        """Put a piece into the first bin that has room for it, which must exist, and return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < need:
                node += 1
        place = node - self.leaves
        room[node] -= need
        node //= 2
        while node:
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
            node //= 2
        return place


def first_fit(lengths: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Bins of (piece, from, to) for pieces whose lengths come longest first; no piece exceeds ``room``."""
    bins: list[list[tuple[int, int, int]]] = []
    tree = Tournament(len(lengths), room)
    for piece, length in enumerate(lengths):
        place = tree.place(length)
        if place == len(bins):
            bins.append([])
        bins[place].append((piece, 0, length))
    return bins


def fill_up(bins: list[list[tuple[int, int, int]]], room: int) -> list[list[tuple[int, int, int]]]:
    """Cut up the emptiest bins to fill the others, and split what remains at powers of two."""
    def size(parts: list[tuple[int, int, int]]) -> int:
        return sum(b - a for _, a, b in parts)

    waiting = deque(sorted(bins, key=size, reverse=True))
    full, spare = [], []

    def move(target: list[tuple[int, int, int]], wanted: int) -> int:
        """Fill ``target`` from the spare pieces; returns what is still missing."""
        while wanted and (spare or waiting):
            if not spare:
                spare.extend(waiting.pop())
            piece, a, b = spare.pop()
            cut = max(a, b - wanted)
            target.append((piece, cut, b))
            wanted -= b - cut
            if cut > a:
                spare.append((piece, a, cut))
        return wanted

    while waiting:
        full.append(waiting.popleft())
        if move(full[-1], room - size(full[-1])):
            spare = full.pop()
    while spare:
        full.append([])
        move(full[-1], 1 << (size(spare).bit_length() - 1))
    return full


def pack_documents(
    docs: DataFrame, tokenizer: str, end: int = 2, group_bytes: int = GROUP_BYTES, with_ids: bool = False
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and lay them out in sequences of at most ``SEQUENCE`` ids.

    One row per piece of a document: doc_id, start (the document's ids before the piece), length, ids_crc32,
    doc_tokens, sequence_id and offset (the piece's place in its sequence); ``with_ids`` adds the ids as
    little-endian unsigned 32-bit numbers.  Every document ends with the id ``end``, so a null or empty text
    is one id.  Rows are documents even where their ids repeat or are null.  An empty table gives no rows.
    """
    size = docs.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    groups = max(1, -(-size // group_bytes))

    def pack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        doc_ids, starts = pieces["doc_id"].to_pylist(), pieces["start"].to_pylist()
        data, totals = pieces["ids"].to_pylist(), pieces["doc_tokens"].to_pylist()
        order = sorted(range(len(data)), key=lambda i: (-len(data[i]), doc_ids[i] or 0, starts[i]))
        lengths = [len(data[i]) // 4 for i in order]
        whole = lengths.count(SEQUENCE)
        rest = fill_up(first_fit(lengths[whole:], SEQUENCE), SEQUENCE)
        rows = []
        for number, parts in enumerate([[(i, 0, SEQUENCE)] for i in range(-whole, 0)] + rest):
            offset = 0
            for piece, a, b in parts:
                i = order[whole + piece]
                ids = data[i][4 * a : 4 * b]
                rows.append((
                    doc_ids[i], starts[i] + a, b - a, zlib.crc32(ids), totals[i], (key[0].as_py() << 32) + number, offset,
                    ids if with_ids else None,
                ))
                offset += b - a
        columns = dict(zip([*_PACKED_NAMES, "ids"], zip(*rows)))
        if not with_ids:
            del columns["ids"]
        return pa.table({name: pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in columns.items()})

    group = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)).alias("group")
    schema = ", ".join(f"{name} long" for name in _PACKED_NAMES) + (", ids binary" if with_ids else "")
    return encoded_pieces(docs, tokenizer, end).select("*", group).groupBy("group").applyInArrow(pack, schema)


def sequences(packed: DataFrame, padding: int = 0) -> DataFrame:
    """The sequences themselves, from pieces with ids: sequence_id, n_tokens and padded ids.

    A sequence is padded to ``SEQUENCE`` unless its length is a power of two.
    """
    whole = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"]))
    length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(SEQUENCE)
    return whole.select("sequence_id", "n_tokens", F.rpad(ids, (4 * length).cast("int"), F.lit(padding.to_bytes(4, "little"))).alias("ids"))
