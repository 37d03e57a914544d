"""Removing passages that occur more than once in a corpus, by backward search in an index.

Segments that share an anchor are indexed together: their words in the order of a Burrows-Wheeler
transform, kept in a wavelet tree of packed bits (an FM-index).  From the last word of a window, a
backward search narrows the places that read the same, until only one is left; how far it
came is the matching statistic there.  All windows of the index are searched at the same time.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import text
from fieldbook.llm.segments import Unit, removed, repeated_windows

LENGTH = 35
ANCHOR = 8


class WaveletTree:
    """Counts of a symbol before any place; each level has one bit of all symbols, packed."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            packed = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, np.int64)).astype(np.uint8), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)])
            self.levels.append((level, packed, before, len(bit) - int(bit.sum())))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many symbols before ``at`` are ``symbol``."""
        first = np.zeros(len(at), np.int64)  # where the symbol's node begins on this level
        for level, packed, before, zeros in self.levels:
            one = ((symbol >> level) & 1).astype(bool)
            places = []
            for x in (first, at):
                mask = (np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[x >> 6] + np.bitwise_count(packed[x >> 6] & mask)
                places.append(np.where(one, zeros + ones, x - ones))
            first, at = places
        return at - first


class Index:
    """An FM-index over word numbers, good for patterns of up to ``depth`` words."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n, sorted_by, rank = len(symbols), 1, symbols
        while True:
            # Order by twice as many words, from the ranks by half as many.
            later = np.append(rank[sorted_by:], np.full(min(sorted_by, n), -1)) + 1
            key = rank * (n + symbols.max(initial=0) + 2) + later
            order = np.argsort(key, kind="stable")
            sorted_by *= 2
            if sorted_by >= depth:
                break
            rank = np.zeros(n, np.int64)
            rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        # The end of all words sorts first and is preceded by the last word.
        self.tree = WaveletTree(np.append(symbols[-1:], symbols[order - 1]))
        self.before = 1 + np.concatenate([[0], np.cumsum(np.bincount(symbols))])

    def matching(self, symbols: np.ndarray, ends: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words up to each end (inclusive) also stand elsewhere, at most ``most`` of them."""
        length, open_ = np.zeros(len(ends), np.int64), np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(symbols) + 1)
        for k in range(most.max(initial=0)):
            word = symbols[ends[open_] - k]
            low, high = self.before[word] + self.tree.rank(word, low), self.before[word] + self.tree.rank(word, high)
            found = high - low > 1
            length[open_[found]] += 1
            found &= most[open_] > k + 1
            open_, low, high = open_[found], low[found], high[found]
            if not len(open_):
                break
        return length


def repeated_in(said: pa.Array, anchors: np.ndarray) -> np.ndarray:
    """For each window of each segment, whether an equal one starts at another place among them."""
    block = next(text.blocks(said, 1 << 62))
    words = block.words()
    bounds = text.row_bounds(words.rows, len(block))
    numbers = np.unique(words.hashes, return_inverse=True)[1] + 1
    # A 0 after each segment: a window never reaches it, since ends are searched backward.
    symbols = np.zeros(len(numbers) + len(block), np.int64)
    symbols[np.arange(len(numbers)) + words.rows] = numbers
    index = Index(symbols, 2 * LENGTH - ANCHOR)  # the longest segment
    windows = np.diff(bounds) - LENGTH + 1
    first = np.cumsum(windows) - windows
    begins = np.repeat(bounds[:-1] + np.arange(len(block)), windows)
    ends = begins + np.arange(len(begins)) - np.repeat(first, windows) + LENGTH - 1
    # The word at which the match up to each end breaks off.  It never moves back as the end moves on, so
    # the first and last of some windows often settle those between them.
    broken, known = np.zeros(len(ends), np.int64), np.zeros(len(ends), bool)

    def search(at: np.ndarray) -> None:
        at = np.unique(at[~known[at]])
        broken[at] = ends[at] - index.matching(symbols, ends[at], ends[at] - begins[at] + 1)
        known[at] = True

    low, high = first, first + windows - 1
    search(np.concatenate([low, high]))
    while len(low):
        even = (
            (broken[low] == broken[high])
            | (broken[high] <= ends[low] - LENGTH)  # the last match holds all windows between
            | (broken[low] >= ends[high] - LENGTH)  # all windows between hold the first break
        )
        for a, b, c in zip(low[even].tolist(), high[even].tolist(), broken[low[even]].tolist(), strict=True):
            broken[a + 1 : b] = c if c >= ends[b] - LENGTH else broken[b]
        going = ~even & (high - low > 1)
        low, high = low[going], high[going]
        middle = (low + high) // 2
        search(middle)
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
    return broken <= ends - LENGTH


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text once every word of a repeated passage of ``LENGTH`` words is removed.

    Every occurrence goes, the first too, and overlapping ones count.  Returns doc_id, n_words,
    n_removed, kept (the remaining words joined by single spaces) and kept_sha256.
    """
    unit = Unit(LENGTH, ANCHOR, words=True)
    spans = repeated_windows(docs, unit, repeated_in)

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string,kept_sha256:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, done = [], 0
        for block in text.blocks(texts):
            items = unit.items(block)
            stays = ~removed(spans.slice(done, len(block)), items, LENGTH)
            done += len(block)
            # Keep the bytes of the words that stay, with a space after each.
            sizes = np.where(stays, items.ends - items.starts, 0)
            bytes_kept = text.covered(items.starts, sizes, len(block.data) + 1)
            data = np.append(block.data, np.uint8(32))
            ends = items.ends[stays]
            # A word's end holds white space, or the next text's first byte; put the space in by place.
            place = np.flatnonzero(bytes_kept)
            joined = np.insert(data[place], np.searchsorted(place, ends), np.uint8(32)).tobytes()
            counts = np.bincount(items.rows[stays], minlength=len(block))
            lengths = np.bincount(items.rows, sizes, len(block)).astype(np.int64) + counts
            stop = np.cumsum(lengths)
            for n, count, a, b in zip(np.diff(items.bounds).tolist(), counts.tolist(), (stop - lengths).tolist(), stop.tolist(), strict=True):
                kept = joined[a : max(a, b - 1)]
                out.append((n, n - count, kept.decode(), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True)) or [()] * 4
        kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string(), "kept_sha256": pa.string()}
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
