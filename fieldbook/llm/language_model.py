"""Scoring texts with an n-gram language model learnt from the corpus itself.

All training documents are counted with Spark, and every n-gram that occurs at least ``LEAST_TIMES``
belongs to the model, so that it grows with the corpus.  What goes to every task is bounded by shares of the
corpus: the counts of words that make up at least ``LOOKUP_SHARE`` of all tokens, and a trie of the n-grams
that make up at least ``NGRAM_SHARE``.

N-grams are shuffled once.  Each token of a text travels with the two before it to the part of its middle
word, where all n-grams that decide its probability meet, so that a part both learns from its training texts
and finds what the n-grams outside the trie add to the score of every text.  Frequent words have small codes,
and a task hands on all that it has for one part together and compressed: a few bytes a token.

Each level of the trie is one rising sequence, a context's number followed by the next word's, in
Elias-Fano form: high parts as a bit string, low parts as they are.  A look-up searches only among the
successors of its context.  Probabilities use absolute discounting with the rest of the mass given to the
shorter context, are quantised, and lie with the sequences in a memory-mapped file.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import text
from fieldbook.session import scratch_path

NGRAM_BITS = 18
NGRAM_SHARE = 2.0**-NGRAM_BITS
LOOKUP_SHARE = 2.0**-22
ORDER = 3
#: N-grams of two words and more that occur less often are not learnt.
LEAST_TIMES = 2
DISCOUNT = 0.75
#: Steps per unit of a stored log10 probability.
LEVELS_PER_UNIT = 2048
END_OF_TEXT = np.uint64(0x656E64206F662074)
#: Tokens that one part of the corpus is to have; a word with more of them has parts of its own.
PART_TOKENS = 1 << 20
#: Stands for a word before the beginning of a text.
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Steps per unit of what a part adds to a text's score.
_GAIN_STEPS = 1 << 24

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ZEROS = 8 - _BITS.sum(axis=1, dtype=np.int64)
#: Where the k-th zero of a byte is.
_ZERO_AT = np.argsort(_BITS, axis=1, kind="stable")


class EliasFano:
    """A rising sequence of integers: high parts in unary, low parts as small integers."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.low_bits = int(parts["low_bits"][0])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        high = values >> low_bits
        bits = np.ones(n + (top >> low_bits) + 2, np.uint8)
        # Each high part's elements are ones, and a zero follows them.
        ends = np.searchsorted(high, np.arange(len(bits) - n), side="right") + np.arange(len(bits) - n)
        bits[ends] = 0
        packed = np.packbits(bits, bitorder="little")
        packed[-1] |= np.uint8(0xFF << (len(bits) % 8 or 8) & 0xFF)
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if low_bits <= np.iinfo(k).bits)
        return cls({
            "low_bits": np.array([low_bits]), "lows": (values & ((1 << low_bits) - 1)).astype(kind),
            "bits": packed, "zeros": np.concatenate([[0], np.cumsum(_ZEROS[packed])]),
        })

    def _begin(self, high: np.ndarray) -> np.ndarray:
        """How many elements have a smaller high part, from the place of the zero before it."""
        zeros, k = self.parts["zeros"], np.maximum(high - 1, 0)
        byte = np.searchsorted(zeros, k, side="right") - 1
        at = byte * 8 + _ZERO_AT[self.parts["bits"][byte], k - zeros[byte]]
        return np.where(high > 0, at - k, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1."""
        lows, n = self.parts["lows"], len(self.parts["lows"])
        high = values >> self.low_bits
        known = (values >= 0) & (high < self.parts["zeros"][-1] - 1)
        high = np.where(known, high, 0)
        low = values & ((1 << self.low_bits) - 1)
        first, end = self._begin(high), self._begin(high + 1)
        last = end
        while np.any(open_ := first < last):
            middle = (first + last) >> 1
            less = open_ & (lows[np.minimum(middle, n - 1)] < low)
            first, last = np.where(less, middle + 1, first), np.where(open_ & ~less, middle, last)
        found = known & (first < end)
        if n:
            found &= lows[np.minimum(first, n - 1)] == low
        return np.where(found, first, -1)


def tokens(block: text.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each token: lower-case words, then the end of the text."""
    words = block.lowered().words()
    bounds = text.row_bounds(words.rows, len(block))
    hashes = np.full(len(words.rows) + len(block), END_OF_TEXT)
    hashes[np.arange(len(words.rows)) + words.rows] = words.hashes
    return np.repeat(np.arange(len(block)), np.diff(bounds) + 1), hashes


@dataclass
class Model:
    """What every task needs; ``parts`` are plain arrays, so that they can be mapped from a file."""

    total: int
    distinct: int
    parts: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        self.levels = {
            n: EliasFano({k.removeprefix(f"{n}."): v for k, v in self.parts.items() if k.startswith(f"{n}.")})
            for n in range(2, ORDER + 1) if f"{n}.bits" in self.parts
        }

    def packed(self) -> bytes:
        file = io.BytesIO()
        for name, part in self.parts.items():
            np.lib.format.write_array(file, np.frombuffer(name.encode(), np.uint8))
            np.lib.format.write_array(file, np.ascontiguousarray(part))
        return file.getvalue()

    @classmethod
    def mapped(cls, total: int, distinct: int, packed: bytes) -> Model:
        """The model over a memory-mapped file, which vanishes with the process."""
        parts = {}
        with tempfile.TemporaryFile() as file:
            file.write(packed)
            file.flush()
            file.seek(0)
            while file.tell() < len(packed):
                name = np.lib.format.read_array(file).tobytes().decode()
                np.lib.format.read_magic(file)
                shape, _, kind = np.lib.format.read_array_header_1_0(file)
                at = file.tell()
                parts[name] = np.memmap(file, kind, "r", at, shape) if shape[0] else np.zeros(0, kind)
                file.seek(at + shape[0] * kind.itemsize)
        return cls(total, distinct, parts)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not held here) and n-gram number (-1 if it has none) of each token."""
        words = self.parts["words"]
        if not len(words):
            return np.full(len(hashes), -1), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        held = words[at] == hashes
        return np.where(held, self.parts["counts"][at], -1), np.where(held, self.parts["numbers"][at], -1)

    def paths(self, rows: np.ndarray, numbers: np.ndarray) -> dict[int, np.ndarray]:
        """For each level, the entry that ends at each token, or -1."""
        out = {1: numbers}
        for n, level in self.levels.items():
            before = np.append(-1, out[n - 1][:-1])
            before[np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))] = -1
            both = (before >= 0) & (numbers >= 0)
            out[n] = np.full(len(numbers), -1)
            out[n][both] = level.find((before[both] << NGRAM_BITS) | numbers[both])
        return out

    def log_probabilities(self, rows: np.ndarray, numbers: np.ndarray, single: np.ndarray) -> np.ndarray:
        """log10 probability of each token after those before it; ``single``: without any context."""
        out, paths = single, self.paths(rows, numbers)
        first = np.append(True, rows[1:] != rows[:-1])
        for n in self.levels:
            context = np.where(first, -1, np.append(-1, paths[n - 1][:-1]))
            out = out - np.where(context >= 0, self.parts[f"{n - 1}.rest"][context], 0) / LEVELS_PER_UNIT
            here = paths[n]
            out = np.where(here >= 0, -self.parts[f"{n}.score"][here].astype(float) / LEVELS_PER_UNIT, out)
        return out


def _quantised(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(probability, 1e-30)) * LEVELS_PER_UNIT), 0, 65535).astype(np.uint16)


def _linked(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of an n-gram from those of all but its last and all but its first word."""
    return text.mix(context ^ text.mix(suffix + END_OF_TEXT))


def _counted_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs over all texts: key, times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (tokens(block)[1] for batch in batches for block in text.blocks(batch["text"]))
        for key, times in text.tally(found):
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(times)], ["key", "times"])

    return docs.select("text").mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, first all their lowest bytes, and compressed: small ones take little."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, sizes: np.ndarray, kind: type) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    found = (pa.decompress(x.as_buffer(), int(n) * width, "zstd") for x, n in zip(column, sizes, strict=True))
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(width, -1).T).view(kind).ravel() for x in found]


class Lexicon:
    """Codes of words: those in the table by falling frequency from 0 on, all others by their hash."""

    def __init__(self, words: np.ndarray, times: np.ndarray):
        order = np.argsort(-times, kind="stable")
        self.words, self.rank = words, np.empty(len(words), np.uint64)
        self.rank[order] = np.arange(len(words))
        self.hashes, self.times = words[order], times[order]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return hashes
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.rank[at], hashes)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        return codes < np.uint64(len(self.words))


@dataclass
class Parts:
    """Which part of the corpus has the n-grams around a word."""

    shared: int
    #: The most frequent words, whose codes are 0, 1 and so on: where the parts of each begin, and where the last ends.
    own: np.ndarray

    @classmethod
    def of(cls, total: int, times: np.ndarray) -> Parts:
        """``times``: of the words in the table, falling."""
        shared = total // PART_TOKENS + 1
        return cls(shared, shared + np.cumsum(np.append(0, times[times > PART_TOKENS] // PART_TOKENS + 1)))

    def find(self, first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A word with parts of its own is dealt out by the word before it."""
        found = text.mix(np.where(middle == _NONE, last, middle) + END_OF_TEXT) % np.uint64(self.shared)
        own = np.flatnonzero(middle < np.uint64(len(self.own) - 1))
        word = middle[own].astype(np.int64)
        found[own] = self.own[word] + text.mix(first[own] + END_OF_TEXT) % np.diff(self.own)[word].astype(np.uint64)
        return found.astype(np.int64)


def _before(rows: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """The word ``n`` before each token of the same text."""
    out = np.full(len(codes), _NONE)
    out[n:] = np.where(rows[n:] == rows[:-n], codes[:-n], _NONE)
    return out


def _dealt(docs: DataFrame, lexicon: Broadcast, parts: Parts) -> DataFrame:
    """Every token with the two before it, together for each part: part, n, and the packed columns."""

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        part, ids, learns, *words = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        places = np.split(order, starts[1:])
        return pa.RecordBatch.from_arrays([
            pa.array(found), pa.array([len(x) for x in places], pa.int64()),
            pa.array([_packed(np.diff(ids[x], prepend=0)) for x in places], pa.binary()),
            *(pa.array([_packed(column[x]) for x in places], pa.binary()) for column in [learns, *words]),
        ], ["part", "n", "ids", "learns", "first", "middle", "last"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, learns, at = batch["doc_id"].to_numpy(), batch["learns"].to_numpy(zero_copy_only=False), 0
            for block in text.blocks(batch["text"]):
                rows, hashes = tokens(block)
                last = lexicon.value.codes(hashes)
                first, middle = _before(rows, last, 2), _before(rows, last, 1)
                # A text's first word has no n-gram; it only matters here if the table lacks it.
                kept = np.flatnonzero((middle != _NONE) | ~lexicon.value.holds(last))
                rows, first, middle, last = at + rows[kept], first[kept], middle[kept], last[kept]
                held.append((parts.find(first, middle, last), ids[rows], learns[rows], first, middle, last))
                at, n = at + len(block), n + len(rows)
                if n >= PART_TOKENS:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    kinds = "part long, n long, ids binary, learns binary, first binary, middle binary, last binary"
    return docs.select("doc_id", "learns", "text").mapInArrow(deal, kinds)


def _followers(docs: DataFrame, lexicon: Broadcast, parts: Parts) -> DataFrame:
    """What follows a word that has parts of its own, over all texts, for each of them: part, middle, last, times."""
    spark = docs.sparkSession
    if len(parts.own) == 1:
        return spark.createDataFrame([], "part long, middle long, last long, times long")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text.blocks(batch["text"]):
                rows, hashes = tokens(block)
                last = lexicon.value.codes(hashes)
                middle = _before(rows, last, 1)
                own = middle < np.uint64(len(parts.own) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[own].view(np.int64)) for x in (middle, last)], ["middle", "last"]
                )

    counts = docs.select("text").mapInArrow(pairs, "middle long, last long").groupBy("middle", "last").agg(
        F.count("*").alias("times")
    )
    bounds, word = F.array(*[F.lit(int(x)).cast("long") for x in parts.own]), F.col("middle").cast("int")
    each = F.sequence(F.get(bounds, word), F.get(bounds, word + 1) - 1)
    return counts.filter(F.col("times") >= LEAST_TIMES).select(F.explode(each).alias("part"), "middle", "last", "times")


def _own_share(times: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The probability that n-grams have from their own counts, after a context that occurs ``before`` times."""
    return np.where(times >= LEAST_TIMES, (times - DISCOUNT) / np.maximum(before, 1), 0)


_FOUND = pa.schema([
    # An n-gram of the trie with its probability or, without suffix, a context with what it leaves to shorter ones.
    ("level", pa.int64()), ("key", pa.int64()), ("context", pa.int64()), ("suffix", pa.int64()), ("value", pa.float64()),
    # A word that the table lacks, in a text; ``value`` tells what its n-grams make of its own probability.
    ("doc_id", pa.int64()),
    # What n-grams outside the trie add to some texts.
    ("home", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()), ("gains", pa.binary()),
])


def _found(**columns: np.ndarray | list) -> pa.Table:
    n = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _FOUND], schema=_FOUND)


def _learnt(dealt: pa.Table, followers: pa.Table, lexicon: Lexicon, unit: int, often: float, homes: int) -> pa.Table:
    """Learn the n-grams of one part and apply them to its tokens; ``unit``: what smoothed counts are divided by."""
    sizes = dealt["n"].to_numpy()
    ids = np.concatenate([np.cumsum(x) for x in _unpacked(dealt["ids"], sizes, np.int64)])
    learns = np.concatenate(_unpacked(dealt["learns"], sizes, np.bool_))
    first, middle, last = (np.concatenate(_unpacked(dealt[c], sizes, np.uint64)) for c in ("first", "middle", "last"))
    held = lexicon.holds(last)
    single = np.ones(len(last))
    single[held] = (lexicon.times[last[held].astype(np.int64)] + 1) / unit

    def level(context: np.ndarray, keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each token: counts of its context and n-gram, the n-gram's own share, and the context's rest."""
        _, context = np.unique(context, return_inverse=True)
        found, gram = np.unique(keys, return_inverse=True)
        at = np.empty(len(found), np.int64)
        at[gram] = np.arange(len(keys))  # any of its tokens
        before, times = np.bincount(context, counted), np.bincount(gram, counted)
        own = _own_share(times, before[context[at]])
        rest = np.maximum(1 - np.bincount(context[at], own, len(before)), 1e-30)
        return before[context], times[gram], own[gram], rest[context]

    pair = _linked(middle, last)
    before2, times2, own2, rest2 = level(middle, pair, learns & (middle != _NONE))
    if followers.num_rows:
        # All tokens have the same middle word, and other parts have it too.
        known = _linked(*(followers[c].to_numpy().view(np.uint64) for c in ("middle", "last")))
        order, times = np.argsort(known), followers["times"].to_numpy()
        at = order[np.minimum(np.searchsorted(known, pair, sorter=order), len(known) - 1)]
        total = lexicon.times[int(middle[0])]
        before2, times2 = np.full(len(pair), total), np.where(known[at] == pair, times[at], 0)
        own2 = _own_share(times2, before2)
        rest2 = np.full(len(pair), max(1 - _own_share(times, total).sum(), 1e-30))
    context = _linked(first, middle)
    before3, times3, own3, rest3 = level(context, _linked(context, pair), learns & (first != _NONE))

    less = own2 + rest2 * single
    gain = np.where(before2 < often, np.log10(rest2), 0) + np.where(before3 < often, np.log10(rest3), 0)
    gain += np.where(held & (times2 < often), np.log10(less / (rest2 * single)), 0)
    gain += np.where(held & (times3 < often), np.log10((own3 + rest3 * less) / (rest3 * less)), 0)
    texts, at = np.unique(ids, return_inverse=True)
    gain = np.rint(np.bincount(at, gain) * _GAIN_STEPS).astype(np.int64)
    home = (text.mix(texts.view(np.uint64)) % np.uint64(homes)).astype(np.int64)
    places = [(h, np.flatnonzero((home == h) & (gain != 0))) for h in np.unique(home)]
    places = [(h, x) for h, x in places if len(x)]
    lacks = np.flatnonzero(~held)
    out = [
        _found(home=[h for h, _ in places], n=[len(x) for _, x in places],
               ids=[_packed(np.diff(texts[x], prepend=0)) for _, x in places], gains=[_packed(gain[x]) for _, x in places]),
        _found(doc_id=ids[lacks], key=last[lacks].view(np.int64), value=((own3 / rest3 + own2) / rest2)[lacks]),
    ]

    def named(codes: np.ndarray) -> np.ndarray:
        return lexicon.hashes[codes.astype(np.int64)]

    def once(keys: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(chosen)
        return at[np.unique(keys[at], return_index=True)[1]]

    # The trie's n-grams go by the hashes of their words, all of which are in the table.
    at = once(middle, (before2 >= often) & (rest2 < 1))
    out.append(_found(level=np.full(len(at), 2), context=named(middle[at]).view(np.int64), value=rest2[at]))
    at = once(context, (before3 >= often) & (rest3 < 1))
    keys = _linked(named(first[at]), named(middle[at]))
    out.append(_found(level=np.full(len(at), 3), context=keys.view(np.int64), value=rest3[at]))
    at = once(pair, (times2 >= often) & (own2 > 0))
    words = named(middle[at]), named(last[at])
    out.append(_found(level=np.full(len(at), 2), key=_linked(*words).view(np.int64), context=words[0].view(np.int64),
                      suffix=words[1].view(np.int64), value=less[at]))
    at = once(_linked(context, pair), (times3 >= often) & (own3 > 0))
    runs = _linked(named(first[at]), named(middle[at])), _linked(named(middle[at]), named(last[at]))
    out.append(_found(level=np.full(len(at), 3), key=_linked(*runs).view(np.int64), context=runs[0].view(np.int64),
                      suffix=runs[1].view(np.int64), value=(own3 + rest3 * less)[at]))
    return pa.concat_tables(out)


def _summed_gains(home: pa.Table) -> pa.Table:
    """Add up what all parts have for the texts of one home."""
    sizes = home["n"].to_numpy()
    ids, at = np.unique(np.concatenate([np.cumsum(x) for x in _unpacked(home["ids"], sizes, np.int64)]), return_inverse=True)
    gains = np.concatenate(_unpacked(home["gains"], sizes, np.int64))
    return pa.table({"doc_id": ids, "gain": np.bincount(at, gains) / _GAIN_STEPS})


def _numbers(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each key stands among the known ones, all of which must be there."""
    order = np.argsort(known)
    return order[np.searchsorted(known, keys, sorter=order)] if len(keys) else np.zeros(0, np.int64)


def train(docs: DataFrame, learns: Column | None = None) -> tuple[Model, DataFrame]:
    """Learn from all of ``docs`` (doc_id, text), or from those for which ``learns`` is true.

    Also returns what the model knows of each text beyond its table and trie (doc_id, words, known, gain):
    ``known`` is the number of its tokens that training saw but the table lacks, ``words`` what their counts add
    to both log10 scores, ``gain`` what n-grams add to the model's.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.lit(True) if learns is None else learns, F.lit(False)).alias("learns"))

    def written(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    counts = written(_counted_words(docs.filter("learns")), "token-counts")
    size = counts.agg(F.sum("times").alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = size["total"] or 0, size["distinct"]
    often, unit = total * NGRAM_SHARE, total + distinct + 1

    table = counts.filter(F.col("times") >= total * LOOKUP_SHARE).toArrow()
    words, times = table["key"].to_numpy().view(np.uint64), table["times"].to_numpy()
    order = np.argsort(words)
    words, times = words[order], times[order]
    common = times >= often
    parts = {"words": words, "counts": times, "numbers": np.where(common, np.cumsum(common) - 1, -1)}

    lexicon = spark.sparkContext.broadcast(Lexicon(words, times))
    split = Parts.of(total, lexicon.value.times)
    homes = int(split.own[-1]) // 16 + 1

    def learnt(dealt: pa.Table, followers: pa.Table) -> pa.Table:
        return _learnt(dealt, followers, lexicon.value, unit, often, homes) if dealt.num_rows else _FOUND.empty_table()

    followers = _followers(docs.filter("learns"), lexicon, split)
    found = written(
        _dealt(docs, lexicon, split).groupBy("part").cogroup(followers.groupBy("part")).applyInArrow(
            learnt, "level long, key long, context long, suffix long, value double, doc_id long, home long, n long, ids binary, gains binary"
        ), "n-grams"
    )

    known = words[common].view(np.int64)
    last = np.arange(len(known))
    names = ["level", "key", "context", "suffix"]
    # Parts with the same middle word find the same.
    trie = found.filter("level is not null").select(*names, "value").dropDuplicates(names).toArrow()
    for n in range(2, ORDER + 1):
        level = trie.filter(pc.equal(trie["level"], n))
        held = level.filter(pc.is_null(level["key"]))
        rest = np.ones(len(known) + 1)  # one more than there are, for look-ups of -1
        rest[_numbers(held["context"].to_numpy(), known)] = held["value"].to_numpy()
        parts[f"{n - 1}.rest"] = _quantised(rest)
        held = level.filter(pc.is_valid(level["key"]))
        word = last[_numbers(held["suffix"].to_numpy(), known)]
        path = (_numbers(held["context"].to_numpy(), known) << NGRAM_BITS) | word
        order = np.argsort(path)
        parts |= {f"{n}.{k}": v for k, v in EliasFano.of(path[order]).parts.items()}
        parts[f"{n}.score"] = _quantised(np.append(held["value"].to_numpy()[order], 1))
        known, last = held["key"].to_numpy()[order], word[order]

    none = F.lit(0.0)
    gains = found.filter("home is not null").select("home", "n", "ids", "gains").groupBy("home").applyInArrow(
        _summed_gains, "doc_id long, gain double"
    )
    seen = counts.filter(F.col("times") < total * LOOKUP_SHARE)
    rare = found.filter("level is null and home is null").select("doc_id", "key", "value").join(seen, "key").select(
        # A rare token adds to both scores what its count adds to its smoothed probability.
        "doc_id", F.log10(F.col("times") + 1).alias("words"), F.lit(1).alias("known"),
        F.log10(1 + (F.col("value") * unit / (F.col("times") + 1))).alias("gain"),
    )
    return Model(total, distinct, parts), rare.union(gains.select("doc_id", none, F.lit(0), "gain")).groupBy("doc_id").agg(
        F.sum("words").alias("words"), F.sum("known").alias("known"), F.sum("gain").alias("gain")
    )


_held: dict[str, Model] = {}


def _mapped(name: str, packed: Broadcast) -> Model:
    """The broadcast model, mapped once per worker process; no two models share a name."""
    if name not in _held:
        _held.clear()
        _held[name] = Model.mapped(*packed.value)
    return _held[name]


def text_scores(docs: DataFrame, model: Model, more: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model and what it knows of them beyond that (see ``train``).

    n_tokens counts the end of the text too; n_known are the tokens that training saw.  base_score
    takes each token by its own, smoothed, count; score is the model's.  Both are log10.
    """
    packed = docs.sparkSession.sparkContext.broadcast((model.total, model.distinct, model.packed()))
    name = uuid.uuid4().hex
    unit = float(np.log10(model.total + model.distinct + 1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _mapped(name, packed)
        for batch in batches:
            ids, at = batch["doc_id"].to_numpy(), 0
            for block in text.blocks(batch["text"]):
                rows, hashes = tokens(block)
                n = len(block)
                own, at = ids[at : at + n], at + n
                count, number = model.look_up(hashes)
                single = np.log10(np.maximum(count, 0) + 1.0) - unit
                score = model.log_probabilities(rows, number, single)
                yield pa.RecordBatch.from_arrays([
                    pa.array(own), pa.array(np.bincount(rows, minlength=n)),
                    pa.array(np.bincount(rows, count > 0, n).astype(np.int64)),
                    pa.array(np.bincount(rows, single, n)), pa.array(np.bincount(rows, score, n)),
                ], ["doc_id", "n_tokens", "n_known", "base", "score"])

    found = docs.select("doc_id", "text").mapInArrow(sums, "doc_id long, n_tokens long, n_known long, base double, score double")
    words = F.coalesce("words", F.lit(0.0))
    return found.join(more, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (F.col("base") + words).alias("base_score"),
        (F.col("score") + words + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )


def held_out_scores(docs: DataFrame, folds: int = 7, held: int = 2) -> DataFrame:
    """Learn from all documents but one fold of them, and score them all.

    The fold is the checksum (CRC-32) of doc_id as text, modulo ``folds``.  An empty or null text is
    one token, its end.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held
    model, more = train(docs, ~held_out)
    return text_scores(docs, model, more).withColumn("held_out", held_out)
