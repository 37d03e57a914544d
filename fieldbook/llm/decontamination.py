"""Finding benchmark passages in documents by searching for all of them at once.

A passage is a window of ten consecutive words of a benchmark item, or all words of a shorter one.
The search is Wu and Manber's: the last two words under the window look up how far it may move
without missing a passage; only where that is nowhere does their bucket name passages, which are then
compared word by word.  Many windows move over a block of texts at the same time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import text

WINDOW_WORDS = 10
SHIFT_BITS = 20
#: Word positions that one moving window answers for.
STRETCH = 128
#: Bytes of benchmark text searched for in one pass over the documents; more text takes more passes.
PASS_BYTES = 64 << 20

_FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def _blocks(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each word, the hash of it and the one before; of it alone for passages of one word."""
    if length == 1:
        return hashes
    before = np.roll(hashes, 1, axis=-1)
    return text.mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes)


def _slot(blocks: np.ndarray) -> np.ndarray:
    return blocks >> np.uint64(64 - SHIFT_BITS)


@dataclass
class Passages:
    """Distinct passages of one length, sorted by their last block."""

    words: np.ndarray
    last_blocks: np.ndarray
    shifts: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: dict[tuple[int, ...], set[str]]) -> Passages:
        words = np.array(list(items), np.uint64)
        length = words.shape[1]
        blocks = _blocks(words, length)
        shifts = np.full(1 << SHIFT_BITS, max(1, length - 1), np.uint8)
        for end in range(min(1, length - 1), length):
            np.minimum.at(shifts, _slot(blocks[:, end]), length - 1 - end)
        order = np.argsort(blocks[:, -1])
        named = [sorted(x) for x in items.values()]
        return cls(words[order], blocks[order, -1], shifts, [named[i] for i in order])

    def search(self, words: text.Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and passage of every occurrence within one text."""
        n, length = len(words.hashes), self.words.shape[1]
        blocks = _blocks(words.hashes, length)
        ends = np.arange(length - 1, n, STRETCH)
        limits = np.minimum(ends + STRETCH, n)
        stops = [np.zeros(0, np.int64)]
        while len(ends):
            shift = self.shifts[_slot(blocks[ends])]
            stops.append(ends[shift == 0])
            ends = ends + np.maximum(shift, 1)
            going = ends < limits
            ends, limits = ends[going], limits[going]
        starts = np.concatenate(stops) - length + 1
        starts = starts[words.rows[starts] == words.rows[starts + length - 1]]
        last = blocks[starts + length - 1]
        passage = np.searchsorted(self.last_blocks, last)
        bucket_end = np.searchsorted(self.last_blocks, last, side="right")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(starts := starts[left := passage < bucket_end]):
            passage, bucket_end = passage[left], bucket_end[left]
            same = np.ones(len(starts), bool)
            for k in range(length):
                same &= words.hashes[starts + k] == self.words[passage, k]
            found.append((starts[same], passage[same]))
            passage = passage + 1
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def compile_passages(items: pa.Table) -> list[Passages]:
    """Passages of a benchmark (item_id, text), by their number of words."""
    by_length: dict[int, dict[tuple[int, ...], set[str]]] = {}
    names = items["item_id"].to_pylist()
    at = 0
    for block in text.blocks(items["text"].combine_chunks()):
        words = block.lowered().words(text.ALPHANUMERIC)
        bounds = text.row_bounds(words.rows, len(block))
        for i in range(len(block)):
            own = words.hashes[bounds[i] : bounds[i + 1]].tolist()
            length = min(WINDOW_WORDS, len(own))
            named = {names[at + i]} - {None}
            for k in range(len(own) - length + 1 if own else 0):
                by_length.setdefault(length, {}).setdefault(tuple(own[k : k + length]), set()).update(named)
        at += len(block)
    return [Passages.of(x) for x in by_length.values()]


def _merged(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as spans that do not touch."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > end[:-1]
    return first[new], end[np.append(new[1:], True)] if len(end) else end


def find_passages(passages: list[Passages], column: str = "text") -> Column:
    """Per text: its number of words, the spans of words in any passage, the items these come from."""

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for block in text.blocks(texts):
            words = block.lowered().words(text.ALPHANUMERIC)
            bounds = text.row_bounds(words.rows, len(block))
            rows = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(bounds)]
            hits: dict[int, list[tuple[int, int]]] = {}
            names: dict[int, set[str]] = {}
            for group in passages:
                starts, which = group.search(words)
                length = group.words.shape[1]
                for start, passage in zip(starts.tolist(), which.tolist(), strict=True):
                    row = int(words.rows[start])
                    hits.setdefault(row, []).append((start - bounds[row], start - bounds[row] + length))
                    names.setdefault(row, set()).update(group.items[passage])
            for row, spans in hits.items():
                first, end = _merged(*np.array(spans).T)
                rows[row]["spans"] = [{"start": a, "end": b} for a, b in zip(first.tolist(), end.tolist(), strict=True)]
                rows[row]["items"] = sorted(names[row])
            out += rows
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return found(F.col(column))


def _found(docs: DataFrame, benchmark: DataFrame, pass_bytes: int) -> DataFrame:
    """The documents with a column ``found``, however large the benchmark is."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna(subset=["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        docs = docs.withColumn(f"found_{k}", find_passages(compile_passages(part)))
    columns = [F.col(f"found_{k}") for k in range(passes)]
    if passes == 1:
        return docs.withColumnRenamed("found_0", "found")
    spans = F.array_sort(F.concat(*[x["spans"] for x in columns]))
    last = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))
    # Keep of each span what no earlier one covers, so that lengths still add up to the union.
    union = F.aggregate(
        spans,
        F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("done"), last.alias("last")),
        lambda seen, x: F.when(x["end"] <= seen["last"]["end"], seen).otherwise(F.struct(
            F.concat(seen["done"], F.array(F.struct(
                F.greatest(x["start"], seen["last"]["end"]).alias("start"), x["end"].alias("end")
            ))).alias("done"),
            x.alias("last"),
        )),
        lambda seen: seen["done"],
    )
    found = F.struct(
        columns[0]["n_words"].alias("n_words"), union.alias("spans"),
        F.array_distinct(F.concat(*[x["items"] for x in columns])).alias("items"),
    )
    return docs.withColumn("found", found).drop(*[f"found_{k}" for k in range(passes)])


def contamination(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Benchmark passages in each whole document (``doc_id``).

    Items without a text are left out; those without an id mark words but are neither counted nor listed.
    A document without words has no hits.  Besides the counts, ``spans`` has the word positions of the passages (end exclusive).
    """
    found = _found(docs.select("doc_id", "text"), benchmark, pass_bytes).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans",
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    slim = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return _found(slim, benchmark, pass_bytes).filter(F.size("found.spans") == 0).select("row.*")
