"""Where equal windows of a corpus meet: segments keyed by their windows' least hash.

A window is ``length`` consecutive items (bytes or words) of one text.  Of the shorter runs inside a window,
the one with the least hash is its anchor.  Equal windows have equal anchors, and neighbouring
windows mostly share one, so a text falls into few segments of windows with the same anchor.  A
window can only be repeated where its anchor is, which sets most of a corpus aside by counting keys.  Segments whose key also stands in other surroundings
are brought together as text, each distinct one once, for a method that compares them exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import text
from fieldbook.session import scratch_path

#: Segments compared at a time, unless one key has more.
COMPARED_ROWS = 2000


@dataclass
class Items:
    """The items of a block: hashes of their runs, texts, where each text's begin, their bytes."""

    runs: text.Runs
    rows: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``length`` items with an anchor of ``anchor`` items."""

    length: int
    anchor: int
    words: bool

    def items(self, block: text.Block) -> Items:
        if self.words:
            words = block.words()
            return Items(text.Runs(words.hashes), words.rows, text.row_bounds(words.rows, len(block)), words.starts, words.ends)
        at = np.arange(len(block.data) + 1)
        return Items(text.byte_runs(block.data), np.repeat(np.arange(len(block)), np.diff(block.offsets)), block.offsets, at[:-1], at[1:])


@dataclass
class Segments:
    """Runs of windows with one anchor: text, first item in it, windows, the anchor's place from there,
    the anchor's hash and that of all items."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray
    contents: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks of that size."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    folded = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(folded, axis=1).ravel()
    behind = np.minimum.accumulate(folded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 :][:n])


def segments(items: Items, unit: Unit) -> Segments:
    length, n = unit.length, len(items.rows) - unit.length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none, none.view(np.uint64), none.view(np.uint64))
    grams = items.runs.windows(unit.anchor)
    bits = np.uint64(len(grams).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    at = _sliding_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - unit.anchor + 1) & low
    whole = text.same_row(items.rows, length)
    new = np.append(True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, n))
    first, windows = first[whole[first]], windows[whole[first]]
    anchor = at[first].astype(np.int64)
    return Segments(
        items.rows[first], first - items.bounds[items.rows[first]], windows, anchor - first, grams[anchor],
        items.runs.hashes(first, first + windows + length - 1),
    )


#: Compares segments given as texts, with their anchors' places; returns for each of their windows,
#: segment after segment, whether an equal one starts elsewhere among them.
Compare = Callable[[pa.Array, np.ndarray], np.ndarray]

_SEGMENT = "doc_id long, key long, content long, start int, windows int, anchor int"


def _all_segments(docs: DataFrame, unit: Unit) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["doc_id"].to_numpy(), 0
            for block in text.blocks(batch["text"]):
                found = segments(unit.items(block), unit)
                small = (x.astype(np.int32) for x in (found.starts, found.windows, found.anchors))
                columns = [ids[at + found.rows], found.keys.view(np.int64), found.contents.view(np.int64), *small]
                at += len(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in columns], ["doc_id", "key", "content", "start", "windows", "anchor"]
                )

    return docs.select("doc_id", "text").mapInArrow(cut, _SEGMENT)


def _with_texts(docs: DataFrame, chosen: DataFrame, unit: Unit) -> DataFrame:
    """Add to the chosen segments what they say."""
    fields = ["key", "start", "windows", "anchor", "single"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text.blocks(batch["text"]):
                own = batch["own"].slice(at, len(block))
                doc = np.repeat(np.arange(len(block)), own.value_lengths().fill_null(0).to_numpy())
                ids = batch["doc_id"].to_numpy()[at : at + len(block)]
                at += len(block)
                if not len(doc):
                    continue
                items, rows = unit.items(block), own.flatten()
                first = items.bounds[doc] + rows.field("start").to_numpy()
                last = first + rows.field("windows").to_numpy() + unit.length - 2
                data = block.data.tobytes()
                said = [data[a:b] for a, b in zip(items.starts[first].tolist(), items.ends[last].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[doc]), *(rows.field(x) for x in fields), pa.array(said, pa.binary())],
                    ["doc_id", *fields, "said"],
                )

    own = chosen.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("own"))
    # An outer join, so that the documents move once for this and for what is done with the result.
    joined = docs.select("doc_id", "text").join(own, "doc_id", "left")
    return joined.select("doc_id", F.when(F.col("own").isNotNull(), F.col("text")).alias("text"), "own").mapInArrow(
        cut, "doc_id long, key long, start int, windows int, anchor int, single boolean, said binary"
    )


def _compared(placed: DataFrame, compare: Compare) -> DataFrame:
    """Runs of repeated windows in segments that occur once as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def repeated(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            windows = rows["windows"].to_numpy()
            hit = compare(rows["said"].combine_chunks(), rows["anchor"].to_numpy())
            segment = np.repeat(np.arange(len(windows)), windows)
            hit &= rows["single"].to_numpy()[segment]
            place = np.arange(len(hit)) - np.repeat(np.cumsum(windows) - windows, windows)
            begins = hit & ~np.append(False, hit[:-1] & (segment[1:] == segment[:-1]))
            ends = hit & ~np.append(hit[1:] & (segment[1:] == segment[:-1]), False)
            first, last = np.flatnonzero(begins), np.flatnonzero(ends)
            start = rows["start"].to_numpy()[segment[first]] + place[first]
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rows["doc_id"].to_numpy()[segment[first]], start.astype(np.int32), (last - first + 1).astype(np.int32))],
                ["doc_id", "start", "windows"],
            )

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            keys, at = rows["key"].to_numpy(), 0
            while len(keys) - at > COMPARED_ROWS:
                whole = int(np.searchsorted(keys, keys[at + COMPARED_ROWS]))  # that key's segments may go on
                if whole <= at:
                    whole = int(np.searchsorted(keys, keys[at], side="right"))
                    if whole == len(keys):
                        break
                yield repeated(rows.slice(at, whole - at))
                at = whole
            held = rows.slice(at).to_batches()
        if held:
            yield repeated(pa.Table.from_batches(held))

    return placed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_id long, start int, windows int")


def repeated_windows(docs: DataFrame, unit: Unit, compare: Compare) -> DataFrame:
    """Windows of ``docs`` (doc_id, text) that also start anywhere else.

    One row for each document with any: doc_id, spans (first window, number of windows).
    """
    found = _all_segments(docs, unit)
    keys = found.groupBy("key").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("uniform")
    ).filter("n > 1").drop("n")
    path = scratch_path(docs.sparkSession, "repeated-anchors")
    found.join(keys, "key").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    # Where surroundings differ, segments that are equal as a whole still need no comparing.
    mixed = found.filter("not uniform")
    contents = mixed.groupBy("key", "content").agg(
        F.min(F.struct("doc_id", "start", "windows", "anchor")).alias("one"), (F.count("*") == 1).alias("single")
    )
    chosen = contents.select("key", "single", "one.*")
    again = mixed.join(contents.filter("not single").select("key", "content"), ["key", "content"], "left_semi")
    spans = found.filter("uniform").select("doc_id", "start", "windows").union(
        again.select("doc_id", "start", "windows")
    ).union(_compared(_with_texts(docs, chosen, unit), compare))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def removed(spans: pa.Array, items: Items, length: int) -> np.ndarray:
    """Which items of a block lie in a repeated window, given each text's spans of windows."""
    doc = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    rows = spans.flatten()
    starts = items.bounds[doc] + rows.field("start").to_numpy()
    return text.covered(starts, rows.field("windows").to_numpy() + length - 1, len(items.rows))
