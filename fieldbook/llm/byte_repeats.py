"""Removing long byte strings that occur more than once in a corpus, by suffix sorting.

Segments that share an anchor are written in blocks of bytes counted from it, so that equal strings
have equal blocks.  A suffix array over the blocks brings together all places where a run of
blocks repeats; the few bytes that a window has around such a run are then compared as well.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import text
from fieldbook.llm.segments import Unit, removed, repeated_windows
from fieldbook.llm.suffix_array import suffix_array

LENGTH = 200
ANCHOR = 64
BLOCK = 16
#: Whole blocks inside any window, wherever it begins.
INNER = (LENGTH - BLOCK + 1) // BLOCK


def repeated_in(said: pa.Array, anchors: np.ndarray) -> np.ndarray:
    """For each window of each segment, whether an equal one starts at another place among them."""
    segments = next(text.blocks(said, 1 << 62))
    begins, ends = segments.offsets[:-1], segments.offsets[1:]
    runs = text.byte_runs(segments.data)
    # Blocks begin at every BLOCK bytes from the anchor; a 0 ends each segment.
    first = begins + anchors % BLOCK
    counts = (ends - first) // BLOCK
    owner = np.repeat(np.arange(len(begins)), counts + 1)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
    at = first[owner] + BLOCK * nth
    real = nth < counts[owner]
    symbols = np.zeros(len(owner), np.int64)
    symbols[real] = np.unique(runs.hashes(at[real], at[real] + BLOCK), return_inverse=True)[1] + 1
    order = np.array(suffix_array(symbols.tolist()), np.int64)
    order = order[nth[order] + INNER <= counts[owner[order]]]
    # Neighbours in the order that agree in INNER blocks belong to one group.
    same = np.arange(1, len(order))
    for k in range(INNER):
        same = same[symbols[order[same] + k] == symbols[order[same - 1] + k]]
    new = np.ones(len(order), bool)
    new[same] = False
    group = np.cumsum(new)
    alone = new & np.append(new[1:], True)
    order, group = order[~alone], group[~alone]
    # A window begins up to BLOCK - 1 bytes before its first whole block.
    back = np.tile(np.arange(BLOCK), len(order))
    inner, group = np.repeat(at[order], BLOCK), np.repeat(group, BLOCK)
    segment = np.repeat(owner[order], BLOCK)
    starts = inner - back
    fits = (starts >= begins[segment]) & (starts + LENGTH <= ends[segment])
    starts, inner, segment = starts[fits], inner[fits], segment[fits]
    place = text.mix((group[fits] * BLOCK + back[fits]).astype(np.uint64))
    rest = text.mix(runs.hashes(starts, inner) ^ place) + runs.hashes(inner + INNER * BLOCK, starts + LENGTH)
    _, which, times = np.unique(rest, return_inverse=True, return_counts=True)
    windows = ends - begins - LENGTH + 1
    hit = np.zeros(windows.sum(), bool)
    repeated = times[which] > 1
    hit[(np.cumsum(windows) - windows - begins)[segment[repeated]] + starts[repeated]] = True
    return hit


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text once every byte of a repeated string of ``LENGTH`` bytes is removed.

    Every occurrence goes, the first too, and overlapping ones count.  Returns doc_id, n_bytes,
    n_removed, n_spans (unbroken removed runs), kept (the remaining bytes, which may cut a
    character) and kept_sha256.  A null text is empty.
    """
    unit = Unit(LENGTH, ANCHOR, words=False)
    spans = repeated_windows(docs, unit, repeated_in)

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary,kept_sha256:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, done = [], 0
        for block in text.blocks(texts):
            gone = removed(spans.slice(done, len(block)), unit.items(block), LENGTH)
            done += len(block)
            for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
                own = gone[a:b]
                kept = block.data[a:b][~own].tobytes()
                begins = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                out.append((b - a, b - a - len(kept), begins, kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary(), "kept_sha256": pa.string()}
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
