"""Near duplicates by MinHash signatures posted in an inverted index, confirmed on whole shingle sets.

A signature has one least hash per coordinate.  Documents are posted under their coordinate-value
pairs, but only under the rarest of them: two documents that agree in at least ``MATCHES`` of
``POSTED`` coordinates must meet under one of the rarest ``POSTED - MATCHES + 1`` of either, and
pairs that nobody shares are skipped without being read.  Within a posting list, sketches of all
coordinates are compared, and those pairs that agree often enough are confirmed on their texts.

Documents with equal shingle sets stand as one class throughout.  A large group of near copies
would still give a pair for every two members.  So each document is first confirmed with its most alike partner only,
which connects most of a group.  What may still be linked across components is then compared in
place, list by list: all shared shingles are counted at once, and only as many links leave a list as join
its components.  A long list is compared in parts.  First each part stays by itself; then all members outside the
list's main component are brought to every part, so that no two components go without being compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import text
from fieldbook.llm.components import components
from fieldbook.session import scratch_path

COORDINATES = 64
POSTED = 32
#: A similarity of 0.8 gives fewer agreements than these once in some 50,000 pairs.
MATCHES = 15
SKETCH_MATCHES = 38
#: Members of a posting list that are compared at a time.
LIST_PART = 4096
#: Shared shingles counted at a time.
COUNTED = 2048
_FACTORS = text.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

_SIGNATURE = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,posts:array<bigint>,sketch:binary>"
_SIGNATURE_TYPE = pa.struct([
    ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("posts", pa.list_(pa.int64())),
    ("sketch", pa.binary()),
])


def shingles(block: text.Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, sorted; fewer words than ``width`` make one shingle."""
    words = block.lowered().words()
    runs = text.Runs(words.hashes)
    bounds = text.row_bounds(words.rows, len(block))
    inside = text.same_row(words.rows, width)
    counts = np.diff(bounds)
    few = np.flatnonzero((counts > 0) & (counts < width))
    rows = np.concatenate([words.rows[: len(inside)][inside], few])
    values = np.concatenate([runs.windows(width)[: len(inside)][inside], runs.hashes(bounds[few], bounds[few + 1])])
    if len(few):
        order = np.argsort(rows, kind="stable")
        rows, values = rows[order], values[order]
    # Each text is sorted by itself, on whole hashes: they must not depend on what else is in the block.
    ends = np.cumsum(np.bincount(rows, minlength=len(block))).tolist()
    for first, end in zip([0, *ends], ends):
        values[first:end].sort()
    new = np.ones(len(rows), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], values[new]


def _all_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for a whole column, block by block."""
    rows, values, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for block in text.blocks(texts):
        own, found = shingles(block, width)
        rows.append(own + at)
        values.append(found)
        at += len(block)
    return np.concatenate(rows), np.concatenate(values)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, size and hashes of the shingle set, its postings, and a byte for each coordinate."""

    @F.arrow_udf(_SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text.blocks(texts):
            rows, values = shingles(block, width)
            counts = np.bincount(rows, minlength=len(block))
            filled = np.flatnonzero(counts)
            sets, least = np.zeros((2, len(block)), np.uint64), np.zeros((len(block), COORDINATES), np.uint64)
            if len(filled):
                at = np.searchsorted(rows, filled)
                sets[0, filled] = np.add.reduceat(values, at)
                sets[1, filled] = np.add.reduceat(text.mix(values), at)
                for k, factor in enumerate(_FACTORS):
                    least[filled, k] = np.minimum.reduceat(values * factor, at)
            least = text.mix(least + _FACTORS)
            posts = pa.ListArray.from_arrays(
                pa.array(np.arange(len(block) + 1, dtype=np.int32) * POSTED),
                pa.array(np.ascontiguousarray(least[:, :POSTED]).view(np.int64).ravel()),
            )
            sketch = np.ascontiguousarray((least >> np.uint64(56)).astype(np.uint8))
            parts.append(pa.StructArray.from_arrays([
                pa.array(counts), pa.array(sets[0].view(np.int64)), pa.array(sets[1].view(np.int64)), posts,
                pa.array([x.tobytes() for x in sketch], pa.binary()),
            ], fields=list(_SIGNATURE_TYPE)))
        return pa.concat_arrays(parts) if parts else pa.array([], _SIGNATURE_TYPE)

    return docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def posting_lists(classes: DataFrame) -> DataFrame:
    """Under which pairs each class (id, posts, sketch) can meet a similar one: post, size, id, sketch."""
    posts = classes.select("id", F.explode("posts").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("size")).filter("size > 1")
    own = posts.join(shared, "post").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("size", "post"))).alias("own"))
    # Pairs that only one class has come first in the order; they take their share of the prefix.
    needed = F.size("own") - (MATCHES - 1)
    return (
        own.filter(needed > 0).select("id", F.explode(F.slice("own", F.lit(1), needed)).alias("p"))
        .join(classes.select("id", "sketch"), "id").select("p.post", "p.size", "id", "sketch")
    )


def _part(n: Column) -> Column:
    """Which of as many parts as ``n`` members need a member of a list is in."""
    return F.pmod(F.xxhash64("id", "post"), F.greatest(F.ceil(n / LIST_PART), F.lit(1)))


def _across_components(members: DataFrame) -> DataFrame:
    """Deal list members (post, size, id, component, ...) so that all of different components meet.

    Members of a long list's most frequent component need not meet each other.  The rest are dealt into parts of their
    own, and each such part is compared with each part of the whole list.
    """
    counts = members.filter(F.col("size") > LIST_PART).groupBy("post", "component").agg(F.count("*").alias("n"))
    long = counts.groupBy("post").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"),
        (F.sum("n") - F.max("n")).alias("others"),
    )
    own, other = _part(F.col("all")), _part(F.col("others"))

    def every(n: str) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.ceil(F.col(n) / LIST_PART), F.lit(1)) - 1)

    here = F.transform(every("others"), lambda x: F.xxhash64("post", own, x))
    there = F.transform(every("all"), lambda x: F.xxhash64("post", x, other))
    lists = (
        F.when(F.col("main").isNull(), F.array(F.xxhash64("post")))
        .when(F.col("component") == F.col("main"), here)
        .otherwise(F.array_union(here, there))
    )
    dealt = members.join(long, "post", "left").filter("others is null or others > 0")
    return dealt.select(F.explode(lists).alias("list"), "id", "sketch", "component")


def _best(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Which pairs are the best of either partner."""
    keep = np.zeros(len(a), bool)
    for own, other in ((a, b), (b, a)):
        order = np.lexsort((other, -score, own))
        keep[order[np.append(True, np.diff(own[order]) != 0)[: len(own)]]] = True
    return keep


def _agreeing(rows: pa.Table, best_only: bool) -> pa.RecordBatch:
    """Members of different components in the same list whose sketches agree.

    Either as pairs, each member's best only, or as the members (list, id) that have any such partner.
    """
    lists, ids, groups = (rows[c].to_numpy() for c in ("list", "id", "component"))
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    found, held, has = [(np.zeros(0, np.int64),) * 3], 0, np.zeros(len(ids), bool)
    at, apart = np.arange(len(ids)), 0
    while len(at):
        apart += 1
        at = at[at + apart < len(ids)]
        at = at[lists[at] == lists[at + apart]]
        near = at[groups[at] != groups[at + apart]]
        for part in np.array_split(near, 1 + len(near) // 100_000):
            score = (sketches[part] == sketches[part + apart]).sum(axis=1)
            alike = part[score >= SKETCH_MATCHES]
            has[alike] = has[alike + apart] = True
            if best_only:
                x, y = ids[alike], ids[alike + apart]
                found.append((np.minimum(x, y), np.maximum(x, y), score[score >= SKETCH_MATCHES]))
                held += len(x)
        if held > 1 << 20:
            pairs = [np.concatenate(x) for x in zip(*found, strict=True)]
            keep = _best(*pairs)
            found, held = [tuple(x[keep] for x in pairs)], 0
    if not best_only:
        return pa.RecordBatch.from_arrays([pa.array(lists[has]), pa.array(ids[has])], ["list", "id"])
    a, b, score = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = _best(a, b, score)
    return pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])


def _joining_links(rows: pa.Table, width: int, percent: int) -> pa.RecordBatch:
    """Links of texts in the same list, confirmed on whole shingle sets, that join their components."""
    lists, ids, groups = (rows[c].to_numpy() for c in ("list", "id", "component"))
    owner, values = _all_shingles(rows["text"].combine_chunks(), width)
    begins = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
    links: list[tuple[int, int]] = []
    for first, end in zip(begins.tolist(), [*begins[1:].tolist(), len(ids)], strict=True):
        low, high = np.searchsorted(owner, [first, end])
        doc, n = owner[low:high] - first, end - first
        sizes = np.bincount(doc, minlength=n)
        _, column, times = np.unique(values[low:high], return_inverse=True, return_counts=True)
        shared = times[column] > 1
        doc, column = doc[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        both = np.zeros((n, n), np.float32)
        order = np.argsort(column)
        doc, column = doc[order], column[order]
        for k in range(0, int(column.max(initial=-1)) + 1, COUNTED):
            a, b = np.searchsorted(column, [k, k + COUNTED])
            has = np.zeros((n, COUNTED), np.float32)
            has[doc[a:b], column[a:b] - k] = 1
            both += has @ has.T
        linked = np.empty((n, n), bool)
        for i in range(n):  # by rows, as wider numbers for all pairs at once would take several times the space
            linked[i] = 100 * both[i] >= percent * (sizes[i] + sizes - both[i])
        del both
        own = np.unique(groups[first:end], return_inverse=True)[1]
        while True:  # join components along one link of each, until none is left between two
            across = linked & (own[:, None] != own[None, :])
            open_ = np.flatnonzero(across.any(axis=1))
            if not len(open_):
                break
            i = open_[np.unique(own[open_], return_index=True)[1]]
            for x, y in zip(i.tolist(), across[i].argmax(axis=1).tolist(), strict=True):
                if own[x] != own[y]:
                    links.append((int(ids[first + x]), int(ids[first + y])))
                    own[own == own[y]] = own[x]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["u", "v"])


def _by_list(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str, at_a_time: int) -> DataFrame:
    """Bring each list's rows together and hand them over, whole lists at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, at_a_time):
                held.append(batch.slice(start, at_a_time))
                if sum(x.num_rows for x in held) < at_a_time:
                    continue
                table = pa.Table.from_batches(held)
                keys = table["list"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last list may go on
                if whole:
                    yield compare(table.slice(0, whole).combine_chunks())
                    held = table.slice(whole).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    return rows.repartition("list").sortWithinPartitions("list", "id").mapInArrow(run, schema)


def _alike(width: int, percent: int):
    @F.arrow_udf("boolean")
    def alike(first: pa.Array, second: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(first, second, strict=True):
            x, y = (shingles(next(text.blocks(pa.array([t.as_py()]))), width)[1] for t in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return alike


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``width``-word shingles are alike.

    Two are linked when their sets share at least ``percent`` in a hundred of their union; 80 is
    the least that the index is made for.  Returns doc_id, n_shingles, component_id (the least
    doc_id reachable through links) and kept (whether that is the document itself).  A text without words has no
    shingles and is linked with nothing.
    """
    if percent < 80:
        raise ValueError("signatures are too short for similarities below 80 percent")
    spark = docs.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    signed = written(signatures(docs.select("doc_id", "text"), width), "signatures")
    sets = signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    classes = signed.join(sets.select("id"), signed["doc_id"] == F.col("id")).select("id", "posts", "sketch")
    lists = written(posting_lists(classes), "postings")
    texts = written(
        docs.select(F.col("doc_id").alias("id"), "text").join(lists.select("id").distinct(), "id"), "candidate-texts"
    )

    def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return rows.join(groups, rows["id"] == groups["node"], "left").withColumn(
            "component", F.coalesce("component", "id")
        ).drop("node")

    # Each document with its most alike partner.
    pairs = _by_list(
        lists.select(F.xxhash64("post", _part(F.col("size"))).alias("list"), "id", "sketch", F.col("id").alias("component")),
        lambda rows: _agreeing(rows, True), "a long, b long", 50_000
    ).distinct()
    first, second = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    links = pairs.join(first, "a").join(second, "b").filter(_alike(width, percent)("text_a", "text_b"))
    groups = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    # Whoever may still have a link to another component, with all such members of the list.
    known = _across_components(with_groups(lists, groups))
    left = _by_list(known, lambda rows: _agreeing(rows, False), "list long, id long", 50_000)
    more = _by_list(
        with_groups(left, groups).join(texts, "id").select("list", "id", "component", "text"),
        lambda rows: _joining_links(rows, width, percent), "u long, v long", 500,
    )
    groups = components(more.union(groups))
    return (
        signed.join(sets, ["set_a", "set_b"], "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the least doc_id, with all its columns."""
    extra = near_duplicates(docs, width, percent).filter("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
