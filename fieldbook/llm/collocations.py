"""Finds phrases whose words occur together more often than apart, language by language.

Texts are read once for each phrase length and once more at the end:

1. Prefix polynomials give every run of words a 64-bit fingerprint.  A task adds up equal fingerprints of
   its texts, and a shuffle adds up those sums.  A phrase can only be frequent if both phrases that it holds
   one word shorter are, so longer ones are counted only where a filter lets these pass.
2. Fingerprints that are frequent enough are set in that filter, a bit table of fixed size.  It lets others
   pass now and then, the more the fuller it is, and never holds back a frequent one.
3. In the last reading the occurrences that pass are pointers into the text.  Those with one fingerprint
   are compared word by word with the first of them; ones that only share the fingerprint are told
   apart.  Each phrase is spelled out once per stretch of text, and its count is the sum over spellings.

So the returned counts are exact whatever the fingerprints do, and rare phrases are never spelled out
unless the filter errs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.text import Block, Runs, _byte_class, blocks, byte_runs, mix, same_row, tally
from fieldbook.llm.vocabulary import column_codes, word_codes
from fieldbook.session import scratch_path

SPLITTERS = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = _byte_class((0x20, 0x20), (0x09, 0x09), *[(x, x) for x in SPLITTERS])
_SPLITS = np.isin(np.arange(256), list(SPLITTERS))
#: Bits of the filter: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
#: The part of a fingerprint that is counted.  Runs that share it may let a rare phrase pass the filter, never
#: stop a frequent one; phrases are counted by their spelling afterwards.
_COUNTED_BITS = 40
_COUNTED = np.uint64((1 << _COUNTED_BITS) - 1)
_STRETCH_BYTES = 1 << 21
#: Different fingerprints a task adds up before it hands them on.
_HELD = 1 << 21
_PHRASES = pa.schema([("key", pa.large_string()), ("n", pa.int64())])


class Stretch:
    """The words of some texts, and the fingerprints of runs of them that stay within a piece of text."""

    def __init__(self, block: Block, langs: np.ndarray, lang_hashes: np.ndarray):
        self.block = block.lowered()
        self.words = self.block.words(WORD_BYTES)
        cuts = np.concatenate([[0], np.cumsum(_SPLITS[self.block.data])])
        #: Grows by one at every splitter and at every new text.
        self.piece = cuts[self.words.starts] + self.words.rows
        self.lang = langs[self.words.rows]
        self.salt = lang_hashes[self.lang]
        self.runs = Runs(self.words.hashes)

    def fingerprints(self, length: int) -> np.ndarray:
        """Of the run of ``length`` words from each word on; they differ between languages and lengths."""
        found = self.runs.windows(length)
        return mix(found ^ self.salt[: len(found)] ^ np.uint64(length))

    def starts(self, length: int, seen: np.ndarray | None) -> np.ndarray:
        """Where runs of ``length`` words begin whose shorter parts all pass the filter ``seen``."""
        inside = same_row(self.piece, length)
        if length > 2 and seen is not None:
            shorter = passes(seen, self.fingerprints(length - 1))
            inside = inside & shorter[: len(inside)] & shorter[1:][: len(inside)]
        return np.flatnonzero(inside)


def passes(seen: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    at = fingerprints & np.uint64(FILTER_BITS - 1)
    return (seen[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Stretch, pa.Array]]:
    for batch in batches:
        langs, names = column_codes(batch["lang"], "und")
        hashes = np.array([byte_runs(np.frombuffer(x.encode(), np.uint8)).sums[-1] for x in names.to_pylist()], np.uint64)
        at = 0
        for block in blocks(batch["text"], _STRETCH_BYTES):
            yield Stretch(block, langs[at : at + len(block)], hashes), names
            at += len(block)


def _packed(numbers: np.ndarray) -> bytes:
    """Rising numbers byte by byte: first all their lowest bytes, last all their highest, which compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(column: pa.Array, kind: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def frequent_fingerprints(docs: DataFrame, lengths: list[int], least: int, seen: Broadcast | None = None) -> DataFrame:
    """Fingerprints of runs of these lengths with at least ``least`` occurrences: fingerprint.

    They are dealt by their first bits to shares, more of them the more parts ``docs`` has.  A task hands on
    its fingerprints of one share together, which takes half the space of a row for each.
    """
    share_bits = min(20, max(8, docs.rdd.getNumPartitions().bit_length() + 4))
    rest_bits = np.uint64(_COUNTED_BITS - share_bits)
    # Counts are cut off at ``least``, as more makes no difference.
    kind = np.min_scalar_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = seen and seen.value
        found = (
            s.fingerprints(length)[s.starts(length, table)] & _COUNTED for s, _ in _stretches(batches) for length in lengths
        )
        for fingerprints, n in tally(found, _HELD):
            shares, first = np.unique(fingerprints >> rest_bits, return_index=True)
            rests = (fingerprints & ((np.uint64(1) << rest_bits) - np.uint64(1))).astype(np.uint32)
            n, ends = np.minimum(n, least).astype(kind), np.append(first[1:], len(n))
            yield pa.record_batch([
                shares.view(np.int64), pa.array([_packed(rests[i:j]) for i, j in zip(first, ends)], pa.binary()),
                pa.array([_packed(n[i:j]) for i, j in zip(first, ends)], pa.binary()),
            ], names=["share", "rests", "n"])

    def add(share: pa.Table) -> pa.Table:
        rests, at = np.unique(_unpacked(share["rests"], np.dtype(np.uint32)), return_inverse=True)
        often = rests[np.bincount(at, _unpacked(share["n"], kind)) >= least].astype(np.int64)
        return pa.table({"fingerprint": often | (share["share"][0].as_py() << int(rest_bits))})

    counted = docs.mapInArrow(count, "share long, rests binary, n binary")
    return counted.groupBy("share").applyInArrow(add, "fingerprint long")


def bit_table(fingerprints: DataFrame, before: np.ndarray | None = None) -> np.ndarray:
    """Set the filter's bit of each fingerprint; 64 of them to a number, so at most 8 MB reach the driver."""
    at = F.col("fingerprint").bitwiseAND(FILTER_BITS - 1)
    bit = F.expr(f"shiftleft(1L, cast((fingerprint & {FILTER_BITS - 1}) & 63 as int))")
    words = fingerprints.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.uint64) if before is None else before.copy()
    table[words["at"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
    return table


def spelled_phrases(batches: Iterator[pa.RecordBatch], lengths: list[int], seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spell and count the phrases of each stretch of text that pass the filter: key, n.

    The key is the language, a tab and the phrase, in which no tab can be; one text shuffles in less space
    than two.  Without a phrase it stands for all words of the language.
    """
    for stretch, langs in _stretches(batches):
        _, codes, spellings = word_codes(stretch.block, WORD_BYTES)
        total = np.bincount(stretch.lang, minlength=len(langs))
        prefixes = pc.binary_join_element_wise(langs, pa.scalar("", pa.large_string()), pa.scalar("\t", pa.large_string()))
        yield pa.record_batch([prefixes, total], schema=_PHRASES)
        for length in lengths:
            found, starts = stretch.fingerprints(length), stretch.starts(length, seen)
            starts = starts[passes(seen, found[starts])]
            while len(starts):
                _, first, group = np.unique(found[starts], return_index=True, return_inverse=True)
                pointers = starts[first]
                same = stretch.lang[starts] == stretch.lang[pointers][group]
                for k in range(length):
                    same &= codes[starts + k] == codes[pointers + k][group]
                phrase = [spellings.take(pa.array(codes[pointers + k])) for k in range(length)]
                phrase = pc.binary_join_element_wise(*phrase, pa.scalar(" ", pa.large_string()))
                prefix = prefixes.take(pa.array(stretch.lang[pointers]))
                keys = pc.binary_join_element_wise(prefix, phrase, pa.scalar("", pa.large_string()))
                yield pa.record_batch([keys, np.bincount(group[same], minlength=len(pointers))], schema=_PHRASES)
                starts = starts[~same]


def phrase_counts(docs: DataFrame, lengths: list[int], seen: Broadcast) -> DataFrame:
    """Exact counts of the phrases that pass the filter, by their spelling: lang, phrase, words, n.

    A row without a phrase (null) has the number of all words of a language.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spelled_phrases(batches, lengths, seen.value)

    phrase = F.nullif(F.substring_index("key", "\t", -1), F.lit(""))
    counts = docs.mapInArrow(spell, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.select(
        F.expr("left(key, length(key) - length(substring_index(key, '\t', -1)) - 1)").alias("lang"),
        phrase.alias("phrase"), F.size(F.split(phrase, " ", -1)).alias("words"), "n",
    )


def _words(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("split", first, length), " ")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score phrases of two words or more at their weakest cut: lang, phrase, words, a, l, r, score.

    The score is ``a * a / (l * r)`` in millionths, rounded down, for a phrase that occurs ``a`` times and
    parts that occur ``l`` and ``r`` times.
    """
    cuts = phrases.withColumn("split", F.split("phrase", " ", -1)).select(
        "lang", "phrase", "words", F.col("n").alias("a"), "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    ).select(
        "lang", "phrase", "words", "a", "k",
        _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    wide = "cast({} as decimal(16, 0))".format
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "words", "a").agg(weakest)
        .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")
    )


def without_fragments(phrases: DataFrame, share: int = 50) -> DataFrame:
    """Drop phrases of which a longer one makes up at least ``share`` percent of the occurrences."""
    longer = phrases.filter("words > 2").select("lang", "words", "n", F.split("phrase", " ", -1).alias("split"))
    parts = (
        longer.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
        .groupBy("lang", _words(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    )
    kept = F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True))
    return phrases.join(parts, ["lang", "phrase"], "left").filter(kept).drop("longer")


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``max_words`` words in each language of ``docs`` (text, lang).

    Returns lang, rank, phrase, a (occurrences), l, r (of its parts at the weakest cut), n (words of the
    language) and score.  Phrases never cross punctuation or line ends, A-Z count as lower case, and
    overlapping occurrences all count.  A null language is ``und``, a null text is empty.  Equal scores are
    ordered by occurrences, then by phrase.  Without frequent phrases there are no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("lang", "text")
    table = bit_table(frequent_fingerprints(docs, [1, 2], least))
    for length in range(3, max_words + 1):
        seen = spark.sparkContext.broadcast(table)
        table = bit_table(frequent_fingerprints(docs, [length], least, seen), table)
    path = scratch_path(spark, "phrases")
    seen = spark.sparkContext.broadcast(table)
    counts = phrase_counts(docs, list(range(1, max_words + 1)), seen)
    counts.filter(F.col("phrase").isNull() | (F.col("n") >= least)).write.parquet(path)
    counts = spark.read.parquet(path)

    best = [F.desc("score"), F.desc("a"), "phrase"]
    frequent = counts.filter(F.col("phrase").isNotNull())
    strong = scored(without_fragments(frequent.filter("words > 1")), frequent)
    # Ranked within shares of a language first, so that no task sorts all of its phrases.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    strong = strong.withColumn("rank", F.row_number().over(shares)).filter(F.col("rank") <= most)
    totals = counts.filter(F.col("phrase").isNull()).select("lang", F.col("n").alias("total"))
    return (
        strong.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .filter(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
