"""How much the wording of a corpus differs between its sources, language by language.

For every language the terms in at least ``least_docs`` of its documents are kept.  A source's share of
a term is smoothed by one and held in billionths, and two sources are compared by the sum of
``(p - q)^2 / q`` over all kept terms, every term rounded down; all of it is whole-number arithmetic.

The comparison is cut along three axes.  A task owns a cell: a block of sources, another block of
sources and a block of terms.  It gets the slices of both source blocks for its terms, works out what
these terms add to each pair, and the parts are summed along the axis of terms.  A cell holds about
``CELL_ROWS`` shares whatever the size of the corpus, so a language or source with a third of all text
has more cells, not larger ones.  Terms that neither block uses differ by the same amount each; they are
counted, not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.text import LOWER, _byte_class, blocks
from fieldbook.llm.vocabulary import column_codes, word_codes
from fieldbook.session import scratch_path

#: Letters: A-Z in either case, and everything outside ASCII.
LETTERS = _byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
UNIT = 1_000_000_000
SOURCES_PER_BLOCK = 64
CELL_ROWS = 250_000
_TERMS_AT_ONCE = 4096
_COUNT_BYTES = 1 << 24
_COUNTS = pa.schema([
    ("lang", pa.large_string()), ("source", pa.large_string()), ("term", pa.large_string()), ("n", pa.int64()), ("docs", pa.int64()),
])
_PARTS = pa.schema([("lang", pa.string()), ("i", pa.int64()), ("j", pa.int64()), ("value", pa.int64()), ("seen", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, summed over a few megabytes of text."""
    for batch in batches:
        langs, lang_names = column_codes(batch["lang"], "")
        sources, source_names = column_codes(batch["source"], "")
        groups = langs * len(source_names) + sources
        at = 0
        for block in blocks(batch["text"], _COUNT_BYTES):
            block.data = LOWER[block.data]
            starts, terms, spellings = word_codes(block, LETTERS)
            size = max(1, len(spellings))
            in_text, n = np.unique((np.searchsorted(block.offsets, starts, side="right") - 1) * size + terms, return_counts=True)
            key = groups[at + in_text // size] * size + in_text % size
            key, first = np.unique(key, return_inverse=True)
            group, term = key // size, key % size
            yield pa.record_batch([
                lang_names.take(pa.array(group // max(1, len(source_names)))),
                source_names.take(pa.array(group % max(1, len(source_names)))),
                spellings.take(pa.array(term)),
                pa.array(np.bincount(first, n, len(key)).astype(np.int64)),
                pa.array(np.bincount(first, minlength=len(key)).astype(np.int64)),
            ], schema=_COUNTS)
            at += len(block)


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, from 1 up; exact for any counts, of no meaning without terms."""
    whole = f"greatest({total} + {terms}, 1)"
    wide = f"(cast({UNIT} as decimal(10, 0)) * cast({count} + 1 as decimal(19, 0))) div cast({whole} as decimal(19, 0))"
    # Decimals are slow, and only needed where the product passes 64 bits.
    return F.expr(f"1 + if({count} < {UNIT}, {UNIT}L * ({count} + 1) div {whole}, {wide})")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def term_shares(docs: DataFrame, least_docs: int = 3) -> tuple[DataFrame, DataFrame]:
    """The kept terms of each source (written to the shared folder), and all sources with their totals.

    Terms: lang, source, term, n (occurrences in the source), lang_n (in the language), first (true in one
    source per term).  Sources: lang, source, place (from 0 within the language), n_words, lang_words,
    lang_terms, lang_rows, lang_sources; a source without kept terms is there too.
    """
    spark = docs.sparkSession
    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counts = named.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")
    path = scratch_path(spark, "term-counts")
    counts.select(
        "lang", "source", "term", "n",
        F.sum("n").over(same_term).alias("lang_n"),
        F.sum("docs").over(same_term).alias("lang_docs"),
        (F.col("source") == F.min("source").over(same_term)).alias("first"),
    ).filter(F.col("lang_docs") >= least_docs).drop("lang_docs").write.parquet(path)
    terms = spark.read.parquet(path)

    totals = terms.groupBy("lang", "source").agg(
        F.sum("n").alias("n_words"), F.count("*").alias("n_rows"), F.count_if("first").alias("n_first")
    )
    in_lang = Window.partitionBy("lang")
    sources = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    sources = sources.select(
        "lang", "source", (F.row_number().over(in_lang.orderBy("source")) - 1).cast("long").alias("place"), "n_words",
        F.sum("n_words").over(in_lang).alias("lang_words"),
        F.sum("n_first").over(in_lang).alias("lang_terms"),
        F.sum("n_rows").over(in_lang).alias("lang_rows"),
        F.count("*").over(in_lang).alias("lang_sources"),
    )
    path = scratch_path(spark, "sources")
    sources.write.parquet(path)
    return terms, spark.read.parquet(path)


def distinctive_terms(terms: DataFrame, sources: DataFrame, most: int = 200) -> DataFrame:
    """Per source, the ``most`` terms that it uses more than its language does: lang, source, item, value, rank."""
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        terms.join(sources, ["lang", "source"])
        .select(
            "lang", "source", F.col("term").alias("item"),
            share("n", "n_words", "lang_terms").alias("p"), share("lang_n", "lang_words", "lang_terms").alias("q"),
        )
        .filter(F.col("p") > F.col("q"))
        .select("lang", "source", "item", distance("p", "q").alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= most)
    )


def _compare(key: tuple[pa.Scalar, ...], cell: pa.Table, width: int) -> pa.Table:
    """What a cell's terms add to the distance of each pair between its two blocks of sources."""
    lang, low, high = key[0].as_py(), key[1].as_py(), key[2].as_py()
    places, shares = cell["place"].to_numpy(), cell["p"].to_numpy()
    unused = cell["term"].is_null().to_numpy()
    order = np.argsort(places[unused])
    members, unseen = places[unused][order], shares[unused][order]
    spelled = pa.concat_arrays(cell["term"].filter(pa.array(~unused)).chunks or [pa.array([], pa.string())]).dictionary_encode()
    codes = spelled.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    codes, rows, shares = codes[order], np.searchsorted(members, places[~unused][order]), shares[~unused][order]
    n_terms = len(spelled.dictionary)
    total = np.zeros((len(members), len(members)), np.int64)
    block = members // width
    for start in range(0, n_terms, _TERMS_AT_ONCE):
        a, b = np.searchsorted(codes, [start, start + _TERMS_AT_ONCE])
        table = np.repeat(unseen[:, None], min(_TERMS_AT_ONCE, n_terms - start), axis=1)
        table[rows[a:b], codes[a:b] - start] = shares[a:b]
        for i in range(len(members)):
            others = slice(None) if low == high else block != block[i]
            gap = table[i] - table[others]
            total[i, others] += (gap * gap // table[others]).sum(axis=1)
    i, j = np.nonzero((members[:, None] != members) & ((block[:, None] != block) | (low == high)))
    return pa.table([
        pa.repeat(pa.scalar(lang, pa.string()), len(i)), members[i], members[j], total[i, j], np.full(len(i), n_terms)
    ], schema=_PARTS)


def source_distances(
    terms: DataFrame, sources: DataFrame, sources_per_block: int = SOURCES_PER_BLOCK, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """The distance of every source from every other of its language: lang, source, item (the other), value."""
    unseen = sources.withColumns({
        "p": share("0", "n_words", "lang_terms"),
        "block": F.floor(F.col("place") / sources_per_block),
        "blocks": F.ceil(F.col("lang_sources") / sources_per_block),
        "term_blocks": F.greatest(F.ceil(F.col("lang_rows") / cell_rows), F.lit(1).cast("long")),
    })
    used = terms.join(unseen.drop("p"), ["lang", "source"]).select(
        "lang", "place", "term", share("n", "n_words", "lang_terms").alias("p"), "block", "blocks",
        F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block"),
    )
    baseline = unseen.select(
        "lang", "place", F.lit(None).cast("string").alias("term"), "p", "block", "blocks",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"),
    )
    slices = used.union(baseline).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def compare(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        return _compare(key, cell, sources_per_block)

    parts = slices.select(
        "lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "term_block", "place", "term", "p"
    ).groupBy("lang", "low", "high", "term_block").applyInArrow(compare, "lang string, i long, j long, value long, seen long")
    sums = parts.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    one = unseen.select("lang", F.col("place").alias("i"), "source", F.col("p").alias("p0"), "lang_terms")
    other = unseen.select("lang", F.col("place").alias("j"), F.col("source").alias("item"), F.col("p").alias("q0"))
    return sums.join(one, ["lang", "i"]).join(other, ["lang", "j"]).select(
        "lang", "source", "item", (F.col("value") + (F.col("lang_terms") - F.col("seen")) * distance("p0", "q0")).alias("value")
    )


def divergence_audit(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare all sources of ``docs`` (text, lang, source) with each other and with their language.

    Returns lang, source, part, item, value, rank.  Part ``pair`` has every other source of the language,
    the most different first; part ``term`` has the ``most_terms`` terms that set the source apart from its
    language.  Null text, lang and source read as empty ones.  A language without kept terms has distances
    of 0; a language with one source has no pairs; an empty table gives no rows.  Equal values are ordered
    by item.
    """
    terms, sources = term_shares(docs, least_docs)
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(terms, sources).withColumn("rank", F.row_number().over(ranked))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(
        distinctive_terms(terms, sources, most_terms).withColumn("part", F.lit("term")).select(columns)
    )
