"""How many tokens a corpus has under any context limit, from one histogram of encoded lengths.

Documents are encoded once and only their lengths are kept, counted per length.  Sums over all
greater lengths then answer totals, quantiles and truncated totals for every limit.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import checkpoint_root

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern knows it.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Runs of white space from this length on are encoded by themselves, since the split pattern fails on very long ones.
LONG_RUN = 100_000
#: Such a run as the split pattern takes it: without its last character where text follows.
LONG_SPACE = re.compile(rf"(?<!{SPACE}){SPACE}{{{LONG_RUN},}}(?={SPACE}|\Z)")
#: Lengths are summed in pages of this many, then within each page, so no window holds them all.
PAGE = 4096


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def rank_file(folder: str | None = None) -> bytes:
    """The byte-pair ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def count_tokens(ranks: bytes, text: str) -> int:
    """Tokens of one text, however long its runs of white space are."""
    encode, total, at = _encoding(ranks).encode_ordinary, 0, 0
    for run in LONG_SPACE.finditer(text):
        unsplit = _encoding(ranks, r"[\s\S]+").encode_ordinary
        total += len(encode(text[at : run.start()])) + len(unsplit(run[0]))
        at = run.end()
    return total + len(encode(text[at:]))


def encoded_length(ranks: bytes, column: str = "text") -> Column:
    """Tokens of each whole text; a null or empty text has none."""

    @F.arrow_udf("bigint")
    def length(texts: pa.Array) -> pa.Array:
        return pa.array([count_tokens(ranks, x.as_py()) if x.is_valid else 0 for x in texts], pa.int64())

    return length(F.col(column))


def length_histogram(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Documents per encoded length: n_tokens, n_docs."""
    return docs.select(encoded_length(ranks).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """For each length in a histogram, what a context limit of that many tokens gives.

    Adds longer_docs and longer_tokens (documents above the limit, and their tokens),
    truncated_total (tokens left when each document is cut to the limit), total_tokens, and
    quantile (share of documents that fit).  One row per distinct length; none without documents.
    """
    paged = histogram.withColumn("page", F.floor(F.col("n_tokens") / PAGE))
    pages = paged.groupBy("page").agg(
        F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")
    )
    later = Window.orderBy(F.desc("page")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("page")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pages = pages.select(
        "page",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("total_tokens"),
    )
    above = Window.partitionBy("page").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_docs") * F.col("n_tokens")
    return (
        paged.join(pages, "page")
        .withColumn("longer_docs", F.col("later_docs") + F.coalesce(F.sum("n_docs").over(above), F.lit(0)))
        .withColumn("longer_tokens", F.col("later_tokens") + F.coalesce(F.sum(tokens).over(above), F.lit(0)))
        .select(
            "n_tokens", "n_docs", "longer_docs", "longer_tokens",
            (F.col("total_tokens") - F.col("longer_tokens") + F.col("longer_docs") * F.col("n_tokens")).alias("truncated_total"),
            "total_tokens",
            (1 - F.col("longer_docs") / F.col("all_docs")).alias("quantile"),
        )
    )


def truncated_totals(sums: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens left (``truncated_total``) at any context limits, also between the lengths that occur."""
    wanted = sums.sparkSession.createDataFrame([(x,) for x in limits], "context_limit long")
    below = F.col("n_tokens") <= F.col("context_limit")
    fits = F.coalesce(F.sum(F.when(below, F.col("n_docs") * F.col("n_tokens"))), F.lit(0))
    cut = F.coalesce(F.sum(F.when(~below, F.col("n_docs"))), F.lit(0)) * F.col("context_limit")
    # The limits are a short list given by the caller; the histogram has one row per length.
    return (
        sums.select("n_tokens", "n_docs", F.explode(F.lit(limits)).alias("context_limit"))
        .groupBy("context_limit").agg((fits + cut).alias("truncated_total"))
        .join(F.broadcast(wanted), "context_limit", "right").fillna(0, ["truncated_total"])
    )


def token_count_report(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode ``docs`` once and answer every context limit; see ``with_suffix_sums``."""
    checkpoint_root(docs.sparkSession)
    return with_suffix_sums(length_histogram(docs, rank_file(tokenizer_folder)).checkpoint())
