"""A summary of every column: gaps, distinct values, text lengths and number distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.operators.columns import select_range
from fieldbook.operators.distributions import quantiles
from fieldbook.session import checkpoint_root
from fieldbook.sources import read_table

QUANTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}


def column_summary(df: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """One row per text or number column from ``first`` to ``last``, by default all columns.

    All columns are reduced to their distinct values and counts in one pass.  Quantiles rank those values
    range by range, so no task holds a column.  NaN counts as missing.
    """
    checkpoint_root(df.sparkSession)
    names = select_range(df, first or df.columns[0], last or df.columns[-1])
    text = {c for c in names if isinstance(df.schema[c].dataType, T.StringType)}
    cells = [
        F.struct(
            F.lit(df.columns.index(c) + 1).alias("position"),
            (F.col(c) if c in text else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if c in text else F.nanvl(F.col(c).cast("double"), F.lit(None))).cast("double").alias("__v"),
        )
        for c in names
    ]
    counts = df.select(F.inline(F.array(*cells))).groupBy("position", "text", "__v").agg(
        F.count(F.lit(1)).alias("__c")
    ).checkpoint()
    missing = F.col("text").isNull() & F.col("__v").isNull()
    figures = counts.groupBy("position").agg(
        F.coalesce(F.sum(F.when(missing, F.col("__c"))), F.lit(0)).alias("n_missing"),
        F.count_if(~missing).alias("n_unique"),
        F.coalesce(F.sum(F.when(F.col("text") == "", F.col("__c"))), F.lit(0)).alias("n_empty"),
        F.min(F.char_length("text")).alias("min_length"),
        F.max(F.char_length("text")).alias("max_length"),
        F.sum(F.when(~missing, F.col("__c"))).alias("n"),
        (F.sum(F.col("__v") * F.col("__c")) / F.sum(F.when(F.col("__v").isNotNull(), F.col("__c")))).alias("mean"),
    )
    numbers = counts.filter(F.col("__v").isNotNull())
    spread = numbers.join(F.broadcast(figures.select("position", "mean")), "position").groupBy("position").agg(
        F.sum(F.col("__c") * F.pow(F.col("__v") - F.col("mean"), 2)).alias("squares")
    )
    listed = df.sparkSession.createDataFrame(
        [(df.columns.index(c) + 1, c, c in text) for c in names], "position int, column_name string, is_text boolean"
    )
    return (
        listed.join(figures, "position", "left")
        .join(spread, "position", "left")
        .join(quantiles(numbers, ["position"], QUANTILES), "position", "left")
        .select(
            "position", "column_name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_missing", "n_unique")],
            F.when(F.col("is_text"), F.coalesce("n_empty", F.lit(0))).cast("long").alias("n_empty"),
            "min_length", "max_length", "mean",
            F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("sd"),
            *QUANTILES,
        )
    )


def school_column_summary(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Summary of the raw school records' columns, repeats and negative rates included."""
    return column_summary(read_table(spark, folder, "school_reports"), first, last)
