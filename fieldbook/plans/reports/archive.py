"""An archive of all report lines by submitting state and school year, as the file names give them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.plans.reports import report_lines
from fieldbook.session import scratch_path
from fieldbook.sources import snapshot_write
from fieldbook.sources.reports import accepted_records, classify_lines
from fieldbook.sources.tables import REPORT_LINES_SCHEMA

#: State, school year and batch; only the state may hold underscores.
FILE_NAME = r"(?s)\A(.+)_([^_]+)_([^_]+)\.csv\z"
ARCHIVE_SCHEMA = T.StructType(
    [*REPORT_LINES_SCHEMA, T.StructField("submitting_state", T.StringType()), T.StructField("school_year", T.StringType())]
)


def with_sender(lines: DataFrame) -> DataFrame:
    """Add ``submitting_state`` and ``school_year``, both null for a file name of another form."""
    part = {name: F.regexp_extract("file_name", FILE_NAME, i) for i, name in enumerate(("submitting_state", "school_year"), 1)}
    return lines.withColumns({name: F.nullif(text, F.lit("")) for name, text in part.items()})


def write_archive(lines: DataFrame, path: str) -> str:
    """File every line under its state and year; those of unreadable file names go to the folder for nulls.

    Lines are dealt by folder first, so that each is written as few files; a large state still gets
    several tasks.
    """
    filed = with_sender(lines).hint("rebalance", "submitting_state", "school_year")
    return snapshot_write(filed, path, partition_by=["submitting_state", "school_year"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived lines; a filter on state or year reads only the folders that it names."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archived_files(lines: DataFrame) -> DataFrame:
    """Per arrival its lines, and how many of its records name another state than the one that sent it."""
    files = with_sender(
        lines.groupBy("file_id").agg(
            F.min("file_name").alias("file_name"),
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    written = F.replace(F.lower("state"), F.lit(" "), F.lit("_"))
    others = with_sender(accepted_records(classify_lines(lines)).drop("school_year")).filter(
        written != F.col("submitting_state")
    ).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_other_state"))
    n_other = F.when(F.col("submitting_state").isNotNull(), F.coalesce("n_other_state", F.lit(0)))
    return files.join(others, "file_id", "left").select(
        "file_id", "file_name", "received_at", "submitting_state", "school_year", "n_lines", n_other.alias("n_other_state")
    )


def report_state_archive(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive the dataset's report lines at ``path`` and list the arrivals in it."""
    lines = report_lines(spark, folder)
    write_archive(lines, path or scratch_path(spark, "report_archive"))
    return archived_files(lines)
