"""Every version of each submitted school record, with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.plans.reports import report_lines
from fieldbook.session import scratch_path
from fieldbook.sources import snapshot_read, snapshot_write
from fieldbook.sources.reports import RECORD_COLUMNS, accepted_records, classify_lines

RECORD = ["file_name", "line_no"]


def file_arrivals(lines: DataFrame) -> DataFrame:
    """Arrivals of each file name, numbered in order, with the time at which the next one came."""
    arrivals = lines.groupBy("file_name", "file_id").agg(F.min("received_at").alias("received_at"))
    order = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    return arrivals.select(
        "file_name", "file_id", "received_at",
        F.row_number().over(order).alias("arrival"), F.lead("received_at").over(order).alias("next_received_at"),
    )


def record_versions(lines: DataFrame) -> DataFrame:
    """Versions of the records in ``lines``, each identified by its file name and line number.

    A version begins where an arrival brings a record that the one before lacked or had otherwise, and ends
    with the next arrival that changes or lacks it; ``valid_to`` is null while it is current.  Of a line
    repeated within an arrival the last one counts.
    """
    last = F.max(F.struct("line_id", *RECORD_COLUMNS)).alias("last")
    records = accepted_records(classify_lines(lines)).groupBy(*RECORD, "file_id").agg(last)
    held = records.select(*RECORD, "file_id", F.struct(*[f"last.{c}" for c in RECORD_COLUMNS]).alias("record"))
    in_order = Window.partitionBy(*RECORD).orderBy("arrival")
    unchanged = (F.lag("arrival").over(in_order) == F.col("arrival") - 1) & F.lag("record").over(in_order).eqNullSafe(
        F.col("record"))
    begun = (
        held.join(file_arrivals(lines), ["file_name", "file_id"])
        .withColumn("begins", F.when(unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("begins").over(in_order).cast("int"))
    )
    first = F.min_by(F.struct("received_at", "file_id", "record"), "arrival").alias("first")
    versions = begun.groupBy(*RECORD, "version").agg(first, F.max_by("next_received_at", "arrival").alias("valid_to"))
    return versions.select(
        *RECORD, "version", F.col("first.received_at").alias("valid_from"), "valid_to", "first.file_id", "first.record.*"
    )


def records_at(versions: DataFrame, moment) -> DataFrame:
    """The records as they stood at ``moment``, a time or a timestamp column."""
    at = F.lit(moment)
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def report_record_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the history of all submitted records as a table and return it."""
    path = path or scratch_path(spark, "record_history")
    return snapshot_read(spark, snapshot_write(record_versions(report_lines(spark, folder)), path))
