"""Batch jobs over submitted report files: ingestion, quarantine, header checks, refresh, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.names import clean_name
from fieldbook.plans.exemptions import exemption_rows
from fieldbook.plans.schools import clean_rate_rows
from fieldbook.session import scratch_path
from fieldbook.sources import read_table, snapshot_read, snapshot_write, spread
from fieldbook.sources.reports import (
    LINE_COLUMNS,
    RECORD_COLUMNS,
    accepted_records,
    classify_lines,
    file_headers,
    is_data_line,
    latest_arrivals,
    rejected_lines,
    strip_bom,
)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scan of the report lines, spread over all cores before the text is parsed."""
    return spread(read_table(spark, folder, "report_lines"))


def ingest(lines: DataFrame, output_path: str) -> DataFrame:
    """Parse report lines once and write records and quarantined lines side by side.

    One job writes ``output_path/status=accepted`` and ``output_path/status=rejected``, in place
    of any previous copy.  Returns the accepted records; none if no line was accepted.
    """
    classified = classify_lines(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    snapshot_write(classified, output_path, partition_by=["status"])
    saved = snapshot_read(lines.sparkSession, output_path, classified.schema)
    return accepted_records(saved.filter(F.col("status") == "accepted"))


def report_file_ingest(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Typed school records of all accepted data lines, one per ``line_id``.

    Rejected lines are written to the quarantine table beside the records.
    """
    return ingest(report_lines(spark, folder), output_path or scratch_path(spark, "report_ingest"))


def report_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank data line that cannot become a record, with the reason."""
    return rejected_lines(classify_lines(report_lines(spark, folder)))


def report_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrived file: header, byte-order mark, column order, case, data and rejected lines."""
    lines = report_lines(spark, folder)
    headers = file_headers(lines)
    counts = classify_lines(lines, headers).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count("reason").alias("n_rejected"),
    )
    out = headers.join(counts, "file_id", "left")
    return out.select(
        "file_id", "file_name", "received_at", "header", "has_bom", "header_ok", "reordered",
        "title_case",
        F.coalesce(F.col("n_data_lines"), F.lit(0)).alias("n_data_lines"),
        F.coalesce(F.col("n_rejected"), F.lit(0)).alias("n_rejected"),
    )


def report_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every file's header fields cleaned into unique snake_case names."""
    lines = report_lines(spark, folder).filter(F.col("line_no") == 1)
    first = lines.groupBy("file_id").agg(F.min(F.struct("line_id", "line")).alias("__h"))
    fields = first.select(
        "file_id", F.posexplode(F.split(strip_bom(F.col("__h.line")), ",", -1)).alias("__pos", "raw_name")
    )
    named = fields.select(
        "file_id", (F.col("__pos") + 1).cast("int").alias("position"), "raw_name",
        clean_name(F.col("raw_name")).alias("__clean"),
    )
    nth = F.row_number().over(Window.partitionBy("file_id", "__clean").orderBy("position"))
    return named.select(
        "file_id", "position", "raw_name",
        F.when(nth == 1, F.col("__clean"))
        .otherwise(F.concat(F.col("__clean"), F.lit("_"), nth.cast("string")))
        .alias("clean_name"),
    )


def latest_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file name's latest arrival only."""
    latest = latest_arrivals(lines).select("file_id")
    return lines.join(latest, "file_id", "left_semi")


def report_snapshot_refresh(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Rebuild the clean-rates and exemptions snapshots from the latest arrival of every file.

    Writes ``records`` (accepted and quarantined lines), ``clean_rates`` and ``exemptions``
    under ``output_path``, replacing previous copies; the result is the clean-rates snapshot.
    Rerunning on the same input writes the same rows.
    """
    root = output_path or scratch_path(spark, "report_refresh")
    records = ingest(latest_lines(report_lines(spark, folder)), f"{root}/records")
    snapshot_write(clean_rate_rows(records), f"{root}/clean_rates")
    snapshot_write(exemption_rows(records), f"{root}/exemptions")
    return snapshot_read(spark, f"{root}/clean_rates")


def resent_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """File names that arrived more than once, and whether later copies changed content.

    A line number is unchanged when every distinct text seen at it appears in every arrival of
    the name; all of this is counted with aggregates, never by collecting a file's lines.
    """
    lines = report_lines(spark, folder)
    arrivals = lines.groupBy("file_name").agg(
        F.countDistinct("file_id").alias("n_arrivals"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).filter(F.col("n_arrivals") > 1)
    pairs = lines.join(arrivals.select("file_name"), "file_name", "left_semi")
    seen = pairs.groupBy("file_name", "line_no", "line").agg(
        F.countDistinct("file_id").alias("__in")
    )
    per_line = seen.join(arrivals.select("file_name", "n_arrivals"), "file_name").groupBy(
        "file_name", "line_no"
    ).agg(F.min(F.col("__in") == F.col("n_arrivals")).alias("__same"))
    changed = per_line.groupBy("file_name").agg(F.count_if(~F.col("__same")).alias("n_changed_lines"))
    out = arrivals.join(changed, "file_name", "left")
    n_changed = F.coalesce(F.col("n_changed_lines"), F.lit(0)).cast("long")
    return out.select(
        "file_name", "n_arrivals", "first_received_at", "last_received_at",
        (n_changed == 0).alias("same_content"), n_changed.alias("n_changed_lines"),
    )


__all__ = [
    "LINE_COLUMNS",
    "RECORD_COLUMNS",
    "ingest",
    "is_data_line",
    "latest_lines",
    "report_file_ingest",
    "report_header_check",
    "report_header_names",
    "report_line_rejects",
    "report_snapshot_refresh",
    "resent_file_audit",
]
