"""Streaming jobs over arriving report lines.

The source is a folder of Parquet files of report lines, or a single such file.  Files may hold
whole arrivals or any parts of them, in any order: a header can land after its lines.  The jobs
therefore append lines to a log as they come and bind them to their headers only when the result is read,
where each file name's latest arrival is chosen as well.

Every sink writes a micro-batch to a folder named by its id.  When a stopped query restarts from
its checkpoint and replays the last batch, it writes that folder again, so nothing is counted
twice and nothing is lost.  No held data is ever replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldbook.session import scratch_path
from fieldbook.sources.reports import (
    RECORD_COLUMNS,
    accepted_records,
    classify_lines,
    latest_arrivals,
    rejected_lines,
)
from fieldbook.sources.tables import REPORT_LINES_SCHEMA, snapshot_read, snapshot_write, spread, table_path

MERGE_COLUMNS = ["file_name", "line_no", "file_id", "received_at", *RECORD_COLUMNS]


def _file_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path``, or None if nothing is there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(hadoop_path) if system.exists(hadoop_path) else None


def read_report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the report lines in ``source``, a folder of Parquet files or one file."""
    reader = spark.readStream.schema(REPORT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = _file_status(spark, source)
    if status is not None and status.isFile():
        folder, _, name = source.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- log of lines


def append_lines(batch: DataFrame, log: str, name: str) -> None:
    """Add lines to a log under a name; adding them again under the same name changes nothing."""
    batch.write.mode("overwrite").parquet(f"{log}/batch={name}")


def logged_lines(spark: SparkSession, log: str) -> DataFrame:
    """All lines of a log, spread over all cores for parsing; none if there is no log yet."""
    if _file_status(spark, log) is None:
        return spark.createDataFrame([], REPORT_LINES_SCHEMA)
    return spread(spark.read.schema(REPORT_LINES_SCHEMA).parquet(log).select(REPORT_LINES_SCHEMA.names))


def run_line_log(
    spark: SparkSession, source: str, log: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append arriving lines to ``log``; progress is kept in ``checkpoint``."""
    stream = read_report_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, number: append_lines(batch, log, f"{number:09d}"))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


# ---------------------------------------------------------------- per-state tally


def run_state_counts(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Take in arriving lines for the per-state tally, under ``root``."""
    return run_line_log(spark, source, f"{root}/lines", f"{root}/checkpoint", max_files_per_trigger, available_now)


def state_counts_from(spark: SparkSession, root: str) -> DataFrame:
    """Files, accepted lines and latest arrival per state, over all lines taken in so far."""
    return accepted_records(classify_lines(logged_lines(spark, f"{root}/lines"))).groupBy("state").agg(
        F.countDistinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("received_at").alias("last_received_at"),
    )


# ---------------------------------------------------------------- file registry


def run_latest_files(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep, per file arrival, its line count and arrival time in streaming state.

    A stateful streaming aggregate keyed by ``(file_name, file_id)`` holds the per-arrival state
    in the checkpointed state store; each micro-batch emits the arrivals it changed (update mode)
    into ``root/arrivals/batch_id=N``.  :func:`latest_files_from` rolls them up per file name.
    """
    stream = read_report_stream(spark, source, max_files_per_trigger)
    arrivals = stream.groupBy("file_name", "file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("received_at").alias("received_at"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/arrivals/batch_id={batch_id}")

    writer = (
        arrivals.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return _run(writer, available_now)


def latest_files_from(spark: SparkSession, root: str) -> DataFrame:
    """One row per file name: arrivals, current (latest) arrival and its line count."""
    schema = "file_name string, file_id long, n_lines long, received_at timestamp, batch_id long"
    if _file_status(spark, f"{root}/arrivals") is None:
        emitted = spark.createDataFrame([], schema)
    else:
        emitted = spark.read.schema(schema).parquet(f"{root}/arrivals")
    # The newest emission of an arrival carries its final aggregate.
    current = emitted.groupBy("file_name", "file_id").agg(
        F.max(F.struct("batch_id", "n_lines", "received_at")).alias("__s")
    ).select("file_name", "file_id", F.col("__s.n_lines").alias("n_lines"),
             F.col("__s.received_at").alias("received_at"))
    latest = F.max(F.struct("received_at", "file_id", "n_lines"))
    out = current.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        latest.alias("__l"),
        F.min("received_at").alias("first_received_at"),
    )
    return out.select(
        "file_name", "n_arrivals",
        F.col("__l.file_id").alias("latest_file_id"),
        F.col("__l.received_at").alias("latest_received_at"),
        "first_received_at",
        F.col("__l.n_lines").alias("latest_n_lines"),
    )


# ---------------------------------------------------------------- upsert merge


def run_upsert_merge(
    spark: SparkSession, source: str, table: str, root: str,
    max_files_per_trigger: int | None = 100, available_now: bool = True,
) -> StreamingQuery:
    """Merge arriving report files into the persistent table at ``table``, batch by batch.

    The table is a log: an arrival is appended, and stands in place of all earlier ones of its
    file name from then on.  A batch costs only its own lines, whatever the table holds.
    """
    return run_line_log(spark, source, table, f"{root}/checkpoint", max_files_per_trigger, available_now)


def current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines of each file name's latest arrival, by arrival time and then file id."""
    lines = logged_lines(spark, table)
    return lines.join(latest_arrivals(lines).select("file_name", "file_id"), ["file_name", "file_id"], "left_semi")


def merged_records(spark: SparkSession, table: str) -> DataFrame:
    """The table's school records: one per file name and line number, from its last line where it repeats."""
    last = F.max(F.struct("line_id", "file_id", "received_at", *RECORD_COLUMNS)).alias("last")
    records = accepted_records(classify_lines(current_lines(spark, table)))
    return records.groupBy("file_name", "line_no").agg(last).select(
        "file_name", "line_no", *[f"last.{c}" for c in MERGE_COLUMNS[2:]]
    )


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines of any arrival that could not become a record, with the reason."""
    return rejected_lines(classify_lines(logged_lines(spark, table)))


def compact(spark: SparkSession, table: str, path: str) -> None:
    """Write the table without superseded arrivals to a new ``path``, to go on from there."""
    append_lines(current_lines(spark, table), path, "compacted")


# ---------------------------------------------------------------- jobs over a dataset folder


def report_stream_state_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the dataset's report lines through the per-state tally and return the result.

    With the same ``root`` a later call takes in only what has arrived since.
    """
    root = root or scratch_path(spark, "stream_state_counts")
    run_state_counts(spark, table_path(folder, "report_lines"), root)
    return state_counts_from(spark, root)


def report_stream_latest_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the dataset's report lines through the file registry and return the result.

    With the same ``root`` a later call takes in only what has arrived since.
    """
    root = root or scratch_path(spark, "stream_latest_files")
    run_latest_files(spark, table_path(folder, "report_lines"), root)
    return latest_files_from(spark, root)


def report_upsert_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the dataset's report arrivals into a persistent table and return its records.

    Saves the records, keyed by file name and line number, as ``records`` and the lines of any arrival that
    could not become one as ``quarantine``, under ``root``.  With the same ``root`` a later call takes in
    only what has arrived since, and replaces both tables.
    """
    root = root or scratch_path(spark, "upsert_merge")
    run_upsert_merge(spark, table_path(folder, "report_lines"), f"{root}/table", root)
    snapshot_write(quarantined_lines(spark, f"{root}/table"), f"{root}/quarantine")
    return snapshot_read(spark, snapshot_write(merged_records(spark, f"{root}/table"), f"{root}/records"))
