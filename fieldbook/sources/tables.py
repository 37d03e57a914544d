"""Declared schemas of the input tables, and the scans and sinks over them.

Every scan declares its schema, so no job pays for inference and a column that changes type in a
delivery fails loudly instead of silently becoming text.  Projection and filters written after a
scan reach the Parquet reader (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHOOL_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("school_index", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("school_year", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("enroll", T.LongType()),
        T.StructField("mmr", T.DoubleType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("xrel", T.StringType()),
        T.StructField("xmed", T.DoubleType()),
        T.StructField("xper", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TRAILS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("length", T.StringType()),
        T.StructField("gain", T.StringType()),
        T.StructField("highpoint", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]
)

BOUNDARY_VERTICES_SCHEMA = T.StructType(
    [
        T.StructField("statefp", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ring_id", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

SCHEMAS = {
    "school_reports": SCHOOL_REPORTS_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
    "trails": TRAILS_SCHEMA,
    "boundary_vertices": BOUNDARY_VERTICES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one of the known tables from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a static scan at least one partition per core before per-row heavy work.

    Call it on a scan (or a filter of one): counting its partitions plans the scan only, while
    on a plan with shuffles it would run them.

    A delivery written as one large, unsplittable Parquet row group scans as a single task, so
    text parsing after it would run on one core.  Only then the rows are dealt round-robin to
    ``defaultParallelism`` partitions; a scan that already has that many partitions (the normal
    case on a cluster reading many files) is returned unchanged, with no shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


#: What counts as a number in text; casts alone would also take ``5d`` and ``Infinity``.
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
#: Headers of submitted files that name a column otherwise than the tables do.
CSV_HEADERS = {"index": "school_index", "year": "school_year"}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_values: tuple[str, ...] = ("NA",),
) -> DataFrame:
    """Read CSV files that carry a header row.

    With a ``schema`` (the normal case for known tables), every field is read as text, spaces and tabs
    around it are cut off, empty and ``NA`` become null, and each column is converted by name with a
    checked cast, so a junk number becomes null instead of failing the job.  Without a schema, types are
    inferred.

    A quoted field may hold line breaks.  Each file is therefore read by one task: deliver large
    tables as many files.  All files of one call have the same header; one with other names or another
    order fails the job instead of filling the wrong columns.
    """
    options = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "enforceSchema": "false"}
    if schema is None:
        options.update(inferSchema="true", nullValue=null_values[0] if null_values else "",
                       ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true")
        return spark.read.options(**options).csv(path)
    raw = spark.read.options(**options).csv(path)
    by_lower = {CSV_HEADERS.get(c.lower().strip(), c.lower().strip()): c for c in reversed(raw.columns)}
    columns = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.trim(F.col(f"`{source}`"), F.lit(" \t"))
        text = F.when((text != "") & ~text.isin(*null_values), text)
        if isinstance(field.dataType, T.StringType):
            columns.append(text.alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            columns.append(F.when(text.rlike(NUMBER), text.try_cast(field.dataType)).alias(field.name))
        else:
            columns.append(text.try_cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def snapshot_write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Save a typed table as Parquet at ``path``, in place of any previous copy.

    The new copy is written beside the old one and takes its name only when it is complete, so a
    failed job leaves the old one as it was.  The old copy stays under ``<path>-replaced-<id>``, for the
    caller to remove.
    """
    path, mark = path.rstrip("/"), uuid.uuid4().hex[:12]
    new = f"{path}-new-{mark}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(new)
    context = df.sparkSession.sparkContext
    at, beside, old = (
        context._jvm.org.apache.hadoop.fs.Path(p) for p in (path, new, f"{path}-replaced-{mark}")
    )
    system = at.getFileSystem(context._jsc.hadoopConfiguration())
    if system.exists(at) and not system.rename(at, old):
        raise OSError(f"cannot set the previous copy aside: {path}")
    if not system.rename(beside, at):
        raise OSError(f"cannot put the new copy in place: {path}")
    return path


def snapshot_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a saved table with its types, including list columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def boundary_scan(
    spark: SparkSession,
    folder: str,
    statefp: str | None = None,
    state_name: str | None = None,
    level: str | None = None,
) -> DataFrame:
    """Load state and county outline vertices, optionally for one state.

    The state is chosen by its two-digit code, compared as text (``'05'`` is not ``'5'``), or by
    the name of its ``level = 'state'`` outline.  Both filters reach the Parquet scan.
    """
    vertices = read_table(spark, folder, "boundary_vertices")
    if level is not None:
        vertices = vertices.filter(F.col("level") == level)
    if statefp is not None:
        vertices = vertices.filter(F.col("statefp") == F.lit(str(statefp)))
    if state_name is not None:
        codes = (
            read_table(spark, folder, "boundary_vertices")
            .filter((F.col("level") == "state") & (F.col("name") == state_name))
            .select("statefp")
            .distinct()
        )
        vertices = vertices.join(F.broadcast(codes), "statefp", "left_semi")
    return vertices
