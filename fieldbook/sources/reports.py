"""Parsing of submitted CSV report files that arrive as text lines.

Each arrival of a file is the set of lines sharing a ``file_id``; line 1 is its header.  The
header must name the sixteen standard fields in some order (a byte-order mark, blanks and case
are tolerated), and the data lines are matched to fields by name through it.  Every non-blank
data line ends up in exactly one of two outputs: a typed school record, or a rejected line with a
reason (``bad_header`` for a file whose header is not acceptable, else ``malformed`` for a line
that does not split into sixteen fields or leaves a quote open).

The only shuffle is the join of each line to its file's header row.  The header side has one row
per file, so adaptive execution turns it into a broadcast when it is small; a very large file
does not skew anything, since the lines are never grouped by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.csvline import is_balanced, parse_fields
from fieldbook.functions.values import NUMBER_PATTERN, INTEGER_PATTERN

# The sixteen fields of a school report file, in their standard order.
STANDARD_FIELDS = [
    "index", "state", "year", "name", "type", "city", "county", "district",
    "enroll", "mmr", "overall", "xrel", "xmed", "xper", "lat", "lng",
]
# Output column name of each field where it differs from the field name.
OUTPUT_NAMES = {"index": "school_index", "year": "school_year"}
INTEGER_FIELDS = {"index", "enroll"}
NUMBER_FIELDS = {"mmr", "overall", "xmed", "xper", "lat", "lng"}
BYTE_ORDER_MARK = "\ufeff"
RECORD_COLUMNS = [OUTPUT_NAMES.get(f, f) for f in STANDARD_FIELDS]
LINE_COLUMNS = ["line_id", "file_id", "file_name", "received_at", "line_no"]


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, f"^{BYTE_ORDER_MARK}", "")


def header_names(header: Column) -> Column:
    """Header text to its list of trimmed, lower-case names."""
    return F.transform(F.split(strip_bom(header), ",", -1), lambda n: F.lower(F.trim(n)))


def header_ok(names: Column) -> Column:
    """True when the names are a permutation of the standard fields."""
    standard = F.array(*[F.lit(f) for f in sorted(STANDARD_FIELDS)])
    return F.coalesce(F.array_sort(names) == standard, F.lit(False))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file arrival with its header and header checks.

    A header line that arrived twice counts once (the first by ``line_id``).  A file without a
    line 1 has a null header and ``header_ok`` false.
    """
    first = F.min(F.when(F.col("line_no") == 1, F.struct("line_id", "line")))
    files = lines.groupBy("file_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("received_at").alias("received_at"),
        first.alias("__h"),
    )
    header = F.col("__h.line")
    names = header_names(header)
    ok = header_ok(names)
    standard = F.array(*[F.lit(f) for f in STANDARD_FIELDS])
    raw_names = F.transform(F.split(strip_bom(header), ",", -1), lambda n: F.trim(n))
    return files.select(
        "file_id", "file_name", "received_at",
        header.alias("header"),
        header.startswith(BYTE_ORDER_MARK).alias("has_bom"),
        ok.alias("header_ok"),
        (ok & (names != standard)).alias("reordered"),
        (ok & F.exists(raw_names, lambda n: n != F.lower(n))).alias("title_case"),
        # 1-based position of each standard field in this file's header (0 when absent).
        F.transform(standard, lambda f: F.array_position(names, f).cast("int")).alias("field_pos"),
    )


def is_data_line() -> Column:
    """Lines after the header that are not blank once trimmed."""
    return (F.col("line_no") >= 2) & (F.trim(F.col("line")) != "")


def _typed(field: str, text: Column) -> Column:
    if field in INTEGER_FIELDS:
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if field in NUMBER_FIELDS:
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return text


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line with its ``reason`` (null when accepted) and typed fields.

    Columns: line_id, file_id, file_name, received_at, line_no, line, reason, and the sixteen
    record columns (null on rejected lines).
    """
    headers = headers if headers is not None else file_headers(lines)
    data = lines.filter(is_data_line())
    joined = data.join(headers.select("file_id", "header_ok", "field_pos"), "file_id", "left")
    fields = parse_fields(F.col("line"))
    well_formed = is_balanced(F.col("line")) & (F.size(fields) == len(STANDARD_FIELDS))
    ok = F.coalesce(F.col("header_ok"), F.lit(False))
    reason = F.when(~ok, F.lit("bad_header")).when(~well_formed, F.lit("malformed"))
    staged = joined.select(*LINE_COLUMNS, "line", reason.alias("reason"), "field_pos",
                           fields.alias("__fields"))
    accepted = F.col("reason").isNull()
    records = [
        F.when(
            accepted,
            _typed(field, F.try_element_at(F.col("__fields"), F.col("field_pos")[i])),
        ).alias(OUTPUT_NAMES.get(field, field))
        for i, field in enumerate(STANDARD_FIELDS)
    ]
    return staged.select(*LINE_COLUMNS, "line", "reason", *records)


def accepted_records(classified: DataFrame) -> DataFrame:
    """Typed school records of accepted lines, one row per ``line_id``."""
    return classified.filter(F.col("reason").isNull()).select(*LINE_COLUMNS, *RECORD_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected data lines with their reason and original text."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_id", "file_name", "line_no", "reason", "line"
    )


def latest_arrivals(lines: DataFrame) -> DataFrame:
    """One row per file name: the arrival with the greatest ``received_at``, ties to the greater id."""
    best = lines.groupBy("file_name").agg(F.max(F.struct("received_at", "file_id")).alias("__b"))
    return best.select("file_name", F.col("__b.received_at").alias("received_at"),
                       F.col("__b.file_id").alias("file_id"))
