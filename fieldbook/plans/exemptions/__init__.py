"""The long exemptions table and its summaries.

Each school row with a personal exemption percent of at most 100 gives a personal and a medical
row; rows without a percent are dropped, each percent gets a range label and an estimated head
count.  A school with both kinds counts twice in the row counts, as the report counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import bucket_ranges, round_half_even, scale_percent, sentinel_to_null
from fieldbook.operators.aggregates import count_by, distinct_rows
from fieldbook.operators.categories import order_levels
from fieldbook.operators.reshape import unpivot_measures
from fieldbook.operators.windows import share_of_total, stack_offsets
from fieldbook.session import scratch_path
from fieldbook.sources import read_table, snapshot_read, snapshot_write

# Percent ranges and their labels, first match wins; exactly 50 matches no rule.  The labels are
# kept as the report prints them, although several misdescribe their interval.
EXEMPTION_RANGES = [
    ("<", 1.0, "Less than 1"),
    ("<", 5.0, "2 to 5"),
    ("<", 10.0, "6 to 10"),
    ("<", 25.0, "11 to 25"),
    ("<", 50.0, "26 to 50"),
    (">", 50.0, "More than 50"),
]
# Range labels in chart order, and the labels shown with a percent sign.
RANGE_ORDER = ["Less than 1", "2 to 5", "6 to 10", "11 to 25", "26 to 50", "More than 50"]
RANGE_PERCENT_LABELS = {label: f"{label}%" for label in RANGE_ORDER}
EXEMPTION_LABELS = {"xper": "personal", "xmed": "medical"}


def exemption_rows(raw: DataFrame) -> DataFrame:
    """The long exemptions table with range labels and exempt head counts.

    ``xper <= 100`` also drops rows without a personal percent, together with their medical one.
    """
    wide = raw.filter(F.col("xper") <= 100).select("state", "name", "type", "enroll", "xper", "xmed")
    long = unpivot_measures(
        wide, ["state", "name", "type", "enroll"], ["xper", "xmed"],
        "exemption_type", "percent", labels=EXEMPTION_LABELS,
    )
    long = long.filter(F.col("percent").isNotNull()).withColumn(
        "exempt_ranges", bucket_ranges("percent", EXEMPTION_RANGES)
    )
    long = distinct_rows(long)
    return long.withColumn(
        "number_of_exempt_students", round_half_even(scale_percent("percent", "enroll"), 0)
    )


def exempt_students(spark: SparkSession, folder: str, snapshot_path: str | None = None) -> DataFrame:
    """Build the exemptions table and save it as a snapshot, replacing the previous copy."""
    path = snapshot_path or scratch_path(spark, "exemptions")
    snapshot_write(exemption_rows(read_table(spark, folder, "school_reports")), path)
    return snapshot_read(spark, path)


def load_exemptions(spark: SparkSession, folder: str, snapshot_path: str | None = None) -> DataFrame:
    if snapshot_path:
        return snapshot_read(spark, snapshot_path)
    return exemption_rows(read_table(spark, folder, "school_reports"))


def state_exemptions(spark: SparkSession, folder: str, state: str = "Washington") -> DataFrame:
    """Rows of the exemptions table for one state."""
    return load_exemptions(spark, folder).filter(F.col("state") == state)


def exemption_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that are and are not personal, and that are and are not medical."""
    rows = load_exemptions(spark, folder)
    tested = F.explode(F.array(F.lit("personal"), F.lit("medical"))).alias("tested")
    both = rows.select("exemption_type", tested)
    return both.groupBy(
        "tested", (F.col("exemption_type") == F.col("tested")).alias("matches")
    ).agg(F.count(F.lit(1)).alias("n"))


def state_type_counts(rows: DataFrame) -> DataFrame:
    return count_by(rows, ["state", "exemption_type"])


def state_stacks(rows: DataFrame) -> DataFrame:
    """Rows per state and exemption type, with each count's stacked segment in its state."""
    counts = state_type_counts(rows)
    return stack_offsets(counts, "n", ["state"], [F.col("exemption_type").desc()])


def exemptions_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per state and exemption type, with each count's stacked segment in its state."""
    return state_stacks(load_exemptions(spark, folder))


def exemption_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each exemption type's percent of its state's exemption rows."""
    counts = state_type_counts(load_exemptions(spark, folder))
    return share_of_total(counts, "n", ["state"], "share")


def exemptions_by_state_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per state, school type (null its own group) and exemption type."""
    return count_by(load_exemptions(spark, folder), ["state", "type", "exemption_type"])


def exemption_ranges_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per state and range, ranges in fixed order with % labels, stacked by state."""
    return range_stacks(load_exemptions(spark, folder))


def range_stacks(rows: DataFrame) -> DataFrame:
    """Rows per state and range, ranges in fixed order with % labels, stacked by state."""
    rows = rows.filter(F.col("exempt_ranges").isNotNull())
    counts = count_by(rows, ["state", "exempt_ranges"])
    ordered = order_levels(counts, "exempt_ranges", RANGE_ORDER, "range_order", complete=True)
    stacked = stack_offsets(ordered, "n", ["exempt_ranges"], [F.col("state").desc()])
    labels = F.create_map(*[F.lit(x) for kv in RANGE_PERCENT_LABELS.items() for x in kv])
    return stacked.select(
        "state",
        labels[F.col("exempt_ranges")].alias("range_label"),
        "range_order", "n", "bar_start", "bar_end",
    )


def exempt_students_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated exempt students and the enrollment-weighted percent per state, type and kind."""
    rows = load_exemptions(spark, folder)
    counted = F.col("number_of_exempt_students").isNotNull()
    out = rows.groupBy("state", "type", "exemption_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(counted).alias("n_counted"),
        F.sum(F.when(counted, F.col("number_of_exempt_students"))).alias("exempt_students"),
        F.sum(F.when(counted, F.col("enroll"))).alias("enrolled"),
    )
    return out.withColumn(
        "weighted_percent",
        F.when(
            F.col("enrolled") != 0,
            F.lit(100.0) * F.col("exempt_students") / F.col("enrolled"),
        ),
    )


def _valid_percent(c: str) -> F.Column:
    """A reported percent: negative "not reported" codes, NaN and values over 100 become null."""
    value = sentinel_to_null(c)
    return F.when(value <= 100, value)


def county_exemption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment-weighted personal and medical exemption percent per state and county.

    Reads the school records with exact repeats removed, county as written (a missing county is
    its own group).  For each kind, only schools reporting both an enrollment and a valid
    percent count: ``<kind>_exempt`` sums ``percent * enroll / 100`` over them,
    ``<kind>_enrolled`` sums their enrollment and ``<kind>_percent`` is
    ``100 * exempt / enrolled`` (null when nothing is enrolled).  Unlike the long exemptions
    table, this keeps schools whose personal percent is missing for the medical figures.
    """
    raw = read_table(spark, folder, "school_reports")
    rows = distinct_rows(
        raw.select(
            "state", "county", "name", "type",
            sentinel_to_null("enroll").alias("enroll"),
            _valid_percent("xper").alias("xper"),
            _valid_percent("xmed").alias("xmed"),
        )
    )
    measures = []
    for kind, column in (("personal", "xper"), ("medical", "xmed")):
        counted = F.col("enroll").isNotNull() & F.col(column).isNotNull()
        measures += [
            F.count_if(counted).alias(f"n_{kind}"),
            F.sum(F.when(counted, F.col("enroll"))).alias(f"{kind}_enrolled"),
            F.sum(F.when(counted, F.col(column) * F.col("enroll") / F.lit(100.0))).alias(f"{kind}_exempt"),
        ]
    out = rows.groupBy("state", "county").agg(F.count(F.lit(1)).alias("n_schools"), *measures)
    return out.withColumns(
        {
            f"{kind}_percent": F.when(
                F.col(f"{kind}_enrolled") > 0,
                F.lit(100.0) * F.col(f"{kind}_exempt") / F.col(f"{kind}_enrolled"),
            )
            for kind in ("personal", "medical")
        }
    )


def exemption_rate_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Do schools with more exemptions have lower vaccination rates?  Per state, and overall (null state).

    Pairs each exemption percent of a school with each of its rates.  ``slope`` is the change in the rate
    per percentage point of exemption by least squares, ``correlation`` is Pearson's.
    """
    raw = read_table(spark, folder, "school_reports").filter(F.col("xper") <= 100)
    rows = distinct_rows(
        raw.select(
            "state", "name", "type", "enroll", sentinel_to_null("mmr").alias("mmr"),
            sentinel_to_null("overall").alias("overall"), "xper", F.nanvl("xmed", F.lit(None)).alias("xmed"),
        )
    )
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("exemption_type"), F.lit(m).alias("measure"), F.col(c).alias("percent"), F.col(m).alias("rate"))
        for c, kind in EXEMPTION_LABELS.items() for m in ("mmr", "overall")
    ])
    paired = rows.select("state", F.explode(pairs).alias("p")).select("state", "p.*").dropna(subset=["percent", "rate"])
    together = F.covar_pop("percent", "rate")
    figures = [
        F.count(F.lit(1)).alias("n"), F.avg("percent").alias("mean_percent"), F.avg("rate").alias("mean_rate"),
        F.when(F.min("percent") < F.max("percent"), F.round(F.try_divide(together, F.var_pop("percent")), 12)).alias("slope"),
        F.when(
            (F.min("percent") < F.max("percent")) & (F.min("rate") < F.max("rate")),
            F.round(F.try_divide(together, F.stddev_pop("percent") * F.stddev_pop("rate")), 12),
        ).alias("correlation"),
    ]
    keys = ["exemption_type", "measure"]
    overall = paired.groupBy(*keys).agg(*figures).withColumn("state", F.lit(None).cast("string"))
    return paired.groupBy("state", *keys).agg(*figures).unionByName(overall)
