"""Scraped hiking trails: numeric fields, total length, general region and feature tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import classify_text, regex_rewrite, to_number
from fieldbook.operators.aggregates import tag_prevalence as tag_share
from fieldbook.operators.distributions import histogram
from fieldbook.operators.reshape import explode_tags
from fieldbook.session import scratch_path
from fieldbook.sources import read_table, snapshot_read, snapshot_write

# Trip types found in the length text, first match wins (case-sensitive), and their labels.
TRIP_TYPES = [("roundtrip", "roundtrip"), ("one-way", "one-way"), ("of trails", "trails")]
# The first decimal number of the length text and everything after it.
LENGTH_PATTERN = r"(\d+[.]\d+).*"
# Everything before the last whitespace-preceded '--' of a location.
REGION_PATTERN = r"(.*)\s--.*"
CLEAN_TRAIL_COLUMNS = ["name", "gain", "highpoint", "rating", "features", "length_total", "location_general"]


def trip_type(length: F.Column) -> F.Column:
    return classify_text(length, TRIP_TYPES)


def total_length(length: F.Column) -> F.Column:
    """Miles from the length text, doubled for one-way trips; null without a trip type.

    Text with no decimal number, or with words before it, is not a number after the rewrite.
    """
    trip = trip_type(length)
    miles = to_number(regex_rewrite(length, LENGTH_PATTERN))
    factor = (trip == "one-way").cast("int") + 1
    return F.when(trip.isNotNull(), miles * factor)


def clean_trail_rows(trails: DataFrame) -> DataFrame:
    """Numeric gain, high point and rating, total length and general region of each trail."""
    return trails.select(
        "name",
        to_number("gain").alias("gain"),
        to_number("highpoint").alias("highpoint"),
        to_number("rating").alias("rating"),
        "features",
        total_length(F.col("length")).alias("length_total"),
        regex_rewrite("location", REGION_PATTERN).alias("location_general"),
    )


def trails_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trails")


def clean_trails(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Clean the trail table (with its list column) and write the cleaned table."""
    path = output_path or scratch_path(spark, "clean_trails")
    snapshot_write(clean_trail_rows(trails_table(spark, folder)), path)
    return snapshot_read(spark, path)


def feature_rows(clean: DataFrame) -> DataFrame:
    return explode_tags(clean, "features", "feature")


def trail_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned trail and feature tag; trails without tags give no row."""
    return feature_rows(clean_trail_rows(trails_table(spark, folder)))


def tag_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Tag rows per feature and their percent of all trails, including untagged trails."""
    trails = trails_table(spark, folder)
    return tag_share(feature_rows(clean_trail_rows(trails)), trails, "feature")


def kid_trails(spark: SparkSession, folder: str, tag: str = "Good for kids") -> DataFrame:
    """Trail-feature rows whose tag is exactly ``tag``."""
    return trail_features(spark, folder).filter(F.col("feature") == tag)


def trail_region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per general region: trails and mean length, gain, high point and rating."""
    clean = clean_trail_rows(trails_table(spark, folder))
    return clean.groupBy("location_general").agg(
        F.count(F.lit(1)).alias("n_trails"),
        F.avg("length_total").alias("mean_length_total"),
        F.avg("gain").alias("mean_gain"),
        F.avg("highpoint").alias("mean_highpoint"),
        F.avg("rating").alias("mean_rating"),
    )


def trail_length_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Histogram of cleaned total trail length per general region, empty bins included.

    Each region (a missing region is its own group) gets ``bins`` equal-width bins over its own
    range of lengths; trails without a usable length are left out, so a region with none has no
    rows.  The counts are reduced per task before the shuffle, so a region holding most trails
    costs no more than any other.
    """
    clean = clean_trail_rows(trails_table(spark, folder))
    return histogram(clean, "length_total", bins, by=["location_general"])


def trail_feature_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Tag counts per general region and each tag's percent of the region's trails.

    Both sides are aggregates keyed by region (one row per region on the right), so the join
    moves one row per region and tag, however skewed the regions are.
    """
    clean = clean_trail_rows(trails_table(spark, folder))
    counts = feature_rows(clean).groupBy("location_general", "feature").agg(
        F.count(F.lit(1)).alias("n")
    )
    regions = clean.groupBy("location_general").agg(F.count(F.lit(1)).alias("region_trails"))
    joined = counts.join(
        regions, counts.location_general.eqNullSafe(regions.location_general)
    )
    return joined.select(
        counts.location_general, "feature", "n", "region_trails",
        (F.col("n") / F.col("region_trails") * F.lit(100)).alias("percent"),
    )


def trip_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trails per trip type, and how many of them give a usable total length."""
    trails = trails_table(spark, folder)
    rows = trails.select(trip_type(F.col("length")).alias("trip"), total_length(F.col("length")).alias("len"))
    return rows.groupBy("trip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("len").alias("n_with_length"),
        F.avg("len").alias("mean_length_total"),
    )


def trail_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per text field: values missing, present but unparseable, and parsed."""
    trails = trails_table(spark, folder)
    parsed = {
        "length": total_length(F.col("length")),
        "gain": to_number("gain"),
        "highpoint": to_number("highpoint"),
        "rating": to_number("rating"),
    }
    pairs = F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(field).isNull().alias("raw_null"),
                 expr.isNull().alias("result_null"))
        for field, expr in parsed.items()
    ])
    long = trails.select(F.explode(pairs).alias("p")).select("p.*")
    return long.groupBy("field").agg(
        F.count_if(F.col("raw_null")).alias("n_null"),
        F.count_if(~F.col("raw_null") & F.col("result_null")).alias("n_bad"),
        F.count_if(~F.col("result_null")).alias("n_parsed"),
    )
