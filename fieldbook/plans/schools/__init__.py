"""School vaccination rates: cleaning, counts, means, rankings and distributions.

``clean_rates`` is the base table of nearly every summary: eight columns, unreported (negative)
rates as null, exact repeats removed.  Its whole-row distinct is the largest shuffle of the
analysis; long-running reports should save it once with :func:`clean_rates` (which writes a
snapshot) and pass the snapshot to the summary functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import concat_label, format_fixed, percent_label, round_half_even, sentinel_to_null
from fieldbook.operators.aggregates import (
    count_by,
    count_by_predicate,
    count_rows,
    distinct_rows,
    mean_by,
    mean_of_means,
    mean_strict,
    threshold_share,
)
from fieldbook.operators.distributions import (
    approx_kernel_density,
    histogram,
    kernel_density,
    scatter_grid,
    value_frequency,
)
from fieldbook.operators.joins import attach_scalar, natural_left_join
from fieldbook.operators.ordering import add_position, sort_key, top_k_with_ties
from fieldbook.operators.reshape import unpivot_measures
from fieldbook.plans.exemptions import exemption_rows
from fieldbook.session import scratch_path
from fieldbook.sources import read_table, snapshot_read, snapshot_write

CLEAN_COLUMNS = ["state", "name", "type", "enroll", "mmr", "overall", "lng", "lat"]
MMR_THRESHOLD = 95.0


def schools(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "school_reports")


# ---------------------------------------------------------------- cleaning


def clean_rate_rows(raw: DataFrame) -> DataFrame:
    """The clean-rates table: eight columns, negative or NaN rates null, exact repeats removed.

    Applying it to its own output changes nothing.
    """
    return distinct_rows(
        raw.select(
            "state", "name", "type", "enroll",
            sentinel_to_null("mmr").alias("mmr"),
            sentinel_to_null("overall").alias("overall"),
            "lng", "lat",
        )
    )


def clean_rates(spark: SparkSession, folder: str, snapshot_path: str | None = None) -> DataFrame:
    """Clean the raw school records and save the result as the clean-rates snapshot.

    The snapshot replaces any previous copy at ``snapshot_path`` (a new folder under the shared
    checkpoint folder when not given); the returned DataFrame reads the snapshot back.
    """
    path = snapshot_path or scratch_path(spark, "clean_rates")
    snapshot_write(clean_rate_rows(schools(spark, folder)), path)
    return snapshot_read(spark, path)


def load_clean_rates(spark: SparkSession, folder: str, snapshot_path: str | None = None) -> DataFrame:
    """Clean rates from a saved snapshot when given, else computed from the raw records."""
    if snapshot_path:
        return snapshot_read(spark, snapshot_path)
    return clean_rate_rows(schools(spark, folder))


def single_state_rates(
    raw: DataFrame, state: str, with_enroll: bool, rate_source: str = "mmr"
) -> DataFrame:
    """One state's table with county: state, name, county, type[, enroll], mmr[, overall].

    The MMR column is the cleaned ``rate_source`` column.  With ``rate_source="overall"`` the raw
    ``overall`` column is kept beside it unchanged, as the Washington table is built.
    """
    rows = raw.filter(F.col("state") == state)
    cols = [F.col("state"), F.col("name"), F.col("county"), F.col("type")]
    if with_enroll:
        cols.append(F.col("enroll"))
    cols.append(sentinel_to_null(rate_source).alias("mmr"))
    if rate_source != "mmr":
        cols.append(F.col("overall"))
    return distinct_rows(rows.select(*cols))


def washington_rates(spark: SparkSession, folder: str, state: str = "Washington") -> DataFrame:
    """Washington's table: mmr holds the cleaned overall rate, overall stays as given."""
    return single_state_rates(schools(spark, folder), state, with_enroll=False, rate_source="overall")


def arkansas_rates(spark: SparkSession, folder: str, state: str = "Arkansas") -> DataFrame:
    """Arkansas's table with county, enrollment and a cleaned MMR rate."""
    return single_state_rates(schools(spark, folder), state, with_enroll=True)


def religious_rows(raw: DataFrame) -> DataFrame:
    """Raw rows projected to the seven columns with rates cleaned and repeats removed."""
    return distinct_rows(
        raw.select(
            "state", "name", "type", "enroll",
            sentinel_to_null("mmr").alias("mmr"),
            sentinel_to_null("overall").alias("overall"),
            "xrel",
        )
    )


def religious_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Schools whose religious exemption flag is exactly ``TRUE``, rates cleaned, no repeats.

    The flag filter runs before the distinct and reaches the Parquet scan.
    """
    raw = schools(spark, folder).filter(F.col("xrel") == "TRUE")
    return religious_rows(raw)


def religious_flag_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows counted by whether the religious flag equals ``TRUE``: true, false or null."""
    return count_by_predicate(schools(spark, folder), F.col("xrel") == "TRUE", "matches")


def religious_vs_other_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rates of schools flagged with a religious exemption against all others."""
    rows = religious_rows(schools(spark, folder))
    flagged = F.coalesce(F.col("xrel") == "TRUE", F.lit(False))
    return rows.groupBy(flagged.alias("flagged")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("mmr").alias("mean_mmr"),
        F.avg("overall").alias("mean_overall"),
    )


# ---------------------------------------------------------------- counts


def count_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of clean rates."""
    return count_rows(load_clean_rates(spark, folder))


def state_counts(clean: DataFrame) -> DataFrame:
    return rank_state_counts(count_by(clean, ["state"]))


def rank_state_counts(counts: DataFrame) -> DataFrame:
    """Per-state counts with position by count ascending, then state."""
    return add_position(counts, [sort_key("n"), sort_key("state")])


def schools_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-rate rows per state, with position by count ascending then state."""
    return state_counts(load_clean_rates(spark, folder))


def type_counts(clean: DataFrame) -> DataFrame:
    return rank_type_counts(count_by(clean.filter(F.col("type").isNotNull()), ["type"]))


def rank_type_counts(counts: DataFrame) -> DataFrame:
    """Per-type counts with position by count descending, then type."""
    return add_position(counts, [sort_key("n", descending=True), sort_key("type")])


def schools_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-rate rows per non-null type, with position by count descending then type."""
    return type_counts(load_clean_rates(spark, folder))


def enroll_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each distinct enrollment among clean rows that have a school type."""
    clean = load_clean_rates(spark, folder).filter(F.col("type").isNotNull())
    return value_frequency(clean, "enroll")


# ---------------------------------------------------------------- means


def national_mean_rates(clean: DataFrame) -> DataFrame:
    means = clean.agg(
        F.avg("mmr").alias("mean_mmr_rate"), F.avg("overall").alias("mean_allvax_rate")
    )
    return round_national_means(means)


def round_national_means(means: DataFrame) -> DataFrame:
    """Add the whole-number roundings the report prints to the national means."""
    return means.withColumns(
        {
            "mean_mmr_rounded": round_half_even("mean_mmr_rate", 0),
            "mean_allvax_rounded": round_half_even("mean_allvax_rate", 0),
        }
    )


def national_means(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled national mean MMR and all-vaccine rates, also rounded half-even."""
    return national_mean_rates(load_clean_rates(spark, folder))


def state_means(clean: DataFrame, rate: str, alias: str) -> DataFrame:
    """Mean of ``rate`` per state; states with no value dropped; position by mean descending."""
    return rank_state_means(mean_by(clean, ["state"], {alias: rate}, drop_empty=True), alias)


def rank_state_means(means: DataFrame, alias: str) -> DataFrame:
    """Per-state means with position by mean descending, then state."""
    return add_position(means, [sort_key(alias, descending=True), sort_key("state")])


def mean_mmr_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MMR rate per state, highest first (``position``)."""
    return state_means(load_clean_rates(spark, folder), "mmr", "mean_mmr_rate")


def mean_overall_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean all-vaccine rate per state, highest first (``position``)."""
    return state_means(load_clean_rates(spark, folder), "overall", "mean_allvax_rate")


def type_means(clean: DataFrame) -> DataFrame:
    typed = clean.filter(F.col("type").isNotNull())
    return mean_by(typed, ["type"], {"mean_mmr_rate": "mmr", "mean_overall_rate": "overall"})


def means_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MMR and all-vaccine rate per non-null type; null means stay."""
    return type_means(load_clean_rates(spark, folder))


def mean_mmr_by_state_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MMR rate per state and non-null type; null means stay."""
    typed = load_clean_rates(spark, folder).filter(F.col("type").isNotNull())
    return mean_by(typed, ["state", "type"], {"mean_mmr_rate": "mmr"})


def mean_strict_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: rows, rows without MMR, and the mean that is null once any rate is missing."""
    clean = load_clean_rates(spark, folder)
    return clean.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("mmr").isNull()).alias("n_missing"),
        mean_strict("mmr").alias("strict_mean_mmr"),
    )


def versus_benchmark(state_mean: DataFrame, column: str) -> DataFrame:
    """Each group mean beside the mean of group means and its chart label."""
    bench = mean_of_means(state_mean, column, "benchmark")
    bench = bench.withColumn("benchmark_label", concat_label("Mean U.S. Rate (", "benchmark", ")"))
    return attach_scalar(state_mean.select("state", column), bench).withColumn(
        "below_benchmark", F.col(column) < F.col("benchmark")
    )


def states_vs_benchmark_mmr(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's mean MMR rate beside the mean of state means and its label."""
    return versus_benchmark(
        state_means(load_clean_rates(spark, folder), "mmr", "mean_mmr_rate"), "mean_mmr_rate"
    )


def states_vs_benchmark_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's mean all-vaccine rate beside the mean of state means and its label."""
    return versus_benchmark(
        state_means(load_clean_rates(spark, folder), "overall", "mean_allvax_rate"),
        "mean_allvax_rate",
    )


def type_order(clean: DataFrame) -> DataFrame:
    """School types ordered by mean MMR rate (nulls last), with the one-decimal label."""
    return order_types(type_means(clean))


def order_types(type_mean_table: DataFrame) -> DataFrame:
    """Types by mean MMR rate (nulls last) with the one-decimal label, from per-type means."""
    means = type_mean_table.select("type", "mean_mmr_rate")
    labelled = means.withColumn("mmr_type_one_dig", format_fixed("mean_mmr_rate", 1))
    return add_position(labelled, [sort_key("mean_mmr_rate"), sort_key("type")], "type_order")


def type_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """School types ordered by mean MMR rate (nulls last), with the one-decimal label."""
    return type_order(load_clean_rates(spark, folder))


def lowest_state_means(clean: DataFrame, k: int = 13) -> DataFrame:
    """The ``k`` states with the lowest mean MMR rate, and any states tied at the cut."""
    return lowest_of(mean_by(clean, ["state"], {"mean_mmr_rate": "mmr"}, drop_empty=True), k)


def lowest_of(state_mmr_means: DataFrame, k: int = 13) -> DataFrame:
    """The ``k`` lowest of per-state MMR means, with ties at the cut."""
    return top_k_with_ties(state_mmr_means, "mean_mmr_rate", k)


def lowest_states(spark: SparkSession, folder: str, k: int = 13) -> DataFrame:
    """The ``k`` states with the lowest mean MMR rate, and any states tied at the cut."""
    return lowest_state_means(load_clean_rates(spark, folder), k)


# ---------------------------------------------------------------- thresholds


def state_below_threshold(
    spark: SparkSession, folder: str, state: str = "Washington", threshold: float = MMR_THRESHOLD
) -> DataFrame:
    """One state's clean rows with MMR strictly below the threshold."""
    clean = load_clean_rates(spark, folder)
    return clean.filter((F.col("state") == state) & (F.col("mmr") < threshold))


def state_threshold_share(
    spark: SparkSession, folder: str, threshold: float = MMR_THRESHOLD
) -> DataFrame:
    """Per state: rows below, at and above the MMR threshold, missing ones, and shares."""
    return threshold_share(load_clean_rates(spark, folder), ["state"], "mmr", threshold)


# ---------------------------------------------------------------- distributions


def mmr_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Histogram of clean MMR rates."""
    return histogram(load_clean_rates(spark, folder), "mmr", bins)


def enroll_histogram(spark: SparkSession, folder: str, bins: int = 150) -> DataFrame:
    """Histogram of clean enrollment."""
    return histogram(load_clean_rates(spark, folder), "enroll", bins)


def arkansas_histograms(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Histograms of MMR and enrollment of the Arkansas table, each with its own range."""
    ark = single_state_rates(schools(spark, folder), "Arkansas", with_enroll=True)
    long = unpivot_measures(
        ark.select(F.col("mmr"), F.col("enroll").cast("double").alias("enroll")),
        [], ["mmr", "enroll"], "measure", "value",
    )
    return histogram(long, "value", bins, by=["measure"])


def personal_exemption_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Histogram of raw personal exemption percents of at most 100."""
    raw = schools(spark, folder).filter(F.col("xper") <= 100)
    return histogram(raw, "xper", bins)


def rates_above(clean: DataFrame, floor: float) -> DataFrame:
    long = unpivot_measures(clean.select("mmr", "overall"), [], ["mmr", "overall"], "measure", "value")
    return long.filter(F.col("value").isNotNull() & (F.col("value") > floor))


def rate_density(spark: SparkSession, folder: str, floor: float = 75.0) -> DataFrame:
    """Exact Gaussian density of MMR and all-vaccine rates above ``floor``, per measure."""
    return kernel_density(rates_above(load_clean_rates(spark, folder), floor), "value", by=["measure"])


def approx_rate_density(spark: SparkSession, folder: str, floor: float = 75.0) -> DataFrame:
    """The same density with approximate quartiles and linear binning, bounded memory."""
    return approx_kernel_density(
        rates_above(load_clean_rates(spark, folder), floor), "value", by=["measure"]
    )


def rate_scatter_grid(clean: DataFrame) -> DataFrame:
    by_enroll = scatter_grid(clean, "enroll", "mmr", "overall", 50.0, 1.0, by=["type"])
    by_overall = scatter_grid(clean, "overall", "enroll", "mmr", 1.0, 50.0, by=["type"])
    return by_enroll.select(F.lit("mmr_by_enroll").alias("view"), "*").unionByName(
        by_overall.select(F.lit("enroll_by_overall").alias("view"), "*")
    )


def scatter_grid_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-against-enrollment scatters per school type, as counts and mean colour per cell."""
    return rate_scatter_grid(load_clean_rates(spark, folder))


# ---------------------------------------------------------------- approximate summaries


def approx_enroll_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate enrollment quartiles and 95th percentile per state (rank error <= 1/accuracy)."""
    clean = load_clean_rates(spark, folder)
    q = F.percentile_approx("enroll", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = clean.groupBy("state").agg(F.count("enroll").alias("n_values"), q.alias("__q"))
    return out.select(
        "state", "n_values",
        *[F.col("__q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_median_mmr_by_state(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median MMR rate per state, states without a rate left out."""
    clean = load_clean_rates(spark, folder).filter(F.col("mmr").isNotNull())
    return clean.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("mmr", 0.5, accuracy).alias("median_mmr"),
    )


def approx_distinct_schools(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct school names per state (HyperLogLog++, relative sd ``rsd``)."""
    return schools(spark, folder).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("name", rsd).alias("n_names"),
    )


# ---------------------------------------------------------------- data quality


def school_report_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: repeats, unreported rates, missing and bad fields of the raw records."""
    raw = schools(spark, folder)
    distinct_per_state = raw.distinct().groupBy("state").agg(F.count(F.lit(1)).alias("__distinct"))
    lat, lng = F.col("lat"), F.col("lng")
    bad = (
        lat.isNotNull() & lng.isNotNull()
        & ((lat < -90) | (lat > 90) | (lng < -180) | (lng > 180) | ((lat == 0) & (lng == 0)))
    )
    profile = raw.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("mmr") < 0).alias("n_mmr_unreported"),
        F.count_if(F.col("overall") < 0).alias("n_overall_unreported"),
        F.count_if(F.col("enroll").isNull()).alias("n_enroll_null"),
        F.count_if(F.col("type").isNull()).alias("n_type_null"),
        F.count_if(F.col("xper") > 100).alias("n_xper_over_100"),
        F.count_if(lat.isNull() | lng.isNull()).alias("n_no_coords"),
        F.count_if(bad).alias("n_bad_coords"),
        F.count_if(F.col("xrel") == "TRUE").alias("n_xrel_true"),
    )
    joined = profile.join(distinct_per_state, [profile.state.eqNullSafe(distinct_per_state.state)])
    return joined.select(
        profile.state,
        "n_rows",
        (F.col("n_rows") - F.col("__distinct")).alias("n_repeats"),
        "n_mmr_unreported", "n_overall_unreported", "n_enroll_null", "n_type_null",
        "n_xper_over_100", "n_no_coords", "n_bad_coords", "n_xrel_true",
    )


# ---------------------------------------------------------------- repeated schools


def multi_location_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Schools listed in clean rates with more than one location."""
    clean = load_clean_rates(spark, folder)
    keys = ["state", "name", "type", "enroll", "mmr", "overall"]
    return (
        clean.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_locations"),
            F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
            F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        )
        .filter(F.col("n_locations") > 1)
    )


def reattach_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per school without coordinates, with one coordinate pair joined back.

    Both sides come from one aggregate: the distinct six-column schools and, per school, the
    smallest (lng, lat) among clean rows with both coordinates, so no join can fan out.
    """
    clean = load_clean_rates(spark, folder)
    keys = ["state", "name", "type", "enroll", "mmr", "overall"]
    has_both = F.col("lng").isNotNull() & F.col("lat").isNotNull()
    best = clean.groupBy(*keys).agg(
        F.min(F.when(has_both, F.struct("lng", "lat"))).alias("__best")
    )
    return best.select(*keys, F.col("__best.lng").alias("lng"), F.col("__best.lat").alias("lat"))


def mean_mmr_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MMR rate per state and county as written, from single-state style rows."""
    raw = schools(spark, folder)
    rows = distinct_rows(
        raw.select("state", "name", "county", "type", "enroll", sentinel_to_null("mmr").alias("mmr"))
    )
    return rows.groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mmr").alias("mean_mmr_rate")
    )


# The two school years the records cover, earlier first.
SCHOOL_YEARS = ("2017-18", "2018-19")


def school_year(c: F.Column) -> F.Column:
    """School year as ``YYYY-YY``: blanks trimmed, ``/`` read as ``-``; anything else is null."""
    text = F.replace(F.trim(c), F.lit("/"), F.lit("-"))
    return F.when(text.rlike(r"^\d{4}-\d{2}$"), text)


def county_rate_trend(
    spark: SparkSession, folder: str, years: tuple[str, str] = SCHOOL_YEARS
) -> DataFrame:
    """Per state and county as written, the mean MMR rate in each of two school years and its change.

    Rows are the school records with the cleaned rate and normalised school year, exact repeats
    removed; rows whose year is missing or unreadable are left out.  ``change`` is the later
    mean minus the earlier one, null unless both years have a rate.  One aggregate pass computes
    both years, so a county is never split across tasks beyond Spark's partial aggregation.
    """
    earlier, later = years
    raw = schools(spark, folder)
    rows = distinct_rows(
        raw.select(
            "state", "county", "name", "type", "enroll",
            sentinel_to_null("mmr").alias("mmr"),
            school_year(F.col("school_year")).alias("school_year"),
        )
    ).filter(F.col("school_year").isin(earlier, later))
    in_year = {y: F.col("school_year") == F.lit(y) for y in years}
    out = rows.groupBy("state", "county").agg(
        F.count_if(in_year[earlier]).alias("n_earlier"),
        F.avg(F.when(in_year[earlier], F.col("mmr"))).alias("mean_mmr_earlier"),
        F.count_if(in_year[later]).alias("n_later"),
        F.avg(F.when(in_year[later], F.col("mmr"))).alias("mean_mmr_later"),
    )
    return out.select(
        "state", "county",
        F.lit(earlier).alias("earlier_year"), "n_earlier", "mean_mmr_earlier",
        F.lit(later).alias("later_year"), "n_later", "mean_mmr_later",
        (F.col("mean_mmr_later") - F.col("mean_mmr_earlier")).alias("change"),
    )


def state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every state's mean rates, share of schools below the MMR goal, and exemptions, side by side.

    A state stands in the sheet as soon as it has clean rates; figures it never reported are null, and
    exemptions it never reported count 0.
    """
    raw = schools(spark, folder)
    rates = clean_rate_rows(raw).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.avg("mmr").alias("mean_mmr"),
        F.avg("overall").alias("mean_overall"),
        F.count("mmr").alias("n_with_mmr"),
        F.count_if(F.col("mmr") < MMR_THRESHOLD).alias("n_below"),
    )
    percents = exemption_rows(raw).groupBy("state").agg(
        F.count_if(F.col("exemption_type") == "personal").alias("personal_rows"),
        F.count_if(F.col("exemption_type") == "medical").alias("medical_rows"),
    )
    religious = count_by(raw.filter(F.col("xrel") == "TRUE"), ["state"], "religious_rows")
    kinds = ["personal_rows", "medical_rows", "religious_rows"]
    sheet = natural_left_join(natural_left_join(rates, percents), religious).fillna(0, kinds)
    share = F.when(F.col("n_with_mmr") > 0, F.lit(100.0) * F.col("n_below") / F.col("n_with_mmr"))
    return sheet.select(
        *rates.columns, percent_label(share).alias("below_label"), *kinds,
        sum((F.col(k) > 0).cast("int") for k in kinds).alias("exemption_kinds"),
    )


def county_name(c: F.Column) -> F.Column:
    """One spelling per county: lower case, no outer blanks and no closing word "county"; empty is null."""
    text = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    return F.nullif(F.regexp_replace(text, r"(\S)\s+county$", "$1"), F.lit(""))


def county_catch_up_students(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and county, pupils without an MMR vaccination and how many more the 95 percent goal needs.

    Each school short of the goal has to reach it by itself.  Only schools with both an enrollment and a rate
    are counted; a county without any has null figures.
    """
    rows = distinct_rows(
        schools(spark, folder).select(
            "state", "name", "county", "type", "enroll", sentinel_to_null("mmr").alias("mmr")
        )
    )
    enroll, mmr = F.col("enroll"), F.col("mmr")
    counted = enroll.isNotNull() & mmr.isNotNull()
    missing = F.greatest(F.lit(MMR_THRESHOLD) - mmr, F.lit(0.0))
    out = rows.groupBy("state", county_name(F.col("county")).alias("county")).agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.count_if(counted).alias("n_counted"),
        F.sum(F.when(counted, enroll)).alias("enrolled"),
        F.sum(F.when(counted, enroll * (F.lit(100.0) - mmr) / 100)).alias("unvaccinated"),
        F.sum(F.when(counted, enroll * missing / 100)).alias("catch_up"),
    )
    rate = F.lit(100.0) - F.lit(100.0) * F.col("unvaccinated") / F.col("enrolled")
    return out.withColumn("weighted_rate", F.when(F.col("enrolled") != 0, rate))
