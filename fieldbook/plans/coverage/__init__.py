"""The coverage report's tables, built in one job from saved snapshots.

The report reads the school records twice over: once cleaned (rates with "not reported" codes
nulled, exact repeats removed) and once as the long exemptions table.  Cleaning is the job's
largest shuffle (a distinct over whole rows), so it runs once and both snapshots are written
first.  One more pass over the clean snapshot writes ``rate_stats``: per state and school type,
row counts, counts and sums of both rates, and counts below, at and above the MMR threshold.
That table has one row per state and type, and every count, mean, benchmark, ranking and
threshold table is rolled up from it; only the histogram and the density curve read the clean
snapshot again.  Each table is a separate Parquet folder under the output path, replaced on
every run, so rerunning the job after a failure rewrites the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.aggregates import group_stats, rollup_counts, rollup_means, with_threshold_shares
from fieldbook.operators.distributions import histogram, kernel_density
from fieldbook.plans import exemptions, schools
from fieldbook.session import scratch_path
from fieldbook.sources import read_table, snapshot_read, snapshot_write

RATE_MEASURES = ["mmr", "overall"]


def rate_stats(clean: DataFrame, threshold: float = schools.MMR_THRESHOLD) -> DataFrame:
    """Additive rate statistics of the clean rates per state and school type."""
    mmr = F.col("mmr")
    flags = {"below": mmr < threshold, "at": mmr == threshold, "above": mmr > threshold}
    return group_stats(clean, ["state", "type"], RATE_MEASURES, flags)


def _typed(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("type").isNotNull())


def _state_mmr_means(stats: DataFrame) -> DataFrame:
    return rollup_means(stats, ["state"], {"mean_mmr_rate": "mmr"}, drop_empty=True)


def _state_overall_means(stats: DataFrame) -> DataFrame:
    return rollup_means(stats, ["state"], {"mean_allvax_rate": "overall"}, drop_empty=True)


def _type_means(stats: DataFrame) -> DataFrame:
    return rollup_means(_typed(stats), ["type"], {"mean_mmr_rate": "mmr", "mean_overall_rate": "overall"})


def _threshold_share(stats: DataFrame) -> DataFrame:
    counts = rollup_counts(
        stats, ["state"],
        {"n_total": "n", "n_below": "n_below", "n_at": "n_at", "n_above": "n_above", "__valued": "n_mmr"},
    )
    counts = counts.select(
        "state", "n_total", "n_below", "n_at", "n_above",
        (F.col("n_total") - F.col("__valued")).alias("n_missing"),
    )
    return with_threshold_shares(counts)


# Report tables rolled up from the rate statistics, by output name.
RATE_STAT_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "schools_by_state": lambda st: schools.rank_state_counts(rollup_counts(st, ["state"], {"n": "n"})),
    "schools_by_type": lambda st: schools.rank_type_counts(rollup_counts(_typed(st), ["type"], {"n": "n"})),
    "national_means": lambda st: schools.round_national_means(
        rollup_means(st, [], {"mean_mmr_rate": "mmr", "mean_allvax_rate": "overall"})
    ),
    "mean_mmr_by_state": lambda st: schools.rank_state_means(_state_mmr_means(st), "mean_mmr_rate"),
    "mean_overall_by_state": lambda st: schools.rank_state_means(_state_overall_means(st), "mean_allvax_rate"),
    "means_by_type": _type_means,
    "mean_mmr_by_state_type": lambda st: rollup_means(_typed(st), ["state", "type"], {"mean_mmr_rate": "mmr"}),
    "states_vs_benchmark_mmr": lambda st: schools.versus_benchmark(
        schools.rank_state_means(_state_mmr_means(st), "mean_mmr_rate"), "mean_mmr_rate"
    ),
    "states_vs_benchmark_overall": lambda st: schools.versus_benchmark(
        schools.rank_state_means(_state_overall_means(st), "mean_allvax_rate"), "mean_allvax_rate"
    ),
    "type_ranking": lambda st: schools.order_types(_type_means(st)),
    "lowest_states": lambda st: schools.lowest_of(_state_mmr_means(st)),
    "state_threshold_share": _threshold_share,
}
# Report tables that need the clean rates row by row, by output name.
CLEAN_RATE_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mmr_histogram": lambda clean: histogram(clean, "mmr", 100),
    "rate_density": lambda clean: kernel_density(schools.rates_above(clean, 75.0), "value", by=["measure"]),
}
# Report tables computed from the exemptions snapshot, by output name.
EXEMPTION_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "exemptions_by_state": exemptions.state_stacks,
    "exemption_ranges_by_state": exemptions.range_stacks,
}


def write_coverage_report(spark: SparkSession, folder: str, output_path: str) -> dict[str, str]:
    """Write the two snapshots and every report table under ``output_path``; returns their paths.

    ``clean_rates`` and ``exemptions`` are written from the raw records, ``rate_stats`` from
    ``clean_rates``, then each table of :data:`RATE_STAT_TABLES`, :data:`CLEAN_RATE_TABLES` and
    :data:`EXEMPTION_TABLES` from the snapshot it needs.
    """
    root = output_path.rstrip("/")
    raw = read_table(spark, folder, "school_reports")
    paths = {
        "clean_rates": snapshot_write(schools.clean_rate_rows(raw), f"{root}/clean_rates"),
        "exemptions": snapshot_write(exemptions.exemption_rows(raw), f"{root}/exemptions"),
    }
    clean = snapshot_read(spark, paths["clean_rates"])
    paths["rate_stats"] = snapshot_write(rate_stats(clean), f"{root}/rate_stats")
    stats = snapshot_read(spark, paths["rate_stats"])
    rows = snapshot_read(spark, paths["exemptions"])
    for source, tables in ((stats, RATE_STAT_TABLES), (clean, CLEAN_RATE_TABLES), (rows, EXEMPTION_TABLES)):
        for name, build in tables.items():
            paths[name] = snapshot_write(build(source), f"{root}/{name}")
    return paths


def coverage_report(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Run the report job and list what it wrote: one row per table with its row count.

    The listing reads the written tables back, so it shows what a reader of the output finds.
    """
    root = output_path or scratch_path(spark, "coverage_report")
    paths = write_coverage_report(spark, folder, root)
    listing = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "n_rows"
        )
        for name, path in paths.items()
    ]
    out = listing[0]
    for part in listing[1:]:
        out = out.unionByName(part)
    return out


__all__ = [
    "CLEAN_RATE_TABLES",
    "EXEMPTION_TABLES",
    "RATE_STAT_TABLES",
    "rate_stats",
    "coverage_report",
    "write_coverage_report",
]
