"""The report job writes the same tables as the standalone queries, from its snapshots.

The rolled-up means are sums over counts of per-group sums, so they are compared with the
standalone means to nine significant digits, as everywhere else.
"""

from __future__ import annotations

import os

import pytest

from compare import same_rows
from folders import data_folder
from fieldbook.plans import coverage, exemptions, schools

STANDALONE = {
    "clean_rates": lambda spark, folder: schools.clean_rate_rows(schools.schools(spark, folder)),
    "exemptions": lambda spark, folder: exemptions.load_exemptions(spark, folder),
    "rate_stats": lambda spark, folder: coverage.rate_stats(schools.load_clean_rates(spark, folder)),
    **{name: getattr(schools, name) for name in coverage.RATE_STAT_TABLES},
    **{name: getattr(schools, name) for name in coverage.CLEAN_RATE_TABLES},
    **{name: getattr(exemptions, name) for name in coverage.EXEMPTION_TABLES},
}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_report_tables_match_standalone_queries(spark, scratch, dataset):
    folder = data_folder(dataset)
    out = os.path.join(scratch, dataset)
    listing = {r.table_name: r for r in coverage.coverage_report(spark, folder, out).collect()}
    assert set(listing) == set(STANDALONE)
    for name, job in STANDALONE.items():
        written = spark.read.parquet(listing[name].path)
        expected = job(spark, folder)
        assert written.columns == expected.columns, name
        assert same_rows(written, expected), name
        assert listing[name].n_rows == expected.count(), name


def test_rerun_rewrites_the_same_tables(spark, scratch):
    folder = data_folder("odd")
    out = os.path.join(scratch, "again")
    first = {r.table_name: r.n_rows for r in coverage.coverage_report(spark, folder, out).collect()}
    second = {r.table_name: r.n_rows for r in coverage.coverage_report(spark, folder, out).collect()}
    assert first == second
