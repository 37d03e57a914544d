"""Physical plans: no Python evaluation, filters pushed to the scan, columns pruned."""

from __future__ import annotations

import pytest

from folders import data_folder
from fieldbook.plans import exemptions, maps, reports, schools, trails
from fieldbook.sources import spread

LAZY_JOBS = [
    schools.mean_mmr_by_state, schools.national_means, schools.type_ranking, schools.lowest_states,
    schools.mmr_histogram, schools.rate_density, schools.approx_rate_density, schools.scatter_grid_by_type,
    schools.school_report_profile, schools.reattach_coordinates, schools.county_rate_trend,
    exemptions.exemption_ranges_by_state,
    exemptions.exempt_students_by_state, exemptions.county_exemption_rates, trails.tag_prevalence,
    trails.trail_parse_audit, trails.trail_length_histogram,
    maps.threshold_layers, maps.points_in_counties, reports.report_header_check,
    reports.report_line_rejects, reports.resent_file_audit, reports.report_header_names,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, job):
    plan = plan_text(job(spark, data_folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_state_filter_reaches_scan(spark):
    plan = plan_text(schools.state_below_threshold(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,Washington)" in plan


def test_flag_filter_reaches_scan(spark):
    plan = plan_text(schools.religious_schools(spark, data_folder("sf0.001")))
    assert "EqualTo(xrel,TRUE)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(schools.mean_mmr_by_state(spark, data_folder("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "county" not in schema and "xper" not in schema and "school_index" not in schema
    plan = plan_text(trails.trip_type_counts(spark, data_folder("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<length:string>"


def test_spread_only_when_the_scan_is_narrow(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
    wide = spark.range(0, 1000, numPartitions=cores)
    assert spread(wide) is wide
