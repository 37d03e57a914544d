"""County exemption rates and county rate trends on small hand-built tables with odd rows."""

from __future__ import annotations

import math
import os

from fieldbook.plans import exemptions, schools
from fieldbook.sources import SCHOOL_REPORTS_SCHEMA


def school(state, county, name, enroll, xper, xmed):
    # Made-up school rows for the test; only the fields the query reads are filled in.
    return (None, state, None, name, "Public", None, county, None, enroll, 95.0, 95.0, None, xmed, xper, None, None)


def test_county_exemption_rates_hand_computed(spark, scratch):
    rows = [
        school("Ohio", "Adams", "A", 100, 10.0, 1.0),
        school("Ohio", "Adams", "A", 100, 10.0, 1.0),  # exact repeat, counted once
        school("Ohio", "Adams", "B", 300, 2.0, None),
        school("Ohio", "Adams", "C", None, 50.0, 5.0),  # no enrollment: counts only as a school
        school("Ohio", "Adams", "D", 200, -1.0, 120.0),  # "not reported" and over 100: both invalid
        school("Ohio", "Adams", "E", 100, float("nan"), 3.0),
        school("Ohio", None, "F", 50, 4.0, 2.0),  # missing county is its own group
        school("Ohio", "Brown", "G", 0, 5.0, 5.0),  # nothing enrolled: percents are null
    ]
    os.makedirs(scratch, exist_ok=True)
    spark.createDataFrame(rows, SCHOOL_REPORTS_SCHEMA).write.parquet(os.path.join(scratch, "school_reports.parquet"))
    got = {r.county: r for r in exemptions.county_exemption_rates(spark, scratch).collect()}
    assert set(got) == {"Adams", None, "Brown"}
    adams = got["Adams"]
    assert adams.n_schools == 5
    assert (adams.n_personal, adams.personal_enrolled) == (2, 400)
    assert math.isclose(adams.personal_exempt, 10.0 + 6.0)
    assert math.isclose(adams.personal_percent, 100.0 * 16.0 / 400)
    assert (adams.n_medical, adams.medical_enrolled) == (2, 200)
    assert math.isclose(adams.medical_exempt, 1.0 + 3.0)
    assert math.isclose(adams.medical_percent, 2.0)
    assert got[None].n_schools == 1 and math.isclose(got[None].personal_percent, 4.0)
    brown = got["Brown"]
    assert brown.personal_enrolled == 0 and brown.personal_percent is None and brown.medical_percent is None


def test_county_rate_trend_reads_messy_years(spark, scratch):
    def row(county, name, mmr, year):
        # Made-up school rows for the test.
        return (None, "Ohio", year, name, "Public", None, county, None, 10, mmr, 95.0, None, None, None, None, None)

    rows = [
        row("Adams", "A", 90.0, "2017-18"),
        row("Adams", "A", 90.0, "2017-18"),  # exact repeat, counted once
        row("Adams", "B", 80.0, " 2017/18"),  # blank and slash are read as 2017-18
        row("Adams", "C", 96.0, "2018-19"),
        row("Adams", "D", -1.0, "2018-19"),  # "not reported" rate: a row without a rate
        row("Adams", "E", 10.0, None),  # no year: left out
        row("Adams", "F", 10.0, "2019"),  # unreadable year: left out
        row("Brown", "G", 92.0, "2018-19"),
    ]
    spark.createDataFrame(rows, SCHOOL_REPORTS_SCHEMA).write.parquet(os.path.join(scratch, "school_reports.parquet"))
    got = {r.county: r for r in schools.county_rate_trend(spark, scratch).collect()}
    adams, brown = got["Adams"], got["Brown"]
    assert (adams.n_earlier, adams.n_later) == (2, 2)
    assert math.isclose(adams.mean_mmr_earlier, 85.0) and math.isclose(adams.mean_mmr_later, 96.0)
    assert math.isclose(adams.change, 11.0)
    assert (brown.n_earlier, brown.mean_mmr_earlier, brown.change) == (0, None, None)
