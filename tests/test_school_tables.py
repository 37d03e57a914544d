"""Loading records from CSV, summarising their columns and estimating missing rates."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from folders import data_folder
from fieldbook.plans import schools
from fieldbook.plans.schools import clean_rates
from fieldbook.plans.schools.estimates import estimated_rates
from fieldbook.plans.schools.summary import column_summary, school_column_summary
from fieldbook.sources import SCHOOL_REPORTS_SCHEMA, csv_scan

FIELDS = ["State", "index", "Year", "name", "mmr", "enroll", "lat", "lng", "overall"]


def written(path, *lines, fields=FIELDS):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([",".join(fields), *lines]) + "\n")


def test_csv_fields_hold_breaks_tabs_and_quotes(spark, scratch):
    # Made-up records with a shuffled header.
    written(
        os.path.join(scratch, "a.csv"),
        '\tOhio\t,1,2018-19,"Oak\nHill, ""North""", 97.5 ,12,.5,-1e1,-1',
        'Utah,2, NA ,"a\r\nb",5d,1.5,NaN,Infinity,"97,5"',
        '"",3,,"  ",1.,NA,+4,-.25,0',
    )
    got = {r.school_index: r for r in csv_scan(spark, scratch, SCHOOL_REPORTS_SCHEMA).collect()}
    assert len(got) == 3
    names = ["state", "school_year", "name", "mmr", "enroll", "lat", "lng", "overall", "city"]
    assert [got[1][c] for c in names] == ["Ohio", "2018-19", 'Oak\nHill, "North"', 97.5, 12, 0.5, -10.0, -1.0, None]
    assert [got[2][c] for c in names] == ["Utah", None, "a\r\nb", None, None, None, None, None, None]
    assert [got[3][c] for c in names] == [None, None, None, 1.0, None, 4.0, -0.25, 0.0, None]


def test_csv_files_with_different_headers_fail(spark, scratch):
    written(os.path.join(scratch, "a.csv"), "Ohio,1", fields=["state", "index"])
    written(os.path.join(scratch, "b.csv"), "2,Utah", fields=["index", "state"])
    with pytest.raises(Exception, match="CSV header"):
        csv_scan(spark, scratch, SCHOOL_REPORTS_SCHEMA).collect()


def test_column_summary_of_few_values(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("", 1, nan, None), ("é ", 2, 4.0, None), ("é ", None, -2.0, None), (None, 4, None, None)],
        "t string, n bigint, x double, nothing double",
    )
    got = {r.column_name: r for r in column_summary(df).collect()}
    t, n, x, nothing = (got[c] for c in df.columns)
    assert tuple(t)[2:7] == (1, 2, 1, 0, 2) and t.mean is None and t.p50 is None
    assert tuple(n)[:7] == (2, "n", 1, 3, None, None, None)
    assert (n.p0, n.p25, n.p50, n.p75, n.p100) == (1, 1.5, 2, 3, 4)
    assert (x.n_missing, x.n_unique, x.mean, x.p50) == (2, 2, 1.0, 1.0) and math.isclose(x.sd, math.sqrt(18))
    assert tuple(nothing)[2:] == (4, 0) + (None,) * 10
    assert [r.position for r in column_summary(df, "n", "x").orderBy("position").collect()] == [2, 3]
    assert [r.n_missing for r in column_summary(df.limit(0)).collect()] == [0] * 4


def test_column_summary_matches_sql(spark):
    folder = data_folder("odd")
    con = duck_connection(folder)
    for r in school_column_summary(spark, folder).collect():
        c = r.column_name
        if r.min_length is not None:
            sql = f"count(distinct {c}), count_if({c} = ''), min(length({c})), max(length({c}))"
            assert con.sql(f"SELECT {sql} FROM school_reports").fetchall()[0] == tuple(r)[3:7]
            continue
        parts = ", ".join(f"quantile_cont({c}::double, {p})" for p in (0, 0.25, 0.5, 0.75, 1))
        sql = f"SELECT count(distinct {c}), avg({c}), stddev_samp({c}), {parts} FROM school_reports WHERE NOT isnan({c}::double)"
        assert (r.n_unique, *tuple(r)[7:]) == pytest.approx(con.sql(sql).fetchall()[0], rel=1e-9)


def test_estimates_beat_the_mean_and_keep_schools_together(spark):
    clean = schools.load_clean_rates(spark, data_folder("odd"))
    rows = estimated_rates(clean).collect()
    assert len(rows) == clean.count()
    parts = {}
    for r in rows:
        assert 0 <= r.estimated_mmr <= 100
        assert (r.role == "unreported") == (r.mmr is None)
        if r.mmr is not None:
            assert parts.setdefault((r.state, r.name), r.role) == r.role
    train = [r.mmr for r in rows if r.role == "train"]
    test = [r for r in rows if r.role == "test"]
    assert len(test) > 1000 and 0.15 < len(test) / (len(test) + len(train)) < 0.25
    mean = sum(train) / len(train)
    error = sum((r.mmr - r.estimated_mmr) ** 2 for r in test) / sum((r.mmr - mean) ** 2 for r in test)
    assert math.sqrt(error) <= 0.95


def test_no_estimates_without_known_rates(spark):
    clean = schools.load_clean_rates(spark, data_folder("odd")).withColumn("mmr", F.lit(None).cast("double")).limit(5)
    assert {(r.role, r.estimated_mmr) for r in estimated_rates(clean).collect()} == {("unreported", None)}


def test_estimates_leave_a_large_state_spread_out(spark, scratch):
    """Rows are never gathered by state or type, whatever the size of the tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = clean_rates(spark, data_folder("sf0.001"), f"{scratch}/spread_rates")
        plan = estimated_rates(clean, trees=1, depth=1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
