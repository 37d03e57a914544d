"""Versions of submitted records and the archive of their lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from folders import data_folder
from fieldbook.plans.reports import archive, history
from fieldbook.sources import read_table
from fieldbook.sources.tables import REPORT_LINES_SCHEMA
from fieldbook.streaming.reports import report_upsert_merge

HEADER = "index,state,year,name,type,city,county,district,enroll,mmr,overall,xrel,xmed,xper,lat,lng"


def day(n):
    return dt.datetime(2019, 1, n)


def made_up_arrivals(spark, *arrivals):
    """Lines of invented files: (file_id, file name, day, {line number: school name or whole line})."""
    rows = []
    for file_id, name, when, lines in arrivals:
        for no, text in [(1, HEADER), *lines]:
            text = text if "," in text or not text else f"{no},New York,2018-19,{text}" + ",1" * 12
            rows.append((len(rows), file_id, name, day(when), no, text))
    return spark.createDataFrame(rows, REPORT_LINES_SCHEMA)


def test_versions_end_and_return(spark):
    lines = made_up_arrivals(
        spark,
        (1, "a.csv", 1, [(2, "Oak"), (3, "Elm"), (4, "Ash"), (4, "Fir")]),
        (2, "a.csv", 2, [(2, "Oak"), (3, "Elm 2"), (4, "Fir")]),  # one change
        (9, "a.csv", 3, []),  # nothing accepted: all records end
        (8, "a.csv", 4, [(2, "Oak"), (3, "cut,off")]),  # one record is back
        (10, "a.csv", 4, [(2, "Oak")]),  # same time, greater id
        (3, "b.csv", 2, [(2, "Oak")]),
    )
    versions = history.record_versions(lines)
    got = sorted((r.file_name, r.line_no, r.version, r.name, r.file_id, r.valid_from, r.valid_to) for r in versions.collect())
    assert got == [
        ("a.csv", 2, 1, "Oak", 1, day(1), day(3)),
        ("a.csv", 2, 2, "Oak", 8, day(4), None),
        ("a.csv", 3, 1, "Elm", 1, day(1), day(2)),
        ("a.csv", 3, 2, "Elm 2", 2, day(2), day(3)),
        ("a.csv", 4, 1, "Fir", 1, day(1), day(3)),
        ("b.csv", 2, 1, "Oak", 3, day(2), None),
    ]
    assert sorted(r.name for r in history.records_at(versions, day(2)).collect()) == ["Elm 2", "Fir", "Oak", "Oak"]
    assert history.record_versions(lines.limit(0)).collect() == []


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_current_versions_are_the_merged_records(spark, scratch, dataset):
    folder = data_folder(dataset)
    versions = history.report_record_history(spark, folder)
    merged = report_upsert_merge(spark, folder, scratch)
    columns = [c for c in merged.columns if c not in ("file_id", "received_at")]
    current = versions.filter("valid_to IS NULL").select(columns)
    assert Counter(map(tuple, current.collect())) == Counter(map(tuple, merged.select(columns).collect()))
    assert spark.read.parquet(f"{scratch}/records").count() == merged.count()
    assert spark.read.parquet(f"{scratch}/quarantine").filter("reason IS NULL").isEmpty()


def test_archive_by_state_and_year(spark, scratch):
    lines = made_up_arrivals(
        spark,
        (1, "new_york_2018-19_0f3a.csv", 1, [(2, "Oak"), (3, "3,Ohio,2018-19,Elm" + ",1" * 12), (4, "")]),
        (2, "new_york_2018-19_0f3a.csv", 2, [(2, "2,NA,2018-19,Elm" + ",1" * 12)]),
        (3, "ohio_2018-19.csv", 1, [(2, "Oak")]),
        (4, "_2018-19_1.csv", 1, []),
        (5, "05_17_1.csv", 1, [(2, "Oak")]),
    )
    got = {r.file_id: tuple(r)[3:] for r in archive.archived_files(lines).collect()}
    assert got == {
        1: ("new_york", "2018-19", 4, 1), 2: ("new_york", "2018-19", 2, 0),
        3: (None, None, 2, None), 4: (None, None, 1, None), 5: ("05", "17", 2, 1),
    }
    path = archive.write_archive(lines, os.path.join(scratch, "archive"))
    saved = archive.read_archive(spark, path)
    assert Counter(map(tuple, saved.select(lines.columns).collect())) == Counter(map(tuple, lines.collect()))
    one = saved.filter("submitting_state = '05'")
    assert {f.split("/")[-3] for f in one.inputFiles()} >= {"submitting_state=05"} and one.count() == 2
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(submitting_state" in plan


def test_archive_holds_every_line(spark, scratch):
    folder = data_folder("odd")
    files = archive.report_state_archive(spark, folder, os.path.join(scratch, "archive"))
    total = read_table(spark, folder, "report_lines").count()
    assert sum(r.n_lines for r in files.collect()) == total
    assert archive.read_archive(spark, os.path.join(scratch, "archive")).count() == total
