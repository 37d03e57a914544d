"""Report-file parsing, sources and sinks, streaming restarts and the incremental merge."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff, duck_connection, spark_rows
from folders import data_folder
from fieldbook.plans import schools, sql_text
from fieldbook.sources import SCHOOL_REPORTS_SCHEMA, csv_scan, snapshot_read, snapshot_write
from fieldbook.sources.reports import accepted_records, classify_lines, file_headers, rejected_lines
from fieldbook.sources.tables import REPORT_LINES_SCHEMA
from fieldbook.streaming import reports as streaming

STANDARD = "index,state,year,name,type,city,county,district,enroll,mmr,overall,xrel,xmed,xper,lat,lng"
T0 = dt.datetime(2019, 1, 1)


def made_up_lines(spark):
    # Invented report files: a clean file, a reordered Title-case file with a byte-order mark,
    # a file with a bad header, and a file without a header line.
    rows = []
    line_id = 0

    def add(file_id, name, when, no, text):
        nonlocal line_id
        line_id += 1
        rows.append((line_id, file_id, name, when, no, text))

    add(1, "a.csv", T0, 1, STANDARD)
    add(1, "a.csv", T0, 2, '7,Utah,2018-19,"Oak, Inc.",Public,Provo,Utah,NA,120, 97.5 ,-1,TRUE,,1.5,40.2,-111.6')
    add(1, "a.csv", T0, 3, "8,Utah,2018-19,Elm,Private,Provo,Utah,,n/a,\"97,5\",90,NA,NA,NA,NA,NA")
    add(1, "a.csv", T0, 3, "8,Utah,2018-19,Elm,Private,Provo,Utah,,n/a,\"97,5\",90,NA,NA,NA,NA,NA")
    add(1, "a.csv", T0, 4, "9,Utah,2018-19,Cut")
    add(1, "a.csv", T0, 5, '10,Utah,2018-19,"Open quote,Public,x,y,z,1,2,3,4,5,6,7,8')
    add(1, "a.csv", T0, 6, "   ")
    reordered = "\ufeff" + "State,Name,Year,Type,County,City,District,Index,Enroll,Overall,Mmr,Xper,Xmed,Xrel,Lng,Lat"
    add(2, "b.csv", T0, 1, reordered)
    add(2, "b.csv", T0, 2, "Idaho,Pine,2017-18,Charter,Ada,Boise,D1,3,50,80,85,2,0.5,FALSE,-116.2,43.6")
    add(3, "c.csv", T0, 1, "index,state,year,name")
    add(3, "c.csv", T0, 2, "1,Ohio,2018-19,Ash")
    add(4, "d.csv", T0, 2, STANDARD.replace("index", "1"))
    return spark.createDataFrame(rows, REPORT_LINES_SCHEMA)


def test_classify_made_up_files(spark):
    lines = made_up_lines(spark)
    classified = classify_lines(lines)
    reasons = {r.line_id: r.reason for r in classified.collect()}
    assert 7 not in reasons  # blank line skipped
    assert [reasons[i] for i in (2, 3, 4, 5, 6)] == [None, None, None, "malformed", "malformed"]
    assert reasons[9] is None and reasons[11] == "bad_header" and reasons[12] == "bad_header"
    recs = {r.line_id: r for r in accepted_records(classified).collect()}
    a = recs[2]
    assert (a.school_index, a.name, a.enroll, a.mmr, a.overall, a.xrel, a.xmed, a.xper) == (
        7, "Oak, Inc.", 120, 97.5, -1.0, "TRUE", None, 1.5)
    b = recs[3]
    assert (b.enroll, b.mmr, b.district, b.xrel, b.lat) == (None, None, None, None, None)
    p = recs[9]
    assert (p.state, p.name, p.school_index, p.mmr, p.overall, p.xper, p.xmed, p.lng, p.lat) == (
        "Idaho", "Pine", 3, 85.0, 80.0, 2.0, 0.5, -116.2, 43.6)
    assert len(recs) + rejected_lines(classified).count() == 8
    heads = {r.file_id: r for r in file_headers(lines).collect()}
    assert (heads[1].header_ok, heads[1].has_bom, heads[1].reordered, heads[1].title_case) == (True, False, False, False)
    assert (heads[2].header_ok, heads[2].has_bom, heads[2].reordered, heads[2].title_case) == (True, True, True, True)
    assert heads[3].header_ok is False and heads[4].header is None and heads[4].header_ok is False


def test_csv_scan_round_trip(spark, scratch):
    path = os.path.join(scratch, "schools.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Invented rows with junk numbers, NA and a quoted comma.
        fh.write("Index,State,Year,Name,Type,City,County,District,Enroll,MMR,Overall,xrel,xmed,xper,lat,lng\n")
        fh.write('1,Utah,2018-19,"Oak, Inc.",Public,Provo,Utah,NA,120,97.5,-1,TRUE,,1.5,40.2,-111.6\n')
        fh.write("2, Idaho ,NA,Elm,NA,Boise,Ada,,n/a,95,90,NA,NA,NA,NA,NA\n")
    got = csv_scan(spark, path, SCHOOL_REPORTS_SCHEMA).orderBy("school_index").collect()
    assert [(r.school_index, r.school_year) for r in got] == [(1, "2018-19"), (2, None)]
    assert [(r.state, r.name, r.enroll, r.mmr, r.overall, r.type) for r in got] == [
        ("Utah", "Oak, Inc.", 120, 97.5, -1.0, "Public"), ("Idaho", "Elm", None, 95.0, 90.0, None)
    ]
    inferred = csv_scan(spark, path)
    assert inferred.count() == 2


def test_snapshot_round_trip(spark, scratch):
    raw = schools.schools(spark, data_folder("odd"))
    clean = schools.clean_rate_rows(raw)
    path = os.path.join(scratch, "clean")
    snapshot_write(clean, path)
    snapshot_write(clean, path)
    back = snapshot_read(spark, path)
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    trails = spark.read.parquet(os.path.join(data_folder("odd"), "trails.parquet"))
    snapshot_write(trails, os.path.join(scratch, "trails"))
    assert snapshot_read(spark, os.path.join(scratch, "trails")).schema["features"].dataType.elementType.typeName() == "string"


def land_in_batches(folder: str, source: str, parts: int) -> list[str]:
    """Split the report lines into ``parts`` landing files by arrival time (whole arrivals)."""
    table = pq.read_table(os.path.join(source, "report_lines.parquet")).to_pandas()
    firsts = table.groupby("file_id", as_index=False)["received_at"].min()
    order = list(firsts.sort_values(["received_at", "file_id"], kind="stable").file_id)
    chunks = [order[k * len(order) // parts:(k + 1) * len(order) // parts] for k in range(parts)]
    names = []
    for k, ids in enumerate(chunks):
        part = table[table.file_id.isin(ids)]
        name = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), name)
        names.append(name)
    return names


def staged(folder: str, files: list[str], upto: int) -> None:
    for name in files[:upto]:
        target = os.path.join(folder, os.path.basename(name))
        if not os.path.exists(target):
            os.link(name, target)


def test_stream_latest_files_restart(spark, scratch):
    source = data_folder("sf0.001")
    pool, landing, root = (os.path.join(scratch, d) for d in ("pool", "landing", "out"))
    os.makedirs(pool)
    os.makedirs(landing)
    files = land_in_batches(pool, source, 3)
    staged(landing, files, 1)
    streaming.run_latest_files(spark, landing, root, max_files_per_trigger=1)
    staged(landing, files, 3)
    streaming.run_latest_files(spark, landing, root, max_files_per_trigger=1)
    con = duck_connection(source)
    problem = diff(streaming.latest_files_from(spark, root), con,
                   sql_text("fieldbook.streaming", "report_stream_latest_files"))
    assert problem is None, problem


def test_refresh_is_repeatable(spark, scratch):
    from fieldbook.plans import reports

    folder = data_folder("odd")
    first = spark_rows(reports.report_snapshot_refresh(spark, folder, os.path.join(scratch, "one")))
    again = spark_rows(reports.report_snapshot_refresh(spark, folder, os.path.join(scratch, "one")))
    assert first == again
    ex = spark.read.parquet(os.path.join(scratch, "one", "exemptions"))
    assert set(ex.columns) >= {"exemption_type", "percent", "number_of_exempt_students"}
    assert ex.filter(F.col("percent").isNull()).count() == 0


def test_csv_numbers_are_checked(spark, scratch):
    path = os.path.join(scratch, "junk.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Index,MMR,Overall,Enroll\n1,5d,Infinity,12\n2,1e1,NaN,1.5f\n")  # made-up junk
    got = csv_scan(spark, path, SCHOOL_REPORTS_SCHEMA).orderBy("school_index").collect()
    assert [(r.mmr, r.overall, r.enroll) for r in got] == [(None, None, 12), (10.0, None, None)]


def test_ingest_without_accepted_lines_and_without_stale_rejects(spark, scratch):
    from fieldbook.plans import reports

    lines, path = made_up_lines(spark), os.path.join(scratch, "records")
    assert reports.ingest(lines.filter("file_id = 3"), path).count() == 0
    assert reports.ingest(lines.filter("line_id in (1, 2)"), path).count() == 1
    assert spark.read.parquet(path).filter("status = 'rejected'").count() == 0


def test_failed_snapshot_keeps_the_old_one(spark, scratch):
    path = os.path.join(scratch, "table")
    snapshot_write(spark.range(3), path)
    try:
        snapshot_write(spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id")), path)
    except Exception as error:
        assert "made to fail" in str(error)
    assert snapshot_read(spark, path).count() == 3
