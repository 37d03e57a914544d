from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from fieldbook.llm import warc
from invented import ODD_TEXTS


def pages_and_rows(spark, path, htmls):
    pages = spark.createDataFrame(
        [(i, None if i == 2 else f"http://host{i}.example/a b\n", x) for i, x in enumerate(htmls)],
        "page_id long, url string, html string",
    )
    warc.write_archives(pages, path, records_per_file=7)
    return {r.page_id: r for r in warc.read_archives(spark, path).collect()}


def test_round_trip(spark, scratch):
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    forged = "WARC/1.1\r\nWARC-Record-ID: <urn:page:99>\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    htmls = [
        *ODD_TEXTS, trap, "x" + trap * 5 + "y", forged * 3, "WARC/1.1\r\n", "é" * 500, "é" * 500, "é" * 500,
        "b" * 999, "b" * 999, "b" * 1000, "b" * 1000, "\r\n\r\n", "<p>" + "long " * 30000,
    ]
    got = pages_and_rows(spark, scratch + "/archives", htmls)
    assert set(got) == set(range(len(htmls)))
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        same = [j for j, x in enumerate(htmls) if (x or "").encode() == data]
        keeps = i == max(same) or len(data) < 1000
        row = got[i]
        assert row.intact
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if keeps else ("revisit", max(same)))


def test_damaged_payload_is_noticed(spark, scratch):
    pages_and_rows(spark, scratch + "/archives", ["first page", "second page"])
    for file in Path(scratch, "archives").glob("*.gz"):
        damaged = gzip.decompress(file.read_bytes()).replace(b"second", b"secund")  # made up for the test
        Path(scratch, "copy").mkdir(exist_ok=True)
        Path(scratch, "copy", file.name).write_bytes(gzip.compress(damaged))
    assert {r.page_id: r.intact for r in warc.read_archives(spark, scratch + "/copy").collect()} == {0: True, 1: False}


def test_ids_of_any_size(spark, scratch):
    ids = [-5, 0, 10**18 + 7, 2**63 - 1, -(2**63)]
    pages = spark.createDataFrame([(i, "http://host.example", "same page " * 200) for i in ids], "page_id long, url string, html string")
    warc.write_archives(pages, scratch + "/archives")
    got = {r.page_id: r.refers_to for r in warc.read_archives(spark, scratch + "/archives").collect()}
    assert got == {i: None if i == max(ids) else max(ids) for i in ids}


def test_archive_that_was_cut_off(spark, scratch):
    pages_and_rows(spark, scratch + "/archives", ["first page", "second page"])
    Path(scratch, "copy").mkdir()
    for file in Path(scratch, "archives").glob("*.gz"):
        Path(scratch, "copy", file.name).write_bytes(gzip.compress(gzip.decompress(file.read_bytes())[:-8]))
    got = warc.read_archives(spark, scratch + "/copy").collect()
    assert {r.page_id for r in got} == {0, 1} and not all(r.intact for r in got)
    assert all(r.payload_bytes < len("second page") for r in got if r.page_id == 1)


def test_many_false_version_lines_are_read_once():
    # Made up for the test: each claims to be a record that reaches far beyond the page.
    false = b"WARC-Type: response\r\nContent-Length: 900000000\r\n\r\n"
    count = 20_000
    size = count * (len(false) + len(warc.VERSION))
    file, read = warc._File("one"), []
    real = b"WARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: %d\r\n\r\n" % size
    for piece in [b"", real, *[false] * (count - 1), false + b"\r\n\r\n"]:
        read += file.piece(piece)
        assert file.open is None or file.open.row["page_id"] == 1
    last = list(file.finished())
    assert len(read) == count and [(r["page_id"], r["payload_bytes"]) for r in last] == [(1, size)]


def test_no_pages(spark, scratch):
    assert pages_and_rows(spark, scratch + "/archives", []) == {}
