"""Web pages as WARC archives: writing them, and reading them back with checked record boundaries.

Archives are gzipped text files of bounded size.  Spark's text writer ends each record with the two
empty lines that the format wants; its reader cuts the files wherever the version line stands, which
may also be inside a page.  So each place is only a candidate: the task that meets one reads the
length in its header and notes where its successor must begin.  Following these links from the
start of a file, by pointer jumping, keeps exactly the true records.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Shorter payloads are stored again each time; a reference would save nothing.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
#: Content lengths from here on cannot be true.
LONGEST = 10**18
_RECORD_ID = "urn:page:"

_CANDIDATE = (
    "file string, start long, next long, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, intact boolean"
)


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per page (page_id, url, html) to gzipped archives under ``path``.

    Of pages with the same payload of at least ``REVISIT_BYTES``, the one with the largest page_id
    holds it and the others refer to it.  A null html is an empty payload, a null url is left out.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.select(
        "page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size")
    )
    holders = (
        digests.filter(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .filter("copies > 1").drop("copies")
    )
    # Only repeats are joined back, so that pages need not move where these are few.
    revisits = digests.join(holders, "digest").filter("page_id < refers_to").select("page_id", "refers_to")

    new_line = F.lit("\r\n")
    again = F.col("refers_to").isNotNull()
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(again, http).otherwise(F.concat(http, payload))
    header = F.concat_ws(
        "\r\n",
        F.lit(VERSION.decode().strip()),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{_RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1(payload.cast("binary"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit(f"WARC-Refers-To: <{_RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    (
        pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
        .select(F.concat(header, new_line, new_line, block).alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file).text(path)
    )


@dataclass
class _Open:
    """A record whose content is being read."""

    row: dict
    left: int
    payload: "hashlib._Hash"
    size: int = 0
    tail: bytes = b""

    def feed(self, data: bytes) -> None:
        content = data[: self.left]
        self.payload.update(content)
        self.size += len(content)
        self.left -= len(content)
        self.tail = (self.tail + data[len(content) :])[:4]


def _header(data: bytes) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where the content begins; 0 without a header's end."""
    end = data.find(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", data[: max(end, 0)].decode("utf-8", "replace")))
    return {k.lower(): v for k, v in fields.items()}, end + 4 if end >= 0 else 0


def _number(text: str) -> int | None:
    """The whole number of up to 64 bits that a field ends with."""
    found = re.search(r"(?<!\d)(-?\d{1,19})>?$", text)
    return int(found[1]) if found and -(2**63) <= int(found[1]) < 2**63 else None


@dataclass
class _File:
    """One archive as its pieces between version lines arrive in order.

    Every version line makes a candidate.  Only the payload of the record that the records before it lead to
    is read and measured, so false version lines within a payload cost no more than other text.
    """

    name: str
    at: int = 0
    first: bool = True
    expected: int = 0
    open: _Open | None = None

    def piece(self, data: bytes) -> Iterator[dict]:
        if self.first:  # what stands before the first version line; nothing in a sound archive
            self.first = False
            self.at = len(data)
            return
        start, self.at = self.at, self.at + len(VERSION) + len(data)
        if self.open and start < self.expected:
            self.open.feed(VERSION)
            self.open.feed(data)
        fields, begin = _header(data)
        length = _number(fields.get("content-length", ""))
        if not begin or length is None or not 0 <= length < LONGEST:
            return
        row = {
            "payload_bytes": None, "file": self.name, "start": start, "next": start + len(VERSION) + begin + length + len(RECORD_END),
            "page_id": _number(fields.get("warc-record-id", "")), "url": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"), "refers_to": _number(fields.get("warc-refers-to", "")),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"), "intact": False,
        }
        if start != self.expected:
            yield row
            return
        yield from self.finished()
        content = data[begin : begin + length]
        http, skip = _header(content) if content.startswith(b"HTTP/") else ({}, 0)
        self.open = _Open(row | {"payload_bytes": _number(http.get("content-length", ""))}, length - skip, hashlib.sha1())
        self.open.feed(data[begin + skip :])
        self.expected = row["next"]

    def finished(self) -> Iterator[dict]:
        """The record being read, once the next one or the file's end is reached."""
        if not self.open:
            return
        record, self.open = self.open, None
        row = record.row
        # A response's payload is measured as read; a revisit has none and states its original's.
        if row["record_type"] == "response":
            intact = record.payload.hexdigest() == row["payload_digest"]
            row |= {"payload_bytes": record.size, "payload_digest": record.payload.hexdigest()}
        else:
            intact = record.size == 0
        yield row | {"intact": intact and not record.left and record.tail == RECORD_END.encode()}


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("file", pa.string()), ("start", pa.int64()), ("next", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("intact", pa.bool_()),
    ])
    file = _File("")
    for batch in batches:
        rows = []
        for name, piece in zip(batch["file"].to_pylist(), batch["piece"], strict=True):
            if name != file.name:
                rows += file.finished()
                file = _File(name)
            rows += file.piece(piece.as_buffer().to_pybytes())
        yield pa.RecordBatch.from_pylist(rows, schema)
    yield pa.RecordBatch.from_pylist(list(file.finished()), schema)


def _reachable(group: pa.Table) -> pa.Table:
    """The records of one file that links lead to from its start, found by doubling the links."""
    group = group.sort_by("start")
    starts, following = group["start"].to_numpy(), group["next"].to_numpy()
    n = len(starts)
    link = np.searchsorted(starts, following)
    link = np.where((link < n) & (np.append(starts, -1)[link] == following), link, n)
    link, kept = np.append(link, n), np.zeros(n + 1, bool)
    kept[0] = n > 0 and starts[0] == 0
    for _ in range(max(1, n.bit_length())):
        kept[link[kept]] = True
        link = link[link]
    return group.filter(pa.array(kept[:n]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: one row each, without the payloads.

    ``intact`` is false where a payload does not have its digest or the record's end is missing, as in the
    last record of an archive that was cut off.
    Archives must be gzipped, since Spark then gives each to one task, which streams it.
    """
    pieces = (
        spark.read.option("lineSep", VERSION.decode()).text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    )
    candidates = pieces.mapInArrow(_candidates, _CANDIDATE)
    return candidates.groupBy("file").applyInArrow(_reachable, _CANDIDATE)
