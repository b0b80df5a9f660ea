"""Web archives packed in ZIP files, written and read in place.

Each archive holds a WARC file of separately compressed records and an index
of their places, both stored without further compression.  Reading parses the
ZIP directory (with its 64-bit extension) from the end of the file, finds the
members, and fetches single records by byte range; nothing is unpacked.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.storage import new_table_path, read_table, write_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
LEAST_SHARED = 1000
READ_AHEAD = 1 << 20


class Member(NamedTuple):
    name: str
    start: int
    size: int
    stored: bool


def directory(file: pa.NativeFile) -> list[Member]:
    """Members of a ZIP file with the place of their data."""
    size = file.size()
    tail = file.read_at(min(size, 65557 + 20), max(0, size - 65557 - 20))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    listing, at, out = file.read_at(length, start), 0, []
    for _ in range(count):
        method, = struct.unpack("<H", listing[at + 10:at + 12])
        packed, full, name, extra, comment = struct.unpack("<IIHHH", listing[at + 20:at + 34])
        header, = struct.unpack("<I", listing[at + 42:at + 46])
        title = listing[at + 46:at + 46 + name].decode()
        more, end_ = at + 46 + name, at + 46 + name + extra
        while more + 4 <= end_:
            kind, n = struct.unpack("<HH", listing[more:more + 4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", listing[more + 4:more + 4 + n // 8 * 8]))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            more += 4 + n
        own = struct.unpack("<HH", file.read_at(4, header + 26))
        out.append(Member(title, header + 30 + sum(own), packed, method == 0))
        at = end_ + comment
    return out


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit names the record that has its payload."""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Target-URI": quote(url or "urn:unknown", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": str(len(payload)), "Content-Type": "application/http; msgtype=response"}
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        body += payload
    else:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One archive per task; a repeated task writes another file, and only finished ones are reported."""
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as member:
                for batch in batches:
                    for i in range(batch.num_rows):
                        page_id, url, page, digest, refers_to = (c[i] for c in batch.columns)
                        payload = page.as_buffer().to_pybytes() if page.is_valid else b""
                        data = record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py())
                        member.write(data)
                        index.append((at, len(data)))
                        at += len(data)
            with archive.open(INDEX, "w", force_zip64=True) as member:
                for offset, length in index:
                    member.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
        if index:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64())], ["path", "records"])

    return run


def write_archives(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write every page as a WARC record; returns the archives' paths and record counts.

    Of equal payloads of at least LEAST_SHARED bytes, the one with the largest
    page_id is stored and the others refer to it.  Null pages are empty.  Rows
    without page_id cannot be referred to and are left out.
    """
    page = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                                                     page.alias("html"), F.sha1(page).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    folder = re.sub(r"^file:/(?!/)", "file:///", new_table_path(spark, "archives"))
    return write_table(rows.mapInArrow(_write(folder), "path string, records long"), spark, "archive_list")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for path in (p for batch in batches for p in batch.column(0).to_pylist()):
        store, at = fs.FileSystem.from_uri(path)
        with store.open_input_file(at) as file:
            members = {m.name: m for m in directory(file) if m.stored}
            data, index = members[DATA], members[INDEX]
            places = [json.loads(line) for line in file.read_at(index.size, index.start).splitlines()]
            rows, held, low = [], b"", 0
            for place in places:
                offset, length = place["offset"], place["length"]
                if offset + length > low + len(held):
                    held, low = file.read_at(min(max(length, READ_AHEAD), data.size - offset), data.start + offset), offset
                fields, payload = parse_record(held[offset - low:offset - low + length])
                own = fields["WARC-Type"] == "response"
                number = lambda name: int(fields[name].rsplit(":", 1)[1].rstrip(">"))
                rows.append((number("WARC-Record-ID"), len(payload) if own else int(fields["X-Payload-Length"]),
                             hashlib.sha1(payload).hexdigest() if own else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             fields["WARC-Type"], None if own else number("WARC-Refers-To")))
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)


TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]


def read_archives(archives: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 2, "path")
    return spread.mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole pages table and read every record back."""
    return read_archives(write_archives(spark, read_table(spark, base_dir, "pages")))
