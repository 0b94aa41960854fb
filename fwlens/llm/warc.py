"""WARC archives with an index, and selective reading by byte ranges.

Writing returns the index first: file, offset, length, URL and payload digest of
every record.  Reading starts from chosen rows of the index.  They are sorted by
file and offset, neighbouring ranges are joined into one read, and the records are
cut out of it.  Each record is a gzip member of its own, as the format asks for.

A payload that occurs more than once is stored once, as a *response*; the others
are *revisit* records that name it.

Archives and index lie in the cluster's shared folder.  A task writes its own file
under a fresh name, so a task that is run again, or twice at once, harms nothing:
the index names the files of the attempts that count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm.tables import read_table
from fwlens.session import job_folder, stored

#: Bytes between two wanted records that are read along rather than skipped, and the most bytes of one read.
READ_GAP = 64 << 10
READ_LIMIT = 8 << 20
FILE_BYTES = 1 << 30
#: Bytes of records that one task reads.
TASK_BYTES = 128 << 20
DATE = "1970-01-01T00:00:00Z"

INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                   ("digest", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string())])
INDEX_DDL = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
RECORDS_DDL = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(text: str) -> str:
    return "".join(c if c > " " else f"%{ord(c):02X}" for c in text)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 revisit: bool) -> bytes:
    """One WARC record, compressed.  A revisit keeps the length in its HTTP header and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
             f"WARC-Date: {DATE}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_one_line(url)}")
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        if refers_to is not None:
            lines.append(f"X-Refers-To-Page-ID: {refers_to}")
    head = "\r\n".join(lines).encode("utf-8", "surrogatepass")
    return gzip.compress(head + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(member: bytes) -> dict:
    """The page of one compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name]) if name in fields else None
    length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest_of(payload)
    return {"page_id": number("X-Page-ID"), "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number("X-Refers-To-Page-ID")}


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Writes one record per page to WARC files in ``folder`` and returns their index.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is the response and the others revisit it; if rows repeat that
    key, all of them are responses.  A null payload is an empty one.  A null key is
    kept; it is a response only if no equal page has a key.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("hash", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    copies = (rows.groupBy("hash").agg(F.count("*").alias("copies"), F.min("page_id").alias("first"))
              .where("copies > 1 and hash is not null").select("hash", "first"))
    planned = rows.join(copies, "hash", "left").select(
        "page_id", "url", "payload", "first",
        (F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, address, content, first, revisit in zip(*batch.columns):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                data = content.as_py()
                digest = digest_of(data)
                record = record_bytes(page_id.as_py(), address.as_py(), data, digest, first.as_py(), revisit.as_py())
                out.write(record)
                index.append((name, offset, len(record), address.as_py(), digest, page_id.as_py(),
                              "revisit" if revisit.as_py() else "response"))
                offset += len(record)
                if offset >= FILE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index), INDEX)], schema=INDEX)
        if out is not None:
            out.close()

    _make_folder(pages.sparkSession, folder)
    return stored(planned.mapInArrow(write, INDEX_DDL), "warc-index")


def _make_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def joined_reads(ranges: list[tuple[int, int]], gap: int = READ_GAP, limit: int = READ_LIMIT) -> Iterator[list[tuple[int, int]]]:
    """Groups sorted (offset, length) ranges that one read can serve."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset > sum(group[-1]) + gap or offset + length > group[0][0] + limit):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, read from ``folder``.

    ``payload`` is null for revisits; their length and digest come from the record's
    headers, and ``refers_to`` is the key of the page that has the payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files = batch.column(0).to_pylist()
            ranges = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            for name in dict.fromkeys(files):
                with system.open_input_file(f"{root}/{name}") as file:
                    for group in joined_reads([r for f, r in zip(files, ranges) if f == name]):
                        start = group[0][0]
                        data = file.read_at(sum(group[-1]) - start, start)
                        yield pa.RecordBatch.from_pylist([parse_record(data[o - start:o - start + n]) for o, n in group], RECORDS)

    places = index.select("file", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0  # index rows are small, what they name is not
    tasks = int(size // TASK_BYTES) + index.sparkSession.sparkContext.defaultParallelism
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS_DDL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reads the archives back: length, digest and kind of
    every page's record."""
    archive = job_folder(spark, "warc")
    archive = archive if "://" in archive or archive.startswith("file:") else f"file://{archive}"
    index = write_archives(read_table(spark, folder, "pages"), archive)
    return read_records(index, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
