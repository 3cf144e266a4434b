"""WARC archives with an index: write compressed records, then read chosen ones by byte range.

Every record is a gzip member of its own, so it can be read without the rest of
its archive.  Writing returns the index, one row per record with its archive,
offset, length, URL and payload digest.  Readers choose records from the index;
each task sorts its share by archive and offset, and neighbouring records are
fetched in one read.

Archives are written and read through Arrow's file systems (local or shared
folders, HDFS, S3, GCS); a path without a scheme lies in Spark's default one.  A task that is run again writes new archives, and the
index only lists those of the tasks that finished.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table
from courtside.session import run_dir, saved

#: A new archive begins after this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
#: Records at most ``GAP_BYTES`` apart are fetched together, up to ``READ_BYTES`` at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Compressed bytes that one task reads.
TASK_BYTES = 4 << 20
#: Repeated payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100

INDEX = ("record_id long, archive string, offset long, length long, url string, digest string, "
         "record_type string, refers_to long")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def repeated_payloads(records: DataFrame, digest: str = "digest", size: str = "size") -> DataFrame:
    """``record_id, digest, refers_to`` of the records whose payload an earlier one (smaller id) holds already.

    A record without an id neither refers to others nor is referred to.
    """
    large = records.where(F.col(size) >= REVISIT_BYTES).select("record_id", digest)
    # written, so that the join can split a payload with very many copies
    first = saved(large.where("record_id is not null").groupBy(digest).agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), "repeated-payloads")
    return large.join(first, digest).where("record_id > refers_to").select("record_id", digest, "refers_to").distinct()


def _qualified(spark: SparkSession, folder: str) -> str:
    """URI of a folder; without a scheme it is in Spark's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a URI, whose scheme may be one that only Hadoop knows."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _urn(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def _record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body += payload if refers_to is None else b""
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_urn(record_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_urn(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id, url, payload (binary), refers_to`` as WARC archives below ``folder``; return their index.

    A record with ``refers_to`` becomes a revisit of that record and holds no
    payload.  A null payload is empty, a null url is left out, and a null
    ``record_id`` is written as an id without a number.  The index is written before it is returned, so every
    reader sees the same archives.
    """
    folder = _qualified(records.sparkSession, folder)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _located(folder)
        store.create_dir(root, recursive=True)
        stream, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for record_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                    record_id, url, refers_to = record_id.as_py(), url.as_py(), refers_to.as_py()
                    payload = payload.as_py() or b""
                    digest = hashlib.sha256(payload).hexdigest()
                    member = gzip.compress(_record(record_id, url, payload, digest, refers_to, date), 5, mtime=0)
                    if stream is None or offset >= ARCHIVE_BYTES:
                        if stream is not None:
                            stream.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        stream = store.open_output_stream(f"{root}/{name}", compression=None)
                    stream.write(member)
                    rows.append((record_id, name, offset, len(member), url, digest,
                                 "response" if refers_to is None else "revisit", refers_to))
                    offset += len(member)
                yield _batch(rows, _INDEX_SCHEMA)
        finally:
            if stream is not None:
                stream.close()

    return saved(records.select(F.col("record_id").cast("long"), F.col("url").cast("string"),
                                F.col("payload").cast("binary"), F.col("refers_to").cast("long"))
                 .mapInArrow(run, INDEX), "warc-index")


_INDEX_SCHEMA = pa.schema([("record_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()),
                           ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64())])
_RECORD_SCHEMA = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                            ("refers_to", pa.int64()), ("digest", pa.string()), ("size", pa.int64()),
                            ("payload", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def coalesced(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted ``(archive, offset, length)`` into reads: archive, start, end and the records' places."""
    archive, start, end, inside = "", 0, 0, []
    for name, offset, length in places:
        if inside and (name != archive or offset > end + GAP_BYTES or offset + length - start > READ_BYTES):
            yield archive, start, end, inside
            inside = []
        if not inside:
            archive, start, end = name, offset, offset
        inside.append((offset, length))
        end = max(end, offset + length)
    if inside:
        yield archive, start, end, inside


def _number(urn: str) -> int | None:
    number = urn.removeprefix("<urn:record:").removesuffix(">")
    return int(number) if number else None


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> tuple[int | None, str, str | None, int | None, str, int, bytes | None]:
    """Record id, type, url, the record referred to, digest and size of the full payload, and payload.

    A revisit holds no payload (null), but its headers still tell digest and size.
    """
    head, _, body = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    head, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return (_number(fields["WARC-Record-ID"]), fields["WARC-Type"], fields.get("WARC-Target-URI"),
            _number(fields["WARC-Refers-To"]) if revisit else None,
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(_fields(head)["Content-Length"]),
            None if revisit else payload)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (any rows of a written index) selects, as ``parse_record`` gives them.

    Places are range-partitioned by archive and offset, so a task reads about
    ``TASK_BYTES`` of neighbours, and an archive of any size is shared by many tasks.
    """
    folder = _qualified(index.sparkSession, folder)
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _located(folder)
        for batch in batches:
            places = list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            for archive, start, end, inside in coalesced(places):
                with store.open_input_file(f"{root}/{archive}") as file:
                    data = file.read_at(end - start, start)
                yield _batch([parse_record(gzip.decompress(data[at - start:at - start + length]))
                              for at, length in inside], _RECORD_SCHEMA)

    return (index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(run, "record_id long, record_type string, url string, refers_to long, digest string, size long, "
                             "payload binary"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder`` and return the index.  Repeated rows give repeated records."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(F.col("page_id").alias("record_id"), "url", payload.alias("payload"))
    repeats = repeated_payloads(records.select("record_id", F.sha2("payload", 256).alias("digest"),
                                               F.length("payload").alias("size")))
    # the payload of a revisit is not stored, but its digest is, so all payloads meet the marks of the repeated ones
    records = records.withColumn("digest", F.sha2("payload", 256))
    return write_archives(records.join(repeats, ["record_id", "digest"], "left"), folder)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive the ``pages`` table, read every record back and describe its payload.

    Size and digest are those of the payload that was read.  A revisit has them from
    the response that it refers to; they are null if there is none.
    """
    folder = folder or run_dir(spark, "warc")
    index = archive_pages(read_table(spark, data_dir, "pages"), folder)
    return described(read_records(index, folder)).withColumnRenamed("record_id", "page_id")


def described(records: DataFrame) -> DataFrame:
    """``record_id, payload_bytes, payload_digest, record_type, refers_to`` of records that were read."""
    full = F.col("payload").isNotNull()
    read = saved(records.select(
        "record_id", F.when(full, F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", "refers_to"), "warc-read")
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes")
    named = revisits.select("refers_to", "payload_digest").distinct()
    # written, so that the join can split a payload with very many revisits
    stored = saved(read.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), "payload_digest", "payload_bytes")
        .join(named, ["refers_to", "payload_digest"]).distinct(), "warc-referred")
    found = revisits.join(stored, ["refers_to", "payload_digest"], "left").select(
        "record_id", "payload_bytes", F.when(F.col("payload_bytes").isNotNull(), F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
    return read.where("record_type = 'response'").unionAll(found)
