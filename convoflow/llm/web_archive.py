"""WARC archives of web pages: written, normalised so that every record can be read alone, and read back.

A writer that compresses a whole file as one gzip stream leaves an archive that has to be inflated
from its start for any record. The normaliser inflates it once, writes every record as a gzip member
of its own, and notes where each begins. With these offsets records are read in parallel.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.operators.sequence import sized
from convoflow.session import work_dir

ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes that are inflated and compressed at a time, and compressed bytes that one task reads back.
CHUNK_BYTES, TASK_BYTES = 1 << 20, 32 << 20

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = "archive string, source string, number long, offset long, length long, record_type string, record_id string, error string"
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload binary, payload_bytes long, payload_digest string"


def payload_digest(payload):
    """Upper-case base32 SHA-1 of a binary column, 40 bits (ten hexadecimal digits) at a time."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _headers(first: str, *fields) -> F.Column:
    """A header block with its empty line; fields whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields]
    return F.concat(F.concat_ws("\r\n", F.lit(first), *lines), F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, least_bytes: int = 0) -> str:
    """Write a record per page (page_id, url, html) to new archives, each one gzip stream; returns their folder.

    Of pages with the same payload of at least ``least_bytes`` bytes the one with the largest
    page_id is stored, the others refer to it. Null html is an empty payload, a null url is left
    out; white space in a url is percent-encoded. Rows with the same page_id and payload are all
    stored. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), payload_digest(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    known = pages.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(sized(known), "digest", "left")
    again = F.col("stored_id").isNotNull() & ~F.col("stored_id").eqNullSafe(F.col("page_id"))
    name = lambda column: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    url = F.col("url")
    for char, code in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")):
        url = F.replace(url, F.lit(char), F.lit(code))
    http = _headers("HTTP/1.1 200 OK", ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes")))
    block = F.concat(http, F.when(~again, F.col("html")).otherwise(""))
    record = _headers(
        "WARC/1.1",
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(again, name("stored_id"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    folder = f"{work_dir(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    # A record ends with two line ends, which the writer adds.
    pages.select(F.concat(record, block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
    return folder


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _read_headers(stream) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case; the first line is under the empty name."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    out = {"": line.decode("utf-8", "replace").strip()}
    while line and (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
        out[name.strip().lower()] = value.strip()
    if out[""] and not line:
        raise EOFError("the archive ends inside a header")
    return out


class _Kept:
    """A stream that remembers the lines read from it, to copy a record's header as it was."""

    def __init__(self, stream):
        self.stream, self.lines = stream, []

    def readline(self) -> bytes:
        self.lines.append(self.stream.readline())
        return self.lines[-1]


def _members(source, sink) -> Iterator[tuple]:
    """Copy every record of ``source`` to ``sink`` as a gzip member; yields (offset, length, type, id)."""
    at = 0
    while True:
        kept = _Kept(source)
        headers = _read_headers(kept)
        if not headers[""]:
            return
        if not headers[""].startswith("WARC/"):
            raise ValueError("a record doesn't begin with its version")
        left, packer, size = int(headers["content-length"]), zlib.compressobj(wbits=31), 0
        head = b"".join(kept.lines)
        parts = [packer.compress(head.lstrip(b"\r\n"))]
        while left:
            chunk = source.read(min(left, CHUNK_BYTES))
            if not chunk:
                raise EOFError("the archive ends inside a record")
            left -= len(chunk)
            parts.append(packer.compress(chunk))
        parts += [packer.compress(b"\r\n\r\n"), packer.flush()]
        for part in parts:
            sink.write(part)
            size += len(part)
        yield at, size, headers.get("warc-type"), headers.get("warc-record-id")
        at += size


def normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archives (``*.gz``) of ``folder`` with a gzip member per record; returns the index of offsets.

    The new archives and the index beside them are in a new folder of the work folder. The index
    has a row per record: archive, source, number (from 0), offset, length, record_type and
    record_id. Of a damaged or cut-off archive all records before the damage are kept, and one more
    row without an offset has the error. An archive that a lost task began is in no index row.
    """
    out = f"{work_dir(spark)}/normalised-{uuid.uuid4().hex}"
    system, path = _located(f"{out}/archives")
    system.create_dir(path, recursive=True)

    def rewrite(batches):
        for batch in batches:
            for source in batch.column(0).to_pylist():
                archive, rows, error = f"{out}/archives/{uuid.uuid4().hex}.warc.gz", [], None
                (files, path), (new_files, new_path) = _located(source), _located(archive)
                with files.open_input_file(path) as raw, gzip.GzipFile(fileobj=raw) as stream, new_files.open_output_stream(new_path, compression=None) as sink:
                    try:
                        for row in _members(stream, sink):
                            rows.append(row)
                    except (EOFError, ValueError, KeyError, zlib.error, gzip.BadGzipFile) as e:
                        error = f"{type(e).__name__}: {e}"
                rows = [(archive, source, k, *row, None) for k, row in enumerate(rows)] + ([(archive, source, len(rows), None, None, None, None, error)] if error else [])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), *[pa.int64()] * 3, *[pa.string()] * 3), strict=True)], [f.split()[0] for f in INDEX.split(", ")])

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    found.mapInArrow(rewrite, INDEX).write.parquet(f"{out}/index")
    return spark.read.schema(INDEX).parquet(f"{out}/index")


def _record(member: bytes) -> tuple:
    """One record's columns, from its gzip member."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(member))
    headers = _read_headers(stream)
    block = stream.read(int(headers["content-length"]))
    payload, size, digest = block, None, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if headers.get("content-type", "").startswith("application/http"):
        http, payload = _read_headers(reader := io.BytesIO(block)), reader.read()
        size = http.get("content-length")
    if headers["warc-type"] == "revisit":
        payload = None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return headers.get("warc-record-id"), headers["warc-type"], headers.get("warc-refers-to"), headers.get("warc-target-uri"), payload, size and int(size), digest


def read_records(index: DataFrame) -> DataFrame:
    """The records that an ``index`` of offsets lists, each read on its own.

    payload_bytes and payload_digest (base32 SHA-1) are those of the full payload. For a revisit,
    which has no payload, they come from its headers; else they are taken from the payload read.
    """
    kept = index.where("offset IS NOT NULL")
    tasks = max(1, math.ceil((kept.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES))

    def read(batches):
        for batch in batches:
            rows, size, opened, stream = [], 0, None, None
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != opened:
                    files, path = _located(archive)
                    opened, stream = archive, files.open_input_file(path)
                rows.append(_record(stream.read_at(length, offset)))
                size += len(rows[-1][4] or b"")
                if size >= 4 * CHUNK_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    def _batch(rows):
        kinds = (*[pa.string()] * 4, pa.binary(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [f.split()[0] for f in RECORDS.split(", ")])

    return kept.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
