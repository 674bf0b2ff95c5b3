"""WARC archives: a writer with one gzip member per record and a splittable reader."""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.llm.storage import stored

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_DATE = "1970-01-01T00:00:00Z"
BLOCK = 1 << 16
MANIFEST = "path string, length long"
RECORDS = (
    "record_id string, target_uri string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def write_warc(pages: DataFrame, folder: str, id_column: str, url_column: str, payload: Column, smallest_revisit: int = 100) -> DataFrame:
    """Write a record per row to gzipped WARC archives in ``folder``.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest id becomes a response record and the others revisit
    records that refer to it and hold only the HTTP header. A missing payload is
    empty, a missing URL is left out, and rows that repeat an id repeat its
    record. Returns the archives' paths and lengths. A task that runs again
    writes a new archive; only archives of finished tasks are listed.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(payload, F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= smallest_revisit
    repeated = rows.filter(large).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    linked = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        "digest",
        F.when(F.col("first") != F.col("id"), F.col("first").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        length = 0
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    member = zlib.compressobj(level=1, wbits=31)
                    data = member.compress(record_bytes(**row)) + member.flush()
                    out.write(data)
                    length += len(data)
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "length": length}])

    return stored(linked.mapInArrow(write, MANIFEST), "warc-manifest").filter("length > 0")


def record_bytes(id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC/1.1 record around an HTTP response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if id is None else id}>"),
        ("WARC-Date", CAPTURE_DATE),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and lengths of the archives in ``folder``, found by Spark's own file listing."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")


def read_warc(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all records of ``archives`` (path, length), splitting large ones.

    A task owns the records that start inside its byte range. It looks there for
    gzip magic bytes and takes a candidate only if it unpacks to a WARC header;
    the last record may run past the range. Payload length and digest are those
    of the full payload: computed for responses, and for revisits, which hold no
    payload, taken from their headers. A response whose digest doesn't match its
    header stops the read with an error.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.filter("length > 0").select("path", "length", starts.alias("start"))
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    count = max(tasks, splits.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                files, path = fs.FileSystem.from_uri(split["path"])
                with io.BufferedReader(files.open_input_file(path), 1 << 20) as archive:
                    records, size = [], 0
                    for data in members(archive, split["start"], min(split["start"] + split_bytes, split["length"])):
                        records.append(parsed(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                            records, size = [], 0
                    if records:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return splits.repartition(count, "path", "start").mapInArrow(read, RECORDS)


RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("record_id", "target_uri", "record_type", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def members(archive: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Unpacked WARC records whose gzip members start in [start, end)."""
    offset = start
    while offset < end:
        archive.seek(offset)
        piece = archive.read(min(BLOCK, end - offset + len(GZIP_MAGIC) - 1))
        found = piece.find(GZIP_MAGIC)
        if found < 0:
            offset += max(1, len(piece) - len(GZIP_MAGIC) + 1)
            continue
        offset += found
        if offset >= end:
            return
        unpacked = _unpacked(archive, offset)
        if unpacked is None:
            offset += 1
        else:
            record, length = unpacked
            yield record
            offset += length


def _unpacked(archive: BinaryIO, offset: int) -> tuple[bytes, int] | None:
    """The WARC record and packed length of the member at ``offset``; None if there is none."""
    archive.seek(offset)
    member, parts, length = zlib.decompressobj(wbits=31), [], 0
    try:
        while not member.eof:
            packed = archive.read(1 << 13)
            if not packed:
                return None
            parts.append(member.decompress(packed))
            length += len(packed)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    return b"".join(parts), length - len(member.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parsed(record: bytes) -> dict:
    """The columns of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    kind = fields["warc-type"]
    length = int(_fields(http)["content-length"]) if kind == "revisit" else len(payload)
    if kind == "response" and (found := hashlib.sha256(payload).hexdigest()) != digest:
        raise ValueError(f"record {fields['warc-record-id']}: payload digest {found} instead of {digest}")
    return {
        "record_id": _page(fields["warc-record-id"]),
        "target_uri": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": _page(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": None if kind == "revisit" else payload,
    }


def _page(uri: str) -> str | None:
    return uri.removeprefix("<urn:page:").removesuffix(">") or None
