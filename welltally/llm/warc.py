"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own, so one can be
read without the others. A bundle ends with a seek table in a skippable frame
(the Zstandard seekable format), which any Zstandard decoder ignores. An index
maps each record's identifier to its bundle, frame and offset in the frame.

Pages with equal payloads are stored once: the one with the largest identifier
is a ``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm import files
from welltally.session import materialize

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# The seekable format's magic numbers: skippable frame, end of the seek table.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the payload's digest and length, not the payload."""
    head = HTTP_HEAD.format(len(payload)).encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields.items()), b"\r\n", block, b"\r\n\r\n"])


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of each record in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        yield at, headers, data[end + 4 : end + 4 + size]
        at = end + size + 8


class BundleWriter:
    """Writes one bundle, frame by frame."""

    def __init__(self, folder: str, frame_bytes: int):
        import zstandard

        self.path, self.out = files.create(folder, ".warc.zst")
        self.codec, self.frame_bytes = zstandard.ZstdCompressor(level=3), frame_bytes
        self.frames: list[tuple[int, int]] = []
        self.open, self.size, self.written = [], 0, 0

    def add(self, data: bytes) -> tuple[int, int]:
        """(frame, offset in it) of the record just added."""
        place = len(self.frames), self.size
        self.open.append(data)
        self.size += len(data)
        if self.size >= self.frame_bytes:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        packed = self.codec.compress(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.open, self.size = [], 0

    def close(self) -> None:
        if self.open:
            self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class Bundle:
    """Random access to a bundle's frames through its seek table."""

    def __init__(self, path: str):
        self.file = files.open_input(path)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * n, size - 9 - 8 * n))
        self.frames, at = [], 0
        for packed, full in sizes:
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, i: int) -> bytes:
        import zstandard

        at, packed, full = self.frames[i]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        _, headers, block = next(parse_records(self.frame(frame)[offset:]))
        return headers, block


def write_bundles(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write a record per row and return the index: ``record_id``, ``path``,
    ``frame``, ``offset``.

    Payloads under ``min_revisit_bytes`` are always stored in full. A null
    payload counts as empty, a null url as the page's own identifier; other
    columns are ignored. Identifiers must not be null; the record of a row that
    occurs more than once is written once.
    """
    spark = pages.sparkSession
    folder = files.new_folder(spark, "warc")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    kept = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("kept_id"))

    def write(batches):
        bundle, index = None, []
        for batch in batches:
            for page, url, data, kept_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or BundleWriter(folder, frame_bytes)
                refers_to = kept_id if kept_id is not None and kept_id != page else None
                index.append((page, bundle.path, *bundle.add(record(page, url, data, refers_to, date))))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*index, strict=True)], names)
                index = []
        if bundle:
            bundle.close()

    names = ["record_id", "path", "frame", "offset"]
    chosen = rows.join(kept, "digest", "left").select("id", "url", "payload", "kept_id")
    # Written once: running the tasks again would write new bundles.
    return materialize(chosen.mapInArrow(write, "record_id long, path string, frame long, offset long"), "warc-index")


def read_bundles(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Read every record of the index's bundles: ``record_id``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload`` (null
    for a revisit). Frames are read in parallel."""
    frames = index.select("path", "frame").distinct()

    def page(headers: dict[str, str], field: str) -> int | None:
        return int(headers[field][len("<urn:page:") : -1]) if field in headers else None

    def read(batches):
        bundle, path = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != path:
                    path = row["path"]
                    bundle = Bundle(path)
                out = []
                for _, headers, block in parse_records(bundle.frame(row["frame"])):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    length = int(head.rpartition(b"Content-Length: ")[2])
                    full = headers["WARC-Type"] == "response"
                    digest = payload_digest(payload) if full else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    out.append(
                        {
                            "record_id": page(headers, "WARC-Record-ID"),
                            "record_type": headers["WARC-Type"],
                            "refers_to": page(headers, "WARC-Refers-To"),
                            "payload_digest": digest,
                            "payload_bytes": length,
                            "payload": payload if full else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        [
            ("record_id", pa.int64()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
        ]
    )
    # A set number of tasks: index rows are small, the frames they name are not.
    # Dealt by a hash of its own; by the columns alone, the step would merge with
    # distinct() above, whose few small partitions Spark joins into one task.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frames.repartition(n_tasks, F.xxhash64("path", "frame")).sortWithinPartitions("path", "frame").mapInArrow(
        read,
        "record_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary",
    )
