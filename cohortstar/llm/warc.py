"""WARC archives as seekable Zstandard bundles.

A bundle is a series of independent frames, each holding a few records, and ends
in a seek table in a skippable frame, so any Zstandard tool can read it whole and
a reader can fetch one record with one ranged read. An index maps record
identifiers to bundle, frame and offset inside the frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored
from cohortstar.session import fresh_work_path

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 26
# Numbers of the seekable format: skippable frame, end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id long, bundle string, frame int, at int, size int"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that only names the response it repeats."""
    block = HTTP + (b"" if refers_to is not None else payload)
    uri = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])][len(HTTP):]


def arrow_address(folder: str) -> str:
    """The address of a folder as Arrow writes it; Hadoop has other names for S3."""
    return re.sub(r"^s3[an]://", "s3://", folder)


class Bundle:
    """Writes one bundle; ``add`` returns the frame and offset a record will have."""

    def __init__(self, files: FileSystem, path: str):
        self.out, self.frames, self.open, self.total = files.open_output_stream(path, compression=None), [], bytearray(), 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int]:
        if self.open and len(self.open) + len(data) > FRAME_BYTES:
            self._flush()
        place = len(self.frames), len(self.open)
        self.open += data
        self.total += len(data)
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(bytes(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.open)))
        self.open = bytearray()

    def close(self) -> None:
        if self.open:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, files: FileSystem, path: str):
        self.file = files.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed
        self.last = None, b""

    def frame(self, number: int) -> bytes:
        if self.last[0] != number:
            at, packed, full = self.frames[number]
            self.last = number, zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)
        return self.last[1]


def write_archives(pages: DataFrame, least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write one record per page (``page_id, url, html``) and return the stored index.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id keeps the payload and the others become revisits of it.
    Null html is an empty payload. Every row is written, also where ``page_id`` is
    null or repeated; such rows may be further responses. Tasks write bundles under names of their own
    into ``folder`` (in the shared work folder unless given); the index lists only
    those of finished tasks, so a repeated task leaves no double records.
    """
    folder = folder or fresh_work_path(pages.sparkSession, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    large = F.octet_length("html") >= least_bytes
    latest = stored(hashed.where(large).groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("sha1", "kept"), "payloads")
    told = hashed.join(latest, "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(arrow_address(folder))
        files.create_dir(root, recursive=True)
        bundle, name, rows = None, "", []
        for batch in batches:
            for page, url, text, sha1, refers_to in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = Bundle(files, f"{root}/{name}")
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                data = record(page, url, text.encode(), digest, refers_to, date)
                rows.append((page, name, *bundle.add(data), len(data)))
                if bundle.total >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if rows:
                yield _index_rows(rows)
                rows = []
        if bundle is not None:
            bundle.close()

    index = stored(told.mapInArrow(run, INDEX), "warc-index")
    return index.withColumn("folder", F.lit(folder))


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["page_id", "bundle", "frame", "at", "size"])


def read_archives(index: DataFrame) -> DataFrame:
    """Fetch the records that the rows of ``index`` name and check each payload against its digest.

    Returns ``page_id, url, payload, payload_bytes, payload_digest, record_type,
    refers_to``; the payload of a revisit is null.
    """
    def number(uri: str | None) -> int | None:
        digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, name = None, None
        for batch in batches:
            rows = []
            for folder, bundle, frame, at, size in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if name != (folder, bundle):
                    files, root = FileSystem.from_uri(arrow_address(folder))
                    reader, name = BundleReader(files, f"{root}/{bundle}"), (folder, bundle)
                fields, payload = parse(reader.frame(frame)[at:at + size])
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {bundle}")
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload if kind == "response" else None,
                             int(fields["Payload-Length"]), digest, kind, number(fields.get("WARC-Refers-To"))))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to"])

    return index.select("folder", "bundle", "frame", "at", "size").mapInArrow(
        run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
