"""WARC archives as seekable Zstandard bundles.

Records are packed into independent Zstandard frames; a bundle ends with a seek
table in a skippable frame, as the seekable format lays it down, so any
Zstandard reader can unpack it. An index maps each record to its frame
and its offset there, so that one record costs one frame to read. Bundles are rows
of a table, which Spark can keep in any store; ``save_files`` writes them out.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.tables import broadcast_if_few

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 8 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "array<struct<page_id:long,frame:int,offset:long,length:long>>"


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """``page_id, url, html`` with digest, payload_bytes and refers_to.

    Of equal payloads of ``least`` bytes or more, the one with the largest page_id
    is stored; the others refer to it. Rows that repeat its page_id are stored too.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": F.sha1("html"), "payload_bytes": F.octet_length("html").cast("long")})
    repeated = page.where(F.col("payload_bytes") >= least).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n")
    return page.join(broadcast_if_few(repeated), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload and names the record that has it."""
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
        payload = b""
    return "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""]).encode() + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by name, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


class _Bundle:
    def __init__(self) -> None:
        self.frames: list[tuple[bytes, int]] = []
        self.open, self.index, self.size = bytearray(), [], 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, page_id: int | None, data: bytes) -> None:
        self.index.append({"page_id": page_id, "frame": len(self.frames), "offset": len(self.open), "length": len(data)})
        self.open += data
        if len(self.open) >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(bytes(self.open))
            self.frames.append((frame, len(self.open)))
            self.size += len(frame)
            self.open = bytearray()

    def finish(self) -> bytes:
        self.close_frame()
        table = b"".join(struct.pack("<II", len(frame), size) for frame, size in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        return b"".join(frame for frame, _ in self.frames) + struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """(start, length) of each frame, read from the end of the bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    sizes = struct.unpack(f"<{2 * count}I", bundle[-9 - 8 * count : -9])[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_record(bundle: bytes, frame: int, offset: int, length: int) -> bytes:
    """One record, at the cost of one frame."""
    start, size = seek_table(bundle)[frame]
    return zstandard.ZstdDecompressor().decompress(bundle[start : start + size])[offset : offset + length]


def write_bundles(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """(bundle binary, index): the records of ``with_revisits`` rows, packed where they lie.

    A null html is an empty payload. Rows without a page_id or url have records
    without them. An empty table has no bundles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bundle", pa.binary()), ("index", pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])))])
        now = _Bundle()
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "payload_bytes", "refers_to"))):
                page_id, url, html, digest, size, refers_to = (x.as_py() for x in row)
                now.add(page_id, record(page_id, url, html.encode(), digest, size, refers_to, date))
                if now.size >= BUNDLE_BYTES:
                    data, index, now = now.finish(), now.index, _Bundle()
                    yield pa.RecordBatch.from_pylist([{"bundle": data, "index": index}], schema)
        if now.index:
            data = now.finish()
            yield pa.RecordBatch.from_pylist([{"bundle": data, "index": now.index}], schema)

    return pages.select("page_id", "url", "html", "digest", "payload_bytes", "refers_to").mapInArrow(run, f"bundle binary, index {INDEX}")


def read_bundles(bundles: DataFrame) -> DataFrame:
    """(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to) of every record, found through the index.

    Size and SHA-1 are those of the payload as read; a revisit has none and repeats what its record says.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
        for batch in batches:
            for bundle, index in zip(batch.column("bundle"), batch.column("index")):
                bundle, opened, rows = bundle.as_py(), -1, []
                frames = seek_table(bundle)
                for at in index.as_py():
                    if at["frame"] != opened:
                        if rows:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                        start, size = frames[at["frame"]]
                        opened, rows, data = at["frame"], [], zstandard.ZstdDecompressor().decompress(bundle[start : start + size])
                    headers, payload = parse_record(data[at["offset"] : at["offset"] + at["length"]])
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    if headers["WARC-Type"] == "revisit":
                        size, digest = int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"][5:]
                    rows.append({
                        "page_id": number(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"), "payload": payload,
                        "payload_bytes": size, "payload_digest": digest,
                        "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To"))})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return bundles.select("bundle", "index").mapInArrow(
        run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def save_files(bundles: DataFrame, folder: str) -> DataFrame:
    """(file, index): each bundle as ``<sha1>.warc.zst`` in a folder that all executors have mounted.

    A file appears under its name only when it is whole, and a repeated task writes the same files.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        for batch in batches:
            for data, name in zip(batch.column("bundle"), batch.column("file")):
                part = os.path.join(folder, f".{uuid.uuid4().hex}")
                with open(part, "wb") as out:
                    out.write(data.as_buffer())
                os.replace(part, os.path.join(folder, name.as_py()))
            yield batch.select(["file", "index"])

    return bundles.withColumn("file", F.concat(F.sha1("bundle"), F.lit(".warc.zst"))).mapInArrow(run, f"file string, index {INDEX}")
