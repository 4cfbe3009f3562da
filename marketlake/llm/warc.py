"""Web archives as seekable Zstandard bundles.

A bundle is the content of one `.warc.zst` file. Its records are grouped into frames that can
be decompressed on their own, and a seek table at the end (the Zstandard seekable format, a
frame that other readers skip) gives the length of each. The index maps every record to its
frame and its offset there, so one record can be read without the rest of the bundle.

Bundles travel as rows of a table, which any store that Spark reaches can hold; `save_files`
also writes them as files to a mounted folder.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 24
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
BUNDLES = "bundle string, data binary, records array<struct<page_id:long,frame:int,offset:int,length:int>>"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit with the response's headers only."""
    name = lambda i: f"<urn:x-page:{'' if i is None else i}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is None:
        block += payload
    else:
        fields += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a decompressed frame; a payload that doesn't match its digest is an error."""
    at = 0
    number = lambda name: int(name[12:-1]) if name and name[12:-1] else None
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
        block = data[head_end + 4:head_end + 4 + int(fields["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        response = fields["WARC-Type"] == "response"
        if response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
               "payload_bytes": size, "payload_digest": digest, "refers_to": number(fields.get("WARC-Refers-To")), "payload": payload if response else None}
        at = head_end + 4 + len(block) + 4


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self):
        self.frames, self.sizes, self.records = [], [], []
        self.open, self.open_bytes, self.total = [], 0, 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, page_id: int | None, record: bytes) -> None:
        """Appends a record; a frame closes once it holds `FRAME_BYTES`."""
        self.records.append({"page_id": page_id, "frame": len(self.frames), "offset": self.open_bytes, "length": len(record)})
        self.open.append(record)
        self.open_bytes += len(record)
        self.total += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        """Compresses the open records as a frame of their own."""
        if self.open:
            self.frames.append(self.compressor.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.open_bytes))
            self.open, self.open_bytes = [], 0

    def finish(self) -> bytes:
        """The bundle with its seek table."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table)) + table


def frame_spans(data: bytes) -> list[tuple[int, int]]:
    """(start, end) of each frame in a bundle, from the seek table at its end."""
    count, flags, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    entry = 12 if flags & 0x80 else 8
    spans, start = [], 0
    for at in range(len(data) - 9 - count * entry, len(data) - 9, entry):
        length = struct.unpack_from("<I", data, at)[0]
        spans.append((start, start + length))
        start += length
    return spans


def pack(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Bundles of the rows of `pages` (page_id, url, html, refers_to): bundle, data and the index `records`.

    A null html is an empty payload, a null url leaves the target out. Rows stay in their
    partition, and a bundle closes at `BUNDLE_BYTES`, so a task holds one bundle at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, writer = TaskContext.get().partitionId(), 0, BundleWriter()
        index = pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())]))

        def row() -> pa.RecordBatch:
            name = f"pages-{part:06}-{number:05}.warc.zst"
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([writer.finish()], pa.binary()), pa.array([writer.records], index)], ["bundle", "data", "records"])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                page = page_id.as_py()
                writer.add(page, record_bytes(page, url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                if writer.total >= BUNDLE_BYTES:
                    yield row()
                    number, writer = number + 1, BundleWriter()
        if writer.records:
            yield row()

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, BUNDLES)


def unpack(bundles: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles, read frame by frame; without `payloads` that column is null."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor()
        for batch in batches:
            for data in batch.column("data"):
                view = data.as_buffer()
                for start, end in frame_spans(view.to_pybytes()):
                    rows = list(parse_records(plain.decompress(view[start:end])))
                    columns = [[r[n] if payloads or n != "payload" else None for r in rows] for n in names]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return bundles.select("data").mapInArrow(read, RECORDS)


def read_record(data: bytes, frame: int, offset: int, length: int) -> dict:
    """One record of a bundle, decompressing its frame alone."""
    start, end = frame_spans(data)[frame]
    return next(parse_records(zstandard.ZstdDecompressor().decompress(data[start:end])[offset:offset + length]))


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds `refers_to`: for a payload that a larger page_id also has, that page; null for the one that keeps the payload.

    Payloads shorter than `least_bytes` are never shared. Rows that repeat the kept page_id keep theirs too.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.withColumn("payload_hash", F.sha2(payload, 256))
    shared = hashed.where(F.octet_length(payload) >= least_bytes).groupBy("payload_hash").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").select("payload_hash", "kept"))
    other = ~F.col("page_id").eqNullSafe(F.col("kept"))
    return hashed.join(shared, "payload_hash", "left").withColumn("refers_to", F.when(other, F.col("kept"))).drop("payload_hash", "kept")


def save_files(bundles: DataFrame, folder: str) -> None:
    """Writes each bundle as a `.warc.zst` file into a folder that every executor has mounted."""

    def save(rows) -> None:
        for row in rows:
            with open(os.path.join(folder, row["bundle"]), "wb") as file:
                file.write(row["data"])

    bundles.select("bundle", "data").foreachPartition(save)
