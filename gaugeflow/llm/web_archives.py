"""WARC archives in Zstandard with a dictionary, written and read by Spark tasks.

Each archive starts with a skippable frame that holds the dictionary; then
each record is a frame of its own, so one record can be read without the
others. Spark's text writer puts the frames into the file; its separator is an
empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Skippable frame that holds a dictionary, by the convention for .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
#: Empty skippable frame after each record: its number, and length 0.
SEPARATOR = "P*M\x18\0\0\0\0"
LEAST_REVISIT_BYTES = 1000
SAMPLE_RECORDS = 400
DICTIONARY_BYTES = 65_536
_UNSAFE = re.compile(r"[^\x21-\x7e]")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``original`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if original is None else b"")
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {name(page)}"]
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: quote(m[0]), url))
    if original is not None:
        head += [f"WARC-Refers-To: {name(original)}", f"WARC-Profile: {_REVISIT}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers of a record as the columns of ``read_archives``; a payload must match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda urn: int(n) if (n := urn[len("<urn:page:") : -1]) else None
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
        "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def frames(data: bytes) -> Iterator[tuple[int | None, bytes]]:
    """The frames of an archive: number and content of skippable ones, None and the whole frame of others."""
    at = 0
    while at < len(data):
        (magic,) = struct.unpack_from("<I", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            (size,) = struct.unpack_from("<I", data, at + 4)
            yield magic, data[at + 8 : at + 8 + size]
            at += 8 + size
            continue
        start = data[at : at + 18]
        end, last = at + zstandard.frame_header_size(start), False
        while not last:
            block = int.from_bytes(data[end : end + 3], "little")
            last, kind, size = block & 1, block >> 1 & 3, block >> 3
            end += 3 + (1 if kind == 1 else size)
        end += 4 * zstandard.get_frame_parameters(start).has_checksum
        yield None, data[at:end]
        at = end


def _dictionary(records: DataFrame, size: int) -> bytes:
    """A dictionary trained in one task on a bounded sample; empty if the sample is too small."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = [html.encode() for batch in batches for html in batch.column(0).to_pylist()]
        try:
            trained = zstandard.train_dictionary(size, pages).as_bytes()
        except zstandard.ZstdError:
            trained = b""
        yield pa.RecordBatch.from_pydict({"trained": pa.array([trained], pa.binary())})

    row = records.limit(SAMPLE_RECORDS).coalesce(1).mapInArrow(train, "trained binary").first()
    return bytes(row.trained) if row else b""


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", dictionary_bytes: int = DICTIONARY_BYTES
) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row as a record to archives in the folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one
    with the largest id is stored and the others refer to it. NULL html is an
    empty payload. ``date`` is the time of capture. The dictionary comes from
    up to ``SAMPLE_RECORDS`` whole pages.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    stored_as = (
        pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original"))
    records = pages.join(stored_as, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~is_original, F.col("original")).alias("original")
    )
    trained = _dictionary(pages.where("html <> ''").select("html"), dictionary_bytes)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        zstd = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        out = [struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained] if trained else []
        for batch in batches:
            for r in batch.to_pylist():
                out.append(zstd.compress(record_bytes(
                    r["page_id"], r["url"], r["html"].encode(), r["digest"], r["original"], date
                )))
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"frame": pa.array(out, pa.binary())})
                out = []

    written = records.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
    written.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record in the archives of a folder; revisits have no ``payload``."""
    fields = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (file for batch in batches for file in batch.column(0).to_pylist()):
            zstd, rows = zstandard.ZstdDecompressor(), []
            for magic, frame in frames(data):
                if magic == DICTIONARY_FRAME:
                    zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(frame))
                elif magic is None:
                    rows.append(parse_record(zstd.decompress(frame)))
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_pylist(rows, fields)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )
