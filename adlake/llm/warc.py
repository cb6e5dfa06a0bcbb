"""Write pages as web archives, and read archives back even where they are damaged.

An archive is a file of gzip members, one record each. Payloads that occur again are
stored once: the page with the smallest id keeps the response, the others revisit it.

The reader checks every record (framing, length, digest). After a failed check it searches
for the next gzip member or version line that passes, goes on from there, and returns
the bytes in between as a gap instead of losing what follows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = ("archive string, position long, size long, problem string, record_type string, record_id string, "
           "refers_to string, url string, payload_digest string, payload_bytes long, payload binary")
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PADDING = re.compile(rb"[\0\r\n]*\Z")
_PIECE = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One archive record; a revisit keeps the HTTP header, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Date": date, "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url) if url else None,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and _PROFILE,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = 32_000_000,
                   date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record per page below ``path``, in files of about ``archive_bytes``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is a response, the others revisit it. A null page is an empty payload. Pages
    without an id are always responses; a repeated row is written again as what it is.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Only ids and digests move to find the copies; counting first keeps a common payload light.
    ids = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest")
    first = ids.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (ids.distinct().join(first, "digest").where("id > first")
              .select("id", "digest", F.col("first").alias("refers_to")))
    rows = rows.join(copies, ["id", "digest"], "left")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        full = lambda: pa.RecordBatch.from_pydict({"value": pa.array([b"".join(held)], pa.binary())})
        for batch in batches:
            for row in batch.to_pylist():
                refers = None if row["refers_to"] is None else f"urn:page:{row['refers_to']}"
                packer = zlib.compressobj(wbits=31)
                held.append(packer.compress(record(f"urn:page:{row['id']}", row["url"], row["payload"], refers, date))
                            + packer.flush())
                size += len(held[-1])
                if size >= archive_bytes:
                    yield full()
                    held.clear()
                    size = 0
        if held:
            yield full()

    # One row is one file. The writer ends a row with a separator; gzip readers ignore a trailing zero byte.
    (rows.select("id", "url", "payload", "refers_to").mapInArrow(members, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; ValueError if a check fails."""
    head_end = data.find(b"\r\n\r\n", at) if re.match(rb"WARC/1\.[01]\r\n", data[at:at + 10]) else -1
    if head_end < 0:
        raise ValueError("no record header")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = head_end + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[start:end]
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response" and digest and payload_digest(payload) != digest:
        raise ValueError("payload digest differs")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http) if kind == "revisit" else None
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_type": kind, "record_id": bare("warc-record-id"), "refers_to": bare("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_digest": digest or payload_digest(payload),
            "payload_bytes": int(length[1]) if length else len(payload), "payload": payload}, end + 4


def _member(data: bytes, at: int) -> tuple[list[dict], int]:
    """The records of the gzip member at ``at`` and where it ends."""
    unpack, parts, end = zlib.decompressobj(wbits=31), [], at
    # Piece by piece, as what follows the member is copied when it ends.
    while not unpack.eof:
        if end >= len(data):
            raise ValueError("cut off gzip member")
        try:
            parts.append(unpack.decompress(data[end:end + _PIECE]))
        except zlib.error as e:
            raise ValueError("damaged gzip member") from e
        end = min(end + _PIECE, len(data))
    inside, found, inner = b"".join(parts), [], 0
    while inner < len(inside):
        one, inner = _parse(inside, inner)
        found.append(one)
    return found, end - len(unpack.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive in order, and a row with ``problem`` for every gap of bytes skipped."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                found, end = _member(data, at)
            else:
                one, end = _parse(data, at)
                found = [one]
        except ValueError as e:
            if gap is None:
                if _PADDING.match(data, at):
                    return  # padding after the last record
                gap, problem = at, str(e)
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"position": gap, "size": at - gap, "problem": problem}
            gap = None
        for one in found:
            yield {"position": at, "size": end - at, **one}
        at = end
    if gap is not None:
        yield {"position": gap, "size": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, *, with_payload: bool = True) -> DataFrame:
    """Records of all archives below ``path``, compressed or not; columns as in ``RECORDS``.

    Rows with a ``problem`` are quarantined byte gaps: where they start, how long they are and
    which check failed first. Empty files and folders give no rows. An archive is held by one
    task, and may have up to 2 GB.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for archive, data in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for one in salvage(data.as_buffer().to_pybytes()):
                    if not with_payload:
                        one["payload"] = None
                    rows.append({"archive": archive, **one})
                    held += len(one.get("payload") or b"") + 500
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORDS)
