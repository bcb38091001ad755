"""Web archives: writing pages as WARC records, and reading damaged archives.

Every record is written as a gzip member of its own, as is usual, so a reader can start
at any of them.  Pages with equal content are stored once; the others are revisit
records that name the first.

The reader checks each record: the member's checksum, the header, the length
and the payload's digest.  Where a check fails it searches for the next member or
version line that starts a valid record, goes on there, and reports the bytes in
between as a gap.  From a damaged gzip member it keeps the records before the damage,
if their payload digests prove them right.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
# An archive is read by one task, so its compressed bytes are limited: it has at most
# this many blocks, each closed by the record that takes it past its size.
BLOCKS_PER_FILE = 16
BLOCK_BYTES = 2 << 20

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_HEAD = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n:]*+:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)++)\r\n")
_END = b"\r\n\r\n"
_CHUNK = 1 << 16


def warc_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + _END + block + _END


def _gzip(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    # The last byte of a member is the top byte of its length.  Above 16 MB an
    # empty member follows, so that what a record writes always ends in a zero.
    return member if not member[-1] else member + _gzip(b"")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files in the new folder ``path``.

    Of pages with equal html of at least ``min_revisit_bytes`` bytes, that with the
    largest page_id is a response and the others are revisits; rows that repeat
    this page_id are responses too.  All other pages are responses.  Null html is
    an empty payload.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = bytearray()
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("page_id", "url", "payload", "refers_to"))
            for page_id, url, payload, refers_to in zip(*columns):
                block += _gzip(warc_record(page_id, url, payload, date, refers_to))
                if len(block) >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([bytes(block[:-1])], pa.binary())], ["block"])
                    block = bytearray()
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([bytes(block[:-1])], pa.binary())], ["block"])

    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("digest", "first")
    )
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to")
    records = rows.join(copies, "digest", "left").select("page_id", "url", "payload", refers_to)
    # The text writer ends every row with a separator, which stands in for the
    # zero byte that all members end with.
    written = records.mapInArrow(run, "block binary").select(F.col("block").cast("string"))
    written.write.option("lineSep", "\0").option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int, bool]:
    """The content of the gzip member at ``at``, where it ends, and whether it is whole.

    Of a damaged member the content up to the damage is returned.
    """
    unpacker, parts, place = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and place < len(data):
            parts.append(unpacker.decompress(data[place : place + _CHUNK]))
            place += _CHUNK
        return b"".join(parts), min(place, len(data)) - len(unpacker.unused_data), unpacker.eof
    except zlib.error:
        # A failed call returns nothing, so its chunk is fed again in ever smaller steps.
        unpacker = zlib.decompressobj(31)
        for start in range(at, place, _CHUNK):
            unpacker.decompress(data[start : start + _CHUNK])
    step = _CHUNK // 2
    while step:
        tried = unpacker.copy()
        try:
            parts.append(tried.decompress(data[place : place + step]))
            unpacker, place = tried, place + step
        except zlib.error:
            step //= 2
    return b"".join(parts), place, False


def _parse(data: memoryview, at: int, proven: bool) -> tuple[dict[str, object], int]:
    """The record that starts at ``at`` and where it ends; raises ValueError if a check fails.

    With ``proven``, a record without a digest of what it stores fails too.
    """
    found = _HEAD.match(data, at)
    if not found:
        raise ValueError("no header")
    body, lines = found.end(), found[1].decode("utf-8").split("\r\n")
    head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not {"warc-record-id", "warc-type", "warc-date"} <= head.keys():
        raise ValueError("incomplete header")
    end = body + int(head.get("content-length", "missing"))
    if end < body or data[end : end + len(_END)] != _END:
        raise ValueError("wrong length")
    http, _, payload = bytes(data[body:end]).partition(_END)
    digest = base64.b32decode(head.get("warc-payload-digest", "").removeprefix("sha1:"))
    kind, size = head.get("warc-type"), len(payload)
    if proven and (kind == "revisit" or not digest):
        raise ValueError("nothing proves the content")
    if kind == "revisit":
        size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1]) if b"ength" in http else 0
    elif digest and hashlib.sha1(payload).digest() != digest:
        raise ValueError("wrong payload digest")

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", head.get(name, ""))
        return int(found[1]) if found else None

    return {
        "page_id": page("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": kind,
        "refers_to": page("warc-refers-to"), "payload_bytes": size, "payload_digest": digest.hex(), "payload": payload,
    }, end + len(_END)


def _inside(content: bytes, whole: bool) -> Iterator[dict[str, object] | None]:
    """The records and gaps of a member's content; a damaged member ends in a gap."""
    record: dict[str, object] | None = {}
    for _, _, record in salvage(content, compressed=False, proven=not whole):
        yield record
    if not whole and record is not None:
        yield None


def salvage(
    data: bytes | memoryview, compressed: bool = True, proven: bool = False
) -> Iterator[tuple[int, int, dict[str, object] | None]]:
    """Start, end and content of every valid record in ``data``; None for gaps between them.

    Records and gaps within one gzip member all have the start and end of that member;
    a damaged one is taken to end where the next member or version line starts.
    Members are only looked for if ``compressed``.  With ``proven``, only records
    with a right payload digest are valid.
    """
    # One pattern for both marks finds the nearer one without reading on to the other.
    starts = re.compile(b"|".join(map(re.escape, (_MEMBER, _VERSION) if compressed else (_VERSION,))))
    view, at, gap = memoryview(data).cast("B"), 0, None

    def next_start(place: int) -> int:
        found = starts.search(view, place)
        return found.start() if found else len(view)

    while at < len(view):
        try:
            if compressed and view[at : at + len(_MEMBER)] == _MEMBER:
                content, end, whole = _inflate(view, at)
                inside = _inside(content, whole)
                # Gaps are never neighbours, so a valid record is among the first two, if any.
                first = list(islice(inside, 2))
                if first and not any(first):
                    raise ValueError("no valid record")
                records = chain(first, inside)
                if not whole:
                    end = next_start(at + 1)
            else:
                record, end = _parse(view, at, proven)
                records = [record]
        except (ValueError, TypeError):
            gap = at if gap is None else gap
            at = next_start(at + 1)
            continue
        if gap is not None:
            yield gap, at, None
            gap = None
        for record in records:
            yield at, end, record
        at = end
    if gap is not None:
        yield gap, len(view), None


_FIELDS = {
    "file": pa.string(), "start": pa.int64(), "end": pa.int64(), "gap": pa.bool_(), "page_id": pa.int64(),
    "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(),
    "payload_digest": pa.string(), "payload": pa.binary(),
}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records and gaps of the WARC files in ``path``, compressed or not.

    ``file``, ``start`` and ``end`` give the bytes of a row, or of the gzip member it is in.  Rows with ``gap`` are
    quarantined bytes without a valid record; the others have page_id, url,
    ``record_type``, ``refers_to``, the size and SHA-1 of the full payload, and the
    stored ``payload`` unless ``payloads`` is off.  Each file is read by one task and
    must be smaller than 2 GB.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for start, end, record in salvage(memoryview(content.as_buffer())):
                    row = {"file": file, "start": start, "end": end, "gap": record is None, **(record or {})}
                    rows.append(row if payloads else {**row, "payload": None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        run,
        "file string, start long, end long, gap boolean, page_id long, url string, record_type string, "
        "refers_to long, payload_bytes long, payload_digest string, payload binary",
    )
