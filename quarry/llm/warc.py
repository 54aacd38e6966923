"""Write pages as WARC archives and read archives back, damaged ones included.

Archives are gzip files with one member per record, so that each record can
be found and unpacked on its own. Identical payloads are stored once: later
copies become `revisit` records that refer to the stored one. The reader
checks every record; where a check fails it looks for the next place where a
record starts, goes on from there, and reports the bytes it had to skip.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import text as T

# Payloads below this size are stored again each time; a reference saves nothing.
MIN_SHARED_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_START = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
# The reader unpacks so many bytes at a time, first and at most.
_FIRST_STEP, _STEP = 1 << 14, 1 << 20

_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
READ_SCHEMA = f"file string, position long, skipped_bytes long, {_RECORDS}"
_READ_TYPES = pa.schema([
    ("file", pa.string()), ("position", pa.int64()), ("skipped_bytes", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, uncompressed. The HTTP header carries the full
    payload's length also where the payload itself is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": None if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]+", " ", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(content: bytes) -> bytes:
    """A gzip member whose last byte is 0. It is the top byte of the length
    field, 0 below 16 MB; longer contents get an empty member after them."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    out = packer.compress(content) + packer.flush()
    return out if out[-1] == 0 else out + member(b"")


def _members(page_id: pa.Array, url: pa.Array, payload: pa.Array, digest: pa.Array, refers_to: pa.Array) -> pa.Array:
    rows = zip(*(x.to_pylist() for x in (page_id, url, digest, refers_to)), strict=True)
    made = (member(record(i, u, (p.as_py() or "").encode("utf-8", "replace"), d, r))[:-1] for (i, u, d, r), p in zip(rows, payload, strict=True))
    return pa.array(made, pa.binary())


def write_warc(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per row of `pages` into gzip archives under `path`.

    Of equal payloads of MIN_SHARED_BYTES or more, the one with the largest id
    is stored and the others revisit it. A NULL text is an empty payload; a
    NULL url or id is left out of the record. A repeated row revisits its
    stored twin only if the ids differ, else both are stored. No rows give an
    archive folder without records.

    Only digests and ids are compared to find copies, never payloads. The
    archives go through Spark's text sink, so they reach any store that Spark
    reaches, and a lost task's file is never half there. That sink ends each
    row with a separator: the zero byte with which each member ends.
    """
    html = T.text_or_empty(F.col(html_col))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = F.octet_length("html") >= MIN_SHARED_BYTES
    stored = T.saved(
        rows.where(shared).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when(shared & (F.col("stored_id") != F.col("page_id")), F.col("stored_id"))
    members = F.arrow_udf(_members, "binary")("page_id", "url", "html", "digest", refers_to)
    records = T.join_groups(rows, stored, ["digest"]).select(members.cast("string").alias("value"))
    records.write.option("lineSep", "\0").option("compression", "none").text(path)


def _head(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if ":" in line)}


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _differs(digest: str, payload: bytes) -> bool:
    """Whether a SHA-1 digest, in hex or Base32, is another than the payload's.
    Digests of other kinds aren't checked."""
    kind, _, value = digest.rpartition(":")
    made = hashlib.sha1(payload)
    known = {40: made.hexdigest(), 32: base64.b32encode(made.digest()).decode().lower()}
    return kind.lower() in ("", "sha1", "sha-1") and known.get(len(value), value.lower()) != value.lower()


def parse_record(raw: bytes, at: int = 0) -> tuple[dict | None, int]:
    """The record at `at` in `raw` and its length; None if a check fails:
    version line, header, content length, end marks and, for a full payload,
    its digest."""
    end = raw.find(b"\r\n\r\n", at)
    if not raw.startswith(VERSION, at) or end < 0:
        return None, 0
    head = _head(raw[at:end])
    if not re.fullmatch(r"\d+", head.get("content-length", "")):
        return None, 0
    start, stop = end + 4, end + 4 + int(head["content-length"])
    if raw[stop : stop + 4] != b"\r\n\r\n":
        return None, 0
    block, kind = raw[start:stop], head.get("warc-type")
    http, gap, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", block)
    if kind == "response" and not gap:
        payload = block
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind not in ("revisit", "request") and digest and _differs(digest, payload):
        return None, 0
    full = _head(http).get("content-length", "")
    size = int(full) if kind == "revisit" and full.isdecimal() else len(payload)
    row = {
        "page_id": _number(head.get("warc-record-id")), "url": head.get("warc-target-uri"), "record_type": kind,
        "refers_to": _number(head.get("warc-refers-to")), "payload_digest": digest, "payload_bytes": size,
        "payload": None if kind == "revisit" else payload,
    }
    return row, stop + 4 - at


def _unpack(data: bytes, start: int) -> tuple[bytes, int, bool]:
    """The content of the gzip member at `start`, where it ends, and whether it
    is whole. A member that is cut short or fails a check gives what comes
    before the fault; the fault is approached in ever smaller steps."""
    unpacker, out, at, step, faulty = zlib.decompressobj(31), [], start, _FIRST_STEP, False
    while not unpacker.eof and at < len(data):
        before = unpacker.copy()
        try:
            out.append(unpacker.decompress(data[at : at + step]))
        except zlib.error:
            if step == 1:
                break
            unpacker, step, faulty = before, max(1, step // 32), True
            continue
        at += step
        if not faulty:
            step = min(2 * step, _STEP)
    return b"".join(out), min(at, len(data)) - len(unpacker.unused_data), unpacker.eof


def _plain(data: bytes, faulty: bool = False, cut: bool = False) -> Iterator[dict]:
    """The records and gaps of an unpacked archive. In `faulty` data a header may
    be damaged too, so only records with a digest count. In data that was `cut`
    short, the record at its end is part of the damage."""
    at = good = 0
    while at < len(data):
        row, size = parse_record(data, at)
        if not row or (faulty and not row["payload_digest"]) or (cut and at + size == len(data)):
            at = data.find(VERSION, at + 1)
            at = len(data) if at < 0 else at
            continue
        if at > good:
            yield {"position": good, "skipped_bytes": at - good}
        yield row | {"position": at}
        at = good = at + size
    if at > good:
        yield {"position": good, "skipped_bytes": at - good}


def salvage(data: bytes) -> Iterator[dict]:
    """The records of one archive, gzip members or plain text, in order, each
    with its `position`; where bytes had to be skipped, a row that has only
    `position` and `skipped_bytes`. A member may hold any number of records.
    They have the member's position, and so have gaps between them, which
    count unpacked bytes. A damaged member gives the records before the damage."""
    if not (data[:2] == GZIP_START[:2] or (data.find(GZIP_START) >= 0 and data.find(VERSION) < 0)):
        yield from _plain(data)
        return
    at = good = 0
    while at < len(data):
        content, end, whole = _unpack(data, at) if data.startswith(GZIP_START, at) else (b"", at, False)
        rows = _plain(content, faulty=not whole and end < len(data), cut=not whole and end == len(data))
        first = next(rows, None)
        following = data.find(GZIP_START, at + 1)
        following = len(data) if following < 0 else following
        if (first is None and not whole) or (first and first["position"] == 0 and first.get("skipped_bytes") == len(content)):
            at = following
            continue
        if at > good:
            yield {"position": good, "skipped_bytes": at - good}
        if first:
            yield first | {"position": at}
        for row in rows:
            yield row | {"position": at}
        at, good = end if whole else following, end
    if at > good:
        yield {"position": good, "skipped_bytes": at - good}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under `path`: (file, position,
    skipped_bytes, page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload). Rows with `skipped_bytes` report damaged ranges
    and hold no record. A revisit has no payload of its own but the length and
    digest of the full one.

    Each file is read whole by one task, so archives should stay within a
    fraction of a task's memory; `write_warc` makes one file per partition.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for row in salvage(data.as_py()):
                    rows.append(row | {"file": file.as_py()})
                    size += len(row.get("payload") or b"")
                    if size > 4 * _STEP or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, _READ_TYPES)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _READ_TYPES)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(read, READ_SCHEMA)


def gaps(records: DataFrame) -> Column:
    """Condition for the rows of `read_warc` that report damaged ranges."""
    return records["skipped_bytes"].isNotNull()
