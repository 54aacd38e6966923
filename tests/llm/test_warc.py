"""WARC archives: round trips, shared payloads and damaged files."""

import base64
import glob
import gzip
import hashlib
import random

from quarry.llm import warc

BIG = "<p>é\r\n\r\nWARC/1.1\r\n" * 100


def archive(texts, pack=True):
    records = [warc.record(i, f"http://a.example/{i}", t.encode(), hashlib.sha1(t.encode()).hexdigest(), None) for i, t in enumerate(texts)]
    return [warc.member(r) if pack else r for r in records]


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/\r\nX: y", BIG), (2, None, BIG), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (7, "u", BIG), (6, "u", ""), (8, "u", BIG + "x" * (17 << 20))]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_warc(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == len(rows) and all(r.skipped_bytes is None for r in got.values())
    for i, _, text in rows:
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 7) if i in (1, 2) else ("response", None))
        assert got[i].payload == (None if i in (1, 2) else payload)
    warc.write_warc(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def check_salvage(parts, damaged, lost):
    data = b"".join(damaged)
    found = list(warc.salvage(data))
    gaps = [(r["position"], r["skipped_bytes"]) for r in found if "skipped_bytes" in r]
    assert [r["page_id"] for r in found if "page_id" in r] == [i for i in range(len(parts)) if i not in lost]
    start = sum(map(len, damaged[: min(lost)]))
    assert gaps == [(start, sum(len(damaged[i]) for i in lost))]


def test_salvage_after_damage():
    # Deliberately corrupted archives: flipped, missing and foreign bytes.
    for pack in (True, False):
        parts = archive(["first text " * 30, "second text " * 30, "third text " * 30, "fourth"], pack)
        flipped = bytearray(parts[1])
        flipped[len(flipped) // 2] ^= 0xFF
        check_salvage(parts, [parts[0], bytes(flipped), *parts[2:]], [1])
        check_salvage(parts, [parts[0], parts[1][:-40], *parts[2:]], [1])
        check_salvage(parts, [*parts[:3], parts[3][:-9]], [3])
        check_salvage(parts, [b"\0" * 50, *parts[1:]], [0])
    assert list(warc.salvage(b"")) == []


def test_archives_of_other_writers():
    # Made-up pages with the digests that crawlers write, one gzip member for all.
    text = b"some text"
    sha1 = hashlib.sha1(text)
    digests = [base64.b32encode(sha1.digest()).decode(), sha1.hexdigest().upper(), "sha256:" + hashlib.sha256(text).hexdigest()]
    records = [warc.record(i, "u", text, d, None).replace(b"sha1:sha256", b"sha256") for i, d in enumerate(digests)]
    wrong = warc.record(9, "u", text, base64.b32encode(b"x" * 20).decode(), None)
    for data in (b"".join(records), warc.member(b"".join(records)), b"".join(map(warc.member, records))):
        assert [(r.get("page_id"), r.get("payload")) for r in warc.salvage(data)] == [(i, text) for i in range(3)]
    found = list(warc.salvage(warc.member(records[0] + wrong + records[1])))
    assert [r.get("page_id") for r in found] == [0, None, 1] and found[1]["skipped_bytes"] == len(wrong)


def test_files_are_ordinary_gzip(spark, tmp_path):
    import gzip

    warc.write_warc(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    (file,) = [f for f in glob.glob(f"{tmp_path}/w/part-*") if open(f, "rb").read(1)]
    assert gzip.open(file).read().endswith(b"\r\n\r\ntext\r\n\r\n")


def test_damaged_archives_of_one_member():
    # 100 made-up records packed as one gzip member, then cut or changed on purpose.
    texts = [random.Random(i).randbytes(300).hex().encode() for i in range(100)]
    whole = gzip.compress(b"".join(warc.record(i, None, t, hashlib.sha1(t).hexdigest(), None) for i, t in enumerate(texts)))
    read = lambda data: ([r["page_id"] for r in warc.salvage(data) if "skipped_bytes" not in r], [r for r in warc.salvage(data) if "skipped_bytes" in r])
    assert read(whole) == (list(range(100)), [])
    found, gaps = read(whole[:-20])
    assert found == list(range(len(found))) and len(found) >= 99 and gaps
    found, gaps = read(whole[:-8] + bytes(4) + whole[-4:])
    assert found == list(range(100)) and gaps
    found, gaps = read(whole[:-20] + whole)
    assert found[-100:] == list(range(100)) and len(found) >= 199 and gaps
