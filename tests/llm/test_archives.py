"""Conversion of old web archives: records against the captures they were written from.  All captures are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io

from pyspark.sql import functions as F

from tripwright.llm import archives

LONG, OTHER = b"<p>same page</p>" * 100, b"x" * 1000


def http(payload: bytes, gap: bytes = b"\r\n\r\n") -> bytes:
    return b"HTTP/1.1 200 OK" + gap[: len(gap) // 2] + b"Server: a" + gap + payload


#: (address, date, type, content) by file and version.
CAPTURES = {
    "a.arc.gz": (1, [(b"http://a.com/", b"20010203040506", b"text/html", http(LONG)), (b"http://a.com/with space", b"20020203040506", b"text/html", http(LONG)),
                     (b"dns:a.com", b"20010203040506", b"text/dns", OTHER), (b"http://a.com/short", b"20030101000000", b"text/html", http(b"short")), (b"http://a.com/empty", b"2003", b"text/html", http(b""))]),
    "below/a.arc": (2, [(b"http://b.com/", b"20020203040506", b"text/html", http(LONG, b"\n\n")), (b"http://b.com/short", b"20040101000000", b"text/html", http(b"short")),
                        (b"http://b.com/x", b"19990101000000", b"text/html", http(OTHER)), (b"http://b.com/raw", b"20040101000000", b"text/html", LONG)]),
    "none.arc.gz": (1, []),
}


def arc_file(version: int, captures: list[tuple]) -> bytes:
    about = b"%d 0 test\nfields\n\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s" % (len(about), about)
    more = b"200 - - 0 x.arc " if version == 2 else b""
    return out + b"".join(b"%s 1.2.3.4 %s %s %s%d\n%s\n" % (url, date, kind, more, len(content), content) for url, date, kind, content in captures)


def test_archives_are_converted(spark, tmp_path):
    (tmp_path / "arc/below").mkdir(parents=True)
    for name, (version, captures) in CAPTURES.items():
        data = arc_file(version, captures)
        (tmp_path / "arc" / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    written = archives.convert_archives(spark, f"file://{tmp_path}/arc", f"file://{tmp_path}/warc").collect()
    assert sorted(r["records"] for r in written) == [0, 4, 5]
    records = archives.read_archives(spark, f"file://{tmp_path}/warc")
    found = {r["url"]: r for r in archives.with_originals(records, "url").collect()}
    payloads = {r["url"]: r["payload"] for r in records.collect()}
    assert len(found) == 9 and len({r["id"] for r in found.values()}) == 9
    for url, date, kind, content in (c for _, captures in CAPTURES.values() for c in captures):
        own, (headers, payload) = found[url.decode()], archives.split_http(content)
        assert own["digest"] == hashlib.sha1(payload).hexdigest() and own["payload_bytes"] == len(payload) and own["headers"] == headers.decode()
        assert own["date"].startswith(date[:4].decode()) and len(own["date"]) == 20
        repeats = headers and payload == LONG and url != b"http://b.com/"
        assert own["type"] == ("revisit" if repeats else "response" if headers else "resource")
        assert (own["original"] and own["original"]["url"]) == ("http://b.com/" if repeats else None)
        assert payloads[url.decode()] == (None if repeats else payload)


def test_broken_archives_give_what_is_left():
    data = arc_file(1, [(b"http://a.com/", b"20010203040506", b"text/html", b"one"), (b"http://b.com/", b"20010203040506", b"text/html", b"two")])
    read = [(f["url"], content) for f, content in archives.read_arc(io.BytesIO(data.replace(b"\nhttp://b", b"\nno record\n\nhttp://b")[:-2]))]
    assert read == [(b"http://a.com/", b"one"), (b"http://b.com/", b"tw")]
    assert list(archives.read_arc(io.BytesIO(b""))) == [] and list(archives.read_warc(io.BytesIO(b"odd\n"))) == []


def test_no_archives_give_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert archives.convert_archives(spark, f"file://{tmp_path}/arc", f"file://{tmp_path}/warc").count() == 0
    assert archives.with_originals(archives.read_archives(spark, f"file://{tmp_path}/warc")).select(F.max("payload_bytes")).first()[0] is None
