from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from ledgerlake.llm.web_archives import iso_date, read_arc, read_warc, write_warc

ABOUT = {
    1: b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}


def arc(version: int, records: list[tuple]) -> bytes:
    """A made-up ARC file of (url, key, payload) records."""
    middle = {1: b"", 2: b"200 - - 0 f.arc "}[version]
    line = lambda url, size: url + b" 192.0.2.7 20010203040506 text/html " + middle + str(size).encode() + b"\n"
    out = line(b"filedesc://f.arc", len(ABOUT[version])) + ABOUT[version] + b"\n"
    for url, key, payload in records:
        name = b"X-Record-Key: %d\r\n" % key if key is not None else b""
        block = b"HTTP/1.0 200 OK\r\n" + name + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
        out += line(url, len(block)) + block + b"\n"
    return out


RECORDS = [(b"http://a/1", 5, b"same\r\n\r\n"), (b"http://a/2", 3, b"same\r\n\r\n"), (b"http://a/3", 9, b""), (b"http://a/4", 7, b"")]


@pytest.mark.parametrize("version", [1, 2])
def test_both_versions_are_read_plain_and_compressed(version):
    content = arc(version, RECORDS)
    for data in (content, gzip.compress(content)):
        found = list(read_arc(data))
        assert [f[0]["url"] for f in found] == ["http://a/1", "http://a/2", "http://a/3", "http://a/4"]
        assert found[0][2].endswith(b"\r\n\r\nsame\r\n\r\n")


def test_dates():
    assert iso_date("20010203040506") == "2001-02-03T04:05:06Z"
    assert iso_date("20010203") == "2001-02-03T00:00:00Z" and iso_date("-") == "1970-01-01T00:00:00Z"


def test_round_trip(spark, table, out_dir):
    more = [(b"http://b/1", 1, bytes(range(256)) * 900), (b"http://b/2", None, b"same\r\n\r\n"), (b"http://b/3", 2, b"x")]
    files = table([("one", bytearray(arc(1, RECORDS)), 1), ("two", bytearray(arc(2, more)), 2), ("none", None, 3)], "path string, content binary, size int")
    write_warc(files, f"{out_dir}/warc")
    found = read_warc(spark, f"{out_dir}/warc").collect()
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {r.key: (r.payload_digest, r.payload_bytes) for r in found} == {
        key: (digest(payload), len(payload)) for _, key, payload in RECORDS + more
    }
    assert {r.key: (r.record_type, r.refers_to) for r in found} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 7), 7: ("response", None), 1: ("response", None),
        None: ("revisit", 3), 2: ("response", None),
    }
    lines = gzip.decompress(b"".join(path.read_bytes() for path in sorted(Path(f"{out_dir}/warc").glob("*.gz"))))
    assert lines.count(b"WARC/1.0\r\n") == 7 and b"WARC-Date: 2001-02-03T04:05:06Z\r\n" in lines


def test_short_payloads_stay_responses_where_asked(spark, table, out_dir):
    write_warc(table([("one", bytearray(arc(1, RECORDS)))], "path string, content binary"), f"{out_dir}/warc", min_bytes=5)
    found = read_warc(spark, f"{out_dir}/warc").collect()
    assert sorted(r.key for r in found if r.record_type == "revisit") == [5]


def test_small_files_empty_tables_and_repeated_archives(spark, table, out_dir):
    schema = "path string, content binary"
    write_warc(table([("one", bytearray(arc(1, RECORDS)))] * 2, schema), f"{out_dir}/warc", file_records=3)
    files = sorted(Path(f"{out_dir}/warc").glob("*.gz"))
    assert all(gzip.decompress(f.read_bytes()).count(b"WARC/1.0\r\n") <= 3 for f in files)
    assert len(read_warc(spark, f"{out_dir}/warc").collect()) == 8
    write_warc(table([], schema), f"{out_dir}/none")
    assert read_warc(spark, f"{out_dir}/none").collect() == []
