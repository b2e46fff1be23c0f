"""Converting legacy ARC archives to WARC, and reading WARC back.

An ARC file begins with a version block that names the fields of all header
lines after it; each record is one such line and as many bytes as its last
field declares.  The converter reads both versions and writes for each record
an equivalent WARC record: type, identifier, date in ISO form, and the SHA-1
digest of its payload.  A payload that an earlier record holds becomes a
revisit record, which keeps the HTTP headers and points to that record.

WARC files are written by Spark's text writer, whose line separator is the
two line ends that close a WARC record.  So they reach any storage that Spark
writes to, and a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

_END = b"\r\n"
#: Digits of an ARC date: year, month, day, hour, minute, second.
_DATE = re.compile(r"(\d{4})(\d\d)(\d\d)(\d\d)?(\d\d)?(\d\d)?")
_RECORDS = "key long, record_id string, kind string, head string, http binary, payload binary, digest string, size long"


def read_arc(content: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(header fields, offset, block) of each record of an ARC file, plain or gzip.

    Field names are those of the file's version block, in lower case.  A block
    shorter than declared, at the end of a cut file, is given as it is.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    names: list[str] = []
    at = 0
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        line_end = content.find(b"\n", at)
        line_end = len(content) if line_end < 0 else line_end
        values = content[at:line_end].decode("utf-8", "replace").strip().split(" ")
        if not values[-1].isdigit():
            raise ValueError(f"no length in the ARC header line at byte {at}")
        block = content[line_end + 1 : line_end + 1 + int(values[-1])]
        if names:
            yield dict(zip(names, values)), at, block
        else:
            version, fields = block.decode("utf-8", "replace").split("\n")[:2]
            names = fields.lower().split()
            if version.split(" ")[0] not in ("1", "2") or names[-1:] != ["archive-length"]:
                raise ValueError(f"unknown ARC version block: {version!r}")
        at = line_end + 1 + int(values[-1])


def iso_date(digits: str) -> str:
    """An ARC date as WARC writes it; what it lacks is zero, and without a date it is 1970."""
    found = _DATE.match(digits)
    year, month, day, *time = found.groups("00") if found else ("1970", "01", "01", "00", "00", "00")
    return f"{year}-{month}-{day}T{':'.join(time)}Z"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(block: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", block)
    return found[1].decode("utf-8", "replace").strip() if found else None


def _convert(key_header: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for fields, offset, block in read_arc(content.as_py() or b""):
                    http, gap, payload = block.partition(_END + _END) if block.startswith(b"HTTP/") else (b"", b"", block)
                    declared = int(fields["archive-length"])
                    head = [
                        f"WARC-Target-URI: {fields['url']}",
                        f"WARC-Date: {iso_date(fields.get('archive-date', ''))}",
                        f"WARC-IP-Address: {fields.get('ip-address', '0.0.0.0')}",
                    ]
                    if len(block) < declared:
                        head.append("WARC-Truncated: length")
                    key = _header(http, key_header) if http else None
                    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>"
                    kind = "response" if http else "resource"
                    content_type = "application/http; msgtype=response" if http else fields.get("content-type", "application/octet-stream")
                    head.append(f"Content-Type: {content_type}")
                    rows.append(
                        (int(key) if key else None, name, kind, "\r\n".join(head), http + gap, payload, sha1_base32(payload), len(payload))
                    )
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string(), pa.int64()]
                    names = [field.split()[0] for field in _RECORDS.split(", ")]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def write_warc(archives: DataFrame, path: str, key_header: str = "X-Record-Key", min_bytes: int = 0, file_records: int = 5000) -> None:
    """Convert ``archives`` (path, content: one ARC file a row) to gzip WARC files under ``path``.

    Of responses with equal payloads of at least ``min_bytes`` bytes, the one
    with the smallest number in its HTTP header ``key_header`` stays a response
    (those without a number last); the others become revisits of it.  A file
    holds up to ``file_records`` records, since readers take each one whole.  An
    empty table gives no records; a repeated record is one of its own.
    """
    records = stored(archives.select("path", "content").mapInArrow(_convert(key_header), _RECORDS), "arc-records")
    able = records.where((F.col("kind") == "response") & (F.col("size") >= min_bytes))
    order = F.struct(F.col("key").isNull().alias("no_key"), "key", "record_id")
    firsts = able.groupBy("digest", "size").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = stored(firsts.select(F.col("digest").alias("same"), F.col("first.record_id").alias("original")), "repeated-payloads")
    joined = records.join(firsts, (F.col("digest") == F.col("same")) & (F.col("kind") == "response"), "left")
    revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False)) & (F.col("size") >= min_bytes)
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.col("kind"))),
        F.concat(F.lit("WARC-Record-ID: "), F.col("record_id")),
        F.col("head"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), F.col("original"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), block).cast("string").alias("value")
    joined.select(record).write.option("lineSep", "\r\n\r\n").options(compression="gzip", maxRecordsPerFile=file_records).text(path)


def _parse_warc(key_header: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, at, rows = gzip.decompress(content.as_py()), 0, []
                while at < len(data):
                    body = data.index(_END + _END, at) + 4
                    head = data[at:body]
                    length = int(_header(head, "Content-Length"))
                    block = data[body : body + length]
                    http, _, payload = block.partition(_END + _END) if block.startswith(b"HTTP/") else (b"", b"", block)
                    kind, key = _header(head, "WARC-Type"), _header(http, key_header)
                    digest = (_header(head, "WARC-Payload-Digest") or "").removeprefix("sha1:")
                    size = len(payload)
                    if kind == "revisit":
                        size = int(_header(http, "Content-Length") or 0)
                    elif sha1_base32(payload) != digest:
                        raise ValueError(f"payload of {_header(head, 'WARC-Record-ID')} does not match its digest")
                    rows.append(
                        (int(key) if key else None, _header(head, "WARC-Record-ID"), kind, digest, size, _header(head, "WARC-Refers-To"))
                    )
                    at = body + length + 4
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
                    names = ["key", "record_id", "record_type", "payload_digest", "payload_bytes", "original"]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def read_warc(spark: SparkSession, path: str, key_header: str = "X-Record-Key") -> DataFrame:
    """One row per record of the WARC files under ``path``.

    Columns: key, payload_bytes, payload_digest, record_type and refers_to, the
    key of the record that a revisit points to.  Each payload is checked
    against its digest; a revisit has the size that its HTTP headers declare.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "key long, record_id string, record_type string, payload_digest string, payload_bytes long, original string"
    records = stored(files.mapInArrow(_parse_warc(key_header), schema), "warc-records")
    originals = records.join(records.select(F.col("original").alias("record_id")).distinct(), "record_id", "left_semi")
    originals = originals.groupBy(F.col("record_id").alias("original")).agg(F.min("key").alias("refers_to"))
    return records.join(originals, "original", "left").select(
        "key", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
