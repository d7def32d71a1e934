"""Convert old web archives (ARC files) to WARC files, and read WARC files.

An ARC record is one line of fields, which differ by version, and as many bytes as the line
says.  Its WARC record gets what the old format lacks: an identifier, a full timestamp, a type
and a digest of the payload.  Captures with one payload are written once.  The latest is kept
whole, and the others become ``revisit`` records that refer to it.

Archives are read twice: first for digests, which say what to keep, then to be written anew.
Only digests and references are shuffled, never the pages.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.session import cut_lineage, open_store, ship_package

#: Fields of a record's first line, by the version that the archive's own first record names.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
EARLIEST = b"19960101000000"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
COMPRESSION = 3


@contextmanager
def opened(path: str) -> Iterator[io.BufferedIOBase]:
    """The bytes of a file, unpacked if they are gzip members."""
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        packed = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        yield io.BufferedReader(gzip.GzipFile(fileobj=file) if packed else file, 1 << 20)


def read_arc(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, bytes], bytes]]:
    """(fields, content) of every record but the ones that describe the archive itself.

    Lines that are no record's first line are passed over, and a record that is cut off by the
    end of the file has what is left of it.
    """
    names = ARC_FIELDS[b"1"]
    while line := file.readline():
        if line.startswith(b"filedesc://"):
            length = line.split()[-1]
            about = file.read(int(length)) if length.isdigit() else b""
            names = ARC_FIELDS.get(about.split(b" ", 1)[0], names)
            continue
        # Addresses may hold spaces; the other fields can't.
        values = line.rstrip(b"\r\n").rsplit(b" ", len(names) - 1)
        fields = dict(zip(names, values))
        if len(values) == len(names) and fields["length"].isdigit() and fields["date"].isdigit():
            yield fields, file.read(int(fields["length"]))


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Headers, with the empty line that ends them, and payload; content that is no HTTP response is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(at, len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := content.find(gap)) >= 0]
    cut = sum(min(ends)) if ends else len(content)
    return content[:cut], content[cut:]


def warc_date(date: bytes) -> str:
    """Timestamp of a WARC record; parts that a short date lacks are the earliest possible."""
    d = (date[:14] + EARLIEST[len(date[:14]) :]).decode()
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def record_id(archive: str, number: int) -> str:
    """Identifier of an archive's n-th record, the same whenever it is converted."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}').urn}>"


def warc_record(archive: str, number: int, fields: dict[str, bytes], content: bytes, original: dict | None) -> bytes:
    """A compressed WARC record; ``original`` is the record (id, url, date) whose payload it repeats, if any."""
    headers, payload = split_http(content)
    kind = "revisit" if original else "response" if headers else "resource"
    lines = {
        "WARC-Type": kind, "WARC-Record-ID": record_id(archive, number), "WARC-Date": warc_date(fields["date"]), "WARC-Target-URI": fields["url"],
        "WARC-IP-Address": fields["ip"], "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response" if headers else fields["type"],
    }
    if original:
        lines |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": original["id"], "WARC-Refers-To-Target-URI": original["url"], "WARC-Refers-To-Date": original["date"]}
    elif len(content) < int(fields["length"]):
        lines["WARC-Truncated"] = "unspecified"
    block = headers if original else content
    lines["Content-Length"] = str(len(block))
    head = b"".join(name.encode() + b": " + (value if isinstance(value, bytes) else value.encode()) + b"\r\n" for name, value in lines.items())
    return zlib.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n", COMPRESSION, wbits=31)


def archive_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Paths of the archives in a folder and those below it, spread over as many tasks."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder).select("path")
    return found.repartition(max(1, found.count()), "path")


def convert_archives(spark: SparkSession, source: str, target: str, min_shared: int = 1000) -> DataFrame:
    """Write a WARC file into the new folder ``target`` for each ARC file in ``source``; returns (path, records).

    Captures with equal payloads of at least ``min_shared`` bytes refer to the latest of them,
    of equally late ones to the last by file and place.  Smaller payloads, and content other
    than HTTP responses, are always written whole.  A repeated task writes the same file again.
    """
    ship_package(spark)
    files = archive_files(spark, source, "*.{arc,arc.gz}")
    store, root = open_store(target)
    store.create_dir(root, recursive=True)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows = []
            with opened(path) as file:
                for number, (fields, content) in enumerate(read_arc(file)):
                    headers, payload = split_http(content)
                    if headers and len(payload) >= min_shared:
                        rows.append({"path": path, "number": number, "payload": hashlib.sha1(payload).digest(), "date": warc_date(fields["date"]), "url": fields["url"].decode("utf-8", "replace")})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    captures = cut_lineage(files.mapInArrow(digests, "path string, number bigint, payload binary, date string, url string"))
    latest = captures.groupBy("payload").agg(F.max(F.struct("date", "path", "number", "url")).alias("kept"), F.count(F.lit(1)).alias("captures")).where("captures > 1")
    repeats = captures.join(latest, "payload").where((F.col("path") != F.col("kept.path")) | (F.col("number") != F.col("kept.number")))
    # A row without a number stands for the file itself and comes before those of its repeated payloads.
    todo = files.select("path", F.lit(None).cast("bigint").alias("number"), F.lit(None).cast(latest.schema["kept"].dataType).alias("kept")).union(repeats.select("path", "number", "kept"))
    todo = todo.repartition(max(1, files.count()), "path").sortWithinPartitions("path", "number")

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(target)
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, own in groupby(rows, key=lambda row: row["path"]):
            next(own)
            repeat, number = next(own, None), -1
            name = f"{root}/{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}-{os.path.basename(path).partition('.arc')[0]}.warc.gz"
            unfinished = f"{name}.{uuid.uuid4().hex}"
            with opened(path) as file, store.open_output_stream(unfinished) as out:
                for number, (fields, content) in enumerate(read_arc(file)):
                    original = None
                    if repeat and repeat["number"] == number:
                        kept, repeat = repeat["kept"], next(own, None)
                        original = {"id": record_id(kept["path"], kept["number"]), "url": kept["url"], "date": kept["date"]}
                    out.write(warc_record(path, number, fields, content, original))
            store.move(unfinished, name)
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [number + 1]})

    return cut_lineage(todo.mapInArrow(converted, "path string, records bigint"))


def read_warc(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(named fields in lower case, block) of every record."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields.get("content-length", 0)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files in a folder: (id, type, url, date, digest, refers_to, headers, payload).

    ``digest`` is the SHA-1 of the full payload in lower-case hex.  The payload of a revisit is
    null; it is that of the record ``refers_to``.
    """
    ship_package(spark)
    schema = pa.schema([(name, pa.string()) for name in ("id", "type", "url", "date", "digest", "refers_to", "headers")] + [("payload", pa.binary())])
    names = {"id": "warc-record-id", "type": "warc-type", "url": "warc-target-uri", "date": "warc-date", "refers_to": "warc-refers-to"}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with opened(path) as file:
                for fields, block in read_warc(file):
                    headers, payload = split_http(block)
                    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
                    row = {name: fields.get(field) for name, field in names.items()}
                    row |= {"digest": base64.b32decode(digest).hex() if kind == "sha1" and len(digest) == 32 else None, "headers": headers.decode("utf-8", "replace")}
                    rows.append(row | {"payload": None if row["type"] == "revisit" else payload})
                    size += len(block)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    spark_schema = "id string, type string, url string, date string, digest string, refers_to string, headers string, payload binary"
    return archive_files(spark, folder, "*.{warc,warc.gz}").mapInArrow(records, spark_schema)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` without payloads, but with ``payload_bytes``, and for revisits ``original``, the named columns of the record they refer to.

    The size of a revisit's payload is that of the original.  Where a third of all records refer
    to one, adaptive execution splits them for the join, as each has one original at most.
    """
    sized = cut_lineage(records.withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).drop("payload"))
    originals = sized.where("type <> 'revisit'").select(F.col("id").alias("refers_to"), F.struct("payload_bytes", *columns).alias("original"))
    joined = sized.where("type = 'revisit'").join(originals, "refers_to", "left").withColumn("payload_bytes", F.col("original.payload_bytes"))
    return sized.where("type <> 'revisit'").unionByName(joined, allowMissingColumns=True)
