"""Write web pages as WARC records in ZIP packages and read them back without unpacking.

A package holds its WARC file and an index as stored (uncompressed) members, and every record in the WARC
file is compressed on its own.  So a reader needs the package's directory, the index, and then only the byte
ranges of the records it wants.  A page whose content equals an earlier page's is stored as a revisit, which
refers to that page instead of repeating it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import Workspace

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.tsv"
#: A task starts a new package at this size, and one read covers about so many bytes of records.
PACKAGE_BYTES, READ_BYTES = 512 << 20, 4 << 20
#: Bytes of compressed records that one task reads, range after range.
TASK_BYTES = 64 << 20
#: Records are unpacked from steps of this size, since what a step holds beyond its record is copied.
_STEP = 16 << 10
#: Shorter payloads are stored again: a reference would not be smaller.
LEAST_REVISIT = 100


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri if ":/" in uri else f"file://{uri}"))


def _record(page: str | None, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """One compressed WARC record.  A revisit keeps the HTTP header, with the payload's length, alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if first is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(content)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url))
    if first is not None:
        fields += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + content + b"\r\n\r\n", compresslevel=5, mtime=0)


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Write a WARC record for every row into packages below ``folder``; returns ``(path, records)``.

    ``folder`` must be a place that all executors can write to.  Of the rows whose payload (the html in UTF-8,
    empty for null) is equal and at least 100 bytes long, those with the smallest id become responses and the
    others revisit it.  A row without an id revisits a response but is never referred to.

    Each attempt of a task writes packages of its own, and only those of the attempt that succeeded are in the
    returned table, so store it before reading: packages that it does not name are leftovers of lost tasks.
    """
    payload = F.coalesce(F.col(f"`{html_column}`"), F.lit(""))
    rows = pages.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    repeated = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    marked = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        "digest",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("first"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        records = (row for batch in batches for row in zip(*batch.columns))
        row = next(records, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            store.create_dir(root, recursive=True)
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    while row is not None and at < PACKAGE_BYTES:
                        page, url, text, digest, first = (value.as_py() for value in row)
                        record = _record(page, url, text.encode("utf-8", "surrogatepass"), digest, first, date)
                        warc.write(record)
                        index.append(f"{at}\t{len(record)}\n")
                        at += len(record)
                        row = next(records, None)
                package.writestr(INDEX_MEMBER, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return marked.mapInArrow(write, "path string, records long")


def _directory(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member of a ZIP package lies: name to offset and length.

    Reads the end record, the ZIP64 end record if there is one, and the central directory, whose sizes and
    offsets of all ones stand for values in the ZIP64 field.
    """

    def read(offset: int, length: int) -> bytes:
        source.seek(offset)
        return source.read(length)

    size = source.size()
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (record_at,) = struct.unpack_from("<Q", tail, end - 12)
        length, offset = struct.unpack_from("<QQ", read(record_at, 56), 40)
    directory, members, at = read(offset, length), {}, 0
    while directory[at : at + 4] == b"PK\x01\x02":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, unpacked, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                unpacked, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, header))
            extra = extra[4 + width :]
        if method == zipfile.ZIP_STORED:
            local = struct.unpack_from("<HH", read(header, 30), 26)
            members[name] = header + 30 + sum(local), packed
        at += 46 + name_len + extra_len + comment_len
    return members


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records, of about READ_BYTES each."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            store, name = _open(path)
            with store.open_input_file(name) as source:
                members = _directory(source)
                start, length = members[WARC_MEMBER]
                at, size = members.get(INDEX_MEMBER, (0, 0))
                source.seek(at)
                sizes = [int(line.split(b"\t")[1]) for line in source.read(size).splitlines()] or [length]
            starts, lengths = [], []
            for record in sizes:
                if not lengths or lengths[-1] >= READ_BYTES:
                    starts.append(start)
                    lengths.append(0)
                lengths[-1] += record
                start += record
            yield pa.RecordBatch.from_pydict({"path": [path] * len(starts), "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64())})


def _records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The WARC fields, HTTP fields and payload of each compressed record."""

    def fields(block: bytes) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])}

    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(data):
                raise ValueError("the last record is cut off")
            parts.append(member.decompress(data[at : at + _STEP]))
            at = min(at + _STEP, len(data))
        at -= len(member.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        warc = fields(head)
        http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
        yield warc, fields(http), payload


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the packages that ``packages`` names in its column ``path``.

    Returns ``page`` (the id as text, null if the page had none), ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for revisits) and, if asked for,
    ``payload`` (null for revisits).  A response whose payload does not match its stored digest stops the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = _open(path)
                with store.open_input_file(name) as source:
                    source.seek(start)
                    data = source.read(length)
                yield pa.RecordBatch.from_pylist([row(path, *record) for record in _records(data)], schema=shape)

    def row(path: str, warc: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
        page_of = lambda field: warc[field].removeprefix("<urn:page:").removesuffix(">") or None if field in warc else None
        digest, revisit = warc["warc-payload-digest"].removeprefix("sha256:"), warc["warc-type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{path}: the payload of {warc['warc-record-id']} does not match its digest")
        found = {
            "page": page_of("warc-record-id"),
            "url": warc.get("warc-target-uri"),
            "record_type": warc["warc-type"],
            "refers_to": page_of("warc-refers-to"),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": digest,
        }
        return found | {"payload": None if revisit else payload} if with_payload else found

    text = ("page", "url", "record_type", "refers_to")
    shape = pa.schema([*((n, pa.string()) for n in text), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    columns = ", ".join([*(f"{n} string" for n in text), "payload_bytes long", "payload_digest string"])
    if with_payload:
        shape, columns = shape.append(pa.field("payload", pa.binary())), f"{columns}, payload binary"
    spark = packages.sparkSession
    ranges = Workspace(spark, "ranges").store(packages.select("path").mapInArrow(_ranges, "path string, start long, length long"), "ranges")
    # The list is small however much it refers to, so adaptive execution would hand all of it to one task.
    tasks = reading_tasks(ranges.count(), spark.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, F.xxhash64("path", "start")).mapInArrow(read, columns)


def reading_tasks(ranges: int, cores: int) -> int:
    """How many tasks read so many byte ranges: one for each TASK_BYTES, but no fewer than keep all cores busy."""
    return max(1, min(ranges, cores), ranges * READ_BYTES // TASK_BYTES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    work = Workspace(spark, "archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    packages = work.store(write_archives(pages, work.path("packages")), "written")
    kind = pages.schema["page_id"].dataType
    return read_archives(packages, with_payload=False).select(
        F.col("page").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
