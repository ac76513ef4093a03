"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one partition for each archive file.
Conditions on ``record_type`` and other header columns are pushed down: the
reader parses a record's headers first and skips the rest of the record unless
its payload is wanted.  Archives written here say in each gzip member how long
it is (the ``sl`` extra field of the WARC guidelines), so skipped payloads are
not even read; members without that field are decompressed to their end.

``df.write.format("warc")`` writes records with these columns; archives start a
new file at ``max_bytes``.  Paths may be on any store that pyarrow opens.
"""

from __future__ import annotations

import base64
import io
import json
import re
import struct
import time
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from shelfrank.llm.common import read_table
from shelfrank.llm.token_planes import open_store
from shelfrank.session import new_run_dir

SCHEMA = (
    "record_type string, page_id bigint, refers_to bigint, url string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_written.json"
CONTROL = re.compile(r"[\x00-\x20\x7f]")
HEAD_BYTES = 4096


def record(page_id, url: str | None, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One response record, or a revisit without its payload if ``refers_to`` is given."""
    kept = b"" if refers_to is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url))
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(kept)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + kept + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 3) -> bytes:
    """A gzip member whose extra field ``sl`` holds its own length and that of the data."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    extra = b"sl" + struct.pack("<HII", 8, (len(body) + 24) & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(fields: dict[str, str], name: str) -> int | None:
    found = re.search(rf"{RECORD_ID}(-?\d+)", fields.get(name, ""))
    return int(found[1]) if found else None


def read_records(file, wants, payloads: bool) -> Iterator[dict]:
    """The records of one archive that ``wants`` accepts by their header columns."""
    while head := file.read(12):
        if head[:4] == b"\x1f\x8b\x08\x04":
            extra = file.read(struct.unpack("<H", head[10:])[0])
            left = struct.unpack("<I", extra[4:8])[0] - 12 - len(extra) if extra[:2] == b"sl" else None
            inflate = zlib.decompressobj(-15)
        else:  # a member without extra fields, as other tools write it
            extra, left, inflate = b"", None, zlib.decompressobj(31)
        at, data, raw = file.tell(), b"", b"" if extra else head

        def more(size: int) -> bool:
            nonlocal data, raw, left
            if inflate.eof:
                return False
            if not raw:
                raw = file.read(size if left is None else min(size, left))
                left = None if left is None else left - len(raw)
            if not raw:
                raise ValueError("the archive is cut short")
            data += inflate.decompress(raw)
            raw = b""
            return True

        while b"\r\n\r\n" not in data and more(HEAD_BYTES):
            pass
        warc, _, _ = data.partition(b"\r\n\r\n")
        fields = _fields(warc)
        begin = len(warc) + 4
        http: dict[str, str] = {}
        if fields.get("content-type", "").startswith("application/http"):
            while data.find(b"\r\n\r\n", begin) < 0 and more(HEAD_BYTES):
                pass
            cut = data.find(b"\r\n\r\n", begin)
            if cut >= 0:
                http, begin = _fields(data[begin:cut]), cut + 4
        end = len(warc) + 4 + int(fields.get("content-length", 0))
        row = {
            "record_type": fields.get("warc-type"),
            "page_id": _page(fields, "warc-record-id"),
            "refers_to": _page(fields, "warc-refers-to"),
            "url": fields.get("warc-target-uri"),
            "payload_bytes": int(http.get("content-length", end - begin)),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        }
        good = wants(row)
        if left is None or (good and payloads):
            while more(1 << 20):
                pass
        if left is None:  # go back to where this member ended
            rest = len(inflate.unused_data) - (8 if extra else 0)
            file.seek(file.tell() - rest)
        else:
            file.seek(at + struct.unpack("<I", extra[4:8])[0] - 12 - len(extra))
        if good:
            yield row | ({"payload": data[begin:end]} if payloads else {})


@dataclass
class ArchiveFile(InputPartition):
    path: str

    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.equal = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality conditions on header columns; Spark applies the others."""
        for f in filters:
            name = ".".join(f.attribute) if isinstance(f, (EqualTo, In)) else "payload"
            if name == "payload":
                yield f
            else:
                self.equal.append((name, {f.value} if isinstance(f, EqualTo) else set(f.value)))

    def partitions(self) -> list[ArchiveFile]:
        store, folder = open_store(self.path)
        listed = f"{folder}/{MANIFEST}"
        if store.get_file_info(listed).type == fs.FileType.File:
            with store.open_input_stream(listed) as manifest:
                names = json.loads(manifest.read())
        else:
            names = [f.base_name for f in store.get_file_info(fs.FileSelector(folder)) if f.base_name.endswith(".warc.gz")]
        return [ArchiveFile(f"{self.path}/{name}") for name in sorted(names)]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        if partition is None:  # Spark reads a folder without archives this way
            return

        target = to_arrow_schema(self.schema)
        store, name = open_store(partition.path)
        wants = lambda row: all(row[k] is not None and row[k] in values for k, values in self.equal)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(name), 1 << 18) as file:
            for row in read_records(file, wants, "payload" in target.names):
                rows.append(row)
                size += 500 + len(row.get("payload", b""))
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, schema=target)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=target)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write files under names of their own; only those of the manifest count."""

    def __init__(self, path: str, max_bytes: int):
        self.path, self.max_bytes = path, max_bytes
        self.date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_store(self.path)
        names, out, size = [], None, 0
        try:
            for batch in iterator:
                for r in batch.to_pylist():
                    if out is None or size > self.max_bytes:
                        if out:
                            out.close()
                        names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                        out, size = store.open_output_stream(f"{folder}/{names[-1]}", compression=None, buffer_size=1 << 20), 0
                        info = f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Date: {self.date}\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
                        out.write(gzip_member(info.encode()))
                    member = gzip_member(record(
                        r["page_id"], r["url"], r["payload"] or b"", r["payload_bytes"], r["payload_digest"], r["refers_to"], self.date,
                    ))
                    out.write(member)
                    size += len(member)
        finally:
            if out:
                out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_store(self.path)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as manifest:
            manifest.write(json.dumps([n for m in messages if m for n in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = open_store(self.path)
        for name in [n for m in messages if m for n in m.names]:
            store.delete_file(f"{folder}/{name}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("max_bytes", 256 << 20)))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let conditions reach its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def archive_records(pages: DataFrame) -> DataFrame:
    """The records of ``pages (page_id, url, html)``; equal payloads are stored once.

    The smallest page_id of equal payloads keeps the payload, the others become
    revisits of it.  A null html is an empty payload; pages with a null id are
    always responses.  Only ids and digests are compared, so payloads are
    moved at most once.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    known = pages.select("page_id", F.sha1(html).alias("_sha1")).where(F.col("page_id").isNotNull())
    firsts = known.groupBy("_sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    revisits = (
        known.join(firsts.where("_n > 1").drop("_n"), "_sha1").where("page_id <> refers_to")
        .select("page_id", "_sha1", "refers_to").distinct()
    )
    # Base32 of the digest, five bits to a letter, from its bits in groups.
    bits = F.concat(*[F.lpad(F.conv(F.substring("_sha1", 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)])
    # A page may have been fetched more than once under one id, with other contents.
    return pages.withColumn("_sha1", F.sha1(html)).join(revisits, ["page_id", "_sha1"], "left").select(
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("page_id").cast("long"), F.col("refers_to").cast("long"), F.col("url").cast("string"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        "_sha1", F.when(F.col("refers_to").isNull(), html).alias("payload"),
    ).withColumn("payload_digest", F.translate(F.upper(bits), BASE32_DIGITS, BASE32_LETTERS)).select(
        [c.split()[0] for c in SCHEMA.split(", ")]
    )


# conv() writes the digits 0-9A-V; RFC 4648 writes A-Z2-7.
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what their headers say."""
    register(spark)
    path = new_run_dir(spark, "warc")
    archive_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    headers = SCHEMA.removesuffix(", payload binary")
    return (
        spark.read.format("warc").schema(headers).load(path)
        .where(F.col("record_type").isin("response", "revisit"))
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
