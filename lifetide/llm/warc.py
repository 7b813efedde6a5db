"""WARC archives as a Spark data source.

    warc.register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Every record is a gzip member of its own whose header tells its compressed length, so
a reader inflates the record's header lines first and jumps over the rest if the
filters reject the record or if the schema asked for has no payload. Archives by
other writers, without such lengths, are inflated in passing.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from lifetide.runtime import new_run_dir
from lifetide.sources.tables import read_table

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Columns that a filter is tested on before the payload is inflated, and their header lines.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTING = "_archives"
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20


def located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


# Writing


def gzip_member(data: bytes, level: int) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and full length,
    as WARC suggests for skipping records."""
    squeeze = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    length = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, length & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record_bytes(r: dict, date: str) -> bytes:
    """One record; a revisit carries the HTTP header of its payload only."""
    payload = (r["payload"] or b"") if r["record_type"] != "revisit" else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r['payload_bytes'] or 0}\r\n\r\n"
    safe = lambda text: quote(text, safe=":/?#[]@!$&'()*+,;=%~")  # no line end may enter a header
    lines = [
        "WARC/1.1", f"WARC-Type: {r['record_type']}", f"WARC-Record-ID: <urn:record:{safe(r['record_id'])}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{r['payload_digest']}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if r["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {safe(r['target_uri'])}")
    if r["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <urn:record:{safe(r['refers_to'])}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http.encode() + payload + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, int]]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files under names of its own; they count once the job's
    listing names them, so files of lost or repeated tasks are never read."""

    def __init__(self, folder: str, options: dict, overwrite: bool):
        self.folder = folder.rstrip("/")
        self.file_bytes = int(options.get("filebytes", 256 << 20))
        self.level = int(options.get("level", 3))
        self.date = options.get("date", "1970-01-01T00:00:00Z")
        if overwrite:
            raise ValueError("archives are only added: use mode append and a new folder")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = located(self.folder)
        store.create_dir(folder, recursive=True)
        files: list[tuple[str, int]] = []
        out = None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                row = {c: batch.column(k)[i].as_py() for k, c in enumerate(batch.schema.names)}
                out.write(gzip_member(record_bytes(row, self.date), self.level))
                if out.tell() >= self.file_bytes:
                    files.append((name, out.tell()))
                    out = out.close()
        if out is not None:
            files.append((name, out.tell()))
            out.close()
        return Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = located(self.folder)
        store.create_dir(f"{folder}/{LISTING}", recursive=True)
        with store.open_output_stream(f"{folder}/{LISTING}/{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


# Reading


@dataclass
class Archive(InputPartition):
    path: str

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class Member:
    """One gzip member, inflated as far as it is asked for."""

    def __init__(self, file, start: int):
        self.file, self.start = file, start
        file.seek(start)
        head = file.read(24)
        known = head[3:4] == b"\x04" and head[12:14] == b"sl"
        self.length = struct.unpack("<I", head[16:20])[0] if known else None
        self.inflate = zlib.decompressobj(31)
        self.text, self.left = b"", head

    def more(self, most: int = 0) -> bool:
        """Inflates some more, at most ``most`` bytes if given."""
        if self.inflate.eof:
            return False
        data = self.left or self.file.read(READ_BYTES if self.length is None or not most else 4096)
        if not data:
            raise ValueError("an archive ends within a record")
        self.text += self.inflate.decompress(data, most)
        self.left = self.inflate.unconsumed_tail
        return True

    def header(self) -> tuple[dict[str, str], int]:
        while (end := self.text.find(b"\r\n\r\n")) < 0:
            if not self.more(4096):
                raise ValueError("a record has no header")
        lines = self.text[:end].decode("utf-8", "replace").split("\r\n")[1:]
        return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end + 4

    def block(self, start: int, length: int) -> bytes:
        if self.length is not None and not self.inflate.eof:
            rest = max(0, self.start + self.length - self.file.tell())  # a short record is read already
            self.text += self.inflate.decompress(self.left + self.file.read(rest))
            self.left = b""
        parts, size = [self.text], len(self.text)
        while size < start + length:
            self.text = b""
            if not self.more():
                break
            parts.append(self.text)
            size += len(self.text)
        self.text = b"".join(parts)
        return self.text[start : start + length]

    def end(self) -> int:
        """Where the next member starts."""
        if self.length is not None:
            return self.start + self.length
        while self.more():
            self.text = b""
        return self.file.tell() - len(self.inflate.unused_data)


def plain(name: str, value: str | None) -> str | None:
    """A header's value as its column has it."""
    if value is None:
        return None
    return re.sub(r"^<(urn:record:)?|>$|^sha256:", "", value)


def records(file, size: int, wanted: Callable[[dict], bool], payload: bool) -> Iterator[dict]:
    """The records of an archive that ``wanted`` accepts by their header columns."""
    at = 0
    while at < size:
        member = Member(file, at)
        header, start = member.header()
        row = {c: plain(c, header.get(h)) for c, h in HEADERS.items()}
        if wanted(row):
            http = header.get("content-type", "").startswith("application/http")
            length = int(header.get("content-length", 0))
            if payload:
                block = member.block(start, length)
            else:  # the HTTP header tells the payload's length
                while http and b"\r\n\r\n" not in member.text[start:] and len(member.text) < start + length and member.more(4096):
                    pass
                block = member.text[start : start + length]
            cut = block.find(b"\r\n\r\n") + 4 if http and b"\r\n\r\n" in block else 0
            told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", block[:cut])
            row["payload_bytes"] = int(told[1]) if told else length - cut
            row["payload"] = block[cut:] if payload and row["record_type"] != "revisit" else None
            yield row
        at = member.end()


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder.rstrip("/"), schema
        self.allowed: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.allowed.append((f.attribute[0], tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        """One for each archive that a finished write listed, or that lies in a folder without listings."""
        store, folder = located(self.folder)
        listings = [x for x in store.get_file_info(fs.FileSelector(f"{folder}/{LISTING}", allow_not_found=True)) if x.is_file]
        if listings:
            return [Archive(f"{folder}/{name}") for x in listings for name, _ in json.loads(store.open_input_stream(x.path).read())]
        return [Archive(x.path) for x in store.get_file_info(fs.FileSelector(folder)) if x.path.endswith(".warc.gz")]

    def read(self, part: Archive | None) -> Iterator[pa.RecordBatch]:
        if part is None:
            return
        types = pa.schema([(f.name, {"long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.string())) for f in self.schema])
        wanted = lambda row: all(row[c] in values for c, values in self.allowed)
        store, _ = located(self.folder)
        size = store.get_file_info(part.path).size
        rows, held = [], 0
        with store.open_input_file(part.path) as file:
            for row in records(file, size, wanted, "payload" in types.names):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=types)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=types)


class WarcSource(DataSource):
    """Options for writing: ``filebytes`` (256 MB) starts a new file, ``level`` (3) of
    compression, ``date`` of the records. A schema without payload skips payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], {k.lower(): v for k, v in self.options.items()}, overwrite)


def register(spark: SparkSession) -> None:
    """Makes the format known to a session and lets its filters reach the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def as_records(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100) -> DataFrame:
    """Pages as records with the columns of SCHEMA.

    Of pages with equal payloads of at least ``least_bytes`` the one with the smallest
    id is a response and the others are revisits that refer to it. A null payload is
    empty. Rows with a null id become responses without one to refer to. An id may repeat:
    each row is judged by its own payload.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    named = pages.select(F.col(id).alias("id"), F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("size"))
    long = named.where((F.col("size") >= least_bytes) & F.col("id").isNotNull())
    first = long.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    again = long.join(first.drop("last"), "digest").where("id > first").select("id", "digest", "first").distinct()
    return (
        pages.select(F.col(id).alias("id"), F.col(url).alias("url"), text.alias("text"), F.sha2(text, 256).alias("digest"))
        .join(again, ["id", "digest"], "left")
        .select(
            F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"),
            F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
            F.col("url").alias("target_uri"), F.col("first").cast("string").alias("refers_to"),
            F.col("digest").alias("payload_digest"), F.octet_length("text").cast("long").alias("payload_bytes"),
            F.when(F.col("first").isNull(), F.col("text").cast("binary")).alias("payload"),
        )
    )


def archived_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the pages as archives into ``out`` and reads their records back.

    Length and digest of responses are taken from the payload that was read, those of
    revisits from their headers. out: a new folder; by default one in the work folder.
    """
    register(spark)
    out = out or new_run_dir(spark, "archives")
    as_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(out)
    back = spark.read.format("warc").load(out)
    payload = F.col("payload")
    return back.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "payload_digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )
