"""WARC archives as a Spark data source, and pages written to them with equal payloads stored once.

`spark.read.format("web_archive").load(folder)` plans partitions from the files' sizes. Filters on the header columns
are checked as soon as a record's headers are read, so the payloads of other records are passed over: by a seek
in plain files, unread in compressed ones. The option `payloads` is `read` (the default), `check` (compared with
their digests, not returned) or `skip`. Payloads come as they were archived, without undoing transfer encodings.

Paths are those of a file system that pyarrow opens (mounted folders, S3, GCS, HDFS). Written files are moved into the
folder when all tasks are done; a repeated or lost task leaves nothing there. A cut-off record fails the read.

Pages: a null html is an empty payload, a null url leaves the header out, rows with equal id and payload are records of
the same kind, and a page without an id never is the one that others refer to. Other columns are not read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from aurum.session import work_folder
from aurum.sources.tables import read_table

PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30  # size from which a task starts the next file
SALTS = 32  # parts into which pages with one payload are dealt when they look for their original
SKIPPED_AT_ONCE = 1 << 20
SCHEMA = (
    "record_id string, record_type string, target_uri string, captured_at timestamp, refers_to string, "
    "content_type string, payload_digest string, payload_bytes long, payload_intact boolean, payload binary"
)
#: Columns that are header fields, by the names of the fields.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields, name = {}, None
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def pass_over(stream: BinaryIO, size: int, seeks: bool) -> None:
    if seeks:
        stream.seek(size, io.SEEK_CUR)
        return
    while size > 0 and (got := len(stream.read(min(size, SKIPPED_AT_ONCE)))):
        size -= got


def read_records(stream: BinaryIO, seeks: bool, wanted: Callable[[dict], bool], payloads: str) -> Iterator[tuple]:
    """The records of one archive whose header columns are wanted, in the order of SCHEMA."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        fields = read_fields(stream)
        row = {column: fields.get(field) for column, field in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        left = int(fields["content-length"])
        if not wanted(row):
            pass_over(stream, left, seeks)
            continue
        declared = None
        if (row["content_type"] or "").startswith("application/http"):
            head = b""
            while len(head) < left and (line := stream.readline(left - len(head))):
                head += line
                if not line.strip():
                    break
            left -= len(head)
            http = read_fields(io.BytesIO(head.partition(b"\n")[2]))
            row["content_type"] = http.get("content-type")
            declared = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        size, payload, intact = left, None, None
        if row["record_type"] == "revisit":
            size = declared
            pass_over(stream, left, seeks)
        elif payloads == "skip":
            pass_over(stream, left, seeks)
        else:
            payload = stream.read(left)
            if len(payload) < left:
                raise ValueError(f"record {row['record_id']} is cut off")
            kind, _, digest = (row["payload_digest"] or "").partition(":")
            if kind == "sha1":
                intact = digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        date = fields.get("warc-date")
        captured = dt.datetime.fromisoformat(date.replace("Z", "+00:00")) if date else None
        names = ("record_id", "record_type", "target_uri", captured, "refers_to", "content_type", "payload_digest")
        yield *(row[n] if isinstance(n, str) else n for n in names), size, intact, payload if payloads == "read" else None


@dataclass
class Files(InputPartition):
    paths: list[str]


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.payloads = options["path"], options.get("payloads", "read")
        self.partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.filters = []
        if self.payloads not in ("read", "check", "skip"):
            raise ValueError(f"payloads must be read, check or skip, not {self.payloads}")

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)) and one.attribute[0] in HEADERS:
                self.filters.append(one)
            else:
                yield one

    def wanted(self, row: dict) -> bool:
        """Whether the header columns of a record pass all filters; a missing one passes none."""
        for one in self.filters:
            value = row[one.attribute[0]]
            if value is None:
                return False
            if isinstance(one, EqualTo) and value != one.value:
                return False
            if isinstance(one, In) and value not in one.value:
                return False
            if isinstance(one, StringStartsWith) and not value.startswith(one.value):
                return False
        return True

    def partitions(self) -> list[Files]:
        """Files packed into partitions of about equal size, largest first."""
        system, folder = fs.FileSystem.from_uri(self.folder)
        found = system.get_file_info(fs.FileSelector(folder, recursive=False))
        files = [f for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))]
        plan, room = [], 0
        for file in sorted(files, key=lambda f: (-f.size, f.path)):
            if not plan or file.size > room:
                plan.append(Files([]))
                room = self.partition_bytes
            plan[-1].paths.append(file.path)
            room -= file.size
        return plan or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = fs.FileSystem.from_uri(self.folder)
        for path in partition.paths:
            packed = path.endswith(".gz")
            with system.open_input_file(path) as file:
                stream = gzip.GzipFile(fileobj=file) if packed else io.BufferedReader(file)
                try:
                    yield from read_records(stream, not packed, self.wanted, self.payloads)
                except (ValueError, KeyError, EOFError) as fault:
                    raise ValueError(f"{path}: {fault!r}") from fault


def field(name: str, value: str | None) -> str:
    """One header line; characters that would end it are written as in URLs. None gives no line."""
    return "" if value is None else name + ": " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value) + "\r\n"


def record(row: dict) -> bytes:
    """A whole WARC record. A revisit holds the HTTP headers with the payload's length, but no payload."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    http = field("Content-Type", row.get("content_type")) + field("Content-Length", str(row["payload_bytes"]))
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n".encode() + payload
    refers = row.get("refers_to")
    date = row.get("captured_at") or dt.datetime.now(dt.timezone.utc)
    head = (
        "WARC/1.1\r\n"
        + field("WARC-Type", row["record_type"])
        + field("WARC-Record-ID", f"<{row['record_id'] or uuid.uuid4().urn}>")
        + field("WARC-Date", date.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
        + field("WARC-Target-URI", row.get("target_uri"))
        + field("WARC-Payload-Digest", "sha1:" + base64.b32encode(row["payload_sha1"]).decode())
        + field("WARC-Refers-To", refers and f"<{refers}>")
        + field("WARC-Profile", SAME_PAYLOAD if row["record_type"] == "revisit" else None)
        + "Content-Type: application/http; msgtype=response\r\n"
        + f"Content-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.folder, self.file_bytes = options["path"], int(options.get("file_bytes", FILE_BYTES))
        self.packed = options.get("compression", "gzip") == "gzip"
        self.pending = f"_unfinished-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, folder = fs.FileSystem.from_uri(self.folder)
        system.create_dir(f"{folder}/{self.pending}", recursive=True)
        names, file, part = [], None, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(len(batch)):
                if file is None or file.tell() >= self.file_bytes:
                    if file:
                        file.close()
                    names.append(f"part-{part:05}-{len(names):05}-{uuid.uuid4().hex}.warc{'.gz' * self.packed}")
                    file = system.open_output_stream(f"{folder}/{self.pending}/{names[-1]}", compression=None)
                row = record({name: batch[name][at].as_py() for name in batch.schema.names})
                file.write(gzip.compress(row, 6) if self.packed else row)
        if file:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written]) -> None:
        system, folder = fs.FileSystem.from_uri(self.folder)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/{self.pending}/{name}", f"{folder}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written]) -> None:
        """Removes the folder of unfinished files that this writer made."""
        system, folder = fs.FileSystem.from_uri(self.folder)
        if system.get_file_info(f"{folder}/{self.pending}").type == fs.FileType.Directory:
            system.delete_dir(f"{folder}/{self.pending}")


class WebArchive(DataSource):
    """`web_archive`, for reading and for appending. Options: path, payloads, partition_bytes, file_bytes, compression."""

    @classmethod
    def name(cls) -> str:
        return "web_archive"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never overwritten")
        return ArchiveWriter(self.options)


def read_archives(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Records of all archives in a folder. Turns on the session's filter push-down to Python data sources."""
    spark.dataSource.register(WebArchive)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("web_archive").options(**options).load(folder)


def write_archives(records: DataFrame, folder: str, **options: str) -> None:
    """Add records to the archives of a folder.

    Columns: record_id, record_type, payload, payload_bytes and payload_sha1, and if known target_uri,
    captured_at, refers_to and content_type.
    """
    records.sparkSession.dataSource.register(WebArchive)
    records.write.format("web_archive").mode("append").options(**options).save(folder)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One record for each page, the first of equal payloads as response and the others as revisits to it.

    The first has the smallest page_id. Payloads of less than `least_bytes` are always responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    pages = pages.withColumn("payload_sha1", F.unhex(F.sha1("payload")))

    # Originals are looked up by narrow rows, and pages by their ids, so a payload that many pages share fills no task.
    same = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_sha1", F.pmod(F.hash("page_id"), F.lit(SALTS)).alias("salt"))
    first = same.groupBy("payload_sha1").agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).drop("copies")
    again = same.join(first, ["payload_sha1", "salt"]).where("not page_id <=> original").select("page_id", "payload_sha1", "original").distinct()
    one = pages.alias("p").join(again.alias("a"), F.expr("p.page_id <=> a.page_id and p.payload_sha1 = a.payload_sha1"), "left")
    revisit = F.col("original").isNotNull()
    return one.select(
        F.concat(F.lit("urn:page:"), F.col("p.page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.concat(F.lit("urn:page:"), F.col("original")).alias("refers_to"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        F.when(~revisit, F.col("payload")).alias("payload"),
        "payload_bytes",
        "p.payload_sha1",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and report each page from them."""
    folder = work_folder(spark, "web-archives")
    write_archives(page_records(read_table(spark, sf_dir, "pages")), folder)
    records = read_archives(spark, folder, payloads="check")
    page = [F.regexp_extract(c, "^urn:page:(.+)$", 1).try_cast("long") for c in ("record_id", "refers_to")]
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(page[0].alias("page_id"), "payload_bytes", digest, "record_type", page[1].alias("refers_to"), "payload_intact")
