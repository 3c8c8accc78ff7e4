"""WARC archives as a Spark data source.

Importing nothing special is needed to read one::

    spark.dataSource.register(WarcDataSource)
    spark.read.format("warc").load("s3://bucket/crawl").where("record_type = 'response'")

Archives are ``*.warc`` and ``*.warc.gz`` files, opened through ``pyarrow.fs``.
Small files share a partition, of up to 128 MB but no more than leaves work for as
many tasks as the option ``tasks`` says. Filters on ``record_type`` and on other
header columns are checked right after a record's headers, before its payload is
decoded. A read whose schema leaves out ``payload`` never decodes any; in
``.warc.gz`` files, skipped payloads are still unpacked.
"""

from __future__ import annotations

import datetime
import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import types as T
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

# Columns that come from a header of the record.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in HEADERS]
    + [T.StructField("payload_bytes", T.LongType()), T.StructField("payload", T.BinaryType())]
)
PARTITION_BYTES = 128 << 20


def _open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


@dataclass
class _Files(InputPartition):
    paths: list[str] = field(default_factory=list)


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, with lower-case names; {} at the end of the stream."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")) or not found:
        if not line:
            if not stream.peek(1):
                return {}
            continue
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream: io.BufferedIOBase, columns: list[str], wanted) -> Iterator[tuple]:
    """Rows of an archive; ``wanted`` judges a record by its header columns."""
    while head := _headers(stream):
        row = {c: head.get(h, "").strip("<>") or None for c, h in HEADERS.items()}
        size = int(head.get("content-length", 0))
        if wanted(row):
            if "payload" in columns or "payload_bytes" in columns:
                http = head.get("content-type", "").startswith("application/http")
                begin = stream.tell()
                inner = _headers(stream) if http and size else {}
                rest = size - (stream.tell() - begin)
                row["payload_bytes"] = int(inner.get("content-length", rest))
                row["payload"] = None
                if "payload" in columns and row["record_type"] != "revisit":
                    row["payload"] = stream.read(rest)
                    rest = 0
                size = rest
            yield tuple(row[c] for c in columns)
        stream.seek(size, io.SEEK_CUR)


class WarcReader(DataSourceReader):
    def __init__(self, schema: T.StructType, path: str, tasks: int = 1):
        self.columns = schema.fieldNames()
        self.path = path
        self.tasks = tasks
        self.conditions: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        kinds = {EqualTo: "value", In: "value", StringStartsWith: "value", IsNotNull: None}
        for f in filters:
            if type(f) in kinds and f.attribute[0] in HEADERS:
                self.conditions.append((f.attribute[0], type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def _wanted(self, row: dict) -> bool:
        tests = {
            "EqualTo": lambda x, v: x == v,
            "In": lambda x, v: x in v,
            "StringStartsWith": lambda x, v: x.startswith(v),
            "IsNotNull": lambda x, v: True,
        }
        return all(row[c] is not None and tests[kind](row[c], value) for c, kind, value in self.conditions)

    def partitions(self) -> list[InputPartition]:
        fs, root = _open_folder(self.path)
        info = fs.get_file_info(root)
        found = [info] if info.is_file else fs.get_file_info(pafs.FileSelector(root, recursive=True))
        archives = [f for f in found if f.is_file and f.base_name[0] not in "._" and f.base_name.endswith((".warc", ".warc.gz"))]
        limit = min(PARTITION_BYTES, sum(f.size for f in archives) / self.tasks)
        parts, size = [_Files()], 0
        for f in sorted(archives, key=lambda f: f.path):
            if parts[-1].paths and size + f.size > limit:
                parts.append(_Files())
                size = 0
            parts[-1].paths.append(f.path)
            size += f.size
        return parts

    def read(self, partition: _Files) -> Iterator[tuple]:
        fs, _ = _open_folder(self.path)
        for path in partition.paths:
            with fs.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                yield from read_records(stream, self.columns, self._wanted)


def format_record(row: dict, date: str) -> bytes:
    """One record; a revisit keeps the HTTP headers of its page but not the payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    ).encode()
    block = http if row["record_type"] == "revisit" else http + (row["payload"] or b"")
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}"]
    if row["target_uri"]:
        uri = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"])
        head.append(f"WARC-Target-URI: {uri}")
    if row["payload_digest"]:
        head.append(f"WARC-Payload-Digest: {row['payload_digest']}")
    if row["refers_to"]:
        head.append(f"WARC-Refers-To: <{row['refers_to']}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name; the commit makes all of them visible.

    What a lost or repeated task leaves behind keeps its hidden name, which
    readers skip.
    """

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        fs, root = _open_folder(self.path)
        path = None
        out = None
        for batch in iterator:
            if out is None:
                fs.create_dir(root)
                path = f"{root}/_part-{uuid.uuid4().hex}.warc.gz"
                out = fs.open_output_stream(path, compression=None)
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                out.write(gzip.compress(format_record(row, self.date), 1))
        if out is not None:
            out.close()
        return _Written(path)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, root = _open_folder(self.path)
        fs.create_dir(root)
        for m in messages:
            if m is not None and m.path:
                folder, _, name = m.path.rpartition("/")
                fs.move(m.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Hidden files stay; readers skip them."""


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> T.StructType:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WarcReader(schema, self.options["path"], int(self.options.get("tasks", 1)))

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; use append mode")
        if missing := {*SCHEMA.fieldNames()} - {"date"} - {*schema.fieldNames()}:
            raise ValueError(f"missing columns: {sorted(missing)}")
        return WarcWriter(self.options["path"])
