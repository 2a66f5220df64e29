"""Write web pages as WARC files (ISO 28500) and scan WARC files for records, tolerating corruption.

Spark has no data source that reads or writes byte ranges, so tasks access files through ``pyarrow.fs``. Directories
must therefore be paths shared by all executors, or ``file``, ``hdfs``, ``s3`` or ``gs`` URIs.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    regexp_replace,
)

from starloom.llm.chunks import arrow_schema
from starloom.sources.files import FileSystemClient
from starloom.sources.scratch import materialize

_INDEX_SCHEMA = "file string, offset long, length long, record_id string"
_EXTENT_SCHEMA = f"{_INDEX_SCHEMA}, readable boolean, digest binary"
_BUFFER_BYTES = 1 << 22
_STEP_BYTES = 1 << 13
_HEADER_BYTES = 1 << 16
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a PyArrow filesystem and a path within it."""
    if not re.match(r"\w+:/", path):
        return LocalFileSystem(), path
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _build_records(pages: DataFrame, fetched_at: str) -> DataFrame:
    body = coalesce(col("html"), lit("")).cast("binary").alias("body")
    target_uri = regexp_replace(
        coalesce(col("url"), lit("about:blank")), r"[\x00-\x20]", "%20"
    ).alias("target")
    pages = pages.select(
        body, target_uri, md5(concat_ws(" ", "page_id", "url")).alias("name")
    )
    record_id = regexp_replace(
        "name", "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    header = format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: %s\r\nWARC-Date: %s\r\nContent-Length: %s\r\n"
        "Content-Type: text/html; charset=utf-8\r\nWARC-Target-URI: %s\r\n\r\n",
        *(record_id, lit(fetched_at), F.length("body").cast("string"), col("target")),
    )
    record = concat(header.cast("binary"), "body", lit(_BLANK_LINE))
    return pages.select(record_id.alias("record_id"), record.alias("record"))


def write_warc(
    pages: DataFrame, output_dir: str, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new directory, one file per partition and one gzip member per row.

    Returns each record's ``file``, ``offset``, ``length`` and ``record_id``. Null HTML becomes an empty body, a null
    URL becomes ``about:blank``, duplicate rows are preserved, and empty input leaves the directory empty. Files are
    renamed to their final path only once complete, and task retries write identical bytes.
    """
    FileSystemClient(pages.sparkSession, output_dir).create_folder(output_dir)
    schema = arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = resolve_filesystem(output_dir)
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{uuid.uuid4().hex}.pending"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                index = []
                for record_id, record in zip(
                    batch["record_id"].to_pylist(), batch["record"]
                ):
                    offset = stream.tell()
                    index.append(
                        (
                            filename,
                            offset,
                            stream.write(gzip.compress(record.as_py(), 6, mtime=0)),
                            record_id,
                        )
                    )
                yield pa.record_batch(list(zip(*index)), schema)
        fs.move(temp_path, f"{path}/{filename}")

    return materialize(
        _build_records(pages, fetched_at)
        .sortWithinPartitions("record")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )


class Extent(NamedTuple):
    """Byte range of a record or an unreadable gap between records, with the SHA-256 ``digest`` of its stored bytes."""

    offset: int
    length: int
    record_id: str | None
    readable: bool
    digest: bytes


class _WarcReader:
    """Reader for uncompressed or per-record gzipped WARC files, using a fixed-size buffer."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._size = stream, stream.size()
        self._buffer, self._buffered_from = b"", 0

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if (
            offset < end
            and not self._buffered_from
            <= offset
            <= end
            <= self._buffered_from + len(self._buffer)
        ):
            self._buffer, self._buffered_from = (
                self._stream.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffered_from : end - self._buffered_from]

    def _find(self, pattern: re.Pattern, offset: int, stop: int) -> int | None:
        """Return the position of the first match of a short pattern starting in ``[offset, stop)``, or None."""
        for start in range(offset, stop, _STEP_BYTES):
            if match := pattern.search(self._read(start, _STEP_BYTES + 16)):
                return start + match.start() if start + match.start() < stop else None
        return None

    def _gzip_record(self, offset: int) -> tuple[int, bytes] | None:
        decompressor = zlib.decompressobj(wbits=31)
        header = b""
        while not decompressor.eof:
            if not (compressed := self._read(offset, _STEP_BYTES)):
                return None
            try:
                header += decompressor.decompress(compressed)[
                    : _HEADER_BYTES - len(header)
                ]
            except zlib.error:
                return None
            offset += len(compressed)
        return (
            (offset - len(decompressor.unused_data), header)
            if header.startswith(b"WARC/")
            else None
        )

    def _plain_record(self, offset: int) -> tuple[int, bytes] | None:
        header = self._read(offset, _HEADER_BYTES)
        length = _get_header_field(header, b"Content-Length")
        header_end = self._find(re.compile(_BLANK_LINE), offset, self._size)
        if header_end is None or not re.fullmatch("[0-9]{1,18}", length or ""):
            return None
        end = header_end + len(_BLANK_LINE) + int(length)
        return (
            (end + len(_BLANK_LINE), header)
            if self._read(end, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _next_record(self, offset: int, stop: int) -> Extent | None:
        while (offset := self._find(_RECORD_START, offset, stop)) is not None:
            if parsed := (
                self._plain_record
                if self._read(offset, 1) == b"W"
                else self._gzip_record
            )(offset):
                end, header = parsed
                return Extent(
                    offset,
                    end - offset,
                    _get_header_field(header, b"WARC-Record-ID"),
                    True,
                    self._digest(offset, end),
                )
            offset += 1
        return None

    def _digest(self, start: int, end: int) -> bytes:
        digest = hashlib.sha256()
        for offset in range(start, end, _HEADER_BYTES):
            digest.update(self._read(offset, min(_HEADER_BYTES, end - offset)))
        return digest.digest()

    def extents(self, start: int, stop: int) -> Iterator[Extent]:
        """Yield the records starting in ``[start, stop)`` and any unreadable gap after each.

        The first split also yields any unreadable bytes at the start of the file.
        """
        record = self._next_record(start, stop if start else self._size)
        if start and not record:
            return
        offset = record.offset if start else 0
        while True:
            if (next_offset := record.offset if record else self._size) > offset:
                yield Extent(
                    offset,
                    next_offset - offset,
                    None,
                    False,
                    self._digest(offset, next_offset),
                )
            if not record or record.offset >= stop:
                return
            yield record
            offset = record.offset + record.length
            record = self._next_record(offset, self._size)


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(
        rb"(?im)^" + name + rb":[ \t]*(\S+)", header.partition(_BLANK_LINE)[0]
    )
    return match[1].decode(errors="replace") if match else None


def scan_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = 128 << 20
) -> DataFrame:
    """Return the extents of all ``.warc`` and ``.warc.gz`` files under ``input_dir``, with relative ``file`` paths.

    Every byte is covered by an extent. Files are read in splits, so neither a file nor a record has to fit in memory.
    """
    schema = arrow_schema(_EXTENT_SCHEMA)
    root = FileSystemClient(spark, input_dir).qualified(input_dir)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = resolve_filesystem(split["path"])
            relative_path = split["path"].removeprefix(root).lstrip("/")
            with fs.open_input_file(path) as stream:
                for extents in batched(
                    _WarcReader(stream).extents(split["start"], split["stop"]), 10_000
                ):
                    yield pa.record_batch(
                        [[relative_path] * len(extents), *zip(*extents)], schema
                    )

    listing = spark.read.format("binaryFile").load(
        root, recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}"
    )
    splits = materialize(
        listing.selectExpr(
            "path",
            "length",
            f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes})) as start",
        )
    ).selectExpr("path", "start", f"least(start + {split_bytes}, length) as stop")
    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        scan_partition, _EXTENT_SCHEMA
    )
