"""Read `.warc.gz` files (WARC 1.0, ISO 28500) that contain one record per gzip member.

Python only decompresses the members and splits each record into WARC headers, HTTP headers and body. Spark expressions
extract header values and compute digests. Large records not needed in full are validated and hashed incrementally.
"""

import hashlib
import math
import os
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.functions.text import null_if_empty, strip_whitespace
from pagekeep.sources.files import (
    split_into_byte_ranges,
    get_max_file_size,
    flat_map_files,
    num_tasks_for_files,
)

GZIP_WBITS = 16 + zlib.MAX_WBITS

# Splitting a file across tasks takes an extra pass over it, which isn't worth it for a typical 1 GB file.
SPLIT_BYTES = 1 << 30

# Records that decompress to more than this are considered large and can be parsed incrementally.
MAX_BUFFERED_BYTES = 16 << 20

_VERSION_LINE = b"WARC/1.0\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?is)\r\nContent-Length:(.*?)\r\n")
_CHUNK_BYTES = 1 << 14

_SCAN_SCHEMA = (
    "file_name string, record_offset bigint, record_bytes bigint, unread_bytes bigint, "
    "warc_head string, http_head binary, body binary, member binary, block_sha1 string, body_sha1 string"
)


class _ParsedRecord(NamedTuple):
    """The WARC headers, the HTTP headers (the block up to its first blank line), and either the body or the digests."""

    warc_head: str
    http_head: bytes
    body: bytes | None
    block_sha1: str | None = None
    body_sha1: str | None = None


def _parse_block_bounds(prefix: bytes) -> tuple[int, int] | None:
    """Return the content block's start and end offsets, or None if `prefix` has no complete, valid WARC header."""
    header_end = prefix.find(_BLANK_LINE)
    if header_end < 0 or not prefix.startswith(_VERSION_LINE):
        return None
    if not all(b":" in line for line in prefix[:header_end].split(b"\r\n")[1:]):
        return None
    start = header_end + len(_BLANK_LINE)
    length_match = _CONTENT_LENGTH_PATTERN.search(prefix, 0, start)
    digits = length_match and re.fullmatch(rb"0*(\d{1,19})", length_match[1].strip())
    return (start, start + int(digits[1])) if digits else None


def _is_incomplete_header(prefix: bytes) -> bool:
    return (
        _VERSION_LINE.startswith(prefix[: len(_VERSION_LINE)])
        and _BLANK_LINE not in prefix
    )


def _parse_record(record: bytes) -> _ParsedRecord | None:
    """Parse a decompressed gzip member, returning None unless it contains exactly one record."""
    bounds = _parse_block_bounds(record)
    if bounds is None or record[bounds[1] :] != _BLANK_LINE:
        return None
    start, end = bounds
    separator_pos = record.find(_BLANK_LINE, start, end)
    body_start = end if separator_pos < 0 else separator_pos + len(_BLANK_LINE)
    return _ParsedRecord(
        record[:start].decode(errors="replace"),
        record[start:body_start],
        record[body_start:end],
    )


class _LargeRecordParser:
    """Incremental record parser that retains only the record's `prefix`, its trailing bytes and the digest state."""

    def __init__(self, prefix: bytes, start: int, end: int):
        self._beginning = prefix
        self._start = start
        self._body_start = end
        self._end = end
        self._seen, self._last = 0, b""
        self._block_sha1 = hashlib.sha1()
        self._body_sha1 = hashlib.sha1()
        self.append(prefix)

    def append(self, chunk: bytes) -> None:
        if self._body_start == self._end:
            offset = self._seen - len(self._last)
            separator_pos = (self._last + chunk).find(
                _BLANK_LINE, max(self._start - offset, 0), max(self._end - offset, 0)
            )
            if separator_pos >= 0:
                self._body_start = offset + separator_pos + len(_BLANK_LINE)
        for digest, start in (
            (self._block_sha1, self._start),
            (self._body_sha1, self._body_start),
        ):
            digest.update(
                memoryview(chunk)[
                    max(start - self._seen, 0) : max(self._end - self._seen, 0)
                ]
            )
        self._seen += len(chunk)
        self._last = (self._last + chunk[-len(_BLANK_LINE) :])[-len(_BLANK_LINE) :]

    def cut(self) -> _ParsedRecord | None:
        if (self._seen, self._last) != (self._end + len(_BLANK_LINE), _BLANK_LINE):
            return None
        warc_head = self._beginning[: self._start]
        http_head = self._beginning[self._start : self._body_start]
        digests = self._block_sha1.hexdigest(), self._body_sha1.hexdigest()
        return _ParsedRecord(
            warc_head.decode(errors="replace"), http_head, None, *digests
        )


def _iter_records(
    stream: BinaryIO, start: int, end: int, held_bytes: float
) -> Iterator[tuple[int, bytes, _ParsedRecord]]:
    """Yield (size, gzip member, parsed record) per record starting in [start, end), stopping at the first corrupt one.

    The member and body are omitted for records that decompress to more than `held_bytes`.
    """
    offset, chunk = stream.seek(start), b""
    while offset < end:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        compressed = []
        decompressed = []
        size = 0
        buffered_bytes = 0
        buffer_limit = held_bytes
        large_parser = None
        while not decompressor.eof:
            if not (chunk := chunk or stream.read(_CHUNK_BYTES)):
                return
            try:
                data = decompressor.decompress(chunk)
            except zlib.error:
                return
            consumed = chunk[: len(chunk) - len(decompressor.unused_data)]
            chunk = decompressor.unused_data
            size += len(consumed)
            if large_parser:
                large_parser.append(data)
                continue
            compressed.append(consumed)
            decompressed.append(data)
            if (buffered_bytes := buffered_bytes + len(data)) > buffer_limit:
                prefix = b"".join(decompressed)
                buffer_limit = 2 * buffered_bytes
                if bounds := _parse_block_bounds(prefix):
                    large_parser = _LargeRecordParser(prefix, *bounds)
                    compressed = []
                    decompressed = []
                elif not _is_incomplete_header(prefix):
                    return
        if (
            record := (
                large_parser.cut()
                if large_parser
                else _parse_record(b"".join(decompressed))
            )
        ) is None:
            return
        yield size, b"".join(compressed), record
        offset += size


def _find_gzip_magic_offsets(stream: BinaryIO, start: int, end: int) -> Iterator[int]:
    """Yield candidate gzip member offsets. The caller may read from the stream between iterations."""
    for position in range(start, end, _CHUNK_BYTES):
        stream.seek(position)
        for magic in re.finditer(
            _GZIP_MAGIC, stream.read(_CHUNK_BYTES + len(_GZIP_MAGIC) - 1)
        ):
            yield position + magic.start()


def _find_first_record_run(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
    """Yield the bounds of the first contiguous run of records that starts in the byte range, if any."""
    for start in _find_gzip_magic_offsets(
        stream, file["range_start"], file["range_end"]
    ):
        if length := sum(
            size
            for size, *_ in _iter_records(
                stream, start, file["range_end"], MAX_BUFFERED_BYTES
            )
        ):
            yield file["file_name"], file["folder"], file[
                "file_bytes"
            ], start, start + length
            return


def _split_large_files(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split large files into byte ranges aligned to record boundaries.

    An apparent record may be nested in another's body or follow corrupt data, so runs are accepted only while they are
    contiguous. From the first gap onward, the rest of the file is read as a single range.
    """
    if get_max_file_size(files) <= 2 * split_bytes:
        return files
    schema = "file_name string, folder string, file_bytes bigint, range_start bigint, range_end bigint"
    byte_ranges = split_into_byte_ranges(
        files.filter(F.col("file_bytes") > 2 * split_bytes), split_bytes
    )
    runs = flat_map_files(
        byte_ranges,
        _find_first_record_run,
        schema,
        "file_bytes",
        "range_start",
        "range_end",
    )
    # A sentinel run past EOF guarantees that every file has a gap, and therefore a final range.
    sentinels = files.selectExpr(
        "file_name", "folder", "file_bytes", "file_bytes + 1", "file_bytes"
    )
    file_window = Window.partitionBy("file_name").orderBy("range_start")
    return (
        runs.union(sentinels)
        .withColumn("reached", F.lag("range_end", default=0).over(file_window))
        .withColumn("is_gap", F.expr("range_start != reached"))
        .withColumn("gaps", F.count_if("is_gap").over(file_window))
        .filter("gaps = int(is_gap)")
        .selectExpr(
            "file_name",
            "folder",
            "reached AS range_start",
            "IF(is_gap, file_bytes, range_end) AS range_end",
        )
        .repartition(num_tasks_for_files(files))
    )


def extract_header_value(headers: Column, name: str, padded: bool = False) -> Column:
    """Extract the value of the first header matching `name` (case-insensitive), or null if there is none.

    The value is trimmed unless `padded` is set, which keeps everything after the colon and the space following it.
    """
    line = F.regexp_substr(headers, F.lit(rf"(?is)\r\n{name}:.*?(?=\r\n|\z)"))
    if padded:
        return F.substr(line, F.lit(len(f"\r\n{name}: ") + 1))
    return strip_whitespace(F.substr(line, F.lit(len(f"\r\n{name}:") + 1)))


def scan_warc(
    files: DataFrame,
    *,
    bodies: bool = False,
    members: bool = False,
    digests: bool = False,
    padded: bool = False,
    split_bytes: int = SPLIT_BYTES,
    held_bytes: int = MAX_BUFFERED_BYTES,
) -> DataFrame:
    """Return one row per readable record in `files`, plus a trailer row per file or byte range.

    Reading a file stops at its first corrupt member. A trailer row has null `record_bytes` and reports the remainder in
    `unread_bytes`. With `range_start` and `range_end` columns, only the members in that range are read. `body` and
    `member` (the compressed record) are populated only on request, because Spark can't prune them from Python's output.
    Without either, records can be any size, as only about `held_bytes` of each is buffered. `digests` adds the
    hex-encoded `block_sha1` and `body_sha1`. `padded` preserves whitespace around URLs.
    """
    buffer_limit = math.inf if bodies or members else held_bytes

    def scan_file(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        offset = file.get("range_start", 0)
        end = file.get("range_end", stream.seek(0, os.SEEK_END))
        for size, member, (warc_head, http_head, body, *sha1s) in _iter_records(
            stream, offset, end, buffer_limit
        ):
            optional_fields = body if bodies or digests else None, (
                member if members else None
            )
            yield file[
                "file_name"
            ], offset, size, None, warc_head, http_head, *optional_fields, *sha1s
            offset += size
        yield file["file_name"], offset, None, end - offset, *[None] * 6

    digest_columns = {
        "block_sha1": F.coalesce("block_sha1", F.sha1(F.concat("http_head", "body"))),
        "body_sha1": F.coalesce("body_sha1", F.sha1("body")),
    }
    scan = flat_map_files(
        _split_large_files(files, split_bytes),
        scan_file,
        _SCAN_SCHEMA,
        "range_start",
        "range_end",
    )
    warc_head = F.col("warc_head")
    http_head = F.expr(
        "IF(warc_type = 'response', make_valid_utf8(string(http_head)), NULL)"
    )
    return (
        (scan.withColumns(digest_columns) if digests else scan.drop(*digest_columns))
        .withColumns(
            {
                "warc_type": extract_header_value(warc_head, "WARC-Type"),
                "target_uri": extract_header_value(
                    warc_head, "WARC-Target-URI", padded
                ),
                "warc_date": extract_header_value(warc_head, "WARC-Date"),
            }
        )
        .withColumns(
            {
                "status": null_if_empty(
                    F.regexp_extract(http_head, r"^[ \t]*\S+[ \t]+(\S+)", 1)
                ),
                "status_line": null_if_empty(
                    F.regexp_extract(http_head, r"^[ \t]*\S+[ \t]+([^\r\n]*)", 1)
                ),
                "content_type": extract_header_value(http_head, "Content-Type"),
                "redirect_to": extract_header_value(http_head, "Location", padded),
            }
        )
    )


def scan_with_recovery(files: DataFrame) -> DataFrame:
    """Scan past corruption, splitting each file into spans whose `kind` is `record` (intact) or `lost` (unreadable).

    Every span has `start_offset` and `span_bytes`. Record spans also have `target_uri` and `block`.
    """

    def iter_spans(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        size, prev_end = stream.seek(0, os.SEEK_END), 0
        for offset in _find_gzip_magic_offsets(stream, 0, size):
            if offset < prev_end:
                continue
            for _, member, (warc_head, http_head, body, *_) in _iter_records(
                stream, offset, size, math.inf
            ):
                if prev_end < offset:
                    yield file[
                        "file_name"
                    ], prev_end, offset - prev_end, "lost", None, None
                yield file["file_name"], offset, len(
                    member
                ), "record", warc_head, http_head + body
                prev_end = offset = offset + len(member)
        if prev_end < size:
            yield file["file_name"], prev_end, size - prev_end, "lost", None, None

    schema = "file_name string, start_offset bigint, span_bytes bigint, kind string, warc_head string, block binary"
    target_uri = extract_header_value(F.col("warc_head"), "WARC-Target-URI")
    return (
        flat_map_files(files, iter_spans, schema)
        .withColumn("target_uri", target_uri)
        .drop("warc_head")
    )


def select_records(scan: DataFrame) -> DataFrame:
    return scan.filter("record_bytes IS NOT NULL").drop("unread_bytes")


def select_responses(scan: DataFrame) -> DataFrame:
    return scan.filter("warc_type = 'response'").drop("unread_bytes")


def select_corrupt_files(scan: DataFrame) -> DataFrame:
    """Return the files that could not be read to the end."""
    return scan.filter("unread_bytes > 0").selectExpr(
        "file_name", "record_offset AS read_bytes", "unread_bytes"
    )
