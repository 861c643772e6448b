"""Read the contents or lines of the files in a folder's file table, using native Spark scans where possible.

Spark skips names starting with `_` or `.`, treats `*?[]{}` as glob characters, fails on `:`, decompresses files based
on their extension, and keeps a scan's file list on the driver. For such names, and for file tables too large to
collect, tasks open the files directly instead, with the same result.
"""

import codecs
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from pagekeep.sources.files import flat_map_files

MOST_SCANNED_FILES = 50_000

_SCANNABLE_NAME_PATTERN = r"(?i)\A(?![_.])[ -~&&[^/:\\*?\[\]{}]]+\.(?:csv|txt)\z"
_GLOB_CHAR_PATTERN = r"[\\*?\[\]{}]"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark reports file names in URI-encoded form.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_file_contents(files: DataFrame) -> DataFrame:
    """Return the `file_name` and full `content` of each file."""

    def read_native(paths: list[str]) -> DataFrame:
        return _load_paths(
            files, files.sparkSession.read.format("binaryFile"), paths
        ).selectExpr(_FILE_NAME_EXPR, "content")

    def read_content(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        yield file["file_name"], stream.read()

    return _scan_with_fallback(
        files,
        read_native,
        lambda fallback_files: flat_map_files(
            fallback_files, read_content, "file_name string, content binary"
        ),
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Read files of any size as one row per `line`, with `file_name` and `file_bytes`.

    Trailing LFs and the first line's byte order mark are stripped. Sort by `split` and `number` to restore line order.
    The numbering depends on the job's input splits, so materialize the result before reading it more than once.
    """
    columns = ("file_bytes", "split", "number", "string(line) AS line")

    def read_native(paths: list[str]) -> DataFrame:
        return _load_paths(
            files, files.sparkSession.read.format("text").option("lineSep", "\n"), paths
        ).selectExpr(
            _FILE_NAME_EXPR,
            "_metadata.file_size AS file_bytes",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS number",
            "value AS line",
        )

    def read_lines(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        for line_number, line in enumerate(iter(stream.readline, b"")):
            line = line if line_number else line.removeprefix(codecs.BOM_UTF8)
            yield file["file_name"], file[
                "file_bytes"
            ], 0, line_number, line.removesuffix(b"\n")

    def read_fallback(fallback_files: DataFrame) -> DataFrame:
        schema = (
            "file_name string, file_bytes long, split long, number long, line binary"
        )
        return flat_map_files(
            fallback_files, read_lines, schema, "file_bytes"
        ).selectExpr("file_name", *columns)

    return _scan_with_fallback(files, read_native, read_fallback)


def _scan_with_fallback(
    files: DataFrame,
    read_native: Callable[[list[str]], DataFrame],
    read_fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    # Native scans return no rows for empty files, so those use the fallback.
    can_scan = (
        F.col("file_name").rlike(_SCANNABLE_NAME_PATTERN)
        & ~F.col("folder").rlike(_GLOB_CHAR_PATTERN)
        & (files.file_bytes > 0)
    )
    path = F.when(can_scan, F.concat_ws("/", "folder", "file_name")).alias("path")
    path_rows = files.select(path).coalesce(1).take(MOST_SCANNED_FILES + 1)
    paths = sorted(row.path for row in path_rows if row.path)
    if not paths or len(path_rows) > MOST_SCANNED_FILES:
        return read_fallback(files)
    return (
        read_native(paths)
        if len(paths) == len(path_rows)
        else read_native(paths).union(read_fallback(files.filter(~can_scan)))
    )


def _load_paths(
    files: DataFrame, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Load `paths` with capped listing parallelism, so Spark doesn't launch one task per path just to get its size."""
    spark = files.sparkSession
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        return reader.load(paths, recursiveFileLookup=True)
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
