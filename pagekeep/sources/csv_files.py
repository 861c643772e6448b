"""Read and write CSV files with per-file headers (RFC 4180, UTF-8, LF or CRLF). All values are read as strings.

Spark's CSV source matches columns across files by position, infers line endings, and can't split a file with
multiline cells across tasks. This module instead reads small files whole and large files line by line, then parses
the text into rows and cells with column expressions.
"""

import codecs
import csv
import re
import sys
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.scratch import materialize
from pagekeep.sources.csv_lines import assemble_data_rows
from pagekeep.sources.files import get_max_file_size, flat_map_files
from pagekeep.sources.scans import read_file_contents, file_lines

# Files up to this size are read whole. Parsing holds several copies of a file in memory.
MAX_WHOLE_FILE_BYTES = 8 << 20

# Matches a quoted cell and captures its text. An unterminated quote extends to the end of the file.
_QUOTED_CELL_PATTERN = '"((?:[^"]+|"")*+)"?'


def _split_rows(separator: str) -> Column:
    """Split `content` into rows, dropping line endings and empty lines. Quoting can only begin at a cell's start."""
    # Regex matching decodes the text, which also replaces invalid UTF-8 bytes.
    text = F.expr(
        "string(substr(binary(content), IF(startswith(string(content), string(X'EFBBBF')), 4, 1)))"
    )
    row_pattern = rf'(?:[^"\r\n]+|\r(?!\n)|(?<![^{re.escape(separator)}\n]){_QUOTED_CELL_PATTERN}|")++'
    return F.regexp_extract_all(text, F.lit(row_pattern), 0)


def _split_cells(row: Column, separator: str) -> Column:
    """Split a row into raw cells, preserving their quotes."""
    escaped_sep = re.escape(separator)
    matches = F.regexp_extract_all(
        F.concat(F.lit(separator), row),
        F.lit(f"{escaped_sep}((?:{_QUOTED_CELL_PATTERN})?[^{escaped_sep}]*)"),
        1,
    )
    return F.when(row.contains('"'), matches).otherwise(F.split(row, escaped_sep))


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(cell, f"(?s)^{_QUOTED_CELL_PATTERN}(.*)", group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def _with_header(contents: DataFrame, separator: str) -> DataFrame:
    """Return each file's `file_name`, parsed `header` and `rows`. The first element of `rows` is the header row."""
    header = F.coalesce(
        F.transform(_split_cells(F.get("rows", 0), separator), _unquote), F.array()
    )
    return contents.select(
        "file_name", _split_rows(separator).alias("rows")
    ).withColumn("header", header)


def _split_files_by_size(
    files: DataFrame, whole_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the small files with their `content`, and the file table of large files (None if there are none)."""
    if "content" in files.columns:
        return files, None
    is_large = F.col("file_bytes") > whole_bytes
    if get_max_file_size(files) <= whole_bytes or files.filter(is_large).isEmpty():
        return read_file_contents(files), None
    return read_file_contents(files.filter(~is_large)), files.filter(is_large)


def _parse_large_files(files: DataFrame, separator: str) -> DataFrame:
    rows = assemble_data_rows(file_lines(files), separator)
    return rows.select(
        "file_name", _split_cells(F.col("row"), separator).alias("cells")
    )


def read_csv(
    files: DataFrame,
    column_mapping: Mapping[str, str],
    separator: str = ",",
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    others: str | None = None,
) -> DataFrame:
    """Read the data rows of `files`, returning `file_name` and the columns in `column_mapping` (header to column name).

    Empty cells, missing cells and missing columns are null. For duplicate headers, the first is used. If set, `others`
    names an extra map column holding the non-empty cells of unmapped headers; it is null for files with no such headers.
    """
    known_headers = F.lit(list(column_mapping))
    column_indices = F.transform(
        known_headers, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    # Unquote each value separately, because a higher-order function over the cells would disable codegen for this step.
    values = (
        _unquote(F.expr(f"get(cells, places[{index}])"))
        for index in range(len(column_mapping))
    )
    small_files, large_files = _split_files_by_size(files, whole_bytes)
    extra_maps = F.transform(
        "rows",
        lambda row, row_index: F.when(
            row_index > 0,
            _build_extra_columns_map(_split_cells(row, separator), known_headers),
        ),
    )
    has_extra_columns = F.lit(bool(others)) & (
        F.size(F.array_except("header", known_headers)) > 0
    )
    extra_maps = F.when(has_extra_columns, extra_maps).otherwise(F.array())
    rows = (
        _with_header(small_files, separator)
        .select(
            "file_name",
            column_indices.alias("places"),
            "rows",
            extra_maps.alias("maps"),
        )
        .selectExpr(
            "file_name",
            "places",
            "posexplode_outer(arrays_zip(rows, maps)) AS (number, own)",
        )
        .filter("number > 0")
        .select(
            "file_name",
            "places",
            _split_cells(F.col("own.rows"), separator).alias("cells"),
            "own.maps",
        )
    )
    if large_files is not None:
        layout_cols = column_indices.alias("places"), F.when(
            has_extra_columns, F.col("header")
        ).alias("header")
        layouts = materialize(
            read_headers(large_files, separator).select("file_name", *layout_cols),
            "layouts",
        )
        extra_map = F.when(
            F.lit(bool(others)) & F.col("header").isNotNull(),
            _build_extra_columns_map(F.col("cells"), known_headers),
        )
        large_file_rows = _parse_large_files(large_files, separator).join(
            layouts, "file_name"
        )
        rows = rows.union(
            large_file_rows.select("file_name", "places", "cells", extra_map)
        )
    output_cols = (
        F.nullif(value, F.lit("")).alias(name)
        for value, name in zip(values, column_mapping.values())
    )
    return rows.select(
        "file_name", *output_cols, *([F.col("maps").alias(others)] if others else [])
    )


def _build_extra_columns_map(cells: Column, known_headers: Column) -> Column:
    def to_map_entry(cell: Column, index: Column) -> Column:
        name = F.get("header", index)
        should_include = (
            (cell != "")
            & ~F.array_contains(known_headers, name)
            & (F.array_position("header", name) == index + 1)
        )
        return F.when(should_include, F.struct(name, _unquote(cell)))

    return F.map_filter(
        F.map_from_entries(F.array_compact(F.transform(cells, to_map_entry))),
        lambda _, value: value != "",
    )


def read_headers(files: DataFrame, separator: str = ",") -> DataFrame:
    """Return each file's `file_name` and `header` without reading past the header row."""

    def read_raw_header(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        yield file["file_name"], _read_header_bytes(stream, separator)

    if "content" not in files.columns:
        files = flat_map_files(
            files, read_raw_header, "file_name string, content binary"
        )
    return _with_header(files, separator).drop("rows")


def _read_header_bytes(stream: BinaryIO, separator: str) -> bytes:
    """Return the bytes `csv.reader` consumes for its first non-empty row. Bare CRs are masked so they don't end it."""
    consumed_lines = []

    def iter_lines() -> Iterator[str]:
        for line in iter(stream.readline, b""):
            line_without_bom = (
                line if consumed_lines else line.removeprefix(codecs.BOM_UTF8)
            )
            consumed_lines.append(line)
            yield line_without_bom.decode(errors="replace").replace(
                "\r\n", "\n"
            ).replace("\r", "\ufffd")

    csv.field_size_limit(sys.maxsize)
    next(filter(None, csv.reader(iter_lines(), delimiter=separator)), None)
    return b"".join(consumed_lines)


def profile_csv(
    files: DataFrame, separator: str = ",", whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return each file's `header`, `row_count` and number of `ragged_rows`, whose width differs from the header's."""
    small_files, large_files = _split_files_by_size(files, whole_bytes)
    ragged_rows = F.filter(
        "rows", lambda row: F.size(_split_cells(row, separator)) != F.size("header")
    )
    counts = {
        "row_count": F.expr("greatest(size(rows) - 1, 0L)"),
        "ragged_rows": F.size(ragged_rows).cast("long"),
    }
    small_file_profiles = (
        _with_header(small_files, separator).withColumns(counts).drop("rows")
    )
    if large_files is None:
        return small_file_profiles
    width_counts = (
        _parse_large_files(large_files, separator)
        .groupBy("file_name", F.size("cells").alias("width"))
        .count()
    )
    totals = F.expr("nvl(sum(count), 0)"), F.expr(
        "nvl(sum(count) FILTER (WHERE width != size(header)), 0)"
    )
    by_file = (
        read_headers(large_files, separator)
        .join(width_counts, "file_name", "left")
        .groupBy("file_name", "header")
    )
    return small_file_profiles.union(by_file.agg(*totals))


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", partition_by: tuple[str, ...] = ()
) -> None:
    """Write a new directory of CSV files with headers, preserving whitespace, quotes and line breaks."""
    rows.write.partitionBy(*partition_by).csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
