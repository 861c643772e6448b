"""Read payloads from files that a download tool has mirrored under a root folder.

Manifest paths are resolved lexically: relative paths are joined to the root and `..` segments are collapsed. Files
outside the root are never opened, even through a symlink. Missing files are reported; other read errors fail the task.
"""

import hashlib
import posixpath
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize_with_metrics
from pagekeep.sources.files import (
    FILE_OPEN_COST_BYTES,
    TASK_BYTES,
    range_partition_by_path,
    flat_map_files,
    to_record_batches,
    iter_batch_rows,
    num_tasks_for_bytes,
)
from pagekeep.sources.storage import Folder, qualify_path
from pagekeep.sources.tables import require_columns

# During conversion, files larger than this are streamed instead of loaded into memory.
LARGEST_HELD_FILE = 16 << 20

_FILE_LOOKUP_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "uses": pa.int64(),
        "name": pa.string(),
        "size": pa.int64(),
    }
)
_READ_RESULT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "content": pa.binary(),
        "unread": pa.string(),
        "size": pa.int64(),
    }
)
_CONTENT_SCHEMA = pa.schema({"content": pa.binary()})


def read_payloads(manifest: DataFrame, root: str, *, exact: bool = True) -> DataFrame:
    """Load the files under `root` that `manifest` references, as `file_path` and `content`. Drop unmatched paths.

    If `exact` is False, non-normalized paths such as `./a`, `a//b` and `b/../a` also match.

    Small files take longer to locate than to read, so they are read during the lookup. The remaining files are
    repartitioned according to their total size and read in a second pass.
    """
    folder = Folder(qualify_path(manifest.sparkSession, root))
    prefix = _folder_prefix(folder)

    def stat_and_read_small_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, _ in iter_batch_rows(batches):
            name, size = _stat_file(folder, path)
            if size is not None and (not exact or path in (name, prefix + name)):
                yield (
                    (path, folder.read(name), None, None)
                    if size <= FILE_OPEN_COST_BYTES
                    else (path, None, name, size)
                )

    paths = range_partition_by_path(_distinct_paths(manifest), "file_path")
    matched_files = paths.mapInArrow(
        lambda batches: to_record_batches(
            stat_and_read_small_files(batches), _READ_RESULT_SCHEMA
        ),
        from_arrow_schema(_READ_RESULT_SCHEMA),
    )
    matched_files, metrics = materialize_with_metrics(
        matched_files, "found", work=F.sum(F.col("size") + FILE_OPEN_COST_BYTES)
    )
    small_files = matched_files.where("unread IS NULL").select("file_path", "content")
    if not metrics["work"]:
        return small_files
    unread_files = matched_files.where("unread IS NOT NULL").select(
        "file_path", "unread"
    )
    num_tasks = num_tasks_for_bytes(manifest.sparkSession, metrics["work"])
    return small_files.union(
        _with_contents(unread_files.repartition(num_tasks), "unread", folder)
    )


def read_payload_chunks(
    manifest: DataFrame, root: str, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Like `read_payloads`, but read files of any size in parallel chunks.

    Return the chunks and the skipped paths with their `skip_reason`. Each file yields one row per `chunk_bytes`
    (at least one), with `piece_no`, `content` and the total file size in `file_bytes`.
    """
    if chunk_bytes < 1:
        raise ValueError("a piece must hold at least one byte")
    folder = Folder(qualify_path(manifest.sparkSession, root))
    range_bytes = max(TASK_BYTES // chunk_bytes, 1) * chunk_bytes
    resolved_paths, num_tasks, _ = _resolve_paths(_distinct_paths(manifest), folder)

    def read_chunks(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        start = stream.seek(file["start"])
        size = file["size"]
        for offset in range(start, min(start + range_bytes, max(size, 1)), chunk_bytes):
            content = stream.read(chunk_bytes)
            if len(content) != min(chunk_bytes, size - offset):
                raise OSError(
                    f"{file['file_path']} has changed while it was being read"
                )
            yield file["file_path"], offset // chunk_bytes, content, size

    ranges = resolved_paths.where(_is_exact_path_match(folder)).selectExpr(
        "file_path",
        "name AS file_name",
        "size",
        f"explode(sequence(0L, greatest(size - 1, 0), {range_bytes}L)) start",
    )
    schema = "file_path string, piece_no bigint, content binary, file_bytes bigint"
    ranges = ranges.repartition(num_tasks).withColumn("folder", F.lit(folder.uri))
    skip_reason = "CASE WHEN file_path IS NULL THEN 'no_path' WHEN name IS NULL THEN 'outside_root' ELSE 'no_file' END"
    skipped_paths = resolved_paths.where(~_is_exact_path_match(folder)).selectExpr(
        "file_path", f"{skip_reason} AS skip_reason"
    )
    return (
        flat_map_files(ranges, read_chunks, schema, "file_path", "size", "start"),
        skipped_paths,
    )


def with_mirrored_files(rows: DataFrame, path: str, root: str) -> DataFrame:
    """Add the `content` of the file referenced by the `path` column (null if missing) and an `outside_root` flag.

    Each task opens the files for its own rows, so content is never shuffled and a frequently referenced file causes
    no skew. If any files exceed `LARGEST_HELD_FILE`, their `content` is left empty and an extra `large_file` struct
    column holds their `folder`, `name` and `size`.
    """
    folder = Folder(qualify_path(rows.sparkSession, root))
    path_counts = rows.groupBy(F.col(path).alias("file_path")).agg(
        F.count("*").alias("uses")
    )
    resolved_paths, num_tasks, max_file_size = _resolve_paths(path_counts, folder)
    is_large = F.col("size") > LARGEST_HELD_FILE
    file_lookup = resolved_paths.select(
        F.col("file_path").alias(path),
        F.when(~is_large, F.col("name")).alias("found"),
        F.when(
            is_large, F.struct(F.lit(folder.uri).alias("folder"), "name", "size")
        ).alias("large_file"),
        F.isnull("name").alias("outside_root"),
    )
    joined = skew_join(rows, file_lookup, path, "left").repartition(num_tasks)
    if max_file_size <= LARGEST_HELD_FILE:
        return _with_contents(joined.drop("large_file"), "found", folder)
    return _with_contents(joined, "found", folder).withColumn(
        "content", F.nvl2("large_file", F.lit(b""), "content")
    )


def sha256_of_large_file(large_file: Column) -> Column:
    """Stream a `large_file` from `with_mirrored_files` to compute its SHA-256 digest. Return null for null input."""

    def hash_file(file: dict[str, Any]) -> str:
        with Folder(file["folder"]).open(file["name"]) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    @F.arrow_udf("string")
    def sha256_udf(files: pa.Array) -> pa.Array:
        return pa.array(
            [file and hash_file(file) for file in files.to_pylist()], pa.string()
        )

    return sha256_udf(large_file)


def relative_path_in_folder(folder: Folder, path: str | None) -> str | None:
    """Resolve `path` lexically and return it relative to `folder`, or None if it is outside the folder."""
    prefix = _folder_prefix(folder)
    absolute_path = posixpath.normpath(
        "/" + posixpath.join(prefix, path or "").lstrip("/")
    )
    return (
        absolute_path[len(prefix) :] if f"{absolute_path}/".startswith(prefix) else None
    )


def _distinct_paths(manifest: DataFrame) -> DataFrame:
    require_columns(manifest, "the manifest", "file_path")
    return manifest.select("file_path").distinct().withColumn("uses", F.lit(1))


def _folder_prefix(folder: Folder) -> str:
    return posixpath.join("/", folder.path, "")


def _is_exact_path_match(folder: Folder) -> Column:
    return F.isnotnull("size") & F.col("file_path").isin(
        F.col("name"), F.concat(F.lit(_folder_prefix(folder)), "name")
    )


def _stat_file(folder: Folder, path: str | None) -> tuple[str | None, int | None]:
    """Return the relative path and file size (None if missing). Both are None if `path` escapes the folder."""
    name = relative_path_in_folder(folder, path)
    return (
        (name, folder.size(name))
        if name is not None and folder.encloses(name)
        else (None, None)
    )


def _resolve_paths(paths: DataFrame, folder: Folder) -> tuple[DataFrame, int, int]:
    """Return `paths` with each relative `name` and `size` (if any), the read task count, and the maximum file size."""

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, ref_count in iter_batch_rows(batches):
            yield path, ref_count, *_stat_file(folder, path)

    # The rows are small but file lookups are slow, so these partitions must not be coalesced by size.
    partitioned_paths = paths.repartition(
        int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_path"
    )
    resolved_paths = partitioned_paths.mapInArrow(
        lambda batches: to_record_batches(stat_files(batches), _FILE_LOOKUP_SCHEMA),
        from_arrow_schema(_FILE_LOOKUP_SCHEMA),
    )
    read_cost_bytes = F.expr(
        f"coalesce(sum(uses * (coalesce(size, 0) + {FILE_OPEN_COST_BYTES})), 0)"
    )
    resolved_paths, metrics = materialize_with_metrics(
        resolved_paths, "located", work=read_cost_bytes, largest=F.max("size")
    )
    return (
        resolved_paths,
        num_tasks_for_bytes(paths.sparkSession, metrics["work"]),
        metrics["largest"] or 0,
    )


def _with_contents(rows: DataFrame, name: str, folder: Folder) -> DataFrame:
    """Replace the column `name` with the `content` of the file it references."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_rows = (
                (file_name and folder.read(file_name),)
                for file_name in batch[name].to_pylist()
            )
            remaining_rows = batch.drop_columns(name)
            for content_batch in to_record_batches(content_rows, _CONTENT_SCHEMA):
                yield remaining_rows[: len(content_batch)].append_column(
                    "content", content_batch["content"]
                )
                remaining_rows = remaining_rows[len(content_batch) :]

    return rows.mapInArrow(
        read_contents,
        StructType(rows.drop(name).schema.fields).add("content", "binary"),
    )
