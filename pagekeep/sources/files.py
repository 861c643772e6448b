"""File tables: DataFrames with one row per file.

A file table has a `file_name` column and either the file's `content` or its parent `folder`. The CSV and WARC
readers accept both forms, so input files can be read from a table or directly from storage.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pagekeep.scratch import materialize_with_metrics
from pagekeep.sources.storage import Folder, qualify_path

TASK_BYTES = 64 << 20

# Estimated cost of locating and opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 16 << 10

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000
_UNPACK_CHUNK_ROWS = 128
_FILE_ENTRY_SCHEMA = pa.schema({"file_name": pa.string(), "file_bytes": pa.int64()})

FileReader = Callable[[dict[str, Any], BinaryIO], Iterable[tuple]]


def num_tasks_for_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the task count for `total_bytes` of file data, a size Spark can't infer from the metadata rows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )


def list_folder(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Return the file table for `folder`. Executors list it into a scratch table, handling subfolders in parallel."""
    root = Folder(qualify_path(spark, folder))

    def expand_folders(entries: DataFrame, recurse: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for name, size in iter_batch_rows(batches):
                yield from (
                    root.entries(name, recurse) if size is None else [(name, size)]
                )

        return entries.mapInArrow(
            lambda batches: to_record_batches(
                list_entries(batches), _FILE_ENTRY_SCHEMA
            ),
            from_arrow_schema(_FILE_ENTRY_SCHEMA),
        )

    folder_entries = expand_folders(
        spark.sql("SELECT '' AS file_name, bigint(NULL) AS file_bytes"), recurse=False
    )
    if recursive:
        folder_entries = expand_folders(
            folder_entries.repartition(num_tasks_for_bytes(spark, 0)), recurse=True
        )
    size_metrics = {
        "largest": F.max("file_bytes"),
        "total": F.sum(F.col("file_bytes") + FILE_OPEN_COST_BYTES),
    }
    listing, size_metrics = materialize_with_metrics(
        folder_entries.where("file_bytes IS NOT NULL"), "listing", **size_metrics
    )
    files = _to_file_table(
        listing, root.uri, **{name: size or 0 for name, size in size_metrics.items()}
    )
    return files.repartition(num_tasks_for_files(files))


def single_file(
    spark: SparkSession, folder_uri: str, name: str, size: int
) -> DataFrame:
    """Return a file table containing a single file."""
    entry = (
        spark.range(1, numPartitions=1)
        .select(F.lit(name), F.lit(size).cast("long"))
        .toDF(*_FILE_ENTRY_SCHEMA.names)
    )
    return _to_file_table(entry, folder_uri, largest=size, total=size)


def _to_file_table(
    entries: DataFrame, folder_uri: str, **size_metrics: int
) -> DataFrame:
    """Add `folder` and store the `largest` and `total` sizes as column metadata, so later planning needs no job."""
    return entries.withColumn("folder", F.lit(folder_uri)).withMetadata(
        "file_bytes", size_metrics
    )


def _get_size_metadata(files: DataFrame, key: str) -> int:
    return (
        files.schema["file_bytes"].metadata.get(key, 0)
        if "file_bytes" in files.columns
        else 0
    )


def get_max_file_size(files: DataFrame) -> int:
    """Return the size of the largest file in a folder listing. Files with inline content are treated as small."""
    return _get_size_metadata(files, "largest")


def num_tasks_for_files(files: DataFrame) -> int:
    return num_tasks_for_bytes(files.sparkSession, _get_size_metadata(files, "total"))


def split_into_byte_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split each listed file into byte ranges [`range_start`, `range_end`) and distribute them across tasks."""
    return (
        files.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(file_bytes - 1, 0), {split_bytes}L)) AS range_start",
        )
        .selectExpr("*", f"least(range_start + {split_bytes}, file_bytes) AS range_end")
        .repartition(num_tasks_for_files(files))
    )


def range_partition_by_path(df: DataFrame, path_column: str) -> DataFrame:
    """Range-partition and sort by `path_column`, so a task visits each folder once and rarely shares one.

    The rows are small but file access is slow, so these partitions must not be coalesced by size.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_tasks_for_bytes(spark, 0),
    )
    return df.repartitionByRange(num_partitions, path_column).sortWithinPartitions(
        path_column
    )


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting small chunks at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _UNPACK_CHUNK_ROWS):
            yield from zip(
                *(
                    column[start : start + _UNPACK_CHUNK_ROWS].to_pylist()
                    for column in batch.columns
                )
            )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group `rows` into Arrow record batches, flushing whenever the row or byte limit is reached."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.record_batch(list(zip(*batch)), schema=schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def flat_map_files(
    files: DataFrame, reader: FileReader, schema: StructType | str, *extra_columns: str
) -> DataFrame:
    """Open each file on an executor and return the rows that `reader(file, stream)` yields for it.

    `file` contains `file_name` and any of the `extra_columns` present in `files`.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    is_inline = "content" in files.columns

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        folder = None
        for batch in batches:
            for file in batch.to_pylist():
                if not is_inline and (folder is None or folder.uri != file["folder"]):
                    folder = Folder(file["folder"])
                with (
                    io.BytesIO(file["content"])
                    if is_inline
                    else folder.open(file["file_name"])
                ) as stream:
                    yield from reader(file, stream)

    source_column = (
        F.col("content").cast("binary").alias("content") if is_inline else "folder"
    )
    return files.select(
        "file_name",
        source_column,
        *(name for name in extra_columns if name in files.columns),
    ).mapInArrow(
        lambda batches: to_record_batches(read_files(batches), arrow_schema), schema
    )


def is_safe_relative_path(path: Column) -> Column:
    """Check that `path` is a normalized relative file path that can't escape its folder or alias another path."""
    return ~path.rlike(r"(?:^|/)\.{0,2}(?:/|\z)|\x00")


def write_files(
    files: DataFrame,
    folder: str,
    name_column: str = "file_name",
    *,
    is_new: bool = False,
) -> None:
    """Write each row's `content` to a file under `folder`. Names must be unique; an unsafe path raises an error.

    Set `is_new` for faster writes when the folder is new and has no concurrent readers (see `Folder.write_new`).
    """
    target = Folder(qualify_path(files.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"].to_pylist()
            ):
                if is_new:
                    target.write_new(name, content)
                else:
                    target.write(name, [content])
            yield batch.select(["name"])

    path = F.col(name_column)
    unsafe_path_error = F.raise_error(
        F.concat_ws(" ", F.lit("not a plain relative path:"), path)
    )
    validated_files = files.select(
        F.when(is_safe_relative_path(path), path)
        .otherwise(unsafe_path_error)
        .alias("name"),
        F.col("content").cast("binary"),
    )
    validated_files.mapInArrow(write_partition, "name string").write.format(
        "noop"
    ).mode("append").save()
