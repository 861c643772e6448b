"""Write records as `.warc.gz` files (WARC 1.0, ISO 28500) in parallel.

Spark expressions serialize the records and compute their digests. The `warc` format (see `warc_sink`) only compresses
each record into a gzip member and appends it to the task's file. A *log* is written alongside the files: a Parquet table
with the record location of every input row. It serves as the archive's index and reports rows that produced no record.
"""

import itertools
import json
import logging
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagekeep.functions.digests import warc_digest
from pagekeep.scratch import new_scratch_path, temporary_table
from pagekeep.sources import warc_sink
from pagekeep.sources.files import TASK_BYTES, num_tasks_for_bytes
from pagekeep.sources.outputs import FILE_LIST_NAME, VersionedOutput
from pagekeep.sources.storage import Folder, SparkFolder, qualify_path
from pagekeep.sources.tables import require_columns
from pagekeep.sources.warc_reader import GZIP_WBITS, scan_warc
from pagekeep.sources.warc_sink import DEFAULT_MAX_FILE_BYTES, LOG_DIR, WARC_SUFFIX

logger = logging.getLogger(__name__)

_ISO_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
_OPTIONAL_COLUMNS = ("redirect_to", "refers_to_uri", "refers_to_date", "refers_to_sha1")

# A record's HTTP and WARC headers, each ending in an empty line. Fields with null values are omitted.
_HTTP_HEADER_SQL = r"""
    concat_ws('\r\n',
        'HTTP/1.0 ' || status_line,
        'Content-Type: ' || content_type,
        'Location: ' || redirect_to,
        '\r\n')
"""
_WARC_HEADER_PREFIX_SQL = r"""
    concat_ws('\r\n',
        'WARC/1.0',
        'WARC-Type: ' || nvl2(refers_to_uri, 'revisit', 'response'),
        'WARC-Record-ID: <urn:uuid:' || uuid() || '>',
        'WARC-Target-URI: ' || target_uri,
        'WARC-Date: ' || warc_date,
        nvl2(refers_to_uri, 'WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest', NULL),
        'WARC-Refers-To-Target-URI: ' || refers_to_uri,
        'WARC-Refers-To-Date: ' || refers_to_date)
"""
_WARC_HEADER_SQL = rf"""
    concat_ws('\r\n',
        {_WARC_HEADER_PREFIX_SQL},
        'WARC-Payload-Digest: ' || body_digest,
        'WARC-Block-Digest: ' || block_digest,
        'Content-Type: application/http; msgtype=response',
        'Content-Length: ' || length(block),
        '\r\n')
"""


@dataclass(frozen=True)
class Archive:
    """Archive files and their log, whose `file_name` is relative to `folder`. The total `size` may be unknown."""

    folder: str
    log: DataFrame
    size: int | None = None

    def index(self) -> DataFrame:
        """Return the log rows that have a record."""
        return self.log.filter("file_name IS NOT NULL")

    def records(self, split_bytes: int = TASK_BYTES) -> DataFrame:
        """Read all records, using the index to split files across tasks. A corrupt file fails the read."""
        total_bytes = self.size or self.log.agg(F.sum("record_bytes")).first()[0] or 0
        ranges = (
            self.index()
            .groupBy("file_name", F.expr(f"record_offset div {split_bytes}"))
            .agg(
                F.expr("min(record_offset) AS range_start"),
                F.expr("max(record_offset + record_bytes) AS range_end"),
            )
            .repartition(num_tasks_for_bytes(self.log.sparkSession, total_bytes))
            .withColumn("folder", F.lit(self.folder))
        )
        is_record = "IF(unread_bytes > 0, raise_error('damaged archive file ' || file_name), record_bytes IS NOT NULL)"
        return (
            scan_warc(ranges, bodies=True, padded=True)
            .filter(is_record)
            .drop("unread_bytes", "member")
        )


def open_archive(spark: SparkSession, output_dir: str, name: str) -> Archive:
    """Open the archive currently published as `name`."""
    output = get_archive_output(spark, output_dir, name)
    return Archive(output.uri, output.read(LOG_DIR))


def get_archive_output(
    spark: SparkSession, output_dir: str, name: str | None
) -> VersionedOutput:
    validate_archive_name(name)
    return VersionedOutput(spark, f"{output_dir}/{name}")


def validate_archive_name(name: str | None) -> None:
    """Reject an archive name that is missing, escapes the output folder or would be read as a glob pattern."""
    if not name or name in (".", "..") or set(name) & set("/\\:*?[]{}\0"):
        raise ValueError(f"an archive needs a plain output name, not {name!r}")


def resolve_fallback_date(fallback_date: str | None) -> str:
    """Validate and return the ISO-formatted `fallback_date`, defaulting to the current UTC time."""
    fallback_date = fallback_date or datetime.now(UTC).strftime(_ISO_FORMAT)
    datetime.strptime(fallback_date, _ISO_FORMAT)
    return fallback_date


def serialize_records(
    records: DataFrame, fallback_date: str | None = None
) -> DataFrame:
    """Replace `body` with `record`, the serialized WARC record. A null `body` gives a null `record`.

    A row with a `refers_to_uri`, `refers_to_date` and `refers_to_sha1` becomes a revisit record for that response.
    `redirect_to` becomes the Location header. A null `warc_date` is filled with `fallback_date` (default: now) and
    flagged in `has_fallback_date`. A row with a `large_file` gets only the headers, and its body is streamed later.
    """
    require_columns(
        records,
        "the record table",
        "target_uri",
        "warc_date",
        "status_line",
        "content_type",
        "body",
    )
    fallback_date = resolve_fallback_date(fallback_date)

    missing_columns = _missing_optional_columns(records)
    date_columns = {
        "warc_date": F.coalesce("warc_date", F.lit(fallback_date)),
        "has_fallback_date": F.isnull("warc_date"),
    }
    serialized = (
        records.withColumns(missing_columns | date_columns)
        .selectExpr("*", f"concat(binary({_HTTP_HEADER_SQL}), body) AS block")
        .selectExpr(
            "*",
            "coalesce(refers_to_sha1, sha1(body)) AS body_digest",
            "sha1(block) AS block_digest",
        )
        .withColumns(
            {name: warc_digest(name) for name in ("body_digest", "block_digest")}
        )
        .selectExpr(
            "*", f"concat(binary({_WARC_HEADER_SQL}), block, X'0D0A0D0A') AS record"
        )
        .drop("body", "block", "body_digest", "block_digest", *missing_columns)
    )
    if "large_file" not in records.columns:
        return serialized
    return (
        with_streaming_headers(serialized)
        .withColumn("record", F.nvl2("large_file", "opening", "record"))
        .drop("opening")
    )


def with_streaming_headers(records: DataFrame) -> DataFrame:
    """Add the headers that don't depend on the body: `opening` (the WARC header prefix) and `http_head`."""
    missing_columns = _missing_optional_columns(records)
    header_exprs = (
        rf"binary({_WARC_HEADER_PREFIX_SQL} || '\r\n') AS opening",
        f"binary({_HTTP_HEADER_SQL}) AS http_head",
    )
    return (
        records.withColumns(missing_columns)
        .selectExpr("*", *header_exprs)
        .drop(*missing_columns)
    )


def _missing_optional_columns(records: DataFrame) -> dict[str, Column]:
    return {
        name: F.lit(None).cast("string")
        for name in _OPTIONAL_COLUMNS
        if name not in records.columns
    }


def write_part(
    framed: DataFrame,
    part_dir: str,
    stem: Column,
    *,
    counts: Sequence[Column] = (),
    max_file_bytes: int = DEFAULT_MAX_FILE_BYTES,
) -> Archive:
    """Write each row's `record` or precompressed `member`, along with the log, to the unpublished `part_dir`.

    `stem` is the start of each row's file name and may include subfolders. Rows with the same stem should be adjacent.
    The `counts` aggregates are observed during the write, then logged and stored as `summary.json`.
    """
    log_df, file_sizes = _write_files(framed, part_dir, stem, counts, max_file_bytes)
    Folder(part_dir).write(
        FILE_LIST_NAME, (f"{name}\n".encode() for name in file_sizes)
    )
    return Archive(part_dir.rpartition("/")[0], log_df, sum(file_sizes.values()))


def _write_files(
    framed: DataFrame,
    part_dir: str,
    stem: Column,
    counts: Sequence[Column],
    max_file_bytes: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Write the archive files and return the log and the file sizes, keyed by the log's `file_name`."""
    spark = framed.sparkSession
    folder = Folder(part_dir)
    observation = Observation()
    is_record = F.coalesce(
        *(name for name in ("record", "member") if name in framed.columns)
    ).isNotNull()
    is_last_chunk = (
        F.col("following") == 0 if "following" in framed.columns else F.lit(True)
    )
    df = framed.withColumn("stem", stem).observe(
        observation, *counts, F.count_if(is_record & is_last_chunk).alias("records")
    )
    warc_sink.register(spark)
    options = {
        "prefix": f"{part_dir.rpartition('/')[2]}/",
        "max_file_bytes": max_file_bytes,
    }
    df.write.format("warc").options(**options).mode("append").save(part_dir)
    folder.write("summary.json", [json.dumps(observation.get).encode()])
    logger.info("wrote %s: %s", part_dir, observation.get)
    log_df = spark.read.schema(warc_sink.build_log_schema(df.schema)).parquet(
        f"{part_dir}/{LOG_DIR}"
    )
    return log_df, json.loads(folder.read(warc_sink.FILE_SIZES_NAME))


@contextmanager
def _repartition_by_file_size(
    framed: DataFrame, max_file_bytes: int
) -> Iterator[DataFrame]:
    """Compress the records, then coalesce to at least one file's worth per partition to limit small files."""

    @F.arrow_udf("binary")
    def compress_records(records: pa.Array) -> pa.Array:
        return pa.array(
            [
                record and zlib.compress(record, wbits=GZIP_WBITS)
                for record in records.to_pylist()
            ],
            pa.binary(),
        )

    is_streamed = (
        F.isnotnull("large_file") if "large_file" in framed.columns else F.lit(False)
    )
    inline_record, streamed_record = (
        F.when(condition, F.col("record")) for condition in (~is_streamed, is_streamed)
    )
    compressed_df = framed.withColumns(
        {"member": compress_records(inline_record), "record": streamed_record}
    )
    with temporary_table(
        compressed_df.selectExpr("*", "length(member) AS record_bytes"), "members"
    ) as members:
        total_bytes = members.agg(F.sum("record_bytes")).first()[0] or 0
        yield members.coalesce(max(1, total_bytes // max_file_bytes))


def _write_single_file(
    framed: DataFrame, output_dir: str, name: str, counts: Sequence[Column]
) -> Archive:
    """Write shards to shared scratch storage in parallel, then concatenate them. Gzip members need no recompression."""
    spark = framed.sparkSession
    shard_dir = qualify_path(
        framed.sparkSession, new_scratch_path(framed.sparkSession, "shards")
    )
    log_df, shard_sizes = _write_files(
        framed, shard_dir, F.lit(name), counts, DEFAULT_MAX_FILE_BYTES
    )
    source = SparkFolder(spark, shard_dir.rpartition("/")[0])
    target = SparkFolder(spark, output_dir)
    try:
        target.join_files(name + WARC_SUFFIX, source, shard_sizes)
    finally:
        for shard in shard_sizes:
            source.discard(shard)

    offsets = list(itertools.accumulate(shard_sizes.values(), initial=0))[:-1]
    offset_table = pa.table(
        {
            "file_name": pa.array(list(shard_sizes), pa.string()),
            "start": pa.array(offsets, pa.int64()),
        }
    )
    location_columns = {
        "file_name": F.when(F.isnotnull("start"), name + WARC_SUFFIX),
        "record_offset": F.expr("start + record_offset"),
    }
    log_df = (
        log_df.join(spark.createDataFrame(offset_table), "file_name", "left")
        .withColumns(location_columns)
        .select(log_df.columns)
    )
    return Archive(target.uri, log_df, sum(shard_sizes.values()))


def write_warc(
    records: DataFrame,
    output_dir: str,
    name: str,
    *,
    fallback_date: str | None = None,
    max_file_bytes: int | None = None,
    single_file: bool = False,
    counts: Sequence[Column] = (),
) -> Archive:
    """Publish `records` (see `serialize_records`) as the archive `name`, replacing any existing one on completion.

    The archive is the folder `output_dir/name`. With `max_file_bytes`, only a single-record file can exceed that size,
    and the files are on average at least a quarter full. With `single_file`, the archive is `output_dir/name.warc.gz`,
    concatenated from the tasks' shards (see `SparkFolder.join_files`).
    """
    spark = records.sparkSession
    validate_archive_name(name)
    if max_file_bytes is not None and (single_file or max_file_bytes < 1):
        raise ValueError(
            "max_file_bytes must be positive and can't be combined with single_file"
        )
    serialized = serialize_records(records, fallback_date)

    if single_file:
        return _write_single_file(serialized, output_dir, name, counts)

    partition_context = (
        nullcontext(serialized)
        if max_file_bytes is None
        else _repartition_by_file_size(serialized, max_file_bytes)
    )
    with partition_context as df, get_archive_output(spark, output_dir, name).publish(
        replace=True
    ) as part_dir:
        return write_part(
            df,
            part_dir,
            F.lit(name),
            counts=counts,
            max_file_bytes=max_file_bytes or DEFAULT_MAX_FILE_BYTES,
        )
