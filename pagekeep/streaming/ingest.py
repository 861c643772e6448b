"""Streaming jobs for storage, download and conversion. Each appends to its output with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagekeep.operators.balancing import Payloads
from pagekeep.operators.captures import CAPTURE_KEY, filter_valid_captures
from pagekeep.operators.records import build_records
from pagekeep.operators.seeds import LINK_PREFIX, period_to_seconds, build_requests
from pagekeep.operators.selection import (
    filter_pending_captures,
    match_requested_rows,
    sum_open_windows,
    explode_windows_to_buckets,
)
from pagekeep.plans.convert import Conversion, conversion_metrics
from pagekeep.scratch import materialize, new_scratch_path, scratch_scope, store
from pagekeep.sources.files import list_folder, num_tasks_for_bytes
from pagekeep.sources.manifests import MANIFEST_COLUMNS, filter_csv_files, read_manifest
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.stores import CaptureIndex, PayloadStore
from pagekeep.sources.warc_writer import (
    get_archive_output,
    serialize_records,
    write_part,
)
from pagekeep.streaming.sinks import (
    KeyedStateTable,
    start_publishing,
    build_trigger_options,
)


def stream_to_store(
    stream: DataFrame, target: CaptureIndex | PayloadStore, *, every: str | None = None
) -> StreamingQuery:
    """Append a stream of captures or payloads to its store exactly once, compacting the store as needed.

    The checkpoint is kept in the store's folder, so each store supports one stream, which resumes from the checkpoint
    on restart. Other jobs may read from and append to the store concurrently.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal target
        target = target.add_once(batch_df, f"micro-batch {batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{target.uri}/_progress")
    return (
        writer.foreachBatch(append_batch)
        .trigger(**build_trigger_options(every))
        .start()
    )


def stream_matching_captures(
    captures: DataFrame,
    seeds: DataFrame,
    output: VersionedOutput,
    *,
    period: str = "day",
    link_prefix: str = LINK_PREFIX,
    every: str | None = None,
) -> StreamingQuery:
    """Write each capture in the `captures` stream that matches `seeds` exactly once, with its `requests` count."""
    period_seconds = period_to_seconds(period)
    requests = materialize(build_requests(seeds, link_prefix=link_prefix), "requests")
    windows = explode_windows_to_buckets(requests, period_seconds).selectExpr(
        "*", "page AS prefix", "1 AS requests"
    )
    seen_captures = KeyedStateTable(
        output, "noted", "url_origin string, capture_time string", CAPTURE_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int, part_dir: str) -> None:
        matched = match_requested_rows(
            requests, filter_valid_captures(batch_df), period_seconds
        ).select("prefix", "bucket", "epoch", *CAPTURE_KEY)
        selected = materialize(matched.distinct(), "selected")
        pending = filter_pending_captures(
            sum_open_windows(selected, windows, ["requests"], period_seconds),
            seen_captures.matching(selected),
        )
        new_captures = store(
            pending.groupBy(CAPTURE_KEY).agg(F.sum("requests").alias("requests")),
            f"{part_dir}/manifest",
        )
        seen_captures.add(new_captures.select(CAPTURE_KEY), part_dir)

    return start_publishing(captures, output, write_batch, every=every)


def read_streamed_captures(output: VersionedOutput) -> DataFrame:
    """Read the manifest written so far by `stream_matching_captures`."""
    return output.read(
        "manifest", "url_origin string, capture_time string, requests bigint"
    )


def stream_manifests_to_warc(
    manifests: DataFrame,
    payloads: Payloads,
    output_dir: str,
    name: str,
    *,
    fallback_date: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Convert the `manifests` stream to records in the archive `name`. Rows without a file are written to `skipped`.

    If `payloads` is a store, each batch reads its latest snapshot.
    """

    def write_batch(batch_df: DataFrame, batch_id: int, part_dir: str) -> None:
        nonlocal payloads
        if isinstance(payloads, PayloadStore):
            payloads = payloads.latest()
        serialized = serialize_records(build_records(batch_df, payloads), fallback_date)
        conversion = Conversion(
            write_part(serialized, part_dir, F.lit(name), counts=conversion_metrics())
        )
        conversion.skipped().select(*batch_df.columns, "skip_reason").write.parquet(
            f"{part_dir}/skipped"
        )

    return start_publishing(
        manifests,
        get_archive_output(manifests.sparkSession, output_dir, name),
        write_batch,
        every=every,
    )


def stream_manifest_folder(
    folder: str, output: VersionedOutput, *, every: str | None = None
) -> StreamingQuery:
    """Ingest each `*.csv` file moved into `folder` exactly once, regardless of its name or age.

    Spark's file source ignores names that start with `_`, so a rate stream is used only to poll the folder on each
    trigger. The names of the loaded files are published together with their rows.
    """
    spark = output.spark
    loaded_files = KeyedStateTable(output, "loaded", "file_name string", ["file_name"])

    @scratch_scope()
    def load_new_files(batch_df: DataFrame, batch_id: int) -> None:
        files = filter_csv_files(list_folder(spark, folder))
        new_files = materialize(
            files.join(loaded_files.matching(files), "file_name", "left_anti"),
            "new-files",
        )
        num_files, total_bytes = new_files.agg(
            F.count("*"), F.sum("file_bytes")
        ).first()
        if num_files:
            with output.publish("files") as part_dir:
                read_manifest(
                    new_files.repartition(
                        min(num_files, num_tasks_for_bytes(spark, total_bytes))
                    )
                ).write.parquet(f"{part_dir}/rows")
                loaded_files.add(new_files.select("file_name"), part_dir)

    writer = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .writeStream
    )
    writer = writer.option(
        "checkpointLocation", new_scratch_path(spark, "clock")
    ).trigger(**build_trigger_options(every))
    return writer.foreachBatch(load_new_files).start()


def stream_manifest_files(
    files: DataFrame, output: VersionedOutput, *, every: str | None = None
) -> StreamingQuery:
    """Ingest each manifest in a stream of whole files (`file_name`, `content`) exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int, part_dir: str) -> None:
        read_manifest(batch_df).write.parquet(f"{part_dir}/rows")

    return start_publishing(files, output, write_batch, every=every)


def read_ingested_manifests(output: VersionedOutput) -> DataFrame:
    """Read the rows written so far by `stream_manifest_folder` or `stream_manifest_files`."""
    return output.read(
        "rows",
        ", ".join(
            f"{name} string" for name in ("file_name", *MANIFEST_COLUMNS.values())
        ),
    )
