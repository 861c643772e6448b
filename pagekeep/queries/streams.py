"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from pagekeep.operators.records import (
    RECORD_SOURCE_COLUMNS,
    outcome_count_aggregates,
    with_outcome,
)
from pagekeep.queries.conversions import (
    ARCHIVE_NAME,
    FALLBACK_DATE,
    with_body_size_and_digest,
)
from pagekeep.scratch import new_scratch_output, new_scratch_path
from pagekeep.sources.stores import compute_store_inventory, write_stores
from pagekeep.sources.tables import (
    SCHEMAS,
    TABLE_LINK_PREFIX,
    create_empty_df,
    load,
    load_stream,
)
from pagekeep.sources.warc_writer import open_archive
from pagekeep.streaming import ingest, monitors


def stream_into_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream captures and payloads into their lookup stores and return the monthly inventory."""
    table_names = ("captures", "payloads")
    stores = write_stores(
        *(create_empty_df(spark, SCHEMAS[name]) for name in table_names),
        new_scratch_path(spark, "stores")
    )
    for name, store in zip(table_names, stores):
        ingest.stream_to_store(
            load_stream(spark, tables_dir, name), store
        ).awaitTermination()
    return compute_store_inventory(*(store.latest() for store in stores))


def stream_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the capture index and return the deduplicated captures that match the seed lists."""
    output = new_scratch_output(spark, "followed-index")
    captures = load_stream(spark, tables_dir, "captures")
    curated = load(spark, tables_dir, "curated_urls")
    ingest.stream_matching_captures(
        captures, curated, output, link_prefix=TABLE_LINK_PREFIX
    ).awaitTermination()
    return ingest.read_streamed_captures(output)


def stream_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream manifest rows into a WARC archive and return its records."""
    output_dir = new_scratch_path(spark, "archives")
    manifests = load_stream(spark, tables_dir, "manifests").select(
        "manifest_id", *RECORD_SOURCE_COLUMNS
    )
    payloads = load(spark, tables_dir, "payloads")
    query = ingest.stream_manifests_to_warc(
        manifests, payloads, output_dir, ARCHIVE_NAME, fallback_date=FALLBACK_DATE
    )
    query.awaitTermination()
    records = with_body_size_and_digest(
        open_archive(spark, output_dir, ARCHIVE_NAME).records()
    )
    return records.select("target_uri", "warc_date", "status_line", "body_sha256")


def stream_manifest_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest manifest files as they arrive and count the expected conversion outcomes per file."""
    output = new_scratch_output(spark, "loaded-manifests")
    ingest.stream_manifest_files(
        load_stream(spark, tables_dir, "manifest_files"), output
    ).awaitTermination()
    outcomes = with_outcome(
        ingest.read_ingested_manifests(output), load(spark, tables_dir, "payloads")
    )
    return outcomes.groupBy("file_name").agg(*outcome_count_aggregates())


def stream_page_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest known state of each page."""
    monitor = monitors.PageStateMonitor(new_scratch_output(spark, "page-states"))
    monitor.follow(load_stream(spark, tables_dir, "captures")).awaitTermination()
    return monitor.read()


def stream_hourly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count conversion outcomes per download hour."""
    monitor = monitors.HourlyOutcomeMonitor(
        new_scratch_output(spark, "hourly-outcomes")
    )
    monitor.follow(
        load_stream(spark, tables_dir, "manifests"), load(spark, tables_dir, "payloads")
    ).awaitTermination()
    return monitor.read()


def stream_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the hours in which most downloads from a host failed."""
    monitor = monitors.ErrorBurstMonitor(new_scratch_output(spark, "error-bursts"))
    monitor.follow(load_stream(spark, tables_dir, "manifests")).awaitTermination()
    return monitor.read()


def stream_payload_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each manifest row's payload arrived in the store on time."""
    monitor = monitors.PayloadArrivalMonitor(
        new_scratch_output(spark, "payload-arrivals")
    )
    manifests, payloads = (
        load_stream(spark, tables_dir, name) for name in ("manifests", "payloads")
    )
    monitor.follow(manifests, payloads).awaitTermination()
    return monitor.read()


def stream_download_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize the activity of each download run. Gaps between sessions show where it stalled."""
    monitor = monitors.DownloadSessionMonitor(
        new_scratch_output(spark, "download-sessions")
    )
    monitor.follow(load_stream(spark, tables_dir, "manifests")).awaitTermination()
    return monitor.read()
