"""Queries that convert manifests into archives or run individual conversion steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekeep.functions.digests import sha256
from pagekeep.operators import records
from pagekeep.plans.convert import (
    Conversion,
    convert,
    convert_by_category,
    convert_deduplicated,
    download_and_convert,
)
from pagekeep.plans.download import DownloadFolder
from pagekeep.plans.resumable import convert_in_slices
from pagekeep.scratch import new_scratch_path
from pagekeep.sources.tables import TABLE_LINK_PREFIX, load, load_tables

ARCHIVE_NAME = "harvest"

# Fixed date for records without a valid timestamp, so that runs are comparable.
FALLBACK_DATE = "2025-06-01T00:00:00Z"

_RECORD_COLUMNS = ("target_uri", "warc_date", "status_line")


def with_body_size_and_digest(rows: DataFrame) -> DataFrame:
    """Add the length and SHA-256 of each record's `body`."""
    return rows.withColumns(
        {"body_bytes": F.expr("bigint(length(body))"), "body_sha256": sha256("body")}
    )


def _convert(
    spark: SparkSession, tables_dir: str, *logged: str, **options
) -> Conversion:
    manifests, payloads = load_tables(spark, tables_dir, "manifests", "payloads")
    manifests = manifests.select("manifest_id", *records.RECORD_SOURCE_COLUMNS, *logged)
    output_dir = new_scratch_path(spark, "archives")
    return convert(
        manifests,
        payloads,
        output_dir,
        ARCHIVE_NAME,
        fallback_date=FALLBACK_DATE,
        **options,
    )


def convert_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every manifest row to an archive, and return the records read back from it."""
    written = with_body_size_and_digest(_convert(spark, tables_dir).archive.records())
    return written.select(*_RECORD_COLUMNS, "content_type", "body_bytes", "body_sha256")


def convert_port_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip port 80 from the URLs, write a single-file archive, and return its records."""
    written = _convert(
        spark, tables_dir, clean="port", single_file=True
    ).archive.records()
    return with_body_size_and_digest(written).select(*_RECORD_COLUMNS, "body_bytes")


def convert_size_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive in files of at most 1 MB, and return each record's location from the index."""
    index = _convert(spark, tables_dir, max_file_bytes=1_000_000).archive.index()
    location_columns = ("file_name", "record_offset", "record_bytes")
    return index.select(
        "manifest_id", "target_uri", "status_line", "body_bytes", *location_columns
    )


def convert_true_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an archive that preserves redirect and error status codes, and return its records."""
    written = with_body_size_and_digest(
        _convert(spark, tables_dir, "redirect_url", true_status=True).archive.records()
    )
    return written.selectExpr(
        "target_uri",
        "warc_date",
        "int(status) AS status_code",
        "redirect_to",
        "body_bytes",
    )


def convert_with_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate bodies by writing later copies as revisits, and return what each record stores or references."""
    manifests, payloads = load_tables(spark, tables_dir, "manifests", "payloads")
    conversion = convert_deduplicated(
        manifests, payloads, new_scratch_path(spark, "archives"), ARCHIVE_NAME
    )
    return conversion.archive.index().selectExpr(
        "url_origin",
        "capture_time",
        "file_path",
        "warc_type",
        "body_sha256",
        "body_bytes AS stored_bytes",
        "original.url_origin AS refers_to_url",
        "original.capture_time AS refers_to_time",
    )


def convert_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop and resume a conversion, and return outcome counts, record counts and body bytes for each download run."""
    manifests, payloads = load_tables(spark, tables_dir, "manifests", "payloads")
    manifests = manifests.select("manifest_id", *records.RECORD_SOURCE_COLUMNS)
    args = (manifests, payloads, new_scratch_path(spark, "archives"), ARCHIVE_NAME)
    convert_in_slices(*args, slices=2, stop_after=1, fallback_date=FALLBACK_DATE)
    return (
        convert_in_slices(*args)
        .archive.log.groupBy("manifest_id")
        .agg(
            *records.outcome_count_aggregates(),
            F.count("file_name").alias("records"),
            F.expr("coalesce(sum(body_bytes), 0) AS body_bytes"),
        )
    )


def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download the seed lists' captures, convert them along with all earlier rows, and return the archive's records."""
    conversion = download_and_convert(
        *load_tables(spark, tables_dir, "curated_urls", "captures", "payloads"),
        DownloadFolder(spark, new_scratch_path(spark, "download")),
        new_scratch_path(spark, "archives"),
        ARCHIVE_NAME,
        earlier=load(spark, tables_dir, "manifests"),
        link_prefix=TABLE_LINK_PREFIX,
        fallback_date=FALLBACK_DATE,
    )
    return with_body_size_and_digest(conversion.archive.records()).select(
        *_RECORD_COLUMNS, "body_sha256"
    )


def archives_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest and convert into one archive per category, and return their counts."""
    tables = load_tables(spark, tables_dir, "curated_urls", "captures", "payloads")
    return convert_by_category(
        *tables,
        new_scratch_path(spark, "archives"),
        ARCHIVE_NAME,
        link_prefix=TABLE_LINK_PREFIX,
    )


def conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the counts that converting the manifests would produce, without reading payload contents."""
    return records.conversion_summary(
        *load_tables(spark, tables_dir, "manifests", "payloads")
    )


def conversion_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each manifest row's route and outcome, and the date, content type and size its record would have."""
    rows = records.preview_records(
        *load_tables(spark, tables_dir, "manifests", "payloads")
    )
    return rows.fillna({"warc_date": FALLBACK_DATE}).select(
        "manifest_id",
        "url_origin",
        "file_path",
        "route",
        "warc_date",
        "content_type",
        "outcome",
        "body_bytes",
    )


def success_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records that would be written as 200 OK, with their original `response`."""
    rows = with_body_size_and_digest(
        records.build_success_records(
            *load_tables(spark, tables_dir, "manifests", "payloads")
        )
    )
    return rows.select(
        *_RECORD_COLUMNS, "content_type", "response", "body_bytes", "body_sha256"
    )


def error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the empty records that would be written for status 404 and 500. No payloads are needed."""
    manifests = load(spark, tables_dir, "manifests")
    rows = records.build_not_found_records(manifests).unionByName(
        records.build_server_error_records(manifests)
    )
    return rows.select(*_RECORD_COLUMNS, "content_type", "body_bytes")
