"""Queries that operate on existing WARC archives."""

from pyspark.sql import DataFrame, SparkSession

from pagekeep.plans import archives, extracts, repairs
from pagekeep.scratch import new_scratch_output, new_scratch_path
from pagekeep.sources.tables import (
    TABLE_LINK_HEADER,
    TABLE_LINK_PREFIX,
    load,
    load_tables,
)


def verify_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each file's counts of readable records, unreadable bytes and digest mismatches, with a verdict."""
    return archives.verify(load(spark, tables_dir, "warc_files"))


def merge_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the files into one deduplicated archive, and return each response's source file and offset."""
    merged = archives.merge(
        load(spark, tables_dir, "warc_files"),
        new_scratch_path(spark, "archives"),
        "merged",
    )
    return merged.index().select(
        "target_uri",
        "warc_date",
        "body_sha256",
        "source_file",
        "source_offset",
        "copies",
    )


def unpack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the responses into a manifest and payloads, and return the manifest."""
    return archives.unpack(
        load(spark, tables_dir, "warc_files"), new_scratch_output(spark, "unpacked")
    )


def append_to_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write downloaded captures that aren't archived yet to new files, and return the added records."""
    tables = load_tables(spark, tables_dir, "manifests", "payloads", "warc_files")
    added = archives.extend(*tables, new_scratch_path(spark, "archives"), "additions")
    return added.index().select("target_uri", "warc_date", "status_line", "body_sha256")


def extract_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each collection's requested records (one-week period) into its own archive, and return their sources."""
    args = (
        *load_tables(spark, tables_dir, "curated_urls", "warc_files"),
        new_scratch_path(spark, "archives"),
        "extracts",
    )
    extracted = extracts.extract(
        *args,
        period="week",
        link_prefix=TABLE_LINK_PREFIX,
        link_header=TABLE_LINK_HEADER
    )
    return extracted.index().drop("file_name", "record_offset")


def redact_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write access copies excluding captures that are no longer in the index, and return per-file removal counts."""
    return repairs.redact(
        *load_tables(spark, tables_dir, "warc_files", "captures"),
        new_scratch_output(spark, "redacted")
    )


def salvage_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover intact records from corrupt files, and return spans covering every byte of those files."""
    return repairs.salvage(
        load(spark, tables_dir, "warc_files"), new_scratch_output(spark, "salvaged")
    )


def restore_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore missing and corrupt payloads from copies in the store or the archives, and return the source of each."""
    tables = load_tables(spark, tables_dir, "captures", "payloads", "warc_files")
    return repairs.restore(*tables, new_scratch_output(spark, "restored"))
