"""Audit and maintenance queries for the manifests and the payload store."""

from pyspark.sql import DataFrame, SparkSession

from pagekeep.operators import records
from pagekeep.operators.captures import find_invalid_timestamps
from pagekeep.plans import curation
from pagekeep.plans.replay import publish_browsable
from pagekeep.plans.text_index import TextIndex
from pagekeep.reports import audits
from pagekeep.scratch import new_scratch_output
from pagekeep.sources import manifests
from pagekeep.sources.tables import load, load_tables


def manifest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the pending manifest files in the download folder and their rows."""
    combined = manifests.combine_manifests(
        load(spark, tables_dir, "manifest_files"), every_column=False
    )
    return manifests.compute_manifest_stats(combined)


def manifest_folder_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the row count, malformed rows and missing columns of each file in the download folder."""
    return audits.audit_manifest_files(load(spark, tables_dir, "manifest_files"))


def missing_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the manifest rows that a conversion skips because their payload is missing."""
    skipped = records.missing_payloads(
        *load_tables(spark, tables_dir, "manifests", "payloads")
    )
    return skipped.select(
        "manifest_id", "url_origin", "capture_time", "response", "file_path"
    )


def invalid_capture_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the manifest rows whose records would use the fallback date, with the reason for each."""
    invalid = find_invalid_timestamps(load(spark, tables_dir, "manifests"))
    return invalid.select("manifest_id", "url_origin", "capture_time", "reason")


def clean_default_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare literal and URL-aware removal of port 80 on each manifest row's origin and archive URLs."""
    comparison_columns = (
        "origin_literal",
        "archive_literal",
        "origin_clean",
        "archive_clean",
        "ways_differ",
    )
    comparison = audits.compare_port_cleaning(load(spark, tables_dir, "manifests"))
    return comparison.select("manifest_id", "capture_time", *comparison_columns)


def url_pair_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand each manifest row into one record for its origin URL and one for its archive URL."""
    pairs = records.build_url_pair_records(load(spark, tables_dir, "manifests"))
    return pairs.select(
        "manifest_id", "capture_time", "url_kind", "url", "content_type"
    )


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the captures that were attempted but never downloaded successfully, excluding 404s."""
    return audits.find_unresolved_captures(
        *load_tables(spark, tables_dir, "manifests", "payloads")
    )


def merge_manifest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a ledger of the latest attempts from the manifests, and upsert the download folder's rows into it."""
    ledger = new_scratch_output(spark, "ledger")
    curation.start_ledger(load(spark, tables_dir, "manifests"), ledger)
    return curation.merge_into_ledger(load(spark, tables_dir, "manifest_files"), ledger)


def reconcile_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find downloaded captures that are missing from the index or indexed with a different status."""
    return audits.find_index_discrepancies(
        *load_tables(spark, tables_dir, "manifests", "captures")
    )


def host_conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the expected conversion outcomes and payload bytes per host."""
    return audits.summarize_outcomes_by_host(
        *load_tables(spark, tables_dir, "manifests", "payloads")
    )


def status_rewrite_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize how a conversion maps each original HTTP status to an output status."""
    return audits.summarize_status_rewrites(
        *load_tables(spark, tables_dir, "manifests", "payloads")
    )


def content_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the content types inferred from file extensions with those sniffed from the leading bytes."""
    return audits.compare_content_types(load(spark, tables_dir, "payloads"))


def payload_fixity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find payloads that are missing, truncated or altered."""
    return audits.find_fixity_failures(
        *load_tables(spark, tables_dir, "captures", "payloads")
    )


def orphan_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find payloads not referenced by any index row, manifest row or pending manifest file. Nothing is deleted."""
    pending_manifest = manifests.read_manifest(
        load(spark, tables_dir, "manifest_files")
    )
    return audits.find_orphan_payloads(
        *load_tables(spark, tables_dir, "payloads", "captures", "manifests"),
        pending_manifest
    )


def compact_payload_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the payload store by content and report the space saved per distinct payload."""
    return curation.compact_store(
        load(spark, tables_dir, "payloads"), new_scratch_output(spark, "compact-store")
    )


def held_capture_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a compact membership filter of the downloaded captures and check the index against that filter alone."""
    filter_output = new_scratch_output(spark, "held-filter")
    curation.publish_held_filter(load(spark, tables_dir, "manifests"), filter_output)
    return curation.screen_captures(load(spark, tables_dir, "captures"), filter_output)


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic sample of up to ten files per collection and year for curator review."""
    return audits.sample_files(*load_tables(spark, tables_dir, "manifests", "payloads"))


def publish_browsable_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the downloaded pages with links rewritten to local copies and report the link counts for each copy."""
    written = publish_browsable(
        *load_tables(spark, tables_dir, "manifests", "payloads"),
        new_scratch_output(spark, "replay")
    )
    return written.selectExpr(
        "page",
        "capture_time",
        "rewritten",
        "unresolved",
        "sha2(content, 256) AS body_sha256",
    )


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a full-text index of the downloaded pages and return its entries."""
    index = TextIndex.build(
        *load_tables(spark, tables_dir, "manifests", "payloads"),
        new_scratch_output(spark, "text-index")
    )
    position_exprs = (
        "bigint(size(positions)) AS occurrences",
        "concat_ws(',', positions::array<string>) AS positions",
    )
    return index.entries().selectExpr(
        "word", "page", "capture_time", *position_exprs, "word_copies"
    )
