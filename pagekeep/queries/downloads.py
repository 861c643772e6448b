"""Queries for running downloads and planning harvests from curated seed lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekeep.operators import seeds
from pagekeep.operators.records import conversion_summary
from pagekeep.operators.selection import (
    HARVEST_COLUMNS,
    build_harvest_manifest,
    select_captures,
)
from pagekeep.plans import curation
from pagekeep.plans.collection_runs import run_all
from pagekeep.plans.deliveries import deliver
from pagekeep.plans.download import DownloadFolder, download, download_concurrently
from pagekeep.plans.list_checks import check_lists
from pagekeep.plans.retries import download_retrying
from pagekeep.queries.conversions import FALLBACK_DATE
from pagekeep.reports import planning
from pagekeep.scratch import new_scratch_output, new_scratch_path
from pagekeep.sources.manifests import read_seeds
from pagekeep.sources.stores import write_stores
from pagekeep.sources.tables import (
    TABLE_LINK_HEADER,
    TABLE_LINK_PREFIX,
    load,
    load_tables,
)

_LIST_FORMAT = {"link_header": TABLE_LINK_HEADER, "link_prefix": TABLE_LINK_PREFIX}


def _load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeds.build_requests(
        load(spark, tables_dir, "curated_urls"), link_prefix=TABLE_LINK_PREFIX
    )


def listed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the seed URLs that a download would read from each seed list file."""
    return seeds.select_seed_urls(
        read_seeds(load(spark, tables_dir, "list_files"), TABLE_LINK_HEADER)
    )


def check_list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each seed list file and report its valid links, rejected rows by reason, and overall result."""
    output = new_scratch_output(spark, "list-check")
    return check_lists(
        load(spark, tables_dir, "list_files"),
        output,
        TABLE_LINK_HEADER,
        TABLE_LINK_PREFIX,
    )


def parse_archive_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each curated link into its timestamp, URL and day and week windows, or a reject reason if invalid."""
    parsed = seeds.parse_seeds(
        load(spark, tables_dir, "curated_urls"), link_prefix=TABLE_LINK_PREFIX
    )
    return seeds.with_window(seeds.with_window(parsed, "day"), "week").select(
        "collection_id",
        "archive_link",
        "reject_reason",
        "request_time",
        "archived_url",
        "day_start",
        "day_end",
        "week_start",
        "week_end",
    )


def harvest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize a dry-run conversion of all captures within a day of the curated links. Nothing is written."""
    curated, captures, payloads = load_tables(
        spark, tables_dir, "curated_urls", "captures", "payloads"
    )
    return conversion_summary(
        build_harvest_manifest(curated, captures, link_prefix=TABLE_LINK_PREFIX),
        payloads,
    )


def download_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume a download, recording only the captures that are not in an earlier manifest."""
    curated, captures, manifests = load_tables(
        spark, tables_dir, "curated_urls", "captures", "manifests"
    )
    folder = DownloadFolder(spark, new_scratch_path(spark, "download"))
    return download(
        curated, captures, folder, earlier=manifests, link_prefix=TABLE_LINK_PREFIX
    ).select(HARVEST_COLUMNS)


def download_week_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset a folder with existing manifests, download with the week window, and return the resulting manifest."""
    curated, captures, manifests = load_tables(
        spark, tables_dir, "curated_urls", "captures", "manifests"
    )
    folder = DownloadFolder(spark, new_scratch_path(spark, "download"))
    folder.adopt(manifests)
    download(
        curated,
        captures,
        folder,
        period="week",
        reset=True,
        link_prefix=TABLE_LINK_PREFIX,
    )
    return folder.manifest().select(HARVEST_COLUMNS)


def download_with_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download from an intermittently failing archive and return each URL's outcome after up to three attempts."""
    tables = load_tables(
        spark, tables_dir, "curated_urls", "captures", "payloads", "remote_faults"
    )
    return download_retrying(
        *tables,
        DownloadFolder(spark, new_scratch_path(spark, "download")),
        **_LIST_FORMAT
    )


def concurrent_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download curated and list-file links concurrently into one folder and report which run recorded each capture."""
    curated, list_files, captures = load_tables(
        spark, tables_dir, "curated_urls", "list_files", "captures"
    )
    folder = DownloadFolder(spark, new_scratch_path(spark, "download"))
    folder.adopt(load(spark, tables_dir, "manifests"))
    seeds_by_run = {
        "curated": curated,
        "delivered": read_seeds(list_files, TABLE_LINK_HEADER),
    }
    recorded_captures = download_concurrently(
        seeds_by_run, captures, folder, link_prefix=TABLE_LINK_PREFIX
    )
    return recorded_captures.withColumn(
        "wanted_by", F.expr("IF(size(wanted_by) = 1, wanted_by[0], 'both')")
    )


def serve_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the capture and payload lookup stores, serve each seed list from them, and report each delivery."""
    stores = write_stores(
        *load_tables(spark, tables_dir, "captures", "payloads"),
        new_scratch_path(spark, "stores")
    )
    return deliver(
        load(spark, tables_dir, "list_files"),
        *stores,
        new_scratch_output(spark, "deliveries"),
        **_LIST_FORMAT
    )


def run_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each collection in its configured mode and report what it downloaded and wrote, or why it was rejected."""
    tables = load_tables(
        spark,
        tables_dir,
        "collections",
        "curated_urls",
        "captures",
        "manifests",
        "payloads",
    )
    output = new_scratch_output(spark, "collections")
    return run_all(
        *tables, output, fallback_date=FALLBACK_DATE, link_prefix=TABLE_LINK_PREFIX
    )


def request_capture_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each link with the capture index rows it matches within a day."""
    pairs = select_captures(
        _load_requests(spark, tables_dir), load(spark, tables_dir, "captures")
    )
    return pairs.select(
        "archive_link", "url_origin", "capture_time", "response", "offset_seconds"
    )


def exact_url_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the captures of the exact linked pages within a week of each link."""
    return planning.select_exact_page_captures(
        _load_requests(spark, tables_dir), load(spark, tables_dir, "captures")
    )


def import_curated_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import new links from the seed list files into the curated URLs and return each row's outcome."""
    list_files, curated = load_tables(spark, tables_dir, "list_files", "curated_urls")
    output = new_scratch_output(spark, "lists")
    return curation.import_lists(
        list_files, curated, output, TABLE_LINK_PREFIX, TABLE_LINK_HEADER
    )


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each link's capture coverage for the day and week windows."""
    return planning.compute_request_coverage(
        _load_requests(spark, tables_dir), load(spark, tables_dir, "captures")
    )


def nearest_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest successful capture for each link, to repair links with no captures in their window."""
    return planning.find_nearest_successful_captures(
        _load_requests(spark, tables_dir), load(spark, tables_dir, "captures")
    )


def site_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a snapshot of each linked site as of the link's timestamp, with one stored capture per page."""
    return planning.build_site_snapshots(
        _load_requests(spark, tables_dir),
        *load_tables(spark, tables_dir, "captures", "payloads")
    )


def merge_request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the overlapping week windows of each page."""
    return planning.merge_overlapping_windows(_load_requests(spark, tables_dir))


def category_harvest_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each category's harvest size for the day and week windows."""
    return planning.compute_category_sizes(
        *load_tables(spark, tables_dir, "curated_urls", "captures"), TABLE_LINK_PREFIX
    )


def collection_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the download progress of each collection."""
    tables = load_tables(
        spark, tables_dir, "collections", "curated_urls", "captures", "manifests"
    )
    return planning.compute_download_progress(*tables, link_prefix=TABLE_LINK_PREFIX)


def collection_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pairwise harvest overlap between collections."""
    return planning.compute_harvest_overlap(
        *load_tables(spark, tables_dir, "curated_urls", "captures"), TABLE_LINK_PREFIX
    )


def listed_url_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find seed list entries whose archive link points to a different URL than the curator recorded."""
    return planning.find_url_drift(
        *load_tables(spark, tables_dir, "curated_urls", "captures"), TABLE_LINK_PREFIX
    )


def reduce_request_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a seed list with the same week-window coverage but no redundant links, and report the retained links."""
    requests = _load_requests(spark, tables_dir)
    captures = load(spark, tables_dir, "captures")
    output = new_scratch_output(spark, "reduced-list")
    return curation.publish_reduced_list(
        requests, captures, output, link_header=TABLE_LINK_HEADER
    )
