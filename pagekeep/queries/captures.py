"""Queries on the capture index: maintenance, size estimates, history and link analysis."""

from pyspark.sql import DataFrame, SparkSession

from pagekeep.functions.times import format_iso
from pagekeep.operators.captures import CAPTURE_KEY, with_capture_time
from pagekeep.operators.seeds import build_requests
from pagekeep.plans.curation import publish_index, publish_year_sketches
from pagekeep.reports import estimates, history, links
from pagekeep.scratch import new_scratch_output
from pagekeep.sources.tables import TABLE_LINK_PREFIX, load, load_tables


def capture_time_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each index row's capture time as a timestamp, calendar fields and formatted strings."""
    fields = with_capture_time(load(spark, tables_dir, "captures").select(CAPTURE_KEY))
    return fields.withColumn("warc_date", format_iso("compact"))


def publish_capture_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return a validated index with one row per page and second, partitioned by year."""
    return publish_index(
        load(spark, tables_dir, "captures"), new_scratch_output(spark, "index")
    ).select(
        "page",
        "capture_time",
        "host",
        "capture_year",
        "url_origin",
        "status",
        "digest",
        "file_path",
        "source_rows",
    )


def page_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the versions of each page and the interval in which each was observed."""
    return history.get_page_versions(load(spark, tables_dir, "captures"))


def vanished_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pages that were once served and later not found, and when they disappeared."""
    return history.find_vanished_pages(load(spark, tables_dir, "captures"))


def crawl_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the crawl sessions for each host, which indicate the period needed to cover a whole site."""
    return history.sessionize_crawl_visits(load(spark, tables_dir, "captures"))


def capture_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return capture counts by month, by year and in total."""
    return history.count_by_calendar_period(load(spark, tables_dir, "captures"))


def yearly_site_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each host's changes since its previous captured year."""
    return history.compute_yearly_changes(load(spark, tables_dir, "captures"))


def mirror_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairs of hosts with largely the same files, of which only one needs harvesting."""
    return history.find_mirror_hosts(load(spark, tables_dir, "captures"))


def host_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return host-to-host links by year, showing which targets are missing from the archive."""
    return links.count_yearly_host_links(
        *load_tables(spark, tables_dir, "captures", "payloads")
    )


def missing_embeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return images and scripts embedded in downloaded pages that have no stored copy within a day of the page."""
    return links.find_missing_embeds(
        *load_tables(spark, tables_dir, "manifests", "payloads")
    )


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the final target of each redirected page."""
    return links.resolve_redirect_chains(load(spark, tables_dir, "captures"))


def moved_site_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all host names used by each site, as inferred from redirects."""
    return links.group_hosts_by_redirect(load(spark, tables_dir, "captures"))


def link_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every host reachable by links from the seed hosts, with its hop count."""
    curated, captures, payloads = load_tables(
        spark, tables_dir, "curated_urls", "captures", "payloads"
    )
    return links.compute_link_distances(
        build_requests(curated, link_prefix=TABLE_LINK_PREFIX), captures, payloads
    )


def host_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each host's rank in the archived link graph."""
    return links.rank_hosts(*load_tables(spark, tables_dir, "captures", "payloads"))


def approx_archive_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish per-year sketches and use them to estimate yearly and cumulative distinct page and content counts."""
    sketches = publish_year_sketches(
        load(spark, tables_dir, "captures"), new_scratch_output(spark, "year-sketches")
    )
    return estimates.estimate_growth(sketches)


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate body size quantiles for each media type."""
    return estimates.estimate_size_quantiles(load(spark, tables_dir, "captures"))


def heavy_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hosts that account for at least 0.1% of the index."""
    return estimates.find_dominant_hosts(load(spark, tables_dir, "captures"))
