"""Validate seed lists before a download, so that a wrong column or prefix isn't mistaken for an empty harvest."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.seeds import LINK_PREFIX, parse_seeds
from pagekeep.scratch import store, temporary_table
from pagekeep.sources.csv_files import read_headers
from pagekeep.sources.manifests import LIST_SEPARATOR, LINK_HEADER, read_seeds
from pagekeep.sources.outputs import VersionedOutput

logger = logging.getLogger(__name__)

FINDINGS = ("no_link", "bad_url", "bad_timestamp", "usable")

_VERDICT_EXPR = """
    CASE WHEN NOT has_column THEN 'no_column' WHEN row_count = 0 THEN 'no_rows' WHEN usable = 0 THEN 'unusable'
         WHEN usable < row_count THEN 'partly_usable' ELSE 'usable' END AS verdict
"""


def check_lists(
    list_files: DataFrame,
    output: VersionedOutput,
    link_header: str = LINK_HEADER,
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Validate seed lists and publish `rejected_links` (with file name and reason) and a per-file `report`.

    Returns the report: row counts by finding, the number of distinct usable links as `requests`, and a `verdict`.
    """
    reason_expr = "IF(archive_link IS NULL, 'no_link', coalesce(reject_reason, 'usable')) AS reason"
    parsed = parse_seeds(read_seeds(list_files, link_header), link_prefix)
    files = read_headers(list_files, LIST_SEPARATOR).withColumn(
        "has_column", F.array_contains("header", link_header)
    )
    links = parsed.selectExpr("file_name", "archive_link", reason_expr)
    with temporary_table(links, "links") as links, output.publish(replace=True) as part:
        links.filter("reason != 'usable'").write.parquet(f"{part}/rejected_links")
        counts = links.groupBy("file_name").agg(
            F.count("*").alias("row_count"),
            *(F.count_if(F.col("reason") == name).alias(name) for name in FINDINGS),
            F.expr(
                "count(DISTINCT IF(reason = 'usable', archive_link, NULL)) AS requests"
            ),
        )
        report = (
            files.join(counts, "file_name", "left")
            .fillna(0)
            .selectExpr(*counts.columns, _VERDICT_EXPR)
        )
        report = store(report, f"{part}/report")
    logger.info("links by finding: %s", count_links_by_finding(report))
    return report


def count_links_by_finding(report: DataFrame) -> dict[str, int]:
    """Return the link count for each finding, summed over all files in the report."""
    return (
        report.selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in FINDINGS))
        .first()
        .asDict()
    )
