"""Extract each collection's archive from existing archives, so that only missing captures need to be downloaded.

A run publishes one part: a `collection-ID` subdirectory with the archive of each collection that has matches, the
standard `log`, and

* `still_wanted/`: a seed list of unmatched links for each collection
* `rejected_links/`, `damaged_files/`: invalid links and corrupt files
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.functions.digests import sha256
from pagekeep.functions.times import time_from_iso
from pagekeep.operators.balancing import join_contents
from pagekeep.operators.captures import filter_valid_captures
from pagekeep.operators.seeds import (
    LINK_PREFIX,
    period_to_seconds,
    filter_rejected_seeds,
    build_requests,
)
from pagekeep.operators.selection import match_requested_rows
from pagekeep.operators.timeline import join_nearest
from pagekeep.plans.archives import materialized_scan
from pagekeep.scratch import materialize, scratch_scope
from pagekeep.sources.manifests import LINK_HEADER, write_seeds
from pagekeep.sources.tables import require_columns
from pagekeep.sources.warc_reader import select_responses, scan_warc
from pagekeep.sources.warc_writer import Archive, get_archive_output, write_part

_RESPONSE_DEDUP_KEY = ["target_uri", "warc_date", "body_sha256"]


def extract(
    seeds: DataFrame,
    files: DataFrame,
    output_dir: str,
    name: str,
    *,
    period: str = "week",
    link_prefix: str = LINK_PREFIX,
    link_header: str = LINK_HEADER,
) -> Archive:
    """Copy, byte for byte, the responses in the archive `files` that match the links of each `collection_id`.

    Responses are deduplicated by URL, date and body, keeping the first by file and offset; the log records its
    `source_file` and `source_offset`. Files are decompressed once. Matching uses only metadata, and only the selected
    gzip members are shuffled.
    """
    require_columns(seeds, "the seed table", "collection_id")
    tolerance_seconds = period_to_seconds(period)
    output = get_archive_output(files.sparkSession, output_dir, name)
    scan = scan_warc(files, bodies=True, members=True)
    scan_columns = (
        "target_uri",
        "warc_date",
        sha256("body").alias("body_sha256"),
        "member",
    )
    with scratch_scope(), output.publish(replace=True) as part, materialized_scan(
        scan, part, *scan_columns
    ) as scanned:
        requests = materialize(
            build_requests(seeds, "collection_id", link_prefix=link_prefix), "requests"
        )
        selected = match_requested_rows(
            requests,
            _deduplicate_responses(select_responses(scanned)),
            tolerance_seconds,
            groups=["collection_id"],
        )
        selected = materialize(
            selected.select(
                "collection_id", *_RESPONSE_DEDUP_KEY, "source.*", "prefix", "epoch"
            ),
            "selected",
        )
        filter_rejected_seeds(seeds, link_prefix).write.parquet(
            f"{part}/rejected_links"
        )
        write_seeds(
            _find_unmatched_requests(requests, selected, tolerance_seconds),
            f"{part}/still_wanted",
            link_header,
            ("collection_id",),
        )

        records_to_copy = selected.drop("prefix", "epoch").distinct()
        records_to_copy = records_to_copy.selectExpr(
            "*", "source_offset || '/' || source_file AS place"
        )
        members = select_responses(scanned).selectExpr(
            "record_offset || '/' || file_name AS file_path", "member content"
        )
        records = (
            join_contents(records_to_copy, "place", members)
            .drop("place")
            .withColumnRenamed("content", "member")
        )
        records_by_collection = records.hint(
            "rebalance", "collection_id"
        ).sortWithinPartitions("collection_id")
        return write_part(
            records_by_collection,
            part,
            F.format_string("collection-%1$s/collection-%1$s", "collection_id"),
        )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response with a host and a valid date as a capture row with its `source` location."""
    first_source = F.expr(
        "min(struct(file_name AS source_file, record_offset AS source_offset)) AS source"
    )
    capture_columns = {
        "url_origin": F.col("target_uri"),
        "capture_time": time_from_iso("warc_date"),
        "response": F.lit(""),
    }
    return filter_valid_captures(
        responses.groupBy(_RESPONSE_DEDUP_KEY)
        .agg(first_source)
        .withColumns(capture_columns)
    )


def _find_unmatched_requests(
    requests: DataFrame, selected: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return the requests with no capture under their page prefix within `tolerance_seconds`.

    Checking only the nearest capture avoids generating every request-capture pair.
    """
    capture_times = selected.selectExpr("prefix AS page", "epoch", "true AS is_held")
    nearest = join_nearest(requests, capture_times, "page", "is_held")
    unmatched = nearest.filter(
        f"is_held IS NULL OR abs(nearest_epoch - epoch) > {tolerance_seconds}"
    )
    return unmatched.select("collection_id", "archive_link").hint(
        "rebalance", "collection_id"
    )
