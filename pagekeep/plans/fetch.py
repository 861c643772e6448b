"""Download mode for an archive that is only accessible over HTTP.

Writes to the same download folder as `download`, publishing one part with a `log` per completed batch. An interrupted
run loses at most one batch, and failed requests are retried by the next run.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions.media import content_type_from_path, extension_for_content_type
from pagekeep.functions.text import sanitize_filename
from pagekeep.functions.urls import extract_host, extract_path
from pagekeep.operators.captures import CAPTURE_KEY
from pagekeep.operators.seeds import filter_rejected_seeds, build_requests
from pagekeep.operators.selection import filter_pending_captures
from pagekeep.plans.download import DownloadFolder, write_run_manifest, save_payloads
from pagekeep.reports.planning import merge_overlapping_windows
from pagekeep.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    temporary_table,
)
from pagekeep.sources.remote import RemoteArchive

_WINDOW_KEY = ["page", "window_start", "window_end"]
_LISTING_SCHEMA = ", ".join(
    f"{name} string" for name in (*_WINDOW_KEY, *CAPTURE_KEY, "error")
)


def _build_file_path() -> Column:
    """Build a path that is safe on any file system and whose extension determines the capture's content type."""
    extension = extension_for_content_type(
        content_type_from_path(F.substring_index(extract_path("url_origin"), "?", 1))
    )
    file_name = F.concat_ws(".", F.sha2("url_origin", 256), extension)
    return F.concat_ws(
        "/",
        sanitize_filename(extract_host("url_origin")),
        sanitize_filename(F.col("capture_time")),
        file_name,
    )


def fetch(
    seeds: DataFrame,
    archive: RemoteArchive,
    folder: DownloadFolder,
    *,
    period: str = "day",
    reset: bool = False,
    captures_per_worker: int = 20_000,
    stop_after: int | None = None,
) -> DataFrame:
    """List and fetch the captures requested by `seeds` that are missing from `folder`; return its full manifest.

    Overlapping windows are merged and queried once. Bodies are fetched in batches of about `captures_per_worker` per
    worker; `stop_after` ends the run after that many batches.
    """
    windows = merge_overlapping_windows(
        build_requests(seeds, link_prefix=archive.link_prefix), period
    )
    if not reset:
        completed_windows = folder.read("listing", _LISTING_SCHEMA).filter(
            "url_origin IS NULL AND error IS NULL"
        )
        windows = windows.join(completed_windows, _WINDOW_KEY, "left_anti")
    with folder.publish("listing", replace=reset) as part:
        filter_rejected_seeds(seeds, archive.link_prefix).write.parquet(
            f"{part}/rejected_links"
        )
        archive.list_captures(windows).write.parquet(f"{part}/listing")

    listed_captures = (
        folder.read("listing", _LISTING_SCHEMA).select(CAPTURE_KEY).dropna().distinct()
    )
    pending, metrics = materialize_with_metrics(
        filter_pending_captures(listed_captures, folder.manifest()),
        "pending",
        n=F.count("*"),
    )
    num_batches = math.ceil(metrics["n"] / (captures_per_worker * archive.workers))
    with_batch_id = pending.withColumn(
        "step", F.pmod(F.xxhash64(*CAPTURE_KEY), F.lit(max(num_batches, 1)))
    )
    batches = materialize(
        with_batch_id.repartition("step"), "steps", partition_by=["step"]
    )
    for batch_id in range(num_batches)[:stop_after]:
        batch = batches.filter(F.col("step") == batch_id)
        file_path = F.when(F.col("response").startswith("2"), _build_file_path())
        fetched = archive.fetch_bodies(batch).withColumn("file_path", file_path)
        with temporary_table(fetched, "fetched") as attempts, folder.publish() as part:
            write_run_manifest(attempts.filter("error IS NULL"), part)
            save_payloads(attempts.filter("file_path IS NOT NULL"), part)
            attempts.drop("content").withColumn(
                "fetched_at", F.current_timestamp()
            ).write.parquet(f"{part}/log")
    release(pending, batches)
    return folder.manifest()
