"""Download with retries from an archive that fails intermittently, logging every attempt.

Each request fetches a *listing* from its link's URL. Each capture in a successful listing is then fetched from its own
URL. In addition to the usual download tables (see `download`), a run's part contains:

* `attempts/`: one row per `kind` and `address`, with its `tries`, `outcome` and `last_refusal`
* `tries/`: one row per individual attempt
* `given_up/`: a seed list of the requests that exhausted their retries, for use in a later download
* `summary.json`: the counts of attempts and of successful and failed URLs
"""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.attempts import (
    collect_failures_by_address,
    build_attempt_log,
    with_retry_outcome,
)
from pagekeep.operators.balancing import Payloads
from pagekeep.operators.joins import skew_join
from pagekeep.operators.seeds import (
    LINK_PREFIX,
    period_to_seconds,
    filter_rejected_seeds,
    build_requests,
)
from pagekeep.operators.selection import (
    HARVEST_COLUMNS,
    Captures,
    build_harvest_manifest,
)
from pagekeep.plans.download import DownloadFolder, with_bytes_saved
from pagekeep.scratch import materialize, scratch_scope, store
from pagekeep.sources.manifests import LINK_HEADER, write_seeds
from pagekeep.sources.storage import SparkFolder
from pagekeep.sources.tables import require_columns

logger = logging.getLogger(__name__)

_ATTEMPT_COLUMNS = ["kind", "address", "tries", "outcome", "last_refusal"]
_ATTEMPT_AGGREGATES = (
    "coalesce(sum(tries), 0) AS tries",
    "count_if(outcome = 'answered') AS answered",
    "count_if(outcome = 'given_up') AS given_up",
)


@scratch_scope()
def download_retrying(
    seeds: DataFrame,
    captures: Captures,
    payloads: Payloads,
    faults: DataFrame,
    folder: DownloadFolder,
    *,
    max_tries: int = 3,
    period: str = "day",
    link_prefix: str = LINK_PREFIX,
    link_header: str = LINK_HEADER,
) -> DataFrame:
    """Download the captures requested by `seeds` into `folder`, retrying on `faults` for up to `max_tries` attempts.

    Requests are deduplicated by URL, and captures already recorded in the folder are skipped. Returns the run's
    attempts, with `bytes_saved` for each successful capture: the total size of its distinct files.
    """
    period_to_seconds(period)
    require_columns(captures, "the capture index", *HARVEST_COLUMNS)
    require_columns(payloads, "the payload table", "file_path", "content")
    state = folder.state()
    failures = materialize(collect_failures_by_address(faults, max_tries), "refusals")

    def attempt_requests(kind: str, links: DataFrame, address: Column) -> DataFrame:
        requests = links.select(
            F.lit(kind).alias("kind"), address.alias("address"), "archive_link"
        ).distinct()
        return materialize(
            with_retry_outcome(requests, failures, max_tries), f"{kind}-attempts"
        )

    listings = attempt_requests(
        "listing", build_requests(seeds, link_prefix=link_prefix), F.col("archive_link")
    )
    manifest = build_harvest_manifest(
        _filter_answered(listings),
        captures,
        period,
        done=folder.manifest(state.parts),
        link_prefix=link_prefix,
    )
    manifest = materialize(
        manifest.withColumn("address", _build_capture_link(link_prefix, "id_/")),
        "listed",
    )
    fetches = attempt_requests(
        "capture",
        manifest.withColumn("archive_link", _build_capture_link(link_prefix, "/")),
        F.col("address"),
    )
    attempts = listings.unionByName(fetches)
    counts = attempts.selectExpr(*_ATTEMPT_AGGREGATES).first().asDict()

    def write_reports(part: str) -> None:
        filter_rejected_seeds(seeds, link_prefix).write.parquet(
            f"{part}/rejected_links"
        )
        store(attempts.select(_ATTEMPT_COLUMNS), f"{part}/attempts")
        store(build_attempt_log(attempts, "kind"), f"{part}/tries")
        failed = attempts.filter("outcome = 'given_up'").select(
            "archive_link", "kind", "address", "last_refusal"
        )
        write_seeds(failed, f"{part}/given_up", link_header)
        SparkFolder(folder.spark, part).write_text("summary.json", json.dumps(counts))

    fetched = skew_join(
        manifest, _filter_answered(fetches).select("address"), "address", "left_semi"
    )
    part = folder.add(fetched, state, payloads, write_reports)
    logger.info("downloaded into %s: %s", part, counts)

    files = folder.manifest([part]).select(
        _build_capture_link(link_prefix, "id_/").alias("address"), "file_path"
    )
    sizes = with_bytes_saved(files.distinct(), folder).groupBy(
        F.lit("capture").alias("kind"), "address"
    )
    sizes = sizes.agg(F.expr("coalesce(sum(bytes_saved), 0) AS bytes_saved"))
    return folder.read("attempts", parts=[part]).join(
        sizes, ["kind", "address"], "left"
    )


def _filter_answered(attempts: DataFrame) -> DataFrame:
    return attempts.filter("outcome = 'answered'")


def _build_capture_link(link_prefix: str, time_suffix: str) -> Column:
    """Build a capture's archive link. The suffix `id_/` after the timestamp requests the original, unmodified bytes."""
    return F.concat(
        F.lit(link_prefix), "capture_time", F.lit(time_suffix), "url_origin"
    )
