"""Match captures to requests: a capture's page must start with the request's page, and its time be in the window.

Joining on host alone would produce a cross product of requests and captures for a popular site. Both conditions are
therefore rewritten as equi-join keys:

* Time is divided into *buckets* as wide as a request window, so each window overlaps two.
* A capture's page is truncated to each page length requested for its host and bucket. The resulting *prefix* can be
  compared to a request's page for equality.

To check whether *any* request matches a capture, the windows are first aggregated to one row per page and bucket (see
`aggregate_window_coverage`). Matching is then linear in the input size, regardless of how many requests overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.functions.text import strip_whitespace
from pagekeep.functions.times import DAY
from pagekeep.operators.captures import CAPTURE_KEY, filter_valid_captures
from pagekeep.operators.joins import skew_join, limit_broadcast_by_size
from pagekeep.operators.seeds import LINK_PREFIX, period_to_seconds, filter_valid_seeds
from pagekeep.sources.stores import CaptureIndex
from pagekeep.sources.tables import require_columns

Captures = DataFrame | CaptureIndex

HARVEST_COLUMNS = ["url_origin", "capture_time", "url_archive", "response", "file_path"]
IS_COVERED = "epoch <= covered_until OR epoch >= covered_from"

_BUCKET_JOIN_KEYS = ["prefix", "bucket"]


def time_bucket(epoch: str, radius: int) -> Column:
    return F.expr(f"floor(({epoch}) / {2 * radius})")


def explode_windows_to_buckets(df: DataFrame, radius: int) -> DataFrame:
    """Add a window of `radius` seconds on either side of `epoch`, and explode it to one row per overlapping `bucket`.

    An optional `reach` column overrides the window radius per row and must be at least `radius`.
    """
    row_radius = "reach" if "reach" in df.columns else radius
    windows = df.selectExpr(
        "*",
        f"epoch - {row_radius} AS start_epoch",
        f"epoch + {row_radius} AS end_epoch",
    )
    buckets = F.sequence(
        time_bucket("start_epoch", radius), time_bucket("end_epoch", radius)
    )
    return windows.withColumn("bucket", F.explode(buckets))


def aggregate_window_coverage(
    windows: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Aggregate the windows per key and bucket into the `covered_until` and `covered_from` bounds for `IS_COVERED`.

    This is lossless: no window is shorter than a bucket, so each covers the bucket's start or its end.
    """
    covers_bucket_start = f"start_epoch <= bucket * {2 * radius}"
    return windows.groupBy(*keys, "bucket").agg(
        F.expr(f"max(IF({covers_bucket_start}, end_epoch, NULL)) AS covered_until"),
        F.expr(f"min(IF({covers_bucket_start}, NULL, start_epoch)) AS covered_from"),
    )


def match_requested_rows(
    requests: DataFrame,
    df: DataFrame,
    radius: int = DAY,
    *,
    groups: Sequence[str] = (),
    match: str = "prefix",
) -> DataFrame:
    """Filter the validated rows in `df` to those matching a request, adding `bucket` and its page as `prefix`.

    Each row appears once per matching page and combination of `groups`. With `match="exact"`, a request matches only
    its own page. Triggers a scan of `requests` to check whether their windows are small enough to broadcast.
    """
    windows = explode_windows_to_buckets(requests, radius).withColumnRenamed(
        "page", "prefix"
    )
    used_columns = {*groups, *_BUCKET_JOIN_KEYS, "host", "start_epoch", "end_epoch"}
    windows = limit_broadcast_by_size(
        windows.select([name for name in windows.columns if name in used_columns])
    )
    df = df.withColumn("bucket", time_bucket("epoch", radius))
    if match == "exact":
        prefixed_df = df.withColumn("prefix", F.col("page"))
    elif match == "prefix":
        prefix_lengths = windows.groupBy("host", "bucket").agg(
            F.expr("collect_set(length(prefix)) AS lengths")
        )
        prefixed_df = (
            skew_join(df, prefix_lengths, ["host", "bucket"])
            .withColumn("prefix_length", F.explode("lengths"))
            .filter("prefix_length <= length(page)")
            .withColumn("prefix", F.expr("left(page, prefix_length)"))
            .drop("lengths", "prefix_length")
        )
    else:
        raise ValueError(f"match must be prefix or exact, not {match!r}")
    coverage = aggregate_window_coverage(windows, [*groups, "prefix"], radius)
    return (
        skew_join(prefixed_df, coverage, _BUCKET_JOIN_KEYS)
        .filter(IS_COVERED)
        .drop("covered_until", "covered_from")
    )


def pair_with_requests(
    requests: DataFrame, matched_df: DataFrame, radius: int = DAY
) -> DataFrame:
    """Join each row from `match_requested_rows` to every matching request, adding `offset_seconds` from its time."""
    windows = explode_windows_to_buckets(requests, radius).withColumnsRenamed(
        {"page": "prefix", "epoch": "request_epoch"}
    )
    return (
        skew_join(
            matched_df, limit_broadcast_by_size(windows.drop("host")), _BUCKET_JOIN_KEYS
        )
        .filter("epoch BETWEEN start_epoch AND end_epoch")
        .withColumn("offset_seconds", F.expr("epoch - request_epoch"))
        .drop("start_epoch", "end_epoch", "request_epoch")
    )


def sum_open_windows(
    points: DataFrame, windows: DataFrame, weights: Sequence[str], radius: int
) -> DataFrame:
    """For each point, sum the `weights` of the windows that share its `prefix` and `bucket` and contain its `epoch`.

    A running sum over the window boundaries (sweep line) avoids a range join between points and windows. It processes
    at most one row per second of a bucket.
    """
    bucket_start = f"bucket * {2 * radius}"
    start_fields = ", ".join(
        ["start_epoch AS epoch", *(f"{name} AS {name}" for name in weights)]
    )
    end_fields = ", ".join(
        ["end_epoch + 1 AS epoch", *(f"-{name} AS {name}" for name in weights)]
    )
    deltas = (
        windows.selectExpr(
            *_BUCKET_JOIN_KEYS,
            f"inline(array(struct({start_fields}), struct({end_fields})))",
        )
        .filter(f"epoch < {bucket_start} + {2 * radius}")
        .selectExpr(
            *_BUCKET_JOIN_KEYS,
            f"greatest(epoch, {bucket_start}) AS epoch",
            *weights,
            "false AS probed",
        )
    )
    running_window = (
        Window.partitionBy(_BUCKET_JOIN_KEYS)
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        deltas.union(
            points.selectExpr(
                *_BUCKET_JOIN_KEYS, "epoch", *["0" for _ in weights], "true"
            )
        )
        .groupBy(*_BUCKET_JOIN_KEYS, "epoch")
        .agg(
            F.max("probed").alias("probed"),
            *(F.sum(name).alias(name) for name in weights),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in weights})
        .filter("probed")
        .drop("probed")
    )
    return skew_join(points, totals, [*_BUCKET_JOIN_KEYS, "epoch"])


def load_candidate_captures(
    captures: Captures, requests: DataFrame, radius: int
) -> DataFrame:
    """Return the valid capture rows. For a `CaptureIndex`, read only the shards that the requests could match."""
    return filter_valid_captures(
        captures.reachable(requests, radius)
        if isinstance(captures, CaptureIndex)
        else captures
    )


def select_captures(
    requests: DataFrame, captures: Captures, period: str = "day", match: str = "prefix"
) -> DataFrame:
    """Join each request to every matching index row, reproducing the archive's query results."""
    radius = period_to_seconds(period)
    matched_df = match_requested_rows(
        requests,
        load_candidate_captures(captures, requests, radius),
        radius,
        match=match,
    )
    return pair_with_requests(requests, matched_df, radius)


def filter_pending_captures(
    matched_df: DataFrame, done: DataFrame | None, groups: Sequence[str] = ()
) -> DataFrame:
    """Drop captures already recorded in the `done` manifest for the same `groups`, regardless of response status."""
    if done is None:
        return matched_df
    require_columns(done, "the earlier manifest", *groups, *CAPTURE_KEY)
    # Spark can't split skewed partitions on the right side of an anti join, so deduplicate it before the shuffle.
    done_keys = done.select(
        *groups, "url_origin", strip_whitespace("capture_time").alias("capture_time")
    ).distinct()
    return skew_join(matched_df, done_keys, [*groups, *CAPTURE_KEY], "left_anti")


def build_harvest_manifest(
    seeds: DataFrame,
    captures: Captures,
    period: str = "day",
    *,
    done: DataFrame | None = None,
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Build a deduplicated manifest of the captures requested by `seeds` that are not yet recorded in `done`."""
    require_columns(captures, "the capture index", *HARVEST_COLUMNS)
    requests = filter_valid_seeds(seeds, link_prefix)
    radius = period_to_seconds(period)
    matched_df = match_requested_rows(
        requests, load_candidate_captures(captures, requests, radius), radius
    )
    return deduplicate_manifest(
        filter_pending_captures(select_manifest_columns(matched_df), done)
    )


def select_manifest_columns(df: DataFrame, *groups: str) -> DataFrame:
    """Select `groups` followed by the manifest columns. Only `redirect_url` is optional; it defaults to null."""
    redirect_url = (
        "redirect_url"
        if "redirect_url" in df.columns
        else "string(NULL) AS redirect_url"
    )
    return df.selectExpr(*groups, *HARVEST_COLUMNS, redirect_url)


def deduplicate_manifest(df: DataFrame, *groups: str) -> DataFrame:
    """Deduplicate on `groups` and `HARVEST_COLUMNS`, keeping the minimum `redirect_url`."""
    grouped = select_manifest_columns(df, *groups).groupBy(*groups, *HARVEST_COLUMNS)
    return grouped.agg(F.min("redirect_url").alias("redirect_url"))
