"""Planning reports that show curators what their seed lists would fetch before they start a download."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.functions.times import DAY, MIN_EPOCH, MAX_EPOCH, WEEK, epoch_to_time
from pagekeep.functions.urls import extract_host, url_to_page_key
from pagekeep.operators.captures import CAPTURE_KEY, filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import filter_stored_rows
from pagekeep.operators.seeds import (
    LINK_PREFIX,
    PERIODS,
    build_category_requests,
    period_to_seconds,
    build_requests,
    filter_valid_seeds,
)
from pagekeep.operators.selection import (
    IS_COVERED,
    time_bucket,
    pair_with_requests,
    match_requested_rows,
    sum_open_windows,
    aggregate_window_coverage,
    explode_windows_to_buckets,
)
from pagekeep.operators.set_cover import find_irredundant_cover
from pagekeep.operators.timeline import join_nearest, session_slot, with_session_start
from pagekeep.scratch import materialize


def select_exact_page_captures(
    requests: DataFrame, captures: DataFrame, period: str = "week"
) -> DataFrame:
    """Return the captures of each request's exact page within the period, each with its `index_rows` count."""
    radius_seconds = period_to_seconds(period)
    matched_captures = (
        match_requested_rows(
            requests, filter_valid_captures(captures), radius_seconds, match="exact"
        )
        .groupBy("prefix", "bucket", "epoch", *CAPTURE_KEY)
        .agg(F.count("*").alias("index_rows"))
    )
    pairs = pair_with_requests(requests, matched_captures, radius_seconds)
    return pairs.select("archive_link", *CAPTURE_KEY, "index_rows", "offset_seconds")


def _to_bucketed_points(requests: DataFrame, radius_seconds: int) -> DataFrame:
    return requests.select(
        "archive_link",
        "epoch",
        F.expr("page AS prefix"),
        time_bucket("epoch", radius_seconds).alias("bucket"),
    )


def _select_distinct_captures(
    requests: DataFrame, captures: DataFrame, radius_seconds: int
) -> DataFrame:
    matched_captures = match_requested_rows(
        requests, filter_valid_captures(captures), radius_seconds
    )
    return matched_captures.select(
        "prefix", "bucket", "page", "epoch", "url_origin"
    ).distinct()


def compute_request_coverage(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Compute `day_captures`, `week_captures`, `week_pages` and `has_own_capture` for each request.

    The range lookup is inverted: each capture counts toward the requests in a time interval around it. For
    `week_pages`, the interval is clipped to start after that of the page's previous capture, so each page counts once.
    """
    previous_end = F.lag("end_epoch").over(
        Window.partitionBy("prefix", "page", "bucket").orderBy("epoch")
    )
    weight_cols = ["day_captures", "week_captures", "week_pages", "own_captures"]
    intervals_expr = f"""
        stack(4,
            epoch - {DAY}, epoch + {DAY}, 1, 0, 0, 0,
            start_epoch, end_epoch, 0, 1, 0, 0,
            greatest(start_epoch, previous_end + 1), end_epoch, 0, 0, 1, 0,
            epoch, epoch, 0, 0, 0, int(page = prefix)
        ) AS (start_epoch, end_epoch, {", ".join(weight_cols)})
    """
    intervals = (
        explode_windows_to_buckets(
            _select_distinct_captures(requests, captures, WEEK), WEEK
        )
        .withColumn("previous_end", previous_end)
        .selectExpr("prefix", "bucket", intervals_expr)
        .filter(F.greatest(*weight_cols) > 0)
    )
    coverage = sum_open_windows(
        _to_bucketed_points(requests, WEEK), intervals, weight_cols, WEEK
    )
    return coverage.selectExpr(
        "archive_link", *weight_cols[:3], "own_captures > 0 AS has_own_capture"
    )


def _with_nearest_time(matches: DataFrame) -> DataFrame:
    return matches.withColumns(
        {
            "capture_time": epoch_to_time(F.col("nearest_epoch")),
            "offset_seconds": F.expr("nearest_epoch - epoch"),
        }
    )


def find_nearest_successful_captures(
    requests: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return the HTTP 200 capture of each request's page that is nearest in time, with no limit on the offset."""
    successful_captures = skew_join(
        filter_valid_captures(captures, "200"),
        requests.select("page").distinct(),
        "page",
        "left_semi",
    )
    matches = _with_nearest_time(
        join_nearest(requests, successful_captures, "page", "url_origin")
    )
    return matches.select("archive_link", *CAPTURE_KEY, "offset_seconds")


def build_site_snapshots(
    requests: DataFrame, captures: DataFrame, payloads: DataFrame, period: str = "week"
) -> DataFrame:
    """For each request and each page under its prefix, return the stored HTTP 200 capture nearest to the request time.

    Requests are joined to per-page aggregates instead of captures, so a frequently captured page adds only one row per
    request. That row holds the page's first and last capture around the request's bucket, and only requests that fall
    between the two need a nearest-time join.
    """
    radius_seconds = period_to_seconds(period)
    candidates = filter_stored_rows(
        match_requested_rows(
            requests, filter_valid_captures(captures, "200"), radius_seconds
        ),
        payloads,
    )
    candidates = materialize(
        candidates.select("prefix", "page", "epoch", "file_path"), "candidates"
    )
    page_bounds = (
        explode_windows_to_buckets(candidates, radius_seconds)
        .groupBy("prefix", "page", "bucket")
        .agg(
            F.min("epoch").alias("first_at"),
            F.max("epoch").alias("last_at"),
            F.expr("min(struct(epoch, file_path)).file_path AS first_path"),
            F.expr("min(struct(-epoch, file_path)).file_path AS last_path"),
        )
    )
    request_pages = materialize(
        skew_join(
            page_bounds,
            _to_bucketed_points(requests, radius_seconds),
            ["prefix", "bucket"],
        )
        .filter(
            f"epoch BETWEEN first_at - {radius_seconds} AND last_at + {radius_seconds}"
        )
        .selectExpr(
            "archive_link",
            "prefix",
            "page",
            "bucket",
            "epoch",
            "CASE WHEN epoch <= first_at THEN first_at WHEN epoch >= last_at THEN last_at END AS nearest_epoch",
            "CASE WHEN epoch <= first_at THEN first_path WHEN epoch >= last_at THEN last_path END AS file_path",
        ),
        "request-pages",
    )
    unresolved = request_pages.filter("nearest_epoch IS NULL").drop(
        "nearest_epoch", "file_path"
    )
    matches = request_pages.filter("nearest_epoch IS NOT NULL").unionByName(
        _find_nearest_in_window(unresolved, candidates, radius_seconds)
    )
    return _with_nearest_time(matches).select(
        "archive_link", "page", "capture_time", "file_path", "offset_seconds"
    )


def _find_nearest_in_window(
    request_pages: DataFrame, candidates: DataFrame, radius_seconds: int
) -> DataFrame:
    """Join each request-page pair to its nearest candidate, dropping pairs with none within `radius_seconds`."""
    join_keys = ["prefix", "page"]
    candidates = materialize(
        skew_join(
            candidates,
            request_pages.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        ),
        "searched",
    )
    coverage = aggregate_window_coverage(
        explode_windows_to_buckets(candidates, radius_seconds),
        join_keys,
        radius_seconds,
    )
    covered_pairs = (
        skew_join(request_pages, coverage, [*join_keys, "bucket"])
        .filter(IS_COVERED)
        .select(request_pages.columns)
    )
    return join_nearest(covered_pairs, candidates, "page", "file_path")


def merge_overlapping_windows(requests: DataFrame, period: str = "week") -> DataFrame:
    """Merge each page's overlapping request windows and count the `requests` in each merged window."""
    radius_seconds = period_to_seconds(period)
    slots = requests.groupBy("page", session_slot("epoch", 2 * radius_seconds)).agg(
        F.min("epoch").alias("first_at"),
        F.max("epoch").alias("last_at"),
        F.count("*").alias("requests"),
    )
    return (
        with_session_start(slots, "page", 2 * radius_seconds)
        .groupBy("page", "session_start")
        .agg(F.max("last_at").alias("last_at"), F.sum("requests").alias("requests"))
        .select(
            "page",
            epoch_to_time(
                F.expr(f"greatest(session_start - {radius_seconds}, {MIN_EPOCH})")
            ).alias("window_start"),
            epoch_to_time(
                F.expr(f"least(last_at + {radius_seconds}, {MAX_EPOCH})")
            ).alias("window_end"),
            "requests",
        )
    )


def compute_category_sizes(
    seeds: DataFrame, captures: DataFrame, link_prefix: str = LINK_PREFIX
) -> DataFrame:
    """Compute the request, capture, host and byte totals for each category and period."""
    stack_args = ", ".join(
        f"'{name.upper()}', {radius_seconds}"
        for name, radius_seconds in PERIODS.items()
    )
    group_cols = ["category", "period_name"]
    requests = build_category_requests(seeds, link_prefix).selectExpr(
        "*", f"stack({len(PERIODS)}, {stack_args}) AS (period_name, reach)"
    )
    sizes = (
        match_requested_rows(
            requests, filter_valid_captures(captures), groups=group_cols
        )
        .groupBy(*group_cols, "host", "url_origin", "epoch")
        .agg(F.expr("greatest(max(byte_count), 0) AS bytes"))
        .groupBy(group_cols)
        .agg(
            F.expr("count(*) AS captures"),
            F.expr("count(DISTINCT host) AS hosts"),
            F.expr("sum(bytes) total_bytes"),
        )
    )
    return (
        requests.groupBy(group_cols)
        .agg(F.count("*").alias("requests"))
        .join(sizes, group_cols, "left")
        .fillna(0)
    )


def find_url_drift(
    seeds: DataFrame, captures: DataFrame, link_prefix: str = LINK_PREFIX
) -> DataFrame:
    """Find seeds whose archive link and `url` point to different pages, and count the HTTP 200 captures of `url`."""
    seed_cols = ["collection_id", "url", "archive_link"]
    drifted_seeds = (
        filter_valid_seeds(seeds.select(seed_cols).distinct(), link_prefix)
        .filter(url_to_page_key("url") != F.col("page"))
        .select(
            *seed_cols,
            F.when(extract_host("url") == F.col("host"), "other_path")
            .otherwise("other_host")
            .alias("drift"),
            url_to_page_key("url").alias("page"),
        )
    )
    capture_counts = (
        skew_join(
            filter_valid_captures(captures, "200"),
            drifted_seeds.select("page").distinct(),
            "page",
            "left_semi",
        )
        .groupBy("page")
        .agg(F.count_distinct("epoch").alias("times"))
    )
    return skew_join(drifted_seeds, capture_counts, "page", "left").selectExpr(
        *seed_cols, "drift", "coalesce(times, 0) listed_captures"
    )


def flag_required_requests(
    requests: DataFrame, captures: DataFrame, period: str = "week"
) -> DataFrame:
    """Count each request's `captures` and flag as `kept` a non-redundant subset that covers the same captures.

    For each page and bucket, the first and last requests cover every capture that the others match. This limits the
    set cover to at most four candidate requests per capture and prefix.
    """
    radius_seconds = period_to_seconds(period)
    matched_captures = materialize(
        _select_distinct_captures(requests, captures, radius_seconds), "selected"
    )
    intervals = explode_windows_to_buckets(matched_captures, radius_seconds).withColumn(
        "captures", F.lit(1)
    )
    capture_counts = materialize(
        sum_open_windows(
            _to_bucketed_points(requests, radius_seconds),
            intervals,
            ["captures"],
            radius_seconds,
        ),
        "links",
    )

    boundary_requests = (
        capture_counts.filter("captures > 0")
        .withColumn("request", F.struct("epoch", "archive_link", "captures"))
        .groupBy("prefix", "bucket")
        .agg(F.expr("array_distinct(array(min(request), max(request))) AS ends"))
        .selectExpr("prefix AS page", "inline(ends)")
    )
    # Prefer requests that cover more captures. Break ties between similar counts by hash to reduce iterations.
    priority_expr = "struct(-floor(log2(captures)) AS size, xxhash64(archive_link) AS lot, archive_link)"
    candidates = (
        pair_with_requests(boundary_requests, matched_captures, radius_seconds)
        .groupBy("page", "epoch")
        .agg(F.expr(f"sort_array(collect_set({priority_expr})) AS choices"))
    )
    required_requests = find_irredundant_cover(candidates).selectExpr(
        "choice.archive_link", "true AS kept"
    )
    return capture_counts.join(required_requests, "archive_link", "left").selectExpr(
        "archive_link", "captures", "kept IS NOT NULL AS kept"
    )


def compute_download_progress(
    collections: DataFrame,
    seeds: DataFrame,
    captures: DataFrame,
    manifests: DataFrame,
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Count each collection's requested captures by status: downloaded by it, downloaded only by others, or pending."""
    radius_by_collection = collections.selectExpr(
        "collection_id", f"IF(lower(period_name) = 'week', {WEEK}, {DAY}) AS reach"
    )
    requests = skew_join(
        build_requests(seeds, "collection_id", link_prefix=link_prefix),
        radius_by_collection,
        "collection_id",
    )
    matched_captures = match_requested_rows(
        requests, filter_valid_captures(captures), groups=["collection_id"]
    )
    downloaded_captures = filter_valid_captures(manifests).selectExpr(
        "collection_id", *CAPTURE_KEY, "false AS is_wanted", "true AS is_own"
    )
    progress = (
        matched_captures.selectExpr(
            "collection_id", *CAPTURE_KEY, "true AS is_wanted", "false AS is_own"
        )
        .unionByName(downloaded_captures)
        .groupBy("collection_id", *CAPTURE_KEY)
        .agg(F.max("is_wanted").alias("is_wanted"), F.max("is_own").alias("is_own"))
        # Each capture now has at most one row per collection, so the window partitions are small.
        .withColumn("is_held", F.max("is_own").over(Window.partitionBy(CAPTURE_KEY)))
        .filter("is_wanted")
        .groupBy("collection_id")
        .agg(
            F.expr("count(*) AS wanted"),
            F.expr("count_if(is_own) AS held_own"),
            F.expr("count_if(is_held AND NOT is_own) AS held_elsewhere"),
            F.expr("count_if(NOT is_held) AS pending"),
        )
    )
    return (
        collections.select("collection_id")
        .join(
            requests.groupBy("collection_id").agg(F.count("*").alias("requests")),
            "collection_id",
            "left",
        )
        .join(progress, "collection_id", "left")
        .fillna(0)
        .withColumn("done_share", F.try_divide("held_own", "wanted"))
    )


def compute_harvest_overlap(
    seeds: DataFrame, captures: DataFrame, link_prefix: str = LINK_PREFIX
) -> DataFrame:
    """Compute shared captures, harvest sizes and the Jaccard index for collection pairs whose day harvests overlap.

    Captures are pre-aggregated by the set of collections that request them, so only those sets are exploded into
    collection pairs, not the individual captures.
    """
    collection_sets = (
        match_requested_rows(
            filter_valid_seeds(seeds, link_prefix),
            filter_valid_captures(captures),
            groups=["collection_id"],
        )
        .groupBy("url_origin", "epoch")
        .agg(F.expr("sort_array(collect_set(collection_id)) AS audience"))
        .groupBy("audience")
        .agg(F.count("*").alias("captures"))
    )
    members = materialize(collection_sets, "audiences").selectExpr(
        "*", "posexplode(audience) AS (position, collection_a)"
    )
    sizes = members.groupBy("collection_a").agg(F.sum("captures").alias("captures_a"))
    return (
        members.withColumn(
            "collection_b",
            F.expr("explode(slice(audience, position + 2, size(audience)))"),
        )
        .groupBy("collection_a", "collection_b")
        .agg(F.sum("captures").alias("shared"))
        .join(sizes, "collection_a")
        .join(sizes.toDF("collection_b", "captures_b"), "collection_b")
        .select("collection_a", "collection_b", "shared", "captures_a", "captures_b")
        .withColumn("jaccard", F.expr("shared / (captures_a + captures_b - shared)"))
    )
