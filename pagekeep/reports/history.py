"""Page and site change history, derived from the capture index alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.functions.times import DAY, epoch_to_time, extract_year
from pagekeep.operators.captures import get_page_observations, filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.operators.timeline import collapse_runs, session_slot, with_session_start
from pagekeep.scratch import materialize


def get_page_versions(captures: DataFrame) -> DataFrame:
    """Return page versions (runs of the same digest) with first-seen, last-seen and replaced times and observation counts."""
    return collapse_runs(get_page_observations(captures), "page", "digest").select(
        "page",
        F.col("run_no").alias("version_no"),
        "digest",
        epoch_to_time(F.col("first_epoch")).alias("first_time"),
        epoch_to_time(F.col("last_epoch")).alias("last_time"),
        epoch_to_time(F.col("next_epoch")).alias("replaced_time"),
        F.col("run_rows").alias("sightings"),
    )


def find_vanished_pages(captures: DataFrame) -> DataFrame:
    """Find pages that returned 404 after their last successful capture."""
    lifetimes = (
        filter_valid_captures(captures, "200")
        .groupBy("page")
        .agg(F.min("epoch").alias("first_ok"), F.max("epoch").alias("last_ok"))
    )
    return (
        skew_join(
            filter_valid_captures(captures, "404").select("page", "epoch").distinct(),
            lifetimes,
            "page",
        )
        .filter("epoch > last_ok")
        .groupBy("page", "first_ok", "last_ok")
        .agg(F.min("epoch").alias("first_missing"), F.count("*").alias("misses"))
        .select(
            "page",
            *(
                epoch_to_time(F.col(name)).alias(f"{name}_time")
                for name in ("first_ok", "last_ok", "first_missing")
            ),
            "misses",
            F.expr(f"(last_ok - first_ok) div {DAY} AS days_alive"),
        )
    )


def sessionize_crawl_visits(captures: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Group each host's captures into crawl sessions separated by gaps longer than `gap_seconds`.

    Each page is counted only in the first time slot where it appears in a session, determined from `previous_slot`.
    This lets pages be pre-aggregated into counts before the join with sessions.
    """
    time_range_aggregates = F.min("first_at").alias("first_at"), F.max("last_at").alias(
        "last_at"
    )
    slot_counts = materialize(
        filter_valid_captures(captures)
        .groupBy("page", session_slot("epoch", gap_seconds))
        .agg(
            F.min("epoch").alias("first_at"),
            F.max("epoch").alias("last_at"),
            F.size(F.collect_set(F.struct("epoch", "url_origin"))).alias("captures"),
        )
        .withColumn(
            "previous_slot",
            F.lag("slot").over(Window.partitionBy("page").orderBy("slot")),
        )
        .groupBy(
            F.substring_index("page", "/", 1).alias("host"), "slot", "previous_slot"
        )
        .agg(
            *time_range_aggregates,
            F.sum("captures").alias("captures"),
            F.count("*").alias("pages"),
        ),
        "slot-counts",
    )
    slots = with_session_start(
        slot_counts.groupBy("host", "slot").agg(*time_range_aggregates),
        "host",
        gap_seconds,
    )
    slots = slots.select(
        "host", "slot", session_slot("session_start", gap_seconds).alias("first_slot")
    )
    return (
        # Use a sort-merge join: both sides grow with the index, and Spark underestimates the counts' in-memory size.
        skew_join(slot_counts, slots.hint("merge"), ["host", "slot"])
        .groupBy("host", "first_slot")
        .agg(
            *time_range_aggregates,
            F.expr("sum(captures) AS captures"),
            F.expr("sum(IF(previous_slot >= first_slot, 0, pages)) pages"),
        )
        .select(
            "host",
            epoch_to_time(F.col("first_at")).alias("start_time"),
            epoch_to_time(F.col("last_at")).alias("end_time"),
            F.expr("last_at - first_at AS span_seconds"),
            "captures",
            "pages",
        )
    )


def count_by_calendar_period(captures: DataFrame) -> DataFrame:
    """Compute exact capture, page and host counts per month, per year, and overall (`all`)."""
    additive_columns = ("captures", "ok_captures", "missing_captures")
    periods_expr = "explode(array(left(month, 4) || '-' || right(month, 2), left(month, 4), 'all')) AS span"
    total_placeholder = captures.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS span"
    )
    return (
        filter_valid_captures(captures)
        .groupBy(
            "host",
            "page",
            "url_origin",
            "epoch",
            F.expr("left(capture_time, 6) AS month"),
        )
        .agg(
            F.expr("1 AS captures"),
            F.expr("max(int(status = '200')) AS ok_captures"),
            F.expr("max(int(status = '404')) AS missing_captures"),
        )
        .selectExpr("host", "page", *additive_columns, periods_expr)
        .groupBy("span", "host", "page")
        .agg(*(F.sum(name).alias(name) for name in additive_columns))
        .groupBy("span", "host")
        .agg(
            *(F.sum(name).alias(name) for name in additive_columns),
            F.count("*").alias("pages"),
        )
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("span")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*additive_columns, "pages")
            ),
            F.count("host").alias("hosts"),
        )
    )


def compute_yearly_changes(captures: DataFrame) -> DataFrame:
    """Count the pages added, dropped, changed and unchanged on each host since its previous captured year."""
    page_window = Window.partitionBy("page").orderBy("capture_year")
    host_window = Window.partitionBy("host").orderBy("capture_year")
    in_previous_year = "page_previous_year = previous_year"
    return (
        filter_valid_captures(captures.filter("digest IS NOT NULL"), "200")
        .groupBy("host", "page", extract_year("capture_time").alias("capture_year"))
        .agg(F.expr("min(struct(-epoch, digest)).digest AS digest"))
        .select(
            "host",
            "capture_year",
            F.lag("capture_year").over(page_window).alias("page_previous_year"),
            (F.lag("digest").over(page_window) != F.col("digest")).alias("differs"),
        )
        # After this aggregation, a host has only a few rows per pair of years, regardless of its page count.
        .groupBy("host", "capture_year", "page_previous_year", "differs")
        .agg(F.count("*").alias("pages"))
        .withColumn(
            "previous_year",
            F.max("capture_year").over(
                host_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("host", "capture_year", "previous_year")
        .agg(
            F.expr("sum(pages) AS pages"),
            F.expr(f"sum(IF({in_previous_year} AND differs, pages, 0)) AS changed"),
            F.expr(
                f"sum(IF({in_previous_year} AND NOT differs, pages, 0)) AS unchanged"
            ),
        )
        .withColumn("previous_pages", F.lag("pages").over(host_window))
        .filter("previous_year IS NOT NULL")
        .selectExpr(
            "host",
            "capture_year",
            "previous_year",
            "pages - changed - unchanged AS added",
            "previous_pages - changed - unchanged AS dropped",
            "changed",
            "unchanged",
        )
    )


def find_mirror_hosts(
    captures: DataFrame,
    max_hosts: int = 10,
    min_shared: int = 3,
    min_jaccard: float = 0.3,
) -> DataFrame:
    """Find mirror host pairs by Jaccard similarity of their digests, ignoring digests on more than `max_hosts` hosts.

    Candidate pairs come only from shared digests, so `max_hosts` also bounds the fan-out of each digest.
    """
    host_digests = (
        filter_valid_captures(captures.filter("digest IS NOT NULL"), "200")
        .select("digest", "host")
        .distinct()
    )
    # One host over the limit is enough to detect a boilerplate file. Spark drops the rest in each task before the shuffle.
    host_groups = (
        host_digests.withColumn(
            "rank", F.row_number().over(Window.partitionBy("digest").orderBy("host"))
        )
        .filter(F.col("rank") <= max_hosts + 1)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("host")).alias("hosts"))
        .filter(F.size("hosts") <= max_hosts)
        .groupBy("hosts")
        .agg(F.count("*").alias("digests"))
        .selectExpr("*", "posexplode(hosts) AS (position, host_a)")
    )
    digest_counts = host_groups.groupBy("host_a").agg(F.sum("digests").alias("size_a"))
    pairs = (
        host_groups.withColumn(
            "host_b", F.expr("explode(slice(hosts, position + 2, size(hosts)))")
        )
        .groupBy("host_a", "host_b")
        .agg(F.sum("digests").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    return (
        skew_join(
            skew_join(pairs, digest_counts, "host_a"),
            digest_counts.toDF("host_b", "size_b"),
            "host_b",
        )
        .selectExpr(
            "host_a",
            "host_b",
            "shared",
            "shared / (size_a + size_b - shared) AS jaccard",
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
