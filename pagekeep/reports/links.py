"""Link analysis reports: hyperlinks and embeds in stored pages, and redirects in the capture index.

Links are extracted during the payload scan, so page contents are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import html
from pagekeep.functions.times import DAY, extract_year
from pagekeep.functions.urls import (
    to_absolute_url,
    extract_host,
    url_to_page_key,
    remove_dot_segments,
)
from pagekeep.operators import graph
from pagekeep.operators.captures import (
    with_columns_evaluated_once,
    filter_valid_captures,
)
from pagekeep.operators.joins import skew_join
from pagekeep.operators.timeline import join_nearest
from pagekeep.scratch import materialize

REDIRECT_STATUSES = ("301", "302", "303", "307", "308")


def extract_outbound_links(captures: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per valid HTTP 200 capture and external host (`target_host`) that its payload links to."""
    hosts = F.array_distinct(
        F.transform(
            html.extract_hyperlinks(F.col("content")), lambda url: extract_host(url)
        )
    )
    hosts_by_file = (
        with_columns_evaluated_once(payloads, hosts=hosts)
        .filter("size(hosts) > 0")
        .select("file_path", "hosts")
    )
    return (
        skew_join(filter_valid_captures(captures, "200"), hosts_by_file, "file_path")
        .withColumn("target_host", F.explode("hosts"))
        .filter("target_host != host")
        .drop("hosts")
    )


def build_host_edges(captures: DataFrame, payloads: DataFrame) -> DataFrame:
    return (
        extract_outbound_links(captures, payloads)
        .selectExpr("host AS source", "target_host AS target")
        .distinct()
    )


def count_yearly_host_links(captures: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count linking pages per year and host pair, and flag whether the target host was captured that year."""
    year = extract_year("capture_time").alias("capture_year")
    link_counts = (
        extract_outbound_links(captures, payloads)
        .groupBy(year, F.expr("host AS source_host"), "target_host")
        .agg(F.count_distinct("page").alias("pages"))
    )
    captured_hosts = (
        filter_valid_captures(captures)
        .select(year, F.expr("host AS target_host"), F.expr("true AS found"))
        .distinct()
    )
    return skew_join(
        link_counts, captured_hosts, ["capture_year", "target_host"], "left"
    ).selectExpr(*link_counts.columns, "found IS NOT NULL AS target_captured")


def compute_link_distances(
    requests: DataFrame, captures: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return each host reachable from the requested hosts, with its link `distance` and predecessor (`via_host`)."""
    reachable_hosts = graph.breadth_first_search(
        build_host_edges(captures, payloads), requests.selectExpr("host AS node")
    )
    return reachable_hosts.selectExpr("node AS host", "distance", "via AS via_host")


def rank_hosts(
    captures: DataFrame, payloads: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank, in-degree and out-degree of every captured or linked host."""
    ranks = graph.page_rank(
        filter_valid_captures(captures).selectExpr("host AS node"),
        build_host_edges(captures, payloads),
        damping,
    )
    return ranks.selectExpr(
        "node AS host", "in_edges AS in_hosts", "out_edges AS out_hosts", "score"
    )


def find_missing_embeds(
    manifest: DataFrame, payloads: DataFrame, tolerance_seconds: int = DAY
) -> DataFrame:
    """Find embeds with no stored copy within `tolerance_seconds` of their page, and the gap to the nearest copy."""
    embeds_by_file = payloads.select(
        "file_path", html.extract_embeds(F.col("content")).alias("links")
    )
    stored_pages = skew_join(
        filter_valid_captures(manifest, "200"), embeds_by_file, "file_path"
    ).select("page", "capture_time", "epoch", "links")
    stored_pages = materialize(stored_pages, "held-pages")
    embeds = stored_pages.withColumn("link", F.explode("links"))
    embeds = with_columns_evaluated_once(
        embeds, url=to_absolute_url(F.col("link"), F.col("page"))
    )
    embeds = with_columns_evaluated_once(
        embeds, resolved=remove_dot_segments(F.col("url"))
    )
    embeds = with_columns_evaluated_once(
        embeds, embed_page=url_to_page_key("resolved")
    ).filter("embed_page IS NOT NULL")
    required_embeds = materialize(
        embeds.select("page", "capture_time", "epoch", "embed_page").distinct(),
        "embeds",
    )
    stored_copies = stored_pages.selectExpr(
        "page AS embed_page", "epoch", "true AS is_held"
    )
    return (
        join_nearest(required_embeds, stored_copies, "embed_page", "is_held")
        .selectExpr(
            "page",
            "capture_time",
            "embed_page",
            "abs(nearest_epoch - epoch) AS nearest_seconds",
        )
        .filter(f"nearest_seconds IS NULL OR nearest_seconds > {tolerance_seconds}")
    )


def resolve_redirect_chains(captures: DataFrame) -> DataFrame:
    """Follow redirects from each page's latest capture and classify the outcome: `captured`, `uncaptured` or `loop`."""
    target = F.when(
        F.col("status").isin(*REDIRECT_STATUSES), _page_unless_self("redirect_url")
    )
    latest_targets = materialize(
        filter_valid_captures(captures)
        .select("page", "epoch", target.alias("target"))
        .groupBy(F.expr("page AS source"))
        .agg(F.expr("min(struct(-epoch, target IS NULL, target)).target AS target")),
        "latest-targets",
    )
    chains = graph.resolve_chains(latest_targets.filter("target IS NOT NULL"))
    outcome = "CASE WHEN final IS NULL THEN 'loop' WHEN is_captured THEN 'captured' ELSE 'uncaptured' END AS outcome"
    return skew_join(
        chains,
        latest_targets.selectExpr("source AS final", "true AS is_captured"),
        "final",
        "left",
    ).selectExpr("source AS page", "final AS final_page", "hops", outcome)


def _page_unless_self(url_col: str) -> Column:
    return F.nullif(url_to_page_key(url_col), F.col("page"))


def group_hosts_by_redirect(captures: DataFrame) -> DataFrame:
    """Group hosts into connected components by redirect, adding each component's minimum host name and size."""
    redirects = filter_valid_captures(captures, *REDIRECT_STATUSES)
    edges = redirects.select(
        F.expr("host AS source"), extract_host("redirect_url").alias("target")
    )
    components = graph.connected_components(edges)
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    return skew_join(components, sizes, "component").selectExpr(
        "node AS host", "component AS group_host", "group_size"
    )
