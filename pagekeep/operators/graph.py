"""Iterative graph algorithms over `source`/`target` edge tables. They run to convergence, with no iteration limit.

Each iteration is written to the shared checkpoint directory, so losing an executor costs at most one iteration, and is
released once the next completes. Skew from hubs (high-degree nodes) is handled by aggregating before each shuffle and
by joins that can split a hot key; adjacency lists are never collected.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize, materialize_with_metrics, release

_LEVELS_BEFORE_MERGING = 8
_RANK_STEPS_PER_PASS = 8

# A node with more edges than this is a hub: a task that processed all of them would be a straggler.
_HUB_EDGES = 1_000_000


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `source` to the `final` node of its chain and the number of `hops`; both are null for a cycle.

    Each source must have exactly one outgoing edge. Every iteration doubles the distance covered (pointer jumping).
    """
    chains, metrics = materialize_with_metrics(
        edges.selectExpr("source", "target", "1L AS hops", "false AS ended"),
        "chains",
        open=F.count("*"),
    )
    previous_open_count = None
    # If an iteration resolves no chain, the longest chain has been covered, so all remaining ones lead into cycles.
    while metrics["open"] not in (0, previous_open_count):
        previous_open_count = metrics["open"]
        successors = chains.selectExpr(
            "source AS target", "struct(target, hops, ended) AS onward"
        )
        extended_chains = skew_join(
            chains.filter("NOT ended"), successors, "target", "left"
        ).selectExpr(
            "source",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        previous_chains = chains
        chains, metrics = materialize_with_metrics(
            extended_chains.unionByName(chains.filter("ended")),
            "chains",
            open=F.expr("count_if(NOT ended)"),
        )
        release(previous_chains)
    return chains.selectExpr(
        "source", "IF(ended, target, NULL) AS final", "IF(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, identified by its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every node points directly to the minimum node of its component.
    """
    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS neighbour"
    )
    links = previous_checkpoint = materialize(links.distinct(), "ties")
    while True:
        adjacency = links.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        ).distinct()
        node_stats = adjacency.groupBy("node").agg(
            F.expr("least(node, min(neighbour)) AS lowest"),
            F.expr("count(*) AS degree"),
        )
        unconverged_count = F.expr("count_if(neighbour < node AND degree > 1)")
        adjacency, metrics = materialize_with_metrics(
            skew_join(adjacency, node_stats, "node"),
            "stars",
            unsettled=unconverged_count,
        )
        release(previous_checkpoint)
        previous_checkpoint = adjacency
        if not metrics["unsettled"]:
            return adjacency.selectExpr("node", "lowest AS component").distinct()
        large_stars = adjacency.filter("neighbour > node").selectExpr(
            "neighbour AS node", "lowest AS neighbour"
        )
        min_neighbours = large_stars.groupBy("node").agg(
            F.min("neighbour").alias("lowest")
        )
        links = skew_join(large_stars, min_neighbours, "node").selectExpr(
            "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )


@contextmanager
def _cached_edge_joiner(
    links: DataFrame, has_hubs: bool
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that joins the materialized `links` to a DataFrame on `node`, for reuse across iterations.

    The links are partitioned, sorted and cached once to avoid a shuffle and sort per iteration. A lost partition is
    recomputed from the checkpoint. With `has_hubs`, every join shuffles instead, so that Spark can split the hot keys.
    """
    if has_hubs:
        yield lambda other, how: skew_join(links, other, "node", how)
        return
    # Match the shuffle partition count so that aggregation results can be joined without another shuffle.
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_links = (
        links.repartition(num_partitions, "node")
        .sortWithinPartitions("node")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        cached_links.count()  # The planner relies on a cache's partitioning and ordering only once it is populated
        yield lambda other, how: cached_links.join(other.hint("merge"), "node", how)
    finally:
        cached_links.unpersist()


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes` with its shortest `distance`.

    `via` is the node's minimum predecessor on any shortest path.
    """
    links = materialize(edges.selectExpr("source AS node", "target"), "edges")
    hubs = links.groupBy("node").count().filter(F.col("count") > _HUB_EDGES)
    levels = [
        materialize(
            start_nodes.selectExpr(
                "node", "0L AS distance", "string(NULL) AS via"
            ).distinct(),
            "level",
        )
    ]
    with _cached_edge_joiner(links, has_hubs=not hubs.isEmpty()) as join_edges:
        for distance in itertools.count(1):
            visited = reduce(DataFrame.unionByName, levels)
            neighbours = (
                join_edges(levels[-1].select("node"), "left_semi")
                .groupBy("target")
                .agg(F.expr(f"{distance}L AS distance"), F.min("node").alias("via"))
                .withColumnRenamed("target", "node")
            )
            unvisited = skew_join(
                neighbours, visited.select("node"), "node", "left_anti"
            )
            frontier, metrics = materialize_with_metrics(
                unvisited, "level", n=F.count("*")
            )
            if not metrics["n"]:
                break
            if len(levels) == _LEVELS_BEFORE_MERGING:
                merged = materialize(visited, "reached")
                release(*levels)
                levels = [merged]
            levels.append(frontier)
    release(links, frontier)
    return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute `in_edges`, `out_edges` and the PageRank `score` for each `node` in `nodes` or `edges`.

    `edges` must be distinct. Teleportation and dangling nodes both distribute rank uniformly, so they only scale the
    result. Each node therefore starts with one unit of rank and propagates the damped increment from the previous
    step, and the totals are normalised at the end. If no node gains more than x units in a step, all later steps
    increase any total by at most a fraction x; the same holds if step k increases no total by more than a fraction
    x / k. The relative error of every score is therefore at most `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    edges = materialize(edges.select("source", "target"), "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (node, arriving, leaving)"
    )
    degrees, graph_metrics = materialize_with_metrics(
        endpoints.unionByName(nodes.selectExpr("node", "0 AS arriving", "0 AS leaving"))
        .groupBy("node")
        .agg(F.sum("arriving").alias("in_edges"), F.sum("leaving").alias("out_edges")),
        "degrees",
        nodes=F.count("*"),
        hubs=F.expr(f"count_if(out_edges > {_HUB_EDGES})"),
    )
    edge_weights = degrees.filter("out_edges > 0").selectExpr(
        "node AS source", f"{damping}D / out_edges AS share"
    )
    links = materialize(
        skew_join(edges, edge_weights, "source").withColumnRenamed("source", "node"),
        "links",
    )
    release(edges)

    # Only nodes with incoming edges stay in the state; the others keep their initial rank of 1.
    state = degrees.selectExpr("node", "0D AS received", "1D AS fresh")
    steps = 0
    error = float("inf")
    with _cached_edge_joiner(links, has_hubs=graph_metrics["hubs"] > 0) as join_edges:
        while error > tolerance:
            previous_state = state
            for _ in range(_RANK_STEPS_PER_PASS):
                state = (
                    join_edges(state, "left")
                    .groupBy(F.expr("target AS node"))
                    .agg(
                        F.expr("sum((1 + coalesce(received, 0)) * share) AS received"),
                        F.expr("sum(coalesce(fresh, 0) * share) AS fresh"),
                    )
                )
            steps += _RANK_STEPS_PER_PASS
            state, metrics = materialize_with_metrics(
                state,
                "ranks",
                received=F.expr("coalesce(sum(received), 0)"),
                error=F.expr(
                    f"coalesce(least(max(fresh), {steps + 1} * max(fresh / (1 + received))), 0)"
                ),
            )
            release(previous_state)
            error = metrics["error"]
    release(links)
    score_expr = f"(1 + coalesce(received, 0)) / {graph_metrics['nodes'] + metrics['received']!r}D AS score"
    return degrees.join(state, "node", "left").selectExpr(*degrees.columns, score_expr)
