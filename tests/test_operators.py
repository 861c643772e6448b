"""Test the generic operators against brute-force implementations on random input."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pagekeep.operators import graph, timeline
from pagekeep.operators.set_cover import find_irredundant_cover
from pagekeep.scratch import new_scratch_path
from tests.support import to_multiset, get_final_plan, create_df, to_local_path


@pytest.fixture
def history():
    """Return (key, epoch, value) rows with low-cardinality values and epochs on both sides of several slice boundaries."""
    rng = random.Random(7)
    epochs = [
        boundary * timeline.SLICE_SECONDS + offset
        for boundary in (-9, -1, 0, 1, 2, 30)
        for offset in range(-3, 3)
    ]
    samples = [
        (key, epoch)
        for key, count in enumerate([30, 9, 3, 1])
        for epoch in rng.sample(epochs, count)
    ]
    return sorted((key, epoch, rng.choice("xxy")) for key, epoch in samples)


def test_collapse_runs_merges_across_time_slices(spark, history):
    expected = []
    for key, rows in groupby(history, lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(rows, lambda row: row[2])
        ]
        next_starts = [epochs[0] for _, epochs in runs[1:]] + [None]
        for run_number, ((value, epochs), next_start) in enumerate(
            zip(runs, next_starts), 1
        ):
            expected.append(
                (key, run_number, value, epochs[0], epochs[-1], next_start, len(epochs))
            )
    runs = timeline.collapse_runs(
        create_df(spark, "k int, epoch bigint, v string", history), "k", "v"
    )
    assert to_multiset(runs) == to_multiset(expected)


def test_lag_and_running_sums_carry_across_time_slices(spark, history):
    expected = []
    for key, epoch, value in history:
        prior_values = [row[2] for row in history if row[0] == key and row[1] < epoch]
        expected.append(
            (
                key,
                epoch,
                value,
                prior_values[-1] if prior_values else None,
                len(prior_values),
            )
        )
    df = create_df(spark, "k int, epoch bigint, v string", history)
    assert to_multiset(
        timeline.with_lag_and_running_sums(
            df, "k", latest={"last": F.col("v")}, sums={"n": F.lit(1)}
        )
    ) == to_multiset(expected)


def test_join_nearest_matches_across_multiple_time_slices(spark, history):
    epochs = {
        epoch + offset
        for _, epoch, _ in history
        for offset in (-1, 0, 3 * timeline.SLICE_SECONDS)
    }
    probes = [(key, epoch) for key in range(5) for epoch in epochs] * 2
    candidates = history + [(key, epoch, "z") for key, epoch, _ in history]
    expected = [
        (
            key,
            epoch,
            *min(
                ((abs(ts - epoch), ts, v) for k, ts, v in candidates if k == key),
                default=[None] * 3,
            )[1:],
        )
        for key, epoch in probes
    ]
    inputs = create_df(spark, "k int, epoch bigint", probes), create_df(
        spark, "k int, epoch bigint, v string", candidates
    )
    assert to_multiset(timeline.join_nearest(*inputs, "k", "v")) == to_multiset(
        expected
    )


def test_resolves_long_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycles = [
        (100, 101),
        (101, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        (199, 200),
        (198, 199),
    ]
    expected = [(node, 70, 70 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert to_multiset(
        graph.resolve_chains(create_df(spark, "source int, target int", chain + cycles))
    ) == to_multiset(expected)


def test_connected_components_on_path_star_and_pair_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    star = [(150, leaf) for leaf in range(100, 150)]
    edges = [
        *zip(path, path[1:]),
        *star,
        (300, 301),
        (301, 300),
        (400, 400),
        (500, None),
    ]
    expected = (
        [(node, 0) for node in path]
        + [(node, 100) for node in range(100, 151)]
        + [(300, 300), (301, 300)]
    )
    assert to_multiset(
        graph.connected_components(create_df(spark, "source int, target int", edges))
    ) == to_multiset(expected)


def test_breadth_first_search_has_no_depth_limit(spark):
    layered_edges = [
        (f"{a}{depth:02d}", f"{b}{depth + 1:02d}")
        for depth in range(11)
        for a in "ab"
        for b in "ab"
    ]
    edges = create_df(
        spark,
        "source string, target string",
        [*layered_edges, ("b11", "a00"), ("far", "a00")],
    )
    start_nodes = create_df(spark, "node string", [("a00",), ("a00",), ("alone",)])
    expected = [
        (f"{prefix}{depth:02d}", depth, f"a{depth - 1:02d}")
        for depth in range(1, 12)
        for prefix in "ab"
    ]
    assert to_multiset(graph.breadth_first_search(edges, start_nodes)) == to_multiset(
        [("a00", 0, None), ("alone", 0, None), *expected]
    )


def test_cached_edge_join_does_not_shuffle_or_sort_edges(spark):
    edges = spark.range(50_000).selectExpr("id % 999 AS node", "id AS target")
    with graph._cached_edge_joiner(edges, has_hubs=False) as join_edges:
        plan = get_final_plan(
            join_edges(spark.range(3).selectExpr("id AS node"), "left_semi")
        )
    edge_subplan = plan.partition("SortMergeJoin")[2].partition("InMemoryTableScan")[0]
    assert (
        edge_subplan and "Sort" not in edge_subplan and "Exchange" not in edge_subplan
    )


def test_page_rank_cleans_up_intermediate_scratch_tables(spark):
    scratch_dir = to_local_path(new_scratch_path(spark, "any")).parent
    existing_paths = set(scratch_dir.glob("*"))
    edges = create_df(spark, "source int, target int", [(0, 1), (1, 0), (1, 2)])
    ranks = graph.page_rank(create_df(spark, "node int", []), edges, tolerance=0.01)
    assert set(scratch_dir.glob("*")) - existing_paths == {
        to_local_path(file).parent for file in ranks.inputFiles()
    }


def test_page_rank_handles_hub_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "_HUB_EDGES", 2)
    edges = create_df(spark, "source int, target int", [(0, 1), (0, 2), (0, 3)])
    ranks = graph.page_rank(create_df(spark, "node int", [(4,)]), edges, damping=0.75)
    expected = [
        (0, 0, 3, 4 / 23),
        (4, 0, 0, 4 / 23),
        *((leaf, 1, 0, 5 / 23) for leaf in (1, 2, 3)),
    ]
    assert to_multiset(ranks) == to_multiset(expected)


def test_set_cover_is_complete_and_irredundant(spark):
    rng = random.Random(5)
    items = [sorted(rng.sample(range(40), rng.randint(2, 5))) for _ in range(120)]
    cover = {
        row.choice
        for row in find_irredundant_cover(
            create_df(spark, "choices array<int>", zip(items))
        ).collect()
    }
    assert all(cover & set(item) for item in items)
    assert (
        set(
            Counter(
                min(cover & set(item)) for item in items if len(cover & set(item)) == 1
            )
        )
        == cover
    )
