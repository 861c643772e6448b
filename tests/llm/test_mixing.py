import math
import random
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
import xxhash
from pyspark.sql import functions as F

from pagekeep.llm import queries
from pagekeep.llm.mixing import (
    build_mix_report,
    mix_sources,
    explode_copies,
    assign_cyclic_weights,
    with_word_counts,
)
from tests.llm.corpus import collect_by_doc_id, collect_rows

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: Fraction) -> dict:
    """Allocate the budget by weight, cap each source at twice its size, and redistribute the excess."""
    capped_targets = {}
    while uncapped_weights := {
        source: weight
        for source, weight in weights.items()
        if source not in capped_targets
    }:
        budget_per_weight = (
            budget * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if budget_per_weight * uncapped_weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
    return capped_targets


def group_by_source(rows) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def spark_hash(*values: bytes) -> bytes:
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return struct.pack("<Q", digest)


def pareto_sample(rows: list[dict], seed: int) -> list[dict]:
    """Rank a source's rows by the ratio of random odds to inclusion odds and return the first n.

    The sample size n is the rounded sum of the inclusion probabilities.
    """

    def odds_ratio(row: dict) -> float:
        row_hash = spark_hash(
            struct.pack("<q", row["doc_id"]),
            row["source"].encode(),
            struct.pack("<q", row["size"]),
        )
        (bits,) = struct.unpack(
            "<Q",
            spark_hash(
                spark_hash(row_hash, bytes(8), bytes(4)), struct.pack("<i", seed)
            ),
        )
        uniform = ((bits >> 12) + 0.5) / 2**52
        return uniform / (1 - uniform) * (1 - row["inclusion"]) / row["inclusion"]

    eligible_rows = [row for row in rows if row["inclusion"]]
    return sorted(eligible_rows, key=odds_ratio)[
        : round(sum(row["inclusion"] for row in rows))
    ]


def test_sample_data_matches_reference_pareto_sampling(spark, sample_dir, sample):
    actual = collect_by_doc_id(queries.source_mix(spark, sample_dir))
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == {
        doc_id: len(row["text"].encode().split()) for doc_id, row in sample.items()
    }
    rows_by_source = group_by_source(actual.values())
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = reference_targets(
        sizes, dict(zip(sorted(rows_by_source), cycle((3, 1, 2)))), Fraction(3, 2)
    )
    for source, rows in rows_by_source.items():
        full_copies, remainder = divmod(targets[source], sizes[source])
        assert sum(row["inclusion"] * row["size"] for row in rows) == pytest.approx(
            float(remainder)
        )
        assert (
            len(
                {
                    round(row["inclusion"] / row["size"], 12)
                    for row in rows
                    if 0 < row["inclusion"] < 1
                }
            )
            <= 1
        )
        candidate_samples = [pareto_sample(rows, seed) for seed in range(1, 9)]
        best_sample = min(
            candidate_samples,
            key=lambda candidate: abs(
                sum(row["size"] for row in candidate) - remainder
            ),
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(float(targets[source])),
            )
            assert (
                row["taken"]
                == (full_copies + (row in best_sample)) * row["size"]
                <= 2 * row["size"]
            )
        assert sum(row["taken"] for row in rows) == pytest.approx(
            float(targets[source]), rel=0.03
        )


def test_skewed_source_follows_inclusion_probabilities_regardless_of_partitioning(
    spark,
):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 29000, 'hot', NULL) AS source", "1 + id % 4 AS size"
    )
    weights_df = spark.createDataFrame([("hot", 29.0), (None, 1.0)], WEIGHTS)
    single_partition_mix, multi_partition_mix = (
        collect_by_doc_id(
            mix_sources(docs_df.repartition(num_partitions), weights_df, budget=0.45)
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_mix == multi_partition_mix
    hot_rows = group_by_source(single_partition_mix.values())["hot"]
    assert sum(row["copies"] for row in hot_rows) == round(
        sum(row["inclusion"] for row in hot_rows)
    )
    for size in (1, 2, 3, 4):
        copies = [row["copies"] for row in hot_rows if row["size"] == size]
        assert sum(copies) / len(copies) == pytest.approx(0.15 * size, abs=0.02)


def test_redistributes_excess_budget_and_samples_duplicate_rows_separately(spark):
    rows = [
        (1, "tiny", 10),
        (2, "small", 200),
        *[(3, None, 10)] * 100,
        (4, "unweighted", 90),
        (5, "empty", None),
    ]
    weights = [
        ("tiny", 1.0),
        ("small", 1.0),
        (None, 0.5),
        (None, 1.5),
        ("empty", 1.0),
        ("absent", 9.0),
    ]
    docs_df = spark.createDataFrame(rows, SIZED).repartition(3)
    mixed_df = mix_sources(docs_df, spark.createDataFrame(weights, WEIGHTS), budget=1.4)
    expected = {"tiny": 20, "small": 400, None: 1400, "unweighted": 0, "empty": 0}
    assert {
        row["source"]: round(row["target"], 6) for row in collect_rows(mixed_df)
    } == expected
    copy_counts = Counter(
        (row["doc_id"], row["copy"]) for row in collect_rows(explode_copies(mixed_df))
    )
    assert copy_counts == {
        (1, 1): 1,
        (1, 2): 1,
        (2, 1): 1,
        (2, 2): 1,
        (3, 1): 100,
        (3, 2): 40,
    }


def test_oversized_budget_fills_every_source_to_its_cap(spark):
    docs_df = spark.createDataFrame([(1, "a", 5), (2, "b", 500)], SIZED)
    assert [
        row["copies"]
        for row in collect_rows(
            mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]), budget=9)
        )
    ] == [2, 2]


def test_assigns_weights_in_code_point_order_across_partitions(spark):
    names = [
        "",
        "Z",
        "a",
        "é",
        "￿",
        "😀",
        *(f"s{random.Random(seed).random()}" for seed in range(60_000)),
    ]
    docs_df = spark.createDataFrame(
        [(name,) for name in [None, *names, "a"]], "source string"
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == dict(
        zip([*sorted(names), None], cycle((3, 1, 2)))
    )


def test_edge_case_rows(odd_docs, passed_through):
    docs_df = with_word_counts(
        odd_docs.withColumns(
            dict.fromkeys(["size", "target", "_twin", "group", "_part"], F.lit("x"))
        )
    )
    actual = passed_through(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), budget=1.5)
    )
    for row in actual:
        assert row["size"] == len((row["text"] or "").encode().split())
        assert (
            0
            <= row["copies"] - math.floor(row["target"] / row["source_size"])
            <= math.ceil(row["inclusion"])
        )
        assert row["_twin"] == row["group"] == row["_part"] == "x"


def test_empty_input(no_docs):
    assert (
        collect_rows(
            mix_sources(with_word_counts(no_docs), assign_cyclic_weights(no_docs, [1]))
        )
        == []
    )


def test_mix_report_summarizes_each_source(spark):
    rows = [
        (doc_id, source, 10)
        for doc_id, source in enumerate(["a", None, "unwanted"] * 10)
    ] + [(30, "a", None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights_df = spark.createDataFrame(
        [("a", 3.0), (None, 1.0)], "source string, weight double"
    )
    report = {
        row.source: row[1:]
        for row in build_mix_report(
            mix_sources(docs_df, weights_df, budget=2 / 3)
        ).collect()
    }
    assert report == {
        "a": (100, 150, 11, 0, 5, 150, 0),
        None: (100, 50, 10, 5, 0, 50, 0),
        "unwanted": (100, 0, 10, 10, 0, 0, None),
    }
