import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pagekeep.llm import queries
from pagekeep.llm.bit_slices import find_close_pairs
from pagekeep.llm.simhash import (
    build_band_masks,
    build_candidate_groups,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, collect_rows, make_edge_case_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct fingerprints by starting from three random values and flipping 1-5 bits of earlier ones."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(set(values)) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list(dict.fromkeys(values))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_find_close_pairs_returns_exact_pairs_within_radius_per_group(radius):
    values = generate_clustered_fingerprints(radius, 299) + [0, 0]
    offsets = [0, 1, 3, 3, 64, 128, 301]
    batches = find_close_pairs(np.array(values, np.uint64), np.array(offsets), radius)
    pairs = (
        pair
        for start, end in pairwise(offsets)
        for pair in combinations(range(start, end), 2)
    )
    expected = [
        (first, second)
        for first, second in pairs
        if (values[first] ^ values[second]).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize(
    "fingerprints, masks", [(0, 4), (10**7, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bit_flips_leave_at_least_one_band_unchanged(fingerprints, masks):
    band_masks = build_band_masks(fingerprints, 3)
    assert len(band_masks) == masks
    assert all(
        any(not mask & (1 << a | 1 << b | 1 << c) for mask in band_masks)
        for a, b, c in combinations(range(64), 3)
    )


@pytest.mark.parametrize("corpus_size, tile_size", [(0, 4096), (0, 7), (10**10, 3)])
def test_connected_components_match_brute_force_regardless_of_bucketing(
    spark, corpus_size, tile_size
):
    values = (
        np.array(generate_clustered_fingerprints(1, 600), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(
        fingerprints_df, build_band_masks(corpus_size, 3), 3, tile_size
    ).collect()
    close_pairs = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= 3
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)


def test_skewed_bucket_has_linear_cost_and_misses_no_pairs(spark):
    rng = random.Random(0)
    masks = build_band_masks(0, 3)
    unmasked_bits = [1 << bit for bit in range(64) if not masks[0] >> bit & 1]
    skewed_values = [rng.getrandbits(64) & ~masks[0] for _ in range(2_000)]
    expected_pairs = [
        (value, value ^ sum(rng.sample(unmasked_bits, 3))) for value in skewed_values
    ]
    values = [value for pair in expected_pairs for value in pair] + [
        rng.getrandbits(64) for _ in range(8_000)
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)})
    )

    rows = collect_rows(build_candidate_groups(fingerprints_df, masks, 3, tile_size=16))
    groups = [sorted(value % (1 << 64) for value in row["members"]) for row in rows]
    assert max(map(len, groups)) <= 32 and sum(map(len, groups)) <= len(masks) * len(
        values
    )
    assert {pair for group in groups for pair in combinations(group, 2)} >= {
        tuple(sorted(pair)) for pair in expected_pairs
    }


def test_handles_edge_case_rows(odd_docs):
    actual = collect_rows(find_near_duplicate_groups(odd_docs))
    expected = [
        (str(row["doc_id"]), reference_simhash(row["text"]))
        for row in make_edge_case_rows()
    ]
    assert sorted(
        (str(row["doc_id"]), row["fingerprint"] % (1 << 64)) for row in actual
    ) == sorted(expected)
    assert all(
        row["component_id"] == (row["doc_id"] if row["fingerprint"] else 0)
        for row in actual
    )


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduplicated = collect_rows(drop_near_duplicates(odd_docs))
    assert sorted(reference_simhash(row["text"]) for row in deduplicated) == sorted(
        {reference_simhash(r["text"]) for r in make_edge_case_rows()}
    )
    assert [
        row["doc_id"] for row in deduplicated if not (row["text"] or "").strip()
    ] == [0]
    assert list(deduplicated[0]) == odd_docs.columns and {
        row[name] for row in deduplicated for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def test_handles_empty_input(no_docs):
    assert collect_rows(find_near_duplicate_groups(no_docs)) == []


def test_sample_matches_brute_force_reference(spark, sample_dir, sample):
    fingerprints = {
        doc_id: reference_simhash(row["text"]) for doc_id, row in sample.items()
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, close_pairs
        ).items()
    ]
    assert sorted(queries.near_copy_components(spark, sample_dir).collect()) == sorted(
        expected
    )
