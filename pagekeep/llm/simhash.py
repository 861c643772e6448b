"""Group near-duplicate documents by SimHash (Charikar, 2002), using bit-sliced fingerprint comparison.

Identical fingerprints are deduplicated first. The distinct fingerprints are then bucketed under several bit masks,
chosen so that any pair within the maximum Hamming distance matches under at least one (Manku, Jain and Das Sarma,
2007). Tasks run a bit-sliced comparison on each bucket and emit one edge per linked fingerprint instead of all pairs.

Oversized buckets are split across tasks without losing any matches. A bucket of a few tiles is compared one tile pair
at a time. That is quadratic in the number of tiles, so larger buckets are first rebucketed, recursively if needed,
using masks over the bits that vary within the bucket.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.llm.batches import map_texts, lengths_to_offsets, slice_by_size
from pagekeep.llm.bit_slices import find_components_within_groups
from pagekeep.llm.columns import (
    document_key,
    alias_columns,
    disable_broadcast,
    unique_column_name,
    split_by_key_membership,
    text_or_empty,
)
from pagekeep.operators.graph import connected_components
from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize, materialize_with_metrics

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_FINGERPRINTS_PER_BATCH = 1 << 15

# Approximate maximum bucket size used to choose masks. More masks shuffle more rows; fewer need more comparisons.
_TYPICAL_BUCKET_SIZE = 1024

# Buckets with more tiles than this are rebucketed.
_MAX_TILES = 8


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long. Each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted. Text
    with fewer than `shingle_words` words forms a single shingle. Null text or text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(
        F.coalesce(text, F.lit("")).cast("binary"), compute_fingerprints, "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Null ids sort last, so `component_id`
    is null only if every id in the group is null. `tile_size` affects only partitioning, not the result.
    """
    fingerprinted, groups = _cluster_documents(
        docs, shingle_words, max_distance, tile_size
    )
    return skew_join(fingerprinted, groups, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one copy of the row with the minimum id in each group from `find_near_duplicate_groups`."""
    fingerprinted, groups = _cluster_documents(
        docs, shingle_words, max_distance, tile_size
    )
    duplicate_keys = (
        skew_join(fingerprinted, groups, "fingerprint")
        .groupBy(
            "id", "check", F.expr("id = keeper.id AND check = keeper.check AS stays")
        )
        .count()
        .filter("count > 1 OR NOT stays")
    )
    duplicate_keys = materialize(duplicate_keys, "contested")
    affected_docs, unaffected_docs = split_by_key_membership(
        docs, document_key(), duplicate_keys
    )
    key_cols = {
        unique_column_name(docs, name): column
        for name, column in document_key().items()
    }
    keys_to_drop = disable_broadcast(
        duplicate_keys.filter("NOT stays").select("id", "check").toDF(*key_cols)
    )
    deduped = (
        affected_docs.withColumns(key_cols)
        .dropDuplicates(list(key_cols))
        .join(keys_to_drop, list(key_cols), "left_anti")
    )
    return deduped.drop(*key_cols).union(unaffected_docs)


def build_band_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one mask.

    Bits are assigned to bands round-robin. At most `max_distance` bands can differ, so there is one mask for each
    possible set of remaining bands. Larger inputs use more bands, which gives wider masks and smaller buckets.
    """
    target_bits = min(math.log2(max(n_fingerprints / _TYPICAL_BUCKET_SIZE, 1)), 48)
    n_bands = max(max_distance + 1, math.ceil(64 * max_distance / (64 - target_bits)))
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return [
        sum(selected_bands)
        for selected_bands in combinations(bands, n_bands - max_distance)
    ]


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    masks: list[int],
    max_distance: int,
    tile_size: int,
) -> DataFrame:
    """Return enough (`source`, `target`) edges to connect each `fingerprint` to all others within `max_distance`."""
    groups = build_candidate_groups(
        distinct_fingerprints, masks, max_distance, tile_size
    )
    return groups.mapInArrow(
        partial(_find_edges, radius=max_distance), "source long, target long"
    )


def build_candidate_groups(
    distinct_fingerprints: DataFrame,
    masks: list[int],
    max_distance: int,
    tile_size: int,
) -> DataFrame:
    """Build `members` lists of up to about two tiles, so that any two fingerprints within `max_distance` share a list."""
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64))
    bucketed = _assign_buckets(
        distinct_fingerprints.select(
            F.lit(0).alias("bucket"), "fingerprint", signed_masks.alias("masks")
        )
    )
    groups = []
    while True:
        oversized, metrics = materialize_with_metrics(
            _find_oversized_buckets(bucketed, max_distance, tile_size),
            "crowded",
            buckets=F.count("*"),
            refiled=F.count("masks"),
        )
        small_bucket_rows = (
            skew_join(bucketed, oversized, "bucket", "left_anti")
            if metrics["buckets"]
            else bucketed
        )
        groups.append(
            small_bucket_rows.groupBy("bucket")
            .agg(F.collect_list("fingerprint").alias("members"))
            .select("members")
        )
        if metrics["buckets"] > metrics["refiled"]:
            groups.append(
                _build_tile_pairs(
                    skew_join(bucketed, oversized.filter("masks IS NULL"), "bucket")
                )
            )
        if not metrics["refiled"]:
            break
        bucketed = materialize(
            _assign_buckets(
                skew_join(bucketed, oversized.filter("masks IS NOT NULL"), "bucket")
            ),
            "refiled",
        )
    # Sort each group so that the edges don't depend on row order when a task is retried.
    return (
        reduce(DataFrame.union, groups)
        .filter("size(members) > 1")
        .select(F.sort_array("members").alias("members"))
    )


def _assign_buckets(df: DataFrame) -> DataFrame:
    """Explode `masks` and assign each `fingerprint` to a sub-bucket of its `bucket` based on its masked bits."""
    exploded = df.selectExpr("bucket", "fingerprint", "explode(masks) AS mask")
    return exploded.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _find_oversized_buckets(
    bucketed: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each `bucket` with multiple `tiles` and its rebucketing `masks` (null if it should be compared as is).

    The bits that vary within the bucket are split into `max_distance + 1` bands. Each fingerprint is replicated once
    per band, so rebucketing only helps if a band has more possible values than there are bands.
    """
    n_bands = max_distance + 1
    varying_bits_sql = "filter(sequence(0, 63), place -> getbit(varying, place) = 1)"
    band_bits_sql = (
        f"filter({varying_bits_sql}, (place, number) -> number % {n_bands} = band)"
    )
    mask_sql = (
        f"aggregate({band_bits_sql}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    masks_sql = f"transform(sequence(0, {max_distance}), band -> {mask_sql})"
    should_rebucket_sql = f"tiles > {_MAX_TILES} AND bit_count(varying) >= {n_bands * n_bands.bit_length()}"
    return (
        bucketed.groupBy("bucket")
        .agg(
            F.ceil(F.count("*") / tile_size).alias("tiles"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        .filter("tiles > 1")
        .selectExpr(
            "bucket", "tiles", f"IF({should_rebucket_sql}, {masks_sql}, NULL) AS masks"
        )
    )


def _build_tile_pairs(oversized_bucket_rows: DataFrame) -> DataFrame:
    """Split each bucket into `tiles` and return the combined `members` of every tile pair."""
    return (
        oversized_bucket_rows.groupBy(
            "bucket", "tiles", F.expr("pmod(xxhash64(fingerprint), tiles) AS tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .selectExpr("*", "explode(array_remove(sequence(0, tiles - 1), tile)) AS other")
        .groupBy("bucket", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(F.flatten(F.collect_list("members")).alias("members"))
        .select("members")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and a mapping from `fingerprint` to its group's canonical row (`keeper`)."""
    if not 0 <= max_distance < 32 or tile_size < 1:
        raise ValueError("max_distance must be from 0 to 31, and tile_size positive")
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select("doc_id", *alias_columns(document_key()), fingerprint), "simhashes"
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), *fingerprinted.columns)
    ).alias("first")
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprinted.groupBy("fingerprint").agg(first_row), "distinct", n=F.count("*")
    )

    edges = link_fingerprints(
        distinct_fingerprints,
        build_band_masks(metrics["n"], max_distance),
        max_distance,
        tile_size,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component_members = materialize(
        distinct_fingerprints.join(components, "fingerprint"), "linked"
    )
    canonical_rows = component_members.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    canonical_lookup = skew_join(component_members, canonical_rows, "component").select(
        "fingerprint", "keeper"
    )
    groups = distinct_fingerprints.join(
        canonical_lookup, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(keeper, first) AS keeper")
    return fingerprinted, groups


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_words = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_words + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[start + shift : start + shift + _SHINGLES_PER_BATCH]
            for shift in range(shingle_words)
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted)),
                repeat(_HASH_SEED),
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _find_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for row_slice in slice_by_size(sizes, _FINGERPRINTS_PER_BATCH):
            members = batch["members"][row_slice].flatten().to_numpy()
            roots = members[
                find_components_within_groups(
                    members.view(np.uint64),
                    lengths_to_offsets(sizes[row_slice]),
                    radius,
                )
            ]
            yield pa.record_batch(
                {"source": members[members != roots], "target": roots[members != roots]}
            )
