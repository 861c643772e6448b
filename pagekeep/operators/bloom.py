"""A blocked Bloom filter stored as a table, so that it can scale beyond a single machine.

All bits for a key fall in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
Building the filter is therefore an aggregation by word, and probing it is a join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize_with_metrics

# Allocating 16 bits per key and setting six gives a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_WORDS_PER_FILE = 8 << 20
_MAX_BROADCAST_WORDS = 4 << 20

# Capacity of a broadcast filter. The false positive rate rises beyond this many keys.
MAX_PREFILTER_KEYS = _MAX_BROADCAST_WORDS * _KEYS_PER_WORD


def _with_fingerprint(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("fingerprint", F.xxhash64(*keys))


def _with_bit_positions(hashed: DataFrame, word_count: int) -> DataFrame:
    # A shift uses only the low six bits of its distance, so each 6-bit slice of the second hash selects one bit.
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(fingerprint), {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return hashed.selectExpr(
        "*",
        f"pmod(fingerprint, {word_count}) AS word_no",
        f"{' | '.join(bit_exprs)} AS key_bits",
    )


def write_bloom_filter(rows: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write a Bloom filter of the distinct `keys` in `rows`, using under three bytes per key."""
    hashes, metrics = materialize_with_metrics(
        _with_fingerprint(rows, keys).select("fingerprint").distinct(),
        "fingerprints",
        keys=F.count("*"),
    )
    word_count = metrics["keys"] // _KEYS_PER_WORD + 1024
    (
        _with_bit_positions(hashes, word_count)
        .groupBy("word_no")
        .agg(F.bit_or("key_bits").alias("word"), F.expr(f"{word_count}L AS word_count"))
        .repartition(
            math.ceil(word_count / _WORDS_PER_FILE), F.expr("word_no div 65536")
        )
        .sortWithinPartitions("word_no")
        .write.parquet(path, compression="zstd")
    )


def probe_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`, which is false only for keys that are definitely not in `bloom_filter`."""
    first_row = bloom_filter.select("word_count").first()
    probes = _with_bit_positions(
        _with_fingerprint(rows, keys), first_row.word_count if first_row else 1
    )
    might_contain = F.expr("coalesce((word & key_bits) = key_bits, false)")
    joined = skew_join(
        probes, bloom_filter.select("word_no", "word"), "word_no", "left"
    )
    return joined.select(*rows.columns, might_contain.alias(output_col))


def with_bloom_match(
    rows: DataFrame, keys: Sequence[str], build_rows: DataFrame, num_build_rows: int
) -> DataFrame:
    """Add `maybe_wanted`, which is false for most rows whose `keys` aren't in `build_rows`, without shuffling `rows`.

    The filter is sized for `num_build_rows` keys. It is broadcast, so its capacity is capped at `MAX_PREFILTER_KEYS`.
    """
    word_count = min(num_build_rows // _KEYS_PER_WORD + 1024, _MAX_BROADCAST_WORDS)
    bloom_filter = (
        _with_bit_positions(_with_fingerprint(build_rows, keys), word_count)
        .groupBy("word_no")
        .agg(F.bit_or("key_bits").alias("word"))
    )
    joined = _with_bit_positions(_with_fingerprint(rows, keys), word_count).join(
        F.broadcast(bloom_filter), "word_no", "left"
    )
    return joined.select(
        *rows.columns, F.expr("(word & key_bits) <=> key_bits AS maybe_wanted")
    )


def bloom_prefilter(
    rows: DataFrame, keys: Sequence[str], build_rows: DataFrame, num_build_rows: int
) -> DataFrame:
    """Return the `rows` that `with_bloom_match` marks as possible matches."""
    return (
        with_bloom_match(rows, keys, build_rows, num_build_rows)
        .filter("maybe_wanted")
        .drop("maybe_wanted")
    )
