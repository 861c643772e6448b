"""Equi-joins that handle data skew, where one join key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 << 20


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup` on `keys` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case for a side
    that was just aggregated by the join keys. Adding a hash of the keys as an extra join key forces a shuffle on each
    side. It also speeds up sorting, as URLs and paths share long prefixes. Spark still decides whether a side is small
    enough to broadcast instead.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.expr(f"xxhash64({', '.join(keys)})")
    df, lookup = (side.withColumn("key_hash", key_hash) for side in (df, lookup))
    return df.join(lookup, ["key_hash", *keys], how).drop("key_hash")


def limit_broadcast_by_size(lookup: DataFrame) -> DataFrame:
    """Add a sort-merge hint to prevent broadcasting `lookup` if it exceeds `MAX_BROADCAST_BYTES`. Triggers a scan.

    Spark estimates size from the compressed source files, even if the rows have since been exploded, and doesn't
    revert a broadcast that turns out to be large. The hint also applies to aggregates of `lookup`.
    """
    string_sizes = (
        F.coalesce(F.octet_length(f"`{name}`"), F.lit(0))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    )
    size_bytes = (
        lookup.agg(F.sum(sum(string_sizes, F.lit(8 * len(lookup.columns))))).first()[0]
        or 0
    )
    return lookup.hint("merge") if size_bytes > MAX_BROADCAST_BYTES else lookup
