"""Column expressions and joins shared by the operators. Temporary columns never collide with the caller's columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.bloom import MAX_PREFILTER_KEYS, with_bloom_match

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would recompute it at each use inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(window, start)` to each sliding window of `width` items. Bind `items` with `let` first."""
    starts = F.when(
        F.size(items) >= width, F.sequence(F.lit(1), F.size(items) - (width - 1))
    )
    return F.transform(
        starts.otherwise(F.array()),
        lambda start: func(F.slice(items, start, width), start),
    )


def document_key(*extra_cols: Column) -> dict[str, Column]:
    """Return a join key from the id, text and `extra_cols` that is deterministic across task retries."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)),
        "check": F.xxhash64(text_or_empty(), *extra_cols),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with one or more underscores so that it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    return unique_column_name(df, name) if name in existing_names else name


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns from `build_columns(value)`, evaluating `value` once.

    Exploding a single-element array stops the optimizer from inlining `value` into downstream filters on those columns.
    """
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, F.explode(F.array(value)))
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add the columns from `build_columns(match)`, where `match` is the single `lookup_df` row for `keys`, or null.

    Unless Spark broadcasts `lookup_df`, each side of the join gets its own shuffle, which lets adaptive query
    execution split a skewed key across tasks.
    """
    match_col = unique_column_name(df, "match")
    key_aliases = {name: unique_column_name(df, name) for name in keys}
    keyed_df = df.withColumns({key_aliases[name]: key for name, key in keys.items()})
    join_condition = [
        F.col(key_aliases[name]) == F.col(match_col)[name] for name in keys
    ]
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(match_col)), join_condition, "left"
    )
    return joined_df.withColumns(build_columns(F.col(match_col))).drop(
        match_col, *key_aliases.values()
    )


def split_by_key_membership(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without a shuffle, into rows whose `keys` may be in the materialized `lookup_df` and the rest.

    Only the candidates need to be joined. If `lookup_df` is too large for a Bloom filter, every row is a candidate.
    """
    if (num_keys := lookup_df.count()) > MAX_PREFILTER_KEYS:
        return df, df.limit(0)
    keyed_df = df.select(F.struct("*").alias("row"), *alias_columns(keys))
    flagged_df = with_bloom_match(
        keyed_df, list(keys), lookup_df.select(*keys), num_keys
    )
    return flagged_df.filter("maybe_wanted").select("row.*"), flagged_df.filter(
        "NOT maybe_wanted"
    ).select("row.*")


def with_sparse_lookup(
    docs: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Apply `with_lookup` for a materialized table of updates to some documents, without shuffling the others."""
    candidates_df, unmatched_df = split_by_key_membership(docs, keys, lookup_df)
    updated_df = with_lookup(
        candidates_df, keys, disable_broadcast(lookup_df), build_columns
    )
    return updated_df.union(
        unmatched_df.withColumns(build_columns(F.lit(None).cast(lookup_df.schema)))
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus.

    Spark would otherwise decide whether to broadcast from the compressed size, about a tenth of the in-memory size.
    """
    return df.hint("merge")
