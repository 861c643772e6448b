"""Remove boilerplate lines that repeat across a site's pages, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.llm.columns import (
    ASCII_WHITESPACE,
    document_key,
    let,
    alias_columns,
    text_or_empty,
    with_sparse_lookup,
)
from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize, temporary_table


def remove_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of a host's pages and on at least `min_pages`.

    Every row counts as a page, including duplicate and empty rows, and a line is counted at most once per page. Rows
    with a null host are grouped as one host. `min_pages` protects small hosts, where one page is already a large share.
    Lines are split on LF, trimmed, and compared by 64-bit hash within each host. Blank lines and null texts are
    preserved. Adds `removed_lines`, the zero-based indices of the removed lines.

    Counting and matching use hashes, so only modified texts are shuffled. They are shuffled once, and never by host.
    """
    if not 0 <= max_ratio <= 1 or min_pages < 1:
        raise ValueError("max_ratio must be from 0 to 1, and min_pages positive")
    site_hash = F.xxhash64(host)
    key = document_key(site_hash)
    hashed_df = docs.select(
        *alias_columns(key),
        site_hash.alias("site"),
        F.transform(_split_lines(), _line_hash).alias("lines")
    )
    with temporary_table(hashed_df, "lines") as pages:
        frequent_lines = (
            pages.select(
                "site",
                F.explode(F.array_distinct(F.array_compact("lines"))).alias("line"),
            )
            .groupBy("site", "line")
            .agg(F.count("*").alias("pages"))
            .filter(F.col("pages") >= min_pages)
        )
        site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
        boilerplate = skew_join(frequent_lines, site_totals, "site").filter(
            F.col("pages") / F.col("site_pages") > max_ratio
        )
        boilerplate = materialize(boilerplate.select("site", "line"), "boilerplate")

        lines_df = pages.select(
            *key, "site", F.posexplode("lines").alias("number", "line")
        ).filter("line IS NOT NULL")
        lines_to_remove = skew_join(
            lines_df, boilerplate, ["site", "line"], "left_semi"
        )
        removals = materialize(
            lines_to_remove.groupBy(*key).agg(F.collect_set("number").alias("numbers")),
            "removals",
        )

    def build_columns(match: Column) -> dict[str, Column]:
        def rebuild_text(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), match["numbers"]
            )
            return F.array_join(
                F.transform(retained_indices, lambda index: lines[index]), "\n"
            )

        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(
                let(_split_lines(), rebuild_text)
            ),
            "removed_lines": F.coalesce(F.sort_array(match["numbers"]), F.array()),
        }

    return with_sparse_lookup(docs, key, removals, build_columns)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return let(
        F.btrim(line, F.lit(ASCII_WHITESPACE)),
        lambda stripped: F.when(stripped != "", F.xxhash64(stripped)),
    )
