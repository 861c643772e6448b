"""Mix sources to target weights by Pareto order sampling (Rosén, "On Sampling with Probability Proportional to Size",
1997), using only built-in DataFrame functions.

A source whose target is 1.7 times its size contributes one guaranteed copy of every document, plus a sample for the
remaining 0.7. Each document's inclusion probability grows with its size, scaled so that the expected word count meets
the target. The sum of these probabilities determines the sample size n. Documents are sorted by their random odds
divided by their inclusion odds, and the first n are selected.

To avoid sorting an entire source, ranks are counted in a histogram of about sqrt(document count) bins, and only the
bin containing the sample cutoff is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    text_or_empty,
    with_lookup,
)
from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize, release, temporary_table

_RANDOM_BITS = 52


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words in the text when split on ASCII whitespace, or 0 for null text."""
    return docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    ranked = _with_row_numbers(
        sources.orderBy(F.asc_nulls_last("source")), F.lit(0), "rank"
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(pattern)).cast("int")).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    draws: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` of each row in the mix. Requires `doc_id`, `source` and `size` columns.

    `budget` times the total size is allocated to sources in proportion to their `weight` in `weights`. Each `target` is
    capped at `max_repeats` times its `source_size`, and the excess is redistributed until no target exceeds its cap. If
    every source is capped, the mix falls short of the budget. `inclusion` is a row's probability of getting one extra
    copy beyond the guaranteed ones. A sample with a fixed row count meets its word target only in expectation, so each
    source uses the closest of `draws` samples.

    Null is treated as a regular source. Sources missing from `weights` contribute nothing, and duplicate entries are
    summed. A null or negative size counts as 0, and such rows get only the guaranteed copies. Duplicate rows are
    sampled separately. The result depends on `seed` but not on partitioning, except that rows with the same id, source
    and size may swap outcomes. The input is materialized once, so drop the text unless you need it in the output.
    """
    if budget < 0 or max_repeats <= 0 or draws < 1:
        raise ValueError(
            "the budget can't be negative, and max_repeats and draws must be positive"
        )
    # Wrap the source in an array, which is never null, to get a null-safe join key.
    group = F.array("source")
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    row_hash = F.xxhash64("doc_id", group, size)
    duplicate_index_col = unique_column_name(docs, "twin")
    numbered_df = _with_row_numbers(
        docs.sortWithinPartitions(row_hash), row_hash, duplicate_index_col
    )
    row_seed = F.xxhash64(row_hash, duplicate_index_col, F.lit(seed))
    units = numbered_df.select(
        group.alias("group"), size.alias("size"), row_seed.alias("ticket")
    )

    with temporary_table(
        units.groupBy("group", "size").agg(F.count("*").alias("rows")), "sizes"
    ) as size_counts:
        source_weights = weights.groupBy(group.alias("group")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        totals = size_counts.groupBy("group").agg(
            F.expr("sum(rows * size) AS source_size")
        )
        with temporary_table(
            totals.join(source_weights, "group", "left").fillna(0.0, ["weight"]),
            "sources",
        ) as sources:
            design = materialize(
                _build_sampling_design(
                    size_counts, _with_targets(sources, budget, max_repeats)
                ),
                "design",
            )
    samples = materialize(
        design.join(_select_best_draws(units, design, draws), "group", "left"),
        "samples",
    )
    release(design)

    def build_output_columns(source: Column) -> dict[str, Column]:
        inclusion = _inclusion_probability(size, source["slope"])
        sort_key = _pareto_sort_key(row_seed, source["draw"], inclusion)
        is_sampled = F.when(inclusion.isin(0.0, 1.0), inclusion == 1).otherwise(
            sort_key <= source["last"]
        )
        copies = source["certain"] + F.coalesce(is_sampled, F.lit(False)).cast("long")
        return {name: source[name] for name in ("source_size", "target")} | {
            "inclusion": inclusion,
            "copies": copies,
        }

    return with_lookup(
        numbered_df, {"group": group}, samples, build_output_columns
    ).drop(duplicate_index_col)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a 1-based `copy` index."""
    return mixed_df.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def build_mix_report(mixed_df: DataFrame) -> DataFrame:
    """Summarize how closely the output of `mix_sources` matches each source's `target`.

    `taken` is the word count across all copies, and `miss` is its signed relative error (null for a target of 0).
    Of the source's `documents`, `left_out` counts those with no copies and `repeated` those with more than one.
    """
    totals = mixed_df.groupBy("source", "source_size", "target").agg(
        F.expr("count(*) AS documents"),
        F.expr("count_if(copies = 0) AS left_out"),
        F.expr("count_if(copies > 1) AS repeated"),
        F.expr("sum(greatest(bigint(size), 0) * copies) AS taken"),
    )
    return totals.withColumn("miss", F.try_divide("taken", "target") - 1)


def _with_row_numbers(sorted_df: DataFrame, key: Column, output_col: str) -> DataFrame:
    """Add 0-based row numbers per `key` without repartitioning by it. Equal keys must be adjacent in each partition.

    Rows are materialized with their positions, so the numbers stay stable if a downstream task is retried.
    """
    partition_col = unique_column_name(sorted_df, "part")
    row_id_col = unique_column_name(sorted_df, "serial")
    position_cols = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    df = materialize(sorted_df.withColumns(position_cols), "numbered")
    key_window = Window.partitionBy("key").orderBy("part")
    offsets = (
        df.groupBy(key.alias("key"), F.col(partition_col).alias("part"))
        .agg(F.count("*").alias("rows"), F.min(row_id_col).alias("first"))
        .withColumn(
            "shift", F.sum("rows").over(key_window) - F.col("rows") - F.col("first")
        )
        .filter("shift + first + rows > 1")
    )
    join_keys = {"key": key, "part": F.col(partition_col)}
    offsets = materialize(offsets, "shifts")
    df = with_lookup(
        df,
        join_keys,
        offsets,
        lambda entry: {
            output_col: F.coalesce(F.col(row_id_col) + entry["shift"], F.lit(0))
        },
    )
    return df.drop(partition_col, row_id_col)


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add `target` by water-filling until no more sources reach their cap. Each iteration runs one aggregation."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        agg_exprs = (
            F.count_if(is_capped),
            remaining_budget,
            F.sum(F.when(~is_capped, weight)),
            F.count_if(weight < 0),
        )
        num_capped, remaining_words, remaining_weight, num_negative = sources.agg(
            *agg_exprs
        ).first()
        if num_negative:
            raise ValueError("a weight can't be negative")
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped


def _build_sampling_design(size_counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's guaranteed copies (`certain`), inclusion probability per word (`slope`) and sample size.

    The sample takes `sample_rows` of the `undecided` rows and targets `sample_words` words. Probabilities are capped
    at 1, so the expected word count is the minimum of several linear functions of the slope, one per size threshold
    above which rows are always included. The required slope is therefore the maximum of the slopes at which each of
    these functions meets the target.
    """
    quotas = targets.selectExpr(
        "*", "coalesce(floor(try_divide(target, source_size)), 0) AS certain"
    )
    quotas = quotas.selectExpr(
        "group",
        "source_size",
        "target",
        "certain",
        "target - certain * source_size AS rest",
    )
    # Window partitions stay small: one row per distinct size, so fewer than sqrt(2 * source word count) rows.
    source_window = Window.partitionBy("group")
    word_count = F.col("rows") * F.col("size")
    running_window = source_window.orderBy("size")
    larger_doc_words = F.col("source_size") - F.sum(word_count).over(running_window)
    slope = F.try_divide(
        F.col("rest") - larger_doc_words,
        F.sum(word_count.cast("double") * F.col("size")).over(running_window),
    )
    return (
        size_counts.join(quotas, "group")
        .withColumn("slope", slope)
        .withColumn("slope", F.coalesce(F.max("slope").over(source_window), F.lit(0.0)))
        .withColumn("inclusion", _inclusion_probability(F.col("size"), F.col("slope")))
        .groupBy("group", "source_size", "target", "certain", "rest", "slope")
        .agg(
            F.expr("sum(IF(inclusion IN (0, 1), 0, rows)) AS undecided"),
            F.expr(
                "bigint(round(sum(IF(inclusion = 1, 0, rows * inclusion)))) AS sample_rows"
            ),
            F.expr("rest - sum(IF(inclusion = 1, rows * size, 0)) AS sample_words"),
        )
    )


def _inclusion_probability(size: Column, slope: Column) -> Column:
    return F.least(size * slope, F.lit(1.0))


def _pareto_sort_key(row_seed: Column, draw: Column, inclusion: Column) -> Column:
    """Return a row's sort key for one draw. `rank` is q / (1 + q), where q = random odds / inclusion odds."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(row_seed, draw), 64 - _RANDOM_BITS) + 0.5
    ) / 2.0**_RANDOM_BITS
    q_numerator = uniform * (1 - inclusion)
    q_denominator = (1 - uniform) * inclusion
    return F.struct(
        (q_numerator / (q_numerator + q_denominator)).alias("rank"),
        row_seed.alias("ticket"),
    )


def _select_best_draws(units: DataFrame, design: DataFrame, draws: int) -> DataFrame:
    """For each source that needs sampling, select the `draw` closest to its target and its cutoff sort key (`last`)."""
    sampled_sources = design.filter("sample_rows > 0")
    sample_keys = ["group", "draw"]
    ranked = (
        skew_join(units, sampled_sources.select("group", "slope", "undecided"), "group")
        .withColumn("inclusion", _inclusion_probability(F.col("size"), F.col("slope")))
        .filter("inclusion NOT IN (0, 1)")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
        .withColumn(
            "place",
            _pareto_sort_key(F.col("ticket"), F.col("draw"), F.col("inclusion")),
        )
        .selectExpr(
            *sample_keys, "floor(place.rank * sqrt(undecided)) AS bin", "place", "size"
        )
    )
    bin_window, rank_window = (
        Window.partitionBy(sample_keys).orderBy(order_col)
        for order_col in ("bin", "place")
    )
    cutoff_bins = (
        ranked.groupBy(*sample_keys, "bin")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(bin_window) - F.col(name)
                for name in ("rows", "words")
            }
        )
        .join(sampled_sources, "group")
        .filter("sample_rows - rows_before BETWEEN 1 AND rows")
        .selectExpr(
            *sample_keys,
            "bin",
            "sample_rows - rows_before AS rows_due",
            "sample_words - words_before AS words_due",
        )
    )
    return (
        skew_join(ranked, materialize(cutoff_bins, "last-bins"), [*sample_keys, "bin"])
        .withColumn("number", F.row_number().over(rank_window))
        .withColumn("miss", F.abs(F.sum("size").over(rank_window) - F.col("words_due")))
        .filter("number = rows_due")
        .groupBy("group")
        .agg(F.min(F.struct("miss", "draw", "place")).alias("best"))
        .selectExpr("group", "best.draw", "best.place AS last")
    )
