"""Rule-based document quality checks and host-level filtering by failure rate, using only DataFrame functions.

`with_quality_metrics` evaluates each document independently. `with_host_verdicts` needs only the resulting metrics, so
drop the text column between the two steps unless you need it in the output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    map_sliding_windows,
    with_derived_columns,
    with_lookup,
    extract_words,
)
from pagekeep.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality rule thresholds. The first two are the base rules, which reject a document regardless of its host."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    repeat_window: int = 8
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    min_mean_word_length: float = 3
    max_mean_word_length: float = 12


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the quality metric columns, `failed_rules` (an array of rule names) and `base_failed`.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. `n_symbols` counts the
    characters `#*$%&|<>`. `n_lines` counts non-blank lines, of which `n_dup_lines` duplicate an earlier line.
    `n_repeat_words` counts the words covered by n-grams that occur more than once, including the first occurrence.
    A null or empty text gets zero for every metric and fails the minimum word count.
    """

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_ngram_words(words, rules.repeat_window),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(_METRIC_COLUMNS, counts)
            )
        )

    def build_output_columns(metrics: Column) -> dict[str, Column]:
        n_words, n_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words = (
            metrics[name] for name in _METRIC_COLUMNS
        )
        failures = {
            "few_words": n_words < rules.min_words,
            "repeated_words": 100 * n_repeat_words
            > rules.max_repeat_word_percent * n_words,
            "symbols": 100 * n_symbols > rules.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * n_dup_lines > rules.max_dup_line_percent * n_lines,
            "word_length": ~n_chars.between(
                rules.min_mean_word_length * n_words,
                rules.max_mean_word_length * n_words,
            ),
        }
        return {name: metrics[name] for name in _METRIC_COLUMNS} | {
            "failed_rules": F.array_compact(
                F.array(*(F.when(failed, name) for name, failed in failures.items()))
            ),
            "base_failed": failures["few_words"] | failures["repeated_words"],
        }

    nonblank_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_col = let(
        extract_words(text_or_empty()),
        lambda words: let(nonblank_lines, lambda lines: compute_metrics(words, lines)),
    )
    return with_derived_columns(docs, metrics_col, build_output_columns)


def with_host_verdicts(
    metrics_df: DataFrame, host: str | Column = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add `host_failure_rate`, `host_rejected` and `kept` to the output of `with_quality_metrics`.

    A host's failure rate is the fraction of its rows that fail any rule, shrunk towards the mean across hosts by a
    fitted beta prior so that a few bad pages don't get a small host rejected. A document is kept if it passes the base
    rules and its host's rate is at most `max_failure_rate`. Rows are not deduplicated, and null hosts form one group.
    """
    metrics_df = materialize(metrics_df, "measures")
    host_key = F.xxhash64(host)
    host_stats = metrics_df.groupBy(host_key.alias("site")).agg(
        F.count("*").cast("double").alias("pages"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    )
    host_stats = materialize(host_stats, "hosts")
    alpha, beta = fit_beta_prior(host_stats)
    host_rates = host_stats.select(
        "site",
        ((F.col("failures") + alpha) / (F.col("pages") + (alpha + beta))).alias("rate"),
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        is_host_rejected = match["rate"] > max_failure_rate
        is_kept = ~F.col("base_failed") & ~is_host_rejected
        return {
            "host_failure_rate": match["rate"],
            "host_rejected": is_host_rejected,
            "kept": is_kept,
        }

    return with_lookup(metrics_df, {"site": host_key}, host_rates, build_output_columns)


def fit_beta_prior(
    host_stats: DataFrame, min_strength: float = 2, max_strength: float = 1000
) -> tuple[float, float]:
    """Fit a beta prior on failure rates to per-host `failures` and `pages` counts, and return (alpha, beta).

    Uses the method of moments, subtracting the sampling variance from the variance of the observed rates. Hosts are
    weighted equally so that no large host dominates. The prior strength (alpha + beta, in pages) is clamped between
    `min_strength` and `max_strength`.
    """
    rate = F.col("failures") / F.col("pages")
    mean, variance, mean_inverse_pages = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("pages"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * mean_inverse_pages
    strength = (
        bernoulli_var * (1 - mean_inverse_pages) / excess_var - 1
        if excess_var > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count words covered by repeated n-grams. A hash check lets most texts skip the exact sort and comparison."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words = F.get(sorted_ngrams, i - 1)["words"]
            next_words = F.get(sorted_ngrams, i + 1)["words"]
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def to_ngram_struct(window: Column, start: Column) -> Column:
        return F.struct(F.array_join(window, " ").alias("words"), start.alias("start"))

    ngram_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: map_sliding_windows(
            word_hashes, ngram_size, lambda window, _: F.xxhash64(window)
        ),
    )
    all_distinct = let(
        ngram_hashes, lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes)
    )
    exact_count = let(
        let(
            F.sort_array(map_sliding_windows(words, ngram_size, to_ngram_struct)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
    return F.when(all_distinct, 0).otherwise(exact_count)
