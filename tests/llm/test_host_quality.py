from collections import Counter, defaultdict
from statistics import fmean, pvariance

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagekeep.llm import queries
from pagekeep.llm.host_quality import (
    fit_beta_prior,
    with_host_verdicts,
    with_quality_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    collect_rows,
    create_docs_df,
    generate_text,
    make_doc_rows,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text: str | None) -> tuple[list[int], bool, bool]:
    """Return the quality metrics, whether a base rule fails, and whether any rule fails."""
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    chars = "".join(words)
    n_dup_lines = len(lines) - len(set(lines))
    n_symbols, base_failed = sum(map(chars.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    mean_length = len(chars) / (len(words) or 1)
    other_failed = (
        10 * n_symbols > len(words)
        or 10 * n_dup_lines > 3 * len(lines)
        or not 3 <= mean_length <= 12
    )
    return (
        [len(words), len(chars), n_symbols, n_dup_lines, n_repeat_words],
        base_failed,
        base_failed or other_failed,
    )


def test_query_matches_reference_with_low_quality_host(spark, tmp_path):
    texts = [
        generate_text(i, 25) + " ###" * 9 * (i % 8 == 0 and i % 7 > 0 or i % 13 == 0)
        for i in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 30)} {generate_text(2, 50)} {generate_text(1, 12)}",
    ]
    rows = [
        row | {"source": f"host{row['doc_id'] % 8}"} for row in make_doc_rows(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    failures_by_host = defaultdict(list)
    for row in rows:
        failures_by_host[row["source"]].append(
            reference_quality_metrics(row["text"])[2]
        )
    rates = list(map(fmean, failures_by_host.values()))
    mean_inverse_size = fmean(
        1 / len(failure_flags) for failure_flags in failures_by_host.values()
    )
    max_variance = fmean(rates) * (1 - fmean(rates))
    prior_strength = max(
        max_variance
        * (1 - mean_inverse_size)
        / (pvariance(rates) - max_variance * mean_inverse_size)
        - 1,
        2,
    )

    verdicts = collect_by_doc_id(queries.quality_verdicts(spark, str(tmp_path)))
    for row in rows:
        actual, failure_flags = verdicts[row["doc_id"]], failures_by_host[row["source"]]
        expected_metrics, base_failed, _ = reference_quality_metrics(row["text"])
        assert [actual[name] for name in METRIC_COLUMNS] == expected_metrics
        assert actual["host_failure_rate"] == pytest.approx(
            (sum(failure_flags) + prior_strength * fmean(rates))
            / (len(failure_flags) + prior_strength)
        )
        assert actual["kept"] == (not base_failed and row["source"] != "host0")


def test_downstream_filter_does_not_recompute_metrics(spark):
    metrics_df = with_quality_metrics(spark.range(9).selectExpr("string(id) AS text"))
    optimized_plan = (
        metrics_df.filter("size(failed_rules) = 0")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert optimized_plan.toString().count("array_distinct") == 2


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: [0, 0, 0, 0, 0],
        "é😀 <b> #\x0bx": [3, 8, 3, 0, 0],
        "a\n \na\n \na \nA\na": [5, 5, 0, 2, 0],
        "a b c d e f g X a b c d e f g Y": [16, 16, 0, 0, 0],
        "a b c d e f g h i X a b c d\ne f g h i": [19, 19, 0, 0, 18],
        "z " * 8: [8, 8, 0, 0, 0],
        "z " * 9 + "end": [10, 12, 0, 0, 9],
    }
    actual = collect_rows(
        with_quality_metrics(create_docs_df(spark, make_doc_rows(cases)))
    )
    assert {
        row["text"]: [row[name] for name in METRIC_COLUMNS] for row in actual
    } == cases


def test_base_rule_thresholds(spark):
    def make_words(count: int, prefix: str = "own") -> str:
        return " ".join(f"{prefix}{i}" for i in range(count)) + " "

    texts = [
        make_words(19),
        make_words(20),
        make_words(15, "twice") * 2 + make_words(70),
        make_words(15, "twice") * 2 + make_words(69),
    ]
    actual = collect_by_doc_id(
        with_quality_metrics(create_docs_df(spark, make_doc_rows(texts)))
    )
    assert [actual[doc_id]["failed_rules"] for doc_id in range(4)] == [
        ["few_words"],
        [],
        [],
        ["repeated_words"],
    ]


def test_rejects_low_quality_host_only_with_enough_pages(spark):
    def make_host_rows(
        host: str | None, num_failing: int, num_passing: int
    ) -> list[dict]:
        return make_doc_rows(
            ["junk"] * num_failing
            + [generate_text(seed, 30) for seed in range(num_passing)],
            source=host,
        )

    rows = [row for i in range(30) for row in make_host_rows(f"fine{i}", i % 3, 20)]
    rows += make_host_rows(None, 40, 10) + make_host_rows("small", 2, 1)
    verdicts = collect_rows(
        with_host_verdicts(with_quality_metrics(create_docs_df(spark, rows)))
    )
    assert {row["source"] for row in verdicts if row["host_rejected"]} == {None}
    assert all(
        row["kept"] == (row["text"] != "junk" and row["source"] is not None)
        for row in verdicts
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 60, 20_000)
    host_stats = zip(
        page_counts.tolist(),
        rng.binomial(page_counts, rng.beta(3, 12, len(page_counts))).tolist(),
    )
    assert fit_beta_prior(
        spark.createDataFrame(host_stats, "pages long, failures long")
    ) == pytest.approx((3, 12), rel=0.1)


def test_edge_case_rows(odd_docs, passed_through):
    for row in passed_through(
        with_host_verdicts(with_quality_metrics(odd_docs), max_failure_rate=0.9)
    ):
        assert row["n_words"] == len((row["text"] or "").encode().split())
        assert row["kept"] == (row["n_words"] in (90, 40_000))


def test_empty_input(no_docs):
    assert collect_rows(with_host_verdicts(with_quality_metrics(no_docs))) == []


def test_sample_data_matches_reference_sql(spark, sample_dir, matches_statement):
    verdicts = collect_by_doc_id(queries.quality_verdicts(spark, sample_dir))
    matches_statement("quality_verdicts", verdicts)
    assert all(
        row["kept"] == (not row["base_failed"] and not row["host_rejected"])
        for row in verdicts.values()
    )
