import hashlib

import pytest
from pyspark.sql import functions as F

from pagekeep.llm.multiset_hash import (
    compare_texts,
    delete,
    fingerprint,
    insert,
    estimate_similarity,
    to_hex,
    with_fingerprints,
)
from tests.llm.corpus import collect_by_doc_id, collect_rows


def reference_fingerprint(text: str | None) -> list[int]:
    digests = [
        hashlib.sha512(line).hexdigest()
        for line in (text or "").encode().split(b"\n")
        if line.strip()
    ]
    return [
        sum(2 * int(digest[lane], 16) - 15 for digest in digests) for lane in range(128)
    ]


def of(*paragraphs):
    return fingerprint(F.lit("\n".join(map(str, paragraphs))))


def test_fingerprint_is_order_independent_and_supports_insert_and_delete(spark):
    invariants = [
        of("a", "b", "", "c") == of("c", "a", "b"),
        of("a", "a", "b") != of("a", "b", "b"),
        insert(of("a", "b"), of("a")) == of("a", "a", "b"),
        delete(of("a", "b", "c"), of("b")) == of("a", "c"),
        delete(of("a"), of("a")) == of(),
    ]
    assert all(spark.range(1).select(F.array(*invariants)).first()[0])


def test_lanes_wrap_on_overflow(spark):
    boundary_values = F.lit([2**31 - 1, -1])
    ones = F.lit([1, 1])
    row = (
        spark.range(1)
        .select(
            to_hex(insert(boundary_values, ones)),
            delete(insert(boundary_values, ones), ones),
        )
        .first()
    )
    assert tuple(row) == ("8000000000000000", [2**31 - 1, -1])


def test_similarity_approximates_paragraph_overlap(spark):
    similarity_cols = [
        estimate_similarity(of(*range(40)), of(*range(shift, shift + 40)))
        for shift in (0, 4, 20, 40)
    ]
    actual = (
        spark.range(1)
        .select(
            F.array(
                *similarity_cols,
                estimate_similarity(of(), of()),
                estimate_similarity(of(), of("a")),
            )
        )
        .first()[0]
    )
    assert actual == [
        1,
        pytest.approx(0.9, abs=0.05),
        pytest.approx(0.5, abs=0.2),
        pytest.approx(0, abs=0.3),
        1,
        0,
    ]


def test_similarity_rmse_is_within_documented_bound(spark):
    def make_fingerprint(*prefixes: str):
        return fingerprint(
            F.concat_ws("\n", *(F.concat(F.lit(prefix), "id") for prefix in prefixes))
        )

    error = (
        estimate_similarity(
            make_fingerprint("shared", "a", "b"), make_fingerprint("shared", "c", "d")
        )
        - 1 / 3
    )
    assert (
        spark.range(500)
        .select(error.alias("error"))
        .selectExpr("sqrt(avg(error * error))")
        .first()[0]
        < 0.09
    )


def test_edge_case_rows(odd_docs, passed_through):
    for row in passed_through(with_fingerprints(odd_docs)):
        assert row["fingerprint"] == reference_fingerprint(row["text"])


def test_compares_edge_case_rows_with_reordered_and_null_texts(
    odd_docs, passed_through
):
    comparison_cols = {
        "turned": F.array_join(F.reverse(F.split("text", "\n")), "\n"),
        "lost": F.lit(None).cast("string"),
    }
    for row in passed_through(
        compare_texts(odd_docs.withColumns(comparison_cols), *comparison_cols)
    ):
        assert (
            row["fingerprint"]
            == row["turned_fingerprint"]
            == reference_fingerprint(row["text"])
        )
        assert row["lost_fingerprint"] == reference_fingerprint(None)
        assert (row["near_turned"], row["near_lost"]) == (
            1,
            0 if any(row["fingerprint"]) else 1,
        )


def test_empty_input(no_docs):
    assert collect_rows(compare_texts(no_docs, "source")) == []


def test_sample_data_matches_reference_fingerprints(spark, sample_dir, sample):
    actual = collect_by_doc_id(
        with_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert actual.keys() == sample.keys()
    assert all(
        actual[doc_id]["fingerprint"] == reference_fingerprint(row["text"])
        for doc_id, row in sample.items()
    )
