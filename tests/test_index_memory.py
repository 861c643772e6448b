"""Tests that the full-text index is built with bounded task sizes, regardless of payload size."""

import pytest

from pagekeep.plans import text_index
from pagekeep.plans.text_index import TextIndex
from pagekeep.sources.outputs import VersionedOutput
from tests.support import to_multiset, get_final_plan, create_df

MANIFEST_SCHEMA = (
    "url_origin string, capture_time string, response string, file_path string"
)
CAPTURE_TIME = "20010101000000"


def test_postings_shuffle_once_before_explode_with_partitions_sized_by_word_count(
    spark,
):
    captures = spark.range(40).selectExpr(
        "string(id div 2) AS page", "string(id % 2) AS capture_time"
    )
    tokenized_df = captures.selectExpr("*", "array('a', 'b', 'a') AS words")
    postings = text_index._build_postings(tokenized_df, 7 * text_index._WORDS_PER_TASK)
    plan = get_final_plan(postings)
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )
    assert postings.rdd.getNumPartitions() == 7
    assert {(row.word, *row.positions) for row in postings.collect()} == {
        ("a", 1, 3),
        ("b", 2),
    }


@pytest.mark.parametrize("has_rows", [True, False])
def test_index_handles_shared_duplicate_and_blank_payloads(spark, tmp_path, has_rows):
    url_path_pairs = [
        ("a", "shared"),
        ("b", "shared"),
        ("b", "shared"),
        ("c", "twice"),
        ("d", "blank"),
        ("e", "null"),
    ]
    rows = [
        (url, CAPTURE_TIME, "200", path)
        for url, path in [*url_path_pairs, ("f", None), (None, "shared")]
    ]
    files = [
        ("shared", b"<p>x y x"),
        ("twice", b"<p>y"),
        ("twice", b"<p>z y"),
        ("blank", b"<p>"),
        ("null", None),
    ]
    manifest = create_df(spark, MANIFEST_SCHEMA, rows * has_rows)
    payloads = create_df(spark, "payloads", [*files, (None, b"<p>x")])
    entries = TextIndex.build(
        manifest, payloads, VersionedOutput(spark, tmp_path)
    ).entries()
    expected = [
        *(("x", page, "[1, 3]", 2) for page in ("a/", "b/")),
        *(("y", page, "[2]", 3) for page in ("a/", "b/")),
        ("y", "c/", "[1, 2]", 3),
        ("z", "c/", "[1]", 1),
    ]
    assert to_multiset(
        entries.selectExpr("word", "page", "string(positions)", "word_copies")
    ) == to_multiset(expected * has_rows)
