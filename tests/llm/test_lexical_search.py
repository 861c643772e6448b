import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagekeep.llm import max_sketch, queries
from pagekeep.llm.batches import lengths_to_offsets
from pagekeep.llm.lexical_search import SearchIndex, index_documents
from pagekeep.scratch import scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    make_doc_rows,
)
from tests.support import collect_scan_metrics
from tests.support import override_spark_conf as spark_settings

ITEMS_SCHEMA = "item_id long, text string"
IMPACTS_STRATEGY = st.dictionaries(
    st.integers(0, 2**64 - 1), st.integers(0, 1_000_000), min_size=1, max_size=40
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_top_k(docs: list[dict], items: list[tuple], k: int) -> Counter:
    doc_term_counts = [
        (row["doc_id"], doc_terms)
        for row in docs
        if (doc_terms := count_terms(row["text"]))
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(doc_terms.total() for _, doc_terms in doc_term_counts)
    doc_freqs = Counter(term for _, doc_terms in doc_term_counts for term in doc_terms)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def compute_bm25(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - 75 + 75 * doc_terms.total() * num_docs // total_terms
        return sum(
            query_terms[t]
            * idf[t]
            * (10**9 * doc_terms[t] // (1000 * doc_terms[t] + 8 * length_norm))
            for t in query_terms & doc_terms
        )

    expected = Counter()
    for item_id, text in set(items):
        query_terms = count_terms(text)
        matches = [
            (doc_id, score)
            for doc_id, doc_terms in doc_term_counts
            if (score := compute_bm25(query_terms, doc_terms))
        ]
        matches.sort(key=lambda match: (-match[1], match[0] is None, match[0]))
        expected.update(
            (item_id, rank, *match) for rank, match in enumerate(matches[:k], 1)
        )
    return expected


def collect_row_counts(result) -> Counter:
    return Counter(map(tuple, result.collect()))


@settings(deadline=None)
@given(st.lists(IMPACTS_STRATEGY, min_size=1, max_size=5), st.sampled_from([0.1, 1, 4]))
def test_sketch_is_upper_bound_on_term_impacts(documents, cells_per_term):
    hashes = np.array([term for doc in documents for term in doc], np.uint64)
    impacts = np.array([impact for doc in documents for impact in doc.values()])
    sketches = max_sketch.build_sketches(
        hashes,
        impacts,
        lengths_to_offsets(np.array(list(map(len, documents)))),
        cells_per_term,
    )
    bounds = (
        max_sketch.lookup_upper_bounds(*sketches, hashes).astype(int)
        * max_sketch.QUANTIZATION_STEP
    )
    assert (
        bounds >= [[doc.get(term, 0) for doc in documents] for term in hashes.tolist()]
    ).all()


@pytest.mark.parametrize(
    "least, matches, most_rescored", [(1, 3, 49), (4_998, 2, 30), (5_030, 0, 0)]
)
def test_rescoring_stops_at_threshold(least, matches, most_rescored):
    rng, rescored = np.random.default_rng(0), []
    scores = rng.permutation(5_000)[None, :]

    def rescore(query_indices: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        rescored.extend(doc_indices)
        return scores[query_indices, doc_indices]

    top_k = max_sketch.TopKMatches(np.array([least]), k=3)
    top_k.search(
        scores + rng.integers(0, 30, scores.shape),
        np.ma.array(np.arange(5_000), mask=False),
        rescore,
    )
    assert (
        top_k.matches["score"].tolist() == [4_999, 4_998, 4_997][:matches]
        and len(rescored) <= most_rescored
    )


def test_sample_data_matches_brute_force_search(spark, sample_dir, sample):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    result_df = queries.benchmark_matches(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_row_counts(result_df) == brute_force_top_k(
        list(sample.values()), items, 10
    )


@pytest.mark.parametrize("cells_per_term, block_bytes", [(0.01, 1 << 20), (4, 600)])
def test_breaks_ties_by_doc_id_regardless_of_sketch_and_block_size(
    spark, cells_per_term, block_bytes
):
    docs = make_doc_rows(
        [
            f"every {generate_text(i if i % 3 else 0, 5 + i % 3 * i % 90)}"
            for i in range(1_200)
        ]
    )[::-1]
    items = [(i, generate_text(i, 8)) for i in range(9)] + [
        (9, "EVERY"),
        (10, "ka ka ka, KA-lo"),
    ]
    index = index_documents(
        create_docs_df(spark, docs, 5), cells_per_term=cells_per_term
    )
    result_df = index.search(
        spark.createDataFrame(items, ITEMS_SCHEMA), k=4, block_bytes=block_bytes
    )
    assert collect_row_counts(result_df) == brute_force_top_k(docs, items, 4)


def test_batched_search_scans_each_file_once_and_preserves_ties_and_rare_matches(spark):
    docs = make_doc_rows(
        [generate_text(i, 30) if i % 3 else "the same copy" for i in range(3_000)]
        + ["rare"]
    )
    items = [(i, generate_text(i, 8)) for i in range(30)] + [(30, "copy"), (31, "rare")]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        index = index_documents(create_docs_df(spark, docs, 40))
        result_dfs = [
            index.search(
                spark.createDataFrame(items, ITEMS_SCHEMA), k=4, wave_files=num_files
            )
            for num_files in (40, 1)
        ]
    assert (
        collect_row_counts(result_dfs[0])
        == collect_row_counts(result_dfs[1])
        == brute_force_top_k(docs, items, 4)
    )

    batch_dfs = [batch_df.select("doc_id") for batch_df in index.waves(1)]
    assert len(batch_dfs) == 3 and sum(
        map(collect_row_counts, batch_dfs), Counter()
    ) == Counter((row["doc_id"],) for row in docs)
    assert (
        sum(
            collect_scan_metrics(batch_df, "doc_id")["numFiles"]
            for batch_df in batch_dfs
        )
        == 40
    )


def test_edge_case_rows_and_queries(spark, odd_docs):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "words"),
        (None, generate_text(9, 90)),
        (20, generate_text(1, 40_000)),
        (21, "new"),
    ]
    result_df = index_documents(odd_docs).search(
        spark.createDataFrame(items, ITEMS_SCHEMA).selectExpr("*", "1 AS query"), k=20
    )
    assert collect_row_counts(result_df) == brute_force_top_k(
        make_edge_case_rows(), items, 20
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a")]), ([None, "", "?!"], [(1, "a")]), (["a", "b"], [])]
)
def test_no_documents_no_terms_or_no_queries(spark, texts, items):
    assert not collect_row_counts(
        index_documents(create_docs_df(spark, make_doc_rows(texts))).search(
            spark.createDataFrame(items, ITEMS_SCHEMA)
        )
    )


def test_saved_index_remains_readable_after_scratch_cleanup_and_overwrite(
    spark, no_docs, tmp_path
):
    with pytest.raises(FileNotFoundError):
        SearchIndex.open(spark, tmp_path)
    docs = make_doc_rows([None, *(generate_text(i, 20) for i in range(50))])
    items = [(i, generate_text(i, 5)) for i in range(3)]
    with scratch_scope():
        index_documents(create_docs_df(spark, docs)).save(tmp_path)
    saved_index = SearchIndex.open(spark, tmp_path)
    index_documents(no_docs).save(tmp_path)
    assert collect_row_counts(
        saved_index.search(spark.createDataFrame(items, ITEMS_SCHEMA))
    ) == brute_force_top_k(docs, items, 10)
    assert SearchIndex.open(spark, tmp_path).size == 0
