import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from pagekeep.llm import queries
from pagekeep.llm.bit_scatter import scatter_matrix
from pagekeep.llm.whitening import Whitening, fit_whitening, quantize
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, collect_rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
SHAPE_STRATEGY = st.tuples(st.integers(1, 150), st.integers(1, 4))


def create_embeddings_df(spark, vectors, num_partitions: int = 3):
    rows = [{"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        num_partitions
    )


def generate_correlated_vectors(num_rows: int, dimensions: int) -> list[list[float]]:
    rng = np.random.default_rng(num_rows)
    return (
        rng.normal(size=(num_rows, dimensions))
        @ rng.normal(size=(dimensions, dimensions))
    ).tolist()


@settings(deadline=None)
@given(
    arrays(np.int64, SHAPE_STRATEGY)
    | arrays(np.int64, SHAPE_STRATEGY, elements=st.integers(999_950, 1_000_050))
)
def test_scatter_matrix_is_exact_for_any_int64_input(vectors):
    augmented = np.array([[1, *row] for row in vectors.tolist()], object)
    assert scatter_matrix(vectors).tolist() == (augmented.T @ augmented).tolist()


def test_sample_matches_svd_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    unique_vectors = np.unique(quantized, axis=0)
    _, singular_values, components = np.linalg.svd(
        unique_vectors - unique_vectors.mean(axis=0), full_matrices=False
    )
    expected = (
        (quantized - unique_vectors.mean(axis=0))
        @ components[:16].T
        / singular_values[:16]
        * math.sqrt(len(unique_vectors))
    )

    result = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(quantized), 16)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(unique_vectors)
    ).all()
    assert (
        actual["deviation"].T
        == np.square(len(unique_vectors) * quantized - unique_vectors.sum(axis=0)).sum(
            axis=1
        )
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-7
    )
    assert actual["explained"][0] == pytest.approx(
        (singular_values**2 / np.sum(singular_values**2))[:16]
    )
    assert actual["identity_error"].max() < 1e-12


def test_fit_is_invariant_to_duplicates_partitioning_and_large_offset(spark):
    vectors = generate_correlated_vectors(200, 5)
    baseline_model = fit_whitening(quantize(create_embeddings_df(spark, vectors, 1)))
    variant_model = fit_whitening(
        quantize(
            create_embeddings_df(spark, vectors + vectors[:1] * 300, 7), offset=-(2**60)
        )
    )
    assert baseline_model.count == variant_model.count == 200
    assert baseline_model.projection.tolist() == variant_model.projection.tolist()
    assert variant_model.identity_error < 1e-9


def test_invalid_vectors_are_dropped_or_yield_nulls_and_other_columns_are_preserved(
    spark,
):
    invalid = [
        None,
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [0.0, 1e300, 0.0],
    ]
    wrong_length = [[], [1.0], [1.0] * 4]
    valid = generate_correlated_vectors(30, 3)
    df = create_embeddings_df(spark, [*valid, *wrong_length, *invalid]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    df = quantize(
        df.union(df.filter("vec_id = 0")).withColumn(
            "vec_id", F.nullif("vec_id", F.lit(1))
        )
    )
    actual = collect_rows(fit_whitening(df, components=2).apply(df))
    assert sorted(len(row["whitened"] or []) for row in actual) == [0] * 3 + [2] * 31
    assert {
        row["vec_id"]
        for row in actual
        if row["whitened"] is None and row["deviation"] is None
    } == {30, 31, 32}
    assert {row[name] for row in actual for name in CONFLICTING_COLUMN_NAMES} == {
        "mine"
    }


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([[1, 2]] * 3, 0),
        ([[i, 2 * i, 5] for i in range(9)], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
    ids=["no rows", "one vector", "a line", "tied variances"],
)
def test_excludes_zero_variance_components(spark, vectors, components):
    df = quantize(create_embeddings_df(spark, vectors))
    model = fit_whitening(df)
    assert [len(row["whitened"]) for row in collect_rows(model.apply(df))] == [
        components
    ] * len(vectors)
    assert (
        model.explained.sum() == pytest.approx(min(components, 1))
        and model.identity_error < 1e-12
    )


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark):
    model = fit_whitening(quantize(create_embeddings_df(spark, [[-1], [1]]), scale=1))
    max_safe_value = math.isqrt(2**63 - 1) // 2
    actual = collect_rows(
        model.apply(
            quantize(
                create_embeddings_df(
                    spark, [[max_safe_value], [max_safe_value + 1], [2**40]]
                ),
                scale=1,
            )
        ).sort("vec_id")
    )
    assert [row["deviation"] for row in actual] == [
        (2 * max_safe_value) ** 2,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "vectors", [[], [[2**62 + i * i % 7, i, -i % 5] for i in range(20)]], ids=len
)
def test_reloaded_model_matches_original_on_new_vectors(spark, tmp_path, vectors):
    with pytest.raises(FileNotFoundError):
        Whitening.open(spark, tmp_path)
    model = fit_whitening(
        spark.createDataFrame([(vector,) for vector in vectors], "vector array<long>")
    )
    model.save(spark, tmp_path)
    loaded_model = Whitening.open(spark, tmp_path)
    unseen_df = spark.createDataFrame(
        [([2**62 + 9, 30, 1],), ([1],), (None,)], "vector array<long>"
    )
    assert loaded_model.apply(unseen_df).collect() == model.apply(unseen_df).collect()
    assert (loaded_model.sums.tolist(), loaded_model.identity_error) == (
        [*map(sum, zip(*vectors))],
        model.identity_error,
    )
