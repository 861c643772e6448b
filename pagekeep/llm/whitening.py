"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Vectors are quantized to integers and deduplicated so that duplicates don't bias the components. Tasks compute exact
cross-products from bit planes (`bit_scatter`), which Spark sums before they are centred in integer arithmetic. The
covariance is therefore rounded only once, regardless of the mean, row count or partitioning.
The driver only holds matrices of size O(dimensions^2).
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekeep.llm import batches
from pagekeep.llm.bit_scatter import scatter_matrix
from pagekeep.llm.columns import with_derived_columns
from pagekeep.scratch import temporary_table
from pagekeep.sources.storage import SparkFolder

_MODEL_FILE = "whitening.json"
_ENTRIES_PER_BATCH = 1 << 20

# A sum of products of 64-bit integers can overflow Spark's decimals, so it is split into two digits in this base.
_BASE = 1 << 80
_DECIMAL_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    count: int  # number of distinct training vectors
    sums: np.ndarray  # per-dimension sums, as Python integers
    projection: (
        np.ndarray
    )  # shape (dimensions, components): unit eigenvectors divided by sqrt(eigenvalue)
    explained: np.ndarray  # explained variance ratio per component
    identity_error: float = (
        0.0  # maximum absolute difference between the whitened covariance and the identity matrix
    )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to the directory `path`, so that later embeddings map to the same space."""
        SparkFolder(spark, path).write_text(
            _MODEL_FILE, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        if not (text := SparkFolder(spark, path).read_text(_MODEL_FILE)):
            raise FileNotFoundError(f"no whitening has been saved in {path}")
        saved = json.loads(text)
        sums = np.array(saved["sums"], object)
        explained = np.array(saved["explained"], float)
        # Use column-major order to match a freshly fitted model, because memory layout affects rounding in products.
        projection = np.asfortranarray(
            np.reshape(saved["projection"], (len(sums), len(explained)))
        )
        return cls(saved["count"], sums, projection, explained, saved["identity_error"])

    def apply(self, rows: DataFrame, column: str = "vector") -> DataFrame:
        """Add `whitened`, with one value per component, and `deviation`, the exact sum of (count * x - sums)^2.

        Both are null if the vector is invalid or has the wrong length. `deviation` is also null on 64-bit overflow.
        """
        model_bc = batches.share(rows.sparkSession, self)

        @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
        def transform(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = _to_matrix(vectors.drop_null(), len(model_bc.value.sums))
            model = model_bc.value
            offsets = np.arange(len(matrix) + 1) * len(model.explained)
            whitened = batches.lists(model.whiten(matrix).ravel(), offsets)
            results = batches.make_struct_array(
                whitened=whitened, deviation=model.deviations(matrix)
            )
            return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        vector = F.when(
            _vector_length(F.col(column)) == len(self.sums),
            F.col(column).cast("array<long>"),
        )
        return with_derived_columns(
            rows,
            transform(vector),
            lambda result: {name: result[name] for name in ("whitened", "deviation")},
        )

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        return self._centred(matrix) @ self.projection

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Compute exact deviations with wrapping integer arithmetic, using a float estimate to detect overflow."""
        quotient, remainder = self._mean()
        exact = np.square(self.count * (matrix - quotient) - remainder).sum(axis=1)
        estimate = np.square(self.count * self._centred(matrix)).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (estimate > 1.5 * 2.0**63))

    def _centred(self, matrix: np.ndarray) -> np.ndarray:
        quotient, remainder = self._mean()
        return (matrix - quotient) - remainder / self.count

    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-dimension mean as the quotient and remainder of `sums` divided by `count`."""
        return (self.sums // self.count).astype(np.int64), (
            self.sums % self.count
        ).astype(np.int64)


def quantize(
    embeddings: DataFrame, column: str = "embedding", scale: float = 64, offset: int = 0
) -> DataFrame:
    """Add `vector`, with floor(scale * x) + offset for each element x.

    Drops rows whose embedding is null or has an element that is null, non-finite, or has a scaled magnitude >= 2^61.
    """
    scaled = F.transform(column, lambda x: scale * x.cast("double"))
    valid_rows = embeddings.filter(F.forall(scaled, lambda x: F.abs(x) < 2.0**61))
    return valid_rows.withColumn(
        "vector", F.transform(scaled, lambda x: F.floor(x) + offset)
    )


def fit_whitening(
    rows: DataFrame, column: str = "vector", components: int = 16
) -> Whitening:
    """Fit on the distinct integer vectors in `column`. Each component's largest-magnitude entry is positive.

    Only vectors of the most common length are used, preferring the shorter length on ties. Vectors that are null,
    empty or contain nulls are ignored. Zero-variance directions can't be whitened, so the model may have fewer
    `components` than requested, and has none if there are fewer than two distinct vectors.
    """
    if components < 1:
        raise ValueError("there must be at least one component")
    vectors = rows.select(F.col(column).cast("array<long>").alias("vector")).distinct()
    with temporary_table(
        vectors.withColumn("length", _vector_length(F.col("vector"))), "vectors"
    ) as distinct_vectors:
        length_counts = distinct_vectors.filter("length > 0").groupBy("length").count()
        if (
            most_common := length_counts.orderBy(F.desc("count"), "length").first()
        ) is None:
            return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0))
        training = distinct_vectors.filter(
            F.col("length") == most_common.length
        ).select("vector")
        model = _compute_principal_components(
            _aggregate_scatter_matrix(training, most_common.length), components
        )
        return replace(model, identity_error=_compute_whitening_error(training, model))


def _vector_length(vector: Column) -> Column:
    """Return the vector's length, or null if it is null, empty or contains a null."""
    return F.when(
        (F.array_size(vector) > 0) & ~F.exists(vector, F.isnull), F.array_size(vector)
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dimensions)


def _iter_matrix_blocks(
    rows: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[np.ndarray]:
    step = max(_ENTRIES_PER_BATCH // dimensions, 1)
    for batch in rows:
        for start in range(0, len(batch), step):
            yield _to_matrix(batch["vector"][start : start + step], dimensions)


def _aggregate_scatter_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute `scatter_matrix` over all rows. Each task emits its partial upper triangle, one row per cell."""
    upper = np.triu_indices(dimensions + 1)
    schema = "cell long, high decimal(38, 0), low decimal(38, 0)"
    partials = batches.map_batches(
        vectors, partial(_compute_partition_scatter, dimensions=dimensions), schema
    )
    _, highs, lows = (
        partials.groupBy("cell")
        .sum("high", "low")
        .toArrow()
        .sort_by("cell")
        .to_pydict()
        .values()
    )
    scatter = np.zeros((dimensions + 1,) * 2, object)
    scatter[upper] = scatter.T[upper] = [
        int(high) * _BASE + int(low) for high, low in zip(highs, lows)
    ]
    return scatter


def _compute_partition_scatter(
    rows: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    scatter = sum(
        map(scatter_matrix, _iter_matrix_blocks(rows, dimensions)),
        np.zeros((dimensions + 1,) * 2, object),
    )
    if scatter[0, 0]:
        cells = scatter[np.triu_indices(dimensions + 1)]
        high = pa.array(cells // _BASE, _DECIMAL_TYPE)
        low = pa.array(cells % _BASE, _DECIMAL_TYPE)
        yield pa.record_batch({"cell": np.arange(len(cells)), "high": high, "low": low})


def _compute_principal_components(scatter: np.ndarray, components: int) -> Whitening:
    count, sums = scatter[0, 0], scatter[0, 1:]
    centred = count * scatter[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / count**2).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    # Eigenvalues below this tolerance are rounding error from `eigh`.
    tolerance = 16 * len(sums) * np.finfo(float).eps * eigenvalues[-1]
    selected = np.flatnonzero(eigenvalues > tolerance)[::-1][:components]
    eigenvalues = eigenvalues[selected]
    eigenvectors = eigenvectors[:, selected]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(selected))]
    )
    return Whitening(
        count,
        sums,
        eigenvectors * signs / np.sqrt(eigenvalues),
        eigenvalues / covariance.trace(),
    )


def _compute_whitening_error(vectors: DataFrame, model: Whitening) -> float:
    """Compute `identity_error` from the whitened (already centred) vectors, as an end-to-end check of the fit."""
    model_bc = batches.share(vectors.sparkSession, model)
    components = len(model.explained)

    def sum_cross_products(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        for whitened in map(
            model_bc.value.whiten, _iter_matrix_blocks(rows, len(model_bc.value.sums))
        ):
            total += whitened.T @ whitened
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    on_diagonal = (F.col("cell") % (components + 1) == 0).cast("int")
    cells = batches.map_batches(
        vectors, sum_cross_products, "cell long, product double"
    ).groupBy("cell")
    errors = cells.agg(
        F.abs(F.sum("product") / model.count - on_diagonal).alias("error")
    )
    return errors.agg(F.max("error")).first()[0] or 0.0
