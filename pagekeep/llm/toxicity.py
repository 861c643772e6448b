"""Score toxicity using weak supervision.

Lexicon and regex labeling functions (`voters`) vote on every training text. A generative model (`label_model`)
estimates their accuracies and correlations from vote pattern counts and assigns each text a posterior label. A
logistic regression is then trained on these soft labels over all training texts. Its features include terms too weak
to vote, so it can learn signals from unlabelled texts that the labeling functions miss.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagekeep.llm import batches
from pagekeep.llm.columns import valid_utf8_text, with_derived_columns
from pagekeep.llm.label_model import LabelModel, fit_label_model
from pagekeep.llm.voters import Evidence, LabelingFunctions, build_labeling_functions
from pagekeep.scratch import materialize, materialize_with_metrics, scratch_scope

_NUM_GLOBAL_FEATURES = 5


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score` (0 to 1, based only on the row's full text) and `predicted` (1 if `score` >= `threshold`)."""
        return with_derived_columns(
            docs,
            self._scores(docs),
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return docs.filter(self._scores(docs) < threshold)

    def _scores(self, docs: DataFrame) -> Column:
        model_bc = batches.share(docs.sparkSession, self)
        return batches.map_texts(valid_utf8_text(), partial(_score, model_bc), "double")


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    max_terms: int | None = None,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train on all of `docs`. `labels` (`doc_id`, `toxic` as 0 or 1) may cover any subset of them, or be empty.

    Up to `max_labelled` labelled ids, sampled by hash, are used to learn the lexicons and anchor the label model.
    This also bounds the lexicon size when `max_terms` is not set. Null labels and ids are ignored, and an id with
    conflicting labels counts as toxic. `penalty` is the L2 regularization strength relative to the summed loss. If
    `docs` is empty, the model scores every text with the prior probability of toxicity.
    """
    spark = docs.sparkSession
    label_sample = F.broadcast(_sample_labels(docs, labels, max_labelled))
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    voters = build_labeling_functions(texts.join(label_sample, "doc_id"), max_terms)

    schema = (
        StructType()
        .add("doc_id", "long")
        .add("votes", "long")
        .add("features", VectorUDT())
    )
    featurized = batches.map_batches(
        texts, partial(_featurize_partition, batches.share(spark, voters)), schema
    )
    examples = materialize(
        featurized.join(label_sample, "doc_id", "left").drop("doc_id"), "votes"
    )
    pattern_counts = (
        examples.groupBy("votes", F.col("toxic").cast("double").alias("known"))
        .count()
        .toArrow()
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in pattern_counts.sort_by("votes").columns
    )
    votes = patterns[:, None] >> np.arange(len(voters.names)) & 1
    label_model = fit_label_model(votes, counts, known_labels)
    if not len(patterns):
        prior_odds = label_model.share / (1 - label_model.share)
        return ToxicityModel(
            voters,
            label_model,
            np.zeros(_feature_count(voters)),
            float(np.log(prior_odds)),
        )

    patterns, first_indices = np.unique(patterns, return_index=True)
    posteriors = pa.table(
        {"votes": patterns, "posterior": label_model.posterior(votes[first_indices])}
    )
    soft_label = F.coalesce(F.col("toxic").cast("double"), "posterior")
    training = examples.join(
        F.broadcast(spark.createDataFrame(posteriors)), "votes"
    ).withColumn("belief", soft_label)
    weights, intercept = _fit_classifier(training, penalty / counts.sum())
    return ToxicityModel(voters, label_model, weights, intercept)


def _sample_labels(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` labelled ids from `docs`. A hash prefilter limits the sort to about twice that many rows."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") > 0).alias("toxic"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    doc_labels, metrics = materialize_with_metrics(doc_labels, "labels", n=F.count("*"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(metrics["n"] + 1))
    return materialize(
        doc_labels.filter(sample_key <= 2 * size)
        .orderBy(sample_key, "doc_id")
        .limit(size),
        "sample",
    )


def _fit_classifier(rows: DataFrame, penalty: float) -> tuple[np.ndarray, float]:
    """Fit on soft labels by emitting one weighted row per class. Smoothing ensures both classes are always present."""
    smoothed = rows.selectExpr("features", "1e-6 + (1 - 2e-6) * belief AS belief")
    weighted = smoothed.selectExpr(
        "features", "stack(2, 1D, belief, 0D, 1 - belief) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(weighted)
    return model.coefficients.toArray(), model.intercept


def _feature_count(voters: LabelingFunctions) -> int:
    return len(voters.terms) + len(voters.names) + _NUM_GLOBAL_FEATURES


def _extract_features(
    voters: LabelingFunctions, evidence: Evidence
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term, labeling function and global features in sparse COO form: (text ids, feature indices, values)."""
    total_hits = evidence.hits.sum(axis=1)
    occurrences = evidence.occurrences
    global_features = [
        np.log1p(evidence.words),
        np.log1p(total_hits),
        np.log1p(occurrences),
    ]
    global_features += [
        np.log1p(100 * hits / (evidence.words + 20))
        for hits in (total_hits, occurrences)
    ]
    dense = np.column_stack([np.log1p(evidence.hits), *global_features])
    rows, columns = np.nonzero(dense)
    text_ids = np.append(evidence.text, rows)
    indices = np.append(evidence.term, len(voters.terms) + columns)
    order = np.argsort(text_ids, kind="stable")
    return (
        text_ids[order],
        indices[order],
        np.append(np.ones(len(evidence.term)), dense[rows, columns])[order],
    )


def _featurize_partition(
    voters: Broadcast, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's votes as a bitmask and its features as a sparse vector."""
    for batch in rows:
        for chunk in batches.slice_texts(batch["text"]):
            evidence = voters.value.examine(batch["text"][chunk])
            fired = evidence.hits > 0
            text_ids, indices, values = _extract_features(voters.value, evidence)
            offsets = batches.lengths_to_offsets(
                np.bincount(text_ids, minlength=len(fired))
            )
            features = batches.make_struct_array(
                type=np.zeros(len(fired), np.int8),
                size=np.full(len(fired), _feature_count(voters.value), np.int32),
                indices=batches.lists(indices.astype(np.int32), offsets),
                values=batches.lists(values, offsets),
            )
            votes = fired @ (1 << np.arange(fired.shape[1]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], "votes": votes, "features": features}
            )


def _score(model: Broadcast, texts: pa.Array) -> pa.Array:
    voters = model.value.voters
    weights = model.value.weights
    text_ids, indices, values = _extract_features(voters, voters.examine(texts))
    logits = (
        np.bincount(text_ids, weights[indices] * values, len(texts))
        + model.value.intercept
    )
    return pa.array(np.exp(-np.logaddexp(0, -logits)))
