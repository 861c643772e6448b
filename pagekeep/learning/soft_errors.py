"""Detect soft errors (error and parked pages served with a success status) using unigram and bigram features."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import html
from pagekeep.learning.logistic import train_and_publish_model, with_score
from pagekeep.operators.balancing import prefilter_payloads
from pagekeep.scratch import materialize
from pagekeep.sources.outputs import VersionedOutput

TEST_FROM = datetime(2025, 5, 1, tzinfo=UTC)
_NUM_FEATURES = 1 << 17


def build_verdict_labels(
    verdicts: DataFrame, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return each file's majority-vote `label` and its train/test `fold` by first review time. Ties are dropped."""
    return (
        verdicts.groupBy("file_path")
        .agg(
            F.expr("count_if(soft_error) - count_if(NOT soft_error) AS lead"),
            F.min("reviewed_at").alias("first_at"),
        )
        .filter("lead != 0")
        .select(
            "file_path",
            F.when(F.col("first_at") >= test_from, "test")
            .otherwise("train")
            .alias("fold"),
            F.expr("lead > 0 AS label"),
        )
    )


def _with_features(payloads: DataFrame) -> DataFrame:
    words_df = payloads.withColumn("words", html.words(F.col("content")))
    terms_df = (
        NGram(inputCol="words", outputCol="pairs")
        .transform(words_df)
        .withColumn("terms", F.concat("words", "pairs"))
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(terms_df).drop("content", "words", "pairs", "terms")


def train(
    payloads: DataFrame, labels: DataFrame, output: VersionedOutput
) -> LogisticRegressionModel | None:
    """Train and publish the classifier. Payloads are prefiltered to labelled files and featurized before shuffling."""
    features_df = _with_features(prefilter_payloads(payloads, labels, labels.count()))
    examples = materialize(features_df.join(labels, "file_path"), "examples")
    return train_and_publish_model(
        examples, output, regParam=0.01, standardization=False, maxIter=30, tol=1e-4
    )


def score_pages(
    payloads: DataFrame, labels: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return the `fold`, `label` and `score` of every file that is labelled or looks like markup (starts with `<`)."""
    is_markup = F.expr("startswith(content, X'3C')")
    markup_df = payloads.select("file_path", "content").filter(is_markup)
    non_markup_df = prefilter_payloads(payloads, labels, labels.count()).filter(
        ~is_markup
    )
    return (
        with_score(
            _with_features(
                markup_df.unionByName(non_markup_df).withColumn("is_markup", is_markup)
            ),
            model,
        )
        .join(labels, "file_path", "left")
        .filter("is_markup OR label IS NOT NULL")
        .selectExpr("file_path", "coalesce(fold, 'none') AS fold", "label", "score")
    )
