"""Train, save and apply a logistic regression on rows with a `fold`, a boolean `label` and a `features` vector."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.scratch import store
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.storage import SparkFolder

logger = logging.getLogger(__name__)

_SCORE_BINS = 10_000


def train_and_publish_model(
    examples_df: DataFrame, output: VersionedOutput, **params
) -> LogisticRegressionModel | None:
    """Train on the `train` fold, then publish the `model` and its `quality` metrics on the `test` fold.

    `examples_df` is read several times and should be materialized. Unless the training set contains both classes, no
    model is fitted and every score is 0.5.
    """
    examples_df = examples_df.selectExpr("fold", "double(label) AS label", "features")
    train_df = examples_df.filter("fold = 'train'")
    with output.publish(replace=True) as part_uri:
        model = None
        if train_df.selectExpr("min(label) < max(label)").first()[0]:
            LogisticRegression(**params).fit(train_df).save(f"{part_uri}/model")
            # Reload the model: a freshly fitted one references the session through its training summary and cannot
            # be serialized into tasks.
            model = LogisticRegressionModel.load(f"{part_uri}/model")
        write_quality_metrics(
            compute_roc_metrics(with_score(examples_df.filter("fold = 'test'"), model)),
            part_uri,
        )
    return model


def load_model(output: VersionedOutput) -> LogisticRegressionModel | None:
    parts = output.parts()
    if not parts:
        raise FileNotFoundError(f"no model has been published in {output.uri}")
    latest_part = SparkFolder(output.spark, parts[-1])
    return (
        LogisticRegressionModel.load(f"{latest_part.uri}/model")
        if latest_part.has("model")
        else None
    )


def with_score(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace `features` with `score`, the predicted probability of the positive class."""
    if model is None:
        return df.drop("features").withColumn("score", F.lit(0.5))
    passthrough_columns = [name for name in df.columns if name != "features"]
    return model.transform(df).select(
        *passthrough_columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def compute_roc_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with `positives`, `negatives` and the ROC AUC, computed from a histogram of the scores."""
    cumulative_window = Window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        scored_df.groupBy(F.expr(f"floor(score * {_SCORE_BINS}) AS bin"))
        .agg(F.expr("count_if(label = 1) AS yes"), F.expr("count_if(label = 0) AS no"))
        .withColumn("no_so_far", F.sum("no").over(cumulative_window))
        .agg(
            F.expr("coalesce(sum(yes), 0) AS positives"),
            F.expr("coalesce(sum(no), 0) AS negatives"),
            F.expr(
                "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS roc_area"
            ),
        )
    )


def write_quality_metrics(metrics_df: DataFrame, part_uri: str) -> None:
    """Write the single row of evaluation metrics alongside the model."""
    stored_df = store(metrics_df, f"{part_uri}/quality")
    if logger.isEnabledFor(logging.INFO):
        logger.info("quality of %s: %s", part_uri, stored_df.first().asDict())
