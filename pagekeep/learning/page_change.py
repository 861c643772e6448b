"""Predict whether a capture differs from the previous one, based on the page's URL and change history."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.functions.media import content_type_from_path
from pagekeep.functions.times import DAY, epoch_to_time
from pagekeep.learning.logistic import train_and_publish_model
from pagekeep.operators.captures import get_page_observations
from pagekeep.operators.timeline import with_lag_and_running_sums
from pagekeep.scratch import materialize
from pagekeep.sources.outputs import VersionedOutput

TEST_FROM_YEAR = 2003

# Change rates are smoothed with a prior of 0.5 changes in 180 days for every page.
_FEATURE_EXPRESSIONS = (
    "ln(days + 0.01)",
    "ln(1 + earlier_checks)",
    "ln((earlier_changes + 0.5) / (earlier_checks - earlier_changes + 0.5))",
    "1 - exp(-days * (earlier_changes + 0.5) / (earlier_days + 180))",
    "earlier_checks = 0",
    "earlier_changes > 0",
    "kind = 'text/html'",
    "IF(kind = 'text/html', ln(days + 1), 0)",
    "startswith(kind, 'image/')",
    "endswith(page, '/')",
    "contains(page, '?')",
    "least(regexp_count(page, '/'), 5)",
)


def build_change_examples(
    captures: DataFrame, test_from_year: int = TEST_FROM_YEAR
) -> DataFrame:
    """Build one example for each observation of a page after its first.

    Each example has a `fold`, a `label` indicating whether the page changed, and point-in-time `features`.
    """
    lag_columns = {"previous_digest": F.col("digest"), "previous_epoch": F.col("epoch")}
    revisits_df = (
        with_lag_and_running_sums(
            get_page_observations(captures), "page", latest=lag_columns
        )
        .filter("previous_epoch IS NOT NULL")
        .selectExpr(
            "page",
            "epoch",
            "digest != previous_digest AS label",
            f"(epoch - previous_epoch) / {DAY} AS days",
        )
    )
    running_sums = {
        "earlier_checks": F.lit(1),
        "earlier_changes": F.expr("int(label)"),
        "earlier_days": F.col("days"),
    }
    return (
        with_lag_and_running_sums(
            materialize(revisits_df, "page-checks"), "page", sums=running_sums
        )
        .withColumns(
            {
                "capture_time": epoch_to_time(F.col("epoch")),
                "kind": content_type_from_path(F.substring_index("page", "?", 1)),
            }
        )
        .select(
            "page",
            "capture_time",
            F.expr(
                f"IF(capture_time < '{test_from_year:04d}', 'train', 'test') AS fold"
            ),
            "label",
            array_to_vector(
                F.array(
                    *(F.expr(f"double({feature})") for feature in _FEATURE_EXPRESSIONS)
                )
            ).alias("features"),
        )
    )


def train(
    examples_df: DataFrame, output: VersionedOutput
) -> LogisticRegressionModel | None:
    return train_and_publish_model(
        examples_df, output, regParam=0.001, maxIter=30, tol=1e-4
    )
