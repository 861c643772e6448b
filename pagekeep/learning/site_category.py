"""Suggest a host's category from the words on its pages using naive Bayes.

The model is a table with one `weight` per word and category, so neither training nor inference collects the vocabulary
or a host's text on a single node.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import html
from pagekeep.functions.media import is_binary
from pagekeep.functions.text import normalize_label
from pagekeep.learning.logistic import write_quality_metrics
from pagekeep.operators.captures import filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.operators.seeds import LINK_PREFIX, filter_valid_seeds
from pagekeep.scratch import materialize, store
from pagekeep.sources.outputs import VersionedOutput

# Smoothing: interpolate each category's word frequencies with the global ones at this weight, so that an unseen word
# cannot give a category zero probability.
_BACKGROUND_WEIGHT = 0.5


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model: `weights` holds the word weights per label, and `labels` the training host count per label."""

    weights: DataFrame
    labels: DataFrame

    @classmethod
    def load(cls, output: VersionedOutput) -> "CategoryModel":
        return cls(output.read("weights"), output.read("labels"))

    def predict(self, word_counts_df: DataFrame) -> DataFrame:
        """Return the `predicted` label for each host in the output of `count_host_words`.

        Hosts with no words in the vocabulary fall back to the most frequent label.
        """
        most_frequent_label = self.labels.agg(
            F.expr("min(struct(-hosts, label)).label")
        ).scalar()
        return (
            skew_join(word_counts_df, self.weights, "word", "left")
            .groupBy("host", "label")
            .agg(F.expr("coalesce(sum(uses * weight), 0) AS evidence"))
            .groupBy("host")
            .agg(F.expr("min(struct(-evidence, label)).label AS best"))
            .select("host", F.coalesce("best", most_frequent_label).alias("predicted"))
        )


def build_host_labels(seeds_df: DataFrame, link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Return each seed host's most frequent category as `label`, and its `fold`. 25% of hosts are held out by hash."""
    return (
        filter_valid_seeds(seeds_df, link_prefix)
        .groupBy("host", normalize_label("category").alias("label"))
        .agg(F.count("*").alias("votes"))
        .filter("label IS NOT NULL")
        .groupBy("host")
        .agg(F.expr("min(struct(-votes, label)).label AS label"))
        .withColumn("fold", F.expr("IF(sha2(host, 256) < '4', 'test', 'train')"))
    )


def count_host_words(captures: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Count occurrences (`uses`) of each `word` in each host's status-200 payloads. Binary files yield a null word."""
    text = F.when(
        ~is_binary(F.col("content")), F.array_join(html.words(F.col("content")), " ")
    )
    texts_df = payloads_df.select("file_path", text.alias("text"))
    return (
        skew_join(
            filter_valid_captures(captures, "200")
            .select("host", "file_path")
            .distinct(),
            texts_df.hint("merge"),
            "file_path",
        )
        .selectExpr("host", "explode_outer(split(nullif(text, ''), ' ')) AS word")
        .groupBy("host", "word")
        .agg(F.count("*").alias("uses"))
    )


def _compute_word_weights(
    word_counts_df: DataFrame, train_hosts_df: DataFrame
) -> DataFrame:
    # Weight each host by the square root of its word count so that one large site cannot dominate its category.
    scale_sql = "(1 / sqrt(host_uses))"
    counts_df = materialize(
        skew_join(word_counts_df.filter("word IS NOT NULL"), train_hosts_df, "host")
        .groupBy("label", "word")
        .agg(F.expr(f"sum(uses * {scale_sql}) AS uses")),
        "label-words",
    )
    word_totals_df = counts_df.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    label_totals_df = counts_df.groupBy("label").agg(F.sum("uses").alias("label_uses"))
    lift_sql = "(uses / label_uses) / (word_uses / all_uses)"
    return (
        skew_join(
            skew_join(counts_df, word_totals_df, "word"), label_totals_df, "label"
        )
        .withColumn(
            "all_uses",
            train_hosts_df.agg(F.expr(f"sum(host_uses * {scale_sql})")).scalar(),
        )
        .selectExpr(
            "word",
            "label",
            f"ln(1 + {(1 - _BACKGROUND_WEIGHT) / _BACKGROUND_WEIGHT} * {lift_sql}) AS weight",
        )
    )


def train_and_suggest(
    word_counts_df: DataFrame, labels_df: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Train on the `train` fold and publish the model, its `quality` on the `test` fold and all `suggestions`."""
    word_counts_df = materialize(word_counts_df, "host-words")
    host_totals_df = word_counts_df.groupBy("host").agg(
        F.expr("sum(IF(word IS NULL, NULL, uses)) AS host_uses")
    )
    labeled_hosts_df = materialize(
        host_totals_df.join(labels_df, "host"), "labelled-hosts"
    )
    train_hosts_df = labeled_hosts_df.filter("fold = 'train'")
    with output.publish(replace=True) as part_uri:
        model = CategoryModel(
            store(
                _compute_word_weights(word_counts_df, train_hosts_df),
                f"{part_uri}/weights",
            ),
            store(
                train_hosts_df.groupBy("label").agg(F.count("*").alias("hosts")),
                f"{part_uri}/labels",
            ),
        )
        predictions_df = model.predict(word_counts_df).join(
            labeled_hosts_df, "host", "left"
        )
        suggestions_df = store(
            predictions_df.selectExpr(
                "host", "coalesce(fold, 'none') AS fold", "label", "predicted"
            ),
            f"{part_uri}/suggestions",
        )
        test_df = suggestions_df.filter("fold = 'test'")
        write_quality_metrics(
            test_df.selectExpr(
                "count(*) AS hosts", "avg(int(predicted = label)) AS accuracy"
            ),
            part_uri,
        )
    return suggestions_df
