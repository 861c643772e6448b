"""Queries that train each model, save it with its evaluation metrics, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from pagekeep.learning import host_kinds, page_change, site_category, soft_errors
from pagekeep.learning.logistic import with_score
from pagekeep.scratch import materialize, new_scratch_output
from pagekeep.sources.tables import TABLE_LINK_PREFIX, load, load_tables


def learn_soft_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on curator reviews and predict the probability that each stored page is a soft error or parked domain."""
    payloads, reviews = load_tables(spark, tables_dir, "payloads", "page_reviews")
    labels = materialize(soft_errors.build_verdict_labels(reviews), "labels")
    model = soft_errors.train(
        payloads, labels, new_scratch_output(spark, "soft-errors")
    )
    return soft_errors.score_pages(payloads, labels, model)


def learn_site_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on curator-labeled hosts and suggest a category for every captured host."""
    curated, captures, payloads = load_tables(
        spark, tables_dir, "curated_urls", "captures", "payloads"
    )
    word_counts = site_category.count_host_words(captures, payloads)
    labels = site_category.build_host_labels(curated, link_prefix=TABLE_LINK_PREFIX)
    return site_category.train_and_suggest(
        word_counts, labels, new_scratch_output(spark, "site-category")
    )


def learn_page_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each capture differs from the previous one, using point-in-time features."""
    examples = materialize(
        page_change.build_change_examples(load(spark, tables_dir, "captures")),
        "examples",
    )
    model = page_change.train(examples, new_scratch_output(spark, "page-change"))
    return with_score(examples, model).withColumnRenamed("label", "changed")


def cluster_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each host's media type shares and use them to assign it to one of five clusters."""
    media_shares = host_kinds.compute_media_shares(load(spark, tables_dir, "captures"))
    return host_kinds.cluster(media_shares, new_scratch_output(spark, "host-kinds"))
