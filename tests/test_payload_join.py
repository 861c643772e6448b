"""Test that the payload join prunes reads, shuffles content only once and balances output size across tasks."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from pagekeep.learning import soft_errors
from pagekeep.operators.balancing import join_contents, prefilter_payloads
from pagekeep.operators.records import build_success_records
from pagekeep.sources.tables import load_tables, load_stream
from pagekeep.streaming.ingest import stream_manifests_to_warc
from tests import plain
from tests.support import (
    Tables,
    to_multiset,
    get_final_plan,
    override_spark_conf,
    get_shuffled_columns,
)


def generate_payloads(spark, count: int):
    return spark.range(count, numPartitions=20).selectExpr(
        "'f' || id AS file_path", "binary('body ' || id) AS content"
    )


def test_hot_payload_is_balanced_across_partitions_by_size(spark):
    """9,000 identical rows out of 200,000 reference one 2 MB file, which accounts for nearly all output bytes."""
    manifest = spark.range(200_000, numPartitions=2).selectExpr(
        "'u' AS url_origin",
        "'' AS capture_time",
        "'200' AS response",
        "IF(id < 9000, 'large', 'f' || id) AS file_path",
    )
    large_payload = spark.range(1).selectExpr(
        "'large' AS file_path", "binary(repeat('x', int(id) + 2000000)) AS content"
    )
    records = build_success_records(
        manifest, generate_payloads(spark, 200_000).union(large_payload)
    )
    partition_stats = records.groupBy(F.spark_partition_id()).agg(
        F.sum("body_bytes").alias("size"), F.count("*").alias("rows")
    )
    sizes, row_counts = zip(*partition_stats.select("size", "rows").collect())
    assert len(sizes) > 30 and max(sizes) < 3 * median(sizes)
    assert sum(row_counts) == 200_000
    assert sum(sizes) == 9_000 * 2_000_000 + sum(
        len(f"body {file_id}") for file_id in range(9_000, 200_000)
    )


def test_replicating_hot_payloads_preserves_join_result(spark):
    paths = (
        ["f1"] * 300 + ["f2"] * 17 + ["absent"] * 50 + [None] * 50 + ["f3", "f3", "f4"]
    )
    df = spark.createDataFrame([(path,) for path in paths], "path string")
    expected = [
        (path, None if path in (None, "absent") else f"body {path[1:]}".encode())
        for path in paths
    ]
    assert to_multiset(
        join_contents(df, "path", generate_payloads(spark, 9), copy_bytes=2_000)
    ) == to_multiset(expected)


def test_contents_are_neither_sorted_nor_broadcast(spark):
    df = spark.range(50).selectExpr("'f' || id AS path")
    plan = get_final_plan(join_contents(df, "path", generate_payloads(spark, 99)))
    assert (
        "ShuffledHashJoin" in plan
        and "LeftOuter, BuildLeft" in plan
        and "Sort" not in plan
    )


@pytest.mark.parametrize("most_paths", [1_000, 0])
def test_prefilter_does_not_shuffle_content_for_any_manifest_size(spark, most_paths):
    referenced_paths = spark.range(1_000).selectExpr("'f' || id AS file_path")
    filtered_payloads = prefilter_payloads(
        generate_payloads(spark, 50_000), referenced_paths, 1_000, most_paths
    )
    assert (
        to_multiset(referenced_paths) <= to_multiset(filtered_payloads, "file_path")
        and filtered_payloads.count() < 1_500
    )
    assert "content" not in get_shuffled_columns(filtered_payloads)


def test_micro_batch_reads_content_only_from_matching_parquet_files(spark, tmp_path):
    generate_payloads(spark, 2_000).write.parquet(str(tmp_path / "store"))
    payloads = spark.read.parquet(str(tmp_path / "store"))
    manifest_rows = [
        {"manifest_id": 1, "response": "200", "file_path": path}
        for path in ("f5", "f6", "f1999", "absent")
    ]
    tables = Tables.write(tmp_path, {"manifests": manifest_rows})

    filtered_payloads = prefilter_payloads(
        payloads, *load_tables(spark, tables.path, "manifests"), rows=4
    )
    assert len(filtered_payloads.collect()) == 3
    scan = (
        filtered_payloads._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert (len(payloads.inputFiles()), scan.metrics().apply("numFiles").value()) == (
        20,
        2,
    )

    stream_manifests_to_warc(
        load_stream(spark, tables.path, "manifests"), payloads, tmp_path, "all"
    ).awaitTermination()
    assert sorted(record.body for record in plain.read_warc_folder(tmp_path)) == [
        b"body 1999",
        b"body 5",
        b"body 6",
    ]


def test_soft_error_scoring_does_not_shuffle_content(spark, odd):
    payloads, reviews = load_tables(spark, odd.path, "payloads", "page_reviews")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_columns = get_shuffled_columns(
            soft_errors.score_pages(
                payloads, soft_errors.build_verdict_labels(reviews), None
            )
        )
    assert shuffled_columns and "content" not in shuffled_columns
