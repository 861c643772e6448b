"""Test scalability: jobs split hot keys, avoid quadratic joins and do not shuffle payload bytes."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pagekeep.functions.times import DAY, WEEK, epoch_to_time
from pagekeep.operators.joins import skew_join
from pagekeep.operators.seeds import LINK_PREFIX, build_requests
from pagekeep.operators.selection import build_harvest_manifest, select_captures
from pagekeep.queries import captures, conversions, downloads, manifests
from pagekeep.reports import planning
from pagekeep.scratch import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
    temporary_table,
)
from tests.support import (
    to_multiset,
    get_final_plan,
    to_local_path,
    override_spark_conf,
    get_shuffled_columns,
)

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}
BURST_SIZE = 60_000


@pytest.fixture
def as_if_large(spark):
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def burst(spark):
    """Return one seed link and one capture per second for a single page. A naive join would produce billions of rows."""
    timestamps = spark.range(BURST_SIZE, numPartitions=4).select(
        epoch_to_time(F.col("id") + 1000 * WEEK).alias("capture_time")
    )
    seeds = timestamps.selectExpr(
        f"'{LINK_PREFIX}' || capture_time || '/portal.test' AS archive_link"
    )
    constants = {
        "url_origin": "http://portal.test/",
        "url_archive": "",
        "response": "200",
        "file_path": "front",
    }
    return seeds, timestamps.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, as_if_large):
    skewed_rows = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    key_counts = spark.range(100).groupBy(F.expr("id AS key")).count()
    assert "skew=true" in get_final_plan(skew_join(skewed_rows, key_counts, "key"))


def test_harvest_splits_hot_page_without_join_explosion(burst, as_if_large):
    manifest = build_harvest_manifest(*burst)
    assert get_final_plan(manifest).count("skew=true") == 2
    assert len(manifest.collect()) == BURST_SIZE


@pytest.mark.parametrize(("links", "is_broadcast"), [(20, True), (20_000, False)])
def test_broadcast_depends_on_window_table_size_not_seed_file_size(
    spark, links, is_broadcast
):
    url_expr = "'site' || id || '.test/' || repeat('a', 500)"
    timestamp = "20010203040506"
    seed_rows = spark.range(links).selectExpr(
        "'games' AS category",
        f"'{LINK_PREFIX}{timestamp}/' || {url_expr} AS archive_link",
    )
    seeds = materialize(seed_rows, "seeds")
    index = spark.range(10).selectExpr(
        f"{url_expr} AS url_origin", "'200' AS response", "7L AS byte_count"
    )
    index = index.withColumn(
        "capture_time", F.explode(F.lit([timestamp, "20010206040506"]))
    )

    sizes = planning.compute_category_sizes(seeds, index)
    pairs = select_captures(build_requests(seeds), index)
    for result in (sizes, pairs):
        assert ("BroadcastHashJoin [key_hash" in get_final_plan(result)) == is_broadcast
    assert to_multiset(sizes) == to_multiset(
        [("games", "DAY", links, 10, 10, 70), ("games", "WEEK", links, 20, 10, 140)]
    )
    assert [row.offset_seconds for row in pairs.collect()] == [0] * 10


def test_request_coverage_counts_hot_page_without_join_explosion(burst):
    assert BURST_SIZE < DAY
    coverage = planning.compute_request_coverage(
        build_requests(burst[0]), burst[1]
    ).drop("archive_link")
    assert [tuple(row) for row in coverage.distinct().collect()] == [
        (BURST_SIZE, BURST_SIZE, 1, True)
    ]


def test_hot_page_snapshots_produce_one_row_per_request(spark, burst):
    payloads = spark.range(1).selectExpr("'front' AS file_path")
    snapshots = planning.build_site_snapshots(
        build_requests(burst[0]), burst[1], payloads
    )
    assert [
        tuple(row) for row in snapshots.groupBy("offset_seconds").count().collect()
    ] == [(0, BURST_SIZE)]


@pytest.mark.parametrize(
    "query",
    [conversions.conversion_summary, manifests.retry_queue, downloads.harvest_summary],
)
def test_dry_runs_do_not_read_payload_bytes(spark, odd, query):
    assert "content#" not in get_final_plan(query(spark, odd.path))


@pytest.mark.parametrize(
    "query", [manifests.payload_fixity, manifests.orphan_payloads, captures.host_links]
)
def test_reports_do_not_shuffle_payload_bytes(spark, odd, as_if_large, query):
    shuffled_columns = get_shuffled_columns(query(spark, odd.path))
    assert shuffled_columns and "content" not in shuffled_columns


@pytest.mark.parametrize("query", [captures.page_versions, captures.mirror_hosts])
def test_plan_branches_reuse_single_index_scan(spark, odd, query):
    plan = get_final_plan(query(spark, odd.path))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("query", [manifests.review_sample, captures.mirror_hosts])
def test_window_group_limit_is_applied_before_shuffle(spark, odd, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, odd.path))
    )


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3), "numbers") as numbers:
        file = to_local_path(numbers.inputFiles()[0])
        assert numbers.count() == 3 and file.is_relative_to(
            to_local_path(get_checkpoint_dir(spark))
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_only_tables_created_as_scratch_are_released(spark):
    unscoped_table = materialize(spark.range(3), "numbers")
    with scratch_scope():
        scoped_file = to_local_path(
            materialize(unscoped_table, "numbers").inputFiles()[0]
        )
    release(
        spark.read.parquet(*unscoped_table.inputFiles()), unscoped_table.select("id")
    )
    assert not scoped_file.exists() and unscoped_table.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
