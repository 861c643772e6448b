"""Tests for exactly-once batch ingestion from concurrent jobs and streams, and for resharding as stores grow."""

from pagekeep.operators.balancing import join_contents
from pagekeep.operators.selection import build_harvest_manifest
from pagekeep.sources import stores
from pagekeep.sources.stores import CaptureIndex, PayloadStore, append_to_stores
from pagekeep.streaming.ingest import stream_to_store, stream_manifests_to_warc
from tests import plain
from tests.support import (
    to_multiset,
    create_df,
    collect_scan_metrics,
    get_shuffled_columns,
)
from tests.test_stores import create_links_df, generate_payloads


def generate_captures(spark, *bounds: int):
    return spark.range(*bounds).selectExpr(
        "'http://site' || id % 50 || '.test/' || id AS url_origin",
        "'20010115120000' AS capture_time",
        *("'f' || id AS " + name for name in ("url_archive", "response", "file_path")),
    )


def test_append_is_idempotent_after_failure_between_payload_and_index_writes(
    spark, tmp_path
):
    CaptureIndex.write(
        generate_captures(spark, 9_000), tmp_path / "index", site_groups=1
    )
    store = PayloadStore.write(
        generate_payloads(spark, 9_000), tmp_path / "files", buckets=1
    )
    batch = generate_captures(spark, 9_000, 9_005), generate_payloads(
        spark, 9_000, 9_005
    )
    store.add_once(batch[1].union(batch[1]), "march")
    for _ in range(2):
        index, store = append_to_stores(*batch, tmp_path, "march")
    assert to_multiset(index.rows()) == to_multiset(generate_captures(spark, 9_005))
    assert to_multiset(store.rows()) == to_multiset(generate_payloads(spark, 9_005))
    assert len(index.parts) == len(store.parts) == 2


def test_append_skips_rows_committed_by_concurrent_writer(spark, tmp_path, monkeypatch):
    store = PayloadStore.write(generate_payloads(spark, 9_000), tmp_path, buckets=1)

    def write_with_concurrent_commit(*args):
        monkeypatch.undo()
        PayloadStore._write_shards(*args)
        PayloadStore(spark, tmp_path).add_once(
            generate_payloads(spark, 9_000, 9_900), "quick"
        )

    monkeypatch.setattr(
        PayloadStore, "_write_shards", staticmethod(write_with_concurrent_commit)
    )
    updated_store = store.add_once(generate_payloads(spark, 9_890, 9_910), "slow")
    assert to_multiset(updated_store.rows()) == to_multiset(
        generate_payloads(spark, 9_910)
    )
    assert (
        updated_store.latest() is updated_store
        and store.latest().parts == updated_store.parts
    )


def test_stores_reshard_when_shard_size_is_exceeded(spark, tmp_path, monkeypatch):
    CaptureIndex.write(generate_captures(spark, 5), tmp_path / "index", site_groups=1)
    initial_store = PayloadStore.write(
        generate_payloads(spark, 5), tmp_path / "files", buckets=1
    )
    monkeypatch.setattr(stores, "_ROWS_PER_SHARD", 250)
    monkeypatch.setattr(stores, "_BYTES_PER_BUCKET", 2_000)
    for _ in range(2):
        index, store = append_to_stores(
            generate_captures(spark, 5, 1_000),
            generate_payloads(spark, 1_000),
            tmp_path,
            "all",
        )

    manifest = build_harvest_manifest(
        create_links_df(spark, "20010115120000/site1.test/"),
        index,
        link_prefix=plain.LINK_PREFIX,
    )
    assert to_multiset(manifest, "file_path") == to_multiset(
        [(f"f{i}",) for i in range(1, 1_000, 50)]
    )
    assert collect_scan_metrics(manifest, "url_origin")["numOutputRows"] < 500
    joined = join_contents(create_df(spark, "path string", [("f1",)]), "path", store)
    assert to_multiset(joined) == {
        ("f1", b"body 1"): 1
    } and "content" not in get_shuffled_columns(joined)
    assert (store.buckets, collect_scan_metrics(joined, "content")["numFiles"]) == (
        4,
        1,
    )
    assert to_multiset(
        initial_store.holding(generate_payloads(spark, 9))[0]
    ) == to_multiset(generate_payloads(spark, 5))


def test_stream_skips_already_committed_batch_on_restart(spark, tmp_path):
    first_batch = generate_captures(spark, 9_000, 9_900)
    input_dir = str(tmp_path / "arrivals")
    index = CaptureIndex.write(
        generate_captures(spark, 9_000), tmp_path / "index", site_groups=1
    )
    index.add_once(first_batch, "micro-batch 0")
    for batch in (first_batch, generate_captures(spark, 9_900, 9_910)):
        batch.write.parquet(input_dir, mode="append")
        stream_to_store(
            spark.readStream.schema(first_batch.schema).parquet(input_dir), index
        ).awaitTermination()
    assert to_multiset(index.latest().rows()) == to_multiset(
        generate_captures(spark, 9_910)
    )


def test_conversion_stream_reads_payloads_added_after_store_was_opened(spark, tmp_path):
    store = PayloadStore.write(
        generate_payloads(spark, 5), tmp_path / "store", buckets=1
    )
    store.add(generate_payloads(spark, 5, 6))
    manifest = generate_captures(spark, 5, 6)
    input_dir = str(tmp_path / "arrivals")
    manifest.write.parquet(input_dir)
    stream = spark.readStream.schema(manifest.schema).parquet(input_dir)
    stream_manifests_to_warc(stream, store, tmp_path, "all").awaitTermination()
    assert [record.body for record in plain.read_warc_folder(tmp_path)] == [b"body 5"]
