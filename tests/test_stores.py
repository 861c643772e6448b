"""Test that the capture index and payload store match plain tables and prune reads for small requests."""

import pytest

from pagekeep import cli
from pagekeep.operators.balancing import join_contents
from pagekeep.operators.selection import build_harvest_manifest
from pagekeep.plans.convert import convert
from pagekeep.plans.deliveries import deliver, read_latest_delivery
from pagekeep.plans.download import DownloadFolder, download_lists, with_bytes_saved
from pagekeep.sources.outputs import ConflictError, VersionedOutput
from pagekeep.sources.stores import CaptureIndex, PayloadStore, open_stores
from pagekeep.sources.tables import load, load_stream
from pagekeep.streaming.ingest import stream_manifests_to_warc
from tests import plain
from tests.support import (
    Tables,
    to_multiset,
    collect_dicts,
    create_df,
    collect_scan_metrics,
    override_spark_conf,
    get_shuffled_columns,
)


def generate_payloads(spark, *bounds: int):
    return spark.range(*bounds).selectExpr(
        "'f' || id AS file_path", "binary('body ' || id) AS content"
    )


def create_links_df(spark, *suffixes: str):
    return create_df(
        spark,
        "archive_link string",
        [(plain.LINK_PREFIX + suffix,) for suffix in suffixes],
    )


@pytest.fixture(scope="module")
def numbered_store(spark, tmp_path_factory) -> PayloadStore:
    return PayloadStore.write(
        generate_payloads(spark, 5_000),
        tmp_path_factory.mktemp("store") / "it's 100%",
        buckets=24,
    )


@pytest.fixture(scope="module")
def odd_stores(spark, odd, tmp_path_factory) -> tuple[CaptureIndex, PayloadStore]:
    store_dir = tmp_path_factory.mktemp("stores")
    CaptureIndex.write(
        load(spark, odd.path, "captures"), store_dir / "index", site_groups=3
    )
    PayloadStore.write(
        load(spark, odd.path, "payloads"), store_dir / "files", buckets=3
    )
    return open_stores(spark, store_dir)


def test_index_lookup_prunes_by_month_and_site_group(spark, tmp_path):
    captures_df = spark.range(20_000).selectExpr(
        "'http://site' || id % 50 || '.test/' AS url_origin",
        "date_format(DATE '2001-01-01' + int(id DIV 50) % 181, 'yyyyMMdd120000') AS capture_time",
        *("string(id) AS " + name for name in ("url_archive", "response", "file_path")),
    )
    index = CaptureIndex.write(captures_df, tmp_path, site_groups=5)
    seeds_df = create_links_df(
        spark,
        "20010115120000/site1.test/",
        "20010331120000/site2.test/",
        "19990101000000/site3.test/",
    )
    manifest_df = build_harvest_manifest(seeds_df, index, link_prefix=plain.LINK_PREFIX)
    assert to_multiset(manifest_df) == to_multiset(
        build_harvest_manifest(seeds_df, captures_df, link_prefix=plain.LINK_PREFIX)
    )
    assert {
        timestamp[4:6] for (timestamp,) in to_multiset(manifest_df, "capture_time")
    } == {"01", "03", "04"}
    assert (
        len(list(tmp_path.rglob("*.parquet"))),
        collect_scan_metrics(manifest_df, "url_origin")["numFiles"],
    ) == (30, 3)


def test_small_join_prunes_buckets_and_row_groups_without_shuffling_content(
    spark, numbered_store
):
    paths_df = create_df(
        spark, "path string", [("f5",), ("f5",), ("f4999",), ("f1-absent",), (None,)]
    )
    joined_df = join_contents(paths_df, "path", numbered_store)
    assert to_multiset(joined_df) == {
        ("f5", b"body 5"): 2,
        ("f4999", b"body 4999"): 1,
        ("f1-absent", None): 1,
        (None, None): 1,
    }
    assert "content" not in get_shuffled_columns(joined_df)
    scan_metrics = collect_scan_metrics(joined_df, "content")
    assert (
        scan_metrics["numFiles"] == 3
        and scan_metrics["numOutputRows"] < 2.5 * 5_000 / 24
    )


@pytest.mark.parametrize("shuffle_partitions", ["4", "50"])
def test_full_store_join_does_not_shuffle_content(
    spark, numbered_store, shuffle_partitions
):
    with override_spark_conf(
        spark, {"spark.sql.shuffle.partitions": shuffle_partitions}
    ):
        joined_df = join_contents(
            generate_payloads(spark, 5_000).drop("content"), "file_path", numbered_store
        )
        assert to_multiset(joined_df) == to_multiset(generate_payloads(spark, 5_000))
        assert get_shuffled_columns(joined_df) == {"file_path"}


def test_skewed_join_key_is_spread_across_partitions(spark, numbered_store):
    skewed_df = spark.range(900).selectExpr("IF(id < 600, 'f1', 'f' || id) AS path")
    joined_df = join_contents(
        skewed_df, "path", numbered_store, copy_bytes=2_000
    ).selectExpr("*", "spark_partition_id() task")
    rows = collect_dicts(joined_df)
    assert to_multiset(rows, "path", "content") == to_multiset(
        [(f"f{n}", b"body %d" % n) for n in [1] * 600 + [*range(600, 900)]]
    )
    assert len({row["task"] for row in rows if row["path"] == "f1"}) > 10


def test_streaming_conversion_succeeds_when_unrelated_buckets_are_corrupt(
    spark, tmp_path
):
    store = PayloadStore.write(
        generate_payloads(spark, 200), tmp_path / "store", buckets=8
    )
    bucket = spark.sql("SELECT pmod(hash('f5'), 8)").first()[0]
    for file in (tmp_path / "store").rglob("*.parquet"):
        if file.parent.name != f"shard={bucket}":
            file.write_bytes(b"This damage is made up for the test.")
    tables = Tables.write(
        tmp_path,
        {"manifests": [{"manifest_id": 1, "response": "200", "file_path": "f5"}]},
    )
    stream_manifests_to_warc(
        load_stream(spark, tables.path, "manifests"), store, tmp_path, "all"
    ).awaitTermination()
    assert [record.body for record in plain.read_warc_folder(tmp_path)] == [b"body 5"]


def test_appending_to_stores_preserves_existing_rows(spark, odd, tmp_path):
    initial_store = PayloadStore.write(
        generate_payloads(spark, 30), tmp_path / "files", buckets=2
    )
    modified_df = generate_payloads(spark, 20, 30).selectExpr(
        "file_path", "X'00' AS content"
    )
    appended_store = initial_store.add(
        modified_df.union(generate_payloads(spark, 30, 50))
    )
    assert to_multiset(
        appended_store.holding(generate_payloads(spark, 99))[0]
    ) == to_multiset(generate_payloads(spark, 50))
    assert to_multiset(
        initial_store.holding(generate_payloads(spark, 99))[0]
    ) == to_multiset(generate_payloads(spark, 30))
    with pytest.raises(ConflictError):
        initial_store.add(generate_payloads(spark, 40, 60))

    captures_df = load(spark, odd.path, "captures")
    index = CaptureIndex.write(captures_df.limit(0), tmp_path / "index")
    index = index.add(captures_df.filter("digest IS NULL")).add(
        captures_df.filter("digest IS NOT NULL")
    )
    manifest_df = build_harvest_manifest(
        load(spark, odd.path, "curated_urls"),
        index,
        "week",
        link_prefix=plain.LINK_PREFIX,
    )
    odd.check("download_week_reset", manifest_df.drop("redirect_url"))


def test_compaction_merges_only_small_parts_and_keeps_open_readers_valid(
    spark, tmp_path
):
    initial_store = appended_store = PayloadStore.write(
        generate_payloads(spark, 30_000), tmp_path, buckets=2
    )
    for start in (30_000, 30_010, 30_020):
        appended_store = appended_store.add(generate_payloads(spark, start, start + 10))
    compacted_store = appended_store.compacted()
    payloads_df = generate_payloads(spark, 30_030)
    assert (compacted_store.parts[:-1], compacted_store.superseded()) == (
        initial_store.parts,
        appended_store.parts[1:],
    )
    assert (
        compacted_store.compacted() is compacted_store
        and PayloadStore(spark, tmp_path).parts == compacted_store.parts
    )
    for store, num_files in ((appended_store, 8), (compacted_store, 4)):
        joined_df = join_contents(payloads_df.drop("content"), "file_path", store)
        assert to_multiset(joined_df) == to_multiset(payloads_df)
        assert (
            collect_scan_metrics(joined_df, "content")["numFiles"],
            get_shuffled_columns(joined_df),
        ) == (num_files, {"file_path"})
    with pytest.raises(ConflictError):
        appended_store.compacted()


def test_cli_append_triggers_full_compaction_when_store_size_doubles(
    spark, odd, tmp_path
):
    CaptureIndex.write(load(spark, odd.path, "captures").limit(0), tmp_path / "index")
    PayloadStore.write(generate_payloads(spark, 0), tmp_path / "files", buckets=2)
    cli.main(
        [
            "store",
            f"{odd.path}/captures.parquet",
            f"{odd.path}/payloads.parquet",
            str(tmp_path),
            "--add",
        ]
    )
    index, payload_store = open_stores(spark, tmp_path)
    assert [
        (len(store.parts), len(store.superseded())) for store in (index, payload_store)
    ] == [(1, 2), (1, 2)]
    manifest_df = build_harvest_manifest(
        load(spark, odd.path, "curated_urls"),
        index,
        "week",
        link_prefix=plain.LINK_PREFIX,
    )
    odd.check("download_week_reset", manifest_df.drop("redirect_url"))
    assert to_multiset(
        payload_store.holding(load(spark, odd.path, "payloads"))[0]
    ) == to_multiset(list(odd.contents().items()))


def test_download_and_convert_accept_stores_in_place_of_tables(
    spark, odd, odd_stores, tmp_path
):
    (index, payload_store), folder = odd_stores, DownloadFolder(
        spark, tmp_path / "downloads"
    )
    manifest_df = download_lists(
        load(spark, odd.path, "list_files"),
        index,
        folder,
        payloads=payload_store,
        **plain.LIST_FORMAT,
    )
    odd.check(
        "download_from_lists",
        with_bytes_saved(manifest_df.drop("redirect_url"), folder),
    )
    odd.check(
        "conversion_summary",
        convert(
            load(spark, odd.path, "manifests"), payload_store, tmp_path, "all"
        ).summary(),
    )


def test_single_list_delivery_matches_full_batch_result(
    spark, odd, odd_stores, tmp_path
):
    expected = max(
        odd.expected("serve_lists").to_pylist(), key=lambda row: row["files"]
    )
    lists_df = load(spark, odd.path, "list_files")
    output = VersionedOutput(spark, tmp_path)
    report_df = deliver(
        lists_df.filter(lists_df.file_name == expected["file_name"]),
        *odd_stores,
        output,
        **plain.LIST_FORMAT,
    )
    assert collect_dicts(report_df) == [expected] and expected["files"] > 3

    manifest_df, payloads_df = read_latest_delivery(output, expected["file_name"])
    manifest_paths = {row["file_path"] for row in collect_dicts(manifest_df)}
    assert to_multiset(payloads_df) == to_multiset(
        [payload for payload in odd.contents().items() if payload[0] in manifest_paths]
    )
    assert set(to_multiset(output.read("rejected_links"), "file_name")) == {
        (expected["file_name"],)
    }
    with pytest.raises(FileNotFoundError):
        read_latest_delivery(output, "another.csv")
