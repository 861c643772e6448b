"""Test that streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import os
import random
import time
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from pagekeep.operators.records import outcome_count_aggregates, with_outcome
from pagekeep.queries.conversions import FALLBACK_DATE, with_body_size_and_digest
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import SCHEMAS, load, load_stream
from pagekeep.sources.warc_writer import open_archive
from pagekeep.streaming import ingest, monitors
from pagekeep.streaming.sinks import KeyedStateTable, UpsertTable
from tests import plain
from tests.support import create_arrow_table, to_multiset, to_local_path


class StreamFeeder:
    """Feeds test tables to a streaming source one Parquet file at a time."""

    def __init__(self, spark, folder, tables):
        self._spark = spark
        self._folder = folder
        self._tables = tables
        self.output = VersionedOutput(spark, folder / "output")

    def stream(self, name: str):
        (self._folder / f"{name}.parquet").mkdir(exist_ok=True)
        return load_stream(self._spark, self._folder, name, maxFilesPerTrigger="1")

    def deliver(self, name: str, rows: list) -> None:
        table_dir = self._folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def run(self, start, *table_names: str) -> None:
        """Run the query over three micro-batches, restarting it after the first.

        Deleting the checkpoint commit log simulates a crash after the first batch is published but before it is committed.
        """
        rows_by_table = {name: self._tables.rows(name) for name in table_names}
        for rows in rows_by_table.values():
            random.Random(2).shuffle(rows)
        for batch_ids in ([0], [1, 2]):
            for name in table_names:
                for batch_id in batch_ids:
                    self.deliver(name, rows_by_table[name][batch_id::3])
            start().awaitTermination()
            if batch_ids == [0]:
                for commit_file in (
                    to_local_path(self.output.uri) / "_progress" / "commits"
                ).iterdir():
                    commit_file.unlink()
        assert self.output.labels() == {"batch0", "batch1", "batch2"}
        assert len(self.output.parts()) == 3


@pytest.fixture
def feed(spark, tmp_path, odd) -> StreamFeeder:
    return StreamFeeder(spark, tmp_path, odd)


def test_streaming_download_matches_batch(spark, odd, feed):
    job_args = load(spark, odd.path, "curated_urls"), feed.output
    feed.run(
        lambda: ingest.stream_matching_captures(
            feed.stream("captures"), *job_args, link_prefix=plain.LINK_PREFIX
        ),
        "captures",
    )
    odd.check("stream_download", ingest.read_streamed_captures(feed.output))


def test_streaming_conversion_matches_batch(spark, odd, feed, tmp_path):
    job_args = load(spark, odd.path, "payloads"), tmp_path, "output"
    feed.run(
        lambda: ingest.stream_manifests_to_warc(
            feed.stream("manifests"), *job_args, fallback_date=FALLBACK_DATE
        ),
        "manifests",
    )
    records_df = with_body_size_and_digest(
        open_archive(spark, tmp_path, "output").records()
    )
    odd.check(
        "stream_convert",
        records_df.select("target_uri", "warc_date", "status_line", "body_sha256"),
    )
    assert (
        len(plain.read_warc_folder(tmp_path)) == odd.expected("stream_convert").num_rows
    )
    odd.check(
        "missing_payloads",
        feed.output.read("skipped").select(
            odd.expected("missing_payloads").column_names
        ),
    )


def test_streaming_manifest_ingestion_matches_batch(spark, odd, feed):
    feed.run(
        lambda: ingest.stream_manifest_files(
            feed.stream("manifest_files"), feed.output
        ),
        "manifest_files",
    )
    outcomes_df = with_outcome(
        ingest.read_ingested_manifests(feed.output), load(spark, odd.path, "payloads")
    )
    odd.check(
        "stream_manifest_folder",
        outcomes_df.groupBy("file_name").agg(*outcome_count_aggregates()),
    )


def test_watched_folder_ingests_each_file_once_regardless_of_age_or_arrival_time(
    feed, tmp_path
):
    def write_manifest(name: str, mtime: float) -> None:
        (tmp_path / name).write_text("response\n200\n")
        os.utime(tmp_path / name, (mtime, mtime))
        (tmp_path / name).rename(folder / name)

    (folder := tmp_path / "watched").mkdir()
    write_manifest("new: one%20.csv", 2e9)
    ingest.stream_manifest_folder(folder, feed.output).awaitTermination()
    query = ingest.stream_manifest_folder(folder, feed.output, every="1 second")
    try:
        for name in "old.csv", "run.log", "_late.csv":
            write_manifest(name, 1e9)
        deadline = time.monotonic() + 120
        while (
            ingest.read_ingested_manifests(feed.output).count() < 3
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.5)
    finally:
        query.stop()
    ingested_files = sorted(
        row.file_name for row in ingest.read_ingested_manifests(feed.output).collect()
    )
    assert ingested_files == ["_late.csv", "new: one%20.csv", "old.csv"]


def test_keyed_state_table_limits_file_count_across_batches(spark, tmp_path):
    output = VersionedOutput(spark, tmp_path)
    table = KeyedStateTable(output, "keys", "id bigint", ["id"])
    for batch_id in range(1, 19):
        with output.publish() as part:
            table.add(spark.range(batch_id, batch_id + 1), part)
    matched_df = table.matching(spark.range(0, 99, 2))
    assert to_multiset(matched_df) == to_multiset(zip(range(2, 19, 2)))
    assert (
        len(matched_df.inputFiles()) == 2
        and len(list(tmp_path.rglob("*.parquet"))) == 3
    )


@pytest.mark.parametrize(
    ("name", "kind", "table"),
    [
        ("stream_page_state", monitors.PageStateMonitor, "captures"),
        ("stream_error_bursts", monitors.ErrorBurstMonitor, "manifests"),
        ("stream_download_sessions", monitors.DownloadSessionMonitor, "manifests"),
    ],
)
def test_single_table_monitors_match_batch(odd, feed, name, kind, table):
    monitor = kind(feed.output)
    feed.run(lambda: monitor.follow(feed.stream(table)), table)
    assert odd.expected(name).num_rows
    odd.check(name, monitor.read())


def test_hourly_outcome_monitor_matches_batch(spark, odd, feed):
    monitor = monitors.HourlyOutcomeMonitor(feed.output)
    payloads_df = load(spark, odd.path, "payloads")
    feed.run(lambda: monitor.follow(feed.stream("manifests"), payloads_df), "manifests")
    odd.check("stream_hourly_outcomes", monitor.read())


def test_payload_arrival_monitor_matches_batch(odd, feed):
    monitor = monitors.PayloadArrivalMonitor(feed.output)
    feed.run(
        lambda: monitor.follow(feed.stream("manifests"), feed.stream("payloads")),
        "manifests",
        "payloads",
    )
    odd.check("stream_payload_arrival", monitor.read())


def attempts(response: str, *minute_offsets: int) -> list[dict]:
    base_time = datetime(2025, 3, 1, 12, tzinfo=UTC)
    base_row = {"manifest_id": 1, "url_origin": "http://h/", "response": response}
    return [
        {**base_row, "fetched_at": base_time + timedelta(minutes=offset)}
        for offset in minute_offsets
    ]


def test_late_successes_retract_error_burst_alerts(feed):
    monitor = monitors.ErrorBurstMonitor(feed.output)
    for rows, expected_alert_count in (attempts("503", *[0] * 5), 4), (
        attempts("200", *[0] * 6),
        0,
    ):
        feed.deliver("manifests", rows)
        monitor.follow(feed.stream("manifests")).awaitTermination()
        assert monitor.read().count() == expected_alert_count


def test_late_row_merges_two_sessions(feed):
    monitor = monitors.DownloadSessionMonitor(feed.output)
    for rows, expected_attempt_counts in (attempts("200", 0, 20), [1, 1]), (
        attempts("200", 10),
        [3],
    ):
        feed.deliver("manifests", rows)
        monitor.follow(feed.stream("manifests")).awaitTermination()
        assert [
            row.attempts for row in monitor.read().collect()
        ] == expected_attempt_counts


def test_upsert_table_compaction_preserves_rows(feed):
    table = UpsertTable(
        feed.output,
        "manifest_id bigint, count bigint",
        ["manifest_id"],
        compact_after=2,
    )
    for manifest_ids in [1, 2, 3], [1], [2], [1, 4]:
        feed.deliver("manifests", list(zip(manifest_ids)))
    table.follow(
        feed.stream("manifests").groupBy("manifest_id").count()
    ).awaitTermination()
    assert to_multiset(table.read()) == to_multiset([(1, 3), (2, 2), (3, 1), (4, 1)])
    assert feed.output.labels() == {"batch2", "batch3"}
