"""Streaming monitors for the index and downloads. Each has `follow` to start its query and `read` to get its results.

Plain aggregates use Spark's state store. Monitors that join keep their state in their output table instead,
because Spark can only split a skewed join key in a query without a state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagekeep.functions.text import strip_whitespace
from pagekeep.functions.times import epoch_to_time
from pagekeep.functions.urls import extract_host
from pagekeep.operators.captures import (
    with_columns_evaluated_once,
    filter_valid_captures,
)
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import (
    COUNTERS,
    attach_payload_metadata,
    outcome_count_aggregates,
    get_payload_sizes,
    route_responses,
)
from pagekeep.operators.timeline import session_slot, with_session_start
from pagekeep.scratch import materialize, store
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.streaming.sinks import KeyedStateTable, UpsertTable, start_publishing

_MICROSECOND = timedelta(microseconds=1)


class PageStateMonitor:
    """Track each page's first and last capture times and latest status and digest, regardless of arrival order."""

    def __init__(self, output: VersionedOutput):
        schema = (
            "page string, first_time string, last_time string, last_status string, last_digest string, "
            "index_rows bigint"
        )
        self._table = UpsertTable(output, schema, ["page"])

    def follow(self, captures: DataFrame, every: str | None = None) -> StreamingQuery:
        latest_expr = "min(struct(-epoch, -unix_micros(indexed_at), status IS NULL, status, digest IS NULL, digest))"
        page_states = (
            filter_valid_captures(captures)
            .groupBy("page")
            .agg(
                epoch_to_time(F.min("epoch")).alias("first_time"),
                epoch_to_time(F.max("epoch")).alias("last_time"),
                F.expr(f"{latest_expr}.status AS last_status"),
                F.expr(f"{latest_expr}.digest AS last_digest"),
                F.count("*").alias("index_rows"),
            )
        )
        return self._table.follow(page_states, every=every)

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyOutcomeMonitor:
    """Aggregate conversion outcome counts and body bytes by UTC fetch hour."""

    _SUMS = (*COUNTERS, "body_bytes")

    def __init__(self, output: VersionedOutput):
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self._SUMS)]
        )
        self._table = UpsertTable(output, schema, ["hour_start"])

    def follow(
        self, manifests: DataFrame, payloads: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        payload_sizes = materialize(get_payload_sizes(payloads), "payload-sizes")

        def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
            batch_totals = (
                attach_payload_metadata(route_responses(batch_df), payload_sizes)
                .groupBy(F.window("fetched_at", "1 hour").start.alias("hour_start"))
                .agg(
                    *outcome_count_aggregates(),
                    F.expr("coalesce(sum(body_bytes), 0) AS body_bytes"),
                    F.expr("true AS is_new"),
                )
            )
            return (
                batch_totals.unionByName(self.read(), allowMissingColumns=True)
                .groupBy("hour_start")
                .agg(
                    *(F.sum(name).alias(name) for name in self._SUMS),
                    F.max("is_new").alias("is_new"),
                )
                .filter("is_new")
                .drop("is_new")
            )

        return self._table.follow(manifests, compute_updates, every=every)

    def read(self) -> DataFrame:
        return self._table.read()


class ErrorBurstMonitor:
    """Alert on sliding one-hour windows in which a host's failure rate (status 429 or 5xx) reaches a threshold."""

    def __init__(
        self,
        output: VersionedOutput,
        min_attempts: int = 5,
        min_failure_rate: float = 0.5,
    ):
        schema = "host string, window_start timestamp, attempts bigint, failures bigint"
        self._table = UpsertTable(output, schema, ["host", "window_start"])
        self._least_attempts = min_attempts
        self._least_share = min_failure_rate

    def follow(self, manifests: DataFrame, every: str | None = None) -> StreamingQuery:
        is_failure = strip_whitespace("response").rlike(r"^(?:429|5\d\d)\z")
        windows = (
            with_columns_evaluated_once(
                manifests, host=extract_host("url_origin"), failed=is_failure
            )
            .filter("host IS NOT NULL")
            .groupBy("host", F.window("fetched_at", "60 minutes", "15 minutes"))
            .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
            .selectExpr("host", "window.start AS window_start", "attempts", "failures")
        )
        # Late-arriving successes can clear an alert, so store every window that may ever have raised one.
        is_alert_candidate = f"attempts >= {self._least_attempts} AND failures / {self._least_attempts} >= {self._least_share}D"
        return self._table.follow(windows.filter(is_alert_candidate), every=every)

    def read(self) -> DataFrame:
        return self._table.read().filter(f"failures / attempts >= {self._least_share}D")


class DownloadSessionMonitor:
    """Sessionize each download run's attempts. A late row that bridges two sessions merges them."""

    def __init__(
        self, output: VersionedOutput, session_gap: timedelta = timedelta(minutes=10)
    ):
        schema = "manifest_id bigint, first_at bigint, last_at bigint, attempts bigint, ok_attempts bigint"
        self._table = UpsertTable(output, schema, ["manifest_id"])
        self._gap = session_gap // _MICROSECOND

    def follow(self, manifests: DataFrame, every: str | None = None) -> StreamingQuery:
        session_aggregates = (
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("ok_attempts").alias("ok_attempts"),
        )
        attempts = manifests.filter("fetched_at IS NOT NULL").select(
            "manifest_id",
            F.unix_micros("fetched_at").alias("first_at"),
            F.unix_micros("fetched_at").alias("last_at"),
            F.lit(1).alias("attempts"),
            strip_whitespace("response")
            .eqNullSafe("200")
            .cast("int")
            .alias("ok_attempts"),
        )

        def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
            new_intervals = (
                batch_df.groupBy("manifest_id", session_slot("first_at", self._gap))
                .agg(*session_aggregates)
                .drop("slot")
            )
            existing_sessions = self._table.read().join(
                new_intervals, "manifest_id", "left_semi"
            )
            intervals = with_session_start(
                new_intervals.unionByName(existing_sessions), "manifest_id", self._gap
            )
            return (
                intervals.groupBy("manifest_id", "session_start")
                .agg(*session_aggregates)
                .drop("session_start")
            )

        return self._table.follow(attempts, compute_updates, every=every)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "manifest_id",
            "timestamp_micros(first_at) AS session_start",
            "timestamp_micros(last_at) AS session_end",
            "attempts",
            "ok_attempts",
        )


class PayloadArrivalMonitor:
    """Join the manifest and payload streams to track whether each row's file reached the store on time.

    Spark's stream-stream outer join requires a watermark and would drop late rows. Instead, each batch writes its
    `rows` joined to the files seen so far, and writes new files that match earlier pending rows to `late_files`. Keyed
    state tables track the seen files and pending paths, so no batch rereads earlier rows.
    """

    _FILES = "file_path string, stored_at timestamp, body_bytes bigint"
    _ROWS = f"manifest_id bigint, fetched_at timestamp, {_FILES}"

    def __init__(
        self,
        output: VersionedOutput,
        before: timedelta = timedelta(days=3),
        after: timedelta = timedelta(hours=1),
    ):
        self._output = output
        self._before = before
        self._after = after

    def follow(
        self, manifests: DataFrame, payloads: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        manifest_rows = (
            route_responses(manifests)
            .filter("route = 'payload'")
            .dropna(subset=["file_path", "fetched_at"])
        )
        files = payloads.selectExpr(
            "file_path", "stored_at", "bigint(length(content)) AS body_bytes"
        )
        events = manifest_rows.select(
            "manifest_id", "fetched_at", "file_path"
        ).unionByName(files, allowMissingColumns=True)
        seen_files = KeyedStateTable(self._output, "files", self._FILES, ["file_path"])
        pending_paths = KeyedStateTable(
            self._output, "awaited", "file_path string", ["file_path"]
        )

        def write_batch(batch_df: DataFrame, batch_id: int, part_dir: str) -> None:
            batch_df = materialize(batch_df, "arrivals")
            new_files = batch_df.filter("fetched_at IS NULL").select(files.columns)
            new_rows = batch_df.filter("fetched_at IS NOT NULL").drop(
                "stored_at", "body_bytes"
            )
            known_files = new_files.unionByName(seen_files.matching(new_rows))
            joined_rows = store(
                skew_join(new_rows, known_files, "file_path", "left"),
                f"{part_dir}/rows",
            )
            new_files.join(
                pending_paths.matching(new_files), "file_path", "left_semi"
            ).write.parquet(f"{part_dir}/late_files")
            seen_files.add(new_files, part_dir)
            pending_paths.add(
                joined_rows.filter("stored_at IS NULL").select("file_path").distinct(),
                part_dir,
            )

        return start_publishing(events, self._output, write_batch, every=every)

    def read(self) -> DataFrame:
        parts = self._output.parts()
        stored_rows = self._output.read("rows", self._ROWS, parts)
        unmatched_rows = stored_rows.filter("stored_at IS NULL").drop(
            "stored_at", "body_bytes"
        )
        backfilled_rows = skew_join(
            unmatched_rows,
            self._output.read("late_files", self._FILES, parts),
            "file_path",
            "left",
        )
        all_rows = stored_rows.filter("stored_at IS NOT NULL").unionByName(
            backfilled_rows
        )
        delay_micros = F.expr("unix_micros(stored_at) - unix_micros(fetched_at)")
        is_on_time = delay_micros.between(
            -self._before // _MICROSECOND, self._after // _MICROSECOND
        )
        return all_rows.withColumn(
            "arrived", F.coalesce(is_on_time, F.lit(False))
        ).selectExpr(
            "manifest_id",
            "file_path",
            "fetched_at",
            "arrived",
            "IF(arrived, stored_at, NULL) AS stored_at",
            "IF(arrived, body_bytes, NULL) AS body_bytes",
        )
