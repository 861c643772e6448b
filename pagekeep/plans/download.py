"""Download mode: select the captures requested by the seed lists, record them in a manifest and save their payloads.

Every run publishes one part of the download folder, or nothing if it fails:

* `manifest/`: the new rows as comma-delimited CSV, for users and external tools
* `rows/`: the same rows as Parquet, which distinguishes null from empty strings, for later runs
* `payloads/`: the files referenced by new or previous rows that no previous run has saved
* `rejected_links/`, `lists_without_links/`: rejected input
* `noted_meanwhile/`: the requested captures that a concurrent run published first

Any number of applications can run concurrently. Commits are optimistic and lock-free, so a crashed run blocks no other.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.balancing import Payloads, prefilter_payloads
from pagekeep.operators.captures import CAPTURE_KEY
from pagekeep.operators.joins import skew_join
from pagekeep.operators.seeds import (
    LINK_PREFIX,
    period_to_seconds,
    filter_rejected_seeds,
)
from pagekeep.operators.selection import (
    HARVEST_COLUMNS,
    Captures,
    select_manifest_columns,
    build_harvest_manifest,
    filter_pending_captures,
)
from pagekeep.scratch import materialize, scratch_scope, store
from pagekeep.sources.csv_files import read_headers
from pagekeep.sources.manifests import (
    LINK_HEADER,
    LIST_SEPARATOR,
    read_seeds,
    write_manifest,
)
from pagekeep.sources.outputs import ConflictError, VersionedOutput, OutputSnapshot
from pagekeep.sources.tables import require_columns

_ROWS_SCHEMA = ", ".join(
    f"{name} string" for name in (*HARVEST_COLUMNS, "redirect_url")
)
_CONCURRENTLY_RECORDED = "noted_meanwhile"


class DownloadFolder(VersionedOutput):
    """The state of all download runs since the last reset."""

    def manifest(self, parts: list[str] | None = None) -> DataFrame:
        return self.read("rows", _ROWS_SCHEMA, parts)

    def payloads(self, parts: list[str] | None = None) -> DataFrame:
        return self.read(
            "payloads", "file_path string, content binary, bytes_saved bigint", parts
        )

    def adopt(self, manifest: DataFrame) -> None:
        """Import a manifest of external downloads so that later runs resume from it."""
        require_columns(manifest, "the earlier manifest", *HARVEST_COLUMNS)
        with self.publish("adopted") as part:
            write_run_manifest(manifest, part)

    def add(
        self,
        pending: DataFrame,
        state: OutputSnapshot | None,
        payloads: Payloads | None,
        write_reports: Callable[[str], None],
        label: str = "run",
    ) -> str:
        """Publish `pending`, the manifest rows missing from the snapshot `state`, and return the new part's URI.

        If other runs have committed since the snapshot, retry with only the rows still missing until the commit
        succeeds. A concurrent reset removes the rows that were excluded from `pending`, so it raises `ConflictError`.
        If `state` is None, this part resets the folder. `write_reports` is called with the part URI on every attempt.
        """
        initial_state = state
        with scratch_scope(), ExitStack() as drafts:
            part = drafts.enter_context(self.draft(label))
            rows = initial_rows = write_run_manifest(pending, part)
            while True:
                if payloads is not None:
                    self._save_lacking_files(
                        rows, state.parts if state else [], payloads, part
                    )
                write_reports(part)
                if self.commit(part, replace=state is None, after=state):
                    return part

                state, part = self.state(), drafts.enter_context(self.draft(label))
                if state.parts[: len(initial_state.parts)] != initial_state.parts:
                    raise ConflictError(
                        f"{self.uri} was reset during this download; run it again"
                    )
                rows = write_run_manifest(
                    filter_pending_captures(
                        initial_rows,
                        self.manifest(state.parts[len(initial_state.parts) :]),
                    ),
                    part,
                )
                store(
                    filter_pending_captures(
                        initial_rows.select(CAPTURE_KEY).distinct(), rows
                    ),
                    f"{part}/{_CONCURRENTLY_RECORDED}",
                )

    def _save_lacking_files(
        self, rows: DataFrame, previous_parts: list[str], payloads: Payloads, part: str
    ) -> None:
        """Save the payloads referenced by `rows` or `previous_parts` that are not already stored in those parts."""
        missing_paths = (
            rows.unionByName(self.manifest(previous_parts))
            .select("file_path")
            .distinct()
        )
        if previous_parts:
            saved_paths = self.payloads(previous_parts).select("file_path")
            missing_paths = materialize(
                skew_join(missing_paths, saved_paths, "file_path", "left_anti"),
                "unsaved",
            )
        candidate_payloads = prefilter_payloads(
            payloads, missing_paths, missing_paths.count()
        )
        save_payloads(
            skew_join(candidate_payloads, missing_paths, "file_path", "left_semi"), part
        )


def write_run_manifest(rows: DataFrame, part: str) -> DataFrame:
    """Write a run's manifest as Parquet and CSV, and return the stored rows."""
    manifest = store(select_manifest_columns(rows), f"{part}/rows")
    write_manifest(manifest, f"{part}/manifest")
    return manifest


def save_payloads(payloads: DataFrame, part: str) -> None:
    store(
        payloads.selectExpr(
            "file_path", "content", "bigint(length(content)) AS bytes_saved"
        ),
        f"{part}/payloads",
    )


def download(
    seeds: DataFrame,
    captures: Captures,
    folder: DownloadFolder,
    *,
    period: str = "day",
    reset: bool = False,
    earlier: DataFrame | None = None,
    payloads: Payloads | None = None,
    link_prefix: str = LINK_PREFIX,
    reports: Mapping[str, DataFrame] | None = None,
    label: str = "run",
    state: OutputSnapshot | None = None,
) -> DataFrame:
    """Append the captures requested by `seeds` to `folder`, and return the new manifest rows.

    Captures already recorded in `folder` or the `earlier` manifest are skipped. `reset` ignores both and replaces the
    folder's state. If `payloads` is given, every file that the folder references but lacks is backfilled from it, so a
    resumed run has the same result as an uninterrupted one. `reports` are stored in the run's part, which is named
    after `label`. `state` is the folder's snapshot at the start of the run, if the run started before this call.
    """
    if earlier is not None:
        require_columns(earlier, "the earlier manifest", "url_origin", "capture_time")
    if payloads is not None:
        require_columns(payloads, "the payload table", "file_path", "content")
    state = None if reset else state or folder.state()
    downloaded = (
        None
        if reset
        else union_previous_manifest(folder.manifest(state.parts), earlier)
    )
    pending = build_harvest_manifest(
        seeds, captures, period, done=downloaded, link_prefix=link_prefix
    )

    def write_reports(part: str) -> None:
        for name, report in {
            "rejected_links": filter_rejected_seeds(seeds, link_prefix),
            **(reports or {}),
        }.items():
            report.write.parquet(f"{part}/{name}")

    return folder.manifest([folder.add(pending, state, payloads, write_reports, label)])


def download_concurrently(
    seeds_by_label: Mapping[str, DataFrame],
    captures: Captures,
    folder: DownloadFolder,
    **options,
) -> DataFrame:
    """Run `download` concurrently for each entry in `seeds_by_label`, and return one row per added capture.

    Each row has the run that recorded the capture (`noted_by`), that run's position in commit order (`publish_no`), the
    capture's manifest row count (`noted_rows`) and the sorted labels of all runs that requested it (`wanted_by`).
    The runs share no state other than the folder's contents.
    """
    spark = folder.spark
    initial_state = folder.state()

    @inheritable_thread_target(spark)
    def run_download(label: str) -> None:
        download(
            seeds_by_label[label],
            captures,
            DownloadFolder(spark, folder.uri),
            label=label,
            state=initial_state,
            **options,
        )

    with ThreadPoolExecutor(len(seeds_by_label)) as pool:
        list(pool.map(run_download, seeds_by_label))

    def read_requested_captures(label: str, part: str, publish_no: int) -> DataFrame:
        recorded = folder.manifest([part]).select(
            *CAPTURE_KEY, F.lit(publish_no).cast("bigint").alias("publish_no")
        )
        recorded_by_others = folder.read(
            _CONCURRENTLY_RECORDED, "url_origin string, capture_time string", [part]
        )
        return recorded.unionByName(
            recorded_by_others, allowMissingColumns=True
        ).withColumn("run", F.lit(label))

    run_parts = [
        (label, part)
        for label, part in folder.labelled_parts()
        if label in seeds_by_label and part not in initial_state.parts
    ]
    requested = reduce(
        DataFrame.union,
        (
            read_requested_captures(*labelled_part, publish_no)
            for publish_no, labelled_part in enumerate(run_parts, 1)
        ),
    )
    return requested.groupBy(CAPTURE_KEY).agg(
        F.sort_array(F.collect_set("run")).alias("wanted_by"),
        F.count("publish_no").alias("noted_rows"),
        F.min_by("run", "publish_no").alias("noted_by"),
        F.min("publish_no").alias("publish_no"),
    )


@scratch_scope()
def download_lists(
    list_files: DataFrame,
    captures: Captures,
    folder: DownloadFolder,
    *,
    link_header: str = LINK_HEADER,
    period: str = "day",
    **options,
) -> DataFrame:
    """Run `download` on a file table of CSV seed lists. A missing `link_header` column is reported, not fatal."""
    period_to_seconds(period)
    require_columns(captures, "the capture index", *HARVEST_COLUMNS)
    seeds = materialize(read_seeds(list_files, link_header), "seeds")
    reports = {
        "lists_without_links": find_lists_missing_column(list_files, link_header)
    }
    return download(seeds, captures, folder, period=period, reports=reports, **options)


def find_lists_missing_column(list_files: DataFrame, column_name: str) -> DataFrame:
    return read_headers(list_files, LIST_SEPARATOR).filter(
        ~F.array_contains("header", column_name)
    )


def union_previous_manifest(
    manifest: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    if earlier is None:
        return manifest
    return manifest.unionByName(earlier, allowMissingColumns=True).select(
        manifest.columns
    )


def with_bytes_saved(manifest: DataFrame, folder: DownloadFolder) -> DataFrame:
    """Add `bytes_saved`: the size of each row's payload in `folder`, or null if none was saved."""
    sizes = folder.payloads().select("file_path", "bytes_saved")
    return skew_join(manifest, sizes, "file_path", "left").select(
        *manifest.columns, "bytes_saved"
    )
