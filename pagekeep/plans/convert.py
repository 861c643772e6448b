"""Convert mode and full mode: build and publish a WARC archive from manifest rows and their payloads."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import times
from pagekeep.functions.digests import sha256
from pagekeep.functions.text import sanitize_filename
from pagekeep.functions.urls import escape_for_header
from pagekeep.operators.balancing import Payloads, prefilter_payloads
from pagekeep.operators.captures import (
    clean_urls,
    find_invalid_timestamps,
    filter_valid_captures,
)
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import (
    COUNTERS,
    RECORD_SOURCE_COLUMNS,
    to_warc_records,
    attach_payloads,
    build_records,
    outcome_count_aggregates,
    route_responses,
    build_true_status_records,
)
from pagekeep.operators.seeds import (
    LINK_PREFIX,
    build_category_requests,
    period_to_seconds,
)
from pagekeep.operators.selection import (
    HARVEST_COLUMNS,
    Captures,
    match_requested_rows,
    load_candidate_captures,
)
from pagekeep.plans.download import DownloadFolder, download, union_previous_manifest
from pagekeep.scratch import materialize, materialize_with_metrics, scratch_scope, store
from pagekeep.sources.manifests import (
    CombinedManifest,
    combine_manifests,
    write_manifest,
)
from pagekeep.sources.mirror import sha256_of_large_file
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import require_columns
from pagekeep.sources.warc_writer import (
    Archive,
    get_archive_output,
    validate_archive_name,
    serialize_records,
    write_part,
    write_warc,
)


@dataclass(frozen=True)
class Conversion:
    """A written archive and the reports derived from its log."""

    archive: Archive
    files_combined: int | None = None

    def summary(self, *group_columns: str) -> DataFrame:
        """Return the successful, not found, internal error, skipped and total counts, overall or by `group_columns`.

        If the rows came from manifest files, the first column is the file count.
        """
        counts = self.archive.log.groupBy(*group_columns).agg(
            *outcome_count_aggregates()
        )
        return (
            counts.selectExpr(f"{self.files_combined}L AS files_combined", "*")
            if self.files_combined
            else counts
        )

    def skipped(self) -> DataFrame:
        """Return the rows skipped because of a missing payload file, with their `skip_reason`."""
        return self.archive.log.filter("outcome = 'skipped'")

    def invalid_times(self) -> DataFrame:
        """Return the rows that use the fallback date, with the `reason`."""
        return find_invalid_timestamps(self.archive.log)


def conversion_metrics() -> list[Column]:
    """Return the metrics every conversion logs and stores on write: outcome, total and invalid timestamp counts."""
    return [
        *outcome_count_aggregates(),
        F.count_if("has_fallback_date").alias("invalid_times"),
    ]


def convert(
    manifest: DataFrame,
    payloads: Payloads | str,
    output_dir: str,
    name: str,
    *,
    clean: str | None = None,
    true_status: bool = False,
    log_digests: bool = False,
    **writer_options,
) -> Conversion:
    """Write every row of `manifest` to the archive `name`, overwriting any existing version.

    `payloads` is a payload table or store, or the root directory of the referenced files. `clean` selects how to strip
    port 80 first (see `clean_urls`). `true_status` preserves the original status of redirects and all errors.
    `log_digests` adds `body_sha256` to the log. `writer_options` are passed to `write_warc`.
    """
    validate_archive_name(name)
    if clean is not None:
        manifest = clean_urls(manifest, clean)
    record_builder = build_true_status_records if true_status else build_records
    with scratch_scope():
        records = record_builder(
            manifest.withColumnRenamed("file_name", "source_file"), payloads
        )
        if log_digests:
            large_file_digests = (
                [sha256_of_large_file(F.col("large_file"))]
                if "large_file" in records.columns
                else []
            )
            records = records.withColumn(
                "body_sha256", F.coalesce(*large_file_digests, sha256("body"))
            )
        return Conversion(
            write_warc(
                records, output_dir, name, counts=conversion_metrics(), **writer_options
            )
        )


def publish_combined_manifest(
    files: DataFrame, output: VersionedOutput, *, every_column: bool = True
) -> CombinedManifest:
    """Combine a file table of manifests and publish the result as CSV (`manifest/`) and Parquet (`rows/`)."""
    combined = combine_manifests(files, every_column=every_column)
    with output.publish(replace=True) as part:
        combined = replace(combined, rows=store(combined.rows, f"{part}/rows"))
        combined.write(f"{part}/manifest")
    return combined


def convert_files(
    files: DataFrame, payloads: Payloads | str, output_dir: str, name: str, **options
) -> Conversion:
    """Combine the standard columns of a file table of manifests into `name.manifest`, then `convert` the result."""
    validate_archive_name(name)
    output = VersionedOutput(files.sparkSession, f"{output_dir}/{name}.manifest")
    combined = publish_combined_manifest(files, output, every_column=False)
    conversion = convert(
        combined.rows.drop("url_archive"), payloads, output_dir, name, **options
    )
    return replace(conversion, files_combined=combined.files)


def publish_skipped(conversion: Conversion, output: VersionedOutput) -> DataFrame:
    """Publish the skipped rows and their reasons as the CSV dataset `skipped`; return the count per reason."""
    skipped = conversion.skipped()
    with output.publish(replace=True) as part:
        report_columns = [
            name
            for name in ("source_file", *RECORD_SOURCE_COLUMNS, "skip_reason")
            if name in skipped.columns
        ]
        write_manifest(skipped.select(report_columns), f"{part}/skipped")
    return skipped.groupBy("skip_reason").count()


def download_and_convert(
    seeds: DataFrame,
    captures: Captures,
    payloads: Payloads,
    folder: DownloadFolder,
    output_dir: str,
    name: str,
    *,
    period: str = "day",
    reset: bool = False,
    earlier: DataFrame | None = None,
    link_prefix: str = LINK_PREFIX,
    **options,
) -> Conversion:
    """`download` into `folder`, then `convert` the new rows and, unless `reset` is set, all previous rows."""
    validate_archive_name(name)
    require_columns(payloads, "the payload table", "file_path", "content")
    if earlier is not None:
        require_columns(earlier, "the earlier manifest", *RECORD_SOURCE_COLUMNS)
    download(
        seeds,
        captures,
        folder,
        period=period,
        reset=reset,
        earlier=earlier,
        link_prefix=link_prefix,
    )
    manifest = union_previous_manifest(folder.manifest(), None if reset else earlier)
    return convert(manifest, payloads, output_dir, name, **options)


def convert_by_category(
    seeds: DataFrame,
    captures: Captures,
    payloads: Payloads,
    output_dir: str,
    name: str,
    *,
    period: str = "day",
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Harvest and convert in one pass, writing one subdirectory of `name` per category; return counts per category."""
    output = get_archive_output(seeds.sparkSession, output_dir, name)
    requests = build_category_requests(seeds, link_prefix)
    tolerance_seconds = period_to_seconds(period)
    selected = match_requested_rows(
        requests,
        load_candidate_captures(captures, requests, tolerance_seconds),
        tolerance_seconds,
        groups=["category"],
    )
    safe_name = sanitize_filename(F.col("category"))
    with scratch_scope(), output.publish(replace=True) as part:
        manifest = materialize(
            selected.select("category", *HARVEST_COLUMNS)
            .distinct()
            .drop("url_archive"),
            "categorised",
        )
        # Rebalance to avoid writing one small file per task and category.
        records_by_category = build_records(manifest, payloads).hint(
            "rebalance", "category"
        )
        serialized = serialize_records(
            records_by_category.sortWithinPartitions("category")
        )
        archive = write_part(
            serialized,
            part,
            F.concat_ws("/", safe_name, safe_name),
            counts=conversion_metrics(),
        )
    counts = Conversion(archive).summary("category")
    return (
        requests.select("category")
        .distinct()
        .join(counts, "category", "left")
        .fillna(0, COUNTERS)
    )


@scratch_scope()
def convert_deduplicated(
    manifest: DataFrame, payloads: Payloads, output_dir: str, name: str, **options
) -> Conversion:
    """Archive each distinct successful capture, storing each body once and writing duplicates as revisit records.

    A body's original is its first capture by time, URL and path. Originals are selected using only digests, so copies
    of a heavily duplicated body are never shuffled into a single task.
    """
    validate_archive_name(name)
    key_columns = ["capture_time", "url_origin", "file_path"]
    successful = (
        route_responses(filter_valid_captures(manifest))
        .filter("route = 'payload'")
        .select(key_columns)
        .distinct()
    )
    successful, metrics = materialize_with_metrics(
        successful, "successful", n=F.count("*")
    )
    digests = prefilter_payloads(payloads, successful, metrics["n"]).select(
        "file_path",
        sha256("content").alias("body_sha256"),
        F.sha1("content").alias("sha1"),
        F.expr("length(content) = 0 AS is_empty"),
    )
    hashed_captures = materialize(
        skew_join(successful, digests, "file_path"), "digested"
    )
    originals = hashed_captures.groupBy("body_sha256").agg(
        F.min(F.struct(key_columns)).alias("original")
    )
    routed = skew_join(hashed_captures, originals, "body_sha256").withColumn(
        "route",
        F.when(
            F.col("is_empty") | (F.struct(key_columns) == F.col("original")), "payload"
        ).otherwise("revisit"),
    )

    is_revisit = F.expr("route = 'revisit'")
    record_inputs = attach_payloads(
        materialize(routed, "originals"), payloads
    ).withColumns(
        {
            "warc_type": F.when(is_revisit, "revisit").otherwise("response"),
            "original": F.when(is_revisit, F.col("original")),
            "refers_to_sha1": F.when(is_revisit, F.col("sha1")),
            "content": F.when(is_revisit, F.lit(b"")).otherwise(F.col("content")),
            "outcome": F.lit("successful"),
        }
    )
    records = to_warc_records(record_inputs.drop("sha1", "is_empty")).withColumns(
        {
            "refers_to_uri": escape_for_header("original.url_origin"),
            "refers_to_date": times.format_iso("original.capture_time"),
        }
    )
    return Conversion(
        write_warc(records, output_dir, name, counts=conversion_metrics(), **options)
    )
