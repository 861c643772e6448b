"""Jobs that redact archives, salvage corrupt archives and restore missing payloads.

Inputs are never modified. Spark computes the byte ranges to exclude from metadata rows; one task per file then streams
the remaining bytes into a copy, so record contents are never shuffled.
"""

import hashlib
import os
from collections.abc import Iterator
from typing import Any, BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.functions.digests import base32, sha256
from pagekeep.functions.text import strip_whitespace
from pagekeep.operators.balancing import join_contents, prefilter_payloads
from pagekeep.operators.captures import filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import with_record_identity
from pagekeep.scratch import materialize, materialize_with_metrics, scratch_scope, store
from pagekeep.sources.files import flat_map_files, num_tasks_for_files
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.storage import Folder
from pagekeep.sources.warc_reader import (
    select_corrupt_files,
    select_responses,
    scan_with_recovery,
    scan_warc,
)

_CHUNK_BYTES = 4 << 20
_LOST_BYTES_SCHEMA = "file_name string, start_offset bigint, content binary"


@scratch_scope()
def redact(files: DataFrame, captures: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish `copies` of archive files, excluding records whose URI and date are not in the `captures` index.

    Records without a URI are kept, and unreadable bytes are dropped. The `removed` table logs each withdrawn record.
    Returns per-file `kept` and `removed` record counts, `unread_bytes`, and the copy's size and digest. Files with no
    remaining records are not copied.

    Raises ValueError if `output` has earlier copies: they may contain since-withdrawn records and are never deleted.
    """
    if output.parts():
        raise ValueError(
            f"{output.uri} holds earlier copies; redact into a new folder, and remove this one"
        )
    join_keys = ["target_uri", "warc_date"]
    indexed = with_record_identity(filter_valid_captures(captures)).select(
        strip_whitespace("target_uri").alias("target_uri"), "warc_date"
    )
    locations = scan_warc(files).select(
        "file_name", "record_offset", "record_bytes", "unread_bytes", *join_keys
    )
    flagged = skew_join(
        locations,
        indexed.distinct().withColumn("is_listed", F.lit(True)),
        join_keys,
        "left",
    )
    flagged = materialize(
        flagged.selectExpr(
            "*", "target_uri IS NOT NULL AND is_listed IS NULL AS withdrawn"
        ),
        "marked",
    )
    range_expr = (
        "struct(record_offset AS start, coalesce(record_bytes, unread_bytes) AS size)"
    )
    plans = flagged.groupBy("file_name").agg(
        F.expr("count(record_bytes) - count_if(withdrawn) AS kept"),
        F.expr("count_if(withdrawn) AS removed"),
        F.expr("sum(unread_bytes) AS unread_bytes"),
        F.expr(
            f"sort_array(collect_list(IF(withdrawn OR unread_bytes > 0, {range_expr}, NULL))) AS cuts"
        ),
    )
    with output.publish() as part:
        flagged.filter("withdrawn").select(
            "file_name", "record_offset", *join_keys
        ).write.parquet(f"{part}/removed")
        copies = _copy_excluding_ranges(
            _join_file_plans(files, plans.filter("kept > 0")), f"{part}/copies"
        )
        return store(
            plans.drop("cuts")
            .join(copies, "file_name", "left")
            .fillna(0, ["copy_bytes"]),
            f"{part}/report",
        )


@scratch_scope()
def salvage(files: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish each corrupt file's intact records as a `repaired` file, and its remaining bytes in the `lost` table.

    Returns the spans of the corrupt files (see `scan_with_recovery`), with the digest of each record's block.
    """

    def read_lost_bytes(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        for span in file["cuts"]:
            for chunk_no, chunk in enumerate(
                _read_chunks(stream, span["start"], span["start"] + span["size"])
            ):
                yield file["file_name"], span["start"] + chunk_no * _CHUNK_BYTES, chunk

    corrupt_files = materialize(
        select_corrupt_files(scan_warc(files)).select("file_name"), "damaged"
    )
    spans = (
        scan_with_recovery(_join_file_plans(files, corrupt_files))
        .withColumn("block_sha256", sha256("block"))
        .drop("block")
    )
    with output.publish(replace=True) as part:
        spans = store(spans, f"{part}/spans")
        ranges_expr = "sort_array(collect_list(IF(kind = 'lost', struct(start_offset AS start, span_bytes AS size), NULL)))"
        plans = spans.groupBy("file_name").agg(
            F.expr(f"{ranges_expr} AS cuts"),
            F.expr("count_if(kind = 'record') AS kept"),
        )
        flat_map_files(
            _join_file_plans(files, plans), read_lost_bytes, _LOST_BYTES_SCHEMA, "cuts"
        ).write.parquet(f"{part}/lost")
        _copy_excluding_ranges(
            _join_file_plans(files, plans.filter("kept > 0")), f"{part}/repaired"
        ).write.parquet(f"{part}/report")
    return spans


@scratch_scope()
def restore(
    captures: DataFrame,
    payloads: DataFrame,
    archive_files: DataFrame,
    output: VersionedOutput,
) -> DataFrame:
    """Restore payloads that are missing, or match none of their indexed digests, from identical copies.

    Publishes recovered files as the `restored` payload table and the rest as `to_fetch`. Returns each file's restored
    size and digest, and its `source`: `ambiguous` if it has several indexed digests, else `store`, `archive` or `none`.
    """
    stored = payloads.selectExpr("file_path", "sha1(content) AS sha1").select(
        "file_path", base32("sha1").alias("digest")
    )
    stored = materialize(stored, "digests")
    expected = (
        captures.filter("file_path != '' AND digest IS NOT NULL")
        .select(stored.columns)
        .distinct()
    )
    to_restore = (
        skew_join(
            expected, stored.withColumn("intact", F.lit(True)), stored.columns, "left"
        )
        .groupBy("file_path")
        .agg(
            F.expr("IF(count(*) = 1, min(digest), NULL) AS digest"),
            F.count("intact").alias("matches"),
        )
        .filter("matches = 0")
    )
    path_by_digest = stored.groupBy("digest").agg(F.min("file_path").alias("donor"))
    to_restore, metrics = materialize_with_metrics(
        skew_join(to_restore, path_by_digest, "digest", "left"),
        "broken",
        n=F.count("*"),
    )

    missing_digests = (
        to_restore.filter("donor IS NULL").selectExpr("digest AS file_path").distinct()
    )
    bodies = select_responses(scan_warc(archive_files, bodies=True)).selectExpr(
        "sha1(body) AS sha1", "body AS content"
    )
    bodies = prefilter_payloads(
        bodies.withColumn("file_path", base32("sha1")), missing_digests, metrics["n"]
    )
    archived = materialize(bodies.dropDuplicates(["file_path"]), "archived")
    source_expr = """
        CASE WHEN digest IS NULL THEN 'ambiguous' WHEN donor IS NOT NULL THEN 'store' WHEN is_archived THEN 'archive'
             ELSE 'none' END AS source
    """
    restore_plan = skew_join(
        to_restore,
        archived.selectExpr("file_path AS digest", "true AS is_archived"),
        "digest",
        "left",
    )
    restore_plan = materialize(
        restore_plan.selectExpr("file_path", "digest", "donor", source_expr), "sourced"
    )

    with output.publish(replace=True) as part:
        from_store = join_contents(
            restore_plan.filter("source = 'store'"), "donor", payloads
        )
        from_archives = join_contents(
            restore_plan.filter("source = 'archive'"), "digest", archived
        )
        restored = store(
            from_store.unionByName(from_archives).select("file_path", "content"),
            f"{part}/restored",
        )
        restore_plan.filter("source IN ('ambiguous', 'none')").drop(
            "donor"
        ).write.parquet(f"{part}/to_fetch")
        metadata = restored.selectExpr(
            "file_path",
            "bigint(length(content)) body_bytes",
            "sha2(content, 256) body_sha256",
        )
        # Force a sort-merge join: duplicate payloads compress so well that Spark would underestimate this table's size
        # and broadcast it.
        report = restore_plan.select("file_path", "source").join(
            metadata.hint("merge"), "file_path", "left"
        )
        return store(report, f"{part}/report")


def _join_file_plans(files: DataFrame, plans: DataFrame) -> DataFrame:
    """Inner-join `files` with `plans` on file name. Files without inline content are repartitioned based on size."""
    joined = files.join(plans, "file_name")
    return (
        joined
        if "content" in files.columns
        else joined.repartition(num_tasks_for_files(files))
    )


def _read_chunks(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    for position in range(start, end, _CHUNK_BYTES):
        yield stream.read(min(_CHUNK_BYTES, end - position))


def _copy_excluding_ranges(files: DataFrame, folder_uri: str) -> DataFrame:
    """Copy each file, skipping the sorted byte ranges in `cuts`, and read the copy back for its size and digest."""
    target = Folder(folder_uri)

    def copy_file(file: dict[str, Any], stream: BinaryIO) -> Iterator[tuple]:
        name = file["file_name"]
        excluded_spans = file["cuts"]
        starts = [0, *(span["start"] + span["size"] for span in excluded_spans)]
        ends = [
            *(span["start"] for span in excluded_spans),
            stream.seek(0, os.SEEK_END),
        ]
        target.write(
            name,
            (
                chunk
                for start, end in zip(starts, ends)
                for chunk in _read_chunks(stream, start, end)
            ),
        )
        with target.open(name) as written:
            yield name, target.size(name), hashlib.file_digest(
                written, "sha256"
            ).hexdigest()

    return flat_map_files(
        files,
        copy_file,
        "file_name string, copy_bytes bigint, copy_sha256 string",
        "cuts",
    )
