"""Jobs that index, verify, merge, unpack and extend existing archives, passed in as file tables.

A corrupt file never fails a job. Its readable records are processed, and the file is reported in `damaged_files`.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions.digests import sha256, warc_digest
from pagekeep.functions.media import extension_for_content_type
from pagekeep.functions.text import empty_if_null, strip_whitespace
from pagekeep.functions.times import time_from_iso
from pagekeep.functions.urls import url_to_page_key
from pagekeep.operators.balancing import prefilter_payloads
from pagekeep.operators.captures import filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import (
    RECORD_SOURCE_COLUMNS,
    attach_payload_metadata,
    build_records,
    route_responses,
    with_record_identity,
)
from pagekeep.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    store,
    temporary_table,
)
from pagekeep.sources.manifests import write_manifest
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.warc_reader import (
    select_corrupt_files,
    extract_header_value,
    select_records,
    select_responses,
    scan_warc,
)
from pagekeep.sources.warc_sink import LOG_DIR
from pagekeep.sources.warc_writer import (
    Archive,
    get_archive_output,
    serialize_records,
    write_part,
)

DAMAGED_FILES = "damaged_files"

_RECORD_LOCATION_COLUMNS = [
    "file_name",
    "record_offset",
    "record_bytes",
    "unread_bytes",
    "warc_type",
]
_RECORD_IDENTITY_COLUMNS = ["target_uri", "warc_date"]


@contextmanager
def materialized_scan(
    scan: DataFrame, part: str, *columns: Column | str
) -> Iterator[DataFrame]:
    """Materialize `columns` of a scan so files are decompressed only once, and report corrupt files in `part`."""
    with temporary_table(
        scan.select(*_RECORD_LOCATION_COLUMNS, *columns), "archive-scan"
    ) as scanned:
        select_corrupt_files(scanned).write.parquet(f"{part}/{DAMAGED_FILES}")
        yield scanned


def build_index(files: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish and return `index`: the URL, date, status and location of every record, sorted by page and date."""
    index_columns = (
        *_RECORD_IDENTITY_COLUMNS,
        url_to_page_key("target_uri").alias("page"),
        "status",
        "content_type",
    )
    with output.publish(replace=True) as part, materialized_scan(
        scan_warc(files), part, *index_columns
    ) as scanned:
        # Using the location as the last sort key lets a skewed page and date be split across tasks.
        return store(
            select_records(scanned).orderBy(
                "page", "warc_date", "file_name", "record_offset"
            ),
            f"{part}/index",
        )


def verify(files: DataFrame) -> DataFrame:
    """Validate framing, gzip checksums and digests, and return a `verdict` per file. Supports records of any size."""
    expected_digests = {
        "block_claim": extract_header_value(F.col("warc_head"), "WARC-Block-Digest"),
        "body_claim": extract_header_value(F.col("warc_head"), "WARC-Payload-Digest"),
    }
    verdict_expr = """
        CASE WHEN unread_bytes > 0 THEN 'broken' WHEN records = 0 THEN 'empty'
             WHEN bad_blocks + bad_payloads > 0 THEN 'altered' ELSE 'intact' END
    """
    return (
        scan_warc(files, digests=True)
        .withColumns(expected_digests)
        .withColumns(
            {
                "block_digest": warc_digest("block_sha1"),
                "body_digest": warc_digest("body_sha1"),
            }
        )
        .groupBy("file_name")
        .agg(
            F.expr("count(record_bytes) AS records"),
            F.expr("max(unread_bytes) AS unread_bytes"),
            F.expr("count_if(block_claim != block_digest) AS bad_blocks"),
            F.expr(
                "count_if(warc_type = 'response' AND body_claim != body_digest) AS bad_payloads"
            ),
            F.expr(
                "count_if(warc_type = 'response' AND coalesce(block_claim, body_claim) IS NULL) AS unchecked"
            ),
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )


def merge(files: DataFrame, output_dir: str, name: str) -> Archive:
    """Deduplicate responses by URL, date and body, and publish them as the archive `name` without recompressing.

    Among duplicates, the first by file and offset is kept. The log records its `source_file` and `source_offset`, and
    the number of `copies`.
    """
    dedup_columns = [
        *(empty_if_null(column).alias(column) for column in _RECORD_IDENTITY_COLUMNS),
        sha256("body").alias("body_sha256"),
    ]
    output = get_archive_output(files.sparkSession, output_dir, name)
    scan = scan_warc(files, bodies=True, members=True)
    with output.publish(replace=True) as part, materialized_scan(
        scan, part, *dedup_columns, "member"
    ) as scanned:
        deduplicated = (
            select_responses(scanned)
            .groupBy(*_RECORD_IDENTITY_COLUMNS, "body_sha256")
            .agg(
                F.expr(
                    "min(struct(file_name AS source_file, record_offset AS source_offset, member)) AS kept"
                ),
                F.expr("count(*) AS copies"),
            )
            .select(*_RECORD_IDENTITY_COLUMNS, "body_sha256", "kept.*", "copies")
        )
        return write_part(deduplicated, part, F.lit(name))


def unpack(files: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish the responses as a CSV `manifest` and a `payloads` table, and return the manifest rows.

    Each body's `file_path` is its SHA-256 plus an extension that preserves the content type when converted back.
    """
    response_columns = (
        F.col("target_uri").alias("url_origin"),
        time_from_iso("warc_date").alias("capture_time"),
        F.col("status").alias("response"),
        F.col("redirect_to").alias("redirect_url"),
        F.expr("bigint(length(body)) AS body_bytes"),
        "body_sha256",
        F.concat(
            F.lit("bodies/"),
            "body_sha256",
            F.lit("."),
            extension_for_content_type("content_type"),
        ).alias("file_path"),
        F.col("body").alias("content"),
    )
    scan = scan_warc(files, bodies=True).withColumn("body_sha256", sha256("body"))
    with output.publish(replace=True) as part, materialized_scan(
        scan, part, *response_columns
    ) as scanned:
        responses = select_responses(scanned)
        responses.select("file_path", "content").dropDuplicates(
            ["file_path"]
        ).write.parquet(f"{part}/payloads")
        manifest = store(
            responses.drop("record_bytes", "warc_type", "content"), f"{part}/rows"
        )
        write_manifest(manifest, f"{part}/manifest")
    return manifest


def extend(
    manifest: DataFrame,
    payloads: DataFrame,
    files: DataFrame,
    output_dir: str,
    name: str,
) -> Archive:
    """Append to the archive `name` the captures missing from both it and `files`, and return the additions.

    A capture is already archived if a response matches its whitespace-stripped URL and its date. Existing files are not
    modified. Rows that would produce identical records are deduplicated by payload digest, so bodies are shuffled once.
    """
    output = get_archive_output(manifest.sparkSession, output_dir, name)
    captures = with_record_identity(
        filter_valid_captures(manifest).select(RECORD_SOURCE_COLUMNS)
    )
    target_log = output.read(
        LOG_DIR, "target_uri string, warc_date string, file_name string"
    ).filter("file_name IS NOT NULL")
    stripped_uri = strip_whitespace("target_uri").alias("bare_uri")
    with scratch_scope(), output.publish() as part, materialized_scan(
        scan_warc(files), part, *_RECORD_IDENTITY_COLUMNS
    ) as scanned:
        existing_keys = (
            select_responses(scanned)
            .select(stripped_uri, "warc_date")
            .union(target_log.select(stripped_uri, "warc_date"))
            .distinct()
        )
        missing = skew_join(
            captures.select("*", stripped_uri),
            existing_keys,
            existing_keys.columns,
            "left_anti",
        ).distinct()
        missing, metrics = materialize_with_metrics(
            missing, "unarchived", n=F.count("*")
        )
        digests = prefilter_payloads(payloads, missing, metrics["n"]).selectExpr(
            "file_path", "sha2(content, 256) sha"
        )
        deduplicated = (
            attach_payload_metadata(route_responses(missing), digests)
            .filter("outcome != 'skipped'")
            .dropDuplicates([*_RECORD_IDENTITY_COLUMNS, "outcome", "sha"])
            .select(
                *RECORD_SOURCE_COLUMNS,
                F.coalesce("sha", sha256(F.lit(""))).alias("body_sha256"),
            )
        )
        return write_part(
            serialize_records(
                build_records(materialize(deduplicated, "additions"), payloads)
            ),
            part,
            F.lit(name),
        )
