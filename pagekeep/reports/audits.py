"""Data quality audits of downloaded manifests, their payloads, and their expected conversion outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.functions.digests import base32, sha256
from pagekeep.functions.media import content_type_from_path, sniff_content_type
from pagekeep.functions.text import empty_if_null
from pagekeep.functions.times import extract_year
from pagekeep.functions.urls import extract_host, strip_default_port, strip_literal_port
from pagekeep.operators.captures import CAPTURE_KEY, filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import (
    COUNTERS,
    filter_stored_rows,
    outcome_count_aggregates,
    with_outcome,
)
from pagekeep.sources.csv_files import profile_csv
from pagekeep.sources.manifests import (
    REQUIRED_HEADERS,
    filter_csv_files,
    is_csv_file_name,
)


def audit_manifest_files(files: DataFrame) -> DataFrame:
    """Flag the files accepted as manifests (`taken`) and report their rows, ragged rows and missing required columns."""
    missing_columns = F.array_join(
        F.array_except(F.lit(list(REQUIRED_HEADERS)), "header"), ","
    )
    accepted_files = profile_csv(filter_csv_files(files)).select(
        "file_name",
        F.lit(True).alias("taken"),
        "row_count",
        "ragged_rows",
        missing_columns.alias("missing_columns"),
    )
    ignored_files = files.filter(~is_csv_file_name(F.col("file_name"))).selectExpr(
        "file_name", "false AS taken"
    )
    return accepted_files.unionByName(ignored_files, allowMissingColumns=True)


def compare_port_cleaning(manifest: DataFrame) -> DataFrame:
    """Add both URLs after literal and after URL-aware removal of port 80, flagging mismatches in `ways_differ`."""
    return manifest.withColumns(
        {
            "origin_literal": strip_literal_port("url_origin"),
            "archive_literal": strip_literal_port("url_archive"),
            "origin_clean": strip_default_port("url_origin"),
            "archive_clean": strip_default_port("url_archive"),
        }
    ).withColumn(
        "ways_differ",
        F.expr(
            "NOT (origin_literal <=> origin_clean AND archive_literal <=> archive_clean)"
        ),
    )


def find_unresolved_captures(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """Find captures where no attempt succeeded or returned 404, with the attempt count and latest result."""
    return (
        with_outcome(filter_valid_captures(manifest), payloads)
        .groupBy(CAPTURE_KEY)
        .agg(
            F.expr("count(DISTINCT manifest_id) AS attempts"),
            F.expr("max(struct(fetched_at, status)) AS latest"),
            F.expr("max(outcome IN ('successful', 'not_found')) AS settled"),
        )
        .filter("NOT settled")
        .selectExpr(
            *CAPTURE_KEY,
            "attempts",
            "latest.fetched_at AS last_fetched_at",
            "latest.status AS last_status",
        )
    )


def find_index_discrepancies(manifest: DataFrame, captures: DataFrame) -> DataFrame:
    """Find downloaded captures missing from the index (`withdrawn`) or with a status mismatch (`status_differs`)."""
    manifest_rows = filter_valid_captures(manifest).selectExpr(
        *CAPTURE_KEY, "nullif(status, '') AS status", "false AS in_index"
    )
    index_rows = filter_valid_captures(captures).selectExpr(
        *CAPTURE_KEY, "nullif(status, '') AS status", "true AS in_index"
    )
    issue_expr = """
        CASE WHEN NOT is_indexed THEN 'withdrawn'
             WHEN size(noted) > 0 AND size(indexed) > 0 AND NOT arrays_overlap(noted, indexed) THEN 'status_differs'
        END AS issue
    """
    return (
        manifest_rows.unionByName(index_rows)
        .groupBy(CAPTURE_KEY)
        .agg(
            F.expr("max(in_index) AS is_indexed"),
            F.expr("sort_array(collect_set(IF(in_index, NULL, status))) AS noted"),
            F.expr("sort_array(collect_set(IF(in_index, status, NULL))) AS indexed"),
        )
        .selectExpr(
            *CAPTURE_KEY,
            issue_expr,
            "array_join(noted, ',') manifest_statuses",
            "array_join(indexed, ',') index_statuses",
        )
        .filter("issue IS NOT NULL")
    )


def summarize_outcomes_by_host(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count conversion outcomes per host and sum bytes over rows (`body_bytes`) and distinct files (`distinct_bytes`)."""
    rows_with_host = manifest.withColumn(
        "host", empty_if_null(extract_host("url_origin"))
    )
    return (
        with_outcome(rows_with_host, payloads)
        .groupBy("host", "file_path")
        .agg(
            *outcome_count_aggregates(),
            F.sum("body_bytes").alias("body_bytes"),
            F.max("body_bytes").alias("distinct_bytes"),
        )
        .groupBy("host")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*COUNTERS, "body_bytes", "distinct_bytes")
            )
        )
    )


def summarize_status_rewrites(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count rows by original and output status (`written_as`), flagging statuses that are `rewritten` to 200."""
    written_as_expr = "CASE outcome WHEN 'successful' THEN '200' WHEN 'skipped' THEN outcome ELSE status END AS written_as"
    return (
        with_outcome(manifest.withColumn("host", extract_host("url_origin")), payloads)
        .groupBy(empty_if_null("status").alias("status"), F.expr(written_as_expr))
        .agg(F.count("*").alias("row_count"), F.count_distinct("host").alias("hosts"))
        .selectExpr(
            "*",
            "row_count / sum(row_count) OVER (PARTITION BY status) AS status_share",
            "written_as = '200' AND status != '200' AS rewritten",
        )
    )


def compare_content_types(payloads: DataFrame) -> DataFrame:
    """Count files and bytes for each combination of extension-based and sniffed content type."""
    return payloads.groupBy(
        content_type_from_path("file_path").alias("declared_type"),
        sniff_content_type(F.col("content")).alias("seen_type"),
    ).agg(
        F.expr("count(*) AS files"),
        F.expr("sum(length(content)) total_bytes"),
        F.expr("min(file_path) first_path"),
    )


def find_fixity_failures(captures: DataFrame, payloads: DataFrame) -> DataFrame:
    """Find payloads that are `missing`, `truncated` or `altered`, based on the digest and size in the index."""
    expected = (
        captures.filter("file_path IS NOT NULL AND digest IS NOT NULL")
        .groupBy("file_path", "digest")
        .agg(F.max("byte_count").alias("expected_bytes"))
    )
    actual = payloads.selectExpr(
        "file_path", "bigint(length(content)) AS actual_bytes", "sha1(content) AS sha1"
    )
    problem_expr = """
        CASE WHEN actual_bytes IS NULL THEN 'missing' WHEN actual_bytes < expected_bytes THEN 'truncated'
             ELSE 'altered' END AS problem
    """
    return (
        skew_join(
            expected,
            actual.withColumn("actual_digest", base32("sha1")),
            "file_path",
            "left",
        )
        .filter("NOT (digest <=> actual_digest)")
        .selectExpr(
            "file_path",
            "digest",
            problem_expr,
            "expected_bytes",
            "actual_bytes",
            "actual_digest",
        )
    )


def find_orphan_payloads(
    payloads: DataFrame, first_table: DataFrame, *other_tables: DataFrame
) -> DataFrame:
    """Find stored payloads whose `file_path` is not referenced by any of the given tables."""
    referenced_paths = first_table.select("file_path")
    for table in other_tables:
        referenced_paths = referenced_paths.unionByName(table.select("file_path"))
    files = payloads.selectExpr(
        "file_path", "stored_at", "bigint(length(content)) AS body_bytes"
    )
    # Spark would push an anti join below the projection and shuffle the payload contents instead of their lengths.
    joined = skew_join(
        files,
        referenced_paths.distinct().withColumn("is_named", F.lit(True)),
        "file_path",
        "left",
    )
    return joined.filter("is_named IS NULL").drop("is_named")


def sample_files(
    manifest: DataFrame,
    payloads: DataFrame,
    sample_size: int = 10,
    salt: str = "review:",
) -> DataFrame:
    """Sample up to `sample_size` stored files with status 200 per collection and year. Deterministic for a given `salt`."""
    strata = ["collection_id", "capture_year"]
    ok_captures = filter_valid_captures(
        manifest.filter("collection_id IS NOT NULL"), "200"
    )
    ok_captures = ok_captures.withColumn("capture_year", extract_year("capture_time"))
    candidates = (
        filter_stored_rows(ok_captures.select(*strata, "file_path"), payloads)
        .filter("capture_year IS NOT NULL")
        .distinct()
    )
    salted_hash = sha256(F.concat(F.lit(salt), "file_path"))
    # Spark applies the rank limit in each task before the shuffle, so a large stratum is never shuffled in full.
    ranked = candidates.withColumn(
        "draw_no", F.row_number().over(Window.partitionBy(strata).orderBy(salted_hash))
    )
    return (
        ranked.filter(F.col("draw_no") <= sample_size)
        .join(candidates.groupBy(strata).agg(F.count("*").alias("candidates")), strata)
        .selectExpr(*strata, "bigint(draw_no) AS draw_no", "file_path", "candidates")
    )
