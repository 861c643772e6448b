"""Decide what record each manifest row becomes.

Status 404 and 500 give empty error records. Any other row is written as `200 OK` with its file as the body, and is
skipped if the file is missing.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import times
from pagekeep.functions.media import HTML, content_type_from_path
from pagekeep.functions.text import (
    empty_if_null,
    map_lookup,
    null_if_empty,
    strip_whitespace,
)
from pagekeep.functions.urls import escape_for_header
from pagekeep.operators.balancing import Payloads, join_contents, find_stored_paths
from pagekeep.operators.captures import URL_COLUMNS, filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.sources.mirror import with_mirrored_files
from pagekeep.sources.tables import require_columns

RECORD_SOURCE_COLUMNS = ["url_origin", "capture_time", "response", "file_path"]
COPY_KEY = ["page", "capture_time"]

# The HTTP status line that each outcome is written with.
STATUS_LINES = {
    "successful": "200 OK",
    "not_found": "404 Not Found",
    "internal_errors": "500 Internal Server Error",
}
OUTCOMES = (*STATUS_LINES, "skipped")
COUNTERS = (*OUTCOMES, "total")

_PAYLOAD_PATH_EXPR = "IF(route = 'payload', file_path, NULL) AS stored_path"


def route_responses(manifest: DataFrame) -> DataFrame:
    """Add `status` and the `route` that it leads to: `not_found`, `internal_errors` or `payload`."""
    require_columns(manifest, "the manifest", "response", "file_path")
    route = "CASE status WHEN '404' THEN 'not_found' WHEN '500' THEN 'internal_errors' ELSE 'payload' END"
    return manifest.withColumn("status", strip_whitespace("response")).withColumn(
        "route", F.expr(route)
    )


def attach_payloads(routed: DataFrame, payloads: Payloads | str) -> DataFrame:
    """Add the `content` of its file to each row on the payload route, and to every row its `outcome`.

    `payloads` is a payload table or store, or the root folder of a mirror. The number of rows stays the same. A skipped
    row gets a `skip_reason`: `no_path`, `outside_root` or `no_file`.
    """
    wanted = routed.selectExpr("*", _PAYLOAD_PATH_EXPR)
    if isinstance(payloads, Payloads):
        attached = join_contents(wanted, "stored_path", payloads).withColumn(
            "outside_root", F.lit(False)
        )
    else:
        attached = with_mirrored_files(wanted, "stored_path", payloads)
    reason = """
        CASE WHEN route != 'payload' OR content IS NOT NULL THEN NULL WHEN file_path IS NULL THEN 'no_path'
             WHEN outside_root THEN 'outside_root' ELSE 'no_file' END
    """
    judged = attached.withColumns(
        {"outcome": _outcome_expr("content IS NOT NULL"), "skip_reason": F.expr(reason)}
    )
    return judged.drop("stored_path", "outside_root")


def attach_payload_metadata(routed: DataFrame, facts: DataFrame) -> DataFrame:
    """Like `attach_payloads`, for a table of small facts about the files, such as `payload_sizes`. It runs no job."""
    require_columns(facts, "the payload table", "file_path")
    # Rows that want no file get keys of their own, or all of them would meet in the task of the null key.
    row_hash = f"xxhash64({', '.join(name for name in RECORD_SOURCE_COLUMNS if name in routed.columns)})"
    wanted = routed.selectExpr("*", _PAYLOAD_PATH_EXPR).selectExpr(
        "*", f"nvl2(stored_path, 0L, {row_hash}) AS spread"
    )
    stored = facts.withColumnRenamed("file_path", "stored_path").selectExpr(
        "*", "0L AS spread", "true AS stored"
    )
    joined = skew_join(wanted, stored, ["stored_path", "spread"], "left")
    return joined.withColumn("outcome", _outcome_expr("stored")).drop(
        "stored_path", "spread", "stored"
    )


def get_payload_sizes(payloads: DataFrame) -> DataFrame:
    """`file_path` and `body_bytes`, measured at the scan so that no bytes are shuffled."""
    return payloads.selectExpr("file_path", "bigint(length(content)) AS body_bytes")


def filter_stored_rows(rows: DataFrame, payloads: Payloads) -> DataFrame:
    """The rows whose file is stored."""
    return skew_join(rows, find_stored_paths(payloads, rows), "file_path", "left_semi")


def get_stored_copies(manifest: DataFrame, payloads: Payloads) -> DataFrame:
    """Each page and time that was downloaded with status 200, with its `epoch` and the least stored `file_path`."""
    held = filter_stored_rows(
        filter_valid_captures(_validate_manifest(manifest), "200"), payloads
    )
    return held.groupBy(*COPY_KEY, "epoch").agg(F.min("file_path").alias("file_path"))


def with_outcome(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """A dry run: every row with its `status`, its `outcome` and, if successful, its `body_bytes`."""
    return attach_payload_metadata(
        route_responses(manifest), get_payload_sizes(payloads)
    )


def outcome_count_aggregates() -> list[Column]:
    """The aggregates that count rows by `outcome`, and in `total`."""
    return [
        *(F.expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES),
        F.expr("count(*) AS total"),
    ]


def conversion_summary(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row with the counts that converting `manifest` would give."""
    return with_outcome(manifest, payloads).agg(*outcome_count_aggregates())


def missing_payloads(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """The rows that a conversion skips, unchanged."""
    return (
        with_outcome(manifest, payloads)
        .filter("outcome = 'skipped'")
        .select(manifest.columns)
    )


def with_warc_date(manifest: DataFrame) -> DataFrame:
    """Add the time in ISO form as `warc_date`; null if it is invalid."""
    return manifest.withColumn(
        "warc_date", times.format_iso(times.valid_time_or_null("capture_time"))
    )


def with_content_type(manifest: DataFrame) -> DataFrame:
    """Add the `content_type` that the extension of the file, not of the URL, stands for."""
    return manifest.withColumn("content_type", content_type_from_path("file_path"))


def with_record_identity(manifest: DataFrame) -> DataFrame:
    """Add `target_uri` and `warc_date`, by which archives know a capture."""
    return with_warc_date(manifest).withColumn(
        "target_uri", escape_for_header(empty_if_null("url_origin"))
    )


def to_warc_records(attached: DataFrame) -> DataFrame:
    """Turn rows with an `outcome` and their `content` into the writer's columns. Skipped rows get a null `body`."""
    body = _by_outcome(successful="content", error="X''")
    streamed_bytes = (
        F.col("large_file.size") if "large_file" in attached.columns else F.lit(None)
    )
    sized = {
        "body": body,
        "body_bytes": F.coalesce(streamed_bytes, F.length(body).cast("bigint")),
    }
    return _with_header_fields(attached).withColumns(sized).drop("content", "route")


def preview_records(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every manifest row with what `build_records` would give it, but for the `body` itself."""
    previews = _with_header_fields(with_outcome(_validate_manifest(manifest), payloads))
    return previews.withColumn(
        "body_bytes", _by_outcome(successful="body_bytes", error="0")
    )


def build_records(manifest: DataFrame, payloads: Payloads | str) -> DataFrame:
    """Every manifest row with its `outcome` and the columns of its record."""
    return to_warc_records(
        attach_payloads(route_responses(_validate_manifest(manifest)), payloads)
    )


def build_success_records(manifest: DataFrame, payloads: Payloads | str) -> DataFrame:
    return build_records(manifest, payloads).filter("outcome = 'successful'")


def build_not_found_records(manifest: DataFrame) -> DataFrame:
    return _build_error_records(manifest, "not_found")


def build_server_error_records(manifest: DataFrame) -> DataFrame:
    return _build_error_records(manifest, "internal_errors")


def build_true_status_records(
    manifest: DataFrame, payloads: Payloads | str
) -> DataFrame:
    """Like `build_records`, but every status from 300 to 599 is kept, and redirects keep their `redirect_to`."""
    require_columns(manifest, "the manifest", "redirect_url")
    own_route = F.expr(
        r"IF(route = 'payload' AND status RLIKE '^[345][0-9][0-9]\\z', 'own_status', route)"
    )
    routed = route_responses(_validate_manifest(manifest)).withColumn(
        "route", own_route
    )
    phrase = map_lookup(
        {str(code.value): code.phrase for code in HTTPStatus if code >= 300},
        F.col("status"),
        "Unknown",
    )
    is_own = F.expr("outcome = 'own_status'")
    return to_warc_records(attach_payloads(routed, payloads)).withColumns(
        {
            "status_line": F.when(is_own, F.concat_ws(" ", "status", phrase)).otherwise(
                F.col("status_line")
            ),
            "redirect_to": F.when(
                is_own & F.col("status").startswith("3"),
                escape_for_header(null_if_empty("redirect_url")),
            ),
        }
    )


def build_url_pair_records(manifest: DataFrame) -> DataFrame:
    """Two rows for every row, with its original and its archive address as `url`, and their `url_kind`."""
    others = [name for name in manifest.columns if name not in URL_COLUMNS]
    return manifest.unpivot(others, list(URL_COLUMNS), "url_kind", "url").withColumn(
        "content_type", F.lit(HTML)
    )


def _validate_manifest(manifest: DataFrame) -> DataFrame:
    require_columns(manifest, "the manifest", *RECORD_SOURCE_COLUMNS)
    return manifest


def _outcome_expr(is_stored: str) -> Column:
    return F.expr(
        f"CASE WHEN route != 'payload' THEN route WHEN {is_stored} THEN 'successful' ELSE 'skipped' END"
    )


def _by_outcome(successful: str, error: str) -> Column:
    """Null for a skipped row, which has no record."""
    return F.expr(
        f"CASE outcome WHEN 'successful' THEN {successful} WHEN 'skipped' THEN NULL ELSE {error} END"
    )


def _with_header_fields(judged: DataFrame) -> DataFrame:
    """Add what the heads of each row's record say."""
    return with_content_type(with_record_identity(judged)).withColumns(
        {
            "status_line": map_lookup(STATUS_LINES, F.col("outcome"), None),
            "content_type": _by_outcome(successful="content_type", error=f"'{HTML}'"),
        }
    )


def _build_error_records(manifest: DataFrame, route: str) -> DataFrame:
    routed = route_responses(_validate_manifest(manifest)).filter(
        F.col("route") == route
    )
    return to_warc_records(
        routed.selectExpr("*", "route AS outcome", "binary(NULL) AS content")
    )
