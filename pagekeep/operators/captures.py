"""Parse and validate the URL, timestamp and status of capture index rows and manifest rows.

A row is *valid* if its `url_origin` has a host and its `capture_time` is a valid timestamp. A *capture* is a distinct
pair of `url_origin` and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import times
from pagekeep.functions.text import empty_if_null, strip_whitespace
from pagekeep.functions.urls import (
    extract_host,
    url_to_page_key,
    strip_default_port,
    strip_literal_port,
)
from pagekeep.sources.tables import require_columns

CAPTURE_KEY = ["url_origin", "capture_time"]
URL_COLUMNS = ("url_origin", "url_archive")
PORT_CLEANERS = {"port": strip_default_port, "literal": strip_literal_port}

# Start position (1-based) and length of each field in a 14-digit timestamp.
TIME_FIELDS = {
    "year": (1, 4),
    "month": (5, 2),
    "day": (7, 2),
    "hour": (9, 2),
    "minute": (11, 2),
    "second": (13, 2),
}


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns` through a single-row generator so that they are evaluated only once.

    The optimizer would otherwise inline their expressions into every filter on them, including the null checks that it
    infers from joins, and parse each URL and timestamp several times.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def filter_valid_captures(df: DataFrame, *statuses: str) -> DataFrame:
    """Return the valid rows, adding `host`, `page`, `epoch` and `status` and trimming `capture_time`.

    If `statuses` are given, keep only rows with one of those statuses.
    """
    require_columns(df, "the capture table", "url_origin", "capture_time", "response")
    df = df.withColumn("status", strip_whitespace("response"))
    if statuses:
        df = df.filter(F.col("status").isin(*statuses))
    # The defaults are never used. They mark the columns as non-nullable so that the optimizer adds no null checks for
    # later joins, which would parse the URL again and prevent two branches of a plan from reusing a shuffle.
    non_nullable_columns = {
        "host": empty_if_null("host"),
        "epoch": F.expr("coalesce(epoch, 0)"),
        "page": empty_if_null(url_to_page_key("url_origin", "host")),
        "capture_time": empty_if_null(strip_whitespace("capture_time")),
    }
    return (
        with_columns_evaluated_once(
            df.drop("host", "epoch"),
            host=extract_host("url_origin"),
            epoch=times.time_to_epoch("capture_time"),
        )
        .filter("host IS NOT NULL AND epoch IS NOT NULL")
        .withColumns(non_nullable_columns)
    )


def filter_invalid_captures(df: DataFrame) -> DataFrame:
    """Return the invalid rows with an added `reason`: `no_host`, or `time_` followed by the timestamp error."""
    time_error = F.concat(F.lit("time_"), times.time_validation_error("capture_time"))
    reason = F.when(F.isnull(extract_host("url_origin")), "no_host").otherwise(
        time_error
    )
    return df.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_page_observations(captures: DataFrame) -> DataFrame:
    """Return the content digest per page and epoch for status 200 captures, taking the minimum if there are several."""
    return (
        filter_valid_captures(captures.filter("digest IS NOT NULL"), "200")
        .groupBy("page", "epoch")
        .agg(F.min("digest").alias("digest"))
    )


def clean_urls(manifest: DataFrame, mode: str = "port") -> DataFrame:
    """Strip port 80 from the URL columns: mode `port` strips only HTTP's default port, `literal` strips every `:80`."""
    if mode not in PORT_CLEANERS:
        raise ValueError(
            f"the cleaning mode must be one of {', '.join(PORT_CLEANERS)}, not {mode!r}"
        )
    return manifest.withColumns(
        {
            name: PORT_CLEANERS[mode](name)
            for name in URL_COLUMNS
            if name in manifest.columns
        }
    )


def with_capture_time(df: DataFrame, column: str = "capture_time") -> DataFrame:
    """Add `capture_ts`, `year_text` to `second_text`, `pretty` and `compact`; all are null if the time is invalid."""
    compact = F.when(F.isnotnull("capture_ts"), strip_whitespace(column))
    fields = {
        f"{name}_text": F.substring(compact, *span)
        for name, span in TIME_FIELDS.items()
    }
    return df.withColumn("capture_ts", times.time_to_timestamp(column)).withColumns(
        {**fields, "pretty": times.format_readable(compact), "compact": compact}
    )


def with_time_from_parts(
    df: DataFrame, columns: Sequence[str] = tuple(TIME_FIELDS)
) -> DataFrame:
    """Add `capture_ts` and `compact` from six integer columns, year first; both are null if the time is invalid."""
    require_columns(df, "the table", *columns)
    return df.withColumn("compact", times.time_from_parts(*columns)).withColumn(
        "capture_ts", times.time_to_timestamp("compact")
    )


def find_invalid_timestamps(manifest: DataFrame) -> DataFrame:
    """Return the rows whose `capture_time` can't be parsed, with an added `reason`."""
    return manifest.withColumn(
        "reason", times.time_validation_error("capture_time")
    ).filter("reason IS NOT NULL")
