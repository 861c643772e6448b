"""Parse curator-provided archive links (the *seeds*) into requests.

A link consists of the archive prefix, a timestamp, a slash and the original URL. A *request* is a distinct valid link.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import times
from pagekeep.functions.text import normalize_label
from pagekeep.functions.urls import extract_host, url_to_page_key
from pagekeep.operators.captures import with_columns_evaluated_once
from pagekeep.sources.tables import require_columns

# URL prefix of links to the public archive.
LINK_PREFIX = "https://web.archive.org/web/"

# Radius of the download window around a link's timestamp, in seconds.
PERIODS = {"day": times.DAY, "week": times.WEEK}

_TIME_AND_URL_PATTERN = r"^(\d+)/([^\n]*)"


def period_to_seconds(period: str) -> int:
    """Convert a case-insensitive period name to seconds."""
    if not isinstance(period, str) or period.lower() not in PERIODS:
        raise ValueError(
            f"the period must be one of {', '.join(PERIODS)}, not {period!r}"
        )
    return PERIODS[period.lower()]


def select_seed_urls(seeds: DataFrame, column: str = "archive_link") -> DataFrame:
    """Select `column` from any table as `archive_link`, keeping duplicates."""
    require_columns(seeds, "the seed table", column)
    return seeds.select(F.col(f"`{column}`").alias("archive_link"))


def parse_seeds(seeds: DataFrame, link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Split each `archive_link` into `request_time` and `archived_url`, and derive `epoch`, `host` and `page`.

    Invalid links get nulls in these columns and a `reject_reason` of `bad_url` or `bad_timestamp`.
    """
    require_columns(seeds, "the seed table", "archive_link")
    link = F.col("archive_link")
    suffix = F.when(
        link.startswith(link_prefix), F.substr(link, F.lit(len(link_prefix) + 1))
    )
    request_time = F.substring(
        F.regexp_extract(suffix, _TIME_AND_URL_PATTERN, 1), 1, 14
    )
    parsed_df = with_columns_evaluated_once(
        seeds,
        request_time=request_time,
        archived_url=F.regexp_extract(suffix, _TIME_AND_URL_PATTERN, 2),
    )
    reason = F.expr(
        "CASE WHEN host IS NULL THEN 'bad_url' WHEN epoch IS NULL THEN 'bad_timestamp' END"
    )
    parsed_columns = ("request_time", "archived_url", "epoch", "host")
    return (
        with_columns_evaluated_once(
            parsed_df,
            epoch=times.time_to_epoch("request_time"),
            host=extract_host("archived_url"),
        )
        .withColumn("reject_reason", reason)
        .withColumns(
            {
                name: F.expr(f"IF(reject_reason IS NULL, {name}, NULL)")
                for name in parsed_columns
            }
        )
        .withColumn("page", url_to_page_key("archived_url", "host"))
    )


def filter_valid_seeds(seeds: DataFrame, link_prefix: str = LINK_PREFIX) -> DataFrame:
    return parse_seeds(seeds, link_prefix).filter("reject_reason IS NULL")


def filter_rejected_seeds(
    seeds: DataFrame, link_prefix: str = LINK_PREFIX
) -> DataFrame:
    """Return the rows whose link is invalid, with an added `reject_reason`."""
    rejected_df = parse_seeds(seeds, link_prefix).filter("reject_reason IS NOT NULL")
    return rejected_df.drop("request_time", "archived_url", "epoch", "host", "page")


def build_requests(
    seeds: DataFrame, *groups: str, link_prefix: str = LINK_PREFIX
) -> DataFrame:
    """Return the `archive_link`, `host`, `page` and `epoch` of valid seeds, deduplicated within `groups`."""
    return (
        filter_valid_seeds(seeds, link_prefix)
        .select(*groups, "archive_link", "host", "page", "epoch")
        .distinct()
    )


def build_category_requests(
    seeds: DataFrame, link_prefix: str = LINK_PREFIX
) -> DataFrame:
    """Build the requests for each `category`; blank categories default to `unknown`."""
    return build_requests(
        seeds.withColumn("category", normalize_label("category", "unknown")),
        "category",
        link_prefix=link_prefix,
    )


def with_window(requests: DataFrame, period: str = "day") -> DataFrame:
    """Add the window bounds around each `epoch` as 14-digit timestamps, such as `day_start` and `day_end`."""
    radius = period_to_seconds(period)
    name = period.lower()
    return requests.withColumns(
        {
            f"{name}_start": times.epoch_to_time(F.col("epoch") - radius),
            f"{name}_end": times.epoch_to_time(F.col("epoch") + radius),
        }
    )
