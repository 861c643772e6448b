"""Parse and format capture times, which are 14-digit `yyyyMMddHHmmss` strings in UTC.

Arithmetic uses whole Unix epoch seconds. No function depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagekeep.functions.text import ColumnOrName, strip_whitespace

DAY = 86_400
WEEK = 7 * DAY

# The first second of year 0001 and the last second of year 9999.
MIN_EPOCH = -62_135_596_800
MAX_EPOCH = 253_402_300_799

_TIME_DIGITS_PATTERN = r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)"
_TIME_FIELDS_PATTERN = rf"^{_TIME_DIGITS_PATTERN}\z"
_UNIX_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parse_timestamp_ntz(time: ColumnOrName) -> Column:
    # One regex pass trims, validates and adds separators; malformed input yields empty fields and casts to null.
    # Casting is much faster than parsing with a datetime pattern.
    formatted = F.regexp_replace(
        time,
        rf"(?s)^(?:\s*+(?!0000){_TIME_DIGITS_PATTERN}\s*+\z|.*)",
        "$1-$2-$3 $4:$5:$6",
    )
    return formatted.try_cast("timestamp_ntz")


def time_to_epoch(time: ColumnOrName) -> Column:
    """Convert `time` to epoch seconds, or null if it is invalid. Surrounding whitespace is ignored."""
    return (_parse_timestamp_ntz(time) - F.expr(_UNIX_EPOCH_SQL)).cast("bigint")


def time_to_timestamp(time: ColumnOrName) -> Column:
    return F.timestamp_seconds(time_to_epoch(time))


def epoch_to_time(epoch: Column) -> Column:
    """Format `epoch` as a 14-digit capture time, or return null outside the years 0001 to 9999."""
    text = (F.expr(_UNIX_EPOCH_SQL) + F.expr("INTERVAL 1 SECOND") * epoch).cast(
        "string"
    )
    for separator in "- :":
        text = F.replace(text, F.lit(separator))
    return F.when(epoch.between(MIN_EPOCH, MAX_EPOCH), text)


def extract_year(valid_time: ColumnOrName) -> Column:
    return F.substring(valid_time, 1, 4).try_cast("int")


def format_iso(valid_time: ColumnOrName) -> Column:
    """Format a capture time as ISO 8601, e.g. `20010203040506` as `2001-02-03T04:05:06Z`."""
    return F.regexp_replace(valid_time, _TIME_FIELDS_PATTERN, "$1-$2-$3T$4:$5:$6Z")


def format_readable(valid_time: ColumnOrName) -> Column:
    """Format a capture time for display, e.g. `20010203040506` as `2001-02-03 04:05:06`."""
    return F.regexp_replace(valid_time, _TIME_FIELDS_PATTERN, "$1-$2-$3 $4:$5:$6")


def valid_time_or_null(time: ColumnOrName) -> Column:
    """Return the trimmed `time` if it is valid, otherwise null."""
    return F.when(F.isnotnull(_parse_timestamp_ntz(time)), strip_whitespace(time))


def time_from_iso(text: ColumnOrName) -> Column:
    """Convert the output of `format_iso` back to a capture time. Return null for any other input."""
    iso = F.regexp_extract(text, r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z", 0)
    return valid_time_or_null(F.translate(iso, "-T:Z", ""))


def time_from_parts(*parts: ColumnOrName) -> Column:
    """Build a capture time from six integers, year to second. Out-of-range fields give null and never roll over."""
    return valid_time_or_null(F.format_string("%04d%02d%02d%02d%02d%02d", *parts))


def time_validation_error(time: ColumnOrName) -> Column:
    """Return the error code for `time` (`missing`, `bad_form` or `no_such_time`), or null if it is valid."""
    trimmed = strip_whitespace(time)
    return (
        F.when(trimmed.isNull() | (trimmed == ""), "missing")
        .when(~trimmed.rlike(_TIME_FIELDS_PATTERN), "bad_form")
        .when(F.isnull(_parse_timestamp_ntz(time)), "no_such_time")
    )
