"""String cleaning and normalization helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Space, tab, LF, VT, FF and CR: the characters that `\s` matches in Spark's regular expressions.
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in `trim` does not remove tabs or line breaks."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def normalize_label(text: ColumnOrName, default: str | None = None) -> Column:
    """Strip and lowercase manually entered `text` for use as a grouping key. Return `default` if null or blank."""
    return F.coalesce(null_if_empty(F.lower(strip_whitespace(text))), F.lit(default))


def map_lookup(mapping: dict[str, str], key: Column, default: str | None) -> Column:
    """Look up `key` in a small `mapping`, which is embedded in the query plan as a single constant."""
    map_col = F.str_to_map(
        F.lit("\n".join(map("\t".join, mapping.items()))), F.lit("\n"), F.lit("\t")
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def sanitize_filename(text: Column) -> Column:
    """Return `text` if it is a portable file name, else a sanitized name with a hash suffix to avoid collisions."""
    is_valid = text.rlike(
        r"^[^._/\\:*?\[\]{}\p{C}\s][^/\\:*?\[\]{}\p{C}\p{Zl}\p{Zp}]*\z"
    )
    slug = F.regexp_replace(F.substring(text, 1, 60), "[^A-Za-z0-9_-]", "-")
    sanitized = F.concat(
        F.lit("x"), slug, F.lit("~"), F.substring(F.sha2(text, 256), 1, 16)
    )
    return F.when(is_valid & (F.octet_length(text) <= 200), text).otherwise(sanitized)
