"""Digests in the spellings that capture indexes and WARC headers use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagekeep.functions.text import ColumnOrName

# The digits that `conv` writes in base 32, and those of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha256(content: ColumnOrName) -> Column:
    return F.sha2(content, 256)


def base32(sha1_column: str) -> Column:
    """A hexadecimal SHA-1 in upper-case base 32. Ten hex digits are 40 bits, which make eight base 32 digits."""
    pieces = " || ".join(
        f"lpad(conv(substr({sha1_column}, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    return F.translate(F.expr(pieces), _CONV_DIGITS, _BASE32_DIGITS)


def warc_digest(sha1_column: str) -> Column:
    """A hexadecimal SHA-1 as the value of a WARC digest header."""
    return F.concat(F.lit("sha1:"), base32(sha1_column))
