"""Extract text, links and embeds from stored pages.

Old pages are rarely well formed, so these functions use regular expressions instead of an HTML parser.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# An unterminated link matches without capturing. Otherwise the regex would rescan to the end from every `=` in it.
_HYPERLINK_PATTERN = r"""(?is)href=["']?(?=https?://)(?:([^"'\s>]++)["'\s>]|.+)"""
_EMBED_PATTERN = r"""(?is)src=["']?(?=[^"'\s>])(?:([^"'\s>]++)["'\s>]|.+)"""

# Splits the whole page into segments. Group 1 is the text before an `href` or `src` link, and group 2 is the link,
# which is empty in the last segment.
_LINK_SEGMENT_PATTERN = (
    r"""(?is)(.*?(?:href|src)=["']?+(?=[^"'\s>])(?:[^"'\s>]++\z)?+|.+)([^"'\s>]*+)"""
)

_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#(?:0*([0-9]+)|[xX]0*([0-9a-fA-F]+));?")
_LATIN_1 = "ISO-8859-1"


def is_markup(content: Column) -> Column:
    return F.substring(content, 1, 1) == F.lit(b"<")


def decode_utf8(content: Column) -> Column:
    """Decode `content` as UTF-8, replacing invalid bytes."""
    return F.make_valid_utf8(content.cast("string"))


def _extract_terminated_links(content: Column, pattern: str) -> Column:
    return F.array_distinct(
        F.array_remove(
            F.regexp_extract_all(decode_utf8(content), F.lit(pattern), 1), ""
        )
    )


def extract_hyperlinks(content: Column) -> Column:
    """Return the distinct absolute HTTP(S) URLs that follow an `href=`."""
    return _extract_terminated_links(content, _HYPERLINK_PATTERN)


def extract_embeds(content: Column) -> Column:
    """Return the distinct links, absolute or relative, that follow a `src=`."""
    return _extract_terminated_links(content, _EMBED_PATTERN)


def decode_latin1(content: Column) -> Column:
    """Decode `content` as Latin-1 (one character per byte), so edits preserve the encoding of the remaining text."""
    return F.decode(content.cast("binary"), _LATIN_1)


def extract_links(content: Column) -> Column:
    """Return every link that follows an `href=` or `src=`, in document order and decoded as Latin-1."""
    return F.array_remove(
        F.regexp_extract_all(decode_latin1(content), F.lit(_LINK_SEGMENT_PATTERN), 2),
        "",
    )


def decode_link(link: Column) -> Column:
    """Reinterpret a link returned by `extract_links` as UTF-8."""
    return decode_utf8(F.encode(link, _LATIN_1))


def replace_links(content: Column, replacements: Column) -> Column:
    """Replace the links in `content` with `replacements`, matched by position in the `extract_links` result."""
    text_segments = F.regexp_extract_all(
        decode_latin1(content), F.lit(_LINK_SEGMENT_PATTERN), 1
    )
    rewritten_segments = F.zip_with(
        text_segments, replacements, lambda prefix, link: F.concat_ws("", prefix, link)
    )
    return F.encode(F.array_join(rewritten_segments, ""), _LATIN_1)


def words(content: Column) -> Column:
    """Strip tags and return the lowercase words in order. Content that is not valid UTF-8 is decoded as Latin-1."""
    visible_text = F.lower(
        F.regexp_replace(_decode_with_fallback(content), "<[^<>]*+>", " ")
    )
    return F.regexp_extract_all(visible_text, F.lit(r"[\p{L}\p{N}\x{FFFD}]+"), 0)


def html_to_text(content: Column) -> Column:
    """Replace each tag, terminated or not, with a space and decode character references according to HTML5."""

    @F.arrow_udf("string")
    def unescape_html(texts: pa.Array) -> pa.Array:
        decoded = (
            text
            and html.unescape(
                _NUMERIC_REFERENCE_PATTERN.sub(_sanitize_numeric_reference, text)
            )
            for text in texts.to_pylist()
        )
        return pa.array(decoded, pa.string())

    return unescape_html(
        F.regexp_replace(_decode_with_fallback(content), "<[^>]*+>?", " ")
    )


def tokenize_for_search(text: Column) -> Column:
    """Split `text` into lowercase tokens of letters and decimal digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def _decode_with_fallback(content: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(content.cast("string")), decode_latin1(content)
    )


def _sanitize_numeric_reference(reference: re.Match) -> str:
    """Work around `html.unescape`, which fails on very long numbers and drops control characters that HTML5 keeps."""
    code_point = int(reference[1][:8]) if reference[1] else int(reference[2][:8], 16)
    return f"&#{code_point};" if html.unescape(f"&#{code_point};") else chr(code_point)
