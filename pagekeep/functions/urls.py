"""Parse, normalize and resolve URLs supplied by crawlers and curators.

A URL's *host* is lowercased and excludes the scheme, one leading `www.` and port 80. Its *page key* is the host, a
slash, and the path with its query string. A URL is *under* another URL if the other's page key is a prefix of its own.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagekeep.functions.text import ColumnOrName, null_if_empty

_SCHEME_PATTERN = r"^(?i:https?://)?+"
_HOST_PATTERN = (
    _SCHEME_PATTERN + r"(?i:www\.)?+([^/?#:]*+(?::(?!80(?:[/?#]|\z))[^/?#:]*+)*+)"
)
_PATH_PATTERN = _SCHEME_PATTERN + r"[^/?#]*+/?([^#]*)"
_DEFAULT_PORT_PATTERN = r"(http://[^/:?#]+):80(?=[/?#]|\z)"


def extract_host(url: ColumnOrName) -> Column:
    """Return the normalized host of `url`, or null if it has none."""
    return null_if_empty(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)))


def extract_path(url: ColumnOrName) -> Column:
    """Return the path and query string of `url`, without the leading slash or the fragment."""
    return F.regexp_extract(url, _PATH_PATTERN, 1)


def url_to_page_key(url: ColumnOrName, host: ColumnOrName | None = None) -> Column:
    """Return the page key of `url`, or null if it has no host. Pass `host` if it has already been extracted."""
    return F.concat(
        extract_host(url) if host is None else host, F.lit("/"), extract_path(url)
    )


def strip_default_port(url: ColumnOrName) -> Column:
    """Remove port 80 from every `http://` address in `url`, including one nested in an archive link."""
    return F.regexp_replace(url, _DEFAULT_PORT_PATTERN, "$1")


def strip_literal_port(url: ColumnOrName) -> Column:
    """Remove every literal `:80`, as legacy tools do. Note that this turns `host:8080` into `host80`."""
    return F.replace(url, F.lit(":80"), F.lit(""))


def escape_for_header(url: ColumnOrName) -> Column:
    """Percent-encode CR and LF, which would otherwise terminate a WARC or HTTP header early."""
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def to_absolute_url(link: Column, base_page: Column) -> Column:
    """Resolve `link` against `http://` + `base_page` (RFC 3986, 5.2.2). Return null for non-HTTP(S) links.

    Dot segments are preserved; call `remove_dot_segments` to complete the resolution.
    """

    def prepend_base(base_pattern: str) -> Column:
        return F.concat(
            F.lit("http://"), F.regexp_extract(base_page, base_pattern, 0), link
        )

    return (
        F.when(link.rlike("^(?i:https?://)"), link)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), prepend_base("^[^/]*"))
        .when(link.startswith("?"), prepend_base("^[^?]*"))
        .when(link.startswith("#"), prepend_base("(?s).*"))
        .otherwise(prepend_base("^[^?]*/"))
    )


def remove_dot_segments(url: Column) -> Column:
    """Resolve the `.` and `..` segments in the path of an absolute `url` (RFC 3986, 5.2.4)."""
    origin, path, suffix = (
        F.regexp_extract(url, r"(?s)^([^/]*//[^/?#]*)/?([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    # A trailing dot segment refers to a directory, so append a slash that remains after the segment is removed.
    segments = F.split(F.regexp_replace(path, r"(?:^|/)\.\.?\z", "$0/"), "/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    resolved_segments = F.aggregate(
        segments, F.expr("CAST(array() AS array<string>)"), apply_segment
    )
    return F.when(
        url.contains("/."),
        F.concat(origin, F.lit("/"), F.array_join(resolved_segments, "/"), suffix),
    ).otherwise(url)


def resolve_link(link: Column, base_page: Column) -> Column:
    """Apply `to_absolute_url`, then `remove_dot_segments`. A link without a path leaves the base path unchanged."""
    wrapped_url = F.array(to_absolute_url(link, base_page))
    return F.transform(
        wrapped_url,
        lambda url: F.when(link.rlike("^[?#]"), url).otherwise(
            remove_dot_segments(url)
        ),
    )[0]
