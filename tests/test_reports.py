"""Test reports that cannot be expressed in SQL against brute-force results or their error bounds."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pagekeep.queries import captures
from pagekeep.queries.downloads import reduce_request_list
from pagekeep.reports import estimates
from pagekeep.sources.tables import load
from tests import plain
from tests.support import to_multiset, collect_dicts


def resolve_link(base_page: str, link: str):
    """Resolve a link following RFC 3986 section 5.2 and return the page key of the resulting URL."""
    uri_pattern = (
        r"(?s)(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?"
    )
    scheme, authority, path, query = re.match(uri_pattern, link).groups()
    _, base_authority, base_path, base_query = re.match(
        uri_pattern, "http://" + base_page
    ).groups()
    if scheme is None and authority is None:
        if not path:
            return plain.page(
                f"http://{base_authority}{base_path}{query or base_query or ''}"
            )
        authority = base_authority
        path = (
            path if path.startswith("/") else base_path.rpartition("/")[0] + "/" + path
        )
    if authority is None or (scheme or "http").lower() not in ("http", "https"):
        return None
    while dot_segment := re.search(r"/(\.\.?)(/|\Z)", path):
        prefix = path[: dot_segment.start()]
        path = (
            (prefix if dot_segment[1] == "." else prefix.rpartition("/")[0])
            + "/"
            + path[dot_segment.end() :]
        )
    return plain.page(f"http://{authority}{path}{query or ''}")


def test_missing_embeds(spark, tables):
    contents = tables.contents()
    stored_captures = [
        row
        for row in plain.filter_valid_captures(tables.rows("manifests"), "200")
        if row["file_path"] in contents
    ]
    expected = set()
    for row in stored_captures:
        text = contents[row["file_path"]].decode(errors="replace")
        for link in re.findall(r"""(?ai)src=["']?([^"'\s>]+)["'\s>]""", text):
            embed = resolve_link(row["page"], link)
            min_gap_seconds = min(
                (
                    abs(capture["epoch"] - row["epoch"])
                    for capture in stored_captures
                    if capture["page"] == embed
                ),
                default=None,
            )
            if embed and (min_gap_seconds is None or min_gap_seconds > plain.DAY):
                expected.add((row["page"], row["capture_time"], embed, min_gap_seconds))
    assert to_multiset(captures.missing_embeds(spark, tables.path)) == to_multiset(
        expected
    )


def test_host_rank_matches_linear_system_solution(spark, tables):
    contents = tables.contents()
    rows = plain.filter_valid_captures(tables.rows("captures"))
    edges = {
        (row["host"], plain.extract_host(url.decode(errors="replace")))
        for row in rows
        if row["status"] == "200"
        for url in re.findall(
            rb"""(?i)href=["']?(https?://[^"'\s>]*)["'\s>]""",
            contents.get(row["file_path"], b""),
        )
    }
    edges = {
        (source, target) for source, target in edges if target not in (None, source)
    }
    hosts = sorted({row["host"] for row in rows} | {target for _, target in edges})
    adjacency = np.array(
        [[(source, target) in edges for source in hosts] for target in hosts], float
    )
    transitions = np.where(adjacency.any(axis=0), adjacency, 1)
    teleport = np.full(len(hosts), 0.15 / len(hosts))
    expected_ranks = np.linalg.solve(
        np.eye(len(hosts)) - 0.85 * transitions / transitions.sum(axis=0), teleport
    )

    ranked = sorted(
        tuple(row) for row in captures.host_rank(spark, tables.path).collect()
    )
    assert [row[:3] for row in ranked] == list(
        zip(hosts, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert [row[3] for row in ranked] == pytest.approx(expected_ranks, rel=0.001)
    assert sum(row[3] for row in ranked) == pytest.approx(1)


def test_reduced_request_list_preserves_coverage_without_redundant_links(spark, tables):
    rows = plain.filter_valid_captures(tables.rows("captures"))
    captures_by_link = {
        link: {
            (row["url_origin"], row["epoch"])
            for row in rows
            if row["page"].startswith(page)
            and abs(row["epoch"] - epoch) <= 7 * plain.DAY
        }
        for link, (page, epoch) in plain.parse_requests(
            tables.rows("curated_urls")
        ).items()
    }
    result = collect_dicts(reduce_request_list(spark, tables.path))
    assert to_multiset(result, "archive_link", "captures") == to_multiset(
        [(link, len(matches)) for link, matches in captures_by_link.items()]
    )

    retained_sets = [
        captures_by_link[row["archive_link"]] for row in result if row["kept"]
    ]
    fetch_counts = Counter(capture for matches in retained_sets for capture in matches)
    assert set(fetch_counts) == set().union(*captures_by_link.values())
    assert all(
        any(fetch_counts[capture] == 1 for capture in matches)
        for matches in retained_sets
    )


def test_growth_estimates_are_within_tolerance(spark, tables):
    def expected_distinct_count(column, start_year, end_year):
        values = {
            row[column]
            for row in rows
            if start_year <= int(row["capture_time"][:4]) <= end_year
        } - {None}
        return pytest.approx(len(values), rel=0.05, abs=2)

    rows = plain.filter_valid_captures(tables.rows("captures"))
    growth = collect_dicts(captures.approx_archive_growth(spark, tables.path))
    counts_by_year = Counter(int(row["capture_time"][:4]) for row in rows)
    assert {row["capture_year"]: row["index_rows"] for row in growth} == counts_by_year
    for row in growth:
        year = row["capture_year"]
        assert (row["pages"], row["digests"]) == (
            expected_distinct_count("page", year, year),
            expected_distinct_count("digest", year, year),
        )
        assert (row["pages_so_far"], row["digests_so_far"]) == (
            expected_distinct_count("page", 1, year),
            expected_distinct_count("digest", 1, year),
        )

    sketches = estimates.build_yearly_sketches(load(spark, tables.path, "captures"))
    assert estimates.estimate_year_range(
        sketches, 2001, 2002
    ).first().pages == expected_distinct_count("page", 2001, 2002)


def test_size_quantiles_are_within_rank_error_bound(spark, tables):
    sizes_by_type = defaultdict(list)
    for row in tables.rows("captures"):
        if row["byte_count"] is not None and row["byte_count"] >= 0:
            sizes_by_type[
                plain.strip((row["mimetype"] or "").partition(";")[0]).lower() or "unk"
            ].append(row["byte_count"])
    result = collect_dicts(captures.approx_size_quantiles(spark, tables.path))
    expected = [
        (media_type, len(sizes), max(sizes))
        for media_type, sizes in sizes_by_type.items()
    ]
    assert to_multiset(result, "media_type", "row_count", "max_bytes") == to_multiset(
        expected
    )
    for row in result:
        sizes = sorted(sizes_by_type[row["media_type"]])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = [rank for rank, size in enumerate(sizes, 1) if size == row[column]]
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= 0.005 * len(sizes) + 1
            )
