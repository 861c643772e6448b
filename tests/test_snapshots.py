"""Test that snapshots select the nearest stored capture, using join_nearest only for requests between two captures."""

from pagekeep.operators.seeds import LINK_PREFIX, build_requests
from pagekeep.operators.timeline import join_nearest
from pagekeep.reports import planning
from tests.support import to_multiset, create_df

CAPTURES_SCHEMA = (
    "url_origin string, capture_time string, response string, file_path string"
)


def run_snapshots(spark, request_days: list[int], captures: list[tuple]):
    links = [(f"{LINK_PREFIX}200101{day:02}000000/h/",) for day in request_days]
    requests = build_requests(
        create_df(spark, "archive_link string", [*links, *links, (None,)])
    )
    rows = [
        (url, day and f"200101{day:02}000000", "200", path)
        for url, day, path in captures
    ]
    payloads = create_df(
        spark, "payloads", [(path, b"") for *_, path in captures if path != "lost"]
    )
    return planning.build_site_snapshots(
        requests, create_df(spark, CAPTURES_SCHEMA, rows), payloads
    ).selectExpr(
        f"int(substring(archive_link, {len(LINK_PREFIX) + 7}, 2))",
        "page",
        "file_path",
        "offset_seconds div 86400",
    )


def test_join_nearest_is_used_only_for_requests_between_captures(spark, monkeypatch):
    join_input_counts = []

    def spy_join_nearest(probes, candidates, key, value):
        join_input_counts.append((probes.count(), candidates.count()))
        return join_nearest(probes, candidates, key, value)

    monkeypatch.setattr(planning, "join_nearest", spy_join_nearest)
    captures = [
        ("h/once", 11, "a"),
        ("h/late", 12, "b"),
        ("h/late", 13, "c"),
        ("h/both", 8, "d"),
        ("h/both", 11, "e"),
    ]
    expected = [(10, "h/once", "a", 1), (10, "h/late", "b", 2), (10, "h/both", "e", 1)]
    assert to_multiset(run_snapshots(spark, [10], captures)) == to_multiset(expected)
    assert join_input_counts == [(1, 2)]


def test_snapshots_handle_ties_gaps_and_invalid_rows(spark):
    tied = [("h/a", 8, "a2"), ("h/a", 8, "a1"), ("h/a", 12, "a4"), ("h/a", 12, "a3")]
    far_apart = [("h/b", 2, "b1"), ("h/b", 18, "b2")]
    invalid = [
        ("h/a", 10, "lost"),
        ("h/a", 10, None),
        ("h/a", None, "c"),
        (None, 10, "d"),
    ]
    assert to_multiset(
        run_snapshots(spark, [1, 10, 19, 26], tied * 2 + far_apart + invalid)
    ) == to_multiset(
        [
            (1, "h/a", "a1", 7),
            (1, "h/b", "b1", 1),
            (10, "h/a", "a1", -2),
            (19, "h/a", "a3", -7),
            (19, "h/b", "b2", -1),
        ]
    )
