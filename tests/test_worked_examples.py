"""Test reports on small datasets covering ties and boundary values, against hand-computed results."""

from datetime import UTC, datetime

import pytest

from pagekeep.queries import captures, downloads, manifests
from tests import plain
from tests.support import Tables, to_multiset

EARLY, LATE = (datetime(2025, 3, day, tzinfo=UTC) for day in (1, 2))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **rows_by_table: to_multiset(
        query(spark, Tables.write(tmp_path, rows_by_table).path)
    )


def pad_timestamp(prefix: str) -> str:
    """Pad a timestamp prefix to the start of its period, e.g. `2001` becomes `20010101000000`."""
    return prefix + "00000101000000"[len(prefix) :]


def make_capture_row(
    url: str, timestamp: str, response: str | None = "200", **extra_fields
) -> dict:
    return {
        "url_origin": url,
        "capture_time": pad_timestamp(timestamp),
        "response": response,
        **extra_fields,
    }


def make_link_row(collection_id: int, timestamp: str, url: str, **extra_fields) -> dict:
    return {
        "collection_id": collection_id,
        "archive_link": f"{plain.LINK_PREFIX}{pad_timestamp(timestamp)}/{url}",
        **extra_fields,
    }


def test_vanished_pages(run):
    rows = [
        make_capture_row("a/gone", "20010101120000"),
        make_capture_row("www.a/gone", "20010103115959"),
        make_capture_row("a/gone", "20010102", "404"),
    ]
    rows += [
        make_capture_row("a/gone", timestamp, "404")
        for timestamp in ("20010103115959", "2003", "2002", "2002")
    ]
    rows += [
        make_capture_row("a/back", "2001"),
        make_capture_row("a/back", "2002", "404"),
        make_capture_row("a/back", "2003"),
    ]
    rows += [
        make_capture_row("a/tie", "2001"),
        make_capture_row("a/tie", "2001", "404"),
        make_capture_row("a/tie", "2002", "500"),
    ]
    rows += [make_capture_row("a/never", "2001", "404")]
    expected = [
        ("a/gone", "20010101120000", "20010103115959", pad_timestamp("2002"), 2, 1)
    ]
    assert run(captures.vanished_pages, captures=rows) == to_multiset(expected)


def test_crawl_visits(run):
    rows = [
        make_capture_row("a/1", "20010101"),
        make_capture_row("a/1", "20010101", "404"),
        make_capture_row("www.a/1", "20010101"),
    ]
    rows += [
        make_capture_row("a/2", "20010102"),
        make_capture_row("a/2", "20010103000001"),
        make_capture_row("b/", "20010102"),
    ]
    assert run(captures.crawl_visits, captures=rows) == to_multiset(
        [
            ("a", pad_timestamp("20010101"), pad_timestamp("20010102"), 86_400, 3, 2),
            ("a", "20010103000001", "20010103000001", 0, 1, 1),
            ("b", pad_timestamp("20010102"), pad_timestamp("20010102"), 0, 1, 1),
        ]
    )


def test_capture_calendar(run):
    rows = [
        make_capture_row("a/", "20010131235959"),
        make_capture_row("a/", "20010131235959", "404"),
        make_capture_row("www.a/", "200102", "301"),
    ]
    rows += [
        make_capture_row("b/", "2002"),
        make_capture_row("b/", "2002"),
        make_capture_row("b/", "200213"),
    ]
    expected = [
        ("2001-01", 1, 1, 1, 1, 1),
        ("2001-02", 1, 0, 0, 1, 1),
        ("2001", 2, 1, 1, 1, 1),
    ]
    expected += [
        ("2002-01", 1, 1, 0, 1, 1),
        ("2002", 1, 1, 0, 1, 1),
        ("all", 3, 2, 1, 2, 2),
    ]
    assert run(captures.capture_calendar, captures=rows) == to_multiset(expected)


def test_yearly_site_changes(run):
    history = [
        ("same", "1999", "X"),
        ("same", "199906", "A"),
        ("same", "2002", "A"),
        ("same", "2002", "B"),
    ]
    history += [
        ("edited", "1999", "A"),
        ("edited", "2002", "B"),
        ("old", "1999", "A"),
        ("old", "2002", None),
    ]
    history += [("new", "2002", "A"), ("old", "2003", "A")]
    rows = [
        make_capture_row(f"a/{path}", timestamp, digest=digest)
        for path, timestamp, digest in history
    ]
    rows += [
        make_capture_row("a/same", "2000", "404", digest="E"),
        make_capture_row("b/", "2002", digest="A"),
    ]
    expected = [("a", 2002, 1999, 1, 1, 1, 1), ("a", 2003, 2002, 1, 3, 0, 0)]
    assert run(captures.yearly_site_changes, captures=rows) == to_multiset(expected)


def test_mirror_hosts(run):
    """Digest `S` appears on eleven hosts and is excluded; `T` appears on ten and is included."""
    digests_by_host = {
        "a": "ST12",
        "b": "ST12abcdefg",
        "c": "ST12hijklmno",
        "d": "S12",
    } | dict.fromkeys("efghijk", "ST")
    rows = [
        make_capture_row(f"{host}/", "2001", digest=digest)
        for host, digests in digests_by_host.items()
        for digest in digests
    ]
    assert run(captures.mirror_hosts, captures=rows * 2) == to_multiset(
        [("a", "b", 3, 0.3)]
    )


def test_retry_queue(run):
    def make_attempt_row(url, response, manifest_id=1, fetched_at=None, file_path=None):
        return make_capture_row(
            url,
            "2001",
            response,
            manifest_id=manifest_id,
            fetched_at=fetched_at,
            file_path=file_path,
        )

    rows = [
        make_attempt_row("a/down", "503", 1, EARLY),
        make_attempt_row("a/down", "429", 2, LATE),
        make_attempt_row("a/down", None, 2, LATE),
    ]
    rows += [
        make_attempt_row("a/error", "500", file_path="held"),
        make_attempt_row("a/error", "200", file_path="lost"),
    ]
    rows += [
        make_attempt_row("a/gone", "503"),
        make_attempt_row("a/gone", " 404"),
        make_attempt_row("a/got", None, file_path="held"),
    ]
    expected = [
        ("a/down", pad_timestamp("2001"), 2, LATE, "429"),
        ("a/error", pad_timestamp("2001"), 1, None, "500"),
    ]
    assert run(
        manifests.retry_queue, manifests=rows, payloads=[("held", b"")]
    ) == to_multiset(expected)


def test_reconcile_index(run):
    manifest_statuses = {
        "a/differs": ["503", "200"],
        "a/agrees": ["200", "500"],
        "a/blank": [""],
        "www.a/agrees": [None],
    }
    index_statuses = {
        "a/differs": ["404", "301", ""],
        "a/agrees": ["404", "200"],
        "a/blank": ["200"],
        "a/unasked": ["200"],
    }
    tables = {
        name: [
            make_capture_row(url, "2001", status)
            for url, statuses in statuses_by_url.items()
            for status in statuses
        ]
        for name, statuses_by_url in (
            ("manifests", manifest_statuses),
            ("captures", index_statuses),
        )
    }
    assert run(manifests.reconcile_index, **tables) == to_multiset(
        [
            (
                "a/differs",
                pad_timestamp("2001"),
                "status_differs",
                "200,503",
                "301,404",
            ),
            ("www.a/agrees", pad_timestamp("2001"), "withdrawn", "", ""),
        ]
    )


def test_collection_progress(run):
    capture_rows = [
        make_capture_row("a/1", "20010109"),
        make_capture_row("a/2", "20010111"),
        make_capture_row("a/3", "20010111000001"),
        make_capture_row("a/4", "20010117"),
    ]
    manifest_rows = [
        capture_rows[0] | {"collection_id": 1},
        capture_rows[0] | {"collection_id": 2},
        capture_rows[1] | {"collection_id": None},
    ]
    actual = run(
        downloads.collection_progress,
        collections=[(1, "", "", "week "), (2, "", "", "WEEK"), (3, "", "", "day")],
        curated_urls=[
            *(
                make_link_row(collection_id, "20010110", "a")
                for collection_id in (1, 1, 2)
            ),
            make_link_row(2, "2009", "b"),
        ],
        captures=[
            *capture_rows,
            capture_rows[0],
            make_capture_row("a/5", "20010117000001"),
        ],
        manifests=manifest_rows,
    )
    assert actual == to_multiset(
        [(1, 1, 2, 1, 1, 0, 0.5), (2, 2, 4, 1, 1, 2, 0.25), (3, 0, 0, 0, 0, 0, None)]
    )


def test_collection_overlap(run):
    capture_rows = [
        make_capture_row(url, "2001")
        for url in ("a/", "a/club1", "a/club1", "a/club12", "b/", "c/")
    ]
    link_rows = [
        make_link_row(1, "2001", "a"),
        make_link_row(1, "2001", "a/c"),
        make_link_row(2, "20010102", "a/club1"),
        make_link_row(2, "2001", "b"),
    ]
    link_rows += [
        make_link_row(3, "20010102000001", "a"),
        make_link_row(3, "2001", "c"),
    ]
    assert run(
        downloads.collection_overlap, curated_urls=link_rows, captures=capture_rows
    ) == to_multiset([(1, 2, 2, 3, 3, 0.5)])


def test_listed_url_drift(run):
    listed_urls = ["https://WWW.a:80/p#top", "a/P", "b/p", "b/p", "http://", None]
    link_rows = [
        {**make_link_row(1, "2001", "a/p"), "url": url} for url in listed_urls
    ] + [{**make_link_row(1, "200113", "a/p"), "url": "c/"}]
    capture_rows = [
        make_capture_row("b/p", "2001"),
        make_capture_row("www.b/p", "2001"),
        make_capture_row("b/p", "2004"),
        make_capture_row("a/P", "2001", "404"),
    ]
    valid_link = link_rows[0]["archive_link"]
    expected = [
        (1, "a/P", valid_link, "other_path", 0),
        (1, "b/p", valid_link, "other_host", 2),
    ]
    assert run(
        downloads.listed_url_drift, curated_urls=link_rows, captures=capture_rows
    ) == to_multiset(expected)


def test_payload_fixity(run):
    actual_digest = plain.sha1_base32(b"abc")
    index_entries = [
        ("f", actual_digest, 9),
        ("f", "LONGER", -1),
        ("f", "LONGER", 4),
        ("f", "EQUAL", 3),
        ("f", actual_digest.lower(), None),
    ]
    index_entries += [
        ("lost", actual_digest, 3),
        ("lost", None, 3),
        (None, actual_digest, 3),
    ]
    rows = [
        dict(zip(("file_path", "digest", "byte_count"), entry))
        for entry in index_entries
    ]
    assert run(
        manifests.payload_fixity, captures=rows, payloads=[("f", b"abc")]
    ) == to_multiset(
        [
            ("f", "LONGER", "truncated", 4, 3, actual_digest),
            ("f", "EQUAL", "altered", 3, 3, actual_digest),
            ("f", actual_digest.lower(), "altered", None, 3, actual_digest),
            ("lost", actual_digest, "missing", 3, None, None),
        ]
    )
