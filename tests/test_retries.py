"""Test download retries against an archive with simulated failures."""

import json
from functools import partial

import pytest

from pagekeep.operators.attempts import (
    collect_failures_by_address,
    build_attempt_log,
    with_retry_outcome,
)
from pagekeep.plans.download import DownloadFolder
from pagekeep.plans.retries import download_retrying
from pagekeep.sources.manifests import list_csv_files, read_seeds
from tests import plain
from tests.support import to_multiset, create_df, to_local_path

CAPTURE_TIME = "20010203040506"


def make_archive_link(url: str) -> str:
    return f"{plain.LINK_PREFIX}{CAPTURE_TIME}/{url}"


def capture(url: str) -> str:
    return f"{plain.LINK_PREFIX}{CAPTURE_TIME}id_/{url}"


def test_request_succeeds_on_first_attempt_without_fault(spark):
    cases = {
        "no fault": ([], (1, "answered", None)),
        "never reached": ([(0, 500), (2, 503), (3, 503)], (1, "answered", None)),
        "a gap": ([(1, 429), (3, 503)], (2, "answered", 429)),
        "repeats": (
            [(1, 503), (1, 503), (2, 403), (2, None), (2, 429)],
            (3, "answered", 429),
        ),
        "broken at last": (
            [(3, None), (2, 503), (1, 500), (4, 404)],
            (3, "given_up", None),
        ),
    }
    faults = create_df(
        spark,
        "remote_faults",
        [
            (name, *fault)
            for name, (case_faults, _) in cases.items()
            for fault in case_faults
        ],
    )
    attempts = with_retry_outcome(
        create_df(spark, "address string", zip(cases)),
        collect_failures_by_address(faults, 3),
        3,
    )
    assert to_multiset(attempts.drop("refusals")) == to_multiset(
        [(name, *expected) for name, (_, expected) in cases.items()]
    )
    attempt_log = (
        build_attempt_log(attempts).filter("address = 'repeats'").drop("address")
    )
    assert to_multiset(attempt_log) == to_multiset(
        [(1, False, 503), (2, False, 429), (3, True, None)]
    )
    with pytest.raises(ValueError, match="at least once"):
        collect_failures_by_address(faults, 0)


def test_failed_downloads_are_excluded_from_manifest_until_rerun(spark, tmp_path):
    rows = [
        ("up/a", "a1"),
        ("up/a", "a1"),
        ("up/a", "a2"),
        ("up/b", "b"),
        ("up/c", None),
        ("down/d", "d"),
    ]
    index = create_df(
        spark,
        "captures",
        [
            {"url_origin": url, "capture_time": CAPTURE_TIME, "file_path": path}
            for url, path in rows
        ],
    )
    payloads = create_df(
        spark, "payloads", [("a1", b"1"), ("a2", b"22"), ("b", b"333"), ("d", b"4444")]
    )
    fault_rows = [
        (address, attempt, 503)
        for address in (make_archive_link("down"), capture("up/b"))
        for attempt in (1, 2)
    ]
    faults = create_df(
        spark, "remote_faults", [*fault_rows, (make_archive_link("up"), 1, 429)]
    )
    seeds = create_df(
        spark,
        "archive_link string",
        zip(
            [
                make_archive_link("up"),
                make_archive_link("up"),
                make_archive_link("down"),
                "no link",
            ]
        ),
    )
    folder = DownloadFolder(spark, tmp_path)
    archive_kwargs = {
        "captures": index,
        "payloads": payloads,
        "faults": faults,
        "link_prefix": plain.LINK_PREFIX,
    }
    run_download = partial(download_retrying, folder=folder, **archive_kwargs)

    assert to_multiset(run_download(seeds, max_tries=2)) == to_multiset(
        [
            ("listing", make_archive_link("up"), 2, "answered", 429, None),
            ("listing", make_archive_link("down"), 2, "given_up", 503, None),
            ("capture", capture("up/a"), 1, "answered", None, 3),
            ("capture", capture("up/b"), 2, "given_up", 503, None),
            ("capture", capture("up/c"), 1, "answered", None, 0),
        ]
    )
    (part,) = folder.parts()
    assert to_multiset(folder.manifest(), "url_origin") == {("up/a",): 2, ("up/c",): 1}
    assert to_multiset(folder.payloads(), "content") == to_multiset([(b"1",), (b"22",)])
    assert to_multiset(folder.read("tries"), "try_no", "answered") == {
        (1, True): 2,
        (1, False): 3,
        (2, True): 1,
        (2, False): 2,
    }
    assert to_multiset(folder.read("rejected_links")) == to_multiset(
        [("no link", "bad_url")]
    )
    assert json.loads((to_local_path(part) / "summary.json").read_text()) == {
        "tries": 8,
        "answered": 3,
        "given_up": 2,
    }

    rerun_result = run_download(
        read_seeds(list_csv_files(spark, f"{part}/given_up")), max_tries=3
    ).filter("kind = 'capture'")
    assert to_multiset(rerun_result, "address", "tries", "bytes_saved") == to_multiset(
        [(capture("up/b"), 3, 3), (capture("down/d"), 1, 4)]
    )
    assert to_multiset(folder.manifest(), "url_origin", "file_path") == to_multiset(
        set(rows)
    )
