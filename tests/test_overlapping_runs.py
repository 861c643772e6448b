"""Test concurrent jobs publishing to the same output folder."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from pagekeep.plans.download import DownloadFolder, download
from pagekeep.queries.downloads import concurrent_downloads
from pagekeep.sources.outputs import ConflictError, VersionedOutput
from pagekeep.sources.storage import SparkFolder
from tests import plain
from tests.support import to_multiset, create_df, to_local_path

CAPTURE_TIME = "20010203040506"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that downloads sites by single-letter name. Each site has one capture and one file."""
    rows = [
        {"url_origin": site, "capture_time": CAPTURE_TIME, "file_path": site}
        for site in "abcd"
    ]
    payloads = create_df(spark, "payloads", [(site, site.encode()) for site in "abcd"])

    def download_sites(sites: str, **options) -> str:
        seeds = create_df(
            spark,
            "archive_link string",
            [(f"{plain.LINK_PREFIX}{CAPTURE_TIME}/{site}",) for site in sites],
        )
        args = (
            seeds,
            create_df(spark, "captures", rows),
            DownloadFolder(spark, tmp_path),
        )
        added = download(
            *args, payloads=payloads, link_prefix=plain.LINK_PREFIX, **options
        )
        return "".join(sorted(row.url_origin for row in added.collect()))

    return download_sites


def test_create_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    barrier = Barrier(6)

    def try_create_files(job_id: int) -> list[int]:
        folder = SparkFolder(spark, tmp_path)
        created_ids = []
        for file_id in range(20):
            barrier.wait()
            created_ids += [file_id] * folder.create_once(str(file_id), f"job {job_id}")
        return created_ids

    with ThreadPoolExecutor(6) as pool:
        created_files = [
            (str(file_id), f"job {job_id}")
            for job_id, created_ids in enumerate(pool.map(try_create_files, range(6)))
            for file_id in created_ids
        ]
    assert sorted(created_files) == sorted(
        (file.name, file.read_text()) for file in tmp_path.iterdir()
    )


def test_concurrent_stateless_writers_all_commit(spark, tmp_path):
    def publish(job_id: int) -> str:
        with VersionedOutput(spark, tmp_path).publish() as part:
            return part

    with ThreadPoolExecutor(6) as pool:
        assert sorted(pool.map(publish, range(24))) == sorted(
            VersionedOutput(spark, tmp_path).parts()
        )


def test_part_is_published_when_job_crashes_right_after_commit(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(
        InterruptedError
    ), VersionedOutput(spark, tmp_path).publish() as part:
        patched.setattr(SparkFolder, "touch", simulate_crash)
        to_local_path(part).mkdir()
    with VersionedOutput(spark, tmp_path).publish() as second_part:
        assert to_local_path(part).exists()
    assert VersionedOutput(spark, tmp_path).parts() == [part, second_part]


def test_run_adds_only_missing_rows_after_two_commit_conflicts(
    spark, run, tmp_path, monkeypatch
):
    folder = DownloadFolder(spark, tmp_path)
    original_commit = VersionedOutput.commit
    conflicting_sites = ["b", "a"]

    def commit_after_concurrent_run(output, part, **options) -> bool:
        if "slow-" in part and conflicting_sites:
            run(conflicting_sites.pop())
        return original_commit(output, part, **options)

    monkeypatch.setattr(VersionedOutput, "commit", commit_after_concurrent_run)
    assert run("abc", label="slow") == "c"
    assert (
        to_multiset(folder.manifest(), "url_origin")
        == to_multiset(folder.payloads(), "file_path")
        == to_multiset("abc")
    )
    assert to_multiset(folder.read("noted_meanwhile"), "url_origin") == to_multiset(
        "ab"
    )
    assert sorted(tmp_path.glob("[!_]*")) == sorted(map(to_local_path, folder.parts()))


def test_uncommitted_draft_does_not_block_other_runs(spark, run, tmp_path):
    folder = DownloadFolder(spark, tmp_path)
    with folder.draft() as draft_path:
        create_df(spark, "captures", [("a", CAPTURE_TIME)]).write.parquet(
            f"{draft_path}/rows"
        )
        assert run("ab") == "ab"
        assert to_multiset(folder.manifest(), "url_origin") == to_multiset("ab")


def test_run_raises_conflict_if_skipped_rows_were_reset(spark, run, tmp_path):
    run("a")
    initial_state = DownloadFolder(spark, tmp_path).state()
    run("d", reset=True)
    with pytest.raises(ConflictError, match="reset"):
        run("ab", state=initial_state)
    assert run("abd") == "ab"
