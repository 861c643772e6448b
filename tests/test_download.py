import csv
import json
import re
from dataclasses import replace
from functools import partial
from urllib.parse import parse_qsl, unquote

import pytest

from pagekeep.cli import main
from pagekeep.plans.collection_runs import run_all
from pagekeep.plans.convert import download_and_convert
from pagekeep.plans.download import DownloadFolder, download
from pagekeep.plans.fetch import fetch
from pagekeep.queries.downloads import run_collections
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.remote import HttpResponse, RemoteArchive
from pagekeep.sources.tables import load_tables
from tests import plain
from tests.support import Tables, to_multiset, collect_dicts, create_df, to_local_path


def read_csv_rows(folder) -> list[dict]:
    rows = []
    for file in folder.rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines)
    return rows


def test_incremental_downloads_match_full_download(spark, odd, tmp_path):
    curated, captures, payloads = load_tables(
        spark, odd.path, "curated_urls", "captures", "payloads"
    )
    folder = DownloadFolder(spark, tmp_path)
    run_download = partial(
        download, captures=captures, folder=folder, link_prefix=plain.LINK_PREFIX
    )
    first_count = run_download(curated.filter("collection_id < 4")).count()
    second_count = run_download(curated, period="WEEK", payloads=payloads).count()
    assert first_count and second_count
    assert run_download(curated, payloads=payloads).count() == 0

    odd.check("download_week_reset", folder.manifest().drop("redirect_url"))
    assert len(read_csv_rows(tmp_path)) == first_count + second_count
    manifest_paths = {row["file_path"] for row in collect_dicts(folder.manifest())}
    assert to_multiset(folder.payloads(), "file_path", "content") == to_multiset(
        [f for f in odd.contents().items() if f[0] in manifest_paths]
    )

    valid_requests = plain.parse_requests(odd.rows("curated_urls"))
    invalid_rows = [
        row
        for row in odd.rows("curated_urls")
        if row["archive_link"] not in valid_requests
    ]
    rejected = spark.read.parquet(f"{folder.parts()[-1]}/rejected_links")
    assert to_multiset(rejected, "archive_link") == to_multiset(
        invalid_rows, "archive_link"
    )


def test_download_and_convert_is_idempotent(spark, odd, tmp_path):
    *tables, previous_manifests = load_tables(
        spark, odd.path, "curated_urls", "captures", "payloads", "manifests"
    )
    args = (*tables, DownloadFolder(spark, tmp_path / "downloads"), tmp_path, "all")
    runs = (
        download_and_convert(
            *args, earlier=previous_manifests, link_prefix=plain.LINK_PREFIX
        )
        for _ in range(2)
    )
    first, second = (
        to_multiset(run.archive.records(), "target_uri", "body") for run in runs
    )
    assert first == second


def test_invalid_arguments_fail_before_writing_output(spark, odd, tmp_path):
    curated, captures, payloads = load_tables(
        spark, odd.path, "curated_urls", "captures", "payloads"
    )
    folder = DownloadFolder(spark, tmp_path / "downloads")
    with pytest.raises(ValueError, match="period"):
        download(curated, captures, folder, period="month")
    with pytest.raises(ValueError, match="url_archive"):
        download(curated, captures.drop("url_archive"), folder)
    with pytest.raises(ValueError, match="output name"):
        download_and_convert(curated, captures, payloads, folder, tmp_path, None)
    assert not list(tmp_path.iterdir())


def test_manifests_and_archives_are_partitioned_by_collection(spark, odd, tmp_path):
    output = VersionedOutput(spark, tmp_path)
    tables = load_tables(
        spark,
        odd.path,
        "collections",
        "curated_urls",
        "captures",
        "manifests",
        "payloads",
    )
    report = collect_dicts(run_all(*tables, output, link_prefix=plain.LINK_PREFIX))
    part = to_local_path(output.parts()[0])
    for row in report:
        partition_dir = f"collection_id={row['collection_id']}"
        assert (part / "manifests" / partition_dir).exists() == (
            row["downloaded"] is not None
        )
        assert (part / "archives" / partition_dir).exists() == (
            row["records"] is not None
        )
        assert len(read_csv_rows(part / "manifests" / partition_dir)) == (
            row["downloaded"] or 0
        )
        assert len(plain.read_warc_folder(part / "archives" / partition_dir)) == (
            row["records"] or 0
        )
    assert all(
        file.name.startswith("one")
        for file in (part / "archives" / "collection_id=4").iterdir()
    )


def make_fake_archive(
    request_log, failing_patterns=(), error_status=503
) -> RemoteArchive:
    """Return an offline fake archive that appends each requested URL as a line to the `request_log` file."""
    responses = {
        **{
            (f"2001010{day}120000", f"http://a.test/{day} ü.gif"): HttpResponse(
                200, b"GIF8%d" % day
            )
            for day in range(1, 8)
        },
        ("20010102130000", "http://a.test/moved"): HttpResponse(
            301, b"moved", "http://b.test/"
        ),
        ("20010102120000", "http://b.test/"): HttpResponse(
            503, b"the site was down", is_memento=True
        ),
    }

    def get(url: str) -> HttpResponse:
        with request_log.open("a") as log:
            log.write(url + "\n")
        assert url.isascii() and " " not in url
        if any(pattern in url for pattern in failing_patterns):
            return HttpResponse(error_status)
        if "/cdx?" not in url:
            return responses[tuple(unquote(url).partition("/web/")[2].split("id_/"))]
        query = dict(parse_qsl(url.partition("?")[2]))
        matches = [
            key
            for key in sorted(responses)
            if query["url"] in key[1] and query["from"] <= key[0] <= query["to"]
        ]
        start = int(query.get("resumeKey", 0))
        end = start + int(query["limit"])
        resume_key_rows = [[], [str(end)]] if end < len(matches) else []
        return HttpResponse(
            200,
            json.dumps(
                [["timestamp", "original"], *matches[start:end], *resume_key_rows]
            ).encode(),
        )

    return RemoteArchive(
        "https://web.archive.example/cdx",
        plain.LINK_PREFIX,
        2,
        pause_seconds=0,
        page_rows=2,
        get=get,
    )


@pytest.mark.parametrize("refusal", [503, 403])
def test_fetch_resumes_after_early_stop_and_http_error(spark, tmp_path, refusal):
    links = [
        "20010102120000/http://a.test/",
        "20010103120000/a.test",
        "20010102000000/http://b.test/",
        "bad",
    ]
    seeds = create_df(
        spark, "archive_link string", [(plain.LINK_PREFIX + link,) for link in links]
    )
    request_log = tmp_path / "calls"
    folder = DownloadFolder(spark, tmp_path / "downloads")

    failing_archive = make_fake_archive(request_log, ["b.test", "/3%20"], refusal)
    assert (
        fetch(
            seeds, failing_archive, folder, captures_per_worker=1, stop_after=1
        ).count()
        < 4
    )
    assert fetch(seeds, replace(failing_archive, attempts=1), folder).count() == 4
    assert {
        row["capture_time"] for row in collect_dicts(folder.read("log")) if row["error"]
    } == {"20010103120000"}

    request_log.write_text("")
    manifest = fetch(seeds, make_fake_archive(request_log), folder)
    assert len(request_log.read_text().splitlines()) == 3
    expected = [("200", None, b"GIF8%d" % day) for day in range(1, 5)]
    expected += [("301", "http://b.test/", None), ("503", None, None)]
    downloaded_df = manifest.join(folder.payloads(), "file_path", "left")
    assert to_multiset(
        downloaded_df, "response", "redirect_url", "content"
    ) == to_multiset(expected)
    assert all(
        row["file_path"].endswith(".gif") for row in collect_dicts(folder.payloads())
    )

    assert (
        fetch(
            seeds.limit(0), make_fake_archive(request_log), folder, reset=True
        ).count()
        == 0
    )


def test_cli_runs_all_modes(spark, odd, tmp_path, capsys):
    lists_dir = odd.lay_out("list_files", tmp_path / "lists")
    downloads_dir = str(tmp_path / "downloads")
    source_args = [
        "--captures",
        f"{odd.path}/captures.parquet",
        "--payloads",
        f"{odd.path}/payloads.parquet",
    ]
    args = [
        lists_dir,
        "--downloads",
        downloads_dir,
        "--column-name",
        "Archive_Link",
        "--link-prefix",
        plain.LINK_PREFIX,
    ]
    main(["download", *args, *source_args, "--period", "WEEK"])
    # This download records captures without their payloads, so the next two runs must supply them.
    main(["download", *args, *source_args[:2], "--reset"])
    main(
        [
            "convert",
            downloads_dir,
            *source_args[2:],
            "--output-dir",
            str(tmp_path),
            "--output",
            "c",
        ]
    )
    main(["full", *args, *source_args, "--output-dir", str(tmp_path), "--output", "a"])
    main(
        [
            "convert",
            downloads_dir,
            "--output-dir",
            str(tmp_path / "b"),
            "--output",
            "b",
            "--single-file",
        ]
    )

    rows = odd.expected("download_from_lists").to_pylist()
    record_count = sum(
        plain.strip(row["response"]) in ("404", "500") or row["bytes_saved"] is not None
        for row in rows
    )
    assert [len(plain.read_warc_folder(tmp_path / name)) for name in "abc"] == [
        record_count
    ] * 3
    assert len(read_csv_rows(tmp_path / "a.skipped")) == len(rows) - record_count
    assert re.search(
        r"links: \d+ no_link, \d+ bad_url.*skipped: \d+ no_file",
        capsys.readouterr().out,
        re.DOTALL,
    )

    main(["query", "invalid_capture_times", odd.path])
    assert "no_such_time" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["download", *args, *source_args, "--column-name", "Elsewhere"])
    assert "has the column Elsewhere" in capsys.readouterr().err


def test_cli_reads_from_store(spark, tmp_path, capsys):
    row = {
        "url_origin": "http://kids.example/a",
        "capture_time": "19990402041743",
        "file_path": "a.txt",
    }
    Tables.write(tmp_path, {"captures": [row], "payloads": [("a.txt", b"hello")]})
    (tmp_path / "list.csv").write_text(
        "Internet_Archive_URL\nhttps://web.archive.org/web/19990402000000/kids.example"
    )
    main(
        [
            "store",
            *(
                str(tmp_path / name)
                for name in ("captures.parquet", "payloads.parquet", "store")
            ),
        ]
    )
    args = [str(tmp_path / "list.csv"), "--store", str(tmp_path / "store")]
    main(["deliver", *args, "--deliveries", str(tmp_path / "deliveries")])
    assert (
        plain.sha256_hex(plain.sha256_hex(b"hello").encode()) in capsys.readouterr().out
    )
    main(
        [
            "full",
            *args,
            "--downloads",
            str(tmp_path / "downloads"),
            "--output-dir",
            str(tmp_path),
            "--output",
            "all",
        ]
    )
    assert [record.body for record in plain.read_warc_folder(tmp_path)] == [b"hello"]


def test_cli_defaults_to_public_archive_and_fails_without_valid_links(
    spark, tmp_path, capsys
):
    tables = Tables.write(
        tmp_path, {"captures": [("http://h.test/", "20010101000000", None, "404")]}
    )
    args = [
        "download",
        str(tmp_path / "list.csv"),
        "--captures",
        f"{tables.path}/captures.parquet",
        "--downloads",
    ]
    (tmp_path / "list.csv").write_text(
        "URL;Internet_Archive_URL\nh;https://web.archive.org/web/20010101000000/h.test"
    )
    main([*args, str(tmp_path / "first")])
    assert "notes 1 rows" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main([*args, str(tmp_path / "second"), "--link-prefix", plain.LINK_PREFIX])
    assert (
        "no link is usable" in capsys.readouterr().err
        and not (tmp_path / "second").exists()
    )


def test_archive_uses_collection_name_and_fixed_fallback_date(spark, tmp_path):
    manifests = [
        {
            "manifest_id": 1,
            "collection_id": 1,
            "capture_time": "never",
            "response": "404",
        }
    ]
    tables = Tables.write(
        tmp_path,
        {"collections": [(1, "Bücher 1999", "convert")], "manifests": manifests},
    )
    part = to_local_path(run_collections(spark, tables.path).inputFiles()[0]).parents[1]
    assert [file.name[:12] for file in part.rglob("*.warc.gz")] == ["Bücher 1999-"]
    assert [record.headers["warc-date"] for record in plain.read_warc_folder(part)] == [
        "2025-06-01T00:00:00Z"
    ]
