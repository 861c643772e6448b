"""Test WARC conversion by inspecting the bytes of the output files."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagekeep.operators.records import build_records
from pagekeep.plans.convert import (
    convert,
    convert_by_category,
    convert_deduplicated,
    convert_files,
)
from pagekeep.plans.resumable import convert_in_slices
from pagekeep.queries.conversions import conversion_preview, convert_size_limited
from pagekeep.sources import warc_sink
from pagekeep.sources.tables import load_tables
from pagekeep.sources.warc_writer import serialize_records, open_archive, write_warc
from tests import plain
from tests.support import (
    to_multiset,
    collect_dicts,
    create_df,
    to_local_path,
    override_spark_conf,
)

FALLBACK_DATE = "2025-06-01T00:00:00Z"
TIME = "20030409193011"
DATE = "2003-04-09T19:30:11Z"
FILES = {
    "a.html": b"hi",
    "b.JPG": b"\xff\xd8\0",
    "c.png": b"x",
    "d.css": b"WARC/1.0\r\n\r\n",
    "empty.js": b"",
}

# Each case pairs a manifest row (URL, time, response, file) with its expected record (URI, date, status line, content type, body).
CASES = [
    (
        ("http://h/ü", TIME, "200", "a.html"),
        ("http://h/ü", DATE, "200 OK", "text/html", b"hi"),
    ),
    (
        ("http://h:80/b", f" {TIME} ", "200", "b.JPG"),
        ("http://h:80/b", DATE, "200 OK", "image/jpeg", FILES["b.JPG"]),
    ),
    (
        ("http://h/c", TIME, "\t404 ", "c.png"),
        ("http://h/c", DATE, "404 Not Found", "text/html", b""),
    ),
    (
        (None, TIME, "500", None),
        ("", DATE, "500 Internal Server Error", "text/html", b""),
    ),
    (
        ("http://h/\r\nX: y", TIME, "301", "d.css"),
        ("http://h/%0D%0AX: y", DATE, "200 OK", "text/css", FILES["d.css"]),
    ),
    (
        ("h/e", "20240230120000", None, "empty.js"),
        ("h/e", FALLBACK_DATE, "200 OK", "application/javascript", b""),
    ),
    (("http://h/gone", TIME, "200", "gone.html"), None),
]
ROW_SCHEMA = "url_origin string, capture_time string, response string, file_path string"


@pytest.fixture
def inputs(spark):
    return create_df(spark, ROW_SCHEMA, [row for row, _ in CASES] * 2), create_df(
        spark, "payloads", FILES.items()
    )


def assert_records_match_cases(records: list[plain.Record]) -> None:
    expected = [
        (
            uri,
            date,
            f"HTTP/1.0 {status}\r\nContent-Type: {content_type}\r\n\r\n".encode()
            + body,
        )
        for uri, date, status, content_type, body in (
            record for _, record in CASES if record
        )
    ]
    assert to_multiset(
        [
            (r.headers["warc-target-uri"], r.headers["warc-date"], r.block)
            for r in records
        ]
    ) == to_multiset(expected * 2)
    assert len({record.headers["warc-record-id"] for record in records}) == len(records)
    for record in records:
        assert record.is_response
        assert record.headers["warc-block-digest"] == "sha1:" + plain.sha1_base32(
            record.block
        )
        assert record.headers["warc-payload-digest"] == "sha1:" + plain.sha1_base32(
            record.body
        )


def test_writes_one_gzip_member_per_row_and_reports_counts(inputs, tmp_path):
    conversion = convert(
        *inputs, tmp_path / "new" / "folder", "all", fallback_date=FALLBACK_DATE
    )
    assert_records_match_cases(plain.read_warc_folder(tmp_path))
    assert tuple(conversion.summary().first()) == (8, 2, 2, 2, 14)
    (summary_file,) = tmp_path.rglob("summary.json")
    assert json.loads(
        summary_file.read_text()
    ) == conversion.summary().first().asDict() | {"invalid_times": 2, "records": 12}
    assert to_multiset(conversion.skipped(), "file_path", "skip_reason") == {
        ("gone.html", "no_file"): 2
    }
    assert to_multiset(conversion.invalid_times(), "reason") == {("no_such_time",): 2}


def test_single_file_output_overwrites_existing_file_and_is_splittable(
    inputs, tmp_path
):
    (tmp_path / "all.warc.gz").write_bytes(b"older" * 10_000)
    archive = convert(
        *inputs, tmp_path, "all", single_file=True, fallback_date=FALLBACK_DATE
    ).archive
    assert [file.name for file in tmp_path.iterdir()] == ["all.warc.gz"]
    records = plain.read_warc_folder(tmp_path)
    assert_records_match_cases(records)
    assert to_multiset(
        archive.records(split_bytes=700), "record_offset", "body"
    ) == to_multiset([(r.offset, r.body) for r in records])


def test_single_file_output_combines_multiple_partitions(inputs, tmp_path):
    write_warc(
        build_records(*inputs).repartition(9),
        tmp_path,
        "all",
        single_file=True,
        fallback_date=FALLBACK_DATE,
    )
    assert_records_match_cases(plain.read_warc_folder(tmp_path))


def test_single_file_output_supports_non_local_filesystem(spark, inputs, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./data", tmp_path.as_uri()
    )
    (tmp_path / "all.warc.gz").write_bytes(b"older")
    records_df = build_records(*inputs).repartition(3)
    write_warc(
        records_df,
        "viewfs://far/data",
        "all",
        single_file=True,
        fallback_date=FALLBACK_DATE,
    )
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["all.warc.gz"]
    assert_records_match_cases(plain.read_warc_folder(tmp_path))


def read_listed_records(folder) -> list[plain.Record]:
    """Read records from only the files listed in `files.txt`, as an external tool would."""
    file_names = (folder / "files.txt").read_text().splitlines()
    return [
        record
        for file_name in file_names
        for record in plain.read_warc((folder / file_name).read_bytes())
    ]


def test_only_successful_run_replaces_archive(spark, inputs, tmp_path):
    manifest_df, payloads_df = inputs
    convert(manifest_df, payloads_df, tmp_path, "all", fallback_date=FALLBACK_DATE)
    failing_df = build_records(manifest_df, payloads_df).withColumn(
        "check", F.assert_true(F.expr("status != '500'")).isNull()
    )
    with pytest.raises(PySparkException):
        write_warc(failing_df, tmp_path, "all")
    assert_records_match_cases(plain.read_warc_folder(tmp_path))

    convert(manifest_df.filter("response = '500'"), payloads_df, tmp_path, "all")
    assert to_multiset(open_archive(spark, tmp_path, "all").records(), "status") == {
        ("500",): 2
    }
    assert [record.status for record in read_listed_records(tmp_path / "all")] == [
        "500",
        "500",
    ]


def test_task_retry_never_duplicates_records_or_exposes_partial_files(spark, tmp_path):
    def fail_midway_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 150 and TaskContext.get().attemptNumber() == 0:
                partial_file_suffixes = [
                    file.suffix for file in tmp_path.rglob("*-000.*")
                ]
                (tmp_path / "left by the lost task").write_text(
                    " ".join(partial_file_suffixes)
                )
                raise ConnectionError
            yield batch

    records_df = spark.range(2_000, numPartitions=1).selectExpr(
        "string(id) AS target_uri",
        "string(NULL) AS warc_date",
        "'200 OK' AS status_line",
        "'text/html' AS content_type",
        "binary(repeat('x', 20000)) AS body",
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        write_warc(
            records_df.mapInArrow(fail_midway_once, records_df.schema), tmp_path, "a-b"
        )
    assert (tmp_path / "left by the lost task").read_text() == ".open" and not list(
        tmp_path.rglob("*.open")
    )
    assert sorted(
        int(r.headers["warc-target-uri"]) for r in plain.read_warc_folder(tmp_path)
    ) == list(range(2_000))


def test_dataframe_writer_appends_records_and_rolls_back_failed_write(
    spark, inputs, tmp_path
):
    def append_records(df) -> None:
        df.write.format("warc").option("stem", "kids").mode("append").save(
            str(tmp_path)
        )

    warc_sink.register(spark)
    serialized_df = serialize_records(build_records(*inputs), FALLBACK_DATE)
    append_records(serialized_df.filter("status <=> '200'"))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(PySparkException):
        append_records(
            serialized_df.coalesce(1)
            .withColumn("stem", F.lit("kids"))
            .withColumn("record", F.lit(1))
        )
    assert sorted(tmp_path.rglob("*")) == paths_before

    append_records(serialized_df.filter("NOT status <=> '200'"))
    assert_records_match_cases(plain.read_warc_folder(tmp_path))
    file_sizes = {
        file.name: file.stat().st_size for file in tmp_path.glob("kids-*.warc.gz")
    }
    assert json.loads((tmp_path / "files.json").read_text()) == file_sizes
    logged_sizes_df = (
        spark.read.parquet(str(tmp_path / "log"))
        .groupBy("file_name")
        .sum("record_bytes")
    )
    assert dict(logged_sizes_df.collect()) == file_sizes | {None: None}


def test_reading_corrupt_archive_raises(inputs, tmp_path):
    archive = convert(*inputs, tmp_path, "all").archive
    file = next(tmp_path.rglob("*.warc.gz"))
    # Truncate the file to simulate corruption.
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PySparkException, match="damaged archive file"):
        archive.records().count()


@pytest.mark.parametrize("name", [None, "", "..", "a/b"])
def test_rejects_invalid_output_name_before_writing(inputs, tmp_path, name):
    with pytest.raises(ValueError, match="output name"):
        convert(*inputs, tmp_path, name)
    assert not list(tmp_path.iterdir())


def test_rejects_missing_column_before_writing(inputs, tmp_path):
    with pytest.raises(ValueError, match="capture_time"):
        convert(inputs[0].drop("capture_time"), inputs[1], tmp_path, "all")
    assert not list(tmp_path.iterdir())


def test_preview_matches_archive_log(spark, odd, tmp_path):
    input_dfs = load_tables(spark, odd.path, "manifests", "payloads")
    log_df = convert(
        *input_dfs, tmp_path, "all", fallback_date=FALLBACK_DATE
    ).archive.log
    preview_df = conversion_preview(spark, odd.path).drop("route")
    assert to_multiset(preview_df) == to_multiset(log_df, *preview_df.columns)


def test_converts_mirror_directory_and_logs_skip_reasons(spark, tmp_path):
    root = tmp_path / "mirror"
    (root / "site").mkdir(parents=True)
    (root / "site" / "_a.txt").write_bytes(b"inside")
    (tmp_path / "mirror2").write_bytes(b"outside")
    skip_reasons = dict.fromkeys(
        [
            "site/_a.txt",
            "./site//x/../_a.txt",
            "../mirror/site/_a.txt",
            f"{root}/site/_a.txt",
        ]
    )
    skip_reasons |= dict.fromkeys(
        ["../mirror2", f"{tmp_path}/mirror2", "/absent", ".."], "outside_root"
    )
    skip_reasons |= dict.fromkeys(
        ["site", "", ".", "absent", "n" * 300, "site/_a.txt/x"], "no_file"
    ) | {None: "no_path"}
    manifest_df = create_df(
        spark, ROW_SCHEMA, [("u", TIME, "200", path) for path in skip_reasons]
    )
    assert to_multiset(
        convert(manifest_df, root, tmp_path, "all").archive.log,
        "file_path",
        "skip_reason",
    ) == to_multiset(skip_reasons.items())
    assert [record.body for record in plain.read_warc_folder(tmp_path)] == [
        b"inside"
    ] * 4


def test_conversion_tolerates_headerless_manifest_files(spark, inputs, tmp_path):
    headerless_files = [
        (
            f"{i}.csv",
            ",".join(f"{i}-{column_index}" for column_index in range(6)) + "\n1,2",
        )
        for i in range(300)
    ]
    files_df = create_df(
        spark,
        "list_files",
        [("good.csv", "file,response\na.html,200\nx,404\n"), *headerless_files],
    )
    assert tuple(
        convert_files(files_df, inputs[1], str(tmp_path), "all").summary().first()
    ) == (301, 1, 1, 0, 300, 302)


def assert_min_average_file_size(index_rows: list[dict], max_file_bytes: int) -> None:
    sizes_by_file = defaultdict(list)
    for row in sorted(index_rows, key=lambda row: row["record_offset"]):
        assert row["record_offset"] == sum(sizes_by_file[row["file_name"]])
        sizes_by_file[row["file_name"]].append(row["record_bytes"])
    assert all(
        sum(record_sizes) <= max_file_bytes or len(record_sizes) == 1
        for record_sizes in sizes_by_file.values()
    )
    assert (
        len(sizes_by_file) == 1
        or sum(map(sum, sizes_by_file.values())) / len(sizes_by_file)
        >= max_file_bytes / 4
    )


def test_size_limited_files_meet_min_average_size_and_are_indexed(spark, tmp_path):
    bodies = {
        str(size): random.Random(size).randbytes(size)
        for size in [5_000, *range(0, 540, 9)]
    }
    manifest_df = create_df(
        spark, ROW_SCHEMA, [(path, TIME, "200", path) for path in bodies]
    )
    records_df = build_records(
        manifest_df, create_df(spark, "payloads", bodies.items())
    ).repartition(40)
    archive = write_warc(records_df, tmp_path, "all", max_file_bytes=4_000)
    index_rows = collect_dicts(archive.index())
    assert_min_average_file_size(index_rows, 4_000)
    assert len(index_rows) == len(plain.read_warc_folder(tmp_path)) == len(bodies)
    for row in index_rows:
        content = (to_local_path(archive.folder) / row["file_name"]).read_bytes()
        (record,) = plain.read_warc(
            content[row["record_offset"] :][: row["record_bytes"]]
        )
        assert record.body == bodies[row["target_uri"]]


def test_size_limit_preserves_records(spark, delivered):
    index_rows = collect_dicts(convert_size_limited(spark, delivered.path))
    assert_min_average_file_size(index_rows, 1_000_000)
    columns = ("target_uri", "status_line", "body_bytes")
    assert to_multiset(index_rows, *columns) == to_multiset(
        delivered.expected("convert_manifests").to_pylist(), *columns
    )


def test_resume_preserves_completed_files_and_finishes_archive(spark, inputs, tmp_path):
    manifest_df, payloads_df = inputs
    interrupted_result = convert_in_slices(
        manifest_df,
        payloads_df,
        tmp_path,
        "all",
        slices=3,
        stop_after=2,
        fallback_date=FALLBACK_DATE,
    )
    assert interrupted_result is None
    completed_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.warc.gz")
    }
    assert 0 < len(plain.read_warc_folder(tmp_path)) < 12

    resumed_result = convert_in_slices(
        manifest_df.limit(0), payloads_df, tmp_path, "all"
    )
    assert {
        file: file.stat().st_mtime_ns for file in completed_mtimes
    } == completed_mtimes
    assert_records_match_cases(plain.read_warc_folder(tmp_path))
    assert_records_match_cases(read_listed_records(tmp_path / "all"))
    assert tuple(resumed_result.summary().first()) == (8, 2, 2, 2, 14)

    reset_result = convert_in_slices(
        manifest_df.limit(0), payloads_df, tmp_path, "all", slices=1, start_over=True
    )
    assert reset_result.summary().first().total == 0


def test_slices_by_payload_file_and_deletes_staged_rows_on_completion(
    spark, inputs, tmp_path
):
    inputs[1].write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "store"))
    job_args = (inputs[0], spark.read.parquet(str(tmp_path / "store")), tmp_path, "all")
    for _ in range(2):
        assert (
            convert_in_slices(*job_args, slices=2, fallback_date=FALLBACK_DATE)
            .summary()
            .first()
            .total
            == 14
        )
    assert_records_match_cases(plain.read_warc_folder(tmp_path))
    assert not list((tmp_path / "all.work").rglob("*.parquet"))


def test_true_status_preserves_redirect_status_and_location(spark, inputs, tmp_path):
    manifest_df = create_df(
        spark,
        f"{ROW_SCHEMA}, redirect_url string",
        [("u", TIME, "302", None, "http://n/\n")],
    )
    convert(manifest_df, inputs[1], tmp_path, "all", true_status=True)
    (record,) = plain.read_warc_folder(tmp_path)
    assert (
        record.block
        == b"HTTP/1.0 302 Found\r\nContent-Type: text/html\r\nLocation: http://n/%0A\r\n\r\n"
    )


def test_revisit_records_reference_responses_in_same_archive(spark, odd, tmp_path):
    convert_deduplicated(
        *load_tables(spark, odd.path, "manifests", "payloads"), tmp_path, "all"
    )
    records = plain.read_warc_folder(tmp_path)
    responses = [record for record in records if record.is_response]
    revisits = [
        record for record in records if record.headers["warc-type"] == "revisit"
    ]
    response_keys = {
        (
            record.headers["warc-target-uri"],
            record.headers["warc-date"],
            "sha1:" + plain.sha1_base32(record.body),
        )
        for record in responses
    }
    assert set(
        Counter(record.body for record in responses if record.body).values()
    ) == {1}
    assert revisits
    for record in revisits:
        key_headers = (
            "warc-refers-to-target-uri",
            "warc-refers-to-date",
            "warc-payload-digest",
        )
        assert tuple(record.headers[header] for header in key_headers) in response_keys
        assert record.body == b""
        assert record.headers["warc-block-digest"] == "sha1:" + plain.sha1_base32(
            record.block
        )


def test_partitions_output_by_category(spark, odd, tmp_path):
    input_dfs = load_tables(spark, odd.path, "curated_urls", "captures", "payloads")
    category_counts = collect_dicts(
        convert_by_category(*input_dfs, tmp_path, "all", link_prefix=plain.LINK_PREFIX)
    )
    (run_folder,) = (tmp_path / "all").glob("run-*")
    category_folders = {file.parent for file in tmp_path.rglob("*.warc.gz")}
    assert {folder.parent for folder in category_folders} == {run_folder}
    assert run_folder / "games" in category_folders
    assert len(list(tmp_path.rglob("*.warc.gz"))) == len(category_folders)
    written_counts = sorted(
        len(plain.read_warc_folder(folder)) for folder in category_folders
    )
    assert written_counts == sorted(
        row["total"] - row["skipped"] for row in category_counts
    )
