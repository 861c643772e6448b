import csv
import io
import os
import random
import tracemalloc
from contextlib import contextmanager

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagekeep.operators.records import attach_payloads, route_responses
from pagekeep.operators.seeds import select_seed_urls
from pagekeep.plans.convert import publish_combined_manifest
from pagekeep.scratch import materialize
from pagekeep.sources import csv_files, csv_lines, scans
from pagekeep.sources.csv_files import profile_csv, read_csv, write_csv
from pagekeep.sources.files import FILE_OPEN_COST_BYTES, list_folder, write_files
from pagekeep.sources.manifests import (
    combine_manifests,
    list_csv_files,
    read_seeds,
    write_seeds,
)
from pagekeep.sources.mirror import read_payloads
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.storage import Folder
from tests.support import to_multiset, get_final_plan, create_df, to_local_path

cell_strategy = st.none() | st.text(' ,;"\\\r\n\t#\0é﻿a1.', min_size=1, max_size=6)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(cell_strategy, cell_strategy), min_size=80, max_size=80))
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(create_df(spark, "a string, b string", rows), path)
    assert to_multiset(
        read_csv(list_csv_files(spark, path), {"a": "a", "b": "b"}), "a", "b"
    ) == to_multiset(rows)


def test_read_csv_uses_per_file_headers(spark):
    cases = {
        "b,a\n1,2\n": [("2", "1")],
        "﻿\r\n\r\na,b\r\n\r\n 404 ,\r\n": [(" 404 ", None)],
        "a,a,A\n1,2,3,4\n": [("1", None)],
        'a,b\nx"y,"p ""q""\r\nr"\nshort': [('x"y', 'p "q"\r\nr'), ("short", None)],
        'a,b\nbare\rcr,"open\nend': [("bare\rcr", "open\nend")],
        "a,b\n" + "x" * 300_000: [("x" * 300_000, None)],
        "a,b": [],
        "": [],
    }
    files = create_df(
        spark, "list_files", [(str(i), content) for i, content in enumerate(cases)]
    )
    expected = [(str(i), *row) for i, rows in enumerate(cases.values()) for row in rows]
    assert to_multiset(read_csv(files, {"a": "a", "b": "b"})) == to_multiset(expected)


def test_read_csv_replaces_invalid_utf8_bytes(spark):
    files = create_df(spark, "warc_files", [("latin.csv", b"\xef\xbb\xbfa\ncaf\xe9")])
    assert to_multiset(read_csv(files, {"a": "a"}), "a") == to_multiset(
        [("caf\ufffd",)]
    )


def test_jvm_csv_parsing_matches_python_parser(spark):
    rng = random.Random(5)
    texts = [
        "a,b\n" + "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "é", "x "], k=30))
        for _ in range(400)
    ]
    texts.append('a,b\n"' + '""x\n' * 20_000 + '",' + '"",' * 20_000)
    parsed = (
        (i, row)
        for i, text in enumerate(texts)
        for row in csv.reader(io.StringIO(text[4:], newline=""))
    )
    expected = [
        (str(i), *(cell or None for cell in [*row, ""][:2])) for i, row in parsed if row
    ]
    df = read_csv(
        create_df(
            spark, "list_files", [(str(i), text) for i, text in enumerate(texts)]
        ),
        {"a": "a", "b": "b"},
    )
    assert to_multiset(df) == to_multiset(expected)
    assert "Arrow" not in get_final_plan(df)


@contextmanager
def override_split_size(spark, size: int):
    """Temporarily set Spark's input split size to `size` bytes. Exit the context before reading tables."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.maxPartitionNum", 4)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.maxPartitionNum")


@pytest.mark.parametrize(
    ("split_bytes", "block_lines"), [(1, 64), (23, 64), (1 << 20, 3)]
)
def test_split_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, split_bytes, block_lines
):
    def materialize_lines(files):
        with override_split_size(spark, split_bytes):
            return materialize(scans.file_lines(files), "lines")

    rng, header = random.Random(11), '"a\na",b\n'
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "é", "text", ',"', '",']
    texts = [
        f"\ufeff{header}" * (i > 0) + "".join(rng.choices(tokens, k=i * 4))
        for i in range(40)
    ]
    texts += [
        "\ufeff",
        "\n\r\n" * 4 + "b,c\r\n" * 9,
        "b\n" * 9 + "x\r",
        'b\n"' + "open\r\n\n" * 9,
        "c\rd,b\n1,2",
    ]
    texts += [
        "b\n" + '"\n' * 131,
        "b\n" + "".join(rng.choices([*tokens, *"\n" * 9], k=300)),
    ]
    for i, text in enumerate(texts):
        for name in (f"{i}.csv", f"_{i}.csv"):
            (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "latin.csv").write_bytes(
        b"b\n" + b"caf\xe9\r\n" * 9 + b'"\xe9\n\xe9"\n'
    )
    monkeypatch.setattr(csv_files, "file_lines", materialize_lines)
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", block_lines)
    files = list_folder(spark, tmp_path)

    def read_and_profile(**options):
        rows_df = read_csv(files, {"a\na": "a", "b": "b"}, others="others", **options)
        profile_df = profile_csv(files, **options).withColumn(
            "header", F.to_json("header")
        )
        return to_multiset(
            rows_df.withColumn("others", F.to_json("others"))
        ), to_multiset(profile_df)

    assert read_and_profile(whole_bytes=0) == read_and_profile()


def test_read_file_contents_uses_native_scan_with_arrow_fallback(
    spark, tmp_path, monkeypatch
):
    regular_files = {
        name: name.encode()
        for name in ("a.csv", "b c+%41#;=.CSV", *(f"{n}.txt" for n in range(40)))
    }
    special_files = {
        name: name.encode()
        for name in ("_a.csv", ".a.csv", "a:b.csv", "[a].csv", "é.csv", "a.gz")
    }
    folders = {
        "day=1 #%": regular_files,
        "mixed": regular_files | special_files | {"empty.csv": b""},
        "[pattern]": regular_files,
    }
    for folder, contents in folders.items():
        (tmp_path / folder).mkdir()
        for name, content in contents.items():
            (tmp_path / folder / name).write_bytes(content)

    def detect_readers(folder: str) -> tuple[bool, bool]:
        contents_df = scans.read_file_contents(list_folder(spark, tmp_path / folder))
        assert to_multiset(contents_df) == to_multiset(list(folders[folder].items()))
        return "binaryFile" in get_final_plan(
            contents_df
        ), "MapInArrow" in get_final_plan(contents_df)

    assert list(map(detect_readers, folders)) == [
        (True, False),
        (True, True),
        (False, True),
    ]
    monkeypatch.setattr(scans, "MOST_SCANNED_FILES", 10)
    assert detect_readers("mixed") == (False, True)


def test_combined_manifest_preserves_columns_with_colliding_names(spark, tmp_path):
    headers = ["file", "File", "file_name", "", "a.b", "Note"]
    files = [
        ("a.csv", ",".join(headers) + "\n1,2,3,4,5,6\n"),
        ("b.csv", ""),
        ("c.csv", "note\n7"),
    ]
    combined = publish_combined_manifest(
        create_df(spark, "list_files", files), VersionedOutput(spark, tmp_path)
    )
    assert combined.files == 3
    expected = to_multiset([(*"123456", None), (*[None] * 6, "7")])
    assert (
        to_multiset(combined.rows.select(*map(combined.column, [*headers, "note"])))
        == expected
    )
    written = [
        row
        for file in tmp_path.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert (
        to_multiset(
            [
                tuple(row[header] or None for header in [*headers, "note"])
                for row in written
            ]
        )
        == expected
    )


def test_combined_manifest_schema_is_independent_of_header_count(spark):
    files = [
        (f"{i}.csv", ",".join(f"{i}-{j}" for j in range(6)) + "\nx")
        for i in range(10_000)
    ]
    baseline, combined = (
        combine_manifests(create_df(spark, "list_files", inputs))
        for inputs in (files[:1], files)
    )
    assert (combined.files, combined.other_headers.count()) == (10_000, 60_000)
    assert (
        combined.rows.schema == baseline.rows.schema and len(baseline.rows.columns) == 8
    )
    assert to_multiset(
        combined.rows.filter(combined.column("77-0") == "x"), "file_name"
    ) == to_multiset([("77.csv",)])


def test_wide_manifest_round_trip_preserves_values(spark, tmp_path):
    files = [
        (
            f"{n}.csv",
            f'z{n},file,"a,{n}",z{n},unused{n}\n"q""{n}", p ,"x\r\ny",lost\n,,""\n',
        )
        for n in range(700)
    ]
    files += [
        ("odd.csv", "file_name,,file_name_\n1,2,3"),
        ("usual.csv", "response\n404"),
    ]
    expected = [
        *(
            {
                "file_name__": f"{n}.csv",
                f"z{n}": f'q"{n}',
                "file": " p ",
                f"a,{n}": "x\r\ny",
            }
            for n in range(700)
        ),
        *({"file_name__": f"{n}.csv"} for n in range(700)),
        {"file_name__": "odd.csv", "file_name": "1", "": "2", "file_name_": "3"},
        {"file_name__": "usual.csv", "response": "404"},
    ]
    output = VersionedOutput(spark, tmp_path)
    publish_combined_manifest(create_df(spark, "list_files", files), output)

    def get_non_empty_cells(rows) -> list:
        return sorted(sorted(cell for cell in row.items() if cell[1]) for row in rows)

    written = [
        row
        for file in tmp_path.rglob("*.csv")
        for row in csv.DictReader(file.open(newline=""), restval=0)
    ]
    assert get_non_empty_cells(written) == get_non_empty_cells(expected)
    assert all(len(row) == 7 + 2_103 and 0 not in row.values() for row in written)
    reloaded = combine_manifests(
        list_folder(spark, f"{output.parts()[0]}/manifest")
    ).rows.collect()
    actual = [
        row.other_cells | {"file": row.file_path, "response": row.response}
        for row in reloaded
    ]
    assert get_non_empty_cells(actual) == get_non_empty_cells(expected)


def test_flat_folder_listing_uses_bounded_memory(tmp_path):
    for i in range(3_000):
        (tmp_path / f"{i:0200}").touch()
    tracemalloc.start()
    file_count = sum(
        size == 0 for _, size in Folder(str(tmp_path)).entries("", recursive=False)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert file_count == 3_000 and peak < 50_000


def test_symlinks_are_followed_only_within_root(spark, tmp_path):
    root = tmp_path / "root"
    root.mkdir()
    (root / "file").write_bytes(b"inside")
    (tmp_path / "root2").write_bytes(b"outside")
    for link, target in {
        "root/near": "file",
        "root/far": "../root2",
        "root/up": "..",
        "entrance": "root",
    }.items():
        (tmp_path / link).symlink_to(target)
    manifest = create_df(
        spark,
        "file_path string, response string",
        zip(["near", "far", "up/root2", "up/root/file"]),
    )
    expected = [("near", b"inside"), ("up/root/file", b"inside")]
    assert to_multiset(read_payloads(manifest, tmp_path / "entrance")) == to_multiset(
        expected
    )
    skipped = attach_payloads(route_responses(manifest), root).filter(
        "outcome = 'skipped'"
    )
    assert to_multiset(skipped, "file_path", "skip_reason") == to_multiset(
        [("far", "outside_root"), ("up/root2", "outside_root")]
    )


def test_file_name_length_limit_depends_on_filesystem(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    name = "n" * 300
    assert folder.size(name) is None
    folder._system, folder.path = fs._MockFileSystem(), "bucket"
    folder._system.create_dir("bucket")
    folder.write(name, [b"12", b"3"])
    assert folder.size(name) == 3


def test_combine_manifests_rejects_folder_without_csv_files(spark, tmp_path):
    (tmp_path / "run.log").write_text("a,b\n")
    with pytest.raises(ValueError, match="no CSV files"):
        combine_manifests(list_folder(spark, tmp_path))


def test_seed_link_column_is_configurable(spark, tmp_path):
    (tmp_path / "list.txt").write_text('URL;Wanted\nu;"w;x"\n')
    files = list_csv_files(spark, tmp_path / "list.txt")
    assert to_multiset(select_seed_urls(read_seeds(files, "Wanted"))) == to_multiset(
        [("w;x",)]
    )
    assert to_multiset(read_seeds(files, "URL"), "url", "archive_link") == to_multiset(
        [("u", "u")]
    )
    with pytest.raises(ValueError, match="Missing"):
        select_seed_urls(read_seeds(files), "Missing")

    write_seeds(read_seeds(files, "Wanted"), str(tmp_path / "again"))
    assert to_multiset(
        read_seeds(list_csv_files(spark, tmp_path / "again")), "url", "archive_link"
    ) == to_multiset([("u", "w;x")])


def test_read_payloads_handles_special_names_and_stays_within_root(spark, tmp_path):
    root = tmp_path / "root #1"
    files = {
        "_d/.h": b"1",
        "a b:80?[x]%41": b"2",
        "empty": b"",
        "packed.gz": b"not gzip",
    }
    write_files(create_df(spark, "warc_files", files.items()), root)
    (tmp_path / "outside").write_bytes(b"3")
    invalid_paths = [
        None,
        "",
        "_d",
        "_d/",
        "./empty",
        "_d//.h",
        "empty/x",
        "n" * 300,
        "\0",
    ]
    invalid_paths += ["../outside", f"{tmp_path}/outside"]
    manifest = create_df(
        spark,
        "file_path string",
        [(path,) for path in [*files, *files, f"{root}/empty", *invalid_paths]],
    )
    assert to_multiset(read_payloads(manifest, root)) == to_multiset(
        [*files.items(), (f"{root}/empty", b"")]
    )
    normalized_matches = to_multiset(
        read_payloads(manifest, root, exact=False)
    ) - to_multiset(read_payloads(manifest, root))
    assert normalized_matches == to_multiset([("./empty", b""), ("_d//.h", b"1")])


def test_small_payloads_are_read_once_and_large_payloads_in_full(spark, tmp_path):
    sizes = {
        "empty": 0,
        "small": FILE_OPEN_COST_BYTES,
        "larger": FILE_OPEN_COST_BYTES + 1,
        "large": 1 << 20,
    }
    files = {name: random.Random(size).randbytes(size) for name, size in sizes.items()}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    payloads = read_payloads(
        create_df(spark, "file_path string", zip([*files, "./large", "absent"])),
        tmp_path,
    )
    (tmp_path / "small").write_bytes(b"a second visit would see this")
    assert to_multiset(payloads) == to_multiset(files.items())


def test_encloses_only_stats_below_root_for_paths_without_symlinks(
    tmp_path, monkeypatch
):
    folder = Folder(str(tmp_path))
    lstat_calls = []
    lstat = os.lstat
    folder.write("site/page", [b""])
    monkeypatch.setattr(
        os, "lstat", lambda path: lstat_calls.append(path) or lstat(path)
    )
    assert folder.encloses("site/page")
    assert lstat_calls == [f"{tmp_path}/site", f"{tmp_path}/site/page"]
    assert not folder.encloses("site/../../page")


def test_write_files_to_new_folder_is_idempotent(spark, tmp_path):
    files = {"a/b/.h": b"1", "a/é :80?[x]": b"22", "empty": b""}
    for _ in range(2):
        write_files(
            create_df(spark, "warc_files", files.items()), tmp_path, is_new=True
        )
    written = (file for file in tmp_path.rglob("*") if file.is_file())
    assert {
        str(file.relative_to(tmp_path)): file.read_bytes() for file in written
    } == files


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain relative path"):
        write_files(
            create_df(spark, "warc_files", [("../escaped", b"")]), tmp_path / "root"
        )
    assert not (tmp_path / "escaped").exists()


def test_output_exposes_only_committed_parts_and_retains_superseded_parts(
    spark, tmp_path
):
    output = VersionedOutput(spark, tmp_path / "output")

    def publish(value: int, **options) -> None:
        with output.publish(**options) as part:
            spark.range(value, value + 1, numPartitions=1).write.parquet(
                f"{part}/numbers"
            )
            if value < 0:
                raise InterruptedError

    assert output.read("numbers", "id bigint").count() == 0
    publish(1)
    publish(2)
    with pytest.raises(InterruptedError):
        publish(-1, replace=True)
    assert to_multiset(output.read("numbers")) == to_multiset([(1,), (2,)])

    publish(3, replace=True)
    assert to_multiset(output.read("numbers")) == to_multiset([(3,)])
    assert sorted(map(to_local_path, output.superseded() + output.parts())) == sorted(
        (tmp_path / "output").glob("run-*")
    )
    assert len(output.superseded()) == 2


def test_reader_sees_newly_published_parts(spark, tmp_path):
    writer = VersionedOutput(spark, tmp_path)
    reader = VersionedOutput(spark, tmp_path)
    for count in range(40):
        assert len(reader.parts()) == count
        with writer.publish() as part:
            if count == 7:
                spark.range(3).write.parquet(f"{part}/numbers")
    assert reader.parts() == writer.parts() == VersionedOutput(spark, tmp_path).parts()
    assert reader.read("numbers").count() == 3


def test_output_supports_hadoop_only_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.site.link./data", tmp_path.as_uri()
    )
    output = VersionedOutput(spark, "viewfs://site/data/my output")
    with output.publish() as part:
        spark.range(3).write.parquet(f"{part}/numbers")
    assert output.read("numbers").count() == 3
    assert (tmp_path / "my output" / "_published").is_dir()
