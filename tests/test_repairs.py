"""Test archive and payload repairs against pure-Python reference implementations. All corruption is synthetic."""

import gzip
from collections import defaultdict

import pytest

from pagekeep.plans import repairs
from pagekeep.sources.files import list_folder
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import load, load_tables
from tests import plain
from tests.support import Tables, to_multiset, create_df, to_local_path


@pytest.fixture
def output(spark, tmp_path) -> VersionedOutput:
    return VersionedOutput(spark, tmp_path / "output")


def read_output_files(output: VersionedOutput, subfolder: str) -> dict[str, bytes]:
    folder = to_local_path(output.parts()[0]) / subfolder
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def test_redact(spark, tables, output, tmp_path):
    capture_keys = {
        (
            plain.strip(plain.escape_newlines(row["url_origin"])),
            plain.format_iso(plain.parse_timestamp(row["capture_time"])),
        )
        for row in plain.filter_valid_captures(tables.rows("captures"))
    }
    expected, removed, copies = [], [], {}
    for name, content in (file.values() for file in tables.rows("warc_files")):
        records, retained = plain.read_warc(content), []
        for record in records:
            record_key = record.headers.get("warc-target-uri"), record.headers.get(
                "warc-date"
            )
            if record_key[0] is None or record_key in capture_keys:
                retained.append(record.member)
            else:
                removed.append((name, record.offset, *record_key))
        redacted = b"".join(retained)
        unread_bytes = len(content) - sum(len(record.member) for record in records)
        digest = plain.sha256_hex(redacted) if retained else None
        expected.append(
            (
                name,
                len(retained),
                len(records) - len(retained),
                unread_bytes,
                len(redacted),
                digest,
            )
        )
        copies |= {name: redacted} if retained else {}

    files = list_folder(
        spark, tables.lay_out("warc_files", tmp_path / "files"), recursive=True
    )
    assert to_multiset(
        repairs.redact(files, load(spark, tables.path, "captures"), output)
    ) == to_multiset(expected)
    assert to_multiset(output.read("removed")) == to_multiset(removed)
    assert read_output_files(output, "copies") == copies
    with pytest.raises(ValueError, match="earlier copies"):
        repairs.redact(files, load(spark, tables.path, "captures").limit(1), output)


def brute_force_spans(content: bytes) -> list[tuple[int, bytes, plain.Record | None]]:
    spans, offset = [], 0
    while offset < len(content):
        record = next(iter(plain.read_warc(content[offset:])), None)
        chunk = record.member if record else content[offset : offset + 1]
        if not record and spans and not spans[-1][2]:
            spans[-1] = spans[-1][0], spans[-1][1] + chunk, None
        else:
            spans.append((offset, chunk, record))
        offset += len(chunk)
    return spans


def test_salvage(spark, tables, output):
    inner = plain.build_warc_member({"WARC-Target-URI": " inner "}, b"block")
    outer = gzip.compress(
        gzip.decompress(plain.build_warc_member({}, inner)), compresslevel=0
    )
    files = dict(file.values() for file in tables.rows("warc_files"))
    files["nested.warc.gz"] = (
        b"\x1f\x8b\x08" + outer + outer[:-1] + b"?" * 20_000 + inner
    )

    expected = []
    repaired = defaultdict(bytes)
    lost = []
    for name, content in files.items():
        if sum(len(record.member) for record in plain.read_warc(content)) < len(
            content
        ):
            for offset, chunk, record in brute_force_spans(content):
                if record:
                    metadata = (
                        "record",
                        record.headers.get("warc-target-uri"),
                        plain.sha256_hex(record.block),
                    )
                    repaired[name] += chunk
                else:
                    metadata = "lost", None, None
                    lost.append((name, offset, chunk))
                expected.append((name, offset, len(chunk), *metadata))
    assert to_multiset(
        repairs.salvage(create_df(spark, "warc_files", files.items()), output)
    ) == to_multiset(expected)
    assert read_output_files(output, "repaired") == repaired
    assert to_multiset(output.read("lost")) == to_multiset(lost)


def test_restore(spark, tables, output):
    contents = tables.contents()
    digests_by_path = defaultdict(set)
    for row in tables.rows("captures"):
        if row["file_path"] and row["digest"] is not None:
            digests_by_path[row["file_path"]].add(row["digest"])
    bodies = [
        r.body
        for file in tables.rows("warc_files")
        for r in plain.read_warc(file["content"])
        if r.is_response
    ]
    copies_by_digest = {plain.sha1_base32(body): ("archive", body) for body in bodies}
    copies_by_digest |= {
        plain.sha1_base32(body): ("store", body) for body in contents.values()
    }

    expected = []
    for path, digests in digests_by_path.items():
        if path not in contents or plain.sha1_base32(contents[path]) not in digests:
            source, body = (
                copies_by_digest.get(*digests, ("none", None))
                if len(digests) == 1
                else ("ambiguous", None)
            )
            expected.append(
                (
                    path,
                    source,
                    *(
                        (None, None)
                        if body is None
                        else (len(body), plain.sha256_hex(body))
                    ),
                )
            )
    inputs = load_tables(spark, tables.path, "captures", "payloads", "warc_files")
    assert to_multiset(repairs.restore(*inputs, output)) == to_multiset(expected)
    assert to_multiset(output.read("to_fetch"), "file_path") == to_multiset(
        [row[:1] for row in expected if row[2] is None]
    )


def test_restore_skips_already_restored_files(spark, output, tmp_path):
    original_bodies = {
        "lost": b"twin",
        "cut": b"archived",
        "empty": b"",
        "gone": b"nowhere",
    }
    blocks = [b"HTTP/1.0 200 OK\r\n\r\narchived", b"HTTP/1.0 404 Not Found"]
    archive = b"".join(
        plain.build_warc_member({"WARC-Type": "response"}, block) for block in blocks
    )
    rows_by_table = {
        "captures": [
            {"file_path": path, "digest": plain.sha1_base32(body)}
            for path, body in original_bodies.items()
        ],
        "payloads": [("other", b"twin"), ("cut", b"arch")],
        "warc_files": [("old.warc.gz", archive + b"damage")],
    }
    captures, payloads, files = load_tables(
        spark, Tables.write(tmp_path, rows_by_table).path, *rows_by_table
    )
    repairs.restore(captures, payloads, files, output)
    restored = output.read("restored")
    assert to_multiset(restored) == to_multiset(list(original_bodies.items())[:3])
    assert to_multiset(
        repairs.restore(captures, restored, files, output)
    ) == to_multiset([("gone", "none", None, None)])


def test_restore_reads_multi_file_parquet_tables(spark, output, tmp_path):
    def create_multi_file_table(table: str, rows: list):
        create_df(spark, table, rows).write.option("maxRecordsPerFile", 1).parquet(
            str(tmp_path / table)
        )
        df = spark.read.parquet(str(tmp_path / table))
        assert len(df.inputFiles()) > 1
        return df

    def build_archive(body: bytes) -> bytes:
        return plain.build_warc_member(
            {"WARC-Type": "response"}, b"HTTP/1.0 200 OK\r\n\r\n" + body
        )

    original_bodies = {
        "lost": b"twin",
        "cut": b"first",
        "absent": b"second",
        "gone": b"nowhere",
    }
    captures = create_multi_file_table(
        "captures",
        [
            {"file_path": path, "digest": plain.sha1_base32(body)}
            for path, body in original_bodies.items()
        ],
    )
    payloads = create_multi_file_table(
        "payloads", [("other", b"twin"), ("cut", b"fir")]
    )
    files = create_multi_file_table(
        "warc_files",
        [
            ("a.warc.gz", build_archive(b"first")),
            ("b.warc.gz", build_archive(b"second")),
        ],
    )
    report = repairs.restore(captures, payloads, files, output)
    assert to_multiset(report, "file_path", "source") == to_multiset(
        zip(original_bodies, ["store", "archive", "archive", "none"])
    )
    assert to_multiset(output.read("restored")) == to_multiset(
        list(original_bodies.items())[:3]
    )
