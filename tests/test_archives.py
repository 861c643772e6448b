"""Test jobs that process existing archives against a pure Python reference WARC reader."""

import gzip
import hashlib
import io
import random
import re
import tracemalloc
from collections import defaultdict

from pagekeep.plans import archives
from pagekeep.plans.convert import convert_files
from pagekeep.queries.archives import (
    append_to_archives,
    merge_archives,
    unpack_archives,
    verify_archives,
)
from pagekeep.sources import warc_reader
from pagekeep.sources.files import list_folder
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import load, load_tables
from pagekeep.sources.warc_reader import select_corrupt_files, select_records, scan_warc
from tests import plain
from tests.support import to_multiset, collect_dicts


def readable(tables) -> list[tuple[str, plain.Record]]:
    return [
        (file["file_name"], r)
        for file in tables.rows("warc_files")
        for r in plain.read_warc(file["content"])
    ]


def get_response_records(tables) -> list[tuple[str, plain.Record]]:
    return [
        (file_name, record)
        for file_name, record in readable(tables)
        if record.is_response
    ]


def test_index_matches_reference(spark, tables, tmp_path):
    expected = []
    for file_name, record in readable(tables):
        warc_type, uri, date = (
            record.headers.get(header)
            for header in ("warc-type", "warc-target-uri", "warc-date")
        )
        http_fields = (
            (record.status, record.http_headers.get("content-type"))
            if record.is_response
            else (None, None)
        )
        expected.append(
            (
                file_name,
                record.offset,
                len(record.member),
                warc_type,
                uri,
                date,
                plain.page(uri),
                *http_fields,
            )
        )
    output = VersionedOutput(spark, tmp_path / "index")
    files_df = list_folder(
        spark, tables.lay_out("warc_files", tmp_path / "files"), recursive=True
    )
    assert to_multiset(archives.build_index(files_df, output)) == to_multiset(expected)

    sort_keys = [
        (row["page"] or "", row["warc_date"] or "")
        for row in collect_dicts(output.read("index"))
    ]
    assert sort_keys == sorted(sort_keys)
    corrupt_df = verify_archives(spark, tables.path).filter("verdict = 'broken'")
    assert to_multiset(
        output.read("damaged_files"), "file_name", "unread_bytes"
    ) == to_multiset(corrupt_df, "file_name", "unread_bytes")


def test_split_scan_matches_whole_file_scan(spark, odd, tmp_path):
    # Synthetic case: an uncompressed gzip member whose body is itself an archive, creating false record boundaries.
    inner = odd.rows("warc_files")[0]["content"]
    outer = gzip.compress(
        gzip.decompress(plain.build_warc_member({"WARC-Type": "resource"}, inner)),
        compresslevel=0,
    )
    (tmp_path / "nested.warc.gz").write_bytes(inner + outer + inner)
    files_df = list_folder(spark, odd.lay_out("warc_files", tmp_path), recursive=True)
    unsplit_df = scan_warc(files_df, bodies=True)
    for split_bytes in (90, 700):
        split_df = scan_warc(files_df, bodies=True, split_bytes=split_bytes)
        assert split_df.count() > unsplit_df.count()
        assert to_multiset(select_records(split_df)) == to_multiset(
            select_records(unsplit_df)
        )
        assert to_multiset(select_corrupt_files(split_df)) == to_multiset(
            select_corrupt_files(unsplit_df)
        )


def test_streamed_and_buffered_scans_report_same_offsets_digests_and_corruption(
    spark, odd, tmp_path
):
    # Store records uncompressed so the block's first blank line crosses the first read chunk's boundary as the size grows.
    blocks = [b"x" * size + b"\r\n\r\nbody" for size in range(16_250, 16_384)] + [
        b"",
        b"y" * 40_000,
        b"z\r\n\r\n",
    ]
    records = [
        gzip.decompress(plain.build_warc_member({"WARC-Type": "resource"}, block))
        for block in blocks
    ]
    (tmp_path / "late.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in records)
    )
    # Synthetic corruption: one record with trailing bytes, one truncated, and one with an invalid terminator.
    for i, record in enumerate(
        [records[-2] + b"\r\n\r\n", records[-2][:-9], records[-2][:-1] + b"!"]
    ):
        (tmp_path / f"damaged{i}.warc.gz").write_bytes(gzip.compress(record, 0))
    files_df = list_folder(spark, odd.lay_out("warc_files", tmp_path), recursive=True)
    buffered_df, streamed_df = (
        scan_warc(files_df, digests=True, held_bytes=size).drop("http_head", "body")
        for size in (1 << 30, 1)
    )
    assert to_multiset(streamed_df) == to_multiset(buffered_df)


def test_verifies_large_record_with_bounded_memory(spark, tmp_path):
    body = random.Random(0).randbytes(1 << 20) * 24
    block = b"HTTP/1.0 200 OK\r\n\r\n" + body
    for name, hashed_body in {"altered": b"another body", "intact": body}.items():
        digest_inputs = {"WARC-Block-Digest": block, "WARC-Payload-Digest": hashed_body}
        headers = {
            header: "sha1:" + plain.sha1_base32(content)
            for header, content in digest_inputs.items()
        }
        member = plain.build_warc_member({"WARC-Type": "response"} | headers, block)
        (tmp_path / name).write_bytes(member)
    (tmp_path / "broken").write_bytes(member[:-1])
    verdicts = to_multiset(
        archives.verify(list_folder(spark, tmp_path)), "file_name", "verdict"
    )
    assert verdicts == to_multiset(
        [(name, name) for name in ("altered", "intact", "broken")]
    )

    tracemalloc.start()
    [(size, _, record)] = warc_reader._iter_records(
        io.BytesIO(member), 0, len(member), held_bytes=100_000
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (size, record.body_sha1) == (
        len(member),
        hashlib.sha1(body).hexdigest(),
    ) and peak_bytes < 1 << 20


def test_verify_matches_reference(spark, tables):
    def has_digest_mismatch(record, header, content):
        return record.headers.get(header) not in (
            None,
            "sha1:" + plain.sha1_base32(content),
        )

    expected = []
    for file in tables.rows("warc_files"):
        records = plain.read_warc(file["content"])
        unread_bytes = len(file["content"]) - sum(
            len(record.member) for record in records
        )
        block_mismatches = sum(
            has_digest_mismatch(r, "warc-block-digest", r.block) for r in records
        )
        payload_mismatches = sum(
            r.is_response and has_digest_mismatch(r, "warc-payload-digest", r.body)
            for r in records
        )
        unchecked_count = sum(
            r.is_response and not any(name.endswith("digest") for name in r.headers)
            for r in records
        )
        conditions = {
            "empty": not file["content"],
            "broken": unread_bytes,
            "altered": block_mismatches or payload_mismatches,
            "intact": True,
        }
        verdict = next(filter(conditions.get, conditions))
        expected.append(
            (
                file["file_name"],
                len(records),
                unread_bytes,
                block_mismatches,
                payload_mismatches,
                unchecked_count,
                verdict,
            )
        )
    assert to_multiset(verify_archives(spark, tables.path)) == to_multiset(expected)


def test_merge_matches_reference(spark, tables):
    locations_by_key = defaultdict(list)
    for file_name, r in get_response_records(tables):
        dedup_key = (
            r.headers.get("warc-target-uri", ""),
            r.headers.get("warc-date", ""),
            plain.sha256_hex(r.body),
        )
        locations_by_key[dedup_key].append((file_name, r.offset))
    expected = [
        (*dedup_key, *min(locations), len(locations))
        for dedup_key, locations in locations_by_key.items()
    ]
    assert to_multiset(merge_archives(spark, tables.path)) == to_multiset(expected)


def test_merge_preserves_record_bytes_and_is_idempotent(spark, odd, tmp_path):
    merged = archives.merge(load(spark, odd.path, "warc_files"), tmp_path, "once")
    members = {
        (file_name, record.offset): record.member
        for file_name, record in get_response_records(odd)
    }
    expected_members = sorted(
        members[row["source_file"], row["source_offset"]]
        for row in collect_dicts(merged.index())
    )
    assert (
        sorted(record.member for record in plain.read_warc_folder(tmp_path / "once"))
        == expected_members
    )

    files_df = list_folder(spark, tmp_path / "once", recursive=True).filter(
        "endswith(file_name, '.warc.gz')"
    )
    archives.merge(files_df, tmp_path, "twice")
    assert (
        sorted(record.member for record in plain.read_warc_folder(tmp_path / "twice"))
        == expected_members
    )


def test_unpack_matches_reference(spark, tables):
    def to_capture_time(warc_date):
        digits = re.sub("[-T:Z]", "", warc_date or "")
        return (
            digits
            if plain.parse_timestamp(digits)
            and plain.format_iso(plain.parse_timestamp(digits)) == warc_date
            else None
        )

    expected = [
        (
            file_name,
            r.offset,
            r.headers.get("warc-target-uri"),
            to_capture_time(r.headers.get("warc-date")),
            r.status,
        )
        + (r.http_headers.get("location"), len(r.body), plain.sha256_hex(r.body))
        for file_name, r in get_response_records(tables)
    ]
    unpacked_df = unpack_archives(spark, tables.path)
    assert to_multiset(unpacked_df.drop("file_path")) == to_multiset(expected)
    assert all(
        row["body_sha256"] in row["file_path"] for row in collect_dicts(unpacked_df)
    )


def test_unpack_and_convert_round_trip_preserves_bodies(spark, odd, tmp_path):
    output = VersionedOutput(spark, tmp_path / "unpacked")
    archives.unpack(load(spark, odd.path, "warc_files"), output)
    convert_files(
        list_folder(spark, f"{output.parts()[0]}/manifest"),
        output.read("payloads"),
        tmp_path,
        "again",
    )
    bodies = sorted(
        record.body for record in plain.read_warc_folder(tmp_path / "again")
    )
    assert bodies == sorted(record.body for _, record in get_response_records(odd))


def test_append_matches_reference(spark, tables):
    existing_keys = {
        (r.headers.get("warc-target-uri"), r.headers.get("warc-date"))
        for _, r in get_response_records(tables)
    }
    payloads, expected = tables.contents(), set()
    error_responses = {
        "404": ("404 Not Found", b""),
        "500": ("500 Internal Server Error", b""),
    }
    for row in plain.filter_valid_captures(tables.rows("manifests")):
        capture_key = plain.escape_newlines(row["url_origin"]), plain.format_iso(
            plain.parse_timestamp(row["capture_time"])
        )
        status_line, body = error_responses.get(
            row["status"], ("200 OK", payloads.get(row["file_path"]))
        )
        if (
            body is not None
            and (plain.strip(capture_key[0]), capture_key[1]) not in existing_keys
        ):
            expected.add((*capture_key, status_line, plain.sha256_hex(body)))
    assert to_multiset(append_to_archives(spark, tables.path)) == to_multiset(expected)


def test_append_is_idempotent(spark, odd, tmp_path):
    job_args = (
        *load_tables(spark, odd.path, "manifests", "payloads", "warc_files"),
        tmp_path,
        "more",
    )
    appended_count = archives.extend(*job_args).index().count()
    assert archives.extend(*job_args).index().count() == 0
    assert len(plain.read_warc_folder(tmp_path)) == appended_count > 0
