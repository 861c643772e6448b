"""Tests for streaming bodies from chunks or a mirror, verified against the bytes of the output files."""

import hashlib
import posixpath
import random
import tracemalloc
import zlib
from collections import Counter

import pytest

from pagekeep.functions.media import TYPE_BY_EXTENSION
from pagekeep.plans.convert import convert
from pagekeep.sources import mirror
from pagekeep.sources.tables import load
from pagekeep.sources.warc_streaming import compute_record_metadata, iter_member_chunks
from tests import plain
from tests.support import Tables, to_multiset, collect_dicts, create_df, to_local_path

ROW_SCHEMA = "url_origin string, capture_time string, response string, file_path string"
CAPTURE_TIME = "20030409193011"
LARGE_BODY = random.Random(0).randbytes(1_500_000)


def expected_log(tables: Tables, chunk_bytes: int) -> Counter:
    contents, records = tables.contents(), set()
    for row in plain.filter_valid_captures(tables.rows("manifests")):
        if (
            row["status"] not in ("404", "500")
            and (body := contents.get(row["file_path"])) is not None
        ):
            content_type = TYPE_BY_EXTENSION.get(
                posixpath.splitext(row["file_path"])[1][1:].lower(), "text/html"
            )
            block = (
                f"HTTP/1.0 200 OK\r\nContent-Type: {content_type}\r\n\r\n".encode()
                + body
            )
            sizes = max(-(-len(body) // chunk_bytes), 1), len(body)
            digests = (f"sha1:{plain.sha1_base32(part)}" for part in (body, block))
            records.add(
                (
                    row["url_origin"],
                    row["capture_time"],
                    row["file_path"],
                    *sizes,
                    *digests,
                )
            )
    return to_multiset(records)


def read_verified_records(archive) -> list[tuple[dict, plain.Record]]:
    """Return each index row paired with the WARC record at its offset, verifying the record's digests."""
    verified = []
    for row in collect_dicts(archive.index()):
        content = (to_local_path(archive.folder) / row["file_name"]).read_bytes()
        (record,) = plain.read_warc(
            content[row["record_offset"] :][: row["record_bytes"]]
        )
        assert (
            record.headers["warc-block-digest"]
            == f"sha1:{plain.sha1_base32(record.block)}"
        )
        assert (
            record.headers["warc-payload-digest"]
            == f"sha1:{plain.sha1_base32(record.body)}"
        )
        assert record.is_response and row["body_bytes"] == len(record.body)
        verified.append((row, record))
    record_ids = {
        record.headers["warc-record-id"]
        for record in plain.read_warc_folder(to_local_path(archive.folder))
    }
    assert len(record_ids) == len(verified)
    return verified


def test_body_streaming_uses_bounded_memory():
    def iter_body():
        return (LARGE_BODY[:100_000] for _ in range(300))

    decompressor = zlib.decompressobj(31)
    record_hash = hashlib.sha1()
    bounds = []
    tracemalloc.start()
    metadata = compute_record_metadata(b"head", iter_body())
    for chunk, max_remaining_bytes in iter_member_chunks(
        b"WARC/1.0\r\n", b"head", metadata, iter_body()
    ):
        record_hash.update(
            decompressor.decompress(chunk).rpartition(b"Content-Length: ")[2]
        )
        bounds.append((len(chunk), max_remaining_bytes))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2_000_000 and decompressor.eof
    assert (
        record_hash.digest()
        == hashlib.sha1(
            b"30000004\r\n\r\nhead" + b"".join(iter_body()) + b"\r\n\r\n"
        ).digest()
    )
    assert bounds[0][1] >= sum(size for size, _ in bounds[1:]) and bounds[-1][1] == 0


def test_raises_when_body_changes_between_passes():
    with pytest.raises(OSError, match="changed"):
        list(
            iter_member_chunks(
                b"", b"", compute_record_metadata(b"", [b"one"]), [b"two"]
            )
        )


@pytest.mark.parametrize(
    "layout", [{"single_file": True}, {"max_file_bytes": 100_000}], ids=str
)
def test_convert_streams_large_mirror_files(spark, tmp_path, monkeypatch, layout):
    monkeypatch.setattr(mirror, "LARGEST_HELD_FILE", 1_000)
    bodies = {"film.pdf": LARGE_BODY, "note": b"small"}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    rows = [
        ("u", CAPTURE_TIME, "200", path) for path in (*bodies, "film.pdf", "gone")
    ] + [("u", CAPTURE_TIME, "404", "film.pdf")]
    conversion = convert(
        create_df(spark, ROW_SCHEMA, rows),
        tmp_path,
        tmp_path / "out",
        "all",
        log_digests=True,
        **layout,
    )
    assert tuple(conversion.summary().first()) == (3, 1, 0, 1, 5)
    for row, record in read_verified_records(conversion.archive):
        assert record.body == (
            b"" if record.status == "404" else bodies[row["file_path"]]
        )
        assert row["body_sha256"] == plain.sha256_hex(record.body)
        assert row["content_type"] == record.http_headers["content-type"]
