"""Test extracts, browsable copies and the full-text index against pure Python reference implementations."""

import csv
import html
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from pagekeep.plans.extracts import extract
from pagekeep.plans.replay import publish_browsable
from pagekeep.plans.text_index import TextIndex
from pagekeep.queries.manifests import build_search_index, publish_browsable_copy
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import load_tables
from tests import plain
from tests.support import Tables, to_multiset, create_df, collect_scan_metrics

LINK_PATTERN = re.compile(rb"""(?i)((?:href|src)=["']?)([^"'\s>]+)(?=["'\s>])""")

# Splits a URI reference into its components, based on RFC 3986, Appendix B.
URL_COMPONENTS_PATTERN = re.compile(
    r"(?s)(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
)


def get_stored_payloads(tables: Tables) -> dict[tuple[str, str], bytes]:
    payloads = tables.contents()
    rows = [
        row
        for row in plain.filter_valid_captures(tables.rows("manifests"), "200")
        if row["file_path"] in payloads
    ]
    rows.sort(key=lambda row: row["file_path"], reverse=True)
    return {
        (row["page"], row["capture_time"]): payloads[row["file_path"]] for row in rows
    }


def create_manifest_and_payloads(spark, *captures: tuple[str, str, bytes]):
    rows = [
        (url, timestamp, "200", str(i))
        for i, (url, timestamp, _) in enumerate(captures)
    ]
    manifest_df = create_df(
        spark,
        "url_origin string, capture_time string, response string, file_path string",
        rows,
    )
    return manifest_df, create_df(
        spark, "payloads", [(str(i), capture[2]) for i, capture in enumerate(captures)]
    )


def resolve_linked_page(link: str, base_page: str) -> str | None:
    scheme, authority, path, query = URL_COMPONENTS_PATTERN.match(link).groups()
    _, base_authority, base_path, base_query = URL_COMPONENTS_PATTERN.match(
        f"http://{base_page}"
    ).groups()
    if scheme and not (authority and scheme.lower() in ("http", "https")):
        return None
    if not authority and not path:
        return plain.page(
            f"http:{base_authority}{base_path}{query or base_query or ''}"
        )
    if not authority and not path.startswith("/"):
        path = base_path[: base_path.rfind("/") + 1] + path
    resolved, segments = [], path.split("/")[1:]
    for segment in segments + [""] * (segments[-1:] in (["."], [".."])):
        resolved = (
            resolved[:-1]
            if segment == ".."
            else resolved if segment == "." else [*resolved, segment]
        )
    return plain.page(
        f"http:{authority or base_authority}/{'/'.join(resolved)}{query or ''}"
    )


def test_extract_writes_matching_records_per_collection(spark, tables, tmp_path):
    candidates = {}
    for file_name, content in sorted(
        tuple(file.values()) for file in tables.rows("warc_files")
    ):
        for record in plain.read_warc(content):
            uri = record.headers.get("warc-target-uri")
            date = record.headers.get("warc-date", "")
            captured_at = plain.parse_timestamp(re.sub("[-T:Z]", "", date))
            if (
                record.is_response
                and plain.page(uri)
                and captured_at
                and plain.format_iso(captured_at) == date
            ):
                candidate = plain.page(uri), captured_at.timestamp(), file_name, record
                candidates.setdefault(
                    (uri, date, plain.sha256_hex(record.body)), candidate
                )
    expected_members, unmatched_links = {}, set()
    for row in tables.rows("curated_urls"):
        for link, (page, epoch) in plain.parse_requests([row]).items():
            matches = {
                (
                    row["collection_id"],
                    *dedup_key,
                    file_name,
                    record.offset,
                    len(record.member),
                ): record.member
                for dedup_key, (
                    record_page,
                    record_epoch,
                    file_name,
                    record,
                ) in candidates.items()
                if record_page.startswith(page)
                and abs(record_epoch - epoch) <= 7 * plain.DAY
            }
            expected_members |= matches
            unmatched_links |= (
                set() if matches else {(f"collection_id={row['collection_id']}", link)}
            )

    archive = extract(
        *load_tables(spark, tables.path, "curated_urls", "warc_files"),
        tmp_path,
        "all",
        **plain.LIST_FORMAT,
    )
    assert expected_members and to_multiset(
        archive.index().drop("file_name", "record_offset")
    ) == to_multiset(expected_members)
    written = [
        (folder.name, r.member)
        for folder in tmp_path.glob("*/*/collection-*")
        for r in plain.read_warc_folder(folder)
    ]
    assert to_multiset(written) == to_multiset(
        (f"collection-{row[0]}", member) for row, member in expected_members.items()
    )
    readers = {
        file: csv.DictReader(file.open(newline=""), delimiter=";")
        for file in tmp_path.rglob("*.csv")
    }
    assert to_multiset(
        (file.parent.name, row["Archive_Link"])
        for file in readers
        for row in readers[file]
    ) == to_multiset(unmatched_links)


def test_rewrites_links_to_nearest_capture_and_preserves_other_bytes(spark, tmp_path):
    page = (
        b'<a HREF=\'../b\xc3\xbc#\xff\'>caf\xe9</a><img src=gone.gif><a href="#top"><a href="" href=mailto:x>'
        b"<a href=//WWW.h/x/../b\xc3\xbc ><a href=/b\xc3\xbc"
    )
    linked_captures = [
        ("h/bü", f"2001010{day}000000", b"GIF href=/d/a ") for day in (1, 3, 7)
    ]
    output = VersionedOutput(spark, tmp_path)
    published_df = publish_browsable(
        *create_manifest_and_payloads(
            spark, ("h/d/a", "20010105000000", page), *linked_captures
        ),
        output,
    )
    rewritten_page = (
        b"<a HREF='/replay/20010103000000/h/b\xc3\xbc#\xff'>caf\xe9</a><img src=gone.gif>"
        b'<a href="/replay/20010105000000/h/d/a#top"><a href="" href=mailto:x>'
        b"<a href=/replay/20010103000000/h/b\xc3\xbc ><a href=/b\xc3\xbc"
    )
    unchanged = [
        (f"/replay/{timestamp}/{url}", 0, 0, content)
        for url, timestamp, content in linked_captures
    ]
    expected = [("/replay/20010105000000/h/d/a", 3, 2, rewritten_page), *unchanged]
    assert to_multiset(
        published_df, "address", "rewritten", "unresolved", "content"
    ) == to_multiset(expected)
    assert to_multiset(output.read("unresolved")) == to_multiset(
        ("h/d/a", "20010105000000", link) for link in ("gone.gif", "mailto:x")
    )


def test_browsable_copies_match_reference_link_rewriting(spark, tables):
    payloads = get_stored_payloads(tables)
    timestamps_by_page = defaultdict(list)
    expected = []
    for page, timestamp in sorted(payloads):
        timestamps_by_page[page].append(timestamp)
    for (page, timestamp), content in payloads.items():
        parts = LINK_PATTERN.split(content) if content.startswith(b"<") else [content]
        rewritten_count = 0
        for i in range(2, len(parts), 3):
            if (
                target := resolve_linked_page(parts[i].decode(errors="replace"), page)
            ) in timestamps_by_page:
                nearest = min(
                    timestamps_by_page[target],
                    key=lambda ts: abs(
                        plain.parse_timestamp(ts) - plain.parse_timestamp(timestamp)
                    ),
                )
                parts[i] = f"/replay/{nearest}/{target}".encode() + b"".join(
                    parts[i].partition(b"#")[1:]
                )
                rewritten_count += 1
        expected.append(
            (
                page,
                timestamp,
                rewritten_count,
                len(parts) // 3 - rewritten_count,
                plain.sha256_hex(b"".join(parts)),
            )
        )
    assert to_multiset(publish_browsable_copy(spark, tables.path)) == to_multiset(
        expected
    )


def test_search_index_matches_reference_word_positions(spark, tables):
    postings = defaultdict(list)
    for capture_key, content in get_stored_payloads(tables).items():
        is_utf8 = content.decode(errors="ignore").encode() == content
        text = html.unescape(
            re.sub("<[^>]*>?", " ", content.decode("utf-8" if is_utf8 else "latin-1"))
        )
        runs = groupby(
            text if content.startswith(b"<") else "",
            lambda char: char.isalpha() or char.isdecimal(),
        )
        for position, word in enumerate(
            ("".join(run).lower() for is_word, run in runs if is_word), 1
        ):
            postings[word, *capture_key].append(str(position))
    document_frequency = Counter(word for word, *_ in postings)
    expected = [
        (*key, len(positions), ",".join(positions), document_frequency[key[0]])
        for key, positions in postings.items()
    ]
    assert to_multiset(build_search_index(spark, tables.path)) == to_multiset(expected)


@pytest.fixture(scope="module")
def small_index(spark, tmp_path_factory) -> TextIndex:
    pages = {
        "a": b"<p>To be, or not<br>to BE <unclosed to be",
        "b": b"<p>be to caf\xe9 &lt;b&gt; x&#1;y &#" + b"9" * 5_000 + b";z",
        "c": "<p>Caf&eacute; CAFÉ caf&#xE9; &amp;lt; ΟΔΟΣ".encode(),
        "d": b"to be, but not markup",
    }
    output = VersionedOutput(spark, tmp_path_factory.mktemp("index"))
    TextIndex.build(
        *create_manifest_and_payloads(
            spark, *((url, "20010101000000", page) for url, page in pages.items())
        ),
        output,
    )
    return TextIndex(output)


@pytest.mark.parametrize(
    "phrase, expected",
    [
        ("TO be!", {"a/": [1, 5]}),
        ("café", {"b/": [3], "c/": [1, 2, 3]}),
        ("café café lt οδος", {"c/": [2]}),
        ("b x y z", {"b/": [4]}),
        ("be be", {}),
        ("...", {}),
    ],
)
def test_stored_index_finds_words_and_phrases(small_index, phrase, expected):
    assert {
        row.page: row.positions for row in small_index.search(phrase).collect()
    } == expected


def test_single_word_search_scans_one_shard(small_index):
    assert collect_scan_metrics(small_index.search("be"), "positions")["numFiles"] == 1
    assert collect_scan_metrics(small_index.entries(), "positions")["numFiles"] > 3
