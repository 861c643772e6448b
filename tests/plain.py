"""Row-by-row reference implementations of the library's core definitions, in pure Python and independent of it."""

import base64
import gzip
import hashlib
import re
import zlib
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

LINK_PREFIX = "https://web.archive.example/web/"
LIST_FORMAT = {"link_header": "Archive_Link", "link_prefix": LINK_PREFIX}
DAY = 86_400


def strip(text):
    return text and text.strip(" \t\n\v\f\r")


def parse_timestamp(timestamp):
    timestamp = strip(timestamp) or ""
    if len(timestamp) != 14 or not (timestamp.isascii() and timestamp.isdigit()):
        return None
    try:
        return datetime(
            int(timestamp[:4]),
            *(int(timestamp[i : i + 2]) for i in range(4, 14, 2)),
            tzinfo=UTC,
        )
    except ValueError:
        return None


def format_timestamp(dt: datetime) -> str:
    return f"{dt.year:04d}{dt:%m%d%H%M%S}"


def format_iso(dt: datetime) -> str:
    return dt.isoformat().replace("+00:00", "Z")


def page(url):
    if url is None:
        return None
    authority, rest = re.fullmatch(r"(?ais)(?:https?://)?([^/?#]*)(.*)", url).groups()
    host = authority.lower().removeprefix("www.").removesuffix(":80")
    return f"{host}/{rest.partition('#')[0].removeprefix('/')}" if host else None


def extract_host(url):
    return page(url) and page(url).partition("/")[0]


def escape_newlines(url):
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def filter_valid_captures(rows: list[dict], status: str | None = None) -> list[dict]:
    return [
        {
            **row,
            "host": extract_host(row["url_origin"]),
            "page": page(row["url_origin"]),
            "capture_time": strip(row["capture_time"]),
            "epoch": int(parse_timestamp(row["capture_time"]).timestamp()),
            "status": strip(row["response"]),
        }
        for row in rows
        if page(row["url_origin"])
        and parse_timestamp(row["capture_time"])
        and status in (None, strip(row["response"]))
    ]


def parse_requests(curated_rows: list[dict]) -> dict[str, tuple[str, int]]:
    """Map each valid archive link to its normalized page URL and timestamp in epoch seconds."""
    matches = (
        re.match(re.escape(LINK_PREFIX) + "([0-9]+)/(.*)", row["archive_link"] or "")
        for row in curated_rows
    )
    return {
        match.string: (page(match[2]), int(parse_timestamp(match[1][:14]).timestamp()))
        for match in matches
        if match and page(match[2]) and parse_timestamp(match[1][:14])
    }


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = [line.decode(errors="replace").partition(":") for line in lines]
    return {name.lower(): strip(value) for name, _, value in reversed(pairs)}


@dataclass
class Record:
    offset: int
    member: bytes
    headers: dict[str, str]
    block: bytes

    @property
    def is_response(self) -> bool:
        return self.headers.get("warc-type") == "response"

    @property
    def body(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]

    @property
    def http_headers(self) -> dict[str, str]:
        return _parse_headers(self.block.partition(b"\r\n\r\n")[0].split(b"\r\n")[1:])

    @property
    def status(self):
        status_fields = self.block.partition(b"\r\n")[0].split()
        return status_fields[1].decode() if len(status_fields) > 1 else None


def read_warc(content: bytes) -> list[Record]:
    """Parse WARC records, stopping at the first corrupt gzip member or malformed record."""
    records, offset = [], 0
    while offset < len(content):
        decompressor = zlib.decompressobj(31)
        try:
            raw_header, _, rest = decompressor.decompress(content[offset:]).partition(
                b"\r\n\r\n"
            )
        except zlib.error:
            break
        version, *lines = raw_header.split(b"\r\n")
        headers = _parse_headers(lines)
        end = len(content) - len(decompressor.unused_data)
        length = headers.get("content-length", "")
        has_valid_header = version == b"WARC/1.0" and all(
            b":" in line for line in lines
        )
        if not (
            decompressor.eof
            and has_valid_header
            and length.isdigit()
            and rest[int(length) :] == b"\r\n\r\n"
        ):
            break
        records.append(Record(offset, content[offset:end], headers, rest[:-4]))
        offset = end
    return records


def read_warc_folder(folder: Path) -> list[Record]:
    """Read the records of all WARC files under `folder`, asserting that each file parses completely."""
    records = []
    for path in sorted(folder.rglob("*.warc.gz")):
        file_records = read_warc(path.read_bytes())
        assert sum(len(record.member) for record in file_records) == path.stat().st_size
        records += file_records
    return records


def build_warc_member(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {"Content-Length": len(block), **headers}.items()
    )
    return gzip.compress(
        f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", mtime=0
    )
