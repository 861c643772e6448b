"""Build gzip members for records whose bodies are too large to fit in memory.

A record's length and digests precede its body, so the body is read twice: once by `compute_record_metadata`, and once
to compress it. Each pass holds only one chunk in memory at a time.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pagekeep.sources.warc_reader import GZIP_WBITS

# The rest of the WARC header, after the prefix that doesn't depend on the body.
_HEADER_SUFFIX_TEMPLATE = (
    "WARC-Payload-Digest: {payload_digest}\r\n"
    "WARC-Block-Digest: {block_digest}\r\n"
    "Content-Type: application/http; msgtype=response\r\n"
    "Content-Length: {block_bytes}\r\n\r\n"
)


class RecordMetadata(NamedTuple):
    pieces: int
    body_bytes: int
    payload_digest: str
    block_digest: str


def compute_record_metadata(
    http_header: bytes, body: Iterable[bytes]
) -> RecordMetadata:
    num_chunks = 0
    body_bytes = 0
    hashers = (hashlib.sha1(), hashlib.sha1(http_header))
    for chunk in body:
        num_chunks = num_chunks + 1
        body_bytes = body_bytes + len(chunk)
        for hasher in hashers:
            hasher.update(chunk)
    return RecordMetadata(
        num_chunks,
        body_bytes,
        *(_format_sha1_digest(hasher.digest()) for hasher in hashers),
    )


def iter_member_chunks(
    header_prefix: bytes,
    http_header: bytes,
    metadata: RecordMetadata,
    body: Iterable[bytes],
) -> Iterator[tuple[bytes, int]]:
    """Yield the record's gzip member in chunks, each with an upper bound on the remaining bytes (0 for the last).

    Raises `OSError` if `body` does not match the payload digest in `metadata`.
    """
    header_suffix = _HEADER_SUFFIX_TEMPLATE.format(
        **metadata._asdict(), block_bytes=len(http_header) + metadata.body_bytes
    )
    headers = header_prefix + header_suffix.encode() + http_header
    # Deflate expands its input by at most 0.1% plus a few bytes.
    max_remaining_bytes = (len(headers) + metadata.body_bytes) * 1001 // 1000 + 64
    compressor = zlib.compressobj(wbits=GZIP_WBITS)
    hasher = hashlib.sha1()
    pending_chunk = compressor.compress(headers)
    for body_chunk in body:
        hasher.update(body_chunk)
        if compressed_chunk := compressor.compress(body_chunk):
            max_remaining_bytes -= len(pending_chunk)
            yield pending_chunk, max(max_remaining_bytes, 1)
            pending_chunk = compressed_chunk
    if _format_sha1_digest(hasher.digest()) != metadata.payload_digest:
        raise OSError("a body has changed while it was being archived")
    yield pending_chunk + compressor.compress(b"\r\n\r\n") + compressor.flush(), 0


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
