"""Client for a remote web archive: query its CDX index server and fetch unmodified capture bodies."""

import http.client
import json
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import quote, unquote_plus, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagekeep.sources.files import to_record_batches

# These indicate rate limiting or a server error, unless the archive is replaying a captured response.
_RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)
_URL_SAFE_CHARS = "!$%&'()*+,/:;=?@[]~"


class HttpResponse(NamedTuple):
    """An HTTP response. `is_memento` is True if the archive marks it as a replayed capture (RFC 7089)."""

    status: int
    body: bytes = b""
    location: str | None = None
    is_memento: bool = False


class _PassthroughResponseHandler(urllib.request.HTTPErrorProcessor):
    """Return responses without following redirects or raising on errors, since both can be valid captures."""

    def http_response(self, request, response):
        return response

    https_response = http_response


def http_get(url: str) -> HttpResponse:
    request = urllib.request.Request(url, headers={"User-Agent": "pagekeep"})
    with urllib.request.build_opener(_PassthroughResponseHandler).open(
        request, timeout=120
    ) as response:
        headers = response.headers
        return HttpResponse(
            response.status,
            response.read(),
            headers.get("Location"),
            "Memento-Datetime" in headers,
        )


@dataclass(frozen=True)
class RemoteArchive:
    """A remote archive client with its endpoints, concurrency limit and retry settings.

    `workers` is the number of Spark tasks, each with one connection. The default avoids overloading a public archive
    regardless of cluster size; increase it for a self-hosted archive.
    """

    index_url: str
    link_prefix: str
    workers: int = 5
    attempts: int = 3
    pause_seconds: float = 2.0
    page_rows: int = 10_000
    get: Callable[[str], HttpResponse] = http_get

    def list_captures(self, windows: DataFrame) -> DataFrame:
        """List the captures matching each `page` URL prefix between `window_start` and `window_end`.

        Each window also gets a sentinel row with no capture, whose `error` is null if the listing completed.
        """

        def list_window_captures(window: dict[str, Any]) -> Iterator[tuple]:
            error = None
            try:
                for capture_time, url_origin in self._listing(**window):
                    yield url_origin, capture_time, None
            except (ConnectionError, ValueError) as exc:
                error = repr(exc)
            yield None, None, error

        requests = windows.select("page", "window_start", "window_end")
        return self._ask_each(
            requests,
            list_window_captures,
            "url_origin string, capture_time string, error string",
        )

    def fetch_bodies(self, captures: DataFrame) -> DataFrame:
        """Fetch each capture, returning `url_archive`, `response`, `redirect_url` and `content`, or an `error`."""

        def fetch_capture(capture: dict[str, Any]) -> Iterator[tuple]:
            try:
                response = self._answer(
                    quote(capture["url_archive"], safe=_URL_SAFE_CHARS)
                )
                yield str(response.status), response.location, (
                    response.body if response.status < 300 else None
                ), None
            except ConnectionError as exc:
                yield None, None, None, repr(exc)

        raw_replay_url = F.concat(
            F.lit(self.link_prefix), "capture_time", F.lit("id_/"), "url_origin"
        )
        requests = captures.select(
            "url_origin", "capture_time", raw_replay_url.alias("url_archive")
        )
        return self._ask_each(
            requests,
            fetch_capture,
            "response string, redirect_url string, content binary, error string",
        )

    def _ask_each(
        self,
        requests: DataFrame,
        fetch: Callable[[dict[str, Any]], Iterable[tuple]],
        result_ddl: str,
    ) -> DataFrame:
        schema = StructType(
            requests.schema.fields + StructType.fromDDL(result_ddl).fields
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            request_rows = (
                request for batch in batches for request in batch.to_pylist()
            )
            return to_record_batches(
                (
                    (*row.values(), *result)
                    for row in request_rows
                    for result in fetch(row)
                ),
                arrow_schema,
            )

        return requests.repartition(self.workers).mapInArrow(fetch_partition, schema)

    def _answer(self, url: str) -> HttpResponse:
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                response = self.get(url)
            except (OSError, http.client.HTTPException) as exc:
                last_error = repr(exc)
                continue
            if response.is_memento or response.status < 400:
                return response
            if response.status not in _RETRYABLE_STATUS_CODES:
                raise ConnectionError(
                    f"the archive refused with status {response.status}"
                )
            last_error = f"status {response.status}"
        raise ConnectionError(f"{last_error} after {self.attempts} attempts")

    def _listing(
        self, page: str, window_start: str, window_end: str
    ) -> Iterator[list[str]]:
        query = {
            "url": page,
            "matchType": "prefix",
            "from": window_start,
            "to": window_end,
            "fl": "timestamp,original",
            "output": "json",
            "limit": self.page_rows,
            "showResumeKey": "true",
        }
        while True:
            response = self._answer(f"{self.index_url}?{urlencode(query)}")
            if response.status != 200:
                raise ConnectionError(f"status {response.status}")
            # Skip the header row. If more pages remain, the response ends with an empty row and a resume key.
            rows = json.loads(response.body.strip() or b"[]")[1:]
            yield from (row for row in rows if len(row) == 2)
            if not rows or len(rows[-1]) != 1:
                return
            query["resumeKey"] = unquote_plus(rows[-1][0])
