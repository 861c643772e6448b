"""Spark data source for writing the `warc` format. Each task compresses its records and appends them to its own files.

    register(spark)
    serialize_records(records).write.format("warc").option("stem", "kids").mode("append").save(folder_uri)

Each row supplies its record, if it has one, in one of these forms:

* `record`: the uncompressed record bytes
* `member`: a precompressed gzip member, or a chunk of one if `following` gives an upper bound on the remaining bytes
* `large_file`: the `folder` and `name` of a body to stream; `record` and `http_head` then hold the headers

The `stem` option sets the start of each file name, and a `stem` column overrides it. All other columns go into the
*log*, a Parquet table in the `log` subfolder that stores the location of each row's record. `files.json` lists the files
and their sizes. Both prepend the `prefix` option to each file name. Only a single-record file can exceed the
`max_file_bytes` option.

Spark commits one attempt per task, and only those files are renamed to their final names, after all tasks succeed. On
an object store, where a rename is a copy, archive files are written directly to their final names: a killed attempt can
then leave an orphaned file, but it is never listed.
"""

import itertools
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagekeep.sources.storage import Folder
from pagekeep.sources.warc_reader import GZIP_WBITS
from pagekeep.sources.warc_streaming import compute_record_metadata, iter_member_chunks

# The file size that the WARC standard recommends.
DEFAULT_MAX_FILE_BYTES = 1_000_000_000
WARC_SUFFIX = ".warc.gz"
LOG_DIR = "log"
FILE_SIZES_NAME = "files.json"

_RECORD_COLUMNS = ("stem", "record", "member", "following", "large_file", "http_head")
_LOCATION_COLUMN_TYPES = {
    "file_name": "string",
    "record_offset": "long",
    "record_bytes": "long",
}
_MAX_CONCURRENT_RENAMES = 16

_registered_sessions: WeakSet[SparkSession] = WeakSet()
_registration_lock = Lock()


def register(spark: SparkSession) -> None:
    """Register the `warc` format with `spark` for writes from the calling thread."""
    # Spark resolves formats through the thread's active session, and a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _registration_lock:
        if spark not in _registered_sessions:
            spark.dataSource.register(WarcDataSource)
            _registered_sessions.add(spark)


def build_log_schema(input_schema: StructType) -> StructType:
    schema = StructType(
        [
            field
            for field in input_schema
            if field.name not in (*_RECORD_COLUMNS, *_LOCATION_COLUMN_TYPES)
        ]
    )
    for name, data_type in _LOCATION_COLUMN_TYPES.items():
        schema = schema.add(name, data_type)
    return schema.toNullable()


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "the warc format only appends; write_warc replaces an archive"
            )
        return _WarcWriter(
            folder=Folder(self.options["path"]),
            logged=to_arrow_schema(build_log_schema(schema)),
            stem=self.options.get("stem", "part"),
            prefix=self.options.get("prefix", ""),
            max_file_bytes=int(
                self.options.get("max_file_bytes", DEFAULT_MAX_FILE_BYTES)
            ),
            unfinished=f"_unfinished-{uuid.uuid4().hex[:12]}",
        )


@dataclass
class _WarcCommitMessage(WriterCommitMessage):
    drafts: dict[str, str]  # final name -> staging path
    sizes: dict[str, int]  # archive file name -> size in bytes


@dataclass
class _WarcWriter(DataSourceArrowWriter):
    folder: Folder
    logged: pa.Schema
    stem: str
    prefix: str
    max_file_bytes: int
    unfinished: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        attempt = _Attempt(
            self, f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}"
        )
        with attempt, attempt.create_log() as stream, pq.ParquetWriter(
            stream, self.logged
        ) as log_writer:
            for batch in iterator:
                log_writer.write_batch(self._write_batch(batch, attempt))
        return attempt.written

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        staging_paths = {
            name: path
            for message in messages
            for name, path in message.drafts.items()
            if path != name
        }
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(self.folder.rename, staging_paths.values(), staging_paths))
        sizes = (
            json.loads(self.folder.read(FILE_SIZES_NAME))
            if self.folder.size(FILE_SIZES_NAME)
            else {}
        )
        sizes |= {
            self.prefix + name: size
            for message in messages
            for name, size in message.sizes.items()
        }
        self.folder.write(
            FILE_SIZES_NAME, [json.dumps(sizes, sort_keys=True, indent=0).encode()]
        )
        self.folder.discard(self.unfinished)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        for path in [
            *(
                path
                for message in messages
                if message
                for path in message.drafts.values()
            ),
            self.unfinished,
        ]:
            self.folder.discard(path)

    def _write_batch(
        self, batch: pa.RecordBatch, attempt: "_Attempt"
    ) -> pa.RecordBatch:
        """Write the batch's records and return its log rows. For a chunked member, only the last row is logged."""
        record_columns = [
            name for name in _RECORD_COLUMNS if name in batch.schema.names
        ]
        locations = {}
        for row_index, row in enumerate(batch.select(record_columns).to_pylist()):
            location = (None, None, None)
            for chunk, max_remaining_bytes in _get_record_chunks(row):
                location = attempt.append(
                    row.get("stem") or self.stem, chunk, max_remaining_bytes
                )
            if not row.get("following"):
                locations[row_index] = location
        columns = (
            batch.select(self.logged.names[: -len(_LOCATION_COLUMN_TYPES)])
            .take(pa.array(locations, pa.int64()))
            .columns
        )
        columns += [
            [location[i] for location in locations.values()]
            for i in range(len(_LOCATION_COLUMN_TYPES))
        ]
        return pa.record_batch(columns, schema=self.logged)


class _Attempt:
    """Output files of one task attempt. Names are unique, so retried or speculative attempts can't collide."""

    def __init__(self, writer: _WarcWriter, label: str):
        self.written = _WarcCommitMessage({}, {})
        self._writer = writer
        self._label = label
        self._numbers = itertools.count()
        self._stream = self._stem = self._name = None
        self._record_start = self._size = 0

    def __enter__(self) -> None:
        pass

    def __exit__(self, error_type, error, traceback) -> None:
        self._close_file()
        for staging_path in self.written.drafts.values() if error else ():
            self._writer.folder.discard(staging_path)

    def create_log(self) -> pa.NativeFile:
        return self._create(
            f"{LOG_DIR}/part-{self._label}.parquet",
            f"{self._writer.unfinished}/{self._label}.log",
        )

    def append(
        self, stem: str, chunk: bytes, max_remaining_bytes: int
    ) -> tuple[str, int, int]:
        """Write a chunk of a gzip member and return the member's file name, offset and bytes written so far."""
        if self._size == self._record_start:
            if (
                stem != self._stem
                or self._size + len(chunk) + max_remaining_bytes
                > self._writer.max_file_bytes
            ):
                self._start_file(stem)
        self._stream.write(chunk)
        self._size += len(chunk)
        location = (
            self._writer.prefix + self._name,
            self._record_start,
            self._size - self._record_start,
        )
        if not max_remaining_bytes:
            self._record_start = self._size
        return location

    def _start_file(self, stem: str) -> None:
        self._close_file()
        file_id = f"{self._label}-{next(self._numbers):03d}"
        self._stem, self._name, self._record_start, self._size = (
            stem,
            f"{stem}-{file_id}{WARC_SUFFIX}",
            0,
            0,
        )
        staging_path = (
            self._name
            if self._writer.folder.is_object_store
            else f"{self._writer.unfinished}/{file_id}.open"
        )
        self._stream = self._create(self._name, staging_path)

    def _close_file(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self.written.sizes[self._name] = self._size

    def _create(self, name: str, staging_path: str) -> pa.NativeFile:
        self.written.drafts[name] = staging_path
        return self._writer.folder.create(staging_path)


def _get_record_chunks(row: dict) -> Iterable[tuple[bytes, int]]:
    if file := row.get("large_file"):
        folder = Folder(file["folder"])
        metadata = compute_record_metadata(
            row["http_head"], folder.pieces(file["name"])
        )
        return iter_member_chunks(
            row["record"], row["http_head"], metadata, folder.pieces(file["name"])
        )
    if row.get("member") is not None:
        return [(row["member"], row.get("following") or 0)]
    return (
        [(zlib.compress(row["record"], wbits=GZIP_WBITS), 0)]
        if row.get("record")
        else []
    )
