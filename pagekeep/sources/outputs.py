"""Versioned output folders with atomic commits.

A job writes to a *part*, a uniquely named subfolder, and commits it by creating the next numbered *commit file* in
`_published/`. Only one job can create that file, and doing so is atomic, so a job can fail at any point without
exposing partial output to readers or blocking other writers. An empty *marker* next to the commit file is named after
that file's contents, so a single directory listing returns the full commit history.

A part is either appended to the earlier parts or replaces them. Replaced parts stay on disk for in-flight readers;
`VersionedOutput.superseded` lists them for retention cleanup.

External tools don't need to read the commit log: `files.txt` in the output folder lists the current archive files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pagekeep.sources.storage import SparkFolder
from pagekeep.sources.tables import create_empty_df

FILE_LIST_NAME = "files.txt"

_COMMIT_MARKER_DIR = "_published"
_MAX_SEQUENTIAL_PART_LOOKUPS = 32


class ConflictError(RuntimeError):
    """Raised when a concurrent job has modified an output in a way that the current job can't reconcile."""


@dataclass(frozen=True)
class OutputSnapshot:
    """A point-in-time view of an output: its commit count (`turns`) and its part URIs, oldest first."""

    turns: int
    parts: list[str]


class VersionedOutput:
    """An output folder that supports concurrent readers and writers. Not thread-safe: use one instance per thread."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = SparkFolder(spark, path)
        self.uri = self._folder.uri
        self._known_markers: list[str] = []
        self._drafts: set[str] = set()

    @contextmanager
    def publish(self, label: str = "run", *, replace: bool = False) -> Iterator[str]:
        """Yield the URI of a new part, and commit it if the block exits without an error."""
        with self.draft(label) as part:
            yield part
            self.commit(part, replace=replace)

    @contextmanager
    def draft(self, label: str = "run") -> Iterator[str]:
        """Yield the URI of a new part, and delete it on exit unless it has been committed."""
        part_name = f"{label}-{uuid.uuid4().hex[:12]}"
        self._drafts.add(part_name)
        try:
            yield f"{self.uri}/{part_name}"
        finally:
            if part_name in self._drafts:
                self._drafts.remove(part_name)
                self._folder.discard(part_name)

    def commit(
        self, part: str, *, replace: bool = False, after: OutputSnapshot | None = None
    ) -> bool:
        """Commit a draft and return True, or return False without committing if the snapshot `after` is stale."""
        part_name = part.rpartition("/")[2]
        # The commit may succeed even if the storage call fails, so exclude the part from draft cleanup first.
        self._drafts.remove(part_name)
        while True:
            markers = self._markers()
            if after is not None and len(markers) != after.turns:
                self._drafts.add(part_name)
                return False
            marker = (
                f"{len(markers):010d}.{'replace' if replace else 'add'}.{part_name}"
            )
            if self._folder.create_once(_commit_marker_path(len(markers)), marker):
                break
        self._folder.touch(f"{_COMMIT_MARKER_DIR}/{marker}")
        self._known_markers = [*markers, marker]
        if self._folder.has(f"{part_name}/{FILE_LIST_NAME}"):
            self._list_current_files()
        return True

    def state(self) -> OutputSnapshot:
        markers = self._markers()
        return OutputSnapshot(len(markers), self._history(markers)[1])

    def parts(self) -> list[str]:
        """Return the URIs of the current parts, oldest first."""
        return self.state().parts

    def superseded(self) -> list[str]:
        """Return the URIs of the parts that have been replaced."""
        return self._history(self._markers())[0]

    def labelled_parts(self) -> list[tuple[str, str]]:
        """Return the label and URI of each current part, oldest first."""
        return [
            (part.rpartition("/")[2].rpartition("-")[0], part) for part in self.parts()
        ]

    def labels(self) -> set[str]:
        """Return the labels of the current parts. A restarted job uses them to skip completed work."""
        return {label for label, _ in self.labelled_parts()}

    def read(
        self, table: str, schema: str | None = None, parts: list[str] | None = None
    ) -> DataFrame:
        """Read the Parquet subfolder `table` from each current part that has it.

        If no part has it and a `schema` is given, return an empty DataFrame. Pass the same `parts` to get consistent
        reads while another job is committing.
        """
        parts = self.parts() if parts is None else parts
        paths = [f"{part}/{table}" for part in parts]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if len(paths) > _MAX_SEQUENTIAL_PART_LOOKUPS:
            # Try all paths first: Spark checks them in parallel, and parts in a long history usually share tables.
            with suppress(AnalysisException):
                return reader.parquet(*paths)
        if paths := [path for path in paths if self._folder.has(path)]:
            return reader.parquet(*paths)
        if schema is None:
            raise FileNotFoundError(f"no {table} has been published in {self.uri}")
        return create_empty_df(self.spark, schema)

    def _markers(self) -> list[str]:
        """Return one marker per commit, even if its job failed before writing it. One lookup validates the cache."""
        if self._folder.has(_commit_marker_path(len(self._known_markers))):
            names = [
                name
                for name in self._folder.names_in(_COMMIT_MARKER_DIR)
                if name[0].isdigit()
            ]
            markers_by_version = {
                int(name.partition(".")[0]): name for name in names if "." in name
            }
            versions = range(int(names[-1].partition(".")[0]) + 1)
            self._known_markers = [
                markers_by_version.get(version)
                or self._folder.read_text(_commit_marker_path(version))
                for version in versions
            ]
        return self._known_markers

    def _list_current_files(self) -> None:
        """Merge the current parts' file lists into `files.txt`, reading only those it doesn't already include.

        Retry after a concurrent commit, since this write may have overwritten the other job's newer list.
        """
        snapshot = None
        while snapshot != (snapshot := self.state()):
            lines = self._folder.read_text(FILE_LIST_NAME).splitlines(keepends=True)
            lists_by_part = {
                part: "".join(part_lines)
                for part, part_lines in groupby(
                    lines, lambda line: line.partition("/")[0]
                )
            }
            part_names = (part.rpartition("/")[2] for part in snapshot.parts)
            file_lists = (
                lists_by_part.get(name)
                or self._folder.read_text(f"{name}/{FILE_LIST_NAME}")
                for name in part_names
            )
            self._folder.write_text(FILE_LIST_NAME, "".join(file_lists))

    def _history(self, markers: list[str]) -> tuple[list[str], list[str]]:
        superseded, current = [], []
        for marker in filter(None, markers):
            _, action, part = marker.split(".", 2)
            if action == "replace":
                superseded += current
                current = []
            current.append(f"{self.uri}/{part}")
        return superseded, current


def _commit_marker_path(version: int) -> str:
    return f"{_COMMIT_MARKER_DIR}/{version:010d}"
