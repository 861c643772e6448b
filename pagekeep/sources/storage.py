"""File access on shared storage, using the same URIs on the driver and executors.

`SparkFolder` manages tables through Spark's own connectors, so it works wherever Spark can write. `Folder` opens files
from Python, through Arrow's file systems: Spark's file sources skip empty files and names that start with `_` or `.`,
and fail on names with `:`, and mirrored sites have all of these.
"""

import errno
import io
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from functools import cached_property
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Object stores that create a file atomically on close, and only if it doesn't already exist at that point.
_CONDITIONAL_WRITE_SCHEMES = ("s3:", "s3a:", "gs:")


class SparkFolder:
    """A directory accessed through the Spark session's Hadoop file system. Driver-only: it is not serializable."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._jvm = spark, spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        if self.uri.startswith("file:"):
            self._system = (
                self._system.getRawFileSystem()
            )  # Avoid writing checksum sidecar files

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at `name`, a relative path or an absolute URI."""
        return self._system.exists(self._new_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def names_in(self, subdir: str) -> list[str]:
        """Return the sorted entry names in `subdir`, fetched in bulk rather than with a JVM call per entry."""
        if not self.has(subdir):
            return []
        statuses = self._system.listStatus(self._new_path(self._path, subdir))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        lines = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(map(posixpath.basename, lines.splitlines()))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._new_path(self._path, name), False).close()

    def create_once(self, name: str, text: str) -> bool:
        """Atomically create a small file if it doesn't exist. Only one of several concurrent writers gets True.

        Each writer must pass a unique `text`. On S3 this requires a connector with conditional writes (Hadoop 3.4.2).
        """
        target = self._new_path(self._path, name)
        temp_name = _temp_sibling_path(name)
        write_path = (
            target
            if self.uri.startswith(_CONDITIONAL_WRITE_SCHEMES)
            else self._new_path(self._path, temp_name)
        )
        try:
            with closing(self._system.create(write_path, False)) as stream:
                stream.write(text.encode())
            if self.uri.startswith("file:"):
                # A local rename could overwrite another writer's file, so it is only used on mounts without hard links.
                with suppress(OSError):
                    os.link(write_path.toUri().getPath(), target.toUri().getPath())
            if write_path is not target and not self.has(name):
                self._system.rename(write_path, target)
        except Py4JJavaError:
            if not self.has(name):
                raise
        finally:
            self.discard(temp_name)
        if not self.has(name):
            raise OSError(f"{self.uri}/{name} could not be created")
        return self.read_text(name) == text

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it doesn't exist."""
        if not self.has(name):
            return ""
        with closing(self._system.open(self._new_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, replacing any existing one only after the write completes."""
        with self._drafted(name) as temp_path, closing(
            self._system.create(temp_path, False)
        ) as stream:
            stream.write(text.encode())

    def join_files(
        self, name: str, source: "SparkFolder", file_sizes: Mapping[str, int]
    ) -> None:
        """Concatenate the `source` files listed in `file_sizes` into `name`. The source files may be consumed.

        On mounted storage, tasks copy the files to their offsets in parallel. Within HDFS the blocks are concatenated
        without copying data. Other storage only accepts a file as a single stream, which the driver has to write.
        """
        paths = [self._new_path(source._path, part_name) for part_name in file_sizes]
        with self._drafted(name) as temp_path:
            if self.uri.startswith("file:"):
                self._system.create(temp_path, False).close()
                _concat_files_in_parallel(
                    self._spark,
                    Folder(source.uri),
                    file_sizes,
                    temp_path.toUri().getPath(),
                )
            elif (
                paths
                and self.uri.startswith("hdfs:")
                and self._system.equals(source._system)
            ):
                if remaining_paths := paths[1:]:
                    self._system.concat(
                        paths[0], self._java_array(self._new_path, remaining_paths)
                    )
                self._system.mkdirs(self._path)
                self._rename(paths[0], temp_path)
            else:
                with closing(self._system.create(temp_path, False)) as output_stream:
                    for path in paths:
                        with closing(source._system.open(path)) as input_stream:
                            input_stream.transferTo(output_stream)
            if self._system.getFileStatus(temp_path).getLen() != sum(
                file_sizes.values()
            ):
                raise OSError(
                    f"{self.uri}/{name} would not have the size of its pieces"
                )

    def discard(self, name: str) -> None:
        """Delete a temporary file or subdirectory created by the current job, on a best-effort basis."""
        with suppress(Py4JJavaError):
            self._system.delete(self._new_path(self._path, name), True)

    @contextmanager
    def _drafted(self, name: str) -> Iterator:
        temp_name = _temp_sibling_path(name)
        temp_path = self._new_path(self._path, temp_name)
        target = self._new_path(self._path, name)
        if self._system.isDirectory(target):
            raise IsADirectoryError(f"{self.uri}/{name}")
        try:
            yield temp_path
            self._rename(temp_path, target)
        except BaseException:
            self.discard(temp_name)
            raise

    def _rename(self, source, target) -> None:
        """Rename `source`, overwriting `target`. Only mounted file systems do this without an explicit option."""
        with suppress(Py4JJavaError):
            if self._system.rename(source, target):
                return
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._java_array(rename_enum, [rename_enum.OVERWRITE])
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            self._system, source, target, options
        )

    def _java_array(self, element_type, items: list):
        array = self._spark.sparkContext._gateway.new_array(element_type, len(items))
        array[:] = items
        return array


def _concat_files_in_parallel(
    spark: SparkSession, source: "Folder", file_sizes: Mapping[str, int], path: str
) -> None:
    """Concatenate files from `source` into the file at `path`. Task retries are idempotent."""

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(path, "r+b") as output_stream:
            for batch in batches:
                for name, end in zip(*batch.to_pydict().values()):
                    output_stream.seek(end - source.size(name))
                    output_stream.writelines(source.pieces(name))
                yield batch

    offsets = pa.table(
        [list(file_sizes), list(accumulate(file_sizes.values()))],
        pa.schema({"name": "string", "end": "int64"}),
    )
    offsets_df = spark.createDataFrame(offsets).repartition(max(len(file_sizes), 1))
    offsets_df.mapInArrow(copy_files, offsets_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _temp_sibling_path(name: str) -> str:
    return posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}.draft")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to an absolute URI the same way Spark's readers and writers do."""
    return SparkFolder(spark, path).uri


class Folder:
    """Arrow-backed access to files under an absolute path or URI. Names are relative and never treated as globs."""

    def __init__(self, uri: str):
        self.uri = uri
        scheme, _, rest = (f"file:{uri}" if uri.startswith("/") else uri).partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self.path = "/" + rest.strip("/")
        else:
            authority, _, path = rest.removeprefix("//").partition("/")
            self._system, base = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            )
            self.path = posixpath.join(base, path).rstrip("/")

    def __reduce__(self):
        """Pickle only the URI, so each task connects with its own credentials."""
        return Folder, (self.uri,)

    @property
    def is_object_store(self) -> bool:
        """Whether the storage has no real directories and implements rename as a copy."""
        return self._system.type_name not in ("local", "hdfs")

    def entries(self, subdir: str, recursive: bool) -> Iterator[tuple[str, int | None]]:
        """Yield (name, size) per file and, unless `recursive`, (name, None) per directory. A missing `subdir` is empty.

        Mounted storage is listed lazily, without following directory symlinks. Arrow lists other storage eagerly.
        """
        if self._system.type_name == "local":
            yield from self._mounted_entries(subdir, recursive)
            return
        selector = fs.FileSelector(
            self._at(subdir), allow_not_found=True, recursive=recursive
        )
        for info in self._system.get_file_info(selector):
            if info.is_file or not recursive and info.type == fs.FileType.Directory:
                yield info.path[len(self.path) :].lstrip("/"), info.size

    def encloses(self, name: str) -> bool:
        """Return False if `name` resolves outside this local directory through a symlink or `..`."""
        if self._system.type_name != "local" or "\0" in name:
            return True
        prefixes = accumulate(name.split("/"), "{}/{}".format)
        if not any(
            prefix.endswith("..") or os.path.islink(self._at(prefix))
            for prefix in prefixes
        ):
            return True
        return f"{os.path.realpath(self._at(name))}/".startswith(self._real_prefix)

    def size(self, name: str) -> int | None:
        """Return the size in bytes, or None if `name` is not a regular file or is invalid on this storage."""
        if "\0" in name:
            return None
        try:
            info = self._system.get_file_info(self._at(name))
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return None
        return info.size if info.is_file else None

    def open(self, name: str) -> BinaryIO:
        return io.BufferedReader(
            self._system.open_input_file(self._at(name)), buffer_size=1 << 16
        )

    def read(self, name: str) -> bytes:
        with self._system.open_input_file(self._at(name)) as stream:
            return stream.read()

    def pieces(self, name: str, chunk_bytes: int = 1 << 20) -> Iterator[bytes]:
        with self._system.open_input_file(self._at(name)) as stream:
            while chunk := stream.read(chunk_bytes):
                yield chunk

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing. No compression is applied, regardless of the extension."""
        self._make_parent(name)
        return self._system.open_output_stream(
            self._at(name), compression=None, buffer_size=1 << 16
        )

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, even if two task attempts write it concurrently."""
        temp_name = _temp_sibling_path(name)
        with self.create(temp_name) as stream:
            stream.writelines(chunks)
        self._system.move(self._at(temp_name), self._at(name))

    def write_new(self, name: str, content: bytes) -> None:
        """Write a file into a new directory that has no readers until the job ends, so no temporary file is needed.

        The file is never truncated, so a late task attempt just rewrites the same bytes.
        """
        if self._system.type_name != "local":
            self.write(name, [content])
            return
        path = self._at(name).encode()
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        self._make_parent(target)
        self._system.move(self._at(source), self._at(target))

    def discard(self, name: str) -> None:
        """Delete a temporary file or subdirectory created by the current job, on a best-effort basis."""
        with suppress(OSError):
            (
                self._system.delete_dir
                if self.size(name) is None
                else self._system.delete_file
            )(self._at(name))

    @cached_property
    def _real_prefix(self) -> str:
        return os.path.join(os.path.realpath(self.path), "")

    def _mounted_entries(
        self, subdir: str, recursive: bool
    ) -> Iterator[tuple[str, int | None]]:
        with suppress(FileNotFoundError), os.scandir(self._at(subdir)) as listing:
            for entry in listing:
                name = posixpath.join(subdir, entry.name)
                if entry.is_dir(follow_symlinks=False):
                    yield from (
                        self._mounted_entries(name, recursive)
                        if recursive
                        else [(name, None)]
                    )
                elif (size := self.size(name)) is not None:
                    yield name, size

    def _make_parent(self, name: str) -> None:
        if not self.is_object_store:
            self._system.create_dir(posixpath.dirname(self._at(name)))

    def _at(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"
