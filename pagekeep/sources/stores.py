"""Sharded stores for the capture index and payloads, laid out so that small lookups scan little data.

Both are partitioned into *shards*, directories of Parquet files whose names are derived from the lookup key. A lookup
lists and opens only the shards it needs. Each store is a versioned output (see `outputs`), so parts can be appended
while it is being read. An open store is a snapshot of the parts that existed when it was opened.

Each part adds one directory per shard. Size-tiered compaction merges the newest parts, which keeps both the part count
and write amplification roughly logarithmic in the store's size. When a store has doubled in size, all parts are merged
and the shard count is increased as needed, so lookup cost stays roughly constant as the store grows.
"""

import hashlib
import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagekeep.functions import times
from pagekeep.operators.captures import filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.sources.outputs import ConflictError, VersionedOutput
from pagekeep.sources.storage import SparkFolder
from pagekeep.sources.tables import create_empty_df, require_columns

_ROWS, _LAYOUT = "rows", "layout.json"

# A compacted part's label ends with the number of earlier parts that remain active.
_COMPACTED_PREFIX = "merged-after-"

# Target shard size: an index gets one site group per this many rows in its largest month.
_ROWS_PER_SHARD = 2_000_000

_BYTES_PER_BUCKET = 256 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 16, 100_000
_PARTITIONS_PER_STATEMENT = 1_000

# Small row groups with Bloom filters let a lookup of a few paths skip most of each bucket as well.
_MAX_PUSHDOWN_PATHS = 2_000
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.bloom.filter.enabled#path_hash": True,
    "parquet.bloom.filter.expected.ndv#path_hash": 25_000,
}


class _ShardedStore:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._output = VersionedOutput(spark, path)
        self._state = self._output.state()
        if not self._state.parts:
            raise ValueError(f"no store has been written to {self._output.uri}")
        self.parts: list[str] = []
        for part in self._state.parts:
            if compacted_match := re.search(rf"/{_COMPACTED_PREFIX}(\d+)-\w+\Z", part):
                del self.parts[int(compacted_match[1]) :]
            self.parts.append(part)
        self._layout = json.loads(SparkFolder(spark, self.parts[0]).read_text(_LAYOUT))
        self._folders: dict[str, list[str]] = defaultdict(list)
        for part in self.parts:
            for name in SparkFolder(spark, part).names_in(_ROWS):
                if name.startswith("shard="):
                    self._folders[name.removeprefix("shard=")].append(
                        f"{part}/{_ROWS}/{name}"
                    )

    @property
    def uri(self) -> str:
        return self._output.uri

    def latest(self) -> Self:
        """Return the latest snapshot of the store. This costs a single lookup if nothing new has been committed."""
        return (
            self
            if self._output.state() == self._state
            else type(self)(self._spark, self.uri)
        )

    def add_once(self, rows: DataFrame, shipment: str) -> Self:
        """Append `rows` and compact. Idempotent and safe for concurrent writers.

        `shipment` is an idempotency key: it is committed with the rows, and later appends with that key are skipped.
        On a commit conflict, the failed step is retried against the latest snapshot.
        """
        store, label = (
            self,
            f"shipment-{hashlib.sha256(shipment.encode()).hexdigest()[:32]}",
        )
        while True:
            store = store.latest()
            with suppress(ConflictError):
                if not any(
                    part.startswith(f"{store.uri}/{label}")
                    for part in store._state.parts
                ):
                    store = store._extended(store._new_among(rows), label)
                return store.compacted()

    def compacted(self) -> Self:
        """Merge the newest parts so each part is larger than all newer ones combined. Older parts are not rewritten."""
        sizes = [SparkFolder(self._spark, part).size_of(_ROWS) for part in self.parts]
        num_retained = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            None,
        )
        if num_retained is None:
            return self
        rows = self._rows_of(self.parts[num_retained:])
        return self._extended(
            rows,
            f"{_COMPACTED_PREFIX}{num_retained}",
            None if num_retained else self._layout_for(rows),
        )

    def rows(self) -> DataFrame:
        """Return all rows in the store as a plain DataFrame."""
        return self._rows_of(self.parts)

    def superseded(self) -> list[str]:
        """Return the compacted or replaced parts. They can be deleted once no reader uses an older snapshot."""
        return self._output.superseded() + [
            part for part in self._state.parts if part not in self.parts
        ]

    @classmethod
    def _create(cls, rows: DataFrame, path: str, layout: dict) -> Self:
        with VersionedOutput(rows.sparkSession, path).publish(replace=True) as part:
            cls._write_shards(rows, f"{part}/{_ROWS}", layout)
            SparkFolder(rows.sparkSession, part).write_text(_LAYOUT, json.dumps(layout))
        return cls(rows.sparkSession, path)

    def _extended(
        self, rows: DataFrame, label: str = "run", layout: dict | None = None
    ) -> Self:
        """Commit `rows` as a new part. Only a part that supersedes all others may change the `layout`."""
        layout = layout or self._layout
        with self._output.draft(label) as part:
            self._write_shards(rows, f"{part}/{_ROWS}", layout)
            SparkFolder(self._spark, part).write_text(_LAYOUT, json.dumps(layout))
            if not self._output.commit(part, after=self._state):
                raise ConflictError(
                    f"{self._output.uri} has changed since it was opened"
                )
        return type(self)(self._spark, self._output.uri)

    def _rows_of(self, parts: list[str]) -> DataFrame:
        table_paths = (f"{part}/{_ROWS}" for part in parts)
        return self._spark.read.schema(self._schema).parquet(
            *table_paths, recursiveFileLookup=True
        )

    def _folders_of(self, shards: Iterable[str]) -> list[str]:
        return [
            shard_dir
            for shard in sorted(set(shards))
            for shard_dir in self._folders.get(shard, ())
        ]

    @property
    def _schema(self) -> str:
        return self._layout["schema"]

    def _new_among(self, rows: DataFrame) -> DataFrame:
        """Return the rows to write when `rows` are appended."""
        raise NotImplementedError

    def _layout_for(self, rows: DataFrame) -> dict:
        """Compute the layout for a store containing exactly `rows`. The shard count never decreases."""
        raise NotImplementedError

    @staticmethod
    def _write_shards(rows: DataFrame, path: str, layout: dict) -> None:
        raise NotImplementedError


class CaptureIndex(_ShardedStore):
    """The valid rows of a capture index, sharded by month and site group.

    A request covers one host and a few days, so it reads one or two shards regardless of the index size.
    """

    @classmethod
    def write(
        cls, captures: DataFrame, path: str, site_groups: int | None = None
    ) -> Self:
        """Write `captures`, replacing any existing index. By default, `site_groups` is estimated from row counts."""
        if site_groups is None:
            site_groups = _estimate_site_group_count(captures)
        if site_groups < 1:
            raise ValueError("there must be at least one group of sites")
        return cls._create(
            captures,
            path,
            {"site_groups": site_groups, "schema": captures.schema.toDDL()},
        )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self._layout["schema"]).names

    def add(self, captures: DataFrame) -> Self:
        """Append `captures` and return the updated index. Existing data is not rewritten."""
        return self._extended(self._new_among(captures))

    def reachable(self, requests: DataFrame, tolerance_seconds: int) -> DataFrame:
        """Read the shards that cover each request's `host` within `tolerance_seconds` of its `epoch`."""
        start = F.greatest(F.col("epoch") - tolerance_seconds, F.lit(times.MIN_EPOCH))
        end = F.least(F.col("epoch") + tolerance_seconds, F.lit(times.MAX_EPOCH))
        # Step by 28 days so that no month is skipped.
        epochs = F.explode(
            F.array_append(F.sequence(start, end, F.lit(28 * times.DAY)), end)
        )
        months = requests.select("host", epochs.alias("at")).withColumn(
            "month", _year_month(times.epoch_to_time(F.col("at")))
        )
        indexed_months = months.filter(
            _isin_bulk("month", {shard.partition("-")[0] for shard in self._folders})
        )
        shards = (
            indexed_months.select(_index_shard_key(F.col("month"), self._layout))
            .distinct()
            .collect()
        )
        if shard_dirs := self._folders_of(row.shard for row in shards):
            return self._spark.read.schema(self._layout["schema"]).parquet(*shard_dirs)
        return create_empty_df(self._spark, self._layout["schema"])

    def _new_among(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self._schema).toNullable())

    def _layout_for(self, rows: DataFrame) -> dict:
        return self._layout | {
            "site_groups": max(
                self._layout["site_groups"], _estimate_site_group_count(rows)
            )
        }

    @staticmethod
    def _write_shards(rows: DataFrame, path: str, layout: dict) -> None:
        sharded = filter_valid_captures(rows).select(
            *rows.columns, _index_shard_key(_year_month("capture_time"), layout)
        )
        # Rebalancing assigns one task per shard and splits shards skewed by a large site across several.
        sorted_rows = sharded.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "url_origin", "capture_time"
        )
        sorted_rows.write.parquet(path, partitionBy="shard")


class PayloadStore(_ShardedStore):
    """File contents bucketed by path hash, with one shard per bucket.

    Spark is aware of the bucketing, so a join on `file_path` shuffles only the other side, never the contents.
    To enable this, the store is registered in the session catalog as an external table.
    """

    columns = ["file_path", "content"]
    _schema = "file_path string, content binary"

    @classmethod
    def write(cls, payloads: DataFrame, path: str, buckets: int | None = None) -> Self:
        """Overwrite the store with `payloads`, whose paths must be unique. `buckets` defaults to fit the data size."""
        require_columns(payloads, "the payload table", *cls.columns)
        if buckets is None:
            buckets = max(_estimate_bucket_count(payloads), _FEWEST_BUCKETS)
        if not 1 <= buckets <= _MOST_BUCKETS:
            raise ValueError(f"a store has from 1 to {_MOST_BUCKETS} buckets")
        return cls._create(
            payloads, path, {"buckets": buckets, "table": _generate_table_name()}
        )

    @property
    def buckets(self) -> int:
        return self._layout["buckets"]

    def add(self, payloads: DataFrame) -> Self:
        """Append the `payloads` with new paths, deduplicated by path. Existing files are never updated."""
        return self._extended(self._new_among(payloads))

    def holding(
        self, file_paths: DataFrame, rows: int | None = None
    ) -> tuple[DataFrame, int]:
        """Return the files in the buckets that may contain `file_paths`, still bucketed, and the count of such buckets.

        If `rows`, the row count of `file_paths`, is known and small, only row groups with a requested path are read.
        """
        use_pushdown = rows is not None and rows <= _MAX_PUSHDOWN_PATHS
        path_hash = F.xxhash64("file_path") if use_pushdown else F.lit(0)
        lookup_keys = (
            file_paths.filter("file_path IS NOT NULL")
            .select(_bucket(self.buckets), path_hash)
            .distinct()
            .collect()
        )
        shards = {shard for shard, _ in lookup_keys}
        files = self._table(self._folders_of(shards))
        if use_pushdown and lookup_keys:
            files = files.filter(
                f"path_hash IN ({', '.join(f'{hash_value}L' for _, hash_value in lookup_keys)})"
            )
        return files.select(self.columns), len(shards)

    def _new_among(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, "the payload table", *self.columns)
        existing, _ = self.holding(rows.select("file_path"))
        # Repartition to match the store's bucketing up front, so the contents are shuffled only once.
        deduplicated = (
            rows.select(self.columns)
            .repartition(self.buckets, "file_path")
            .dropDuplicates(["file_path"])
        )
        return deduplicated.join(existing.select("file_path"), "file_path", "left_anti")

    def _layout_for(self, rows: DataFrame) -> dict:
        buckets = _estimate_bucket_count(rows)
        return (
            {"buckets": buckets, "table": _generate_table_name()}
            if buckets > self.buckets
            else self._layout
        )

    def _table(self, shard_dirs: list[str]) -> DataFrame:
        """Read `shard_dirs`, registering them as table partitions on demand so other directories are never listed."""
        table = self._layout["table"]
        root = self._output.uri
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (file_path string, content binary, path_hash bigint, folder string) "
            f"USING parquet PARTITIONED BY (folder) CLUSTERED BY (file_path) INTO {self.buckets} BUCKETS "
            f"LOCATION {_sql_string_literal(root)}"
        )
        names = [shard_dir.removeprefix(root) for shard_dir in shard_dirs]
        partitions = [
            f"PARTITION (folder = {_sql_string_literal(name)}) LOCATION {_sql_string_literal(root + name)}"
            for name in names
        ]
        for start in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
            partition_batch = " ".join(
                partitions[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self._spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_batch}")
        return self._spark.table(table).filter(_isin_bulk("folder", names))

    @staticmethod
    def _write_shards(rows: DataFrame, path: str, layout: dict) -> None:
        buckets = layout["buckets"]
        table = _generate_table_name()
        files = rows.filter("file_path IS NOT NULL").select(
            "file_path", F.col("content").cast("binary")
        )
        files = files.repartition(buckets, "file_path").withColumn(
            "path_hash", F.xxhash64("file_path")
        )
        writer = (
            files.select("*", _bucket(buckets))
            .write.format("parquet")
            .options(path=path, **_ROW_GROUP_OPTIONS)
        )
        # Spark only supports bucketed writes to a table. Dropping an external table keeps its files.
        writer.partitionBy("shard").bucketBy(buckets, "file_path").sortBy(
            "file_path"
        ).saveAsTable(table)
        rows.sparkSession.sql(f"DROP TABLE {table}")


def write_stores(
    captures: DataFrame, payloads: DataFrame, path: str
) -> tuple[CaptureIndex, PayloadStore]:
    """Write an archive's capture index and payload store under `path`."""
    require_columns(payloads, "the payload table", *PayloadStore.columns)
    return CaptureIndex.write(captures, f"{path}/index"), PayloadStore.write(
        payloads, f"{path}/files"
    )


def append_to_stores(
    captures: DataFrame, payloads: DataFrame, path: str, shipment: str | None = None
) -> tuple[CaptureIndex, PayloadStore]:
    """Append to the stores under `path` and compact them. Payloads commit first, so no row is visible before its file.

    With `shipment` as an idempotency key, a failed run can be retried and appends only what is still missing.
    """
    (index, files), shipment = (
        open_stores(captures.sparkSession, path),
        shipment or uuid.uuid4().hex,
    )
    files = files.add_once(payloads, shipment)
    return index.add_once(captures, shipment), files


def open_stores(spark: SparkSession, path: str) -> tuple[CaptureIndex, PayloadStore]:
    return CaptureIndex(spark, f"{path}/index"), PayloadStore(spark, f"{path}/files")


def compute_store_inventory(index: CaptureIndex, files: PayloadStore) -> DataFrame:
    """Per `month`, count `index_rows` and the rows whose referenced file is stored or missing, and sum `body_bytes`."""
    path_counts = (
        index.rows()
        .groupBy(_year_month("capture_time").alias("month"), "file_path")
        .count()
    )
    sizes = files.rows().select("file_path", F.length("content").alias("size"))
    by_month = skew_join(path_counts, sizes, "file_path", "left").groupBy("month")
    return by_month.agg(
        F.expr("sum(count) AS index_rows"),
        F.expr("sum(IF(size IS NULL, 0, count)) AS rows_with_file"),
        F.expr(
            "sum(IF(size IS NULL AND file_path IS NOT NULL, count, 0)) AS rows_lacking_file"
        ),
        F.expr("sum(count * coalesce(size, 0)) AS body_bytes"),
    )


def _estimate_site_group_count(captures: DataFrame) -> int:
    monthly_counts = (
        filter_valid_captures(captures).groupBy(_year_month("capture_time")).count()
    )
    return math.ceil(
        (monthly_counts.agg(F.max("count")).first()[0] or 1) / _ROWS_PER_SHARD
    )


def _estimate_bucket_count(payloads: DataFrame) -> int:
    total_bytes = payloads.agg(F.sum(F.length("content"))).first()[0] or 0
    return min(math.ceil(total_bytes / _BYTES_PER_BUCKET), _MOST_BUCKETS)


def _year_month(valid_time: Column | str) -> Column:
    return F.substring(valid_time, 1, 6)


def _index_shard_key(month: Column, layout: dict) -> Column:
    return F.concat_ws(
        "-", month, F.pmod(F.xxhash64("host"), F.lit(layout["site_groups"]))
    ).alias("shard")


def _bucket(buckets: int) -> Column:
    """Compute the bucket ID that Spark's own bucketing assigns to `file_path`."""
    return F.pmod(F.hash("file_path"), F.lit(buckets)).cast("string").alias("shard")


def _generate_table_name() -> str:
    return f"pagekeep_payloads_{uuid.uuid4().hex}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _isin_bulk(column: str, values: Iterable[str]) -> Column:
    """Like `isin`, but with one call to the JVM for any number of values."""
    literals = ", ".join(map(_sql_string_literal, values))
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
