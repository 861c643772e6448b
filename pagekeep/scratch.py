"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.storage import SparkFolder

# Track the path of each table materialized by this process, and the tables in the innermost `scratch_scope`.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[list[DataFrame]] = ContextVar("scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir` or the context's checkpoint directory. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagekeep-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pagekeep/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_scratch_output(spark: SparkSession, purpose: str) -> VersionedOutput:
    return VersionedOutput(spark, new_scratch_path(spark, purpose))


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` as a new Parquet table and return that table."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch table to compute them once and truncate their lineage.

    Unlike an RDD checkpoint, a table supports column pruning and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    try:
        table = store(rows, path, partition_by)
    except Exception:
        _delete_path(rows.sparkSession, path)
        raise
    _materialized_paths[table] = path
    _current_scope.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            _delete_path(table.sparkSession, path)


@contextmanager
def temporary_table(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `rows` and release the table when the context exits."""
    table = materialize(rows, purpose, partition_by)
    try:
        yield table
    finally:
        release(table)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table materialized within the context, for example during a micro-batch."""
    token = _current_scope.set(tables := [])
    try:
        yield
    finally:
        _current_scope.reset(token)
        release(*tables)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the aggregates in `metrics` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, purpose), observation.get


def _delete_path(spark: SparkSession, path: str) -> None:
    parent, _, name = path.rpartition("/")
    SparkFolder(spark, parent).discard(name)
