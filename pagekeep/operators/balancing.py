"""Join rows to the contents of the files they reference, which is the most expensive step of a conversion.

For a `PayloadStore`, only buckets with referenced paths are read, and rows are shuffled to match them. For a plain
table, only Parquet files with referenced paths are read, and most other payloads are dropped before the single shuffle.
In both cases, heavily referenced files are replicated across tasks in proportion to their share of the output.
The thresholds below affect only the query plan, never the result.
"""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.bloom import bloom_prefilter
from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize, materialize_with_metrics
from pagekeep.sources.files import TASK_BYTES
from pagekeep.sources.stores import PayloadStore
from pagekeep.sources.tables import require_columns

Payloads = DataFrame | PayloadStore

# Maximum number of path hashes (eight bytes each) to broadcast directly. Larger sets use a Bloom filter.
MAX_BROADCAST_PATHS = 1_000_000

# Fall back to a full scan if more than this many of a store's Parquet files are needed.
_MAX_LISTED_STORE_FILES = 100_000

# Files with at most this many references skip the size check, as they can't inflate a task by more than this factor.
_MAX_UNSALTED_REFERENCES = 16

_COPIES_PER_TASK = 8
_HASHED_ROWS_PER_TASK = 500_000
_RECORD_HEAD_BYTES = 500
_PATH_HASH_MATCHES = "xxhash64(file_path) = path_hash"


def with_store_file(payloads: DataFrame) -> tuple[DataFrame, int]:
    """Select `file_path`, `content` and each row's source `store_file`. Also return the file count, or 0 if unknown."""
    require_columns(payloads, "the payload table", "file_path", "content")
    # Count in the JVM to avoid transferring a large file list to Python.
    num_files = len(payloads._jdf.inputFiles())
    if num_files > 1:
        try:
            # Spark still exposes `_metadata` after a Python transformation, and fails only when the column is used.
            source_file = payloads.metadataColumn("_metadata")["file_path"]
            return (
                payloads.select(
                    "file_path", "content", source_file.alias("store_file")
                ),
                num_files,
            )
        except AnalysisException:
            num_files = 0
    return (
        payloads.selectExpr("file_path", "content", "string(NULL) AS store_file"),
        num_files,
    )


def find_stored_paths(payloads: Payloads, references: DataFrame) -> DataFrame:
    """Return every stored `file_path` that appears in `references`, possibly along with any number of others."""
    return (
        payloads.holding(references)[0]
        if isinstance(payloads, PayloadStore)
        else payloads
    ).select("file_path")


def prefilter_payloads(
    payloads: Payloads,
    references: DataFrame,
    rows: int,
    max_broadcast_paths: int = MAX_BROADCAST_PATHS,
) -> DataFrame:
    """Filter payloads to the `file_path` values in `references` without shuffling their contents.

    `rows` is the row count of `references`. The result may include a few false positives.
    """
    hashes = references.selectExpr("xxhash64(file_path) AS path_hash")
    files = (
        payloads.holding(references, rows)[0]
        if isinstance(payloads, PayloadStore)
        else _prune_files_by_path_hash(payloads, hashes)
    )
    if rows <= max_broadcast_paths:
        return files.join(F.broadcast(hashes), F.expr(_PATH_HASH_MATCHES), "left_semi")
    return bloom_prefilter(files, ["file_path"], references, rows)


def _prune_files_by_path_hash(payloads: DataFrame, hashes: DataFrame) -> DataFrame:
    """Prune the table to the Parquet files that contain a path matching `hashes`. Scans the entire path column."""
    payloads, num_files = with_store_file(payloads)
    if num_files > 1:
        matches = (
            payloads.drop("content")
            .join(hashes.distinct(), F.expr(_PATH_HASH_MATCHES), "left_semi")
            .select("store_file")
        )
        matched_files = [
            row.store_file
            for row in matches.distinct().take(_MAX_LISTED_STORE_FILES + 1)
        ]
        if (
            len(matched_files) < min(num_files, _MAX_LISTED_STORE_FILES)
            and None not in matched_files
        ):
            literals = ", ".join(
                f"string(X'{name.encode().hex()}')" for name in matched_files or [""]
            )
            payloads = payloads.filter(f"store_file IN ({literals})")
    return payloads.drop("store_file")


def join_contents(
    rows: DataFrame, path_col: str, payloads: Payloads, copy_bytes: int = TASK_BYTES
) -> DataFrame:
    """Add the `content` of the file referenced by `path_col`, or null if there is none. Evaluates `rows` eagerly.

    Adaptive query execution sizes tasks by join input, but here every output row carries a whole file. Skewed files
    are therefore salted, with one replica per `copy_bytes` of output and their rows spread evenly across replicas.
    `rows` is the build side of the hash join, so contents are streamed without being sorted or broadcast.
    """
    ref_counts = rows.groupBy(
        F.expr(f"nvl2({path_col}, xxhash64({path_col}), NULL) AS path_hash")
    ).agg(F.count("*").alias("uses"))
    is_hot_key = f"path_hash IS NOT NULL AND uses > {_MAX_UNSALTED_REFERENCES}"
    num_rows, num_hot_keys = ref_counts.selectExpr(
        "coalesce(sum(uses), 0)", f"count_if({is_hot_key})"
    ).first()
    skewed_files, num_copies = (
        _find_skewed_files(
            _select_referenced_paths(rows, path_col), num_hot_keys, payloads, copy_bytes
        )
        if num_hot_keys
        else (None, 0)
    )
    if not isinstance(payloads, PayloadStore):
        return _join_shuffled(
            rows, path_col, payloads, num_rows, skewed_files, num_copies
        )
    if not num_copies:
        return _join_bucketed(rows, path_col, payloads, num_rows)
    regular_rows, skewed_rows = (
        rows.join(skewed_files, F.xxhash64(path_col) == skewed_files.path_hash, how)
        for how in ("left_anti", "left_semi")
    )
    bucket_joined = _join_bucketed(regular_rows, path_col, payloads, num_rows)
    return bucket_joined.unionByName(
        _join_shuffled(
            skewed_rows, path_col, payloads, num_rows, skewed_files, num_copies
        )
    )


def _select_referenced_paths(rows: DataFrame, path_col: str) -> DataFrame:
    return rows.selectExpr(f"{path_col} AS file_path").filter("file_path IS NOT NULL")


def _join_bucketed(
    rows: DataFrame, path_col: str, store: PayloadStore, num_rows: int
) -> DataFrame:
    """Join to a bucketed store, shuffling only `rows`. Uses a sort-merge join if there are too many rows to hash."""
    contents, num_buckets = store.holding(
        _select_referenced_paths(rows, path_col), num_rows
    )
    rows_with_path = rows.filter(F.isnotnull(path_col)).hint(
        "shuffle_hash" if num_rows <= num_buckets * _HASHED_ROWS_PER_TASK else "merge"
    )
    # Coalesce to avoid scheduling a task for every pruned bucket.
    joined = rows_with_path.join(
        contents.withColumnRenamed("file_path", path_col), path_col, "left"
    ).coalesce(max(num_buckets, 1))
    return joined.unionByName(rows.filter(F.isnull(path_col)), allowMissingColumns=True)


def _join_shuffled(
    rows: DataFrame,
    path_col: str,
    payloads: Payloads,
    num_rows: int,
    skewed_files: DataFrame | None,
    num_copies: int,
) -> DataFrame:
    contents = prefilter_payloads(
        payloads, _select_referenced_paths(rows, path_col), num_rows
    ).selectExpr(f"file_path AS {path_col}", "content")
    # Give rows with a null path synthetic join keys so that they don't all land in one partition.
    row_hash = F.xxhash64(
        *(f"`{name}`" for name, dtype in rows.dtypes if dtype in ("string", "bigint"))
    )
    rows = rows.withColumn(
        "path_hash",
        F.when(F.isnull(path_col), row_hash).otherwise(F.xxhash64(path_col)),
    )
    contents = contents.withColumn("path_hash", F.xxhash64(path_col))
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["path_hash", path_col]
    num_partitions = math.ceil(num_rows / _HASHED_ROWS_PER_TASK)
    if num_copies:
        rows = _add_salt(
            rows,
            skewed_files,
            "pmod(xxhash64(monotonically_increasing_id()), nvl(copies, 1))",
        )
        # Materialize the nondeterministic salts so that they stay stable across task retries.
        rows, contents = materialize(rows, "salted"), _add_salt(
            contents, skewed_files, "explode(sequence(0L, nvl(copies, 1) - 1))"
        )
        join_keys = [*join_keys, "payload_salt"]
        num_partitions = max(
            num_partitions, default_partitions, num_copies // _COPIES_PER_TASK
        )
    if num_copies or num_partitions > default_partitions:
        rows, contents = rows.repartition(
            num_partitions, *join_keys
        ), contents.repartition(num_partitions, *join_keys)
    return (
        rows.hint("shuffle_hash")
        .join(contents, join_keys, "left")
        .drop("path_hash", "payload_salt")
    )


def _find_skewed_files(
    references: DataFrame, num_hot_keys: int, payloads: Payloads, copy_bytes: int
) -> tuple[DataFrame, int]:
    """Return the `path_hash` and number of `copies` of each file that needs replication, and the total copy count."""
    ref_counts = (
        references.groupBy("file_path")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > _MAX_UNSALTED_REFERENCES)
    )
    sizes = prefilter_payloads(payloads, ref_counts, num_hot_keys).selectExpr(
        "file_path", "bigint(length(content)) AS size"
    )
    copies_expr = f"least(uses, ceil(uses * (size + {_RECORD_HEAD_BYTES}) / {copy_bytes})) AS copies"
    skewed_files = (
        ref_counts.join(sizes, "file_path", "left")
        .fillna(0)
        .selectExpr("xxhash64(file_path) AS path_hash", copies_expr)
    )
    # Keep one copy count per hash so that hash collisions can't duplicate rows in the join.
    skewed_files = (
        skewed_files.filter("copies > 1")
        .groupBy("path_hash")
        .agg(F.max("copies").alias("copies"))
    )
    skewed_files, metrics = materialize_with_metrics(
        skewed_files, "heavy-files", copies=F.sum("copies")
    )
    return skewed_files, metrics["copies"] or 0


def _add_salt(df: DataFrame, skewed_files: DataFrame, salt_expr: str) -> DataFrame:
    return (
        skew_join(df, skewed_files, "path_hash", "left")
        .withColumn("payload_salt", F.expr(salt_expr))
        .drop("copies")
    )
