"""Build one delivery per seed list from the capture index and the payload store.

Cost scales with the lists rather than the archive: reads are pruned to the index shards that their links can match and
the store buckets that can contain their files. A run publishes one part, in which every table includes the list's
`file_name`:

* `manifest/`, `rows/`: the selected captures, as CSV and as Parquet
* `files/`: the `file_path` and `content` of the payloads found in the store
* `rejected_links/`, `lists_without_links/`: rejected input
* `report/`: one row per list
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagekeep.functions.digests import sha256
from pagekeep.operators.balancing import join_contents
from pagekeep.operators.captures import CAPTURE_KEY, filter_valid_captures
from pagekeep.operators.seeds import (
    LINK_PREFIX,
    period_to_seconds,
    filter_rejected_seeds,
    build_requests,
)
from pagekeep.operators.selection import (
    HARVEST_COLUMNS,
    deduplicate_manifest,
    match_requested_rows,
)
from pagekeep.plans.download import find_lists_missing_column
from pagekeep.scratch import materialize, scratch_scope, store
from pagekeep.sources.files import to_record_batches, iter_batch_rows
from pagekeep.sources.manifests import LINK_HEADER, read_seeds, write_manifest
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.stores import CaptureIndex, PayloadStore
from pagekeep.sources.tables import require_columns

_RECEIPT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "files": pa.int64(),
        "body_bytes": pa.int64(),
        "delivery_sha256": pa.string(),
    }
)


@scratch_scope()
def deliver(
    list_files: DataFrame,
    index: CaptureIndex,
    payloads: PayloadStore,
    output: VersionedOutput,
    *,
    period: str = "day",
    link_header: str = LINK_HEADER,
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Append a delivery to `output` for each seed list in `list_files`, and return the report.

    The report counts each list's `requests`, matching `captures`, and delivered `files` with their `body_bytes`.
    `delivery_sha256` lets the recipient verify the files: it is the SHA-256 of their sorted SHA-256 digests, or null if
    there are none. Each delivery is independent of the other lists in the batch.
    """
    tolerance_seconds = period_to_seconds(period)
    require_columns(index, "the capture index", *HARVEST_COLUMNS)
    seeds = materialize(read_seeds(list_files, link_header), "seeds")
    requests = materialize(
        build_requests(seeds, "file_name", link_prefix=link_prefix), "requests"
    )
    selected = match_requested_rows(
        requests,
        filter_valid_captures(index.reachable(requests, tolerance_seconds)),
        tolerance_seconds,
        groups=["file_name"],
    )

    with output.publish() as part:
        filter_rejected_seeds(seeds, link_prefix).write.parquet(
            f"{part}/rejected_links"
        )
        find_lists_missing_column(list_files, link_header).write.parquet(
            f"{part}/lists_without_links"
        )
        manifest = store(
            deduplicate_manifest(selected, "file_name").sortWithinPartitions(
                "file_name"
            ),
            f"{part}/rows",
        )
        write_manifest(manifest, f"{part}/manifest")
        referenced_paths = (
            manifest.select("file_name", "file_path")
            .where("file_path IS NOT NULL")
            .distinct()
        )
        files = store(
            join_contents(referenced_paths, "file_path", payloads).where(
                "content IS NOT NULL"
            ),
            f"{part}/files",
        )

        report = list_files.select("file_name")
        for metrics in (
            requests.groupBy("file_name").agg(F.count("*").alias("requests")),
            manifest.groupBy("file_name").agg(
                F.count_distinct(*CAPTURE_KEY).alias("captures")
            ),
            _build_receipts(files),
        ):
            report = report.join(metrics, "file_name", "left")
        return store(report.fillna(0), f"{part}/report")


def read_latest_delivery(
    output: VersionedOutput, file_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the manifest and payloads of a seed list's latest delivery, in the format `convert` expects."""
    matches_list = F.col("file_name") == file_name
    for part in reversed(output.parts()):
        if not output.read("report", parts=[part]).where(matches_list).isEmpty():
            manifest, files = (
                output.read(table, parts=[part]).where(matches_list)
                for table in ("rows", "files")
            )
            return manifest.drop("file_name"), files.drop("file_name")
    raise FileNotFoundError(f"no list {file_name} has been answered in {output.uri}")


def _build_receipts(files: DataFrame) -> DataFrame:
    """Compute the file count, total size and delivery checksum for each seed list.

    Only digests are shuffled. Spark sorts them within each list, and they are hashed incrementally.
    """

    def iter_receipts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_name, digest_rows in groupby(iter_batch_rows(batches), itemgetter(0)):
            file_count = 0
            total_bytes = 0
            hasher = hashlib.sha256()
            for _, digest, body_bytes, copies in digest_rows:
                file_count = file_count + copies
                total_bytes = total_bytes + copies * body_bytes
                for _ in range(copies):
                    hasher.update(digest.encode())
            yield file_name, file_count, total_bytes, hasher.hexdigest()

    digest_counts = files.groupBy(
        "file_name", sha256("content").alias("digest"), F.length("content")
    ).count()
    sorted_digests = digest_counts.repartition("file_name").sortWithinPartitions(
        "file_name", "digest"
    )
    return sorted_digests.mapInArrow(
        lambda batches: to_record_batches(iter_receipts(batches), _RECEIPT_SCHEMA),
        from_arrow_schema(_RECEIPT_SCHEMA),
    )
