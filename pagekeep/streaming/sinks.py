"""Exactly-once sinks: each micro-batch publishes one part of an output folder, labeled with its batch ID.

None of the streams uses a watermark, because index rows can arrive over a year late and must still be processed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagekeep.scratch import scratch_scope
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.storage import SparkFolder
from pagekeep.sources.tables import create_empty_df

_NUM_BUCKETS = 4096


def start_publishing(
    stream: DataFrame,
    output: VersionedOutput,
    write_batch: Callable[[DataFrame, int, str], None],
    *,
    every: str | None = None,
    mode: str = "append",
    replaces: Callable[[], bool] = lambda: False,
) -> StreamingQuery:
    """Call `write_batch(batch_df, batch_id, part_dir)` for each micro-batch and publish the part.

    With a trigger interval `every`, such as `"1 minute"`, the query runs until stopped; otherwise it ends after
    processing all available data. It checkpoints to the output folder and resumes from there on restart.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if label in output.labels():
            # Already published before the query stopped. The replayed batch must still run so its state is saved.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), output.publish(label, replace=replaces()) as part_dir:
            write_batch(batch_df, batch_id, part_dir)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output.uri}/_progress"
    )
    return (
        writer.foreachBatch(publish_batch)
        .trigger(**build_trigger_options(every))
        .start()
    )


def build_trigger_options(every: str | None) -> dict[str, str | bool]:
    return {"processingTime": every} if every else {"availableNow": True}


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same `keys`.

    Each batch writes only its changes, and reads resolve each key to its latest batch. After `compact_after`
    batches the parts are compacted into one.
    """

    output: VersionedOutput
    schema: str
    keys: Sequence[str]
    compact_after: int = 32

    def read(self) -> DataFrame:
        parts = self.output.parts()
        stored_rows = self._stored(parts)
        return (self._latest(stored_rows) if len(parts) > 1 else stored_rows).drop(
            "batch_no"
        )

    def follow(
        self,
        stream: DataFrame,
        compute_updates: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, batch_id: batch_df,
        *,
        every: str | None = None,
    ) -> StreamingQuery:
        """Upsert the result of `compute_updates(batch_df, batch_id)` for each micro-batch."""

        def should_compact() -> bool:
            return len(self.output.parts()) >= self.compact_after

        def write_batch(batch_df: DataFrame, batch_id: int, part_dir: str) -> None:
            df = compute_updates(batch_df, batch_id).withColumn(
                "batch_no", F.lit(batch_id).cast("bigint")
            )
            if should_compact():
                df = self._latest(df.unionByName(self._stored()))
            df.write.parquet(f"{part_dir}/rows")

        return start_publishing(
            stream,
            self.output,
            write_batch,
            every=every,
            mode="update",
            replaces=should_compact,
        )

    def _stored(self, parts: list[str] | None = None) -> DataFrame:
        return self.output.read("rows", f"{self.schema}, batch_no bigint", parts)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_batch_id = F.max("batch_no").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("newest", latest_batch_id)
            .filter("batch_no = newest")
            .drop("newest")
        )


class KeyedStateTable:
    """Append-only streaming state, keyed by `keys` and stored in the table `name` of each batch's output part.

    Tables from earlier parts are merged into newer ones following the carry pattern of a binary counter, so after n
    batches a lookup reads at most log2(n) + 1 tables. Each is sorted by a hash bucket of the keys, which lets lookups
    for a small batch skip most rows.
    """

    def __init__(
        self, output: VersionedOutput, name: str, schema: str, keys: Sequence[str]
    ):
        self._output = output
        self._name = name
        self._schema = f"{schema}, key_bucket bigint"
        self._keys = list(keys)
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).alias(
            "key_bucket"
        )
        self._written_here: set[str] = set()

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the state rows whose keys occur in `df`. May evaluate `df` eagerly to collect its key buckets."""
        state_df = self._stored(active_parts := self._holders())
        if active_parts:
            buckets = [
                row.key_bucket for row in df.select(self._bucket).distinct().collect()
            ]
            state_df = state_df.filter(
                f"key_bucket IN ({', '.join(map(str, buckets or [-1]))})"
            )
        return state_df.drop("key_bucket").join(
            df.select(self._keys).distinct(), self._keys, "left_semi"
        )

    def add(self, df: DataFrame, part_dir: str) -> None:
        """Add `df` to the state in the unpublished `part_dir`, and delete obsolete tables written by this instance."""
        active_parts = self._holders()
        part_number = len(self._output.parts()) + 1
        for obsolete_part in self._written_here.difference(active_parts):
            SparkFolder(df.sparkSession, obsolete_part).discard(self._name)
        self._written_here = self._written_here.intersection(active_parts) | {part_dir}
        num_parts_to_merge = (part_number & -part_number).bit_length() - 1
        merged_df = df.select("*", self._bucket).unionByName(
            self._stored(active_parts[:num_parts_to_merge])
        )
        merged_df.hint("rebalance", "key_bucket").sortWithinPartitions(
            "key_bucket"
        ).write.parquet(f"{part_dir}/{self._name}")

    def _holders(self) -> list[str]:
        """Return the parts whose tables cover the full state without overlap, newest first."""
        num_parts = len(parts := self._output.parts())
        return [
            parts[(num_parts >> bit << bit) - 1]
            for bit in range(num_parts.bit_length())
            if num_parts >> bit & 1
        ]

    def _stored(self, parts: list[str]) -> DataFrame:
        reader = self._output.spark.read.schema(self._schema)
        paths = [f"{part_dir}/{self._name}" for part_dir in parts]
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self._output.spark, self._schema)
        )
