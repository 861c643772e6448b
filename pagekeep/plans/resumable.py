"""A conversion that can be stopped and resumed without repeating completed work."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagekeep.operators.balancing import with_store_file
from pagekeep.operators.records import (
    RECORD_SOURCE_COLUMNS,
    attach_payload_metadata,
    build_records,
    route_responses,
)
from pagekeep.plans.convert import Conversion, conversion_metrics
from pagekeep.scratch import scratch_scope
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.storage import SparkFolder
from pagekeep.sources.tables import require_columns
from pagekeep.sources.warc_writer import (
    get_archive_output,
    serialize_records,
    open_archive,
    resolve_fallback_date,
    write_part,
)

_PLAN, _ROWS = "plan.json", "rows"


def convert_in_slices(
    manifest: DataFrame,
    payloads: DataFrame,
    output_dir: str,
    name: str,
    *,
    slices: int = 16,
    stop_after: int | None = None,
    start_over: bool = False,
    fallback_date: str | None = None,
) -> Conversion | None:
    """Convert `manifest` in `slices`, publishing each as it completes. Return None if any are still pending.

    The first run checkpoints each slice's rows, without payloads, in `name.work`. Later runs resume from there, so
    they finish the same conversion even if the manifest has changed since; `start_over` begins a new one that replaces
    it. `stop_after` limits the number of slices per run, for example to fit a maintenance window.
    """
    if slices < 1:
        raise ValueError("there must be at least one slice")
    require_columns(manifest, "the manifest", *RECORD_SOURCE_COLUMNS)
    spark = manifest.sparkSession
    archive = get_archive_output(spark, output_dir, name)
    work_output = VersionedOutput(spark, f"{output_dir}/{name}.work")
    is_new = start_over or not work_output.parts()
    if is_new:
        rows = _with_slice_no(manifest, payloads, slices)
        fallback_date = resolve_fallback_date(fallback_date)
        plan = {
            "slices": slices,
            "fallback_date": fallback_date,
            "schema": rows.schema.jsonValue(),
        }
        with work_output.publish(replace=True) as part:
            rows.write.partitionBy("slice_no").parquet(f"{part}/{_ROWS}")
            SparkFolder(spark, part).write_text(_PLAN, json.dumps(plan))

    checkpoint = SparkFolder(spark, *work_output.parts())
    plan, conversion_id = (
        json.loads(checkpoint.read_text(_PLAN)),
        checkpoint.uri.rpartition("-")[2],
    )
    reader = spark.read.schema(StructType.fromJson(plan["schema"]))
    completed_labels = archive.labels()
    pending_slices = [
        slice_no
        for slice_no in range(plan["slices"])
        if f"{conversion_id}-{slice_no}" not in completed_labels
    ]
    for slice_no in pending_slices[:stop_after]:
        slice_rows = (
            reader.parquet(f"{checkpoint.uri}/{_ROWS}")
            .filter(F.col("slice_no") == slice_no)
            .drop("slice_no")
        )
        with scratch_scope(), archive.publish(
            f"{conversion_id}-{slice_no}", replace=slice_no == 0
        ) as part:
            serialized = serialize_records(
                build_records(slice_rows, payloads), plan["fallback_date"]
            )
            write_part(serialized, part, F.lit(name), counts=conversion_metrics())
    if stop_after is not None and stop_after < len(pending_slices):
        return None
    if is_new:
        checkpoint.discard(_ROWS)
    return Conversion(open_archive(spark, output_dir, name))


def _with_slice_no(manifest: DataFrame, payloads: DataFrame, slices: int) -> DataFrame:
    """Add `slice_no` based on the Parquet file holding each row's payload, so each file is read by only one slice.

    Falls back to a row hash if the store has too few files or the row has no payload.
    """
    located_payloads, num_store_files = with_store_file(payloads)
    row_hash = F.xxhash64(*RECORD_SOURCE_COLUMNS)
    if num_store_files < 2 * slices:
        return manifest.withColumn("slice_no", F.pmod(row_hash, F.lit(slices)))
    file_hash = F.when(F.isnotnull("store_file"), F.xxhash64("store_file")).otherwise(
        row_hash
    )
    rows = attach_payload_metadata(
        route_responses(manifest), located_payloads.drop("content")
    )
    return rows.select(
        *manifest.columns, F.pmod(file_hash, F.lit(slices)).alias("slice_no")
    )
