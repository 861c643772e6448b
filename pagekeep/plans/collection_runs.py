"""Run download, convert or full mode for many collections at once, each with its own arguments.

The arguments are table rows joined to the data, so the index and the payloads are read once regardless of the number
of collections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.functions.text import sanitize_filename
from pagekeep.operators.captures import filter_valid_captures
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import RECORD_SOURCE_COLUMNS, build_records
from pagekeep.operators.seeds import (
    LINK_PREFIX,
    PERIODS,
    filter_rejected_seeds,
    filter_valid_seeds,
)
from pagekeep.operators.selection import (
    HARVEST_COLUMNS,
    filter_pending_captures,
    match_requested_rows,
)
from pagekeep.scratch import materialize, scratch_scope, store
from pagekeep.sources.files import write_files
from pagekeep.sources.manifests import MANIFEST_HEADERS, write_manifest
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import require_columns
from pagekeep.sources.warc_writer import WARC_SUFFIX, serialize_records, write_part

_RUN_STATE_EXPR = """
    CASE WHEN NOT (downloads OR converts) THEN 'bad_mode'
         WHEN reach IS NULL THEN 'bad_period'
         WHEN converts AND coalesce(output_name, '') = '' THEN 'no_output'
         ELSE 'done' END
"""


def validate_collections(collections: DataFrame) -> DataFrame:
    """Parse each collection's arguments into `downloads`, `converts`, `resets`, `reach` and its run `state`."""
    require_columns(
        collections,
        "the collection table",
        "output_name",
        "run_mode",
        "period_name",
        "reset_flag",
    )
    period_cases = " ".join(
        f"WHEN '{name}' THEN {seconds}" for name, seconds in PERIODS.items()
    )
    return collections.selectExpr(
        "collection_id",
        "output_name",
        "reset_flag",
        "coalesce(lower(run_mode) IN ('download', 'full'), false) AS downloads",
        "coalesce(lower(run_mode) IN ('convert', 'full'), false) AS converts",
        f"CASE coalesce(lower(period_name), 'day') {period_cases} END AS reach",
    ).selectExpr(
        "* EXCEPT (reset_flag)",
        "downloads AND coalesce(reset_flag, false) AS resets",
        f"{_RUN_STATE_EXPR} AS state",
    )


def run_all(
    collections: DataFrame,
    seeds: DataFrame,
    captures: DataFrame,
    manifests: DataFrame,
    payloads: DataFrame,
    output: VersionedOutput,
    *,
    link_prefix: str = LINK_PREFIX,
    fallback_date: str | None = None,
) -> DataFrame:
    """Run every collection whose arguments are valid; return each one's `state`, `downloaded` and `records`.

    The published part contains `manifests/collection_id=N/`, `archives/collection_id=N/OUTPUT_NAME-*.warc.gz`, the
    archives' `log`, `rejected_links` and this `report`. Invalid collections are skipped without affecting the others.
    """
    stem = F.format_string(
        "archives/collection_id=%d/%s",
        "collection_id",
        sanitize_filename(F.col("output_name")),
    )
    run_configs = validate_collections(collections).withColumn("stem", stem)
    valid_configs = run_configs.filter("state = 'done'")

    def join_collections(
        df: DataFrame, condition: str, *config_columns: str
    ) -> DataFrame:
        return skew_join(
            df,
            valid_configs.filter(condition).select("collection_id", *config_columns),
            "collection_id",
        )

    require_columns(captures, "the capture index", *HARVEST_COLUMNS)
    require_columns(manifests, "the manifest", "collection_id", *RECORD_SOURCE_COLUMNS)
    require_columns(payloads, "the payload table", "file_path", "content")
    previous_rows = join_collections(
        manifests.select("collection_id", *RECORD_SOURCE_COLUMNS), "NOT resets"
    )
    seeds = join_collections(seeds, "downloads", "reach")
    selected = match_requested_rows(
        filter_valid_seeds(seeds, link_prefix),
        filter_valid_captures(captures),
        groups=["collection_id"],
    )
    pending = filter_pending_captures(
        selected.select("collection_id", *HARVEST_COLUMNS),
        previous_rows,
        ["collection_id"],
    )

    with scratch_scope(), output.publish(replace=True) as part:
        downloaded = store(pending.distinct(), f"{part}/rows")
        write_manifest(
            downloaded.hint("rebalance", "collection_id"),
            f"{part}/manifests",
            ("collection_id",),
        )
        filter_rejected_seeds(seeds.drop("reach"), link_prefix).write.parquet(
            f"{part}/rejected_links"
        )

        rows_to_convert = join_collections(
            previous_rows.unionByName(downloaded.select(previous_rows.columns)),
            "converts",
            "stem",
        )
        # Rebalance to avoid writing one small file per task and collection.
        records = build_records(
            materialize(rows_to_convert, "to-convert"), payloads
        ).hint("rebalance", "collection_id")
        serialized = serialize_records(
            records.sortWithinPartitions("collection_id"), fallback_date
        )
        archive_index = write_part(serialized, part, F.col("stem")).index()

        report = (
            run_configs.join(
                downloaded.groupBy("collection_id").agg(F.count("*").alias("new")),
                "collection_id",
                "left",
            )
            .join(
                archive_index.groupBy("collection_id").agg(
                    F.count("*").alias("written")
                ),
                "collection_id",
                "left",
            )
            .selectExpr(
                "collection_id",
                "state",
                "IF(state = 'done' AND downloads, coalesce(new, 0), NULL) AS downloaded",
                "IF(state = 'done' AND converts, coalesce(written, 0), NULL) AS records",
            )
        )
        report = store(report, f"{part}/report")
        write_files(
            _build_empty_outputs(
                report.join(
                    run_configs.select("collection_id", "stem"), "collection_id"
                )
            ),
            part,
        )
    return report


def _build_empty_outputs(report: DataFrame) -> DataFrame:
    """Build a header-only manifest or an empty archive for each collection with no downloads or no records."""
    header = ",".join(MANIFEST_HEADERS[name] for name in HARVEST_COLUMNS) + "\n"
    manifests = report.filter("downloaded = 0").select(
        F.format_string("manifests/collection_id=%d/empty.csv", "collection_id"),
        F.lit(header),
    )
    archives = report.filter("records = 0").select(
        F.concat("stem", F.lit(WARC_SUFFIX)), F.lit("")
    )
    return manifests.union(archives).toDF("file_name", "content")
