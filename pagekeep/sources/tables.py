"""Schemas and readers for a harvesting site's tables. Each is a `NAME.parquet` file or directory in `tables_dir`."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "collections": "collection_id bigint, output_name string, run_mode string, period_name string, reset_flag boolean",
    "curated_urls": "collection_id bigint, url string, category string, archive_link string",
    "list_files": "file_name string, content string",
    "captures": (
        "url_origin string, capture_time string, url_archive string, response string, file_path string, "
        "redirect_url string, mimetype string, digest string, byte_count bigint, indexed_at timestamp"
    ),
    "manifests": (
        "manifest_id bigint, collection_id bigint, capture_time string, url_archive string, url_origin string, "
        "response string, file_path string, redirect_url string, fetched_at timestamp"
    ),
    "manifest_files": "file_name string, content string, modified_at timestamp",
    "payloads": "file_path string, content binary, stored_at timestamp",
    "page_reviews": "review_id bigint, file_path string, soft_error boolean, reviewed_at timestamp",
    "warc_files": "file_name string, content binary",
    "remote_faults": "address string, try_no bigint, http_status bigint",
}

# The URL prefix of the archive links in these tables, and the header of the link column in `list_files`.
TABLE_LINK_PREFIX = "https://web.archive.example/web/"
TABLE_LINK_HEADER = "Archive_Link"

# By default, the streaming file source ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class HasColumns(Protocol):
    """Any object that exposes column names, such as a DataFrame or a store."""

    @property
    def columns(self) -> list[str]: ...


def require_columns(
    dataset: HasColumns, description: str, *required_columns: str
) -> None:
    """Raise ValueError up front if required columns are missing, rather than failing in the middle of a job."""
    missing = [name for name in required_columns if name not in dataset.columns]
    if missing:
        raise ValueError(f"{description} lacks the column(s) {', '.join(missing)}")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, tables_dir, name) for name in names]


def load_stream(
    spark: SparkSession, tables_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a stream of the files added to it. `options` are passed to Spark's file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS | options
    )
    # The file source treats a plain path as a directory; a glob also matches a single-file table.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )
