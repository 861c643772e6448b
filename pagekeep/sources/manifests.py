"""Read and write manifests (comma-separated logs of downloaded captures) and curated seed lists (semicolon CSV)."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekeep.scratch import materialize_with_metrics
from pagekeep.sources.csv_files import read_csv, read_headers, write_csv
from pagekeep.sources.files import list_folder, single_file
from pagekeep.sources.sparse_csv import write_sparse_csv
from pagekeep.sources.storage import Folder, qualify_path

# Maps manifest CSV headers to DataFrame column names.
MANIFEST_COLUMNS = {
    "timestamp": "capture_time",
    "url_archive": "url_archive",
    "url_origin": "url_origin",
    "redirect_url": "redirect_url",
    "response": "response",
    "file": "file_path",
}
MANIFEST_HEADERS = {name: header for header, name in MANIFEST_COLUMNS.items()}
REQUIRED_HEADERS = ("file", "response", "timestamp", "url_origin")

# CSV headers, column names and delimiter for seed lists.
LINK_HEADER = "Internet_Archive_URL"
LIST_HEADERS = {"url": "URL", "category": "Category"}
LIST_SEPARATOR = ";"


def is_csv_file_name(file_name: Column) -> Column:
    """Check whether the name matches the case-sensitive glob `*.csv`, excluding subfolders and hidden files."""
    return file_name.rlike(r"^(?!\.)[^/]*\.csv\z")


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(is_csv_file_name(F.col("file_name")))


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a file table for `path`: either a single file with any name, or the `*.csv` files in a folder."""
    parent, name = posixpath.split(qualify_path(spark, path))
    if (size := Folder(parent).size(name)) is not None:
        return single_file(spark, parent, name, size)
    return filter_csv_files(list_folder(spark, path))


def read_seeds(files: DataFrame, link_header: str = LINK_HEADER) -> DataFrame:
    """Read seed lists as `file_name`, `url`, `category` and `archive_link` (from the `link_header` column)."""
    column_to_header = LIST_HEADERS | {"archive_link": link_header}
    # `link_header` may be `URL`, in which case that column is read once and selected twice.
    header_to_column = {header: column for column, header in column_to_header.items()}
    seeds = read_csv(files, header_to_column, LIST_SEPARATOR)
    return seeds.select(
        "file_name",
        *(
            F.col(header_to_column[header]).alias(column)
            for column, header in column_to_header.items()
        ),
    )


def write_seeds(
    seeds: DataFrame,
    path: str,
    link_header: str = LINK_HEADER,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write seed lists to a new folder in the format that `read_seeds` expects."""
    renamed_seeds = seeds.withColumnsRenamed(
        LIST_HEADERS | {"archive_link": link_header}
    )
    write_csv(renamed_seeds, path, LIST_SEPARATOR, partition_by)


def read_manifest(files: DataFrame) -> DataFrame:
    """Read the `*.csv` files in a file table, returning `file_name` and the standard manifest columns."""
    return read_csv(filter_csv_files(files), MANIFEST_COLUMNS)


def write_manifest(
    manifest: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Write manifest files to a new folder in the format that `read_manifest` expects."""
    write_csv(
        manifest.withColumnsRenamed(MANIFEST_HEADERS), path, partition_by=partition_by
    )


@dataclass(frozen=True)
class CombinedManifest:
    """A union of manifests. `rows` has `file_name` and the standard columns; `files` is the source file count.

    If all columns were kept, the extra ones are in the map column `other_cells`, and `other_headers` lists their
    names in its `header` column.
    """

    rows: DataFrame
    files: int
    other_headers: DataFrame | None = None
    source_header: str = "file_name"

    def column(self, header: str) -> Column:
        """Return the column that exactly matches `header`, or a null column if no file has it."""
        if header in MANIFEST_COLUMNS:
            return F.col(MANIFEST_COLUMNS[header])
        return (
            F.try_element_at("other_cells", F.lit(header))
            if self.other_headers
            else F.lit(None).cast("string")
        )

    def write(self, path: str) -> None:
        """Write CSV files to a new folder, with the original headers preceded by a source file name column."""
        rows = self.rows.withColumnsRenamed(
            MANIFEST_HEADERS | {"file_name": self.source_header}
        )
        if self.other_headers is None:
            write_csv(rows, path)
        else:
            write_sparse_csv(rows, "other_cells", self.other_headers, path)


def combine_manifests(
    files: DataFrame, *, every_column: bool = True
) -> CombinedManifest:
    """Union the `*.csv` files in a file table by column name, keeping duplicates.

    With `every_column`, the result has all columns found in any file; otherwise only the six standard ones. The query
    plan doesn't grow with the number of distinct headers, even when thousands of files lack a header row and their
    first data row is read as one.
    """
    files = filter_csv_files(files)
    if every_column:
        # Append a null to each header row, so the null count equals the file count, including empty files.
        header_names = read_headers(files).selectExpr(
            "explode(array_append(header, string(NULL))) AS header"
        )
        header_counts, metrics = materialize_with_metrics(
            header_names.groupBy("header").count(),
            "headers",
            files=F.expr("max(IF(header IS NULL, count, NULL))"),
            free_name=F.expr(
                r"nvl(max(regexp_substr(header, '^file_name_*\\z')) || '_', 'file_name')"
            ),
        )
        rows = read_csv(files, MANIFEST_COLUMNS, others="other_cells")
        other_headers = header_counts.filter(
            ~F.col("header").isin(*MANIFEST_COLUMNS)
        ).select("header")
        combined = CombinedManifest(
            rows, metrics["files"], other_headers, metrics["free_name"]
        )
    else:
        combined = CombinedManifest(read_csv(files, MANIFEST_COLUMNS), files.count())
    if not combined.files:
        raise ValueError("there are no CSV files to combine")
    return combined


def compute_manifest_stats(combined: CombinedManifest) -> DataFrame:
    """Return a single row with the number of files combined and their total row count."""
    return combined.rows.agg(
        F.lit(combined.files).cast("bigint").alias("files_combined"),
        F.count("*").alias("total"),
    )
