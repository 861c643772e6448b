"""Test that each query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pagekeep.cli import get_named_queries
from pagekeep.plans.convert import convert_files, publish_combined_manifest
from pagekeep.plans.download import DownloadFolder, download_lists, with_bytes_saved
from pagekeep.queries.statements import list_sql_queries
from pagekeep.sources.files import list_folder
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import load, load_tables
from tests import plain

QUERY_NAMES = [name for name in list_sql_queries() if name in get_named_queries()]


@pytest.fixture(scope="module", params=["odd", "delivered"])
def results(request, spark):
    """Return the input tables and a future per selected query. Small queries mostly wait, so run them concurrently."""
    tables = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def run_query(name: str):
        return get_named_queries()[name](spark, tables.path).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERY_NAMES
            if name in selected_names
        }
    return tables, futures


def test_download_from_seed_list_folder(spark, odd, tmp_path):
    list_files = list_folder(spark, odd.lay_out("list_files", tmp_path / "lists"))
    captures, payloads = load_tables(spark, odd.path, "captures", "payloads")
    folder = DownloadFolder(spark, tmp_path / "downloads")
    rows = download_lists(
        list_files, captures, folder, payloads=payloads, **plain.LIST_FORMAT
    )
    odd.check(
        "download_from_lists", with_bytes_saved(rows.drop("redirect_url"), folder)
    )
    assert {"_list 6.csv", "_list 7.csv"} <= {
        row.file_name for row in folder.read("lists_without_links").collect()
    }


@pytest.mark.parametrize("from_files", [False, True])
def test_convert_manifest_folder(spark, odd, tmp_path, from_files):
    files = list_folder(
        spark, odd.lay_out("manifest_files", tmp_path / "manifests"), recursive=True
    )
    payloads = (
        odd.lay_out("payloads", tmp_path / "mirror")
        if from_files
        else load(spark, odd.path, "payloads")
    )
    odd.check(
        "convert_folder",
        convert_files(files, payloads, str(tmp_path / "output"), "all").summary(),
    )


def test_combine_manifest_folder(spark, tables, tmp_path):
    files = list_folder(spark, tables.lay_out("manifest_files", tmp_path / "manifests"))
    combined = publish_combined_manifest(
        files, VersionedOutput(spark, tmp_path / "combined")
    )
    rows = combined.rows.withColumn("note", combined.column("note"))
    tables.check(
        "combine_manifest_files",
        rows.select(tables.expected("combine_manifest_files").column_names),
    )
