"""Command-line interface with the download, convert, full, store, deliver and query subcommands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pagekeep.operators.captures import PORT_CLEANERS
from pagekeep.operators.seeds import LINK_PREFIX, PERIODS
from pagekeep.plans.convert import Conversion, convert, convert_files, publish_skipped
from pagekeep.plans.deliveries import deliver
from pagekeep.plans.download import DownloadFolder, download_lists
from pagekeep.plans.fetch import fetch
from pagekeep.plans.list_checks import check_lists, count_links_by_finding
from pagekeep.queries import (
    archives,
    captures,
    conversions,
    downloads,
    manifests,
    models,
    streams,
)
from pagekeep.scratch import new_scratch_output
from pagekeep.session import build_session
from pagekeep.sources.manifests import LINK_HEADER, list_csv_files, read_seeds
from pagekeep.sources.outputs import ConflictError, VersionedOutput
from pagekeep.sources.remote import RemoteArchive
from pagekeep.sources.stores import append_to_stores, open_stores, write_stores
from pagekeep.sources.warc_writer import validate_archive_name

_STORE_HELP = "a folder that the mode store has written"


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `pagekeep.queries` that take `(spark, tables_dir)`, keyed by name."""
    return {
        name: function
        for module in (
            archives,
            captures,
            conversions,
            downloads,
            manifests,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    list_parser = argparse.ArgumentParser(add_help=False)
    list_parser.add_argument(
        "lists", help="a semicolon CSV list of archive links, or a folder of them"
    )
    list_parser.add_argument(
        "--column-name", default=LINK_HEADER, help="the column that holds the links"
    )
    list_parser.add_argument(
        "--link-prefix", default=LINK_PREFIX, help="what a link has before its time"
    )
    list_parser.add_argument(
        "--period",
        type=str.lower,
        choices=PERIODS,
        default="day",
        help="reach around each link",
    )

    download_parser = argparse.ArgumentParser(add_help=False, parents=[list_parser])
    archive_group = download_parser.add_mutually_exclusive_group(required=True)
    archive_group.add_argument("--store", help=_STORE_HELP)
    archive_group.add_argument(
        "--captures", help="the archive's index as a Parquet table"
    )
    archive_group.add_argument(
        "--index-url", help="the CDX endpoint of an archive that is reached over HTTP"
    )
    download_parser.add_argument(
        "--payloads", help="the Parquet table with the bodies of --captures"
    )
    download_parser.add_argument(
        "--workers",
        type=int,
        default=RemoteArchive.workers,
        help="connections to --index-url",
    )
    download_parser.add_argument(
        "--downloads", default="downloads", help="the download folder"
    )
    download_parser.add_argument(
        "--reset", action="store_true", help="start over instead of resuming"
    )

    convert_parser = argparse.ArgumentParser(add_help=False)
    convert_parser.add_argument("--output", required=True, help="the archive's name")
    convert_parser.add_argument(
        "--output-dir", default="output", help="the folder for the archive"
    )
    convert_parser.add_argument(
        "--clean", choices=PORT_CLEANERS, help="remove port 80 from the URLs"
    )
    convert_parser.add_argument(
        "--true-status",
        action="store_true",
        help="keep redirects and all errors as they are",
    )
    convert_parser.add_argument(
        "--fallback-date", help="the date of records without a valid time, in ISO form"
    )
    layout_group = convert_parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--single-file",
        action="store_true",
        help="deliver OUTPUT.warc.gz instead of a folder",
    )
    layout_group.add_argument(
        "--max-file-bytes", type=int, help="limit the size of the archive's files"
    )

    parser = argparse.ArgumentParser(
        prog="pagekeep", description="Build web-archive collections with Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "download", parents=[download_parser], help="fetch what lists ask for"
    ).set_defaults(run=_download)
    subparsers.add_parser(
        "full", parents=[download_parser, convert_parser], help="download, then convert"
    ).set_defaults(run=_run_full)

    subparser = subparsers.add_parser(
        "convert", parents=[convert_parser], help="write manifests as a WARC archive"
    )
    subparser.add_argument(
        "manifests",
        help="a download folder, a folder of manifest CSV files, or one such file",
    )
    payload_group = subparser.add_mutually_exclusive_group()
    payload_group.add_argument("--store", help=_STORE_HELP)
    payload_group.add_argument(
        "--payloads", help="the Parquet table with the files that the rows name"
    )
    payload_group.add_argument(
        "--files-root",
        help="the folder with those files; by default the download's own, or else .",
    )
    subparser.set_defaults(run=_run_convert)

    subparser = subparsers.add_parser(
        "store",
        help="lay an index and its files out so that small requests read little",
    )
    subparser.add_argument("captures", help="the archive's index as a Parquet table")
    subparser.add_argument("payloads", help="the Parquet table with its bodies")
    subparser.add_argument("store", help="the folder to write")
    subparser.add_argument(
        "--add",
        action="store_true",
        help="add the tables to the store instead of replacing it",
    )
    subparser.add_argument(
        "--shipment", help="like --add, but under a name that the store takes only once"
    )
    subparser.set_defaults(run=_run_store)

    subparser = subparsers.add_parser(
        "deliver",
        parents=[list_parser],
        help="give each list its own manifest and files",
    )
    subparser.add_argument("--store", required=True, help=_STORE_HELP)
    subparser.add_argument(
        "--deliveries", default="deliveries", help="the folder for the deliveries"
    )
    subparser.set_defaults(run=_run_deliver)

    subparser = subparsers.add_parser(
        "query", help="run a job or report on a tables folder"
    )
    subparser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument("tables_dir")
    subparser.add_argument(
        "--save",
        help="write the result as a new Parquet table instead of showing its first rows",
    )
    subparser.set_defaults(run=_run_query)
    return parser


def _validate_lists(lists_df: DataFrame, args: argparse.Namespace) -> None:
    report_df = check_lists(
        lists_df,
        new_scratch_output(lists_df.sparkSession, "list-check"),
        args.column_name,
        args.link_prefix,
    )
    link_counts = count_links_by_finding(report_df)
    print(
        "links:",
        ", ".join(f"{count} {finding}" for finding, count in link_counts.items()),
    )
    if report_df.filter("verdict != 'no_column'").isEmpty():
        raise ValueError(f"no list at {args.lists} has the column {args.column_name}")
    if not link_counts["usable"]:
        raise ValueError(
            f"no link is usable; each should be {args.link_prefix}, 14 digits, a slash and a URL"
        )


def _download(spark: SparkSession, args: argparse.Namespace) -> DownloadFolder:
    folder = DownloadFolder(spark, args.downloads)
    lists_df = list_csv_files(spark, args.lists)
    _validate_lists(lists_df, args)
    options = {"period": args.period, "reset": args.reset}
    if args.index_url:
        archive = RemoteArchive(args.index_url, args.link_prefix, args.workers)
        fetch(read_seeds(lists_df, args.column_name), archive, folder, **options)
    else:
        tables = (
            path and spark.read.parquet(path) for path in (args.captures, args.payloads)
        )
        index, payloads = open_stores(spark, args.store) if args.store else tables
        options |= {
            "link_header": args.column_name,
            "link_prefix": args.link_prefix,
            "payloads": payloads,
        }
        download_lists(lists_df, index, folder, **options)
    print(f"{folder.uri} notes {folder.manifest().count()} rows")
    return folder


def _get_conversion_options(args: argparse.Namespace) -> dict:
    option_names = (
        "output_dir",
        "clean",
        "true_status",
        "fallback_date",
        "single_file",
        "max_file_bytes",
    )
    return {"name": args.output, **{name: getattr(args, name) for name in option_names}}


def _report_conversion(
    spark: SparkSession, conversion: Conversion, args: argparse.Namespace
) -> None:
    conversion.summary().show()
    skipped_output = VersionedOutput(spark, f"{args.output_dir}/{args.output}.skipped")
    if reason_counts := sorted(publish_skipped(conversion, skipped_output).collect()):
        summary = ", ".join(f"{count} {reason}" for reason, count in reason_counts)
        print(
            f"skipped: {summary}; the rows are listed in {skipped_output.parts()[0]}/skipped"
        )


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = DownloadFolder(spark, args.manifests)
    options = _get_conversion_options(args)
    payload_source = (
        spark.read.parquet(args.payloads) if args.payloads else args.files_root
    )
    if args.store:
        _, payload_source = open_stores(spark, args.store)
    if folder.parts():
        conversion = convert(
            folder.manifest(),
            folder.payloads() if payload_source is None else payload_source,
            **options,
        )
    else:
        conversion = convert_files(
            list_csv_files(spark, args.manifests),
            "." if payload_source is None else payload_source,
            **options,
        )
    _report_conversion(spark, conversion, args)


def _run_full(spark: SparkSession, args: argparse.Namespace) -> None:
    validate_archive_name(args.output)
    if args.captures and not args.payloads:
        raise ValueError("full mode needs --payloads with --captures")
    folder = _download(spark, args)
    _report_conversion(
        spark,
        convert(folder.manifest(), folder.payloads(), **_get_conversion_options(args)),
        args,
    )


def _run_store(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = spark.read.parquet(args.captures), spark.read.parquet(args.payloads)
    if args.add or args.shipment is not None:
        append_to_stores(*tables, args.store, args.shipment)
    else:
        write_stores(*tables, args.store)


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    lists_df = list_csv_files(spark, args.lists)
    output = VersionedOutput(spark, args.deliveries)
    _validate_lists(lists_df, args)
    options = {
        "period": args.period,
        "link_header": args.column_name,
        "link_prefix": args.link_prefix,
    }
    deliver(lists_df, *open_stores(spark, args.store), output, **options).show(
        truncate=False
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = get_named_queries()[args.name](spark, args.tables_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("pagekeep").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, ConflictError) as error:
        parser.error(str(error))
