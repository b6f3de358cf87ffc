"""Turn stored pages of a doctors' directory into tables for comparing surgeries."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.jobs.collect import collect_directory, resume_collection
from surgery_atlas.jobs.plan import plan_collection, read_collection_plan
from surgery_atlas.jobs.rerun import rerun_postcodes
from surgery_atlas.jobs.result import RAW_FOLDER, JobResult
from surgery_atlas.jobs.summarise import summarise_pages, summarise_raw_folder
from surgery_atlas.jobs.update import update_directory
from surgery_atlas.plans.catalogue import all_queries
from surgery_atlas.session import build_session
from surgery_atlas.sources.tables import postcode_table, scan_table
from surgery_atlas.streaming.catalogue import STREAMS, run_stream_job
from surgery_atlas.workspace import releasing_scratch


def _read_requested_postcodes(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    postcodes = postcode_table(spark, args.postcodes)
    if args.planned:
        postcodes = postcodes.union(
            read_collection_plan(spark, args.output).select("postcode")
        )
    if args.requests is None:
        return postcodes
    return postcodes.union(
        scan_table(spark, args.requests, "postcode_requests").select("postcode")
    )


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """choose few postcodes that list every saved surgery, for a later run with --planned"""
    return plan_collection(
        scan_table(spark, args.saved_listings, "saved_listings"), args.output
    )


def _run_collect(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """write each postcode's listings, details and reviews into OUTPUT/raw"""
    pages = scan_table(spark, args.pages, "site_pages")
    saved = args.saved_listings and scan_table(
        spark, args.saved_listings, "saved_listings"
    )
    return collect_directory(
        _read_requested_postcodes(spark, args), pages, args.output, saved
    )


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """finish the postcodes that a stopped run left half done in OUTPUT/raw"""
    return resume_collection(scan_table(spark, args.pages, "site_pages"), args.output)


def _run_summarise(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """summarise a raw folder, or the given postcodes in it, into OUTPUT/processed"""
    postcodes = args.postcodes or None
    return summarise_raw_folder(spark, args.folder, postcodes, args.output, args.strict)


def _run_rerun(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """collect, check and summarise some postcodes of a raw folder; exit with 1 if any is refused"""
    pages = scan_table(spark, args.pages, "site_pages")
    return rerun_postcodes(
        _read_requested_postcodes(spark, args), args.folder, pages, args.output
    )


def _run_summarise_pages(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """go from stored pages straight to OUTPUT/processed"""
    pages = scan_table(spark, args.pages, "site_pages")
    return summarise_pages(_read_requested_postcodes(spark, args), pages, args.output)


def _run_update(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """merge the fetch log into pages, details and reviews under OUTPUT, and export summaries"""
    return update_directory(spark, args.data, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """run a stream over tables that are folders of arriving files"""
    return JobResult(
        run_stream_job(spark, args.name, args.data, args.output, args.interval)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """run a ready-made query over a folder of input tables"""
    df = all_queries()[args.name](spark, args.data)
    if args.save is None:
        return JobResult(df)
    df.write.parquet(args.save)
    return JobResult(spark.read.parquet(args.save))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="surgery-atlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    plan = add_command("plan", _run_plan)
    collect = add_command("collect", _run_collect)
    resume = add_command("resume", _run_resume)
    summarise = add_command("summarise", _run_summarise)
    rerun = add_command("rerun", _run_rerun)
    pages_cmd = add_command("summarise-pages", _run_summarise_pages)
    update = add_command("update", _run_update)
    follow = add_command("follow", _run_stream)
    query = add_command("query", _run_query)

    for cmd in (collect, summarise, rerun, pages_cmd):
        cmd.add_argument("postcodes", nargs="*", metavar="POSTCODE")
    for cmd, names in ((follow, STREAMS), (query, all_queries())):
        cmd.add_argument(
            "name", choices=names, metavar="NAME", help="one of: %(choices)s"
        )
    for cmd in (collect, rerun, pages_cmd):
        cmd.add_argument(
            "--requests", help="Parquet table with a column of further postcodes"
        )
        cmd.add_argument(
            "--planned", action="store_true", help="add those that plan put in OUTPUT"
        )
    for cmd in (collect, resume, rerun, pages_cmd):
        cmd.add_argument(
            "--pages", required=True, help="Parquet table of url, html and status"
        )
    for cmd in (update, follow, query):
        cmd.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
    for cmd in (plan, collect, resume, summarise, rerun, pages_cmd, update, follow):
        cmd.add_argument(
            "--output", default=".", help="output folder (default: %(default)s)"
        )
    for cmd in (summarise, rerun):
        cmd.add_argument(
            "--folder", default=RAW_FOLDER, help="raw folder (default: %(default)s)"
        )
    plan.add_argument(
        "--saved-listings", required=True, help="Parquet table of known listings"
    )
    collect.add_argument("--saved-listings", help="Parquet table of listings to reuse")
    summarise.add_argument(
        "--strict",
        action="store_true",
        help="skip postcodes that fail a check, then exit with 1",
    )
    follow.add_argument(
        "--interval", help="such as '1 minute' (default: stop when caught up)"
    )
    query.add_argument("--save", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then print a preview of its result and each report's row count.

    Exits with status 1 if any postcode was rejected, even though the others were written.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "requests" in args and not (args.postcodes or args.requests or args.planned):
        parser.error("give postcodes, --requests or --planned")
    spark = build_session()
    with releasing_scratch(spark):
        result = args.run(spark, args)
        result.rows.show()
    row_counts = {name: report.count() for name, report in result.reports.items()}
    for name, row_count in row_counts.items():
        print(f"{name}: {row_count} rows")
    if row_counts.get("refused_postcodes"):
        parser.exit(1, f"Some postcodes were refused; see {args.output}/reports.\n")
