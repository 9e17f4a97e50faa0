"""Command-line interface with one subcommand per job and one for the named reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.jobs.json_loads import load_customer_arrays
from tillhouse.jobs.landing_sales import load_landing_sales
from tillhouse.jobs.order_enrichment import enrich_order_files
from tillhouse.jobs.sales_conversion import convert_sales
from tillhouse.jobs.typed_copy import ON_ERROR_MODES, FORMATS
from tillhouse.plans.catalog import reports
from tillhouse.session import build_session
from tillhouse.sources.catalog_tables import MODES, SESSION_CATALOG

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATA_DIR_OPTIONS = ("--data-dir", "--output")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's options are passed to its ``run`` function as keyword arguments."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master such as local[8], unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        subparser.set_defaults(run=run)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    def add_stream_command(
        name: str, run: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, run, *required_options)
        subparser.add_argument(
            "--every", help="keep watching at an interval such as '1 minute'"
        )
        return subparser

    subparsers.add_parser("reports", help="List the named reports.").set_defaults(
        run=None
    )
    subparser = add_command("report", commands.report, "--data-dir")
    subparser.add_argument("name", choices=sorted(reports()), metavar="name")
    subparser.add_argument("--output")

    add_command("build-warehouse", commands.build_warehouse, "--stage", "--warehouse")
    add_command("build-mart", commands.build_mart, *_DATA_DIR_OPTIONS)
    subparser = add_command("build-star", commands.build_star, *_DATA_DIR_OPTIONS)
    subparser.add_argument(
        "--period",
        nargs=2,
        required=True,
        help="the first and the last day",
        **_DATE_ARG_KWARGS,
    )

    subparser = add_command("load-orders", commands.load_orders, "--config")
    subparser.add_argument(
        "--dry-run", action="store_true", help="list the errors and load nothing"
    )
    subparser = add_command(
        "load-daily", commands.load_daily, "--folder", "--warehouse"
    )
    subparser.add_argument("--days", nargs="+", **_DATE_ARG_KWARGS)
    subparser = add_command("copy-typed", commands.copy_typed, "--stage", "--table")
    subparser.add_argument("--format-name", required=True, choices=sorted(FORMATS))
    subparser.add_argument("--on-error", choices=ON_ERROR_MODES, default="abort")
    subparser = add_command(
        "backfill", commands.backfill, "--delivery", "--store", "--column"
    )
    subparser.add_argument(
        "--run-no", type=int, required=True, help="the same number again repeats a run"
    )
    subparser = add_command(
        "publish-table", commands.publish_to_catalog, "--rows", "--schema", "--table"
    )
    subparser.add_argument(
        "--database", default=SESSION_CATALOG, help="the name of a Spark catalog"
    )
    subparser.add_argument("--mode", choices=MODES, default="append")
    add_command("load-customers", load_customer_arrays, "--folder", "--output")
    add_command("load-documents", commands.load_documents, *_DATA_DIR_OPTIONS)
    subparser = add_command(
        "clean-sales",
        load_landing_sales,
        "--raw-folder",
        "--processed-folder",
        "--table",
    )
    subparser.add_argument(
        "--warehouse", help="the folder of the table; by default Spark's warehouse"
    )
    subparser.add_argument(
        "--across-files", action="store_true", help="also drop repeats between files"
    )
    add_command(
        "enrich-orders",
        enrich_order_files,
        "--orders",
        "--customers",
        "--products",
        "--output",
    )
    add_command("convert-sales", convert_sales, "--export", "--output")

    subparser = add_command(
        "extract-table", commands.extract_table, "--config", "--table", "--output"
    )
    subparser.add_argument(
        "--key", required=True, help="the numeric column that divides the chunks"
    )
    subparser.add_argument(
        "--version", required=True, help="the column that rises when a row changes"
    )
    subparser.add_argument(
        "--chunks", type=int, default=8, help="the number of parallel connections"
    )
    subparser.add_argument("--full", action="store_true", help="ignore the stored mark")
    add_command("ingest-api", commands.ingest_api, "--config", "--output")
    add_command(
        "gather-sources",
        commands.merge_sources,
        "--customers",
        "--orders",
        *_DATA_DIR_OPTIONS,
    )
    add_command("publish-weather", commands.export_weather, *_DATA_DIR_OPTIONS)

    subparser = add_command("check-quality", commands.check_quality, *_DATA_DIR_OPTIONS)
    subparser.add_argument(
        "--now", type=datetime.fromisoformat, help="the UTC time to judge by"
    )
    add_command("screen-orders", commands.screen_orders, *_DATA_DIR_OPTIONS)
    add_command("count-log-levels", commands.count_log_levels, "--location")

    subparser = add_stream_command(
        "stream-orders", commands.stream_orders, "--landing", "--output"
    )
    subparser.add_argument(
        "--upsert", action="store_true", help="keep only each order's latest version"
    )
    add_stream_command(
        "stream-top-products", commands.stream_top_products, *_DATA_DIR_OPTIONS
    )
    add_stream_command("stream-alarms", commands.stream_alarms, *_DATA_DIR_OPTIONS)
    add_stream_command("stream-errors", commands.stream_errors, *_DATA_DIR_OPTIONS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    master = options.pop("master")
    if run is None:
        print(
            "\n".join(
                f"{name:32} {_get_docstring_summary(report)}"
                for name, report in sorted(reports().items())
            )
        )
        return
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    run(SparkSession.getActiveSession() or build_session(master=master), **options)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
