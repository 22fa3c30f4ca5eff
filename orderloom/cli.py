"""Command-line interface. See `python -m orderloom --help`."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import InputError
from orderloom.plans.end_to_end import STAGE_NAMES, Refresh
from orderloom.plans.extract import snapshot
from orderloom.plans.publish import publish_analyst_report, publish_as_csv, read_summary
from orderloom.session import build_session
from orderloom.sources.csv_files import write_csv
from orderloom.sources.jdbc import Database
from orderloom.sources.layers import Layer
from orderloom.warehouse.dimensions import KeyMode

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "warehouse",
    "functions",
    "sources",
    "reports",
    "quality",
    "matching",
    "models",
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"orderloom.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form NAME=VALUE")
    return name, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _refresh(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    pipeline = Refresh(
        spark, options.exports, options.output, KeyMode(options.key_mode)
    )
    stages = pipeline.run(options.stage, options.force)
    for stage in stages:
        for table, (row_count, first_year, last_year) in pipeline.figures(
            stage
        ).items():
            year_range = f"  {first_year} to {last_year}" if first_year else ""
            print(f"{stage:<10} {table:<42} {row_count:>15,}{year_range}")
    if "kpis" in stages:
        read_summary(spark, pipeline.summaries.folder, "global_kpis").show(
            truncate=False
        )


def _history(options: argparse.Namespace) -> None:
    audit_df = Refresh(
        _create_session(options), None, options.output
    ).audit_trail.read()
    audit_df.orderBy("run_number", "table_name").show(audit_df.count(), truncate=False)


def _snapshot(options: argparse.Namespace) -> None:
    connections = json.loads(options.connections.read_text(encoding="utf-8"))
    databases = {name: Database(**settings) for name, settings in connections.items()}
    report_df = snapshot(_create_session(options), databases, f"{options.output}/raw")
    report_df.show(report_df.count(), truncate=False)
    if failed_count := report_df.filter("status = 'failed'").count():
        raise InputError(
            f"{failed_count} of the exports failed; the others were written"
        )


def _analyst_report(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    datasets = publish_analyst_report(
        spark, f"{options.output}/warehouse", f"{options.output}/report"
    )
    for name, dataset in datasets.items():
        print(name)
        dataset.show(truncate=False)


def _csv(options: argparse.Namespace) -> None:
    for name, row_count in publish_as_csv(
        _create_session(options), options.layer, options.target
    ).items():
        print(f"{name:<42} {row_count:>15,}")


def _sql(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    Layer(spark, f"{options.output}/warehouse").create_views()
    spark.sql(options.statement).show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name:<31} {inspect.getdoc(query)}")


def _query(options: argparse.Namespace) -> None:
    query = available_queries().get(options.name)
    if query is None:
        raise InputError(f"There is no query '{options.name}'; see `orderloom list`")
    result_df = query(_create_session(options), options.exports)
    if options.csv:
        write_csv(result_df, options.csv, replace=False)
    elif options.parquet:
        result_df.write.parquet(options.parquet)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderloom", description="Build and report on a multi-source sales warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "build the warehouse and its reports, resuming a stopped run",
    )
    refresh_parser.add_argument("output", help="the folder that holds all layers")
    refresh_parser.add_argument(
        "--exports",
        help="a folder of Parquet exports; without it, OUTPUT/raw must hold CSV files",
    )
    refresh_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGE_NAMES,
        help="run only this stage; may be repeated",
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="redo stages that are up to date"
    )
    refresh_parser.add_argument(
        "--key-mode",
        choices=[mode.value for mode in KeyMode],
        default=KeyMode.SOURCE.value,
    )

    history_parser = add_command(
        "history", _history, "show what every refresh so far left in each table"
    )
    history_parser.add_argument("output")

    snapshot_parser = add_command(
        "snapshot",
        _snapshot,
        "copy every user table of the source databases to OUTPUT/raw",
    )
    snapshot_parser.add_argument(
        "connections", type=Path, help="a JSON file with each system's JDBC settings"
    )
    snapshot_parser.add_argument("output")

    report_parser = add_command(
        "analyst-report",
        _analyst_report,
        "write the analyst report's datasets to OUTPUT/report",
    )
    report_parser.add_argument("output")

    csv_parser = add_command(
        "csv",
        _csv,
        "copy the tables of a stored layer, such as OUTPUT/warehouse, to CSV",
    )
    csv_parser.add_argument("layer")
    csv_parser.add_argument("target")

    sql_parser = add_command(
        "sql",
        _sql,
        "show the first rows of a Spark SQL query over the stored warehouse tables",
    )
    sql_parser.add_argument("output")
    sql_parser.add_argument("statement")

    add_command("list", _list, "list the queries")
    query_parser = add_command(
        "query", _query, "run one query over a folder of Parquet exports"
    )
    query_parser.add_argument("name")
    query_parser.add_argument("exports")
    output_group = query_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv",
        help="write the result to this new path instead of showing its first rows",
    )
    output_group.add_argument("--parquet", help="likewise, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0
