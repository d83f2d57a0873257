"""Command-line interface for running the pipeline, individual stages, reports and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import discover_queries, get_query_summary
from tallyhouse.config import Config, load_config
from tallyhouse.errors import ConfigError, WarehouseError
from tallyhouse.plans import stages
from tallyhouse.reports import sales
from tallyhouse.reports.analyst_sql import run_report
from tallyhouse.session import start_session
from tallyhouse.sources import scratch

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``WarehouseError``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        with scratch.scope():
            arguments.handler(arguments)
    except WarehouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_pipeline(arguments: argparse.Namespace) -> None:
    """Ingest, clean, create the tables and load the warehouse."""
    stages.run(
        *_init_session_and_config(arguments), arguments.load_date, arguments.landed_only
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Ingest the source files into bronze."""
    stages.land(*_init_session_and_config(arguments), arguments.load_date)


def _clean(arguments: argparse.Namespace) -> None:
    """Clean bronze snapshots and write them to silver."""
    stages.clean(*_init_session_and_config(arguments), arguments.load_date)


def _backfill(arguments: argparse.Namespace) -> None:
    """Clean the bronze snapshots not completed by a previous backfill."""
    stages.backfill(*_init_session_and_config(arguments))


def _log_dropped(arguments: argparse.Namespace) -> None:
    """Log the raw lines dropped during cleaning, with the rule each one violated."""
    stages.log_dropped(*_init_session_and_config(arguments), arguments.load_date)


def _replay(arguments: argparse.Namespace) -> None:
    """Restore logged dropped lines whose dates the lenient parser can read."""
    stages.replay(*_init_session_and_config(arguments)).groupBy(
        "outcome"
    ).count().show()


def _create_tables(arguments: argparse.Namespace) -> None:
    """Create the configured tables if the warehouse does not exist."""
    stages.create_tables(*_init_session_and_config(arguments))


def _load(arguments: argparse.Namespace) -> None:
    """Rebuild the warehouse from silver snapshots."""
    stages.load(*_init_session_and_config(arguments), arguments.load_date)


def _report(arguments: argparse.Namespace) -> None:
    """Print the best-selling products, the top months and, optionally, one month's revenue."""
    star = stages.open_warehouse(*_init_session_and_config(arguments)).read()
    sales.best_sellers(star.facts, star.products).show(truncate=60)
    sales.best_months(star.facts, star.dates).show()
    if arguments.month:
        sales.month_revenue(star.facts, star.dates, *arguments.month).show()


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a SQL report against the warehouse."""
    if not arguments.file.is_file():
        raise ConfigError(f"there is no SQL file at {arguments.file}")
    star = stages.open_warehouse(*_init_session_and_config(arguments)).read()
    try:
        report = run_report(star, arguments.file.read_text(encoding="utf-8"))
    except AnalysisException as error:
        raise ConfigError(
            f"cannot run {arguments.file}: {error.getMessage()}"
        ) from error
    _output_result(report, arguments)


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    query = discover_queries()[arguments.name]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options.keys() - inspect.signature(query).parameters.keys():
        raise ConfigError(
            f"{arguments.name} keeps no tables of its own; use --save to store its result"
        )
    _output_result(query(start_session(), arguments.data_dir, **options), arguments)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries with their summaries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {get_query_summary(query)}")


def _init_session_and_config(
    arguments: argparse.Namespace,
) -> tuple[SparkSession, Config]:
    config = load_config(arguments.config)
    return start_session(), config


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="An invoice warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], requires_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if requires_config:
            subparser.add_argument(
                "--config", required=True, help="the warehouse's TOML file"
            )
        return subparser

    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument(
        "--landed-only",
        action="store_true",
        help="build the warehouse from this run's loads alone",
    )
    for stage_parser in (run_parser, add_command("land", _ingest)):
        stage_parser.add_argument(
            "--load-date",
            type=date.fromisoformat,
            help="the snapshot to land, as YYYY-MM-DD",
        )
    for stage_parser in (
        add_command("clean", _clean),
        add_command("load", _load),
        add_command("log-dropped", _log_dropped),
    ):
        stage_parser.add_argument(
            "--load-date",
            type=date.fromisoformat,
            nargs="+",
            help="the snapshots; all if omitted",
        )
    add_command("create-tables", _create_tables)
    add_command("backfill", _backfill)
    add_command("replay", _replay)

    add_command("report", _report).add_argument(
        "--month", type=int, nargs=2, metavar=("YEAR", "MONTH")
    )
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("file", type=Path, help="a file with one SQL query")

    add_command("list", _list_queries, requires_config=False)
    query_parser = add_command("query", _run_query, requires_config=False)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="a name from the list command",
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output-dir", help="where a query that maintains tables keeps them"
    )
    for output_parser in (sql_parser, query_parser):
        output_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        output_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
    return parser
