"""CLI for the daily pipeline, its individual tasks, SQL on the published model, and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import orderloom
from orderloom.model.publish import query_model
from orderloom.plans import tasks
from orderloom.plans.daily_run import run_daily
from orderloom.rules import DEFAULT_RULES, BusinessRules
from orderloom.session import build_session
from orderloom.sources.feeds import DEFAULT_FILE_NAMES, FeedFiles, read_csv_feed
from orderloom.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 50
_QUERY_PACKAGES = (
    "baskets",
    "cleaning",
    "estimates",
    "incremental",
    "learning",
    "metrics",
    "model",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the order feed queries by name: the public functions of each package's ``queries`` module."""
    modules = [
        import_module(f"orderloom.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _feed_files_from_args(args: argparse.Namespace) -> FeedFiles:
    return FeedFiles(
        args.feeds,
        {feed: getattr(args, feed) for feed in DEFAULT_FILE_NAMES},
        args.multi_line,
    )


def _rules_from_args(args: argparse.Namespace) -> BusinessRules:
    return BusinessRules(
        tuple(args.sale_statuses),
        args.id_prefix,
        args.id_width,
        args.category_group,
        args.top_k,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all three tasks, or those that an earlier attempt with the same run id left open."""
    options = {
        "run_id": args.run_id,
        "strict": args.strict,
        "clean_format": args.clean_format,
        "rules": _rules_from_args(args),
    }
    return run_daily(spark, _feed_files_from_args(args), args.out, **options)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the feed files and store the clean layer and the quality findings."""
    warehouse = Warehouse(spark, args.out)
    return tasks.extract_and_clean(
        _feed_files_from_args(args),
        warehouse,
        args.strict,
        args.clean_format,
        _rules_from_args(args),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the star schema from the stored clean layer."""
    return tasks.load_star_schema(Warehouse(spark, args.out))


def _metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the seven standard metrics from the published model."""
    raw_orders = read_csv_feed(spark, _feed_files_from_args(args), "orders")
    return tasks.run_metrics(
        Warehouse(spark, args.out), raw_orders, _rules_from_args(args)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a read-only SQL query on the published model."""
    return query_model(Warehouse(spark, args.out), args.text)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of raw Parquet tables."""
    query = discover_queries()[args.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    return (
        query(spark, args.data, out_dir=args.out)
        if accepts_out_dir
        else query(spark, args.data)
    )


def _add_rule_options(command: argparse.ArgumentParser) -> None:
    rules = command.add_argument_group("business rules")
    rules.add_argument(
        "--sale-statuses",
        nargs="+",
        metavar="STATUS",
        help="the statuses that count as revenue",
    )
    rules.add_argument(
        "--id-prefix", help="order ids of this prefix and digits are padded"
    )
    rules.add_argument(
        "--id-width", type=int, help="the digits that they are padded to"
    )
    rules.add_argument(
        "--category-group", help="the group that category revenue reports on"
    )
    rules.add_argument("--top-k", type=int, help="how many products the rankings list")
    command.set_defaults(**asdict(DEFAULT_RULES))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=orderloom.__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = []
    for action in (_run, _clean, _load, _metrics, _sql, _query):
        command = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        command.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.set_defaults(action=action)
        commands.append(command)
    run, clean, load, metrics, sql, query = commands

    for command in (run, clean, load, metrics, sql):
        command.add_argument("--out", required=True, help="the warehouse folder")
    for command in (run, clean, metrics):
        command.add_argument(
            "--feeds", required=True, help="the folder of the feed files"
        )
        command.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="values may hold line breaks",
        )
        _add_rule_options(command)
        for feed, name in DEFAULT_FILE_NAMES.items():
            command.add_argument(
                f"--{feed}",
                default=name,
                metavar="NAME",
                help=f"the feed's file (default {name})",
            )
    for command in (run, clean):
        command.add_argument(
            "--strict",
            action="store_true",
            help="stop at bad dates instead of setting rows aside",
        )
        command.add_argument(
            "--clean-format", choices=["parquet", "csv"], default="parquet"
        )
    run.add_argument(
        "--run-id", help="names the run, so that a second attempt resumes it"
    )
    sql.add_argument("text", help="the query")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data", required=True, help="the folder of the raw Parquet tables"
    )
    query.add_argument("--out", help="where the query keeps its tables, if it has any")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
