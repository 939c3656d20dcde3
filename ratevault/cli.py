"""Command-line interface: ``ratevault <run> <data_dir> [options]``.

Each run in the catalog is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from ratevault.plans.catalog import discover_runs
from ratevault.session import build_session

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Execute the selected run, then write its result to ``--output`` or show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratevault").setLevel(logging.INFO)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log_level)

    run_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_run_parameters(args.run)
    }
    result = args.run(spark, args.data_dir, **run_kwargs)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.schema(result.schema).parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=40)
    if args.fail_if and (violation_count := result.filter(args.fail_if).count()):
        raise SystemExit(
            f"{violation_count} row(s) of {args.run.__name__} meet the condition {args.fail_if}"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratevault", description="Run a job or report of the rate warehouse."
    )
    subparsers = parser.add_subparsers(title="runs", metavar="<run>", required=True)
    for name, run in discover_runs().items():
        description = inspect.getdoc(run).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            run,
        )
    return parser


def _get_run_parameters(run: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a run after ``spark`` and ``data_dir``."""
    return list(inspect.signature(run).parameters.values())[2:]


def _add_options(subparser: argparse.ArgumentParser, run: Callable) -> None:
    subparser.set_defaults(run=run)
    subparser.add_argument(
        "data_dir",
        help="an input folder with one <table>.parquet per table, or a warehouse",
    )
    subparser.add_argument(
        "--output", help="a new folder for the result, written as Parquet"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print; with 0 a job's result is not computed",
    )
    subparser.add_argument(
        "--fail-if",
        metavar="SQL",
        help="exit with status 1 if any result row meets this condition",
    )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparser.add_argument(
        "--spark-log-level", default="ERROR", help="default: %(default)s"
    )
    for parameter in _get_run_parameters(run):
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.name == "location":
            subparser.add_argument(
                flag, required=True, help="the warehouse folder to write to"
            )
        elif parameter.name == "load_time":
            subparser.add_argument(flag, type=_PARSERS[datetime], help="default: now")
        else:
            parse_value = _PARSERS.get(type(default), type(default))
            subparser.add_argument(
                flag, type=parse_value, default=default, help="default: %(default)s"
            )
