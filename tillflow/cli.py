"""Point-of-sale analytics on Spark: run a job on a warehouse, or a plan over an export."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillflow import commands
from tillflow.functions.times import as_utc
from tillflow.plans import all_plans
from tillflow.session import build_session
from tillflow.sources.exports import DEFAULT_NOW
from tillflow.warehouse import Warehouse

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write any result to ``--output`` as JSON Lines, or show a preview if unset."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    spark = SparkSession.getActiveSession() or build_session()
    if command is None:
        result_df = _run_plan(spark, **options)
    else:
        result_df = command(Warehouse(spark, options.pop("warehouse")), **options)
    if result_df is not None and output_path:
        result_df.write.json(output_path, ignoreNullFields=False)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    parser.add_argument(
        "--output", help="a new folder for the whole result, as JSON lines"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    plan_parser = subparsers.add_parser(
        "plan", help="Run a ready-made job over an export folder."
    )
    plan_parser.add_argument("name", choices=sorted(all_plans()))
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument(
        "--now", type=_utc_time, default=DEFAULT_NOW, help="default: %(default)s"
    )
    plan_parser.set_defaults(command=None)

    for name, function in inspect.getmembers(commands, inspect.isfunction):
        if function.__module__ == commands.__name__ and not name.startswith("_"):
            help_text = inspect.getdoc(function)
            command_parser = subparsers.add_parser(
                name.replace("_", "-"), help=help_text, description=help_text
            )
            command_parser.set_defaults(command=function)
            for parameter in inspect.signature(function).parameters.values():
                _add_argument(command_parser, parameter)
    return parser


def _run_plan(
    spark: SparkSession, name: str, data_dir: str, now: datetime
) -> DataFrame:
    plan = all_plans()[name]
    options = {"now": now} if "now" in inspect.signature(plan).parameters else {}
    return plan(spark, data_dir, **options)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add ``parameter`` as a positional argument, or as an option if it has a default."""
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {"type": {int: int, datetime: _utc_time}.get(arg_type, str)}
    if arg_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(parameter.annotation) is Literal:
        kwargs = {"choices": get_args(parameter.annotation)}
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))
