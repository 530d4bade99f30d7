"""Command-line interface: one subcommand per job, plus ``query`` to run queries on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pictopic.jobs import JOBS, PARAMETERS
from pictopic.queries import (
    archive,
    classifier,
    feed,
    messages,
    pictures,
    reports,
    serving,
)
from pictopic.session import build_session

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (archive, classifier, feed, messages, pictures, reports, serving)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARG_PARSERS = {"str": str, "int": int, "datetime": datetime.fromisoformat}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a query on a directory of tables, and print its schema and first rows or write the result as Parquet."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.printSchema()
        result_df.show()


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = PARAMETERS[parameter.name]
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        subparser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        subparser.add_argument(
            flag, type=_ARG_PARSERS[type_name], required=True, help=help_text
        )
    else:
        default_hint = "" if parameter.default is None else " (default: %(default)s)"
        subparser.add_argument(
            flag,
            type=_ARG_PARSERS[type_name],
            default=parameter.default,
            help=help_text + default_hint,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand parses to its function, stored in ``job``, and that function's arguments."""
    parser = argparse.ArgumentParser(
        prog="pictopic", description="Sort image posts into topics and report on them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(job: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    for job in JOBS:
        subparser = add_command(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    subparser = add_command(query)
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{query_fn.__doc__}" for name, query_fn in sorted(QUERIES.items())
    )
    subparser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    subparser.add_argument(
        "data_dir", help="folder that holds each table as <name>.parquet"
    )
    subparser.add_argument("--output", help="new folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pictopic").setLevel(logging.INFO)
    job(
        SparkSession.getActiveSession() or build_session(f"pictopic {job.__name__}"),
        **options,
    )
