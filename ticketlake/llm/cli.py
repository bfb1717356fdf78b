"""Run one built-in corpus query from a scheduler or a shell."""

import argparse
import inspect
from collections.abc import Sequence

from ticketlake.llm import queries
from ticketlake.settings import build_session
from ticketlake.sources.scratch import temporary_scratch
from ticketlake.sources.tables import Table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m ticketlake.llm", description=__doc__
    )
    commands = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = commands.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            command.add_argument(
                "--data",
                required=True,
                help="folder of input tables, each named <table>.parquet",
            )
            command.add_argument(
                "--save",
                help="publish the result as a table in this folder instead of showing it",
            )
            command.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and clean up its scratch data afterwards."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        result_df = options.query(spark, options.data)
        if options.save:
            Table(spark, options.save).replace(result_df)
        else:
            result_df.show(truncate=60)
