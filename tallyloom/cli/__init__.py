"""Load, validate, query and publish an ERP warehouse on Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from tallyloom.catalog import get_all_queries
from tallyloom.cli.arguments import add_parameters, get_docstring_summary
from tallyloom.cli.commands import COMMANDS
from tallyloom.errors import WarehouseError
from tallyloom.session import build_session

log = logging.getLogger("tallyloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or save the resulting DataFrame, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command, num_rows, output_path, output_format = map(
        options.pop, ("command", "rows", "output", "output_format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = command(build_session(), **options)
    except WarehouseError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result_df.write.format(output_format).option("header", True).save(output_path)
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    command_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(
            command_subparsers.add_parser, command.__name__.replace("_", "-"), command
        )
    run_parser = command_subparsers.add_parser(
        "run", help="Run a report or a single job by name."
    )
    query_subparsers = run_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        _add_command(query_subparsers.add_parser, name, query)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, command: Callable
) -> None:
    parser = add_parser(
        name,
        help=get_docstring_summary(command),
        description=command.__doc__.replace("``", ""),
    )
    parser.set_defaults(command=command)
    add_parameters(parser, command)
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--rows", type=int, default=40, help="how many rows to show (default: 40)"
    )
    result_group.add_argument(
        "--output", help="write all rows to this new folder instead"
    )
    result_group.add_argument(
        "--output-format", choices=("parquet", "csv", "json"), default="parquet"
    )
