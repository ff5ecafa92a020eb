"""Argument parsing helpers shared by all subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from inspect import cleandoc
from typing import Any

from pyspark.sql import SparkSession

AddParser = Callable[..., ArgumentParser]
Report = dict[str, Any]


def add_command(
    add_parser: AddParser,
    name: str,
    doc: str,
    handler: Callable[[SparkSession, Namespace], Report],
) -> ArgumentParser:
    """Register a subcommand that runs `handler` and uses the docstring `doc` as its help text."""
    text = cleandoc(doc)
    parser = add_parser(
        name.replace("_", "-"),
        help=text.splitlines()[0].replace("%", "%%"),
        description=text,
    )
    parser.set_defaults(run=handler)
    return parser


def add_warehouse_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="holds day files, store and index",
    )
