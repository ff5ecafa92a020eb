"""Subcommands to initialize or inspect a warehouse, or run a named query."""

from argparse import Namespace
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from fleetcells.cli.parsers import (
    AddParser,
    Report,
    add_command,
    add_warehouse_argument,
)
from fleetcells.queries.named import named_queries
from fleetcells.sources.warehouse import ADOPTABLE, Warehouse
from fleetcells.streaming import feed

# Readers for each warehouse dataset. The first six have the same names and schemas as the input tables.
_CONTENTS: dict[str, Callable[[Warehouse, Collection[str] | None], DataFrame]] = {
    "day_lines": lambda warehouse, days: warehouse.day_files.read(days),
    "store_tables": lambda warehouse, days: warehouse.store.catalog.read(days),
    "store_cells": lambda warehouse, days: warehouse.store.cells(days),
    "index_docs": lambda warehouse, days: warehouse.index.documents(days),
    "bus_info": lambda warehouse, _: warehouse.bus_info.read(),
    "bus_line": lambda warehouse, _: warehouse.bus_line.read(),
    "quarantine": lambda warehouse, _: warehouse.quarantine.read(),
    "positions": lambda warehouse, _: feed.positions(warehouse),
    "line_counts": feed.line_counts,
    "sessions": feed.sessions,
}


def adopt(spark: SparkSession, args: Namespace) -> Report:
    """Initialize a warehouse from existing Parquet tables, which are read in place and never modified."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.adopt(args.data, *args.names)
    warehouse.publish(
        *(ADOPTABLE[name](warehouse).note_adopted_parts() for name in args.names)
    )
    return {"adopted": args.names}


def folders(spark: SparkSession, args: Namespace) -> Report:
    """List a warehouse's current and superseded data folders."""
    warehouse = Warehouse(spark, args.warehouse)
    return {
        "current": warehouse.current_folders(),
        "superseded": warehouse.superseded_folders(),
    }


def extract(spark: SparkSession, args: Namespace) -> Report:
    """Export a warehouse dataset as a plain Parquet table, with all upserts and deletes applied."""
    df = _CONTENTS[args.name](Warehouse(spark, args.warehouse), args.days)
    (df.filter(args.where) if args.where else df).write.parquet(args.output)
    return {"output": args.output}


def query(spark: SparkSession, args: Namespace) -> Report:
    """Run a named query over a folder of input tables and write the result as Parquet."""
    named_queries()[args.name](spark, args.data).write.parquet(args.output)
    return {"output": args.output}


def add_commands(add_parser: AddParser) -> None:
    tools = adopt, folders, extract, query
    parsers = {
        tool: add_command(add_parser, tool.__name__, tool.__doc__, tool)
        for tool in tools
    }
    parsers[adopt].add_argument("names", nargs="+", choices=list(ADOPTABLE))
    parsers[extract].add_argument("name", choices=list(_CONTENTS))
    parsers[extract].add_argument(
        "--days",
        nargs="+",
        metavar="DAY",
        help="read only these days, where there are days",
    )
    parsers[extract].add_argument(
        "--where", metavar="SQL", help="a condition that the rows must meet"
    )
    query_names = list(named_queries())
    parsers[query].add_argument(
        "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
    )
    for tool in (adopt, folders, extract):
        add_warehouse_argument(parsers[tool])
    for tool in (adopt, query):
        parsers[tool].add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="holds each table as NAME.parquet",
        )
    for tool in (extract, query):
        parsers[tool].add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the rows",
        )
