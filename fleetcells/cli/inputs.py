"""CLI options that load a job's input DataFrames."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetcells.functions.keys import extract_folder_day_id
from fleetcells.plans.daily import get_completed_days
from fleetcells.sources import text
from fleetcells.sources.tables import read_parquet
from fleetcells.sources.warehouse import Warehouse


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


@dataclass(frozen=True)
class Input:
    """Parquet files with the schema of an input table."""

    flag: str
    help: str
    table: str

    def add_to(self, parser: ArgumentParser, name: str, required: bool) -> None:
        parser.add_argument(
            self.flag, dest=name, required=required, metavar="PATH", help=self.help
        )

    def read(
        self, warehouse: Warehouse, path: str | None, args: Namespace
    ) -> DataFrame | None:
        return None if path is None else read_parquet(warehouse.spark, path, self.table)


class RowKeyInput(Input):
    """Parquet files with `table_name`, `row_key` and any other columns the job requires."""

    def read(
        self, warehouse: Warehouse, path: str | None, args: Namespace
    ) -> DataFrame | None:
        return None if path is None else warehouse.spark.read.parquet(path)


class DirectoryCsvInput(Input):
    """A CSV file or a folder of CSV part files."""

    def read(
        self, warehouse: Warehouse, path: str | None, args: Namespace
    ) -> DataFrame | None:
        return None if path is None else text.read_directory_file(warehouse.spark, path)


@dataclass(frozen=True)
class DailyLinesInput(Input):
    """Daily text files, or a table of their lines if the path ends in `.parquet`. Only selected days are read."""

    read_text: Callable[[SparkSession, str, text.DayFilter], DataFrame]
    day: Callable[[], Column]
    in_warehouse: bool = False

    def add_to(self, parser: ArgumentParser, name: str, required: bool) -> None:
        super().add_to(parser, name, required and not self.in_warehouse)
        parser.add_argument(
            "--days", nargs="+", metavar="DAY", help="read only these days"
        )
        parser.add_argument(
            "--new-days",
            action="store_true",
            help="don't read the days that have a table already",
        )

    def read(
        self, warehouse: Warehouse, path: str | None, args: Namespace
    ) -> DataFrame:
        day_filter = text.DayFilter(
            args.days, get_completed_days(warehouse) if args.new_days else ()
        )
        if path is None:
            return warehouse.day_files.read(
                [day for day in warehouse.day_files.parts() if day in day_filter]
            )
        if _is_parquet(path):
            return (
                super().read(warehouse, path, args).filter(day_filter.holds(self.day()))
            )
        return self.read_text(warehouse.spark, path, day_filter)


# Keyed by job parameter name.
INPUTS = {
    "raw_lines": DailyLinesInput(
        "--raw",
        "the folder of the raw day folders",
        "raw_lines",
        text.read_raw_folders,
        lambda: extract_folder_day_id("folder_name"),
    ),
    "day_lines": DailyLinesInput(
        "--day-files",
        "a folder with a file or folder per day; by default the day files in the warehouse",
        "day_lines",
        text.read_day_files,
        lambda: col("day_id"),
        in_warehouse=True,
    ),
    "terminal_lines": DirectoryCsvInput(
        "--terminal-file", "CSV of id, xlmc, zdbh", "directory_lines"
    ),
    "route_lines": DirectoryCsvInput(
        "--line-file", "CSV of id, xlmc, sxxl, xxxl", "directory_lines"
    ),
    "keys": RowKeyInput(
        "--keys", "Parquet files of table_name and row_key", "store_cells"
    ),
    "column_lists": RowKeyInput(
        "--column-lists",
        "Parquet files of table_name, row_key and columns",
        "store_cells",
    ),
    "mutations": Input("--mutations", "Parquet files of puts and deletes", "mutations"),
    "readings": Input(
        "--readings", "Parquet files of the collector's feed", "gps_readings"
    ),
    "requests": Input(
        "--requests",
        "Parquet files of requests; the answers go to --rows",
        "search_requests",
    ),
}
