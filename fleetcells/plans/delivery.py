"""Staging of input text so that it is read only once.

Text doesn't support column pruning, so every count, sample or scan for rejects would read and parse
all of it again. Jobs therefore parse their lines into a scratch table first and run all later steps on that.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when

from fleetcells.operators import parse
from fleetcells.operators.cells import GPS_FAMILY
from fleetcells.operators.regions import Table
from fleetcells.runtime import ScratchTable, run_concurrently
from fleetcells.sources.warehouse import Warehouse


def stage_lines(parsed_lines: DataFrame) -> ScratchTable:
    """Stage parsed lines in a scratch table and collect their `days` as a metric. Only invalid lines keep their text."""
    invalid_text = when(col("reason") != parse.FOREIGN_TERMINAL, col("line_text"))
    return ScratchTable(
        parsed_lines.withColumn("line_text", invalid_text), days=collect_set("day_id")
    )


@dataclass(frozen=True)
class Delivery:
    """An input batch: its parsed `lines`, the `days` they cover and a snapshot of the store's `catalog`."""

    lines: DataFrame
    days: Collection[str]
    catalog: dict[str, Table]

    @property
    def tables(self) -> dict[str, Table]:
        return {
            day: self.catalog[day] for day in sorted(self.days) if day in self.catalog
        }

    @property
    def ready(self) -> dict[str, Table]:
        """The batch's tables that have the GPS column family and can therefore accept readings."""
        return {
            day: table
            for day, table in self.tables.items()
            if GPS_FAMILY in table.families
        }

    @property
    def new_days(self) -> list[str]:
        return sorted(set(self.days) - self.catalog.keys())

    @property
    def skipped(self) -> dict[str, str]:
        """The skip reason for each day that isn't `ready`."""
        days_missing_family = sorted(self.tables.keys() - self.ready.keys())
        return dict.fromkeys(self.new_days, "no_table") | dict.fromkeys(
            days_missing_family, parse.FAMILY_MISSING
        )

    def parsed(self, day_ids: Collection[str]) -> DataFrame:
        return self.lines.filter(col("day_id").isin(*day_ids))


@contextmanager
def delivered(warehouse: Warehouse, day_lines: DataFrame) -> Iterator[Delivery]:
    """Parse and stage `day_lines`, yielding a `Delivery` that is readable until the context exits."""
    staged, catalog = run_concurrently(
        warehouse.spark,
        lambda: stage_lines(parse.parse_day_lines(day_lines)),
        warehouse.store.tables,
    )
    with staged:
        yield Delivery(staged.rows, staged.figures["days"], catalog)
