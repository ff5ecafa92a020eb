"""Jobs that load the directory files. The result rows are the updated directory, with each record's `outcome`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetcells.operators import parse
from fleetcells.operators.directory import LINE_FIELDS, TERMINAL_FIELDS, upsert_records
from fleetcells.plans.result import JobResult
from fleetcells.runtime import run_concurrently
from fleetcells.sources.dataset import Dataset
from fleetcells.sources.warehouse import Warehouse


def load_bus_info(warehouse: Warehouse, terminal_lines: DataFrame) -> JobResult:
    """Upsert the last record for each id in the terminal file. No records are deleted."""
    return _load_directory(
        warehouse, warehouse.bus_info, terminal_lines, TERMINAL_FIELDS
    )


def load_bus_line(warehouse: Warehouse, route_lines: DataFrame) -> JobResult:
    """Upsert the last record for each id in the bus line file. No records are deleted."""
    return _load_directory(warehouse, warehouse.bus_line, route_lines, LINE_FIELDS)


def _load_directory(
    warehouse: Warehouse, directory: Dataset, lines: DataFrame, fields: Sequence[str]
) -> JobResult:
    parsed = parse.parse_csv_records(lines, fields)
    updated = upsert_records(directory.read(), parse.filter_valid(parsed), fields)
    records, rejects = run_concurrently(
        warehouse.spark,
        lambda: directory.write(updated, replace=()),
        lambda: warehouse.quarantine.add_lines(
            f"load_{directory.name}", parse.filter_rejected(parsed)
        ),
    )
    warehouse.publish(records, rejects)
    return JobResult(
        directory.written(records, "outcome string"),
        {"n_quarantined": rejects.n_records},
    )
