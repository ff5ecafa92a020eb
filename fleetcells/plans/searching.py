"""Read-only jobs that serve lookup requests from a warehouse. Only the requested days are scanned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetcells.operators import lookups
from fleetcells.plans.result import JobResult
from fleetcells.sources.dataset import Dataset
from fleetcells.sources.warehouse import Warehouse


def _get_requested_days(requests: DataFrame, dataset: Dataset) -> list[str]:
    matched_days = requests.select(col("day_id").alias(dataset.part_by)).filter(
        dataset.part.isin(*dataset.parts())
    )
    return sorted(
        partition
        for (partition,) in matched_days.select(dataset.part).distinct().collect()
    )


def search_index(warehouse: Warehouse, requests: DataFrame) -> JobResult:
    """Find each request's documents by terminal, bus line and time of day, and fetch their stored positions."""
    days, tables = (
        _get_requested_days(requests, source.stored)
        for source in (warehouse.index, warehouse.store)
    )
    hits = lookups.search_and_fetch(
        warehouse.index.documents(days), warehouse.store.unmerged(tables), requests
    )
    return JobResult(hits, {"days": days})


def scan_tracks(warehouse: Warehouse, requests: DataFrame) -> JobResult:
    """Return the stored track for each request's terminal, day and time range."""
    days = _get_requested_days(requests, warehouse.store.stored)
    return JobResult(
        lookups.scan_tracks(warehouse.store.unmerged(days), requests), {"days": days}
    )


def find_positions(warehouse: Warehouse, requests: DataFrame) -> JobResult:
    """Return the last known position for each request's terminal and day, at or before `from_clock`."""
    days = _get_requested_days(requests, warehouse.store.stored)
    return JobResult(
        lookups.positions_as_of(warehouse.store.unmerged(days), requests),
        {"days": days},
    )
