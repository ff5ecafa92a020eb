"""Helpers for populating and reading a test warehouse and injecting publish failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from fleetcells import Warehouse
from fleetcells.operators.cells import READING_COLUMNS
from fleetcells.operators.reads import to_wide_rows
from fleetcells.sources.dataset import Dataset
from fleetcells.sources.manifest import Manifest
from tests.support.frames import frame


def add_cells(warehouse: Warehouse, *cells: tuple) -> None:
    warehouse.publish(warehouse.store.put(frame(cells, "store_cells")))


def add_documents(warehouse: Warehouse, *documents: tuple) -> None:
    warehouse.publish(warehouse.index.upsert(frame(documents, "index_docs")))


def write_terminal_directory(
    warehouse: Warehouse, line_by_terminal: dict[str, str]
) -> None:
    """Overwrite the terminal directory with one record per terminal, mapping it to its bus line."""
    bus_info_df = frame(
        [
            (f"B{terminal_id}", line_name, terminal_id)
            for terminal_id, line_name in line_by_terminal.items()
        ],
        "bus_info",
    )
    warehouse.publish(
        warehouse.bus_info.write(bus_info_df, replace=warehouse.bus_info.parts())
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new instance of the warehouse at its latest committed version, as another job would."""
    return Warehouse(warehouse.spark, warehouse.manifest.root)


def read_longitudes(warehouse: Warehouse) -> dict[tuple[str, str], str]:
    """Return the current longitude of each stored reading, keyed by table and row key."""
    rows = to_wide_rows(
        reopen_warehouse(warehouse).store.cells(), READING_COLUMNS
    ).collect()
    return {(row.table_name, row.row_key): row.jd for row in rows}


def read_quarantined_records(warehouse: Warehouse) -> list[tuple[str, str]]:
    """Return the rejection reason and text of each quarantined record, in sorted order."""
    return sorted(
        (row.reason, row.record)
        for row in reopen_warehouse(warehouse).quarantine.read().collect()
    )


def list_data_files(dataset: Dataset, partition: str) -> list[Path]:
    """Return a partition's current data files, sorted by path."""
    folders = [
        Path(folder.removeprefix("file:"))
        for folder in dataset.folders().get(partition, [])
    ]
    return sorted(file for folder in folders for file in folder.rglob("part-*"))


@contextmanager
def failing_publish(nth: int = 1, *, takes_effect: bool = False) -> Iterator[None]:
    """Make the `nth` publish call raise `OSError`: after committing if `takes_effect` is set, otherwise before."""
    original_publish, calls = Manifest.publish, []

    def publish_with_failure(manifest, *edits):
        calls.append(edits)
        if len(calls) != nth or takes_effect:
            original_publish(manifest, *edits)
        if len(calls) == nth:
            raise OSError("stopped by the test")

    with patch.object(Manifest, "publish", publish_with_failure):
        yield
    assert len(calls) >= nth, "the job never got this far"
