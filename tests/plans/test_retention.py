"""Tests for expiring old days and reclaiming their storage."""

from pathlib import Path

import pytest

from fleetcells.plans import deleting, indexing, maintenance
from fleetcells.plans.retention import expire_days
from fleetcells.plans.tables import create_tables
from tests.support.compare import assert_same_rows
from tests.support.frames import BUS, DAY, NEXT_DAY, UNLISTED_BUS, write_parquet
from tests.support.warehouses import (
    add_cells,
    add_documents,
    failing_publish,
    write_terminal_directory,
    reopen_warehouse,
)


def make_cell(table, row_key=BUS, version=1):
    return table, row_key, "GPSDATA", "JD", version, "1"


def exists(folder):
    return Path(folder.removeprefix("file:")).exists()


def test_expire_days_atomically_drops_only_day_ids_before_cutoff(warehouse):
    create_tables(warehouse, [DAY, NEXT_DAY, "2023"])
    add_cells(
        warehouse,
        make_cell(DAY),
        make_cell(DAY, version=2),
        make_cell(NEXT_DAY),
        make_cell("2023"),
    )
    retained_days = [NEXT_DAY, "99999999", *(f"junk {n}" for n in range(60))]
    add_documents(
        warehouse,
        *((day, BUS, BUS, "time", None) for day in (DAY, "19700101", *retained_days)),
    )
    with failing_publish(), pytest.raises(OSError):
        expire_days(warehouse, cut_off=NEXT_DAY)
    assert reopen_warehouse(warehouse).store.cells().count() == 4

    job = expire_days(warehouse, cut_off=NEXT_DAY)
    assert_same_rows(job.rows, [(DAY, True, 1, 2, 1), ("19700101", False, 0, 0, 1)])
    assert (
        set(warehouse.store.tables())
        == warehouse.store.stored.parts()
        == {NEXT_DAY, "2023"}
    )
    assert_same_rows(warehouse.index.documents().select("day_id"), zip(retained_days))
    assert expire_days(warehouse, cut_off=NEXT_DAY).rows.isEmpty()


def test_expire_days_deletes_superseded_folders_but_keeps_snapshots_and_external_tables(
    warehouse, tmp_path
):
    external_file = tmp_path / "data" / "store_cells.parquet"
    write_parquet(external_file, [make_cell(DAY), make_cell(NEXT_DAY)], "store_cells")
    original_bytes = external_file.read_bytes()
    warehouse.adopt(str(external_file.parent), "store_cells")
    write_terminal_directory(warehouse, {BUS: "1路"})
    add_cells(warehouse, make_cell(DAY, version=2), make_cell(NEXT_DAY, UNLISTED_BUS))
    add_documents(
        warehouse, *((day, UNLISTED_BUS, BUS, "time", None) for day in (DAY, NEXT_DAY))
    )
    maintenance.snapshot_tables(warehouse, tables=[DAY], name="last")

    for job in (
        deleting.purge_unlisted_terminals,
        maintenance.compact_store,
        indexing.compact_index,
    ):
        job(warehouse)
    report = expire_days(warehouse, cut_off=NEXT_DAY).report
    assert report["freed"] and not any(map(exists, report["freed"]))
    assert report["removable"] == warehouse.superseded_folders() == []
    assert_same_rows(warehouse.store.cells(), [make_cell(NEXT_DAY)])
    assert_same_rows(
        maintenance.restore_snapshot(warehouse, "last").rows,
        [make_cell(DAY), make_cell(DAY, version=2)],
    )
    assert external_file.read_bytes() == original_bytes


def test_folders_from_other_runs_are_reported_but_not_deleted(warehouse, tmp_path):
    add_cells(reopen_warehouse(warehouse), make_cell(DAY))
    warehouse.refresh()
    report = expire_days(warehouse, cut_off=NEXT_DAY).report
    assert (
        report["freed"] == []
        and report["removable"]
        and all(map(exists, report["removable"]))
    )
    with pytest.raises(PermissionError):
        warehouse.manifest.files.discard(str(tmp_path))


def test_free_skips_folders_in_use(warehouse):
    add_cells(warehouse, make_cell(DAY))
    [folder] = warehouse.store.stored.folders()[DAY]
    assert warehouse.free([folder, folder.rpartition("/")[0]]) == []


def test_cutoff_must_be_a_day_id(warehouse):
    with pytest.raises(ValueError, match="day id"):
        expire_days(warehouse, cut_off="2023-05-10")
