"""Tests for the store's put, delete and maintenance jobs."""

import pyarrow.parquet as pq
import pytest

from fleetcells.operators import feed
from fleetcells.plans import deleting, maintenance, putting
from fleetcells.plans.tables import create_tables, drop_tables
from fleetcells.sources.store import MissingFamilyError
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    BUS,
    DAY,
    NEXT_DAY,
    UNLISTED_BUS,
    day_lines,
    delete,
    frame,
    put,
    make_reading,
)
from tests.support.warehouses import (
    add_cells,
    add_documents,
    failing_publish,
    list_data_files,
    write_terminal_directory,
    read_longitudes,
    read_quarantined_records,
    reopen_warehouse,
)


def jd(row_key, version, value, table=DAY):
    return table, row_key, "GPSDATA", "JD", version, value


def test_put_overwrites_only_matching_version_and_is_idempotent(warehouse):
    create_tables(warehouse, [DAY])
    add_cells(
        warehouse, jd("a", 4, "older"), jd("a", 5, "replaced"), jd("a", 6, "newer")
    )
    for _ in range(2):
        job = putting.put_day_files(
            warehouse, day_lines({DAY: ["a,t,put,2"], NEXT_DAY: ["a,t,1,2"]}), version=5
        )
        assert job.report["skipped"] == {NEXT_DAY: "no_table"}
        actual_df = warehouse.store.cells().filter("qualifier = 'JD'")
        assert_same_rows(
            actual_df, [jd("a", 4, "older"), jd("a", 5, "put"), jd("a", 6, "newer")]
        )


def test_put_positional_accepts_custom_headers(warehouse):
    putting.put_positional(
        warehouse, day_lines({DAY: ["a,9,2,1", "b,3"]}), headers=["JD", "NOTE", "JD"]
    )
    assert read_longitudes(warehouse) == {(DAY, "a"): "1", (DAY, "b"): "3"}
    assert warehouse.store.has_table(DAY, "GPSDATA")


def test_put_with_undeclared_family_quarantines_entire_mutation(warehouse):
    create_tables(warehouse, [DAY])
    entry = ("GPSDATA", "JD", 1, "1")
    mutations = [
        put(1, "a", entry),
        put(2, "b", entry, ("META", "x", 1, "1")),
        put(3, "c", entry, table=NEXT_DAY),
    ]
    for _ in range(2):
        putting.put_mutations(warehouse, frame(mutations * 2, "mutations"))
        assert_same_rows(warehouse.store.cells(), [jd("a", 1, "1")])
        assert [reason for reason, _ in read_quarantined_records(warehouse)] == [
            "undeclared_family",
            "unknown_table",
        ]


def test_put_rows_rejects_undeclared_families(warehouse):
    def make_rows_df(values):
        return frame(
            [(DAY, "a", values)],
            "table_name string, row_key string, values map<string, map<string, string>>",
        )

    create_tables(warehouse, [DAY])
    putting.put_rows(
        warehouse, make_rows_df({"GPSDATA": {"JD": "1"}, "META": {}}), version=3
    )
    with pytest.raises(MissingFamilyError, match="META"):
        putting.put_rows(
            warehouse, make_rows_df({"GPSDATA": {"JD": "2"}, "META": {"x": "2"}})
        )
    assert_same_rows(warehouse.store.cells(), [jd("a", 3, "1")])


def test_non_strict_put_rows_quarantines_undeclared_families_and_writes_valid_rows(
    warehouse,
):
    create_tables(warehouse, [DAY])
    create_tables(warehouse, [NEXT_DAY], families=["META"])
    records = [
        (DAY, "a", {"JD": ("1", 7)}),
        (DAY, "b", {"JD": ("2", None)}),
        (NEXT_DAY, "c", {"JD": ("3", 1)}),
    ]
    values_type = "map<string, struct<cell_value: string, cell_version: bigint>>"
    rows_df = frame(
        [*records, ("unknown", "empty", {})],
        f"table_name string, row_key string, values {values_type}",
    )
    for _ in range(2):
        putting.put_rows(warehouse, rows_df, family="GPSDATA", version=3, strict=False)
        assert_same_rows(warehouse.store.cells(), [jd("a", 7, "1"), jd("b", 3, "2")])
        assert [reason for reason, _ in read_quarantined_records(warehouse)] == [
            "undeclared_family"
        ]


def test_tombstones_mask_later_puts_of_old_versions_until_compaction(warehouse):
    add_cells(
        warehouse, jd("a", 1, "deleted"), jd("b", 1, "older"), jd("b", 2, "undone")
    )
    mutations = [delete(1, "a", stamp_ms=5), delete(2, "b", ("GPSDATA", "JD", 2))]
    deleting.apply_deletes(warehouse, frame(mutations, "mutations"))
    add_cells(warehouse, jd("a", 5, "too old"))
    assert read_longitudes(warehouse) == {(DAY, "b"): "older"}

    maintenance.compact_store(warehouse)
    assert not warehouse.store.markers.folders()
    assert_same_rows(
        warehouse.store.stored.layers().drop("stamp"), [jd("b", 1, "older")]
    )


def test_apply_deletes_rejects_unknown_scopes(warehouse):
    with pytest.raises(ValueError, match="rows"):
        deleting.apply_deletes(warehouse, frame([], "mutations"), scopes=["rows"])


def test_scrub_missing_fixes_is_idempotent(warehouse):
    latitudes = [(DAY, key, "GPSDATA", "WD", 1, "0") for key in "ab"]
    add_cells(
        warehouse,
        jd("a", 1, "112"),
        jd("a", 2**62, "0"),
        jd("b", 1, "0"),
        jd("b", 2, "112"),
        *latitudes,
    )
    assert deleting.scrub_missing_fixes(warehouse).report == {"tables": [DAY]}
    assert deleting.scrub_missing_fixes(warehouse).report == {"tables": []}
    assert read_longitudes(warehouse) == {(DAY, "b"): "112"}


def test_correction_is_visible_after_scrub_despite_future_dated_source_cell(warehouse):
    add_cells(
        warehouse,
        jd("a", 1, "0"),
        (DAY, "a", "GPSDATA", "WD", 1, "0"),
        (DAY, "a", "META", "SRC", 2**62, "x"),
    )
    deleting.scrub_missing_fixes(warehouse)
    add_cells(warehouse, jd("a", 2, "112"))
    assert_same_rows(warehouse.store.cells(), [jd("a", 2, "112")])


def test_delete_listed_atomically_removes_families_columns_and_index_documents(
    warehouse,
):
    notes = [
        (DAY, key, "META", "NOTE", version, "x") for key in "abc" for version in (5, 6)
    ]
    add_cells(warehouse, *notes, jd("a", 1, "1"), jd("b", 1, "1"))
    add_documents(warehouse, *((DAY, key, BUS, "time", None) for key in "abcd"))
    keys_df = frame(
        [(DAY, "a"), (DAY, "a"), (DAY, "d")], "table_name string, row_key string"
    )
    columns_df = frame(
        [(DAY, "b", ["JD"]), (DAY, "c", [])],
        "table_name string, row_key string, columns array<string>",
    )
    kwargs = {"families": ["META"], "family": "GPSDATA", "up_to": 5}
    with failing_publish(), pytest.raises(OSError):
        deleting.delete_listed(warehouse, keys_df, columns_df, **kwargs)
    assert (
        reopen_warehouse(warehouse).store.cells().count(),
        reopen_warehouse(warehouse).index.documents().count(),
    ) == (8, 4)

    deleting.delete_listed(warehouse, keys_df, columns_df, **kwargs)
    assert_same_rows(warehouse.store.cells(), [*notes[1:], jd("a", 1, "1")])
    assert_same_rows(warehouse.index.documents().select("row_key"), [("c",)])


def test_purge_atomically_removes_rows_and_index_documents(warehouse):
    write_terminal_directory(warehouse, {BUS: "1路"})
    keys = [f"{bus} 08:00:00" for bus in (BUS, UNLISTED_BUS)]
    add_cells(warehouse, *(jd(key, 2**62, "1") for key in keys))
    add_documents(warehouse, *((DAY, key, BUS, "time", None) for key in keys))

    def read_remaining_keys():
        documents = reopen_warehouse(warehouse).index.documents().collect()
        return sorted(key for _, key in read_longitudes(warehouse)), sorted(
            document.row_key for document in documents
        )

    with failing_publish(), pytest.raises(OSError):
        deleting.purge_unlisted_terminals(warehouse)
    assert read_remaining_keys() == (keys, keys)
    assert_same_rows(
        deleting.purge_unlisted_terminals(warehouse).rows,
        [(DAY, UNLISTED_BUS, 1, 1, 1)],
    )
    assert read_remaining_keys() == (keys[:1], keys[:1])
    assert deleting.purge_unlisted_terminals(warehouse).rows.isEmpty()


def test_compacted_tables_are_sorted_across_files(spark, warehouse, like_a_cluster):
    for start in (0, 1):
        add_cells(warehouse, *(jd(f"k{n:03d}", 1, "1") for n in range(start, 200, 2)))
    maintenance.compact_store(warehouse)
    files = list_data_files(warehouse.store.stored, DAY)
    keys = [
        cell.row_key
        for file in files
        for cell in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and keys == [f"k{n:03d}" for n in range(200)]


def test_trim_versions_keeps_latest_visible_versions_of_selected_tables(warehouse):
    add_cells(
        warehouse,
        *(
            jd("a", version, "old", table)
            for version in range(5)
            for table in (DAY, NEXT_DAY)
        ),
    )
    add_cells(warehouse, jd("a", 3, "new"))
    deleting.apply_deletes(
        warehouse, frame([delete(1, "a", ("GPSDATA", "JD", 4))], "mutations")
    )
    maintenance.trim_versions(warehouse, [DAY], n_versions=2)
    assert_same_rows(
        warehouse.store.cells([DAY]), [jd("a", 3, "new"), jd("a", 2, "old")]
    )
    assert warehouse.store.cells([NEXT_DAY]).count() == 5


def test_snapshots_have_unique_names_and_survive_table_changes(warehouse):
    add_cells(warehouse, jd("a", 1, "then"), jd("a", 1, "other", NEXT_DAY))
    job = maintenance.snapshot_tables(warehouse, tables=[DAY], instant=1683806400000)
    assert job.report == {"snapshots": [f"{DAY}_20230511120000"]}
    maintenance.snapshot_tables(warehouse, tables=[DAY], name="audit")
    with pytest.raises(FileExistsError):
        maintenance.snapshot_tables(warehouse, tables=[NEXT_DAY], name="audit")
    with pytest.raises(ValueError, match="name of its own"):
        maintenance.snapshot_tables(warehouse, name="both")

    add_cells(warehouse, jd("a", 1, "now"), jd("b", 1, "now"))
    maintenance.compact_store(warehouse)
    maintenance.restore_snapshot(warehouse, "audit")
    assert read_longitudes(warehouse) == {(DAY, "a"): "then", (NEXT_DAY, "a"): "other"}


def test_restoring_empty_snapshot_empties_table(warehouse):
    create_tables(warehouse, [DAY])
    maintenance.snapshot_tables(warehouse, name="{table}_fresh")
    add_cells(warehouse, jd("a", 1, "1"))
    maintenance.restore_snapshot(warehouse, f"{DAY}_fresh")
    assert read_longitudes(warehouse) == {}


def test_restore_snapshot_recreates_dropped_table(warehouse):
    create_tables(warehouse, [DAY], split_keys=["m"])
    add_cells(warehouse, jd("a", 1, "1"))
    catalog = warehouse.store.tables()
    maintenance.snapshot_tables(warehouse, name="last")
    drop_tables(warehouse, [DAY])
    maintenance.restore_snapshot(warehouse, "last")
    assert (warehouse.store.tables(), read_longitudes(warehouse)) == (
        catalog,
        {(DAY, "a"): "1"},
    )
    with pytest.raises(LookupError, match="first"):
        maintenance.restore_snapshot(warehouse, "first")


def test_restore_snapshots_is_atomic_and_reports_unknown_names(warehouse):
    original_cells = [jd("a", 1, "then", table) for table in (DAY, NEXT_DAY)]
    add_cells(warehouse, *original_cells)
    maintenance.snapshot_tables(warehouse, name="{table}")
    for _ in range(2):
        add_cells(warehouse, jd("a", 2, "now"), jd("a", 2, "now", NEXT_DAY))
        with failing_publish(), pytest.raises(OSError):
            maintenance.restore_snapshots(warehouse, [DAY, NEXT_DAY])
        assert set(read_longitudes(warehouse).values()) == {"now"}
        job = maintenance.restore_snapshots(warehouse, [DAY, NEXT_DAY, "other"])
        assert job.report == {"restored": [DAY, NEXT_DAY], "unknown": ["other"]}
        assert_same_rows(warehouse.store.cells(), original_cells)


def test_split_regions_updates_catalog_and_is_idempotent(warehouse):
    create_tables(warehouse, [DAY], split_keys=["b5"])
    add_cells(warehouse, *(jd(key, 1, "1") for key in "abcdefgh"))
    assert maintenance.split_regions(warehouse, n_shares=4).report == {
        "n_new_regions": {DAY: 3}
    }
    assert warehouse.store.tables()[DAY].split_keys == ("b5", "e", "f", "h")
    assert maintenance.split_regions(warehouse, n_shares=4).report == {
        "n_new_regions": {}
    }


def test_archive_is_registered_and_fully_rebuilt_with_one_file_per_region(warehouse):
    lines = {
        day: [f"{BUS} {hour},{day} {hour},1,2" for hour in range(3)]
        for day in (DAY, NEXT_DAY)
    }
    putting.put_positional(warehouse, day_lines(lines))
    for n_regions in (2, 3):
        maintenance.merge_days_into_archive(warehouse, n_regions=n_regions)
        assert (
            len(warehouse.archive.tables()[maintenance.ARCHIVE_TABLE].split_keys)
            == n_regions - 1
        )
        assert (
            len(list_data_files(warehouse.archive.stored, maintenance.ARCHIVE_TABLE))
            == n_regions
        )
        assert warehouse.archive.cells().filter("qualifier = 'JD'").count() == 6


@pytest.mark.parametrize("seconds_apart", [1, 0], ids=["many row keys", "one row key"])
def test_put_typed_readings_limits_readings_per_task(
    warehouse, monkeypatch, seconds_apart
):
    monkeypatch.setattr(feed, "MAX_TASK_READINGS", 50)
    readings = [make_reading(n, BUS, n * seconds_apart) for n in range(1000)]
    job = putting.put_typed_readings(
        warehouse, frame(readings + readings[:100], "gps_readings")
    )
    n_cells = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(warehouse.byte_store.stored, "20230522")
    ]
    assert max(n_cells) <= 2 * 50 * 8
    assert_same_rows(
        job.rows.groupBy("cell_version").count(), [(n, 8) for n in range(1000)]
    )
