"""Tests for table creation and bulk loading. The malformed lines are synthetic."""

import re
from bisect import bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetcells.operators import layout
from fleetcells.operators.parse import MalformedLineError
from fleetcells.operators.regions import BYTES_PER_READING, Table
from fleetcells.plans import loading, maintenance
from fleetcells.plans.tables import create_tables, drop_tables, truncate_tables
from fleetcells.sources import dataset
from fleetcells.sources.store import MissingFamilyError
from tests.support.compare import assert_regions_balanced, assert_same_rows
from tests.support.events import read_event_log_metrics, named_work
from tests.support.frames import DAY, NEXT_DAY, day_lines, frame, put
from tests.support.warehouses import (
    add_cells,
    failing_publish,
    list_data_files,
    read_longitudes,
    read_quarantined_records,
    reopen_warehouse,
)

KEYS = [f"k{n:03d}" for n in range(300)]
LINES = [f"{key},time,1,2" for key in reversed(KEYS)]


def read_cells_by_file(warehouse, *columns):
    files = list_data_files(warehouse.store.stored, DAY)
    return [
        list(zip(*pq.ParquetFile(file).read(list(columns)).to_pydict().values()))
        for file in files
    ]


def expected_cells(keys):
    return [(key, qualifier) for key in keys for qualifier in ("GPSSJ", "JD", "WD")]


def test_create_day_tables_presplits_by_size_and_is_idempotent(warehouse):
    create_tables(warehouse, [NEXT_DAY], families=["META"])
    lines_df = day_lines({DAY: LINES + LINES[:1] * 150, NEXT_DAY: LINES})
    job = loading.create_day_tables(
        warehouse, lines_df, region_bytes=100 * BYTES_PER_READING
    )
    assert (job.report["created"], job.report["lacking_family"]) == ([DAY], [NEXT_DAY])
    regions = sorted(job.rows.collect())
    assert [row.region for row in regions] == list(range(5))
    assert_regions_balanced([row.n_keys for row in regions])

    catalog = {
        DAY: Table(("GPSDATA",), tuple(row.start_key for row in regions[1:])),
        NEXT_DAY: Table(("META",)),
    }
    assert loading.create_day_tables(warehouse, lines_df).report["created"] == []
    assert reopen_warehouse(warehouse).store.tables() == catalog


def test_bulk_load_writes_one_sorted_file_per_region(warehouse):
    create_tables(warehouse, [DAY], split_keys=["k100", "k1005", "k1006", "k250"])
    loading.bulk_load_days(warehouse, day_lines({DAY: LINES}))
    regions = [KEYS[:100], KEYS[100:101], KEYS[101:250], KEYS[250:]]
    assert read_cells_by_file(warehouse, "row_key", "qualifier") == [
        expected_cells(keys) for keys in regions
    ]


def test_bulk_load_uses_one_task_per_region_and_sorts_before_unpivoting(
    spark, warehouse, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    with named_work(spark, "five regions"):
        loading.create_and_load_days(
            warehouse, day_lines({DAY: LINES}), region_bytes=60 * BYTES_PER_READING
        )
    assert read_cells_by_file(warehouse, "row_key", "qualifier") == [
        expected_cells(KEYS[n : n + 60]) for n in range(0, 300, 60)
    ]
    task_ids = {
        file.name.split("-")[1] for file in list_data_files(warehouse.store.stored, DAY)
    }
    [plan] = [
        plan
        for plan in read_event_log_metrics(spark)["five regions"].plans
        if "stack(" in plan
    ]
    operators_top_down = re.findall(r"- (?:\* )?(Sort|Generate|Exchange) \(", plan)
    assert (len(task_ids), operators_top_down[:3]) == (
        5,
        ["Generate", "Sort", "Exchange"],
    )


def test_region_file_is_splittable_across_read_tasks(warehouse, configure, monkeypatch):
    monkeypatch.setattr(dataset, "ROW_GROUP_ROWS", 100)
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    loaded_df = loading.create_and_load_days(warehouse, day_lines({DAY: LINES})).rows
    cells_per_partition = Counter(
        loaded_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(cells_per_partition.values()) <= 300
    numbered_df = layout.with_file_position(loaded_df).select(
        "pos", "row_key", "qualifier"
    )
    assert_same_rows(
        numbered_df, [(pos, *cell) for pos, cell in enumerate(expected_cells(KEYS), 1)]
    )


def test_bulk_load_respects_session_config_and_leaves_session_unchanged(
    spark, warehouse, configure
):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    initial_state = spark.conf.getAll, spark.catalog.listTables("global_temp")
    loading.create_and_load_days(warehouse, day_lines({DAY: LINES}))
    [file] = list_data_files(warehouse.store.stored, DAY)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"
    assert (spark.conf.getAll, spark.catalog.listTables("global_temp")) == initial_state


def test_oversized_region_is_written_as_one_file_and_reported(
    warehouse, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(layout, "LARGE_FILE_READINGS", 100)
    create_tables(warehouse, [DAY, NEXT_DAY], split_keys=["k090"])
    job = loading.bulk_load_days(
        warehouse, day_lines({DAY: LINES, NEXT_DAY: LINES[:150]})
    )
    assert read_cells_by_file(warehouse, "row_key", "qualifier") == [
        expected_cells(KEYS[:90]),
        expected_cells(KEYS[90:]),
    ]
    assert job.report["oversized"] == [DAY]


def test_in_pieces_splits_regions_into_ordered_files_at_row_boundaries(
    warehouse, like_a_cluster
):
    create_tables(warehouse, [DAY], split_keys=["k090"])
    job = loading.bulk_load_days(warehouse, day_lines({DAY: LINES}), in_pieces=True)
    cells_by_file = read_cells_by_file(warehouse, "row_key", "qualifier")
    assert len(cells_by_file) > 4 and sum(cells_by_file, []) == expected_cells(KEYS)
    assert all(
        cells == expected_cells(sorted({key for key, _ in cells}))
        for cells in cells_by_file
    )
    numbered_df = (
        layout.with_file_position(job.rows)
        .filter("region = 1")
        .select("pos", "row_key", "qualifier")
    )
    assert_same_rows(
        numbered_df,
        [(pos, *cell) for pos, cell in enumerate(expected_cells(KEYS[90:]), 1)],
    )


@pytest.mark.parametrize(("asked", "written"), [(3, 3), (1000, 32)])
def test_files_per_region_writes_multiple_files_without_splitting_rows(
    warehouse, asked, written
):
    create_tables(warehouse, [DAY])
    loading.bulk_load_days(warehouse, day_lines({DAY: LINES}), files_per_region=asked)
    cells_by_file = read_cells_by_file(warehouse, "row_key", "qualifier")
    assert len(cells_by_file) == written
    assert all(
        cells == expected_cells(sorted({key for key, _ in cells}))
        for cells in cells_by_file
    )


def test_files_per_region_must_be_positive(warehouse):
    with pytest.raises(ValueError, match="at least 1"):
        loading.bulk_load_days(warehouse, day_lines({DAY: LINES}), files_per_region=0)


def test_bulk_load_reports_skipped_days_and_quarantines_malformed_lines(warehouse):
    create_tables(warehouse, [DAY])
    create_tables(warehouse, [NEXT_DAY], families=["gpsdata"])
    lines_df = day_lines(
        {
            DAY: ["a,t,1,2", "a,t,3,4,,", "b,t,1", ",t,1,2"],
            NEXT_DAY: LINES,
            "20230512": LINES,
        }
    )
    for strict_job in (loading.check_day_tables, loading.bulk_load_days):
        with pytest.raises(MissingFamilyError, match=NEXT_DAY):
            strict_job(warehouse, lines_df, strict=True)
    with pytest.raises(MalformedLineError):
        loading.bulk_load_days(
            warehouse, lines_df.filter(lines_df.day_id == DAY), strict=True
        )

    report = loading.bulk_load_days(warehouse, lines_df).report
    assert report["skipped"] == {NEXT_DAY: "family_missing", "20230512": "no_table"}
    assert read_longitudes(warehouse) == {(DAY, "a"): "3"}
    assert read_quarantined_records(warehouse) == [
        ("empty_key", ",t,1,2"),
        ("too_few_fields", "b,t,1"),
    ]


def test_retry_after_failure_creates_and_loads_only_missing_days(warehouse):
    loading.create_and_load_days(warehouse, day_lines({NEXT_DAY: ["a,t,first,2"]}))
    lines_df = day_lines({DAY: LINES, NEXT_DAY: ["a,t,second,2"]})
    with failing_publish(), pytest.raises(OSError):
        loading.create_and_load_days(warehouse, lines_df)
    assert set(reopen_warehouse(warehouse).store.tables()) == {NEXT_DAY}

    job = loading.create_and_load_days(
        warehouse, lines_df, region_bytes=100 * BYTES_PER_READING
    )
    assert read_longitudes(warehouse) == {
        (NEXT_DAY, "a"): "first",
        **{(DAY, key): "1" for key in KEYS},
    }
    split_keys = warehouse.store.tables()[DAY].split_keys
    loaded_cells = job.rows.collect()
    assert len(split_keys) == 2 and all(
        cell.region == bisect_right(split_keys, cell.row_key) for cell in loaded_cells
    )
    assert_regions_balanced(
        list(Counter(cell.region for cell in loaded_cells).values())
    )


def test_reload_is_atomic_and_can_be_rolled_back(warehouse):
    create_tables(warehouse, [DAY], families=["GPSDATA", "META"], split_keys=["m"])
    original_cells = [
        (DAY, "a", "GPSDATA", "JD", 2**62, "old"),
        (DAY, "z", "META", "NOTE", 1, "x"),
    ]
    add_cells(warehouse, *original_cells)
    with failing_publish(), pytest.raises(OSError):
        loading.reload_delivered_days(warehouse, day_lines({DAY: ["a,t,new,2"]}))
    assert_same_rows(reopen_warehouse(warehouse).store.cells(), original_cells)

    job = loading.reload_delivered_days(warehouse, day_lines({DAY: ["a,t,new,2"]}))
    assert read_longitudes(warehouse) == {(DAY, "a"): "new"}
    assert warehouse.store.cells().count() == 3
    assert warehouse.store.tables()[DAY].split_keys == ("m",)
    assert_same_rows(
        maintenance.restore_snapshot(warehouse, job.report["snapshots"][DAY]).rows,
        original_cells,
    )


def test_bulk_load_puts_partitions_by_family_sorts_latest_first_and_counts_dropped_cells(
    warehouse,
):
    create_tables(warehouse, [DAY], families=["F", "G"])
    first = put(
        1,
        "a",
        ("F", "x", 1, "1"),
        ("G", "x", None, "2"),
        ("H", "x", 1, "3"),
        ("F", "y", 1, None),
    )
    mutations = [
        first,
        first,
        put(2, "a", ("F", "x", 7, "4")),
        put(3, "a", ("F", "x", 7, "5"), table=NEXT_DAY),
    ]
    assert (
        loading.bulk_load_puts(warehouse, frame(mutations, "mutations")).report[
            "n_dropped_cells"
        ]
        == 3
    )
    assert read_cells_by_file(warehouse, "family", "cell_version") == [
        [("F", 7), ("F", 1)],
        [("G", 100)],
    ]


@pytest.mark.parametrize(
    ("values_type", "values", "shape", "n_dropped"),
    [
        ("map<string, string>", {"y": "2", "x": "1"}, {"family": "F"}, 0),
        ("array<string>", ["1", "2", "3"], {"family": "F", "headers": ["x", "y"]}, 0),
        (
            "map<string, map<string, string>>",
            {"F": {"x": "1", "y": "2"}, "H": {"x": "3"}},
            {},
            1,
        ),
    ],
)
def test_bulk_load_rows_accepts_maps_arrays_and_nested_maps(
    warehouse, values_type, values, shape, n_dropped
):
    create_tables(warehouse, [DAY], families=["F"])
    rows_df = frame(
        [(DAY, "a", values)], f"table_name string, row_key string, values {values_type}"
    )
    assert (
        loading.bulk_load_rows(warehouse, rows_df, version=9, **shape).report[
            "n_dropped_cells"
        ]
        == n_dropped
    )
    assert read_cells_by_file(warehouse, "qualifier", "cell_version", "cell_value") == [
        [("x", 9, "1"), ("y", 9, "2")]
    ]


def test_tables_can_be_checked_truncated_and_dropped(warehouse):
    store = warehouse.store
    create_tables(warehouse, ["a", "b", "c", "d"], families=["F"], split_keys=["m"])
    add_cells(warehouse, *((name, "key", "F", "x", 1, "1") for name in "abcd"))
    truncate_tables(warehouse, ["a"])
    truncate_tables(warehouse, ["b"], drop_splits=True)
    drop_tables(warehouse, ["c", "unknown"])
    assert create_tables(warehouse, ["d"], families=["F"]).report == {"created": []}

    assert {name: table.split_keys for name, table in store.tables().items()} == {
        "a": ("m",),
        "b": (),
        "d": ("m",),
    }
    assert [cell.table_name for cell in store.cells().collect()] == ["d"]
    assert store.has_table("a", "F") and not store.has_table("c", "F")
    with pytest.raises(MissingFamilyError, match="G"):
        store.has_table("a", "F", "G")
