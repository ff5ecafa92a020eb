"""Tests for the jobs that write day files. The malformed lines are synthetic."""

from random import Random

import pytest

from fleetcells import Warehouse
from fleetcells.operators.parse import MalformedLineError
from fleetcells.plans import day_files, loading
from fleetcells.sources import text
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    BUS,
    DAY,
    NEXT_DAY,
    OTHER_BUS,
    make_day_line,
    make_raw_line,
    raw_lines,
    write_text,
)
from tests.support.warehouses import (
    add_cells,
    list_data_files,
    read_longitudes,
    read_quarantined_records,
)


def read_day_file_lines(warehouse, day):
    return [
        line
        for file in list_data_files(warehouse.day_files, day)
        for line in file.read_text().splitlines()
    ]


def test_day_lines_are_sorted_within_and_across_files(
    warehouse, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(text, "MAX_LINES_PER_FILE", 50)
    readings = [
        (bus, f"08:{n // 60:02d}:{n % 60:02d}")
        for bus in (BUS, OTHER_BUS)
        for n in range(200)
    ]
    readings = sorted(readings + [(BUS, "08:01:00")] * 200)
    shuffled = Random(0).sample(readings, len(readings))
    result = day_files.order_raw_days(
        warehouse, raw_lines({DAY: [make_raw_line(*reading) for reading in shuffled]})
    )
    expected = [make_day_line(*reading) for reading in readings]
    assert len(list_data_files(warehouse.day_files, DAY)) > 8
    assert read_day_file_lines(warehouse, DAY) == expected
    assert_same_rows(
        result.rows, [(DAY, pos, line) for pos, line in enumerate(expected, 1)]
    )


def test_batch_overwrites_only_its_day_partitions_even_without_valid_rows(warehouse):
    initial_batch = dict.fromkeys(
        [DAY, NEXT_DAY, "20230512"], [make_raw_line(BUS, "08:00:00")]
    )
    day_files.order_raw_days(warehouse, raw_lines(initial_batch))
    result = day_files.order_raw_days(
        warehouse,
        raw_lines({DAY: [make_raw_line(BUS, "09:00:00")], NEXT_DAY: ["cut,off"]}),
    )
    assert result.report == {"days": [DAY, NEXT_DAY], "n_quarantined": 1}
    assert [read_day_file_lines(warehouse, day) for day in initial_batch] == [
        [make_day_line(BUS, "09:00:00")],
        [],
        [make_day_line(BUS, "08:00:00")],
    ]
    assert read_quarantined_records(warehouse) == [("too_few_fields", "cut,off")]


@pytest.mark.parametrize(
    "job", [day_files.order_raw_days, day_files.quarantine_raw_lines]
)
def test_strict_mode_raises_on_malformed_line_but_not_foreign_terminal(warehouse, job):
    with pytest.raises(MalformedLineError, match="short_time"):
        job(
            warehouse,
            raw_lines({DAY: [make_raw_line(BUS, "08:00:00"), "no,zdbh,time,jd,wd"]}),
            strict=True,
        )
    assert warehouse.manifest.version == 0
    job(
        warehouse,
        raw_lines({DAY: [make_raw_line("3202000001", "08:00:00")]}),
        strict=True,
    )


def test_quarantine_is_partitioned_by_reason(warehouse):
    lines_df = raw_lines(
        {
            DAY: [
                "",
                make_raw_line("3202000001", "08:00:00"),
                make_raw_line(BUS, "08:00:00"),
            ],
            "": ["loose"],
        }
    )
    assert day_files.quarantine_raw_lines(warehouse, lines_df).report == {
        "n_quarantined": 3
    }
    assert set(warehouse.quarantine.folders()) == {
        "too_few_fields",
        "foreign_terminal",
        "no_day",
    }


def test_reprocessing_a_day_does_not_duplicate_quarantined_records(
    spark, warehouse, tmp_path
):
    root = write_text(
        tmp_path / "raw",
        {f"gps_history_{day}/gw.csv": [f"cut {day}"] * 2 for day in (DAY, NEXT_DAY)},
    )
    for day_filter in (text.DayFilter(), text.DayFilter([NEXT_DAY])):
        day_files.order_raw_days(
            warehouse, text.read_raw_folders(spark, root, day_filter)
        )
        assert [line for _, line in read_quarantined_records(warehouse)] == [
            f"cut {DAY}"
        ] * 2 + [f"cut {NEXT_DAY}"] * 2


def test_late_reading_backfill_rewrites_only_affected_days_and_is_idempotent(warehouse):
    late_line = make_raw_line(BUS, "07:00:00")
    batch_df = raw_lines(
        {
            DAY: [make_raw_line(BUS, "08:00:00")],
            NEXT_DAY: [make_raw_line(BUS, "08:00:00", day=NEXT_DAY), late_line],
        }
    )
    day_files.order_raw_days(warehouse, batch_df)
    unaffected_files = list_data_files(warehouse.day_files, NEXT_DAY)
    for n_added in (1, 0):
        assert (
            day_files.refile_late_readings(warehouse, batch_df)
            .rows.filter("added")
            .count()
            == n_added
        )
        assert read_day_file_lines(warehouse, DAY) == [
            make_day_line(BUS, "07:00:00"),
            make_day_line(BUS, "08:00:00"),
        ]
    assert list_data_files(warehouse.day_files, NEXT_DAY) == unaffected_files


def test_export_and_load_round_trip(spark, warehouse, tmp_path):
    rows = {
        " a ": ("t", "", '"1"'),
        "路": ("", " 2", "3"),
        "b": ("t", "1,5", "3"),
        "c": ("t", "1", ""),
        "d": ("t",),
    }
    qualifiers = "GPSSJ", "JD", "WD"
    cells = [
        (DAY, key, "GPSDATA", qualifier, 1, value)
        for key in rows
        for qualifier, value in zip(qualifiers, rows[key])
    ]
    add_cells(warehouse, *cells)
    day_files.export_day_files(warehouse)
    assert [reason for reason, _ in read_quarantined_records(warehouse)] == [
        "empty_last_field",
        "holds_separator",
        "missing_column",
    ]

    target_warehouse = Warehouse(spark, str(tmp_path / "copy"))
    export_dir = list_data_files(warehouse.exports, DAY)[0].parents[1]
    loading.create_and_load_days(
        target_warehouse, text.read_day_files(spark, str(export_dir)), version=1
    )
    assert_same_rows(target_warehouse.store.cells(), cells[:6])
    assert read_longitudes(target_warehouse) == {(DAY, " a "): "", (DAY, "路"): " 2"}
