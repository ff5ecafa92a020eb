"""Tests for reports, using small synthetic inputs and hand-calculated expected values."""

from datetime import date, timedelta

from fleetcells.operators import days, directory, feed, tracks
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    BUS,
    DAY,
    BASE_TIME,
    NEXT_DAY,
    OTHER_BUS,
    UNLISTED_BUS,
    day_lines,
    frame,
    make_raw_line,
    raw_lines,
    make_reading,
)


def test_shared_id_threshold_is_ten_jumps_per_day():
    def make_alternating_readings(zdbh, first_id, n_readings):
        return [
            make_reading(first_id + n, zdbh, 30 * n, jd=112.3 + n % 2)
            for n in range(n_readings)
        ]

    readings_df = frame(
        make_alternating_readings(BUS, 0, 11)
        + make_alternating_readings(OTHER_BUS, 100, 10),
        "gps_readings",
    )
    expected = [
        (BUS, date(2023, 5, 22), 10, 10, True),
        (OTHER_BUS, date(2023, 5, 22), 9, 9, False),
    ]
    assert_same_rows(tracks.detect_shared_ids(readings_df), expected)


def test_pagination_orders_readings_per_key_by_time_then_position():
    lines = [
        make_raw_line(BUS, "08:00:00", "0", day=NEXT_DAY),
        *(make_raw_line(BUS, "08:00:00", lon) for lon in "3121"),
        "cut",
    ]
    pages_df = days.paginate_readings(raw_lines({DAY: lines}), page_size=2).select(
        "page_no", "n_readings", "readings.jd"
    )
    assert_same_rows(pages_df, [(1, 2, ["1", "1"]), (2, 2, ["2", "3"]), (3, 1, ["0"])])


def test_terminal_quality_counts_each_issue_once_per_reading():
    def make_delayed_reading(reading_id, delay_s):
        event_time = BASE_TIME + timedelta(minutes=reading_id)
        return (
            reading_id,
            BUS,
            event_time,
            112.3,
            28.6,
            event_time + timedelta(seconds=delay_s),
        )

    readings = [
        make_reading(1, BUS, 0),
        make_reading(2, BUS, 0, 0.0, 0.0),
        (3, BUS, None, None, 28.6, BASE_TIME),
    ]
    readings += [
        make_delayed_reading(4, 300),
        make_delayed_reading(5, 301),
        make_delayed_reading(5, 301),
        make_delayed_reading(6, -1),
    ]
    [result] = feed.terminal_quality(
        frame([*readings, make_reading(7, None, 0)], "gps_readings")
    ).collect()
    issue_counts = {
        "n_no_time": 1,
        "n_same_time": 1,
        "n_clock_ahead": 1,
        "n_late": 1,
        "n_bad_position": 2,
    }
    assert result.asDict() == {
        "zdbh": BUS,
        "n_rows": 7,
        "n_readings": 6,
        **issue_counts,
    }


def test_audit_detects_each_inconsistency_type():
    bus_info_df = frame(
        [("1", "1路", BUS), ("2", "2路", BUS), ("3", "2路", OTHER_BUS)], "bus_info"
    )
    bus_line_df = frame(
        [("a", "1路", "", ""), ("b", "9路", "", ""), ("c", "9路", "", "")], "bus_line"
    )
    readings = [
        make_reading(1, BUS, 0),
        *(make_reading(reading_id, UNLISTED_BUS, 0) for reading_id in (2, 2, 3, 4)),
    ]
    expected = [
        ("terminal_on_several_lines", BUS, 2),
        ("terminal_silent", OTHER_BUS, 1),
        ("terminal_unlisted", UNLISTED_BUS, 3),
        ("line_without_route", "2路", 2),
        ("line_without_terminal", "9路", 2),
    ]
    assert_same_rows(
        directory.audit(bus_info_df, bus_line_df, frame(readings, "gps_readings")),
        expected,
    )


def test_key_conflicts_compare_overwritten_lines_with_last_valid_line():
    lines = {
        DAY: ["k,t,1,2", "k,t,9,2", "k,u,1,2", "k,t,1,2", "k,cut", "other,t,1,2"],
        NEXT_DAY: ["k,t,1,2"],
    }
    expected = [
        (0, DAY, "k", 3, "copy"),
        (1, DAY, "k", 3, "other_position"),
        (2, DAY, "k", 3, "other_time"),
    ]
    assert_same_rows(days.find_key_conflicts(day_lines(lines)), expected)
