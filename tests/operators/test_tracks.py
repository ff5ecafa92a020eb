"""Tests for step computation over full tracks, including shuffle volume."""

import pytest

from fleetcells.functions.geo import METRES_PER_DEGREE
from fleetcells.operators import tracks
from tests.support.compare import assert_same_rows
from tests.support.events import read_event_log_metrics, named_work
from tests.support.frames import BUS, OTHER_BUS, frame, make_reading

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_steps_and_shuffle_counts(spark, name, readings):
    """Return all steps and the number of shuffle records read by each task."""
    with named_work(spark, name):
        steps = tracks.compute_all_steps(frame(readings, "gps_readings")).collect()
    return steps, [
        n_rows
        for task_counts in read_event_log_metrics(spark)[name].shuffled_rows.values()
        for n_rows in task_counts
    ]


@pytest.mark.parametrize("n_others", [0, 2000], ids=["hot hours", "even hours"])
def test_steps_deduplicate_by_timestamp_and_skip_invalid_readings(n_others):
    first = make_reading(3, BUS, 0, wd=28.0)
    second = make_reading(4, BUS, 10, wd=29.0)
    third = make_reading(2, BUS, 90_010, wd=31.0)
    null_id_reading = make_reading(None, BUS, 90_020)
    superseded = [make_reading(1, BUS, 0), make_reading(None, BUS, 10)]
    invalid = [
        make_reading(5, None, 0),
        make_reading(6, BUS, 0, None),
        make_reading(7, BUS, 0, float("nan")),
    ]
    invalid += [make_reading(8, BUS, 0, 0.0, 0.0), (9, BUS, None, 112.3, 28.6, None)]
    other_readings = [
        make_reading(100 + n, OTHER_BUS, 3600 * n) for n in range(n_others)
    ]
    readings_df = frame(
        [
            third,
            second,
            first,
            second,
            null_id_reading,
            *superseded,
            *invalid,
            *other_readings,
        ],
        "gps_readings",
    )
    expected = [
        (BUS, first[2], 1, 3, None, None, None),
        (BUS, second[2], 2, 4, 10.0, METRES_PER_DEGREE, METRES_PER_DEGREE / 10),
        (
            BUS,
            third[2],
            3,
            2,
            90_000.0,
            2 * METRES_PER_DEGREE,
            METRES_PER_DEGREE / 45_000,
        ),
        (BUS, null_id_reading[2], 4, None, 10.0, None, None),
    ]
    assert_same_rows(
        [
            step
            for step in tracks.compute_all_steps(readings_df).collect()
            if step.zdbh != OTHER_BUS
        ],
        expected,
    )


def test_empty_input_produces_no_steps():
    assert tracks.compute_all_steps(frame([], "gps_readings")).isEmpty()


def test_readings_are_shuffled_only_for_steps_and_hourly_totals(spark):
    readings = [make_reading(n, f"bus {n % 100}", n) for n in range(10_000)]
    steps, shuffle_counts = get_steps_and_shuffle_counts(spark, "even tracks", readings)
    assert len(steps) == 10_000 and sum(shuffle_counts) < 2.5 * 10_000


def test_hot_hour_does_not_cause_task_skew(spark):
    steps, shuffle_counts = get_steps_and_shuffle_counts(
        spark, "hot track", [make_reading(n, BUS, n % 100) for n in range(10_000)]
    )
    assert sorted((step.pos, step.reading_id) for step in steps) == [
        (n + 1, 9900 + n) for n in range(100)
    ]
    assert max(shuffle_counts) < 2500
