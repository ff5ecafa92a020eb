"""Evaluate the machine learning queries on held-out data."""

import re
from collections import Counter
from statistics import mean

import numpy as np

from fleetcells.queries.fleet_sql import TRACK_STEPS
from fleetcells.queries.shared_sql import HAS_POSITION, TERMINAL_LINES
from tests.support.compare import assert_same_rows
from tests.support.tables import InputTables

N_STREETS = 24
HOURLY_SPEEDS_SQL = f"""
    SELECT zdbh, date_trunc('hour', gps_time) AS hour_start, sum(step_m) / sum(step_s) AS speed_mps
    FROM ({TRACK_STEPS}) WHERE step_s <= 120 AND step_m / step_s <= 30 GROUP BY 1, 2 HAVING sum(step_s) >= 300"""


def test_inferred_lines_cover_terminals_with_enough_fixes(tables):
    expected = f"""WITH {TERMINAL_LINES}
                   SELECT zdbh, count(DISTINCT reading_id) AS n, xlmc
                   FROM gps_readings LEFT JOIN terminal_lines USING (zdbh)
                   WHERE zdbh IS NOT NULL AND {HAS_POSITION} GROUP BY zdbh, xlmc HAVING n >= 20"""
    rows = tables.query("infer_terminal_lines").collect()
    assert_same_rows([row[:3] for row in rows], tables.sql(expected))
    for row in rows:
        assert row.predicted_xlmc in {
            None,
            *(other.listed_xlmc for other in rows if other is not row),
        }


def test_inferred_lines_meet_accuracy_threshold_against_directory(spark, data_root):
    rows = (
        InputTables(spark, data_root / "sf0.1").query("infer_terminal_lines").collect()
    )
    terminals_per_line = Counter(row.listed_xlmc for row in rows)
    eval_rows = [
        row
        for row in rows
        if row.listed_xlmc is not None and terminals_per_line[row.listed_xlmc] > 3
    ]
    assert len(eval_rows) >= 30
    assert mean(row.predicted_xlmc == row.listed_xlmc for row in eval_rows) >= 0.8


def test_speed_predictions_cover_every_running_hour_in_holdout_period(tables):
    rows = tables.query("predict_running_speed").collect()
    assert_same_rows(
        [row[:3] for row in rows],
        tables.sql(f"FROM ({HOURLY_SPEEDS_SQL}) WHERE hour_start >= '2023-05-27'"),
    )
    assert all(0 <= row.predicted_mps <= 100 for row in rows)


def test_speed_predictions_beat_mean_baseline_in_holdout_period(sample):
    rows = sample.query("predict_running_speed").collect()
    [(train_mean,)] = sample.sql(
        f"SELECT avg(speed_mps) FROM ({HOURLY_SPEEDS_SQL}) WHERE hour_start < '2023-05-27'"
    )
    assert len(rows) >= 100
    mae = mean(abs(row.predicted_mps - row.speed_mps) for row in rows)
    assert mae <= 0.75 * mean(abs(train_mean - row.speed_mps) for row in rows)


def test_recovered_stops_cover_active_routes_and_mostly_match_ground_truth(
    spark, data_root
):
    """The ground truth is the street-grid intersection number ending a sample stop's name. The library never uses it."""
    tables = InputTables(spark, data_root / "sf0.1")
    stops = (
        tables.query("recover_route_shapes").filter("stop_name IS NOT NULL").collect()
    )
    active_routes_sql = """SELECT DISTINCT route_id FROM bus_line JOIN bus_info USING (xlmc)
                WHERE zdbh IN (SELECT zdbh FROM gps_readings)"""
    assert {stop.route_id for stop in stops} == {
        route_id for (route_id,) in tables.sql(active_routes_sql)
    }
    lines_per_stop = Counter(
        name for name, _ in {(stop.stop_name, stop.xlmc) for stop in stops}
    )
    assert (
        mean(stop.is_confirmed for stop in stops if lines_per_stop[stop.stop_name] > 1)
        >= 0.9
    )

    labeled = [
        (stop, number[0])
        for stop in stops
        if (number := re.search("[0-9]+$", stop.stop_name))
    ]
    grid_coords = np.array(
        [(*divmod(int(number), N_STREETS), 1) for _, number in labeled]
    )
    positions = np.array([(stop.jd, stop.wd) for stop, _ in labeled])
    is_inlier = np.ones(len(labeled), bool)
    for _ in range(5):
        transform, *_ = np.linalg.lstsq(grid_coords[is_inlier], positions[is_inlier])
        error_blocks = np.abs(
            (positions - grid_coords @ transform) @ np.linalg.inv(transform[:2])
        ).max(axis=1)
        is_inlier = error_blocks <= np.quantile(error_blocks, 0.8)
    assert np.mean(error_blocks < 0.5) >= 0.95
