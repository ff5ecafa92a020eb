"""Tests for connected components, ride counts, nearby pairs, line inference and speed prediction. All tracks are synthetic."""

from datetime import date
from itertools import combinations, count
from random import Random

from fleetcells.operators import graph, line_inference, proximity, speed_model
from tests.support.compare import assert_same_rows, great_circle_distance_m
from tests.support.events import read_event_log_metrics, named_work
from tests.support.frames import BUS, OTHER_BUS, frame, make_reading

SECONDS_PER_DAY = 24 * 3600


def test_connected_components_handles_long_chains_and_stars():
    chain = Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
        (2000, 2000),
    ]
    nodes_by_component = {}
    for node, component in graph.connected_components(
        frame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(200)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_ride_counts_respect_route_direction_and_repeated_stops():
    routes = [
        ("1", "", "before,hub,a", ""),
        ("2", "", "hub", ""),
        ("3", "", "", " hub "),
        ("4", "", "b,c,a,d,b", ""),
    ]
    routes += [
        (f"chain{n}", "", f"{stop},{next_stop}", "")
        for n, (stop, next_stop) in enumerate(zip("bxy", "xyz"))
    ]
    rides_by_stop = {
        row.stop_name: row.rides
        for row in graph.count_rides_from_hub(frame(routes, "bus_line")).collect()
    }
    assert rides_by_stop == {
        "hub": 0,
        "a": 1,
        "b": 2,
        "d": 2,
        "c": 3,
        "x": 3,
        "y": 4,
        "z": 5,
        "before": None,
    }


def test_deep_traversal_writes_each_stop_visit_and_stop_once(spark):
    routes_df = frame(
        [(str(n), "", f"s{n:02d},s{n + 1:02d}", "") for n in range(31)], "bus_line"
    )
    with named_work(spark, "long journey"):
        assert_same_rows(
            graph.count_rides_from_hub(routes_df).select("rides"),
            [(None,), *((n,) for n in range(31))],
        )
    assert read_event_log_metrics(spark)["long journey"].n_rows_written == 2 * 31 + 31


def test_nearby_pairs_match_brute_force_including_pole_and_antimeridian(like_a_cluster):
    rng, ids, points = Random(0), count(), []
    for lon, lat, lon_spread in [
        (112.3, 28.6, 0.01),
        (180, 0, 0.01),
        (0, 0, 0.01),
        (0, 89.99, 180),
    ]:
        for _ in range(200):
            position = (
                lon + rng.uniform(-lon_spread, lon_spread) + 180
            ) % 360 - 180, lat + rng.uniform(-0.01, 0.01)
            points.append((rng.choice("ab"), next(ids), *position))
    pairs = [
        (a[0], a[1], b[1], great_circle_distance_m(a[2:], b[2:]))
        for a, b in combinations(points, 2)
        if a[0] == b[0]
    ]
    result_df = proximity.find_nearby_pairs(
        frame(points, "line string, bus int, jd double, wd double"),
        ["line"],
        "bus",
        200,
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[-1] <= 200])


def make_track(reading_ids, zdbh, start_s, positions):
    return [
        make_reading(next(reading_ids), zdbh, start_s + 20 * n, *position)
        for n, position in enumerate(positions)
    ]


def test_line_inference_ignores_terminals_own_directory_record():
    reading_ids = count()
    directions = {"e": (0.002, 0), "n": (0, 0.002), "w": (-0.002, 0)}
    readings = []
    for zdbh in ("e1", "e2", "e3", "e4", "e5", "n1", "n2", "n3", "w1"):
        lon_step, lat_step = directions[zdbh[0]]
        readings += make_track(
            reading_ids,
            zdbh,
            0,
            [(112.301 + n * lon_step, 28.601 + n * lat_step) for n in range(5, 35)],
        )
    line_by_terminal = {
        "e1": "east",
        "e2": "east",
        "e3": "east",
        "n1": "north",
        "n2": "north",
        "n3": "north",
        "w1": "west",
    }

    for recorded_line in ("east", "north", "elsewhere"):
        bus_info_df = frame(
            [
                (zdbh, xlmc, zdbh)
                for zdbh, xlmc in (line_by_terminal | {"e4": recorded_line}).items()
            ],
            "bus_info",
        )
        inferred = line_inference.infer_lines(
            frame(readings, "gps_readings"), bus_info_df
        ).collect()
        assert len(inferred) == 9
        assert all(
            row.predicted_xlmc == {"e": "east", "n": "north", "w": None}[row.zdbh[0]]
            for row in inferred
        )


def predict_speeds(degrees_per_step_by_day):
    reading_ids, readings = count(), []
    for day, degrees in degrees_per_step_by_day.items():
        for zdbh, factor in ((BUS, 1), (OTHER_BUS, 2)):
            readings += make_track(
                reading_ids,
                zdbh,
                day * SECONDS_PER_DAY,
                [(112.3, 28.6 + n * degrees * factor) for n in range(30)],
            )
    predictions_df = speed_model.predict_speeds(
        frame(readings, "gps_readings"), frame([], "bus_info"), date(2023, 5, 24)
    )
    return {row.zdbh: row.predicted_mps for row in predictions_df.collect()}


def test_speed_model_does_not_leak_positions_from_prediction_days():
    predicted = predict_speeds({0: 0.001, 1: 0.001, 2: 0.001})
    assert predicted[BUS] < predicted[OTHER_BUS]
    assert predict_speeds({0: 0.001, 1: 0.001, 2: 0.0002}) == predicted


def test_speed_predictions_are_null_without_training_data():
    assert predict_speeds({2: 0.001}) == {BUS: None, OTHER_BUS: None}
