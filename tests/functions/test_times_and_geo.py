import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from fleetcells.functions import geo, times
from tests.support.frames import frame


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_local_timestamps_ignore_session_time_zone(configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 1, 1),
    ]
    micros = times.to_micros(col("time"))
    actual_df = frame(
        [(timestamp,) for timestamp in timestamps], "time timestamp_ntz"
    ).select(
        micros,
        times.from_micros(micros),
        times.from_micros(times.floor_micros(micros, times.HOUR)),
        times.to_day_id(col("time")),
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (
            (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            timestamp,
            timestamp.replace(minute=0, second=0, microsecond=0),
            f"{timestamp:%Y%m%d}",
        )
        for timestamp in timestamps
    ]


def test_is_valid_position():
    valid = [(180.0, -90.0), (0.0, 1.0), (112.3, 28.6)]
    invalid = [
        (0.0, -0.0),
        (180.1, 0.0),
        (28.6, 112.3),
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 1.0),
    ]
    actual_df = frame(valid + invalid, "jd double, wd double").select(
        geo.is_valid_position(col("jd"), col("wd"))
    )
    assert [is_valid for (is_valid,) in actual_df.collect()] == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_distance_handles_antimeridian_pole_and_antipodes():
    expected_degrees = {
        (1.0, 2.0, 1.0, 2.0): 0,
        (179.5, 0.0, -179.5, 0.0): 1,
        (10.0, 89.0, -170.0, 89.0): 2,
    }
    expected_degrees[10.0, 20.0, -170.0, -20.0] = 180
    pairs_df = frame(expected_degrees, "a double, b double, c double, d double")
    actual = [
        metres
        for (metres,) in pairs_df.select(geo.distance_m(*map(col, "abcd"))).collect()
    ]
    assert actual == pytest.approx(
        [degrees * geo.METRES_PER_DEGREE for degrees in expected_degrees.values()]
    )
