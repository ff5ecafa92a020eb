"""Spatial proximity joins and bus bunching detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor

from fleetcells.functions.geo import distance_m, to_cartesian
from fleetcells.functions.times import MINUTE, floor_micros, from_micros, to_micros
from fleetcells.operators.directory import with_line
from fleetcells.operators.tracks import located

_AXES = ("x", "y", "z")


def find_nearby_pairs(
    points: DataFrame, group_cols: Sequence[str], name: str, max_distance_m: float
) -> DataFrame:
    """Return the unique pairs of points in each group that are at most `max_distance_m` apart.

    Points are bucketed into a 3D grid, so distant points in a large group are never compared. Each
    pair is kept only in the bucket that contains its midpoint. Returns the group columns, `<name>_a`,
    `<name>_b` and `distance_m`, where `<name>_a < <name>_b`.
    """
    buffer_m = max_distance_m / 2 + 1
    bucket_size_m = 8 * buffer_m
    bucketed = points.select(*group_cols, name, "jd", "wd").withColumns(
        dict(zip(_AXES, to_cartesian(col("jd"), col("wd"))))
    )
    for axis in _AXES:
        buckets = f"sequence(floor(({axis} - {buffer_m}) / {bucket_size_m}), floor(({axis} + {buffer_m}) / {bucket_size_m}))"
        bucketed = bucketed.withColumn(axis, explode(expr(buckets)))

    def with_suffix(suffix: str) -> DataFrame:
        return bucketed.selectExpr(
            *group_cols,
            *_AXES,
            *(f"{column} AS {column}_{suffix}" for column in (name, "jd", "wd")),
        )

    point_a = (col("jd_a"), col("wd_a"))
    point_b = (col("jd_b"), col("wd_b"))
    pairs = (
        with_suffix("a")
        .join(with_suffix("b"), [*group_cols, *_AXES])
        .filter(f"{name}_a < {name}_b")
    )
    for axis, coord_a, coord_b in zip(
        _AXES, to_cartesian(*point_a), to_cartesian(*point_b)
    ):
        pairs = pairs.filter(
            floor((coord_a + coord_b) / (2 * bucket_size_m)) == col(axis)
        )
    pair_distances = pairs.select(
        *group_cols,
        f"{name}_a",
        f"{name}_b",
        distance_m(*point_a, *point_b).alias("distance_m"),
    )
    return pair_distances.filter(col("distance_m") <= max_distance_m)


def detect_bus_bunching(
    readings: DataFrame, bus_info: DataFrame, max_distance_m: float
) -> DataFrame:
    """Find nearby pairs of terminals on the same bus line, using their last GPS fix in each minute."""
    minute = floor_micros(to_micros(col("gps_time")), MINUTE)
    fixes = (
        located(readings).filter("gps_time IS NOT NULL").withColumn("minute_us", minute)
    )
    latest_fixes = fixes.groupBy("minute_us", "zdbh").agg(
        expr("max(struct(gps_time, reading_id, jd, wd)) AS last")
    )
    positions = with_line(
        latest_fixes.select("zdbh", "minute_us", "last.jd", "last.wd"), bus_info
    ).filter("xlmc != ''")
    pairs = find_nearby_pairs(positions, ["minute_us", "xlmc"], "zdbh", max_distance_m)
    minute_start = from_micros(col("minute_us")).alias("minute_start")
    return pairs.select(minute_start, "zdbh_a", "zdbh_b", "xlmc", "distance_m")
