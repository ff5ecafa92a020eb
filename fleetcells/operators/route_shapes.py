"""Route shapes inferred from GPS tracks and annotated with the directory's named stops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, when, zeroifnull

from fleetcells.functions.geo import distance_m
from fleetcells.operators.directory import explode_route_stops
from fleetcells.operators.hops import HOP_KEY, aggregate_line_hops
from fleetcells.operators.stop_matching import match_stops_to_places
from fleetcells.operators.stops import find_stop_sites, with_place
from fleetcells.operators.tracks import deduplicate_fixes
from fleetcells.runtime import materialize

_ROUTE_KEY = ("xlmc", "route_id", "direction")


def _infer_leg_paths(legs: DataFrame, hops: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the most frequent `path` for each leg: one hop, or two via a stop that the route doesn't list."""
    first_hops = hops.selectExpr(
        "xlmc", "origin", "goal AS place", "n_hops AS n_first", "path AS first"
    )
    two_hop_paths = (
        legs.select(*HOP_KEY)
        .distinct()
        .join(first_hops.join(sites, "place"), ["xlmc", "origin"])
        .join(hops.withColumnRenamed("origin", "place"), ["xlmc", "place", "goal"])
        .selectExpr(
            *HOP_KEY,
            "least(n_first, n_hops) AS n_hops",
            "concat(first, array(struct(jd, wd)), path) AS path"
        )
    )
    return (
        hops.unionByName(two_hop_paths)
        .groupBy(*HOP_KEY)
        .agg(expr("max(struct(n_hops, path)).path AS path"))
    )


def _build_route_points(
    matched_stops: DataFrame, hops: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each matched stop as a point with `on_leg` 0, followed by the points on the path to the next stop."""
    next_place = lead("place").over(Window.partitionBy(*_ROUTE_KEY).orderBy("stop_no"))
    legs = materialize(
        matched_stops.join(sites, "place")
        .withColumn("goal", next_place)
        .withColumnRenamed("place", "origin")
    )
    points_expr = "posexplode(array_prepend(coalesce(path, array()), struct(jd, wd))) AS (on_leg, point)"
    legs_with_paths = legs.join(
        _infer_leg_paths(legs, hops, sites), list(HOP_KEY), "left"
    )
    return legs_with_paths.selectExpr(
        *_ROUTE_KEY, "stop_no", "stop_name", "is_confirmed", points_expr
    ).select("*", "point.*")


def _with_cumulative_distance(points: DataFrame) -> DataFrame:
    route_window = Window.partitionBy(*_ROUTE_KEY).orderBy("stop_no", "on_leg")
    step_m = distance_m(
        lag("jd").over(route_window), lag("wd").over(route_window), col("jd"), col("wd")
    )
    stop_columns = {
        "stop_no": col("stop_no") + 1,
        "stop_name": col("stop_name"),
        "is_confirmed": col("is_confirmed"),
    }
    return (
        points.withColumn("step_m", zeroifnull(step_m))
        .withColumns(
            {
                "point_no": row_number().over(route_window),
                "along_m": F.sum("step_m").over(route_window),
            }
        )
        .withColumns(
            {
                name: when(col("on_leg") == 0, value)
                for name, value in stop_columns.items()
            }
        )
        .select(*_ROUTE_KEY, "point_no", "along_m", "jd", "wd", *stop_columns)
    )


def build_route_shapes(
    readings: DataFrame, bus_info: DataFrame, bus_line: DataFrame
) -> DataFrame:
    """Build the 'up' and 'down' shape points of every route, limited to where its line's buses were observed.

    `point_no` is 1-based and `along_m` is the distance from the start. Points that are stops also have
    `stop_no`, `stop_name` and `is_confirmed`, which is true if another line matches that stop to the
    same place. A line with no confirmed stops may come out reversed.
    """
    track = materialize(deduplicate_fixes(readings))
    sites = materialize(find_stop_sites(track))
    hops = materialize(aggregate_line_hops(with_place(track, sites), bus_info))
    stops = materialize(explode_route_stops(bus_line))
    matched_stops = stops.join(
        match_stops_to_places(stops, hops), ["route_id", "xlmc", "stop_name"]
    )
    return _with_cumulative_distance(_build_route_points(matched_stops, hops, sites))
