"""Extract hops: the route segments that buses drive between consecutive stop locations.

A terminal rarely reports a complete trip, but the segments from all buses on a line together cover its route.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    isnull,
    lag,
    lit,
    percentile_approx,
    struct,
    transform,
    try_divide,
    when,
)

from fleetcells.functions.geo import distance_m
from fleetcells.functions.times import SECOND
from fleetcells.operators.directory import with_line
from fleetcells.operators.ordered import with_running_aggregates
from fleetcells.operators.tracks import MAX_SPEED_MPS, MAX_STEP_S, bucket_by_hour
from fleetcells.runtime import materialize

PATH_STEP_M = 80

HOP_KEY = ("xlmc", "origin", "goal")


def _fix_distance_m(a: str, b: str) -> Column:
    return distance_m(
        *(col(f"{fix}.{axis}") for fix in (a, b) for axis in ("jd", "wd"))
    )


def _flag_signal_gaps(labeled_fixes: DataFrame) -> DataFrame:
    """Build a `fix` struct per row, setting `after_gap` if the terminal has no fix in the preceding `MAX_STEP_S`."""
    previous_us = lag("at_us").over(
        Window.partitionBy("zdbh", "hour_us").orderBy("at_us")
    )
    after_gap = coalesce(
        col("at_us") - previous_us > MAX_STEP_S * SECOND, lit(True)
    ).alias("after_gap")
    bucketed = bucket_by_hour(labeled_fixes, MAX_STEP_S).withColumn(
        "fix", struct("at_us", "place", "jd", "wd", after_gap)
    )
    return bucketed.filter("at_us >= hour_us").select(
        "zdbh", "xlmc", "hour_us", "at_us", "fix"
    )


def _assign_fixes_to_hops(labeled_fixes: DataFrame) -> DataFrame:
    """Return each `fix` between two places, with its hop's departure (`left`) and arrival (`reached`) fixes.

    A hop has no maximum duration, but a signal gap ends it.
    """
    is_boundary = expr("fix.place IS NOT NULL OR fix.after_gap")
    hour = col("hour_us")
    boundary = when(is_boundary, col("fix"))
    reversed_boundary = when(is_boundary, struct(-col("at_us"), "fix"))
    fixes = materialize(_flag_signal_gaps(labeled_fixes))
    fixes = materialize(
        with_running_aggregates(
            fixes, ["zdbh"], ["at_us"], maxima={"left": boundary}, slice_by=hour
        )
    )
    fixes = with_running_aggregates(
        fixes,
        ["zdbh"],
        [desc("at_us")],
        maxima={"next": reversed_boundary},
        slice_by=-hour,
    )
    duration_s = expr(f"(reached.at_us - left.at_us) / {SECOND}")
    return (
        fixes.withColumn("reached", coalesce(boundary, "next.fix"))
        .filter("left.place != reached.place AND NOT reached.after_gap")
        .filter(
            _fix_distance_m("left", "fix") + _fix_distance_m("fix", "reached")
            <= duration_s * MAX_SPEED_MPS
        )
    )


def aggregate_line_hops(labeled_fixes: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Count each line's hops from an `origin` to a `goal`, and estimate the `path` between them.

    `labeled_fixes` holds GPS fixes with their `place`, if any. A path has one median position roughly
    every `PATH_STEP_M`, so its size scales with the hop's length rather than its traffic.
    """
    progress = try_divide(
        _fix_distance_m("left", "fix"),
        _fix_distance_m("left", "fix") + _fix_distance_m("fix", "reached"),
    )
    step_index = when(
        isnull("fix.place"),
        floor(progress * _fix_distance_m("left", "reached") / PATH_STEP_M),
    )
    hop_cols = {
        "origin": col("left.place"),
        "goal": col("reached.place"),
        "stretch": step_index,
    }
    return (
        _assign_fixes_to_hops(with_line(labeled_fixes, bus_info).filter("xlmc != ''"))
        .withColumns(hop_cols)
        .groupBy(*HOP_KEY, "stretch")
        .agg(
            count("*").alias("n"),
            *(
                percentile_approx(f"fix.{axis}", 0.5).alias(axis)
                for axis in ("jd", "wd")
            ),
        )
        .groupBy(*HOP_KEY)
        .agg(
            expr("sum(n) FILTER (WHERE stretch IS NULL) AS n_hops"),
            expr(
                "sort_array(collect_list(struct(stretch, jd, wd)) FILTER (WHERE stretch IS NOT NULL)) AS path"
            ),
        )
        .withColumn(
            "path", transform("path", lambda point: point.dropFields("stretch"))
        )
    )
