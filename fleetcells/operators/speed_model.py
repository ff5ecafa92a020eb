"""Hourly speed prediction for each bus.

The model is additive: the global mean plus effects for line, hour of day and terminal, each fitted
to the residuals of the preceding terms. Effects based on few observed hours shrink towards zero,
so an unseen terminal falls back to its line, and an unseen line to the hour of day alone.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fleetcells.functions.times import HOUR, floor_micros, from_micros
from fleetcells.operators.directory import UNKNOWN_LINE, with_line
from fleetcells.operators.joins import materialize_with_stats
from fleetcells.operators.tracks import deduplicate_fixes, compute_running_steps
from fleetcells.runtime import materialize_with_metrics

MIN_RUNNING_S = 300

# Features in fitting order, each with its shrinkage: the number of observed hours at which its effect is halved.
_EFFECTS = {"xlmc": 1, "hour_of_day": 1, "zdbh": 3}
# Fit in integer micrometres per second so that sums don't depend on row order.
_MICRO = 1_000_000


def compute_hourly_speeds(readings: DataFrame) -> DataFrame:
    """Compute `speed_mps` per terminal and clock hour, for hours with at least `MIN_RUNNING_S` of running time."""
    return (
        compute_running_steps(deduplicate_fixes(readings))
        .groupBy("zdbh", floor_micros(col("at_us"), HOUR).alias("start_us"))
        .agg(
            expr("sum(bigint(rint(step_m * 1e12))) / 1e12 AS metres"),
            expr(f"sum(at_us - previous.at_us) / {_MICRO} AS seconds"),
        )
        .filter(col("seconds") >= MIN_RUNNING_S)
        .select(
            "zdbh",
            from_micros(col("start_us")).alias("hour_start"),
            expr("metres / seconds AS speed_mps"),
        )
    )


def predict_speeds(
    readings: DataFrame, bus_info: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return hourly speeds from `cutoff_date` onwards, with `predicted_mps` from a model fitted on earlier days.

    The prediction is null if there is no training data.
    """
    speeds = with_line(
        compute_hourly_speeds(readings), bus_info, UNKNOWN_LINE
    ).selectExpr(
        "*",
        "hour(hour_start) AS hour_of_day",
        f"if(date(hour_start) < DATE '{cutoff_date}', bigint(speed_mps * {_MICRO}), NULL) AS known",
    )
    speeds, metrics = materialize_with_metrics(
        speeds, mean=expr("sum(known) div nullif(count(known), 0)")
    )
    speeds = speeds.withColumn("fitted", lit(metrics["mean"]).cast("bigint"))
    for feature, shrinkage in _EFFECTS.items():
        effect_expr = expr(
            f"sum(known - fitted) div (count(*) + {shrinkage}) AS effect"
        )
        effects = materialize_with_stats(
            speeds.filter("known IS NOT NULL").groupBy(feature).agg(effect_expr)
        )
        joined = effects.join_to(speeds, [feature], "left")
        speeds = joined.withColumn("fitted", expr("fitted + coalesce(effect, 0)")).drop(
            "effect"
        )
    return speeds.filter("known IS NULL").selectExpr(
        "zdbh",
        "hour_start",
        "speed_mps",
        f"if(fitted < 0, 0, fitted) / {_MICRO} AS predicted_mps",
    )
