"""GPS tracks: each terminal's fixes in time order, and the steps between consecutive fixes.

Many devices can share one terminal id, so windows are partitioned by terminal and hour to limit skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from fleetcells.functions.geo import distance_m, is_valid_position
from fleetcells.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_micros,
    from_micros,
    to_micros,
)
from fleetcells.operators.directory import UNKNOWN_LINE, with_line
from fleetcells.operators.hot_keys import merge_where, measure_key_distribution
from fleetcells.operators.ordered import with_running_aggregates

# Longer steps are treated as signal gaps, and faster steps as GPS jumps.
MAX_STEP_S = 120
MAX_SPEED_MPS = 30
# Occasional jumps are normal for one device. An id that reaches both thresholds in a day is shared by several.
SHARED_ID_JUMPS = 10
SHARED_ID_JUMP_RATIO = 0.25


def located(readings: DataFrame) -> DataFrame:
    """Return the readings that have a terminal id and a valid position."""
    return readings.filter(isnotnull("zdbh") & is_valid_position(col("jd"), col("wd")))


def deduplicate_fixes(readings: DataFrame, *, in_hours: bool = False) -> DataFrame:
    """Deduplicate positions by `zdbh` and timestamp `at_us`, keeping the last to arrive.

    With `in_hours`, add `hour_us` and partition by it and `zdbh`, so a window over those keys needs no shuffle.
    """
    valid_readings = located(readings).filter("gps_time IS NOT NULL")
    columns = [
        "zdbh",
        to_micros(col("gps_time")).alias("at_us"),
        "reading_id",
        "jd",
        "wd",
    ]
    return (
        _get_latest_arrivals_by_hour(valid_readings.select(columns))
        if in_hours
        else _get_latest_arrivals(valid_readings, "gps_time").select(columns)
    )


def _get_latest_arrivals(readings: DataFrame, time: str = "at_us") -> DataFrame:
    return readings.groupBy("zdbh", time).agg(
        expr("max(reading_id) AS reading_id"),
        expr("max_by(jd, reading_id) AS jd"),
        expr("max_by(wd, reading_id) AS wd"),
    )


def _get_latest_arrivals_by_hour(readings: DataFrame) -> DataFrame:
    # The hour must be non-nullable for Spark to reuse this partitioning for the slices in `with_running_aggregates`.
    hour = zeroifnull(floor_micros(col("at_us"), HOUR))
    distribution = measure_key_distribution(readings, ["zdbh", hour])
    partitioned = merge_where(
        readings, distribution.is_hot, _get_latest_arrivals
    ).repartition(distribution.n_tasks, "zdbh", hour)
    # A struct forces sort-based aggregation. A later window needs that sort anyway, so this avoids an extra hash table.
    return (
        partitioned.withColumn("hour_us", hour)
        .groupBy("zdbh", "hour_us", "at_us")
        .agg(
            expr("max(reading_id) AS reading_id"),
            expr("max_by(struct(jd, wd), reading_id) AS position"),
        )
        .select("zdbh", "hour_us", "at_us", "reading_id", "position.*")
    )


def _with_step_metrics(fixes_with_previous: DataFrame) -> DataFrame:
    distance = distance_m(col("previous.jd"), col("previous.wd"), col("jd"), col("wd"))
    duration = expr(f"(at_us - previous.at_us) / {SECOND}")
    return fixes_with_previous.withColumns({"step_s": duration, "step_m": distance})


def compute_all_steps(readings: DataFrame) -> DataFrame:
    """Number each terminal's fixes and compute the time, distance and speed since the previous fix."""
    fixes_with_previous = with_running_aggregates(
        deduplicate_fixes(readings, in_hours=True),
        ["zdbh"],
        ["at_us"],
        sums={"n_before": lit(1)},
        maxima={"previous": struct("at_us", "reading_id", "jd", "wd")},
        slice_by=col("hour_us"),
    )
    return (
        _with_step_metrics(fixes_with_previous)
        .withColumn("gps_time", from_micros(col("at_us")))
        .selectExpr(
            "zdbh",
            "gps_time",
            "n_before + 1 AS pos",
            "reading_id",
            "step_s",
            "step_m",
            "step_m / step_s AS speed_mps",
        )
    )


def bucket_by_hour(track: DataFrame, overlap_s: int) -> DataFrame:
    """Add an `hour_us` bucket, replicating fixes from each hour's last `overlap_s` seconds into the next bucket.

    Every fix can then look back `overlap_s` seconds within the bucket of its own hour.
    """
    timestamp_us = col("at_us")
    hours = sequence(
        floor_micros(timestamp_us, HOUR), timestamp_us + overlap_s * SECOND, lit(HOUR)
    )
    return track.withColumn("hour_us", explode(hours))


def compute_short_steps(track: DataFrame) -> DataFrame:
    """Return the fixes of a deduplicated track within `MAX_STEP_S` of their `previous` fix, with `step_s` and `step_m`."""
    hour_window = Window.partitionBy("zdbh", "hour_us").orderBy("at_us")
    fixes_with_previous = (
        bucket_by_hour(track, MAX_STEP_S)
        .withColumn("previous", lag(struct("at_us", "jd", "wd")).over(hour_window))
        .filter(f"at_us >= hour_us AND at_us - previous.at_us <= {MAX_STEP_S * SECOND}")
    )
    return _with_step_metrics(fixes_with_previous)


def compute_running_steps(track: DataFrame) -> DataFrame:
    """Return the steps between consecutive fixes, excluding signal gaps and GPS jumps."""
    return compute_short_steps(track).filter(f"step_m / step_s <= {MAX_SPEED_MPS}")


def compute_daily_mileage(readings: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Aggregate distance and running time per line and day. Each step counts towards the day on which it ends."""
    terminal_totals = (
        compute_running_steps(deduplicate_fixes(readings))
        .groupBy("zdbh", floor_micros(col("at_us"), DAY).alias("day_us"))
        .agg(
            count("*").alias("n_steps"),
            F.sum("step_m").alias("metres"),
            F.sum("step_s").alias("seconds"),
        )
    )
    return (
        with_line(terminal_totals, bus_info, UNKNOWN_LINE)
        .groupBy(from_micros(col("day_us")).cast("date").alias("gps_date"), "xlmc")
        .agg(
            expr("count(*) AS n_terminals"),
            expr("sum(n_steps) AS n_steps"),
            expr("sum(metres) / 1000 AS km"),
            expr("sum(seconds) AS running_s"),
        )
    )


def detect_shared_ids(readings: DataFrame) -> DataFrame:
    """Count steps and GPS jumps per terminal and day, and flag ids with frequent jumps as `is_shared`.

    Devices that share an id overwrite each other's rows in the store, and their combined track is meaningless.
    """
    daily_counts = (
        compute_short_steps(deduplicate_fixes(readings))
        .groupBy("zdbh", floor_micros(col("at_us"), DAY).alias("day_us"))
        .agg(
            count("*").alias("n_steps"),
            expr(f"count_if(step_m / step_s > {MAX_SPEED_MPS}) AS n_jumps"),
        )
    )
    is_shared = expr(
        f"n_jumps >= greatest({SHARED_ID_JUMPS}, {SHARED_ID_JUMP_RATIO} * n_steps) AS is_shared"
    )
    gps_date = from_micros(col("day_us")).cast("date").alias("gps_date")
    return daily_counts.select("zdbh", gps_date, "n_steps", "n_jumps", is_shared)
