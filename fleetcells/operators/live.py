"""Incremental updates from the live feed and the logic that merges them into streaming tables.

Every merge produces the same result regardless of arrival order or batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, when

from fleetcells.functions.geo import is_valid_position
from fleetcells.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_day_id,
    floor_micros,
    from_micros,
    to_micros,
)
from fleetcells.operators.directory import UNKNOWN_LINE, with_line
from fleetcells.operators.joins import skew_join
from fleetcells.operators.ordered import with_running_aggregates

COUNT_WINDOW = 5 * MINUTE
SESSION_GAP = 10 * MINUTE
# Sentinel `day_id` for sessions that cross midnight.
OVERNIGHT = "overnight"

POSITIONS_SCHEMA = "zdbh string, reading_id bigint, gps_time timestamp_ntz, jd double, wd double, xlmc string"
COUNTS_SCHEMA = "day_id string, window_start timestamp_ntz, xlmc string, n_readings bigint, n_terminals bigint"
SESSIONS_SCHEMA = (
    "day_id string, zdbh string, first_us bigint, last_us bigint, n_readings bigint"
)


def latest_per_terminal(positions: DataFrame) -> DataFrame:
    """Return the latest row for each terminal by `gps_time`, breaking ties by `reading_id`."""
    value_cols = [
        name
        for name in positions.columns
        if name not in ("zdbh", "gps_time", "reading_id")
    ]
    latest = positions.groupBy("zdbh").agg(
        F.max(struct("gps_time", "reading_id", *value_cols)).alias("latest")
    )
    return latest.select("zdbh", "latest.*").select(*positions.columns)


def get_latest_positions(readings: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Return each terminal's latest valid position and bus line, ignoring future-dated readings."""
    valid = readings.filter("zdbh IS NOT NULL AND gps_time <= received_at").filter(
        is_valid_position(col("jd"), col("wd"))
    )
    return with_line(
        latest_per_terminal(valid.select("zdbh", "reading_id", "gps_time", "jd", "wd")),
        bus_info,
    )


def get_distinct_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings that have a terminal and GPS time, with their GPS and arrival days."""
    gps_time = col("gps_time")
    arrival_date = col("arrival_date")
    valid = readings.dropna(subset=["zdbh", "gps_time"]).withColumn(
        "arrival_date", col("received_at").cast("date")
    )
    return (
        valid.select("reading_id", "zdbh", gps_time, arrival_date)
        .distinct()
        .withColumns(
            {
                "at_us": to_micros(gps_time),
                "day_id": to_day_id(gps_time),
                "arrival_day": to_day_id(arrival_date),
            }
        )
        .drop("gps_time", "arrival_date")
    )


def get_active_terminals(readings: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Count deduplicated readings per terminal and time window, and add each terminal's bus line."""
    window = floor_micros(col("at_us"), COUNT_WINDOW).alias("window_us")
    counts = readings.groupBy("day_id", window, "zdbh").agg(
        count("*").alias("n_readings")
    )
    return with_line(counts, bus_info, UNKNOWN_LINE)


def compute_count_increments(active_terminals: DataFrame) -> DataFrame:
    """Compute count increments per window and bus line. Only rows flagged `is_new` add to `n_terminals`."""
    increments = {
        "window_start": from_micros(col("window_us")),
        "n_terminals": col("is_new").cast("bigint"),
    }
    return add_counts(active_terminals.withColumns(increments))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts for each window and bus line."""
    return counts.groupBy("day_id", "window_start", "xlmc").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_terminals").alias("n_terminals"),
    )


def build_partial_sessions(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings into `SESSION_GAP` time buckets, so each result belongs to a single session.

    This bounds the number of rows per terminal per day, regardless of reading volume.
    """
    buckets = readings.groupBy(
        "zdbh", floor_micros(col("at_us"), SESSION_GAP).alias("span")
    )
    return buckets.agg(
        F.min("at_us").alias("first_us"),
        F.max("at_us").alias("last_us"),
        count("*").alias("n_readings"),
    ).drop("span")


def _with_preceding_gap(intervals: DataFrame) -> DataFrame:
    """Add the gap since the terminal's earlier intervals ended. Each window partition covers at most one day."""
    day = floor_micros(col("first_us"), DAY)
    with_prev_end = with_running_aggregates(
        intervals,
        ["zdbh"],
        ["first_us"],
        maxima={"reached_us": col("last_us")},
        slice_by=day,
    )
    return with_prev_end.selectExpr(
        *intervals.columns, "first_us - reached_us AS silence_us"
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are at most `SESSION_GAP` apart, and assign each result a `day_id`."""
    session_start = expr(f"if(silence_us <= {SESSION_GAP}, NULL, first_us)")
    day = floor_micros(col("first_us"), DAY)
    sort_cols = ["first_us", isnull(session_start)]
    with_start = with_running_aggregates(
        _with_preceding_gap(partial_sessions),
        ["zdbh"],
        sort_cols,
        maxima={"start_us": session_start},
        slice_by=day,
    )
    sessions = with_start.groupBy(
        "zdbh", coalesce(session_start, "start_us").alias("first_us")
    ).agg(F.max("last_us").alias("last_us"), F.sum("n_readings").alias("n_readings"))
    first_day, last_day = (
        to_day_id(from_micros(col(name))) for name in ("first_us", "last_us")
    )
    return sessions.withColumn(
        "day_id", when(first_day == last_day, first_day).otherwise(OVERNIGHT)
    )


def candidate_session_days() -> list[Column]:
    """Return `day_id` expressions for the sessions a partial session could merge with, excluding `OVERNIGHT`."""
    bounds = col("first_us") - SESSION_GAP, col("last_us") + SESSION_GAP
    return [to_day_id(from_micros(bound)) for bound in bounds]


def find_candidate_sessions(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return the stored `sessions` within `SESSION_GAP` of their terminal's time range in `partial_sessions`."""
    time_ranges = partial_sessions.groupBy("zdbh").agg(
        F.min("first_us").alias("from_us"), F.max("last_us").alias("to_us")
    )
    is_within_gap = (
        f"last_us >= from_us - {SESSION_GAP} AND first_us <= to_us + {SESSION_GAP}"
    )
    return (
        skew_join(sessions, time_ranges, ["zdbh"])
        .filter(is_within_gap)
        .select(*sessions.columns)
    )


def compute_session_changes(
    partial_sessions: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Merge `partial_sessions` with the stored `candidates`, and retract each candidate with a negative count."""
    retractions = candidates.withColumn("n_readings", -col("n_readings"))
    return _merge_partial_sessions(
        partial_sessions.unionByName(candidates.drop("day_id"))
    ).unionByName(retractions)


def add_sessions(changes: DataFrame) -> DataFrame:
    """Sum the changes for each session and drop sessions cancelled by a retraction."""
    sessions = changes.groupBy("day_id", "zdbh", "first_us", "last_us").agg(
        F.sum("n_readings").alias("n_readings")
    )
    return sessions.filter("n_readings != 0")


def with_session_gaps(sessions: DataFrame) -> DataFrame:
    """Return stored sessions with start and end timestamps and the preceding inactivity gap in seconds."""
    return _with_preceding_gap(sessions.drop("day_id")).select(
        "zdbh",
        from_micros(col("first_us")).alias("first_time"),
        from_micros(col("last_us")).alias("last_time"),
        "n_readings",
        (col("silence_us") / SECOND).alias("silent_before_s"),
    )
