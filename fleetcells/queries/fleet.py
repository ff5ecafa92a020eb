"""Analytics queries for GPS feed quality, fleet operations and the route network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetcells.operators import (
    feed,
    graph,
    line_inference,
    proximity,
    route_shapes,
    speed_model,
    stops,
    tracks,
)
from fleetcells.sources.tables import read_table, read_tables

HOT_SHARE = 0.015
BUNCHING_DISTANCE_M = 200
FIRST_PREDICTED_DAY = date(2023, 5, 27)


def terminal_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and invalid readings per terminal."""
    return feed.terminal_quality(read_table(spark, data_dir, "gps_readings"))


def approx_hot_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that send at least 1.5% of a day's rows and would cause a region hotspot."""
    return feed.find_hot_terminals(
        read_table(spark, data_dir, "gps_readings"), HOT_SHARE
    )


def shared_terminal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per terminal and day, whether frequent position jumps indicate an ID shared by multiple devices."""
    return tracks.detect_shared_ids(read_table(spark, data_dir, "gps_readings"))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of reading arrival delay per hour."""
    return feed.arrival_delays(read_table(spark, data_dir, "gps_readings"))


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's GPS fixes in order, with the time, distance and speed between consecutive fixes."""
    return tracks.compute_all_steps(read_table(spark, data_dir, "gps_readings"))


def line_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in kilometres and the running time per bus line and day."""
    return tracks.compute_daily_mileage(
        *read_tables(spark, data_dir, "gps_readings", "bus_info")
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which two buses on the same line were at most 200 m apart."""
    return proximity.detect_bus_bunching(
        *read_tables(spark, data_dir, "gps_readings", "bus_info"), BUNCHING_DISTANCE_M
    )


def discover_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops by clustering the locations where buses are repeatedly stationary."""
    return stops.discover_stops(read_table(spark, data_dir, "gps_readings"))


def line_transfer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the main hub to each stop."""
    return graph.count_rides_from_hub(read_table(spark, data_dir, "bus_line"))


def infer_terminal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each terminal's listed bus line with the line inferred from its positions."""
    return line_inference.infer_lines(
        *read_tables(spark, data_dir, "gps_readings", "bus_info")
    )


def predict_running_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's actual and predicted hourly speed from 27 May onward, training on earlier days."""
    return speed_model.predict_speeds(
        *read_tables(spark, data_dir, "gps_readings", "bus_info"), FIRST_PREDICTED_DAY
    )


def recover_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each line's route shape in both directions from GPS tracks and locate its named stops."""
    return route_shapes.build_route_shapes(
        *read_tables(spark, data_dir, "gps_readings", "bus_info", "bus_line")
    )
