"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fleetcells.queries.scratch import run_stream_to_completion
from fleetcells.streaming import feed, mutations, raw_days


def stream_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index after streaming all puts and deletes."""
    warehouse = run_stream_to_completion(
        spark, data_dir, mutations.keep_index, "mutations", "bus_info", "index_docs"
    )
    return warehouse.index.documents()


def stream_store_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cell of each stored column after streaming all puts and deletes."""
    return run_stream_to_completion(
        spark, data_dir, mutations.keep_store, "mutations", "store_cells"
    ).store.newest()


def stream_raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the daily tables after ingesting the raw lines."""
    return raw_days.day_rows(
        run_stream_to_completion(spark, data_dir, raw_days.keep_day_tables, "raw_lines")
    )


def stream_raw_days_to_store_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows streamed into compatible tables, joined to each of their index documents."""
    warehouse = run_stream_to_completion(
        spark,
        data_dir,
        raw_days.keep_day_tables,
        "raw_lines",
        "store_tables",
        "bus_info",
    )
    return raw_days.indexed_rows(warehouse)


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid position and the bus line of each terminal."""
    return feed.positions(
        run_stream_to_completion(
            spark, data_dir, feed.keep_positions, "gps_readings", "bus_info"
        )
    )


def stream_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and active terminals per bus line and five-minute window."""
    return feed.line_counts(
        run_stream_to_completion(
            spark, data_dir, feed.keep_line_counts, "gps_readings", "bus_info"
        )
    )


def stream_terminal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's reporting sessions and the inactivity gaps between them."""
    return feed.sessions(
        run_stream_to_completion(spark, data_dir, feed.keep_sessions, "gps_readings")
    )
