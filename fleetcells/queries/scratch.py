"""Helpers for running batch jobs and streams without modifying the source data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetcells.runtime import new_scratch_folder
from fleetcells.sources.tables import stream_table
from fleetcells.sources.warehouse import Warehouse
from fleetcells.streaming.batches import Pace


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Warehouse:
    """Create a scratch warehouse in the shared directory, initialized from `seed_tables`."""
    warehouse = Warehouse(spark, new_scratch_folder(spark))
    if seed_tables:
        warehouse.adopt(data_dir, *seed_tables)
    return warehouse


def run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[Warehouse, DataFrame, Pace], StreamingQuery],
    source_table: str,
    *seed_tables: str,
) -> Warehouse:
    """Run a streaming query over all of `source_table` and return the resulting scratch warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir, *seed_tables)
    start_stream(
        warehouse, stream_table(spark, data_dir, source_table), Pace(once=True)
    ).awaitTermination()
    warehouse.refresh()
    return warehouse
