"""Schemas and readers for the input tables, each stored as a `<name>.parquet` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "gps_readings": (
        "reading_id bigint, zdbh string, gps_time timestamp_ntz, jd double, wd double, "
        "received_at timestamp_ntz"
    ),
    "raw_lines": "line_id bigint, folder_name string, file_name string, line_text string",
    "day_lines": "line_id bigint, day_id string, file_name string, line_text string",
    "directory_lines": "line_id bigint, file_name string, line_text string",
    "bus_info": "bus_id string, xlmc string, zdbh string",
    "bus_line": "route_id string, xlmc string, sxxl string, xxxl string",
    "store_tables": "table_name string, families array<string>, split_keys array<string>",
    "store_cells": (
        "table_name string, row_key string, family string, qualifier string, cell_version bigint, "
        "cell_value string"
    ),
    "status_cells": "row_key string, qualifier string, cell_version bigint, cell_bytes binary",
    "mutations": (
        "seq bigint, stamp_ms bigint, table_name string, row_key string, op string, "
        "entries array<struct<family: string, qualifier: string, cell_version: bigint, cell_value: string>>"
    ),
    "index_docs": "day_id string, row_key string, zdbh string, gpssj string, xlmc string",
    "search_requests": (
        "request_id bigint, day_id string, zdbh string, xlmc string, from_clock string, to_clock string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the schema of table `name`."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Uses a glob pattern because Spark requires a non-glob path to be a folder."""
    return stream_parquet(spark, table_path(data_dir, f"{{{name}}}"), name)
