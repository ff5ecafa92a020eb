"""Queries for region partitioning, table creation and bulk loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetcells.functions.literals import lookup_value
from fleetcells.operators import days, parse, regions
from fleetcells.operators.cells import (
    GPS_FAMILY,
    READING_COLUMNS,
    READING_QUALIFIERS,
    ROW_ID_FIELDS,
)
from fleetcells.operators.layout import with_file_position
from fleetcells.operators.reads import to_wide_rows
from fleetcells.operators.resplit import plan_splits
from fleetcells.plans import loading, maintenance
from fleetcells.queries.scratch import create_scratch_warehouse
from fleetcells.sources.tables import read_table

REGIONS_PER_DAY = 16
SPREAD_FILES_PER_REGION = 4


def check_day_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily table is ready to load, with its current and required region counts."""
    return days.check_tables(
        read_table(spark, data_dir, "day_lines"),
        read_table(spark, data_dir, "store_tables"),
    )


def split_keys_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition each day's distinct keys evenly into 16 regions using exact split points."""
    keys = days.extract_line_keys(read_table(spark, data_dir, "day_lines"))
    balanced_regions = regions.compute_balanced_regions(keys, lit(REGIONS_PER_DAY))
    return balanced_regions.withColumnsRenamed(
        {"table_name": "day_id", "n_rows": "n_lines"}
    )


def split_keys_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample split keys that partition each day into 16 regions with approximately equal key counts."""
    keys = days.extract_line_keys(read_table(spark, data_dir, "day_lines"))
    return regions.sample_split_keys(keys, lit(REGIONS_PER_DAY)).withColumnRenamed(
        "table_name", "day_id"
    )


def region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, cells and bytes per region, including empty regions."""
    tables = regions.collect_tables(read_table(spark, data_dir, "store_tables"))
    return regions.compute_region_load(
        read_table(spark, data_dir, "store_cells"), tables
    )


def split_oversized_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions after recursively bisecting any that hold more than 1/32 of their table's cells."""
    tables = regions.collect_tables(read_table(spark, data_dir, "store_tables"))
    return plan_splits(
        read_table(spark, data_dir, "store_cells"), tables, maintenance.REGION_SHARES
    )


def create_day_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing daily tables and return their regions."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables")
    job = loading.create_day_tables(warehouse, read_table(spark, data_dir, "day_lines"))
    return job.rows.select(
        col("table_name").alias("day_id"),
        "region",
        lit(GPS_FAMILY).alias("family"),
        "start_key",
        "n_keys",
        lookup_value("table_name", job.report["n_lines"], "bigint").alias("n_lines"),
    )


def bulk_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the daily files and return each written cell with its position in its region's file."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables")
    job = loading.bulk_load_days(warehouse, read_table(spark, data_dir, "day_lines"))
    return with_file_position(job.rows).select(
        "table_name", "region", "pos", "row_key", "qualifier", "cell_value"
    )


def bulk_load_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load into four files per region and return each written reading with its file number."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables")
    lines = read_table(spark, data_dir, "day_lines")
    job = loading.bulk_load_days(
        warehouse, lines, files_per_region=SPREAD_FILES_PER_REGION
    )
    return to_wide_rows(
        job.rows, READING_COLUMNS, by=[*ROW_ID_FIELDS, "region", "file_no"]
    )


def bulk_load_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load values by column position, so truncated lines load partially, and return the written cells."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables")
    rows = days.to_positional_rows(
        parse.parse_keyed_values(read_table(spark, data_dir, "day_lines"))
    )
    job = loading.bulk_load_rows(
        warehouse, rows, family=GPS_FAMILY, headers=READING_QUALIFIERS
    )
    return with_file_position(job.rows).select(
        "table_name", "region", "pos", "row_key", "qualifier", "cell_value"
    )


def bulk_load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load put mutations and return the versioned cells with their file positions."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables")
    job = loading.bulk_load_puts(warehouse, read_table(spark, data_dir, "mutations"))
    return with_file_position(job.rows).select(
        "table_name",
        "family",
        "region",
        "pos",
        "row_key",
        "qualifier",
        "cell_version",
        "cell_value",
    )


def create_and_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load tables for new days and return each reading with its region."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables")
    job = loading.create_and_load_days(
        warehouse, read_table(spark, data_dir, "day_lines")
    )
    return to_wide_rows(job.rows, READING_COLUMNS, by=[*ROW_ID_FIELDS, "region"])


def reload_delivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the tables for the days in the input and return each row's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables", "store_cells")
    return loading.reload_delivered_days(
        warehouse, read_table(spark, data_dir, "day_lines"), in_pieces=True
    ).rows


def merge_days_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all daily tables into an archive keyed by terminal and full timestamp, and return its rows."""
    job = maintenance.merge_days_into_archive(
        create_scratch_warehouse(spark, data_dir, "store_cells")
    )
    return job.rows.select(
        "archive_key", "region", "source_table", "jd", "wd", "n_sources"
    )
