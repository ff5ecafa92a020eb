"""Queries over raw folders and day files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetcells.functions.fields import first_field
from fleetcells.operators import days
from fleetcells.plans import daily, day_files
from fleetcells.queries.scratch import create_scratch_warehouse
from fleetcells.sources.tables import read_table

READINGS_PER_PAGE = 16


def _format_sorted_lines(lines: DataFrame) -> DataFrame:
    line_text = col("line_text")
    return lines.select(
        "day_id",
        "pos",
        first_field(line_text).alias("row_key"),
        line_text.alias("sorted_line"),
    )


def order_raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted day files from the raw folders and return their lines as written."""
    result = day_files.order_raw_days(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, "raw_lines"),
    )
    return _format_sorted_lines(result.rows)


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines excluded from day files, each with its first rejection reason."""
    lines = read_table(spark, data_dir, "raw_lines")
    return day_files.quarantine_raw_lines(
        create_scratch_warehouse(spark, data_dir), lines
    ).rows.selectExpr(
        "record_id AS line_id",
        "origin AS folder_name",
        "file_name",
        "reason",
        "record AS line_text",
    )


def raw_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, foreign-terminal and valid lines per raw day, with summary statistics for the valid ones."""
    return days.raw_day_report(read_table(spark, data_dir, "raw_lines"))


def readings_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings by day and row key into arrays sorted by time."""
    return days.readings_per_key(read_table(spark, data_dir, "raw_lines"))


def reading_pages_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings by day and row key into time-ordered pages of up to 16, regardless of group size."""
    return days.paginate_readings(
        read_table(spark, data_dir, "raw_lines"), READINGS_PER_PAGE
    )


def refile_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day files rewritten to include late-arriving readings from other days' raw folders."""
    warehouse = create_scratch_warehouse(spark, data_dir, "day_lines")
    result = day_files.refile_late_readings(
        warehouse, read_table(spark, data_dir, "raw_lines")
    )
    return result.rows.selectExpr("day_id", "pos", "line_text AS sorted_line", "added")


def export_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as day files that can be reloaded."""
    result = day_files.export_day_files(
        create_scratch_warehouse(spark, data_dir, "store_cells")
    )
    return _format_sorted_lines(result.rows).withColumnRenamed("day_id", "table_name")


def check_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day file's key range and its counts of malformed, out-of-order and inconsistent lines."""
    return days.check_files(read_table(spark, data_dir, "day_lines"))


def row_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a later line with the same key would overwrite during a load."""
    return days.find_key_conflicts(read_table(spark, data_dir, "day_lines"))


def approx_day_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys and terminals, per day and across all days."""
    return days.estimate_cardinality(read_table(spark, data_dir, "day_lines"))


def raw_days_to_store_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline and return the new days' stored readings, each with its indexed bus line."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables", "bus_info")
    return daily.run_daily_chain(
        warehouse, read_table(spark, data_dir, "raw_lines")
    ).rows
