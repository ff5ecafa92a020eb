"""Queries that read and scan the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetcells.functions.codecs import POSITION
from fleetcells.operators import lookups, reads, status
from fleetcells.operators.cells import (
    COLUMN_ID_FIELDS,
    GPS_FAMILY,
    READING_COLUMNS,
    ROW_ID_FIELDS,
)
from fleetcells.sources.tables import read_table

# May 2023 timestamps expressed as cell versions (epoch milliseconds).
NOON_MAY_9 = 1683633600000
NOON_MAY_10 = 1683720000000
START_OF_MAY_11 = 1683763200000


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_cells")


def _read_status_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.as_cells(read_table(spark, data_dir, "status_cells"))


def read_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each row's position, source and note, grouped by column family."""
    return reads.chosen_columns(
        _cells(spark, data_dir), {GPS_FAMILY: ["JD", "WD"], "META": ["SRC", "NOTE"]}
    )


def read_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns in the META and AUDIT column families."""
    return reads.whole_families(_cells(spark, data_dir), ["META", "AUDIT"])


def read_families_with_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns in the META and AUDIT column families, with each column's latest version."""
    return reads.whole_families(
        _cells(spark, data_dir), ["META", "AUDIT"], versions=True
    )


def read_columns_with_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each row's time and position in wide format, with each column's latest version."""
    return reads.to_wide_rows(
        _cells(spark, data_dir), READING_COLUMNS, versions=True, keep_empty_rows=True
    )


def read_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every row with the latest cell for each of its columns."""
    return reads.to_whole_rows(_cells(spark, data_dir))


def read_rows_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the time and position of rows with an active door alarm."""
    columns = {"alarm": ("META", "ALARM_DOOR")} | READING_COLUMNS
    rows = reads.to_wide_rows(
        _cells(spark, data_dir), columns, versions=True, where="alarm = '1'"
    )
    return rows.select(*ROW_ID_FIELDS, "alarm_version", *READING_COLUMNS)


def read_cells_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells for currently active alarms of any type."""
    is_active_alarm = "startswith(qualifier, 'ALARM_') AND cell_value NOT IN ('0', '')"
    return reads.filter_cells(_cells(spark, data_dir), is_active_alarm)


def scan_version_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cell written to each column between noon on 9 May and noon on 10 May."""
    return reads.newest(
        reads.scan(
            _cells(spark, data_dir), from_version=NOON_MAY_9, to_version=NOON_MAY_10
        )
    )


def scan_recent_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest versions of each column."""
    return reads.get_latest_versions(_cells(spark, data_dir), 3).select(
        *COLUMN_ID_FIELDS, "recency", "cell_version", "cell_value"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or changed between noon on 9 May and the start of 11 May."""
    return reads.diff_versions(_cells(spark, data_dir), NOON_MAY_9, START_OF_MAY_11)


def scan_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal's GPS track within each request's time range."""
    return lookups.scan_tracks(
        _cells(spark, data_dir), read_table(spark, data_dir, "search_requests")
    )


def position_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal's last known position as of each request's start time."""
    return lookups.positions_as_of(
        _cells(spark, data_dir), read_table(spark, data_dir, "search_requests")
    )


def read_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the device status table into typed columns."""
    rows = reads.to_typed_rows(
        _read_status_cells(spark, data_dir), status.STATUS_FAMILY, status.STATUS_CODECS
    )
    return (
        rows.drop("table_name")
        .withColumn("frame", F.hex("frame"))
        .withColumnRenamed("frame", "frame_hex")
    )


def read_json_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each device's firmware, interval and failed sensors from its JSON configuration."""
    return status.parse_device_configs(_read_status_cells(spark, data_dir))


def read_custom_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and re-encode every version of the packed positions to demonstrate a lossless round trip."""
    packed = _read_status_cells(spark, data_dir).filter("qualifier = 'FIX'")
    decoded = packed.withColumn("position", POSITION.decode(col("cell_value")))
    encoded_hex = F.hex(POSITION.encode(col("position"))).alias("encoded_hex")
    return decoded.select("row_key", "cell_version", "position.*", encoded_hex)
