"""Operators for the device status table, which stores binary values in a single column family."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    isnotnull,
    lit,
    transform,
    when,
)

from fleetcells.functions import codecs, strict_json
from fleetcells.operators.reads import to_wide_rows

STATUS_TABLE = "status"
STATUS_FAMILY = "STATUS"

STATUS_CODECS = {
    "ONLINE": codecs.BOOLEAN,
    "HEADING": codecs.SHORT,
    "RIDERS": codecs.INT,
    "UPTIME": codecs.LONG,
    "SPEED": codecs.FLOAT,
    "ODOMETER": codecs.DOUBLE,
    "LABEL": codecs.TEXT,
    "FRAME": codecs.BYTES,
}


def as_cells(status_cells: DataFrame) -> DataFrame:
    """Convert `status_cells` rows to the schema that all cell operators expect."""
    constant_columns = {"table_name": lit(STATUS_TABLE), "family": lit(STATUS_FAMILY)}
    return status_cells.withColumns(constant_columns).withColumnRenamed(
        "cell_bytes", "cell_value"
    )


def parse_device_configs(cells: DataFrame) -> DataFrame:
    """Extract the firmware, reporting interval and failed sensors from each row's latest JSON `CONFIG`.

    Members with an unexpected type are null. All extracted fields are null if `is_object` is false.
    """

    def get_name_if_failed(sensor: Column) -> Column:
        return when(
            ~strict_json.as_boolean(sensor["ok"]), strict_json.as_string(sensor["name"])
        )

    rows = to_wide_rows(cells, {"raw": (STATUS_FAMILY, "CONFIG")})
    node = strict_json.parse(codecs.TEXT.decode(col("raw")))
    config = strict_json.get_members(col("node"), "fw", "interval", "sensors")
    sensors = transform(
        strict_json.get_elements(col("config.sensors")),
        lambda sensor: strict_json.get_members(sensor, "name", "ok"),
    )
    return (
        rows.withColumn("node", node)
        .withColumn("config", config)
        .withColumn("sensors", sensors)
        .select(
            "row_key",
            isnotnull("config").alias("is_object"),
            strict_json.as_string(col("config.fw")).alias("fw"),
            strict_json.as_integer(col("config.interval")).alias("interval_s"),
            array_size("sensors").alias("n_sensors"),
            array_compact(transform("sensors", get_name_if_failed)).alias(
                "failed_sensors"
            ),
        )
    )
