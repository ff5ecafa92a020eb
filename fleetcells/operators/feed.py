"""Data quality metrics for the collector's feed. `readings` has the schema of the `gps_readings` table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    regexp_extract,
    struct,
)

from fleetcells.functions import codecs, keys
from fleetcells.functions.geo import is_valid_position
from fleetcells.functions.times import (
    HOUR,
    SECOND,
    to_day_id,
    floor_micros,
    from_micros,
    to_micros,
)
from fleetcells.operators.cells import (
    CELL_FIELDS,
    GPS_FAMILY,
    ROW_ID_FIELDS,
    from_columns,
)
from fleetcells.operators.joins import skew_join
from fleetcells.runtime import materialize, get_shuffle_partitions

LATE_AFTER_S = 300
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Approximate bounds on readings encoded per task: enough to avoid small files, and at most a million cells.
MIN_TASK_READINGS = 4096
MAX_TASK_READINGS = 131_072


def terminal_quality(readings: DataFrame) -> DataFrame:
    """Count duplicates, missing and incorrect timestamps, late arrivals and invalid positions per terminal."""
    checks = {
        "n_clock_ahead": expr("gps_time > received_at"),
        "n_late": expr(f"received_at - gps_time > INTERVAL {LATE_AFTER_S} SECONDS"),
        "n_bad_position": ~is_valid_position(col("jd"), col("wd")),
    }
    deduplicated = (
        readings.filter("zdbh IS NOT NULL")
        .groupBy(
            "reading_id",
            "zdbh",
            "gps_time",
            *(check.alias(name) for name, check in checks.items()),
        )
        .agg(count("*").alias("n_rows"))
    )
    return deduplicated.groupBy("zdbh").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("count(*) AS n_readings"),
        expr("count_if(gps_time IS NULL) AS n_no_time"),
        expr("count(gps_time) - count(DISTINCT gps_time) AS n_same_time"),
        *(count_if(name).alias(name) for name in checks),
    )


def find_hot_terminals(readings: DataFrame, min_share: float) -> DataFrame:
    """Return the terminals that sent at least `min_share` of a day's rows, including duplicates.

    Each task pre-aggregates its rows to a count per terminal, so exact counts cost no more than a sketch.
    """
    rows = readings.filter("zdbh IS NOT NULL").selectExpr(
        "date(received_at) AS received_date", "zdbh"
    )
    terminal_counts = materialize(
        rows.groupBy("received_date", "zdbh").agg(count("*").alias("est_rows"))
    )
    daily_totals = terminal_counts.groupBy("received_date").agg(
        F.sum("est_rows").alias("n_day_rows")
    )
    return skew_join(terminal_counts, daily_totals, ["received_date"]).filter(
        col("est_rows") >= col("n_day_rows") * min_share
    )


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute quantiles and the maximum of the delay from GPS time to arrival, in seconds, per arrival hour."""
    received_us = to_micros(col("received_at"))
    delays = readings.filter("gps_time IS NOT NULL").select(
        "reading_id",
        floor_micros(received_us, HOUR).alias("hour_us"),
        ((received_us - to_micros(col("gps_time"))) / SECOND).alias("delay_s"),
    )
    hourly_stats = (
        delays.distinct()
        .groupBy("hour_us")
        .agg(
            count("*").alias("n_readings"),
            expr(
                f"percentile_approx(delay_s, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
            ),
            F.max("delay_s").alias("max_s"),
        )
    )
    return hourly_stats.withColumn(
        "hour_start", from_micros(col("hour_us"))
    ).selectExpr(
        "hour_start",
        "n_readings",
        "q[0] AS p50_s",
        "q[1] AS p90_s",
        "q[2] AS p99_s",
        "max_s",
    )


def _estimate_encoding_tasks(readings: DataFrame) -> int:
    """Estimate the task count for encoding `readings`. Spark's sizing ignores the fan-out to eight cells each."""
    n_readings = readings.count()
    n_preferred_tasks = min(
        get_shuffle_partitions(readings.sparkSession), n_readings // MIN_TASK_READINGS
    )
    return max(1, n_preferred_tasks, math.ceil(n_readings / MAX_TASK_READINGS))


def encode_typed_cells(readings: DataFrame) -> DataFrame:
    """Encode each reading with a terminal and time as binary cells of its day's table, at version `reading_id`.

    Each task gets a key range of bounded size, which limits the cells it sorts and the days it writes files for.
    The versions of a hot row key can span tasks.
    """
    gps_time = col("gps_time")
    reading_id = col("reading_id")
    hour = F.hour(gps_time)
    values = {
        "ID": codecs.LONG.encode(reading_id),
        "SECOND": codecs.INT.encode(
            expr("hour(gps_time) * 3600 + minute(gps_time) * 60 + second(gps_time)")
        ),
        "HOUR": codecs.SHORT.encode(hour),
        "JD": codecs.DOUBLE.encode(col("jd")),
        "WD": codecs.FLOAT.encode(col("wd")),
        "LOCAL": codecs.BOOLEAN.encode(keys.is_local("zdbh")),
        "ZDBH": codecs.TEXT.encode(col("zdbh")),
        "DOC": codecs.JSON.encode(struct(reading_id.alias("id"), hour.alias("hour"))),
    }
    deduplicated = (
        readings.dropna(subset=["zdbh", "gps_time"])
        .selectExpr(
            "reading_id",
            "zdbh",
            "gps_time",
            "nanvl(jd, NULL) AS jd",
            "nanvl(wd, NULL) AS wd",
        )
        .dropDuplicates(["reading_id"])
    )
    row_key = concat_ws(
        " ", "zdbh", regexp_extract(gps_time.cast("string"), " ([0-9:]{8})", 1)
    )
    keyed = deduplicated.withColumns(
        {"table_name": to_day_id(gps_time), "row_key": row_key}
    )
    rows = keyed.repartitionByRange(
        _estimate_encoding_tasks(readings), *ROW_ID_FIELDS, "reading_id"
    ).sortWithinPartitions(*ROW_ID_FIELDS)
    return (
        from_columns(rows, GPS_FAMILY, values)
        .withColumn("cell_version", reading_id)
        .select(*CELL_FIELDS)
    )
