"""Arithmetic on local timestamps without a time zone (`TIMESTAMP_NTZ`).

`date_trunc` and `unix_micros` convert through the session time zone, which shifts timestamps that fall
in a daylight-saving gap. These functions return the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, replace

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00 local time."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(18,6)") * SECOND).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds to a timestamp; the inverse of `to_micros`."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def floor_micros(micros: Column, interval_micros: int) -> Column:
    """Round `micros` down to a multiple of `interval_micros`, such as the start of the minute or hour."""
    return micros - pmod(micros, lit(interval_micros))


def to_day_id(timestamp: Column) -> Column:
    """Format a timestamp's date as `yyyyMMdd`."""
    return replace(timestamp.cast("date").cast("string"), lit("-"))
