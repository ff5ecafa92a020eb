"""Build and parse row keys, terminal ids and day ids.

A GPS time (column `gpssj`) is a `yyyy-MM-dd HH:mm:ss` string, a row key is `<terminal> HH:mm:ss` and a
day id is `yyyyMMdd`. All are parsed by position without validation, so malformed readings are kept.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    replace,
    startswith,
    substr,
    substring,
    substring_index,
)

# Feed format: the terminal id prefix of the city's own fleet, and field widths in characters.
LOCAL_PREFIX = "3201"
TERMINAL_WIDTH = 10
DATE_WIDTH = 10
CLOCK_WIDTH = 8
TIME_WIDTH = 19
FOLDER_PREFIX_WIDTH = 12


def is_local(terminal_or_key: Column | str) -> Column:
    """Return whether a terminal id or row key belongs to the city's own fleet."""
    return startswith(terminal_or_key, lit(LOCAL_PREFIX))


def extract_time_of_day(gps_time: Column | str) -> Column:
    """Extract the `HH:mm:ss` part of a GPS time."""
    return substring(gps_time, DATE_WIDTH + 2, CLOCK_WIDTH)


def extract_day_id(gps_time: Column | str) -> Column:
    """Extract the day id from a GPS time."""
    return replace(substring(gps_time, 1, DATE_WIDTH), lit("-"))


def extract_folder_day_id(folder_name: Column | str) -> Column:
    """Extract the day id after a raw folder name's fixed-width prefix, or null if nothing follows it."""
    return nullif(substr(folder_name, lit(FOLDER_PREFIX_WIDTH + 1)), lit(""))


def build_row_key(terminal_id: Column | str, gps_time: Column | str) -> Column:
    """Build the row key for a terminal's reading in its daily table."""
    return concat(terminal_id, lit(" "), extract_time_of_day(gps_time))


def has_terminal(row_key: Column | str) -> Column:
    """Return whether a row key is long enough to contain a terminal id."""
    return length(row_key) >= TERMINAL_WIDTH


def extract_terminal(row_key: Column | str) -> Column:
    """Extract the fixed-width terminal id from a row key."""
    return substring(row_key, 1, TERMINAL_WIDTH)


def extract_key_prefix(row_key: Column | str) -> Column:
    """Extract the text before a row key's first space: the terminal id, regardless of width."""
    return substring_index(row_key, " ", 1)
