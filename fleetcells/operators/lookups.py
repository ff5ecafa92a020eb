"""Batch lookups. `requests` has the schema of the `search_requests` table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring

from fleetcells.functions import keys
from fleetcells.operators.cells import GPS_FAMILY, POSITION_COLUMNS, READING_COLUMNS
from fleetcells.operators.documents import DOCUMENT_ID_FIELDS
from fleetcells.operators.joins import prefilter_by_keys, skew_join
from fleetcells.operators.ranges import as_of_join, range_join
from fleetcells.operators.reads import to_wide_rows
from fleetcells.runtime import materialize

END_OF_DAY = "24:00:00"


def _filter_to_requested_terminals(cells: DataFrame, requests: DataFrame) -> DataFrame:
    requested_keys = requests.select(
        "day_id", keys.extract_key_prefix("zdbh").alias("stem")
    )
    return prefilter_by_keys(
        cells, ["table_name", keys.extract_key_prefix("row_key")], requested_keys
    )


def scan_tracks(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stored readings for each request's terminal and time range, numbered in row key order."""
    valid_requests = requests.filter("day_id IS NOT NULL AND zdbh IS NOT NULL")
    ranges = valid_requests.selectExpr(
        "request_id",
        "day_id AS table_name",
        "concat(zdbh, ' ', coalesce(from_clock, '')) AS start",
        f"concat(zdbh, ' ', coalesce(to_clock, '{END_OF_DAY}')) AS stop",
    )
    readings = _filter_to_requested_terminals(
        cells.filter(col("family") == GPS_FAMILY), valid_requests
    )
    rows = to_wide_rows(readings, READING_COLUMNS, keep_empty_rows=True)
    return range_join(rows, ranges, ["table_name"], "row_key").drop("table_name")


def positions_as_of(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested terminal's last known position on the requested day, at or before `from_clock`."""
    valid_requests = requests.dropna(subset=["day_id", "zdbh", "from_clock"])
    suffix_length = keys.CLOCK_WIDTH + 1
    positions = (
        to_wide_rows(
            _filter_to_requested_terminals(cells, valid_requests), POSITION_COLUMNS
        )
        .filter(
            f"jd IS NOT NULL AND wd IS NOT NULL AND length(row_key) >= {suffix_length}"
        )
        .filter(f"substring(row_key, -{suffix_length}, 1) = ' '")
        .selectExpr(
            "table_name AS day_id",
            f"left(row_key, length(row_key) - {suffix_length}) AS zdbh",
            f"right(row_key, {keys.CLOCK_WIDTH}) AS clock",
            "row_key",
            "jd",
            "wd",
        )
    )
    probes = valid_requests.selectExpr(
        "request_id", "day_id", "zdbh", "from_clock AS clock"
    )
    return as_of_join(positions, probes, ["day_id", "zdbh"], "clock")


def search_and_fetch(
    documents: DataFrame, cells: DataFrame, requests: DataFrame
) -> DataFrame:
    """Find the documents matching each request's terminal, bus line and time range, with their stored positions.

    Hits are numbered by `gpssj`, then `row_key`. For documents with the same date this matches
    time-of-day order, so each request expands to one time range per date on which its search term occurs.
    """
    term = expr("to_json(array(by_zdbh, by_xlmc)) AS term")
    valid_requests = requests.filter(
        "day_id IS NOT NULL AND coalesce(zdbh, xlmc) IS NOT NULL"
    )
    valid_requests = valid_requests.withColumnsRenamed(
        {
            "zdbh": "by_zdbh",
            "xlmc": "by_xlmc",
            "from_clock": "start",
            "to_clock": "stop",
        }
    )
    term_variants = "stack(3, zdbh, NULL, NULL, xlmc, nvl2(xlmc, zdbh, NULL), xlmc) AS (by_zdbh, by_xlmc)"
    search_cols = ["day_id", "by_zdbh", "by_xlmc"]
    candidates = prefilter_by_keys(
        documents.selectExpr("*", term_variants),
        search_cols,
        valid_requests.select(*search_cols).distinct(),
    )
    date = substring("gpssj", 1, keys.DATE_WIDTH + 1).alias("date")
    time_of_day = keys.extract_time_of_day("gpssj").alias("clock")
    index_entries = materialize(
        candidates.select(*DOCUMENT_ID_FIELDS, "gpssj", "xlmc", term, date, time_of_day)
    )
    valid_requests = valid_requests.select(
        "request_id", "day_id", term, "start", "stop"
    )

    group_cols = ["day_id", "term", "date"]
    ranges = skew_join(
        valid_requests, index_entries.select(*group_cols).distinct(), ["day_id", "term"]
    )
    terminals = index_entries.select(
        "day_id", keys.extract_key_prefix("row_key").alias("zdbh")
    ).distinct()
    positions = to_wide_rows(
        _filter_to_requested_terminals(cells, terminals), POSITION_COLUMNS
    )
    rows = index_entries.join(
        positions.withColumnRenamed("table_name", "day_id"),
        list(DOCUMENT_ID_FIELDS),
        "left",
    )
    hits = range_join(rows, ranges, group_cols, "clock", then_by=["gpssj", "row_key"])
    return hits.select("request_id", "pos", "row_key", "gpssj", "xlmc", "jd", "wd")
