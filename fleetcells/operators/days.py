"""Reports and data quality checks for raw daily data and day files, and deduplication of readings by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    last,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetcells.functions import keys
from fleetcells.functions.fields import first_field
from fleetcells.operators import parse
from fleetcells.operators.cells import GPS_FAMILY, READING_COLUMNS
from fleetcells.operators.joins import skew_join
from fleetcells.operators.ordered import SLICE_ROWS, with_row_number
from fleetcells.operators.reads import to_wide_rows
from fleetcells.operators.regions import regions_needed

DAY_KEY = ("day_id", "row_key")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def raw_day_report(raw_lines: DataFrame) -> DataFrame:
    """Count each day's raw lines by parse outcome, and the distinct terminals and keys among the valid lines."""
    lines = parse.parse_raw_lines(raw_lines).filter("day_id IS NOT NULL")
    reason = col("reason")
    is_valid = isnull("reason")
    conditions = {
        "n_lines": lit(True),
        "n_malformed": reason.isin(*parse.MALFORMED_RAW_REASONS),
        "n_foreign": reason == parse.FOREIGN_TERMINAL,
        "n_kept": is_valid,
        "n_other_date": is_valid & (keys.extract_day_id("gpssj") != col("day_id")),
    }
    sums = [F.sum(name).alias(name) for name in conditions]
    # Each key belongs to one terminal, so aggregating by key first counts both without shuffling the lines twice.
    return (
        lines.groupBy(
            "day_id",
            *(when(is_valid, col(name)).alias(name) for name in ("zdbh", "row_key")),
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy("day_id", "zdbh")
        .agg(*sums, count("row_key").alias("n_keys"))
        .groupBy("day_id")
        .agg(*sums, count("zdbh").alias("n_terminals"), F.sum("n_keys").alias("n_keys"))
        .select(
            "day_id",
            "n_lines",
            "n_malformed",
            "n_foreign",
            "n_kept",
            "n_terminals",
            "n_keys",
            "n_other_date",
        )
    )


def _parse_valid_readings(raw_lines: DataFrame) -> DataFrame:
    lines = parse.parse_raw_lines(raw_lines).filter(
        f"reason IS NULL OR reason = '{parse.FOREIGN_TERMINAL}'"
    )
    return lines.select(*DAY_KEY, *parse.READING, "line_id")


def _group_readings(readings: DataFrame, *by: Column | str) -> DataFrame:
    sorted_readings = sort_array(collect_list(struct(*parse.READING)))
    return readings.groupBy(*by).agg(
        count("*").alias("n_readings"), sorted_readings.alias("readings")
    )


def readings_per_key(raw_lines: DataFrame) -> DataFrame:
    """Collect raw readings, including those of foreign terminals, into a time-ordered array per day and row key.

    Each key's array must fit in a single row; `paginate_readings` has no such limit.
    """
    return _group_readings(_parse_valid_readings(raw_lines), *DAY_KEY)


def paginate_readings(raw_lines: DataFrame, page_size: int) -> DataFrame:
    """Like `readings_per_key`, but split each array into pages with a 1-based `page_no`."""
    numbered = with_row_number(
        _parse_valid_readings(raw_lines), DAY_KEY, [*parse.READING, "line_id"]
    )
    return _group_readings(
        numbered, *DAY_KEY, expr(f"(pos - 1) div {page_size} + 1 AS page_no")
    )


def find_late_lines(raw_lines: DataFrame) -> DataFrame:
    """Return valid raw lines stored in another day's directory, as `line_text` with the event date as `day_id`."""
    lines = parse.filter_valid(parse.parse_raw_lines(raw_lines))
    event_day = keys.extract_day_id("gpssj")
    return lines.filter(event_day != col("day_id")).select(
        event_day.alias("day_id"), parse.day_line_text().alias("line_text")
    )


def extract_line_keys(day_lines: DataFrame) -> DataFrame:
    """Extract the `row_key` of every line, including malformed ones, with its day as `table_name`."""
    return day_lines.select(
        col("day_id").alias("table_name"), first_field("line_text").alias("row_key")
    )


def last_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by day and row key, keeping the highest `line_id`, as a table load does."""
    latest = readings.groupBy(*DAY_KEY).agg(
        max_by(struct(*parse.READING), "line_id").alias("last")
    )
    return latest.select(*DAY_KEY, "last.*")


def to_positional_rows(parsed: DataFrame) -> DataFrame:
    """Convert the valid lines from `parse_keyed_values` into day table rows. Later lines take precedence."""
    return parse.filter_valid(parsed).selectExpr(
        "day_id AS table_name", "row_key", "values", "line_id AS entry_no"
    )


def find_key_conflicts(day_lines: DataFrame) -> DataFrame:
    """Find valid lines overwritten by a later line with the same day and key, and classify each conflict."""
    readings = parse.filter_valid(parse.parse_day_lines(day_lines))
    latest = max_by(struct("line_id", *parse.READING), "line_id").alias("winner")
    duplicate_keys = (
        readings.groupBy(*DAY_KEY)
        .agg(latest, count("*").alias("n_lines"))
        .filter("n_lines > 1")
    )
    return (
        skew_join(readings, duplicate_keys, DAY_KEY)
        .filter("line_id != winner.line_id")
        .selectExpr(
            "line_id",
            *DAY_KEY,
            "winner.line_id AS winner_line_id",
            """CASE WHEN gpssj != winner.gpssj THEN 'other_time'
                    WHEN jd != winner.jd OR wd != winner.wd THEN 'other_position'
                    ELSE 'copy' END AS conflict""",
        )
    )


def check_files(day_lines: DataFrame) -> DataFrame:
    """Count each day file's lines that are malformed, out of order, foreign or inconsistent with their row key.

    Sort order is checked within slices of line ids and then across slice boundaries, so no single
    task processes a whole file.
    """
    is_valid = isnull("reason")
    key_width = keys.TERMINAL_WIDTH + 1 + keys.CLOCK_WIDTH
    key_matches = (length("row_key") == key_width) & (
        col("row_key") == keys.build_row_key(keys.extract_terminal("row_key"), "gpssj")
    )
    lines = parse.parse_day_lines(day_lines).select(
        "day_id",
        "file_name",
        "line_id",
        expr(f"line_id div {SLICE_ROWS} AS slice"),
        when(is_valid, struct("row_key", "gpssj")).alias("sort_key"),
        (is_valid & ~key_matches).alias("key_mismatch"),
        (is_valid & ~keys.is_local("row_key")).alias("is_foreign"),
    )
    slice_window = Window.partitionBy("day_id", "file_name", "slice").orderBy("line_id")
    file_window = Window.partitionBy("day_id", "file_name").orderBy("slice")
    preceding = (Window.unboundedPreceding, -1)
    slices = (
        lines.withColumn(
            "previous",
            last("sort_key", ignorenulls=True).over(
                slice_window.rowsBetween(*preceding)
            ),
        )
        .groupBy("day_id", "file_name", "slice")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(sort_key IS NULL) AS n_malformed"),
            expr("count_if(sort_key < previous) AS n_out_of_order"),
            expr("count_if(key_mismatch) AS n_key_mismatch"),
            expr("count_if(is_foreign) AS n_foreign"),
            expr("min(sort_key.row_key) AS first_key"),
            expr("max(sort_key.row_key) AS last_key"),
            expr("min_by(sort_key, nvl2(sort_key, line_id, NULL)) AS opening"),
            expr("max_by(sort_key, nvl2(sort_key, line_id, NULL)) AS closing"),
        )
    )
    return (
        slices.withColumn(
            "previous",
            last("closing", ignorenulls=True).over(file_window.rowsBetween(*preceding)),
        )
        .groupBy("day_id", "file_name")
        .agg(
            expr("sum(n_lines) AS n_lines"),
            expr("sum(n_malformed) AS n_malformed"),
            expr(
                "sum(n_out_of_order) + count_if(opening < previous) AS n_out_of_order"
            ),
            expr("sum(n_key_mismatch) AS n_key_mismatch"),
            expr("sum(n_foreign) AS n_foreign"),
            expr("min(first_key) AS first_key"),
            expr("max(last_key) AS last_key"),
        )
    )


def check_tables(day_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report whether each day's table is ready to load, with its current and required region counts."""
    sizes = (
        extract_line_keys(day_lines)
        .groupBy("table_name")
        .agg(count("*").alias("n_lines"), count_distinct("row_key").alias("n_keys"))
    )
    tables = catalog.selectExpr(
        "table_name",
        f"array_contains(families, '{GPS_FAMILY}') IS TRUE AS has_family",
        "size(array_distinct(array_compact(split_keys))) + 1 AS regions_now",
    )
    status = """CASE WHEN has_family IS NULL THEN 'no_table' WHEN NOT has_family THEN 'family_missing'
                     WHEN n_lines = 0 THEN 'no_lines' ELSE 'ready' END AS status"""
    return (
        sizes.join(tables, "table_name", "full")
        .fillna(0, ["n_lines", "n_keys"])
        .withColumn("regions_needed", regions_needed(col("n_lines")))
        .selectExpr(
            "table_name AS day_id",
            status,
            "n_lines",
            "n_keys",
            "regions_needed",
            "regions_now",
        )
    )


def estimate_cardinality(day_lines: DataFrame) -> DataFrame:
    """Estimate distinct keys and terminals per day, and overall by merging the daily HLL sketches."""
    # Hash the values first: sketches ignore the empty string, which is a valid key here.
    hashes = {
        "keys": xxhash64("row_key"),
        "terminals": xxhash64(keys.extract_terminal("row_key")),
    }
    daily_sketches = (
        extract_line_keys(day_lines)
        .groupBy("table_name")
        .agg(
            count("*").alias("n_lines"),
            *(
                hll_sketch_agg(value, SKETCH_PRECISION).alias(name)
                for name, value in hashes.items()
            ),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", "stack(2, 'day', table_name, 'all', '') AS (scope, day_id)"
        )
        .groupBy("scope", "day_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"est_{name}")
                for name in hashes
            ),
        )
    )


def build_export_rows(cells: DataFrame) -> DataFrame:
    """Pivot stored cells into readings, setting `reason` on rows that would not round-trip through a text line."""
    reason = (
        when(isnull(concat(*parse.READING)), "missing_column")
        .when(col("row_key") == "", parse.EMPTY_KEY)
        .when(col("wd") == "", "empty_last_field")
        .when(concat("row_key", *parse.READING).rlike(r"[,\r\n]"), "holds_separator")
    )
    rows = to_wide_rows(cells, READING_COLUMNS, keep_empty_rows=True)
    return rows.withColumnRenamed("table_name", "day_id").withColumn("reason", reason)


def build_archive_rows(cells: DataFrame) -> DataFrame:
    """Deduplicate complete readings by `archive_key` (terminal and full timestamp), preferring the latest table."""
    rows = to_wide_rows(
        cells.filter(keys.has_terminal("row_key")), READING_COLUMNS
    ).dropna()
    rekeyed = rows.withColumn(
        "archive_key", concat_ws(" ", keys.extract_terminal("row_key"), "gpssj")
    )
    source = expr("max(struct(table_name AS source_table, row_key, jd, wd)) AS source")
    merged = rekeyed.groupBy("archive_key").agg(source, count("*").alias("n_sources"))
    return merged.select(
        "archive_key", "source.source_table", "source.jd", "source.wd", "n_sources"
    )
