"""Operators for the terminal directory (`bus_info`) and the line directory (`bus_line`).

The directories grow with the fleet, so nothing here forces a broadcast. Spark broadcasts them while
they are small enough; otherwise they are shuffled, and hot terminals are split across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    struct,
)

from fleetcells.operators.joins import skew_join

# Directory file names and their fields. The first field is the id.
TERMINAL_FILE = "businfo.csv"
TERMINAL_FIELDS = ("bus_id", "xlmc", "zdbh")
LINE_FILE = "busline.csv"
LINE_FIELDS = ("route_id", "xlmc", "sxxl", "xxxl")

# Placeholder line for terminals missing from the directory.
UNKNOWN_LINE = "NotFound"


def get_line_per_terminal(bus_info: DataFrame) -> DataFrame:
    """Return one row per `zdbh`, with the `xlmc` of its lowest-id record and `n_records`."""
    return bus_info.groupBy("zdbh").agg(
        expr("min_by(xlmc, bus_id) AS xlmc"), expr("count(*) AS n_records")
    )


def with_line(
    df: DataFrame, bus_info: DataFrame, default_line: str | None = None
) -> DataFrame:
    """Look up `xlmc` by `zdbh`, falling back to `default_line`. Rows are neither dropped nor duplicated."""
    joined = skew_join(df, get_line_per_terminal(bus_info), ["zdbh"], "left")
    return joined.select(*df.columns, coalesce("xlmc", lit(default_line)).alias("xlmc"))


def upsert_records(
    directory: DataFrame, updates: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Upsert the latest record for each id and return the directory with each row's `outcome`."""
    id_col, *value_cols = fields
    latest = updates.groupBy(id_col).agg(
        max_by(struct(*value_cols), "line_id").alias("new")
    )
    joined = directory.select(id_col, struct(*value_cols).alias("old")).join(
        latest, id_col, "full"
    )
    return joined.selectExpr(
        id_col,
        *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in value_cols),
        "CASE WHEN old IS NULL THEN 'inserted' WHEN old != new THEN 'updated' ELSE 'unchanged' END AS outcome",
    )


def find_changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the terminals whose line was added or changed in the `new` directory, with `new_xlmc`."""
    old_lines = get_line_per_terminal(old).select("zdbh", "xlmc")
    new_lines = get_line_per_terminal(new).select("zdbh", "xlmc")
    return new_lines.join(old_lines, ["zdbh", "xlmc"], "left_anti").withColumnRenamed(
        "xlmc", "new_xlmc"
    )


def look_up_lines(
    requests: DataFrame, bus_info: DataFrame, bus_line: DataFrame
) -> DataFrame:
    """Look up the terminal's record count, line and routes for each request that specifies a terminal."""
    routes = bus_line.groupBy("xlmc").agg(
        expr("min_by(struct(sxxl, xxxl), route_id) AS routes")
    )
    valid_requests = requests.select("request_id", "zdbh").filter("zdbh IS NOT NULL")
    with_lines = skew_join(
        valid_requests, get_line_per_terminal(bus_info), ["zdbh"], "left"
    )
    return skew_join(with_lines, routes, ["xlmc"], "left").selectExpr(
        "request_id", "zdbh", "coalesce(n_records, 0) AS n_hits", "xlmc", "routes.*"
    )


def audit(bus_info: DataFrame, bus_line: DataFrame, readings: DataFrame) -> DataFrame:
    """Report gaps and inconsistencies between the directories and the feed as `issue`, `subject` and a count `n`."""
    reading_counts = (
        readings.filter("zdbh IS NOT NULL")
        .groupBy("zdbh")
        .agg(count_distinct("reading_id").alias("n_readings"))
    )
    directory_counts = bus_info.groupBy("zdbh").agg(
        count("*").alias("n_buses"), count_distinct("xlmc").alias("n_lines")
    )
    terminal_issues = directory_counts.join(reading_counts, "zdbh", "full").selectExpr(
        "zdbh AS subject",
        """stack(3,
            'terminal_on_several_lines', if(n_lines > 1, n_lines, NULL),
            'terminal_unlisted', if(n_buses IS NULL, n_readings, NULL),
            'terminal_silent', if(n_readings IS NULL, n_buses, NULL)) AS (issue, n)""",
    )
    bus_counts = bus_info.groupBy("xlmc").agg(count("*").alias("n_buses"))
    route_counts = bus_line.groupBy("xlmc").agg(count("*").alias("n_routes"))
    line_issues = bus_counts.join(route_counts, "xlmc", "full").selectExpr(
        "xlmc AS subject",
        """stack(2,
            'line_without_route', if(n_routes IS NULL, n_buses, NULL),
            'line_without_terminal', if(n_buses IS NULL, n_routes, NULL)) AS (issue, n)""",
    )
    return (
        terminal_issues.union(line_issues)
        .filter("n IS NOT NULL")
        .select("issue", "subject", "n")
    )


def explode_route_stops(bus_line: DataFrame) -> DataFrame:
    """Return one row per route stop: `route_id`, `xlmc`, `direction`, zero-based `stop_no` and `stop_name`."""
    routes = bus_line.selectExpr(
        "route_id", "xlmc", "stack(2, 'up', sxxl, 'down', xxxl) AS (direction, stops)"
    )
    stop_names = "array_remove(transform(split(stops, ','), name -> trim(name)), '')"
    return routes.selectExpr(
        "route_id",
        "xlmc",
        "direction",
        f"posexplode({stop_names}) AS (stop_no, stop_name)",
    )
