"""Build search documents from readings, cells and mutations, then merge and reconcile them.

A document maps a terminal, a line and a time to a stored row. Its id is (`day_id`, `row_key`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from fleetcells.functions import keys
from fleetcells.operators.cells import TIME_COLUMN
from fleetcells.operators.directory import UNKNOWN_LINE, with_line
from fleetcells.operators.joins import skew_join
from fleetcells.operators.parse import SHORT_KEY, SHORT_TIME
from fleetcells.operators.reads import to_wide_rows

DOCUMENT_ID_FIELDS = ("day_id", "row_key")
DOCUMENT_FIELDS = (*DOCUMENT_ID_FIELDS, "zdbh", "gpssj", "xlmc")


def match_records(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Join each reading to every directory record for its terminal, dropping unmatched readings."""
    return skew_join(
        readings.withColumn("zdbh", keys.extract_terminal("row_key")), records, ["zdbh"]
    )


def from_matches(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Build one document per id matched by `match_records`, taking the maximum `gpssj`, then `xlmc`.

    Both sides are aggregated before the join, so `n_matches` counts the pairs without generating them.
    """
    latest = readings.groupBy(*DOCUMENT_ID_FIELDS).agg(
        expr("max(gpssj) AS gpssj"), expr("count(*) AS n_readings")
    )
    lines = records.groupBy("zdbh").agg(
        expr("max(xlmc) AS xlmc"), expr("count(*) AS n_records")
    )
    return match_records(latest, lines).selectExpr(
        *DOCUMENT_FIELDS, "n_readings * n_records AS n_matches"
    )


def from_lookups(readings: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Build one document per id with the maximum `gpssj`. Terminals that aren't `listed` get `UNKNOWN_LINE`."""
    latest = readings.groupBy(*DOCUMENT_ID_FIELDS).agg(expr("max(gpssj) AS gpssj"))
    enriched = with_line(
        latest.withColumn("zdbh", keys.extract_key_prefix("row_key")), bus_info
    )
    return enriched.selectExpr(*DOCUMENT_FIELDS, "xlmc IS NOT NULL AS listed").fillna(
        {"xlmc": UNKNOWN_LINE}
    )


def from_cells(cells: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Build the expected document for each stored row, using its table name as `day_id`."""
    rows = to_wide_rows(cells.filter(keys.has_terminal("row_key")), TIME_COLUMN)
    keyed = rows.withColumnRenamed("table_name", "day_id").withColumn(
        "zdbh", keys.extract_terminal("row_key")
    )
    return with_line(keyed, bus_info).select(*DOCUMENT_FIELDS)


def unindexable_reason(gpssj: Column) -> Column:
    """Return the reason a put of `gpssj` to the row's `row_key` can't be indexed, or null if it can."""
    too_short = zeroifnull(length(gpssj)) < keys.DATE_WIDTH
    return when(~keys.has_terminal("row_key"), SHORT_KEY).when(too_short, SHORT_TIME)


def from_put_lines(readings: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Build documents from indexable `readings`, keeping the last put by `line_id` per GPS date and row key."""
    dated = readings.withColumn("day_id", keys.extract_day_id("gpssj"))
    latest = dated.groupBy(*DOCUMENT_ID_FIELDS).agg(
        expr("max_by(gpssj, line_id) AS gpssj")
    )
    return with_line(
        latest.withColumn("zdbh", keys.extract_terminal("row_key")), bus_info
    ).select(*DOCUMENT_FIELDS)


def _last_time_entry() -> Column:
    """Return a mutation's last GPS time entry in any column family, or null if it has none."""
    _, qualifier = TIME_COLUMN["gpssj"]
    return try_element_at(
        F.filter("entries", lambda entry: entry.qualifier == qualifier), lit(-1)
    )


def find_unindexable_puts(mutations: DataFrame) -> DataFrame:
    """Return the puts that contain a GPS time but can't be indexed, with the `reason`."""
    entry = _last_time_entry()
    puts_with_time = mutations.filter("op = 'put'").filter(isnotnull(entry))
    return puts_with_time.withColumn(
        "reason", unindexable_reason(entry.cell_value)
    ).filter("reason IS NOT NULL")


def build_index_actions(mutations: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Map each mutation to an index action with `seq`, `index_op` and the document columns.

    A put with a usable time is an 'upsert' for that time's date. A delete of any scope is a
    'delete' for its table's day. Everything else is a 'skip'.
    """
    with_time = mutations.select(
        "*", explode(array(_last_time_entry().cell_value)).alias("time")
    )
    is_upsert = (col("op") == "put") & isnull(unindexable_reason(col("time")))
    is_delete = col("op") == "delete"
    actions = with_time.select(
        "seq",
        when(is_upsert, "upsert")
        .when(is_delete, "delete")
        .otherwise("skip")
        .alias("index_op"),
        when(is_upsert, keys.extract_day_id("time"))
        .when(is_delete, col("table_name"))
        .alias("day_id"),
        "row_key",
        when(is_upsert, keys.extract_terminal("row_key")).alias("zdbh"),
        when(is_upsert, col("time")).alias("gpssj"),
    )
    return with_line(actions, bus_info)


def to_change_records(
    documents: DataFrame, version: Column, *, deleted: Column, keep_line: bool
) -> DataFrame:
    """Convert documents to change records for `merge_changes`.

    The line is versioned separately because, with `keep_line`, a change without a line preserves the
    previous one. A delete also clears the line, so a later put doesn't inherit it.
    """
    line_version = when(deleted | isnotnull("xlmc"), version) if keep_line else version
    return documents.select(
        *DOCUMENT_ID_FIELDS,
        *(when(~deleted, col(name)).alias(name) for name in ("zdbh", "gpssj", "xlmc")),
        deleted.alias("deleted"),
        version.alias("stamp"),
        line_version.alias("line_stamp"),
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """Merge changes into one record per document. Tombstones are kept so that late puts can't undo a delete."""
    latest = changes.groupBy(*DOCUMENT_ID_FIELDS).agg(
        expr("max(struct(stamp, deleted, zdbh, gpssj)) AS doc"),
        expr("max(struct(line_stamp, xlmc)) AS line"),
    )
    return latest.select(
        *DOCUMENT_ID_FIELDS,
        "doc.zdbh",
        "doc.gpssj",
        "line.xlmc",
        "doc.deleted",
        "doc.stamp",
        "line.line_stamp",
    )


def find_mismatches(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ids where two document sets differ, with the `problem` and each side's time and line."""
    sides = [
        documents.selectExpr(
            *DOCUMENT_ID_FIELDS, f"gpssj AS {side}_gpssj", f"xlmc AS {side}_xlmc"
        )
        for side, documents in (("expected", expected), ("found", actual))
    ]
    return (
        sides[0]
        .join(sides[1], list(DOCUMENT_ID_FIELDS), "full")
        .selectExpr(
            *DOCUMENT_ID_FIELDS,
            """CASE WHEN found_gpssj IS NULL THEN 'missing'
                    WHEN expected_gpssj IS NULL THEN 'orphan'
                    WHEN expected_gpssj != found_gpssj THEN 'stale_time'
                    WHEN expected_xlmc IS DISTINCT FROM found_xlmc THEN 'stale_line' END AS problem""",
            "expected_gpssj",
            "found_gpssj",
            "expected_xlmc",
            "found_xlmc",
        )
        .filter("problem IS NOT NULL")
    )


def hourly_activity(documents: DataFrame) -> DataFrame:
    """Count documents and terminals per day, line and hour, excluding documents without a valid hour."""
    with_hour = documents.withColumn(
        "hour", substring(keys.extract_time_of_day("gpssj"), 1, 2)
    )
    valid = with_hour.filter(col("hour").rlike(r"\A(?:[01][0-9]|2[0-3])\z")).fillna(
        {"xlmc": UNKNOWN_LINE}
    )
    per_terminal = valid.groupBy("zdbh", "day_id", "xlmc", "hour").agg(
        expr("count(*) AS n_docs"),
        expr("min(gpssj) AS first_gpssj"),
        expr("max(gpssj) AS last_gpssj"),
    )
    return per_terminal.groupBy("day_id", "xlmc", expr("int(hour) AS hour_of_day")).agg(
        expr("sum(n_docs) AS n_docs"),
        expr("count(*) AS n_terminals"),
        expr("min(first_gpssj) AS first_gpssj"),
        expr("max(last_gpssj) AS last_gpssj"),
    )
