"""Streaming ingestion of raw files into the day tables and search index, with no limit on lateness."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetcells.functions.keys import extract_day_id, extract_terminal
from fleetcells.operators import parse
from fleetcells.operators.cells import (
    CELL_FIELDS,
    GPS_FAMILY,
    READING_COLUMNS,
    ROW_ID_FIELDS,
    from_columns,
)
from fleetcells.operators.directory import with_line
from fleetcells.operators.documents import DOCUMENT_ID_FIELDS
from fleetcells.operators.joins import prefilter_by_keys
from fleetcells.operators.reads import to_wide_rows
from fleetcells.plans.delivery import stage_lines
from fleetcells.runtime import materialize_with_metrics, run_concurrently
from fleetcells.sources.dataset import KeyedDataset
from fleetcells.sources.manifest import Edit
from fleetcells.sources.store import Store, now_ms
from fleetcells.sources.warehouse import Warehouse
from fleetcells.streaming.batches import Pace, start_stream

_COLUMNS = READING_COLUMNS | {"n_lines": (GPS_FAMILY, "N_LINES")}
# Qualifier prefix linking a row to its index documents: one column per date put to the row, holding the document's day.
_FILED_UNDER_PREFIX = "FILED_UNDER_"


def _get_stored_readings(cells: DataFrame) -> DataFrame:
    """Return stored readings with their latest version. `n_lines` defaults to 1 for batch-loaded rows."""
    return to_wide_rows(cells, _COLUMNS, versions=True).select(
        *ROW_ID_FIELDS,
        *parse.READING,
        expr("coalesce(try_cast(n_lines AS bigint), 1) AS n_lines"),
        greatest(*(f"{name}_version" for name in _COLUMNS)).alias("version"),
    )


def _get_max_reading_per_key(df: DataFrame) -> DataFrame:
    max_reading = F.max(struct(*parse.READING)).alias("best")
    agg_df = df.groupBy(*ROW_ID_FIELDS).agg(
        max_reading, expr("sum(n_lines) AS n_lines"), expr("max(version) AS version")
    )
    return agg_df.select(*ROW_ID_FIELDS, "best.*", "n_lines", "version")


def _upsert(store: Store, readings: DataFrame) -> list[Edit]:
    incoming_df = readings.selectExpr(
        "*", "day_id AS table_name", "1L AS n_lines", f"{now_ms()}L AS version"
    )
    df, stats = materialize_with_metrics(
        _get_max_reading_per_key(incoming_df), days=collect_set("table_name")
    )
    if stored_days := store.stored.parts() & set(stats["days"]):
        stored_df = _get_stored_readings(
            prefilter_by_keys(
                store.unmerged(stored_days), ROW_ID_FIELDS, df.select(*ROW_ID_FIELDS)
            )
        )
        df = _get_max_reading_per_key(
            df.union(stored_df.join(df, list(ROW_ID_FIELDS), "left_semi"))
        )
    values = {
        qualifier: col(name).cast("string") for name, (_, qualifier) in _COLUMNS.items()
    }
    cells = (
        from_columns(df, GPS_FAMILY, values)
        .withColumn("cell_version", col("version"))
        .select(*CELL_FIELDS)
    )
    links = incoming_df.select(
        *ROW_ID_FIELDS, extract_day_id("gpssj").alias("date"), "version"
    ).distinct()
    links = links.selectExpr(
        *ROW_ID_FIELDS,
        f"'{GPS_FAMILY}'",
        f"'{_FILED_UNDER_PREFIX}' || date",
        "version",
        "date",
    )
    return run_concurrently(
        store.spark,
        lambda: store.create_missing(stats["days"], GPS_FAMILY),
        lambda: store.put(cells.union(links), unique=True),
    )


def _build_documents(readings: DataFrame, bus_info: DataFrame) -> DataFrame:
    latest_df = readings.groupBy(
        extract_day_id("gpssj").alias("day_id"), "row_key"
    ).agg(F.max("gpssj").alias("gpssj"))
    return with_line(
        latest_df.withColumn("zdbh", extract_terminal("row_key")), bus_info
    )


def _prepare_raw_batch(warehouse: Warehouse, raw_lines: DataFrame) -> list[Edit]:
    # Streamed text has no line IDs. Generate them so that the quarantine does not deduplicate identical lines.
    numbered_df = raw_lines.withColumn(
        "line_id", coalesce("line_id", monotonically_increasing_id())
    )
    invalid_tables = [
        name
        for name, table in warehouse.store.tables().items()
        if GPS_FAMILY not in table.families
    ]
    reason = coalesce(
        "reason", when(col("day_id").isin(*invalid_tables), parse.FAMILY_MISSING)
    )
    with stage_lines(
        parse.parse_raw_lines(numbered_df).withColumn("reason", reason)
    ) as parsed:
        readings = parse.filter_valid(parsed.rows)
        rejected_df = parsed.rows.filter(
            col("reason").isin(*parse.MALFORMED_RAW_REASONS, parse.FAMILY_MISSING)
        )
        store_edits, *other_edits = run_concurrently(
            warehouse.spark,
            lambda: _upsert(warehouse.store, readings),
            lambda: warehouse.index.upsert(
                _build_documents(readings, warehouse.bus_info.read()), keep_line=True
            ),
            lambda: warehouse.quarantine.add_lines(
                "keep_day_tables", rejected_df, is_streamed=True
            ),
        )
    return [*store_edits, *other_edits]


def keep_day_tables(
    warehouse: Warehouse, raw_lines: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Atomically upsert the local terminals' raw lines into their day tables and the search index.

    Each row stores its maximum (time, position) reading, plus the number of lines received in `N_LINES`.
    Every line, even a superseded one, is indexed under its own date. Missing tables are created.
    Malformed lines and lines for tables without the GPS column family are quarantined and do not block other days.
    """

    def get_compaction_targets(snapshot: Warehouse) -> list[KeyedDataset]:
        return [snapshot.store.stored, snapshot.index.stored, snapshot.quarantine]

    return start_stream(
        warehouse,
        "day_tables",
        raw_lines,
        _prepare_raw_batch,
        get_compaction_targets,
        pace,
    )


def day_rows(warehouse: Warehouse, days: Collection[str] | None = None) -> DataFrame:
    """Return the current readings in the day tables, including `n_lines`."""
    return (
        _get_stored_readings(warehouse.store.unmerged(days))
        .drop("version")
        .withColumnRenamed("table_name", "day_id")
    )


def indexed_rows(warehouse: Warehouse) -> DataFrame:
    """Return each streamed row's current reading, once per index document created from its lines."""
    cells = warehouse.store.unmerged()
    links = cells.filter(
        (col("family") == GPS_FAMILY) & col("qualifier").startswith(_FILED_UNDER_PREFIX)
    )
    links = links.selectExpr(*ROW_ID_FIELDS, "cell_value AS day_id").distinct()
    documents = warehouse.index.documents().drop("gpssj")
    joined_df = links.join(
        to_wide_rows(cells, READING_COLUMNS), list(ROW_ID_FIELDS)
    ).join(documents, list(DOCUMENT_ID_FIELDS))
    return joined_df.select(*ROW_ID_FIELDS, "day_id", *parse.READING, "zdbh", "xlmc")
