"""Jobs that create day tables and bulk load them.

`version` defaults to the current time. `files_per_region` and `in_pieces` configure the `BulkLoadLayout`,
and a report's `oversized` entry lists the tables for which that layout produced very large files.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from fleetcells.operators import cells, days, parse, regions
from fleetcells.operators.cells import (
    GPS_FAMILY,
    READING_COLUMNS,
    READING_FIELDS,
    ROW_ID_FIELDS,
)
from fleetcells.operators.layout import BulkLoadLayout
from fleetcells.operators.reads import to_wide_rows
from fleetcells.operators.regions import REGION_BYTES, Table, Tables
from fleetcells.plans.delivery import Delivery, delivered
from fleetcells.plans.result import JobResult
from fleetcells.runtime import materialize, run_concurrently
from fleetcells.sources.manifest import Write
from fleetcells.sources.store import Store, now_ms, require_families, snapshot_name
from fleetcells.sources.warehouse import Warehouse


def _count_lines_per_day(lines: DataFrame) -> dict[str, int]:
    return dict(lines.groupBy("day_id").count().collect())


def _presplit_day_tables(
    keys: DataFrame, line_counts: Mapping[str, int], region_bytes: int
) -> dict[str, Table]:
    """Build a table definition for each day in `line_counts`, sized by line count and pre-split on `keys`."""
    region_counts = {
        day: math.ceil(count * regions.BYTES_PER_READING / region_bytes)
        for day, count in line_counts.items()
    }
    return regions.presplit_tables(keys, region_counts, [GPS_FAMILY])


def _load_readings(
    store: Store,
    readings: DataFrame,
    tables: Tables,
    version: int | None,
    layout: BulkLoadLayout,
) -> Write:
    """Bulk load `readings`, which must be unique per key, into their day `tables` as sorted files."""
    rows = readings.withColumnRenamed("day_id", "table_name")
    return store.bulk_load_columns(
        rows, GPS_FAMILY, READING_FIELDS, tables, version, layout
    )


def check_day_tables(
    warehouse: Warehouse, day_lines: DataFrame, *, strict: bool = False
) -> JobResult:
    """Report whether each day's table is ready. With `strict`, raise if a table lacks the GPS column family."""
    if strict:
        require_families(warehouse.store.tables(), GPS_FAMILY)
    statuses = materialize(days.check_tables(day_lines, warehouse.store.catalog.read()))
    return JobResult(
        statuses,
        {"status": dict(sorted(statuses.select("day_id", "status").collect()))},
    )


def create_day_tables(
    warehouse: Warehouse, day_lines: DataFrame, *, region_bytes: int = REGION_BYTES
) -> JobResult:
    """Create a pre-split table for each day that has none, and return the new regions with their sizes.

    The lines are scanned once and counted by key. Days that already have a table only get a total count.
    """
    catalog = warehouse.store.tables()
    new_table_key = when(~col("table_name").isin(*catalog), col("row_key")).alias(
        "row_key"
    )
    key_counts = materialize(
        days.extract_line_keys(day_lines).groupBy("table_name", new_table_key).count()
    )
    line_counts = dict(key_counts.groupBy("table_name").sum("count").collect())
    new_tables = _presplit_day_tables(
        key_counts,
        {day: line_counts[day] for day in sorted(line_counts.keys() - catalog.keys())},
        region_bytes,
    )
    warehouse.publish(warehouse.store.define(new_tables))
    region_sizes = regions.aggregate_by_region(
        key_counts, new_tables, n_keys=F.count("*")
    )
    days_missing_family = sorted(
        day
        for day in line_counts.keys() & catalog.keys()
        if GPS_FAMILY not in catalog[day].families
    )
    return JobResult(
        region_sizes,
        {
            "created": list(new_tables),
            "lacking_family": days_missing_family,
            "n_lines": line_counts,
        },
    )


def bulk_load_days(
    warehouse: Warehouse,
    day_lines: DataFrame,
    *,
    version: int | None = None,
    files_per_region: int = 1,
    in_pieces: bool = False,
    strict: bool = False,
) -> JobResult:
    """Bulk load day files into their existing tables, writing `files_per_region` sorted files per region.

    Lines are deduplicated by key, keeping the last. Days without a compatible table are skipped and
    reported, and malformed lines are quarantined. With `strict`, a missing column family or a malformed
    line raises an error. Returns the cells read back from the new files.
    """
    layout = BulkLoadLayout(files_per_region, in_pieces)
    with delivered(warehouse, day_lines) as delivery:
        tables = delivery.ready
        parsed = delivery.parsed(tables)
        if strict:
            require_families(delivery.tables, GPS_FAMILY)
            parse.raise_on_rejects(parse.filter_rejected(parsed))
        store_write, rejects, line_counts = run_concurrently(
            warehouse.spark,
            lambda: _load_readings(
                warehouse.store,
                days.last_readings(parse.filter_valid(parsed)),
                tables,
                version,
                layout,
            ),
            lambda: warehouse.quarantine.add_lines(
                "bulk_load_days", parse.filter_rejected(parsed)
            ),
            lambda: _count_lines_per_day(parsed),
        )
    warehouse.publish(store_write, rejects)
    report = {
        "loaded": sorted(tables),
        "skipped": delivery.skipped,
        "oversized": layout.oversized(tables, line_counts),
        "n_quarantined": rejects.n_records,
    }
    return JobResult(warehouse.store.loaded(store_write), report)


def create_and_load_days(
    warehouse: Warehouse,
    day_lines: DataFrame,
    *,
    version: int | None = None,
    region_bytes: int = REGION_BYTES,
) -> JobResult:
    """Create and bulk load a pre-split table for each day that has none, with one file per region.

    A table and its cells are published atomically, so no day is ever partially loaded: rerunning an
    interrupted job loads the days that are still missing. Returns the cells read back from the new files.
    """
    with delivered(warehouse, day_lines) as delivery:
        return load_new_days(warehouse, delivery, version, region_bytes)


def load_new_days(
    warehouse: Warehouse, delivery: Delivery, version: int | None, region_bytes: int
) -> JobResult:
    """Create and load missing day tables from lines that were already read. See `create_and_load_days`."""
    store = warehouse.store
    parsed = delivery.parsed(delivery.new_days)
    readings = parse.filter_valid(parsed)
    new_tables = _presplit_day_tables(
        readings.selectExpr("day_id AS table_name", "row_key"),
        _count_lines_per_day(parsed),
        region_bytes,
    )
    store_write, catalog_write, rejects = run_concurrently(
        warehouse.spark,
        lambda: _load_readings(
            store, days.last_readings(readings), new_tables, version, BulkLoadLayout()
        ),
        lambda: store.define(new_tables),
        lambda: warehouse.quarantine.add_lines(
            "create_and_load_days", parse.filter_rejected(parsed)
        ),
    )
    warehouse.publish(catalog_write, store_write, rejects)
    report = {
        "created": delivery.new_days,
        "skipped": sorted(delivery.tables),
        "n_quarantined": rejects.n_records,
    }
    return JobResult(store.loaded(store_write), report)


def reload_delivered_days(
    warehouse: Warehouse,
    day_lines: DataFrame,
    *,
    version: int | None = None,
    files_per_region: int = 1,
    in_pieces: bool = False,
) -> JobResult:
    """Snapshot and overwrite the delivered days' tables, preserving their split keys.

    Returns a diff that labels each row key as 'added', 'removed', 'changed' or 'same'.
    """
    store = warehouse.store
    layout = BulkLoadLayout(files_per_region, in_pieces)
    with delivered(warehouse, day_lines) as delivery:
        tables = delivery.ready
        parsed = delivery.parsed(tables)
        existing_rows = to_wide_rows(
            store.unmerged(tables), READING_COLUMNS, keep_empty_rows=True
        )
        readings = materialize(days.last_readings(parse.filter_valid(parsed)))
        snapshot_names = {
            day: f"{snapshot_name(day, now_ms())}_{warehouse.manifest.write_no}"
            for day in tables
        }
        snapshot_writes, store_write, rejects, line_counts = run_concurrently(
            warehouse.spark,
            lambda: store.snapshot(snapshot_names),
            lambda: _load_readings(store, readings, tables, version, layout),
            lambda: warehouse.quarantine.add_lines(
                "reload_delivered_days", parse.filter_rejected(parsed)
            ),
            lambda: _count_lines_per_day(parsed),
        )
    warehouse.publish(*snapshot_writes, *store.truncate(tables), store_write, rejects)

    old = existing_rows.select(*ROW_ID_FIELDS, struct(*parse.READING).alias("old"))
    new = readings.select(
        col("day_id").alias("table_name"),
        "row_key",
        struct(*parse.READING).alias("new"),
    )
    outcome_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                      WHEN old = new THEN 'same' ELSE 'changed' END AS outcome"""
    report = {
        "snapshots": snapshot_names,
        "skipped": delivery.skipped,
        "oversized": layout.oversized(tables, line_counts),
        "n_quarantined": rejects.n_records,
    }
    return JobResult(
        old.join(new, list(ROW_ID_FIELDS), "full").selectExpr(
            *ROW_ID_FIELDS, outcome_expr, "new.*"
        ),
        report,
    )


def bulk_load_puts(
    warehouse: Warehouse,
    mutations: DataFrame,
    *,
    files_per_region: int = 1,
    in_pieces: bool = False,
) -> JobResult:
    """Bulk load the versioned cells of puts into sorted files by table, column family and region.

    Entries that are incomplete or target an undeclared column family are dropped individually and
    counted. Returns the cells read back from the new files.
    """
    store = warehouse.store
    layout = BulkLoadLayout(files_per_region, in_pieces)
    tables = store.tables()
    valid_entries = F.filter(
        "entries",
        lambda entry: cells.is_complete(entry)
        & regions.has_column_family(tables, entry.family),
    )
    cell_counts = mutations.filter("op = 'put'").select(
        "table_name",
        "seq",
        size("entries").alias("n_cells"),
        size(valid_entries).alias("n_kept"),
    )
    store_write, report = _load_cells(
        store, cells.from_puts(mutations), cell_counts.distinct(), tables, None, layout
    )
    warehouse.publish(store_write, store.stored.reach(mutations))
    return JobResult(store.loaded(store_write), report)


def bulk_load_rows(
    warehouse: Warehouse,
    rows: DataFrame,
    *,
    family: str | None = None,
    headers: Sequence[str] | None = None,
    version: int | None = None,
    files_per_region: int = 1,
    in_pieces: bool = False,
) -> JobResult:
    """Bulk load rows whose `values` are arrays, maps or nested maps, as accepted by `cells.from_rows`.

    Cells in column families that their table doesn't declare are dropped and counted. Returns the cells
    read back from the new files.
    """
    store = warehouse.store
    layout = BulkLoadLayout(files_per_region, in_pieces)
    tables = store.tables()
    new_cells = cells.from_rows(rows, family, headers)
    has_family = regions.has_column_family(tables, col("family"))
    cell_counts = new_cells.select(
        "table_name", lit(1).alias("n_cells"), has_family.cast("int").alias("n_kept")
    )
    store_write, report = _load_cells(
        store, new_cells, cell_counts, tables, version, layout
    )
    warehouse.publish(store_write)
    return JobResult(store.loaded(store_write), report)


def _load_cells(
    store: Store,
    new_cells: DataFrame,
    cell_counts: DataFrame,
    tables: Tables,
    version: int | None,
    layout: BulkLoadLayout,
) -> tuple[Write, dict]:
    """Bulk load the tables that have valid cells in `cell_counts`, and report loaded tables and dropped cells."""
    totals = (
        cell_counts.groupBy("table_name")
        .agg(F.sum("n_cells"), F.sum("n_kept"))
        .collect()
    )
    target_tables = {name: tables[name] for name, _, n_valid in totals if n_valid}
    store_write = store.bulk_load(new_cells, target_tables, version, layout)
    return store_write, {
        "loaded": sorted(store_write.added),
        "oversized": layout.oversized(
            target_tables,
            {name: n_valid // len(READING_FIELDS) for name, _, n_valid in totals},
        ),
        "n_dropped_cells": sum(n_cells - n_valid for _, n_cells, n_valid in totals),
    }
