"""Store maintenance jobs: compaction, snapshots, region splits and archiving."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, sort_array

from fleetcells.operators import days, regions
from fleetcells.operators.cells import GPS_FAMILY, cell_bytes
from fleetcells.operators.layout import BulkLoadLayout
from fleetcells.operators.regions import Table
from fleetcells.operators.resplit import plan_splits
from fleetcells.plans.result import JobResult
from fleetcells.runtime import materialize, materialize_with_metrics, run_concurrently
from fleetcells.sources.store import SNAPSHOT_NAME, now_ms, snapshot_name
from fleetcells.sources.warehouse import Warehouse

ARCHIVE_TABLE = "all_days"
ARCHIVE_REGIONS = 16
REGION_SHARES = 32


def compact_store(
    warehouse: Warehouse,
    mutations: DataFrame | None = None,
    tables: Collection[str] | None = None,
) -> JobResult:
    """Rewrite tables in key order without delete markers, applying any additional `mutations`.

    Readers see the old files until all new files are published. Returns the remaining cells.
    """
    warehouse.publish(*warehouse.store.compact(tables, mutations))
    return JobResult(
        warehouse.store.cells(tables),
        {"tables": sorted(warehouse.store.stored.folders(tables))},
    )


def trim_versions(
    warehouse: Warehouse, tables: Collection[str] | None = None, *, n_versions: int
) -> JobResult:
    """Compact tables, retaining only the latest `n_versions` of each column.

    Row keys shared by many devices otherwise accumulate versions without bound. Returns cell and byte
    counts per table and column family, before and after trimming.
    """
    store = warehouse.store

    def compute_sizes(suffix: str) -> DataFrame:
        aggregations = count("*").alias(f"n_cells_{suffix}"), F.sum(cell_bytes()).alias(
            f"n_bytes_{suffix}"
        )
        return store.cells(tables).groupBy("table_name", "family").agg(*aggregations)

    sizes_before = compute_sizes("before")
    warehouse.publish(*store.trim(n_versions, tables))
    report = {"tables": sorted(store.stored.folders(tables))}
    return JobResult(
        sizes_before.join(compute_sizes("after"), ["table_name", "family"]), report
    )


def snapshot_tables(
    warehouse: Warehouse,
    mutations: DataFrame | None = None,
    tables: Collection[str] | None = None,
    *,
    instant: int | None = None,
    name: str = SNAPSHOT_NAME,
) -> JobResult:
    """Snapshot each table. By default, snapshots are named after the table and the current time.

    `name` is a template with `{table}` and `{time}` placeholders, where the time comes from `instant`.
    Any `mutations` timestamped at or before `instant` are applied to the snapshots, but not to the tables.
    Returns the snapshots' cells.
    """
    store = warehouse.store
    instant = now_ms() if instant is None else instant
    if mutations is not None:
        mutations = mutations.filter(col("stamp_ms") <= instant)
    if tables is None:
        mutated_tables = (
            []
            if mutations is None
            else mutations.select("table_name").distinct().collect()
        )
        tables = (
            store.catalog.parts()
            | store.stored.parts()
            | {table for (table,) in mutated_tables}
        )
    snapshot_names = {table: snapshot_name(table, instant, name) for table in tables}
    warehouse.publish(*store.snapshot(snapshot_names, mutations))
    return JobResult(
        store.snapshots.read(snapshot_names.values()),
        {"snapshots": sorted(snapshot_names.values())},
    )


def restore_snapshots(warehouse: Warehouse, names: Collection[str]) -> JobResult:
    """Atomically restore table definitions and cells from snapshots, and return the restored cells.

    Unknown names are skipped and reported. The snapshots are not modified.
    """
    store = warehouse.store
    existing_names = set(names) & store.snapshot_catalog.parts()
    warehouse.publish(*store.restore(existing_names))
    report = {
        "restored": sorted(existing_names),
        "unknown": sorted(set(names) - existing_names),
    }
    return JobResult(store.snapshots.read(existing_names).drop("snapshot_name"), report)


def restore_snapshot(warehouse: Warehouse, name: str) -> JobResult:
    """Restore a single snapshot, raising `LookupError` if it doesn't exist. See `restore_snapshots`."""
    if name not in warehouse.store.snapshot_catalog.parts():
        raise LookupError(f"there is no snapshot named {name}")
    return restore_snapshots(warehouse, [name])


def split_regions(
    warehouse: Warehouse,
    tables: Collection[str] | None = None,
    *,
    n_shares: int = REGION_SHARES,
) -> JobResult:
    """Add split keys until no region holds more than 1 / `n_shares` of its table's cells.

    Subsequent bulk loads use the new regions. Returns the non-empty regions.
    """
    store = warehouse.store
    catalog = store.tables(tables)
    split_plan = materialize(plan_splits(store.cells(tables), catalog, n_shares))
    child_regions = regions.with_region(
        split_plan.filter("depth > 0").withColumnRenamed("first_key", "row_key"),
        catalog,
    )
    first_keys_by_parent = child_regions.groupBy("table_name", "region").agg(
        sort_array(collect_list("row_key"))
    )
    new_split_keys: dict[str, list[str]] = {}
    for name, _, first_keys in first_keys_by_parent.collect():
        new_split_keys.setdefault(name, []).extend(first_keys[1:])
    updated_tables = {
        name: Table.of(
            catalog[name].families, [*catalog[name].split_keys, *new_split_keys[name]]
        )
        for name in new_split_keys
    }
    warehouse.publish(store.define(updated_tables))
    return JobResult(
        split_plan,
        {"n_new_regions": {name: len(keys) for name, keys in new_split_keys.items()}},
    )


def merge_days_into_archive(
    warehouse: Warehouse,
    *,
    n_regions: int = ARCHIVE_REGIONS,
    files_per_region: int = 1,
    in_pieces: bool = False,
) -> JobResult:
    """Rebuild the archive by merging all days into one pre-split table keyed by terminal and full timestamp.

    This lets a single range scan span multiple days. Returns the archived readings with their `region`.
    """
    archive = warehouse.archive
    layout = BulkLoadLayout(files_per_region, in_pieces)
    merged = days.build_archive_rows(warehouse.store.unmerged()).withColumnRenamed(
        "archive_key", "row_key"
    )
    rows, metrics = materialize_with_metrics(
        merged.withColumn("table_name", lit(ARCHIVE_TABLE)), n_rows=count("*")
    )
    tables = regions.presplit_tables(rows, {ARCHIVE_TABLE: n_regions}, [GPS_FAMILY])
    values = {
        "JD": "jd",
        "WD": "wd",
        "SOURCE_TABLE": "source_table",
        "N_SOURCES": expr("string(n_sources)"),
    }
    archive_write, catalog_write = run_concurrently(
        warehouse.spark,
        lambda: archive.bulk_load_columns(
            rows, GPS_FAMILY, values, tables, layout=layout
        ),
        lambda: archive.define(tables),
    )
    warehouse.publish(*archive.truncate([ARCHIVE_TABLE]), catalog_write, archive_write)
    rows_with_region = (
        regions.with_region(rows, tables)
        .drop("table_name")
        .withColumnRenamed("row_key", "archive_key")
    )
    return JobResult(
        rows_with_region,
        {
            **metrics,
            "oversized": layout.oversized(tables, {ARCHIVE_TABLE: metrics["n_rows"]}),
        },
    )
