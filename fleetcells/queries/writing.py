"""Put, delete, compaction and snapshot queries. Each reports the state of the store after the operation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from fleetcells.operators import deletes, reads, regions
from fleetcells.operators.cells import (
    CELL_FIELDS,
    COLUMN_ID_FIELDS,
    GPS_FAMILY,
    READING_COLUMNS,
    READING_QUALIFIERS,
    ROW_ID_FIELDS,
    puts_as_maps,
)
from fleetcells.operators.joins import skew_join
from fleetcells.plans import deleting, loading, maintenance, putting, retention, tables
from fleetcells.queries.scratch import create_scratch_warehouse
from fleetcells.sources.store import snapshot_name
from fleetcells.sources.tables import read_table

# Timestamps in May 2023 (epoch milliseconds), used as cell versions.
NOON_MAY_11 = 1683806400000
START_OF_MAY_15 = 1684108800000
FIRST_KEPT_DAY = "20230510"


def put_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the daily files at the start of 15 May and return all stored readings, flagging the rows written."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables", "store_cells")
    job = putting.put_day_files(
        warehouse, read_table(spark, data_dir, "day_lines"), version=START_OF_MAY_15
    )
    # Union the written GPS times back in under a separate column family to flag their rows without a join.
    put_markers = job.rows.filter("qualifier = 'GPSSJ'").withColumn(
        "family", lit("PUT")
    )
    stored_cells = warehouse.store.unmerged().filter(col("family") == GPS_FAMILY)
    cells = stored_cells.unionByName(put_markers, allowMissingColumns=True)
    wide_rows = reads.to_wide_rows(
        cells, READING_COLUMNS | {"was_put": ("PUT", "GPSSJ")}
    )
    return wide_rows.withColumn("was_put", isnotnull("was_put"))


def put_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put `day_lines` into empty tables, mapping values to qualifiers by position, and return the written cells."""
    job = putting.put_positional(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, "day_lines"),
    )
    return job.rows.select(*ROW_ID_FIELDS, "qualifier", "cell_value")


def put_nested_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the puts and return every stored cell with the `seq` of the put that wrote it."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables", "store_cells")
    putting.put_mutations(warehouse, read_table(spark, data_dir, "mutations"))
    return warehouse.store.stored.read().select(*CELL_FIELDS, "stamp.seq")


def _maps_to_sorted_lists(fields_sql: str) -> Column:
    """Convert the nested maps in `values` to arrays sorted by key. `fields_sql` selects from each column entry `c`."""
    cells_sql = f"sort_array(transform(map_entries(f.value), c -> struct(c.key AS qualifier, {fields_sql})))"
    return expr(
        f"sort_array(transform(map_entries(values), f -> struct(f.key AS family, {cells_sql} AS cells)))"
    )


def put_and_read_row_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the puts as nested maps, then read back every stored row by column family and by selected columns."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables", "store_cells")
    putting.put_rows(
        warehouse, puts_as_maps(read_table(spark, data_dir, "mutations")), strict=False
    )
    cells = warehouse.store.unmerged()
    by_family = reads.to_nested_rows(cells, ["META", "AUDIT"], versions=True)
    by_family = by_family.select(
        *ROW_ID_FIELDS,
        _maps_to_sorted_lists("c.value.cell_version, c.value.cell_value").alias(
            "found"
        ),
    )
    by_column = reads.to_nested_rows(
        cells, {GPS_FAMILY: READING_QUALIFIERS, "META": ["SRC"]}
    )
    by_column = by_column.select(
        *ROW_ID_FIELDS,
        _maps_to_sorted_lists("c.value AS cell_value").alias("chosen_columns"),
    )
    joined = by_column.join(by_family, list(ROW_ID_FIELDS), "left")
    return joined.selectExpr(
        *ROW_ID_FIELDS, "coalesce(found, array()) AS whole_families", "chosen_columns"
    )


def put_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's readings as binary cells and return them with hex-encoded values."""
    readings = read_table(spark, data_dir, "gps_readings")
    job = putting.put_typed_readings(
        create_scratch_warehouse(spark, data_dir), readings
    )
    return job.rows.select(
        *ROW_ID_FIELDS,
        "qualifier",
        "cell_version",
        F.hex("cell_value").alias("value_hex"),
    )


def _flag_deleted_cells(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    """Apply the deletes of the given scope and return the stored cells, flagging deleted ones as `hidden`."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_cells")
    deleting.apply_deletes(
        warehouse, read_table(spark, data_dir, "mutations"), scopes=[scope]
    )
    return warehouse.store.flagged()


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row deletes and count the remaining and removed cells of each non-empty row."""
    cells_by_row = _flag_deleted_cells(spark, data_dir, "row").groupBy(*ROW_ID_FIELDS)
    return cells_by_row.agg(
        expr("count_if(NOT hidden) AS n_cells"),
        expr("count_if(hidden) AS n_removed"),
        expr("max(cell_version) FILTER (WHERE NOT hidden) AS last_version"),
    ).filter("n_cells > 0")


def delete_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply column family deletes and count the remaining and removed cells per row and non-empty family."""
    cells_by_family = _flag_deleted_cells(spark, data_dir, "family").groupBy(
        *ROW_ID_FIELDS, "family"
    )
    return cells_by_family.agg(
        expr("count(DISTINCT if(hidden, NULL, qualifier)) AS n_columns"),
        expr("count_if(NOT hidden) AS n_cells"),
        expr("count_if(hidden) AS n_removed"),
    ).filter("n_cells > 0")


def delete_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply column deletes and return the remaining cells."""
    return (
        _flag_deleted_cells(spark, data_dir, "column")
        .filter("NOT hidden")
        .select(*CELL_FIELDS)
    )


def delete_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exact-version deletes and return each column's latest cell, flagged if a newer version was deleted."""
    cells_by_column = _flag_deleted_cells(spark, data_dir, "version").groupBy(
        *COLUMN_ID_FIELDS
    )
    return cells_by_column.agg(
        expr("max(if(hidden, NULL, cell_version)) AS cell_version"),
        expr("max_by(cell_value, if(hidden, NULL, cell_version)) AS cell_value"),
        expr("max_by(hidden, cell_version) AS resurfaced"),
    ).filter("cell_version IS NOT NULL")


def delete_by_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the listed columns and the META and AUDIT families of the listed rows.

    Return the effect on each row and its index document.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "store_cells", "index_docs")
    mutations = read_table(spark, data_dir, "mutations")
    docs_before = warehouse.index.documents()
    row_keys = mutations.filter("op = 'delete' AND size(entries) = 0")
    columns = deletes.extract_delete_columns(mutations)
    deleting.delete_listed(
        warehouse, row_keys, columns, families=["META", "AUDIT"], up_to=START_OF_MAY_15
    )

    doc_keys = docs_before.union(warehouse.index.documents()).selectExpr(
        "day_id AS table_name", "row_key"
    )
    grouped_by_row = (
        warehouse.store.flagged()
        .unionByName(doc_keys, allowMissingColumns=True)
        .groupBy(*ROW_ID_FIELDS)
    )
    return grouped_by_row.agg(
        expr("count_if(hidden) AS n_removed"),
        expr("count_if(NOT hidden) AS n_cells"),
        expr("max(cell_version) FILTER (WHERE NOT hidden) AS last_version"),
        expr(
            "CASE count_if(hidden IS NULL) WHEN 0 THEN 'none' WHEN 1 THEN 'removed' ELSE 'kept' END AS doc_outcome"
        ),
    )


def delete_fixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the position and source columns of readings without a GPS fix and return the remaining cells."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_cells")
    deleting.scrub_missing_fixes(warehouse)
    return warehouse.store.cells()


def purge_unlisted_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge terminals missing from `bus_info` and count the store and index deletions per day and terminal."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "store_cells", "index_docs", "bus_info"
    )
    return deleting.purge_unlisted_terminals(warehouse).rows


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all puts and deletes into the tables and return every remaining cell version."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_cells")
    return maintenance.compact_store(
        warehouse, read_table(spark, data_dir, "mutations")
    ).rows


def trim_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each column to three versions and return cell and byte counts per table and family, before and after."""
    return maintenance.trim_versions(
        create_scratch_warehouse(spark, data_dir, "store_cells"), n_versions=3
    ).rows


def snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all tables as of noon on 11 May and return the latest cell of each column per snapshot."""
    warehouse = create_scratch_warehouse(spark, data_dir, "store_cells")
    job = maintenance.snapshot_tables(
        warehouse, read_table(spark, data_dir, "mutations"), instant=NOON_MAY_11
    )
    return reads.newest(job.rows, by=["snapshot_name", *COLUMN_ID_FIELDS])


def restore_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the dropped 8 May table and the reloaded 10 May table from snapshots.

    Return the cells of all catalog tables, each with its region and its column's value just before the restore.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "store_tables", "store_cells")
    store = warehouse.store
    dropped_table = "20230508"
    reloaded_table = "20230510"
    maintenance.snapshot_tables(
        warehouse, tables=store.catalog.parts(), instant=START_OF_MAY_15
    )
    day_lines = read_table(spark, data_dir, "day_lines")
    loading.reload_delivered_days(
        warehouse, day_lines, version=START_OF_MAY_15, in_pieces=True
    )
    tables.drop_tables(warehouse, [dropped_table])
    values_before = store.newest().selectExpr(
        *COLUMN_ID_FIELDS, "cell_value AS value_before"
    )
    maintenance.restore_snapshots(
        warehouse,
        [
            snapshot_name(table, START_OF_MAY_15)
            for table in (dropped_table, reloaded_table)
        ],
    )
    restored_cells = regions.with_region(store.cells(), store.tables())
    return skew_join(restored_cells, values_before, COLUMN_ID_FIELDS, "left").select(
        *CELL_FIELDS, "region", "value_before"
    )


def expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the days before 10 May and return removed and retained counts per day for the store and the index."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "store_tables", "store_cells", "index_docs"
    )
    removed = retention.expire_days(warehouse, cut_off=FIRST_KEPT_DAY).rows
    removed = removed.toDF(
        "day_id", "table_dropped", "n_rows_removed", "n_cells_removed", "n_docs_removed"
    )
    retained = retention.compute_day_sizes(
        warehouse.store.catalog.read(),
        warehouse.store.cells(),
        warehouse.index.documents(),
    )
    daily_stats = removed.join(
        retained.selectExpr(
            "day_id", "n_cells AS n_cells_left", "n_docs AS n_docs_left"
        ),
        "day_id",
        "full",
    )
    is_expired = retention.is_expired(col("day_id"), FIRST_KEPT_DAY).alias("expired")
    return (
        daily_stats.fillna(0)
        .fillna(False)
        .select("day_id", is_expired, *daily_stats.columns[1:])
    )
