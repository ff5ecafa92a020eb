"""Wide-column tables stored as Parquet datasets of cells and delete markers, partitioned by table."""

import time
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, desc, isnotnull, lit

from fleetcells.functions.literals import lookup_value
from fleetcells.operators import deletes, reads
from fleetcells.operators.cells import (
    CELL_FIELDS,
    CELL_ID_FIELDS,
    ROW_ID_FIELDS,
    STAMP_TYPE,
    from_columns,
    from_puts,
    last_writes,
)
from fleetcells.operators.hot_keys import merge_where, measure_key_distribution
from fleetcells.operators.layout import BulkLoadLayout, arrange_in_files
from fleetcells.operators.regions import Table, Tables, collect_tables
from fleetcells.runtime import (
    create_local_df,
    materialize_with_metrics,
    run_concurrently,
)
from fleetcells.sources.dataset import Dataset, KeyedDataset, encode_folder_name
from fleetcells.sources.manifest import Edit, Manifest, Write
from fleetcells.sources.tables import SCHEMAS

_COORDINATES = "table_name string, row_key string, family string, qualifier string, cell_version bigint"
_FILED_CELL = (*CELL_FIELDS, "stamp", "region", "file_no")

SNAPSHOT_NAME = "{table}_{time}"

TableNames = Collection[str] | None


class MissingFamilyError(LookupError):
    """A table exists but is missing a required column family."""


def now_ms() -> int:
    """Return the current time in epoch milliseconds, the default cell version for writes."""
    return time.time_ns() // 1_000_000


def snapshot_name(
    table_name: str, timestamp_ms: int, pattern: str = SNAPSHOT_NAME
) -> str:
    """Format a snapshot name. In `pattern`, `{table}` is the table name and `{time}` is `yyyyMMddHHmmss` in UTC."""
    return pattern.format(
        table=table_name,
        time=time.strftime("%Y%m%d%H%M%S", time.gmtime(timestamp_ms // 1000)),
    )


def require_families(tables: Tables, *families: str) -> None:
    """Raise `MissingFamilyError` if any table is missing one of `families`."""
    for name, table in tables.items():
        if missing := sorted(set(families) - set(table.families)):
            raise MissingFamilyError(
                f"table {name} lacks the families {', '.join(missing)}"
            )


def _file_label() -> Column:
    return concat_ws("-", encode_folder_name(col("family")), "region", "file_no")


class Store:
    """A set of tables whose cell values share one type, either string or binary.

    Read methods take table names, or None for all tables. Write methods return edits to publish.
    """

    def __init__(
        self, manifest: Manifest, name: str, value_type: str = "string"
    ) -> None:
        self.spark = manifest.spark
        schema = f"{_COORDINATES}, cell_value {value_type}"
        order = ("row_key", "family", "qualifier")
        self.catalog = Dataset(
            manifest, f"{name}_tables", SCHEMAS["store_tables"], "table_name"
        )
        self.stored = KeyedDataset(
            manifest,
            f"{name}_cells",
            f"{schema}, stamp {STAMP_TYPE}",
            "table_name",
            last_writes,
            order,
        )
        self.markers = KeyedDataset(
            manifest,
            f"{name}_markers",
            f"{_COORDINATES}, scope string",
            "table_name",
            deletes.strongest,
            order,
        )
        self.snapshots = Dataset(
            manifest,
            f"{name}_snapshots",
            f"snapshot_name string, {schema}",
            "snapshot_name",
        )
        self.snapshot_catalog = Dataset(
            manifest,
            f"{name}_snapshot_tables",
            f"snapshot_name string, {self.catalog.schema}",
            "snapshot_name",
        )

    def tables(self, names: TableNames = None) -> dict[str, Table]:
        """Return each table's column families and split keys."""
        return collect_tables(self.catalog.read(names))

    def has_table(self, name: str, *families: str) -> bool:
        """Return whether the table exists. Raise `MissingFamilyError` if it exists but lacks any of `families`."""
        existing = self.tables([name])
        require_families(existing, *families)
        return bool(existing)

    def cells(self, names: TableNames = None) -> DataFrame:
        """Return all cell versions not masked by a delete marker."""
        return self.flagged(names).filter("NOT hidden").drop("hidden")

    def flagged(self, names: TableNames = None) -> DataFrame:
        """Return all cell versions not yet removed by compaction, with deleted ones flagged as `hidden`."""
        cells = self.stored.read(names).select(*CELL_FIELDS)
        if not self.markers.folders(names):
            return cells.withColumn("hidden", lit(False))
        return deletes.flag_hidden(cells, self.markers.layers(names))

    def unmerged(self, names: TableNames = None) -> DataFrame:
        """Like `cells`, but skips a shuffle. Intended for the `operators.reads` functions that select latest values.

        If a table has multiple layers, the result includes overwritten cells and a `stamp` column.
        """
        cells = self._visible_layers(names)
        return cells if self.stored.with_layers(2, names) else cells.drop("stamp")

    def newest(self, names: TableNames = None) -> DataFrame:
        """Return the latest visible cell for each column."""
        return reads.newest(self.unmerged(names))

    def loaded(self, write: Write) -> DataFrame:
        """Read back a bulk load, including each cell's `region`, `file_no`, `file_name` and `row_index`."""
        cells = self.stored.written(write, "region int", "file_no int")
        return cells.select(
            *CELL_FIELDS,
            "region",
            "file_no",
            "_metadata.file_name",
            "_metadata.row_index",
        )

    def define(self, tables: Tables) -> Write:
        """Create or replace the catalog entries for `tables`. Existing cells are unchanged."""
        rows = [
            (name, table.families, table.split_keys) for name, table in tables.items()
        ]
        return self.catalog.write(
            create_local_df(self.spark, rows, self.catalog.schema), replace=()
        )

    def create_missing(self, names: Collection[str], *families: str) -> Write:
        """Create any missing tables with a single region. Existing tables must already have `families`."""
        existing = self.tables(names)
        require_families(existing, *families)
        return self.define(
            {name: Table.of(families) for name in names if name not in existing}
        )

    def put(
        self, cells: DataFrame, version: int | None = None, *, unique: bool = False
    ) -> Write:
        """Upsert cells by their coordinates, without validating them against the catalog.

        Cells without a version use `version`, which defaults to the current time. Duplicate coordinates
        resolve to the highest `entry_no` if that column exists, otherwise to the greatest value. Set
        `unique` only if there are no duplicates. Cells that already have a `stamp` are written unchanged.
        """
        stamped_df = self._stamped(cells, version)
        return self.stored.upsert(
            stamped_df.select(*CELL_FIELDS, "stamp") if unique else stamped_df,
            unique=unique,
        )

    def bulk_load(
        self,
        cells: DataFrame,
        tables: Tables,
        version: int | None = None,
        layout: BulkLoadLayout = BulkLoadLayout(),
    ) -> Write:
        """Like `put`, but writes sorted files split by table, column family and region."""
        return self._write_files(
            arrange_in_files(last_writes(self._stamped(cells, version)), tables, layout)
        )

    def bulk_load_columns(
        self,
        rows: DataFrame,
        family: str,
        values: Mapping[str, Column | str],
        tables: Tables,
        version: int | None = None,
        layout: BulkLoadLayout = BulkLoadLayout(),
    ) -> Write:
        """Bulk load rows with unique keys into one column family. `values` maps qualifiers to columns.

        Rows are shuffled before being exploded into cells, so each key is shuffled only once. A task that
        writes an entire file also sorts its rows first, so it never has to buffer that file's cells.
        """
        shuffled_df = arrange_in_files(
            rows.withColumn("family", lit(family)), tables, layout
        ).drop("family")
        if layout.in_pieces:
            return self._write_files(
                self._stamped(from_columns(shuffled_df, family, values), version)
            )
        cells = self._stamped(
            from_columns(shuffled_df.sortWithinPartitions("row_key"), family, values),
            version,
        )
        return self.stored.add_sorted_files(cells.select(*_FILED_CELL), _file_label())

    def delete(self, markers: DataFrame) -> Write:
        """Write delete markers built by the functions in `operators.deletes`."""
        return self.markers.upsert(markers)

    def apply(self, mutations: DataFrame) -> list[Edit]:
        """Apply puts and deletes idempotently. Mutations may arrive out of order."""
        return run_concurrently(
            self.spark,
            lambda: self.put(from_puts(mutations)),
            lambda: self.delete(deletes.from_deletes(mutations)),
            lambda: self.stored.reach(mutations),
        )

    def truncate(
        self, names: Collection[str], *, keep_splits: bool = True
    ) -> list[Edit]:
        """Remove all cells and delete markers from the tables."""
        edits: list[Edit] = [self.stored.clear(names), self.markers.clear(names)]
        if not keep_splits:
            edits.append(
                self.define(
                    {name: Table(t.families) for name, t in self.tables(names).items()}
                )
            )
        return edits

    def drop(self, names: Collection[str]) -> list[Edit]:
        """Drop tables from the store, retaining their snapshots."""
        return [*self.truncate(names), self.catalog.clear(names)]

    def compact(
        self, names: TableNames = None, mutations: DataFrame | None = None
    ) -> list[Edit]:
        """Apply any `mutations`, then rewrite the tables in key order, keeping only visible cells.

        Delete markers are purged, so they no longer mask older versions written after the compaction.
        """
        last_seq = None
        if mutations is not None:
            mutations, metrics = materialize_with_metrics(
                mutations, last_seq=F.max("seq")
            )
            last_seq = metrics["last_seq"]
        # Sorting and merging the cells share a single shuffle.
        edits = self._rewrite(
            names, last_writes(self._visible_layers(names, mutations, in_ranges=True))
        )
        return [*edits, self.stored.reached(last_seq)]

    def trim(self, n_versions: int, names: TableNames = None) -> list[Edit]:
        """Like `compact`, but retains at most the latest `n_versions` of each column."""
        cells = self._visible_layers(names)
        latest = reads.get_latest_versions(
            last_writes(cells) if self.stored.with_layers(2, names) else cells,
            n_versions,
        )
        return self._rewrite(
            names, latest.drop("recency").repartitionByRange(*CELL_ID_FIELDS)
        )

    def snapshot(
        self, snapshot_names: Mapping[str, str], mutations: DataFrame | None = None
    ) -> list[Edit]:
        """Copy each table's definition and visible cells to a named snapshot.

        Any `mutations` are applied only to the snapshot.
        """
        if len(set(snapshot_names.values())) < len(snapshot_names):
            raise ValueError("each table needs a snapshot name of its own")
        if conflicting_names := sorted(
            set(snapshot_names.values()) & self.snapshot_catalog.parts()
        ):
            raise FileExistsError(
                f"there already are snapshots named {', '.join(conflicting_names)}"
            )

        def copy_cells() -> Write:
            name_col = lookup_value("table_name", snapshot_names, "string").alias(
                "snapshot_name"
            )
            cells = self._visible_layers(snapshot_names, mutations)
            if mutations is not None or self.stored.with_layers(2, snapshot_names):
                cells = last_writes(cells)
            return self.snapshots.write(
                cells.select(name_col, *CELL_FIELDS),
                order=self.stored.order,
                replace=(),
            )

        def copy_definitions() -> Write:
            names_df = create_local_df(
                self.spark,
                snapshot_names.items(),
                "table_name string, snapshot_name string",
            )
            definitions = names_df.join(
                self.catalog.read(snapshot_names), "table_name", "left"
            )
            return self.snapshot_catalog.write(definitions, replace=())

        return run_concurrently(self.spark, copy_cells, copy_definitions)

    def restore(self, snapshots: Collection[str]) -> list[Edit]:
        """Restore tables from existing snapshots, including tables that have since been dropped."""
        entries = self.snapshot_catalog.read(snapshots).collect()
        names = {row.table_name for row in entries}
        if len(names) < len(entries):
            raise ValueError("a table can be restored from only one snapshot at a time")
        tables = {
            row.table_name: Table.of(row.families, row.split_keys)
            for row in entries
            if row.families is not None
        }
        writes = run_concurrently(
            self.spark,
            lambda: self.put(self.snapshots.read(snapshots), unique=True),
            lambda: self.define(tables),
        )
        return [*self.truncate(names), *writes]

    def _visible_layers(
        self,
        names: TableNames,
        mutations: DataFrame | None = None,
        in_ranges: bool = False,
    ) -> DataFrame:
        """Return the visible cells from all layers and any `mutations`, including their stamps.

        With `in_ranges`, the result is range-partitioned by key, so all writes to a cell are in the same task.
        """
        cells = self.stored.layers(names)
        if mutations is None and not self.markers.folders(names):
            return cells.repartitionByRange(*CELL_ID_FIELDS) if in_ranges else cells
        markers = self.markers.layers(names)
        if mutations is not None:
            if names is not None:
                mutations = mutations.filter(col("table_name").isin(*names))
            cells = cells.unionByName(from_puts(mutations), allowMissingColumns=True)
            markers = markers.unionByName(deletes.from_deletes(mutations))
        if not in_ranges:
            return deletes.filter_visible_cells(cells, markers)
        distribution = measure_key_distribution(
            cells.unionByName(markers, allowMissingColumns=True), ROW_ID_FIELDS
        )
        if mutations is not None:
            # Cells are unique within a layer, but the puts to a single cell of a hot row could overload one task.
            cells = merge_where(
                cells, distribution.is_hot & isnotnull("entry_no"), last_writes
            )
        return deletes.filter_visible_cells(cells, markers, distribution)

    def _rewrite(self, names: TableNames, cells: DataFrame) -> list[Edit]:
        partitions = (
            self.stored.parts() | self.markers.parts() if names is None else names
        )
        write = self.stored.write(
            cells, order=[*self.stored.order, desc("cell_version")], replace=partitions
        )
        return [write, self.markers.clear(partitions)]

    def _stamped(self, cells: DataFrame, version: int | None) -> DataFrame:
        if "stamp" in cells.columns:
            return cells
        cell_version = coalesce(
            "cell_version", lit(now_ms() if version is None else version)
        ).cast("bigint")
        return cells.withColumns(
            {"cell_version": cell_version, "stamp": self.stored.batch_stamp()}
        )

    def _write_files(self, cells: DataFrame) -> Write:
        return self.stored.write(
            cells.select(*_FILED_CELL),
            order=["row_key", "qualifier", desc("cell_version")],
            file_by=_file_label(),
        )
