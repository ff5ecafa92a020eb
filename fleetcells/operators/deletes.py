"""Build delete markers (tombstones) and apply them to cells.

A marker has `table_name`, `row_key`, `scope`, `family`, `qualifier` and `cell_version`. Row, family
and column markers mask all versions up to and including their own, even those written later. A
version marker masks exactly that version, so the previous version becomes visible again.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    create_map,
    desc_nulls_last,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fleetcells.functions.literals import typed_literal
from fleetcells.operators.cells import (
    COLUMN_ID_FIELDS,
    CELL_ID_FIELDS,
    INTRA_ROW_FIELDS,
    ROW_ID_FIELDS,
)
from fleetcells.operators.hot_keys import KeyDistribution
from fleetcells.operators.joins import SizedJoinSide, materialize_with_stats, skew_join

# The key columns that match a marker of each scope to the cells it masks.
SCOPES = {
    "row": ROW_ID_FIELDS,
    "family": (*ROW_ID_FIELDS, "family"),
    "column": COLUMN_ID_FIELDS,
    "version": CELL_ID_FIELDS,
}

MAX_LISTED_MARKERS = 32

_HIDDEN_BY_LISTED = """
    exists(_markers, marker ->
        (marker.family IS NULL OR marker.family = family)
        AND (marker.qualifier IS NULL OR marker.qualifier = qualifier)
        AND if(marker.scope = 'version', cell_version = marker.cell_version, cell_version <= marker.cell_version))
"""


def _markers(targets: DataFrame, up_to: Column | int) -> DataFrame:
    """Build markers for `targets`. A non-null `family`, `qualifier` or `cell_version` narrows the scope."""
    scope = expr(
        """CASE WHEN family IS NULL THEN 'row' WHEN qualifier IS NULL THEN 'family'
                WHEN cell_version IS NULL THEN 'column' ELSE 'version' END"""
    )
    version = (
        when(scope == "version", col("cell_version")).otherwise(up_to).cast("bigint")
    )
    return targets.select(
        *ROW_ID_FIELDS,
        scope.alias("scope"),
        "family",
        "qualifier",
        version.alias("cell_version"),
    )


def _build_markers_per_row(
    rows: DataFrame, targets: list[dict[str, str]], up_to: Column | int
) -> DataFrame:
    target_array = typed_literal(
        targets,
        "array<struct<family: string, qualifier: string, cell_version: bigint>>",
    )
    return _markers(
        rows.select(*ROW_ID_FIELDS, lit(up_to).alias("up_to"), inline(target_array)),
        col("up_to"),
    )


def row_markers(rows: DataFrame, up_to: Column | int) -> DataFrame:
    """Build markers that delete each of `rows` entirely."""
    return _build_markers_per_row(rows, [{}], up_to)


def build_family_markers(
    rows: DataFrame, families: Collection[str], up_to: Column | int
) -> DataFrame:
    """Build markers that delete the same column families from each of `rows`."""
    if not families:
        raise ValueError("no family given; use row_markers to delete whole rows")
    return _build_markers_per_row(
        rows, [{"family": family} for family in families], up_to
    )


def build_column_markers(
    rows: DataFrame, columns: Mapping[str, Collection[str]], up_to: Column | int
) -> DataFrame:
    """Build markers that delete the same columns, given as qualifiers by family, from each of `rows`."""
    targets = [
        {"family": family, "qualifier": name}
        for family, names in columns.items()
        for name in names
    ]
    return _build_markers_per_row(rows, targets, up_to)


def build_markers_from_lists(
    rows: DataFrame, up_to: Column | int, family: str | None = None
) -> DataFrame:
    """Build markers that delete the columns listed in each row's `columns` field.

    If `family` is given, `columns` is an array; otherwise it maps families to arrays. Each element is
    either a qualifier or, to delete a single version, a `struct<qualifier, cell_version>`.
    """
    by_family = col("columns") if family is None else create_map(lit(family), "columns")
    column_lists = rows.select(
        *ROW_ID_FIELDS,
        lit(up_to).alias("up_to"),
        explode(by_family).alias("family", "listed"),
    )
    items = column_lists.withColumn("item", explode("listed"))
    if isinstance(items.schema["item"].dataType, StructType):
        targets = items.select("*", "item.qualifier", "item.cell_version")
    else:
        targets = items.selectExpr(
            "*", "item AS qualifier", "bigint(NULL) AS cell_version"
        )
    return _markers(targets.filter("qualifier IS NOT NULL"), col("up_to"))


def extract_delete_columns(mutations: DataFrame) -> DataFrame:
    """Extract the columns and versions targeted by delete mutations, as input for `build_markers_from_lists`."""
    entries = (
        mutations.filter("op = 'delete'")
        .selectExpr(*ROW_ID_FIELDS, "inline(entries)")
        .filter("family IS NOT NULL")
    )
    return entries.selectExpr(
        *ROW_ID_FIELDS, "map(family, array(struct(qualifier, cell_version))) AS columns"
    )


def from_deletes(mutations: DataFrame) -> DataFrame:
    """Convert delete mutations to markers. Only a delete with no entries targets the entire row."""
    targets = mutations.filter("op = 'delete'").selectExpr(
        *ROW_ID_FIELDS,
        "stamp_ms",
        "size(entries) = 0 AS whole_row",
        "inline_outer(entries)",
    )
    return _markers(targets.filter("whole_row OR family IS NOT NULL"), col("stamp_ms"))


def strongest(markers: DataFrame) -> DataFrame:
    """Deduplicate markers, dropping those superseded by a later marker with the same target."""
    exact_version = expr("if(scope = 'version', cell_version, NULL) AS exact")
    by_target = markers.groupBy(
        *ROW_ID_FIELDS, "scope", "family", "qualifier", exact_version
    )
    return by_target.agg(F.max("cell_version").alias("cell_version")).drop("exact")


def flag_hidden(
    cells: DataFrame, markers: DataFrame, distribution: KeyDistribution | None = None
) -> DataFrame:
    """Add a `hidden` flag to each cell, avoiding a Cartesian product of a hot row's cells and markers.

    Markers are joined one scope at a time. If they are too large to broadcast, that would shuffle the
    cells once per scope, so a single join first handles all rows that have only a few markers.

    Given the `distribution` of cells and markers by row, the result is range-partitioned by key. Markers that
    are too large to broadcast then share that shuffle.
    """
    flagged = cells.withColumn("hidden", lit(False))
    pending = materialize_with_stats(strongest(markers), scopes=collect_set("scope"))
    if distribution and not pending.is_small:
        return _flag_in_ranges(flagged, pending.rows, distribution)
    if not pending.is_small and len(pending.figures["scopes"]) > 1:
        hot_rows = (
            pending.rows.groupBy(*ROW_ID_FIELDS)
            .count()
            .filter(col("count") > MAX_LISTED_MARKERS)
        )
        flagged = _flag_by_list(
            cells, skew_join(pending.rows, hot_rows, ROW_ID_FIELDS, "left_anti")
        )
        pending = materialize_with_stats(
            skew_join(pending.rows, hot_rows, ROW_ID_FIELDS, "left_semi"),
            scopes=collect_set("scope"),
        )
    for scope in sorted(pending.figures["scopes"]):
        flagged = _flag_by_scope(flagged, pending, scope)
    return (
        flagged.repartitionByRange(distribution.n_tasks, *CELL_ID_FIELDS)
        if distribution
        else flagged
    )


def _flag_in_ranges(
    flagged: DataFrame, markers: DataFrame, distribution: KeyDistribution
) -> DataFrame:
    """Flag hidden cells with a per-row window that sorts each marker before the cells it masks.

    A hot row is too large for one task, so its markers are joined first and its cells are split by `row_part`.
    """
    sortable_markers = markers.dropna(
        subset=[*ROW_ID_FIELDS, "cell_version"]
    ).withColumns(
        {
            "_up_to": col("cell_version"),
            "cell_version": expr("if(scope = 'version', cell_version, NULL)"),
        }
    )
    records = flagged.unionByName(sortable_markers, allowMissingColumns=True)
    keys = ROW_ID_FIELDS
    if distribution.hot_buckets:
        hot_cells = flagged.filter(distribution.is_hot).drop("hidden")
        hot_markers = materialize_with_stats(markers.filter(distribution.is_hot))
        if not hot_markers.is_small:
            # Spark splits a skewed join key only by map task, and a row may be stored in just a few files.
            hot_cells = hot_cells.repartition(distribution.n_tasks, *CELL_ID_FIELDS)
        hot_flagged = flag_hidden(hot_cells, hot_markers.rows).withColumn(
            "row_part", struct(*INTRA_ROW_FIELDS)
        )
        records = records.filter(~distribution.is_hot).unionByName(
            hot_flagged, allowMissingColumns=True
        )
        keys = (*ROW_ID_FIELDS, "row_part")

    markers_first = Window.partitionBy(*keys).orderBy(
        *INTRA_ROW_FIELDS, desc_nulls_last("_up_to")
    )
    running_window = markers_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_hidden = col("hidden")
    for scope, scope_keys in SCOPES.items():
        # A marker for an earlier family, column or version compares less than the cell, regardless of `_up_to`.
        target_cols = scope_keys[len(ROW_ID_FIELDS) :]
        marker = F.max(
            when(col("scope") == scope, struct(*target_cols, "_up_to"))
        ).over(running_window)
        cell = struct(*target_cols, col("cell_version").alias("_up_to"))
        is_hidden |= isnotnull("cell_version") & (cell <= marker).eqNullSafe(True)
    partitioned = records.repartitionByRange(distribution.n_tasks, *keys)
    return (
        partitioned.withColumn("hidden", is_hidden)
        .filter("scope IS NULL")
        .drop("scope", "_up_to")
    )


def _flag_by_list(cells: DataFrame, markers: DataFrame) -> DataFrame:
    marker = struct("scope", "family", "qualifier", "cell_version")
    markers_by_row = markers.groupBy(*ROW_ID_FIELDS).agg(
        collect_list(marker).alias("_markers")
    )
    return skew_join(cells, markers_by_row, ROW_ID_FIELDS, "left").selectExpr(
        *cells.columns, f"{_HIDDEN_BY_LISTED} IS TRUE AS hidden"
    )


def _flag_by_scope(flagged: DataFrame, markers: SizedJoinSide, scope: str) -> DataFrame:
    version_limits = markers.rows.filter(col("scope") == scope).selectExpr(
        *SCOPES[scope], "cell_version AS _up_to"
    )
    joined = replace(markers, rows=version_limits).join_to(
        flagged, SCOPES[scope], "left"
    )
    return joined.withColumn(
        "hidden", expr("hidden OR (cell_version <= _up_to) IS TRUE")
    ).select(flagged.columns)


def filter_visible_cells(
    cells: DataFrame, markers: DataFrame, distribution: KeyDistribution | None = None
) -> DataFrame:
    """Return the cells not masked by any marker, with the same partitioning as `flag_hidden`."""
    return flag_hidden(cells, markers, distribution).filter("NOT hidden").drop("hidden")
