"""Cell read operators: scans, latest values, filters, and conversion to wide or nested rows.

The functions are composable: filter cells with `scan`, `filter_cells` or `filter_rows`, then reshape
them. A column may have any number of versions, so versions are always reduced with map-side partial
aggregation before the shuffle; only a row's latest cells are ever collected into a list.

If cells have a `stamp` column, several may share the same coordinates, in which case the most recent
write takes precedence.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from fleetcells.functions.codecs import Codec
from fleetcells.operators.cells import CELL_FIELDS, COLUMN_ID_FIELDS, ROW_ID_FIELDS
from fleetcells.operators.joins import skew_join

# Maps each output column name to its source (family, qualifier).
ColumnMapping = Mapping[str, tuple[str, str]]


def scan(
    cells: DataFrame,
    *,
    start_row: str | None = None,
    stop_row: str | None = None,
    from_version: int | None = None,
    to_version: int | None = None,
) -> DataFrame:
    """Filter cells by row key range and version range. Both are start-inclusive and end-exclusive."""
    for name, start, stop in (
        ("row_key", start_row, stop_row),
        ("cell_version", from_version, to_version),
    ):
        if start is not None:
            cells = cells.filter(col(name) >= start)
        if stop is not None:
            cells = cells.filter(col(name) < stop)
    return cells


def _version_sort_key(cells: DataFrame) -> Column:
    return (
        struct("cell_version", "stamp")
        if "stamp" in cells.columns
        else col("cell_version")
    )


def newest(cells: DataFrame, by: Sequence[str] = COLUMN_ID_FIELDS) -> DataFrame:
    """Return the cell with the highest version for each column."""
    latest_value = max_by("cell_value", _version_sort_key(cells)).alias("cell_value")
    return cells.groupBy(*by).agg(
        F.max("cell_version").alias("cell_version"), latest_value
    )


def get_cells_as_of(cells: DataFrame, instant: int) -> DataFrame:
    """Return each column's latest cell at or before version `instant`."""
    return newest(cells.filter(col("cell_version") <= instant))


def get_latest_versions(cells: DataFrame, n_versions: int) -> DataFrame:
    """Return each column's latest `n_versions` cells, with a 1-based `recency` rank.

    Spark applies the limit in each task before the shuffle, so columns with many versions shuffle little data.
    """
    if n_versions < 1:
        raise ValueError(f"n_versions must be at least 1, not {n_versions}")
    version_window = Window.partitionBy(*COLUMN_ID_FIELDS).orderBy(desc("cell_version"))
    return cells.withColumn("recency", row_number().over(version_window)).filter(
        col("recency") <= n_versions
    )


def _is_column(family: str, qualifier: str) -> Column:
    return (col("family") == family) & (col("qualifier") == qualifier)


def _aggregate_latest_matching(
    cells: DataFrame, by: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the value and version of the latest cell matching each named condition, per group."""
    sort_key = _version_sort_key(cells)
    aggregates = []
    for name, condition in conditions.items():
        aggregates += [
            max_by("cell_value", when(condition, sort_key)).alias(name),
            F.max(when(condition, col("cell_version"))).alias(f"{name}_version"),
        ]
    return cells.groupBy(*by).agg(*aggregates)


def to_wide_rows(
    cells: DataFrame,
    columns: ColumnMapping,
    *,
    versions: bool = False,
    keep_empty_rows: bool = False,
    where: Column | str | None = None,
    by: Sequence[str] = ROW_ID_FIELDS,
) -> DataFrame:
    """Pivot cells to one row per stored row, with the latest value of each of `columns`, or null if missing.

    `versions` adds `<name>_version` after each value. `keep_empty_rows` also returns rows that have
    none of the columns, at the cost of reading all cells. `where` is a predicate on the values
    and their versions. `by` may include extra columns that are constant within a row.
    """
    conditions = {name: _is_column(*column) for name, column in columns.items()}
    if not keep_empty_rows:
        cells = cells.filter(reduce(or_, conditions.values()))
    rows = _aggregate_latest_matching(cells, by, conditions)
    if where is not None:
        rows = rows.filter(where)
    return rows if versions else rows.select(*by, *columns)


def to_typed_rows(
    cells: DataFrame, family: str, codecs: Mapping[str, Codec]
) -> DataFrame:
    """Return one row per stored row, decoding each qualifier's latest value into a column with its lowercase name.

    `n_undecodable` counts the row's non-null values that fail to decode.
    """
    columns = {qualifier.lower(): (family, qualifier) for qualifier in codecs}
    raw = to_wide_rows(cells, columns, keep_empty_rows=True)
    n_non_null = sum(isnotnull(name).cast("int") for name in columns)
    decoded = [
        codecs[qualifier].decode(col(name)).alias(name)
        for name, (_, qualifier) in columns.items()
    ]
    rows = raw.select(*ROW_ID_FIELDS, *decoded, n_non_null.alias("_n_stored"))
    return rows.select(
        *ROW_ID_FIELDS, *columns, (col("_n_stored") - n_non_null).alias("n_undecodable")
    )


def chosen_columns(
    cells: DataFrame,
    qualifiers: Mapping[str, Collection[str]],
    *,
    keep_empty_rows: bool = True,
) -> DataFrame:
    """Return one row per stored row and requested family, with the latest requested values present in `cells`."""
    requested_columns = sorted(
        {(family, name) for family, names in qualifiers.items() for name in names}
    )
    columns = {f"_{index}": column for index, column in enumerate(requested_columns)}

    def build_family_struct(family: str) -> Column:
        entries = [
            struct(lit(qualifier).alias("qualifier"), col(name).alias("cell_value"))
            for name, (column_family, qualifier) in columns.items()
            if column_family == family
        ]
        if not entries:
            raise ValueError(
                f"no qualifier given for {family!r}; use whole_families to read all of them"
            )
        non_null_entries = F.filter(
            array(*entries), lambda entry: isnotnull(entry.cell_value)
        )
        return struct(lit(family).alias("family"), non_null_entries.alias("cells"))

    rows = to_wide_rows(cells, columns, keep_empty_rows=keep_empty_rows)
    return rows.select(
        *ROW_ID_FIELDS, inline(array(*map(build_family_struct, qualifiers)))
    )


def whole_families(
    cells: DataFrame, families: Collection[str], *, versions: bool = False
) -> DataFrame:
    """Return one row per stored row and non-empty requested family, with the latest values in `cells`.

    If `versions` is set, each value includes its `cell_version`.
    """
    latest = newest(cells.filter(col("family").isin(*families)))
    entry = struct("qualifier", *(["cell_version"] if versions else []), "cell_value")
    return latest.groupBy(*ROW_ID_FIELDS, "family").agg(
        sort_array(collect_list(entry)).alias("cells")
    )


def to_whole_rows(cells: DataFrame) -> DataFrame:
    """Return one row per stored row, with its `last_version` and the latest `cells` of all its columns."""
    return (
        newest(cells)
        .groupBy(*ROW_ID_FIELDS)
        .agg(
            expr("max(cell_version) AS last_version"),
            expr(
                "sort_array(collect_list(struct(family, qualifier, cell_version, cell_value))) AS cells"
            ),
        )
    )


def to_nested_rows(
    cells: DataFrame,
    projection: Mapping[str, Collection[str]] | Collection[str] | None = None,
    *,
    versions: bool = False,
) -> DataFrame:
    """Return rows with `values`, a nested map of family -> qualifier -> latest value.

    This is the input format of `cells.from_nested_maps`. `projection` is either a collection of families
    (empty ones are omitted) or a mapping of families to qualifiers (every listed family appears, even if empty).
    If `versions` is set, each value is a `struct<cell_value, cell_version>`.
    """
    value = struct("cell_value", "cell_version") if versions else col("cell_value")
    entry = struct("qualifier", value)
    if isinstance(projection, Mapping):
        conditions = [
            _is_column(family, name)
            for family, names in projection.items()
            for name in names
        ]
        family_placeholders = (
            cells.select(*ROW_ID_FIELDS)
            .distinct()
            .withColumn("family", explode(lit(list(projection))))
        )
        latest = newest(cells.filter(reduce(or_, conditions, lit(False))))
        latest = latest.unionByName(family_placeholders, allowMissingColumns=True)
        entry = when(isnotnull("qualifier"), entry)
    else:
        latest = newest(
            cells
            if projection is None
            else cells.filter(col("family").isin(*projection))
        )

    def collect_map(pair: Column) -> Column:
        return map_from_entries(collect_list(pair)).alias("values")

    families = latest.groupBy(*ROW_ID_FIELDS, "family").agg(collect_map(entry))
    return families.groupBy(*ROW_ID_FIELDS).agg(collect_map(struct("family", "values")))


def filter_cells(cells: DataFrame, condition: Column | str) -> DataFrame:
    """Return each column's latest cell if it matches `condition`, without falling back to older versions.

    Spark pushes predicates that reference only the row key, family or qualifier down to the scan.
    """
    return newest(cells).filter(condition)


def filter_rows(
    cells: DataFrame, columns: ColumnMapping, condition: Column | str
) -> DataFrame:
    """Return all cells of the rows matching `condition`, which references `columns` as named by `to_wide_rows`."""
    matching_rows = to_wide_rows(cells, columns, keep_empty_rows=True, where=condition)
    return skew_join(cells, matching_rows, ROW_ID_FIELDS, "left_semi").select(
        *CELL_FIELDS
    )


def diff_versions(cells: DataFrame, old_instant: int, new_instant: int) -> DataFrame:
    """Return the columns whose value at `new_instant` differs from their value at the earlier `old_instant`."""
    if new_instant < old_instant:
        raise ValueError("new_instant lies before old_instant")
    conditions = {"old": col("cell_version") <= old_instant, "new": lit(True)}
    snapshots = _aggregate_latest_matching(
        cells.filter(col("cell_version") <= new_instant), COLUMN_ID_FIELDS, conditions
    )
    return snapshots.filter("old IS DISTINCT FROM new").selectExpr(
        *COLUMN_ID_FIELDS,
        "if(old IS NULL, 'added', 'changed') AS outcome",
        "old_version",
        "old AS old_value",
        "new_version",
        "new AS new_value",
    )
