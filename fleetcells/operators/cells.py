"""The cell data model and converters from other row formats to cells.

A cell is a `cell_value` identified by `table_name`, `row_key`, `family`, `qualifier` and
`cell_version`. The converters take rows with `table_name` and `row_key` and pass their other columns
through. A value is either a scalar or a `struct<cell_value, cell_version>`; scalars get a null
version, which the store assigns on write. Null values produce no cell.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exists,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    size,
    stack,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StructType

ROW_ID_FIELDS = ("table_name", "row_key")
COLUMN_ID_FIELDS = (*ROW_ID_FIELDS, "family", "qualifier")
CELL_ID_FIELDS = (*COLUMN_ID_FIELDS, "cell_version")
CELL_FIELDS = (*CELL_ID_FIELDS, "cell_value")
INTRA_ROW_FIELDS = CELL_ID_FIELDS[len(ROW_ID_FIELDS) :]

# Day table schema: the column family and qualifier of each reading field.
GPS_FAMILY = "GPSDATA"
TIME_COLUMN = {"gpssj": (GPS_FAMILY, "GPSSJ")}
POSITION_COLUMNS = {"jd": (GPS_FAMILY, "JD"), "wd": (GPS_FAMILY, "WD")}
READING_COLUMNS = TIME_COLUMN | POSITION_COLUMNS
READING_FIELDS = {qualifier: field for field, (_, qualifier) in READING_COLUMNS.items()}
READING_QUALIFIERS = tuple(READING_FIELDS)

STAMP_TYPE = "struct<seq: bigint, write_no: bigint>"


def stamp(seq: Column, write_no: int = 0) -> Column:
    """Build the logical timestamp that orders writes. On conflict, the higher stamp wins.

    A mutation uses its own `seq` and write number 0, so arrival order doesn't matter. A batch job
    uses the highest `seq` applied so far and an increasing write number, so it sorts after those
    mutations and before later ones.
    """
    return struct(seq, lit(write_no)).cast(STAMP_TYPE)


def cell_bytes() -> Column:
    """Return a cell's size in bytes: its row key, family, qualifier and value, plus 8 for the version."""
    return expr(
        "octet_length(concat(row_key, family, qualifier)) + octet_length(cell_value) + 8"
    )


def _unpack_values(entries: DataFrame) -> DataFrame:
    if isinstance(entries.schema["_value"].dataType, StructType):
        cells = entries.select("*", "_value.cell_version", "_value.cell_value")
    else:
        cells = entries.selectExpr(
            "*", "bigint(NULL) AS cell_version", "_value AS cell_value"
        )
    return cells.drop("_value").filter("cell_value IS NOT NULL")


def from_maps(rows: DataFrame, family: str, column: str = "values") -> DataFrame:
    """Explode a qualifier-to-value map into cells of one column family."""
    entries = rows.select(
        "*", lit(family).alias("family"), explode(column).alias("qualifier", "_value")
    )
    return _unpack_values(entries.drop(column))


def from_nested_maps(rows: DataFrame, column: str = "values") -> DataFrame:
    """Explode a nested map (family -> qualifier -> value) into cells."""
    families = rows.select("*", explode(column).alias("family", "_columns")).drop(
        column
    )
    entries = families.select("*", explode("_columns").alias("qualifier", "_value"))
    return _unpack_values(entries.drop("_columns"))


def _values_by_header(headers: Sequence[str], column: str) -> dict[str, Column]:
    """Map each header to its array element, or null if out of bounds. Duplicates take the last non-null value."""
    if not headers:
        raise ValueError("no header given")
    positions = {
        header: [i for i, name in enumerate(headers) if name == header]
        for header in headers
    }
    return {
        header: coalesce(*(get(column, i) for i in reversed(indices)))
        for header, indices in positions.items()
    }


def from_lists(
    rows: DataFrame, family: str, headers: Sequence[str], column: str = "values"
) -> DataFrame:
    """Convert an array of values into cells of one column family, matching them to `headers` by position.

    Extra headers or values are ignored, and a duplicate header takes its last non-null value.
    """
    return from_columns(rows, family, _values_by_header(headers, column)).drop(column)


def from_latest_lists(
    rows: DataFrame, family: str, headers: Sequence[str], column: str = "values"
) -> DataFrame:
    """Like `from_lists`, but keep only the non-null value with the highest `entry_no` per key and column.

    Rows are merged before conversion to cells, so each key is shuffled once rather than once per header.
    """
    values = _values_by_header(headers, column)
    latest = [
        max_by(value, when(isnotnull(value), col("entry_no")))
        for value in values.values()
    ]
    return from_lists(
        rows.groupBy(*ROW_ID_FIELDS).agg(array(*latest).alias(column)),
        family,
        list(values),
        column,
    )


def from_rows(
    rows: DataFrame, family: str | None = None, headers: Sequence[str] | None = None
) -> DataFrame:
    """Convert `values` to cells: an array given `family` and `headers`, a map given `family`, else a nested map."""
    if family is None:
        if headers is not None:
            raise ValueError(
                "headers name the columns of one family, so give the family too"
            )
        return from_nested_maps(rows)
    return (
        from_maps(rows, family)
        if headers is None
        else from_lists(rows, family, headers)
    )


def non_empty_families(rows: DataFrame, family: str | None = None) -> Column:
    """Return the column families with at least one non-null value in each `from_rows` input row."""

    def has_value(values: Column, is_map: bool = True) -> Column:
        return exists(map_values(values) if is_map else values, isnotnull)

    if family is None:
        return map_keys(map_filter("values", lambda _, columns: has_value(columns)))
    is_map = isinstance(rows.schema["values"].dataType, MapType)
    return when(has_value(col("values"), is_map), array(lit(family)))


def from_columns(
    rows: DataFrame, family: str, values: Mapping[str, Column | str]
) -> DataFrame:
    """Unpivot one expression per qualifier, such as a codec's `encode` result, into cells of one column family.

    Each row's cells are emitted in qualifier order, so sorted input produces cells that are cheap to sort.
    """
    stack_args = [
        arg
        for qualifier in sorted(values)
        for arg in (lit(qualifier), values[qualifier])
    ]
    entry = stack(lit(len(values)), *stack_args).alias("qualifier", "_value")
    return _unpack_values(rows.select("*", lit(family).alias("family"), entry))


def from_readings(readings: DataFrame) -> DataFrame:
    """Convert each reading into three cells, using its `day_id` as the table name."""
    rows = readings.withColumnRenamed("day_id", "table_name")
    return from_columns(rows, GPS_FAMILY, READING_FIELDS).select(*CELL_FIELDS)


def is_complete(entry: Column) -> Column:
    """Check that a put entry has a non-null family, qualifier and value."""
    return (
        isnotnull(entry.family)
        & isnotnull(entry.qualifier)
        & isnotnull(entry.cell_value)
    )


def from_puts(mutations: DataFrame) -> DataFrame:
    """Convert the puts in `mutations` into stamped cells. The version defaults to `stamp_ms`."""
    entries = mutations.filter("op = 'put'").selectExpr(
        *ROW_ID_FIELDS, "seq", "stamp_ms", "posexplode(entries) AS (entry_no, entry)"
    )
    return entries.filter(is_complete(col("entry"))).select(
        *ROW_ID_FIELDS,
        "entry.family",
        "entry.qualifier",
        expr("coalesce(entry.cell_version, stamp_ms) AS cell_version"),
        "entry.cell_value",
        stamp(col("seq")).alias("stamp"),
        "entry_no",
    )


def puts_as_maps(mutations: DataFrame) -> DataFrame:
    """Convert each put into an input row for `from_nested_maps`, with `seq` as its `entry_no`.

    Map keys must be unique, so only a put's last entry for each column is kept.
    """

    def is_last_for_column(entry: Column, index: Column) -> Column:
        remaining = F.slice("entries", index + 2, size("entries"))
        return ~exists(
            remaining,
            lambda other: (other.family == entry.family)
            & (other.qualifier == entry.qualifier),
        )

    def build_qualifier_entry(entry: Column) -> Column:
        version = coalesce(entry.cell_version, "stamp_ms").alias("cell_version")
        return struct(
            entry.qualifier, struct(entry.cell_value.alias("cell_value"), version)
        )

    def build_family_entry(family: Column) -> Column:
        family_entries = F.filter("entries", lambda entry: entry.family == family)
        return struct(
            family, map_from_entries(transform(family_entries, build_qualifier_entry))
        )

    puts = mutations.filter("op = 'put'").withColumn(
        "entries", F.filter("entries", is_complete)
    )
    values = map_from_entries(
        transform(array_distinct("entries.family"), build_family_entry)
    ).alias("values")
    return puts.withColumn("entries", F.filter("entries", is_last_for_column)).select(
        *ROW_ID_FIELDS, values, expr("seq AS entry_no")
    )


def last_writes(cells: DataFrame) -> DataFrame:
    """Deduplicate stamped cells by coordinates, keeping the latest write. `entry_no`, if present, breaks ties.

    Cells already partitioned by row and `row_part` in `deletes.flag_hidden` aren't shuffled again.
    """
    keys = (
        (*ROW_ID_FIELDS, "row_part", *INTRA_ROW_FIELDS)
        if "row_part" in cells.columns
        else CELL_ID_FIELDS
    )
    order_columns = [
        name for name in ("stamp", "entry_no", "cell_value") if name in cells.columns
    ]
    latest = cells.groupBy(*keys).agg(F.max(struct(*order_columns)).alias("last"))
    return latest.select(*CELL_ID_FIELDS, "last.cell_value", "last.stamp")
