"""Operators for regions, the contiguous row key ranges defined by a table's split keys."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_contains,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from fleetcells.functions.literals import typed_literal, lookup_value
from fleetcells.operators.cells import ROW_ID_FIELDS, cell_bytes
from fleetcells.operators.ordered import with_row_number, with_running_aggregates
from fleetcells.runtime import create_local_df

# Region sizing: the estimated size of a stored reading and the target region size.
BYTES_PER_READING = 128
REGION_BYTES = 256 * 1024 * 1024

# This sample size gives an error of about 3% in region size.
SAMPLED_KEYS_PER_REGION = 1024
MAX_INLINE_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """A store table's column families and sorted split keys (the start keys of all regions but the first)."""

    families: tuple[str, ...]
    split_keys: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, families: Iterable[str | None], split_keys: Iterable[str | None] = ()
    ) -> "Table":
        """Create a table, sorting and deduplicating the inputs and dropping nulls."""
        return cls(
            tuple(sorted(set(families) - {None})),
            tuple(sorted(set(split_keys) - {None})),
        )


Tables = Mapping[str, Table]


def collect_tables(catalog: DataFrame) -> dict[str, Table]:
    """Collect a catalog with the `store_tables` schema. It has one row per table and one key per region."""
    return {
        row.table_name: Table.of(row.families, row.split_keys)
        for row in catalog.collect()
    }


def has_column_family(tables: Tables, family: Column) -> Column:
    """Check whether the row's `table_name` is in `tables` and declares `family`. Never returns null."""
    families = lookup_value(
        "table_name",
        {name: table.families for name, table in tables.items()},
        "array<string>",
    )
    return coalesce(array_contains(families, family), lit(False))


def regions_needed(n_readings: Column, region_bytes: int = REGION_BYTES) -> Column:
    """Estimate the number of regions needed to store `n_readings` readings."""
    return greatest(ceil(n_readings * BYTES_PER_READING / region_bytes), lit(1)).cast(
        "int"
    )


def get_region_start_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the `start_key` for each `table_name` and `region`. The first region's start key is empty."""
    start_keys = [
        (name, region, key)
        for name, table in tables.items()
        for region, key in enumerate(("", *table.split_keys))
    ]
    return create_local_df(
        spark, start_keys, "table_name string, region int, start_key string"
    )


def with_region(rows: DataFrame, tables: Tables) -> DataFrame:
    """Filter to the rows belonging to `tables` and add the `region` that contains each `row_key`.

    If the split keys are small enough to inline in the query plan, regions are assigned by binary
    search without a shuffle. Otherwise, the split keys are unioned with the rows and sorted.
    """
    rows = rows.filter(col("table_name").isin(*tables))
    split_bytes = sum(
        8 + len(key.encode()) for table in tables.values() for key in table.split_keys
    )
    if split_bytes <= MAX_INLINE_SPLIT_BYTES:
        return rows.withColumn("region", _lookup_region(tables))

    splits = get_region_start_keys(rows.sparkSession, tables).filter("region > 0")
    merged = rows.withColumn("_spread", xxhash64(*rows.columns)).unionByName(
        splits.selectExpr("table_name", "start_key AS row_key"),
        allowMissingColumns=True,
    )
    is_split = isnull("_spread")
    with_split_counts = with_running_aggregates(
        merged,
        ["table_name"],
        ["row_key", "_spread"],
        sums={"region": is_split.cast("int")},
    )
    return with_split_counts.filter(~is_split).select(
        *rows.columns, F.expr("int(region) AS region")
    )


def _lookup_region(tables: Tables) -> Column:
    """Use binary search to count the table's split keys that are less than or equal to the row key."""
    split_counts = [len(table.split_keys) for table in tables.values()]
    if not any(split_counts):
        return lit(0)
    # Pad each table's keys with nulls to one less than a power of two; the search never advances past a null.
    padded_sizes = [1 << count.bit_length() for count in split_counts]
    padded_keys = [
        key
        for table, count, size in zip(tables.values(), split_counts, padded_sizes)
        for key in (None, *table.split_keys, *[None] * (size - 1 - count))
    ]
    split_keys = typed_literal(padded_keys, "array<string>")
    table_offset = lookup_value(
        "table_name", dict(zip(tables, accumulate(padded_sizes, initial=0))), "int"
    )
    step_sizes = {
        name: [size >> n for n in range(1, size.bit_length())]
        for name, size in zip(tables, padded_sizes)
    }

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(split_keys, index + step) <= col("row_key"), index + step
        ).otherwise(index)

    return (
        aggregate(
            lookup_value("table_name", step_sizes, "array<int>"), table_offset, advance
        )
        - table_offset
    )


def compute_balanced_regions(keys: DataFrame, n_regions: Column) -> DataFrame:
    """Partition each table's distinct keys into regions whose sizes differ by at most one, larger regions first.

    `keys` has `table_name` and `row_key` and may contain duplicates. Returns one row per table and
    `region`, with `first_key`, `last_key`, `n_keys` and `n_rows` (which includes duplicates).
    """
    key_counts = keys.groupBy(*ROW_ID_FIELDS).agg(F.count("*").alias("n_rows"))
    ranked = with_row_number(key_counts, ["table_name"], ["row_key"])
    with_sizes = ranked.withColumn(
        "n_regions", least(n_regions, "n_in_group")
    ).selectExpr(
        "*", "n_in_group div n_regions AS n_each", "n_in_group % n_regions AS n_larger"
    )
    region = F.expr(
        "int(greatest((pos - 1) div (n_each + 1), (pos - 1 - n_larger) div n_each)) AS region"
    )
    return with_sizes.groupBy("table_name", region).agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.count("*").alias("n_keys"),
        F.sum("n_rows").alias("n_rows"),
    )


def sample_split_keys(keys: DataFrame, n_regions: Column) -> DataFrame:
    """Estimate split keys that give each table's regions roughly the same number of distinct keys.

    Sampling is hash-based, so hot keys are not oversampled, results are deterministic and only the
    sample is shuffled. Returns one row per `table_name` and 1-based `split_no`, with its `split_key`.
    """
    fraction = (
        n_regions.cast("double")
        * SAMPLED_KEYS_PER_REGION
        / approx_count_distinct("row_key")
    )
    fractions = dict(keys.groupBy("table_name").agg(fraction).collect())
    normalized_hash = pmod(xxhash64("row_key"), lit(2**40)) / 2**40
    sample = keys.filter(
        normalized_hash < lookup_value("table_name", fractions, "double")
    )
    splits = compute_balanced_regions(sample, n_regions).filter("region > 0")
    return splits.selectExpr(
        "table_name", "region AS split_no", "first_key AS split_key"
    )


def presplit_tables(
    keys: DataFrame, n_regions: Mapping[str, int], families: Iterable[str]
) -> dict[str, Table]:
    """Define a table for each name in `n_regions`, pre-split to distribute `keys` evenly across its regions."""
    split_keys: dict[str, list[str]] = {name: [] for name in n_regions}
    multi_region_counts = {
        name: count for name, count in n_regions.items() if count > 1
    }
    if multi_region_counts:
        keys_to_sample = keys.filter(col("table_name").isin(*multi_region_counts))
        for name, _, key in sample_split_keys(
            keys_to_sample, lookup_value("table_name", multi_region_counts, "int")
        ).collect():
            split_keys[name].append(key)
    return {
        name: Table.of(families, table_splits)
        for name, table_splits in split_keys.items()
    }


def aggregate_by_region(
    rows: DataFrame, tables: Tables, **aggregates: Column
) -> DataFrame:
    """Return the `start_key` and `aggregates` for every region in `tables`, using 0 for empty regions."""
    region_cols = ["table_name", "region"]
    region_stats = (
        with_region(rows, tables)
        .groupBy(*region_cols)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        get_region_start_keys(rows.sparkSession, tables)
        .join(region_stats, region_cols, "left")
        .fillna(0, list(aggregates))
    )


def compute_region_load(cells: DataFrame, tables: Tables) -> DataFrame:
    """Count the rows, cells and bytes in each region."""
    rows = cells.groupBy(*ROW_ID_FIELDS).agg(
        F.count("*").alias("n_cells"), F.sum(cell_bytes()).alias("n_bytes")
    )
    return aggregate_by_region(
        rows,
        tables,
        n_rows=F.count("*"),
        n_cells=F.sum("n_cells"),
        n_bytes=F.sum("n_bytes"),
    )
