"""Split planning for oversized regions.

Bisecting level by level would take one table scan per level. However, split points depend only on key
rank, and few ranges can be oversized: with a quantile boundary at every multiple of the target region
size (in cells), any range larger than the target contains a boundary. It is therefore enough to trace
the bisection paths to the boundary keys and look up the sizes of all ranges on those paths at once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from fleetcells.operators.cells import ROW_ID_FIELDS
from fleetcells.operators.joins import materialize_with_stats
from fleetcells.operators.ordered import with_running_aggregates
from fleetcells.operators.regions import Tables, with_region
from fleetcells.runtime import materialize

# The inclusive rank ranges on the bisection path from a region's `lo` and `hi` to the key at `rank`.
_PATH_TO_RANK = """
    aggregate(sequence(1, int(log2(hi - lo + 1)) + 1), array(struct(lo, hi)), (path, n) ->
        array_append(path, if(rank <= (path[n - 1].lo + path[n - 1].hi) div 2,
            struct(path[n - 1].lo AS lo, (path[n - 1].lo + path[n - 1].hi) div 2 AS hi),
            struct((path[n - 1].lo + path[n - 1].hi) div 2 + 1 AS lo, path[n - 1].hi AS hi))))
"""
_HALVES = (
    "array(struct(lo, (lo + hi) div 2 AS hi), struct((lo + hi) div 2 + 1 AS lo, hi))"
)


def _build_candidate_ranges(ranked_rows: DataFrame, n_quantiles: int) -> DataFrame:
    """Return the regions and both halves of each range containing a quantile boundary. Siblings share a `parent`."""
    regions = materialize_with_stats(
        ranked_rows.groupBy("table_name", "region")
        .agg(
            expr("min(rank) AS lo"),
            expr("max(rank) AS hi"),
            expr("sum(n_cells) AS in_region"),
        )
        .withColumn(
            "in_table", F.sum("in_region").over(Window.partitionBy("table_name"))
        )
    )
    boundary_rows = regions.join_to(ranked_rows, ["table_name", "region"]).filter(
        f"(cells_before + n_cells) * {n_quantiles} div in_table > cells_before * {n_quantiles} div in_table"
    )
    child_ranges = (
        boundary_rows.selectExpr(
            "table_name", "in_table", f"posexplode({_PATH_TO_RANK}) AS (depth, span)"
        )
        .select("table_name", "in_table", "depth", "span.*")
        .filter("lo < hi")
        .distinct()
        .selectExpr(
            "table_name",
            "in_table",
            "depth + 1 AS depth",
            "lo AS parent",
            f"inline({_HALVES})",
        )
    )
    return child_ranges.union(
        regions.rows.selectExpr("table_name", "in_table", "0", "lo", "lo", "hi")
    )


def plan_splits(cells: DataFrame, tables: Tables, n_quantiles: int) -> DataFrame:
    """Bisect regions by key count until none holds more than 1 / `n_quantiles` of its table's cells.

    A single row is never split, and empty regions are omitted. Returns one row per resulting region, with
    `table_name`, `first_key`, `last_key`, `n_rows`, `n_cells` and `depth` (the number of bisections).
    """
    row_sizes = with_region(
        cells.groupBy(*ROW_ID_FIELDS).agg(count("*").alias("n_cells")), tables
    )
    sums = {"rank": lit(1), "cells_before": col("n_cells")}
    ranked_rows = materialize(
        with_running_aggregates(row_sizes, ["table_name"], ["row_key"], sums=sums)
    )

    endpoints = materialize_with_stats(
        _build_candidate_ranges(ranked_rows, n_quantiles).withColumn(
            "rank", explode(array("lo", "hi"))
        )
    )
    range_sizes = (
        endpoints.join_to(ranked_rows, ["table_name", "rank"])
        .groupBy(
            "table_name",
            "in_table",
            "depth",
            "parent",
            "lo",
            expr("hi - lo + 1 AS n_rows"),
        )
        .agg(
            expr("min(row_key) AS first_key"),
            expr("max(row_key) AS last_key"),
            expr("max(cells_before + n_cells) - min(cells_before) AS n_cells"),
        )
        .withColumn(
            "in_parent",
            F.sum("n_cells").over(Window.partitionBy("table_name", "depth", "parent")),
        )
    )
    return (
        range_sizes.filter(f"depth = 0 OR in_parent * {n_quantiles} > in_table")
        .filter(f"n_rows = 1 OR n_cells * {n_quantiles} <= in_table")
        .select("table_name", "first_key", "last_key", "n_rows", "n_cells", "depth")
    )
