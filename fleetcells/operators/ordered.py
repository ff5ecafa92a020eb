"""Row numbers and running aggregates over arbitrarily large groups.

A window function processes each group in one task, which does not scale to a full day or a
high-volume terminal. These operators split each group into contiguous slices, process the slices in
parallel and combine them using one summary row per slice. Group columns must not be null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from fleetcells.functions.literals import typed_literal
from fleetcells.operators.joins import materialize_with_stats
from fleetcells.runtime import materialize

SLICE_ROWS = 65_536
# Bit mask for the per-partition row index in `monotonically_increasing_id`.
IN_TASK = 2**33 - 1


def _sort_with_ids(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add an increasing `_id` that is consecutive within each partition (`_task`).

    The result is materialized because recomputing it would sample different partition boundaries.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_rows.withColumns(
            {"_task": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )


def with_row_number(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `pos`, the 1-based row number within each group, and `n_in_group`, the group size."""
    numbered = _sort_with_ids(rows, [*group_cols, *order])
    slice_stats = numbered.groupBy(*group_cols, "_task").agg(
        count("*").alias("_n"), F.max("_id").alias("_last")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = materialize_with_stats(
        slice_stats.select(
            *group_cols,
            "_task",
            (F.sum("_n").over(group_window.orderBy("_task")) - col("_last")).alias(
                "_shift"
            ),
            F.sum("_n").over(group_window).alias("n_in_group"),
        )
    )
    return offsets.join_to(numbered, [*group_cols, "_task"]).select(
        *rows.columns, expr("_id + _shift AS pos"), "n_in_group"
    )


def split_with_rank(
    rows: DataFrame, order: Sequence[Column | str], counts: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those matching the predicate `counts` and the rest. `_rank` counts the preceding matches."""
    numbered = _sort_with_ids(rows, order)
    match_counts = dict(numbered.groupBy("_task").agg(count_if(counts)).collect())
    offsets = accumulate(
        (
            match_counts.get(partition_id, 0)
            for partition_id in range(max(match_counts, default=0))
        ),
        initial=0,
    )
    offset = get(typed_literal(list(offsets), "array<bigint>"), "_task")
    row_index, filtered_index = (
        ids.bitwiseAND(IN_TASK) for ids in (col("_id"), monotonically_increasing_id())
    )
    return (
        numbered.filter(counts).select(
            *rows.columns, (offset + filtered_index).alias("_rank")
        ),
        numbered.filter(~counts).select(
            *rows.columns, (offset + row_index - filtered_index).alias("_rank")
        ),
    )


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the named running sums and maxima within each group, excluding the current row.

    For a group's first row, sums are 0 and maxima are null. To get the previous row, take the maximum
    of a struct that starts with the sort columns. `slice_by` is a coarser form of the sort key, such as
    a timestamp truncated to the hour; passing it avoids sorting and materializing the rows to assign slices.
    """
    sums, maxima = sums or {}, maxima or {}
    if slice_by is None:
        sliced = _sort_with_ids(rows, [*group_cols, *order]).withColumn(
            "_slice", expr(f"_id div {SLICE_ROWS}")
        )
        order = ["_id"]
    else:
        # A non-nullable key avoids a null filter on only one side of the join, so both sides reuse upstream shuffles.
        sliced = rows.withColumn("_slice", zeroifnull(slice_by))
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in maxima.items()]

    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*(agg_func(value).alias(name) for name, agg_func, value in agg_specs))
        .select(
            *group_cols,
            "_slice",
            *(
                agg_func(name).over(preceding_slices).alias(f"_carried_{name}")
                for name, agg_func, _ in agg_specs
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = sliced.withColumns(
        {
            name: agg_func(value).over(slice_window)
            for name, agg_func, value in agg_specs
        }
    )
    return local_aggs.join(prefix_aggs, [*group_cols, "_slice"], "left").select(
        *rows.columns,
        *(
            (zeroifnull(name) + zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ),
        *(greatest(name, f"_carried_{name}").alias(name) for name in maxima),
    )
