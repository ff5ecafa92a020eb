"""Range and as-of joins on string keys.

Joining on the group columns and then filtering would compare every request with every row in its
group. Instead, the request bounds are unioned with the rows and sorted, so the cost scales with the
input and output sizes regardless of data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from fleetcells.operators.ordered import split_with_rank, with_running_aggregates

BLOCK_ROWS = 512


def range_join(
    rows: DataFrame,
    ranges: DataFrame,
    group_cols: Sequence[str],
    key: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Join each range to the rows in its group where `start <= key < stop`.

    `ranges` has the group columns, `request_id`, `start` and `stop`; a null bound means unbounded.
    Returns the rows with `request_id` and `pos`, the 1-based row number per request ordered by `key` and
    `then_by`. A request may have one range in each of several groups; these are numbered in group order.
    """
    start = coalesce("start", lit(""))
    bounds = ranges.filter(isnull("stop") | (start < col("stop"))).select(
        *group_cols, "request_id", explode(array(start, "stop")).alias(key)
    )
    ranked_rows, ranked_bounds = split_with_rank(
        rows.unionByName(bounds, allowMissingColumns=True),
        [*group_cols, asc_nulls_last(key), asc_nulls_last("request_id"), *then_by],
        counts=isnull("request_id"),
    )

    # Each range is now a rank interval, so it can be equi-joined to its rows on the rank blocks it overlaps.
    request_window = Window.partitionBy("request_id").orderBy(*group_cols)
    range_blocks = (
        ranked_bounds.repartition("request_id")
        .groupBy("request_id", *group_cols)
        .agg(F.min("_rank").alias("_from"), F.max("_rank").alias("_to"))
        .filter("_from < _to")
        .withColumn("_last_pos", F.sum(expr("_to - _from")).over(request_window))
        .selectExpr(
            "*",
            f"explode(sequence(_from div {BLOCK_ROWS}, (_to - 1) div {BLOCK_ROWS})) AS _block",
        )
    )
    row_blocks = ranked_rows.select(
        *rows.columns, "_rank", expr(f"_rank div {BLOCK_ROWS} AS _block")
    )
    return (
        row_blocks.join(range_blocks.drop(*group_cols), "_block")
        .filter("_rank >= _from AND _rank < _to")
        .select(
            "request_id", expr("_last_pos - (_to - 1 - _rank) AS pos"), *rows.columns
        )
    )


def as_of_join(
    rows: DataFrame, probes: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Join each probe to the row in its group with the greatest `key` less than or equal to the probe's.

    `probes` has the group columns, `request_id` and `key`. Returns `request_id` and the matched row's
    remaining columns, which are null if there is no match.
    """
    value_cols = [name for name in rows.columns if name not in (*group_cols, key)]
    merged = with_running_aggregates(
        rows.unionByName(probes, allowMissingColumns=True),
        group_cols,
        [key, asc_nulls_first("request_id")],
        maxima={"_found": when(isnull("request_id"), struct(key, *value_cols))},
    )
    return merged.filter("request_id IS NOT NULL").select(
        "request_id", *(f"_found.{name}" for name in value_cols)
    )
