"""Stop detection on a spatial grid with cells about 20 m wide.

A halt is a GPS fix at which a bus has barely moved since its previous fix.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lag

from fleetcells.functions.literals import typed_literal
from fleetcells.operators.graph import connected_components
from fleetcells.operators.joins import materialize_with_stats, skew_join
from fleetcells.operators.tracks import (
    deduplicate_fixes,
    compute_running_steps,
    compute_short_steps,
)
from fleetcells.runtime import materialize

MAX_HALT_M = 15
CELLS_PER_DEGREE = 5000
MIN_HALTS_PER_CELL = 3

# At a stop, at least this fraction of fixes start a standstill. In a traffic jam most buses keep moving.
MIN_STANDSTILL_RATIO = 1 / 8
# Distinct stops are more than this many cells apart.
STOP_SPACING_CELLS = 5

# A cell id is x * _GRID_STRIDE + y, with both coordinates offset to be positive, so ids sort by x, then y.
_GRID_STRIDE = 400 * CELLS_PER_DEGREE
_GRID_OFFSET = _GRID_STRIDE // 2


def _grid_cell_id() -> Column:
    x, y = (floor(col(axis) * CELLS_PER_DEGREE) + _GRID_OFFSET for axis in ("jd", "wd"))
    return x * _GRID_STRIDE + y


def _get_neighbor_offsets(radius: int) -> list[int]:
    """Return the id offsets from a cell to every cell within `radius` cells of it, including itself."""
    offsets = range(-radius, radius + 1)
    return [x * _GRID_STRIDE + y for x in offsets for y in offsets]


def _explode_by_offsets(cells: DataFrame, offsets: Iterable[int]) -> DataFrame:
    """Replicate each row once per offset, storing the offset in `step` and adding it to `node`."""
    exploded = cells.withColumn(
        "step", explode(typed_literal(list(offsets), "array<bigint>"))
    )
    return exploded.withColumn("node", col("node") + col("step"))


def discover_stops(readings: DataFrame) -> DataFrame:
    """Find stops and traffic queues: one row per cluster of adjacent cells with many halts, keyed by its lowest cell."""
    halt_stats = materialize(
        compute_short_steps(deduplicate_fixes(readings))
        .filter(col("step_m") <= MAX_HALT_M)
        .groupBy(_grid_cell_id().alias("node"), "zdbh")
        .agg(
            count("*").alias("n_halts"),
            F.sum("jd").alias("jd_sum"),
            F.sum("wd").alias("wd_sum"),
        )
    )
    halts_per_cell = halt_stats.groupBy("node").agg(F.sum("n_halts").alias("n_halts"))
    dense_cells = materialize(
        halts_per_cell.filter(col("n_halts") >= MIN_HALTS_PER_CELL).select("node")
    )
    edges = _explode_by_offsets(
        dense_cells, (offset for offset in _get_neighbor_offsets(1) if offset > 0)
    ).join(dense_cells, "node")
    components = connected_components(edges.selectExpr("node - step AS a", "node AS b"))
    clusters = materialize(
        dense_cells.join(components, "node", "left").selectExpr(
            "node", "coalesce(component, node) AS area"
        )
    )

    cluster_sizes = clusters.groupBy("area").agg(
        F.min("node").alias("corner"), count("*").alias("n_cells")
    )
    cluster_stats = (
        skew_join(halt_stats, clusters, ["node"])
        .groupBy("area")
        .agg(
            F.expr("sum(n_halts) AS n_halts"),
            F.expr("count(DISTINCT zdbh) AS n_terminals"),
            F.expr("sum(jd_sum) / sum(n_halts) AS jd"),
            F.expr("sum(wd_sum) / sum(n_halts) AS wd"),
        )
    )
    return cluster_sizes.join(cluster_stats, "area").selectExpr(
        f"corner div {_GRID_STRIDE} - {_GRID_OFFSET} AS cell_x",
        f"corner % {_GRID_STRIDE} - {_GRID_OFFSET} AS cell_y",
        "n_cells",
        "n_halts",
        "n_terminals",
        "jd",
        "wd",
    )


def find_stop_sites(track: DataFrame) -> DataFrame:
    """Find stops, excluding traffic queues, as local maxima of the standstill count in each cell's neighborhood.

    Returns one row per site, with its cell id as `place` and the mean position of those standstills.
    """
    is_halt = col("step_m") <= MAX_HALT_M
    was_halt = lag(is_halt, default=False).over(
        Window.partitionBy("zdbh", "hour_us").orderBy("at_us")
    )
    steps = compute_running_steps(track).withColumn(
        "begins", (is_halt & ~was_halt).cast("int")
    )
    sum_exprs = {
        "n_standstills": "begins",
        "n_fixes": "1",
        "jd_sum": "begins * jd",
        "wd_sum": "begins * wd",
    }
    cells = steps.groupBy(_grid_cell_id().alias("node")).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    candidates = (
        _explode_by_offsets(cells, _get_neighbor_offsets(1))
        .groupBy("node")
        .agg(
            F.expr("bool_or(step = 0 AND n_standstills > 0) AS is_centred"),
            *(F.sum(name).alias(name) for name in sum_exprs),
        )
        .filter(f"is_centred AND n_standstills >= {MIN_STANDSTILL_RATIO} * n_fixes")
    )
    nearby_candidates = _explode_by_offsets(
        candidates, _get_neighbor_offsets(STOP_SPACING_CELLS)
    ).groupBy("node")
    best_candidates = nearby_candidates.agg(
        F.expr("max(struct(n_standstills, n_fixes, step, jd_sum, wd_sum)) AS best")
    )
    local_maxima = best_candidates.select("node", "best.*").filter("step = 0")
    return local_maxima.selectExpr(
        "node AS place", "jd_sum / n_standstills AS jd", "wd_sum / n_standstills AS wd"
    )


def with_place(track: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the `place` of the site containing each fix, or null for fixes between sites."""
    site_cells = _explode_by_offsets(
        sites.selectExpr("place", "place AS node"),
        _get_neighbor_offsets(STOP_SPACING_CELLS // 2),
    )
    return (
        materialize_with_stats(site_cells.drop("step"))
        .join_to(track.withColumn("node", _grid_cell_id()), ["node"], "left")
        .drop("node")
    )
