"""Connected components, and breadth-first search over the line network. Every iteration is materialized."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from fleetcells.operators.directory import explode_route_stops
from fleetcells.operators.joins import SizedJoinSide, materialize_with_stats, skew_join
from fleetcells.runtime import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, identified by a member node.

    Uses randomized contraction: each iteration merges every node into the node with the lowest hash among
    itself and its neighbours. This removes a constant fraction of the nodes, so even a long chain takes
    only a logarithmic number of iterations, each smaller than the last.
    """
    mappings, remaining = [], _drop_self_loops(edges)
    while remaining.figures["n_edges"]:
        with remaining:
            edges, iteration = remaining.rows, len(mappings)
            min_endpoint = expr(
                f"if(xxhash64(a, {iteration}) <= xxhash64(b, {iteration}), a, b) AS lower"
            )
            endpoints = edges.select(
                explode(array("a", "b")).alias("node"), min_endpoint
            )
            target = expr(f"min_by(lower, xxhash64(lower, {iteration})) AS target")
            mappings.append(
                materialize_with_stats(endpoints.groupBy("node").agg(target))
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            )
            remaining = _drop_self_loops(
                contracted.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            )
    remaining.discard()

    labels = (mappings[0].rows if mappings else edges.select("a", "b").limit(0)).toDF(
        "member", "component"
    )
    for mapping in mappings[1:]:
        labels = _relabel_nodes(labels, "component", mapping)
    return labels.selectExpr("member AS node", "component")


def _drop_self_loops(edges: DataFrame) -> ScratchTable:
    return ScratchTable(edges.filter("a != b"), n_edges=F.count("*"))


def _relabel_nodes(df: DataFrame, column: str, mapping: SizedJoinSide) -> DataFrame:
    """Replace each node in `column` with its merge target in `mapping`, if any."""
    joined = mapping.join_to(df.withColumnRenamed(column, "node"), ["node"], "left")
    return joined.withColumn(column, coalesce("target", "node")).select(df.columns)


def count_rides_from_hub(bus_line: DataFrame) -> DataFrame:
    """Compute the minimum `rides` to each stop from the stop in the most route records; null if unreachable.

    Stops are linked through their routes, never pairwise. Each iteration expands only the routes that serve
    the current frontier, starting at their earliest frontier stop, and writes only newly visited stops.
    """
    route_stops = ScratchTable(explode_route_stops(bus_line).drop("xlmc")).rows
    stops = materialize(
        route_stops.groupBy("stop_name").agg(
            count_distinct("route_id").alias("n_records")
        )
    )
    new_stops = stops.orderBy(desc("n_records"), "stop_name").limit(1)
    frontier_dirs = []
    for rides in count():
        frontier = ScratchTable(
            new_stops.select("stop_name", lit(rides).alias("rides")),
            n_stops=F.count("*"),
        )
        frontier_dirs.append(frontier.folder)
        visited = route_stops.sparkSession.read.schema(frontier.rows.schema).parquet(
            *frontier_dirs
        )
        if not frontier.figures["n_stops"]:
            break
        boarding_stops = skew_join(
            route_stops, frontier.rows, ["stop_name"], "left_semi"
        )
        earliest_boarding = boarding_stops.groupBy("route_id", "direction").agg(
            F.min("stop_no").alias("boarded_at")
        )
        reachable = route_stops.join(
            earliest_boarding, ["route_id", "direction"]
        ).filter("stop_no > boarded_at")
        new_stops = skew_join(
            reachable.select("stop_name"), visited, ["stop_name"], "left_anti"
        ).distinct()
    return stops.join(visited, "stop_name", "left")
