"""Matching of the directory's named stops to the places where buses are observed to halt.

A route lists its stops in order, and its line's hops form a graph of adjacent places. Dynamic
programming aligns the whole route with a path through that graph, allowing any number of unmatched
stops. The hops alone fit a shifted or reversed route equally well. That ambiguity is resolved by
checking whether other lines that list a stop also halt at the candidate place.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, explode, expr

from fleetcells.operators.joins import skew_join
from fleetcells.runtime import materialize, get_shuffle_partitions

# A hop scores the log of its traversal count. On that scale: the bonus for a stop when all other lines
# agree on its place, the penalty for a gap (a run of unmatched stops), and the penalty for passing an unnamed place.
# A gap in the middle of a route is penalized twice, as buses must have driven past it without halting.
AGREEMENT_SCORE = 4.0
GAP_PENALTY = 1.0
PASSING_PENALTY = 1.5
# The penalty for continuing at a place without an observed hop to it.
JUMP_PENALTY = 3.0

_PLACEMENT_SCHEMA = "route_id string, xlmc string, stop_name string, place bigint"


def _compute_agreement_scores(stops: DataFrame, hops: DataFrame) -> DataFrame:
    """Score each line's (stop, place) pairs by the overlap of other lines listing the stop and visiting the place.

    Scores are at most 1. `presence` saturates at half a line's typical traffic, so a misassigned bus has little weight.
    """
    traffic = hops.select(
        "xlmc", "n_hops", explode(array("origin", "goal")).alias("place")
    )
    traffic = traffic.groupBy("xlmc", "place").agg(expr("double(sum(n_hops)) AS n"))
    typical_traffic = traffic.groupBy("xlmc").agg(expr("sum(n * n) / sum(n) AS usual"))
    visits = traffic.join(typical_traffic, "xlmc").selectExpr(
        "xlmc", "place", "least(1, 2 * n / usual) AS presence"
    )
    candidates = materialize(
        stops.select("xlmc", "stop_name").distinct().join(visits, "xlmc")
    )

    totals = [
        candidates.groupBy("stop_name", "place").agg(
            F.sum("presence").alias("agreeing")
        ),
        candidates.groupBy("stop_name").agg(count_distinct("xlmc").alias("naming")),
        visits.groupBy("place").agg(F.sum("presence").alias("visiting")),
    ]
    for total in totals:
        candidates = skew_join(candidates, total, total.columns[:-1])
    agreement_expr = "round(2 * (agreeing - presence) / (naming - 1 + visiting - presence), 6) AS agreement"
    return candidates.filter("agreeing > presence").selectExpr(
        "xlmc", "stop_name", "place", agreement_expr
    )


def _make_aligner() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the UDF that aligns one line's routes. It is a closure so that executors don't need this package.

    A partial alignment is a score and the `placements` so far. After each stop, the best alignment is kept
    for every state, defined by the last hop and whether that stop was left unmatched.
    """
    schema = pa.schema(
        {
            "route_id": "string",
            "xlmc": "string",
            "stop_name": "string",
            "place": "int64",
        }
    )

    def iter_transitions(
        alignments: dict, hop_scores: dict, allow_u_turn: bool
    ) -> Iterator[tuple]:
        """Yield transitions by best-first search, passing any number of places. Each hop is expanded only once."""
        queue, tiebreaker, visited = [], count(), set()
        for (origin, current, is_in_gap), (score, placements) in alignments.items():
            heappush(
                queue,
                (
                    GAP_PENALTY * is_in_gap - score,
                    next(tiebreaker),
                    origin,
                    current,
                    placements,
                ),
            )
        while queue:
            cost, _, origin, current, placements = heappop(queue)
            for target, hop_score in hop_scores.get(current, {}).items():
                if target != origin or allow_u_turn:
                    yield current, target, hop_score - cost, placements
                    if (current, target) not in visited:
                        visited.add((current, target))
                        heappush(
                            queue,
                            (
                                cost + PASSING_PENALTY,
                                next(tiebreaker),
                                current,
                                target,
                                placements,
                            ),
                        )

    def align_direction(
        names: list[str], known_placements: dict, hop_scores: dict, agreements: dict
    ) -> dict:
        """Extend `known_placements` with one direction's stop `names`. Names and places map one-to-one."""
        alignments = {(None, None, False): (0.0, known_placements)}
        for index, name in enumerate(names):
            candidates = list(
                iter_transitions(
                    alignments, hop_scores, allow_u_turn=name in names[:index]
                )
            )
            # An alignment may start anywhere, but only jumps to places supported by other lines or the other direction.
            for (_, current, _), (score, placements) in alignments.items():
                supported_places = (
                    [placements[name]] if name in placements else agreements[name]
                )
                jump_targets, penalty = (
                    (hop_scores, 0.0)
                    if current is None
                    else (supported_places, JUMP_PENALTY)
                )
                candidates += [
                    (None, target, score - penalty, placements)
                    for target in jump_targets
                ]

            next_alignments = defaultdict(lambda: (-math.inf, {}))
            for (origin, current, is_in_gap), (score, placements) in alignments.items():
                if (score := score - GAP_PENALTY * (not is_in_gap)) > next_alignments[
                    origin, current, True
                ][0]:
                    next_alignments[origin, current, True] = score, placements
            for origin, target, score, placements in candidates:
                score += AGREEMENT_SCORE * (
                    1 if name in placements else agreements[name].get(target, 0)
                )
                is_assignable = (
                    placements[name] == target
                    if name in placements
                    else target not in placements.values()
                )
                if is_assignable and score > next_alignments[origin, target, False][0]:
                    next_alignments[origin, target, False] = score, placements | {
                        name: target
                    }
            alignments = next_alignments
        # Break ties between a route and its reverse by preferring the alignment whose last stop is matched.
        best_state = max(
            alignments, key=lambda state: (round(alignments[state][0], 6), not state[2])
        )
        return alignments[best_state][1]

    def align_routes(stops: pa.Table, line_stats: pa.Table) -> pa.Table:
        hop_counts = defaultdict(int)
        agreements = defaultdict(dict)
        hop_scores = defaultdict(dict)
        for row in line_stats.sort_by(
            [(name, "ascending") for name in ("origin", "goal", "place")]
        ).to_pylist():
            if row["n_hops"] is None:
                agreements[row["stop_name"]][row["place"]] = row["agreement"]
            else:
                hop_counts[row["origin"], row["goal"]] += row["n_hops"]
                hop_counts[row["goal"], row["origin"]] += row["n_hops"]
        for (origin, target), n_hops in hop_counts.items():
            hop_scores[origin][target] = math.log1p(n_hops)

        routes = defaultdict(lambda: {"up": [], "down": []})
        output_rows = []
        for stop in stops.sort_by("stop_no").to_pylist():
            routes[stop["route_id"], stop["xlmc"]][stop["direction"]].append(
                stop["stop_name"]
            )
        for route_key, names in routes.items():
            placements = align_direction(
                names["down"],
                align_direction(names["up"], {}, hop_scores, agreements),
                hop_scores,
                agreements,
            )
            output_rows += [
                dict(zip(schema.names, (*route_key, *placement)))
                for placement in placements.items()
            ]
        return pa.Table.from_pylist(output_rows, schema)

    return align_routes


def match_stops_to_places(stops: DataFrame, hops: DataFrame) -> DataFrame:
    """Match each route's stops to a `place`, setting `is_confirmed` if another line yields the same match.

    Each task receives a line's stops and distinct hops, so its input size is bounded by the street network.
    """
    n_partitions = get_shuffle_partitions(stops.sparkSession)
    line_stats = hops.drop("path").unionByName(
        _compute_agreement_scores(stops, hops), allowMissingColumns=True
    )
    stats_by_line = (
        line_stats.withColumnRenamed("xlmc", "line")
        .repartition(n_partitions, "line")
        .groupBy("line")
    )
    stops_by_line = stops.repartition(n_partitions, "xlmc").groupBy("xlmc")
    placements = materialize(
        stops_by_line.cogroup(stats_by_line).applyInArrow(
            _make_aligner(), _PLACEMENT_SCHEMA
        )
    )
    confirmations = placements.groupBy("stop_name", "place").agg(
        expr("min(xlmc) != max(xlmc) AS is_confirmed")
    )
    return skew_join(placements, confirmations, ["stop_name", "place"])
