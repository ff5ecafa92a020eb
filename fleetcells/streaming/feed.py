"""Streaming jobs and readers for the tables derived from the collector's live feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from fleetcells.functions.keys import is_local
from fleetcells.functions.times import to_day_id
from fleetcells.operators import live
from fleetcells.runtime import materialize, materialize_with_metrics, run_concurrently
from fleetcells.sources.daily import (
    UNDATED_PARTITIONS,
    DailyDataset,
    partition_for_day,
    part_of_day,
)
from fleetcells.sources.dataset import KeyedDataset
from fleetcells.sources.manifest import Edit, Write
from fleetcells.sources.warehouse import Warehouse
from fleetcells.streaming.batches import Pace, start_stream
from fleetcells.streaming.counted import SeenKeys


def _open_seen_readings(warehouse: Warehouse, stream_name: str) -> SeenKeys:
    """Open the seen reading IDs, partitioned by arrival day because duplicates share an arrival time."""
    return SeenKeys(
        warehouse, f"{stream_name}_readings", "arrival_day", {"reading_id": "bigint"}
    )


def _open_seen_terminals(warehouse: Warehouse, stream_name: str) -> SeenKeys:
    key_types = {"window_us": "bigint", "zdbh": "string", "xlmc": "string"}
    return SeenKeys(warehouse, f"{stream_name}_terminals", "day_id", key_types)


def keep_positions(
    warehouse: Warehouse, readings: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert each terminal's latest valid position and bus line. Older readings never overwrite newer ones."""

    def prepare_batch(snapshot: Warehouse, batch_df: DataFrame) -> list[Edit]:
        return [
            snapshot.positions.upsert(
                live.get_latest_positions(batch_df, snapshot.bus_info.read()),
                unique=True,
            )
        ]

    return start_stream(
        warehouse,
        "positions",
        readings,
        prepare_batch,
        lambda snapshot: [snapshot.positions],
        pace,
    )


def positions(warehouse: Warehouse) -> DataFrame:
    """Return the latest position of each terminal."""
    return warehouse.positions.read()


def keep_line_counts(
    warehouse: Warehouse, readings: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Count the local fleet's distinct readings and terminals per bus line in five-minute windows of GPS time."""
    stream_name = "line_counts"

    def prepare_batch(snapshot: Warehouse, batch_df: DataFrame) -> list[Edit]:
        seen_ids = _open_seen_readings(snapshot, stream_name)
        seen_terminals = _open_seen_terminals(snapshot, stream_name)
        new_df = seen_ids.flag_new(
            live.get_distinct_readings(batch_df.filter(is_local("zdbh")))
        ).filter("is_new")

        def update_counts() -> list[Edit]:
            df = seen_terminals.flag_new(
                live.get_active_terminals(new_df, snapshot.bus_info.read())
            )
            return [
                snapshot.line_counts.upsert(
                    live.compute_count_increments(df), unique=True
                ),
                seen_terminals.add(df),
            ]

        count_edits, seen_ids_edit = run_concurrently(
            snapshot.spark, update_counts, lambda: seen_ids.add(new_df)
        )
        return [*count_edits, seen_ids_edit]

    def get_compaction_targets(snapshot: Warehouse) -> list[KeyedDataset]:
        return [
            snapshot.line_counts,
            _open_seen_readings(snapshot, stream_name),
            _open_seen_terminals(snapshot, stream_name),
        ]

    return start_stream(
        warehouse, stream_name, readings, prepare_batch, get_compaction_targets, pace
    )


def line_counts(warehouse: Warehouse, days: Collection[str] | None = None) -> DataFrame:
    """Return the counts for each window and bus line."""
    return warehouse.line_counts.read(days).drop("day_id")


def _extend_sessions(dataset: DailyDataset, readings: DataFrame) -> Write:
    """Upsert the sessions that new readings extend or merge, scanning only the neighbouring day partitions."""
    before, after = (
        collect_set(partition_for_day(day)) for day in live.candidate_session_days()
    )
    partial_df, stats = materialize_with_metrics(
        live.build_partial_sessions(readings), before=before, after=after
    )
    candidates_df = live.find_candidate_sessions(
        dataset.read([live.OVERNIGHT, *stats["before"], *stats["after"]]), partial_df
    )
    return dataset.upsert(
        live.compute_session_changes(partial_df, materialize(candidates_df))
    )


def keep_sessions(
    warehouse: Warehouse, readings: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Sessionize each terminal's readings into periods of continuous reporting. Late data may merge two sessions."""
    stream_name = "sessions"

    def prepare_batch(snapshot: Warehouse, batch_df: DataFrame) -> list[Edit]:
        seen_ids = _open_seen_readings(snapshot, stream_name)
        new_df = seen_ids.flag_new(live.get_distinct_readings(batch_df)).filter(
            "is_new"
        )
        return run_concurrently(
            snapshot.spark,
            lambda: _extend_sessions(snapshot.sessions, new_df),
            lambda: seen_ids.add(new_df),
        )

    def get_compaction_targets(snapshot: Warehouse) -> list[KeyedDataset]:
        return [snapshot.sessions, _open_seen_readings(snapshot, stream_name)]

    return start_stream(
        warehouse, stream_name, readings, prepare_batch, get_compaction_targets, pace
    )


def sessions(warehouse: Warehouse, days: Collection[str] | None = None) -> DataFrame:
    """Return the sessions starting on `days` (all if None), including open ones, each with its preceding gap.

    The gap may start on any earlier day, so only later partitions can be pruned.
    """
    if days is None:
        return live.with_session_gaps(warehouse.sessions.read())
    last_partition = max(map(part_of_day, days), default="")
    partitions = [
        part
        for part in warehouse.sessions.parts()
        if part <= last_partition or part in UNDATED_PARTITIONS
    ]
    return live.with_session_gaps(warehouse.sessions.read(partitions)).filter(
        to_day_id(col("first_time")).isin(*days)
    )
