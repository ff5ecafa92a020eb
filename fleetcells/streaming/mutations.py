"""Streaming jobs that apply puts and deletes in `seq` order, regardless of late or duplicate delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetcells.operators.documents import build_index_actions, find_unindexable_puts
from fleetcells.runtime import run_concurrently
from fleetcells.sources.manifest import Edit
from fleetcells.sources.warehouse import Warehouse
from fleetcells.streaming.batches import Pace, start_stream


def _prepare_index_batch(warehouse: Warehouse, mutations: DataFrame) -> list[Edit]:
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.index.apply(
            build_index_actions(mutations, warehouse.bus_info.read())
        ),
        lambda: warehouse.quarantine.add_mutations(
            "keep_index", find_unindexable_puts(mutations)
        ),
        lambda: warehouse.index.stored.reach(mutations),
    )


def keep_index(
    warehouse: Warehouse, mutations: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Apply the mutations to the search index, enriched with each terminal's bus line as of processing time.

    Puts whose key or timestamp is too short are skipped and quarantined.
    """
    return start_stream(
        warehouse,
        "index",
        mutations,
        _prepare_index_batch,
        lambda snapshot: [snapshot.index.stored, snapshot.quarantine],
        pace,
    )


def keep_store(
    warehouse: Warehouse, mutations: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Apply the mutations to the stored tables."""
    return start_stream(
        warehouse,
        "store",
        mutations,
        lambda snapshot, batch_df: snapshot.store.apply(batch_df),
        lambda snapshot: [snapshot.store.stored, snapshot.store.markers],
        pace,
    )
