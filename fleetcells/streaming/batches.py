"""Exactly-once commits of streaming micro-batches to a warehouse.

Readings can arrive arbitrarily late, so there is no watermark to evict entries from Spark's state store.
State is stored in the warehouse instead, partitioned by day, and each batch reads only the days it touches.
"""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetcells.sources.dataset import KeyedDataset
from fleetcells.sources.manifest import ConflictError, Edit, ProgressMarker
from fleetcells.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger, retry, compaction and retention settings for a stream.

    The stream triggers every `interval_s` seconds or, with `once`, processes the available data and stops.
    Each commit is attempted up to `attempts` times. A partition is compacted when it reaches `max_layers`.
    Superseded files written by the running stream are retained for readers for at least `keep_superseded_s`.
    """

    once: bool = False
    interval_s: int = 300
    attempts: int = 3
    retry_wait_s: float = 5.0
    max_layers: int = 24
    keep_superseded_s: float = 6 * 3600


class _BatchCommitter:
    def __init__(
        self,
        root: str,
        prepare_batch: Callable[[Warehouse, DataFrame], Iterable[Edit]],
        get_compaction_targets: Callable[[Warehouse], Iterable[KeyedDataset]],
        config: Pace,
    ) -> None:
        self._root = root
        self._prepare = prepare_batch
        self._kept = get_compaction_targets
        self._pace = config
        self._warehouse: Warehouse | None = None
        self._superseded_since: dict[str, float] = {}

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        for attempt in range(1, self._pace.attempts + 1):
            try:
                return self._commit(batch_df, batch_id)
            except (PySparkException, Py4JJavaError, OSError, ConflictError):
                if attempt == self._pace.attempts:
                    raise
                log.warning(
                    "batch %d failed on attempt %d and is tried again",
                    batch_id,
                    attempt,
                    exc_info=True,
                )
                time.sleep(self._pace.retry_wait_s * attempt)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self._warehouse = self._warehouse or Warehouse(
            batch_df.sparkSession, self._root
        )
        warehouse.refresh()
        # Commit the batch ID atomically with the data so that replayed batches can be skipped.
        marker_key = "stream." + batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if warehouse.manifest.mark(marker_key, -1) < batch_id:
            warehouse.publish(
                *self._prepare(warehouse, batch_df),
                ProgressMarker(marker_key, batch_id),
            )
        for dataset in self._kept(warehouse):
            if compaction_edits := dataset.compact(self._pace.max_layers):
                warehouse.publish(*compaction_edits)
                self._free_space(warehouse)

    def _free_space(self, warehouse: Warehouse) -> None:
        now = time.monotonic()
        first_seen = {
            folder: self._superseded_since.get(folder, now)
            for folder in warehouse.superseded_folders()
        }
        warehouse.free(
            folder
            for folder in first_seen
            if now - first_seen[folder] >= self._pace.keep_superseded_s
        )
        self._superseded_since = first_seen


def start_stream(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    prepare_batch: Callable[[Warehouse, DataFrame], Iterable[Edit]],
    get_compaction_targets: Callable[[Warehouse], Iterable[KeyedDataset]],
    config: Pace,
) -> StreamingQuery:
    """Start a query that publishes `prepare_batch`'s edits and compacts the datasets from `get_compaction_targets`.

    The checkpoint is stored in the warehouse under `name`, so a restarted stream resumes where it stopped.
    Call `refresh` on a warehouse to see the stream's commits.
    """
    root = warehouse.manifest.root
    trigger = (
        {"availableNow": True}
        if config.once
        else {"processingTime": f"{config.interval_s} seconds"}
    )
    return (
        source_df.writeStream.foreachBatch(
            _BatchCommitter(root, prepare_batch, get_compaction_targets, config)
        )
        .option("checkpointLocation", f"{root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
