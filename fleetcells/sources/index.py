"""The search index, with documents keyed by `day_id` and `row_key` and partitioned by day."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fleetcells.operators.cells import STAMP_TYPE, stamp
from fleetcells.operators.documents import (
    DOCUMENT_FIELDS,
    DOCUMENT_ID_FIELDS,
    to_change_records,
    merge_changes,
)
from fleetcells.sources.daily import DailyDataset
from fleetcells.sources.manifest import Manifest, Write
from fleetcells.sources.tables import SCHEMAS


class _DocumentDataset(DailyDataset):
    def _merged(self, partitions: Collection[str]) -> DataFrame:
        """Merge only the documents changed by delta layers.

        As long as the deltas are small enough for Spark to broadcast, the rest of each day's base layer
        avoids a shuffle. Search filters are pushed down to the base layer scan.
        """
        folders = self.folders(partitions)
        delta_start = {day: int(day not in self._adopted_parts()) for day in folders}
        base = self._with_adopted(
            [paths[0] for day, paths in folders.items() if delta_start[day]], partitions
        )
        deltas = self._read_folders(
            path for day, paths in folders.items() for path in paths[delta_start[day] :]
        )
        unchanged, changed = (
            base.join(deltas, list(DOCUMENT_ID_FIELDS), how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged.unionByName(self.merge(changed.unionByName(deltas)))


class Index:
    """The search index. Write methods return edits to publish, and batch writes require unique document IDs."""

    def __init__(self, manifest: Manifest) -> None:
        schema = f"{SCHEMAS['index_docs']}, deleted boolean, stamp {STAMP_TYPE}, line_stamp {STAMP_TYPE}"
        self.stored = _DocumentDataset(
            manifest, "index_docs", schema, "day_id", merge_changes, ["row_key"]
        )

    def documents(
        self, days: Collection[str] | None = None, *, with_write_no: bool = False
    ) -> DataFrame:
        """Return the documents for `days` (default: all), optionally with each one's latest `write_no`."""
        active_df = self.stored.read(days).filter("deleted IS NOT TRUE")
        return active_df.select(
            *DOCUMENT_FIELDS, *(["stamp.write_no"] if with_write_no else [])
        )

    def upsert(
        self,
        documents: DataFrame,
        *,
        keep_line: bool = False,
        deleted: Column | None = None,
    ) -> Write:
        """Upsert documents, deleting those that match the `deleted` condition.

        With `keep_line`, an incoming document with no line retains its existing line.
        """
        return self.stored.upsert(
            self._batch(documents, keep_line, deleted), unique=True
        )

    def delete(self, ids: DataFrame) -> Write:
        """Delete documents by `day_id` and `row_key`."""
        null_exprs = [
            f"string(NULL) AS {name}"
            for name in DOCUMENT_FIELDS
            if name not in DOCUMENT_ID_FIELDS
        ]
        return self.upsert(
            ids.selectExpr(*DOCUMENT_ID_FIELDS, *null_exprs), deleted=lit(True)
        )

    def replace_days(
        self, documents: DataFrame, days: Collection[str] | None = None
    ) -> Write:
        """Overwrite `days` (default: the entire index) with `documents`, which must all belong to those days."""
        if days is None:
            return self.stored.write(
                self._batch(documents),
                order=self.stored.order,
                replace=self.stored.parts(),
            )
        return self.stored.replace_days(self._batch(documents), days)

    def apply(self, actions: DataFrame) -> Write:
        """Apply actions from `documents.build_index_actions` in `seq` order, tolerating replays and late arrivals."""
        changes = to_change_records(
            actions.filter("index_op != 'skip'"),
            stamp(col("seq")),
            deleted=col("index_op") == "delete",
            keep_line=True,
        )
        return self.stored.upsert(changes)

    def _batch(
        self,
        documents: DataFrame,
        keep_line: bool = False,
        deleted: Column | None = None,
    ) -> DataFrame:
        deleted = lit(False) if deleted is None else deleted
        return to_change_records(
            documents, self.stored.batch_stamp(), deleted=deleted, keep_line=keep_line
        )
