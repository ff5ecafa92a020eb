"""The warehouse: all datasets persisted by the jobs, under a single root folder."""

from collections.abc import Iterable
from operator import attrgetter

from pyspark.sql import SparkSession

from fleetcells.operators import live
from fleetcells.sources.daily import DailyDataset
from fleetcells.sources.dataset import PART_PREFIX, Dataset, KeyedDataset
from fleetcells.sources.files import FileSystemClient
from fleetcells.sources.index import Index
from fleetcells.sources.manifest import Edit, Manifest
from fleetcells.sources.quarantine import Quarantine
from fleetcells.sources.store import Store
from fleetcells.sources.tables import SCHEMAS, table_path
from fleetcells.sources.text import DayFiles

# Maps each input table that can bootstrap a warehouse to its target dataset.
ADOPTABLE = {
    "day_lines": attrgetter("day_files"),
    "store_tables": attrgetter("store.catalog"),
    "store_cells": attrgetter("store.stored"),
    "index_docs": attrgetter("index.stored"),
    "bus_info": attrgetter("bus_info"),
    "bus_line": attrgetter("bus_line"),
}


class Warehouse:
    """A warehouse snapshot, taken on open and updated whenever this instance refreshes or publishes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.manifest = manifest = Manifest(spark, root)

        self.day_files = DayFiles(manifest, "day_files")
        self.exports = DayFiles(manifest, "exports")
        self.quarantine = Quarantine(manifest)

        self.store = Store(manifest, "store")
        self.byte_store = Store(manifest, "byte_store", "binary")
        self.archive = Store(manifest, "archive")

        self.bus_info = Dataset(manifest, "bus_info", SCHEMAS["bus_info"])
        self.bus_line = Dataset(manifest, "bus_line", SCHEMAS["bus_line"])
        self.index = Index(manifest)
        self.index_log = DailyDataset(
            manifest,
            "index_log",
            f"seq bigint, index_op string, {SCHEMAS['index_docs']}",
            "day_id",
            lambda actions: actions.dropDuplicates(["seq"]),
            ["seq"],
        )

        self.positions = KeyedDataset(
            manifest,
            "positions",
            live.POSITIONS_SCHEMA,
            None,
            live.latest_per_terminal,
            ["zdbh"],
        )
        self.line_counts = DailyDataset(
            manifest,
            "line_counts",
            live.COUNTS_SCHEMA,
            "day_id",
            live.add_counts,
            ["window_start", "xlmc"],
        )
        self.sessions = DailyDataset(
            manifest,
            "sessions",
            live.SESSIONS_SCHEMA,
            "day_id",
            live.add_sessions,
            ["zdbh", "first_us"],
        )

    def publish(self, *edits: Edit) -> None:
        """Atomically commit the edits returned by the write methods."""
        self.manifest.publish(*edits)

    def refresh(self) -> None:
        """Reload the manifest to pick up commits from other jobs."""
        self.manifest.refresh()

    def adopt(self, data_dir: str, *table_names: str) -> None:
        """Register existing tables by their `ADOPTABLE` names. Their files are never copied or modified."""
        data_root = FileSystemClient(self.spark, data_dir).root
        self.publish(
            *(
                ADOPTABLE[name](self).adopt(table_path(data_root, name))
                for name in table_names
            )
        )

    def current_folders(self) -> dict[str, dict[str, list[str]]]:
        """Return the folders in the current snapshot, keyed by dataset and partition."""
        return {
            name: Dataset(self.manifest, name, "").folders()
            for name in self.manifest.datasets()
        }

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders: replaced, never published, or about to be published by a running job."""
        fs = self.manifest.files
        superseded = []
        for name, partitions in self.current_folders().items():
            current = {folder for folders in partitions.values() for folder in folders}
            for write_dir in (
                f"{fs.root}/{name}/{entry}" for entry in fs.names(f"{fs.root}/{name}")
            ):
                written = {
                    f"{write_dir}/{child}"
                    for child in fs.names(write_dir)
                    if child.startswith(PART_PREFIX)
                }
                superseded += written - current if written & current else [write_dir]
        return sorted(superseded)

    def free(self, superseded: Iterable[str]) -> list[str]:
        """Delete the given `superseded_folders` that were written by this instance, and return their paths.

        Folders from other runs are never deleted, as they may still have active writers or readers.
        """
        current = {
            folder
            for parts in self.current_folders().values()
            for paths in parts.values()
            for folder in paths
        }
        in_use = current | {folder.rpartition("/")[0] for folder in current}
        deletable = [
            folder
            for folder in superseded
            if folder not in in_use and self.manifest.files.is_own(folder)
        ]
        for folder in sorted(deletable, reverse=True):
            self.manifest.files.discard(folder)
        return deletable
