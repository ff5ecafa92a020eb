"""A versioned manifest of the folders that make up a warehouse's current data.

Spark writes each output to a new folder, which stays invisible to readers until a new manifest version
references it. A job therefore commits all of its outputs atomically, readers get snapshot isolation,
and an interrupted job needs no recovery.
"""

import copy
import json
import threading
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import SparkSession

from fleetcells.sources.files import FileSystemClient

# Streaming jobs publish continuously, so versions are split across subfolders to keep listing fast.
VERSIONS_PER_FOLDER = 1000

_PUBLISHING = threading.Lock()
_ATTEMPTS = 50


class ConflictError(RuntimeError):
    """A concurrent job overwrote the same data. Rerun the job to resolve the conflict."""


class Edit(Protocol):
    """A staged change that takes effect when published."""

    def apply_to(self, state: dict[str, Any]) -> None: ...


@dataclass(frozen=True)
class ProgressMarker:
    """Progress metadata published atomically with the data, such as a stream's last batch."""

    name: str
    value: Any

    def apply_to(self, state: dict[str, Any]) -> None:
        state["marks"][self.name] = self.value


class HighWaterMark(ProgressMarker):
    """A marker that never decreases, regardless of the order in which jobs publish. A value of None is a no-op."""

    def apply_to(self, state: dict[str, Any]) -> None:
        if self.value is not None:
            state["marks"][self.name] = max(
                self.value, state["marks"].get(self.name, self.value)
            )


@dataclass(frozen=True)
class Write:
    """A staged write: new folders by partition, plus the job's snapshot of the partition entries it overwrites."""

    dataset: str
    added: Mapping[str, str]
    replaced: Mapping[str, dict[str, Any]]

    def apply_to(self, state: dict[str, Any]) -> None:
        partitions = state["datasets"].setdefault(self.dataset, {})
        for partition, expected in self.replaced.items():
            current = partitions.get(partition, empty_partition_entry())
            if current["replacements"] != expected["replacements"]:
                raise ConflictError(
                    f"part {partition!r} of {self.dataset} was replaced by another job"
                )
            concurrent_appends = [
                folder
                for folder in current["folders"]
                if folder not in expected["folders"]
            ]
            partitions[partition] = {
                "replacements": current["replacements"] + 1,
                "folders": concurrent_appends,
            }
        for partition, folder in self.added.items():
            partitions.setdefault(partition, empty_partition_entry())["folders"].append(
                folder
            )


def empty_partition_entry() -> dict[str, Any]:
    """Return the manifest entry for a partition that has never been written."""
    return {"replacements": 0, "folders": []}


class Manifest:
    """A snapshot of the manifest at one version. Only `publish` and `refresh` advance it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.root
        self._folder = f"{self.root}/manifest"
        self._state: dict[str, Any] = {"datasets": {}, "marks": {}}
        self.version = 0
        self.refresh()

    @property
    def write_no(self) -> int:
        """The sequence number of the next write, greater than that of any previously published write."""
        return self.version + 1

    def parts(self, dataset: str) -> dict[str, dict[str, Any]]:
        return self._state["datasets"].get(dataset, {})

    def datasets(self) -> list[str]:
        return sorted(self._state["datasets"])

    def mark(self, name: str, default: Any = None) -> Any:
        return self._state["marks"].get(name, default)

    def refresh(self) -> None:
        """Load the latest version to pick up changes published by other jobs."""
        if (latest_version := self._newest_listed()) != self.version:
            self.version, self._state = latest_version, json.loads(
                self.files.read(self._path(latest_version))
            )

    def publish(self, *edits: Edit) -> None:
        """Apply `edits` in order on top of the latest version and commit them atomically."""
        with _PUBLISHING:
            for _ in range(_ATTEMPTS):
                self.refresh()
                state = copy.deepcopy(self._state)
                for edit in edits:
                    edit.apply_to(state)
                if self.files.create(self._path(self.version + 1), json.dumps(state)):
                    self.version, self._state = self.version + 1, state
                    return
        raise ConflictError(
            f"could not add a version to {self._folder} in {_ATTEMPTS} attempts"
        )

    def _newest_listed(self) -> int:
        for folder in sorted(self.files.names(self._folder), reverse=True):
            if published := [
                name
                for name in self.files.names(f"{self._folder}/{folder}")
                if name.endswith(".json")
            ]:
                return int(max(published).removesuffix(".json"))
        return 0

    def _path(self, version: int) -> str:
        return (
            f"{self._folder}/{version // VERSIONS_PER_FOLDER:09d}/{version:012d}.json"
        )
