"""The result type returned by jobs."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and a run summary small enough for a single log line."""

    rows: DataFrame
    report: dict[str, Any] = field(default_factory=dict)
