"""Rejected records, stored by rejection reason so that they can be fixed and reprocessed."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fleetcells.operators.joins import skew_join
from fleetcells.sources.dataset import KeyedDataset
from fleetcells.sources.manifest import Manifest, Write

_SCHEMA = (
    "job string, reason string, origin string, file_name string, record_id bigint, record string, write_no bigint, "
    "is_streamed boolean"
)


@dataclass(frozen=True)
class QuarantinedBatch:
    """Rejected records, written and ready to publish."""

    write: Write
    n_records: int

    def apply_to(self, state: dict[str, Any]) -> None:
        self.write.apply_to(state)


def _deduplicate_rejects(records: DataFrame) -> DataFrame:
    """Deduplicate identical records from the same file, keeping those from the latest run that rejected them.

    Record IDs can't serve as the deduplication key because a line's ID depends on which other files were
    read with it. Streaming jobs read each line once, so their records are never superseded.
    """
    dedup_key = "struct(job, reason, origin, file_name, record, if(is_streamed, write_no, NULL))"
    keyed_df = records.withColumn("_identity", expr(f"sha2(to_json({dedup_key}), 256)"))
    latest_runs = keyed_df.groupBy("_identity").agg(F.max("write_no").alias("write_no"))
    return (
        skew_join(keyed_df, latest_runs, ["_identity", "write_no"], "left_semi")
        .select(*records.columns)
        .distinct()
    )


class Quarantine(KeyedDataset):
    """Rejected records from all jobs, partitioned by reason. Full or partial reruns add no duplicates.

    `origin` is a record's source folder, day or table, and `write_no` identifies the latest run that rejected it.
    """

    def __init__(self, manifest: Manifest) -> None:
        super().__init__(
            manifest,
            "quarantine",
            _SCHEMA,
            "reason",
            _deduplicate_rejects,
            ["job", "origin"],
        )

    def add_lines(
        self, job: str, rejects: DataFrame, *, is_streamed: bool = False
    ) -> QuarantinedBatch:
        """Quarantine parsed lines of any type. Each must have a `reason`."""
        origin_cols = [
            col(name) for name in ("folder_name", "day_id") if name in rejects.columns
        ]
        return self.add(
            job,
            rejects,
            origin=origin_cols[0] if origin_cols else None,
            file_name=col("file_name"),
            record_id=col("line_id"),
            record=col("line_text"),
            is_streamed=is_streamed,
        )

    def add_mutations(self, job: str, rejects: DataFrame) -> QuarantinedBatch:
        """Quarantine mutations as JSON, deduplicated by `seq`. Each must have a `reason`."""
        record = expr(
            "to_json(struct(seq, stamp_ms, table_name, row_key, op, entries))"
        )
        deduplicated_df = rejects.dropDuplicates(["seq"])
        return self.add(
            job,
            deduplicated_df,
            origin=col("table_name"),
            record_id=col("seq"),
            record=record,
        )

    def add(
        self,
        job: str,
        rejects: DataFrame,
        *,
        record: Column,
        origin: Column | None = None,
        file_name: Column | None = None,
        record_id: Column | None = None,
        is_streamed: bool = False,
    ) -> QuarantinedBatch:
        """Quarantine rejected rows. Each must have a `reason`."""
        records = rejects.select(
            lit(job).alias("job"),
            expr(f"{self.manifest.write_no}L AS write_no"),
            "reason",
            lit(origin).cast("string").alias("origin"),
            lit(file_name).cast("string").alias("file_name"),
            lit(record_id).cast("bigint").alias("record_id"),
            record.alias("record"),
            lit(is_streamed).alias("is_streamed"),
        )
        observation = Observation()
        # Rejects are few but spread across all tasks, so rebalance to avoid writing one small file per task.
        write = self.write(
            records.hint("rebalance").observe(observation, expr("count(*) AS n"))
        )
        return QuarantinedBatch(write, observation.get["n"])
