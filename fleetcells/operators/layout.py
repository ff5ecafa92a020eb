"""Partition rows or cells into the sorted files of a bulk load."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod

from fleetcells.functions.literals import lookup_value
from fleetcells.operators.joins import materialize_with_stats
from fleetcells.operators.regions import (
    BYTES_PER_READING,
    REGION_BYTES,
    Tables,
    has_column_family,
    with_region,
)

MAX_FILES_PER_REGION = 32
# Twice the target number of readings per region. Loads with more readings per file are reported.
LARGE_FILE_READINGS = 2 * REGION_BYTES // BYTES_PER_READING

FILE = ("table_name", "family", "region", "file_no")


@dataclass(frozen=True)
class BulkLoadLayout:
    """The file layout of a bulk load, independent of the load's size.

    Each region and family gets `files_per_region` files, at most 32, and each file is written by one
    task. With `in_pieces`, the files are split at row boundaries into one key range per task, so
    that even an unsplit table is written in parallel. A file's pieces are ordered by name.
    """

    files_per_region: int = 1
    in_pieces: bool = False

    def __post_init__(self) -> None:
        if self.files_per_region < 1:
            raise ValueError(
                f"files_per_region must be at least 1, not {self.files_per_region}"
            )

    @property
    def n_files(self) -> int:
        return min(self.files_per_region, MAX_FILES_PER_REGION)

    def oversized(self, tables: Tables, n_readings: Mapping[str, int]) -> list[str]:
        """Return the tables that need more regions, more files or `in_pieces` for a load of `n_readings`."""
        capacity = {
            name: LARGE_FILE_READINGS * self.n_files * (len(t.split_keys) + 1)
            for name, t in tables.items()
        }
        return (
            []
            if self.in_pieces
            else sorted(name for name in tables if n_readings[name] > capacity[name])
        )


def arrange_in_files(
    records: DataFrame, tables: Tables, layout: BulkLoadLayout
) -> DataFrame:
    """Add `region` and `file_no`, and repartition so that each file or file piece is in a single partition.

    A record is a cell or a row's entire `family`. Records in families that their table doesn't declare
    are dropped. `file_no` is deterministic and the same for all records of a row.
    """
    valid_records = records.filter(has_column_family(tables, col("family")))
    assigned = with_region(valid_records, tables).withColumn(
        "file_no", pmod(F.hash("row_key"), lit(layout.n_files))
    )
    if layout.in_pieces:
        return assigned.repartitionByRange(*FILE, "row_key")
    return _partition_round_robin(assigned, tables, layout.n_files)


def _partition_round_robin(
    records: DataFrame, tables: Tables, files_per_region: int
) -> DataFrame:
    """Assign each of a region's files its own partition. Hashing would cause collisions and empty partitions."""
    *region_offsets, n_regions = accumulate(
        (len(table.split_keys) + 1 for table in tables.values()), initial=0
    )
    region_no = lookup_value(
        "table_name", dict(zip(tables, region_offsets)), "int"
    ) + col("region")
    n_tasks = max(1, n_regions * files_per_region)
    return records.repartitionById(
        n_tasks, region_no * files_per_region + col("file_no")
    )


def with_file_position(loaded: DataFrame) -> DataFrame:
    """Add `pos` to cells read back from a bulk load: the one-based position in their file, across its pieces."""
    parent_dirs = [path.rpartition("/")[0] for path in loaded.inputFiles()]
    if len(set(parent_dirs)) == len(parent_dirs):
        return loaded.withColumn("pos", col("row_index") + 1)
    file_window = Window.partitionBy(*FILE).orderBy(length("file_name"), "file_name")
    piece_sizes = loaded.groupBy(*FILE, "file_name").count()
    offsets = materialize_with_stats(
        piece_sizes.withColumn(
            "n_before", F.sum("count").over(file_window) - col("count")
        )
    )
    return offsets.join_to(loaded, [*FILE, "file_name"]).selectExpr(
        *loaded.columns, "n_before + row_index + 1 AS pos"
    )
