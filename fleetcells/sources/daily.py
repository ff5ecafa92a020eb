"""Datasets partitioned by day, where the day is extracted from unvalidated timestamps."""

import re
import zlib
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, get, lit, when

from fleetcells.sources.dataset import KeyedDataset
from fleetcells.sources.manifest import Write

UNDATED_PARTITIONS = tuple(f"undated-{bucket:02d}" for bucket in range(16))

_DATE_PATTERN = "20[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"


def partition_for_day(day: Column) -> Column:
    """Return the name of the partition that holds the rows for `day`."""
    undated_partition = get(
        lit(list(UNDATED_PARTITIONS)),
        (crc32(day) % len(UNDATED_PARTITIONS)).cast("int"),
    )
    return when(
        day.rlike(rf"\A{_DATE_PATTERN}\z") | day.isin(*UNDATED_PARTITIONS), day
    ).otherwise(undated_partition)


def part_of_day(day: str) -> str:
    """Return the partition name for a day string, using the same rules as `partition_for_day`."""
    if re.fullmatch(_DATE_PATTERN, day) or day in UNDATED_PARTITIONS:
        return day
    return UNDATED_PARTITIONS[zlib.crc32(day.encode()) % len(UNDATED_PARTITIONS)]


class DailyDataset(KeyedDataset):
    """A dataset with one partition per date in 2000-2099. Other day values are hashed into `UNDATED_PARTITIONS`.

    This bounds the number of folders created by invalid timestamps, while every row keeps its original day value.
    Methods accept days or partition names; any names they return are partition names.
    """

    @cached_property
    def part(self) -> Column:
        return partition_for_day(col(self.part_by))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return (
            super().read()
            if partitions is None
            else self._only(partitions, super().read(set(map(part_of_day, partitions))))
        )

    def layers(self, partitions: Collection[str] | None = None) -> DataFrame:
        return (
            super().layers()
            if partitions is None
            else self._only(
                partitions, super().layers(set(map(part_of_day, partitions)))
            )
        )

    def replace_days(self, df: DataFrame, days: Collection[str]) -> Write:
        """Overwrite `days` with `df`, which must contain only those days. Other days in their partitions are kept."""
        partitions = set(map(part_of_day, days))
        if shared_partitions := partitions - set(days):
            df = df.unionByName(
                self.read(shared_partitions).filter(~col(self.part_by).isin(*days))
            )
        return self.write(df, order=self.order, replace=partitions)

    def _only(self, days: Collection[str], df: DataFrame) -> DataFrame:
        full_partitions = {day for day in days if part_of_day(day) == day}
        return (
            df
            if full_partitions == set(days)
            else df.filter(self._is_in(full_partitions) | col(self.part_by).isin(*days))
        )

    def _is_in(self, partitions: Collection[str]) -> Column:
        """Build a filter for `partitions`. If all are dates, test the day column directly for predicate pushdown."""
        return (
            self.part
            if set(partitions) & set(UNDATED_PARTITIONS)
            else col(self.part_by)
        ).isin(*partitions)
