"""Streaming deduplication state that prevents double counting, however late a duplicate arrives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from fleetcells.operators.joins import prefilter_by_keys
from fleetcells.runtime import materialize, materialize_with_metrics
from fleetcells.sources.daily import DailyDataset
from fleetcells.sources.manifest import Write
from fleetcells.sources.warehouse import Warehouse


class SeenKeys(DailyDataset):
    """Keys partitioned by `day`, each written once so layers need no merging. `key` maps columns to data types."""

    def __init__(
        self, warehouse: Warehouse, name: str, day: str, key: Mapping[str, str]
    ) -> None:
        schema = ", ".join(
            f"{column} {data_type}"
            for column, data_type in {day: "string", **key}.items()
        )
        super().__init__(
            warehouse.manifest, name, schema, day, lambda df: df, list(key)
        )

    def flag_new(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and add an `is_new` flag for unseen keys. Keys in `df` must be unique.

        The state scan is pruned to the days in `df` and to the min/max range of its first key column.
        """
        keys, first_key = self.order, col(self.order[0])
        df, stats = materialize_with_metrics(
            df, days=collect_set(self.part), low=F.min(first_key), high=F.max(first_key)
        )
        if not self.folders(stats["days"]):
            return df.withColumn("is_new", lit(True))
        candidates_df = self.layers(stats["days"]).filter(
            first_key.between(stats["low"], stats["high"])
        )
        seen_df = prefilter_by_keys(candidates_df, keys, df.select(*keys)).select(
            *keys, lit(False).alias("is_new")
        )
        return materialize(df.join(seen_df, keys, "left").fillna({"is_new": True}))

    def add(self, flagged_df: DataFrame) -> Write:
        """Write the keys that `flag_new` marked as new."""
        return self.upsert(
            flagged_df.filter("is_new").select(self.part_by, *self.order), unique=True
        )
