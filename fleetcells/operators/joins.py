"""Joins that tolerate skewed keys and don't assume either side is small enough to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, xxhash64, zeroifnull

from fleetcells.runtime import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to `other` so that Spark can split hot keys across several tasks.

    Spark only splits a skewed join if no other operator reuses its shuffle. An aggregate on the same keys
    just before or after the join would reuse it, keeping each hot key in one task. Adding a hash of
    the keys as an extra join key gives the same result and forces a dedicated shuffle.
    """
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (rows, other))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


@dataclass(frozen=True)
class SizedJoinSide:
    """The materialized smaller side of a join, and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    figures: dict[str, Any]

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` (left) to this side (right), using a broadcast join if it is small, else `skew_join`."""
        if self.is_small:
            return rows.join(broadcast(self.rows), list(keys), how)
        return skew_join(rows, self.rows, keys, how)


def materialize_with_stats(rows: DataFrame, **metrics: Column) -> SizedJoinSide:
    """Materialize flat `rows`, computing their estimated size and the aggregates in `metrics` in the same pass."""
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, lit(16 + 8 * len(rows.columns)))
    rows, stats = materialize_with_metrics(rows, n_bytes=F.sum(row_bytes), **metrics)
    return SizedJoinSide(rows, (stats["n_bytes"] or 0) <= MAX_BROADCAST_BYTES, stats)


def prefilter_by_keys(
    rows: DataFrame, keys: Sequence[Column | str], lookup_keys: DataFrame
) -> DataFrame:
    """Drop rows whose `keys` are not in `lookup_keys`, if a broadcast semi join is possible.

    This avoids shuffling a whole table for a few lookups. It is only an optimization: keys are compared by
    hash, and nothing is dropped when `lookup_keys` is large, so an exact join must still follow.
    """
    hashes = materialize_with_stats(
        lookup_keys.select(xxhash64(*lookup_keys.columns).alias("_wanted"))
    )
    if not hashes.is_small:
        return rows
    return hashes.join_to(
        rows.withColumn("_wanted", xxhash64(*keys)), ["_wanted"], "left_semi"
    ).drop("_wanted")
