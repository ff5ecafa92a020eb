"""Detect hot keys so that several steps can reuse one shuffle.

Aggregates and windows after a repartition reuse its shuffle, but Spark then does no map-side aggregation
or skew splitting. The key distribution is therefore measured first, and only hot keys incur extra shuffles.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from fleetcells.runtime import get_shuffle_partitions

# Hash buckets per shuffle partition used to measure skew, regardless of key cardinality.
BUCKETS_PER_PARTITION = 8
# A bucket is hot if it exceeds this fraction of the average partition size.
HOT_SHARE = 0.5
# Target maximum uncompressed bytes per task. Smaller inputs are still split to keep all cores busy.
TASK_BYTES = 64 * 1024 * 1024
TASKS_PER_CORE = 3


@dataclass(frozen=True)
class KeyDistribution:
    """A dataset's required task count, its hash `bucket` expression, and the buckets too large for one task."""

    n_tasks: int
    bucket: Column
    hot_buckets: list[int]

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot or shares a bucket with a hot key; never null."""
        return self.bucket.isin(self.hot_buckets)


def measure_key_distribution(
    df: DataFrame, keys: Sequence[Column | str]
) -> KeyDistribution:
    """Estimate the size of each hash bucket of `keys`, in a single pass that shuffles only bucket totals."""
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    bucket = pmod(xxhash64(*keys), lit(n_partitions * BUCKETS_PER_PARTITION))
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    sizes = dict(
        df.groupBy(bucket)
        .agg(F.sum(sum(byte_lengths, lit(8 * len(df.columns)))))
        .collect()
    )
    n_bytes = sum(sizes.values())
    n_tasks = max(
        math.ceil(n_bytes / TASK_BYTES),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return KeyDistribution(
        n_tasks,
        bucket,
        [
            bucket_id
            for bucket_id, size in sizes.items()
            if size > HOT_SHARE * n_bytes / n_partitions
        ],
    )


def merge_where(
    df: DataFrame, condition: Column, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `merge` to rows matching `condition` and pass the rest through. Columns that it drops become null."""
    return df.filter(~condition).unionByName(
        merge(df.filter(condition)), allowMissingColumns=True
    )
