"""Data retention: drop expired days."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from fleetcells.operators.cells import ROW_ID_FIELDS
from fleetcells.plans.result import JobResult
from fleetcells.runtime import materialize
from fleetcells.sources.daily import UNDATED_PARTITIONS, DailyDataset
from fleetcells.sources.manifest import Write
from fleetcells.sources.warehouse import Warehouse

_DAY_ID_PATTERN = "[0-9]{8}"


def is_expired(day: Column, cut_off: str) -> Column:
    """Return whether `day` is a day id before `cut_off`. Names that are not day ids never expire."""
    return day.rlike(rf"\A{_DAY_ID_PATTERN}\z") & (day < cut_off)


def _get_expired_names(names: set[str], cut_off: str) -> set[str]:
    return {
        name for name in names if re.fullmatch(_DAY_ID_PATTERN, name) and name < cut_off
    }


def _drop_expired(dataset: DailyDataset, cut_off: str) -> list[Write]:
    """Clear expired date partitions, and rewrite undated partitions that contain expired ids such as 19700101."""
    partitions = dataset.parts()
    expired_filter = is_expired(col("day_id"), cut_off)
    writes = [dataset.clear(_get_expired_names(partitions, cut_off))]
    undated_with_expired = (
        dataset.layers(partitions & set(UNDATED_PARTITIONS))
        .filter(expired_filter)
        .select(dataset.part)
        .distinct()
    )
    if partitions_to_rewrite := [
        partition for (partition,) in undated_with_expired.collect()
    ]:
        writes.append(
            dataset.replace_days(
                dataset.read(partitions_to_rewrite).filter(~expired_filter),
                partitions_to_rewrite,
            )
        )
    return writes


def compute_day_sizes(
    catalog: DataFrame, cells: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute `has_table`, `n_rows`, `n_cells` and `n_docs` for each `day_id` present in any input."""
    row_metrics = (
        cells.groupBy(*ROW_ID_FIELDS)
        .count()
        .selectExpr("table_name", "false", "1", "count", "0")
    )
    metrics = catalog.selectExpr("table_name", "true", "0", "0", "0").union(row_metrics)
    metrics = metrics.union(documents.selectExpr("day_id", "false", "0", "0", "1"))
    count_columns = "n_rows", "n_cells", "n_docs"
    by_day = metrics.toDF("day_id", "has_table", *count_columns).groupBy("day_id")
    return by_day.agg(
        bool_or("has_table").alias("has_table"),
        *(F.sum(name).alias(name) for name in count_columns),
    )


def expire_days(warehouse: Warehouse, *, cut_off: str) -> JobResult:
    """Atomically drop the tables, documents and logged index actions for days before `cut_off`.

    Snapshots and adopted files are retained. Unreferenced folders written through this `warehouse` instance
    are deleted and reported as `freed`. The library never deletes output from other runs: those folders are
    reported as `removable` and can be deleted when no job is running. Returns `compute_day_sizes` for the
    dropped data.
    """
    if not re.fullmatch(_DAY_ID_PATTERN, cut_off):
        raise ValueError(
            f"the cut-off must be a day id such as 20230510, not {cut_off!r}"
        )
    store, index = warehouse.store, warehouse.index
    expired_tables = _get_expired_names(
        store.catalog.parts() | store.stored.parts() | store.markers.parts(), cut_off
    )
    candidate_docs = index.documents(
        {*_get_expired_names(index.stored.parts(), cut_off), *UNDATED_PARTITIONS}
    )
    expired_docs = candidate_docs.filter(is_expired(col("day_id"), cut_off))
    expired_sizes = materialize(
        compute_day_sizes(
            store.catalog.read(expired_tables),
            store.cells(expired_tables),
            expired_docs,
        )
    )

    index_writes = [
        *_drop_expired(index.stored, cut_off),
        *_drop_expired(warehouse.index_log, cut_off),
    ]
    warehouse.publish(*store.drop(expired_tables), *index_writes)
    superseded = warehouse.superseded_folders()
    freed = warehouse.free(superseded)
    report = {
        "dropped": sorted(expired_tables),
        "freed": freed,
        "removable": sorted(set(superseded) - set(freed)),
    }
    return JobResult(expired_sizes, report)
