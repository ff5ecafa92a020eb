"""Run every query at simulated scale on skewed tables, where a quarter of the rows share one key.

All thresholds are scaled down so that nothing can be broadcast and no hot key fits in a single task.
Bulk loads use `in_pieces`, as any table with a hot region must: otherwise one task writes each region's file.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from fleetcells.operators import days, joins, layout, ordered, ranges
from fleetcells.queries.named import named_queries
from fleetcells.sources import store, text
from tests.support.events import WORK_LABEL_PROPERTY, read_event_log_metrics
from tests.support.hot import write_skewed_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.maxPartitionBytes": "1m",
}
LIMIT_OVERRIDES = [
    (joins, "MAX_BROADCAST_BYTES", 0),
    (ordered, "SLICE_ROWS", 128),
    (days, "SLICE_ROWS", 128),
    (ranges, "BLOCK_ROWS", 32),
    (text, "MAX_LINES_PER_FILE", 500),
]
SMALL_ROW_COUNT = 1500
MAX_TASK_SHARE = 0.2

# This query collects all readings for a key into one row, so skew is unavoidable.
SKEW_EXEMPT_QUERIES = {"readings_per_key"}


def arrange_in_pieces(records, tables, chosen):
    return layout.arrange_in_files(records, tables, replace(chosen, in_pieces=True))


@pytest.fixture(scope="module")
def work(spark, sample, tmp_path_factory):
    skewed_dir = tmp_path_factory.mktemp("hot")
    write_skewed_tables(sample.folder, skewed_dir)
    session = spark.newSession()
    for key, value in SPARK_CONF.items():
        session.conf.set(key, value)

    def run_query(name):
        spark.sparkContext.setLocalProperty(WORK_LABEL_PROPERTY, name)
        named_queries()[name](session, str(skewed_dir)).write.format("noop").mode(
            "overwrite"
        ).save()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for override in LIMIT_OVERRIDES:
            patch.setattr(*override)
        patch.setattr(store, "arrange_in_files", arrange_in_pieces)
        list(pool.map(run_query, named_queries()))
    return read_event_log_metrics(spark)


@pytest.mark.parametrize("name", sorted(named_queries().keys() - SKEW_EXEMPT_QUERIES))
def test_hot_keys_do_not_cause_task_skew(work, name):
    stage_sizes = [
        (max(task_rows), sum(task_rows))
        for task_rows in work[name].shuffled_rows.values()
    ]
    assert [
        (peak, total)
        for peak, total in stage_sizes
        if peak > max(SMALL_ROW_COUNT, MAX_TASK_SHARE * total)
    ] == []


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_queries_avoid_cross_joins_and_row_at_a_time_python_udfs(work, operator):
    assert [
        name
        for name in named_queries()
        if any(operator in plan for plan in work[name].plans)
    ] == []


@pytest.mark.parametrize(
    ("name", "in_scan"),
    [
        ("scan_version_range", "GreaterThanOrEqual(cell_version,1683633600000)"),
        ("read_cells_filtered", "StringStartsWith(qualifier,ALARM_)"),
        ("read_families", "In(family, [AUDIT,META])"),
        ("rebuild_index_from_store", "EqualTo(qualifier,GPSSJ)"),
        ("bulk_load_days", "In(day_id, [20230510,20230511])"),
        (
            "approx_hot_terminals",
            "ReadSchema: struct<zdbh:string,received_at:timestamp_ntz>",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(work, name, in_scan):
    assert any(in_scan in plan for plan in work[name].plans)
