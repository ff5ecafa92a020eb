"""Each stream's result must match batch SQL over its full input, regardless of batching and delivery order."""

import os
import shutil
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetcells import Warehouse
from fleetcells.plans.tables import create_tables
from fleetcells.queries import streams_sql
from fleetcells.sources.tables import stream_parquet
from fleetcells.streaming import feed, mutations, raw_days
from fleetcells.streaming.batches import Pace
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    BUS,
    DAY,
    NEXT_DAY,
    delete,
    put,
    make_raw_line,
    make_reading,
    format_timestamp,
    write_parquet,
)
from tests.support.warehouses import (
    failing_publish,
    write_terminal_directory,
    read_quarantined_records,
    reopen_warehouse,
)

RUN_ONCE = Pace(once=True, attempts=1, retry_wait_s=0)
KEY = f"{BUS} 08:00:00"
TIME_ENTRY = ("GPSDATA", "GPSSJ", None, format_timestamp(DAY, "08:00:00"))


@dataclass(frozen=True)
class StreamCase:
    start: Callable
    source: str
    adopted: tuple[str, ...]
    read: Callable
    statement: str


STREAM_CASES = [
    StreamCase(
        mutations.keep_index,
        "mutations",
        ("bus_info", "index_docs"),
        lambda warehouse: warehouse.index.documents(),
        streams_sql.STREAM_INDEX_UPKEEP,
    ),
    StreamCase(
        mutations.keep_store,
        "mutations",
        ("store_cells",),
        lambda warehouse: warehouse.store.newest(),
        streams_sql.STREAM_STORE_UPKEEP,
    ),
    StreamCase(
        raw_days.keep_day_tables,
        "raw_lines",
        (),
        raw_days.day_rows,
        streams_sql.STREAM_RAW_DAYS,
    ),
    StreamCase(
        raw_days.keep_day_tables,
        "raw_lines",
        ("store_tables", "bus_info"),
        raw_days.indexed_rows,
        streams_sql.STREAM_RAW_DAYS_TO_STORE_AND_INDEX,
    ),
    StreamCase(
        feed.keep_positions,
        "gps_readings",
        ("bus_info",),
        feed.positions,
        streams_sql.STREAM_LATEST_POSITIONS,
    ),
    StreamCase(
        feed.keep_line_counts,
        "gps_readings",
        ("bus_info",),
        feed.line_counts,
        streams_sql.STREAM_LINE_COUNTS,
    ),
    StreamCase(
        feed.keep_sessions,
        "gps_readings",
        (),
        feed.sessions,
        streams_sql.STREAM_TERMINAL_SESSIONS,
    ),
]


@pytest.mark.parametrize("case", STREAM_CASES, ids=lambda case: case.start.__name__)
def test_result_is_unaffected_by_batching_old_files_restarts_and_compaction(
    awkward, tmp_path, case
):
    warehouse = Warehouse(awkward.spark, str(tmp_path / "warehouse"))
    input_dir = tmp_path / "inbox"
    warehouse.adopt(awkward.folder, *case.adopted)
    first_file, *remaining_files = sorted(
        Path(awkward.folder, f"{case.source}.parquet").iterdir()
    )
    input_dir.mkdir()

    def run_stream(config):
        case.start(
            warehouse,
            stream_parquet(awkward.spark, str(input_dir), case.source, 1),
            config,
        ).awaitTermination()

    # The first micro-batch is published but not committed to the checkpoint, so it is replayed on restart.
    shutil.copy(first_file, input_dir)
    with failing_publish(takes_effect=True), pytest.raises(StreamingQueryException):
        run_stream(RUN_ONCE)
    a_month_ago = time.time() - 30 * 86400
    for file, max_layers in zip(remaining_files, (2, 24), strict=True):
        os.utime(shutil.copy(file, input_dir), (a_month_ago, a_month_ago))
        run_stream(replace(RUN_ONCE, max_layers=max_layers))
    assert_same_rows(
        case.read(reopen_warehouse(warehouse)), awkward.sql(case.statement)
    )


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes a new input file and runs a stream until it has caught up."""
    input_dir = tmp_path / "inbox"

    def write_and_process(start_stream, table, rows, config=RUN_ONCE):
        write_parquet(input_dir / f"{time.time_ns()}.parquet", rows, table)
        start_stream(
            warehouse, stream_parquet(spark, str(input_dir), table), config
        ).awaitTermination()
        warehouse.refresh()

    return write_and_process


@pytest.mark.parametrize("takes_effect", [False, True])
def test_failed_commit_is_retried_without_double_counting(
    warehouse, deliver, takes_effect
):
    with failing_publish(takes_effect=takes_effect):
        deliver(
            feed.keep_line_counts,
            "gps_readings",
            [make_reading(1, BUS, 0)],
            replace(RUN_ONCE, attempts=2),
        )
    assert_same_rows(
        feed.line_counts(warehouse).select("n_readings", "n_terminals"), [(1, 1)]
    )


def test_late_reading_merges_two_sessions(warehouse, deliver):
    initial_readings = [make_reading(1, BUS, 0), make_reading(2, BUS, 1200)]
    deliver(feed.keep_sessions, "gps_readings", initial_readings)
    assert_same_rows(
        feed.sessions(warehouse).select("n_readings", "silent_before_s"),
        [(1, None), (1, 1200.0)],
    )
    deliver(
        feed.keep_sessions,
        "gps_readings",
        [*initial_readings, make_reading(3, BUS, 600)],
    )
    assert_same_rows(
        feed.sessions(warehouse).select("n_readings", "silent_before_s"), [(3, None)]
    )


def test_session_spanning_midnight_is_stored_as_one_row(warehouse, deliver):
    midnight, day_s = 16 * 3600, 24 * 3600
    offsets_s = [
        0,
        midnight - 500,
        midnight + 500,
        midnight + day_s + 500,
        midnight + 2 * day_s,
    ]
    deliver(
        feed.keep_sessions,
        "gps_readings",
        [make_reading(n, BUS, seconds) for n, seconds in enumerate(offsets_s)],
    )
    deliver(feed.keep_sessions, "gps_readings", [make_reading(8, BUS, midnight)])
    deliver(feed.keep_sessions, "gps_readings", [make_reading(9, BUS, midnight + 1100)])
    assert sorted(row.n_readings for row in warehouse.sessions.read().collect()) == [
        1,
        1,
        1,
        4,
    ]
    assert_same_rows(
        feed.sessions(warehouse, ["20230524"]).select("silent_before_s"),
        [(day_s - 600.0,)],
    )


def test_missing_column_family_does_not_block_other_days(warehouse, deliver):
    create_tables(warehouse, [NEXT_DAY], families=["META"])
    write_terminal_directory(warehouse, {BUS: "1路"})
    line = make_raw_line(BUS, "08:00:00")
    lines = [(None, f"gps_history_{day}", "gw.csv", line) for day in (DAY, NEXT_DAY)]
    for _ in range(2):
        deliver(raw_days.keep_day_tables, "raw_lines", lines)
    assert_same_rows(
        raw_days.day_rows(warehouse).select("day_id", "n_lines"), [(DAY, 2)]
    )
    assert_same_rows(
        warehouse.index.documents(),
        [(DAY, KEY, BUS, format_timestamp(DAY, "08:00:00"), "1路")],
    )
    assert read_quarantined_records(warehouse) == [("family_missing", line)] * 2


@pytest.mark.parametrize(("keep_s", "is_freed"), [(0, True), (3600, False)])
def test_stream_deletes_superseded_layers_after_retention_period(
    spark, warehouse, tmp_path, keep_s, is_freed
):
    for n in range(3):
        write_parquet(
            tmp_path / "inbox" / f"{n}.parquet",
            [make_reading(n, BUS, n)],
            "gps_readings",
        )
    readings_df = stream_parquet(
        spark, str(tmp_path / "inbox"), "gps_readings", files_per_batch=1
    )
    feed.keep_positions(
        warehouse,
        readings_df,
        replace(RUN_ONCE, max_layers=2, keep_superseded_s=keep_s),
    ).awaitTermination()
    assert (reopen_warehouse(warehouse).superseded_folders() == []) == is_freed
    assert_same_rows(
        feed.positions(reopen_warehouse(warehouse)).select("reading_id"), [(2,)]
    )


def test_document_retains_bus_line_until_cleared_by_late_delete(warehouse, deliver):
    def get_line_names():
        return [document.xlmc for document in warehouse.index.documents().collect()]

    write_terminal_directory(warehouse, {BUS: "1路"})
    deliver(mutations.keep_index, "mutations", [put(1, KEY, TIME_ENTRY)])
    write_terminal_directory(warehouse, {})
    deliver(
        mutations.keep_index,
        "mutations",
        [put(3, KEY, TIME_ENTRY), put(4, "short", TIME_ENTRY)],
    )
    assert get_line_names() == ["1路"]
    assert [reason for reason, _ in read_quarantined_records(warehouse)] == [
        "short_key"
    ]
    deliver(mutations.keep_index, "mutations", [delete(2, KEY, ("META", "NOTE"))])
    assert get_line_names() == [None]


def test_running_stream_commits_at_trigger_interval(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = mutations.keep_index(
        warehouse,
        stream_parquet(spark, str(input_dir), "mutations"),
        Pace(interval_s=1),
    )
    try:
        write_parquet(tmp_path / "sent.parquet", [put(1, KEY, TIME_ENTRY)], "mutations")
        (input_dir / "sent.parquet").hardlink_to(tmp_path / "sent.parquet")
        query.processAllAvailable()
        assert (
            query.isActive
            and reopen_warehouse(warehouse).index.documents().count() == 1
        )
    finally:
        query.stop()
