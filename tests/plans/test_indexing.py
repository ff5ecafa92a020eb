"""Tests for the directory and index jobs. The malformed lines are synthetic."""

import pytest

from fleetcells.plans import daily, directories, indexing, searching
from fleetcells.plans.tables import create_tables
from fleetcells.sources.daily import UNDATED_PARTITIONS
from tests.support.compare import assert_same_rows
from tests.support.events import read_event_log_metrics, named_work
from tests.support.frames import (
    BUS,
    DAY,
    NEXT_DAY,
    OTHER_BUS,
    UNLISTED_BUS,
    make_day_line,
    day_lines,
    delete,
    directory_lines,
    frame,
    put,
    make_raw_line,
    raw_lines,
    format_timestamp,
)
from tests.support.warehouses import (
    add_cells,
    add_documents,
    failing_publish,
    write_terminal_directory,
    read_longitudes,
    read_quarantined_records,
    reopen_warehouse,
)

TIME_OF_DAY = "08:00:00"


def document(zdbh, xlmc, day=DAY):
    return day, f"{zdbh} {TIME_OF_DAY}", zdbh, format_timestamp(day, TIME_OF_DAY), xlmc


def time_cell(zdbh):
    return (
        DAY,
        f"{zdbh} {TIME_OF_DAY}",
        "GPSDATA",
        "GPSSJ",
        1,
        format_timestamp(DAY, TIME_OF_DAY),
    )


def assert_index(warehouse, *expected_docs):
    assert_same_rows(reopen_warehouse(warehouse).index.documents(), expected_docs)


def test_directory_load_upserts_by_id_and_is_idempotent(warehouse):
    directories.load_bus_info(warehouse, directory_lines("1,old,a", "2,kept,b"))
    batch_df = directory_lines(
        "1,first,a", '1,"4,5路",a,extra', "3,,", '4,"open,c', ",x,y"
    )
    for expected_outcomes in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        result = directories.load_bus_info(warehouse, batch_df)
        assert [
            row.outcome for row in sorted(result.rows.collect())
        ] == expected_outcomes
        assert_same_rows(
            reopen_warehouse(warehouse).bus_info.read(),
            [("1", "4,5路", "a"), ("2", "kept", "b"), ("3", "", "")],
        )
        assert read_quarantined_records(warehouse) == [
            ("bad_quoting", '4,"open,c'),
            ("empty_key", ",x,y"),
        ]


def test_day_file_indexing_partitions_by_day_and_is_idempotent(warehouse):
    add_documents(warehouse, document(BUS, "9路"), document(UNLISTED_BUS, "7路"))
    lines = {
        DAY: [make_day_line(BUS, TIME_OF_DAY)] * 3 + ["short,t,1,2"],
        NEXT_DAY: [make_day_line(BUS, TIME_OF_DAY, day=NEXT_DAY)],
    }
    directory_df = directory_lines(
        f"1,1路,{BUS}", f"1,2路(区间),{BUS}", f'2,"4,5路",{BUS}'
    )
    for _ in range(2):
        result = indexing.index_day_files(warehouse, day_lines(lines), directory_df)
        assert result.report == {"n_matches": {DAY: 6, NEXT_DAY: 2}, "n_quarantined": 2}
    expected = (
        document(BUS, "2路(区间)"),
        document(BUS, "2路(区间)", NEXT_DAY),
        document(UNLISTED_BUS, "7路"),
    )
    assert_index(warehouse, *expected)

    indexing.compact_index(warehouse)
    assert {
        day: len(folders) for day, folders in warehouse.index.stored.folders().items()
    } == {DAY: 1, NEXT_DAY: 1}
    assert_index(warehouse, *expected)


def test_unindexable_puts_are_stored_and_logged(warehouse):
    create_tables(warehouse, [NEXT_DAY])
    add_documents(warehouse, document(UNLISTED_BUS, "7路"))
    lines = [
        make_day_line(UNLISTED_BUS, TIME_OF_DAY, "1"),
        "short,2023-05-11,2,0",
        f"{BUS},time,3,0",
    ]
    indexing.index_on_put(warehouse, day_lines({NEXT_DAY: lines}))
    assert sorted(read_longitudes(warehouse).values()) == ["1", "2", "3"]
    assert_index(warehouse, document(UNLISTED_BUS, "7路"))
    assert read_quarantined_records(warehouse) == [
        ("short_key", lines[1]),
        ("short_time", lines[2]),
    ]


def test_rebuild_clears_stale_days_and_preserves_reader_snapshots(warehouse):
    stale_docs = (
        document(BUS, "9路"),
        document(OTHER_BUS, "9路"),
        document(BUS, "9路", NEXT_DAY),
    )
    add_documents(warehouse, *stale_docs)
    add_cells(warehouse, time_cell(BUS))
    reader = reopen_warehouse(warehouse)
    indexing.rebuild_index(warehouse)
    assert_index(warehouse, document(BUS, None))
    assert_same_rows(reader.index.documents(), stale_docs)


def test_reconciliation_repairs_all_discrepancies_in_one_run(warehouse):
    write_terminal_directory(warehouse, {BUS: "1路", OTHER_BUS: "2路"})
    add_cells(warehouse, *map(time_cell, (BUS, OTHER_BUS, UNLISTED_BUS)))
    stale_time_doc = (*document(OTHER_BUS, "2路")[:3], "earlier", "2路")
    add_documents(
        warehouse,
        stale_time_doc,
        document(UNLISTED_BUS, "7路"),
        document(BUS, "1路", NEXT_DAY),
    )
    problems = sorted(
        row.problem for row in indexing.reconcile_index(warehouse).rows.collect()
    )
    assert problems == ["missing", "orphan", "stale_line", "stale_time"]
    assert indexing.reconcile_index(warehouse).rows.isEmpty()
    assert_index(
        warehouse,
        document(BUS, "1路"),
        document(OTHER_BUS, "2路"),
        document(UNLISTED_BUS, None),
    )


def test_reindex_updates_only_terminals_whose_line_changed(warehouse):
    write_terminal_directory(warehouse, {BUS: "1路", OTHER_BUS: "2路"})
    add_documents(warehouse, document(BUS, "1路"), document(OTHER_BUS, "drifted"))
    indexing.reindex_changed_lines(
        warehouse, directory_lines(f"B{BUS},3路,{BUS}", f"B{OTHER_BUS},2路,{OTHER_BUS}")
    )
    assert_index(warehouse, document(BUS, "3路"), document(OTHER_BUS, "drifted"))


def test_repeated_log_replay_preserves_later_repairs(warehouse):
    puts = [
        put(seq, f"{bus} {TIME_OF_DAY}", time_cell(bus)[2:])
        for seq, bus in enumerate((BUS, OTHER_BUS))
    ]
    indexing.log_index_actions(
        warehouse, frame([*puts, delete(9, f"{BUS} {TIME_OF_DAY}")], "mutations")
    )
    assert_index(warehouse)
    indexing.replay_index_log(warehouse)
    assert_index(warehouse, document(OTHER_BUS, None))
    add_documents(warehouse, document(BUS, "1路"))
    indexing.replay_index_log(warehouse)
    assert_index(warehouse, document(BUS, "1路"), document(OTHER_BUS, None))


def test_documents_with_invalid_timestamps_are_stored_in_undated_partitions(warehouse):
    puts = [
        put(n, f"{BUS} {TIME_OF_DAY}", ("GPSDATA", "GPSSJ", 1, str(1683000000 + n)))
        for n in range(5000)
    ]
    indexing.log_index_actions(warehouse, frame(puts, "mutations"))
    indexing.replay_index_log(warehouse)
    assert (
        set(warehouse.index.stored.folders())
        == set(warehouse.index_log.folders())
        == set(UNDATED_PARTITIONS)
    )
    assert warehouse.index.documents().select("day_id").distinct().count() == 5000
    assert_same_rows(
        warehouse.index.documents(["1683000007", DAY]).select("gpssj"),
        [("1683000007",)],
    )

    indexing.rebuild_index(warehouse, ["1683000007"])
    assert warehouse.index.documents().count() == 4999


def test_search_returns_position_for_non_date_table_name(warehouse):
    add_documents(warehouse, ("trial", *document(BUS, "1路")[1:]))
    add_cells(warehouse, ("trial", f"{BUS} {TIME_OF_DAY}", "GPSDATA", "JD", 1, "112.3"))
    hits_df = searching.search_index(
        warehouse, frame([(1, "trial", BUS, None, None, None)], "search_requests")
    ).rows
    assert_same_rows(hits_df.select("jd"), [("112.3",)])


def test_search_on_uncompacted_day_shuffles_only_deltas(spark, warehouse):
    add_documents(warehouse, *(document(f"3201{n:06d}", "1路") for n in range(5000)))
    add_documents(warehouse, document(BUS, "2路"), document(OTHER_BUS, "2路"))
    requests_df = frame(
        [(1, DAY, BUS, None, None, None), (2, DAY, UNLISTED_BUS, None, None, None)],
        "search_requests",
    )
    with named_work(spark, "layered search"):
        assert_same_rows(
            warehouse.index.documents([DAY]).filter(f"zdbh = '{BUS}'"),
            [document(BUS, "2路")],
        )
        hits_df = searching.search_index(warehouse, requests_df).rows
        assert_same_rows(hits_df.select("request_id", "xlmc"), [(1, "2路"), (2, "1路")])
    metrics = read_event_log_metrics(spark)["layered search"]
    assert max(map(sum, metrics.shuffled_rows.values())) < 20
    assert any(f"EqualTo(zdbh,{BUS})" in plan for plan in metrics.plans)


@pytest.mark.parametrize("stop_at", range(2, 7))
def test_daily_pipeline_resumes_after_failure_at_any_step(warehouse, stop_at):
    write_terminal_directory(warehouse, {BUS: "1路"})
    lines = {
        DAY: [
            make_raw_line(BUS, TIME_OF_DAY, "2"),
            make_raw_line(BUS, TIME_OF_DAY, "1"),
            make_raw_line(UNLISTED_BUS, TIME_OF_DAY, "3"),
            "cut",
        ]
    }
    with failing_publish(stop_at), pytest.raises(OSError):
        daily.run_daily_chain(warehouse, raw_lines(lines))

    daily.run_daily_chain(
        reopen_warehouse(warehouse),
        raw_lines(
            lines | {NEXT_DAY: [make_raw_line(BUS, TIME_OF_DAY, "4", day=NEXT_DAY)]}
        ),
    )
    assert sorted(read_longitudes(warehouse).values()) == ["2", "3", "4"]
    assert reopen_warehouse(warehouse).store.cells().count() == 9
    assert_index(warehouse, document(BUS, "1路"), document(BUS, "1路", NEXT_DAY))
    assert read_quarantined_records(warehouse) == [("too_few_fields", "cut")]
    assert (
        daily.run_daily_chain(reopen_warehouse(warehouse), raw_lines(lines)).report
        == {}
    )
