from functools import partial
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from fleetcells import runtime
from fleetcells.sources import manifest
from tests.support.compare import assert_same_rows
from tests.support.frames import DAY, NEXT_DAY, frame, put, write_parquet
from tests.support.warehouses import add_cells, reopen_warehouse


def make_cell(value, row_key="a", table=DAY, version=1):
    return table, row_key, "F", "x", version, value


def test_write_is_visible_only_after_publish(warehouse):
    write = warehouse.store.put(frame([make_cell("1")], "store_cells"))
    assert reopen_warehouse(warehouse).store.cells().isEmpty()
    warehouse.publish(write)
    assert_same_rows(reopen_warehouse(warehouse).store.cells(), [make_cell("1")])


def test_partial_write_failure_leaves_data_unchanged(warehouse):
    add_cells(warehouse, make_cell("old"))
    cells_df = frame(
        [make_cell("new"), make_cell("bad", table=NEXT_DAY)], "store_cells"
    )
    failing_df = cells_df.withColumn(
        "cell_value",
        expr("if(cell_value = 'bad', raise_error('lost task'), cell_value)"),
    )
    with pytest.raises(Exception, match="lost task"):
        warehouse.publish(warehouse.store.put(failing_df.repartition(2)))
    assert_same_rows(reopen_warehouse(warehouse).store.cells(), [make_cell("old")])


def test_reader_keeps_snapshot_until_refresh(warehouse):
    add_cells(warehouse, make_cell("1"))
    reader = reopen_warehouse(warehouse)
    warehouse.publish(*warehouse.store.truncate([DAY]))
    assert_same_rows(reader.store.cells(), [make_cell("1")])
    reader.refresh()
    assert reader.store.cells().isEmpty()


def test_concurrent_publishes_all_commit(warehouse, monkeypatch):
    monkeypatch.setattr(manifest, "VERSIONS_PER_FOLDER", 4)
    jobs = [
        partial(
            reopen_warehouse(warehouse).publish, manifest.ProgressMarker(f"job {n}", n)
        )
        for n in range(10)
    ]
    runtime.run_concurrently(warehouse.spark, *jobs)
    latest_manifest = reopen_warehouse(warehouse).manifest
    assert (
        latest_manifest.version,
        [latest_manifest.mark(f"job {n}") for n in range(10)],
    ) == (10, list(range(10)))


def test_exactly_one_concurrent_writer_creates_each_version(warehouse):
    files = warehouse.manifest.files
    barrier = Barrier(2)

    def try_create_versions(writer):
        for version in range(60):
            barrier.wait()
            yield files.create(f"{files.root}/{version}.json", writer)

    outcomes = runtime.run_concurrently(
        warehouse.spark,
        lambda: list(try_create_versions("a")),
        lambda: list(try_create_versions("b")),
    )
    winners = [files.read(f"{files.root}/{version}.json") for version in range(60)]
    assert outcomes == [[winner == writer for winner in winners] for writer in "ab"]
    assert len(files.names(files.root)) == 60


def test_publish_raises_conflict_after_exhausting_retries(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse.manifest.files, "create", lambda path, text: False)
    with pytest.raises(manifest.ConflictError, match="attempts"):
        warehouse.publish(manifest.ProgressMarker("job", 1))


def test_compaction_preserves_concurrent_put(warehouse):
    add_cells(warehouse, make_cell("old"), make_cell("kept", "b"))
    compaction = warehouse.store.compact()
    add_cells(reopen_warehouse(warehouse), make_cell("new"))
    warehouse.publish(*compaction)
    assert_same_rows(
        warehouse.store.cells(), [make_cell("new"), make_cell("kept", "b")]
    )


def test_second_concurrent_table_overwrite_raises_conflict(warehouse):
    add_cells(warehouse, make_cell("1"))
    compaction = warehouse.store.compact()
    other_writer = reopen_warehouse(warehouse)
    other_writer.publish(*other_writer.store.truncate([DAY]))
    with pytest.raises(manifest.ConflictError):
        warehouse.publish(*compaction)
    assert reopen_warehouse(warehouse).store.cells().isEmpty()


def test_batch_puts_are_ordered_between_earlier_and_later_mutations(warehouse):
    def apply_put(seq, value):
        warehouse.publish(
            *warehouse.store.apply(
                frame([put(seq, "a", ("F", "x", 1, value))], "mutations")
            )
        )

    apply_put(5, "z")
    add_cells(warehouse, make_cell("batch"))
    apply_put(5, "z")
    assert_same_rows(warehouse.store.cells(), [make_cell("batch")])
    apply_put(6, "a")
    assert_same_rows(warehouse.store.cells(), [make_cell("a")])


def test_batch_put_takes_precedence_after_out_of_order_mutation_commits(warehouse):
    delayed_edits = warehouse.store.apply(
        frame([put(1, "a", ("F", "x", 1, "first"))], "mutations")
    )
    other_writer = reopen_warehouse(warehouse)
    other_writer.publish(
        *other_writer.store.apply(
            frame([put(9, "a", ("F", "x", 1, "second"))], "mutations")
        )
    )
    warehouse.publish(*delayed_edits)
    add_cells(warehouse, make_cell("batch"))
    assert_same_rows(warehouse.store.cells(), [make_cell("batch")])


def test_accepts_arbitrary_table_names(warehouse):
    names = [
        "",
        "..",
        "a/b",
        "*",
        "{a,b}",
        "日",
        "~41",
        "a b%20",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    add_cells(warehouse, *(make_cell("1", table=name) for name in names))
    assert warehouse.store.stored.parts() == set(names)
    assert_same_rows(
        warehouse.store.cells(names[:4]),
        [make_cell("1", table=name) for name in names[:4]],
    )


def test_external_tables_are_read_in_place_and_never_modified(warehouse, tmp_path):
    source = tmp_path / "data" / "store_cells.parquet"
    write_parquet(
        source,
        [make_cell("old"), make_cell("old", "b"), make_cell("old", table=NEXT_DAY)],
        "store_cells",
    )
    original_bytes = source.read_bytes()
    warehouse.adopt(str(source.parent), "store_cells")
    add_cells(warehouse, make_cell("new"))
    warehouse.publish(*warehouse.store.truncate([NEXT_DAY]))
    assert_same_rows(warehouse.store.cells(), [make_cell("new"), make_cell("old", "b")])
    assert source.read_bytes() == original_bytes
    with pytest.raises(ValueError, match="already has data"):
        warehouse.adopt(str(source.parent), "store_cells")


def test_put_rejects_wrong_value_type(warehouse):
    with pytest.raises(TypeError, match="cell_value"):
        warehouse.byte_store.put(frame([make_cell("text")], "store_cells"))


def test_superseded_folders_are_listed_but_not_deleted(warehouse):
    add_cells(warehouse, make_cell("1"), make_cell("1", table=NEXT_DAY))
    original_folders = warehouse.store.stored.folders()[DAY]
    assert warehouse.superseded_folders() == []
    warehouse.publish(*warehouse.store.compact([DAY]))
    assert warehouse.superseded_folders() == original_folders
    assert Path(original_folders[0].removeprefix("file:")).is_dir()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert runtime.materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(runtime.new_scratch_folder(spark)).parent == checkpoint_dir


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session)
