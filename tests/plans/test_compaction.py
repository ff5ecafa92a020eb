"""Tests for compaction output and shuffle volume, with and without broadcasting the delete markers."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest

from fleetcells.operators import deletes, joins
from fleetcells.operators.cells import CELL_FIELDS, from_puts, last_writes
from fleetcells.plans import maintenance
from tests.support.compare import assert_same_rows
from tests.support.events import read_event_log_metrics, named_work
from tests.support.frames import DAY, delete, frame, put
from tests.support.warehouses import add_cells, list_data_files


@pytest.fixture(
    autouse=True,
    params=[joins.MAX_BROADCAST_BYTES, 0],
    ids=["few markers", "many markers"],
)
def broadcast_limit(request, monkeypatch, like_a_cluster):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)


def get_compaction_shuffle_counts(warehouse, mutations):
    """Run a compaction and return the number of shuffle records read by each task."""
    with named_work(warehouse.spark, warehouse.manifest.root):
        maintenance.compact_store(warehouse, frame(mutations, "mutations"))
    counts_by_stage = read_event_log_metrics(warehouse.spark)[
        warehouse.manifest.root
    ].shuffled_rows
    return [
        n_rows for task_counts in counts_by_stage.values() for n_rows in task_counts
    ]


@pytest.mark.parametrize("n_hot", [0, 40], ids=["even", "hot row"])
def test_compaction_preserves_visible_cells_with_nulls_and_duplicates(warehouse, n_hot):
    rng = random.Random(1)
    row_keys = [None, "", "hot", *(f"k{n}" for n in range(80))]
    columns = list(
        product([None, "", "A", "B"], [None, "", "x", "y"], [None, -1, 1, 2, 3])
    )
    add_cells(
        warehouse,
        *(
            (DAY, row_key, *column, "stored")
            for row_key in row_keys
            for column in rng.sample(columns, 20)
        ),
    )

    def make_random_mutation(seq):
        row_key = rng.choice(row_keys + ["hot"] * n_hot)
        entries = rng.choices(columns, k=rng.randrange(6))
        if rng.random() < 0.2:
            return delete(seq, row_key, *entries, stamp_ms=rng.choice([None, -1, 1, 2]))
        values = [
            (*column, rng.choice([None, "", "a", "b", "c"])) for column in entries * 2
        ]
        return put(seq, row_key, *values, stamp_ms=rng.choice([None, 2, 3, seq]))

    mutation_rows = [make_random_mutation(seq) for seq in range(1500)]
    mutations_df = frame(
        [*mutation_rows, *mutation_rows[::7], (2000, 9, DAY, "k1", "delete", None)],
        "mutations",
    )
    all_cells_df = warehouse.store.stored.layers().unionByName(
        last_writes(from_puts(mutations_df))
    )
    expected = (
        last_writes(
            deletes.filter_visible_cells(
                all_cells_df, deletes.from_deletes(mutations_df)
            )
        )
        .select(*CELL_FIELDS)
        .collect()
    )
    assert_same_rows(maintenance.compact_store(warehouse, mutations_df).rows, expected)
    files = list_data_files(warehouse.store.stored, DAY)
    stored_keys = [
        key
        for file in files
        for key in pq.read_table(file)["row_key"].drop_null().to_pylist()
    ]
    assert "hot" in stored_keys and stored_keys == sorted(stored_keys)


def test_each_cell_is_shuffled_once(warehouse):
    puts = [
        put(n, f"k{n}", *(("A", qualifier, None, "1") for qualifier in "wxyz"))
        for n in range(5000)
    ]
    shuffle_counts = get_compaction_shuffle_counts(
        warehouse, [*puts, delete(5000, "k1"), delete(5001, "k2", ("A", "x"))]
    )
    assert sum(shuffle_counts) < 1.5 * 20_000
    assert warehouse.store.cells().count() == 20_000 - 5


def test_hot_cell_or_row_does_not_cause_task_skew(warehouse):
    puts = [
        put(n, "hot", ("A", "x", 1, str(n)), ("A", "y", n, "1")) for n in range(5000)
    ]
    shuffle_counts = get_compaction_shuffle_counts(
        warehouse, [*puts, delete(5000, "hot", ("A", "y", 7))]
    )
    assert max(shuffle_counts) < 2500
    assert warehouse.store.cells().count() == 5000
    assert_same_rows(
        warehouse.store.cells().filter("qualifier = 'x'"),
        [(DAY, "hot", "A", "x", 1, "4999")],
    )
