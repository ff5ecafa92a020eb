from bisect import bisect_right
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from fleetcells.operators import regions
from fleetcells.operators.regions import Table
from fleetcells.operators.resplit import plan_splits
from tests.support.compare import assert_regions_balanced, assert_same_rows
from tests.support.frames import frame

KEYS_SCHEMA = "table_name string, row_key string"


@pytest.mark.parametrize(
    "inline_bytes", [regions.MAX_INLINE_SPLIT_BYTES, 0], ids=["searched", "sorted_in"]
)
def test_region_assignment_uses_split_keys_as_inclusive_lower_bounds(
    like_a_cluster, monkeypatch, inline_bytes
):
    monkeypatch.setattr(regions, "MAX_INLINE_SPLIT_BYTES", inline_bytes)
    keys = ["", '"', "\\", "～", "\U0001f68c", *(f"k{n}" for n in range(60))]
    tables = {
        f"t{n}": Table.of(["F"], Random(n).sample(keys, n))
        for n in (0, 1, 2, 3, 7, 8, 33, 65)
    }
    keys_df = frame(
        [(name, key) for name in [*tables, "unknown"] for key in keys], KEYS_SCHEMA
    )
    expected = [
        (name, key, bisect_right(table.split_keys, key))
        for name, table in tables.items()
        for key in keys
    ]
    assert_same_rows(regions.with_region(keys_df, tables), expected)


def test_region_count_is_rounded_up():
    sizes_df = frame([(n,) for n in (0, 1, 2**21, 2**21 + 1, 2**40)], "n bigint")
    assert [
        n for (n,) in sizes_df.select(regions.regions_needed(col("n"))).collect()
    ] == [1, 1, 1, 2, 2**19]


def test_sampled_splits_are_balanced_and_deterministic_with_hot_key(spark):
    n_keys = 100_000
    keys_df = spark.range(n_keys * 3 // 2).selectExpr(
        "'t' AS table_name", f"string(if(id < {n_keys}, id, 7)) AS row_key"
    )
    [table] = regions.presplit_tables(keys_df, {"t": 8}, ["F"]).values()
    assert len(table.split_keys) == 7
    assert_regions_balanced(
        list(
            Counter(
                bisect_right(table.split_keys, str(n)) for n in range(n_keys)
            ).values()
        )
    )
    assert regions.presplit_tables(keys_df.repartition(3), {"t": 8}, ["F"]) == {
        "t": table
    }


def test_region_count_is_capped_by_distinct_keys():
    keys_df = frame(
        [("few", "a"), ("few", "b"), ("few", "b"), ("one", "a")], KEYS_SCHEMA
    )
    tables = regions.presplit_tables(keys_df, {"few": 16, "one": 16, "none": 16}, ["F"])
    assert {name: table.split_keys for name, table in tables.items()} == {
        "few": ("b",),
        "one": (),
        "none": (),
    }


def test_planned_splits_match_recursive_bisection(like_a_cluster):
    rng = Random(0)
    cell_counts = {f"{n:03d}": rng.choice([1, 1, 1, 2, 30]) for n in range(300)} | {
        "150": 1500
    }
    table = Table.of(["F"], ["010", "0105", "011", "200"])

    def bisect_region(keys, depth):
        n_cells = sum(cell_counts[key] for key in keys)
        if len(keys) == 1 or n_cells * 64 <= sum(cell_counts.values()):
            return [("t", keys[0], keys[-1], len(keys), n_cells, depth)]
        middle = (len(keys) + 1) // 2
        return bisect_region(keys[:middle], depth + 1) + bisect_region(
            keys[middle:], depth + 1
        )

    keys_by_region = [
        [key for key in cell_counts if bisect_right(table.split_keys, key) == region]
        for region in range(5)
    ]
    cells_df = frame(
        [("t", key) for key, n_cells in cell_counts.items() for _ in range(n_cells)],
        KEYS_SCHEMA,
    )
    expected = [
        subregion
        for keys in keys_by_region
        if keys
        for subregion in bisect_region(keys, 0)
    ]
    assert_same_rows(plan_splits(cells_df, {"t": table}, 64), expected)
