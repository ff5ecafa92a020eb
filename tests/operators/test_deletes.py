from itertools import product

import pytest

from fleetcells.operators import deletes, joins
from tests.support.compare import assert_same_rows
from tests.support.frames import DAY, NEXT_DAY, delete, frame, put

CELLS = list(product([DAY, NEXT_DAY], "ab", "FG", "xy", [1, 2, 3], ["value"]))


def make_row_deletes_df(columns_type="string", columns=None):
    return frame(
        [(DAY, "a", columns)] * 2,
        f"table_name string, row_key string, columns {columns_type}",
    )


def assert_masks_cells(markers_df, masked_cells):
    """Assert that only `masked_cells` are masked in the first table's row "a", each given as family, qualifier and version."""
    masked_ids = masked_cells.split()
    expected = [
        cell
        for cell in CELLS
        if not (cell[:2] == (DAY, "a") and "".join(map(str, cell[2:5])) in masked_ids)
    ]
    assert_same_rows(
        deletes.filter_visible_cells(frame(CELLS, "store_cells"), markers_df), expected
    )


def test_row_markers_mask_all_families():
    assert_masks_cells(deletes.row_markers(make_row_deletes_df(), 1), "Fx1 Fy1 Gx1 Gy1")


def test_family_markers_mask_specified_families():
    assert_masks_cells(
        deletes.build_family_markers(make_row_deletes_df(), ["F", "H"], 2),
        "Fx1 Fx2 Fy1 Fy2",
    )


def test_empty_family_list_raises_instead_of_deleting_row():
    with pytest.raises(ValueError, match="no family"):
        deletes.build_family_markers(make_row_deletes_df(), [], 2)


def test_column_markers_mask_specified_columns():
    assert_masks_cells(
        deletes.build_column_markers(
            make_row_deletes_df(), {"F": ["x"], "G": ["y", "z"]}, 2
        ),
        "Fx1 Fx2 Gy1 Gy2",
    )


def test_markers_from_qualifier_list_in_one_family():
    assert_masks_cells(
        deletes.build_markers_from_lists(
            make_row_deletes_df("array<string>", ["x", None]), 2, "G"
        ),
        "Gx1 Gx2",
    )


def test_markers_from_version_lists_in_multiple_families():
    columns_type = "map<string, array<struct<qualifier: string, cell_version: bigint>>>"
    assert_masks_cells(
        deletes.build_markers_from_lists(
            make_row_deletes_df(columns_type, {"F": [("x", 3), ("y", 2)], "G": []}), 0
        ),
        "Fx3 Fy2",
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "n_listed", [deletes.MAX_LISTED_MARKERS, 1], ids=["listed", "crowded"]
)
def test_mutations_with_mixed_delete_scopes(
    like_a_cluster, monkeypatch, broadcast_bytes, n_listed
):
    monkeypatch.setattr(deletes, "MAX_LISTED_MARKERS", n_listed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    mutations = [
        delete(1, "a", stamp_ms=1),
        delete(2, "a", ("F", None, 3), ("G", "x"), stamp_ms=2),
        delete(3, "a", ("G", "y", 3), stamp_ms=0),
        delete(4, "a", (None, "x")),
        put(5, "a"),
    ]
    assert_masks_cells(
        deletes.from_deletes(frame(mutations, "mutations")),
        "Fx1 Fy1 Gx1 Gy1 Fx2 Fy2 Gx2 Gy3",
    )
