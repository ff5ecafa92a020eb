"""Tests for converting each supported row schema to and from cells."""

import pytest
from pyspark.sql.functions import array_join, col, lit, split

from fleetcells.functions import codecs
from fleetcells.operators import cells, reads
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

VERSIONED_VALUE_TYPE = "struct<cell_value: string, cell_version: bigint>"

STORED_CELLS = [
    ("t", "a", "F", "x", 1, "old"),
    ("t", "a", "F", "x", 5, "new"),
    ("t", "a", "F", "y", 2, ""),
    ("t", "a", "G", "x", 3, "g"),
    ("t", "b", "G", "z", 4, "old"),
]


def make_values_df(values_type, **values_by_key):
    rows = [("t", row_key, values) for row_key, values in values_by_key.items()]
    return frame(rows, f"table_name string, row_key string, values {values_type}")


def assert_cells(actual_df, *expected):
    assert_same_rows(actual_df.select(*cells.CELL_FIELDS[1:]), expected)


@pytest.fixture
def stored():
    return frame(STORED_CELLS, "store_cells")


def test_maps_produce_one_cell_per_non_null_value():
    df = make_values_df(
        "map<string, string>", a={"x": "1", "y": "", "z": None}, empty={}, missing=None
    )
    assert_cells(
        cells.from_rows(df, "F"), ("a", "F", "x", None, "1"), ("a", "F", "y", None, "")
    )


def test_arrays_truncate_to_shorter_of_values_and_headers():
    df = make_values_df("array<string>", long=["1", "2", "3"], short=["1"], empty=[])
    expected = [
        ("long", "F", "x", None, "1"),
        ("long", "F", "y", None, "2"),
        ("short", "F", "x", None, "1"),
    ]
    assert_cells(cells.from_rows(df, "F", ["x", "y"]), *expected)


def test_duplicate_header_keeps_last_available_value():
    df = make_values_df("array<string>", full=["9", "2", "3"], short=["9"])
    expected = [
        ("full", "F", "x", None, "3"),
        ("full", "F", "y", None, "2"),
        ("short", "F", "x", None, "9"),
    ]
    assert_cells(cells.from_rows(df, "F", ["x", "y", "x"]), *expected)


@pytest.mark.parametrize(
    ("values_type", "values", "arguments"),
    [
        (f"map<string, {VERSIONED_VALUE_TYPE}>", {"x": ("1", 7)}, ["F"]),
        (f"array<{VERSIONED_VALUE_TYPE}>", [("1", 7)], ["F", ["x"]]),
        (
            f"map<string, map<string, {VERSIONED_VALUE_TYPE}>>",
            {"F": {"x": ("1", 7)}, "G": {}},
            [],
        ),
    ],
)
def test_all_row_schemas_support_versioned_values(values_type, values, arguments):
    assert_cells(
        cells.from_rows(make_values_df(values_type, a=values), *arguments),
        ("a", "F", "x", 7, "1"),
    )


def test_headers_require_a_column_family():
    with pytest.raises(ValueError, match="family"):
        cells.from_rows(make_values_df("array<string>", a=["1"]), headers=["x"])


def test_versioned_nested_rows_round_trip_latest_cells(stored):
    assert_same_rows(
        cells.from_rows(reads.to_nested_rows(stored, versions=True)).select(
            *cells.CELL_FIELDS
        ),
        STORED_CELLS[1:],
    )


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [
        (["F", "H"], {"a": {"F": {"x": "new", "y": ""}}}),
        (
            {"F": ["x"], "G": ["y"]},
            {"a": {"F": {"x": "new"}, "G": {}}, "b": {"F": {}, "G": {}}},
        ),
    ],
    ids=["absent_families_are_left_out", "families_of_named_columns_always_appear"],
)
def test_nested_rows(stored, wanted, expected):
    assert {
        row.row_key: row["values"]
        for row in reads.to_nested_rows(stored, wanted).collect()
    } == expected


def test_column_selection_can_drop_empty_rows(stored):
    result_df = reads.chosen_columns(stored, {"F": ["x"]}, keep_empty_rows=False)
    assert_same_rows(result_df, [("t", "a", "F", [("x", "new")])])


def test_scan_ranges_are_start_inclusive_and_end_exclusive(stored):
    assert_same_rows(
        reads.scan(stored, start_row="a", stop_row="b", from_version=2, to_version=5),
        STORED_CELLS[2:4],
    )


def test_point_in_time_read(stored):
    assert_same_rows(
        reads.get_cells_as_of(stored, 2), [STORED_CELLS[0], STORED_CELLS[2]]
    )


def test_cell_filter_applies_only_to_latest_values(stored):
    assert_same_rows(
        reads.filter_cells(stored, col("cell_value") == "old"), STORED_CELLS[4:]
    )


def test_row_filter_keeps_whole_rows_and_can_match_missing_columns(stored):
    assert_same_rows(
        reads.filter_rows(stored, {"x": ("F", "x")}, "x = 'new' AND x_version = 5"),
        STORED_CELLS[:4],
    )
    assert_same_rows(
        reads.filter_rows(stored, {"x": ("F", "x")}, "x IS NULL"), STORED_CELLS[4:]
    )


def test_custom_codec_round_trips():
    word_list_codec = codecs.Codec(
        decode=lambda raw: split(codecs.TEXT.decode(raw), " "),
        encode=lambda words: codecs.TEXT.encode(array_join(words, " ")),
    )
    encoded_df = cells.from_columns(
        make_values_df("array<string>", a=["x", "路"]),
        "F",
        {"TAGS": word_list_codec.encode(col("values"))},
    )
    decoded_df = reads.to_typed_rows(
        encoded_df.withColumn("cell_version", lit(1)), "F", {"TAGS": word_list_codec}
    )
    assert_same_rows(decoded_df, [("t", "a", ["x", "路"], 0)])
