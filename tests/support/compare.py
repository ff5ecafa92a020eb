"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame

from fleetcells.functions.geo import EARTH_RADIUS_M


def plain(value: Any) -> Any:
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(plain(item) for item in value)
    return value


def _sort_key(row: tuple) -> tuple[str, str]:
    floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), repr(floats)


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(
        map(plain, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _is_close(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because summation order can affect their values.
    """
    found, expected = to_sorted_tuples(found), to_sorted_tuples(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(found, expected)
        if len(row) != len(expected_row) or not all(map(_is_close, row, expected_row))
    ]
    assert not mismatches and len(found) == len(
        expected
    ), f"{len(found)} rows for {len(expected)} expected; found and expected first differ at {mismatches[:3]}"


def assert_regions_balanced(sizes: list[int]) -> None:
    """Assert that each region's size differs from the mean by at most 25% plus one key."""
    mean_size = sum(sizes) / len(sizes)
    assert all(abs(size - mean_size) <= mean_size / 4 + 1 for size in sizes), sizes


def great_circle_distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance in metres between two (lon, lat) points from their chord length."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )
