"""Helpers for operators that are written as SQL expressions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sequence, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is evaluated once. Used directly in a lambda, it would be for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: int) -> Column:
    """The array 0, 1, ... of this length."""
    return sequence(lit(0), lit(count - 1))
