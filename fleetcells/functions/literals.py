"""Embed Python collections as literals in a query plan."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a list or dict to a single literal. `F.lit` would build an expression for every element."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_value(
    key: Column | str, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Look up a string column in a small dict, such as one value per day. Return null for missing keys."""
    return try_element_at(typed_literal(mapping, f"map<string,{value_type}>"), key)
