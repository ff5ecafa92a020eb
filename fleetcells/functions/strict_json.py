"""Strict JSON parsing without type coercion.

`from_json` ignores text after the first value and treats the string "30" and the number 30 the same;
`parse_json` rejects objects with duplicate keys. Devices send all of these. `parse` therefore prefixes
every string with a tag, so that each *node* is plain text whose first character identifies
its type. The other functions take nodes and return null on a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    startswith,
    substr,
    transform,
    when,
)

_TAG = "s"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _if_starts_with(node: Column, prefix: str) -> Column:
    return when(startswith(node, lit(prefix)), node)


def parse(text: Column) -> Column:
    """Parse text into a node. Return null unless it is exactly one JSON value, ignoring whitespace."""
    tagged = regexp_replace(text, _STRING, f'"{_TAG}$1"')
    # The untagged "end" sentinel is the second element only if the whole text parsed as a single value.
    parsed = from_json(
        concat(lit("["), tagged, lit(',"end"]')), "array<string>", _STRICT
    )
    return get(
        transform(array(parsed), lambda items: when(get(items, 1) == "end", items[0])),
        0,
    )


def get_members(node: Column, *names: str) -> Column:
    """Return the named members of an object as a struct of nodes. For duplicate keys, the last value is used."""

    def build_schema(prefix: str) -> str:
        return (
            "struct<" + ", ".join(f"`{prefix}{name}`: string" for name in names) + ">"
        )

    return from_json(_if_starts_with(node, "{"), build_schema(_TAG)).cast(
        build_schema("")
    )


def get_elements(node: Column) -> Column:
    """Return the elements of an array as nodes."""
    return from_json(_if_starts_with(node, "["), "array<string>")


def as_string(node: Column) -> Column:
    """Return the value of a string node, without its tag."""
    return substr(_if_starts_with(node, _TAG), lit(2))


def as_integer(node: Column) -> Column:
    """Return the value of an integer literal that fits in 64 bits."""
    return when(node.rlike(r"\A-?[0-9]+\z"), node).try_cast("bigint")


def as_boolean(node: Column) -> Column:
    """Return the value of a `true` or `false` literal."""
    return when(node.isin("true", "false"), node == "true")
