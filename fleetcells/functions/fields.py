"""Split text lines into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    endswith,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)

# One RFC 4180 field. Possessive quantifiers keep the regex engine from recursing on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def first_field(line: Column | str) -> Column:
    """Return the text before the first comma, or the whole line if there is none."""
    return substring_index(line, ",", 1)


def plain_fields(line: Column | str) -> Column:
    """Split on every comma, with no quoting or trimming, and drop trailing empty fields."""
    comma = lit(",")
    # rtrim scans the whole line, so apply it only to the few lines that end in a comma.
    return split(coalesce(when(endswith(line, comma), rtrim(line, comma)), line), ",")


def csv_fields(line: Column | str) -> Column:
    """Parse one RFC 4180 record into unquoted fields. Return null on a stray or unclosed quote.

    Spark's CSV reader would repair such lines silently and turn empty fields into nulls.
    """

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, r'\A"|"\z', "")
        return replace(inner, lit('""'), lit('"'))

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})"), 1)
    return when(regexp_like(line, lit(_CSV_RECORD)), transform(fields, unquote))
