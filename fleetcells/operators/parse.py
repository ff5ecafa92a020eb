"""Line parsers for raw folders, day files and directory files.

Parsers never drop lines. Each adds the parsed fields and a rejection `reason`, which is null for
valid lines, so jobs can process the valid lines and quarantine the rest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnull,
    length,
    size,
    substring,
    when,
)

from fleetcells.functions import keys
from fleetcells.functions.fields import csv_fields, plain_fields

READING = ("gpssj", "jd", "wd")

NO_DAY = "no_day"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
SHORT_TIME = "short_time"
SHORT_KEY = "short_key"
EMPTY_KEY = "empty_key"
BAD_QUOTING = "bad_quoting"
FOREIGN_TERMINAL = "foreign_terminal"
FAMILY_MISSING = "family_missing"

# Raw lines rejected for other reasons are well-formed but do not belong in a day file.
MALFORMED_RAW_REASONS = (TOO_FEW_FIELDS, SHORT_TIME)


class MalformedLineError(ValueError):
    """Raised in strict mode for a line that can't be parsed."""


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the records with no rejection `reason`."""
    return parsed.filter("reason IS NULL").drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the records with a rejection `reason`."""
    return parsed.filter("reason IS NOT NULL")


def filter_malformed_raw(parsed: DataFrame) -> DataFrame:
    """Return the parsed raw lines that were rejected as malformed."""
    return parsed.filter(col("reason").isin(*MALFORMED_RAW_REASONS))


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise `MalformedLineError` with an example line if `rejects` is not empty."""
    line = rejects.select("reason", "file_name", "line_text").first()
    if line is not None:
        raise MalformedLineError(
            f"{line.reason} in {line.file_name}: {line.line_text!r}"
        )


def with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """Add the `fields` array column, ensuring it is evaluated only once per line.

    Predicate pushdown inlines a projected expression into every pushed filter, which would split the
    line again for each predicate on a field. Wrapping it in a generator (`explode`) blocks that pushdown.
    """
    return lines.withColumn("fields", explode(array(fields)))


def _extract_named_fields(field_names: Sequence[str]) -> dict[str, Column]:
    return {name: get("fields", index) for index, name in enumerate(field_names)}


def _field_count_reason(expected: int) -> Column:
    n_fields = size("fields")
    return when(n_fields < expected, TOO_FEW_FIELDS).when(
        n_fields > expected, TOO_MANY_FIELDS
    )


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Parse `record number,terminal,time,jd,wd[,...]`.

    Adds `day_id`, `zdbh`, `row_key`, `gpssj`, `jd`, `wd` and `reason`. `day_id` comes from the
    folder name, regardless of the date in the line.
    """
    day_id = keys.extract_folder_day_id("folder_name")
    zdbh, time, jd, wd = (get("fields", index) for index in range(1, 5))
    reason = (
        when(isnull(day_id), NO_DAY)
        .when(isnull(wd), TOO_FEW_FIELDS)
        .when(length(time) < keys.TIME_WIDTH, SHORT_TIME)
        .when(~keys.is_local(zdbh), FOREIGN_TERMINAL)
    )
    columns = {
        "day_id": day_id,
        "zdbh": zdbh,
        "row_key": keys.build_row_key(zdbh, time),
        "gpssj": substring(time, 1, keys.TIME_WIDTH),
        "jd": jd,
        "wd": wd,
        "reason": reason,
    }
    return (
        with_fields(lines, plain_fields("line_text"))
        .withColumns(columns)
        .drop("fields")
    )


def day_line_text() -> Column:
    """Format a reading as a day file line."""
    return concat_ws(",", "row_key", *READING)


def parse_day_lines(lines: DataFrame, *, need_terminal: bool = False) -> DataFrame:
    """Parse `row key,gpssj,jd,wd`. If `need_terminal` is set, reject keys too short to contain a terminal ID."""
    columns = _extract_named_fields(["row_key", *READING])
    reason = _field_count_reason(len(columns)).when(columns["row_key"] == "", EMPTY_KEY)
    if need_terminal:
        reason = reason.when(~keys.has_terminal(columns["row_key"]), SHORT_KEY)
    tokenized = with_fields(lines, plain_fields("line_text"))
    return tokenized.withColumns({**columns, "reason": reason}).drop("fields")


def parse_plain_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse lines that have exactly the named fields, treating quotes as literal characters."""
    tokenized = with_fields(lines, plain_fields("line_text"))
    return tokenized.withColumns(
        {
            **_extract_named_fields(field_names),
            "reason": _field_count_reason(len(field_names)),
        }
    ).drop("fields")


def parse_csv_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse quoted CSV lines whose first field is an ID. Extra trailing fields are ignored."""
    reason = (
        when(isnull("fields"), BAD_QUOTING)
        .when(size("fields") < len(field_names), TOO_FEW_FIELDS)
        .when(get("fields", 0) == "", EMPTY_KEY)
    )
    tokenized = with_fields(lines, csv_fields("line_text"))
    return tokenized.withColumns(
        {**_extract_named_fields(field_names), "reason": reason}
    ).drop("fields")


def parse_keyed_values(lines: DataFrame) -> DataFrame:
    """Parse lines containing a key and any number of values into `row_key` and a `values` array."""
    row_key = get("fields", 0)
    columns = {
        "row_key": row_key,
        "values": expr("slice(fields, 2, size(fields))"),
        "reason": when(row_key == "", EMPTY_KEY),
    }
    return (
        with_fields(lines, plain_fields("line_text"))
        .withColumns(columns)
        .drop("fields")
    )
