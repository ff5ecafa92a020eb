"""Helpers for building small input tables from explicit rows. All data is synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetcells.runtime import create_local_df
from fleetcells.sources.tables import SCHEMAS

DAY, NEXT_DAY = "20230510", "20230511"
BUS = "3201000001"
OTHER_BUS = "3201000002"
UNLISTED_BUS = "3201000009"
BASE_TIME = datetime(2023, 5, 22, 8)


def frame(rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return create_local_df(SparkSession.active(), rows, SCHEMAS.get(schema, schema))


def write_parquet(path: Path, rows: Iterable[Sequence], table: str) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = StructType.fromDDL(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_text(root: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files at paths relative to `root` and return the root path."""
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(root)


def format_timestamp(day: str, time_of_day: str) -> str:
    return f"{day[:4]}-{day[4:6]}-{day[6:]} {time_of_day}"


def make_raw_line(
    terminal_id: str,
    time_of_day: str,
    jd: str = "112.3",
    wd: str = "28.6",
    day: str = DAY,
) -> str:
    return f"7,{terminal_id},{format_timestamp(day, time_of_day)}.0,{jd},{wd},12,250"


def make_day_line(
    terminal_id: str,
    time_of_day: str,
    jd: str = "112.3",
    wd: str = "28.6",
    day: str = DAY,
) -> str:
    return f"{terminal_id} {time_of_day},{format_timestamp(day, time_of_day)},{jd},{wd}"


def _add_line_ids(
    lines_by_day: Mapping[str, Iterable[str]],
) -> list[tuple[int, str, str]]:
    rows = [(day, text) for day, lines in lines_by_day.items() for text in lines]
    return [(line_id, day, text) for line_id, (day, text) in enumerate(rows)]


def raw_lines(lines_by_day: Mapping[str, Iterable[str]]) -> DataFrame:
    """Build a `raw_lines` DataFrame with one source file per day."""
    return frame(
        [
            (n, f"gps_history_{day}", "gw.csv", text)
            for n, day, text in _add_line_ids(lines_by_day)
        ],
        "raw_lines",
    )


def day_lines(lines_by_day: Mapping[str, Iterable[str]]) -> DataFrame:
    """Build a `day_lines` DataFrame with one source file per day."""
    return frame(
        [(n, day, "sorted.txt", text) for n, day, text in _add_line_ids(lines_by_day)],
        "day_lines",
    )


def directory_lines(*lines: str) -> DataFrame:
    return frame(
        [(n, "directory.csv", text) for n, text in enumerate(lines)], "directory_lines"
    )


def put(
    seq: int, row_key: str, *entries: tuple, stamp_ms: int = 100, table: str = DAY
) -> tuple:
    """Build a put row for `mutations`. Each entry is (family, qualifier, version, value)."""
    return seq, stamp_ms, table, row_key, "put", list(entries)


def delete(
    seq: int, row_key: str, *targets: tuple, stamp_ms: int = 100, table: str = DAY
) -> tuple:
    """Build a delete row for `mutations`. Each target is a family with an optional qualifier and version."""
    return (
        seq,
        stamp_ms,
        table,
        row_key,
        "delete",
        [(*target, None, None, None)[:4] for target in targets],
    )


def make_reading(
    reading_id: int,
    terminal_id: str,
    offset_s: float,
    jd: float = 112.3,
    wd: float = 28.6,
) -> tuple:
    """Build a `gps_readings` row recorded `offset_s` seconds after `BASE_TIME` and received one second later."""
    event_time = BASE_TIME + timedelta(seconds=offset_s)
    return (
        reading_id,
        terminal_id,
        event_time,
        jd,
        wd,
        event_time + timedelta(seconds=1),
    )
