"""Generate skewed input tables in which half of the rows belong to hot keys.

Each large table is doubled with synthetic rows for one terminal. Half of the added rows span many keys
and timestamps; the other half share a single key, column or timestamp.
"""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from fleetcells.sources.tables import SCHEMAS, table_path

N_FILES = 6

# Per-table SELECT lists over `added`, which provides a row number `n`, a terminal, a day and a time of day (`clock`).
_HOT_ROW_PROJECTIONS = {
    "gps_readings": """n, zdbh, TIMESTAMP '2023-05-22' + INTERVAL (second * 25) SECOND, 112.3 + second % 9 / 1e5, 28.6,
                       TIMESTAMP '2023-05-29'""",
    "raw_lines": "n, 'gps_history_20230515', 'hot.csv', '7,' || zdbh || ',' || gpssj || '.0,112.3,28.6'",
    "day_lines": "n, day, 'hot.txt', row_key || ',' || gpssj || ',112.3,28.6'",
    "store_cells": """day, row_key, 'GPSDATA', if(second = 0, 'JD', 'GPSSJ'), 1683633600000 + n, gpssj""",
    "status_cells": "zdbh || ' ' || second, 'CONFIG', n, '{}'::blob",
    "mutations": """n, 1683633600000 + n, day, row_key, if(n % 10 < 2, 'delete', 'put'),
                    [{family: 'GPSDATA', qualifier: 'GPSSJ', cell_version: if(n % 10 < 2, n, 1), cell_value: gpssj}]""",
    "index_docs": "day, row_key || ' ' || n, zdbh, gpssj, 'hot line'",
    "search_requests": "n, day, if(n % 4 < 2, zdbh, NULL), 'hot line', clock, clock || '.'",
}

_HOT_ROW_SOURCE_SQL = """
    SELECT range AS n, '3201000000' AS zdbh, '20230510' AS day, n % 2 * n AS second,
           (TIME '00:00:00' + INTERVAL (second) SECOND)::varchar AS clock,
           zdbh || ' ' || clock AS row_key, '2023-05-10 ' || clock AS gpssj
    FROM range({n_rows})"""


def write_skewed_tables(source_dir: str, output_dir: Path) -> None:
    for name in SCHEMAS:
        query = f"SELECT * FROM '{table_path(source_dir, name)}'"
        if name in _HOT_ROW_PROJECTIONS:
            [(n_rows,)] = duckdb.sql(f"SELECT count(*) FROM ({query})").fetchall()
            query += f" UNION ALL SELECT {_HOT_ROW_PROJECTIONS[name]} FROM ({_HOT_ROW_SOURCE_SQL.format(n_rows=n_rows)}) added"
        table = duckdb.sql(query).to_arrow_table()
        table_dir = Path(table_path(str(output_dir), name))
        table_dir.mkdir()
        for file_index in range(N_FILES):
            pq.write_table(
                table[file_index::N_FILES], table_dir / f"part-{file_index}.parquet"
            )
