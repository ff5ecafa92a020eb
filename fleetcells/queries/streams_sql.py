"""DuckDB SQL equivalents of the `streams` queries, computed over the full input in a single batch."""

from fleetcells.queries.shared_sql import (
    HAS_POSITION,
    MUTATED_INDEX,
    RAW_FIELDS,
    READY_TABLES,
    TERMINAL_LINES,
    build_visible_cells_cte,
)

STREAM_INDEX_UPKEEP = f"WITH {MUTATED_INDEX} SELECT * FROM mutated_index"

STREAM_STORE_UPKEEP = f"""
WITH {build_visible_cells_cte()}
SELECT * FROM visible
QUALIFY cell_version = max(cell_version) OVER (PARTITION BY table_name, row_key, family, qualifier)"""

STREAM_RAW_DAYS = f"""
WITH {RAW_FIELDS}
SELECT day_id, row_key, gpssj, jd, wd, count(*) OVER (PARTITION BY day_id, row_key) AS n_lines FROM local_readings
QUALIFY row_number() OVER (PARTITION BY day_id, row_key ORDER BY gpssj DESC, jd DESC, wd DESC) = 1"""

STREAM_RAW_DAYS_TO_STORE_AND_INDEX = f"""
WITH {RAW_FIELDS}, {TERMINAL_LINES}, {READY_TABLES},
puts AS (
    SELECT day_id AS table_name, row_key, replace(gpssj[:10], '-', '') AS filed_under, row_key[:10] AS zdbh,
           max({{gpssj: gpssj, jd: jd, wd: wd}}) OVER (PARTITION BY day_id, row_key) AS kept
    FROM local_readings
    WHERE day_id NOT IN (SELECT table_name FROM store_tables EXCEPT SELECT table_name FROM ready_tables))
SELECT DISTINCT table_name, row_key, filed_under AS day_id, kept.*, zdbh, xlmc
FROM puts LEFT JOIN terminal_lines USING (zdbh)"""

STREAM_LATEST_POSITIONS = f"""
WITH {TERMINAL_LINES}
SELECT zdbh, reading_id, gps_time, jd, wd, xlmc FROM gps_readings LEFT JOIN terminal_lines USING (zdbh)
WHERE zdbh IS NOT NULL AND gps_time <= received_at AND {HAS_POSITION}
QUALIFY row_number() OVER (PARTITION BY zdbh ORDER BY gps_time DESC, reading_id DESC) = 1"""

STREAM_LINE_COUNTS = f"""
WITH {TERMINAL_LINES}
SELECT time_bucket(INTERVAL 5 MINUTE, gps_time) AS window_start, coalesce(xlmc, 'NotFound') AS xlmc,
       count(DISTINCT reading_id) AS n_readings, count(DISTINCT zdbh) AS n_terminals
FROM gps_readings LEFT JOIN terminal_lines USING (zdbh)
WHERE gps_time IS NOT NULL AND starts_with(zdbh, '3201') GROUP BY 1, 2"""

STREAM_TERMINAL_SESSIONS = """
WITH gaps AS (
    SELECT *, (epoch_us(gps_time) - lag(epoch_us(gps_time)) OVER (PARTITION BY zdbh ORDER BY gps_time)) / 1e6 AS gap
    FROM (SELECT DISTINCT reading_id, zdbh, gps_time FROM gps_readings)
    WHERE zdbh IS NOT NULL AND gps_time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY zdbh ORDER BY gps_time) AS session FROM gaps)
SELECT zdbh, min(gps_time) AS first_time, max(gps_time) AS last_time, count(*) AS n_readings,
       max(gap) FILTER (gap > 600) AS silent_before_s
FROM numbered GROUP BY zdbh, session"""
