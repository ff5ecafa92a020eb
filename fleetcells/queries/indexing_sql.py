"""DuckDB SQL equivalents of the `indexing` queries."""

from fleetcells.queries.shared_sql import (
    DAY_FIELDS,
    INDEX_ACTIONS,
    MUTATED_INDEX,
    NEWEST_CELLS,
    READY_TABLES,
    TERMINAL_LINES,
)


def _build_delivered_cte(file_name: str, min_fields: int) -> str:
    """Build the `delivered` CTE, holding the fields `f` of the last valid record per ID in a directory file."""
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""
delivered AS (
    SELECT f FROM (
        SELECT line_id, list_transform(
            regexp_extract_all(line_text || ',', '{field_pattern},', 1),
            lambda text: if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text)) AS f
        FROM directory_lines WHERE file_name = '{file_name}' AND regexp_full_match(line_text || ',', '({field_pattern},)+'))
    WHERE len(f) >= {min_fields} AND f[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1)"""


_EXPECTED_DOCUMENTS = f"""
{NEWEST_CELLS}, {TERMINAL_LINES},
expected AS (
    SELECT table_name AS day_id, row_key, substr(row_key, 1, 10) AS zdbh, gpssj, xlmc
    FROM stored_readings LEFT JOIN terminal_lines t ON t.zdbh = substr(row_key, 1, 10)
    WHERE length(row_key) >= 10 AND gpssj IS NOT NULL)"""

LOAD_BUS_INFO = f"""
WITH {_build_delivered_cte("businfo.csv", 3)}
SELECT f[1] AS bus_id, f[2] AS xlmc, f[3] AS zdbh,
       CASE WHEN b.bus_id IS NULL THEN 'inserted' WHEN [b.xlmc, b.zdbh] = f[2:3] THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM delivered LEFT JOIN bus_info b ON b.bus_id = f[1]
UNION ALL SELECT *, 'unchanged' FROM bus_info WHERE bus_id NOT IN (SELECT f[1] FROM delivered)"""

LOAD_BUS_LINE = f"""
WITH {_build_delivered_cte("busline.csv", 4)}
SELECT f[1] AS route_id, f[2] AS xlmc, f[3] AS sxxl, f[4] AS xxxl,
       CASE WHEN b.route_id IS NULL THEN 'inserted' WHEN [b.xlmc, b.sxxl, b.xxxl] = f[2:4] THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM delivered LEFT JOIN bus_line b ON b.route_id = f[1]
UNION ALL SELECT *, 'unchanged' FROM bus_line WHERE route_id NOT IN (SELECT f[1] FROM delivered)"""

AUDIT_DIRECTORIES = """
SELECT 'terminal_on_several_lines' AS issue, zdbh AS subject, count(DISTINCT xlmc) AS n
FROM bus_info GROUP BY zdbh HAVING n > 1
UNION ALL SELECT 'terminal_unlisted', zdbh, count(DISTINCT reading_id)
FROM gps_readings ANTI JOIN bus_info USING (zdbh) WHERE zdbh IS NOT NULL GROUP BY zdbh
UNION ALL SELECT 'terminal_silent', zdbh, count(*) FROM bus_info ANTI JOIN gps_readings USING (zdbh) GROUP BY zdbh
UNION ALL SELECT 'line_without_route', xlmc, count(*) FROM bus_info ANTI JOIN bus_line USING (xlmc) GROUP BY xlmc
UNION ALL SELECT 'line_without_terminal', xlmc, count(*) FROM bus_line ANTI JOIN bus_info USING (xlmc) GROUP BY xlmc"""

LOOKUP_TERMINAL_LINES = f"""
WITH {TERMINAL_LINES},
routes AS (SELECT * FROM bus_line QUALIFY row_number() OVER (PARTITION BY xlmc ORDER BY route_id) = 1)
SELECT request_id, r.zdbh, (SELECT count(*) FROM bus_info b WHERE b.zdbh = r.zdbh) AS n_hits, t.xlmc, sxxl, xxxl
FROM search_requests r LEFT JOIN terminal_lines t ON t.zdbh = r.zdbh LEFT JOIN routes ON routes.xlmc = t.xlmc
WHERE r.zdbh IS NOT NULL"""

JOIN_READINGS_TO_LINES = f"""
WITH {DAY_FIELDS}
SELECT line_id, bus_id, day_id, row_key, zdbh, gpssj, xlmc
FROM day_readings JOIN bus_info ON zdbh = substr(row_key, 1, 10) WHERE length(row_key) >= 10"""

INDEX_DAY_FILES = f"""
WITH {DAY_FIELDS},
records AS (
    SELECT string_split(rtrim(line_text, ','), ',') AS f FROM directory_lines
    WHERE file_name = 'businfo.csv' AND len(f) = 3),
matched AS (
    SELECT day_id, row_key, f[3] AS zdbh, gpssj, f[2] AS xlmc
    FROM day_readings JOIN records ON f[3] = substr(row_key, 1, 10) WHERE length(row_key) >= 10
    QUALIFY row_number() OVER (PARTITION BY day_id, row_key ORDER BY gpssj DESC, f[2] DESC) = 1)
SELECT *, true AS written FROM matched
UNION ALL SELECT *, false FROM index_docs ANTI JOIN matched USING (day_id, row_key)"""

INDEX_WITH_DEFAULT_LINE = f"""
WITH {DAY_FIELDS}, {TERMINAL_LINES},
ids AS (
    SELECT day_id, row_key, split_part(row_key, ' ', 1) AS zdbh, max(gpssj) AS gpssj
    FROM day_readings GROUP BY day_id, row_key)
SELECT day_id, row_key, zdbh, gpssj, coalesce(t.xlmc, 'NotFound') AS xlmc, t.xlmc IS NOT NULL AS listed
FROM ids LEFT JOIN terminal_lines t USING (zdbh)"""

INDEX_LISTED_TERMINALS = (
    f"SELECT * EXCLUDE (listed) FROM ({INDEX_WITH_DEFAULT_LINE}) WHERE listed"
)

INDEX_ON_PUT = f"""
WITH {DAY_FIELDS}, {READY_TABLES}, {TERMINAL_LINES},
filed AS (
    SELECT replace(substr(gpssj, 1, 10), '-', '') AS own_day, row_key, substr(row_key, 1, 10) AS zdbh, gpssj
    FROM day_readings JOIN ready_tables ON table_name = day_id WHERE length(row_key) >= 10 AND length(gpssj) >= 10
    QUALIFY row_number() OVER (PARTITION BY own_day, row_key ORDER BY line_id DESC) = 1)
SELECT own_day AS day_id, f.row_key, f.zdbh, f.gpssj, coalesce(t.xlmc, d.xlmc) AS xlmc
FROM filed f LEFT JOIN terminal_lines t ON t.zdbh = f.zdbh
LEFT JOIN index_docs d ON d.day_id = own_day AND d.row_key = f.row_key"""

INDEX_CHANGES_FROM_MUTATIONS = f"WITH {INDEX_ACTIONS} SELECT * FROM actions"

REPLAY_INDEX_LOG = f"WITH {MUTATED_INDEX} SELECT * FROM mutated_index"

REBUILD_INDEX_FROM_STORE = f"WITH {_EXPECTED_DOCUMENTS} SELECT * FROM expected"

RECONCILE_INDEX = f"""
WITH {_EXPECTED_DOCUMENTS}
SELECT day_id, row_key,
       CASE WHEN d.row_key IS NULL THEN 'missing' WHEN e.row_key IS NULL THEN 'orphan'
            WHEN e.gpssj <> d.gpssj THEN 'stale_time'
            WHEN e.xlmc IS DISTINCT FROM d.xlmc THEN 'stale_line' END AS problem,
       e.gpssj AS expected_gpssj, d.gpssj AS found_gpssj, e.xlmc AS expected_xlmc, d.xlmc AS found_xlmc
FROM expected e FULL JOIN index_docs d USING (day_id, row_key) WHERE problem IS NOT NULL"""

REINDEX_CHANGED_LINES = f"""
WITH {TERMINAL_LINES},
new_lines AS (SELECT zdbh, arg_min(xlmc, bus_id) AS new_xlmc FROM ({LOAD_BUS_INFO}) GROUP BY zdbh)
SELECT day_id, row_key, zdbh, d.xlmc AS old_xlmc, new_xlmc
FROM index_docs d JOIN new_lines USING (zdbh) LEFT JOIN terminal_lines t USING (zdbh)
WHERE t.xlmc IS DISTINCT FROM new_xlmc AND d.xlmc IS DISTINCT FROM new_xlmc"""

SEARCH_INDEX_AND_FETCH = f"""
WITH {NEWEST_CELLS}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY d.gpssj, d.row_key) AS pos,
       d.row_key, d.gpssj, d.xlmc, jd, wd
FROM search_requests r JOIN index_docs d ON d.day_id = r.day_id
LEFT JOIN stored_readings s ON table_name = d.day_id AND s.row_key = d.row_key
WHERE coalesce(r.zdbh, r.xlmc) IS NOT NULL
  AND (r.zdbh IS NULL OR r.zdbh = d.zdbh) AND (r.xlmc IS NULL OR r.xlmc = d.xlmc)
  AND (from_clock IS NULL OR substr(d.gpssj, 12, 8) >= from_clock)
  AND (to_clock IS NULL OR substr(d.gpssj, 12, 8) < to_clock)"""

LINE_HOURLY_ACTIVITY = """
SELECT day_id, coalesce(xlmc, 'NotFound') AS xlmc, substr(gpssj, 12, 2)::int AS hour_of_day, count(*) AS n_docs,
       count(DISTINCT zdbh) AS n_terminals, min(gpssj) AS first_gpssj, max(gpssj) AS last_gpssj
FROM index_docs WHERE regexp_full_match(substr(gpssj, 12, 2), '[0-9]{2}') AND substr(gpssj, 12, 2) < '24'
GROUP BY 1, 2, 3"""
