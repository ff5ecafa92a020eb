"""DuckDB SQL equivalents of the `day_files` queries."""

from fleetcells.queries.shared_sql import DAY_FIELDS, NEWEST_CELLS, RAW_FIELDS

ORDER_RAW_DAYS = f"""
WITH {RAW_FIELDS}
SELECT day_id, row_number() OVER (PARTITION BY day_id ORDER BY row_key, gpssj, jd, wd) AS pos, row_key,
       concat_ws(',', row_key, gpssj, jd, wd) AS sorted_line
FROM local_readings"""

RAW_LINE_REJECTS = f"""
WITH {RAW_FIELDS}
SELECT line_id, folder_name, file_name,
       CASE WHEN day_id IS NULL THEN 'no_day' WHEN len(f) < 5 THEN 'too_few_fields'
            WHEN length(f[3]) < 19 THEN 'short_time'
            WHEN NOT starts_with(f[2], '3201') THEN 'foreign_terminal' END AS reason,
       line_text
FROM raw_fields WHERE reason IS NOT NULL"""

RAW_DAY_REPORT = f"""
WITH {RAW_FIELDS},
came AS (SELECT day_id, count(*) AS n_lines FROM raw_fields WHERE day_id IS NOT NULL GROUP BY day_id),
good AS (SELECT day_id, count(*) AS n_good FROM raw_readings GROUP BY day_id)
SELECT day_id, n_lines, n_lines - coalesce(n_good, 0) AS n_malformed,
       coalesce(n_good, 0) - count(zdbh) AS n_foreign, count(zdbh) AS n_kept,
       count(DISTINCT zdbh) AS n_terminals, count(DISTINCT row_key) AS n_keys,
       count(*) FILTER (replace(substr(gpssj, 1, 10), '-', '') <> day_id) AS n_other_date
FROM came LEFT JOIN good USING (day_id) LEFT JOIN local_readings USING (day_id)
GROUP BY day_id, n_lines, n_good"""

READINGS_PER_KEY = f"""
WITH {RAW_FIELDS}
SELECT day_id, row_key, count(*) AS n_readings, list(struct_pack(gpssj, jd, wd) ORDER BY gpssj, jd, wd) AS readings
FROM raw_readings GROUP BY day_id, row_key"""

READING_PAGES_PER_KEY = f"""
WITH {RAW_FIELDS},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY day_id, row_key ORDER BY gpssj, jd, wd) + 15) // 16 AS page_no
    FROM raw_readings)
SELECT day_id, row_key, page_no, count(*) AS n_readings,
       list(struct_pack(gpssj, jd, wd) ORDER BY gpssj, jd, wd) AS readings
FROM paged GROUP BY day_id, row_key, page_no"""

REFILE_LATE_READINGS = f"""
WITH {RAW_FIELDS},
late AS (
    SELECT replace(substr(gpssj, 1, 10), '-', '') AS own_day, concat_ws(',', row_key, gpssj, jd, wd) AS line_text
    FROM local_readings WHERE own_day <> day_id AND own_day IN (SELECT day_id FROM day_lines)),
merged AS (
    SELECT * FROM late
    UNION SELECT day_id, line_text FROM day_lines WHERE day_id IN (SELECT own_day FROM late))
SELECT own_day AS day_id, row_number() OVER (PARTITION BY own_day ORDER BY line_text) AS pos,
       line_text AS sorted_line,
       NOT EXISTS (SELECT 1 FROM day_lines d WHERE d.day_id = own_day AND d.line_text = m.line_text) AS added
FROM merged m"""

EXPORT_DAY_FILES = rf"""
WITH {NEWEST_CELLS}
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY row_key) AS pos, row_key,
       concat_ws(',', row_key, gpssj, jd, wd) AS sorted_line
FROM stored_readings
WHERE row_key <> '' AND wd <> '' AND NOT regexp_matches(row_key || gpssj || jd || wd, '[,\r\n]')"""

CHECK_DAY_FILES = f"""
WITH {DAY_FIELDS},
chained AS (
    SELECT line_id, row_key, gpssj, lag(row_key) OVER in_file AS key_before, lag(gpssj) OVER in_file AS time_before
    FROM day_readings WINDOW in_file AS (PARTITION BY day_id, file_name ORDER BY line_id))
SELECT day_id, file_name, count(*) AS n_lines, count(*) - count(row_key) AS n_malformed,
       count(*) FILTER (row_key < key_before OR row_key = key_before AND gpssj < time_before) AS n_out_of_order,
       count(*) FILTER (length(gpssj) < 19 OR substr(row_key, 11) <> ' ' || substr(gpssj, 12, 8)) AS n_key_mismatch,
       count(*) FILTER (NOT starts_with(row_key, '3201')) AS n_foreign,
       min(row_key) AS first_key, max(row_key) AS last_key
FROM day_lines LEFT JOIN chained USING (line_id) GROUP BY day_id, file_name"""

ROW_KEY_CONFLICTS = f"""
WITH {DAY_FIELDS}
SELECT r.line_id, day_id, row_key, w.line_id AS winner_line_id,
       CASE WHEN r.gpssj <> w.gpssj THEN 'other_time' WHEN r.jd = w.jd AND r.wd = w.wd THEN 'copy'
            ELSE 'other_position' END AS conflict
FROM day_readings r JOIN last_readings w USING (day_id, row_key) WHERE r.line_id < w.line_id"""

RAW_DAYS_TO_STORE_AND_INDEX = f"""
WITH {RAW_FIELDS}
SELECT day_id, row_key, gpssj, jd, wd,
       (SELECT max(xlmc) FROM bus_info b WHERE b.zdbh = substr(row_key, 1, 10)) AS xlmc
FROM local_readings WHERE wd <> '' AND day_id NOT IN (SELECT table_name FROM store_tables)
QUALIFY row_number() OVER (PARTITION BY day_id, row_key ORDER BY gpssj DESC, jd DESC, wd DESC) = 1"""
