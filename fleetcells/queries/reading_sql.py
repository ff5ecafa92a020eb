"""DuckDB SQL equivalents of the `reading` queries that operate on string values."""

from fleetcells.queries.shared_sql import NEWEST_CELLS

READ_COLUMNS = f"""
WITH {NEWEST_CELLS},
asked AS (SELECT *, unnest(['GPSDATA', 'META']) AS family FROM (SELECT table_name, row_key FROM stored_readings)),
found AS (
    SELECT table_name, row_key, family, list(struct_pack(qualifier, cell_value) ORDER BY qualifier) AS listed
    FROM newest
    WHERE family = 'GPSDATA' AND qualifier IN ('JD', 'WD') OR family = 'META' AND qualifier IN ('SRC', 'NOTE')
    GROUP BY ALL)
SELECT table_name, row_key, family, coalesce(listed, []) AS cells
FROM asked LEFT JOIN found USING (table_name, row_key, family)"""

READ_FAMILIES = f"""
WITH {NEWEST_CELLS}
SELECT table_name, row_key, family, list(struct_pack(qualifier, cell_value) ORDER BY qualifier) AS cells
FROM newest WHERE family IN ('META', 'AUDIT') GROUP BY ALL"""

READ_FAMILIES_WITH_VERSIONS = f"""
WITH {NEWEST_CELLS}
SELECT table_name, row_key, family, list(struct_pack(qualifier, cell_version, cell_value) ORDER BY qualifier) AS cells
FROM newest WHERE family IN ('META', 'AUDIT') GROUP BY ALL"""

READ_COLUMNS_WITH_VERSIONS = f"""
WITH {NEWEST_CELLS}
SELECT table_name, row_key,
       gpssj, max(cell_version) FILTER (family = 'GPSDATA' AND qualifier = 'GPSSJ') AS gpssj_version,
       jd, max(cell_version) FILTER (family = 'GPSDATA' AND qualifier = 'JD') AS jd_version,
       wd, max(cell_version) FILTER (family = 'GPSDATA' AND qualifier = 'WD') AS wd_version
FROM stored_readings JOIN store_cells USING (table_name, row_key) GROUP BY ALL"""

READ_WHOLE_ROWS = f"""
WITH {NEWEST_CELLS}
SELECT table_name, row_key, max(cell_version) AS last_version,
       list(struct_pack(family, qualifier, cell_version, cell_value) ORDER BY family, qualifier) AS cells
FROM newest GROUP BY ALL"""

READ_ROWS_FILTERED = f"""
WITH {NEWEST_CELLS}
SELECT table_name, row_key, cell_version AS alarm_version, gpssj, jd, wd
FROM newest JOIN stored_readings USING (table_name, row_key)
WHERE family = 'META' AND qualifier = 'ALARM_DOOR' AND cell_value = '1'"""

READ_CELLS_FILTERED = f"""
WITH {NEWEST_CELLS}
SELECT * FROM newest WHERE substr(qualifier, 1, 6) = 'ALARM_' AND cell_value NOT IN ('0', '')"""

SCAN_VERSION_RANGE = """
SELECT * FROM store_cells WHERE cell_version >= 1683633600000 AND cell_version < 1683720000000
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY cell_version DESC) = 1"""

SCAN_RECENT_VERSIONS = """
SELECT table_name, row_key, family, qualifier, row_number() OVER newest_first::int AS recency,
       cell_version, cell_value
FROM store_cells
WINDOW newest_first AS (PARTITION BY table_name, row_key, family, qualifier ORDER BY cell_version DESC)
QUALIFY recency <= 3"""

SNAPSHOT_DIFF = """
WITH states AS (
    SELECT * FROM (SELECT *, unnest([1683633600000, 1683763200000]) AS instant FROM store_cells)
    WHERE cell_version <= instant
    QUALIFY cell_version = max(cell_version) OVER (PARTITION BY instant, table_name, row_key, family, qualifier))
SELECT table_name, row_key, family, qualifier, if(o.cell_value IS NULL, 'added', 'changed') AS outcome,
       o.cell_version AS old_version, o.cell_value AS old_value,
       n.cell_version AS new_version, n.cell_value AS new_value
FROM (SELECT * FROM states WHERE instant = 1683763200000) n
LEFT JOIN (SELECT * FROM states WHERE instant = 1683633600000) o USING (table_name, row_key, family, qualifier)
WHERE o.cell_value IS DISTINCT FROM n.cell_value"""

SCAN_KEY_RANGES = f"""
WITH {NEWEST_CELLS}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY row_key) AS pos, row_key, gpssj, jd, wd
FROM search_requests JOIN stored_readings
  ON table_name = day_id AND row_key >= zdbh || ' ' || coalesce(from_clock, '')
 AND row_key < zdbh || ' ' || coalesce(to_clock, '24:00:00')
WHERE has_family"""

POSITION_AS_OF = f"""
WITH {NEWEST_CELLS}
SELECT request_id, row_key, jd, wd
FROM search_requests LEFT JOIN (SELECT * FROM stored_readings WHERE jd IS NOT NULL AND wd IS NOT NULL)
  ON table_name = day_id AND starts_with(row_key, zdbh || ' ') AND length(row_key) = length(zdbh) + 9
 AND right(row_key, 8) <= from_clock
WHERE day_id IS NOT NULL AND zdbh IS NOT NULL AND from_clock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_key DESC) = 1"""
