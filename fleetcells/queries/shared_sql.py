"""DuckDB SQL common table expressions (CTEs) shared by multiple queries."""

RAW_FIELDS = """
raw_fields AS (
    SELECT *, nullif(substr(folder_name, 13), '') AS day_id, string_split(rtrim(line_text, ','), ',') AS f
    FROM raw_lines),
raw_readings AS (
    SELECT day_id, f[2] AS zdbh, f[2] || ' ' || substr(f[3], 12, 8) AS row_key, substr(f[3], 1, 19) AS gpssj,
           f[4] AS jd, f[5] AS wd
    FROM raw_fields WHERE day_id IS NOT NULL AND len(f) >= 5 AND length(f[3]) >= 19),
local_readings AS (SELECT * FROM raw_readings WHERE starts_with(zdbh, '3201'))"""

DAY_FIELDS = """
day_fields AS (SELECT *, string_split(rtrim(line_text, ','), ',') AS f FROM day_lines),
day_readings AS (
    SELECT line_id, day_id, file_name, f[1] AS row_key, f[2] AS gpssj, f[3] AS jd, f[4] AS wd
    FROM day_fields WHERE len(f) = 4 AND f[1] <> ''),
last_readings AS (
    SELECT * FROM day_readings
    QUALIFY row_number() OVER (PARTITION BY day_id, row_key ORDER BY line_id DESC) = 1)"""

POSITIONAL_CELLS = f"""
{DAY_FIELDS},
positional_cells AS (
    SELECT day_id AS table_name, row_key, qualifier, arg_max(field, line_id) AS cell_value
    FROM (SELECT line_id, day_id, f[1] AS row_key, unnest(['GPSSJ', 'JD', 'WD']) AS qualifier,
                 unnest([f[2], f[3], f[4]]) AS field
          FROM day_fields)
    WHERE row_key <> '' AND field IS NOT NULL GROUP BY ALL)"""

READY_TABLES = "ready_tables AS (SELECT * FROM store_tables WHERE list_contains(families, 'GPSDATA'))"

SPLIT_KEYS = """
splits AS (
    SELECT DISTINCT * FROM (SELECT table_name, unnest(split_keys) AS split_key FROM store_tables)
    WHERE split_key IS NOT NULL)"""

# Region index of the row aliased as `r`. Requires the `SPLIT_KEYS` CTE.
REGION_OF_R = "(SELECT count(*)::int FROM splits s WHERE s.table_name = r.table_name AND split_key <= r.row_key)"

NEWEST_CELLS = """
newest AS (
    SELECT * FROM store_cells
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY cell_version DESC) = 1),
stored_readings AS (
    SELECT table_name, row_key, bool_or(family = 'GPSDATA') AS has_family,
           max(cell_value) FILTER (family = 'GPSDATA' AND qualifier = 'GPSSJ') AS gpssj,
           max(cell_value) FILTER (family = 'GPSDATA' AND qualifier = 'JD') AS jd,
           max(cell_value) FILTER (family = 'GPSDATA' AND qualifier = 'WD') AS wd
    FROM newest GROUP BY table_name, row_key)"""

TERMINAL_LINES = "terminal_lines AS (SELECT zdbh, arg_min(xlmc, bus_id) AS xlmc FROM bus_info GROUP BY zdbh)"

MUTATION_ENTRIES = """
sent AS (SELECT DISTINCT ON (seq) * FROM mutations),
sent_entries AS (
    SELECT seq, stamp_ms, table_name, row_key, op, entry_no, e.family, e.qualifier, e.cell_version, e.cell_value
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no FROM sent)),
put_cells AS (
    SELECT table_name, row_key, family, qualifier, coalesce(cell_version, stamp_ms) AS cell_version, cell_value,
           seq, entry_no, stamp_ms
    FROM sent_entries WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND cell_value IS NOT NULL)"""

IS_LAST_WRITE = """
    row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, cell_version
                       ORDER BY seq DESC NULLS LAST, entry_no DESC) = 1"""

INDEX_ACTIONS = f"""
{MUTATION_ENTRIES}, {TERMINAL_LINES},
upserts AS (
    SELECT seq, replace(substr(cell_value, 1, 10), '-', '') AS day_id, substr(row_key, 1, 10) AS zdbh,
           cell_value AS gpssj
    FROM (SELECT * FROM sent_entries WHERE op = 'put' AND qualifier = 'GPSSJ'
          QUALIFY row_number() OVER (PARTITION BY seq ORDER BY entry_no DESC) = 1)
    WHERE length(row_key) >= 10 AND length(cell_value) >= 10),
actions AS (
    SELECT seq, CASE WHEN gpssj IS NOT NULL THEN 'upsert' WHEN op = 'delete' THEN op ELSE 'skip' END AS index_op,
           if(op = 'delete', table_name, day_id) AS day_id, row_key, zdbh, gpssj, xlmc
    FROM sent LEFT JOIN upserts USING (seq) LEFT JOIN terminal_lines USING (zdbh))"""

MUTATED_INDEX = f"""
{INDEX_ACTIONS},
history AS (SELECT * FROM actions WHERE index_op = 'upsert' UNION ALL BY NAME SELECT * FROM index_docs),
mutated_index AS (
    SELECT day_id, row_key, last(zdbh ORDER BY seq NULLS FIRST) AS zdbh, last(gpssj ORDER BY seq NULLS FIRST) AS gpssj,
           last(xlmc ORDER BY seq NULLS FIRST) FILTER (xlmc IS NOT NULL) AS xlmc
    FROM history h
    WHERE NOT EXISTS (
        SELECT 1 FROM actions d
        WHERE d.index_op = 'delete' AND d.day_id = h.day_id AND d.row_key = h.row_key
          AND (h.seq IS NULL OR d.seq > h.seq))
    GROUP BY day_id, row_key)"""

# Check for NaN explicitly: DuckDB skips range predicates satisfied by Parquet statistics, which exclude NaN.
HAS_POSITION = """
    (jd BETWEEN -180 AND 180 AND wd BETWEEN -90 AND 90 AND NOT (jd = 0 AND wd = 0) AND NOT isnan(jd + wd))"""


def build_visible_cells_cte(up_to: int = 2**63 - 1) -> str:
    """Build the `visible` CTE: stored and put cells not masked by a delete, applying mutations through `up_to`."""
    return f"""
{MUTATION_ENTRIES},
written AS (
    SELECT table_name, row_key, family, qualifier, cell_version, cell_value
    FROM (SELECT * FROM put_cells WHERE stamp_ms <= {up_to} UNION ALL BY NAME SELECT * FROM store_cells)
    QUALIFY {IS_LAST_WRITE}),
visible AS (
    SELECT * FROM written c
    WHERE NOT EXISTS (
        SELECT 1 FROM sent d
        WHERE op = 'delete' AND stamp_ms <= {up_to} AND d.table_name = c.table_name AND d.row_key = c.row_key
          AND len(entries) = 0 AND c.cell_version <= stamp_ms)
    AND NOT EXISTS (
        SELECT 1 FROM sent_entries d
        WHERE op = 'delete' AND stamp_ms <= {up_to} AND d.table_name = c.table_name AND d.row_key = c.row_key
          AND d.family = c.family
          AND CASE WHEN d.qualifier IS NULL THEN c.cell_version <= stamp_ms
                   WHEN d.qualifier <> c.qualifier THEN false
                   WHEN d.cell_version IS NULL THEN c.cell_version <= stamp_ms
                   ELSE c.cell_version = d.cell_version END))"""
