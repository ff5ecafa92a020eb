"""DuckDB SQL equivalents of the `loading` queries whose results are fully determined by the input."""

from fleetcells.queries.shared_sql import (
    DAY_FIELDS,
    IS_LAST_WRITE,
    MUTATION_ENTRIES,
    NEWEST_CELLS,
    POSITIONAL_CELLS,
    READY_TABLES,
    REGION_OF_R,
    SPLIT_KEYS,
)

CHECK_DAY_TABLES = f"""
WITH {READY_TABLES},
sizes AS (
    SELECT day_id AS table_name, count(*) AS lines, count(DISTINCT split_part(line_text, ',', 1)) AS keys
    FROM day_lines GROUP BY day_id)
SELECT table_name AS day_id,
       CASE WHEN families IS NULL THEN 'no_table'
            WHEN table_name NOT IN (SELECT table_name FROM ready_tables) THEN 'family_missing'
            WHEN lines IS NULL THEN 'no_lines' ELSE 'ready' END AS status,
       coalesce(lines, 0) AS n_lines, coalesce(keys, 0) AS n_keys,
       greatest(1, ceil(coalesce(lines, 0) * 128 / 268435456))::int AS regions_needed,
       (len(list_distinct(split_keys)) + 1)::int AS regions_now
FROM sizes FULL JOIN store_tables USING (table_name)"""

SPLIT_KEYS_EXACT = """
WITH keys AS (SELECT day_id, split_part(line_text, ',', 1) AS row_key, count(*) AS n FROM day_lines GROUP BY ALL),
tiled AS (SELECT *, (ntile(16) OVER (PARTITION BY day_id ORDER BY row_key) - 1)::int AS region FROM keys)
SELECT day_id, region, min(row_key) AS first_key, max(row_key) AS last_key, count(*) AS n_keys,
       sum(n)::bigint AS n_lines
FROM tiled GROUP BY day_id, region"""

REGION_LOAD = f"""
WITH {SPLIT_KEYS},
starts AS (
    SELECT table_name, 0 AS region, '' AS start_key FROM store_tables
    UNION ALL
    SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY split_key)::int, split_key FROM splits),
placed AS (SELECT *, {REGION_OF_R} AS region FROM store_cells r)
SELECT table_name, region, start_key, count(DISTINCT row_key) AS n_rows, count(row_key) AS n_cells,
       coalesce(sum(strlen(row_key || family || qualifier || cell_value) + 8), 0)::bigint AS n_bytes
FROM starts LEFT JOIN placed USING (table_name, region) GROUP BY table_name, region, start_key"""

SPLIT_OVERSIZED_REGIONS = f"""
WITH RECURSIVE {SPLIT_KEYS},
keys AS (
    SELECT *, {REGION_OF_R} AS region, row_number() OVER (PARTITION BY table_name ORDER BY row_key) AS place,
           sum(n) OVER (PARTITION BY table_name ORDER BY row_key) AS through,
           sum(n) OVER (PARTITION BY table_name) AS total
    FROM (SELECT table_name, row_key, count(*) AS n FROM store_cells GROUP BY ALL) r),
ranges(table_name, lo, hi, depth) AS (
    SELECT table_name, min(place), max(place), 0 FROM keys
    WHERE table_name IN (SELECT table_name FROM store_tables) GROUP BY table_name, region
    UNION ALL
    SELECT r.table_name, unnest([lo, lo + (hi - lo + 2) // 2]), unnest([lo + (hi - lo + 2) // 2 - 1, hi]), depth + 1
    FROM ranges r JOIN keys a ON a.table_name = r.table_name AND a.place = lo
    JOIN keys z ON z.table_name = r.table_name AND z.place = hi
    WHERE hi > lo AND (z.through - a.through + a.n) * 32 > a.total)
SELECT r.table_name, a.row_key AS first_key, z.row_key AS last_key, hi - lo + 1 AS n_rows,
       (z.through - a.through + a.n)::bigint AS n_cells, depth
FROM ranges r JOIN keys a ON a.table_name = r.table_name AND a.place = lo
JOIN keys z ON z.table_name = r.table_name AND z.place = hi
WHERE hi = lo OR (z.through - a.through + a.n) * 32 <= a.total"""

BULK_LOAD_DAYS = f"""
WITH {DAY_FIELDS}, {READY_TABLES}, {SPLIT_KEYS},
loaded AS (
    SELECT table_name, row_key, unnest(['GPSSJ', 'JD', 'WD']) AS qualifier, unnest([gpssj, jd, wd]) AS cell_value
    FROM last_readings JOIN ready_tables ON table_name = day_id),
placed AS (SELECT *, {REGION_OF_R} AS region FROM loaded r)
SELECT table_name, region, row_number() OVER (PARTITION BY table_name, region ORDER BY row_key, qualifier) AS pos,
       row_key, qualifier, cell_value
FROM placed"""

BULK_LOAD_POSITIONAL = f"""
WITH {POSITIONAL_CELLS}, {READY_TABLES}, {SPLIT_KEYS},
placed AS (SELECT *, {REGION_OF_R} AS region FROM positional_cells r SEMI JOIN ready_tables USING (table_name))
SELECT table_name, region, row_number() OVER (PARTITION BY table_name, region ORDER BY row_key, qualifier) AS pos,
       row_key, qualifier, cell_value
FROM placed"""

BULK_LOAD_VERSIONS = f"""
WITH {MUTATION_ENTRIES}, {SPLIT_KEYS},
loaded AS (
    SELECT * FROM put_cells JOIN store_tables USING (table_name) WHERE list_contains(families, family)
    QUALIFY {IS_LAST_WRITE}),
placed AS (SELECT *, {REGION_OF_R} AS region FROM loaded r)
SELECT table_name, family, region,
       row_number() OVER (PARTITION BY table_name, family, region
                          ORDER BY row_key, qualifier, cell_version DESC) AS pos,
       row_key, qualifier, cell_version, cell_value
FROM placed"""

RELOAD_DELIVERED_DAYS = f"""
WITH {DAY_FIELDS}, {READY_TABLES}, {NEWEST_CELLS},
reloaded AS (SELECT table_name FROM ready_tables WHERE table_name IN (SELECT day_id FROM day_lines)),
earlier AS (SELECT * FROM stored_readings JOIN reloaded USING (table_name)),
later AS (SELECT * FROM last_readings JOIN reloaded ON table_name = day_id)
SELECT table_name, row_key,
       CASE WHEN e.row_key IS NULL THEN 'added' WHEN l.row_key IS NULL THEN 'removed'
            WHEN e.gpssj = l.gpssj AND e.jd = l.jd AND e.wd = l.wd THEN 'same' ELSE 'changed' END AS outcome,
       l.gpssj, l.jd, l.wd
FROM earlier e FULL JOIN later l USING (table_name, row_key)"""
