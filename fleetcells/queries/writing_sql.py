"""DuckDB SQL equivalents of the `writing` queries that operate on string values."""

from fleetcells.queries.shared_sql import (
    DAY_FIELDS,
    IS_LAST_WRITE,
    MUTATION_ENTRIES,
    NEWEST_CELLS,
    POSITIONAL_CELLS,
    READY_TABLES,
    REGION_OF_R,
    SPLIT_KEYS,
    build_visible_cells_cte,
)

PUT_DAY_FILES = f"""
WITH {DAY_FIELDS}, {READY_TABLES},
cells AS (
    SELECT table_name, row_key, unnest(['GPSSJ', 'JD', 'WD']) AS qualifier, 1684108800000 AS cell_version,
           unnest([gpssj, jd, wd]) AS cell_value, true AS is_put
    FROM last_readings JOIN ready_tables ON table_name = day_id
    UNION ALL
    SELECT table_name, row_key, qualifier, cell_version, cell_value, false
    FROM store_cells WHERE family = 'GPSDATA' AND qualifier IN ('GPSSJ', 'JD', 'WD'))
SELECT table_name, row_key,
       last(cell_value ORDER BY cell_version, is_put) FILTER (qualifier = 'GPSSJ') AS gpssj,
       last(cell_value ORDER BY cell_version, is_put) FILTER (qualifier = 'JD') AS jd,
       last(cell_value ORDER BY cell_version, is_put) FILTER (qualifier = 'WD') AS wd,
       bool_or(is_put) AS was_put
FROM cells GROUP BY table_name, row_key"""

PUT_POSITIONAL = f"WITH {POSITIONAL_CELLS} SELECT * FROM positional_cells"

PUT_NESTED_VERSIONS = f"""
WITH {MUTATION_ENTRIES},
declared AS (SELECT table_name, unnest(families) AS family FROM store_tables),
refused AS (SELECT seq FROM put_cells ANTI JOIN declared USING (table_name, family))
SELECT table_name, row_key, family, qualifier, cell_version, cell_value, seq
FROM (SELECT * FROM put_cells ANTI JOIN refused USING (seq) UNION ALL BY NAME SELECT * FROM store_cells)
QUALIFY {IS_LAST_WRITE}"""

PUT_AND_READ_ROW_MAPS = f"""
WITH {MUTATION_ENTRIES},
declared AS (SELECT table_name, unnest(families) AS family FROM store_tables),
mapped AS (
    SELECT * FROM put_cells WHERE seq NOT IN (SELECT seq FROM put_cells ANTI JOIN declared USING (table_name, family))
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY seq, family, qualifier)),
current_cells AS (
    SELECT * FROM (FROM mapped UNION ALL BY NAME FROM store_cells)
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY cell_version DESC, seq DESC NULLS LAST) = 1),
by_family AS (
    SELECT table_name, row_key, family,
           list(struct_pack(qualifier, cell_version, cell_value) ORDER BY qualifier) AS cells,
           list(struct_pack(qualifier, cell_value) ORDER BY qualifier)
               FILTER (if(family = 'META', qualifier = 'SRC', qualifier IN ('GPSSJ', 'JD', 'WD'))) AS chosen
    FROM current_cells GROUP BY ALL)
SELECT table_name, row_key,
       coalesce(list(struct_pack(family, cells) ORDER BY family) FILTER (family IN ('META', 'AUDIT')), [])
           AS whole_families,
       [{{family: 'GPSDATA', cells: coalesce(max(chosen) FILTER (family = 'GPSDATA'), [])}},
        {{family: 'META', cells: coalesce(max(chosen) FILTER (family = 'META'), [])}}] AS chosen_columns
FROM by_family GROUP BY table_name, row_key"""

DELETE_ROWS = """
WITH flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM mutations d
        WHERE op = 'delete' AND len(entries) = 0 AND d.table_name = c.table_name AND d.row_key = c.row_key
          AND cell_version <= stamp_ms) AS gone
    FROM store_cells c)
SELECT table_name, row_key, count(*) FILTER (NOT gone) AS n_cells, count(*) FILTER (gone) AS n_removed,
       max(cell_version) FILTER (NOT gone) AS last_version
FROM flagged GROUP BY table_name, row_key HAVING n_cells > 0"""

_MATCHING_DELETES = """
    SELECT 1 FROM sent_entries d
    WHERE op = 'delete' AND d.table_name = c.table_name AND d.row_key = c.row_key AND d.family = c.family"""

DELETE_FAMILIES = f"""
WITH {MUTATION_ENTRIES},
flagged AS (
    SELECT *, EXISTS ({_MATCHING_DELETES} AND d.qualifier IS NULL AND c.cell_version <= stamp_ms) AS gone
    FROM store_cells c)
SELECT table_name, row_key, family, count(DISTINCT qualifier) FILTER (NOT gone) AS n_columns,
       count(*) FILTER (NOT gone) AS n_cells, count(*) FILTER (gone) AS n_removed
FROM flagged GROUP BY table_name, row_key, family HAVING n_cells > 0"""

DELETE_LISTED_COLUMNS = f"""
WITH {MUTATION_ENTRIES}
SELECT * FROM store_cells c
WHERE NOT EXISTS (
    {_MATCHING_DELETES} AND d.qualifier = c.qualifier AND d.cell_version IS NULL AND c.cell_version <= stamp_ms)"""

DELETE_CELL_VERSIONS = f"""
WITH {MUTATION_ENTRIES}, {NEWEST_CELLS},
remaining AS (
    SELECT * FROM store_cells c
    WHERE NOT EXISTS ({_MATCHING_DELETES} AND d.qualifier = c.qualifier AND d.cell_version = c.cell_version)
    QUALIFY cell_version = max(cell_version) OVER (PARTITION BY table_name, row_key, family, qualifier))
SELECT r.*, n.cell_version > r.cell_version AS resurfaced
FROM remaining r JOIN newest n USING (table_name, row_key, family, qualifier)"""

DELETE_BY_KEY_LISTS = f"""
WITH {MUTATION_ENTRIES},
key_list AS (SELECT DISTINCT table_name, row_key, true AS is_keyed FROM sent WHERE op = 'delete' AND len(entries) = 0),
listed AS (
    SELECT table_name, row_key, 'removed' AS outcome FROM key_list
    UNION SELECT table_name, row_key, 'removed' FROM sent_entries WHERE op = 'delete' AND family || qualifier NOTNULL),
flagged AS (
    SELECT *, (is_keyed NOTNULL AND family IN ('META', 'AUDIT') AND cell_version <= 1684108800000) OR EXISTS (
        {_MATCHING_DELETES} AND d.qualifier = c.qualifier
        AND coalesce(d.cell_version = c.cell_version, c.cell_version <= 1684108800000)) AS gone
    FROM store_cells c LEFT JOIN key_list USING (table_name, row_key)),
stored_rows AS (
    SELECT table_name, row_key, count(*) FILTER (gone) AS n_gone, count(*) FILTER (NOT gone) AS n_left,
           max(cell_version) FILTER (NOT gone) AS last_version
    FROM flagged GROUP BY ALL),
indexed_rows AS (
    SELECT table_name, row_key, coalesce(outcome, 'kept') AS outcome
    FROM (SELECT day_id AS table_name, row_key FROM index_docs) LEFT JOIN listed USING (table_name, row_key))
SELECT table_name, row_key, coalesce(n_gone, 0) AS n_removed, coalesce(n_left, 0) AS n_cells, last_version,
       coalesce(outcome, 'none') AS doc_outcome
FROM stored_rows FULL JOIN indexed_rows USING (table_name, row_key)"""

DELETE_FIXED_COLUMNS = f"""
WITH {NEWEST_CELLS}
SELECT c.* FROM store_cells c JOIN stored_readings USING (table_name, row_key)
WHERE NOT (coalesce(jd = '0' AND wd = '0', false)
           AND (family = 'GPSDATA' AND qualifier IN ('JD', 'WD') OR family = 'META' AND qualifier = 'SRC'))"""

PURGE_UNLISTED_TERMINALS = """
WITH kept_items AS (
    SELECT table_name AS day_id, row_key, true AS is_cell FROM store_cells
    UNION ALL SELECT day_id, row_key, false FROM index_docs)
SELECT day_id, substr(row_key, 1, 10) AS zdbh, count(DISTINCT row_key) FILTER (is_cell) AS n_rows,
       count(*) FILTER (is_cell) AS n_cells, count(*) FILTER (NOT is_cell) AS n_docs
FROM kept_items WHERE substr(row_key, 1, 10) NOT IN (SELECT b.zdbh FROM bus_info b) GROUP BY ALL"""

COMPACT_STORE = f"WITH {build_visible_cells_cte()} SELECT * FROM visible"

TRIM_CELL_VERSIONS = """
WITH aged AS (
    SELECT table_name, family, strlen(row_key || family || qualifier || cell_value) + 8 AS size,
           rank() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY cell_version DESC) <= 3 AS stays
    FROM store_cells)
SELECT table_name, family, count(*) AS n_cells_before, sum(size)::bigint AS n_bytes_before,
       count(*) FILTER (stays) AS n_cells_after, (sum(size) FILTER (stays))::bigint AS n_bytes_after
FROM aged GROUP BY table_name, family"""

SNAPSHOT_TABLES = f"""
WITH {build_visible_cells_cte(up_to=1683806400000)}
SELECT table_name || '_20230511120000' AS snapshot_name, * FROM visible
QUALIFY cell_version = max(cell_version) OVER (PARTITION BY table_name, row_key, family, qualifier)"""

RESTORE_SNAPSHOT = f"""
WITH {DAY_FIELDS}, {READY_TABLES}, {SPLIT_KEYS},
saved AS (FROM store_cells SEMI JOIN store_tables USING (table_name)),
reloaded AS (SELECT table_name FROM ready_tables SEMI JOIN day_lines ON table_name = day_id),
changed AS (
    FROM (
        FROM saved ANTI JOIN reloaded USING (table_name)
        UNION ALL
        SELECT day_id, row_key, 'GPSDATA', unnest(['GPSSJ', 'JD', 'WD']), 1684108800000, unnest([gpssj, jd, wd])
        FROM last_readings SEMI JOIN reloaded ON table_name = day_id)
    WHERE table_name <> '20230508'),
earlier AS (
    SELECT table_name, row_key, family, qualifier, arg_max(cell_value, cell_version) AS value_before
    FROM changed GROUP BY ALL),
restored AS (
    FROM changed WHERE table_name <> '20230510' UNION ALL FROM saved WHERE table_name IN ('20230508', '20230510'))
SELECT r.*, {REGION_OF_R} AS region, value_before
FROM restored r LEFT JOIN earlier USING (table_name, row_key, family, qualifier)"""

EXPIRE_OLD_DAYS = """
WITH items AS (
    SELECT *, regexp_full_match(day_id, '[0-9]{8}') AND day_id < '20230510' AS expired
    FROM (SELECT table_name AS day_id, 'table' AS kind, NULL AS row_key FROM store_tables
          UNION ALL SELECT table_name, 'cell', row_key FROM store_cells
          UNION ALL SELECT day_id, 'document', row_key FROM index_docs))
SELECT day_id, expired, bool_or(expired AND kind = 'table') AS table_dropped,
       count(DISTINCT row_key) FILTER (expired AND kind = 'cell') AS n_rows_removed,
       count(*) FILTER (expired AND kind = 'cell') AS n_cells_removed,
       count(*) FILTER (expired AND kind = 'document') AS n_docs_removed,
       count(*) FILTER (NOT expired AND kind = 'cell') AS n_cells_left,
       count(*) FILTER (NOT expired AND kind = 'document') AS n_docs_left
FROM items GROUP BY day_id, expired"""
