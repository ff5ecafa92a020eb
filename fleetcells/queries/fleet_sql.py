"""DuckDB SQL equivalents of the `fleet` queries that do not require approximation or model training."""

from fleetcells.queries.shared_sql import HAS_POSITION, TERMINAL_LINES

# Haversine distance in metres between rows `a` and `b`.
_DISTANCE = """
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.wd - a.wd) / 2), 2)
        + cos(radians(a.wd)) * cos(radians(b.wd)) * pow(sin(radians(b.jd - a.jd) / 2), 2))))"""

_STEPS = f"""
located AS (SELECT * FROM gps_readings WHERE zdbh IS NOT NULL AND gps_time IS NOT NULL AND {HAS_POSITION}),
fixes AS (
    SELECT *, row_number() OVER (PARTITION BY zdbh ORDER BY gps_time) AS pos
    FROM (SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY zdbh, gps_time ORDER BY reading_id DESC) = 1)),
steps AS (
    SELECT b.*, (epoch_us(b.gps_time) - epoch_us(a.gps_time)) / 1e6 AS step_s, {_DISTANCE} AS step_m
    FROM fixes a JOIN fixes b ON a.zdbh = b.zdbh AND a.pos + 1 = b.pos)"""

TERMINAL_DATA_QUALITY = f"""
SELECT zdbh, count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings,
       count(DISTINCT reading_id) FILTER (gps_time IS NULL) AS n_no_time,
       count(DISTINCT reading_id) FILTER (gps_time IS NOT NULL) - count(DISTINCT gps_time) AS n_same_time,
       count(DISTINCT reading_id) FILTER (gps_time > received_at) AS n_clock_ahead,
       count(DISTINCT reading_id) FILTER (received_at > gps_time + INTERVAL 300 SECOND) AS n_late,
       count(DISTINCT reading_id) FILTER ({HAS_POSITION} IS NOT TRUE) AS n_bad_position
FROM gps_readings WHERE zdbh IS NOT NULL GROUP BY zdbh"""

APPROX_HOT_TERMINALS = """
SELECT *, sum(est_rows) OVER (PARTITION BY received_date)::bigint AS n_day_rows
FROM (SELECT received_at::date AS received_date, zdbh, count(*) AS est_rows
      FROM gps_readings WHERE zdbh IS NOT NULL GROUP BY ALL)
QUALIFY est_rows >= n_day_rows * 0.015::double"""

SHARED_TERMINAL_IDS = f"""
WITH {_STEPS}
SELECT zdbh, gps_time::date AS gps_date, count(*) AS n_steps, count(*) FILTER (step_m / step_s > 30) AS n_jumps,
       n_jumps >= 10 AND 4 * n_jumps >= n_steps AS is_shared
FROM steps WHERE step_s <= 120 GROUP BY 1, 2"""

TRACK_STEPS = f"""
WITH {_STEPS}
SELECT zdbh, f.gps_time, pos, f.reading_id, step_s, step_m, step_m / step_s AS speed_mps
FROM fixes f LEFT JOIN steps USING (zdbh, pos)"""

LINE_DAILY_MILEAGE = f"""
WITH {_STEPS}, {TERMINAL_LINES}
SELECT gps_time::date AS gps_date, coalesce(xlmc, 'NotFound') AS xlmc, count(DISTINCT zdbh) AS n_terminals,
       count(*) AS n_steps, sum(step_m) / 1000 AS km, sum(step_s) AS running_s
FROM steps LEFT JOIN terminal_lines USING (zdbh) WHERE step_s <= 120 AND step_m / step_s <= 30 GROUP BY 1, 2"""

BUS_BUNCHING = f"""
WITH {_STEPS}, {TERMINAL_LINES},
positions AS (
    SELECT date_trunc('minute', gps_time) AS minute_start, zdbh, xlmc, jd, wd
    FROM located JOIN terminal_lines USING (zdbh) WHERE xlmc <> ''
    QUALIFY row_number() OVER (PARTITION BY zdbh, minute_start ORDER BY gps_time DESC, reading_id DESC) = 1)
SELECT minute_start, a.zdbh AS zdbh_a, b.zdbh AS zdbh_b, xlmc, {_DISTANCE} AS distance_m
FROM positions a JOIN positions b USING (minute_start, xlmc) WHERE a.zdbh < b.zdbh AND distance_m <= 200"""

DISCOVER_STOPS = f"""
WITH RECURSIVE {_STEPS},
halts AS (
    SELECT *, floor(jd * 5000)::bigint AS x, floor(wd * 5000)::bigint AS y
    FROM steps WHERE step_s <= 120 AND step_m <= 15),
dense AS (SELECT x, y FROM halts GROUP BY x, y HAVING count(*) >= 3),
reached(x, y, to_x, to_y) AS (
    SELECT x, y, x, y FROM dense
    UNION
    SELECT r.x, r.y, d.x, d.y
    FROM reached r JOIN dense d ON d.x BETWEEN to_x - 1 AND to_x + 1 AND d.y BETWEEN to_y - 1 AND to_y + 1),
corners AS (
    SELECT x, y, to_x AS cell_x, to_y AS cell_y FROM reached
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY to_x, to_y) = 1)
SELECT cell_x, cell_y, count(DISTINCT (x, y)) AS n_cells, count(*) AS n_halts, count(DISTINCT zdbh) AS n_terminals,
       avg(jd) AS jd, avg(wd) AS wd
FROM halts JOIN corners USING (x, y) GROUP BY cell_x, cell_y"""

LINE_TRANSFER_REACH = """
WITH RECURSIVE
routes AS (SELECT route_id, unnest([1, 2]) AS way, string_split(unnest([sxxl, xxxl]), ',') AS names FROM bus_line),
calls AS (
    SELECT * FROM (
        SELECT route_id, way, generate_subscripts(names, 1) AS place, trim(unnest(names), ' ') AS stop_name
        FROM routes)
    WHERE stop_name <> ''),
stops AS (SELECT stop_name, count(DISTINCT route_id) AS n_records FROM calls GROUP BY stop_name),
one_ride AS (
    SELECT DISTINCT a.stop_name AS origin, b.stop_name AS goal
    FROM calls a JOIN calls b USING (route_id, way) WHERE a.place < b.place),
waves(rides, newly, so_far) AS (
    (SELECT 0, [stop_name], [stop_name] FROM stops ORDER BY n_records DESC, stop_name LIMIT 1)
    UNION ALL
    SELECT rides + 1, list(DISTINCT goal), so_far || list(DISTINCT goal)
    FROM waves JOIN one_ride ON list_contains(newly, origin) AND NOT list_contains(so_far, goal)
    GROUP BY rides, so_far)
SELECT stop_name, n_records, rides
FROM stops LEFT JOIN (SELECT rides, unnest(newly) AS stop_name FROM waves) USING (stop_name)"""
