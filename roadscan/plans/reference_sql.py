"""Plain SQL statements of what the catalog queries return, for DuckDB.

They run over views named after the tables (``vehicle_obs``, ``person_obs``,
``csv_lines``) and state each result the straightforward way, with one window per
id over the whole track; the tests compare the Spark queries with them.  DuckDB
sorts nulls last by default, so every ordering says NULLS FIRST, and it rounds when
casting a double to an integer, so ticks use ``trunc``.
"""

from __future__ import annotations


def _counts(table: str, place: str) -> str:
    return f"SELECT {place}, count(*)::BIGINT AS n_obs FROM {table} GROUP BY {place}"


def _stuck(table: str, place: str) -> str:
    return f"""
SELECT id, x, y, {place}, count(*)::BIGINT AS n_obs,
       min(trunc(time)::BIGINT) AS first_tick, max(trunc(time)::BIGINT) AS last_tick
FROM {table} WHERE time IS NOT NULL
GROUP BY id, x, y, {place}
HAVING count(*) >= 300"""


def _gaps(source: str) -> str:
    return f"""
WITH t AS (SELECT id, trunc(time)::BIGINT AS tick FROM {source} WHERE time IS NOT NULL),
l AS (SELECT id, lag(tick) OVER (PARTITION BY id ORDER BY tick) AS prev_tick, tick FROM t)
SELECT id, prev_tick, tick FROM l WHERE prev_tick IS NOT NULL AND tick - prev_tick <> 1"""


def _steps(source: str, extra: str = "") -> str:
    """Every pair of consecutive rows with its haversine distance (column d).

    ``extra`` columns (", lane") are carried and break ties last, nulls first.
    """
    tie = "".join(f", {c.strip()} NULLS FIRST" for c in extra.split(",") if c.strip())
    return f"""
WITH t AS (SELECT id, trunc(time)::BIGINT AS tick, time, x, y, speed{extra}
           FROM {source} WHERE time IS NOT NULL),
l AS (SELECT *, lag(tick) OVER w AS prev_tick, lag(x) OVER w AS px, lag(y) OVER w AS py FROM t
      WINDOW w AS (PARTITION BY id ORDER BY tick, time NULLS FIRST, x NULLS FIRST,
                   y NULLS FIRST, speed NULLS FIRST{tie})),
h AS (SELECT *, sin(radians(py - y) / 2) * sin(radians(py - y) / 2)
               + cos(radians(y)) * cos(radians(py)) * sin(radians(px - x) / 2) * sin(radians(px - x) / 2) AS a0
      FROM l WHERE prev_tick IS NOT NULL),
c AS (SELECT *, CASE WHEN isnan(a0) THEN a0 WHEN a0 > 1 THEN 1.0 WHEN a0 < 0 THEN 0.0 ELSE a0 END AS a FROM h),
s AS (SELECT *, 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS d FROM c)"""


_JUMP = "abs(d - speed) > 10 AND NOT isnan(abs(d - speed))"


def _step_distances(source: str) -> str:
    return _steps(source) + "\nSELECT id, prev_tick, tick, d AS distance_m, speed FROM s"


def _jumps(source: str) -> str:
    return _steps(source) + f"\nSELECT id, tick, d AS distance_m, speed FROM s WHERE {_JUMP}"


# --- typed observation tables -----------------------------------------------------

LANE_COUNTS = _counts("vehicle_obs", "lane")
EDGE_COUNTS = _counts("person_obs", "edge")
STUCK_VEHICLES = _stuck("vehicle_obs", "lane")
STUCK_PERSONS = _stuck("person_obs", "edge")
TIME_TICKS = "SELECT id, time, trunc(time)::BIGINT AS tick FROM vehicle_obs"
TIME_GAPS = _gaps("vehicle_obs")
PERSON_TIME_GAPS = _gaps("person_obs")
STEP_DISTANCES = _step_distances("vehicle_obs")
PERSON_STEP_DISTANCES = _step_distances("person_obs")
POSITION_JUMPS = _jumps("vehicle_obs")
PERSON_POSITION_JUMPS = _jumps("person_obs")

JUMPS_ACROSS_GAPS = (
    _steps("vehicle_obs")
    + f"\nSELECT id, prev_tick, tick, d AS distance_m, speed, tick - prev_tick <> 1 AS across_gap FROM s WHERE {_JUMP}"
)

LANE_JUMP_COUNTS = (
    _steps("vehicle_obs", ", lane")
    + f""",
j AS (SELECT lane, count(*)::BIGINT AS n_jumps FROM s WHERE {_JUMP} GROUP BY lane),
o AS (SELECT lane, count(*)::BIGINT AS n_obs FROM vehicle_obs GROUP BY lane)
SELECT j.lane, j.n_jumps, o.n_obs FROM j LEFT JOIN o ON j.lane IS NOT DISTINCT FROM o.lane"""
)

GAP_LENGTH_HISTOGRAM = f"""
SELECT tick - prev_tick AS gap_s, count(*)::BIGINT AS n_gaps, count(DISTINCT id)::BIGINT AS n_vehicles
FROM ({TIME_GAPS}) GROUP BY tick - prev_tick"""

DUPLICATE_SAMPLES = """
WITH t AS (SELECT *, trunc(time)::BIGINT AS tick FROM vehicle_obs WHERE time IS NOT NULL),
v AS (SELECT id, tick, count(*) AS n FROM t
      GROUP BY id, tick, x, y, angle, speed, pos, lane, time)
SELECT id, tick, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM v GROUP BY id, tick HAVING sum(n) > 1"""

VEHICLE_AUDIT_SUMMARY = f"""
WITH base AS (SELECT id, count(*)::BIGINT AS n_obs, min(trunc(time)::BIGINT) AS first_tick,
                     max(trunc(time)::BIGINT) AS last_tick
              FROM vehicle_obs WHERE time IS NOT NULL GROUP BY id),
gaps AS (SELECT id, count(*) AS n FROM ({TIME_GAPS}) GROUP BY id),
jumps AS (SELECT id, count(*) AS n FROM ({POSITION_JUMPS}) GROUP BY id),
stuck AS (SELECT id, count(*) AS n FROM ({STUCK_VEHICLES}) GROUP BY id)
SELECT base.id, n_obs, first_tick, last_tick,
       coalesce(gaps.n, 0)::BIGINT AS n_gaps, coalesce(jumps.n, 0)::BIGINT AS n_jumps,
       coalesce(stuck.n, 0)::BIGINT AS n_stuck_spots
FROM base LEFT JOIN gaps USING (id) LEFT JOIN jumps USING (id) LEFT JOIN stuck USING (id)"""

VEHICLE_AUDIT_REPORTS = f"""
SELECT 'lanes' AS report, count(*)::BIGINT AS n_lines FROM ({LANE_COUNTS})
UNION ALL SELECT 'stuck', count(*)::BIGINT FROM ({STUCK_VEHICLES})
UNION ALL SELECT 'gaps', count(*)::BIGINT FROM ({TIME_GAPS})
UNION ALL SELECT 'jumps', count(*)::BIGINT FROM ({POSITION_JUMPS})"""

# --- report text ----------------------------------------------------------------

REPORT_LANES = f"SELECT coalesce(lane, '') || chr(9) || n_obs::VARCHAR AS line FROM ({LANE_COUNTS})"
REPORT_EDGES = f"SELECT coalesce(edge, '') || chr(9) || n_obs::VARCHAR AS line FROM ({EDGE_COUNTS})"
REPORT_STUCK = f"""
SELECT 'id: ' || id || ' count = ' || n_obs::VARCHAR || ', min = ' || first_tick::VARCHAR
       || ', max = ' || last_tick::VARCHAR AS line
FROM ({STUCK_VEHICLES})"""
REPORT_GAPS = f"SELECT 'id: ' || id || ' ' || prev_tick::VARCHAR || '-' || tick::VARCHAR AS line FROM ({TIME_GAPS})"

# --- raw CSV lines ----------------------------------------------------------------

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CSV = rf"""
WITH c AS (SELECT file, line_no, text, regexp_replace(text, '\r$', '') AS clean FROM csv_lines),
f AS (SELECT *, string_split(clean, ',') AS f, regexp_matches(clean, '^\s*$') AS blank FROM c),
v AS (SELECT *, NOT blank AND len(f) = 8 AND length(f[1]) > 0 AND length(f[7]) > 0
        AND regexp_matches(f[2], '^\s*({_DEC}|NaN)\s*$') AND regexp_matches(f[3], '^\s*({_DEC}|NaN)\s*$')
        AND regexp_matches(f[4], '^\s*({_DEC}|NaN)\s*$') AND regexp_matches(f[5], '^\s*({_DEC}|NaN)\s*$')
        AND regexp_matches(f[6], '^\s*({_DEC}|NaN)\s*$')
        AND (f[8] = 'empty' OR regexp_matches(f[8], '^\s*{_DEC}\s*$')) AS valid FROM f)"""


def _csv_rows(kind: str, place: str) -> str:
    return (
        _CSV
        + f"""
SELECT file, line_no, f[1] AS id, trim(f[2])::DOUBLE AS x, trim(f[3])::DOUBLE AS y,
       trim(f[4])::DOUBLE AS angle, trim(f[5])::DOUBLE AS speed, trim(f[6])::DOUBLE AS pos,
       f[7] AS {place}, CASE WHEN f[8] = 'empty' THEN NULL ELSE trim(f[8])::DOUBLE END AS time
FROM v WHERE valid AND starts_with(file, '{kind}/')"""
    )


CSV_VEHICLE_ROWS = _csv_rows("vehicle", "lane")
CSV_PERSON_ROWS = _csv_rows("person", "edge")
CSV_BAD_LINES = _CSV + "\nSELECT file, line_no, text FROM v WHERE NOT blank AND NOT valid"
CSV_VEHICLE_TEXT_ROWS = """
WITH c AS (SELECT file, line_no, string_split(regexp_replace(text, '\r$', ''), ',') AS f,
                  regexp_matches(regexp_replace(text, '\r$', ''), '^\\s*$') AS blank
           FROM csv_lines WHERE starts_with(file, 'vehicle/'))
SELECT file, line_no, f[1] AS id, f[2] AS x, f[3] AS y, f[4] AS angle, f[5] AS speed,
       f[6] AS pos, f[7] AS lane, f[8] AS time
FROM c WHERE NOT blank AND len(f) = 8"""

STUCK_TEXT_KEY = (
    _CSV
    + """
SELECT f[1] AS id, f[2] AS x, f[3] AS y, f[7] AS lane, count(*)::BIGINT AS n_obs,
       min(trunc(trim(f[8])::DOUBLE)::BIGINT) AS first_tick, max(trunc(trim(f[8])::DOUBLE)::BIGINT) AS last_tick
FROM v WHERE valid AND starts_with(file, 'vehicle/') AND f[8] <> 'empty'
GROUP BY f[1], f[2], f[3], f[7] HAVING count(*) >= 300"""
)

_CSV_VEHICLES = f"({CSV_VEHICLE_ROWS})"
LANE_COUNT_JOB = _counts(_CSV_VEHICLES, "lane")
STUCK_JOB = _stuck(_CSV_VEHICLES, "lane")
GAPS_JOB = _gaps(_CSV_VEHICLES)
JUMPS_JOB = _jumps(_CSV_VEHICLES)

# --- traffic and tracks -------------------------------------------------------------


def _metres(a: str, b: str) -> str:
    """Haversine metres between the positions of the row aliases ``a`` and ``b``."""
    h = (
        f"sin(radians({b}.y - {a}.y) / 2) ** 2 + cos(radians({a}.y)) * cos(radians({b}.y))"
        f" * sin(radians({b}.x - {a}.x) / 2) ** 2"
    )
    return f"2 * 6371000.0 * asin(sqrt(least(1.0, {h})))"


_TIMED = "time IS NOT NULL AND NOT isnan(time) AND time >= 0"
_PLACED = f"{_TIMED} AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND x <> 0 AND y <> 0"

LANE_TRAFFIC = f"""
WITH s AS (SELECT lane, id, trunc(time)::BIGINT AS tick,
                  avg(DISTINCT CASE WHEN NOT isnan(speed) THEN speed END) AS speed
           FROM vehicle_obs WHERE lane IS NOT NULL AND {_TIMED} GROUP BY ALL)
SELECT lane, tick - tick % 900 AS interval_start, count(DISTINCT id) AS n_vehicles,
       count(*) AS vehicle_seconds, avg(speed) AS mean_speed
FROM s GROUP BY ALL"""

LANE_TRANSITIONS = f"""
WITH d AS (SELECT DISTINCT id, time, lane FROM vehicle_obs WHERE lane IS NOT NULL AND {_TIMED}),
l AS (SELECT *, lag(lane) OVER w AS from_lane, lag(time) OVER w AS before FROM d
      WINDOW w AS (PARTITION BY id ORDER BY time, lane))
SELECT from_lane, lane AS to_lane, count(*) AS n_moves, count(DISTINCT id) AS n_vehicles
FROM l WHERE from_lane <> lane AND time - before <= 1 GROUP BY ALL"""

CLOSE_FOLLOWING = f"""
WITH r AS (SELECT DISTINCT id, lane, time, pos, speed FROM vehicle_obs
           WHERE lane IS NOT NULL AND {_TIMED} AND NOT isnan(pos) AND NOT isnan(speed)),
p AS (SELECT a.*, b.id AS leader_id, b.pos AS lead_pos, b.speed AS lead_speed,
             min(b.pos) OVER (PARTITION BY a.id, a.lane, a.time, a.pos, a.speed) AS nearest
      FROM r a JOIN r b ON a.lane = b.lane AND a.time = b.time AND a.id <> b.id AND b.pos > a.pos)
SELECT lane, time, id, leader_id, lead_pos - pos AS gap_m, speed - lead_speed AS closing_speed,
       (lead_pos - pos) / (speed - lead_speed) AS contact_s
FROM p WHERE lead_pos = nearest AND speed > lead_speed AND (lead_pos - pos) / (speed - lead_speed) < 3"""

VEHICLE_PERSON_ENCOUNTERS = f"""
WITH v AS (SELECT * FROM vehicle_obs WHERE {_PLACED}), p AS (SELECT * FROM person_obs WHERE {_PLACED}),
m AS (SELECT v.id AS vehicle_id, p.id AS person_id, v.time AS time, {_metres("v", "p")} AS d
      FROM v JOIN p ON v.time = p.time)
SELECT vehicle_id, person_id, count(DISTINCT time) AS n_times, min(time) AS first_time,
       max(time) AS last_time, min(d) AS min_distance_m
FROM m WHERE d <= 50 GROUP BY ALL"""


def _wrong(a: str, b: str) -> str:
    """Whether the step from ``a`` to ``b`` disagrees with the speed of ``b``."""
    error = f"abs({_metres(a, b)} / ({b}.time - {a}.time) - {b}.speed)"
    return f"coalesce(NOT isnan({b}.speed) AND {error} > 10, false)"


CLEAN_TRACKS = f"""
WITH r AS (SELECT DISTINCT * FROM vehicle_obs),
u AS (SELECT *, count(*) OVER (PARTITION BY id, time) AS n FROM r WHERE {_PLACED}),
g AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY time) AS k FROM u WHERE n = 1),
j AS (SELECT c.*, CASE WHEN {_wrong("p", "c")} AND {_wrong("c", "s")} AND NOT {_wrong("p", "s")}
                       THEN 'stray' ELSE 'clean' END AS status
      FROM g c LEFT JOIN g p ON p.id = c.id AND p.k = c.k - 1 LEFT JOIN g s ON s.id = c.id AND s.k = c.k + 1
      WHERE p.id IS NOT NULL AND s.id IS NOT NULL
      UNION ALL SELECT c.*, 'clean' FROM g c
      WHERE c.k = 1 OR c.k = (SELECT max(k) FROM g WHERE g.id = c.id))
SELECT *, CASE WHEN {_TIMED} THEN 'no_position' ELSE 'no_time' END AS status FROM r
WHERE NOT coalesce({_PLACED}, false)
UNION ALL SELECT * EXCLUDE (n), 'conflict' FROM u WHERE n > 1
UNION ALL SELECT * EXCLUDE (n, k) FROM j"""

COMPLETE_TRACKS = f"""
WITH d AS (SELECT DISTINCT id, time, x, y FROM vehicle_obs WHERE {_PLACED}),
s AS (SELECT id, time, avg(x) AS x, avg(y) AS y FROM d GROUP BY ALL),
t AS (SELECT id, unnest(range(ceil(min(time))::BIGINT, floor(max(time))::BIGINT + 1)) AS tick FROM s GROUP BY id),
b AS (SELECT t.*, s.time AS t0, s.x AS x0, s.y AS y0 FROM t ASOF JOIN s ON t.id = s.id AND t.tick::DOUBLE >= s.time),
n AS (SELECT b.*, s.time AS t1, s.x AS x1, s.y AS y1 FROM b ASOF JOIN s ON b.id = s.id AND b.tick::DOUBLE <= s.time)
SELECT id, tick, CASE WHEN t0 = tick THEN x0 ELSE x0 + (x1 - x0) * (tick - t0) / (t1 - t0) END AS x,
       CASE WHEN t0 = tick THEN y0 ELSE y0 + (y1 - y0) * (tick - t0) / (t1 - t0) END AS y, t0 <> tick AS filled
FROM n"""

CSV_LOAD = (
    _CSV
    + """
SELECT file, count(*) AS n_lines, count_if(blank) AS n_blank, count_if(valid) AS n_valid,
       count_if(NOT blank AND NOT valid) AS n_bad, count_if(valid AND f[8] = 'empty') AS n_no_time,
       min(CASE WHEN valid AND f[8] <> 'empty' THEN trim(f[8])::DOUBLE END) AS first_time,
       max(CASE WHEN valid AND f[8] <> 'empty' THEN trim(f[8])::DOUBLE END) AS last_time
FROM v GROUP BY file"""
)

#: Over the vehicle rows of all traces as the view ``trace_rows``.
TRIPS = f"""
WITH r AS (SELECT DISTINCT file, id, time, lane, x, y, speed FROM trace_rows WHERE id IS NOT NULL AND time IS NOT NULL),
l AS (SELECT file, id, first(lane ORDER BY time, lane) AS from_lane, first(lane ORDER BY time DESC, lane) AS to_lane
      FROM r WHERE lane IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY file, id ORDER BY time, x, y) AS k FROM r WHERE x IS NOT NULL AND y IS NOT NULL),
m AS (SELECT b.file, b.id, sum({_metres("a", "b")}) AS d FROM o a JOIN o b ON a.file = b.file AND a.id = b.id AND b.k = a.k + 1 GROUP BY ALL),
e AS (SELECT file, id, min(time) AS depart, max(time) AS arrive, count(DISTINCT CASE WHEN speed = 0 THEN time END) AS standing_s
      FROM r GROUP BY ALL)
SELECT file, id, depart, arrive, from_lane, to_lane, coalesce(d, 0) AS distance_m, standing_s
FROM e LEFT JOIN l USING (file, id) LEFT JOIN m USING (file, id)"""

TELEPORTS = f"""
WITH c AS (SELECT * FROM ({CLEAN_TRACKS}) WHERE status = 'clean'),
w AS (SELECT *, lag(x) OVER o AS px, lag(y) OVER o AS py, row_number() OVER o AS k FROM c WINDOW o AS (PARTITION BY id ORDER BY time)),
r AS (SELECT *, max(CASE WHEN px = x AND py = y THEN NULL ELSE time END) OVER (PARTITION BY id ORDER BY k) AS since FROM w),
s AS (SELECT a.id, a.time AS from_time, b.time AS to_time, a.lane AS from_lane, b.lane AS to_lane,
             {_metres("a", "b")} AS distance_m, a.time - a.since AS stood_s, greatest(a.speed, b.speed) AS speed
      FROM r a JOIN r b ON a.id = b.id AND b.k = a.k + 1
      WHERE a.speed IS NOT NULL AND b.speed IS NOT NULL AND NOT isnan(a.speed) AND NOT isnan(b.speed))
SELECT * EXCLUDE (speed) FROM s WHERE distance_m / (to_time - from_time) - speed > 10"""

#: Counts the vehicles standing at each instant at which one starts or stops.
QUEUES = f"""
WITH v AS (SELECT DISTINCT id, time, x, y, lane, speed FROM vehicle_obs WHERE {_TIMED}),
t AS (SELECT id, time, lead(time) OVER (PARTITION BY id ORDER BY time) AS next FROM (SELECT DISTINCT id, time FROM v)),
z AS (SELECT * FROM v WHERE speed = 0 AND NOT isnan(x) AND NOT isnan(y) AND lane IS NOT NULL),
p AS (SELECT DISTINCT a.lane, a.id, t.time AS b, t.next AS e FROM t JOIN z a USING (id, time)
      JOIN z n ON n.id = t.id AND n.time = t.next AND n.x = a.x AND n.y = a.y AND n.lane = a.lane),
i AS (SELECT lane, b AS t FROM p UNION SELECT lane, e FROM p),
n AS (SELECT i.lane, i.t, count(p.id) AS n, lead(i.t) OVER (PARTITION BY i.lane ORDER BY i.t) AS next
      FROM i LEFT JOIN p ON p.lane = i.lane AND p.b <= i.t AND i.t < p.e GROUP BY i.lane, i.t),
g AS (SELECT *, count_if(n < 2) OVER (PARTITION BY lane ORDER BY t) AS g FROM n)
SELECT lane, min(t) AS start_time, max(next) AS end_time, max(n) AS max_vehicles, sum(n * (next - t)) AS vehicle_seconds
FROM g WHERE n >= 2 GROUP BY lane, g"""

#: Over the vehicle rows of all traces as the view ``trace_rows``.
DEMAND = """
WITH r AS (SELECT DISTINCT file, id, time, lane FROM trace_rows WHERE id IS NOT NULL AND time IS NOT NULL),
d AS (SELECT file, id, min(time) AS depart FROM r GROUP BY ALL),
l AS (SELECT *, regexp_replace(lane, '_[^_]*$', '') AS road FROM r WHERE lane NOT LIKE ':%'),
p AS (SELECT *, lag(road) OVER (PARTITION BY file, id ORDER BY time, lane) AS before FROM l)
SELECT file, id, any_value(depart) AS depart, list(road ORDER BY time, lane) AS roads
FROM p JOIN d USING (file, id) WHERE before IS DISTINCT FROM road GROUP BY ALL"""
