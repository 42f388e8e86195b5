"""DuckDB reference queries for the jobs in ``building``."""

from itertools import combinations

from roomtide.plans.shared_sql import (
    CLEAN_READINGS_CTE,
    FIVE_SENSORS,
    MINUTE,
    correlation,
    to_utc,
)
from roomtide.schema import MEASUREMENTS

_ROOM_MINUTES_CTE = f"""{CLEAN_READINGS_CTE},
minutes AS (
    SELECT building, floor_no, room, {MINUTE} AS minute_start, max(value) > 0 AS occupied
    FROM clean JOIN rooms USING (room) WHERE sensor = 'pir' GROUP BY 1, 2, 3, 4)"""


def _minute_medians_cte(sensor: str) -> str:
    return f"""levels AS (
    SELECT room, floor(epoch(time) / 60) AS minute_no,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS level
    FROM clean WHERE sensor = '{sensor}' GROUP BY 1, 2)"""


_BOTH_VARY = "count(DISTINCT x) > 1 AND count(DISTINCT y) > 1"
_BOTH_DELTAS_VARY = (
    "max(a.rise) - min(a.rise) > 1e-6 AND max(b.rise) - min(b.rise) > 1e-6"
)
_ROOM_PAIRS_CTE = f"""{CLEAN_READINGS_CTE}, {_minute_medians_cte("temperature")},
rises AS (
    SELECT l.room, l.minute_no, l.level - earlier.level AS rise
    FROM levels l
    JOIN levels earlier ON l.room = earlier.room AND l.minute_no = earlier.minute_no + 1),
pairs AS (
    SELECT a.room AS room_a, b.room AS room_b, count(*) AS shared_minutes,
           {correlation("a.rise", "b.rise", _BOTH_DELTAS_VARY)} AS correlation
    FROM rises a JOIN rises b ON a.minute_no = b.minute_no AND a.room < b.room
    GROUP BY 1, 2 HAVING count(*) >= 5)"""

OCCUPANCY_SESSIONS = f"""
WITH {CLEAN_READINGS_CTE},
marked AS (
    SELECT room, time,
           CASE WHEN epoch(time) - lag(epoch(time)) OVER (PARTITION BY room ORDER BY time) <= 120
                THEN 0 ELSE 1 END AS opens
    FROM clean WHERE sensor = 'pir' AND value > 0),
visits AS (
    SELECT room, min(time) AS session_start, max(time) AS session_end, count(*) AS motion_readings
    FROM (SELECT *, sum(opens) OVER (PARTITION BY room ORDER BY time) AS visit FROM marked)
    GROUP BY room, visit)
SELECT *, (epoch(session_end) - epoch(session_start))::BIGINT + 10 AS duration_seconds,
       (SELECT max(value) FROM clean c
        WHERE c.room = v.room AND sensor = 'co2' AND time BETWEEN session_start AND session_end
       ) AS peak_co2
FROM visits v"""

WEEKLY_ROOM_PROFILE = f"""
WITH {CLEAN_READINGS_CTE}
SELECT room, isodow({to_utc("time")})::INTEGER AS day_of_week,
       hour({to_utc("time")})::INTEGER AS hour_of_day,
       count(DISTINCT {to_utc("time")}::DATE) AS day_count,
       count(*) FILTER (sensor = 'pir') AS pir_readings,
       avg((value > 0)::INTEGER) FILTER (sensor = 'pir') AS occupied_share,
       avg(value) FILTER (sensor = 'co2') AS co2_mean,
       avg(value) FILTER (sensor = 'temperature') AS temp_mean,
       avg(value) FILTER (sensor = 'light') AS light_mean,
       avg(value) FILTER (sensor = 'humidity') AS humidity_mean
FROM clean WHERE sensor IN {FIVE_SENSORS} GROUP BY 1, 2, 3"""

FLOOR_UTILISATION = f"""
WITH {_ROOM_MINUTES_CTE}
SELECT CASE grouping(building, floor_no) WHEN 0 THEN 'floor' WHEN 1 THEN 'building' ELSE 'all' END
           AS scope,
       building, floor_no, count(DISTINCT room) AS observed_rooms, count(*) AS observed_minutes,
       count(*) FILTER (occupied) AS occupied_minutes, avg(occupied::INTEGER) AS utilisation
FROM minutes GROUP BY ROLLUP (building, floor_no) HAVING count(*) > 0"""

PEAK_CONCURRENT_OCCUPANCY = f"""
WITH {_ROOM_MINUTES_CTE}
SELECT building, {to_utc("minute_start")}::DATE AS reading_day, minute_start AS peak_minute,
       count(*) FILTER (occupied) AS occupied_rooms, count(*) AS observed_rooms
FROM minutes GROUP BY 1, 2, 3
QUALIFY row_number() OVER (
    PARTITION BY building, reading_day ORDER BY occupied_rooms DESC, peak_minute) = 1"""

LIT_EMPTY_ROOMS = f"""
WITH {CLEAN_READINGS_CTE},
minutes AS (
    SELECT room, {MINUTE} AS minute_start, bool_and(value <= 0) FILTER (sensor = 'pir') AS vacant,
           bool_and(value >= 100) FILTER (sensor = 'light') AS lit
    FROM clean GROUP BY 1, 2)
SELECT room, {to_utc("minute_start")}::DATE AS reading_day, count(*) AS observed_minutes,
       count(*) FILTER (vacant) AS empty_minutes,
       count(*) FILTER (vacant AND lit) AS lit_empty_minutes,
       lit_empty_minutes / nullif(empty_minutes, 0) AS waste_share
FROM minutes WHERE vacant IS NOT NULL AND lit IS NOT NULL GROUP BY 1, 2"""

SENSOR_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT room, '{a}' AS column_a, '{b}' AS column_b, count(x) AS row_count,
           {correlation("x", "y", _BOTH_VARY)} AS correlation
    FROM (SELECT room, CASE WHEN isfinite({a}) AND isfinite({b}) THEN {a} END AS x,
                 CASE WHEN isfinite({a}) AND isfinite({b}) THEN {b} END AS y
          FROM room_snapshots WHERE room <> '')
    GROUP BY room""" for a, b in combinations(sorted(MEASUREMENTS), 2))

CO2_LAG_AFTER_MOTION = f"""
WITH {CLEAN_READINGS_CTE}, {_minute_medians_cte("co2")},
motion AS (
    SELECT room, floor(epoch(time) / 60) AS minute_no, (max(value) > 0)::INTEGER AS x,
           unnest(range(16))::INTEGER AS lag_minutes
    FROM clean WHERE sensor = 'pir' GROUP BY 1, 2)
SELECT room, lag_minutes, count(*) AS pair_count, {correlation("x", "y", _BOTH_VARY)} AS correlation
FROM (SELECT m.*, level AS y
      FROM motion m JOIN levels l ON m.room = l.room AND m.minute_no + lag_minutes = l.minute_no)
GROUP BY 1, 2"""

CORRELATED_ROOM_PAIRS = f"WITH {_ROOM_PAIRS_CTE} SELECT * FROM pairs"

CLIMATE_ZONES = f"""
WITH RECURSIVE {_ROOM_PAIRS_CTE},
arcs AS (
    SELECT unnest([room_a, room_b]) AS room, unnest([room_b, room_a]) AS other
    FROM pairs WHERE correlation >= 0.8),
reachable(room, other) AS (
    SELECT DISTINCT room, room FROM levels
    UNION
    SELECT r.room, arcs.other FROM reachable r JOIN arcs ON r.other = arcs.room)
SELECT room, min(other) AS zone_room, count(*) AS zone_size,
       (SELECT count(*) FROM arcs WHERE arcs.room = reachable.room) AS links
FROM reachable GROUP BY room"""
