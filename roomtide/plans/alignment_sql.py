"""DuckDB reference queries for the jobs in ``alignment``."""

from roomtide.plans.shared_sql import (
    CLEAN_READINGS_CTE,
    CLIMATE_SENSORS,
    FINITE_FEATURES,
    FIVE_SENSORS,
    MINUTE,
    five_way_join,
    to_utc,
)

SPLIT_BY_SENSOR = f"""
SELECT sensor,
       CASE sensor WHEN 'pir' THEN value END AS pir_value,
       CASE sensor WHEN 'co2' THEN value END AS co2_value,
       CASE sensor WHEN 'temperature' THEN value END AS temp_value,
       CASE sensor WHEN 'light' THEN value END AS light_value,
       CASE sensor WHEN 'humidity' THEN value END AS humidity_value,
       time, room
FROM sensor_readings WHERE sensor IN {FIVE_SENSORS}"""

ALIGN_SENSORS = five_way_join("sensor_readings")

ALIGN_SENSORS_ASOF = f"""
WITH {CLEAN_READINGS_CTE}
SELECT p.value AS pir_value,
       CASE WHEN epoch(p.time) - epoch(c.time) <= 10 THEN c.value END AS co2_value,
       CASE WHEN epoch(p.time) - epoch(t.time) <= 10 THEN t.value END AS temp_value,
       CASE WHEN epoch(p.time) - epoch(l.time) <= 10 THEN l.value END AS light_value,
       CASE WHEN epoch(p.time) - epoch(h.time) <= 10 THEN h.value END AS humidity_value,
       p.time, p.room
FROM (FROM clean WHERE sensor = 'pir') p
ASOF LEFT JOIN (FROM clean WHERE sensor = 'co2') c ON p.room = c.room AND p.time >= c.time
ASOF LEFT JOIN (FROM clean WHERE sensor = 'temperature') t ON p.room = t.room AND p.time >= t.time
ASOF LEFT JOIN (FROM clean WHERE sensor = 'light') l ON p.room = l.room AND p.time >= l.time
ASOF LEFT JOIN (FROM clean WHERE sensor = 'humidity') h ON p.room = h.room AND p.time >= h.time"""

ALIGN_SENSORS_BY_MINUTE = f"""
WITH {CLEAN_READINGS_CTE}
SELECT room, {MINUTE} AS minute_start, count(*) AS readings,
       count(DISTINCT sensor)::INTEGER AS sensors,
       max(value) FILTER (sensor = 'pir') AS pir_max,
       avg(value) FILTER (sensor = 'co2') AS co2_mean,
       avg(value) FILTER (sensor = 'temperature') AS temp_mean,
       avg(value) FILTER (sensor = 'light') AS light_mean,
       avg(value) FILTER (sensor = 'humidity') AS humidity_mean
FROM clean WHERE sensor IN {FIVE_SENSORS} GROUP BY 1, 2"""

RESAMPLE_FORWARD_FILL = f"""
WITH {CLEAN_READINGS_CTE},
reach AS (SELECT *, (ceil(epoch(time) / 10) + unnest(range(6))) * 10 AS grid FROM clean)
SELECT room, sensor, to_timestamp(grid) AS grid_time, arg_max(value, time) AS value,
       max(time) AS reading_time
FROM reach GROUP BY room, sensor, grid"""

ALIGNMENT_LOSS_BY_ROOM = """
WITH moments AS (
    SELECT room, time,
           count(*) FILTER (sensor = 'pir') AS p, count(*) FILTER (sensor = 'co2') AS c,
           count(*) FILTER (sensor = 'temperature') AS t, count(*) FILTER (sensor = 'light') AS l,
           count(*) FILTER (sensor = 'humidity') AS h
    FROM sensor_readings WHERE room IS NOT NULL AND time IS NOT NULL GROUP BY room, time)
SELECT room, count(*) AS moments, count(*) FILTER (c * t * l * h > 0) AS complete,
       count(*) FILTER (c = 0) AS no_co2, count(*) FILTER (t = 0) AS no_temp,
       count(*) FILTER (l = 0) AS no_light, count(*) FILTER (h = 0) AS no_humidity,
       sum(p * c * t * l * h)::BIGINT AS aligned_rows, max(p * c * t * l * h) AS max_fan_out
FROM moments WHERE p > 0 GROUP BY room"""

SENSOR_CLOCK_OFFSETS = f"""
WITH beats AS (
    SELECT room, sensor, {to_utc("time")}::DATE AS reading_day,
           (epoch(time)::BIGINT % 5 + 5) % 5 AS beat, count(*) AS n
    FROM sensor_readings GROUP BY 1, 2, 3, 4),
usual AS (
    SELECT room, sensor, reading_day, sum(n)::BIGINT AS row_count, max(n) / sum(n) AS on_beat_share,
           first(beat ORDER BY n DESC, beat) AS beat
    FROM beats GROUP BY 1, 2, 3)
SELECT c.* EXCLUDE (beat), ((c.beat - p.beat + 7) % 5 - 2)::INTEGER AS offset_seconds
FROM usual c JOIN usual p ON c.room = p.room AND c.reading_day = p.reading_day
WHERE c.sensor IN {CLIMATE_SENSORS} AND p.sensor = 'pir'"""

STAGE_ROW_COUNTS = f"""
WITH aligned AS ({ALIGN_SENSORS}),
usable AS (
    FROM aligned WHERE room <> '' AND {FINITE_FEATURES} AND isfinite(pir_value) AND pir_value > -1)
SELECT 'long' AS stage, count(*) AS row_count FROM sensor_readings
UNION ALL
SELECT name, (SELECT count(*) FROM sensor_readings WHERE sensor = name)
FROM unnest(['pir', 'co2', 'temperature', 'light', 'humidity']) AS sensors(name)
UNION ALL SELECT 'aligned', count(*) FROM aligned
UNION ALL SELECT 'usable', count(*) FROM usable
UNION ALL SELECT 'occupied', count(*) FROM usable WHERE pir_value > 0"""
