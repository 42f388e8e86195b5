"""DuckDB reference queries for the final output of the ``live`` jobs, computed over all input."""

from roomtide.plans.shared_sql import (
    CLEAN_READINGS_CTE,
    FINITE_FEATURES,
    LINES_CTE,
    MESSAGES_CTE,
    five_way_join,
)

_HAS_ROOM_AND_TIME = "time IS NOT NULL AND room <> ''"
_IS_COMPLETE = f"{_HAS_ROOM_AND_TIME} AND {FINITE_FEATURES}"
_FEATURES = "co2_value, temp_value, light_value, humidity_value"

STREAM_INGEST_SENSOR_FILES = f"""
WITH {LINES_CTE}
SELECT room, sensor, count(DISTINCT file_path) AS files, count(*) AS readings,
       count(*) - count(time) AS null_times, count(*) FILTER (isfinite(value)) AS finite_values,
       min(time) AS first_time, max(time) AS last_time,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM ingested GROUP BY room, sensor"""

STREAM_PARSE_MESSAGES = f"""
WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, {_FEATURES}, time, room FROM messages"""

STREAM_QUARANTINE_MESSAGES = f"""
WITH {MESSAGES_CTE},
checked AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN raw_text IS NULL OR trim(raw_text, ' ') = '' THEN 'empty'
                WHEN len(fields) < 6 THEN 'short'
                WHEN NOT {FINITE_FEATURES} THEN 'bad_feature'
                WHEN time IS NULL THEN 'bad_time'
                WHEN room NOT IN (SELECT room FROM rooms) THEN 'unknown_room' END AS reason,
           raw_text
    FROM messages)
SELECT * FROM checked WHERE reason IS NOT NULL"""

STREAM_RESTART_RECOVERY = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, count(*) AS written_rows, count(*) AS distinct_offsets,
       count(*) FILTER ({_IS_COMPLETE}) AS complete_rows,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM messages GROUP BY msg_partition"""

STREAM_DROP_RESENT_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT room, time, msg_partition, msg_offset, {_FEATURES} FROM messages WHERE {_HAS_ROOM_AND_TIME}
QUALIFY row_number() OVER (
    PARTITION BY room, time ORDER BY msg_time, msg_partition, msg_offset) = 1"""

STREAM_ROOM_WINDOW_MEANS = f"""
WITH {MESSAGES_CTE}
SELECT room, to_timestamp((floor(epoch(time) / 300) - back) * 300) AS window_start,
       count(*) AS messages, avg(co2_value) AS co2_mean, avg(temp_value) AS temp_mean,
       avg(light_value) AS light_mean, avg(humidity_value) AS humidity_mean,
       count(*) FILTER (co2_value > 700) > count(*) / 2 AS stale_air
FROM (SELECT *, unnest([0, 1]) AS back FROM messages WHERE {_IS_COMPLETE}) GROUP BY 1, 2"""

STREAM_LATEST_ROOM_STATE = f"""
WITH {MESSAGES_CTE}
SELECT room, time, {_FEATURES}, count(*) OVER (PARTITION BY room) AS messages
FROM messages WHERE {_IS_COMPLETE}
QUALIFY row_number() OVER (
    PARTITION BY room ORDER BY time DESC, msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_ALIGN_SENSORS = f"WITH {CLEAN_READINGS_CTE} {five_way_join('clean')}"

STREAM_ACTIVITY_CHANGES = """
WITH moments AS (
    SELECT model_version, room, time, max(probability) > 0.5 AS active
    FROM score_log WHERE NOT isnan(probability) GROUP BY 1, 2, 3),
flips AS (
    FROM moments
    QUALIFY active IS DISTINCT FROM lag(active) OVER (
        PARTITION BY model_version, room ORDER BY time))
SELECT *, lag(time) OVER (PARTITION BY model_version, room ORDER BY time) AS previous_change
FROM flips"""

STREAM_SILENT_ROOMS = f"""
WITH {MESSAGES_CTE},
heard AS (
    SELECT room, msg_time AS last_heard,
           lead(msg_time) OVER (PARTITION BY room ORDER BY msg_time) AS heard_again
    FROM (SELECT DISTINCT room, msg_time FROM messages WHERE room <> ''))
SELECT * FROM heard
WHERE epoch_us(coalesce(heard_again, (SELECT max(msg_time) FROM office_messages)))
      - epoch_us(last_heard) > 300000000"""

STREAM_LABEL_MESSAGES = f"""
WITH {MESSAGES_CTE}, {CLEAN_READINGS_CTE},
nearest AS (
    SELECT msg_partition, msg_offset, m.room, m.time, p.time AS pir_time, p.value,
           epoch_us(m.time) - epoch_us(p.time) < 10000000 AS recent
    FROM (FROM messages WHERE {_HAS_ROOM_AND_TIME}) m
    ASOF LEFT JOIN (FROM clean WHERE sensor = 'pir' AND value > -1) p
        ON m.room = p.room AND m.time >= p.time)
SELECT msg_partition, msg_offset, room, time, CASE WHEN recent THEN pir_time END AS pir_time,
       CASE WHEN recent THEN (value > 0)::INTEGER END AS label
FROM nearest"""

STREAM_REPAIR_MESSAGES = f"""
WITH {MESSAGES_CTE},
known AS (
    FROM room_snapshots UNPIVOT (value FOR feature IN ({_FEATURES})) WHERE isfinite(value)),
by_room AS (SELECT room, feature, quantile_disc(value, 0.5) AS of_room FROM known GROUP BY ALL),
overall AS (SELECT feature, quantile_disc(value, 0.5) AS of_all FROM known GROUP BY ALL),
cells AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS own
    FROM messages UNPIVOT INCLUDE NULLS (raw FOR feature IN ({_FEATURES})) WHERE room <> ''),
filled AS (
    SELECT *, coalesce(own, of_room, of_all) AS value
    FROM cells LEFT JOIN by_room USING (room, feature) LEFT JOIN overall USING (feature))
SELECT msg_partition, msg_offset,
       max(value) FILTER (feature = 'co2_value') AS co2_value,
       max(value) FILTER (feature = 'temp_value') AS temp_value,
       max(value) FILTER (feature = 'light_value') AS light_value,
       max(value) FILTER (feature = 'humidity_value') AS humidity_value,
       time, room,
       (count(coalesce(own, of_room)) - count(own))::INTEGER AS room_fills,
       (count(value) - count(coalesce(own, of_room)))::INTEGER AS overall_fills
FROM filled GROUP BY msg_partition, msg_offset, time, room HAVING count(own) > 0"""
