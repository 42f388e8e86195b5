"""DuckDB reference queries for the jobs in ``preparation``."""

from roomtide.plans.shared_sql import LABEL

STABLE_KEY_SPLIT = """
SELECT *, CASE WHEN bucket < 800 THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT *, (('0x' || md5(room || '|' || epoch(time)::BIGINT)[:8])::BIGINT % 1000)::INT AS bucket
    FROM room_snapshots)"""

CHRONOLOGICAL_SPLIT = """
SELECT *, CASE WHEN time_rank <= 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, percent_rank() OVER (ORDER BY time) AS time_rank FROM room_snapshots)"""

SPLIT_COVERAGE = f"""
SELECT split, count(*) AS row_count,
       count(*) FILTER (pir_value > 0 AND NOT isnan(pir_value)) AS positives,
       min(time) AS first_time, max(time) AS last_time, count(DISTINCT room) AS rooms,
       count(DISTINCT room) FILTER (sides = 1) AS exclusive_rooms,
       count(*) FILTER (sides = 1) AS exclusive_rows
FROM (
    SELECT *, count(DISTINCT split) OVER (PARTITION BY room) AS sides
    FROM ({CHRONOLOGICAL_SPLIT}))
GROUP BY split"""

ROOM_FREQUENCY_INDEX = """
SELECT room, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, room) - 1)::INTEGER AS room_index
FROM room_snapshots WHERE room <> '' GROUP BY room"""

LABEL_FREQUENCY_INDEX = f"""
SELECT *, label_index = label AS keeps_meaning
FROM (
    SELECT label, count(*) AS row_count,
           (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::INTEGER AS label_index
    FROM (SELECT {LABEL} AS label FROM room_snapshots) WHERE label IS NOT NULL GROUP BY label)"""

_INDEXED = f"""indexed AS (
    SELECT *, nullif(room_index, last_index) AS hot_slot
    FROM room_snapshots
    JOIN (SELECT *, max(room_index) OVER () AS last_index FROM ({ROOM_FREQUENCY_INDEX}))
    USING (room))"""

ROOM_ONE_HOT = f"""
WITH {_INDEXED} SELECT room, time, last_index AS vector_size, hot_slot FROM indexed"""

ASSEMBLE_FEATURES = f"""
WITH {_INDEXED},
entries AS (
    SELECT room, time, last_index + 4 AS vector_size, unnest([0, 1, 2, 3, 4 + hot_slot]) AS slot,
           unnest([co2_value, temp_value, light_value, humidity_value, 1]) AS slot_value
    FROM indexed
    WHERE NOT (isnan(co2_value) OR isnan(temp_value)
               OR isnan(light_value) OR isnan(humidity_value)))
SELECT * FROM entries WHERE slot IS NOT NULL AND slot_value <> 0"""
