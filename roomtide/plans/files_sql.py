"""DuckDB reference queries for the jobs in ``files``."""

from roomtide.plans.shared_sql import (
    CLEAN_READINGS_CTE,
    FIVE_SENSORS,
    LABEL,
    LINES_CTE,
    five_way_join,
    to_utc,
)

_MERGED_CTE = f"""{CLEAN_READINGS_CTE}, {LINES_CTE},
delivered AS (
    SELECT room, sensor, time, value FROM ingested WHERE good
    QUALIFY row_number() OVER (
        PARTITION BY room, sensor, time ORDER BY file_path DESC, line_no DESC) = 1),
merged AS (
    SELECT room, sensor, time, coalesce(d.value, a.value) AS value,
           CASE WHEN d.value IS NULL THEN 'kept' WHEN a.value IS NULL THEN 'inserted'
                WHEN a.value = d.value THEN 'unchanged' ELSE 'updated' END AS change
    FROM clean a FULL JOIN delivered d USING (room, sensor, time))"""

INGEST_SENSOR_FILES = f"WITH {LINES_CTE} SELECT time, value, room, sensor FROM ingested"

BUILD_LABELLED_TABLE = f"""
WITH {LINES_CTE}
SELECT * EXCLUDE (pir_value), {LABEL} AS label FROM ({five_way_join("ingested")})"""

AUDIT_SENSOR_FILES = f"""
WITH {LINES_CTE},
stepped AS (
    SELECT *, lag(time) OVER (PARTITION BY file_path, good ORDER BY line_no) AS earlier FROM lines)
SELECT file_path,
       CASE WHEN NOT in_sensor_file THEN 'ignored' WHEN sensor IN {FIVE_SENSORS} THEN 'known'
            ELSE 'other_sensor' END AS status,
       count(*) AS line_count,
       count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (good) AS good_lines,
       count(*) FILTER (NOT good AND NOT blank) AS bad_lines,
       min(time) FILTER (good) AS first_time,
       max(time) FILTER (good) AS last_time,
       count(*) FILTER (good AND time < earlier) AS backward_steps
FROM stepped GROUP BY 1, 2"""

QUARANTINE_BAD_LINES = f"""
WITH {LINES_CTE}
SELECT file_path, line_no, line,
       CASE WHEN len(fields) <> 2 THEN 'field_count' WHEN time IS NULL THEN 'bad_time'
            WHEN trim(fields[2], ' ') = '' THEN 'missing_value' ELSE 'bad_value' END AS reason
FROM ingested WHERE NOT good"""

MERGE_FILE_DELIVERY = f"WITH {_MERGED_CTE} SELECT * FROM merged"

REFRESH_ALIGNED_TABLE = f"""
WITH {_MERGED_CTE}, stored AS ({five_way_join("clean")}), rebuilt AS ({five_way_join("merged")})
SELECT r.*, CASE WHEN s.room IS NULL THEN 'new' WHEN r = s THEN 'same' ELSE 'changed' END AS change
FROM rebuilt r LEFT JOIN stored s ON r.room = s.room AND r.time = s.time"""

COMPACT_READING_ARCHIVE = f"""
SELECT sensor, {to_utc("time")}::DATE AS reading_day, sum(copies)::BIGINT AS rows_in,
       count(*) AS rows_out, count(DISTINCT room) AS rooms
FROM (SELECT time, value, room, sensor, count(*) AS copies FROM sensor_readings GROUP BY ALL)
GROUP BY 1, 2"""

PROFILE_SENSOR_FILES = f"""
WITH {LINES_CTE},
aligned AS (SELECT *, {LABEL} AS label FROM ({five_way_join("ingested")})),
names AS (
    SELECT 'all' AS scope, NULL::INTEGER AS label, unnest(
        ['pir_value', 'co2_value', 'temp_value', 'light_value', 'humidity_value']) AS column_name),
cells AS (
    SELECT label, column_name, raw, 1 AS counted, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM aligned UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (pir_value, co2_value, temp_value, light_value, humidity_value)))
SELECT scope, label, column_name, count(counted) AS row_count,
       count(counted) / nullif((SELECT count(*) FROM aligned), 0) AS share,
       count(counted) - count(raw) AS null_count, count(*) FILTER (isnan(raw)) AS nan_count,
       count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       min(value) AS min_value, max(value) AS max_value
FROM (FROM names
      UNION ALL BY NAME SELECT 'all' AS scope, * EXCLUDE (label) FROM cells
      UNION ALL BY NAME SELECT 'label' AS scope, * FROM cells)
GROUP BY scope, label, column_name"""

EXPIRE_OLD_READINGS = """
SELECT room, sensor, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour_start,
       CASE WHEN time < TIMESTAMPTZ '2024-01-01 00:00:00Z' THEN 'summary' ELSE 'raw' END AS tier,
       count(*) AS readings, count(finite) AS finite_values,
       count(*) FILTER (finite > 0) AS positive_values, avg(finite) AS mean_value,
       min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM sensor_readings)
GROUP BY ALL"""
