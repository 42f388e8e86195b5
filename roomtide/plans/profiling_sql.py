"""DuckDB reference queries for the jobs in ``profiling``."""

from roomtide.plans.shared_sql import LABEL
from roomtide.schema import MEASUREMENTS

READINGS_OVERVIEW = """
SELECT sensor, count(*) AS row_count, count(room) AS rows_with_room, count(DISTINCT room) AS rooms,
       count(DISTINCT sensor) AS sensors, min(time) AS first_time, max(time) AS last_time
FROM sensor_readings GROUP BY ROLLUP (sensor)"""

_COLUMN_CHECKS = [
    *[f"'{name}', 'double', {name} IS NULL, isnan({name})" for name in MEASUREMENTS],
    "'time', 'timestamp', time IS NULL, false",
    "'room', 'string', room IS NULL OR room = '', false",
]
_CELLS = " UNION ALL ".join(
    f"SELECT {checks} FROM room_snapshots" for checks in _COLUMN_CHECKS
)

NULL_PROFILE = f"""
SELECT column_name, column_type, count(*) FILTER (missing) AS null_count,
       count(*) FILTER (missing) / count(*) AS null_share, count(*) FILTER (nan) AS nan_count
FROM ({_CELLS}) AS cells(column_name, column_type, missing, nan)
GROUP BY 1, 2 HAVING null_count > 0 OR nan_count > 0"""

SUMMARY_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS value_count, avg({name}) AS mean_value,
           stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value
    FROM room_snapshots WHERE isfinite({name})""" for name in MEASUREMENTS)

PIR_VALUE_DISTRIBUTION = """
SELECT pir_value + 0 AS pir_value, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM room_snapshots GROUP BY 1"""

CLASS_BALANCE = f"""
SELECT label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT room) AS rooms, coalesce(label IN (0, 1), false) AS trainable
FROM (SELECT room, {LABEL} AS label FROM room_snapshots) GROUP BY label"""

CLASS_FEATURE_MEANS = f"""
SELECT {LABEL} AS label, count(*) AS row_count,
       avg(co2_value) FILTER (isfinite(co2_value)) AS mean_co2,
       avg(temp_value) FILTER (isfinite(temp_value)) AS mean_temp,
       avg(light_value) FILTER (isfinite(light_value)) AS mean_light,
       avg(humidity_value) FILTER (isfinite(humidity_value)) AS mean_humidity
FROM room_snapshots GROUP BY 1"""
