"""DuckDB reference queries for the jobs in ``series``."""

from roomtide.plans.shared_sql import CLEAN_READINGS_CTE, CLIMATE_SENSORS, FIVE_SENSORS

_SAMPLING_PERIOD = (
    f"CASE WHEN sensor = 'pir' THEN 10 WHEN sensor IN {CLIMATE_SENSORS} THEN 5 END"
)
_SERIES_WINDOW = "(PARTITION BY room, sensor ORDER BY time)"

SAMPLING_GAPS = f"""
WITH {CLEAN_READINGS_CTE},
steps AS (
    SELECT room, sensor, lag(time) OVER {_SERIES_WINDOW} AS gap_start, time AS gap_end,
           (epoch(time) - lag(epoch(time)) OVER {_SERIES_WINDOW})::BIGINT AS gap_seconds
    FROM clean)
SELECT *, ceil(gap_seconds / {_SAMPLING_PERIOD})::BIGINT - 1 AS missed_readings
FROM steps WHERE gap_seconds > 3 * {_SAMPLING_PERIOD}"""

SAMPLING_CADENCE = f"""
WITH steps AS (
    SELECT room, sensor, {_SAMPLING_PERIOD} AS expected_seconds,
           (epoch(time) - lag(epoch(time)) OVER {_SERIES_WINDOW})::BIGINT AS step
    FROM (SELECT DISTINCT room, sensor, time FROM sensor_readings)
    WHERE room IS NOT NULL AND time IS NOT NULL QUALIFY step IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY room, sensor, step) AS alike FROM steps)
SELECT room, sensor, count(*) AS step_count, first(step ORDER BY alike DESC, step) AS usual_seconds,
       max(alike) / count(*) AS usual_share, expected_seconds,
       sum((step < expected_seconds)::INTEGER)::BIGINT AS short_steps,
       sum((step > expected_seconds)::INTEGER)::BIGINT AS long_steps
FROM counted GROUP BY room, sensor, expected_seconds"""

STUCK_SENSOR_RUNS = f"""
WITH {CLEAN_READINGS_CTE},
marked AS (
    SELECT *, CASE WHEN value = lag(value) OVER {_SERIES_WINDOW}
                    AND epoch(time) - lag(epoch(time)) OVER {_SERIES_WINDOW} <= 60
                   THEN 0 ELSE 1 END AS opens
    FROM clean WHERE sensor IN {CLIMATE_SENSORS})
SELECT room, sensor, min(time) AS run_start, max(time) AS run_end, value, count(*) AS readings
FROM (SELECT *, sum(opens) OVER {_SERIES_WINDOW} AS run FROM marked)
GROUP BY room, sensor, run, value HAVING count(*) >= 24"""

READING_OUTLIERS = f"""
WITH {CLEAN_READINGS_CTE}
SELECT *, (value - avg(value) OVER series) / stddev_samp(value) OVER series AS z_score
FROM clean WHERE sensor IN {CLIMATE_SENSORS}
WINDOW series AS (PARTITION BY room, sensor)
QUALIFY min(value) OVER series < max(value) OVER series AND abs(z_score) > 6"""

SERIES_COVERAGE = f"""
WITH expected AS (
    SELECT room, unnest(['pir', 'co2', 'temperature', 'light', 'humidity']) AS sensor FROM rooms),
found AS (
    SELECT room, sensor, 1 AS one, CASE WHEN isfinite(value) THEN time END AS valid_time
    FROM sensor_readings WHERE room IS NOT NULL),
series AS (
    SELECT room, sensor, count(one) AS row_count, count(valid_time) AS valid_rows,
           max(valid_time) AS last_time
    FROM (FROM found UNION ALL BY NAME FROM expected) GROUP BY room, sensor)
SELECT *, CASE WHEN room NOT IN (SELECT room FROM rooms) THEN 'unlisted_room'
               WHEN sensor NOT IN {FIVE_SENSORS} THEN 'other_sensor'
               WHEN valid_rows = 0 THEN 'silent' ELSE 'ok' END AS status
FROM series"""

ROLLING_SENSOR_STATISTICS = f"""
WITH {CLEAN_READINGS_CTE}
SELECT *, count(*) OVER recent AS window_readings, avg(value) OVER recent AS window_mean,
       min(value) OVER recent AS window_min, max(value) OVER recent AS window_max,
       first_value(value) OVER recent AS window_first
FROM clean
WINDOW recent AS (
    PARTITION BY room, sensor ORDER BY epoch(time) RANGE BETWEEN 299 PRECEDING AND CURRENT ROW)"""
