"""DuckDB expressions and CTEs shared by the ``_sql`` modules."""

FIVE_SENSORS = "('pir', 'co2', 'temperature', 'light', 'humidity')"
CLIMATE_SENSORS = "('co2', 'temperature', 'light', 'humidity')"
FINITE_FEATURES = """coalesce(
    isfinite(co2_value) AND isfinite(temp_value)
    AND isfinite(light_value) AND isfinite(humidity_value), false)"""
LABEL = """CASE
    WHEN isnan(pir_value) OR pir_value < -2147483648 THEN NULL
    WHEN pir_value > 0 THEN 1
    ELSE trunc(pir_value)::INTEGER END"""
MINUTE = "to_timestamp(floor(epoch(time) / 60) * 60)"


def to_utc(time_expr: str) -> str:
    return f"make_timestamp(epoch_us({time_expr}))"


def number(expr: str) -> str:
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"""


def correlation(x: str, y: str, has_variance: str) -> str:
    return f"""CASE WHEN {has_variance} THEN
        CASE WHEN abs(corr({x}, {y})) < 1e-9 THEN 0 ELSE corr({x}, {y}) END END"""


def five_way_join(table_name: str) -> str:
    return f"""
    SELECT p.value AS pir_value, c.value AS co2_value, t.value AS temp_value,
           l.value AS light_value, h.value AS humidity_value, time, room
    FROM (FROM {table_name} WHERE sensor = 'pir') p
    JOIN (FROM {table_name} WHERE sensor = 'co2') c USING (room, time)
    JOIN (FROM {table_name} WHERE sensor = 'temperature') t USING (room, time)
    JOIN (FROM {table_name} WHERE sensor = 'light') l USING (room, time)
    JOIN (FROM {table_name} WHERE sensor = 'humidity') h USING (room, time)"""


CLEAN_READINGS_CTE = """clean AS (
    SELECT room, sensor, time, max(value) AS value
    FROM sensor_readings
    WHERE room IS NOT NULL AND time IS NOT NULL AND isfinite(value)
    GROUP BY room, sensor, time)"""

LINES_CTE = rf"""split_lines AS (
    SELECT *, string_split(line, ',') AS fields,
           regexp_matches(file_path, '/[^/]+/[^/]+\.csv$') AS in_sensor_file,
           string_split(file_path, '/')[-2] AS room,
           regexp_replace(string_split(file_path, '/')[-1], '\.csv$', '') AS sensor,
           trim(line, ' ') = '' AS blank
    FROM sensor_lines),
typed_lines AS (
    SELECT *, {number("trim(fields[2], ' ')")} AS value,
           CASE WHEN regexp_full_match(trim(fields[1], ' '), '[0-9]{{1,10}}')
                THEN to_timestamp(TRY_CAST(fields[1] AS BIGINT)) END AS time
    FROM split_lines),
lines AS (
    SELECT *, coalesce(len(fields) = 2 AND time IS NOT NULL AND isfinite(value), false) AS good
    FROM typed_lines),
ingested AS (FROM lines WHERE in_sensor_file AND NOT blank)"""

MESSAGES_CTE = f"""split_messages AS (
    SELECT msg_partition, msg_offset, msg_time, decode(value) AS raw_text,
           string_split(decode(value), ',') AS fields
    FROM office_messages),
messages AS (
    SELECT *,
           {number("trim(fields[1], ' ')")} AS co2_value,
           {number("trim(fields[2], ' ')")} AS temp_value,
           {number("trim(fields[3], ' ')")} AS light_value,
           {number("trim(fields[4], ' ')")} AS humidity_value,
           {parse_timestamp("trim(fields[5], ' ')")} AS time,
           trim(fields[6], ' ') AS room
    FROM split_messages)"""
