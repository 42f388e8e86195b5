"""Align the readings of a room's five sensors by time."""

import operator
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.clock import MINUTE, period_start, utc_date
from roomtide.functions.numbers import all_of, is_finite
from roomtide.functions.occupancy import has_room, is_motion, is_motion_count
from roomtide.operators.readings import filter_keyed_readings, pivot_readings
from roomtide.operators.skew import (
    skew_aware_join,
    number_duplicates,
    skew_aware_anti_join,
)
from roomtide.operators.slices import (
    BUCKETED_SERIES_KEYS,
    bucket_window,
    assign_overlapping_buckets,
    bucket_series,
)
from roomtide.schema import (
    CLIMATE_SENSORS,
    FEATURE_STEMS,
    FEATURES,
    MEASUREMENTS,
    ROOM_TIME_KEY,
    SAMPLING_SECONDS,
    SENSOR_COLUMNS,
    SENSORS,
    SERIES,
    WIDE_COLUMNS,
)
from roomtide.session import parallelism
from roomtide.sources.storage import materialize

# A (room, time) key with about this many readings is a hot key. Hot keys are detected by sampling,
# which affects only performance, not results.
CROWDED_READINGS = 192
CROWD_SAMPLE = 1 / 32
# Approximate per-task targets for a hot key: readings collected per sensor, and rows emitted.
READINGS_PER_PILE = 5_000
ROWS_PER_SHARE = 20_000


def _is_sensor(sensor: str) -> Column:
    return col("sensor") == sensor


def _counts_per_sensor() -> list[Column]:
    return [count_if(_is_sensor(sensor)).alias(sensor) for sensor in SENSORS]


def _count_combinations(counts: tuple[str, ...] = SENSORS) -> Column:
    """Return the size of the Cartesian product of groups, given their row count columns."""
    all_present = all_of(col(count_col) > 0 for count_col in counts)
    return when(all_present, reduce(operator.mul, map(col, counts))).otherwise(0)


def split_by_sensor(readings: DataFrame) -> dict[str, DataFrame]:
    """Return one (value, room, time) DataFrame per sensor, with a sensor-specific value column."""
    return {
        sensor: readings.filter(_is_sensor(sensor)).select(
            col("value").alias(column), *ROOM_TIME_KEY
        )
        for sensor, column in SENSOR_COLUMNS.items()
    }


def stack_by_sensor(readings: DataFrame) -> DataFrame:
    """Return the union of the ``split_by_sensor`` DataFrames using a single scan."""
    value_cols = [
        when(_is_sensor(s), col("value")).alias(column)
        for s, column in SENSOR_COLUMNS.items()
    ]
    return readings.filter(col("sensor").isin(*SENSORS)).select(
        "sensor", *value_cols, "time", "room"
    )


def align_by_joins(readings: DataFrame) -> DataFrame:
    """Return the same rows as ``align_exact`` by inner joining each sensor onto motion readings.

    This needs no shuffle on a table bucketed by room and time, but does not handle skew: each key
    is processed by a single task.
    """
    sensor_dfs = split_by_sensor(readings).values()
    return reduce(lambda acc, df: acc.join(df, list(ROOM_TIME_KEY)), sensor_dfs).select(
        *WIDE_COLUMNS
    )


def align_exact(readings: DataFrame, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Return one wide row per combination of five sensor readings with the same room and time.

    Duplicate readings fan out, and null or NaN values are preserved. Regular keys, including those
    with a few duplicates, go through ``align_by_joins``. Only the hot keys are materialized, and
    their combinations are distributed across tasks.
    """
    # Sample before filtering so that hot key detection reads only the room and time columns.
    sample_by_key = filter_keyed_readings(
        readings.sample(CROWD_SAMPLE, seed=0)
    ).groupBy(*ROOM_TIME_KEY)
    is_hot_key = col("count") >= CROWDED_READINGS * CROWD_SAMPLE
    if sample_by_key.count().filter(is_hot_key).isEmpty():
        return align_by_joins(readings)

    hot_keys = sample_by_key.agg(
        F.count("*").alias("count"), *_counts_per_sensor()
    ).filter(is_hot_key)
    hot_keys = materialize(hot_keys, "crowded-moments")
    keyed_readings = filter_keyed_readings(readings, SENSORS).select(
        *SERIES, "time", "value"
    )
    regular_rows = align_by_joins(
        skew_aware_anti_join(keyed_readings, hot_keys, ROOM_TIME_KEY)
    )
    return regular_rows.unionByName(
        _expand_combinations(_salt_hot_keys(keyed_readings, hot_keys), rows_per_share)
    )


def _expand_combinations(salted_readings: DataFrame, rows_per_share: int) -> DataFrame:
    """Build the Cartesian product for each salted key, distributed across tasks by index range."""
    # Wrap values in a struct so that collect_list does not drop nulls.
    value_lists = [
        collect_list(when(_is_sensor(s), struct("value"))).alias(s) for s in SENSORS
    ]
    sizes = [F.size(sensor).cast("long") for sensor in SENSORS]
    *strides, fan_out = _mixed_radix_strides(sizes)
    chunk_start = col("first")
    chunk_size = lit(rows_per_share)
    value_cols = [
        get(sensor, _mixed_radix_digit(col("number"), stride, size).cast("int"))[
            "value"
        ].alias(column)
        for (sensor, column), stride, size in zip(
            SENSOR_COLUMNS.items(), strides, sizes
        )
    ]
    return (
        salted_readings.groupBy(*ROOM_TIME_KEY, "part")
        .agg(*value_lists)
        .filter(all_of(size > 0 for size in sizes))
        .withColumn("first", explode(sequence(lit(0), fan_out - 1, chunk_size)))
        # Spark sizes partitions by their input, which is a poor estimate of the exploded output.
        .repartition(
            parallelism(salted_readings.sparkSession),
            *ROOM_TIME_KEY,
            "part",
            chunk_start,
        )
        .withColumn(
            "number",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size, fan_out) - 1)
            ),
        )
        .select(*value_cols, "time", "room")
    )


def _mixed_radix_strides(sizes: list[Column]) -> list[Column]:
    """Return the stride of each mixed-radix digit, followed by the product of all ``sizes``."""
    return list(accumulate(sizes, operator.mul, initial=lit(1)))


def _mixed_radix_digit(number: Column, stride: Column, size: Column) -> Column:
    return call_function("div", number, stride) % size


def _salt_hot_keys(keyed_readings: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt hot key readings into small groups so that each combination occurs in exactly one.

    Each sensor's readings are hashed into salt buckets. A ``part`` identifies one bucket per
    sensor, and readings are replicated to every ``part`` that includes their bucket.
    """
    samples_per_bucket = READINGS_PER_PILE * CROWD_SAMPLE
    salt_counts = [
        greatest(ceil(col(sensor) / samples_per_bucket), lit(1)) for sensor in SENSORS
    ]
    hot_keys = hot_keys.select(
        *ROOM_TIME_KEY,
        array(*salt_counts).alias("piles"),
        array(*_mixed_radix_strides(salt_counts)).alias("strides"),
    )
    sensor_pos = array_position(lit(list(SENSORS)), col("sensor")).cast("int")
    salt_count = element_at("piles", sensor_pos)
    stride = element_at("strides", sensor_pos)
    salt = pmod(xxhash64("value", "copy_no"), salt_count)
    # Enumerate the other sensors' salt combinations, then insert this salt as a mixed-radix digit.
    other_index = col("others")
    replica_count = call_function("div", element_at("strides", -1), salt_count)
    combined_salt = (
        (other_index - other_index % stride) * salt_count
        + salt * stride
        + other_index % stride
    )
    return (
        number_duplicates(skew_aware_join(keyed_readings, hot_keys, ROOM_TIME_KEY))
        .withColumn("others", explode(sequence(lit(0), replica_count - 1)))
        .select(*keyed_readings.columns, combined_salt.alias("part"))
    )


def align_as_of(readings: DataFrame, tolerance_seconds: int = 10) -> DataFrame:
    """As-of join each motion reading to the other sensors' latest values within the tolerance."""
    lookback_window = bucket_window("room").rangeBetween(-tolerance_seconds, 0)
    return (
        assign_overlapping_buckets(
            pivot_readings(readings), look_back=tolerance_seconds
        )
        .withColumns(
            {feature: last(feature, True).over(lookback_window) for feature in FEATURES}
        )
        .filter(col("owned") & col("pir_value").isNotNull())
        .select(*WIDE_COLUMNS)
    )


def align_by_minute(readings: DataFrame) -> DataFrame:
    """Return the maximum motion value and the other sensors' means per room and minute."""
    counts = [F.count(column) for column in MEASUREMENTS]
    return (
        pivot_readings(readings)
        .groupBy("room", period_start("time", MINUTE).alias("minute_start"))
        .agg(
            sum(counts).alias("readings"),
            sum((count > 0).cast("int") for count in counts).alias("sensors"),
            F.max("pir_value").alias("pir_max"),
            *[
                avg(feature).alias(f"{stem}_mean")
                for feature, stem in FEATURE_STEMS.items()
            ],
        )
    )


def resample_forward_fill(
    readings: DataFrame, step_seconds: int = 10, stale_seconds: int = 60
) -> DataFrame:
    """Resample each series to a regular grid, forward filling values until replaced or stale."""
    second = col("second")
    next_reading_second = lead(second).over(bucket_window(*BUCKETED_SERIES_KEYS))
    return (
        bucket_series(readings, look_ahead=stale_seconds)
        .withColumns(
            {
                "first_step": ceil(second / step_seconds),
                "last_step": ceil(
                    least(next_reading_second, second + stale_seconds) / step_seconds
                )
                - 1,
            }
        )
        .filter(col("owned") & (col("first_step") <= col("last_step")))
        .withColumn("step", explode(sequence("first_step", "last_step")))
        .select(
            *SERIES,
            timestamp_seconds(col("step") * step_seconds).alias("grid_time"),
            "value",
            col("time").alias("reading_time"),
        )
    )


def compute_alignment_loss(readings: DataFrame) -> DataFrame:
    """Report, per room, motion timestamps dropped by exact alignment and fan-out from duplicates."""
    missing_counts = [
        count_if(col(sensor) == 0).alias(f"no_{FEATURE_STEMS[SENSOR_COLUMNS[sensor]]}")
        for sensor in CLIMATE_SENSORS
    ]
    return (
        filter_keyed_readings(readings, SENSORS)
        .groupBy(*ROOM_TIME_KEY)
        .agg(*_counts_per_sensor())
        .filter(col("pir") > 0)
        .withColumn("fan_out", _count_combinations())
        .groupBy("room")
        .agg(
            F.count("*").alias("moments"),
            count_if(col("fan_out") > 0).alias("complete"),
            *missing_counts,
            F.sum("fan_out").alias("aligned_rows"),
            F.max("fan_out").alias("max_fan_out"),
        )
    )


def compute_clock_offsets(readings: DataFrame) -> DataFrame:
    """Compute how many seconds each climate sensor leads the motion sensor, per room and day.

    Exact alignment drops almost all rows for a room and day unless all four offsets are 0. The
    phase of a series is the most frequent second within its sampling period (the earliest on ties).
    Offsets are therefore known only modulo the period and are reported as the smallest shift.
    """
    period = SAMPLING_SECONDS["co2"]
    phase, row_count = col("beat"), col("rows")
    room_day_window = Window.partitionBy("room", "reading_day")
    phase_diff = phase - F.max(when(_is_sensor("pir"), phase)).over(room_day_window)
    return (
        filter_keyed_readings(readings, SENSORS)
        .withColumn("beat", pmod(unix_seconds("time"), period).cast("int"))
        .groupBy(*SERIES, utc_date("time").alias("reading_day"), phase)
        .agg(F.count("*").alias("rows"))
        .groupBy(*SERIES, "reading_day")
        .agg(
            F.sum(row_count).alias("row_count"),
            (F.max(row_count) / F.sum(row_count)).alias("on_beat_share"),
            max_by(phase, row_count * period - phase).alias("beat"),
        )
        .withColumn(
            "offset_seconds", pmod(phase_diff + period // 2, period) - period // 2
        )
        .filter(~_is_sensor("pir") & col("offset_seconds").isNotNull())
        .drop("beat")
    )


def stage_row_counts(readings: DataFrame) -> DataFrame:
    """Count rows at each stage from the long table to training, in one scan and without aligning."""
    has_finite_value = is_finite("value")
    finite_conditions = {
        f"finite_{sensor}": _is_sensor(sensor) & has_finite_value
        for sensor in CLIMATE_SENSORS
    }
    counts_by_key = readings.groupBy(*ROOM_TIME_KEY).agg(
        F.count("*").alias("long"),
        *_counts_per_sensor(),
        *[
            count_if(condition).alias(name)
            for name, condition in finite_conditions.items()
        ],
        count_if(_is_sensor("pir") & is_motion_count("value")).alias("motion_counts"),
        count_if(_is_sensor("pir") & has_finite_value & is_motion("value")).alias(
            "motions"
        ),
    )
    has_time = col("time").isNotNull()
    stages = {
        **{name: col(name) for name in ("long", *SENSORS)},
        "aligned": when(has_time & col("room").isNotNull(), _count_combinations()),
        "usable": when(
            has_time & has_room(),
            _count_combinations(("motion_counts", *finite_conditions)),
        ),
        "occupied": when(
            has_time & has_room(), _count_combinations(("motions", *finite_conditions))
        ),
    }
    totals = counts_by_key.agg(
        *[zeroifnull(F.sum(count)).alias(name) for name, count in stages.items()]
    )
    return totals.unpivot([], list(stages), "stage", "row_count")
