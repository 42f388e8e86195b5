"""Monitoring of live messages for feature drift, lateness and gateway bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    last,
    lit,
    log,
    struct,
    when,
)

from roomtide.functions.clock import HOUR, MINUTE, seconds_between, utc_month
from roomtide.functions.numbers import is_finite
from roomtide.operators.messages import has_room_and_time, parse_messages
from roomtide.operators.readings import pivot_readings
from roomtide.operators.slices import (
    compute_exact_medians,
    assign_overlapping_buckets,
    preceding_max,
    assign_quantile_buckets,
    add_running_totals,
)
from roomtide.schema import (
    CLIMATE_SENSORS,
    FEATURES,
    ROOM_TIME_KEY,
    SENSOR_COLUMNS,
    SERIES,
)
from roomtide.sources.storage import materialize

DRIFT_BINS = 10


def _unpivot_finite_features(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.unpivot(list(id_columns), list(FEATURES), "feature", "value").filter(
        is_finite("value")
    )


def _compute_training_quantiles(training: DataFrame, bins: int) -> DataFrame:
    """Return each feature's exact quantiles ``cut_<k>`` and cumulative counts ``up_to_<k>``."""
    counts_df = (
        _unpivot_finite_features(training)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
    )
    bucketed_df = assign_quantile_buckets(
        materialize(counts_df, "value-counts"), "value"
    )
    ranked_df = add_running_totals(bucketed_df, ["feature"], "value", ["n"])
    aggregates = []
    for k in range(1, bins):
        reaches_quantile = col("running_n") * bins >= col("total_n") * k
        aggregates.append(F.min(when(reaches_quantile, col("value"))).alias(f"cut_{k}"))
        aggregates.append(
            F.min(when(reaches_quantile, col("running_n"))).alias(f"up_to_{k}")
        )
    return ranked_df.groupBy("feature").agg(
        *aggregates, F.sum("n").alias(f"up_to_{bins}")
    )


def feature_drift(
    training: DataFrame, messages: DataFrame, bins: int = DRIFT_BINS
) -> DataFrame:
    """Compute the population stability index against ``training`` per feature and arrival month.

    Uses equal-frequency bins of the training values. Add-one smoothing is applied to both
    distributions, which keeps the index finite when a bin is empty.
    """

    def smoothed_proportions(cumulative: list[Column]) -> list[Column]:
        counts = [upper - lower for lower, upper in zip([0, *cumulative], cumulative)]
        return [(count + 1) / (cumulative[-1] + bins) for count in counts]

    live_cumulative = [
        count_if(col("value") <= col(f"cut_{k}")) for k in range(1, bins)
    ]
    live_dist = smoothed_proportions([*live_cumulative, F.count("*")])
    training_dist = smoothed_proportions(
        [F.max(f"up_to_{k}") for k in range(1, bins + 1)]
    )
    psi = sum((p - q) * log(p / q) for p, q in zip(live_dist, training_dist))
    parsed_df = parse_messages(messages, FEATURES).withColumn(
        "month_start", utc_month("msg_time")
    )
    quantiles_df = broadcast(_compute_training_quantiles(training, bins))
    return (
        _unpivot_finite_features(parsed_df, "month_start")
        .join(quantiles_df, "feature")
        .groupBy("feature", "month_start")
        .agg(F.count("*").alias("live_values"), psi.alias("psi"))
    )


def message_lateness(messages: DataFrame) -> DataFrame:
    """Count messages per partition and lateness band, relative to the max event time so far."""
    parsed_df = parse_messages(messages, ["time"])
    times_df = materialize(
        parsed_df.select("msg_partition", "msg_offset", "msg_time", "time"), "times"
    )
    bucketed_df = assign_quantile_buckets(times_df, "msg_offset")
    lag = seconds_between("time", "preceding_max")
    band = (
        when(col("time").isNull(), "no_time")
        .when(lag > HOUR, "later")
        .when(lag > MINUTE, "hour")
        .when(lag > 0, "minute")
        .otherwise("in_order")
    )
    return (
        preceding_max(bucketed_df, ["msg_partition"], "msg_offset", "time")
        .groupBy("msg_partition", band.alias("band"))
        .agg(
            F.count("*").alias("messages"),
            F.max(seconds_between("time", "msg_time")).alias("max_delay_seconds"),
        )
    )


def gateway_bias(
    messages: DataFrame, readings: DataFrame, max_age_seconds: int = 10
) -> DataFrame:
    """Compute the median error and median absolute error of live values per series and month.

    Each live value is compared with the latest archived reading at most ``max_age_seconds`` older.
    """
    keyed_df = parse_messages(messages).filter(has_room_and_time())
    live_df = materialize(keyed_df.select(*ROOM_TIME_KEY, *FEATURES), "live-values")
    archived_df = _lookup_readings_as_of(
        live_df.select(*ROOM_TIME_KEY).distinct(), readings, max_age_seconds
    )
    comparisons = [
        struct(
            lit(sensor).alias("sensor"),
            col(feature).alias("value"),
            (col(feature) - col(sensor)).alias("gap"),
        )
        for sensor, feature in zip(CLIMATE_SENSORS, FEATURES)
    ]
    keys = [*SERIES, "month_start"]
    errors_df = materialize(
        live_df.join(archived_df, list(ROOM_TIME_KEY))
        .select(
            "room", utc_month("time").alias("month_start"), inline(array(*comparisons))
        )
        .filter(is_finite("value"))
        .select(*keys, col("gap").alias("bias"), F.abs("gap").alias("typical_error")),
        "gateway-gaps",
    )
    metrics = ["bias", "typical_error"]
    medians_df = compute_exact_medians(
        errors_df.unpivot(keys, metrics, "figure", "gap"), [*keys, "figure"], "gap"
    )
    return (
        errors_df.groupBy(*keys)
        .agg(F.count("*").alias("live_values"), F.count("bias").alias("paired"))
        .join(
            medians_df.groupBy(*keys).pivot("figure", metrics).max("median"),
            keys,
            "left",
        )
    )


def _lookup_readings_as_of(
    keys_df: DataFrame, readings: DataFrame, max_age_seconds: int
) -> DataFrame:
    """As-of join distinct (room, time) keys to recent readings, one column per climate sensor."""
    lookup_df = keys_df.withColumn("asked", lit(True))
    combined_df = pivot_readings(readings, CLIMATE_SENSORS).unionByName(
        lookup_df, allowMissingColumns=True
    )
    # On tied timestamps the archived row sorts first, because its `asked` flag is null.
    ordered_window = Window.partitionBy("room", "slice_no").orderBy("time", "asked")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)

    def forward_fill(sensor: str) -> Column:
        value = col(SENSOR_COLUMNS[sensor])
        read_at = last(when(value.isNotNull(), col("time")), True).over(running_window)
        is_recent = seconds_between(read_at, "time") <= max_age_seconds
        return when(is_recent, last(value, True).over(running_window)).alias(sensor)

    return (
        assign_overlapping_buckets(combined_df, look_back=max_age_seconds)
        .select(*ROOM_TIME_KEY, "asked", "owned", *map(forward_fill, CLIMATE_SENSORS))
        .filter(col("asked") & col("owned"))
    )
