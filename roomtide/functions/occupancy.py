"""Column expressions for motion detection, training row validation and activity predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from roomtide.functions.numbers import all_finite, as_column, is_above
from roomtide.schema import (
    ACTIVITY_TOPIC,
    FEATURES,
    NO_ACTIVITY_TOPIC,
    SAMPLING_SECONDS,
)

ACTIVITY_THRESHOLD = 0.5
_INT_MIN = -(2**31)


def is_motion(pir: Column | str = "pir_value") -> Column:
    return is_above(pir, 0)


def is_motion_count(pir: Column | str = "pir_value") -> Column:
    """Check whether a motion reading is a valid count. Values <= -1 are sensor fault codes."""
    return all_finite([pir]) & (as_column(pir) > -1)


def occupancy_label(pir: Column | str = "pir_value") -> Column:
    """Return 1 for motion, otherwise the reading truncated toward zero to preserve fault codes."""
    pir = as_column(pir)
    return when(is_motion(pir), 1).when(pir.between(_INT_MIN, 0), pir.try_cast("int"))


def is_binary(label: Column | str = "label") -> Column:
    return coalesce(as_column(label).isin(0, 1), lit(False))


def has_room() -> Column:
    return col("room").isNotNull() & (col("room") != "")


def is_trainable() -> Column:
    """Check whether a labelled row has a binary label, a room and four finite features."""
    return is_binary() & has_room() & all_finite(FEATURES)


def is_active(probability: Column | str = "probability") -> Column:
    return is_above(probability, ACTIVITY_THRESHOLD)


def prediction_of(probability: Column | str = "probability") -> Column:
    """Threshold a probability to 1.0 or 0.0. Returns null for null or NaN input."""
    return is_active(probability).cast("double")


def topic_for_prediction(prediction: Column | str = "prediction") -> Column:
    """Return the output topic for a prediction, or null if the prediction is missing."""
    prediction = as_column(prediction)
    return when(prediction == 1, ACTIVITY_TOPIC).when(
        prediction == 0, NO_ACTIVITY_TOPIC
    )


def sampling_seconds(sensor: Column | str = "sensor") -> Column:
    """Look up a sensor's documented sampling period. Returns null for unknown sensors."""
    period_by_sensor = create_map(
        *[lit(item) for pair in SAMPLING_SECONDS.items() for item in pair]
    )
    return try_element_at(period_by_sensor, sensor)
