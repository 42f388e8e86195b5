"""Short-term CO2 forecasting per room, so that ventilation can start in time."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, max_by, sqrt, when

from roomtide.functions.clock import MINUTE
from roomtide.functions.numbers import clip, lower_median
from roomtide.functions.occupancy import is_motion
from roomtide.operators.readings import aggregate_by_room_minute, pivot_readings
from roomtide.operators.slices import bucket_window, assign_overlapping_buckets
from roomtide.operators.usage import LIT_THRESHOLD_LUX

HORIZON_MINUTES = 5
HISTORY_MINUTES = 3
PREDICTORS = (
    "current_co2",
    "last_rise",
    "minute_rise",
    "recent_rise",
    "motion",
    "recent_motion",
    "lit",
)
# Features and target are clipped to these training quantiles to limit the impact of sensor faults.
CLIP_QUANTILES = [0.005, 0.995]


def forecast_examples(
    readings: DataFrame, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Build one example per room-minute with a median CO2 both then and ``horizon_minutes`` later.

    To avoid leakage, features only use readings up to the end of the example's own minute.
    """
    co2 = col("co2_value")
    minute_stats = aggregate_by_room_minute(
        pivot_readings(readings, ["pir", "co2", "light"]),
        lower_median(co2).alias("level"),
        max_by(co2, when(co2.isNotNull(), col("time"))).alias("last_co2"),
        avg(is_motion().cast("int")).alias("motion"),
        avg((col("light_value") >= LIT_THRESHOLD_LUX).cast("int")).alias("lit"),
    )

    def minute_window(start_offset: int, end_offset: int) -> WindowSpec:
        return bucket_window("room").rangeBetween(
            start_offset * MINUTE, end_offset * MINUTE
        )

    def level_at(offset: int) -> Column:
        return F.max("level").over(minute_window(offset, offset))

    level = col("level")
    return (
        assign_overlapping_buckets(
            minute_stats, HISTORY_MINUTES * MINUTE, horizon_minutes * MINUTE
        )
        .select(
            "owned",
            "room",
            col("time").alias("minute_start"),
            level.alias("current_co2"),
            level_at(horizon_minutes).alias("actual_co2"),
            (col("last_co2") - level).alias("last_rise"),
            (level - level_at(-1)).alias("minute_rise"),
            (level - level_at(-HISTORY_MINUTES)).alias("recent_rise"),
            "motion",
            avg("motion")
            .over(minute_window(-HISTORY_MINUTES, 0))
            .alias("recent_motion"),
            "lit",
        )
        .filter("owned")
        .drop("owned")
        .dropna(subset=["current_co2", "actual_co2"])
        .fillna(0.0, list(PREDICTORS))
    )


def fit_forecast(train_df: DataFrame) -> Column:
    """Fit a linear regression on the CO2 change and return the forecast level as an expression."""
    examples = train_df.withColumn("change", col("actual_co2") - col("current_co2"))
    columns = [*PREDICTORS, "change"]
    clip_bounds = examples.approxQuantile(columns, CLIP_QUANTILES, 0.001)
    if not all(clip_bounds):
        return col("current_co2")
    *features, target = [
        clip(name, *bounds) for name, bounds in zip(columns, clip_bounds)
    ]
    vectors = examples.select(array_to_vector(array(*features)), target).toDF(
        "features", "label"
    )
    model = LinearRegression(solver="normal", regParam=0.1).fit(vectors)
    terms = [
        x * coef for x, coef in zip(features, model.coefficients.toArray().tolist())
    ]
    return col("current_co2") + model.intercept + sum(terms)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of a persistence (no change) baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_co2"), 2)))

    return forecasts.agg(
        count("*").alias("examples"),
        rmse("predicted_co2").alias("forecast_rmse"),
        rmse("current_co2").alias("unchanged_rmse"),
    )
