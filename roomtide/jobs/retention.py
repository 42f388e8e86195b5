"""Archive retention: roll up expired readings into hourly summaries to limit storage growth."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    try_divide,
)

from roomtide.functions.clock import DAY, HOUR, period_index, period_start
from roomtide.functions.numbers import finite_or_null
from roomtide.schema import READING_COLUMNS, READINGS_SCHEMA, SERIES
from roomtide.sources.upsert_table import UpsertTable

_HOUR_KEY = (*SERIES, "hour_start")
_SUMMARY_SCHEMA = (
    "room STRING, sensor STRING, hour_start TIMESTAMP, readings BIGINT, finite_values BIGINT, "
    "positive_values BIGINT, value_sum DOUBLE, min_value DOUBLE, max_value DOUBLE"
)
# Readings with a null timestamp go to a sentinel partition that never expires.
_UNDATED_SENTINEL = 2**40


class TieredArchive:
    """An archive of raw readings and hourly per-series summaries, both partitioned by day."""

    def __init__(self, spark: SparkSession, raw_path: str, summary_path: str):
        raw_day = coalesce(period_index("time", DAY), lit(_UNDATED_SENTINEL))
        summary_day = period_index("hour_start", DAY)
        self.raw = UpsertTable(spark, raw_path, READINGS_SCHEMA, raw_day)
        self.summary = UpsertTable(spark, summary_path, _SUMMARY_SCHEMA, summary_day)

    def store(self, readings: DataFrame) -> None:
        """Truncate the summary tier and overwrite the raw tier with ``readings``."""
        self.summary.overwrite(self.summary.read([]))
        self.raw.overwrite(readings.select(*READING_COLUMNS))

    def expire(self, cutoff: datetime) -> None:
        """Roll up and delete readings before ``cutoff``, rewriting only the affected partitions.

        Summaries are committed first, with metadata recording the source raw version. If that
        version is still current, the previous run was interrupted and this run completes its delete.
        """
        last_rollup = self.summary.latest().note
        if last_rollup and last_rollup["raw_version"] == self.raw.latest().number:
            self._remove_before(last_rollup["cutoff"])
        cutoff_seconds = cutoff.timestamp()
        if days := self._days_before(cutoff_seconds):
            rollup_df = _summaries(
                self.raw.read(days).filter(_is_before(cutoff_seconds))
            )
            metadata = {
                "raw_version": self.raw.latest().number,
                "cutoff": cutoff_seconds,
            }
            self.summary.replace(
                days,
                _merge_summaries(self.summary.read(days).unionByName(rollup_df)),
                metadata,
            )
            self._remove_before(cutoff_seconds)

    def hours(self) -> DataFrame:
        """Return hourly aggregates for each series, tagged with their source ``tier``."""
        summary_df = self.summary.read().withColumn("tier", lit("summary"))
        combined_df = summary_df.unionByName(
            _summaries(self.raw.read()).withColumn("tier", lit("raw"))
        )
        mean = try_divide("value_sum", "finite_values").alias("mean_value")
        count_cols = ("readings", "finite_values", "positive_values")
        return combined_df.select(
            *_HOUR_KEY, "tier", *count_cols, mean, "min_value", "max_value"
        )

    def _days_before(self, cutoff_seconds: float) -> set[int]:
        return {day for day in self.raw.partitions() if day * DAY < cutoff_seconds}

    def _remove_before(self, cutoff_seconds: float) -> None:
        days = self._days_before(cutoff_seconds)
        retained_df = self.raw.read(days & {cutoff_seconds // DAY}).filter(
            ~_is_before(cutoff_seconds)
        )
        self.raw.replace(days, retained_df)


def _is_before(cutoff_seconds: float) -> Column:
    return col("time") < timestamp_micros(lit(round(cutoff_seconds * 1e6)))


def _summaries(readings: DataFrame) -> DataFrame:
    value = finite_or_null("value")
    return readings.groupBy(
        *SERIES, period_start("time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("readings"),
        count(value).alias("finite_values"),
        count_if(value > 0).alias("positive_values"),
        F.sum(value).alias("value_sum"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def _merge_summaries(summary_df: DataFrame) -> DataFrame:
    agg_overrides = {"min_value": F.min, "max_value": F.max}
    metric_cols = summary_df.drop(*_HOUR_KEY).columns
    agg_exprs = [
        agg_overrides.get(name, F.sum)(name).alias(name) for name in metric_cols
    ]
    return summary_df.groupBy(*_HOUR_KEY).agg(*agg_exprs)
