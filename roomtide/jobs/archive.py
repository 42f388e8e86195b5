"""Upserts and compaction for the readings archive and the aligned table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from roomtide.functions.clock import DAY, is_on_days, period_index, utc_date
from roomtide.functions.numbers import any_of
from roomtide.operators.lines import get_latest_delivered_readings
from roomtide.operators.readings import deduplicate_readings, pivot_readings
from roomtide.schema import (
    MEASUREMENTS,
    ROOM_TIME_KEY,
    READING_COLUMNS,
    READINGS_SCHEMA,
    SERIES,
    WIDE_COLUMNS,
    WIDE_SCHEMA,
)
from roomtide.session import in_partitions, estimate_partition_count
from roomtide.sources.storage import check_safe_to_overwrite, materialize
from roomtide.sources.upsert_table import (
    UpsertTable,
    collect_partition_ids,
    period_seconds,
)

# Each row records the last delivery that upserted it and the resulting change type.
_PROVENANCE_SCHEMA = "delivery STRING, change STRING"


def _with_null_provenance(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(("delivery", "change"), lit(None).cast("string"))
    )


def _provenance_columns(
    in_delivery: Column, delivery: str, change_type: Column
) -> list[Column]:
    return [
        when(in_delivery, delivery).otherwise(col("delivery")).alias("delivery"),
        when(in_delivery, change_type).otherwise(col("change")).alias("change"),
    ]


def _change_type_column(delivery: str, default: str) -> Column:
    change_type = when(col("delivery") == delivery, col("change")).otherwise(default)
    return change_type.alias("change")


class ReadingArchive:
    """Time-partitioned table of cleaned readings, with one value per room, sensor and second."""

    def __init__(self, spark: SparkSession, path: str, period_days: int = 1):
        schema = f"{READINGS_SCHEMA}, {_PROVENANCE_SCHEMA}"
        partition_expr = period_index("time", period_seconds(spark, path, period_days))
        self.table = UpsertTable(spark, path, schema, partition_expr)

    def store(self, readings: DataFrame) -> None:
        self.table.overwrite(_with_null_provenance(deduplicate_readings(readings)))

    def read(self) -> DataFrame:
        return self.table.read().select(*READING_COLUMNS)

    def merge(self, lines: DataFrame, delivery: str) -> DataFrame:
        """Upsert a delivery's valid lines, rewriting only the affected partitions.

        Returns the full archive with each row's change type for this delivery. An interrupted
        merge leaves the table unchanged and is safe to retry.
        """
        join_keys = [*SERIES, "time"]
        latest_df = get_latest_delivered_readings(lines).withColumnRenamed(
            "value", "new"
        )
        incoming_df = materialize(latest_df, "delivery")
        old, new = col("value"), col("new")
        change_type = (
            when(old.isNull(), "inserted")
            .when(old == new, "unchanged")
            .otherwise("updated")
        )
        provenance = _provenance_columns(new.isNotNull(), delivery, change_type)

        partition_ids = collect_partition_ids(incoming_df, self.table.partition)
        merged_df = self.table.read(partition_ids).join(incoming_df, join_keys, "full")
        value = coalesce(new, old).alias("value")
        self.table.replace(
            partition_ids, merged_df.select(*join_keys, value, *provenance)
        )
        return self.table.read().select(
            *join_keys, "value", _change_type_column(delivery, "kept")
        )


class AlignedTable:
    """Time-partitioned wide table of the rows where all five sensors have a valid value."""

    def __init__(self, spark: SparkSession, path: str, period_days: int = 1):
        schema = f"{WIDE_SCHEMA}, {_PROVENANCE_SCHEMA}"
        self.period_seconds = period_seconds(spark, path, period_days)
        self.table = UpsertTable(
            spark, path, schema, period_index("time", self.period_seconds)
        )

    def store(self, readings: DataFrame) -> None:
        self.table.overwrite(_with_null_provenance(pivot_readings(readings).dropna()))

    def read(self) -> DataFrame:
        return self.table.read().select(*WIDE_COLUMNS)

    def refresh(
        self, readings: DataFrame, lines: DataFrame, delivery: str
    ) -> DataFrame:
        """Upsert the rows affected by a delivery and return the table with a ``change`` column.

        A late-arriving reading may complete a row whose other values were never aligned, so those
        are looked up in ``readings``, which holds all readings received before this delivery.
        """
        join_keys = list(ROOM_TIME_KEY)
        incoming_df = materialize(
            pivot_readings(get_latest_delivered_readings(lines)), "delivery"
        )
        days = collect_partition_ids(incoming_df, period_index("time", DAY))
        archived_df = pivot_readings(readings.filter(is_on_days("time", days)))
        updates_df = incoming_df.select(
            *join_keys, struct(*MEASUREMENTS).alias("new")
        ).join(
            archived_df.select(*join_keys, struct(*MEASUREMENTS).alias("archived")),
            join_keys,
            "left",
        )
        values = [
            coalesce(f"new.{c}", c, f"archived.{c}").alias(c) for c in MEASUREMENTS
        ]
        change_type = (
            when(col("pir_value").isNull(), "new")
            .when(any_of(col(f"new.{c}") != col(c) for c in MEASUREMENTS), "changed")
            .otherwise("same")
        )
        provenance = _provenance_columns(col("new").isNotNull(), delivery, change_type)

        partition_ids = {day * DAY // self.period_seconds for day in days}
        merged_df = self.table.read(partition_ids).join(updates_df, join_keys, "full")
        complete_df = merged_df.select(*values, *join_keys, *provenance).dropna(
            subset=list(MEASUREMENTS)
        )
        self.table.replace(partition_ids, complete_df)
        return self.table.read().select(
            *WIDE_COLUMNS, _change_type_column(delivery, "same")
        )


def compact(
    readings: DataFrame, path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Drop exact duplicates and rewrite the readings partitioned by sensor and day.

    Returns counts per partition. If ``days`` is given, only those days are overwritten.
    """
    check_safe_to_overwrite(readings.sparkSession, path)
    partition_cols = ["sensor", "reading_day"]
    day_filter = lit(True) if days is None else col("reading_day").isin(*days)
    input_df = readings.select(
        *READING_COLUMNS, utc_date("time").alias("reading_day")
    ).filter(day_filter)
    # Rebalance to write one file per small partition and split large ones across tasks.
    sorted_df = (
        input_df.distinct()
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, *ROOM_TIME_KEY)
    )
    writer = sorted_df.write.mode("overwrite").partitionBy(*partition_cols)
    writer = writer.option(
        "partitionOverwriteMode", "static" if days is None else "dynamic"
    )
    with in_partitions(readings.sparkSession, estimate_partition_count(input_df)):
        writer.parquet(path)

    before_df = input_df.select(*partition_cols, lit(False).alias("written"))
    after_df = read_compacted(readings.sparkSession, path).filter(day_filter)
    return (
        before_df.unionByName(
            after_df.withColumn("written", lit(True)), allowMissingColumns=True
        )
        .groupBy(*partition_cols)
        .agg(
            count_if(~col("written")).alias("rows_in"),
            count_if("written").alias("rows_out"),
            count_distinct("room").alias("rooms"),
        )
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``compact``. Filters on ``sensor`` or ``reading_day`` prune partitions."""
    readings = spark.read.schema(f"{READINGS_SCHEMA}, reading_day DATE").parquet(path)
    # Empty partition values are read back as null. Sensor names are never null, so restore them.
    return readings.fillna("", ["sensor"])
