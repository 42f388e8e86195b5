"""Impute missing measurements in streaming messages so that they can still be scored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.numbers import any_of, finite_or_null, is_finite
from roomtide.functions.occupancy import has_room
from roomtide.operators.messages import parse_messages
from roomtide.operators.slices import compute_exact_medians
from roomtide.schema import FEATURE_FIELDS, FEATURES
from roomtide.session import cached
from roomtide.sources.batch_table import BatchTable
from roomtide.sources.storage import observe_counts, write_report
from roomtide.streaming.ingest import PARSED_SCHEMA, QUARANTINE_SCHEMA
from roomtide.streaming.runner import Progress

FILL_VALUES_SCHEMA = f"room STRING, {FEATURE_FIELDS}"
IMPUTED_SCHEMA = f"{PARSED_SCHEMA}, room_fills INT, overall_fills INT"


def typical_values(snapshots: DataFrame) -> DataFrame:
    """Compute each feature's exact lower median per room, and globally under a null room."""
    values = snapshots.unpivot("room", list(FEATURES), "feature", "value").filter(
        is_finite("value")
    )
    with_global_rows = values.withColumn(
        "room", explode(array_distinct(array("room", lit(None))))
    )
    medians = compute_exact_medians(with_global_rows, ["room", "feature"], "value")
    return medians.groupBy("room").pivot("feature", list(FEATURES)).max("median")


class MessageImputer:
    """Imputes missing features with the room's median, falling back to the global median.

    Messages with no room or no measurements are quarantined in ``set_aside``. Per-batch counts
    are written to ``reports``.
    """

    def __init__(self, spark: SparkSession, fill_values_path: str, out_dir: str):
        self.out_dir = out_dir
        self.repaired = BatchTable(spark, f"{out_dir}/repaired", IMPUTED_SCHEMA)
        self.set_aside = BatchTable(spark, f"{out_dir}/set_aside", QUARANTINE_SCHEMA)
        fill_values = spark.read.schema(FILL_VALUES_SCHEMA).parquet(fill_values_path)
        global_row = fill_values.filter(isnull("room")).first()
        self._overall = {
            name: lit(global_row and global_row[name]).cast("double")
            for name in FEATURES
        }
        self._by_room = fill_values.select("room", struct(*FEATURES).alias("typical"))

    def start(self, messages: DataFrame, runner: Progress) -> StreamingQuery:
        return runner.for_each_batch(self._fill(parse_messages(messages)), self._divide)

    def _fill(self, parsed: DataFrame) -> DataFrame:
        measured = {name: finite_or_null(name) for name in FEATURES}
        room_imputed = {
            name: coalesce(measured[name], f"typical.{name}") for name in FEATURES
        }
        imputed = {
            name: coalesce(room_imputed[name], self._overall[name]) for name in FEATURES
        }

        def count_non_null(values: dict[str, Column]) -> Column:
            return sum(value.isNotNull().cast("int") for value in values.values())

        all_missing = ~any_of(map(is_finite, FEATURES))
        return parsed.join(self._by_room, "room", "left").select(
            *parsed.drop(*FEATURES).columns,
            *[value.alias(name) for name, value in imputed.items()],
            (count_non_null(room_imputed) - count_non_null(measured)).alias(
                "room_fills"
            ),
            (count_non_null(imputed) - count_non_null(room_imputed)).alias(
                "overall_fills"
            ),
            when(~has_room(), "no_room")
            .when(all_missing, "no_measurement")
            .alias("reason"),
        )

    def _divide(self, imputed: DataFrame, batch_key: str) -> None:
        is_valid = col("reason").isNull()
        with cached(
            imputed.withColumn("raw_text", when(~is_valid, col("raw_text")))
        ) as batch_df:
            observed_df, observation = observe_counts(
                batch_df, repaired=is_valid, set_aside=~is_valid
            )
            self.repaired.write(observed_df.filter(is_valid), batch_key)
            self.set_aside.write(batch_df.filter(~is_valid), batch_key)
        write_report(
            imputed.sparkSession,
            f"{self.out_dir}/reports/{batch_key}.json",
            observation.get,
        )
