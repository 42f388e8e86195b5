"""Streaming ingestion of sensor files and messages into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from roomtide.operators.messages import (
    MESSAGE_FIELDS,
    parse_messages,
    validate_messages,
)
from roomtide.schema import FEATURE_FIELDS, MESSAGE_KEY, MESSAGE_KEY_FIELDS
from roomtide.session import cached
from roomtide.sources.batch_table import BatchTable
from roomtide.sources.sensor_files import SensorFolder
from roomtide.sources.storage import observe_counts, write_report
from roomtide.streaming.runner import Progress

PARSED_SCHEMA = f"{MESSAGE_KEY_FIELDS}, {FEATURE_FIELDS}, time TIMESTAMP, room STRING"
QUARANTINE_SCHEMA = f"{MESSAGE_KEY_FIELDS}, reason STRING, raw_text STRING"


def start_file_ingest(
    spark: SparkSession, source: SensorFolder, table_path: str, runner: Progress
) -> StreamingQuery:
    """Append each sensor file's readings and path to the long-format table exactly once."""
    return runner.append_to(source.stream(spark), table_path)


def start_parsing(
    messages: DataFrame, table_path: str, runner: Progress
) -> StreamingQuery:
    """Append all messages, including malformed ones, to a table with ``PARSED_SCHEMA``."""
    parsed = parse_messages(messages).select(*MESSAGE_KEY, *MESSAGE_FIELDS)
    return runner.append_to(parsed, table_path)


class MessageValidator:
    """Writes valid messages to ``accepted`` and invalid messages to ``quarantine``.

    Per-batch counts are written to ``reports``.
    """

    def __init__(self, rooms: DataFrame, out_dir: str):
        self.rooms, self.out_dir = rooms, out_dir
        self.accepted = BatchTable(
            rooms.sparkSession, f"{out_dir}/accepted", PARSED_SCHEMA
        )
        self.quarantine = BatchTable(
            rooms.sparkSession, f"{out_dir}/quarantine", QUARANTINE_SCHEMA
        )

    def start(self, messages: DataFrame, runner: Progress) -> StreamingQuery:
        return runner.for_each_batch(
            validate_messages(messages, self.rooms), self._divide
        )

    def _divide(self, validated: DataFrame, batch_key: str) -> None:
        is_valid = col("reason").isNull()
        with cached(
            validated.withColumn("raw_text", when(~is_valid, col("raw_text")))
        ) as batch_df:
            observed_df, observation = observe_counts(
                batch_df, accepted=is_valid, quarantined=~is_valid
            )
            self.accepted.write(observed_df.filter(is_valid), batch_key)
            self.quarantine.write(batch_df.filter(~is_valid), batch_key)
        write_report(
            validated.sparkSession,
            f"{self.out_dir}/reports/{batch_key}.json",
            observation.get,
        )
