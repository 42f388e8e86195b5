"""Structured Streaming jobs that read the source tables and return the live table they maintain.

Each job processes all available files and then stops. When rerun with the same ``out_dir``, it
resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from roomtide.operators.profiling import summarize_loaded_series
from roomtide.plans.inputs import load_replay_messages
from roomtide.schema import INPUT_TOPIC, READINGS_SCHEMA
from roomtide.session import configured, parallelism, estimate_task_count
from roomtide.sources.sensor_files import UnpackedFolder
from roomtide.sources.storage import exists, new_temp_path, save_table, write_report
from roomtide.sources.tables import read_table, stream_table
from roomtide.sources.topics import FolderTopics
from roomtide.streaming import events, ingest, labelling, recovery, repair, rollups
from roomtide.streaming.runner import Progress

RECOVERY_TEST_BATCHES = 3
# By default, Spark launches one listing task per file in a micro-batch just to get its size.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_ingest_sensor_files(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Stream the delivered files in two batches, restarting in between, and summarize each series."""
    out_dir = out_dir or new_temp_path(spark, "file-stream")
    landing_folder = UnpackedFolder(f"{out_dir}/landing")
    table_path = f"{out_dir}/readings"
    lines = read_table(spark, data_dir, "sensor_lines")
    in_first_batch = xxhash64("file_path") < 0
    with configured(spark, LISTING_PARALLELISM_CONF, parallelism(spark)):
        for batch_filter in (in_first_batch, ~in_first_batch):
            landing_folder.unpack(lines.filter(batch_filter))
            ingest.start_file_ingest(
                spark, landing_folder, table_path, _create_runner(out_dir)
            ).awaitTermination()
    return summarize_loaded_series(
        spark.read.schema(f"{READINGS_SCHEMA}, file_path STRING").parquet(table_path)
    )


def stream_parse_messages(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Parse the message stream into typed columns without failing on malformed messages."""
    out_dir = out_dir or new_temp_path(spark, "parsed-messages")
    messages = stream_table(spark, data_dir, "office_messages")
    ingest.start_parsing(
        messages, f"{out_dir}/parsed", _create_runner(out_dir)
    ).awaitTermination()
    return spark.read.schema(ingest.PARSED_SCHEMA).parquet(f"{out_dir}/parsed")


def stream_quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Forward valid messages and return the quarantined ones with their rejection reason."""
    out_dir = out_dir or new_temp_path(spark, "message-gate")
    validator = ingest.MessageValidator(read_table(spark, data_dir, "rooms"), out_dir)
    messages = stream_table(spark, data_dir, "office_messages")
    validator.start(messages, _create_runner(out_dir)).awaitTermination()
    return validator.quarantine.read()


def stream_repair_messages(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Impute missing measurements in each message with the room's median value."""
    out_dir = out_dir or new_temp_path(spark, "message-repair")
    medians_path = f"{out_dir}/typical_values"
    if not exists(spark, f"{medians_path}/_SUCCESS"):
        save_table(
            repair.typical_values(read_table(spark, data_dir, "room_snapshots")),
            medians_path,
        )
    imputer = repair.MessageImputer(spark, medians_path, out_dir)
    messages = stream_table(spark, data_dir, "office_messages")
    imputer.start(messages, _create_runner(out_dir)).awaitTermination()
    return imputer.repaired.read()


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the stream between a write and its commit, restart it, and count rows per partition."""
    out_dir = new_temp_path(spark, "restart-drill")
    messages = load_replay_messages(spark, data_dir)
    files_per_batch = estimate_task_count(
        spark, messages.count() // RECOVERY_TEST_BATCHES
    )
    topics = FolderTopics(f"{out_dir}/topics", files_per_batch)
    topics.publish(
        messages.repartition(RECOVERY_TEST_BATCHES * files_per_batch), "gateways"
    )
    journal = recovery.MessageJournal(spark, f"{out_dir}/journal")
    input_stream = topics.subscribe(spark, INPUT_TOPIC)
    report = journal.rehearse_restart(
        input_stream, _create_runner(out_dir), stop_after=RECOVERY_TEST_BATCHES - 1
    )
    write_report(spark, f"{out_dir}/drill.json", report)
    return journal.partition_totals()


def stream_drop_resent_messages(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Deduplicate messages by room and time, keeping the first, to avoid duplicate scoring."""
    return _refresh_live_table(
        rollups.DeduplicatedMessages, spark, data_dir, out_dir, "office_messages"
    )


def stream_room_window_means(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Compute per-room means and a stale-air flag over 10-minute windows with a 5-minute slide."""
    return _refresh_live_table(
        rollups.WindowMeans, spark, data_dir, out_dir, "office_messages"
    )


def stream_latest_room_state(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Maintain the latest measurements and the message count for each room."""
    return _refresh_live_table(
        rollups.LatestRoomState, spark, data_dir, out_dir, "office_messages"
    )


def stream_align_sensors(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Emit one wide row per room and timestamp once all five sensor readings have arrived."""
    return _refresh_live_table(
        rollups.SensorFusion, spark, data_dir, out_dir, "sensor_readings"
    )


def stream_activity_changes(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Record each room's predicted state transitions between active and idle."""
    return _refresh_live_table(
        events.ActivityChanges, spark, data_dir, out_dir, "score_log"
    )


def stream_silent_rooms(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Open an alert when a room sends no messages for over five minutes; close it when they resume."""
    return _refresh_live_table(
        events.SilenceAlerts, spark, data_dir, out_dir, "office_messages"
    )


def stream_label_messages(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Join messages to ground-truth labels from the motion stream for monitoring and retraining."""
    source_tables = ("office_messages", "sensor_readings")
    return _refresh_live_table(
        labelling.LabelledMessages, spark, data_dir, out_dir, *source_tables
    )


def _create_runner(out_dir: str) -> Progress:
    return Progress(f"{out_dir}/checkpoint")


def _refresh_live_table(
    table_cls: type,
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *source_tables: str,
) -> DataFrame:
    """Incrementally update a live table from ``source_tables`` and return its contents."""
    out_dir = out_dir or new_temp_path(spark, "live")
    live_table = table_cls(spark, f"{out_dir}/table")
    streams = [
        stream_table(spark, data_dir, table_name) for table_name in source_tables
    ]
    with configured(spark, LISTING_PARALLELISM_CONF, parallelism(spark)):
        live_table.start(*streams, _create_runner(out_dir)).awaitTermination()
    return live_table.read()
