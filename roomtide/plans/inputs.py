"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomtide.operators.labels import prepare_training_rows
from roomtide.schema import INPUT_TOPIC
from roomtide.sources.sensor_files import UnpackedFolder
from roomtide.sources.storage import new_temp_path
from roomtide.sources.tables import read_table

# Fraction of snapshots used to train the older model in jobs that need two model versions.
OLD_MODEL_TRAIN_FRACTION = 0.6


def unpack_delivery(spark: SparkSession, data_dir: str) -> UnpackedFolder:
    """Unpack the files stored in ``sensor_lines`` into a new temporary directory."""
    folder = UnpackedFolder(new_temp_path(spark, "delivery"))
    return folder.unpack(read_table(spark, data_dir, "sensor_lines"))


def load_training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled snapshots that are valid for training."""
    return prepare_training_rows(read_table(spark, data_dir, "room_snapshots"))


def load_replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded messages for replay to the input topic."""
    return read_table(spark, data_dir, "office_messages").withColumn(
        "topic", lit(INPUT_TOPIC)
    )
