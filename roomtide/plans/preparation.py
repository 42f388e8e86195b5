"""Jobs that split the snapshots into train/test sets and encode their features."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.models import features
from roomtide.operators import splits
from roomtide.operators.labels import label_rows
from roomtide.sources.storage import (
    new_temp_path,
    save_table,
    observe_counts,
    write_report,
)
from roomtide.sources.tables import read_table


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the snapshots 80/20. The split is reproducible for the same input files."""
    return splits.random_split_in_place(read_table(spark, data_dir, "room_snapshots"))


def stable_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the snapshots 80/20 by hashing room and epoch second, so new data never reassigns a row."""
    return splits.stable_key_split(read_table(spark, data_dir, "room_snapshots"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the snapshots by time and assign the earliest 80% to the training set."""
    return splits.ranked_split(read_table(spark, data_dir, "room_snapshots"))


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the chronological train and test sets and count the rooms exclusive to each."""
    snapshots = read_table(spark, data_dir, "room_snapshots")
    return splits.split_coverage(splits.chronological_split(snapshots))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows within one minute of a training row for each split method."""
    split_methods = {
        "random": splits.random_split_in_place,
        "stable_key": splits.stable_key_split,
        "chronological": splits.chronological_split,
    }
    snapshots = read_table(spark, data_dir, "room_snapshots")
    for method, split_fn in split_methods.items():
        snapshots = split_fn(snapshots).withColumnRenamed("split", method)
    return splits.measure_split_leakage(snapshots, list(split_methods))


def approx_chronological_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp for an 80/20 split of the archive without ranking its rows."""
    return splits.estimate_split_cutoff(read_table(spark, data_dir, "sensor_readings"))


def room_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each room a zero-based index in descending order of frequency."""
    return features.room_index(read_table(spark, data_dir, "room_snapshots"))


def label_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels by frequency and flag whether each index matches the original label."""
    return features.label_index(
        label_rows(read_table(spark, data_dir, "room_snapshots"))
    )


def room_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each snapshot's room, dropping the last category."""
    return features.room_one_hot(read_table(spark, data_dir, "room_snapshots"))


def assemble_features(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write a feature vector per complete snapshot, count skipped rows and return the vector entries."""
    out_dir = out_dir or new_temp_path(spark, "features")
    snapshots = read_table(spark, data_dir, "room_snapshots")
    assembled, observation = observe_counts(features.assemble_features(snapshots))
    vectors = save_table(assembled, f"{out_dir}/vectors")
    metrics = {
        "kept": observation.get["rows"],
        "skipped": snapshots.count() - observation.get["rows"],
    }
    write_report(spark, f"{out_dir}/features.json", metrics)
    return features.explode_vector(vectors)
