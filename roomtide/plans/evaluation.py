"""Jobs that evaluate past model versions from the score log and monitor live messages."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import evaluation, monitoring
from roomtide.sources.tables import read_table


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version."""
    return evaluation.compute_auc(read_table(spark, data_dir, "score_log"))


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each model version, per month and overall."""
    return evaluation.estimate_monthly_auc(read_table(spark, data_dir, "score_log"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each model version."""
    return evaluation.roc_curve(read_table(spark, data_dir, "score_log"))


def confusion_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model version and room."""
    return evaluation.confusion_by_room(read_table(spark, data_dir, "score_log"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routing threshold that maximises F1 for each model version and room."""
    return evaluation.best_threshold(read_table(spark, data_dir, "score_log"))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed occupancy rates."""
    return evaluation.compute_calibration(read_table(spark, data_dir, "score_log"))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routing disagreements between pairs of model versions and how often each is correct."""
    return evaluation.compare_versions(read_table(spark, data_dir, "score_log"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift in live messages, using the snapshots as the baseline."""
    snapshots_df = read_table(spark, data_dir, "room_snapshots")
    return monitoring.feature_drift(
        snapshots_df, read_table(spark, data_dir, "office_messages")
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages in each partition."""
    return monitoring.message_lateness(read_table(spark, data_dir, "office_messages"))


def gateway_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias of each gateway's live values against time-aligned archived readings."""
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("office_messages", "sensor_readings")
    ]
    return monitoring.gateway_bias(*input_dfs)
