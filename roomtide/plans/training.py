"""Jobs that fit, validate, store and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from roomtide.functions.clock import utc_hour, utc_weekday
from roomtide.jobs import train
from roomtide.models import (
    baseline,
    conditions,
    forecast,
    per_room,
    sensor_kind,
    validation,
)
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.models.store import ModelStore
from roomtide.operators.evaluation import compute_auc, compute_monthly_metrics
from roomtide.operators.labels import prepare_scoring_rows
from roomtide.operators.splits import split_chronologically, chronological_split, side
from roomtide.plans.inputs import (
    OLD_MODEL_TRAIN_FRACTION,
    unpack_delivery,
    load_training_snapshots,
)
from roomtide.schema import FEATURES, TRAIN_FRACTION
from roomtide.sources.storage import (
    materialize,
    new_temp_path,
    save_table,
    write_report,
)
from roomtide.sources.tables import create_literal_df, read_table

TUNED_DEPTHS = (3, 5)
TUNED_TREE_COUNTS = (10, 20)
CURVE_TREE_COUNTS = (1, 5, 10, 20)


def train_occupancy_model(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Train, evaluate and save an occupancy model from raw files, and export a holdout CSV."""
    out_dir = out_dir or new_temp_path(spark, "training")
    sensor_folder = unpack_delivery(spark, data_dir)
    return train.train_from_files(spark, sensor_folder, f"{out_dir}/model", out_dir)


def train_with_label_indexer(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Fit and save a model that includes the label indexer, and score unlabelled rows."""
    out_dir = out_dir or new_temp_path(spark, "label-index")
    snapshots = prepare_scoring_rows(read_table(spark, data_dir, "room_snapshots"))
    return train.train_with_label_index(snapshots, f"{out_dir}/model", out_dir)


def batch_score_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Fit a model on the snapshots, save it, and backfill predictions for historical readings."""
    out_dir = out_dir or new_temp_path(spark, "backfill")
    snapshots = load_training_snapshots(spark, data_dir)
    model = train.save_and_verify_model(
        OccupancyModel.fit(snapshots), f"{out_dir}/model", snapshots
    )
    readings = read_table(spark, data_dir, "sensor_readings")
    return train.backfill_predictions(readings, model, f"{out_dir}/predictions")


def live_model_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Compute monthly model metrics on live messages, using the motion feed as ground truth."""
    out_dir = out_dir or new_temp_path(spark, "live-accuracy")
    model = OccupancyModel.fit(load_training_snapshots(spark, data_dir))
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("office_messages", "sensor_readings")
    ]
    return compute_monthly_metrics(
        train.score_against_motion(*feeds, model, f"{out_dir}/scored")
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Train on the earliest 60% (champion) and 80% (challenger); promote the holdout winner."""
    out_dir = out_dir or new_temp_path(spark, "promotion")
    snapshots = load_training_snapshots(spark, data_dir)
    (champion, challenger), holdout_df = train.fit_expanding_window_models(
        snapshots, [OLD_MODEL_TRAIN_FRACTION, TRAIN_FRACTION]
    )
    store = ModelStore(spark, f"{out_dir}/models")
    store.promote(champion)
    return train.promote_if_better(store, challenger, holdout_df, out_dir)


def train_chronological_holdout(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Train on the earliest 80% and score the rest, avoiding leakage between adjacent readings."""
    out_dir = out_dir or new_temp_path(spark, "holdout")
    return train.evaluate_on_latest(load_training_snapshots(spark, data_dir), out_dir)


def train_with_time_features(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Evaluate on the chronological holdout with hour of day and day of week as extra features."""
    out_dir = out_dir or new_temp_path(spark, "timed-holdout")
    time_features = {
        "hour_of_day": utc_hour("time"),
        "day_of_week": utc_weekday("time"),
    }
    snapshots = load_training_snapshots(spark, data_dir).withColumns(time_features)
    return train.evaluate_on_latest(
        snapshots, out_dir, Boosting(features=(*time_features, *FEATURES))
    )


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Grid-search tree depth and count with cross-validation grouped by day; refit and save."""
    out_dir = out_dir or new_temp_path(spark, "tuning")
    snapshots = validation.assign_folds_by_day(load_training_snapshots(spark, data_dir))
    grid = (TUNED_DEPTHS, TUNED_TREE_COUNTS)
    scores = save_table(
        validation.grid_scores(snapshots, *grid), f"{out_dir}/out_of_fold"
    )
    summary = save_table(
        validation.grid_summary(snapshots, scores, *grid), f"{out_dir}/summary"
    )
    best_params = (
        summary.filter("chosen").select(*validation.HYPERPARAMETER_COLUMNS).first()
    )
    OccupancyModel.fit(snapshots, Boosting(**best_params.asDict())).save(
        f"{out_dir}/model"
    )
    return summary


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Return train and test scores at 1, 5, 10 and 20 trees, and write the log loss per round."""
    out_dir = out_dir or new_temp_path(spark, "learning-curve")
    snapshots = chronological_split(load_training_snapshots(spark, data_dir))
    model = OccupancyModel.fit(side(snapshots, "train"))
    tree_counts = range(1, Boosting.rounds + 1)
    staged_scores = model.score_in_stages(snapshots, tree_counts).filter("known_room")
    staged_scores = save_table(
        staged_scores.drop("known_room", *FEATURES), f"{out_dir}/scores"
    )
    save_table(
        validation.staged_log_loss(staged_scores, tree_counts), f"{out_dir}/loss"
    )
    probability_columns = [f"probability_{count}" for count in CURVE_TREE_COUNTS]
    return staged_scores.select("room", "time", "label", "split", *probability_columns)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four measurements and the room by gain-based feature importance."""
    importances = OccupancyModel.fit(
        load_training_snapshots(spark, data_dir)
    ).importances()
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    rows = [
        (rank, feature, importances[feature])
        for rank, feature in enumerate(ranked, start=1)
    ]
    return create_literal_df(
        spark, rows, "importance_rank INT, feature STRING, importance DOUBLE"
    )


def unseen_room_validation(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Cross-validate by room, without the room feature, to simulate newly instrumented rooms."""
    out_dir = out_dir or new_temp_path(spark, "unseen-rooms")
    snapshots = validation.assign_folds_by_room(
        load_training_snapshots(spark, data_dir)
    )
    scores = validation.out_of_fold_scores(snapshots, Boosting(use_room=False))
    scores = save_table(scores, f"{out_dir}/scored")
    auc_by_fold = {
        row["fold"]: row["auc"] for row in compute_auc(scores, ["fold"]).collect()
    }
    write_report(spark, f"{out_dir}/folds.json", {"auc_by_fold": auc_by_fold})
    return scores


def train_per_room_models(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Fit and save one small model per room on the earliest 80% of rows, and score the rest."""
    out_dir = out_dir or new_temp_path(spark, "room-models")
    train_df, test_df = split_chronologically(load_training_snapshots(spark, data_dir))
    models = save_table(per_room.fit_room_models(train_df), f"{out_dir}/models")
    return per_room.score_by_room(test_df, models)


def logistic_occupancy_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression odds ratios showing how each measurement relates to occupancy."""
    ratios = baseline.odds_ratios(load_training_snapshots(spark, data_dir))
    return create_literal_df(
        spark, list(ratios.items()), "term STRING, odds_ratio DOUBLE"
    )


def cluster_room_conditions(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Assign each snapshot to one of six room-condition clusters, and write the cluster centres."""
    out_dir = out_dir or new_temp_path(spark, "room-conditions")
    clustered = conditions.cluster_conditions(
        read_table(spark, data_dir, "room_snapshots")
    )
    save_table(conditions.cluster_centres(clustered), f"{out_dir}/centres")
    return clustered


def forecast_co2(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Train on the earliest 80% of room-minutes; forecast CO2 five minutes ahead for the rest."""
    out_dir = out_dir or new_temp_path(spark, "forecast")
    readings = read_table(spark, data_dir, "sensor_readings")
    examples = materialize(forecast.forecast_examples(readings), "forecast-examples")
    train_df, test_df = split_chronologically(examples, time="minute_start")
    prediction = forecast.fit_forecast(train_df).alias("predicted_co2")
    forecasts = test_df.select(
        "room", "minute_start", "current_co2", "actual_co2", prediction
    )
    errors = forecast.forecast_errors(forecasts).first()
    write_report(spark, f"{out_dir}/errors.json", errors.asDict())
    return forecasts


def identify_sensor_kind(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Classify each series' sensor type from one hour of readings, and write likely mislabels."""
    out_dir = out_dir or new_temp_path(spark, "sensor-kinds")
    examples = sensor_kind.build_hourly_examples(
        read_table(spark, data_dir, "sensor_readings")
    )
    examples = validation.assign_folds_by_room(
        save_table(examples, f"{out_dir}/examples")
    )
    predictions = save_table(
        sensor_kind.predict_out_of_fold(examples), f"{out_dir}/predicted"
    )
    is_correct = col("predicted_sensor") == col("sensor")
    save_table(predictions.filter(~is_correct), f"{out_dir}/misnamed")
    accuracy_by_sensor = dict(
        predictions.groupBy("sensor").agg(avg(is_correct.cast("int"))).collect()
    )
    write_report(spark, f"{out_dir}/kinds.json", {"share_right": accuracy_by_sensor})
    return predictions
