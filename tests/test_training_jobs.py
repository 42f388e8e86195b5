"""Tests for training jobs with production settings: row selection, model quality and outputs."""

import numpy as np
import pandas as pd
import pytest

from roomtide.jobs.train import promote_if_better
from roomtide.models.occupancy import OccupancyModel
from roomtide.models.store import ModelStore
from roomtide.plans import training
from roomtide.plans.inputs import load_training_snapshots
from roomtide.schema import (
    FEATURES,
    LABELLED_COLUMNS,
    LABELLED_SCHEMA,
    MEASUREMENTS,
    WIDE_COLUMNS,
)
from roomtide.sources.csv_export import read_csv
from roomtide.sources.storage import read_record
from tests.made_up import LATE_ROOM
from tests.support import (
    to_multiset,
    run_duckdb_query,
    compute_rank_auc,
    sql_twin,
    to_pandas,
    write_tables,
)

MIN_AUC = 0.9


@pytest.fixture(scope="module")
def usable(office_rows):
    """Return the valid training snapshots with label and time rank, computed in pandas."""
    pdf = pd.DataFrame(office_rows["room_snapshots"], columns=WIDE_COLUMNS)
    is_finite = np.isfinite(pdf[list(MEASUREMENTS)]).all(axis=1)
    pdf = pdf[is_finite & (pdf.room != "") & (pdf.pir_value > -1)]
    time_rank = (pdf.time.rank(method="min") - 1) / (len(pdf) - 1)
    return pdf.assign(label=(pdf.pir_value > 0).astype(int), time_rank=time_rank)


@pytest.fixture
def run(spark, office, tmp_path):
    return lambda job: to_pandas(job(spark, office, str(tmp_path)))


def select_row_multiset(pdf: pd.DataFrame, columns=LABELLED_COLUMNS):
    return to_multiset(pdf[list(columns)].itertuples(index=False))


def compute_column_auc(pdf: pd.DataFrame, score_col: str = "probability") -> float:
    scored = pdf.dropna(subset=[score_col, "label"])
    return compute_rank_auc(scored.label, scored[score_col])


def assert_known_rooms_scored(pdf: pd.DataFrame, training_rooms) -> None:
    is_known = pdf.room.isin(training_rooms)
    assert (pdf.probability.notna() == is_known).all() and (
        pdf.prediction.notna() == is_known
    ).all()
    assert (pdf.prediction[is_known] == (pdf.probability[is_known] > 0.5)).all()


def test_end_to_end_training_writes_holdout_csv_and_report(
    spark, office, run, tmp_path
):
    result = run(training.train_occupancy_model)
    labelled = run_duckdb_query(office, sql_twin("build_labelled_table")).to_pandas()
    is_valid = labelled.label.isin([0, 1]) & np.isfinite(labelled[list(FEATURES)]).all(
        axis=1
    )
    assert select_row_multiset(result) == select_row_multiset(labelled[is_valid])

    test = result[result.split == "test"]
    assert abs(len(test) - 0.2 * len(result)) <= 2 * np.sqrt(len(result)) + 1
    assert_known_rooms_scored(result, result.room[result.split == "train"])
    assert (
        result.test_auc.to_numpy() == pytest.approx(compute_column_auc(test))
        and compute_column_auc(test) > MIN_AUC
    )
    assert to_multiset(
        read_csv(spark, f"{tmp_path}/held_out", LABELLED_SCHEMA)
    ) == select_row_multiset(test)
    assert (
        read_record(spark, f"{tmp_path}/training.json")["unusable_rows"]
        == (~is_valid).sum()
    )


@pytest.mark.parametrize(
    "job", [training.train_chronological_holdout, training.train_with_time_features]
)
def test_latest_rows_are_held_out(spark, run, usable, tmp_path, job):
    result = run(job)
    assert select_row_multiset(result) == select_row_multiset(
        usable[usable.time_rank > 0.8]
    )
    assert_known_rooms_scored(result, usable.room[usable.time_rank <= 0.8])
    assert compute_column_auc(result) > MIN_AUC
    report = read_record(spark, f"{tmp_path}/holdout.json")
    assert report == {
        "test_auc": pytest.approx(compute_column_auc(result)),
        "unseen_rooms": 1,
    }
    assert spark.read.parquet(f"{tmp_path}/unseen_rooms").first().room == LATE_ROOM
    if job is training.train_with_time_features:
        utc = result.time.dt.tz_convert("UTC").dt
        assert (result.hour_of_day == utc.hour).all()
        assert (result.day_of_week == utc.weekday + 1).all()


def test_saved_pipeline_includes_label_indexer(spark, run, usable, tmp_path):
    result = run(training.train_with_label_indexer)
    assert select_row_multiset(result.dropna(subset="label")) == select_row_multiset(
        usable
    )
    assert (
        result.label_index.equals(result.label) and compute_column_auc(result) > MIN_AUC
    )
    assert (result.predicted_label == (result.probability > 0.5)).all()
    report = read_record(spark, f"{tmp_path}/training.json")
    assert report["unlabelled"] == result.label.isna().sum() > 0
    *_, label_indexer, classifier = OccupancyModel.load(
        f"{tmp_path}/model"
    ).pipeline.stages
    assert label_indexer.getOutputCol() == classifier.getLabelCol() == "label_index"


def test_detects_swapped_sensor_names(spark, office_rows, tmp_path):
    swap_map = {"co2": "humidity", "humidity": "co2"}
    rows = [
        (time, value, room, swap_map.get(sensor, sensor) if room == "0313" else sensor)
        for time, value, room, sensor in office_rows["sensor_readings"]
    ]
    data_dir = write_tables(tmp_path, sensor_readings=rows)
    result = to_pandas(
        training.identify_sensor_kind(spark, data_dir, f"{tmp_path}/out")
    )
    assert (result.fold == result.room.map(sorted(set(result.room)).index) % 3).all()
    true_sensor = result.sensor.mask(
        result.room == "0313", result.sensor.replace(swap_map)
    )
    assert (result.predicted_sensor == true_sensor).groupby(
        true_sensor
    ).mean().min() >= 0.8
    misnamed = to_pandas(spark.read.parquet(f"{tmp_path}/out/misnamed"))
    assert misnamed.room.mode().tolist() == ["0313"]


def test_backfill_scores_all_rows_with_complete_features(run, usable, office_rows):
    result = run(training.batch_score_saved_model)
    long = pd.DataFrame(
        office_rows["sensor_readings"], columns=["time", "value", "room", "sensor"]
    )
    wide = long[np.isfinite(long.value)].pivot_table(
        "value", ["room", "time"], "sensor", "max"
    )
    expected = wide[["co2", "temperature", "light", "humidity"]].dropna().reset_index()
    assert select_row_multiset(
        result, ["room", "time", *FEATURES]
    ) == select_row_multiset(expected, expected.columns)
    assert_known_rooms_scored(result, usable.room)
    assert result.pir_value.isna().any()
    assert (
        compute_column_auc(result.dropna().assign(label=lambda pdf: pdf.pir_value > 0))
        > MIN_AUC
    )


def test_model_with_higher_auc_is_served(spark, run, usable, tmp_path):
    result = run(training.retrain_and_promote)
    test_mask = (usable.time_rank > 0.8) & usable.room.isin(
        usable.room[usable.time_rank <= 0.6]
    )
    key_cols = ["room", "time", "label"]
    assert select_row_multiset(result, key_cols) == select_row_multiset(
        usable[test_mask], key_cols
    )

    old_auc = compute_column_auc(result, "old_probability")
    new_auc = compute_column_auc(result, "new_probability")
    assert (
        min(old_auc, new_auc) > MIN_AUC
        and (result.promoted == (new_auc > old_auc)).all()
    )
    expected_probability = (
        result.new_probability if new_auc > old_auc else result.old_probability
    )
    assert (result.served_probability == expected_probability).all()
    report = read_record(spark, f"{tmp_path}/promotion.json")
    assert (report["old_auc"], report["new_auc"]) == pytest.approx((old_auc, new_auc))


def test_model_with_equal_auc_is_not_promoted(spark, office, small_model, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/models")
    initial_version = store.promote(small_model)
    result_df = promote_if_better(
        store, small_model, load_training_snapshots(spark, office), str(tmp_path)
    )
    assert not result_df.first().promoted
    assert store.served_version() == initial_version


def test_tuning_cross_validates_by_day_and_refits_best_params(
    spark, run, usable, tmp_path
):
    result = run(training.tune_boosted_trees).set_index(["max_depth", "rounds", "fold"])
    scores = to_pandas(spark.read.parquet(f"{tmp_path}/out_of_fold"))
    folds = usable.time.map(lambda time: time.timestamp() // 86_400 % 3)
    assert len(result) == 12
    for key, group in scores.groupby(result.index.names):
        test = usable[folds == key[2]]
        train = usable[folds != key[2]]
        assert result.train_rows[key] == len(train)
        assert result.test_rows[key] == test.room.isin(train.room).sum()
        assert (
            result.auc[key] == pytest.approx(compute_column_auc(group))
            and compute_column_auc(group) > MIN_AUC
        )

    best_params = result.auc.groupby(["max_depth", "rounds"]).mean().idxmax()
    assert [key[:2] for key in result.index[result.chosen]] == 3 * [best_params]
    classifier = OccupancyModel.load(f"{tmp_path}/model").pipeline.stages[-1]
    assert (classifier.getMaxDepth(), classifier.getNumTrees) == best_params


def test_training_loss_decreases_with_more_trees(spark, run, usable, tmp_path):
    result = run(training.boosting_learning_curve)
    train = result[result.split == "train"]
    assert len(train) == (usable.time_rank <= 0.8).sum()
    assert len(result) == (usable.room != LATE_ROOM).sum()
    assert result.probability_1.nunique() <= 32
    assert (
        compute_column_auc(result[result.split == "test"], "probability_20") > MIN_AUC
    )

    loss = (
        to_pandas(spark.read.parquet(f"{tmp_path}/loss"))
        .set_index(["split", "trees"])
        .log_loss
    )
    true_class_prob = np.where(
        train.label == 1, train.probability_20, 1 - train.probability_20
    )
    assert len(loss) == 40
    assert (
        loss["train", 1]
        > loss["train", 20]
        == pytest.approx(-np.log(true_class_prob).mean())
    )


def test_light_has_highest_feature_importance(spark, office):
    result = to_pandas(training.feature_importance(spark, office))
    assert (
        set(result.feature) == {*FEATURES, "room"}
        and result.feature[0] == "light_value"
    )
    assert result.importance.is_monotonic_decreasing
    assert result.importance.sum() == pytest.approx(1)


def test_unseen_room_validation_scores_rooms_out_of_fold(spark, run, usable, tmp_path):
    result = run(training.unseen_room_validation)
    assert select_row_multiset(result) == select_row_multiset(usable)
    assert (result.fold == result.room.map(sorted(set(usable.room)).index) % 3).all()
    assert result.probability.notna().all() and compute_column_auc(result) > MIN_AUC
    auc_by_fold = {
        str(fold): compute_column_auc(group) for fold, group in result.groupby("fold")
    }
    assert read_record(spark, f"{tmp_path}/folds.json")["auc_by_fold"] == pytest.approx(
        auc_by_fold
    )


def test_per_room_models_score_chronological_holdout(spark, run, usable, tmp_path):
    result = run(training.train_per_room_models)
    train_counts = usable.room[usable.time_rank <= 0.8].value_counts()
    assert select_row_multiset(result) == select_row_multiset(
        usable[usable.time_rank > 0.8]
    )
    assert (result.room_train_rows == result.room.map(train_counts).fillna(0)).all()
    assert (result.probability.isna() == (result.room == LATE_ROOM)).all()
    assert compute_column_auc(result) > MIN_AUC
    assert spark.read.parquet(f"{tmp_path}/models").count() == len(train_counts)


def test_live_accuracy_uses_motion_labels_as_ground_truth(spark, office, run, tmp_path):
    result = run(training.live_model_accuracy).set_index("month_start")
    scored = to_pandas(spark.read.parquet(f"{tmp_path}/scored"))
    ground_truth = run_duckdb_query(
        office, sql_twin("stream_label_messages")
    ).to_pandas()
    joined = ground_truth.merge(
        scored[["msg_partition", "msg_offset", "probability"]]
    ).dropna()
    by_month = joined.groupby(joined.time.map(lambda time: time.date().replace(day=1)))
    assert len(result) == len(by_month)
    for month, group in by_month:
        assert (
            result.auc[month] == pytest.approx(compute_column_auc(group))
            and compute_column_auc(group) > MIN_AUC
        )
        assert result.tp[month] == group.label[group.probability > 0.5].sum()
