"""Test the models against plain Spark ML, NumPy reference results and held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sin

from roomtide.jobs.train import evaluate_on_latest
from roomtide.models.baseline import odds_ratios
from roomtide.models.conditions import cluster_conditions
from roomtide.models.features import fit_binner
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.models.per_room import fit_room_models, score_by_room
from roomtide.models.store import ModelStore
from roomtide.models.validation import out_of_fold_scores, assign_folds_by_room
from roomtide.operators.splits import build_time_rank_filters
from roomtide.plans import training
from roomtide.plans.inputs import load_training_snapshots
from roomtide.schema import FEATURES, LABELLED_SCHEMA, WIDE_SCHEMA
from roomtide.sources.storage import read_record
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    to_multiset,
    create_dataframe,
    collect_rows,
    to_pandas,
    write_tables,
)

STUMP_PARAMS = Boosting(rounds=1, max_depth=1)


@pytest.fixture
def usable(spark, office):
    return load_training_snapshots(spark, office)


def select_motion_probability(transformed_df):
    return transformed_df.select(vector_to_array("probability")[1].alias("probability"))


def standardise_features(pdf):
    features = pdf[list(FEATURES)]
    return ((features - features.mean()) / features.std()).to_numpy()


def test_unscorable_rows_are_retained_with_null_prediction(spark, small_model):
    cases = [
        (400.0, "313"),
        (400.0, "nowhere"),
        (400.0, None),
        (NAN, "313"),
        (None, "313"),
    ]
    rows = [(co2, 21.0, 3.0, 50.0, at(0), room, None) for co2, room in cases]
    scored_df = small_model.predict(create_dataframe(spark, rows, LABELLED_SCHEMA))
    assert to_multiset(scored_df.drop("probability", "prediction")) == to_multiset(rows)
    assert collect_rows(scored_df.select("prediction")) == [(0.0,), *4 * [(None,)]]


def test_fit_on_aggregated_bins_matches_row_level_fit(usable):
    boosting = Boosting(rounds=3, max_depth=2, max_bins=4, use_room=False)
    model = OccupancyModel.fit(usable, boosting)
    binner, assembler, _ = model.pipeline.stages
    int_casts = {name: col(name).cast("int") for name in binner.getOutputCols()}
    features_df = assembler.transform(binner.transform(usable).withColumns(int_casts))
    expected_df = boosting.classifier().fit(features_df).transform(features_df)
    assert_same_rows(
        model.score(usable).select("probability"),
        select_motion_probability(expected_df),
    )


def test_fit_is_independent_of_partitioning_and_row_order(usable, small_model):
    shuffled_df = usable.repartition(5).sortWithinPartitions("humidity_value")
    refitted_model = OccupancyModel.fit(shuffled_df, Boosting(rounds=3, max_depth=3))
    assert to_multiset(refitted_model.score(usable)) == to_multiset(
        small_model.score(usable)
    )


def test_binner_separates_rare_values_in_skewed_data(spark):
    df = create_dataframe(spark, [(-1.0,), *500 * [(0.0,)], (300.0,)], "light DOUBLE")
    binned_df = fit_binner(df, ["light"], 32).transform(df)
    assert sorted(to_multiset(binned_df.select("light_bin")).values()) == [1, 1, 500]


def test_room_names_are_not_inlined_in_query_plan(usable, small_model, capsys):
    small_model.score(usable).explain(extended=True)
    assert (
        "print room" in small_model.rooms[1:]
        and "print room" not in capsys.readouterr().out
    )


@pytest.mark.parametrize(("kept", "labels"), [("true", [1, 0]), ("label = 1", [1])])
def test_probability_refers_to_motion_regardless_of_label_index(usable, kept, labels):
    mostly_occupied_df = usable.withColumn("label", 1 - col("label")).where(kept)
    model = OccupancyModel.fit(
        mostly_occupied_df, replace(STUMP_PARAMS, index_label=True)
    )
    scored_pdf = to_pandas(model.predict(mostly_occupied_df))
    assert (
        model.labels == labels
        and (scored_pdf.prediction == scored_pdf.label).mean() > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(usable, tmp_path):
    def flip_labels(condition):
        return usable.withColumn("label", F.abs(col("label") - condition.cast("int")))

    def score_time_holdout(df):
        return to_multiset(
            evaluate_on_latest(df, str(tmp_path), STUMP_PARAMS).drop("label")
        )

    def score_room_holdout(df):
        scored_df = out_of_fold_scores(
            assign_folds_by_room(df), replace(STUMP_PARAMS, use_room=False)
        )
        return to_multiset(scored_df.where("room = '313'").drop("label"))

    (is_train,) = build_time_rank_filters(usable, [0.8])
    assert (
        score_time_holdout(flip_labels(~is_train))
        == score_time_holdout(usable)
        != score_time_holdout(flip_labels(is_train))
    )
    assert score_room_holdout(flip_labels(col("room") == "313")) == score_room_holdout(
        usable
    )


def test_model_uses_hour_and_weekday_features(spark, tmp_path):
    """Sensor features are constant, so only the time features can predict occupancy."""
    times = [at(3600 * hour) for hour in range(24 * 35)]
    rows = [
        (
            float(9 <= time.hour < 17 and time.weekday() < 5),
            400.0,
            21.0,
            3.0,
            50.0,
            time,
            "313",
        )
        for time in times
    ]
    scored_df = training.train_with_time_features(
        spark, write_tables(tmp_path, room_snapshots=rows)
    )
    assert set(to_multiset(scored_df.select("label", "prediction"))) == {
        (0, 0.0),
        (1, 1.0),
    }


def test_staged_scores_match_model_with_fewer_rounds(usable, small_model):
    two_round_model = OccupancyModel.fit(usable, Boosting(rounds=2, max_depth=3))
    staged_df = (
        small_model.score_in_stages(usable, [2])
        .select("probability_2")
        .toDF("probability")
    )
    assert_same_rows(staged_df, two_round_model.score(usable).select("probability"))


def test_saved_model_loads_as_pipeline_and_overwrites_previous_model(
    usable, small_model, tmp_path
):
    OccupancyModel.fit(usable, STUMP_PARAMS).save(str(tmp_path))
    small_model.save(str(tmp_path))
    transformed_df = PipelineModel.load(str(tmp_path)).transform(usable.drop("label"))
    assert_same_rows(
        select_motion_probability(transformed_df),
        small_model.score(usable).select("probability"),
    )


def test_externally_fitted_pipeline_scores_without_label_stage(usable):
    stages = [
        StringIndexer(inputCol="room", outputCol="number"),
        OneHotEncoder(inputCol="number", outputCol="slots"),
        VectorAssembler(inputCols=[*FEATURES, "slots"], outputCol="features"),
        StringIndexer(inputCol="motion", outputCol="label", handleInvalid="skip"),
        STUMP_PARAMS.classifier(),
    ]
    train_df = usable.withColumnRenamed("label", "motion")
    pipeline = Pipeline(stages=stages).fit(train_df)
    scored_df = (
        OccupancyModel(pipeline).score(usable.drop("label")).select("probability")
    )
    assert_same_rows(scored_df, select_motion_probability(pipeline.transform(train_df)))


def test_fit_handles_single_room_single_class_and_empty_input(usable):
    single_class_df = usable.where("room = '313' AND label = 0")
    for train_df, expected in (
        (single_class_df, 0.0),
        (single_class_df.limit(0), None),
    ):
        scored_df = OccupancyModel.fit(train_df, STUMP_PARAMS).predict(single_class_df)
        assert set(collect_rows(scored_df.select("prediction"))) == {(expected,)}


def test_partially_saved_version_is_never_served(spark, small_model, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.served_version()
    first_version = store.promote(small_model)
    (tmp_path / "v000002" / "metadata").mkdir(parents=True)
    assert store.served_version() == first_version
    assert store.promote(small_model) == store.served_version() == "v000003"


def test_baseline_converges_to_l2_regularised_optimum(spark, office, usable):
    pdf = to_pandas(usable)
    x = np.column_stack([np.ones(len(pdf)), standardise_features(pdf)])
    ridge = np.diag([0, 0.01, 0.01, 0.01, 0.01])
    weights = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - pdf.label) / len(x) + ridge @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(x) + ridge, gradient)
    expected = dict(zip(["intercept", *FEATURES], np.exp(weights)))
    ratios = dict(collect_rows(training.logistic_occupancy_baseline(spark, office)))
    assert ratios == pytest.approx(expected, rel=1e-7)
    assert odds_ratios(usable.where("label = 0")) == {}


def test_room_models_are_fitted_independently(spark):
    def make_room_rows(room, occupied_when_lit, num_rows=40):
        light_states = [n % 2 for n in range(num_rows)]
        return [
            (
                400.0,
                21.0,
                300.0 * is_lit,
                50.0,
                at(0),
                room,
                int(is_lit == occupied_when_lit),
            )
            for is_lit in light_states
        ]

    rows = (
        make_room_rows("office", 1)
        + make_room_rows("darkroom", 0)
        + make_room_rows("closet", 1, num_rows=9)
    )
    labelled_df = create_dataframe(spark, rows, LABELLED_SCHEMA)
    scored_pdf = to_pandas(score_by_room(labelled_df, fit_room_models(labelled_df)))
    assert (scored_pdf.probability.isna() == (scored_pdf.room == "closet")).all()
    assert (scored_pdf.probability - scored_pdf.label).abs().max() < 0.2


@pytest.mark.parametrize("light_when_occupied", [0, 300])
def test_room_model_matches_base_rate_under_class_imbalance(spark, light_when_occupied):
    label = (col("id") < 10).cast("int")
    feature_cols = {
        name: 20 + sin(col("id") * index) for index, name in enumerate(FEATURES, 1)
    }
    feature_cols["light_value"] += light_when_occupied * label
    df = spark.range(200_000).withColumns(
        {**feature_cols, "room": lit("313"), "label": label}
    )
    (mean_probability,) = (
        score_by_room(df, fit_room_models(df)).agg(avg("probability")).first()
    )
    assert mean_probability == pytest.approx(10 / 200_000, rel=1e-3)


def test_clustering_has_low_inertia_and_assigns_nearest_centroid(
    spark, office, tmp_path
):
    pdf = to_pandas(training.cluster_room_conditions(spark, office, str(tmp_path)))
    points = standardise_features(pdf)
    cluster_ids = pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(6))
    centroids = np.stack(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    quantile_buckets = np.array_split(points[np.argsort(points[:, 0])], 6)
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in quantile_buckets
    )
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= baseline_inertia
    assert to_pandas(spark.read.parquet(f"{tmp_path}/centres")).row_count.sum() == len(
        pdf
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 7])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct_points):
    points = [
        (0.0, 400.0 + n, 21.0, 3.0, 50.0, at(0), "313") for n in range(distinct_points)
    ]
    clustered_df = cluster_conditions(
        create_dataframe(spark, points + 300 * points[:1], WIDE_SCHEMA)
    )
    assert len(to_multiset(clustered_df.select("cluster_id"))) == min(
        6, distinct_points
    )


def test_forecast_beats_persistence_baseline(spark, tmp_path):
    seconds = np.arange(0, 30_000, 20)
    rows = [
        (at(int(second)), 600 + 200 * np.sin(second / 1500 + phase), room, "co2")
        for phase, room in enumerate(["313", "0313", ""])
        for second in seconds
    ]
    rows += [
        (at(60), 9999.0, "313", "co2"),
        (at(80), NAN, "313", "co2"),
        (None, 1.0, "", "co2"),
    ]
    data_dir = write_tables(tmp_path, sensor_readings=rows)
    result = to_pandas(training.forecast_co2(spark, data_dir, str(tmp_path)))

    def compute_rmse(prediction_col):
        return np.sqrt(((result[prediction_col] - result.actual_co2) ** 2).mean())

    assert len(result) == 3 * 99
    assert compute_rmse("predicted_co2") < compute_rmse("current_co2") / 2
    report = read_record(spark, f"{tmp_path}/errors.json")
    assert report["forecast_rmse"] == pytest.approx(compute_rmse("predicted_co2"))
