"""Test that large fits avoid densifying one-hot room vectors and match Spark ML's trees."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, xxhash64

from roomtide.models import histogram_trees, occupancy
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.models.validation import grid_scores
from roomtide.schema import FEATURES
from tests.support import assert_same_rows, to_multiset

SMALL_BOOSTING_PARAMS = Boosting(rounds=3, max_depth=3)


def labelled(spark, num_rows: int, num_rooms: int):
    """Generate synthetic rows whose motion label depends on light, room and noise."""

    def hash_bucket(salt: str, num_buckets: int):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    room = hash_bucket("room", num_rooms)
    motion_pct = hash_bucket("light_value", 50) + 45 * (room == 1).cast("int")
    return spark.range(num_rows).select(
        *[hash_bucket(name, 50).cast("double").alias(name) for name in FEATURES],
        room.cast("string").alias("room"),
        (hash_bucket("label", 100) < motion_pct).cast("int").alias("label"),
    )


def forbid_dense_fits(monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rooms were unpacked")
    )


def test_fit_with_high_room_cardinality_avoids_dense_vectors(spark, monkeypatch):
    forbid_dense_fits(monkeypatch)
    monkeypatch.setattr(histogram_trees, "DIRECT_SUMS", 1)
    df = labelled(spark, 30_000, 1500).withColumn(
        "label", (col("room") == "7").cast("int")
    )
    scored_df = OccupancyModel.fit(
        df, replace(SMALL_BOOSTING_PARAMS, rounds=2)
    ).predict(df)
    assert set(to_multiset(scored_df.select("label", "prediction"))) == {
        (0, 0.0),
        (1, 1.0),
    }


@pytest.mark.parametrize(
    "boosting",
    [
        SMALL_BOOSTING_PARAMS,
        replace(SMALL_BOOSTING_PARAMS, rounds=2, use_room=False, index_label=True),
    ],
)
def test_histogram_trees_match_spark_ml(spark, monkeypatch, tmp_path, boosting):
    df = labelled(spark, 6000, 9).withColumn("label", 1 - col("label"))
    df = df.union(df.filter("co2_value < 10"))
    dense_model = OccupancyModel.fit(df, boosting)

    forbid_dense_fits(monkeypatch)
    monkeypatch.setattr(occupancy, "MAX_DENSE_NUMBERS", 0)
    OccupancyModel.fit(df, boosting).save(str(tmp_path))
    model = OccupancyModel.load(str(tmp_path))
    assert_same_rows(model.score(df), dense_model.score(df))
    assert_same_rows(
        model.score_in_stages(df, [1, 2]), dense_model.score_in_stages(df, [1, 2])
    )
    assert model.importances() == pytest.approx(dense_model.importances())


def test_fit_depths_matches_individual_fits_and_releases_cache(spark, monkeypatch):
    df = labelled(spark, 6000, 9)
    expected_models = [
        OccupancyModel.fit(df, replace(SMALL_BOOSTING_PARAMS, max_depth=depth))
        for depth in (1, 3)
    ]
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    forbid_dense_fits(monkeypatch)
    monkeypatch.setattr(occupancy, "MAX_DENSE_NUMBERS", 0)
    models = OccupancyModel.fit_depths(df, (1, 3), SMALL_BOOSTING_PARAMS)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    for model, expected in zip(models, expected_models, strict=True):
        assert_same_rows(model.score(df), expected.score(df))


def test_grid_search_bins_each_fold_once_for_all_depths(spark, monkeypatch):
    monkeypatch.setattr(
        occupancy, "fit_binner", fit_binner_spy := Mock(wraps=occupancy.fit_binner)
    )
    fold = (col("co2_value") % 2).cast("int")
    df = labelled(spark, 500, 3).withColumns(
        {"fold": fold, "time": timestamp_seconds(fold)}
    )
    scores = grid_scores(df, depths=(1, 2), rounds=(1, 2), folds=2).dropna()
    assert fit_binner_spy.call_count == 2
    param_grid = [(depth, rounds) for depth in (1, 2) for rounds in (1, 2)]
    assert to_multiset(scores.select("max_depth", "rounds")) == dict.fromkeys(
        param_grid, 500
    )


def test_staged_scoring_converts_vectors_per_stage_not_per_tree(spark, capsys):
    df = labelled(spark, 500, 3)
    model = OccupancyModel.fit(df, SMALL_BOOSTING_PARAMS)
    single_tree_model = OccupancyModel.fit(df, replace(SMALL_BOOSTING_PARAMS, rounds=1))

    def count_udf_calls(fitted_model: OccupancyModel, tree_count: int) -> int:
        fitted_model.score_in_stages(df, [tree_count]).explain()
        return capsys.readouterr().out.count("UDF(")

    assert (
        count_udf_calls(model, 3)
        == count_udf_calls(model, 1)
        == count_udf_calls(single_tree_model, 1)
    )
    staged_df = (
        model.score_in_stages(df, [3, 1]).select("probability_3").toDF("probability")
    )
    assert_same_rows(staged_df, model.score(df).select("probability"))
    with pytest.raises(IndexError):
        model.score_in_stages(df, [4])
