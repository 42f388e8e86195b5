"""Jobs for training, saving, promoting and scoring with the occupancy model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, isnull, lit

from roomtide.functions.occupancy import is_trainable
from roomtide.jobs.ingest import build_labelled
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.models.store import ModelStore
from roomtide.operators.evaluation import compute_auc, compute_overall_auc
from roomtide.operators.labels import (
    attach_labels,
    greatest_labels,
    extract_motion_labels,
)
from roomtide.operators.messages import is_complete, parse_messages
from roomtide.operators.readings import pivot_readings
from roomtide.operators.splits import (
    split_chronologically,
    random_split,
    build_time_rank_filters,
    side,
)
from roomtide.schema import FEATURES, MESSAGE_KEY, ROOM_TIME_KEY
from roomtide.session import run_concurrently
from roomtide.sources.csv_export import write_csv
from roomtide.sources.sensor_files import SensorFolder
from roomtide.sources.storage import save_table, observe_counts, write_report


def train_from_files(
    spark: SparkSession,
    files: SensorFolder,
    model_dir: str,
    out_dir: str,
    boosting: Boosting = Boosting(),
    single_file: bool = False,
) -> DataFrame:
    """Run the batch pipeline and return every usable row with its split, score and the test AUC.

    In addition to the ``build_labelled`` tables, writes ``unusable`` (rejected rows), ``usable``
    (trainable rows, randomly split), ``held_out`` (the test set as CSV), ``scored`` and
    ``training.json``. Scoring uses the reloaded model, so the results match streaming inference.
    """
    labelled_df = build_labelled(spark, files, out_dir)
    usable_df = save_table(
        random_split(labelled_df.filter(is_trainable())), f"{out_dir}/usable"
    )
    unusable_df = save_table(labelled_df.filter(~is_trainable()), f"{out_dir}/unusable")
    actions = [
        unusable_df.count,
        partial(write_csv, side(usable_df, "test"), f"{out_dir}/held_out", single_file),
        partial(OccupancyModel.fit, side(usable_df, "train"), boosting),
    ]
    unusable_count, _, model = run_concurrently(spark, actions)
    model.save(model_dir)

    scored_df = save_table(
        OccupancyModel.load(model_dir).predict(usable_df), f"{out_dir}/scored"
    )
    test_auc = compute_overall_auc(side(scored_df, "test"))
    metrics = {"unusable_rows": unusable_count, "test_auc": test_auc}
    write_report(spark, f"{out_dir}/training.json", metrics)
    return scored_df.withColumn("test_auc", lit(test_auc).cast("double"))


def evaluate_on_latest(
    usable_df: DataFrame, out_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit on the earliest 80% of rows, then write the scored holdout to ``scored`` and return it.

    ``holdout.json`` records the test AUC. ``unseen_rooms`` lists rooms found only in the test set.
    """
    train_df, test_df = split_chronologically(usable_df)
    scored_df = save_table(
        OccupancyModel.fit(train_df, boosting).predict(test_df), f"{out_dir}/scored"
    )
    unseen_df, observation = observe_counts(
        scored_df.filter(col("probability").isNull()).groupBy("room").count()
    )
    save_table(unseen_df, f"{out_dir}/unseen_rooms")
    metrics = {
        "test_auc": compute_overall_auc(scored_df),
        "unseen_rooms": observation.get["rows"],
    }
    write_report(usable_df.sparkSession, f"{out_dir}/holdout.json", metrics)
    return scored_df


def train_with_label_index(
    df: DataFrame,
    model_dir: str,
    out_dir: str,
    boosting: Boosting = Boosting(index_label=True),
) -> DataFrame:
    """Fit and save a model with label indexing, then score all rows with the label withheld.

    ``df`` may contain null labels. Their count is reported in ``training.json``.
    """
    OccupancyModel.fit(df, boosting).save(model_dir)
    model = OccupancyModel.load(model_dir)
    predictions_df = model.predict(df.withColumnRenamed("label", "truth"))
    label_position = array_position(lit(model.labels).cast("array<int>"), col("truth"))
    scored_df = predictions_df.select(
        *df.drop("label").columns,
        col("truth").alias("label"),
        (label_position - 1).cast("int").alias("label_index"),
        "probability",
        col("prediction").cast("int").alias("predicted_label"),
    )
    observed_df, observation = observe_counts(scored_df, unlabelled=isnull("label"))
    scored_df = save_table(observed_df, f"{out_dir}/scored")
    write_report(df.sparkSession, f"{out_dir}/training.json", observation.get)
    return scored_df


def save_and_verify_model(
    model: OccupancyModel, model_dir: str, df: DataFrame
) -> OccupancyModel:
    """Save ``model`` and return the reloaded copy, raising if the round trip changes any score."""
    model.save(model_dir)
    reloaded_model = OccupancyModel.load(model_dir)
    comparison_df = reloaded_model.score(model.score(df, "before"), "after")
    mismatch_count = comparison_df.filter(
        ~col("before").eqNullSafe(col("after"))
    ).count()
    if mismatch_count:
        raise RuntimeError(
            f"the model saved in {model_dir} scores {mismatch_count} rows differently"
        )
    return reloaded_model


def backfill_predictions(
    readings: DataFrame, model: OccupancyModel, table_path: str
) -> DataFrame:
    """Score every room and timestamp that has all four features. Motion readings are optional."""
    features_df = pivot_readings(readings).dropna(subset=list(FEATURES))
    return save_table(
        model.predict(features_df.select(*ROOM_TIME_KEY, *FEATURES, "pir_value")),
        table_path,
    )


def score_against_motion(
    messages: DataFrame, readings: DataFrame, model: OccupancyModel, table_path: str
) -> DataFrame:
    """Write each complete message's ``probability`` joined with the motion feed's ``label``."""
    complete_df = parse_messages(messages).filter(is_complete())
    scored_df = model.score(complete_df).select(
        *MESSAGE_KEY, *ROOM_TIME_KEY, "probability"
    )
    return save_table(
        attach_labels(scored_df, greatest_labels(extract_motion_labels(readings))),
        table_path,
    )


def promote_if_better(
    store: ModelStore, challenger: OccupancyModel, latest_df: DataFrame, out_dir: str
) -> DataFrame:
    """Promote ``challenger`` only if its AUC on ``latest_df`` exceeds the current champion's.

    The comparison uses only rows from rooms known to the champion. Returns those rows with
    probabilities from both models and from the model served afterwards. The decision is recorded
    in ``promotion.json``.
    """
    champion = store.load()
    comparison_df = champion.score(latest_df, "old_probability").filter("known_room")
    comparison_df = save_table(
        challenger.score(comparison_df, "new_probability"), f"{out_dir}/comparison"
    )
    scores_df = comparison_df.unpivot(
        "label", ["old_probability", "new_probability"], "model", "probability"
    )
    auc_by_model = {
        row["model"]: row["auc"] for row in compute_auc(scores_df, ["model"]).collect()
    }
    old_auc = auc_by_model.get("old_probability")
    new_auc = auc_by_model.get("new_probability")

    promoted = None not in (old_auc, new_auc) and new_auc > old_auc
    if promoted:
        champion = store.load(store.promote(challenger))
    decision = {"old_auc": old_auc, "new_auc": new_auc, "promoted": promoted}
    decision["served"] = store.served_version()
    write_report(store.spark, f"{out_dir}/promotion.json", decision)
    return champion.score(comparison_df, "served_probability").select(
        *ROOM_TIME_KEY,
        "label",
        "old_probability",
        "new_probability",
        lit(promoted).alias("promoted"),
        "served_probability",
    )


def fit_expanding_window_models(
    usable_df: DataFrame, fractions: Sequence[float], boosting: Boosting = Boosting()
) -> tuple[list[OccupancyModel], DataFrame]:
    """Fit a model on each fraction of the earliest rows; return the models and the holdout rows."""
    window_filters = build_time_rank_filters(usable_df, fractions)
    fit_actions = [
        partial(OccupancyModel.fit, usable_df.filter(condition), boosting)
        for condition in window_filters
    ]
    return run_concurrently(usable_df.sparkSession, fit_actions), usable_df.filter(
        ~window_filters[-1]
    )
