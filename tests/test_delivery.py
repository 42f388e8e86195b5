"""Tests that CSV export, topic replay and prediction routing neither lose nor duplicate rows."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from roomtide.jobs.chain import PipelineRunner
from roomtide.jobs.replay import ReconciliationError, reconcile_topics
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.models.store import ModelStore
from roomtide.operators.messages import MESSAGE_FIELDS, encode_messages
from roomtide.plans import delivery
from roomtide.plans.inputs import unpack_delivery, load_training_snapshots
from roomtide.schema import (
    ACTIVITY_TOPIC,
    FEATURES,
    INPUT_TOPIC,
    NO_ACTIVITY_TOPIC,
    OUTPUT_TOPICS,
    WIDE_SCHEMA,
)
from roomtide.sources import topics as topics_module
from roomtide.sources.csv_export import read_csv, write_csv
from roomtide.sources.storage import read_record
from roomtide.sources.tables import stream_table
from roomtide.sources.topics import FolderTopics
from roomtide.streaming import scoring
from roomtide.streaming.runner import Progress
from tests.support import (
    append_rows,
    at,
    to_multiset,
    run_duckdb_query,
    remove_last_commit,
    create_dataframe,
    compute_rank_auc,
    collect_rows,
    sql_twin,
    to_pandas,
)


def read_topic_messages(spark, base_dir):
    messages_df = FolderTopics(f"{base_dir}/topics").read(spark, *OUTPUT_TOPICS)
    return to_multiset(messages_df.select("topic", col("value").cast("string")))


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_rows(spark, office_rows, tmp_path, single_file):
    rooms = [None, "", " ", '"', '""', "a\r\nb", "c\r", "#1", "null", "\\"]
    rows = [
        (5e-324, 0.1 + 0.2, 1e308, None, -0.0, at(0.000001), room) for room in rooms
    ]
    rows += office_rows["room_snapshots"]
    for _ in range(2):
        write_csv(
            create_dataframe(spark, rows, WIDE_SCHEMA).repartition(3),
            str(tmp_path),
            single_file,
        )
    assert len(list(tmp_path.glob("*.csv"))) == (1 if single_file else 3)
    assert to_multiset(read_csv(spark, str(tmp_path), WIDE_SCHEMA)) == to_multiset(rows)


def test_replayed_messages_match_source_rows(spark, office, office_rows, tmp_path):
    rows = office_rows["room_snapshots"]
    encodable_rows = [row[1:] for row in rows if not re.search('[,"\n]', row[-1])]
    messages_df = delivery.replay_csv_to_topic(spark, office, str(tmp_path))
    assert to_multiset(messages_df.select(*MESSAGE_FIELDS)) == to_multiset(
        encodable_rows
    )
    assert all(
        value.count(",") == 5 for (value,) in collect_rows(messages_df.select("value"))
    )
    assert spark.read.parquet(f"{tmp_path}/unsent").count() == 3
    report = read_record(spark, f"{tmp_path}/replay.json")
    assert report == {"rows": len(rows), "sent": len(encodable_rows), "unsent": 3}


def test_encoding_preserves_null_positions_with_custom_separator(spark):
    df = create_dataframe(
        spark, [(1.0, None, 21.5, 3.0, None, at(0), "a,b")], WIDE_SCHEMA
    )
    encoded_df = encode_messages(df, ["pir_value", "no_such_column"], "|")
    assert encoded_df.first().value == "|21.5|3.0||2024-03-01T00:00:00Z|a,b"
    with pytest.raises(ValueError, match="cannot separate"):
        encode_messages(df, separator=".")


@pytest.mark.parametrize("texts", [[], ["1.0", "1.0"], ["0.0"]])
def test_reconciliation_fails_on_missing_duplicate_or_altered_message(
    spark, tmp_path, texts
):
    topics = FolderTopics(f"{tmp_path}/topics")
    schema = "topic STRING, value STRING"
    topics.publish(
        create_dataframe(spark, [(ACTIVITY_TOPIC, text) for text in texts], schema),
        "only",
    )
    with pytest.raises(ReconciliationError):
        reconcile_topics(
            create_dataframe(spark, [(ACTIVITY_TOPIC, "1.0")], schema),
            topics,
            f"{tmp_path}/a",
        )


def test_every_message_is_routed_or_quarantined(spark, office, tmp_path):
    ledger_df = delivery.stream_score_and_route(spark, office, str(tmp_path))
    result = to_pandas(ledger_df).set_index("msg_offset").sort_index()
    parsed, labelled = (
        run_duckdb_query(office, sql_twin(name))
        .to_pandas()
        .set_index("msg_offset")
        .sort_index()
        for name in ("stream_parse_messages", "stream_label_messages")
    )
    is_known_room = parsed.room.isin(
        to_pandas(load_training_snapshots(spark, office)).room
    )
    has_finite_features = np.isfinite(parsed[list(FEATURES)]).all(axis=1)
    outcomes = np.select(
        [~is_known_room, has_finite_features], ["unknown_room", "scored"], "skipped"
    )
    assert list(result.outcome) == list(outcomes) and len(set(outcomes)) == 3

    scored = result[outcomes == "scored"]
    rejected = result[outcomes != "scored"]
    routes = {True: (ACTIVITY_TOPIC, "1.0"), False: (NO_ACTIVITY_TOPIC, "0.0")}
    expected = [routes[probability > 0.5] for probability in scored.probability]
    assert list(zip(scored.topic, scored.value)) == expected
    assert read_topic_messages(spark, tmp_path) == to_multiset(expected)
    assert rejected[["probability", "topic", "value"]].isna().all(axis=None)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(rejected)
    labelled_scores = scored.join(labelled.label).dropna()
    assert compute_rank_auc(labelled_scores.label, labelled_scores.probability) > 0.9


def test_unknown_room_fails_stream_when_configured(
    spark, office, small_model, tmp_path
):
    topics = FolderTopics(f"{tmp_path}/topics")
    router = scoring.Router(spark, topics, str(tmp_path), stop_at_unknown_room=True)
    messages_df = stream_table(spark, office, "office_messages")
    query = scoring.start_scoring(
        messages_df, small_model, router, Progress(f"{tmp_path}/state")
    )
    with pytest.raises(StreamingQueryException, match="unknown to the model"):
        query.awaitTermination()
    assert not read_topic_messages(spark, tmp_path)


def test_batch_retried_after_promotion_keeps_original_model(
    spark, office, small_model, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/models")
    router = scoring.Router(spark, FolderTopics(f"{tmp_path}/topics"), str(tmp_path))

    def promote_and_score(model, offset):
        store.promote(model)
        message = (0, offset, at(0), b"900,21,300,50,2024-03-01 00:00:00,313")
        data_dir = append_rows(tmp_path / "data", "office_messages", [message])
        messages_df = stream_table(spark, data_dir, "office_messages")
        runner = Progress(f"{tmp_path}/state")
        scoring.start_scoring_with_swaps(
            messages_df, store, router, runner
        ).awaitTermination()

    inverted_labels_df = load_training_snapshots(spark, office).withColumn(
        "label", 1 - col("label")
    )
    promote_and_score(small_model, offset=1)
    remove_last_commit(tmp_path / "state")
    promote_and_score(
        OccupancyModel.fit(inverted_labels_df, Boosting(rounds=1, max_depth=1)),
        offset=2,
    )
    ledger_df = router.ledger.read().select("msg_offset", "model_version")
    assert to_multiset(ledger_df) == to_multiset([(1, "v000001"), (2, "v000002")])
    assert read_topic_messages(spark, tmp_path) == to_multiset(
        zip(OUTPUT_TOPICS, ["1.0", "0.0"])
    )


def test_running_stream_swaps_models_between_messages(spark, office, office_rows):
    ledger_df = delivery.stream_model_swap(spark, office)
    offsets, versions = zip(
        *sorted(collect_rows(ledger_df.select("msg_offset", "model_version")))
    )
    assert list(offsets) == [offset for _, offset, *_ in office_rows["office_messages"]]
    assert list(versions) == sorted(versions) and len(set(versions)) == 2


def test_service_processes_all_input_batches_in_one_run(
    spark, office, office_rows, tmp_path
):
    counts = to_pandas(
        delivery.stream_serve_until_stopped(spark, office, str(tmp_path))
    )
    expected_counts = to_multiset(
        (partition, time.date())
        for partition, _, time, _ in office_rows["office_messages"]
    )
    assert (
        dict(zip(zip(counts.msg_partition, counts.arrival_day), counts.received))
        == expected_counts
    )
    assert (
        counts.scored + counts.skipped + counts.unknown_room == counts.received
    ).all()
    assert (counts.activity + counts.no_activity == counts.scored).all() and (
        counts.activity == counts.batch_activity
    ).all()
    assert read_topic_messages(spark, tmp_path).total() == counts.scored.sum()
    run_ids = [
        report.stem.rpartition("-")[0] for report in tmp_path.glob("reports/*.json")
    ]
    assert len(run_ids) == delivery.INPUT_BATCHES and len(set(run_ids)) == 1
    assert not spark.streams.active


def test_restart_reuses_saved_model(spark, small_model, tmp_path):
    """The input has no snapshots table, so retraining would fail."""
    ModelStore(spark, f"{tmp_path}/models").promote(small_model)
    data_dir = append_rows(
        tmp_path, "office_messages", [(0, 1, at(0), b"900,21,300,50,,313")]
    )
    assert (
        delivery.stream_score_and_route(spark, data_dir, str(tmp_path)).first().value
        == "1.0"
    )


def test_subscriber_receives_retried_or_interrupted_batch_exactly_once(
    spark, tmp_path, monkeypatch
):
    topics = FolderTopics(f"{tmp_path}/topics")
    runner = Progress(f"{tmp_path}/state")
    batch_df = create_dataframe(
        spark, [("a", "1"), ("a", "2"), ("b", "3")], "topic STRING, value STRING"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(topics_module, "move", lambda *_: 1 / 0)
        topics.publish(batch_df, "key")
    for _ in range(2):
        topics.publish(batch_df, "key")
        runner.append_to(
            topics.subscribe(spark, "a"), f"{tmp_path}/got"
        ).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/got").count() == 2
    assert topics.read(spark, "a", "b").count() == 3


def test_pipeline_is_idempotent_and_detects_duplicate_or_missing_replay(
    spark, office, tmp_path
):
    topics = FolderTopics(f"{tmp_path}/topics")
    input_dir = unpack_delivery(spark, office)
    pipeline = PipelineRunner(
        spark, input_dir, topics, str(tmp_path), Boosting(rounds=1, max_depth=2)
    )
    initial_counts = pipeline.run().first()
    assert (
        pipeline.run().first() == initial_counts
        and initial_counts.published == initial_counts.exported > 0
    )
    topics.publish(topics.read(spark, INPUT_TOPIC).select("topic", "value"), "again")
    for faulty_pipeline in (
        pipeline,
        replace(pipeline, topics=FolderTopics(f"{tmp_path}/empty")),
    ):
        with pytest.raises(ReconciliationError, match="replay"):
            faulty_pipeline.account()


def test_end_to_end_row_counts_reconcile(spark, office):
    counts = delivery.files_to_topics_end_to_end(spark, office).first()
    assert (
        counts.readings
        == run_duckdb_query(office, sql_twin("ingest_sensor_files")).num_rows
    )
    assert (
        counts.aligned
        == run_duckdb_query(office, sql_twin("build_labelled_table")).num_rows
    )
    assert counts.aligned > counts.usable == counts.trained + counts.exported
    assert (
        counts.exported
        == counts.published
        == counts.activity + counts.no_activity + counts.quarantined
    )
    assert counts.activity == counts.batch_activity > 0
