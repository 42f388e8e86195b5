"""Jobs for CSV export, topic replay, streaming scoring and prediction routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    pmod,
    xxhash64,
)

from roomtide.functions.clock import utc_date
from roomtide.functions.occupancy import is_active
from roomtide.functions.text import decode_utf8
from roomtide.jobs.chain import PipelineRunner
from roomtide.jobs.replay import reconcile_topics, replay_csv
from roomtide.jobs.train import fit_expanding_window_models
from roomtide.models.occupancy import OccupancyModel
from roomtide.models.store import ModelStore
from roomtide.operators.labels import label_rows
from roomtide.operators.messages import (
    MESSAGE_FIELDS,
    parse_messages,
    route_predictions,
)
from roomtide.operators.splits import split_chronologically
from roomtide.plans.inputs import (
    OLD_MODEL_TRAIN_FRACTION,
    load_replay_messages,
    unpack_delivery,
    load_training_snapshots,
)
from roomtide.schema import (
    ACTIVITY_TOPIC,
    INPUT_TOPIC,
    LABELLED_SCHEMA,
    MESSAGE_KEY,
    NO_ACTIVITY_TOPIC,
    OUTPUT_TOPICS,
    WIDE_SCHEMA,
)
from roomtide.sources.csv_export import read_csv, write_csv
from roomtide.sources.storage import new_temp_path
from roomtide.sources.tables import read_table, stream_table
from roomtide.sources.topics import FolderTopics
from roomtide.streaming import scoring
from roomtide.streaming.runner import Progress, running

POLL_INTERVAL = "200 milliseconds"
INPUT_BATCHES = 3


def export_labelled_csv(
    spark: SparkSession, data_dir: str, out_dir: str = "", single_file: bool = False
) -> DataFrame:
    """Export the labelled snapshots as CSV with a header and read them back losslessly."""
    export_path = f"{out_dir or new_temp_path(spark, 'export')}/labelled"
    write_csv(
        label_rows(read_table(spark, data_dir, "room_snapshots")),
        export_path,
        single_file,
    )
    return read_csv(spark, export_path, LABELLED_SCHEMA)


def replay_csv_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Export snapshots to CSV, replay them to the input topic and read the messages back.

    The motion column, ``pir_value``, is excluded from the replay.
    """
    out_dir = out_dir or new_temp_path(spark, "replay")
    topics = FolderTopics(f"{out_dir}/topics")
    write_csv(read_table(spark, data_dir, "room_snapshots"), f"{out_dir}/export")
    replay_csv(
        spark, f"{out_dir}/export", WIDE_SCHEMA, topics, out_dir, excluded=["pir_value"]
    )
    messages_df = parse_messages(topics.read(spark, INPUT_TOPIC), trim=False)
    return messages_df.select("topic", col("raw_text").alias("value"), *MESSAGE_FIELDS)


def stream_score_and_route(
    spark: SparkSession,
    data_dir: str,
    out_dir: str = "",
    stop_at_unknown_room: bool = False,
) -> DataFrame:
    """Score live messages with a saved model and route each to a topic based on its prediction."""
    out_dir = out_dir or new_temp_path(spark, "scoring")
    model = _load_or_train_model(spark, data_dir, out_dir)
    topics = FolderTopics(f"{out_dir}/topics")
    router = scoring.Router(
        spark, topics, out_dir, stop_at_unknown_room=stop_at_unknown_room
    )
    input_stream = stream_table(spark, data_dir, "office_messages")
    runner = Progress(f"{out_dir}/checkpoint")
    scoring.start_scoring(input_stream, model, router, runner).awaitTermination()
    return router.ledger.read().drop("msg_time", "model_version", "raw_text")


def stream_serve_until_stopped(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Start a long-running scoring query, publish messages in batches and count the outcomes."""
    out_dir = out_dir or new_temp_path(spark, "service")
    model = _load_or_train_model(spark, data_dir, out_dir)
    topics = FolderTopics(f"{out_dir}/topics")
    router = scoring.Router(spark, topics, out_dir)
    runner = Progress(f"{out_dir}/checkpoint", POLL_INTERVAL)
    messages_df = load_replay_messages(spark, data_dir)
    input_stream = topics.subscribe(spark, INPUT_TOPIC)
    batch_col = pmod(xxhash64(*MESSAGE_KEY), lit(INPUT_BATCHES))
    with running(scoring.start_scoring(input_stream, model, router, runner)) as query:
        query.processAllAvailable()
        for batch_index in range(INPUT_BATCHES):
            topics.publish(
                messages_df.filter(batch_col == batch_index), f"wave-{batch_index}"
            )
            query.processAllAvailable()

    group_cols = ("msg_partition", utc_date("msg_time").alias("arrival_day"))
    count_exprs = [
        count("*").alias("received"),
        *[
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in scoring.OUTCOMES
        ],
        count_if(col("topic") == ACTIVITY_TOPIC).alias("activity"),
        count_if(col("topic") == NO_ACTIVITY_TOPIC).alias("no_activity"),
    ]
    stream_counts = router.ledger.read().groupBy(*group_cols).agg(*count_exprs)
    batch_counts = scoring.score_messages(messages_df, model).groupBy(*group_cols)
    batch_counts = batch_counts.agg(count_if(is_active()).alias("batch_activity"))
    return stream_counts.join(batch_counts, ["msg_partition", "arrival_day"], "full")


def stream_model_swap(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Hot-swap to a newer model mid-stream, recording which version scored each message."""
    out_dir = out_dir or new_temp_path(spark, "model-swap")
    models, _ = fit_expanding_window_models(
        load_training_snapshots(spark, data_dir), [OLD_MODEL_TRAIN_FRACTION, 1.0]
    )
    message_batches = split_chronologically(
        load_replay_messages(spark, data_dir), 0.5, "msg_time"
    )
    store = ModelStore(spark, f"{out_dir}/models")
    topics = FolderTopics(f"{out_dir}/topics")
    router = scoring.Router(spark, topics, out_dir)
    runner = Progress(f"{out_dir}/checkpoint", POLL_INTERVAL)
    store.promote(models[0])
    input_stream = topics.subscribe(spark, INPUT_TOPIC)
    with running(
        scoring.start_scoring_with_swaps(input_stream, store, router, runner)
    ) as query:
        topics.publish(message_batches[0], "earlier")
        query.processAllAvailable()
        store.promote(models[1])
        topics.publish(message_batches[1], "later")
        query.processAllAvailable()
    return router.ledger.read().drop("msg_time", "raw_text")


def stream_route_predictions(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Stream the score log into both output topics as JSON, and read the messages back."""
    out_dir = out_dir or new_temp_path(spark, "routing")
    topics = FolderTopics(f"{out_dir}/topics")
    runner = Progress(f"{out_dir}/checkpoint")
    score_stream = stream_table(spark, data_dir, "score_log")
    scoring.start_routing(
        score_stream, topics, f"{out_dir}/reports", runner
    ).awaitTermination()
    payload = from_json(decode_utf8("value"), scoring.JSON_PAYLOAD_SCHEMA)
    return topics.read(spark, *OUTPUT_TOPICS).select("topic", inline(array(payload)))


def audit_routed_topics(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Route the score log, then reconcile both output topics against the published records."""
    out_dir = out_dir or new_temp_path(spark, "topic-audit")
    topics = FolderTopics(f"{out_dir}/topics")
    routed_df = route_predictions(read_table(spark, data_dir, "score_log"))
    topics.publish(routed_df.filter(col("topic").isNotNull()), "score_log")
    return reconcile_topics(routed_df, topics, f"{out_dir}/audit")


def files_to_topics_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Run file ingestion, training, replay and prediction routing, and return the row counts."""
    out_dir = out_dir or new_temp_path(spark, "end-to-end")
    topics = FolderTopics(f"{out_dir}/topics")
    return PipelineRunner(
        spark, unpack_delivery(spark, data_dir), topics, out_dir
    ).run()


def _load_or_train_model(
    spark: SparkSession, data_dir: str, out_dir: str
) -> OccupancyModel:
    """Load the saved model so that restarts reuse it, or train and promote one if none exists."""
    store = ModelStore(spark, f"{out_dir}/models")
    try:
        version = store.served_version()
    except FileNotFoundError:
        version = store.promote(
            OccupancyModel.fit(load_training_snapshots(spark, data_dir))
        )
    return store.load(version)
