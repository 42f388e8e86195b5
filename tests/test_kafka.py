"""Test the options and rows passed to the Kafka connector, using a fake data source."""

import json
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import datasource
from pyspark.sql.streaming import StreamingQuery

from roomtide import cli
from roomtide.sources.topics import FolderTopics, KafkaTopics, open_topics
from roomtide.streaming.runner import Progress, running
from tests.support import at, create_dataframe, collect_rows


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake connector: reads echo options as one message; writes save rows and options."""

    class OptionsEchoMixin:
        def __init__(self, options):
            self.options = dict(options)

        def message(self):
            arrival_time = datetime(2024, 3, 1, tzinfo=UTC)
            return json.dumps(self.options).encode(), "echo", 2, 2**40, arrival_time

    class Reader(OptionsEchoMixin, datasource.DataSourceReader):
        def read(self, partition):
            yield self.message()

    class StreamReader(OptionsEchoMixin, datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"sent": False}

        def read(self, start):
            return iter([] if start["sent"] else [self.message()]), {"sent": True}

    class Writer(OptionsEchoMixin, datasource.DataSourceWriter):
        def write(self, rows):
            for topic, value, (header,) in rows:
                record = [
                    value,
                    header["value"].decode(),
                    self.options["kafka.bootstrap.servers"],
                ]
                Path(self.options["folder"], topic).write_text(json.dumps(record))
            return datasource.WriterCommitMessage()

    class FakeKafkaDataSource(datasource.DataSource):
        def schema(self):
            return "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


def test_open_topics_selects_transport_by_uri_scheme():
    assert open_topics("kafka://a:9092,b:9092") == KafkaTopics("a:9092,b:9092")
    assert open_topics("/data/topics", starting_offsets="earliest") == FolderTopics(
        "/data/topics"
    )


def test_publish_routes_rows_by_topic_column(spark, connector, tmp_path):
    topics = KafkaTopics(
        "broker:9092", options={"folder": str(tmp_path)}, connector=connector
    )
    topics.publish(
        create_dataframe(
            spark, [("a", "1.0"), ("b", "0.0")], "topic STRING, value STRING"
        ),
        "k7",
    )
    published = {file.name: json.loads(file.read_text()) for file in tmp_path.iterdir()}
    assert published == {
        "a": ["1.0", "k7", "broker:9092"],
        "b": ["0.0", "k7", "broker:9092"],
    }


def test_batch_read_starts_at_earliest_offset(spark, connector):
    messages = KafkaTopics("broker:9092", connector=connector).read(spark, "a", "b")
    assert collect_rows(messages.drop("value")) == [(2, 2**40, at(0), "echo")]
    options = json.loads(messages.first().value)
    assert (options["subscribe"], options["startingoffsets"]) == ("a,b", "earliest")


def test_subscribe_starts_at_latest_offset_and_limits_batch_size(
    spark, connector, tmp_path
):
    topics = KafkaTopics("broker:9092", messages_per_batch=500, connector=connector)
    runner = Progress(f"{tmp_path}/state", "100 milliseconds")
    with running(
        runner.append_to(topics.subscribe(spark, "a"), f"{tmp_path}/got")
    ) as query:
        query.processAllAvailable()
    assert json.loads(spark.read.parquet(f"{tmp_path}/got").first().value) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "500",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_scoring_runs_until_stopped(
    spark, connector, small_model, tmp_path, monkeypatch
):
    await_termination = StreamingQuery.awaitTermination
    timed_out = []

    def stop_after_idle_timeout(query: StreamingQuery) -> None:
        with running(query):
            query.processAllAvailable()
            timed_out.append(not await_termination(query, 2))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", stop_after_idle_timeout)
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    monkeypatch.setattr(cli, "open_topics", partial(open_topics, connector=connector))
    model_dir, output_dir, checkpoint_dir = (
        f"{tmp_path}/{name}" for name in ("model", "out", "state")
    )
    small_model.save(model_dir)
    cli.main(["score", "kafka://broker:9092", model_dir, output_dir, checkpoint_dir])
    assert timed_out == [True]
    assert spark.read.parquet(f"{output_dir}/ledger").count() == 1
