"""The command line. A path is anything that Spark can read, such as ``hdfs://`` or ``s3a://``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.text import decode_utf8
from roomtide.jobs import archive
from roomtide.jobs.chain import STAGES, PipelineRunner
from roomtide.jobs.ingest import build_labelled, ingest_files, profile_files
from roomtide.jobs.replay import replay_csv
from roomtide.jobs.retention import TieredArchive
from roomtide.jobs.train import train_from_files
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.models.store import ModelStore
from roomtide.plans import discover_jobs
from roomtide.schema import INPUT_TOPIC, LABELLED_SCHEMA, OUTPUT_TOPICS, WIDE_SCHEMA
from roomtide.session import get_session
from roomtide.sources.csv_export import write_csv
from roomtide.sources.sensor_files import SensorFolder
from roomtide.sources.storage import get_qualified_uri, save_table
from roomtide.sources.topics import Topics, open_topics
from roomtide.streaming import scoring
from roomtide.streaming.ingest import start_file_ingest
from roomtide.streaming.runner import Progress, running

CSV_LAYOUTS = {"labelled": LABELLED_SCHEMA, "wide": WIDE_SCHEMA}

SERVING_INTERVAL = "1 second"
# A running file stream looks this often for sensor files that Spark hides from it.
HIDDEN_CHECK_SECONDS = 600

_FILES = "folder with files <room>/<sensor>.csv, at any depth"
_TOPICS = "kafka://host:port, or a folder that stands for a broker"
_CHECKPOINT = "folder in which the stream keeps its progress"


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load sensor files into one long table."""
    ingest_files(spark, _get_sensor_folder(args), args.output, args.show)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append sensor files to a long table as they land, each file once."""
    progress = Progress(args.checkpoint, args.every)
    with running(
        start_file_ingest(spark, _get_sensor_folder(args), args.output, progress)
    ) as stream:
        while not stream.awaitTermination(HIDDEN_CHECK_SECONDS):
            _get_sensor_folder(args).refuse_hidden_files(spark)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a long table by sensor and day, without exact copies."""
    archive.compact(_resolve_input_table(spark, args), args.output, args.days).show()


def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace old raw readings by hourly summaries, and list the folders no longer needed."""
    tiers = TieredArchive(spark, args.raw, args.summary)
    if args.start_from:
        tiers.store(spark.read.parquet(args.start_from))
    tiers.expire(args.cutoff if args.cutoff.tzinfo else args.cutoff.replace(tzinfo=UTC))
    print(*tiers.raw.retired_folders(), *tiers.summary.retired_folders(), sep="\n")


def profile(spark: SparkSession, args: Namespace) -> None:
    """Describe the aligned rows of sensor files: missing values, statistics and classes."""
    figures = profile_files(spark, _get_sensor_folder(args), args.output)
    figures.orderBy("scope", "label").show(truncate=False)


def label(spark: SparkSession, args: Namespace) -> None:
    """Turn sensor files into the labelled training table."""
    build_labelled(spark, _get_sensor_folder(args), args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Hand a Parquet table over as CSV with a header."""
    write_csv(_resolve_input_table(spark, args), args.output, args.single_file)


def train(spark: SparkSession, args: Namespace) -> None:
    """Go from sensor files to a saved, evaluated model and a held-out CSV."""
    files = _get_sensor_folder(args)
    boosting = Boosting(args.trees, args.depth)
    train_from_files(spark, files, args.model, args.output, boosting, args.single_file)


def promote(spark: SparkSession, args: Namespace) -> None:
    """Make a saved model the one that a model store serves."""
    print(ModelStore(spark, args.store).promote(OccupancyModel.load(args.model)))


def replay(spark: SparkSession, args: Namespace) -> None:
    """Send the rows of an exported CSV to a topic as delimited messages."""
    spelling = {"excluded": args.exclude, "separator": args.separator}
    schema = CSV_LAYOUTS[args.layout]
    replay_csv(
        spark,
        args.input,
        schema,
        _open_topics_from_args(args),
        args.output,
        args.topic,
        **spelling,
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the messages of the input topic and route each by its prediction, until stopped."""
    topics = _open_topics_from_args(
        args, starting_offsets=args.start_at, messages_per_batch=args.batch_size
    )
    payload = scoring.JSON_PAYLOAD if args.json else ()
    router = scoring.Router(
        spark, topics, args.output, payload, args.stop_at_unknown_room
    )
    messages = topics.subscribe(spark, args.topic)
    progress = Progress(args.checkpoint, None if args.once else args.every)
    if args.follow_store:
        store = ModelStore(spark, args.model)
        query = scoring.start_scoring_with_swaps(messages, store, router, progress)
    else:
        query = scoring.start_scoring(
            messages, OccupancyModel.load(args.model), router, progress
        )
    query.awaitTermination()


def peek(spark: SparkSession, args: Namespace) -> None:
    """Count the messages of some topics and show the first few."""
    messages = _open_topics_from_args(args).read(spark, *args.names)
    messages.groupBy("topic").count().show()
    messages.withColumn("value", decode_utf8("value")).show(truncate=False)


def chain(spark: SparkSession, args: Namespace) -> None:
    """Train, replay the held-out rows, score them as a stream, and account for every row."""
    files = _get_sensor_folder(args)
    boosting = Boosting(args.trees, args.depth)
    topics = _open_topics_from_args(args, starting_offsets="earliest")
    account = PipelineRunner(spark, files, topics, args.output, boosting).run(
        args.stage
    )
    if account is not None:
        account.show()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named job on a folder with the standard tables."""
    job = discover_jobs()[args.job]
    if args.output and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} keeps no tables of its own; use --result to save its rows"
        )
    result = (
        job(spark, args.data, args.output) if args.output else job(spark, args.data)
    )
    (save_table(result, args.result) if args.result else result).show(truncate=False)


def _resolve_input_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Spark empties the output before it reads, so the input must not lie within it."""
    source, target = (
        f"{get_qualified_uri(spark, path)}/" for path in (args.input, args.output)
    )
    if source.startswith(target):
        raise SystemExit("the output would replace the table that is being read")
    return spark.read.parquet(args.input)


def _get_sensor_folder(args: Namespace) -> SensorFolder:
    return SensorFolder(args.input, args.skip_hidden)


def _open_topics_from_args(args: Namespace, **broker_settings) -> Topics:
    options = dict(option.split("=", 1) for option in args.kafka_option)
    return open_topics(args.topics, options=options, **broker_settings)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roomtide", description="Room occupancy analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, *shared: ArgumentParser, **paths: str
    ) -> ArgumentParser:
        about = {"help": action.__doc__, "description": action.__doc__}
        arguments = commands.add_parser(action.__name__, parents=shared, **about)
        arguments.set_defaults(action=action)
        for name, meaning in paths.items():
            arguments.add_argument(name, help=meaning)
        return arguments

    files, trees, broker = (ArgumentParser(add_help=False) for _ in range(3))
    files.add_argument(
        "--skip-hidden",
        action="store_true",
        help="leave out names that start with _ or a dot",
    )
    trees.add_argument(
        "--trees", type=int, default=Boosting.rounds, help="number of trees"
    )
    trees.add_argument(
        "--depth", type=int, default=Boosting.max_depth, help="depth of a tree"
    )
    broker.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the connector",
    )

    option = command(ingest, files, input=_FILES, output="the long table").add_argument
    option("--show", action="store_true", help="print the schema and ten rows")

    paths = {"input": _FILES, "output": "the long table", "checkpoint": _CHECKPOINT}
    option = command(watch, files, **paths).add_argument
    option("--every", help='run until stopped, with a batch every, say, "10 seconds"')

    option = command(
        compact, input="a long table", output="the compacted table"
    ).add_argument
    option(
        "--days", nargs="+", type=date.fromisoformat, help="rewrite only these UTC days"
    )

    option = command(
        expire, raw="the raw tier", summary="the summary tier"
    ).add_argument
    option(
        "cutoff",
        type=datetime.fromisoformat,
        help="earlier readings expire; UTC by default",
    )
    option("--start-from", help="first start both tiers anew from this long table")

    command(profile, files, input=_FILES, output="folder for the tables")

    command(label, files, input=_FILES, output="folder for the tables and the report")

    option = command(
        export, input="a Parquet table", output="folder for the CSV"
    ).add_argument
    option(
        "--single-file",
        action="store_true",
        help="write one file; for small tables only",
    )

    paths = {
        "input": _FILES,
        "model": "where to save the model",
        "output": "folder for the rest",
    }
    option = command(train, files, trees, **paths).add_argument
    option(
        "--single-file", action="store_true", help="write the held-out rows as one file"
    )

    command(promote, model="a saved model", store="folder of model versions")

    paths = {
        "input": "CSV with header",
        "topics": _TOPICS,
        "output": "folder for unsent rows",
    }
    option = command(replay, broker, **paths).add_argument
    option("--topic", default=INPUT_TOPIC, help="the topic to send to")
    option(
        "--layout",
        choices=CSV_LAYOUTS,
        default="labelled",
        help="the columns of the CSV",
    )
    option(
        "--exclude",
        nargs="*",
        default=["pir_value", "label"],
        help="columns not to send",
    )
    option("--separator", default=",", help="text between two fields")

    paths = {
        "topics": _TOPICS,
        "model": "a saved model",
        "output": "folder for the ledger",
    }
    option = command(score, broker, **paths, checkpoint=_CHECKPOINT).add_argument
    option("--every", default=SERVING_INTERVAL, help="how often to look for messages")
    option("--once", action="store_true", help="score what has arrived, and then end")
    option("--topic", default=INPUT_TOPIC, help="the topic to read")
    option(
        "--start-at",
        choices=["latest", "earliest"],
        default="latest",
        help="on a broker",
    )
    option(
        "--batch-size", type=int, help="most messages to take from a broker per batch"
    )
    option(
        "--json",
        action="store_true",
        help="send room and time along with the prediction",
    )
    option(
        "--stop-at-unknown-room",
        action="store_true",
        help="fail instead of quarantining",
    )
    option(
        "--follow-store",
        action="store_true",
        help="the model is a store; follow promotions",
    )

    option = command(peek, broker, topics=_TOPICS).add_argument
    option("--names", nargs="+", default=OUTPUT_TOPICS, help="the topics to read")

    paths = {
        "input": _FILES,
        "topics": _TOPICS,
        "output": "folder that the stages share",
    }
    option = command(chain, files, trees, broker, **paths).add_argument
    option("--stage", choices=STAGES, help="run only this stage")

    option = command(run).add_argument
    option(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that 'jobs' lists",
    )
    option("data", help="folder with the standard Parquet tables")
    option(
        "--output", help="folder for the job's tables, models, reports and checkpoint"
    )
    option("--result", help="save the returned rows here as Parquet")

    commands.add_parser("jobs", help="List the named jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    args.action(get_session(f"roomtide {args.command}"), args)
