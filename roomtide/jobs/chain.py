"""End-to-end pipeline from sensor files to routed predictions. Stages share a working directory."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim, xxhash64

from roomtide.functions.occupancy import is_trainable
from roomtide.jobs.replay import ReconciliationError, replay_csv
from roomtide.jobs.train import train_from_files
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.operators.splits import side
from roomtide.schema import (
    ACTIVITY_TOPIC,
    INPUT_TOPIC,
    LABELLED_SCHEMA,
    NO_ACTIVITY_TOPIC,
)
from roomtide.sources.csv_export import read_csv
from roomtide.sources.sensor_files import SensorFolder
from roomtide.sources.storage import read_record, save_table, write_record
from roomtide.sources.topics import Topics
from roomtide.streaming.runner import Progress
from roomtide.streaming.scoring import Router, start_scoring

STAGES = ("train", "replay", "score", "account")


@dataclass(frozen=True)
class PipelineRunner:
    """Run the training, replay, scoring and reconciliation stages.

    Each stage reads only the persisted output of earlier stages, so it can be run or rerun on its
    own. Topics retain their messages, so a run with different input files needs different topics.
    """

    spark: SparkSession
    files: SensorFolder
    topics: Topics
    work_dir: str
    boosting: Boosting = Boosting()

    def run(self, stage: str | None = None) -> DataFrame | None:
        """Run one of ``STAGES``, or all of them in order, and return the last result."""
        if stage is not None and stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}; choose from {STAGES}")
        results = [getattr(self, name)() for name in ([stage] if stage else STAGES)]
        return results[-1]

    def train(self) -> None:
        model_dir = self._path("model")
        out_dir = self._path("training")
        train_from_files(self.spark, self.files, model_dir, out_dir, self.boosting)

    def replay(self) -> None:
        """Publish the held-out rows, unless the same batch has already been published."""
        held_out_path = self._path("training/held_out")
        out_dir = self._path("replay")
        held_out_df = read_csv(self.spark, held_out_path, LABELLED_SCHEMA)
        checksum = F.sum(xxhash64(*held_out_df.columns).cast("decimal(28,0)"))
        batch_marker = {
            "batch_key": "held-out_{}_{}".format(
                *held_out_df.agg(count("*"), checksum).first()
            )
        }
        if read_record(self.spark, f"{out_dir}/sent.json") != batch_marker:
            options = {"excluded": ["label"], **batch_marker}
            replay_csv(
                self.spark,
                held_out_path,
                LABELLED_SCHEMA,
                self.topics,
                out_dir,
                **options,
            )
            write_record(self.spark, f"{out_dir}/sent.json", batch_marker)

    def score(self) -> None:
        messages = self.topics.subscribe(self.spark, INPUT_TOPIC)
        model = OccupancyModel.load(self._path("model"))
        runner = Progress(self._path("checkpoint"))
        start_scoring(messages, model, self._router, runner).awaitTermination()

    def account(self) -> DataFrame:
        """Reconcile the row counts written by each step, raising on a mismatch."""
        readings, labelled_df, scored_df = (
            self.spark.read.parquet(self._path(f"training/{table}"))
            for table in ("readings", "labelled", "scored")
        )
        step_outputs = {
            "readings": readings,
            "aligned": labelled_df,
            "usable": labelled_df.filter(is_trainable()),
            "trained": side(scored_df, "train"),
            "exported": read_csv(
                self.spark, self._path("training/held_out"), LABELLED_SCHEMA
            ),
            "published": self.topics.read(self.spark, INPUT_TOPIC),
            "activity": self.topics.read(self.spark, ACTIVITY_TOPIC),
            "no_activity": self.topics.read(self.spark, NO_ACTIVITY_TOPIC),
            "quarantined": self._router.quarantine.read(),
            "batch_activity": side(scored_df, "test").filter(col("prediction") == 1),
        }
        tagged_dfs = [
            df.select(lit(name).alias("step")) for name, df in step_outputs.items()
        ]
        count_exprs = [
            count_if(col("step") == name).alias(name) for name in step_outputs
        ]
        counts_df = save_table(
            reduce(DataFrame.union, tagged_dfs).agg(*count_exprs), self._path("account")
        )
        counts = counts_df.first()
        unsent_count = read_record(self.spark, self._path("replay/replay.json")).get(
            "unsent", 0
        )
        # Room names are trimmed in messages, so a padded name may be scored as a different room.
        scores_comparable = (
            not unsent_count and scored_df.filter(trim("room") != col("room")).isEmpty()
        )
        invariants = {
            "split": counts.trained + counts.exported == counts.usable,
            "replay": counts.published == counts.exported - unsent_count,
            "routing": counts.activity + counts.no_activity + counts.quarantined
            == counts.published,
            "scoring": counts.activity == counts.batch_activity
            or not scores_comparable,
        }
        if failed_steps := [step for step, passed in invariants.items() if not passed]:
            raise ReconciliationError(
                f"rows were lost or doubled in {', '.join(failed_steps)}: {counts}"
            )
        return counts_df

    @property
    def _router(self) -> Router:
        return Router(self.spark, self.topics, self._path("scoring"))

    def _path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"
