"""Build feature vectors: four measurements followed by the one-hot encoded room.

Tables are encoded by joining a room index, which scales to any number of rooms. Only a model's
pipeline stages, which are saved with it, store the names of the rooms it was fitted on.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    floor,
    get,
    inline,
    lit,
    percentile,
    sequence,
    stddev_samp,
    struct,
    unwrap_udt,
)

from roomtide.functions.numbers import signed_log
from roomtide.functions.occupancy import has_room
from roomtide.operators.slices import add_row_index
from roomtide.schema import FEATURES
from roomtide.sources.tables import create_literal_df

# Bin edges have a relative precision of about 1 / EDGE_RESOLUTION.
EDGE_RESOLUTION = 4096


def fit_indexer(
    counts: DataFrame, column: str, on_invalid: str = "error"
) -> StringIndexerModel:
    """Fit an indexer adding a 0-based ``<column>_index``, by descending total count, then name."""
    name = col(column).cast("string").alias("name")
    totals = (
        counts.dropna(subset=column).groupBy(name).agg(F.sum("count").alias("total"))
    )
    ranked = totals.toArrow().sort_by([("total", "descending"), ("name", "ascending")])
    names = ranked["name"].to_pylist()
    return StringIndexerModel.from_labels(names, column, f"{column}_index", on_invalid)


def fit_binner(rows: DataFrame, features: Sequence[str], bins: int) -> Bucketizer:
    """Fit a bucketizer that adds ``<feature>_bin``, using up to ``bins`` equal-frequency bins.

    The edges come from exact counts on a fine grid, not from a sample or a sketch, so binning is
    deterministic. A value that spans several quantiles, such as 0 lux, gets a bin of its own. The
    stage skips rows with a null or NaN feature.
    """

    def compute_splits(quantiles: list[float]) -> list[float]:
        duplicates = [value for value, count in Counter(quantiles).items() if count > 1]
        inner_splits = {
            *quantiles,
            *(math.nextafter(value, math.inf) for value in duplicates),
        }
        return sorted({-math.inf, *(inner_splits or [0.0]), math.inf})

    probabilities = [step / bins for step in range(1, bins)]
    quantiles = dict(
        rows.unpivot([], list(features), "feature", "value")
        .groupBy("feature", floor(signed_log("value") * EDGE_RESOLUTION))
        .agg(F.min("value").alias("least"), F.count("*").alias("rows"))
        .groupBy("feature")
        .agg(percentile("least", probabilities, col("rows")))
        .collect()
    )
    return Bucketizer(
        splitsArray=[
            compute_splits(quantiles.get(feature, [])) for feature in features
        ],
        inputCols=list(features),
        outputCols=[f"{feature}_bin" for feature in features],
        handleInvalid="skip",
    )


def vector_stages(
    features: Sequence[str], room_count: int, on_missing: str = "skip"
) -> list[Transformer]:
    """Build the pipeline stages that add the ``features`` column.

    ``on_missing`` ("skip" or "error") controls how null or NaN features are handled. Input rows
    need a ``room_index``. One-hot encoding drops the last room, so a single room adds no dimension.
    """
    stages, input_columns = [], list(features)
    if room_count > 1:
        last_room = create_literal_df(
            SparkSession.active(), [(room_count - 1,)], "room_index INT"
        )
        encoder = OneHotEncoder(
            inputCol="room_index", outputCol="room_vector", dropLast=True
        )
        stages.append(encoder.fit(last_room))
        input_columns.append("room_vector")
    assembler = VectorAssembler(
        inputCols=input_columns, outputCol="features", handleInvalid=on_missing
    )
    return [*stages, assembler]


def room_index(rows: DataFrame) -> DataFrame:
    """Count rows per non-empty room name and index the rooms by descending count, then name."""
    counts = (
        rows.filter(has_room()).groupBy("room").agg(F.count("*").alias("row_count"))
    )
    return add_row_index(counts, "room_index", -col("row_count"), "room")


def label_index(labelled_df: DataFrame) -> DataFrame:
    """Return each label's row count and frequency index, and whether the index equals the label."""
    counts = (
        labelled_df.dropna(subset="label")
        .groupBy("label")
        .agg(F.count("*").alias("row_count"))
    )
    indexed = add_row_index(
        counts, "label_index", -col("row_count"), col("label").cast("string")
    )
    return indexed.withColumn("keeps_meaning", col("label_index") == col("label"))


def _index_rooms(rows: DataFrame) -> tuple[DataFrame, list[Transformer]]:
    """Return the rows that have a room, with ``room_index`` added, and their ``vector_stages``."""
    index = room_index(rows).select("room", "room_index")
    return rows.join(index, "room"), vector_stages(FEATURES, index.count())


def room_one_hot(rows: DataFrame) -> DataFrame:
    """Return the size and active index (null for the last room) of each row's one-hot vector."""
    indexed, stages = _index_rooms(rows)
    encoded = PipelineModel(stages[:-1]).transform(indexed)
    size = lit(0)
    active_index = lit(None).cast("int")
    if "room_vector" in encoded.columns:
        size, indices, _ = _vector_parts("room_vector")
        active_index = get(indices, 0)
    return encoded.select(
        "room", "time", size.alias("vector_size"), active_index.alias("hot_slot")
    )


def assemble_features(rows: DataFrame) -> DataFrame:
    """Return room, time and ``features`` for every row with a room and all four measurements."""
    indexed, stages = _index_rooms(rows)
    return PipelineModel(stages).transform(indexed).select("room", "time", "features")


def explode_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Explode a vector column into one row per non-zero entry, for use from plain SQL."""
    size, indices, values = _vector_parts(column)
    entries = inline(arrays_zip(indices.alias("slot"), values.alias("slot_value")))
    exploded = df.select("*", size.alias("vector_size"), entries)
    return exploded.drop(column).filter(col("slot_value") != 0)


def _vector_parts(column: str) -> tuple[Column, Column, Column]:
    """Return the size, stored indices and stored values of a sparse or dense vector."""
    vector = unwrap_udt(column)
    num_stored = F.size(vector["values"])
    indices = coalesce(vector["indices"], sequence(lit(0), num_stored - 1))
    return coalesce(vector["size"], num_stored), indices, vector["values"]


def standardise_features(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> list[Column]:
    """Return each feature's z-score using the sample standard deviation, or 0 if it is constant."""
    moments = rows.agg(
        *[struct(avg(name), stddev_samp(name)) for name in features]
    ).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, moments)
    ]
