"""Rolling statistics for each series over a trailing time window.

Spark's sliding frames re-aggregate the whole frame for each row, which at sixty readings per
window costs several times more than the rest of the job. Instead, Spark buckets and sorts the
series, and NumPy aggregates the windows one Arrow batch at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roomtide.operators.slices import bucket_series
from roomtide.schema import SERIES

ROLLING_SCHEMA = (
    "room STRING, sensor STRING, time TIMESTAMP, value DOUBLE, window_readings BIGINT, "
    "window_mean DOUBLE, window_min DOUBLE, window_max DOUBLE, window_first DOUBLE"
)


def compute_rolling_statistics(
    readings: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Return each reading with its series' trailing count, mean, min, max and first value."""
    bucket_keys = ["slice_no", *SERIES]
    reading_cols = [*SERIES, "time", "value"]

    def find_window_starts(batch: pa.RecordBatch) -> np.ndarray:
        """Return each row's window start index, spacing buckets a window apart to isolate them."""
        same_bucket = np.all(
            [pc.equal(batch[key][1:], batch[key][:-1]) for key in bucket_keys], axis=0
        )
        deltas = np.where(same_bucket, np.diff(batch["second"]), window_seconds)
        elapsed = np.concatenate([[0], np.cumsum(deltas)])
        return np.searchsorted(elapsed, elapsed - window_seconds, side="right")

    def aggregate_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["value"].to_numpy()
        starts = find_window_starts(batch)
        ends = np.arange(1, len(batch) + 1)
        bounds = np.column_stack([starts, ends]).ravel()[:-1]
        statistics = {
            "window_readings": ends - starts,
            "window_mean": np.add.reduceat(values, bounds)[::2] / (ends - starts),
            "window_min": np.minimum.reduceat(values, bounds)[::2],
            "window_max": np.maximum.reduceat(values, bounds)[::2],
            "window_first": values[starts],
        }
        return pa.record_batch(
            {name: batch[name] for name in reading_cols} | statistics
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Timestamps are distinct whole seconds, so the last `window_seconds` rows cover any window.
        lookback_buffer = []
        for batch in batches:
            combined = pa.concat_batches([*lookback_buffer, batch])
            yield aggregate_windows(combined)[-len(batch) :].filter(batch["owned"])
            lookback_buffer = [combined[-window_seconds:]]

    return (
        bucket_series(readings, look_back=window_seconds)
        .select(*reading_cols, "slice_no", "second", "owned")
        .sortWithinPartitions(*bucket_keys, "second")
        .mapInArrow(process_batches, ROLLING_SCHEMA)
    )
