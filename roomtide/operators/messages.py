"""The message format of the input topic: delimited text ``co2,temp,light,humidity,time,room``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    struct,
    to_json,
    when,
)

from roomtide.functions import text
from roomtide.functions.clock import ISO_UTC, iso_text
from roomtide.functions.numbers import all_finite, any_of
from roomtide.functions.occupancy import has_room, prediction_of, topic_for_prediction
from roomtide.schema import FEATURES

MESSAGE_FIELDS = (*FEATURES, "time", "room")
_PARSERS = {**dict.fromkeys(FEATURES, text.parse_number), "time": text.parse_time}


def parse_messages(
    messages: DataFrame,
    field_names: Sequence[str] = MESSAGE_FIELDS,
    separator: str = ",",
    trim: bool = True,
) -> DataFrame:
    """Replace ``value`` with ``raw_text``, ``field_count`` and typed columns for ``field_names``.

    Malformed messages are retained and never fail the job: missing or unparseable fields become
    null, and fields after the room are ignored. Supports both batch and streaming DataFrames.
    """
    get_field = text.field if trim else get
    raw_fields = {
        name: get_field("fields", MESSAGE_FIELDS.index(name)) for name in field_names
    }
    parsed_fields = {
        name: _PARSERS[name](raw) if name in _PARSERS else raw
        for name, raw in raw_fields.items()
    }
    return (
        messages.withColumn("raw_text", text.decode_utf8("value"))
        .withColumn(
            "fields", text.split_fields("raw_text", len(MESSAGE_FIELDS), separator)
        )
        .select(
            "*", text.evaluate_once(field_count=array_size("fields"), **parsed_fields)
        )
        .drop("value", "fields")
    )


def has_room_and_time() -> Column:
    """Return whether a parsed message has both a room and a timestamp."""
    return has_room() & col("time").isNotNull()


def is_complete() -> Column:
    return has_room_and_time() & all_finite(FEATURES)


def validate_messages(messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Parse messages and add the first failed check as ``reason`` (null for valid messages)."""
    known_rooms = rooms.select("room", lit(True).alias("listed"))
    reason = (
        when(text.is_blank("raw_text"), "empty")
        .when(col("field_count") < len(MESSAGE_FIELDS), "short")
        .when(~all_finite(FEATURES), "bad_feature")
        .when(col("time").isNull(), "bad_time")
        .when(col("listed").isNull(), "unknown_room")
    )
    joined = parse_messages(messages).join(known_rooms, "room", "left")
    return joined.withColumn("reason", reason).drop("listed")


def encode_messages(
    df: DataFrame, excluded_cols: Sequence[str] = (), separator: str = ","
) -> DataFrame:
    """Serialize each row to a delimited ``value`` column, omitting any ``excluded_cols`` present.

    Nulls become empty fields to preserve field positions. The format has no quoting, so ``value``
    is null if any string column contains the separator, a double quote or a line break.
    """
    if not separator or re.search(r"[A-Za-z0-9.:+-]", separator):
        raise ValueError(f"{separator!r} cannot separate numbers and times")
    dtypes = dict(df.drop(*excluded_cols).dtypes)
    fields = [
        coalesce(
            iso_text(name) if dtype == "timestamp" else df[name].cast("string"), lit("")
        )
        for name, dtype in dtypes.items()
    ]
    needs_quotes = any_of(
        df[name].rlike(rf'["\r\n]|{re.escape(separator)}')
        for name, dtype in dtypes.items()
        if dtype == "string"
    )
    value = when(needs_quotes, None).otherwise(concat_ws(separator, *fields))
    return df.withColumn("value", value)


def route_predictions(scores: DataFrame, payload_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``prediction``, output ``topic`` and message ``value``, all null if probability is null.

    By default the value is just the prediction, ``1.0`` or ``0.0``. With ``payload_cols`` it is a
    JSON object of those columns and the prediction, so consumers can identify what was scored.
    """
    prediction = col("prediction")
    json_payload = to_json(struct(*payload_cols, prediction), ISO_UTC)
    value = json_payload if payload_cols else prediction.cast("string")
    return scores.withColumn("prediction", prediction_of()).withColumns(
        {"topic": topic_for_prediction(), "value": when(prediction.isNotNull(), value)}
    )
