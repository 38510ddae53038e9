"""Message decoding and scoring shared by batch backfills and streaming queries.

Every function here maps a frame of messages to a frame of results without
state between rows, so the same code runs on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.features import departure_hour
from tarmac.functions.messages import (
    coerced_fields,
    consumer_line,
    decoded_fields,
    field_text,
    parse_payload,
    prediction_label,
)
from tarmac.learning.classifier import score
from tarmac.schema import DECODED_FIELDS, MESSAGE_FIELDS

_PARSED = "_parsed"
MODEL_FIELDS = tuple(name for name, _, _ in MESSAGE_FIELDS)


def decode(messages: DataFrame, keep: list[str], payload: str = "payload") -> DataFrame:
    """``keep`` columns, ``is_object`` and every flight field as text."""
    parsed = messages.withColumn(_PARSED, parse_payload(payload))
    return parsed.select(*keep, *decoded_fields(F.col(_PARSED), payload, DECODED_FIELDS))


def coerce(messages: DataFrame, keep: list[str], payload: str = "payload",
           extra: dict | None = None) -> DataFrame:
    """``keep`` columns, the eight typed model fields and ``error``.

    ``extra`` maps names to functions of the parsed struct, for columns that
    need the raw payload values (such as the consumer's route line).
    """
    parsed = messages.withColumn(_PARSED, parse_payload(payload))
    fields, error = coerced_fields(F.col(_PARSED), payload)
    extras = [fn(F.col(_PARSED), F.col(payload)).alias(name) for name, fn in (extra or {}).items()]
    return parsed.select(*keep, *fields, error, *extras)


def raw_text(name: str):
    """Extra column builder: a field's text exactly as sent, null when absent."""
    return lambda parsed, payload: field_text(parsed, name, payload)


def with_hour(coerced: DataFrame, divisor: int = 100) -> DataFrame:
    return coerced.withColumn("hour", departure_hour("CRSDepTime", divisor))


def score_messages(messages: DataFrame, prep: PipelineModel, model: GBTClassificationModel,
                   keep: list[str], payload: str = "payload", extra: dict | None = None) -> DataFrame:
    """Decode, coerce and score each message; one output row per input row.

    Rejected messages are fed default values so the vector assembler never
    sees a null, and their prediction, label and line are nulled afterwards:
    predictions and rejects stay in one output that shares one checkpoint.
    ``extra`` adds columns as in :func:`coerce`.
    """
    shown = {"_origin": raw_text("Origin"), "_dest": raw_text("Dest"),
             "_carrier": raw_text("Operating_Airline")}
    coerced = coerce(messages, keep, payload, extra={**shown, **(extra or {})})
    defaults = {name: F.coalesce(F.col(name), F.lit(default).cast(kind))
                for name, kind, default in MESSAGE_FIELDS}
    scored = score(coerced.withColumns(defaults), prep, model)
    accepted = F.col("error").isNull()
    label = prediction_label(F.col("prediction"))
    return scored.select(
        *keep,
        F.when(accepted, F.col("prediction")).alias("prediction"),
        F.when(accepted, label).alias("label"),
        F.when(accepted, consumer_line(F.col("_origin"), F.col("_dest"), F.col("_carrier"), label,
                                       missing="None")).alias("line"),
        F.col("error"),
        *(extra or {}),
    )
