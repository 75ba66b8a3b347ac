"""Typed events: the nine known event types with flattened payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trajlake import schemas
from trajlake.functions.text import utf16_units

# The event types the span jobs understand, in the order they are documented.
KNOWN_TYPES = [
    "turn/start",
    "request/context",
    "step/start",
    "assistant/chunk",
    "assistant/message",
    "step/end",
    "tool/call",
    "tool/result",
    "turn/end",
]

# Payload fields each type needs, checked in this order.
REQUIRED_FIELDS = {
    "turn/start": ["turn"],
    "turn/end": ["turn"],
    "step/start": ["turn", "step"],
    "step/end": ["turn", "step"],
    "assistant/chunk": ["turn", "step"],
    "assistant/message": ["turn", "step"],
    "tool/call": ["turn", "step", "callId", "name"],
    "tool/result": ["message.content"],
    "request/context": [],
}

# Chunk types occur under two names; these become the short ones.
LONG_CHUNK_TYPES = {"text-delta": "text", "reasoning-delta": "reasoning", "tool-call-delta": "tool_call"}

TYPED_COLUMNS = [
    "cwd", "session_id", "seq", "time", "type", "turn", "step", "provider", "model",
    "chunk_type", "chunk_units", "input_tokens", "output_tokens", "cache_read_tokens",
    "cache_write_tokens", "call_id", "tool_name", "arguments", "result_call_id",
    "result_is_error", "error_name", "error_code", "reason_kind",
]


def _field(j: F.Column, path: str) -> F.Column:
    for part in path.split("."):
        j = j.getField(part)
    return j


def _reject_reason(valid, j) -> F.Column:
    reason = F.when(~valid, F.lit("invalid data"))
    for typ, fields in REQUIRED_FIELDS.items():
        for field in fields:
            reason = reason.when((F.col("type") == typ) & _field(j, field).isNull(), F.lit(f"missing field: {field}"))
    return reason


def _with_valid(log: DataFrame) -> DataFrame:
    if "valid" in log.columns:
        return log
    from trajlake.operators.log import is_json_object

    return log.withColumn("valid", is_json_object(F.col("data")))


def parse_events(log: DataFrame) -> DataFrame:
    """Known-type rows of the log with their parsed payload and reject reason."""
    known = _with_valid(log).filter(F.col("type").isin(KNOWN_TYPES))
    parsed = known.withColumn("_j", F.when(F.col("valid"), F.from_json("data", schemas.EVENT_PAYLOAD)))
    return parsed.withColumn("_reason", _reject_reason(F.col("valid"), F.col("_j")))


def parse_all(log: DataFrame) -> DataFrame:
    """Every log row with its parsed payload (known, valid types only) and a ``keep`` flag."""
    known = F.col("type").isin(KNOWN_TYPES)
    parsed = log.withColumn("_j", F.when(F.col("valid") & known, F.from_json("data", schemas.EVENT_PAYLOAD)))
    parsed = parsed.withColumn("_reason", _reject_reason(F.col("valid"), F.col("_j")))
    return parsed.withColumn("keep", known & F.col("_reason").isNull())


def flatten(parsed: DataFrame, extra: list | None = None) -> DataFrame:
    col = F.col("_j")

    def j(path: str) -> F.Column:
        return _field(col, path)

    first = F.get(j("message.content"), 0)
    chunk_type = j("chunk.type")
    for long, short in LONG_CHUNK_TYPES.items():
        chunk_type = F.when(j("chunk.type") == long, short).otherwise(chunk_type)
    chunk_src = F.when(chunk_type == "tool_call", j("chunk.argumentsDelta")).otherwise(j("chunk.text"))
    return parsed.select(
        "cwd",
        "session_id",
        "seq",
        "time",
        "type",
        j("turn").alias("turn"),
        j("step").alias("step"),
        j("provider").alias("provider"),
        j("model").alias("model"),
        chunk_type.alias("chunk_type"),
        utf16_units(chunk_src).alias("chunk_units"),
        j("usage.inputTokens").alias("input_tokens"),
        j("usage.outputTokens").alias("output_tokens"),
        j("usage.cacheReadTokens").alias("cache_read_tokens"),
        j("usage.cacheWriteTokens").alias("cache_write_tokens"),
        j("callId").alias("call_id"),
        j("name").alias("tool_name"),
        j("arguments").alias("arguments"),
        first.getField("toolCallId").alias("result_call_id"),
        first.getField("isError").alias("result_is_error"),
        j("error.name").alias("error_name"),
        j("error.code").alias("error_code"),
        j("reason.kind").alias("reason_kind"),
        j("error").isNotNull().alias("has_error"),
        (F.coalesce(F.size(j("message.content")), F.lit(0)) > 0).alias("has_content"),
        *(extra or []),
    )


def typed_rows(log: DataFrame) -> DataFrame:
    """Known, well-formed events with typed payload columns plus ``has_error``.

    Incomplete payloads are dropped while they are unpacked. As a filter on the
    parsed columns, Spark would parse the text once more for every field it tests.
    """
    known = _with_valid(log).filter(F.col("type").isin(KNOWN_TYPES) & F.col("valid"))
    whole = F.filter(F.array(F.from_json("data", schemas.EVENT_PAYLOAD)), lambda j: _reject_reason(F.lit(True), j).isNull())
    return flatten(known.withColumn("_j", F.explode(whole)))


def typed_events(log: DataFrame) -> DataFrame:
    """Known, well-formed events with typed payload columns."""
    return typed_rows(log).select(*TYPED_COLUMNS)


def rejected_events(log: DataFrame) -> DataFrame:
    """Known-type events set aside as invalid data or missing a required field."""
    return parse_events(log).filter(F.col("_reason").isNotNull()).select(
        "cwd", "session_id", "seq", "type", F.col("_reason").alias("reason")
    )
