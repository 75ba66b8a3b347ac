"""Span jobs over a folder of trajectory tables.

Every job reads the raw feed, deduplicates it into the log and derives its
result from there; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trajlake.operators import spans as S
from trajlake.operators.log import LOG_COLUMNS
from trajlake.operators.typed import TYPED_COLUMNS, rejected_events as _rejected
from trajlake.plans.common import load_log, load_typed

# Default "as of" instant of the live status report: 2026-03-15T00:00:00Z.
DEFAULT_AS_OF_MS = 1773532800000


def ingest_event_log(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated per-session log with validity flags and copy counts."""
    return load_log(spark, tables).select(*LOG_COLUMNS)


def typed_events(spark: SparkSession, tables: str) -> DataFrame:
    """Known event types with flattened, typed payload columns."""
    return load_typed(spark, tables).select(*TYPED_COLUMNS)


def rejected_events(spark: SparkSession, tables: str) -> DataFrame:
    """Known-type events dropped as unparseable or missing a required field."""
    return _rejected(load_log(spark, tables))


def classify_tool_results(spark: SparkSession, tables: str) -> DataFrame:
    """Failure flag, status and error type of each tool result."""
    return S.classify_tool_results(load_typed(spark, tables)).drop("time")


def turn_spans(spark: SparkSession, tables: str) -> DataFrame:
    """One turn span per turn start: closed by its end, superseded by another start, or open."""
    return S.turn_spans(load_typed(spark, tables))


def chat_spans(spark: SparkSession, tables: str) -> DataFrame:
    """One chat span per model step, opened explicitly or by a chunk or message, and how it closed."""
    return S.chat_spans(load_typed(spark, tables))


def tool_spans(spark: SparkSession, tables: str) -> DataFrame:
    """One tool span per call, paired with its result on call id or closed by its turn's end."""
    return S.tool_spans(load_typed(spark, tables))


def step_model_context(spark: SparkSession, tables: str) -> DataFrame:
    """Provider and model in force when each chat span opened."""
    return S.step_model_context(load_typed(spark, tables))


def span_parents(spark: SparkSession, tables: str) -> DataFrame:
    """Parent and trace root of every chat and tool span."""
    return S.span_parents(load_typed(spark, tables))


def dangling_span_closures(spark: SparkSession, tables: str) -> DataFrame:
    """Chat and tool spans that their turn's end closed instead of their own end."""
    return S.dangling_span_closures(load_typed(spark, tables))


def chunk_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk count and UTF-16 totals per chat span, reported only when its own end closed it."""
    return S.chunk_totals(load_typed(spark, tables))


def step_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Last reported input, output, cache-read and cache-write tokens per chat span."""
    return S.step_usage(load_typed(spark, tables))


def build_span_table(spark: SparkSession, tables: str) -> DataFrame:
    """The full span table: turns, chats and tools, drained, with stable ids."""
    return S.build_span_table(load_log(spark, tables))


def tokens_per_conversation(spark: SparkSession, tables: str) -> DataFrame:
    """Output tokens per conversation, largest first."""
    return S.tokens_per_conversation(S.chat_spans_for_reports(load_log(spark, tables)))


def live_span_status(spark: SparkSession, tables: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Sessions live and spans open at a given instant, in one row."""
    return S.live_span_status(load_log(spark, tables), as_of_ms)


def drain_open_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Spans still open at the end of their session's log, closed without error."""
    return S.drain_open_spans(load_log(spark, tables))
