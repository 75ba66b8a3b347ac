"""Report jobs over a folder of trajectory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trajlake.operators import headers as H, reports as R
from trajlake.operators.spans import build_span_table, chat_spans_for_reports, tool_spans_for_reports
from trajlake.plans.common import load_event_keys, load_log
from trajlake.sources.tables import read_table


def _spans(spark: SparkSession, tables: str) -> DataFrame:
    return build_span_table(load_log(spark, tables))


def _chats(spark: SparkSession, tables: str, context: bool = False) -> DataFrame:
    return chat_spans_for_reports(load_log(spark, tables), context)


def _tools(spark: SparkSession, tables: str) -> DataFrame:
    return tool_spans_for_reports(load_log(spark, tables))


def _canonical(spark: SparkSession, tables: str) -> DataFrame:
    return H.canonical_session_headers(read_table(spark, tables, "session_headers"))


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Turns, steps, tool calls and failures, tokens and time range of every session, with header fields."""
    return R.session_summary(_spans(spark, tables), _canonical(spark, tables))


def tool_usage_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Calls, answers, failures and unanswered calls per tool name, with the failure rate."""
    return R.tool_usage_stats(_tools(spark, tables))


def token_usage_by_model_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Chats and token sums per UTC day, provider and model, for cost reporting."""
    return R.token_usage_by_model_daily(_chats(spark, tables, context=True))


def turn_outcomes_by_preset(spark: SparkSession, tables: str) -> DataFrame:
    """How turns end (end reason or drained) per agent preset and origin."""
    return R.turn_outcomes_by_preset(_spans(spark, tables), _canonical(spark, tables))


def tool_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate p50, p95 and p99 of answered tool call durations per tool name."""
    return R.tool_latency_percentiles(_tools(spark, tables))


def top_tools_per_project(spark: SparkSession, tables: str) -> DataFrame:
    """The five most called tools of each project (cwd)."""
    return R.top_tools_per_project(_tools(spark, tables))


def turn_time_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Time of each completed turn spent in tools, in the model, and in neither."""
    return R.turn_time_breakdown(_spans(spark, tables))


def longest_turns(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 longest completed turns with the chat and tool spans under them."""
    return R.longest_turns(_spans(spark, tables))


def cache_hit_ratio_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Share of input tokens served from cache per provider and model."""
    return R.cache_hit_ratio_by_model(_chats(spark, tables, context=True))


def tool_call_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How often one tool follows another within a turn."""
    return R.tool_call_transitions(_tools(spark, tables))


def hourly_token_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Chats, tokens and sessions per UTC hour of chat span start."""
    return R.hourly_token_usage(_chats(spark, tables))


def tool_error_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Failed tool spans per tool, error type and message, with distinct sessions."""
    return R.tool_error_breakdown(_tools(spark, tables))


def approx_daily_active_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct sessions and exact events per UTC day and cwd."""
    return R.approx_daily_active_sessions(load_log(spark, tables))


def event_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows, kept events and invalid payloads per UTC day of arrival and event type."""
    return R.event_type_counts(read_table(spark, tables, "agent_events"), load_log(spark, tables))


def seq_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Holes in every session's seq numbering."""
    return R.seq_gap_report(load_event_keys(spark, tables))


def late_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Events that arrived after a later event of their session, and re-delivered copies."""
    return R.late_event_report(read_table(spark, tables, "agent_events"))


def cap_backlog(spark: SparkSession, tables: str, max_events: int = 10_000) -> DataFrame:
    """Events kept and dropped per session when only the newest ``max_events`` are kept."""
    return R.cap_backlog(load_event_keys(spark, tables), max_events)


def canonical_session_headers(spark: SparkSession, tables: str) -> DataFrame:
    """One canonical header per session with its JSON header line."""
    return _canonical(spark, tables)


def session_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Root ancestor, depth, dangling or cyclic chain and descendant count of every header."""
    return H.session_lineage(_canonical(spark, tables))


def session_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Session ids used under more than one cwd, with their event counts."""
    return R.session_id_collisions(load_event_keys(spark, tables))


def delegation_tree_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens, turns and tool calls per root session with all its sub-agent sessions."""
    return R.delegation_tree_usage(_spans(spark, tables), session_lineage(spark, tables))
