"""Reports over the span table and the event log.

All are single aggregations or small windows over already-aggregated rows;
distinct counts use structs so a null cwd still counts as a session.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from trajlake import SESSION_KEY
from trajlake.functions.joins import join_on
from trajlake.functions.scan import row_index, running_max_before
from trajlake.operators.spans import CHAT_SPAN, TOOL_SPAN, TURN_SPAN

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_day_of_ms(ms) -> F.Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_of_ts(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _session() -> F.Column:
    return F.struct(*SESSION_KEY)


def session_summary(spans: DataFrame, canonical: DataFrame) -> DataFrame:
    """Turns, steps, tools, failures, tokens and time range per session."""
    name = F.col("name")
    per = spans.groupBy(*SESSION_KEY).agg(
        F.count_if(name == TURN_SPAN).cast("bigint").alias("turns"),
        F.count_if((name == TURN_SPAN) & (F.col("end_reason") == "aborted")).cast("bigint").alias("aborted_turns"),
        F.count_if(name == CHAT_SPAN).cast("bigint").alias("chats"),
        F.count_if(name == TOOL_SPAN).cast("bigint").alias("tools"),
        F.count_if((name == TOOL_SPAN) & (F.col("status_code") == "ERROR")).cast("bigint").alias("failed_tools"),
        F.sum(_zero("input_tokens")).cast("bigint").alias("input_tokens"),
        F.sum(_zero("output_tokens")).cast("bigint").alias("output_tokens"),
        F.least(F.min("start_ms"), F.min("end_ms")).alias("first_ms"),
        F.greatest(F.max("start_ms"), F.max("end_ms")).alias("last_ms"),
    )
    return join_on(per, canonical.select(*SESSION_KEY, "origin", "agent_preset"), SESSION_KEY, "left")


def tool_usage_stats(spans: DataFrame) -> DataFrame:
    """Calls, answers, failures and unanswered calls per tool name."""
    closed = F.col("closed_by")
    out = (
        spans.filter(F.col("name") == TOOL_SPAN)
        .groupBy("tool_name")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(closed == "own_end").cast("bigint").alias("answered"),
            F.count_if((closed == "own_end") & (F.col("status_code") == "ERROR")).cast("bigint").alias("failed"),
            F.count_if(closed == "turn_end").cast("bigint").alias("unanswered"),
            F.count_if(closed == "drain").cast("bigint").alias("open_or_drained"),
        )
    )
    return out.withColumn(
        "failure_rate",
        F.when(F.col("answered") > 0, F.col("failed").cast("double") / F.col("answered").cast("double")),
    )


def token_usage_by_model_daily(spans: DataFrame) -> DataFrame:
    """Chats and token sums per UTC day, provider and model."""
    return (
        spans.filter((F.col("name") == CHAT_SPAN) & F.col("start_ms").isNotNull())
        .groupBy(utc_day_of_ms(F.col("start_ms")).alias("day"), "provider", "model")
        .agg(
            F.count(F.lit(1)).alias("chats"),
            F.sum(_zero("input_tokens")).cast("bigint").alias("input_tokens"),
            F.sum(_zero("output_tokens")).cast("bigint").alias("output_tokens"),
            F.sum(_zero("cache_read_tokens")).cast("bigint").alias("cache_read_tokens"),
            F.sum(_zero("cache_write_tokens")).cast("bigint").alias("cache_write_tokens"),
        )
    )


def turn_outcomes_by_preset(spans: DataFrame, canonical: DataFrame) -> DataFrame:
    """Turn counts per agent preset, origin and outcome (end reason or drained)."""
    turns = spans.filter(F.col("name") == TURN_SPAN).select(
        *SESSION_KEY,
        F.when(F.col("closed_by") == "own_end", F.col("end_reason"))
        .when(F.col("closed_by") == "drain", F.lit("drained"))
        .alias("outcome"),
    )
    with_h = join_on(turns, canonical.select(*SESSION_KEY, "agent_preset", "origin"), SESSION_KEY, "left")
    return with_h.groupBy("agent_preset", "origin", "outcome").agg(F.count(F.lit(1)).alias("turns"))


def tool_latency_percentiles(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of answered tool call durations per tool.

    ``percentile_approx`` keeps a bounded sketch per tool and merges partial
    sketches across tasks; with the default accuracy the rank error is far
    below 1% of the count.
    """
    answered = spans.filter(
        (F.col("name") == TOOL_SPAN)
        & (F.col("closed_by") == "own_end")
        & F.col("start_ms").isNotNull()
        & F.col("end_ms").isNotNull()
    ).select("tool_name", (F.col("end_ms") - F.col("start_ms")).alias("d"))
    p = answered.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return p.select(
        "tool_name",
        "n",
        F.get("p", 0).cast("bigint").alias("p50_ms"),
        F.get("p", 1).cast("bigint").alias("p95_ms"),
        F.get("p", 2).cast("bigint").alias("p99_ms"),
    )


def top_tools_per_project(spans: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most called tools of each project (cwd)."""
    counts = spans.filter(F.col("name") == TOOL_SPAN).groupBy("cwd", "tool_name").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("cwd").orderBy(F.col("calls").desc(), F.col("tool_name").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def longest_turns(spans: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` longest completed turns, with the chat and tool spans under them."""
    turns = spans.filter(
        (F.col("name") == TURN_SPAN)
        & (F.col("closed_by") == "own_end")
        & F.col("start_ms").isNotNull()
        & F.col("end_ms").isNotNull()
    ).select(*SESSION_KEY, "turn", "open_seq", "trace_id", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"))
    children = (
        spans.filter(F.col("name") != TURN_SPAN)
        .groupBy(*SESSION_KEY, "trace_id")
        .agg(
            F.count_if(F.col("name") == CHAT_SPAN).cast("bigint").alias("steps"),
            F.count_if(F.col("name") == TOOL_SPAN).cast("bigint").alias("tools"),
        )
    )
    top = turns.orderBy(
        F.col("duration_ms").desc(), F.col("cwd").asc_nulls_first(), F.col("session_id").asc_nulls_first(),
        F.col("open_seq").asc_nulls_first(),
    ).limit(k)
    out = join_on(top, children, [*SESSION_KEY, "trace_id"], "left")
    return out.select(
        *SESSION_KEY, "turn", "open_seq", "duration_ms",
        _zero("steps").cast("bigint").alias("steps"), _zero("tools").cast("bigint").alias("tools"),
    ).orderBy(F.col("duration_ms").desc(), F.col("cwd").asc_nulls_first(), F.col("session_id").asc_nulls_first(), F.col("open_seq").asc_nulls_first())


def turn_time_breakdown(spans: DataFrame) -> DataFrame:
    """Where the time of each completed turn goes: in tools, in the model, or in neither.

    Tools that overlap count once, and the model counts only while no tool
    runs. Spans are cut to their turn's time and read in order of their
    start; each adds what lies beyond the latest end before it, once among
    all spans and once among tools. So one shuffle by turn is enough, and no
    turn's spans are gathered.
    """
    name, start, end = F.col("name"), F.col("start_ms"), F.col("end_ms")
    in_order = F.col("end_ms") >= F.col("start_ms")
    is_turn, is_tool = name == TURN_SPAN, name == TOOL_SPAN
    turn = Window.partitionBy("trace_id")
    of_turn = F.max(F.when(is_turn & (F.col("closed_by") == "own_end"), F.struct(*SESSION_KEY, "turn", "open_seq", "start_ms", "end_ms"))).over(turn)
    runs = (
        spans.filter(in_order).withColumn("_turn", of_turn).filter(F.col("_turn").isNotNull())
        .withColumns({"start_ms": F.greatest(start, F.col("_turn.start_ms")), "end_ms": F.least(end, F.col("_turn.end_ms"))})
    )
    before = turn.orderBy("start_ms").rowsBetween(Window.unboundedPreceding, -1)

    def added(kind):
        reached = F.max(F.when(kind, end)).over(before)
        return F.when(kind, F.greatest(end - F.greatest(start, reached), F.lit(0))).otherwise(0)

    sums = runs.select("trace_id", "_turn", added(~is_turn).alias("busy"), added(is_tool).alias("tool")).groupBy("trace_id").agg(
        F.first("_turn").alias("t"), F.sum("busy").alias("busy"), F.sum("tool").alias("tool_ms")
    )
    duration = F.col("t.end_ms") - F.col("t.start_ms")
    return sums.select(
        *(f"t.{c}" for c in (*SESSION_KEY, "turn", "open_seq")), duration.alias("duration_ms"),
        "tool_ms", (F.col("busy") - F.col("tool_ms")).alias("model_ms"), (duration - F.col("busy")).alias("other_ms"),
    )


def cache_hit_ratio_by_model(spans: DataFrame) -> DataFrame:
    """Share of input tokens read from cache per provider and model."""
    s = spans.filter(F.col("name") == CHAT_SPAN).groupBy("provider", "model").agg(
        F.sum(_zero("input_tokens")).cast("bigint").alias("input_tokens"),
        F.sum(_zero("cache_read_tokens")).cast("bigint").alias("cache_read_tokens"),
    )
    denom = F.col("input_tokens") + F.col("cache_read_tokens")
    return s.withColumn("ratio", F.when(denom != 0, F.col("cache_read_tokens").cast("double") / denom.cast("double")))


def tool_call_transitions(spans: DataFrame) -> DataFrame:
    """Counts of consecutive tool pairs within a turn."""
    tools = spans.filter(F.col("name") == TOOL_SPAN).select(*SESSION_KEY, "turn", "open_seq", "tool_name")
    w = Window.partitionBy(*SESSION_KEY, "turn").orderBy("open_seq")
    pairs = tools.withColumn("to_tool", F.lead("tool_name").over(w)).withColumn("_has_next", F.lead("open_seq").over(w).isNotNull())
    return (
        pairs.filter(F.col("_has_next"))
        .groupBy(F.col("tool_name").alias("from_tool"), "to_tool")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hour_window_start(ms) -> F.Column:
    """Start of the UTC hour holding an epoch-millisecond instant, as a timestamp."""
    return F.timestamp_seconds((F.floor(ms / F.lit(MS_PER_HOUR)) * 3600).cast("bigint"))


def hourly_token_usage(spans: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of chat tokens by span start."""
    chats = spans.filter((F.col("name") == CHAT_SPAN) & F.col("start_ms").isNotNull())
    hour = hour_window_start(F.col("start_ms"))
    return chats.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("chats"),
        F.sum(_zero("input_tokens")).cast("bigint").alias("input_tokens"),
        F.sum(_zero("output_tokens")).cast("bigint").alias("output_tokens"),
        F.count_distinct(_session()).alias("sessions"),
    )


def tool_error_breakdown(spans: DataFrame) -> DataFrame:
    """Failed tool spans per tool, error type and message, with distinct sessions."""
    return (
        spans.filter((F.col("name") == TOOL_SPAN) & (F.col("status_code") == "ERROR"))
        .groupBy("tool_name", "error_type", "status_message")
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct(_session()).alias("sessions"))
    )


def approx_daily_active_sessions(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions and exact events per UTC day and cwd.

    HyperLogLog sketches merge across tasks, so no task ever holds the
    set of session ids of a day. A sketch grows with what it counts: most
    projects have few sessions a day, and many projects fit in a task's memory.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sessions = F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k))
    return (
        log.filter(F.col("time").isNotNull())
        .groupBy(utc_day_of_ms(F.col("time")).alias("day"), "cwd")
        .agg(sessions.alias("sessions"), F.count(F.lit(1)).alias("events"))
    )


def event_type_counts(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Raw rows, kept events and invalid payloads per UTC day and type."""
    r = raw.select(utc_day_of_ts(F.col("received_at")).alias("day"), "type", F.lit(1).alias("r"), F.lit(0).alias("e"), F.lit(0).alias("i"))
    e = log.select(
        utc_day_of_ts(F.col("received_at")).alias("day"), "type", F.lit(0).alias("r"), F.lit(1).alias("e"),
        F.when(F.col("valid"), 0).otherwise(1).alias("i"),
    )
    return r.unionByName(e).groupBy("day", "type").agg(
        F.sum("r").cast("bigint").alias("raw_rows"),
        F.sum("e").cast("bigint").alias("events"),
        F.sum("i").cast("bigint").alias("invalid"),
    )


def seq_gap_report(log: DataFrame, block: int = 4096) -> DataFrame:
    """Holes in each session's seq numbering."""
    keyed = log.select(*SESSION_KEY, "seq")
    prev = running_max_before(keyed, SESSION_KEY, ["seq"], F.floor(F.col("seq") / F.lit(block)), "seq", "after_seq")
    return prev.filter(F.col("seq") - F.col("after_seq") > 1).select(
        *SESSION_KEY, "after_seq", F.col("seq").alias("before_seq"), (F.col("seq") - F.col("after_seq") - 1).alias("missing")
    )


def late_event_report(raw: DataFrame) -> DataFrame:
    """Rows received after a later event of their session, and re-delivered copies.

    The running maximum of earlier-received seqs is a blocked scan by hour of
    arrival, so one busy session is spread over many tasks.
    """
    copies = Window.partitionBy(*SESSION_KEY, "seq").orderBy("received_at")
    rows = raw.select(*SESSION_KEY, "seq", "received_at").withColumn("_copy", F.row_number().over(copies))
    hour = F.floor(F.unix_micros(F.col("received_at")) / F.lit(MS_PER_HOUR * 1000))
    seen = running_max_before(rows, SESSION_KEY, ["received_at", "seq", "_copy"], hour, "seq", "max_seen_seq")
    late = seen.filter(F.col("seq") <= F.col("max_seen_seq"))
    first_seen = rows.groupBy(*SESSION_KEY, F.col("seq").alias("max_seen_seq")).agg(F.min("received_at").alias("_first_at"))
    late = join_on(late, first_seen, [*SESSION_KEY, "max_seen_seq"], "left")
    return late.select(
        *SESSION_KEY,
        "seq",
        "received_at",
        F.when(F.col("_copy") > 1, F.lit("duplicate")).otherwise(F.lit("out_of_order")).alias("kind"),
        "max_seen_seq",
        F.floor((F.unix_micros("received_at") - F.unix_micros("_first_at")) / F.lit(1000)).cast("bigint").alias("delay_ms"),
    )


def cap_backlog(log: DataFrame, max_events: int = 10_000) -> DataFrame:
    """Events kept and dropped per session when only the newest ``max_events`` are kept."""
    idx = row_index(log.select(*SESSION_KEY, "seq"), SESSION_KEY, "seq", "_i")
    totals = idx.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("_total"))
    kept = join_on(idx, totals, SESSION_KEY).filter(F.col("_i") >= F.col("_total") - F.lit(max_events))
    return kept.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("kept"),
        (F.max("_total") - F.count(F.lit(1))).alias("dropped"),
        F.min("seq").alias("min_kept_seq"),
    )


def session_id_collisions(log: DataFrame) -> DataFrame:
    """Session ids used under more than one cwd, with event counts.

    Part keys and the span table treat such sessions apart, while the
    exported conversation id (the session id alone) merges them; this lists
    where that happens.
    """
    per = log.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("events"))
    return (
        per.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("n_cwds"),
            F.sum("events").alias("events"),
            F.sort_array(F.flatten(F.collect_list(F.array(F.col("cwd"))))).alias("cwds"),
        )
        .filter(F.col("n_cwds") > 1)
    )


def delegation_tree_usage(spans: DataFrame, lineage: DataFrame) -> DataFrame:
    """Turns, tool calls and tokens of each root session with all that it delegated to.

    A session without a header, or in a cyclic chain, is a root of its own.
    Every session adds to one tree, so the trees' tokens are those of all spans.
    """
    is_chat, is_tool = F.col("name") == "chat", F.col("name") == "execute_tool"
    tokens = lambda c: F.sum(F.when(is_chat, F.coalesce(c, F.lit(0))).otherwise(0)).cast("bigint").alias(c)
    used = spans.groupBy(*SESSION_KEY).agg(
        F.count_if(F.col("name") == "gen_ai.turn").alias("turns"), F.count_if(is_tool).alias("tools"),
        F.count_if(is_tool & (F.col("status_code") == "ERROR")).alias("failed_tools"), tokens("input_tokens"), tokens("output_tokens"),
    )
    alone = F.coalesce("cyclic", F.lit(True))
    both = join_on(lineage.select(*SESSION_KEY, "root_id", "depth", "cyclic"), used, SESSION_KEY, "full").select(
        F.when(alone, F.col("session_id")).otherwise(F.col("root_id")).alias("root_id"), F.when(alone, 0).otherwise(F.col("depth")).alias("depth"),
        "turns", "tools", "failed_tools", "input_tokens", "output_tokens",
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return both.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("depth").cast("int").alias("max_depth"),
        *[total(c).alias(c) for c in ("turns", "tools", "failed_tools", "input_tokens", "output_tokens")],
        total(F.when(F.col("depth") > 0, F.col("output_tokens"))).alias("delegated_output_tokens"),
    )


# Usage per delegation tree, over tables ``spans`` and ``lineage``.
DELEGATION_TREES_SQL = """
WITH s AS (
  SELECT coalesce('c' || cwd, 'n') AS c, session_id, count(*) FILTER (WHERE name = 'gen_ai.turn') AS turns,
         count(*) FILTER (WHERE name = 'execute_tool') AS tools,
         count(*) FILTER (WHERE name = 'execute_tool' AND status_code = 'ERROR') AS failed,
         coalesce(sum(input_tokens) FILTER (WHERE name = 'chat'), 0) AS i, coalesce(sum(output_tokens) FILTER (WHERE name = 'chat'), 0) AS o
  FROM spans GROUP BY ALL
), l AS (
  SELECT coalesce('c' || cwd, 'n') AS c, session_id, CASE WHEN cyclic THEN session_id ELSE root_id END AS root_id,
         CASE WHEN cyclic THEN 0 ELSE depth END AS depth
  FROM lineage
)
SELECT coalesce(l.root_id, s.session_id) AS root_id, count(*) AS sessions, max(coalesce(l.depth, 0)) AS max_depth,
       coalesce(sum(turns), 0) AS turns, coalesce(sum(tools), 0) AS tools, coalesce(sum(failed), 0) AS failed_tools,
       coalesce(sum(i), 0) AS input_tokens, coalesce(sum(o), 0) AS output_tokens,
       coalesce(sum(o) FILTER (WHERE l.depth > 0), 0) AS delegated_output_tokens
FROM l FULL JOIN s ON s.c = l.c AND s.session_id = l.session_id
GROUP BY 1
"""
