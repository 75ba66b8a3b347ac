"""Span table: the per-session event fold restated as windows.

An agent session is folded event by event into turn spans (``gen_ai.turn``),
model-step spans (``chat``) and tool spans (``execute_tool``). Here the same
semantics are computed for all sessions at once:

* Rows are ordered by ``seq`` within a session, never by time.
* Turn, step and tool rows all carry their turn number, so the typed rows
  are shuffled once on ``(cwd, session_id, turn)`` and every later window
  (per turn, per step group) reuses that partitioning. A session with very
  many turns is therefore spread over many tasks.
* Tool calls and results pair on ``(session, call_id)``; only tool rows take
  that second shuffle.
* The model context is session-wide, so it is looked up with a blocked
  as-of scan (``trajlake.functions.scan.asof_last``).

"next turn end" (``nte``) is a running minimum in descending seq order, so no
window needs an unbounded-following frame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from trajlake import SESSION_KEY
from trajlake.functions.ids import span_id, trace_id
from trajlake.functions.joins import join_on
from trajlake.functions.scan import asof_last
from trajlake.functions.text import truncate_utf16

TURN_START = "turn/start"
TURN_END = "turn/end"
STEP_START = "step/start"
STEP_END = "step/end"
CHUNK = "assistant/chunk"
MESSAGE = "assistant/message"
TOOL_CALL = "tool/call"
TOOL_RESULT = "tool/result"
CONTEXT = "request/context"

TURN_SPAN = "gen_ai.turn"
CHAT_SPAN = "chat"
TOOL_SPAN = "execute_tool"

MAX_TOOL_ARGUMENTS = 8192
DANGLING_TOOL_MESSAGE = "turn ended before tool/result"

SPAN_COLUMNS = [
    "cwd", "session_id", "name", "open_seq", "close_seq", "start_ms", "end_ms", "closed_by",
    "status_code", "status_message", "turn", "step", "end_reason", "provider", "model",
    "input_tokens", "output_tokens", "cache_read_tokens", "cache_write_tokens", "chunks",
    "text_units", "reasoning_units", "tool_call_delta_units", "tool_name", "call_id",
    "tool_arguments", "error_type", "parent_name", "parent_open_seq", "span_id", "trace_id",
    "parent_span_id",
]

_UNB = Window.unboundedPreceding
_CUR = Window.currentRow


def classify_tool_results(typed: DataFrame) -> DataFrame:
    """Call id, failure flag, status and error type of every tool result.

    Only the first content entry is read; a result with empty content gives
    no row. A result fails when it carries an ``error`` object or its first
    content entry says ``isError``.
    """
    r = typed.filter((F.col("type") == TOOL_RESULT) & F.col("has_content"))
    failed = F.col("has_error") | F.coalesce(F.col("result_is_error"), F.lit(False))
    return r.select(
        *SESSION_KEY,
        "seq",
        "time",
        F.col("result_call_id").alias("call_id"),
        failed.alias("failed"),
        F.when(failed, F.lit("ERROR")).otherwise(F.lit("UNSET")).alias("status_code"),
        F.when(
            F.col("has_error"),
            F.concat(F.coalesce("error_name", F.lit("undefined")), F.lit(": "), F.coalesce("error_code", F.lit("undefined"))),
        )
        .when(failed, F.lit("tool result isError"))
        .alias("status_message"),
        F.when(failed, F.coalesce("error_name", F.lit("ToolError"))).alias("error_type"),
    )


def _turn_rows(typed: DataFrame, max_args: int) -> DataFrame:
    """Turn, step and tool-call rows with their per-turn window columns."""
    rows = typed.filter(
        F.col("type").isin(TURN_START, TURN_END, STEP_START, CHUNK, MESSAGE, STEP_END, TOOL_CALL)
    ).select(
        *SESSION_KEY, "turn", "step", "seq", "time", "type", "chunk_type", "chunk_units",
        "input_tokens", "output_tokens", "cache_read_tokens", "cache_write_tokens",
        "call_id", "tool_name", truncate_utf16(F.col("arguments"), max_args).alias("arguments"),
        "reason_kind",
    )
    by_turn = Window.partitionBy(*SESSION_KEY, "turn")
    later = by_turn.orderBy(F.col("seq").desc()).rowsBetween(_UNB, -1)
    earlier = by_turn.orderBy("seq").rowsBetween(_UNB, -1)
    is_turn_row = F.col("type").isin(TURN_START, TURN_END)
    rows = (
        rows.withColumn("_nte", F.min(F.when(F.col("type") == TURN_END, F.struct("seq", "time"))).over(later))
        .withColumn(
            "_next_turn_row",
            F.last(F.when(is_turn_row, F.struct("type", "seq", "time", "reason_kind")), ignorenulls=True).over(later),
        )
        .withColumn("_prev_turn_row", F.last(F.when(is_turn_row, F.struct("type", "seq")), ignorenulls=True).over(earlier))
    )
    return rows.select(
        "*",
        F.col("_nte.seq").alias("nte_seq"),
        F.col("_nte.time").alias("nte_ms"),
        F.when(F.col("_prev_turn_row.type") == TURN_START, F.col("_prev_turn_row.seq")).alias("turn_parent"),
    )


def _turn_spans(rows: DataFrame) -> DataFrame:
    nxt = F.col("_next_turn_row")
    closed_by = (
        F.when(nxt["type"] == TURN_END, F.lit("own_end"))
        .when(nxt["type"] == TURN_START, F.lit("superseded"))
        .otherwise(F.lit("open"))
    )
    return rows.filter(F.col("type") == TURN_START).select(
        *SESSION_KEY,
        F.lit(TURN_SPAN).alias("name"),
        "turn",
        F.lit(None).cast("bigint").alias("step"),
        F.col("seq").alias("open_seq"),
        nxt["seq"].alias("close_seq"),
        F.col("time").alias("start_ms"),
        nxt["time"].alias("end_ms"),
        closed_by.alias("closed_by"),
        F.when(nxt["type"] == TURN_END, nxt["reason_kind"]).alias("end_reason"),
        F.lit("UNSET").alias("status_code"),
        F.lit(None).cast("string").alias("status_message"),
        F.lit(None).cast("string").alias("parent_name"),
        F.lit(None).cast("bigint").alias("parent_open_seq"),
        F.lit(TURN_SPAN).alias("root_name"),
        F.col("seq").alias("root_open_seq"),
    )


def _step_rows(rows: DataFrame) -> DataFrame:
    """Turn-level rows with their step-group window columns added.

    The group is ``(session, turn, nte, step)``: rows after a turn end start
    a new group, because that end closed every open step of the turn. Turn
    rows have no step, so they sit in groups of their own and open nothing.
    """
    steps = rows
    group = Window.partitionBy(*SESSION_KEY, "turn", "nte_seq", "step")
    earlier = group.orderBy("seq").rowsBetween(_UNB, -1)
    upto = group.orderBy("seq").rowsBetween(_UNB, _CUR)
    later = group.orderBy(F.col("seq").desc()).rowsBetween(_UNB, -1)
    is_call = F.col("type") == TOOL_CALL
    steps = steps.withColumn("_prev", F.last(F.when(~is_call, F.col("type")), ignorenulls=True).over(earlier))
    is_open = (~is_call) & (
        (F.col("type") == STEP_START)
        | (F.col("type").isin(CHUNK, MESSAGE) & (F.col("_prev").isNull() | (F.col("_prev") == STEP_END)))
    )
    is_end = F.col("type") == STEP_END
    steps = steps.withColumn("is_open", is_open)
    return (
        steps.withColumn(
            "_span",
            F.last(
                F.when(F.col("is_open"), F.struct(F.col("seq").alias("open_seq"), F.col("turn_parent"))),
                ignorenulls=True,
            ).over(upto),
        )
        .withColumn(
            "_state",
            F.last(F.when(F.col("is_open"), F.lit("open")).when(is_end, F.lit("end")), ignorenulls=True).over(upto),
        )
        .withColumn(
            "_next_close",
            F.last(
                F.when(F.col("is_open") | is_end, F.struct("seq", "time", is_end.alias("is_end"))),
                ignorenulls=True,
            ).over(later),
        )
    )


def _last_value(field: str) -> F.Column:
    """Last reported value of a usage field among a span's messages."""
    return F.max_by(F.col(field), F.when((F.col("type") == MESSAGE) & F.col(field).isNotNull(), F.col("seq")))


def _chat_spans(steps: DataFrame) -> DataFrame:
    chat_rows = steps.filter(F.col("type").isin(STEP_START, CHUNK, MESSAGE, STEP_END) & F.col("_span").isNotNull())
    is_chunk = F.col("type") == CHUNK

    def units(kind: str) -> F.Column:
        return F.sum(F.when(is_chunk & (F.col("chunk_type") == kind), F.col("chunk_units")).otherwise(F.lit(0)))

    agg = chat_rows.groupBy(*SESSION_KEY, "turn", "nte_seq", "step", F.col("_span.open_seq").alias("open_seq")).agg(
        F.max(
            F.when(
                F.col("is_open"),
                F.struct(
                    F.col("time").alias("open_ms"),
                    F.col("type").alias("open_type"),
                    F.col("turn_parent"),
                    F.col("_next_close").alias("next_close"),
                ),
            )
        ).alias("_op"),
        F.max("nte_ms").alias("nte_ms"),
        F.count_if(is_chunk).cast("bigint").alias("_chunks"),
        units("text").cast("bigint").alias("_text"),
        units("reasoning").cast("bigint").alias("_reasoning"),
        units("tool_call").cast("bigint").alias("_tool_call"),
        _last_value("input_tokens").alias("input_tokens"),
        _last_value("output_tokens").alias("output_tokens"),
        _last_value("cache_read_tokens").alias("cache_read_tokens"),
        _last_value("cache_write_tokens").alias("cache_write_tokens"),
    )
    nc = F.col("_op.next_close")
    closed_by = (
        F.when(nc.isNotNull(), F.when(nc["is_end"], F.lit("own_end")).otherwise(F.lit("superseded")))
        .when(F.col("nte_seq").isNotNull(), F.lit("turn_end"))
        .otherwise(F.lit("open"))
    )
    own = closed_by == "own_end"
    parent = F.col("_op.turn_parent")
    return agg.select(
        *SESSION_KEY,
        F.lit(CHAT_SPAN).alias("name"),
        "turn",
        "step",
        "open_seq",
        F.coalesce(nc["seq"], F.col("nte_seq")).alias("close_seq"),
        F.col("_op.open_ms").alias("start_ms"),
        F.when(nc.isNotNull(), nc["time"]).otherwise(F.col("nte_ms")).alias("end_ms"),
        closed_by.alias("closed_by"),
        (F.col("_op.open_type") != STEP_START).alias("implicit"),
        F.lit("UNSET").alias("status_code"),
        F.lit(None).cast("string").alias("status_message"),
        "input_tokens",
        "output_tokens",
        "cache_read_tokens",
        "cache_write_tokens",
        F.when(own, F.col("_chunks")).alias("chunks"),
        F.when(own, F.col("_text")).alias("text_units"),
        F.when(own, F.col("_reasoning")).alias("reasoning_units"),
        F.when(own, F.col("_tool_call")).alias("tool_call_delta_units"),
        F.when(parent.isNotNull(), F.lit(TURN_SPAN)).alias("parent_name"),
        parent.alias("parent_open_seq"),
        F.when(parent.isNotNull(), F.lit(TURN_SPAN)).otherwise(F.lit(CHAT_SPAN)).alias("root_name"),
        F.coalesce(parent, F.col("open_seq")).alias("root_open_seq"),
    )


def _tool_spans(steps: DataFrame, results: DataFrame) -> DataFrame:
    open_chat = F.col("_state") == "open"
    calls = steps.filter(F.col("type") == TOOL_CALL).select(
        *SESSION_KEY, "call_id", "tool_name", "turn", "step", "seq", "time", "arguments", "type",
        "nte_seq", "nte_ms", "turn_parent",
        F.when(open_chat, F.col("_span.open_seq")).alias("chat_parent"),
        F.when(open_chat, F.col("_span.turn_parent")).alias("chat_turn_parent"),
    )
    res = results.filter(F.col("call_id").isNotNull()).select(
        *SESSION_KEY, "call_id", "seq", "time", F.lit(TOOL_RESULT).alias("type"),
        F.col("status_code").alias("r_status_code"),
        F.col("status_message").alias("r_status_message"),
        F.col("error_type").alias("r_error_type"),
    )
    u = calls.unionByName(res, allowMissingColumns=True)
    by_call = Window.partitionBy(*SESSION_KEY, "call_id").orderBy("seq")
    nxt_struct = F.struct("type", "seq", "time", "r_status_code", "r_status_message", "r_error_type")
    u = u.withColumn("_next", F.lead(nxt_struct).over(by_call)).filter(F.col("type") == TOOL_CALL)
    nxt = F.col("_next")
    nxt_first = nxt.isNotNull() & (F.col("nte_seq").isNull() | (nxt["seq"] < F.col("nte_seq")))
    by_result = nxt_first & (nxt["type"] == TOOL_RESULT)
    closed_by = (
        F.when(nxt_first, F.when(nxt["type"] == TOOL_RESULT, F.lit("own_end")).otherwise(F.lit("superseded")))
        .when(F.col("nte_seq").isNotNull(), F.lit("turn_end"))
        .otherwise(F.lit("open"))
    )
    at_turn_end = (~nxt_first | nxt.isNull()) & F.col("nte_seq").isNotNull()
    chat_p = F.col("chat_parent")
    turn_p = F.col("turn_parent")
    return u.select(
        *SESSION_KEY,
        F.lit(TOOL_SPAN).alias("name"),
        "call_id",
        "tool_name",
        "turn",
        "step",
        F.col("seq").alias("open_seq"),
        F.when(nxt_first, nxt["seq"]).otherwise(F.col("nte_seq")).alias("close_seq"),
        F.col("time").alias("start_ms"),
        F.when(nxt_first, nxt["time"]).otherwise(F.col("nte_ms")).alias("end_ms"),
        closed_by.alias("closed_by"),
        F.when(by_result, nxt["r_status_code"]).when(at_turn_end, F.lit("ERROR")).otherwise(F.lit("UNSET")).alias("status_code"),
        F.when(by_result, nxt["r_status_message"]).when(at_turn_end, F.lit(DANGLING_TOOL_MESSAGE)).alias("status_message"),
        F.when(by_result, nxt["r_error_type"]).alias("error_type"),
        F.col("arguments").alias("tool_arguments"),
        F.when(chat_p.isNotNull(), F.lit(CHAT_SPAN)).when(turn_p.isNotNull(), F.lit(TURN_SPAN)).alias("parent_name"),
        F.coalesce(chat_p, turn_p).alias("parent_open_seq"),
        F.when(chat_p.isNotNull(), F.when(F.col("chat_turn_parent").isNotNull(), F.lit(TURN_SPAN)).otherwise(F.lit(CHAT_SPAN)))
        .when(turn_p.isNotNull(), F.lit(TURN_SPAN))
        .otherwise(F.lit(TOOL_SPAN))
        .alias("root_name"),
        F.when(chat_p.isNotNull(), F.coalesce(F.col("chat_turn_parent"), chat_p))
        .when(turn_p.isNotNull(), turn_p)
        .otherwise(F.col("seq"))
        .alias("root_open_seq"),
    )


class SpanFrames:
    """The three span kinds of a typed event table, superseded spans included.

    Built from one shuffle of the typed rows on (session, turn). With
    ``keep_rows`` (a checkpoint or a cache) the windowed frame is stored once,
    so the turn, chat and tool branches read it instead of each recomputing
    the shuffle and sorts; a checkpoint keeps its hash partitioning, so the
    chat aggregation needs no new exchange.
    """

    def __init__(
        self,
        typed: DataFrame,
        max_args: int = MAX_TOOL_ARGUMENTS,
        keep_rows: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.typed = typed
        steps = _step_rows(_turn_rows(typed, max_args))
        if keep_rows is not None:
            steps = keep_rows(steps)
        self.rows = steps
        self.turns = _turn_spans(steps)
        self.chats = _chat_spans(steps)
        self.results = classify_tool_results(typed)
        self.tools = _tool_spans(steps, self.results)

    def _contexts(self) -> DataFrame:
        return self.typed.filter(F.col("type") == CONTEXT).select(
            *SESSION_KEY, "seq", F.struct(F.col("seq").alias("context_seq"), "provider", "model").alias("ctx")
        )

    def model_context(self) -> DataFrame:
        """Provider and model in force when each chat span opens."""
        openers = self.chats.select(*SESSION_KEY, "open_seq")
        found = asof_last(openers, self._contexts(), SESSION_KEY, "open_seq", "seq", "ctx", "ctx")
        return found.select(
            *SESSION_KEY, "open_seq",
            F.col("ctx.context_seq").alias("context_seq"),
            F.col("ctx.provider").alias("provider"),
            F.col("ctx.model").alias("model"),
        )

    def chats_with_context(self) -> DataFrame:
        """Chat spans with the provider and model in force when each opened.

        The chat rows ride through the as-of scan themselves, so no join
        brings the context back to them.
        """
        found = asof_last(self.chats, self._contexts(), SESSION_KEY, "open_seq", "seq", "ctx", "_ctx")
        return found.select(*self.chats.columns, "_ctx.context_seq", "_ctx.provider", "_ctx.model")


def turn_spans(typed: DataFrame) -> DataFrame:
    """One row per turn start: how and when it closed, with its end reason."""
    return SpanFrames(typed).turns.select(
        *SESSION_KEY, "turn", "open_seq", "close_seq", "start_ms", "end_ms", "closed_by", "end_reason", "status_code"
    )


def chat_spans(typed: DataFrame) -> DataFrame:
    """One row per opened model step, superseded ones included."""
    return SpanFrames(typed).chats.select(
        *SESSION_KEY, "turn", "step", "open_seq", "close_seq", "start_ms", "end_ms", "closed_by", "implicit"
    )


def tool_spans(typed: DataFrame, max_args: int = MAX_TOOL_ARGUMENTS) -> DataFrame:
    """One row per tool call, paired with its result or closed by its turn's end."""
    return SpanFrames(typed, max_args).tools.select(
        *SESSION_KEY, "call_id", "tool_name", "turn", "step", "open_seq", "close_seq", "start_ms", "end_ms",
        "closed_by", "status_code", "status_message", "error_type", F.col("tool_arguments").alias("arguments"),
    )


def step_model_context(typed: DataFrame) -> DataFrame:
    """As-of lookup of the model context for every chat span."""
    return SpanFrames(typed).model_context()


def span_parents(typed: DataFrame) -> DataFrame:
    """Parent and trace root of every chat and tool span, superseded ones included."""
    f = SpanFrames(typed)
    cols = [*SESSION_KEY, "name", "open_seq", "parent_name", "parent_open_seq", "root_name", "root_open_seq"]
    return f.chats.select(*cols).unionByName(f.tools.select(*cols))


def chunk_totals(typed: DataFrame) -> DataFrame:
    """Chunk count and UTF-16 lengths per chat span, reported only by its own end."""
    return SpanFrames(typed).chats.select(
        *SESSION_KEY, "open_seq", "chunks", "text_units", "reasoning_units", "tool_call_delta_units"
    )


def step_usage(typed: DataFrame) -> DataFrame:
    """Last reported token counts per chat span, last-wins per field."""
    return SpanFrames(typed).chats.select(
        *SESSION_KEY, "open_seq", "input_tokens", "output_tokens", "cache_read_tokens", "cache_write_tokens"
    )


def dangling_span_closures(typed: DataFrame) -> DataFrame:
    """Chat and tool spans closed by their turn's end instead of their own end."""
    f = SpanFrames(typed)
    cols = [*SESSION_KEY, "name", "open_seq", "turn", F.col("close_seq").alias("closing_seq"), "status_code", "status_message"]
    return (
        f.chats.filter(F.col("closed_by") == "turn_end").select(*cols)
        .unionByName(f.tools.filter(F.col("closed_by") == "turn_end").select(*cols))
    )


def session_last_time(log: DataFrame) -> DataFrame:
    """Greatest event time per session (the default drain time)."""
    return log.groupBy(*SESSION_KEY).agg(F.max("time").alias("last_ms"))


def all_spans(f: SpanFrames) -> DataFrame:
    """Turn, chat and tool spans in one frame, superseded and open ones included."""
    chats = f.chats_with_context()
    return (
        f.turns.unionByName(chats.drop("implicit", "nte_seq"), allowMissingColumns=True)
        .unionByName(f.tools, allowMissingColumns=True)
    )


def with_ids(spans: DataFrame) -> DataFrame:
    """Spans with their own, their trace's and their parent's id."""
    cwd, sid = F.col("cwd"), F.col("session_id")
    return spans.withColumns(
        {
            "span_id": span_id(cwd, sid, F.col("name"), F.col("open_seq")),
            "trace_id": trace_id(cwd, sid, F.col("root_name"), F.col("root_open_seq")),
            "parent_span_id": span_id(cwd, sid, F.col("parent_name"), F.col("parent_open_seq")),
        }
    )


def drain(spans: DataFrame, last_times: DataFrame | None, at_ms: int | None = None) -> DataFrame:
    """Close every span still open: at ``at_ms``, or at its session's last event time.

    The spans are read once: every row takes its session's last time in one
    left join (one row per session on the right, so AQE broadcasts it when
    it is small and otherwise sort-merges with skew splitting), and only
    open rows change.
    """
    is_open = F.col("closed_by") == "open"
    if at_ms is None:
        rows = join_on(spans, last_times.select(*SESSION_KEY, "last_ms"), SESSION_KEY, "left")
        end = F.col("last_ms")
    else:
        rows = spans
        end = F.lit(at_ms).cast("bigint")
    drained = {
        "end_ms": end,
        "closed_by": F.lit("drain"),
        "close_seq": F.lit(None).cast("bigint"),
        "status_code": F.lit("UNSET"),
        "status_message": F.lit(None).cast("string"),
    }
    return rows.select(
        *[F.when(is_open, drained[c]).otherwise(F.col(c)).alias(c) if c in drained else F.col(c) for c in spans.columns]
    )


SPAN_INPUT_COLUMNS = [
    "cwd", "session_id", "seq", "time", "type", "turn", "step", "provider", "model", "chunk_type", "chunk_units",
    "input_tokens", "output_tokens", "cache_read_tokens", "cache_write_tokens", "call_id", "tool_name",
    "result_call_id", "result_is_error", "error_name", "error_code", "reason_kind", "has_error", "has_content",
]


def span_input(log: DataFrame, max_args: int = MAX_TOOL_ARGUMENTS, extra: Sequence[str] = ()) -> DataFrame:
    """Every log row reduced to what the span fold reads: no payload text, arguments cut."""
    from trajlake.operators.typed import flatten, parse_all

    flat = flatten(parse_all(log), [F.col("keep"), *extra])
    return flat.select(*SPAN_INPUT_COLUMNS, truncate_utf16(F.col("arguments"), max_args).alias("arguments"), "keep", *extra)


def build_span_table(log: DataFrame, max_args: int = MAX_TOOL_ARGUMENTS) -> DataFrame:
    """The span table of every session: turns, chats and tools, drained and linked.

    Superseded spans are left out; spans still open at a session's last event
    are closed as ``drain`` at the session's greatest event time. The log is
    parsed once into slim rows (lengths instead of text), stored, and
    both the span fold and the drain times read that copy.
    """
    from trajlake.session import cut_lineage, write_once

    slim = write_once(span_input(log, max_args))
    f = SpanFrames(slim.filter(F.col("keep")), max_args, keep_rows=cut_lineage)
    spans = all_spans(f).filter(F.col("closed_by") != "superseded")
    spans = drain(spans, session_last_time(slim))
    return with_ids(spans).select(*SPAN_COLUMNS)


def _without_arguments(log: DataFrame) -> tuple[DataFrame, SpanFrames]:
    """Slim rows of the log and their spans, both stored, so that the log is read and parsed once for all that follows."""
    from trajlake.session import write_once

    slim = write_once(span_input(log).withColumn("arguments", F.lit(None).cast("string")))
    return slim, SpanFrames(slim.filter(F.col("keep")), keep_rows=write_once)


def drain_open_spans(log: DataFrame, at_ms: int | None = None) -> DataFrame:
    """Spans still open at shutdown, closed without error: tools, then steps, then turns."""
    slim, f = _without_arguments(log)
    cols = [*SESSION_KEY, "name", "open_seq", "close_seq", "end_ms", "closed_by", "status_code", "status_message"]
    spans = f.turns.select(*cols).unionByName(f.chats.select(*cols)).unionByName(f.tools.select(*cols))
    drained = drain(spans.filter(F.col("closed_by") == "open"), session_last_time(slim), at_ms)
    order = F.when(F.col("name") == TOOL_SPAN, 1).when(F.col("name") == CHAT_SPAN, 2).otherwise(3).cast("int")
    return drained.select(*SESSION_KEY, "name", "open_seq", "end_ms", "closed_by", "status_code", order.alias("drain_order"))


def live_span_status(log: DataFrame, as_of_ms: int) -> DataFrame:
    """Sessions live and spans open at ``as_of_ms``, in one row.

    A session is live once it has an event at or before ``as_of_ms`` (the log
    has no disposal signal). A span is open when it started at or before
    ``as_of_ms`` and had not ended by then.
    """
    slim, f = _without_arguments(log)
    cols = ["name", "start_ms", "end_ms", "closed_by"]
    spans = f.turns.select(*cols).unionByName(f.chats.select(*cols)).unionByName(f.tools.select(*cols))
    asof = F.lit(as_of_ms).cast("bigint")
    open_now = (
        spans.filter(F.col("closed_by") != "superseded")
        .filter((F.col("start_ms") <= asof) & (F.col("end_ms").isNull() | (F.col("end_ms") > asof)))
        .select("name", F.lit(False).alias("_session"))
    )
    live = (
        slim.filter(F.col("time").isNotNull() & (F.col("time") <= asof))
        .select(*SESSION_KEY)
        .distinct()
        .select(F.lit(None).cast("string").alias("name"), F.lit(True).alias("_session"))
    )
    both = open_now.unionByName(live)
    return both.agg(
        F.count_if(F.col("_session")).cast("bigint").alias("live_sessions"),
        F.count_if(~F.col("_session")).cast("bigint").alias("open_spans"),
        F.count_if(F.col("name") == TURN_SPAN).cast("bigint").alias("open_turns"),
        F.count_if(F.col("name") == CHAT_SPAN).cast("bigint").alias("open_chats"),
        F.count_if(F.col("name") == TOOL_SPAN).cast("bigint").alias("open_tools"),
    )


def tokens_per_conversation(spans: DataFrame) -> DataFrame:
    """Output tokens of chat spans per conversation id, largest first."""
    return (
        spans.filter(F.col("name") == CHAT_SPAN)
        .groupBy(F.col("session_id").alias("conversation_id"))
        .agg(
            F.sum(F.coalesce("output_tokens", F.lit(0))).cast("bigint").alias("output_tokens"),
            F.count(F.lit(1)).alias("n_chats"),
        )
        .orderBy(F.col("output_tokens").desc(), F.col("conversation_id").asc())
    )


def _as_reported(spans: DataFrame, name: str) -> DataFrame:
    is_open = F.col("closed_by") == "open"
    return (
        spans.filter(F.col("closed_by") != "superseded")
        .withColumn("name", F.lit(name))
        .withColumn("closed_by", F.when(is_open, F.lit("drain")).otherwise(F.col("closed_by")))
    )


def chat_spans_for_reports(log: DataFrame, context: bool = False) -> DataFrame:
    """Chat spans as the span table holds them, for reports that read nothing else.

    Token reports read tokens, start times and the model, none of which a
    drain changes, so they skip the span table's drain join, id digests and
    checkpoints and read one lazily built frame. Superseded spans are left
    out and spans still open are labelled ``drain``; their ``end_ms`` stays
    null. With ``context`` the provider and model are attached; the typed rows
    are stored then, since both the spans and the models come from them.
    """
    from trajlake.operators.typed import typed_rows
    from trajlake.session import write_once

    rows = typed_rows(log)
    f = SpanFrames(write_once(rows.drop("arguments")).withColumn("arguments", F.lit(None).cast("string")) if context else rows)
    return _as_reported(f.chats_with_context() if context else f.chats, CHAT_SPAN)


def tool_spans_for_reports(log: DataFrame) -> DataFrame:
    """Tool spans as the span table holds them (see ``chat_spans_for_reports``), from rows stored for the calls and their results."""
    from trajlake.session import write_once

    f = SpanFrames(write_once(span_input(log)).filter(F.col("keep")))
    return _as_reported(f.tools, TOOL_SPAN)
