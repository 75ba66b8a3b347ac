"""Repair the turn structure of conversations at the least cost.

A good conversation is an optional system turn, then user and assistant in turn,
with an answer to every question; or nothing at all. A row is kept, given the role
that is due (1), or deleted (2), and an empty turn is inserted where one is missing
(5). Blank rows and repeats must go; a truncated row that stays costs 5. The
cheapest edits are found by dynamic programming (Viterbi) over what a conversation
may have reached.

Long conversations are cut into chunks that are worked out at the same time, from
their ends to their starts. A chunk does not know what its successor will cost, so
it starts from speculative costs. After some rows its own costs differ from the true
ones only by a constant, which changes no decision: it has converged. Fix-up passes
rerun just the chunks whose successor turned out to differ by more than that. Then
the edits are traced forward from each state in which a chunk may begin, and stitched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trajlake.functions.joins import join_on
from trajlake.llm.common import flat_map_rows
from trajlake.session import write_once

#: Rows of a conversation that are worked out together; shifted, the row number gives the chunk.
CHUNK_BITS = 14

ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# What a conversation has reached: nothing, a system turn, a question, an answer.
NOTHING, SYSTEM, QUESTION, ANSWER = STATES = range(4)
#: The role due in each state, and the state that it leads to.
DUE = ("user", "user", "assistant", "user")
THEN = (QUESTION, QUESTION, ANSWER, QUESTION)
#: Roles that may follow each other, by their initials.
LEGAL = {"su", "ua", "au"}

#: A row's code: its role's initial, x for any other role; upper-case if truncated; or that it must go.
MUST_GO = "-"


def _moves(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a row: their initial, cost and the state after them."""
    moves = [("D", DELETE_COST, state)]
    if code != MUST_GO:
        cost = TRUNCATED_COST if code.isupper() else 0
        if code.lower() == DUE[state][0]:
            moves.append(("K", cost, THEN[state]))
        elif code.lower() == "s" and state == NOTHING:
            moves.append(("K", cost, SYSTEM))
        moves.append(("R", cost + ROLE_COST, THEN[state]))
    return moves


MOVES = {code: [_moves(code, q) for q in STATES] for code in MUST_GO + "suaxSUAX"}


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs to the end from each state where turns may be inserted first."""
    for _ in STATES:
        costs = [min(c, INSERT_COST + costs[THEN[q]]) for q, c in enumerate(costs)]
    return costs


#: Costs from each state when no row is left: a system turn or a question can't be the last.
AT_END = _with_inserts([0, 1 << 20, 1 << 20, 0])


def backward(codes: str, end: list[int]) -> list[list[int]]:
    """Costs to the end from each state, before each row and after the last, where they are ``end``."""
    costs = [end]
    for code in reversed(codes):
        after = costs[-1]
        costs.append(_with_inserts([min(cost + after[then] for _, cost, then in MOVES[code][q]) for q in STATES]))
    return costs[::-1]


def shape(costs: list[int]) -> list[int]:
    """Costs without their common constant."""
    return [c - min(costs) for c in costs]


def trace(codes: str, end: list[int], is_last: bool, states: list[int]) -> list[dict | None]:
    """From each of ``states`` the cheapest edits, of equals the least in ASCII; the roles that they give, their cost and the state after them."""
    costs = backward(codes, end)
    traces = [None] * len(STATES)
    for first in states:
        edits, roles, total, state, at = [], [], 0, first, 0
        while at < len(codes) or is_last and state not in (NOTHING, ANSWER):
            moves = [("I", INSERT_COST, THEN[state])] + (MOVES[codes[at]][state] if at < len(codes) else [])
            after = lambda m: costs[at + (m[0] != "I")][m[2]]
            edit, cost, then = min(m for m in moves if m[1] + after(m) == costs[at][state])
            edits.append(edit)
            roles.append(DUE[state][0] if edit in "IR" else " ")
            total, state, at = total + cost, then, at + (edit != "I")
        traces[first] = {"edits": "".join(edits), "roles": "".join(roles), "cost": total, "then": state}
    return traces


def find_faults(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows in order, numbered by ``at``; and what is wrong with each.

    Rows are ordered by conversation, turn (null first), role and text. The first
    fault counts: blank without a character other than white space, duplicate
    if role and text occurred before in the conversation, truncated if its last such
    character ends no sentence.
    """
    known = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), known("role"), known("text"))
    dealt = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    ordered = write_once(dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))

    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    rows = ordered.withColumns({"initial": initial}).join(firsts, "at", "left")
    return ordered, write_once(rows.select("conv_id", "turn", "at", "initial", fault.alias("fault")))


def cut_chunks(rows: DataFrame) -> DataFrame:
    """Runs of a conversation's rows: ``codes`` and ``initials`` in order, and the chunks before and after, if any."""
    code = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    chunks = rows.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk")).agg(
        F.min("at").alias("first_at"), F.array_sort(F.collect_list(F.struct("at", code.alias("code"), "initial"))).alias("rows")
    )
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    return write_once(
        chunks.select(
            "conv_id", "chunk", "first_at", F.array_join("rows.code", "").alias("codes"), F.array_join("rows.initial", "").alias("initials"),
            F.lag("chunk").over(in_order).alias("before"), F.lead("chunk").over(in_order).alias("after"),
        )
    )


def converged_ends(chunks: DataFrame) -> DataFrame:
    """For each chunk that has a successor, the costs at its ``end``, right but for a constant."""
    kind = chunks.schema["conv_id"].dataType.simpleString()

    def work_out(conv_id, chunk: int, codes: str, end: list[int]) -> Iterator[tuple]:
        yield conv_id, chunk, end, shape(backward(codes, end)[0])

    start_of = lambda rows: flat_map_rows(
        rows.select("conv_id", "chunk", "codes", "end"), f"conv_id {kind}, chunk long, end array<int>, start array<int>", work_out
    )
    long = chunks.filter("before is not null or after is not null")
    guess = F.array(*map(F.lit, AT_END))
    done = write_once(start_of(long.withColumn("end", guess)))
    while True:
        follower = done.select("conv_id", F.col("chunk").alias("after"), F.col("start").alias("true_end"))
        known = join_on(long.select("conv_id", "chunk", "after", "codes"), follower, ["conv_id", "after"])
        known = join_on(known, done, ["conv_id", "chunk"])
        ends = known.select("conv_id", "chunk", F.col("true_end").alias("end"))
        lowest = F.array_min("end")
        stale = write_once(known.filter(F.transform("end", lambda c: c - lowest) != F.col("true_end")).select("conv_id", "chunk", "codes", F.col("true_end").alias("end")))
        if stale.isEmpty():
            return ends
        fixed = start_of(stale)
        done = write_once(join_on(done, stale.select("conv_id", "chunk"), ["conv_id", "chunk"], "left_anti").unionByName(fixed))


def cheapest_edits(chunks: DataFrame) -> DataFrame:
    """The edits of each chunk, the roles that they give, their cost, and how many neighbours in it are illegal."""
    kind = chunks.schema["conv_id"].dataType.simpleString()
    chunks = join_on(chunks, converged_ends(chunks), ["conv_id", "chunk"], "left")

    def traced(conv_id, chunk: int, first_at: int, codes: str, initials: str, before: int | None, after: int | None, end: list[int] | None):
        states = [NOTHING] if before is None else list(STATES)
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        yield conv_id, chunk, first_at, initials[0], initials[-1], illegal, trace(codes, end or AT_END, after is None, states)

    traces = flat_map_rows(
        chunks.select("conv_id", "chunk", "first_at", "codes", "initials", "before", "after", "end"),
        f"conv_id {kind}, chunk long, first_at long, first string, last string, illegal long, "
        "traces array<struct<edits: string, roles: string, cost: long, then: int>>",
        traced,
    )
    traces = write_once(traces)

    def stitched(conv_id, parts: list[dict]) -> Iterator[tuple]:
        state, last = NOTHING, None
        for part in parts:
            yield conv_id, part["chunk"], state, int(last is not None and last + part["first"] not in LEGAL)
            state, last = part["thens"][state], part["last"]

    parts = F.array_sort(F.collect_list(F.struct("chunk", "first", "last", F.col("traces.then").alias("thens"))))
    states = flat_map_rows(traces.groupBy("conv_id").agg(parts.alias("parts")), f"conv_id {kind}, chunk long, state int, seam int", stitched)
    chosen = join_on(traces, states, ["conv_id", "chunk"]).withColumn("trace", F.get("traces", F.col("state")))
    return write_once(
        chosen.select("conv_id", "chunk", "first_at", "trace.edits", "trace.roles", "trace.cost", (F.col("illegal") + F.col("seam")).alias("illegal"))
    )


def apply_edits(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that ``edits`` make of the rows: ``conv_id``, ``at``, ``nth``, ``role`` and ``text``."""
    kind = edits.schema["conv_id"].dataType.simpleString()

    def turns(conv_id, at: int, edits: str, roles: str) -> Iterator[tuple]:
        for nth, (edit, role) in enumerate(zip(edits, roles)):
            if edit != "D":
                yield conv_id, at, nth, edit, {"u": "user", "a": "assistant"}.get(role)
            at += edit != "I"

    made = flat_map_rows(
        edits.select("conv_id", "first_at", "edits", "roles"), f"conv_id {kind}, at long, nth long, edit string, new_role string", turns
    )
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")
    return made.join(ordered.select("at", "role", "text"), "at", "left").select("conv_id", "at", "nth", F.coalesce("new_role", "role").alias("role"), text)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair; and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A null role or text counts as a space, a null ``conv_id`` as a
    conversation of its own. Rows that repeat a turn are ordered by role and text.

    The report has one row per conversation: ``gaps`` in the turn numbers,
    rows by first fault, ``illegal`` neighbours by role, ``cost`` and ``audit``, the
    initials of the edits in order: Keep, Rerole, Delete, Insert. The repaired turns
    are ordered by ``at`` and ``nth``; a conversation of which nothing stays has none.
    """
    ordered, rows = find_faults(turns)
    edits = cheapest_edits(cut_chunks(rows))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "edits")))
    repairs = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(in_order["edits"], "").alias("audit")
    )
    return join_on(faults, repairs, ["conv_id"]), apply_edits(ordered, edits)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by line ends in the order of ``at`` and ``nth``.

    A conversation's turns stream through one task, which holds no more than a batch of them.
    """
    kind = turns.schema["conv_id"]
    schema = pa.schema([("conv_id", to_arrow_type(kind.dataType)), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], type=f.type) for i, f in enumerate(schema)], schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip((current, digest.hexdigest()), schema)], schema=schema)

    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth").select("conv_id", "role", "text")
    return dealt.mapInArrow(run, f"conv_id {kind.dataType.simpleString()}, sha256 string")
