"""Span jobs read the event feed once and parse each payload once, however many span kinds they need."""

import datetime as dt

import pytest

from trajlake.operators import spans as S
from trajlake.operators.log import ingest_event_log
from trajlake.operators.typed import typed_rows

RAW = "session_id string, cwd string, seq bigint, time bigint, type string, data string, received_at timestamp"


def log(spark):
    """A made-up session: a turn with one tool call, and a call that misses its name."""
    events = [
        ("turn/start", '{"turn":1}'), ("step/start", '{"turn":1,"step":1}'),
        ("tool/call", '{"turn":1,"step":1,"callId":"a","name":"grep"}'), ("tool/call", '{"turn":1,"step":1,"callId":"b"}'),
    ]
    at = dt.datetime(2026, 3, 2)
    return ingest_event_log(spark.createDataFrame([("night-audit", "/srv/made-up", i, 1000 + i, t, d, at) for i, (t, d) in enumerate(events)], RAW))


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_payloads_are_not_sorted_before_their_shuffle(spark):
    assert "WindowGroupLimit" not in plan(log(spark).drop("n_copies"))


def test_incomplete_payloads_are_dropped_without_another_parse(spark):
    rows = typed_rows(log(spark))
    assert [r.seq for r in rows.orderBy("seq").collect()] == [0, 1, 2]
    assert plan(rows).count("from_json(StructField") == 1


@pytest.mark.parametrize("job, found", [
    (S.drain_open_spans, 3),
    (lambda rows: S.live_span_status(rows, 2000), 1),
    (S.tool_spans_for_reports, 1),
    (lambda rows: S.chat_spans_for_reports(rows, context=True), 1),
], ids=["drain", "live", "tools", "chats"])
def test_spans_come_from_stored_rows(spark, job, found):
    spans = job(log(spark))
    assert spans.count() == found
    assert "from_json" not in plan(spans)
