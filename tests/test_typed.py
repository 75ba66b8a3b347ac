"""Payloads of known events as typed columns."""

import json

from trajlake.operators.typed import typed_events


def test_chunk_types_under_both_names(spark):
    chunks = [
        {"type": "text", "text": "ab"}, {"type": "text-delta", "text": "a\U0001f600"}, {"type": "reasoning-delta", "text": "abcd"},
        {"type": "tool_call", "argumentsDelta": "{}"}, {"type": "tool-call-delta", "argumentsDelta": "{\"a\"", "text": "no"}, {"type": "Text-Delta", "text": "x"},
    ]
    rows = [("c", "s", i, 0, "assistant/chunk", json.dumps({"turn": 1, "step": 1, "chunk": c})) for i, c in enumerate(chunks)]
    log = spark.createDataFrame(rows, "cwd string, session_id string, seq long, time long, type string, data string")
    got = [(r.chunk_type, r.chunk_units) for r in typed_events(log).orderBy("seq").collect()]
    assert got == [("text", 2), ("text", 3), ("reasoning", 4), ("tool_call", 2), ("tool_call", 4), ("Text-Delta", 1)]
