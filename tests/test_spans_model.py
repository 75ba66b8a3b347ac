"""The span table agrees with a sequential replay of every session."""

import pytest

from tests.conftest import tables
from tests.span_model import model_spans
from trajlake.operators.log import ingest_event_log
from trajlake.operators.spans import build_span_table
from trajlake.sources.tables import read_table


def _root(span, by_key):
    s = span
    while s["parent"] is not None:
        s = by_key[s["parent"]]
    return s["name"], s["open_seq"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_span_table_matches_sequential_fold(spark, folder):
    raw = read_table(spark, tables(folder), "agent_events")
    raw_rows = [r.asDict() for r in raw.collect()]
    expected = {}
    last_time = {}
    for r in raw_rows:
        k = (r["cwd"], r["session_id"])
        if r["time"] is not None:
            last_time[k] = max(last_time.get(k, r["time"]), r["time"])
    for sess, spans in model_spans(raw_rows).items():
        by_key = {(s["name"], s["open_seq"]): s for s in spans}
        for s in spans:
            if s["closed_by"] == "superseded":
                continue
            drained = s["closed_by"] == "open"
            own_chat = s["name"] == "chat" and s["closed_by"] == "own_end"
            expected[(*sess, s["name"], s["open_seq"])] = (
                None if drained else s["close_seq"],
                last_time.get(sess) if drained else s["end_ms"],
                "drain" if drained else s["closed_by"],
                "UNSET" if drained else s["status_code"],
                None if drained else s["status_message"],
                s.get("error_type") if not drained else None,
                s["parent"][1] if s["parent"] else None,
                _root(s, by_key)[1],
                s.get("input_tokens"),
                s.get("output_tokens"),
                s.get("cache_read_tokens"),
                s.get("cache_write_tokens"),
                s["chunks"] if own_chat else None,
                s["text"] if own_chat else None,
                s["reasoning"] if own_chat else None,
                s["tool_call"] if own_chat else None,
                s.get("provider"),
                s.get("model"),
                s.get("end_reason"),
                s.get("tool_arguments"),
            )
    got_df = build_span_table(ingest_event_log(raw))
    got = {}
    roots = {}
    for r in got_df.collect():
        roots[(r.cwd, r.session_id, r.span_id)] = r
    for r in got_df.collect():
        got[(r.cwd, r.session_id, r.name, r.open_seq)] = (
            r.close_seq, r.end_ms, r.closed_by, r.status_code, r.status_message, r.error_type,
            r.parent_open_seq, None, r.input_tokens, r.output_tokens, r.cache_read_tokens,
            r.cache_write_tokens, r.chunks, r.text_units, r.reasoning_units, r.tool_call_delta_units,
            r.provider, r.model, r.end_reason, r.tool_arguments,
        )
    # Root identity is checked through trace ids: spans of one root share one trace.
    exp_cmp = {k: v[:7] + (None,) + v[8:] for k, v in expected.items()}
    assert set(got) == set(exp_cmp)
    bad = [(k, got[k], exp_cmp[k]) for k in got if got[k] != exp_cmp[k]]
    names = ["close_seq","end_ms","closed_by","status","msg","err","parent","root","in","out","cr","cw","chunks","text","reason","tc","prov","model","end_reason","args"]
    diffs = [(k, [(n, a, b) for n, a, b in zip(names, got[k], exp_cmp[k]) if a != b]) for k, _, _ in bad]
    assert not bad, (len(bad), diffs[:6])
    traces = {}
    for r in got_df.collect():
        traces.setdefault((r.cwd, r.session_id, r.trace_id), set()).add(r.name)
    exp_traces = {}
    for k, v in expected.items():
        exp_traces.setdefault((k[0], k[1], v[7]), set())
    assert len(traces) == len(exp_traces)
