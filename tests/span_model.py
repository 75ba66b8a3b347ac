"""A sequential model of the span fold, used as a brute-force check.

It replays each session's events one at a time, the way a live observer
would, and records every span it opens and how it ends.
"""

from __future__ import annotations

import json

KNOWN = {
    "turn/start", "request/context", "step/start", "assistant/chunk", "assistant/message",
    "step/end", "tool/call", "tool/result", "turn/end",
}


def utf16_len(s: str | None) -> int:
    return 0 if s is None else len(s.encode("utf-16-be")) // 2


def truncate(s: str | None, n: int) -> str | None:
    if s is None or utf16_len(s) <= n:
        return s
    raw = s.encode("utf-16-be")[: 2 * n]
    if 0xD8 <= raw[-2] <= 0xDB:
        raw = raw[:-2]
    return raw.decode("utf-16-be")


def dedupe(rows):
    """Keep the earliest received copy of each (cwd, session_id, seq)."""
    best = {}
    for r in rows:
        k = (r["cwd"], r["session_id"], r["seq"])
        rank = (r["received_at"], parse(r["data"]) is None, r["time"] is None)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return [r for _, r in best.values()]


def parse(data):
    if data is None:
        return None
    try:
        v = json.loads(data)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def well_formed(typ, d):
    if d is None:
        return False
    if typ in ("turn/start", "turn/end") and _int(d.get("turn")) is None:
        return False
    if typ in ("step/start", "step/end", "assistant/chunk", "assistant/message", "tool/call"):
        if _int(d.get("turn")) is None or _int(d.get("step")) is None:
            return False
    if typ == "tool/call" and (d.get("callId") is None or d.get("name") is None):
        return False
    if typ == "tool/result":
        m = d.get("message")
        if not isinstance(m, dict) or m.get("content") is None:
            return False
    return True


def fold_session(events, max_args=8192):
    """Spans of one session from its events sorted by seq."""
    spans = []
    turns, steps, tools = {}, {}, {}
    ctx = (None, None)

    def new(name, ev, **kw):
        s = dict(name=name, open_seq=ev["seq"], start_ms=ev["time"], close_seq=None, end_ms=None,
                 closed_by="open", status_code="UNSET", status_message=None, error_type=None,
                 parent=None, chunks=0, text=0, reasoning=0, tool_call=0, totals=False,
                 input_tokens=None, output_tokens=None, cache_read_tokens=None, cache_write_tokens=None)
        s.update(kw)
        spans.append(s)
        return s

    def close(s, ev, how):
        s["close_seq"], s["end_ms"], s["closed_by"] = ev["seq"], ev["time"], how

    def open_step(ev, t, st):
        key = (t, st)
        if key in steps:
            close(steps[key], ev, "superseded")
        parent = turns.get(t)
        steps[key] = new("chat", ev, turn=t, step=st, provider=ctx[0], model=ctx[1],
                         parent=("gen_ai.turn", parent["open_seq"]) if parent else None)
        return steps[key]

    for ev in events:
        d = ev["d"]
        typ = ev["type"]
        if typ == "turn/start":
            t = d["turn"]
            if t in turns:
                close(turns[t], ev, "superseded")
            turns[t] = new("gen_ai.turn", ev, turn=t, end_reason=None)
        elif typ == "request/context":
            ctx = (d.get("provider"), d.get("model"))
        elif typ == "step/start":
            open_step(ev, d["turn"], d["step"])
        elif typ == "assistant/chunk":
            key = (d["turn"], d["step"])
            s = steps.get(key) or open_step(ev, *key)
            s["chunks"] += 1
            c = d.get("chunk") or {}
            if c.get("type") == "text":
                s["text"] += utf16_len(c.get("text"))
            elif c.get("type") == "reasoning":
                s["reasoning"] += utf16_len(c.get("text"))
            elif c.get("type") == "tool_call":
                s["tool_call"] += utf16_len(c.get("argumentsDelta"))
        elif typ == "assistant/message":
            key = (d["turn"], d["step"])
            s = steps.get(key) or open_step(ev, *key)
            u = d.get("usage")
            if isinstance(u, dict):
                for src, dst in (("inputTokens", "input_tokens"), ("outputTokens", "output_tokens"),
                                 ("cacheReadTokens", "cache_read_tokens"), ("cacheWriteTokens", "cache_write_tokens")):
                    if u.get(src) is not None:
                        s[dst] = u[src]
        elif typ == "step/end":
            key = (d["turn"], d["step"])
            s = steps.pop(key, None)
            if s is not None:
                s["totals"] = True
                close(s, ev, "own_end")
        elif typ == "tool/call":
            t, st = d["turn"], d["step"]
            p = steps.get((t, st))
            parent = ("chat", p["open_seq"]) if p else (("gen_ai.turn", turns[t]["open_seq"]) if t in turns else None)
            cid = d["callId"]
            if cid in tools:
                close(tools[cid], ev, "superseded")
            tools[cid] = new("execute_tool", ev, turn=t, step=st, call_id=cid, tool_name=d["name"],
                             tool_arguments=truncate(d.get("arguments"), max_args), parent=parent)
        elif typ == "tool/result":
            content = (d.get("message") or {}).get("content") or []
            if not content:
                continue
            cid = (content[0] or {}).get("toolCallId")
            s = tools.pop(cid, None) if cid is not None else None
            if s is None:
                continue
            err = d.get("error")
            failed = err is not None or content[0].get("isError") is True
            if failed:
                s["status_code"] = "ERROR"
                if err is not None:
                    name = err.get("name")
                    code = err.get("code")
                    s["status_message"] = f"{'undefined' if name is None else name}: {'undefined' if code is None else code}"
                    s["error_type"] = name if name is not None else "ToolError"
                else:
                    s["status_message"] = "tool result isError"
                    s["error_type"] = "ToolError"
            close(s, ev, "own_end")
        elif typ == "turn/end":
            t = d["turn"]
            for cid in [c for c, s in tools.items() if s["turn"] == t]:
                s = tools.pop(cid)
                s["status_code"] = "ERROR"
                s["status_message"] = "turn ended before tool/result"
                close(s, ev, "turn_end")
            for key in [k for k in steps if k[0] == t]:
                close(steps.pop(key), ev, "turn_end")
            if t in turns:
                s = turns.pop(t)
                s["end_reason"] = (d.get("reason") or {}).get("kind")
                close(s, ev, "own_end")
    return spans


def model_spans(raw_rows, max_args=8192):
    """All spans (superseded included) of every session in a raw feed."""
    by_session = {}
    for r in dedupe(raw_rows):
        if r["type"] not in KNOWN:
            continue
        d = parse(r["data"])
        if not well_formed(r["type"], d):
            continue
        by_session.setdefault((r["cwd"], r["session_id"]), []).append(dict(r, d=d))
    out = {}
    for key, evs in by_session.items():
        evs.sort(key=lambda e: e["seq"])
        out[key] = fold_session(evs, max_args)
    return out
