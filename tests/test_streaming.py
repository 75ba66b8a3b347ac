"""Streaming jobs agree with batch jobs and do not depend on the micro-batch split.

The feed is the odd table replayed in arrival order, cut into files so the
stream sees several micro-batches, followed by one session/disposed row per
session so every session drains at the end.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from trajlake.operators.headers import canonical_session_headers
from trajlake.operators.log import ingest_event_log
from trajlake.operators.reports import hourly_token_usage, late_event_report
from trajlake.operators.spans import build_span_table
from trajlake.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, tables("odd"), "agent_events").cache()


@pytest.fixture(scope="module")
def in_order(spark, raw):
    late = {(r.cwd, r.session_id) for r in late_event_report(raw).select("cwd", "session_id").distinct().collect()}
    every = {(r.cwd, r.session_id) for r in raw.select("cwd", "session_id").distinct().collect()}
    keep = every - late
    assert keep, "the replay needs some sessions without late rows"
    return keep


def applied_rows(raw):
    """Brute force: rows in arrival order whose seq is above all earlier ones of their session."""
    top, kept = {}, []
    for r in sorted(raw.collect(), key=lambda r: (r.received_at, r.seq)):
        key = (r.cwd, r.session_id)
        if r.seq > top.get(key, r.seq - 1):
            top[key] = r.seq
            kept.append(r)
    return kept


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_pieces(raw, folder, cuts, first, last):
    us = F.unix_micros("received_at")
    bounds = [None, *cuts, None]
    for i in range(first, last):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (us > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (us <= bounds[i + 1])
        raw.filter(cond).coalesce(1).write.parquet(f"{folder}/piece-{i:03d}")
        for name in os.listdir(f"{folder}/piece-{i:03d}"):
            os.utime(os.path.join(f"{folder}/piece-{i:03d}", name), (1_700_000_000 + i, 1_700_000_000 + i))


def test_every_tick_is_a_shipping_pass(spark, tmp_path, monkeypatch):
    import queue

    from trajlake.streaming import shipping

    ticks = queue.Queue()
    monkeypatch.setattr(shipping, "pass_once", lambda spark, root, store, state, tick, **_: ticks.put(tick))
    query = shipping.start(spark, "", "", str(tmp_path), interval="0 seconds")
    try:
        assert [ticks.get(timeout=60) for _ in range(3)] == [0, 1, 2]
    finally:
        query.stop()
