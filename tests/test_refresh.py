"""After each delivery the stored tables equal those built from all events received so far."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import spark_rows
from trajlake.operators.log import LOG_COLUMNS, ingest_event_log
from trajlake.operators.spans import build_span_table
from trajlake.plans.refresh import COUNTS, refresh_span_table
from trajlake.sources.stored_spans import SPAN_KEY, SPAN_VALUES, StoredSpans
from trajlake.sources.tables import read_table


def rows_of(df, columns):
    return sorted(spark_rows(df.select(*columns)), key=repr)


def test_weekly_deliveries(spark, tmp_path):
    events = read_table(spark, tables("odd"), "agent_events").cache()
    store, columns = StoredSpans(spark, str(tmp_path)), [*SPAN_KEY, *SPAN_VALUES]
    weeks = [r[0] for r in events.select(F.date_trunc("week", "received_at").alias("w")).distinct().orderBy("w").collect()]
    assert len(weeks) > 2
    before, known = {}, 0
    for week in weeks:
        so_far = events.filter(F.date_trunc("week", "received_at") <= F.lit(week))
        # Stops after the first new week, as the weeks before are stored already.
        got = refresh_span_table(so_far, str(tmp_path)).collect()[-1]
        log, spans = ingest_event_log(so_far), rows_of(build_span_table(ingest_event_log(so_far)), columns)
        stored = rows_of(store.log(), LOG_COLUMNS)
        assert stored == rows_of(log, LOG_COLUMNS)
        assert rows_of(store.spans(), columns) == spans
        now = {row[: len(SPAN_KEY)]: row for row in spans}
        assert got.week == week.date() and got.spans == len(now) and got.new_events == len(stored) - known
        assert (got.spans_added, got.spans_removed) == (len(now.keys() - before.keys()), len(before.keys() - now.keys()))
        assert got.spans_changed == sum(now[k] != before[k] for k in now.keys() & before.keys())
        before, known = now, len(stored)


def test_repeated_and_broken_deliveries(spark, tmp_path, monkeypatch):
    event = lambda sid, seq, kind, at: (None, sid, seq, at, kind, '{"turn": 1}', at)
    rows = lambda *events: spark.createDataFrame(events, "cwd string, session_id string, seq bigint, time bigint, type string, data string, at bigint").withColumn("received_at", F.timestamp_millis("at")).drop("at")
    store = StoredSpans(spark, str(tmp_path))
    first = rows(event("a", 0, "turn/start", 10), event("b", 0, "turn/start", 10))
    applied = store.apply("one", first)
    assert [applied[c] for c in COUNTS] == [2, 2, 2, 2, 2, 0, 0]
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*") if p.is_file()}
    assert store.apply("one", first) == applied

    later = rows(event("a", 1, "turn/end", 20), event("b", 0, "turn/start", 30))
    seen = rows_of(store.spans(), SPAN_KEY + SPAN_VALUES)
    with monkeypatch.context() as broken:
        def stop(*_):
            raise OSError("stopped before the commit")

        broken.setattr("trajlake.sources.stored_spans.put_object", stop)
        with pytest.raises(OSError):
            store.apply("two", later)
    assert rows_of(store.spans(), SPAN_KEY + SPAN_VALUES) == seen
    # A copy of b's event adds nothing; a's turn, drained before, now has an end of its own.
    assert [store.apply("two", later)[c] for c in COUNTS] == [2, 1, 1, 2, 0, 0, 1]
    assert {(r.session_id, r.seq): r.n_copies for r in store.log().collect()} == {("a", 0): 1, ("a", 1): 1, ("b", 0): 2}
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
