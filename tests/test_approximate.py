"""Approximate reports stay within their stated error of exact DuckDB answers."""

import math

import pytest

from tests.conftest import tables
from tests.oracle import duck_rows
from trajlake.operators import reference_sql as SQL
from trajlake.operators.reports import approx_daily_active_sessions
from trajlake.plans import reports as P


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_latency_percentiles_within_one_percent_of_rank(spark, folder):
    # Exact durations of answered tool spans, from the span table's reference SQL.
    _, rows = duck_rows(tables(folder), "WITH exact_spans AS (" + SQL.SPAN_TABLE_SQL + """
        ), d AS (SELECT tool_name, end_ms - start_ms AS ms FROM exact_spans
                 WHERE name = 'execute_tool' AND closed_by = 'own_end' AND start_ms IS NOT NULL AND end_ms IS NOT NULL)
        SELECT tool_name, list_sort(list(ms)) FROM d GROUP BY tool_name""")
    exact = {name: ms for name, ms in rows}
    got = {r.tool_name: r for r in P.tool_latency_percentiles(spark, tables(folder)).collect()}
    assert set(got) == set(exact)
    for name, durations in exact.items():
        n = len(durations)
        assert got[name].n == n
        for p, value in ((0.5, got[name].p50_ms), (0.95, got[name].p95_ms), (0.99, got[name].p99_ms)):
            want_rank = max(1, math.ceil(p * n))
            lo = sum(1 for d in durations if d < value) + 1
            hi = sum(1 for d in durations if d <= value)
            slack = 0.01 * n
            assert lo - slack <= want_rank <= hi + slack, (name, p, value)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_active_sessions_within_tolerance(spark, folder):
    _, rows = duck_rows(tables(folder), """
        WITH log AS (""" + SQL.EVENT_LOG_SQL + """)
        SELECT DATE '1970-01-01' + CAST(floor(time / 86400000) AS INTEGER) AS day, cwd,
               count(DISTINCT session_id) AS sessions, count(*) AS events
        FROM log WHERE time IS NOT NULL GROUP BY ALL""")
    exact = {(day, cwd): (s, e) for day, cwd, s, e in rows}
    got = {(r.day, r.cwd): (r.sessions, r.events) for r in P.approx_daily_active_sessions(spark, tables(folder)).collect()}
    assert set(got) == set(exact)
    for key, (sessions, events) in exact.items():
        approx, n = got[key]
        assert n == events
        assert abs(approx - sessions) <= (2 if sessions < 40 else 0.05 * sessions), (key, approx, sessions)


def test_counting_sessions_takes_little_memory_per_project(spark):
    """A project and day is one growing sketch, not thousands of registers set aside for a single session."""
    log = spark.range(500).selectExpr("cast(id as string) as cwd", "'s' as session_id", "id as time")
    daily = approx_daily_active_sessions(log)
    assert "more fields" not in daily._jdf.queryExecution().executedPlan().toString()
    assert {r.sessions for r in daily.collect()} == {1} and daily.count() == 500
