"""Keep a stored log and span table up to date, one week of received events at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from trajlake.sources.stored_spans import StoredSpans

COUNTS = ["received", "new_events", "sessions", "spans", "spans_added", "spans_removed", "spans_changed"]


def refresh_span_table(events: DataFrame, folder: str) -> DataFrame:
    """Apply every week (from Monday, UTC) that ``folder`` does not hold yet; one row per week with what it changed."""
    week = F.date_trunc("week", "received_at").cast("date")
    store = StoredSpans(events.sparkSession, folder)
    rows = []
    for (monday,) in events.select(week).distinct().orderBy(week).collect():
        applied = store.apply(monday.isoformat(), events.filter((F.col("received_at") >= F.lit(monday)) & (F.col("received_at") < F.lit(monday + dt.timedelta(7)))))
        rows.append((monday, *(applied[c] for c in COUNTS)))
    return events.sparkSession.createDataFrame(rows, "week date, " + ", ".join(f"{c} bigint" for c in COUNTS))
