"""A stored event log and span table that each delivery of events keeps up to date.

A delivery writes the log and spans of the sessions it touches, whole, into a
folder of its own; what other sessions have stored stays as it is. A commit, one
small file put in place at once, then names the folders that count. Readers take
a session's rows from the last committed folder that holds it, so they see all
of a delivery or nothing, and a delivery that broke off is simply applied again.
One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake import SESSION_KEY
from trajlake.functions.joins import join_on
from trajlake.operators.log import ingest_event_log, merge_logs
from trajlake.operators.spans import SPAN_COLUMNS, build_span_table
from trajlake.sources.store import get_object, open_store, put_object

SPAN_KEY = [*SESSION_KEY, "name", "open_seq"]
SPAN_VALUES = [c for c in SPAN_COLUMNS if c not in (*SPAN_KEY, "span_id", "trace_id", "parent_span_id")]


class StoredSpans:
    """The tables under ``folder``, which is empty at first and which all executors see."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def deliveries(self) -> list[dict]:
        """What was applied so far, in order: ``name``, ``folder`` and counts of each delivery."""
        fs, base = open_store(self.folder)
        found = fs.get_file_info(pafs.FileSelector(f"{base}/commits", allow_not_found=True))
        commits = sorted(f.path for f in found if f.base_name.endswith(".json") and not f.base_name.startswith("."))
        return json.loads(get_object(fs, commits[-1])) if commits else []

    def _read(self, table: str, deliveries: list[dict], of: DataFrame | None = None) -> DataFrame | None:
        """Current rows of ``table``, or only those of the sessions in ``of``; None before the first delivery."""
        if not deliveries:
            return None

        def stored(name: str) -> DataFrame:
            parts = (self.spark.read.parquet(f"{d['folder']}/{name}").withColumn("delivery", F.lit(i)) for i, d in enumerate(deliveries))
            return reduce(DataFrame.unionByName, parts)

        sessions = stored("sessions")
        if of is not None:
            sessions = join_on(sessions, of, SESSION_KEY, "left_semi")
        newest = sessions.groupBy(*SESSION_KEY).agg(F.max("delivery").alias("delivery"))
        return join_on(stored(table), newest, [*SESSION_KEY, "delivery"], "left_semi").drop("delivery")

    def log(self) -> DataFrame | None:
        """The log of all events delivered so far, as ``ingest_event_log`` gives it."""
        return self._read("log", self.deliveries())

    def spans(self) -> DataFrame | None:
        """The span table of all events delivered so far, as ``build_span_table`` gives it."""
        return self._read("spans", self.deliveries())

    def apply(self, name: str, events: DataFrame) -> dict:
        """Add a delivery of raw events, unless one of this name was added before; returns its counts.

        Deliveries are applied in the order in which their events were received.
        """
        before = self.deliveries()
        for applied in before:
            if applied["name"] == name:
                return applied
        place = f"{self.folder}/deliveries/{uuid.uuid4().hex}"

        def write(table: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{place}/{table}")
            return self.spark.read.schema(rows.schema).parquet(f"{place}/{table}")

        touched = write("sessions", events.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("received")))
        keys = touched.select(*SESSION_KEY)
        old_log, old_spans = self._read("log", before, keys), self._read("spans", before, keys)
        new_log = ingest_event_log(events)
        log = write("log", new_log if old_log is None else merge_logs(old_log, new_log))
        spans = write("spans", build_span_table(log))

        counts = {"received": touched.agg(F.sum("received")).first()[0]}
        counts |= _new_events(log, log.limit(0) if old_log is None else old_log)
        counts |= _span_changes(spans, spans.limit(0) if old_spans is None else old_spans)
        counts["spans"] = (before[-1]["spans"] if before else 0) + counts["spans_added"] - counts["spans_removed"]
        applied = {"name": name, "folder": place, **counts}
        fs, base = open_store(self.folder)
        put_object(fs, f"{base}/commits/{len(before):08d}.json", json.dumps([*before, applied]).encode(), "application/json")
        return applied


def _new_events(log: DataFrame, old: DataFrame) -> dict:
    sizes = lambda rows, name: rows.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias(name))
    added = F.col("now") - F.coalesce("then", F.lit(0))
    both = join_on(sizes(log, "now"), sizes(old, "then"), SESSION_KEY, "left")
    return both.agg(F.sum(added).alias("new_events"), F.count_if(added > 0).alias("sessions")).first().asDict()


def _span_changes(spans: DataFrame, old: DataFrame) -> dict:
    values = lambda rows, name: rows.select(*SPAN_KEY, F.struct(*SPAN_VALUES).alias(name))
    both = join_on(values(spans, "now"), values(old, "then"), SPAN_KEY, "full")
    now, then = F.col("now"), F.col("then")
    return both.agg(
        F.count_if(then.isNull()).alias("spans_added"), F.count_if(now.isNull()).alias("spans_removed"),
        F.count_if(now.isNotNull() & then.isNotNull() & (now != then)).alias("spans_changed"),
    ).first().asDict()
