"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake import SESSION_KEY
from trajlake.operators.log import ingest_event_log
from trajlake.operators.typed import typed_rows
from trajlake.sources.tables import read_table


def load_log(spark: SparkSession, tables: str, in_blocks: bool = False) -> DataFrame:
    """The deduplicated event log of the raw feed in ``tables``."""
    return ingest_event_log(read_table(spark, tables, "agent_events"), in_blocks)


def load_event_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Which events the log holds, for jobs that need nothing else of them; no payload is read."""
    return read_table(spark, tables, "agent_events").select(*SESSION_KEY, "seq").distinct()


def load_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, valid known-type events of the log."""
    return typed_rows(load_log(spark, tables).filter(F.col("valid")))
