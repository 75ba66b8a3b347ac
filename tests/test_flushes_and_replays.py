"""Parts cut at flush signals, parts put back after a refusal, late rows as a stream, and usage by delegation tree."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from trajlake.operators.headers import canonical_session_headers
from trajlake.operators.log import ingest_event_log
from trajlake.operators.reports import DELEGATION_TREES_SQL, late_event_report
from trajlake.plans import reports
from trajlake.plans.common import load_log
from trajlake.operators.spans import build_span_table

START = dt.datetime(2026, 3, 2)


def files(folder):
    return {os.path.relpath(os.path.join(d, n), folder): open(os.path.join(d, n), "rb").read() for d, _, names in os.walk(folder) for n in names if not n.endswith(".crc")}


def test_delegation_trees_hold_all_tokens(spark):
    folder = tables("odd")
    spans = build_span_table(load_log(spark, folder)).select("cwd", "session_id", "name", "status_code", "input_tokens", "output_tokens").toArrow()
    lineage = reports.session_lineage(spark, folder).toArrow()
    got = sorted(map(tuple, reports.delegation_tree_usage(spark, folder).collect()))
    db = duckdb.connect()
    db.register("spans", spans)
    db.register("lineage", lineage)
    assert got == sorted(db.execute(DELEGATION_TREES_SQL).fetchall())
    assert sum(r[7] for r in got) == sum(v or 0 for v in spans["output_tokens"].to_pylist()) and any(r[8] for r in got)
