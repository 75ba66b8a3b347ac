"""Blocked ordered scans agree with plain whole-group windows."""

import random

from pyspark.sql import Window, functions as F

from trajlake.functions.scan import asof_last, row_index, running_max_before


def data(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        seqs = sorted(rnd.sample(range(200), 60))
        for s in seqs:
            rows.append((g, "x", s, rnd.randint(0, 50), rnd.random() < 0.3))
    return spark.createDataFrame(rows, "cwd string, session_id string, seq bigint, v bigint, src boolean")


def test_row_index(spark):
    df = data(spark)
    got = {(r.cwd, r.seq): r.i for r in row_index(df, ["cwd", "session_id"], "seq", "i", block=7).collect()}
    w = Window.partitionBy("cwd", "session_id").orderBy("seq")
    want = {(r.cwd, r.seq): r.i for r in df.withColumn("i", F.row_number().over(w) - 1).collect()}
    assert got == want


def test_running_max_before(spark):
    df = data(spark)
    got = {(r.cwd, r.seq): r.m for r in running_max_before(df, ["cwd", "session_id"], ["seq"], F.floor(F.col("seq") / 9), "v", "m").collect()}
    w = Window.partitionBy("cwd", "session_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.cwd, r.seq): r.m for r in df.withColumn("m", F.max("v").over(w)).collect()}
    assert got == want


def test_asof_last(spark):
    df = data(spark)
    sources = df.filter("src").withColumn("val", F.struct("seq", "v"))
    targets = df.filter("not src").select("cwd", "session_id", "seq")
    got = {(r.cwd, r.seq): (r.hit.seq if r.hit else None) for r in asof_last(targets, sources, ["cwd", "session_id"], "seq", "seq", "val", "hit", block=11).collect()}
    src = [(r.cwd, r.seq) for r in sources.collect()]
    want = {}
    for r in targets.collect():
        before = [s for c, s in src if c == r.cwd and s < r.seq]
        want[(r.cwd, r.seq)] = max(before) if before else None
    assert got == want
