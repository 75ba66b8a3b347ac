"""Event log: the deduplicated, per-session table every other job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trajlake import SESSION_KEY
from trajlake.functions.scan import seq_block

LOG_COLUMNS = ["cwd", "session_id", "seq", "time", "type", "data", "received_at", "valid", "n_copies"]


def is_json_object(data) -> F.Column:
    """True when a string is one JSON object and nothing else.

    The text is parsed as the only element of an array, which rejects what
    follows an object, and without the parser's leniency for single quotes.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.from_json(F.concat(F.lit("["), data, F.lit("]")), "array<map<string,string>>", strict)
    return F.coalesce((F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull(), F.lit(False))


def ingest_event_log(raw: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Collapse re-delivered events and flag unparseable payloads.

    Rows equal in ``(cwd, session_id, seq)`` are one event; the copy with the
    earliest ``received_at`` is kept and ``n_copies`` counts the merged rows.
    ``valid`` is true when ``data`` is a JSON object. Copies received at the
    same instant are ordered valid payload first, then those with a time,
    so the choice is deterministic.

    This is one shuffle on the event key and one sort of each task's rows. Copies are
    rare, so a map-side partial aggregation would sort every wide payload
    row once more before the shuffle for little reduction. The key includes
    ``seq``, so a session with a large share of all rows still spreads over
    every task. With ``in_blocks``, the events of a block of seqs stay together,
    for jobs that go on to number them: those need no second shuffle then.

    Payloads are checked once, before the shuffle. The first copy is the one with
    nothing before it; if it were told by its row number, Spark would also sort
    the wide rows before the shuffle to drop the others early.
    """
    raw = raw.withColumn("valid", is_json_object(F.col("data")))
    event = Window.partitionBy(*SESSION_KEY, "seq")
    if in_blocks:
        raw = raw.repartition(*SESSION_KEY, seq_block(F.col("seq")))
        event = Window.partitionBy(*SESSION_KEY, seq_block(F.col("seq")), "seq")
    # Plain columns only: Spark would shuffle any expression here as a column more.
    first = event.orderBy("received_at", F.col("valid").desc(), F.col("time").asc_nulls_last(), "type", "data")
    return (
        raw.withColumn("_earlier", F.lag(F.lit(True)).over(first))
        .withColumn("n_copies", F.count(F.lit(1)).over(event))
        .filter(F.col("_earlier").isNull())
        .select(*LOG_COLUMNS)
    )


def merge_logs(one: DataFrame, other: DataFrame) -> DataFrame:
    """The log of two deliveries' events, given the log of each: the same as ingesting both at once."""
    event = Window.partitionBy(*SESSION_KEY, "seq")
    first = event.orderBy("received_at", ~F.col("valid"), F.col("time").isNull(), "time", "type", "data")
    return (
        one.unionByName(other)
        .withColumn("_rn", F.row_number().over(first))
        .withColumn("n_copies", F.sum("n_copies").over(event))
        .filter(F.col("_rn") == 1)
        .select(*LOG_COLUMNS)
    )


def session_bucket(buckets: int) -> F.Column:
    """Stable bucket of a session, for partitioned log tables."""
    return F.pmod(F.xxhash64(F.coalesce(F.col("cwd"), F.lit("\u0000")), F.col("session_id")), F.lit(buckets)).cast("int")


def write_event_log(log: DataFrame, path: str, quarantine_path: str | None = None, buckets: int = 64) -> None:
    """Write the log partitioned by session bucket, sorted by session and seq.

    Each task writes its own files per bucket, so a hot session never lands
    in one writer. Invalid rows are also written to ``quarantine_path``.
    """
    out = log.withColumn("session_bucket", session_bucket(buckets))
    (
        out.sortWithinPartitions("session_bucket", *SESSION_KEY, "seq")
        .write.mode("overwrite")
        .partitionBy("session_bucket")
        .parquet(path)
    )
    if quarantine_path is not None:
        log.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
