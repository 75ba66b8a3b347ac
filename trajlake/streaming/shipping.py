"""Ship growing local logs on a timer.

A ``rate-micro-batch`` source is the clock: every tick is one micro-batch,
and ``foreachBatch`` runs one shipping pass over the logs under ``root``:
it records a poll of every log, resumes from the manifests in the store,
ships due segments and writes the advanced progress as a new version.
Conflicted sessions are skipped by the pass itself. Stopping the query and
calling ``final_pass`` ships the short remainders.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake import schemas
from trajlake.plans.archive import DEFAULT_PREFIX, DEFAULT_WRITER_ID
from trajlake.plans.shipping import ship_pass
from trajlake.sources.artifacts import read_local_artifacts, scan_artifacts
from trajlake.sources.store_tables import read_store_manifests


def _latest_progress(spark: SparkSession, state: str) -> DataFrame:
    try:
        versions = spark.read.parquet(f"{state}/progress")
    except Exception:  # no pass has written progress yet
        return spark.createDataFrame([], schemas.SHIP_PROGRESS)
    top = versions.agg(F.max("v").alias("v")).first()["v"]
    return versions.filter(F.col("v") == top).drop("v")


def pass_once(
    spark: SparkSession, root: str, store: str, state: str, tick: int, now_ms: int | None = None, final: bool = False,
    writer_id: str = DEFAULT_WRITER_ID, prefix: str = DEFAULT_PREFIX, **params,
) -> DataFrame:
    """One tick: poll, ship, commit, advance progress. Returns the segments shipped."""
    now_ms = int(time.time() * 1000) if now_ms is None else now_ms
    polls = scan_artifacts(spark, root).select("path", F.timestamp_millis(F.lit(now_ms)).alias("observed_at"), F.col("size").alias("size_bytes"), "mtime_ns")
    # Written under the tick, so a tick replayed after a failure rewrites its polls instead of adding them again.
    polls.write.mode("overwrite").parquet(f"{state}/observations/tick={tick}")
    observations = spark.read.parquet(f"{state}/observations").select(*[f.name for f in schemas.ARTIFACT_OBSERVATIONS.fields])
    shipped, _, progress = ship_pass(
        read_store_manifests(spark, store, prefix), read_local_artifacts(spark, root), _latest_progress(spark, state),
        observations, store, now_ms, final=final, writer_id=writer_id, prefix=prefix, growing=True, **params,
    )
    progress.withColumn("v", F.lit(tick).cast("bigint")).write.mode("overwrite").parquet(f"{state}/progress/v={tick}")
    shipped = shipped.withColumn("tick", F.lit(tick).cast("bigint"))
    shipped.write.mode("overwrite").parquet(f"{state}/shipped/tick={tick}")
    return shipped


def start(spark: SparkSession, root: str, store: str, state: str, interval: str = "5 seconds", **params):
    """Start the timer stream; each micro-batch is one shipping pass."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def run(_df, batch_id):
        pass_once(spark, root, store, state, int(batch_id), **params)

    return ticks.writeStream.foreachBatch(run).option("checkpointLocation", f"{state}/_checkpoint").trigger(processingTime=interval).start()


def final_pass(spark: SparkSession, root: str, store: str, state: str, tick: int, **params) -> DataFrame:
    """The shutdown pass: everything complete ships, short remainders included."""
    return pass_once(spark, root, store, state, tick, final=True, **params)
