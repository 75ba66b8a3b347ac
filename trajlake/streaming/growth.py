"""Follow local logs as a stream of polls, and ship what becomes complete.

Each log's state holds its shipping marks and the bytes past its shipped
offset. A micro-batch writes its segments first, then the manifests that list
them, then its results. Keys and contents follow from the polls alone, so a
micro-batch that runs again after a failure puts the same objects.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from trajlake.operators.following import FollowedLog
from trajlake.operators.frames import MAX_DELAY_MS, SEGMENT_BYTES
from trajlake.operators.manifests import FORMAT_KIND, MANIFEST_NAME, MANIFEST_VERSION, SESSION_FORMAT_VERSION
from trajlake.operators.observations import DORMANT_AFTER_MS
from trajlake.operators.shipping import iso_time
from trajlake.session import ship_package
from trajlake.sources.store import put_all
from trajlake.streaming.carry import Carry

POLL_COLUMNS = "path string, observed_at timestamp, size_bytes bigint, shipped_bytes bigint, segments bigint, dormant boolean, conflicted boolean"
#: A row is a poll's result, or an object to put.
OUT_COLUMNS = f"{POLL_COLUMNS}, key string, body binary"


def segment_key(folder: str, start: int, end: int) -> str:
    return f"{folder}/{start:014d}-{end:014d}.jsonl.zstd"


def manifest_body(session: str, folder: str, cuts: list, writer_id: str) -> str:
    """The manifest of a log whose segments end at ``cuts``, each with the time of its upload."""
    starts = [0, *(end for end, _ in cuts)]
    segments = [
        {"key": segment_key(folder, a, b), "offsetStart": a, "offsetEnd": b, "bytes": b - a, "uploadedAt": iso_time(ms)} for a, (b, ms) in zip(starts, cuts)
    ]
    doc = {
        "version": MANIFEST_VERSION, "sessionId": session, "format": {"kind": FORMAT_KIND, "sessionFormatVersion": SESSION_FORMAT_VERSION},
        "writerId": writer_id, "watermark": cuts[-1][0], "segments": segments, "updatedAt": iso_time(cuts[-1][1]),
    }
    return json.dumps(doc, indent=2, ensure_ascii=False) + "\n"


def _follow(prefix: str, writer_id: str, limits: dict):
    names = [c.split()[0] for c in OUT_COLUMNS.split(", ")]

    def run(key, frames, state):
        (path,) = key
        log = FollowedLog()
        if state.exists:
            marks, tail = state.get
            log = FollowedLog(**json.loads(marks), tail=bytes(tail))
        project, session = path.split("/")[-3:-1]
        folder = "/".join(x for x in (prefix.strip("/"), project, session) if x)
        polls = pd.concat(list(frames), ignore_index=True).sort_values("observed_at").drop_duplicates("observed_at")
        rows, before = [], len(log.cuts)
        for at, kept, content, mtime in zip(polls["observed_at"], polls["kept_bytes"], polls["content"], polls["mtime_ns"]):
            ms = at.value // 1_000_000 if at.unit == "ns" else int(at.timestamp() * 1000)
            if log.seen_ms is not None and ms <= log.seen_ms:
                continue  # a copy of a poll that an earlier micro-batch had
            segments, dormant = log.poll(ms, int(kept), bytes(content), int(mtime), **limits)
            rows += [(path, at, None, None, None, None, None, segment_key(folder, a, a + len(data)), data) for a, data in segments]
            rows.append((path, at, log.size, log.shipped, len(segments), dormant, log.conflicted, None, None))
        if len(log.cuts) > before:
            body = manifest_body(session, folder, log.cuts, writer_id).encode()
            rows.append((path, None, None, None, None, None, None, f"{folder}/{MANIFEST_NAME}", body))
        state.update((json.dumps(log.marks()), log.tail))
        out = pd.DataFrame(rows, columns=names)
        yield out.astype({c: "Int64" for c in ("size_bytes", "shipped_bytes", "segments")} | {c: "boolean" for c in ("dormant", "conflicted")})

    return run


def follow_logs(
    polls: DataFrame, prefix: str, writer_id: str, segment_bytes: int = SEGMENT_BYTES, max_delay_ms: int = MAX_DELAY_MS,
    dormant_after_ms: int = DORMANT_AFTER_MS,
) -> DataFrame:
    """Results and objects to put for a stream of ``path, observed_at, kept_bytes, content, mtime_ns``."""
    ship_package(polls.sparkSession)
    limits = {"segment_bytes": segment_bytes, "max_delay_ms": max_delay_ms, "dormant_after_ms": dormant_after_ms}
    rows = polls.select("path", "observed_at", "kept_bytes", "content", "mtime_ns")
    return rows.groupBy("path").applyInPandasWithState(
        _follow(prefix, writer_id, limits), OUT_COLUMNS, "marks string, tail binary", "append", GroupStateTimeout.NoTimeout
    )


def ship_batch(store: str, results: str, carry: Carry):
    """The ``foreachBatch`` step. A put that fails fails the micro-batch, which then runs again from the last state."""

    def run(rows: DataFrame, batch_id: int) -> None:
        rows = carry.write(rows, "rows", batch_id)
        objects, is_manifest = rows.filter("key is not null").select("key", "body"), F.col("key").endswith(f"/{MANIFEST_NAME}")
        put_all(objects.filter(~is_manifest), store, "application/zstd")
        put_all(objects.filter(is_manifest), store, "application/json")
        rows.filter("key is null").drop("key", "body").write.mode("overwrite").parquet(f"{results}/batch_id={batch_id}")

    return run


def run_growing_logs(
    polls: DataFrame, store: str, results: str, checkpoint: str, prefix: str, writer_id: str, available_now: bool = True, **limits
):
    """Start following; segments and manifests land in ``store``, one row per poll in ``results``."""
    w = follow_logs(polls, prefix, writer_id, **limits).writeStream
    w = w.foreachBatch(ship_batch(store, results, Carry(f"{checkpoint}/carried"))).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def read_polls(spark, results: str) -> DataFrame:
    """The results of all polls so far."""
    return spark.read.schema(POLL_COLUMNS).parquet(f"{results}/batch_id=*")
