"""Restore: assemble remote logs, compare them with local copies, and act.

Remote logs are never gathered into a single row. Segment objects are
shuffled by session and sorted by position, and one pass per partition
streams them through a digest (and, when restoring, into the target file),
so memory per task is one Arrow batch whatever the log size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trajlake import ARCHIVE_KEY
from trajlake.functions.batches import rows_of
from trajlake.functions.joins import join_on
from trajlake.operators.manifests import artifact_key_parts, audit_archive_integrity
from trajlake.session import ship_package

ARTIFACT_NAME = "session.jsonl.zstd"
STATUSES = ["restored", "appended", "skipped", "conflict", "error"]
DIGEST_SCHEMA = "project_dir string, session_id string, length bigint, sha256 string, prefix_sha256 string"
_DIGEST_ARROW = pa.schema(
    [("project_dir", pa.string()), ("session_id", pa.string()), ("length", pa.int64()), ("sha256", pa.string()), ("prefix_sha256", pa.string())]
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    out = {k: [] for k in ("project_dir", "session_id", "length", "sha256", "prefix_sha256")}
    state = {"key": None}

    def flush():
        if state["key"] is None:
            return
        out["project_dir"].append(state["key"][0])
        out["session_id"].append(state["key"][1])
        out["length"].append(state["n"])
        out["sha256"].append(state["h"].hexdigest())
        cut = state["cut"]
        out["prefix_sha256"].append(state["p"].hexdigest() if cut is not None and cut <= state["n"] else None)

    for batch in batches:
        for proj, sess, content, cut in rows_of(batch, ("project_dir", "session_id", "content", "cut")):
            key = (proj, sess)
            if key != state["key"]:
                flush()
                state.update(key=key, n=0, h=hashlib.sha256(), p=hashlib.sha256(), cut=cut)
            data = content or b""
            if cut is not None and state["n"] < cut:
                state["p"].update(data[: cut - state["n"]])
            state["h"].update(data)
            state["n"] += len(data)
        if len(out["project_dir"]) >= 1024:
            yield pa.RecordBatch.from_pydict(out, schema=_DIGEST_ARROW)
            out = {k: [] for k in out}
    flush()
    yield pa.RecordBatch.from_pydict(out, schema=_DIGEST_ARROW)


def segment_contents(manifests_read: DataFrame, stored: DataFrame) -> DataFrame:
    """Segment bytes of readable manifests in array order: (project_dir, session_id, pos, content)."""
    entries = manifests_read.filter(F.col("error").isNull()).select(*ARCHIVE_KEY, F.posexplode("segments").alias("pos", "s")).select(
        *ARCHIVE_KEY, "pos", F.col("s.key").alias("object_key")
    )
    return entries.join(stored.select("object_key", "content"), "object_key", "inner").drop("object_key")


def assemble_digests(manifests_ok: DataFrame, stored: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """Length and sha256 of every session's remote log, plus the digest of its first ``cut`` bytes.

    ``cuts`` (``project_dir, session_id, cut``) is optional. Sessions with no
    segments have length 0 and the digest of empty input.
    """
    ship_package(manifests_ok.sparkSession)
    parts = segment_contents(manifests_ok, stored)
    if cuts is not None:
        parts = join_on(parts, cuts, ARCHIVE_KEY, "left")
    else:
        parts = parts.withColumn("cut", F.lit(None).cast("bigint"))
    streamed = (
        parts.repartition(*ARCHIVE_KEY)
        .sortWithinPartitions(*ARCHIVE_KEY, "pos")
        .select(*ARCHIVE_KEY, "content", "cut")
        .mapInArrow(_digests, DIGEST_SCHEMA)
    )
    sessions = manifests_ok.select(*ARCHIVE_KEY).distinct()
    if cuts is not None:
        sessions = join_on(sessions, cuts, ARCHIVE_KEY, "left")
    else:
        sessions = sessions.withColumn("cut", F.lit(None).cast("bigint"))
    j = join_on(sessions, streamed, ARCHIVE_KEY, "left")
    empty = F.sha2(F.lit(b"").cast("binary"), 256)
    return j.select(
        *ARCHIVE_KEY,
        F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
        F.coalesce("sha256", empty).alias("sha256"),
        F.coalesce("prefix_sha256", F.when(F.col("cut") == 0, empty)).alias("prefix_sha256"),
    )


def assemble_artifacts(manifests_read: DataFrame, stored: DataFrame) -> DataFrame:
    """Length and digest of the remote log of every manifest that passes the audit."""
    audit = audit_archive_integrity(manifests_read, stored)
    ok = manifests_read.join(audit.filter(F.col("error").isNull()).select("key"), "key", "left_semi")
    return assemble_digests(ok, stored).select(*ARCHIVE_KEY, "length", "sha256")


def local_copies(artifacts: DataFrame, root: str) -> DataFrame:
    """Local logs at ``root/project/session/session.jsonl.zstd`` with length and digest."""
    clean = root.rstrip("/")
    project, session = artifact_key_parts(F.col("path"))
    parts = F.split(F.col("path"), "/")
    exact = (F.col("path") == F.concat_ws("/", F.lit(clean), project, session, F.lit(ARTIFACT_NAME))) & (F.size(parts) == len(clean.split("/")) + 3)
    return artifacts.filter(exact).select(
        project.alias("project_dir"), session.alias("session_id"), "path",
        F.octet_length("content").cast("bigint").alias("local_length"), F.sha2("content", 256).alias("local_sha256"),
    )


def plan_session_restore(manifests_read: DataFrame, stored: DataFrame, artifacts: DataFrame, root: str, force: bool = False) -> DataFrame:
    """Restore decision of every manifest, without touching files.

    First match wins: failed validation is an error; watermark 0 is skipped;
    no local file is restored; an equal local copy is skipped; a local copy
    that is a strict prefix of the remote is appended; anything else is a
    conflict, or restored with a backup under ``force``. Equality and prefix
    tests compare lengths and SHA-256 digests of the bytes.
    """
    audit = audit_archive_integrity(manifests_read, stored).select("key", F.col("error").alias("_audit"))
    m = manifests_read.select("key", *ARCHIVE_KEY, "watermark", "error", "segments").join(audit, "key", "left")
    local = local_copies(artifacts, root)
    ok = m.filter(F.col("_audit").isNull())
    digests = assemble_digests(ok, stored, local.select(*ARCHIVE_KEY, F.col("local_length").alias("cut")))
    j = join_on(join_on(m.select("key", *ARCHIVE_KEY, "watermark", "_audit"), local, ARCHIVE_KEY, "left"), digests, ARCHIVE_KEY, "left")
    has_local = F.col("local_length").isNotNull()
    equal = has_local & (F.col("local_length") == F.col("length")) & (F.col("local_sha256") == F.col("sha256"))
    prefix = has_local & (F.col("local_length") < F.col("length")) & (F.col("prefix_sha256") == F.col("local_sha256"))
    status = (
        F.when(F.col("_audit").isNotNull(), F.lit("error"))
        .when(F.col("watermark") == 0, F.lit("skipped"))
        .when(~has_local, F.lit("restored"))
        .when(equal, F.lit("skipped"))
        .when(prefix, F.lit("appended"))
        .when(F.lit(force), F.lit("restored"))
        .otherwise(F.lit("conflict"))
    )
    nbytes = (
        F.when(F.col("_audit").isNotNull() | (F.col("watermark") == 0), F.lit(0))
        .when(~has_local | equal, F.col("length"))
        .when(prefix, F.col("length") - F.col("local_length"))
        .when(F.lit(force), F.col("length"))
        .otherwise(F.lit(0))
    )
    reason = (
        F.when(F.col("_audit").isNotNull(), F.col("_audit"))
        .when(F.col("watermark") == 0, F.lit("nothing shipped yet"))
        .when(~has_local, F.lit(None))
        .when(equal, F.lit("already in sync"))
        .when(prefix, F.lit(None))
        .when(F.lit(force), F.lit("local copy diverged; replaced with a backup"))
        .otherwise(F.lit("local copy diverged"))
    )
    return j.select(
        "key", *ARCHIVE_KEY, status.alias("status"), nbytes.cast("bigint").alias("bytes"), reason.cast("string").alias("reason"),
        "path", "local_length",
    )


def restore_summary(plan: DataFrame) -> DataFrame:
    """Counts per restore status, zero-filled, and whether the run is ok."""
    counts = plan.agg(*[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in STATUSES], F.count(F.lit(1)).alias("total"))
    return counts.withColumn("ok", (F.col("conflict") == 0) & (F.col("error") == 0) & (F.col("total") > 0))


RESTORE_RESULT_SCHEMA = "key string, outcome string, backup_path string, written bigint"


def _restore_writer(now_ms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import filecmp
        import os
        import shutil
        import uuid

        out = {k: [] for k in ("key", "outcome", "backup_path", "written")}
        cur = {"key": None}

        def finish():
            if cur["key"] is None:
                return
            f = cur["f"]
            f.flush()
            os.fsync(f.fileno())
            f.close()
            target, tmp, action = cur["target"], cur["tmp"], cur["action"]
            outcome, backup = cur["action"], None
            try:
                if action == "create":
                    try:
                        os.link(tmp, target)
                    except FileExistsError:
                        if not filecmp.cmp(tmp, target, shallow=False):
                            outcome = "raced"
                elif action == "replace":
                    # A retried task finds the first attempt's backup and leaves it alone.
                    backup = f"{target}.bak-{now_ms}"
                    if os.path.exists(target) and not os.path.exists(backup):
                        os.link(target, backup)
                    os.replace(tmp, target)
                elif action == "append":
                    # The whole file is built aside, so a second attempt ends with the same bytes.
                    whole = f"{tmp}-whole"
                    with open(target, "rb") as old, open(tmp, "rb") as tail, open(whole, "wb") as dst:
                        left = cur["skip"]
                        while left and (chunk := old.read(min(left, 1 << 20))):
                            dst.write(chunk)
                            left -= len(chunk)
                        shutil.copyfileobj(tail, dst, 1 << 20)
                        dst.flush()
                        os.fsync(dst.fileno())
                    if left:  # the local file has shrunk since it was compared
                        os.unlink(whole)
                        outcome = "raced"
                    else:
                        os.replace(whole, target)
            finally:
                if os.path.exists(tmp):
                    os.unlink(tmp)
            out["key"].append(cur["key"])
            out["outcome"].append(outcome)
            out["backup_path"].append(backup)
            out["written"].append(cur["written"])

        for batch in batches:
            for key, target, action, skip, content in rows_of(batch, ("key", "target", "action", "skip", "content")):
                if key != cur["key"]:
                    finish()
                    folder = os.path.dirname(target)
                    os.makedirs(folder, exist_ok=True)
                    tmp = os.path.join(folder, f".{os.path.basename(target)}.restore-{uuid.uuid4().hex}")
                    cur.update(key=key, target=target, action=action, tmp=tmp, f=open(tmp, "wb"), seen=0, skip=skip or 0, written=0)
                data = content or b""
                start = max(0, cur["skip"] - cur["seen"])
                cur["seen"] += len(data)
                if start < len(data):
                    cur["f"].write(data[start:])
                    cur["written"] += len(data) - start
        finish()
        yield pa.RecordBatch.from_pydict(
            out, schema=pa.schema([("key", pa.string()), ("outcome", pa.string()), ("backup_path", pa.string()), ("written", pa.int64())])
        )

    return run


def restore_sessions(plan: DataFrame, manifests_read: DataFrame, stored: DataFrame, root: str, now_ms: int) -> DataFrame:
    """Carry out a restore plan under a local (POSIX) ``root``.

    Restored sessions without a local file are created through a temporary
    file and a hard link, so a file that appears meanwhile is reported as a
    conflict and left alone. Forced replacements first move the old file to
    ``path.bak-<now_ms>``. Appends write only the missing tail. Returns the
    plan rows with ``backup_path``, ordered by manifest key.
    """
    ship_package(plan.sparkSession)
    clean = root.rstrip("/")
    act = plan.filter(F.col("status").isin("restored", "appended")).select(
        "key", *ARCHIVE_KEY,
        F.concat_ws("/", F.lit(clean), "project_dir", "session_id", F.lit(ARTIFACT_NAME)).alias("target"),
        F.when(F.col("status") == "appended", F.lit("append")).when(F.col("local_length").isNotNull(), F.lit("replace")).otherwise(F.lit("create")).alias("action"),
        F.when(F.col("status") == "appended", F.col("local_length")).otherwise(F.lit(0)).alias("skip"),
    )
    contents = segment_contents(manifests_read, stored)
    rows = join_on(act, contents, ARCHIVE_KEY, "inner")
    results = (
        rows.repartition("key")
        .sortWithinPartitions("key", "pos")
        .select("key", "target", "action", "skip", "content")
        .mapInArrow(_restore_writer(now_ms), RESTORE_RESULT_SCHEMA)
    )
    j = plan.join(results, "key", "left")
    raced = F.col("outcome") == "raced"
    return j.select(
        "key", *ARCHIVE_KEY,
        F.when(raced, F.lit("conflict")).otherwise(F.col("status")).alias("status"),
        F.when(raced, F.lit(0).cast("bigint")).otherwise(F.col("bytes")).alias("bytes"),
        F.when(raced, F.lit("target changed during restore; left untouched")).otherwise(F.col("reason")).alias("reason"),
        "backup_path",
    )
