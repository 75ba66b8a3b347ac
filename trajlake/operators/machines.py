"""Reconcile the logs of sessions that were resumed on several machines.

Each session's newest log is kept. Copies that forked from it hold events of
their own, which are saved line by line before anyone deletes those copies.
Lines are compared by digest, so no text is shuffled except the lost lines'.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from trajlake import ARCHIVE_KEY
from trajlake.functions.joins import join_on
from trajlake.operators.manifests import artifact_key_parts
from trajlake.session import ship_package, write_once
from trajlake.sources.store import put_all

COPY_KEY = ["machine", "path"]
LINES = pa.schema([("machine", pa.string()), ("path", pa.string()), ("line_no", pa.int64()), ("line", pa.binary())])
#: A task hands its lines on once it holds this many bytes of them.
BYTES_OUT = 4 << 20


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from trajlake.functions.log_lines import LineReader

    rows, held = [], 0
    for batch in batches:
        for machine, path, content in zip(*(batch.column(c) for c in (*COPY_KEY, "content"))):
            filled = (line for _, _, line in LineReader().feed(content.as_py() or b"") if line)
            for line_no, line in enumerate(filled):
                rows.append({"machine": machine.as_py(), "path": path.as_py(), "line_no": line_no, "line": line})
                held += len(line) + 200
                if held > BYTES_OUT:
                    yield pa.RecordBatch.from_pylist(rows, LINES)
                    rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, LINES)


def copy_lines(logs: DataFrame) -> DataFrame:
    """Lines of every copy up to its first torn or corrupt frame, numbered from 0, with their digests.

    Empty lines are left out, and so is a last line that no newline ends: it
    is still being written.
    """
    ship_package(logs.sparkSession)
    lines = logs.select(*COPY_KEY, "content").mapInArrow(_lines, "machine string, path string, line_no bigint, line binary")
    return lines.withColumn("digest", F.unhex(F.sha2("line", 256)))


def _whole_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from trajlake.functions.zstd_frames import frames_of

    for batch in batches:
        for key, content in zip(batch.column("key"), batch.column("content")):
            content = content.as_py() or b""
            end = max((end for _, end, state, _ in frames_of(content) if state == "complete"), default=0)
            yield pa.RecordBatch.from_pydict({"key": [key.as_py()], "body": [content[:end]]})


def compare_copies(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per copy, digests of the lines that only copies not kept hold).

    Kept is the copy with the latest event, then the most lines, then the
    smallest machine and path.
    """
    project, session = artifact_key_parts(F.col("path"))
    text = F.col("line").cast("string")
    time = F.when(F.json_object_keys(text).isNotNull(), F.from_json(text, "time bigint")["time"])
    lines = write_once(copy_lines(logs).select(*COPY_KEY, "line_no", "digest", time.alias("time")))

    sizes = lines.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("lines"), F.max("time").alias("last_ms"))
    copies = join_on(logs.select(*COPY_KEY, project.alias("project_dir"), session.alias("session_id")), sizes, COPY_KEY, "left")
    copies = copies.withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    newest = Window.partitionBy(*ARCHIVE_KEY).orderBy(F.desc_nulls_last("last_ms"), F.desc("lines"), "machine", "path")
    copies = write_once(copies.withColumn("kept", F.row_number().over(newest) == 1))

    def lines_of(kept: bool) -> DataFrame:
        return join_on(lines.drop("time"), copies.filter(F.col("kept") == kept).select(*COPY_KEY, *ARCHIVE_KEY), COPY_KEY)

    ours, theirs = lines_of(True), lines_of(False)
    at_same_place = join_on(theirs, ours.select(*ARCHIVE_KEY, "line_no", F.col("digest").alias("kept_digest")), [*ARCHIVE_KEY, "line_no"], "left")
    forks = at_same_place.filter(~F.col("digest").eqNullSafe(F.col("kept_digest"))).groupBy(*COPY_KEY).agg(F.min("line_no").alias("fork"))
    # A line that a copy repeats is looked up once.
    once = theirs.groupBy(*COPY_KEY, *ARCHIVE_KEY, "digest").agg(F.count(F.lit(1)).alias("times"))
    lost = write_once(join_on(once, ours.select(*ARCHIVE_KEY, "digest").distinct(), [*ARCHIVE_KEY, "digest"], "left_anti").select(*once.columns))
    counts = lost.groupBy(*COPY_KEY).agg(F.sum("times").alias("lost_lines"))
    report = join_on(join_on(copies, forks, COPY_KEY, "left"), counts, COPY_KEY, "left").select(
        *COPY_KEY, *ARCHIVE_KEY, "kept", "lines", "last_ms",
        F.coalesce("fork", "lines").alias("common_lines"), F.coalesce("lost_lines", F.lit(0)).cast("bigint").alias("lost_lines"),
    )
    return report, lost


def reconcile_machine_logs(logs: DataFrame, root: str, lost_lines: str) -> DataFrame:
    """Keep each session's newest log and save what only its other copies hold; one row per copy.

    ``logs`` has one row per ``machine`` and ``path``. The whole frames of each
    kept log go to ``root/project/session/``, and the lost lines, with their
    copy and session, to a new Parquet table at ``lost_lines``.
    """
    report, lost = compare_copies(logs)
    report = write_once(report)
    wanted = report.filter("kept").select(*COPY_KEY, F.concat_ws("/", *ARCHIVE_KEY, F.element_at(F.split("path", "/"), -1)).alias("key"))
    kept = join_on(logs.select(*COPY_KEY, "content"), wanted, COPY_KEY).select("key", "content")
    put_all(kept.mapInArrow(_whole_frames, "key string, body binary"), root, content_type=None)

    forked = join_on(logs, report.filter("lost_lines > 0").select(*COPY_KEY), COPY_KEY, "left_semi")
    saved = join_on(copy_lines(forked), lost.select(*COPY_KEY, "digest", *ARCHIVE_KEY), [*COPY_KEY, "digest"])
    saved.select(*COPY_KEY, *ARCHIVE_KEY, "line_no", "line").write.parquet(lost_lines)
    return report
