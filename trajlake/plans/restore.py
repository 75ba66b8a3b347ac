"""Frame, packing and restore jobs over a folder of trajectory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.operators import frames as FR, manifests as M, observations as O, restore as RS
from trajlake.plans.archive import DEFAULT_PREFIX, DEFAULT_WRITER_ID
from trajlake.sources.tables import read_table

DEFAULT_ROOT = "/var/lib/agent/sessions"
# Default "now" of a shipping pass: 2026-03-29T00:00:00Z, after the last poll.
DEFAULT_NOW_MS = 1774742400000


def _manifests(spark: SparkSession, tables: str) -> DataFrame:
    return M.read_manifests(read_table(spark, tables, "archive_manifests"), DEFAULT_PREFIX)


def index_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Frame index of every local log from byte 0."""
    return FR.index_frames(read_table(spark, tables, "local_artifacts"))


def read_artifact_events(spark: SparkSession, tables: str) -> DataFrame:
    """Events decoded from the complete frames of every local log."""
    return FR.read_artifact_events(read_table(spark, tables, "local_artifacts"))


def resume_points(spark: SparkSession, tables: str, writer_id: str = DEFAULT_WRITER_ID) -> DataFrame:
    """Resume offset and conflict flag per session, conflicts from the polls."""
    resume = M.reconcile_watermarks(read_table(spark, tables, "ship_progress"), _manifests(spark, tables), writer_id)
    reg = O.detect_regression(read_table(spark, tables, "artifact_observations"), read_table(spark, tables, "ship_progress"))
    project, session = M.artifact_key_parts(F.col("path"))
    latest = reg.groupBy(project.alias("project_dir"), session.alias("session_id")).agg(F.max_by("conflicted", "observed_at").alias("_reg"))
    from trajlake.functions.joins import join_on

    j = join_on(resume, latest, ["project_dir", "session_id"], "left")
    return j.withColumn("conflicted", F.coalesce(F.col("_reg"), F.lit(False))).drop("_reg")


def read_segment_events(spark: SparkSession, tables: str) -> DataFrame:
    """Events of every soundly archived session, read from its segment objects."""
    events = FR.read_segment_events(_manifests(spark, tables), read_table(spark, tables, "stored_objects"))
    return events.select("project_dir", "session_id", "line_no", "header_id", "cwd", "seq", "time", "type", "data")


def plan_segments(
    spark: SparkSession, tables: str, now_ms: int = DEFAULT_NOW_MS, segment_bytes: int = FR.SEGMENT_BYTES,
    max_delay_ms: int = FR.MAX_DELAY_MS, dormant_after_ms: int = O.DORMANT_AFTER_MS, final: bool = False,
) -> DataFrame:
    """Segments each session would ship now, and which are due.

    The resume points (one row per session) feed both the frame index and
    the pending times, so they are materialised once.
    """
    from trajlake.session import cut_lineage

    resume = cut_lineage(resume_points(spark, tables))
    frames = FR.artifact_frames(read_table(spark, tables, "local_artifacts"), resume)
    obs = read_table(spark, tables, "artifact_observations")
    pending = FR.pending_since(obs, resume)
    dormant = FR.latest_dormancy(O.detect_dormancy(obs, dormant_after_ms))
    return FR.plan_segments(frames, pending, dormant, now_ms, segment_bytes, max_delay_ms, final)


def plan_session_restore(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT, force: bool = False) -> DataFrame:
    """Dry run: the restore decision of every archived session."""
    plan = RS.plan_session_restore(
        _manifests(spark, tables), read_table(spark, tables, "stored_objects"), read_table(spark, tables, "local_artifacts"), root, force
    )
    return plan.select("project_dir", "session_id", "status", "bytes", "reason")


def restore_summary(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Counts of the dry-run decisions per status, and whether the run is ok."""
    return RS.restore_summary(plan_session_restore(spark, tables, root))


def assemble_artifacts(spark: SparkSession, tables: str) -> DataFrame:
    """Length and SHA-256 of every valid session's remote log."""
    return RS.assemble_artifacts(_manifests(spark, tables), read_table(spark, tables, "stored_objects"))
