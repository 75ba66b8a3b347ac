"""Archive audit and shipping-status jobs over a folder of trajectory tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.operators import manifests as M, observations as O
from trajlake.sources.tables import read_table

DEFAULT_PREFIX = "trajectories"
DEFAULT_WRITER_ID = "trajlake"


def _read(spark: SparkSession, tables: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return M.read_manifests(read_table(spark, tables, "archive_manifests"), prefix)


def read_manifests(spark: SparkSession, tables: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every session manifest, parsed, unreadable ones as error rows."""
    return _read(spark, tables, prefix)


def with_ids(manifests: DataFrame, ids: Sequence[str] | None) -> DataFrame:
    """The manifests of the sessions with the given ids, raw or encoded; all for None."""
    if ids is None:
        return manifests
    listed = manifests.sparkSession.createDataFrame(list(enumerate(ids)), "pos long, id string")
    return manifests.join(M.select_sessions(manifests, listed).select("key"), "key", "left_semi")


def select_sessions(spark: SparkSession, tables: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Manifests of the sessions with the given ids, matched raw or encoded.

    Without ``ids`` they are those of the ship progress table: the distinct tracked
    session ids in byte order, so the selection grows with the tables. The id
    itself is its list position's sort key, so no global numbering pass gathers the
    list in one task.
    """
    if ids is not None:
        return M.select_sessions(_read(spark, tables), spark.createDataFrame(list(enumerate(ids)), "pos long, id string"))
    ids = read_table(spark, tables, "ship_progress").select(F.col("session_id").alias("id")).distinct()
    ids = ids.withColumn("pos", F.col("id"))
    return M.select_sessions(_read(spark, tables), ids)


def check_manifest_format(spark: SparkSession, tables: str) -> DataFrame:
    """Readable manifests with a foreign format kind, then those with a foreign session format version."""
    return M.check_manifest_format(_read(spark, tables))


def check_segment_tiling(spark: SparkSession, tables: str) -> DataFrame:
    """First tiling fault of each readable manifest's segment list, walked in array order."""
    return M.check_segment_tiling(_read(spark, tables))


def verify_segment_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Segment entries whose stored object is missing or has another size than listed."""
    return M.verify_segment_objects(_read(spark, tables), read_table(spark, tables, "stored_objects"))


def audit_archive_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """First problem of every manifest: JSON, version, kind, format, tiling, then objects."""
    a = M.audit_archive_integrity(_read(spark, tables), read_table(spark, tables, "stored_objects"))
    return a.select("project_dir", "session_id", "check", "error")


def reconcile_watermarks(spark: SparkSession, tables: str, writer_id: str = DEFAULT_WRITER_ID) -> DataFrame:
    """Resume offset of every session: a readable manifest's watermark wins over local progress."""
    return M.reconcile_watermarks(read_table(spark, tables, "ship_progress"), _read(spark, tables), writer_id)


def orphan_segment_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Stored segment objects that no readable manifest lists, for storage cleanup."""
    return M.orphan_segment_objects(read_table(spark, tables, "stored_objects"), _read(spark, tables))


def storage_per_project(spark: SparkSession, tables: str) -> DataFrame:
    """Archive footprint per project folder: sessions, faulty manifests, listed and stored bytes."""
    m = _read(spark, tables)
    stored = read_table(spark, tables, "stored_objects")
    return M.storage_per_project(m, stored, M.audit_archive_integrity(m, stored))


def ship_status(spark: SparkSession, tables: str) -> DataFrame:
    """Shipping status in one row: tracked, dormant and conflicted sessions and the lag in bytes."""
    return M.ship_status(read_table(spark, tables, "ship_progress"), read_table(spark, tables, "local_artifacts"))


def detect_dormancy(spark: SparkSession, tables: str, dormant_after_ms: int = O.DORMANT_AFTER_MS) -> DataFrame:
    """Dormant flag of every distinct poll of a local log, unchanged size and mtime for the threshold."""
    return O.detect_dormancy(read_table(spark, tables, "artifact_observations"), dormant_after_ms)


def detect_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Sticky conflict flag of every distinct poll: the log shrank below its shipped offset."""
    return O.detect_regression(read_table(spark, tables, "artifact_observations"), read_table(spark, tables, "ship_progress"))
