"""Find and read local session logs under a root folder.

Only the root's immediate children (project folders) are listed on the
driver; each project folder becomes a row and executors list its sessions,
stat the log files and, when asked, read their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.functions.batches import packed, rows_of
from trajlake.session import ship_package
from trajlake.sources.store import open_store

ARTIFACT_NAME = "session.jsonl.zstd"
LISTING_SCHEMA = "project_dir string, session_id string, path string, size bigint, mtime_ns bigint"


def _list_sessions(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, base = open_store(root)
        out = {k: [] for k in ("project_dir", "session_id", "path", "size", "mtime_ns")}
        for batch in batches:
            for project in batch.column("project_dir").to_pylist():
                try:
                    sessions = fs.get_file_info(pafs.FileSelector(f"{base}/{project}", allow_not_found=True))
                except OSError:
                    continue
                for s in sessions:
                    if s.type != pafs.FileType.Directory:
                        continue
                    info = fs.get_file_info(f"{s.path}/{ARTIFACT_NAME}")
                    if info.type != pafs.FileType.File:
                        continue
                    out["project_dir"].append(project)
                    out["session_id"].append(s.base_name)
                    out["path"].append(f"{base}/{project}/{s.base_name}/{ARTIFACT_NAME}")
                    out["size"].append(info.size)
                    out["mtime_ns"].append(info.mtime_ns)
        yield pa.RecordBatch.from_pydict(
            out, schema=pa.schema([("project_dir", pa.string()), ("session_id", pa.string()), ("path", pa.string()), ("size", pa.int64()), ("mtime_ns", pa.int64())])
        )

    return run


def scan_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Every ``root/project/session/session.jsonl.zstd`` with size and mtime; a missing root gives no rows.

    Folders starting with ``_`` are included. ``observed_at`` is the scan time.
    """
    import pyarrow.fs as pafs

    ship_package(spark)
    fs, base = open_store(root)
    info = fs.get_file_info(base)
    projects = []
    if info.type == pafs.FileType.Directory:
        projects = [p.base_name for p in fs.get_file_info(pafs.FileSelector(base)) if p.type == pafs.FileType.Directory]
    folders = spark.createDataFrame([(p,) for p in projects], "project_dir string")
    n = max(1, min(len(projects), spark.sparkContext.defaultParallelism * 4))
    listed = folders.repartition(n).mapInArrow(_list_sessions(root), LISTING_SCHEMA)
    return listed.withColumn("observed_at", F.current_timestamp())


_FILES = pa.schema([("path", pa.string()), ("size_bytes", pa.int64()), ("mtime_ns", pa.int64()), ("content", pa.binary())])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.fs as pafs

    fs = pafs.LocalFileSystem()

    def read(path: str) -> bytes | None:
        try:
            with fs.open_input_stream(path) as f:
                return f.read()
        except OSError:
            return None

    listed = (row for batch in batches for row in rows_of(batch, ("path", "size_bytes", "mtime_ns")))
    return packed(((*row, read(row[0])) for row in listed), _FILES)


def read_local_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Local logs under ``root`` in the ``local_artifacts`` layout, bytes read on executors."""
    listing = scan_artifacts(spark, root).select("path", F.col("size").alias("size_bytes"), "mtime_ns")
    return listing.repartition("path").mapInArrow(_read_files, "path string, size_bytes bigint, mtime_ns bigint, content binary").filter(F.col("content").isNotNull())
