"""Session-level helpers: the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used as it is. Only a local session with no
    setting gets a fresh folder of its own, so tests can run unconfigured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="trajlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later plans start from it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet beside the checkpoints and read it back.

    Cuts the lineage like a checkpoint, but columnar and compressed, so later
    plans prune columns and know the table's size. Each call writes a folder
    of its own, which stays as long as the shared folder is kept.
    ``compression`` names a Parquet codec where the session's would not do.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Exchange at most ``rows`` rows at a time with Python workers, in jobs and streams that start inside.

    Spark counts rows, not bytes, so rows with long texts need fewer than its
    default. A stream keeps the setting that held when it was started.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (``mapInArrow`` and friends) call
    this first. The package is zipped once per application and added with
    ``addPyFile``; where it is installed on the executors already, that copy
    is shadowed by the identical shipped one.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_trajlake_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="trajlake-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("trajlake", os.path.relpath(full, root)))
    sc.addPyFile(path)
    sc._trajlake_shipped = True
