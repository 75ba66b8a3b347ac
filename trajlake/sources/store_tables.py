"""Object-store folders read back as the archive tables.

The prefix folder's project folders are listed on the driver (one entry
per project); executors list the sessions below them and read objects, so
the result has the layout of ``archive_manifests`` and ``stored_objects``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.functions.batches import packed
from trajlake.session import ship_package
from trajlake.sources.store import open_store

_OBJ = pa.schema([("object_key", pa.string()), ("content", pa.binary()), ("last_modified_ns", pa.int64())])


def _objects(store: str, prefix: str, manifests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, base = open_store(store)
        clean = prefix.strip("/")

        def objects(project: str) -> Iterator[tuple]:
            folder = "/".join(x for x in (base, clean, project) if x)
            for sess in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
                if sess.type != pafs.FileType.Directory:
                    continue
                for obj in fs.get_file_info(pafs.FileSelector(sess.path, allow_not_found=True)):
                    name = obj.base_name
                    wanted = name == "_manifest.json" if manifests else name.endswith(".jsonl.zstd")
                    if obj.type != pafs.FileType.File or not wanted:
                        continue
                    with fs.open_input_stream(obj.path) as f:
                        data = f.read()
                    yield "/".join(x for x in (clean, project, sess.base_name, name) if x), data, obj.mtime_ns

        projects = (project for batch in batches for project in batch.column("project").to_pylist())
        return packed((found for project in projects for found in objects(project)), _OBJ)

    return run


def _store_objects(spark: SparkSession, store: str, prefix: str, manifests: bool) -> DataFrame:
    import pyarrow.fs as pafs

    ship_package(spark)
    fs, base = open_store(store)
    root = "/".join(x for x in (base, prefix.strip("/")) if x)
    info = fs.get_file_info(root)
    projects = []
    if info.type == pafs.FileType.Directory:
        projects = [p.base_name for p in fs.get_file_info(pafs.FileSelector(root)) if p.type == pafs.FileType.Directory]
    folders = spark.createDataFrame([(p,) for p in projects], "project string")
    n = max(1, min(len(projects), spark.sparkContext.defaultParallelism * 4))
    objs = folders.repartition(n).mapInArrow(_objects(store, prefix, manifests), "object_key string, content binary, last_modified_ns bigint")
    return objs.withColumn("last_modified", F.timestamp_micros(F.floor(F.col("last_modified_ns") / 1000).cast("bigint"))).drop("last_modified_ns")


def read_store_manifests(spark: SparkSession, store: str, prefix: str) -> DataFrame:
    """``archive_manifests`` layout (object_key, body, last_modified) of a store folder."""
    return _store_objects(spark, store, prefix, True).select("object_key", F.col("content").cast("string").alias("body"), "last_modified")


def read_store_objects(spark: SparkSession, store: str, prefix: str) -> DataFrame:
    """``stored_objects`` layout (object_key, content, last_modified) of a store folder."""
    return _store_objects(spark, store, prefix, False)
