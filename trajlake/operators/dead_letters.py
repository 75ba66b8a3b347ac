"""Put dead-lettered parts back into the archive, working from their folder alone."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.functions.text import trim_prefix
from trajlake.operators.parts import UNPLACED
from trajlake.session import ship_package, write_once
from trajlake.sources.store import NDJSON, open_store, put_object

LETTER = "path string, key string, header string, n_events bigint, ok boolean, error string"


def _letters(folder: str):
    """Paths of the dead letters below each project folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_store(folder)
        for batch in batches:
            for project in batch.column("project").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{project}", recursive=True, allow_not_found=True))
                paths = [f.path.removeprefix(f"{base}/") for f in found if f.type == pafs.FileType.File and f.extension == "jsonl"]
                yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return run


def _put_back(folder: str, store: str, prefix: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, base = open_store(folder)
        archive, root = open_store(store)
        names = [c.split()[0] for c in LETTER.split(", ")]
        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                key, error, header, lines = "/".join(x for x in (prefix, path) if x), None, None, 0
                try:
                    with letters.open_input_stream(f"{base}/{path}") as f:
                        body = f.read()
                    header, lines = body.split(b"\n", 1)[0].decode("utf-8"), body.count(b"\n") - 1
                    put_object(archive, f"{root}/{key}", body, NDJSON)
                except Exception as e:  # this one stays where it is, the others go on
                    error = f"{type(e).__name__}: {e}"
                rows.append((path, key, header, lines, error is None, error))
            types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return run


def _remove(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_store(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                if fs.get_file_info(f"{base}/{path}").type == pafs.FileType.File:
                    fs.delete_file(f"{base}/{path}")
            yield batch

    return run


def replay_dead_letters(spark: SparkSession, dead_letter_dir: str, store: str, prefix: str) -> DataFrame:
    """Store every dead letter under ``prefix`` at its own key, byte for byte; one row for each.

    A dead letter is deleted only after all puts have ended and its own has
    succeeded, so a replay that is cut short can be run again. Parts without a place
    in the archive stay in their folder.
    """
    ship_package(spark)
    fs, base = open_store(dead_letter_dir)
    folders = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    projects = [(f.base_name,) for f in folders if f.type == pafs.FileType.Directory and f.base_name != UNPLACED]
    listed = spark.createDataFrame(projects, "project string").repartition("project").mapInArrow(_letters(dead_letter_dir), "path string")
    put = write_once(listed.repartition("path").mapInArrow(_put_back(dead_letter_dir, store, trim_prefix(prefix)), LETTER))
    put.filter("ok").select("path").mapInArrow(_remove(dead_letter_dir), "path string").count()
    header = F.from_json("header", "id string, cwd string")
    name = F.regexp_extract("path", r"([0-9]+)-([0-9]+)\.jsonl$", 1), F.regexp_extract("path", r"([0-9]+)-([0-9]+)\.jsonl$", 2)
    return put.select(
        "key", header["cwd"].alias("cwd"), header["id"].alias("session_id"),
        name[0].cast("bigint").alias("seq_start"), name[1].cast("bigint").alias("seq_end"), "n_events", "ok", "error",
    )
