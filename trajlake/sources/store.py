"""Object-store I/O run on executors.

A store is a folder URI understood by ``pyarrow.fs`` (a local path, HDFS,
S3 and so on); keys are paths relative to it. Writes go through a temporary
object and a rename where the file system supports it, so a retried task
never leaves a half-written object, and deterministic keys make reruns
idempotent.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, functions as F

NDJSON = "application/x-ndjson"


def open_store(store: str) -> tuple[pafs.FileSystem, str]:
    """File system and base path of a store URI or local folder."""
    if store.startswith("file:"):
        store = "/" + store[len("file:"):].lstrip("/")
    if "://" not in store:
        return pafs.LocalFileSystem(), os.path.abspath(store)
    fs, base = pafs.FileSystem.from_uri(store)
    return fs, base.rstrip("/")


def put_object(fs: pafs.FileSystem, path: str, body: bytes, content_type: str | None = None) -> None:
    """Write ``body`` at ``path``, replacing any object there."""
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    meta = {"Content-Type": content_type} if content_type else None
    if isinstance(fs, pafs.LocalFileSystem):
        tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
        try:
            with fs.open_output_stream(tmp) as out:
                out.write(body)
            fs.move(tmp, path)
        except OSError:
            if fs.get_file_info(tmp).type == pafs.FileType.File:
                fs.delete_file(tmp)
            raise
    else:
        with fs.open_output_stream(path, metadata=meta) as out:
            out.write(body)


def get_object(fs: pafs.FileSystem, path: str) -> bytes | None:
    """Bytes at ``path``, or None when there is no object."""
    try:
        with fs.open_input_stream(path) as f:
            return f.read()
    except (FileNotFoundError, OSError):
        return None


RECEIPT_SCHEMA = "key string, bytes bigint, ok boolean, error string"


def _put_one(fs: pafs.FileSystem, base: str, key: str | None, body: str | bytes | None, content_type: str | None) -> tuple[int, bool, str | None]:
    """Size of the body, whether it is stored now, and the error if not."""
    data = body.encode("utf-8") if isinstance(body, str) else (body or b"")
    if key is None:
        return len(data), False, "no key"
    try:
        put_object(fs, f"{base}/{key}", data, content_type)
    except Exception as e:  # reported per object, the others go on
        return len(data), False, f"{type(e).__name__}: {e}"
    return len(data), True, None


def put_row(store: str, content_type: str | None = NDJSON):
    """A function of a key and a body column that stores the body and tells its bytes, ok and error.

    Python holds a few rows at a time, whatever their number; the row's other
    columns stay in Spark, so a receipt can carry them without a join.
    """
    opened = []

    def run(key, body):
        if not opened:
            opened.extend(open_store(store))
        return _put_one(*opened, key, body, content_type)

    return F.udf(run, "bytes bigint, ok boolean, error string", useArrow=False).asNondeterministic()


def put_batches(store: str, key_col: str = "key", body_col: str = "body", content_type: str | None = NDJSON):
    """A ``mapInArrow`` function writing each row's body at its key.

    One receipt per row; a failed write is reported in its receipt and does
    not stop the others. Rows with a null key are reported as not written.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_store(store)
        for batch in batches:
            # A body at a time: a batch may hold many megabytes.
            keys = batch.column(key_col).to_pylist()
            put = [_put_one(fs, base, key, body.as_py(), content_type) for key, body in zip(keys, batch.column(body_col))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), *(pa.array([p[i] for p in put], t) for i, t in enumerate((pa.int64(), pa.bool_(), pa.string())))],
                names=["key", "bytes", "ok", "error"],
            )

    return run


def put_all(objects: DataFrame, store: str, content_type: str | None = NDJSON) -> None:
    """Put each row's ``body`` at its ``key``, and raise an error at the end if any put failed."""
    receipts = objects.select("key", "body").mapInArrow(put_batches(store, content_type=content_type), RECEIPT_SCHEMA)
    failed, example = receipts.agg(F.count_if(~F.col("ok")), F.max(F.when(~F.col("ok"), F.concat_ws(": ", "key", "error")))).first()
    if failed:
        raise OSError(f"{failed} objects could not be stored, such as {example}")
