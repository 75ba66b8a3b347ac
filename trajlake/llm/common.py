"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from trajlake.session import ship_package, write_once

#: Rows of a join side that may be broadcast; every such side has a few fixed-width columns.
BROADCAST_ROWS = 1_000_000

#: Texts handled at once inside a task.
SLICE_ROWS = 512

#: Rows that a task hands on at once where it makes many of one.
ROWS_OUT = 1 << 17


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_held_out_fold(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast only where the written table ``df`` has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def map_texts(
    docs: DataFrame,
    columns: str,
    work: Callable[[list[str | None]], Sequence[Sequence]],
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """One row per row of ``docs``: its key and what ``work`` derives from its text.

    ``work`` gets a list of texts and returns one sequence per column of the
    DDL string ``columns``. Only the key and the text travel to Python, in
    Arrow batches, and no row depends on another, so tasks can be retried.
    """
    ship_package(docs.sparkSession)
    fields = T.StructType.fromDDL(columns).fields
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *fields])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, type=k) for c, k in zip(made, kinds, strict=True))], names=names
                )

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)


def flat_map_rows(rows: DataFrame, columns: str, make: Callable[..., Iterator[tuple]]) -> DataFrame:
    """The rows that ``make`` yields for each row of ``rows``, in batches of bounded size."""
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(T.StructType.fromDDL(columns))

    def pack(made: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*made), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for batch in batches:
            for i in range(batch.num_rows):
                for row in make(*(c[i].as_py() for c in batch.columns)):
                    made.append(row)
                    if len(made) == ROWS_OUT:
                        yield pack(made)
                        made = []
        if made:
            yield pack(made)

    return rows.mapInArrow(run, columns)


def document_key() -> Column:
    """What tells documents apart where an id may be null or repeat; null ids come last."""
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def keyed(docs: DataFrame) -> DataFrame:
    """Only the texts, with their keys for ``doc_id``."""
    return docs.select(document_key().alias("doc_id"), "text")


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with all their columns, but without those whose key is a ``doc_id`` of ``dropped``.

    Where few go, only their keys travel and no text is moved.
    """
    keys = write_once(dropped.select(F.col("doc_id").alias("dropped_key")).distinct())
    return docs.join(broadcast_if_small(keys), document_key() == F.col("dropped_key"), "left_anti")
