"""Group documents with equal texts by comparing recipes of chunks.

Each text is cut where its own content says so: at the first sentence or line
end after ``MIN_CHUNK`` characters, or after ``MAX_CHUNK`` characters without
one. A chunk is named by a 64-bit hash; where different chunks share a hash,
their SHA-256 digests tell them apart, so one name stands for one content. Two
texts are equal exactly if their ordered lists of names are. The texts are read
once and never shuffled: only names and digests travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trajlake.llm.common import drop_documents, keyed, read_corpus
from trajlake.session import write_once

MIN_CHUNK, MAX_CHUNK = 512, 8192
CHUNK = f"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\\n])|.{{1,{MAX_CHUNK}}}"


def cut(text: Column) -> Column:
    """The text's chunks in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """A row number, the text's digest, and the hash and digest of each chunk in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chunk = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest"))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(cut(text), chunk).alias("chunks"),
    )


def clashing_chunks(chunks: DataFrame) -> DataFrame:
    """Contents that share their hash with another, each with a name of its own."""
    shared = chunks.groupBy("hash").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low <> high")
    own = F.concat(F.hex("hash"), F.lit(":"), F.hex("digest"))
    return chunks.join(shared, "hash", "left_semi").select("hash", "digest", own.alias("own_name"))


def name_recipes(made: DataFrame) -> DataFrame:
    """Each row's ordered list of verified chunk names; a list of one null for an empty text."""
    chunks = made.select("row", "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("at", "chunk")).select(
        "row", "doc_id", "text_sha256", "at", "chunk.hash", "chunk.digest"
    )
    # Each content once, so that a common chunk does not gather in one task.
    clashes = write_once(clashing_chunks(chunks.select("hash", "digest").filter("hash is not null").distinct()))
    named = chunks.join(clashes, ["hash", "digest"], "left").withColumn("name", F.coalesce("own_name", F.hex("hash")))
    return (
        named.groupBy("row", "doc_id", "text_sha256")
        .agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("names"))
        .withColumn("names", F.col("names.name"))
    )


def group_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: which of the equal texts stays, and how many there are.

    A null text counts as empty, and all empty texts are equal. The row with
    the largest ``doc_id`` stays; of rows that repeat it, one. Other columns
    are ignored.
    """
    lists = write_once(name_recipes(write_once(recipes(docs))))
    groups = write_once(
        lists.groupBy("names")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("size"))
        .filter("size > 1")
    )
    return lists.join(groups, "names", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents, one row per document."""
    return group_copies(read_corpus(spark, folder, "documents"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without further copies of a text; rows that repeat an id and a text stay or go together."""
    return drop_documents(docs, group_copies(keyed(docs)).filter("doc_id <> keep_id"))
