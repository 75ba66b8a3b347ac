"""Find benchmark items inside documents, however long the documents are.

Texts are compared by their distinct runs of five words, and an item of fewer
words by runs as long as itself. Each item is searched
by a sketch of its smallest shingle hashes (MinHash). Items are partitioned by
size, and each size class has a sketch just large enough that an item of which
80% occur in a document must show a known number of sketch hits there; so the
search misses nothing, whatever the document's length. What it finds is then
verified on the shingles' own words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trajlake.llm.common import broadcast_if_small, drop_documents, keyed, read_corpus
from trajlake.session import write_once

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Sketch hits asked for beyond the guaranteed one, which keeps common phrases from making candidates.
SPARE_HITS = 2


def shingles(text: Column, made, length: int = SHINGLE_WORDS) -> Column:
    """``made`` of each run of ``length`` words, without repeats; of all words where there are fewer; none of no words.

    Words are lower-cased runs of letters and digits. They are bound as a
    lambda's argument, so that a text is split once and not for each run.
    """
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    run = lambda w: lambda first, i: made(first, *(F.get(w, i + k) for k in range(1, length)))
    whole = lambda w: F.greatest(F.size(w) - length + 1, F.lit(1))
    runs = lambda w: F.when(F.size(w) > 0, F.array_distinct(F.slice(F.transform(w, run(w)), F.lit(1), whole(w))))
    return F.transform(F.array(found), runs)[0]


def joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """Per item and sketched hash: the hits that a document must show before it is a candidate."""
    size = F.size("hashes")
    size_class = F.pow(F.lit(2), F.ceil(F.log2(size)))
    sketched = items.filter(size > 0).select(
        "item",
        size.alias("n"),
        F.least(size, F.floor((1 - min_containment) * size_class) + 1 + SPARE_HITS).cast("int").alias("k"),
        F.array_sort("hashes").alias("hashes"),
    )
    may_miss = F.col("n") - F.ceil(F.col("n") * min_containment)
    return sketched.select("item", (F.col("k") - may_miss).alias("hits"), F.explode(F.slice("hashes", 1, F.col("k"))).alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``min_containment``.

    Columns: ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``. Null and empty texts are in no pair. An item of fewer than
    five words is one shingle, found wherever its words stand in a row, so a
    benchmark with items like "yes" marks much. Of rows that repeat an id, each that matches gives a pair;
    other columns are ignored.
    """
    items = write_once(
        benchmark.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            shingles(F.col("text"), F.xxhash64).alias("hashes"),
            shingles(F.col("text"), joined).alias("item_runs"),
        )
    )
    sketch = write_once(sketches(items, min_containment))
    run_length = F.size(F.split(F.get("item_runs", F.lit(0)), " "))
    lengths = [n for (n,) in items.filter("item_runs IS NOT NULL").select(run_length).distinct().collect()] or [SHINGLE_WORDS]
    runs = lambda made: reduce(F.array_union, (shingles(F.col("text"), made, n) for n in sorted(lengths)))
    hashed = docs.select("doc_id", F.explode(runs(F.xxhash64)).alias("hash"))
    candidates = write_once(
        hashed.join(broadcast_if_small(sketch), "hash")
        .groupBy("doc_id", "item")
        .agg(F.count(F.lit(1)).alias("found"), F.first("hits").alias("hits"))
        .filter("found >= hits")
        .select("doc_id", "item")
    )
    texts = docs.select("doc_id", "text").join(broadcast_if_small(candidates), "doc_id")
    shared = F.size(F.array_intersect("item_runs", runs(joined)))
    return (
        texts.join(items.select("item", "item_id", "item_runs"), "item")
        .select("doc_id", "item_id", F.size("item_runs").alias("item_shingles"), shared.alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .filter(F.col("shared_shingles") >= F.ceil(F.col("item_shingles") * min_containment))
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return drop_documents(docs, find_leaks(keyed(docs), read_corpus(spark, folder, "benchmark")))
