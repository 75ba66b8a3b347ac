"""Group near copies by SimHash fingerprints a few bits apart.

A 64-bit fingerprint sums up a text's word shingles. Two fingerprints at most
three bits apart meet in the middle: one turned over in one bit equals the
other turned over in at most two. So every fingerprint emits variants of
itself, fingerprints meet where variants are equal, and what meets is linked
after a check of the distance.

Fingerprints three bits (or one) apart differ in parity. Hence only those with
an even number of set bits need emit two-bit variants, and only pairs of bits
from the same half of the word: of any three differing bits, two share a half.
That is 993 variants for an even fingerprint and 64 for an odd one. For pairs
two bits apart, which have equal parity, both emit their one-bit variants.

All that meet at one variant within one bit of it are near each other, so each
needs a link to only one of them, not to all. Links stay in proportion to the
fingerprints, however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.llm.common import drop_documents, keyed, map_texts, read_corpus
from trajlake.llm.components import connected_components
from trajlake.session import ship_package, write_once

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingles whose bits are counted at once, which bounds a task's memory for long texts.
BLOCK = 1 << 16

ONE_BIT = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
SAME_HALF = np.array([a | b for half in (ONE_BIT[:32], ONE_BIT[32:]) for i, a in enumerate(half) for b in half[:i]], dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is in over half of the shingles' hashes; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        end = min(n, at + BLOCK)
        parts = [words[at + k : end + k] for k in range(shingle_words)] if n > 1 or len(words) >= shingle_words else None
        runs = map(b" ".join, zip(*parts)) if parts else [b" ".join(words)]
        hashes = np.fromiter((digest(run, SEED) for run in runs), dtype="<u8", count=end - at)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer."""
    signed = lambda texts: [np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64)]
    return map_texts(docs, "print long", signed)


def variants(prints: DataFrame, masks: np.ndarray) -> DataFrame:
    """Each fingerprint with itself turned over by each of ``masks``."""
    ship_package(prints.sparkSession)
    step = max(1, 500_000 // len(masks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(all_prints), step):
                some = all_prints[at : at + step]
                turned = (some[:, None] ^ masks[None, :]).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(turned), pa.array(np.repeat(some, len(masks)).view(np.int64))], ["variant", "print"])

    return prints.select("print").mapInArrow(run, "variant long, print long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints at most three bits apart, directly or through others."""
    even = prints.filter(F.bit_count("print") % 2 == 0)
    odd = prints.filter(F.bit_count("print") % 2 == 1)
    itself = np.zeros(1, dtype=np.uint64)
    meet = lambda df: df.groupBy("variant").agg(F.min("print").alias("hub"))
    even_ones = write_once(variants(even, ONE_BIT))
    odd_ones = write_once(variants(odd, ONE_BIT))
    odd_hubs = write_once(meet(odd_ones))
    found = [
        even_ones.join(meet(even_ones), "variant"),
        odd_ones.join(odd_hubs, "variant"),
        variants(even, np.concatenate([itself, SAME_HALF])).join(odd_hubs.hint("shuffle_hash"), "variant"),
    ]
    pairs = [f.filter("print <> hub").select(F.col("print").alias("a"), F.col("hub").alias("b")) for f in found]
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return pairs[0].union(pairs[1]).union(pairs[2]).filter(near).distinct()


def group_near_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: its fingerprint and the smallest ``doc_id`` reachable over links.

    Texts without words (null, empty, white space) have fingerprint zero and
    are linked like any other. Rows that repeat an id or a text share their
    group; other columns are ignored.
    """
    made = write_once(fingerprints(docs))
    prints = write_once(made.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_links(prints))
    placed = prints.join(groups, prints["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    placed = write_once(placed)
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = write_once(placed.join(smallest, "component").select("print", "component_id"))
    return made.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, one row per document."""
    return group_near_copies(read_corpus(spark, folder, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with one of each group of near copies, that of the smallest ``doc_id``.

    Rows that repeat an id and a text stay or go together.
    """
    return drop_documents(docs, group_near_copies(keyed(docs)).filter("doc_id <> component_id"))
