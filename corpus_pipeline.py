"""Prepare a training corpus: five stages, each written as Parquet and read again by the next.

Documents without a tellable language go first, then further copies of a text,
near copies, and documents that hold benchmark items; what is left is mixed to
the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trajlake.llm.benchmark_leaks import drop_leaks
from trajlake.llm.common import read_corpus
from trajlake.llm.exact_copies import drop_copies
from trajlake.llm.language import keep_known_languages
from trajlake.llm.near_copies import drop_near_copies
from trajlake.llm.source_mix import take_mix
from trajlake.session import write_once

STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", take_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir))
    return docs
