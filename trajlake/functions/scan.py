"""Ordered per-group scans that stay parallel when one group is huge.

A plain ``Window.partitionBy(session).orderBy(seq)`` sends a whole session
to one task. A long-running session can hold a large share of all rows, so
these helpers cut each group into blocks of its ordering key, scan every
block in its own window partition, and fix up each block with a carry
computed over per-block summaries -- a two-level parallel prefix scan. The
per-block summary table has one row per block, so even the hottest session
contributes only ``rows / block`` rows to the one window that spans it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_BLOCK = 4096


def _block(order: Column, block: int) -> Column:
    return F.floor(order / F.lit(block)).cast("bigint")


def seq_block(seq: Column) -> Column:
    """The block that a seq falls in."""
    return _block(seq, DEFAULT_BLOCK)


def asof_last(
    targets: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    target_order: str,
    source_order: str,
    value: str,
    out: str,
    block: int = DEFAULT_BLOCK,
    strict: bool = True,
) -> DataFrame:
    """Backward as-of join.

    For each row of ``targets`` attach, as column ``out``, the ``value`` of
    the latest row of ``sources`` in the same ``keys`` group whose order is
    below the target's (at or below it when ``strict`` is false). Every
    target row is kept; with no earlier source the value is null.
    """
    keys = list(keys)
    tcols = targets.columns
    t = targets.select(
        *keys,
        F.col(target_order).alias("_o"),
        F.lit(0 if strict else 1).alias("_src"),
        F.lit(None).cast(sources.schema[value].dataType).alias("_v"),
        F.struct(*[F.col(c) for c in tcols]).alias("_t"),
    )
    s = sources.select(
        *keys,
        F.col(source_order).alias("_o"),
        F.lit(1 if strict else 0).alias("_src"),
        F.col(value).alias("_v"),
        F.lit(None).cast(t.schema["_t"].dataType).alias("_t"),
    )
    u = t.unionByName(s).withColumn("_blk", _block(F.col("_o"), block))
    w_in = Window.partitionBy(*keys, "_blk").orderBy("_o", "_src").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inblock = u.withColumn("_in", F.last("_v", ignorenulls=True).over(w_in)).filter(F.col("_t").isNotNull())

    summary = (
        s.withColumn("_blk", _block(F.col("_o"), block))
        .groupBy(*keys, "_blk")
        .agg(F.max_by("_v", "_o").alias("_bv"))
    )
    needed = t.select(*keys, _block(F.col("_o"), block).alias("_blk")).distinct().withColumn("_bv", F.lit(None).cast(summary.schema["_bv"].dataType))
    w_carry = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        summary.unionByName(needed)
        .groupBy(*keys, "_blk")
        .agg(F.max("_bv").alias("_bv"))
        .withColumn("_carry", F.last("_bv", ignorenulls=True).over(w_carry))
        .select(*keys, "_blk", "_carry")
    )
    cond = [inblock[k].eqNullSafe(carry[k]) for k in keys] + [inblock["_blk"] == carry["_blk"]]
    joined = inblock.join(carry, cond, "left")
    return joined.select(*[F.col("_t")[c].alias(c) for c in tcols], F.coalesce(F.col("_in"), F.col("_carry")).alias(out))


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_of: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Greatest ``value`` among the rows strictly before each row.

    Rows are ordered by ``order`` within ``keys``; ``block_of`` must be a
    non-decreasing function of that order (for example the hour of a
    timestamp). Null when no row precedes.
    """
    keys = list(keys)
    b = df.withColumn("_blk", block_of)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inblock = b.withColumn("_in", F.max(value).over(w_in))
    w_carry = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        b.groupBy(*keys, "_blk")
        .agg(F.max(value).alias("_bmax"))
        .withColumn("_carry", F.max("_bmax").over(w_carry))
        .select(*keys, "_blk", "_carry")
    )
    cond = [inblock[k].eqNullSafe(carry[k]) for k in keys] + [inblock["_blk"] == carry["_blk"]]
    return (
        inblock.join(carry, cond, "left")
        .select(*[inblock[c] for c in df.columns], F.greatest(F.col("_in"), F.col("_carry")).alias(out))
    )


def row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """0-based position of each row within its group, by a unique ``order``."""
    keys = list(keys)
    b = df.withColumn("_blk", _block(F.col(order), block))
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order)
    inblock = b.withColumn("_rn", F.row_number().over(w_in) - 1)
    w_carry = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        b.groupBy(*keys, "_blk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_carry", F.coalesce(F.sum("_n").over(w_carry), F.lit(0)))
        .select(*keys, "_blk", "_carry")
    )
    cond = [inblock[k].eqNullSafe(carry[k]) for k in keys] + [inblock["_blk"] == carry["_blk"]]
    return (
        inblock.join(carry, cond, "inner")
        .select(*[inblock[c] for c in df.columns], (F.col("_rn") + F.col("_carry")).cast("bigint").alias(out))
    )
