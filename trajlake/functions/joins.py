"""Joins on keys where null is a value of its own (a session with no cwd)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def join_on(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` with null-safe equality, keeping one copy of the keys.

    Spark plans ``<=>`` as an ordinary equi-join key, so this stays a
    hash or sort-merge join. Every right-side column is renamed first, so
    joining two frames derived from the same table is never ambiguous. For
    full outer joins the key columns are coalesced from both sides.
    """
    on = list(on)
    tag = "_r_"
    r = right.select(*[F.col(c).alias(tag + c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(tag + c)) for c in on]
    l = left.select(*[F.col(c) for c in left.columns])
    j = l.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return j
    if how in ("full", "full_outer", "outer"):
        keys = [F.coalesce(F.col(c), F.col(tag + c)).alias(c) for c in on]
    elif how in ("right", "right_outer"):
        keys = [F.col(tag + c).alias(c) for c in on]
    else:
        keys = [F.col(c) for c in on]
    rest_left = [F.col(c) for c in left.columns if c not in on]
    rest_right = [F.col(tag + c).alias(c) for c in right.columns if c not in on]
    return j.select(*keys, *rest_left, *rest_right)
