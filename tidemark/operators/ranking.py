"""Top-k per group and global top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them
    from 1. The filter on ``row_number`` lets Spark insert a partial
    group limit before the shuffle, so at most k rows per group and map task
    cross the network."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """Global top-k: a per-partition top-k, then one merge of at most
    k rows per partition; ranks are assigned over those k rows only."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))
