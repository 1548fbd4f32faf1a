"""Keep the newest record per key.

``max(struct(order, ...))`` is a declarative aggregate with a map-side partial
step, so a key that holds a large share of the rows is reduced on every map
task before the shuffle instead of piling up in one task (a row_number window
would send all of that key's rows to one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def latest_struct(order: str, values: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate expression: the struct (order, *values) of the row with the
    greatest ``order``, over rows that pass ``where``; NULL if none."""
    s = F.struct(F.col(order).alias("_order"), *[F.col(v) for v in values])
    return F.max(s if where is None else F.when(where, s))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str,
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (ties are not
    expected; ``order`` is a record number). Returns keys plus ``order`` and
    ``values`` (default: all other columns), in the input column order."""
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys and c != order]
    agg = df.groupBy(*keys).agg(latest_struct(order, values).alias("_latest"))
    out = agg.select(*keys, F.col("_latest._order").alias(order),
                     *[F.col(f"_latest.{v}").alias(v) for v in values])
    return out.select(*[c for c in df.columns if c in set(keys) | {order} | set(values)])
