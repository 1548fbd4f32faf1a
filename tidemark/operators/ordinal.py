"""Positions within ordered groups, without a window over a whole group.

A window partitioned by file alone sends a whole file to one task, and one
landing file may hold a third of all lines. Instead rows are cut into ranges
of the ordering column (for example 64 MiB of byte offsets); windows run per
(group, range), which bounds every task, and a small per-range summary (one
row per range) carries counts and edge values across range borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.catalog import materialize

RANGE = "_range"
_PLACE_BITS = 33  # of monotonically_increasing_id, below the partition number


def position_within(df: DataFrame, group: Sequence[str], order: str, range_of: Column,
                    out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in
    ``order``. ``range_of`` must not decrease along ``order`` (for example
    ``floor(byte_offset / 2^26)``); ``order`` must be unique within a group."""
    group = list(group)
    ranged = df.withColumn(RANGE, range_of)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, RANGE).orderBy(order)))
    before = Window.partitionBy(*group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    base = (ranged.groupBy(*group, RANGE).agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                  .drop("_n"))
    return (local.join(base, [*group, RANGE], "inner")
                 .withColumn(out, (F.col("_base") + F.col("_local")).cast("bigint"))
                 .drop("_base", "_local", RANGE))


def position_in_order(df: DataFrame, order: Sequence[Column], out: str = "seq") -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order`` over the whole
    table, and ``RANGE``, which rises along it and holds one task's rows.

    Spark samples the order and cuts it into ranges of similar size. ``order``
    must be unique, so that many rows with equal first columns can be cut too.
    The sorted rows are written, because the ranges belong to one run."""
    place = F.monotonically_increasing_id().bitwiseAND((1 << _PLACE_BITS) - 1)
    rows = materialize(df.sparkSession, df.repartitionByRange(*order).sortWithinPartitions(*order)
                       .select("*", F.spark_partition_id().alias(RANGE), place.alias("_place")), "ordered-rows")
    # One row per range.
    before = Window.partitionBy("_all").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    base = (rows.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_n")).withColumn("_all", F.lit(0))
                .select(RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")))
    return rows.join(base, RANGE).withColumn(out, F.col("_base") + F.col("_place") + 1).drop("_base", "_place")


def change_point_keys(df: DataFrame, group: Sequence[str], seq: str, value: str,
                      range_of: Column, out: str = "batch_key") -> DataFrame:
    """Change-point batching along ``seq`` within each group.

    A row whose ``value`` differs from the previous row's (the empty string
    before the first row) ends a batch that includes it; the group's last row
    ends the final batch. ``out`` is the ``seq`` of the row that ends the
    row's batch: values A A A B B C C give 1 4 4 4 6 6 7.

    ``range_of`` must not decrease along ``seq``. Previous values and next
    change points cross range borders through per-range summaries.
    """
    group = list(group)
    in_range = Window.partitionBy(*group, RANGE).orderBy(seq)
    ranges = Window.partitionBy(*group).orderBy(RANGE)
    local = (df.withColumn(RANGE, range_of)
               .withColumn("_lag", F.lag(value).over(in_range))
               .withColumn("_is_last", F.lead(seq).over(in_range).isNull()))
    # One row per range: its last value and seq, taken from the window
    # itself (no aggregation over all rows).
    edges = (local.where(F.col("_is_last"))
                  .select(*group, RANGE, F.col(value).alias("_last_value"),
                          F.col(seq).alias("_last_seq"))
                  .withColumn("_prev_value",
                              F.coalesce(F.lag("_last_value").over(ranges), F.lit("")))
                  .withColumn("_group_last", F.max("_last_seq").over(
                      ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
                  .drop("_last_value", "_last_seq"))
    flagged = (local.join(edges, [*group, RANGE], "inner")
                    .withColumn("_prev", F.coalesce(F.col("_lag"), F.col("_prev_value")))
                    .withColumn("_changed", F.col(value) != F.col("_prev"))
                    .drop("_lag", "_is_last"))
    # Running minimum from the end of the range: the next change point at or
    # after each row, computed in one pass over the reversed order.
    from_end = (Window.partitionBy(*group, RANGE).orderBy(F.desc(seq))
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = flagged.withColumn("_next_local", F.min(F.when(F.col("_changed"), F.col(seq))).over(from_end))
    later = Window.partitionBy(*group).orderBy(RANGE).rowsBetween(1, Window.unboundedFollowing)
    first_change = (flagged.groupBy(*group, RANGE)
                           .agg(F.min(F.when(F.col("_changed"), F.col(seq))).alias("_first_change"))
                           .withColumn("_next_range", F.min("_first_change").over(later))
                           .drop("_first_change"))
    return (local.join(first_change, [*group, RANGE], "inner")
                 .withColumn(out, F.coalesce("_next_local", "_next_range", "_group_last").cast("bigint"))
                 .drop(RANGE, "_prev_value", "_group_last", "_prev", "_changed", "_next_local",
                       "_next_range"))
