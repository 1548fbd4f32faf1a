"""Segments of users with similar activity, from silent readers to busy authors.

A user's position is the logarithm of one more than each of their three counts.
Users with the same counts share a position, so k-means works on distinct
positions with weights, of which there are far fewer than users. It can end in a
poor grouping, so several starts are made and the one with the least squared
distances is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, materialize, work_dir
from tidemark.plans.profile import user_activity

COUNTS = ["publish_count", "view_count", "comment_count"]
N_SEGMENTS = 5
N_STARTS = 8


def find_centers(activity: DataFrame, n_segments: int = N_SEGMENTS, n_starts: int = N_STARTS) -> list[list[float]]:
    """The centers of the best grouping found, from few authors and readers to many."""
    positions = activity.groupBy(*COUNTS).agg(F.count(F.lit(1)).cast("double").alias("weight")).select(
        "weight", *[F.log1p(c).alias(c) for c in COUNTS])
    positions = VectorAssembler(inputCols=COUNTS, outputCol="features").transform(positions).persist()
    try:
        if positions.count() <= n_segments:
            return sorted([float(x) for x in r.features] for r in positions.collect())
        models = [KMeans(k=n_segments, weightCol="weight", seed=seed, maxIter=50, tol=1e-5).fit(positions)
                  for seed in range(n_starts)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        return sorted(c.tolist() for c in best.clusterCenters())
    finally:
        positions.unpersist()


def user_segments(activity: DataFrame, centers: list[list[float]]) -> DataFrame:
    """``uid`` and ``segment``, the number of the nearest center, for every user."""
    distances = [sum((F.pow(F.log1p(c) - x, 2.0) for c, x in zip(COUNTS, center)), F.lit(0.0)) for center in centers]
    nearest = F.least(*[F.struct(d.alias("distance"), F.lit(k).alias("segment")) for k, d in enumerate(distances)]
                      ) if len(centers) > 1 else F.struct(F.lit(0).alias("segment"))
    return activity.select("uid", nearest["segment"].cast("int").alias("segment"), *COUNTS)


def segment_report(segments: DataFrame) -> DataFrame:
    """Users and mean counts of each segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_users"), *[F.avg(c).alias(f"mean_{c}") for c in COUNTS])


def user_segments_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every user's segment and the report on segments; return the former."""
    activity = materialize(spark, user_activity(Tables(spark, tables_dir).user_behavior), "segment-activity")
    root = work_dir(spark, "user-segments")
    user_segments(activity, find_centers(activity)).write.parquet(root + "/segments")
    segments = spark.read.parquet(root + "/segments")
    segment_report(segments).write.parquet(root + "/report")
    return segments.select("uid", "segment")
