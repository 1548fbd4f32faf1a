"""Influence of users: whose articles are read and discussed by users who are
influential themselves.

Users hand their influence in equal parts to the articles that they support, and
articles pass it on in equal parts to their authors. What users without such
articles hand out goes to everybody alike, as does the basic share. So every value is
the same multiple of ``y = 1 + 0.85 * (what y passes on)``, whose mean the last step
brings to 1, and everybody who published nothing has y = 1. Only authors are iterated.

Users meet their articles in two joins per step, never as pairs of supporter and
author, whose number would explode for an article with many of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, materialize
from tidemark.functions import nonempty

PASSED_ON = 0.85
# If no value moves by more than this in a round of steps, each is right within this
# share of itself: what is still missing is at most y times the greatest move.
TOLERANCE = 2e-4
STEPS_PER_ROUND = 4


def author_influence(behavior: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The influence of every user with a publish, view or comment; the mean is 1."""
    spark = behavior.sparkSession
    # Distinct first, so that the most active accounts and articles are small in the joins.
    acts = materialize(spark, behavior.where(F.col("behavior").isin(0, 1, 2) & nonempty("uid") & nonempty("aid"))
                       .groupBy("uid", "aid").agg(F.max(F.col("behavior") == 0).alias("published")), "influence-acts")
    published = acts.where("published").select("uid", "aid")
    # Articles with authors get numbers, which are written once and so stay the same.
    works = materialize(spark, published.groupBy("aid").agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("item", F.monotonically_increasing_id()), "influence-works")
    authorship = materialize(spark, published.join(works, "aid").select("uid", "item", (1 / F.col("n")).alias("share")),
                             "influence-authorship")
    authors = authorship.select("uid").distinct()

    # One row per user, so that a step joins users, not everything that they support.
    supporters = (acts.where(~F.col("published")).join(works, "aid").groupBy("uid").agg(F.collect_list("item").alias("items"))
                      .join(authors.withColumn("by_author", F.lit(True)), "uid", "left")
                      .select("uid", "items", (1 / F.size("items")).alias("part"), "by_author"))
    supporters = materialize(spark, supporters, "influence-support")
    by_authors = supporters.where("by_author").select("uid", "items", "part")
    # What users who published nothing give to each article never changes.
    fixed = materialize(spark, works.select("item", F.lit(0.0).alias("got"))
                        .unionByName(supporters.where("by_author IS NULL").select(F.explode("items").alias("item"), F.col("part").alias("got")))
                        .groupBy("item").agg(F.sum("got").alias("got")), "influence-fixed")

    def step(y: DataFrame) -> DataFrame:
        given = by_authors.join(y, "uid").select(F.explode("items").alias("item"), (F.col("part") * F.col("y")).alias("got"))
        articles = fixed.unionByName(given).groupBy("item").agg(F.sum("got").alias("got"))
        return (authorship.join(articles, "item").groupBy("uid")
                          .agg((1 + PASSED_ON * F.sum(F.col("share") * F.col("got"))).alias("y")))

    def steps(start: DataFrame) -> tuple[DataFrame, float, float]:
        """Some steps on from ``start``, the greatest move of a value, and the sum of moves."""
        y = start
        for _ in range(STEPS_PER_ROUND):
            y = step(y)
        y = materialize(spark, y, "influence")
        move = F.col("y") - F.col("before")
        moved = y.join(start.withColumnRenamed("y", "before"), "uid").agg(F.max(F.abs(move)), F.sum(move)).first()
        return y, moved[0] or 0.0, moved[1] or 0.0

    y, moved, total = steps(authors.withColumn("y", F.lit(1.0)))
    first, shrinking = y.withColumnRenamed("y", "first"), True
    grown = total
    while moved > tolerance:
        start, last = y, moved
        if shrinking:
            # How influence is spread settles long before its sum does, so the part that
            # depends on the start is brought to the size at which the sum would stay.
            size = total / (total - grown) if grown < total else 1.0
            start = y.join(first, "uid").select("uid", (F.col("first") + size * (F.col("y") - F.col("first"))).alias("y"))
        y, moved, grown = steps(start)
        # Plain steps always converge.
        shrinking = shrinking and moved < last

    everyone = acts.select("uid").distinct().join(y, "uid", "left").select("uid", F.coalesce("y", F.lit(1.0)).alias("y"))
    mean = everyone.agg(F.avg("y")).first()[0]
    return everyone.select("uid", (F.col("y") / F.lit(mean)).alias("influence"))


def author_influence_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_influence(Tables(spark, tables_dir).user_behavior)
