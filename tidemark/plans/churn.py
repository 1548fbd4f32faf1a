"""Which users will fall silent, predicted from their activity so far.

A logistic regression learns from an earlier period: activity before a first date,
and who was silent in the days between it and the date of the prediction. The same
measures, taken at the later date, then give each user a probability. No row from
the date of the prediction on has any part in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, materialize
from tidemark.functions import nonempty

DEFAULT_AS_OF = dt.datetime(2015, 12, 1)
DEFAULT_DAYS = 30
WEEKS = 12
FEATURES = ["n_rows", "n_published", "n_viewed", "n_commented", "n_7", "n_30", "n_90", "days_since_last",
            "days_since_first", "active_weeks"]


def _time(at: dt.datetime) -> Column:
    # Built from text, so that no time zone can shift it.
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def activity_until(behavior: DataFrame, as_of: dt.datetime, days: int = DEFAULT_DAYS) -> DataFrame:
    """The ``FEATURES`` of every uid with a row before ``as_of``, from those rows
    alone, and ``went_silent``: no row in the ``days`` from ``as_of`` on."""
    end = as_of + dt.timedelta(days=days)
    rows = behavior.where(nonempty("uid") & (F.col("behavior_time") < _time(end)))
    before = F.col("behavior_time") < _time(as_of)
    age = F.when(before, F.date_diff(_time(as_of), "behavior_time"))
    code = F.when(before, F.col("behavior"))
    weeks = [F.max(F.when(F.floor(age / 7) == k, 1).otherwise(0)) for k in range(WEEKS)]
    counts = rows.groupBy("uid").agg(
        F.count_if(before).alias("n_rows"), F.count_if(code == 0).alias("n_published"),
        F.count_if(code == 1).alias("n_viewed"), F.count_if(code == 2).alias("n_commented"),
        *[F.count_if(age <= n).alias(f"n_{n}") for n in (7, 30, 90)],
        F.min(age).alias("days_since_last"), F.max(age).alias("days_since_first"),
        sum(weeks[1:], weeks[0]).alias("active_weeks"), (F.count_if(~before) == 0).alias("went_silent"))
    return counts.where("n_rows > 0")


def _measures() -> dict[str, Column]:
    # Counts and ages span orders of magnitude, so their logarithms are used.
    return {c: F.log1p(F.col(c)) for c in FEATURES}


def churn_scores(behavior: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """``uid``, ``churn_score`` (the probability of no row in the ``days`` from
    ``as_of`` on) and ``went_silent`` (whether there was none) for every uid with
    earlier activity. If nobody was active before the training period, all scores
    are 0.5."""
    spark = behavior.sparkSession
    known = activity_until(behavior.where(F.col("behavior_time") < _time(as_of)), as_of - dt.timedelta(days=days), days)
    known = materialize(spark, known, "churn-training")
    now = activity_until(behavior, as_of, days)
    if known.isEmpty():
        return now.select("uid", F.lit(0.5).alias("churn_score"), "went_silent")
    rows = known.select(F.col("went_silent").cast("double").alias("label"), *[m.alias(c) for c, m in _measures().items()])
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    # The model is a dozen numbers, so it is applied as an expression.
    margin = F.lit(float(model.intercept))
    for weight, measure in zip(model.coefficients.toArray().tolist(), _measures().values()):
        margin = margin + weight * measure
    return now.select("uid", (1 / (1 + F.exp(-margin))).alias("churn_score"), "went_silent")


def churn_scores_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_scores(Tables(spark, tables_dir).user_behavior)
