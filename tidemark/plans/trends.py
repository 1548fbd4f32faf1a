"""How activity develops over time: sessions, cohorts and articles by day.

A hot account or article is reduced to one row per day, month or user before
anything is brought together by its id alone, so no task holds all its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.catalog import Tables
from tidemark.functions import nonempty
from tidemark.operators.spread import spread_by

SESSION_GAP_MINUTES = 30


def _micros(time: str) -> Column:
    """A zone-less time as microseconds since 1970, whatever the session's zone."""
    t = F.col(time)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86_400_000_000 + seconds.cast("bigint") * 1_000_000
            + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint"))


def _runs(times: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Joins spans (``start``, ``end``) of the same keys that lie less than
    ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("end").over(order) >= gap, F.lit(True))
    return (times.withColumn("_begins", begins.cast("int"))
                 .withColumn("_run", F.sum("_begins").over(order))
                 .groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")))


def user_sessions(behavior: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per user and day on which they start: count, total and longest
    length in seconds. ``gap_minutes`` without an event end a session.

    Sessions are first found within each day. Only a day's first and last one
    can go on across midnight, so only these are compared over all days."""
    gap = gap_minutes * 60_000_000
    times = (behavior.where(nonempty("uid") & F.col("behavior_time").isNotNull())
                     .select("uid", F.to_date("behavior_time").alias("_day"), _micros("behavior_time").alias("start")))
    times = spread_by(times, "uid", "_day").distinct().withColumn("end", F.col("start"))
    runs = _runs(times, ["uid", "_day"], gap)
    day = Window.partitionBy("uid", "_day")
    runs = runs.withColumn("_edge", (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(day)))
    sessions = (runs.where(~F.col("_edge")).select("uid", "start", "end")
                    .unionByName(_runs(runs.where("_edge").select("uid", "start", "end"), ["uid"], gap)
                                 .select("uid", "start", "end")))
    length = F.col("end") - F.col("start")
    return (sessions.groupBy("uid", F.date_from_unix_date(F.floor(F.col("start") / 86_400_000_000).cast("int")).alias("day"))
                    .agg(F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
                         (F.sum(length) / 1e6).alias("total_seconds"),
                         (F.max(length) / 1e6).alias("longest_seconds")))


def user_cohorts(behavior: DataFrame) -> DataFrame:
    """Per month of first activity and later month: the cohort's size and how
    many of its users are active."""
    months = (behavior.where(nonempty("uid") & F.col("behavior_time").isNotNull())
                      .select("uid", F.trunc(F.to_date("behavior_time"), "month").alias("month")).distinct())
    active = (months.withColumn("cohort", F.min("month").over(Window.partitionBy("uid")))
                    .groupBy("cohort", "month").agg(F.count(F.lit(1)).cast("bigint").alias("active_users")))
    # In its own first month, all of a cohort is active.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "month", size.alias("cohort_size"), "active_users")


def article_daily_trend(behavior: DataFrame) -> DataFrame:
    """Views, comments and distinct users per article and calendar day."""
    rows = (behavior.where(nonempty("aid") & F.col("behavior_time").isNotNull())
                    .select("aid", F.to_date("behavior_time").alias("day"), "uid", "behavior"))
    per_user = (spread_by(rows, "aid", "day", "uid").groupBy("aid", "day", "uid")
                        .agg(F.count_if(F.col("behavior") == 1).alias("views"),
                             F.count_if(F.col("behavior") == 2).alias("comments")))
    return per_user.groupBy("aid", "day").agg(
        F.sum("views").cast("bigint").alias("view_count"), F.sum("comments").cast("bigint").alias("comment_count"),
        F.count_if(nonempty("uid")).cast("bigint").alias("n_users"))


# ---- reference SQL (DuckDB) ----------------------------------------------

USER_SESSIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT uid, behavior_time AS t FROM user_behavior
  WHERE uid <> '' AND behavior_time IS NOT NULL),
b AS (
  SELECT *, coalesce(t >= lag(t) OVER (PARTITION BY uid ORDER BY t) + INTERVAL {SESSION_GAP_MINUTES} MINUTE, true) AS begins
  FROM t),
n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY uid ORDER BY t) AS session FROM b),
s AS (
  SELECT uid, CAST(min(t) AS DATE) AS day, epoch_us(max(t)) - epoch_us(min(t)) AS length
  FROM n GROUP BY uid, session)
SELECT uid, day, count(*) AS n_sessions, CAST(sum(length) AS DOUBLE) / 1e6 AS total_seconds,
       max(length) / 1e6 AS longest_seconds
FROM s GROUP BY uid, day
"""

USER_COHORTS_SQL = """
WITH m AS (
  SELECT DISTINCT uid, CAST(date_trunc('month', behavior_time) AS DATE) AS month FROM user_behavior
  WHERE uid <> '' AND behavior_time IS NOT NULL),
c AS (SELECT uid, min(month) AS cohort FROM m GROUP BY uid),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, month, any_value(cohort_size) AS cohort_size, count(*) AS active_users
FROM m JOIN c USING (uid) JOIN s USING (cohort) GROUP BY cohort, month
"""

ARTICLE_DAILY_TREND_SQL = """
SELECT aid, CAST(behavior_time AS DATE) AS day, count(*) FILTER (behavior = 1) AS view_count,
       count(*) FILTER (behavior = 2) AS comment_count, count(DISTINCT uid) FILTER (uid <> '') AS n_users
FROM user_behavior WHERE aid <> '' AND behavior_time IS NOT NULL
GROUP BY aid, CAST(behavior_time AS DATE)
"""


# ---- runners over a table directory -------------------------------------

def user_sessions_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(Tables(spark, tables_dir).user_behavior)


def user_cohorts_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_cohorts(Tables(spark, tables_dir).user_behavior)


def article_daily_trend_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_daily_trend(Tables(spark, tables_dir).user_behavior)
