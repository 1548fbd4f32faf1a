"""Engagement and activity reports over the behavior log.

Every report aggregates behavior before it joins anything: a hot account or a
hot article is first reduced by map-side partial aggregation, so joins only
ever see one row per key (or per key pair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables
from tidemark.functions import nonempty
from tidemark.operators.ranking import top_k
from tidemark.plans.profile import user_profile
from tidemark.plans.snapshots import article_snapshot, interest_tags, skill_tags



def _b():
    return F.col("behavior")


def _code_counts() -> list:
    return [F.count_if(_b() == 0).cast("bigint").alias("publish_count"),
            F.count_if(_b() == 1).cast("bigint").alias("view_count"),
            F.count_if(_b() == 2).cast("bigint").alias("comment_count")]


def _distinct_users() -> F.Column:
    return F.count_distinct(F.when(nonempty("uid"), F.col("uid"))).cast("bigint")


def daily_activity(behavior: DataFrame) -> DataFrame:
    """Events and distinct users per calendar day and stored code."""
    return (behavior.where(F.col("behavior_time").isNotNull())
                    .groupBy(F.to_date("behavior_time").alias("day"), "behavior")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("n_events"),
                         _distinct_users().alias("n_users")))


def monthly_active_users(behavior: DataFrame) -> DataFrame:
    """Active users per month, and users whose first activity falls in it."""
    months = (behavior.where(F.col("behavior_time").isNotNull() & nonempty("uid"))
                      .select(F.trunc(F.to_date("behavior_time"), "month").alias("month"), "uid")
                      .distinct())
    active = months.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))
    new = (months.groupBy("uid").agg(F.min("month").alias("month"))
                 .groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("new_users")))
    return (active.join(new, "month", "left")
                  .select("month", "active_users",
                          F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")))


def article_engagement(behavior: DataFrame, articles: DataFrame) -> DataFrame:
    """Per article seen in behavior: code counts, reach, first and last time,
    and the type of its newest article record."""
    agg = (behavior.where(nonempty("aid"))
                   .groupBy("aid")
                   .agg(*_code_counts(), _distinct_users().alias("n_users"),
                        F.min("behavior_time").alias("first_time"),
                        F.max("behavior_time").alias("last_time")))
    types = article_snapshot(articles).select("aid", "article_type")
    return agg.join(types, "aid", "left")


def article_counter_reconcile(articles: DataFrame, behavior: DataFrame) -> DataFrame:
    """Reported view and comment counters against logged views and comments."""
    counted = (behavior.where(F.col("aid").isNotNull())
                       .groupBy("aid")
                       .agg(F.count_if(_b() == 1).cast("bigint").alias("counted_views"),
                            F.count_if(_b() == 2).cast("bigint").alias("counted_comments")))
    snap = article_snapshot(articles).select(
        "aid", F.col("view_count").alias("reported_views"),
        F.col("comment_count").alias("reported_comments"))
    cv = F.coalesce("counted_views", F.lit(0)).cast("bigint")
    cc = F.coalesce("counted_comments", F.lit(0)).cast("bigint")
    return (snap.join(counted, "aid", "left")
                .select("aid", "reported_views", cv.alias("counted_views"),
                        (F.col("reported_views") - cv).alias("view_gap"),
                        "reported_comments", cc.alias("counted_comments"),
                        (F.col("reported_comments") - cc).alias("comment_gap")))


def type_engagement(articles: DataFrame, behavior: DataFrame) -> DataFrame:
    """Code counts and distinct users per article type, over behavior on
    known articles. Behavior is first reduced to one row per (article, user),
    so the join sees a hot article at most once per user."""
    per_pair = (behavior.where(F.col("aid").isNotNull())
                        .groupBy("aid", "uid")
                        .agg(*_code_counts()))
    types = article_snapshot(articles).select("aid", "article_type")
    return (per_pair.join(types, "aid", "inner")
                    .groupBy("article_type")
                    .agg(F.sum("publish_count").cast("bigint").alias("publish_count"),
                         F.sum("view_count").cast("bigint").alias("view_count"),
                         F.sum("comment_count").cast("bigint").alias("comment_count"),
                         _distinct_users().alias("n_users")))


def degree_activity(basic: DataFrame, edu: DataFrame, interest: DataFrame,
                    behavior: DataFrame) -> DataFrame:
    """Active users and their activity totals per profile degree."""
    return (user_profile(basic, edu, interest, behavior)
            .groupBy("degree")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_users"),
                 F.sum("publish_count").cast("bigint").alias("publish_total"),
                 F.sum("view_count").cast("bigint").alias("view_total"),
                 F.sum("comment_count").cast("bigint").alias("comment_total")))


def interest_popularity(interest: DataFrame) -> DataFrame:
    """Distinct users per normalized interest tag, over all interest rows."""
    return (interest_tags(interest).groupBy("interest")
            .agg(F.count_distinct("uid").cast("bigint").alias("n_users")))


def skill_popularity(skills: DataFrame) -> DataFrame:
    """Distinct users per normalized skill, splitting ``;``-joined lists."""
    return (skill_tags(skills).groupBy("skill")
            .agg(F.count_distinct("uid").cast("bigint").alias("n_users")))


def top_articles(behavior: DataFrame, k: int = 100) -> DataFrame:
    """The k most viewed articles, ties by article id."""
    views = (behavior.where((_b() == 1) & nonempty("aid"))
                     .groupBy("aid")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("views"),
                          _distinct_users().alias("n_users")))
    ranked = top_k(views, [F.desc("views"), F.asc("aid")], k, "view_rank")
    return ranked.select("view_rank", "aid", "views", "n_users")


def top_users(behavior: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the most publishes, views and comments, ties by uid."""
    events = (behavior.where(_b().isin(0, 1, 2) & nonempty("uid"))
                      .groupBy("uid")
                      .agg(F.count(F.lit(1)).cast("bigint").alias("n_events"),
                           F.count_distinct(F.when(nonempty("aid"), F.col("aid")))
                            .cast("bigint").alias("n_articles")))
    ranked = top_k(events, [F.desc("n_events"), F.asc("uid")], k, "activity_rank")
    return ranked.select("activity_rank", "uid", "n_events", "n_articles")


# Base-2 logarithm of the distinct-count sketches' registers: small counts are
# exact, large ones have a standard error of 0.8%. A sketch grows with its count.
SKETCH_LOG_SIZE = 14


def article_reach_approx(behavior: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct users per article (HyperLogLog sketches merged
    across map tasks; no per-user data crosses the shuffle)."""
    return (behavior.where(nonempty("aid"))
                    .groupBy("aid")
                    .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(nonempty("uid"), F.col("uid")), log_size))
                          .cast("double").alias("approx_users")))


def daily_active_users_approx(behavior: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct active users per calendar day."""
    return (behavior.where(F.col("behavior_time").isNotNull())
                    .groupBy(F.to_date("behavior_time").alias("day"))
                    .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(nonempty("uid"), F.col("uid")), log_size))
                          .cast("double").alias("approx_users")))


def activity_quantiles(behavior: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-user counts of
    each code; the sketch's rank error is at most n_users / accuracy."""
    spark = behavior.sparkSession
    per_user = (behavior.where(_b().isin(0, 1, 2) & nonempty("uid"))
                        .groupBy("behavior", "uid")
                        .agg(F.count(F.lit(1)).alias("n")))
    q = (per_user.groupBy("behavior")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_users"),
                      F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q")))
    codes = spark.createDataFrame([(0,), (1,), (2,)], "behavior int")
    return (codes.join(q, "behavior", "left")
                 .select("behavior", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
                         F.col("q")[0].cast("bigint").alias("q50"),
                         F.col("q")[1].cast("bigint").alias("q90"),
                         F.col("q")[2].cast("bigint").alias("q99")))


# ---- reference SQL (DuckDB) ----------------------------------------------

_USERS = "CAST(count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS BIGINT)"
_COUNTS = """CAST(count(*) FILTER (WHERE behavior = 0) AS BIGINT) AS publish_count,
       CAST(count(*) FILTER (WHERE behavior = 1) AS BIGINT) AS view_count,
       CAST(count(*) FILTER (WHERE behavior = 2) AS BIGINT) AS comment_count"""
_SNAPSHOT = """(SELECT * FROM article_info WHERE aid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY aid ORDER BY seq DESC) = 1)"""

DAILY_ACTIVITY_SQL = f"""
SELECT CAST(behavior_time AS DATE) AS day, behavior, CAST(count(*) AS BIGINT) AS n_events,
       {_USERS} AS n_users
FROM user_behavior WHERE behavior_time IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_ACTIVE_USERS_SQL = """
WITH r AS (SELECT uid, CAST(date_trunc('month', behavior_time) AS DATE) AS month
           FROM user_behavior
           WHERE behavior_time IS NOT NULL AND uid IS NOT NULL AND uid <> ''),
f AS (SELECT uid, min(month) AS month FROM r GROUP BY uid)
SELECT month, CAST(count(DISTINCT uid) AS BIGINT) AS active_users,
       CAST((SELECT count(*) FROM f WHERE f.month = r.month) AS BIGINT) AS new_users
FROM r GROUP BY month
"""

ARTICLE_ENGAGEMENT_SQL = f"""
SELECT b.aid, {_COUNTS}, {_USERS} AS n_users, min(behavior_time) AS first_time,
       max(behavior_time) AS last_time, any_value(s.article_type) AS article_type
FROM user_behavior b LEFT JOIN {_SNAPSHOT} s ON s.aid = b.aid
WHERE b.aid IS NOT NULL AND b.aid <> '' GROUP BY b.aid
"""

ARTICLE_COUNTER_RECONCILE_SQL = f"""
WITH c AS (SELECT aid, count(*) FILTER (WHERE behavior = 1) AS v,
                  count(*) FILTER (WHERE behavior = 2) AS m
           FROM user_behavior GROUP BY aid)
SELECT s.aid, s.view_count AS reported_views, CAST(coalesce(c.v, 0) AS BIGINT) AS counted_views,
       CAST(s.view_count - coalesce(c.v, 0) AS BIGINT) AS view_gap,
       s.comment_count AS reported_comments, CAST(coalesce(c.m, 0) AS BIGINT) AS counted_comments,
       CAST(s.comment_count - coalesce(c.m, 0) AS BIGINT) AS comment_gap
FROM {_SNAPSHOT} s LEFT JOIN c ON c.aid = s.aid
"""

TYPE_ENGAGEMENT_SQL = f"""
SELECT s.article_type, {_COUNTS}, {_USERS} AS n_users
FROM user_behavior b JOIN {_SNAPSHOT} s ON s.aid = b.aid
GROUP BY s.article_type
"""

TOP_ARTICLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, aid) AS INTEGER) AS view_rank, aid, views, n_users
FROM (SELECT aid, CAST(count(*) AS BIGINT) AS views, {_USERS} AS n_users
      FROM user_behavior WHERE behavior = 1 AND aid IS NOT NULL AND aid <> '' GROUP BY aid)
ORDER BY views DESC, aid LIMIT 100
"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, uid) AS INTEGER) AS activity_rank,
       uid, n_events, n_articles
FROM (SELECT uid, CAST(count(*) AS BIGINT) AS n_events,
             CAST(count(DISTINCT CASE WHEN aid <> '' THEN aid END) AS BIGINT) AS n_articles
      FROM user_behavior WHERE behavior IN (0, 1, 2) AND uid IS NOT NULL AND uid <> ''
      GROUP BY uid)
ORDER BY n_events DESC, uid LIMIT 100
"""


def _popularity_sql() -> tuple[str, str]:
    from tidemark.plans.sql_common import sql_normalize
    interest = f"""
SELECT interest, CAST(count(DISTINCT uid) AS BIGINT) AS n_users
FROM (SELECT uid, {sql_normalize('interest_name')} AS interest FROM user_interest
      WHERE uid IS NOT NULL AND uid <> '')
WHERE interest IS NOT NULL AND interest <> '' GROUP BY interest
"""
    skill = f"""
SELECT skill, CAST(count(DISTINCT uid) AS BIGINT) AS n_users
FROM (SELECT uid, {sql_normalize('piece')} AS skill
      FROM (SELECT uid, unnest(string_split(skill_name, ';')) AS piece FROM user_skill
            WHERE uid IS NOT NULL AND uid <> '' AND skill_name IS NOT NULL))
WHERE skill <> '' GROUP BY skill
"""
    return interest, skill


INTEREST_POPULARITY_SQL, SKILL_POPULARITY_SQL = _popularity_sql()


# ---- runners over a table directory -------------------------------------

def daily_activity_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_activity(Tables(spark, tables_dir).user_behavior)


def monthly_active_users_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active_users(Tables(spark, tables_dir).user_behavior)


def article_engagement_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return article_engagement(t.user_behavior, t.article_info)


def article_counter_reconcile_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return article_counter_reconcile(t.article_info, t.user_behavior)


def type_engagement_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return type_engagement(t.article_info, t.user_behavior)


def degree_activity_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return degree_activity(t.user_basic, t.user_edu, t.user_interest, t.user_behavior)


def interest_popularity_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest_popularity(Tables(spark, tables_dir).user_interest)


def skill_popularity_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skill_popularity(Tables(spark, tables_dir).user_skill)


def top_articles_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_articles(Tables(spark, tables_dir).user_behavior)


def top_users_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users(Tables(spark, tables_dir).user_behavior)


def article_reach_approx_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_reach_approx(Tables(spark, tables_dir).user_behavior)


def daily_active_users_approx_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users_approx(Tables(spark, tables_dir).user_behavior)


def activity_quantiles_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_quantiles(Tables(spark, tables_dir).user_behavior)


def _degree_activity_sql() -> str:
    from tidemark.plans.profile import USER_PROFILE_SQL
    return f"""
SELECT degree, CAST(count(*) AS BIGINT) AS n_users,
       CAST(sum(publish_count) AS BIGINT) AS publish_total,
       CAST(sum(view_count) AS BIGINT) AS view_total,
       CAST(sum(comment_count) AS BIGINT) AS comment_total
FROM ({USER_PROFILE_SQL}) GROUP BY degree
"""


DEGREE_ACTIVITY_SQL = _degree_activity_sql()
