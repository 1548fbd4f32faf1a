"""Newest-record snapshots of accounts and articles, and a wide per-user
dimension that combines account, education, interests and skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables
from tidemark.functions import nonempty, normalize_tag, split_keep_empty, user_key
from tidemark.operators.latest import latest_by_key
from tidemark.plans.profile import MAX_DEGREE, clean_degree
from tidemark.plans.sql_common import sql_normalize, sql_user_key as _sql_key


def user_snapshot(basic: DataFrame) -> DataFrame:
    """The newest account record of every distinct uid text (empty and
    malformed ids included)."""
    return latest_by_key(basic.where(F.col("uid").isNotNull()), ["uid"], "seq")


def article_snapshot(articles: DataFrame) -> DataFrame:
    """The newest record of every distinct article id, with its counters as
    that record reports them (NULL counters included)."""
    return latest_by_key(articles.where(F.col("aid").isNotNull()), ["aid"], "seq")


def interest_tags(interest: DataFrame) -> DataFrame:
    """(uid, normalized interest) for every interest row that has an id and a
    non-empty normalized name."""
    return (interest.where(nonempty("uid"))
                    .select("uid", normalize_tag("interest_name").alias("interest"))
                    .where(nonempty("interest")))


def skill_tags(skills: DataFrame) -> DataFrame:
    """(uid, normalized skill) for every piece of every ``;``-joined skill list."""
    return (skills.where(nonempty("uid") & F.col("skill_name").isNotNull())
                  .select("uid", F.explode(split_keep_empty("skill_name", ";")).alias("piece"))
                  .select("uid", normalize_tag("piece").alias("skill"))
                  .where(nonempty("skill")))


def _sorted_tags(tags: DataFrame, name: str, alias: str) -> DataFrame:
    keyed = (tags.select(user_key("uid").alias("user_key"), F.col(name).alias("tag"))
                 .where(F.col("user_key").isNotNull()).distinct())
    return keyed.groupBy("user_key").agg(F.array_sort(F.collect_list("tag")).alias(alias))


def user_dimension(basic: DataFrame, edu: DataFrame, interest: DataFrame,
                   skills: DataFrame, max_degree: int = MAX_DEGREE) -> DataFrame:
    """One wide row per user number present in the account table."""
    keyed = (basic.where(nonempty("uid"))
                  .withColumn("user_key", user_key("uid"))
                  .where(F.col("user_key").isNotNull()))
    accounts = latest_by_key(
        keyed, ["user_key"], "seq",
        ["uid", "gender", "status", "follow_num", "fans_num", "friend_num"])
    degree = latest_by_key(
        clean_degree(edu, max_degree).where(F.col("user_key").isNotNull()),
        ["user_key"], "seq", ["degree"]).select("user_key", "degree")
    empty = F.array().cast("array<string>")
    return (accounts.drop("seq")
            .join(degree, "user_key", "left")
            .join(_sorted_tags(interest_tags(interest), "interest", "interests"), "user_key", "left")
            .join(_sorted_tags(skill_tags(skills), "skill", "skills"), "user_key", "left")
            .select("user_key", "uid", "gender", "status", "follow_num", "fans_num",
                    "friend_num", "degree",
                    F.coalesce("interests", empty).alias("interests"),
                    F.coalesce("skills", empty).alias("skills")))


# ---- reference SQL (DuckDB) ----------------------------------------------

USER_SNAPSHOT_SQL = """
SELECT seq, uid, gender, status, follow_num, fans_num, friend_num FROM user_basic
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1
"""

ARTICLE_SNAPSHOT_SQL = """
SELECT seq, aid, digg_count, bury_count, view_count, comment_count, article_type,
       is_top, status FROM article_info
WHERE aid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY aid ORDER BY seq DESC) = 1
"""

USER_DIMENSION_SQL = f"""
WITH b AS (
  SELECT {_sql_key('uid')} AS user_key, * FROM user_basic WHERE uid IS NOT NULL AND uid <> ''),
acc AS (SELECT * FROM b WHERE user_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) = 1),
d AS (SELECT {_sql_key('uid')} AS user_key, seq,
             CASE WHEN degree > 15 THEN -1 ELSE degree END AS degree
      FROM user_edu WHERE uid IS NOT NULL AND uid <> '' AND degree IS NOT NULL),
dl AS (SELECT user_key, arg_max(degree, seq) AS degree FROM d
       WHERE user_key IS NOT NULL GROUP BY user_key),
it AS (SELECT DISTINCT {_sql_key('uid')} AS user_key, {sql_normalize('interest_name')} AS tag
       FROM user_interest WHERE uid IS NOT NULL AND uid <> ''),
il AS (SELECT user_key, list_sort(list(tag)) AS interests FROM it
       WHERE user_key IS NOT NULL AND tag IS NOT NULL AND tag <> '' GROUP BY user_key),
sp AS (SELECT uid, unnest(string_split(skill_name, ';')) AS piece FROM user_skill
       WHERE uid IS NOT NULL AND uid <> '' AND skill_name IS NOT NULL),
st AS (SELECT DISTINCT {_sql_key('uid')} AS user_key, {sql_normalize('piece')} AS tag FROM sp),
sl AS (SELECT user_key, list_sort(list(tag)) AS skills FROM st
       WHERE user_key IS NOT NULL AND tag <> '' GROUP BY user_key)
SELECT acc.user_key, acc.uid, acc.gender, acc.status, acc.follow_num, acc.fans_num,
       acc.friend_num, CAST(dl.degree AS INTEGER) AS degree,
       coalesce(il.interests, []) AS interests, coalesce(sl.skills, []) AS skills
FROM acc LEFT JOIN dl USING (user_key) LEFT JOIN il USING (user_key)
LEFT JOIN sl USING (user_key)
"""


def user_snapshot_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_snapshot(Tables(spark, tables_dir).user_basic)


def article_snapshot_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_snapshot(Tables(spark, tables_dir).article_info)


def user_dimension_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_dimension(t.user_basic, t.user_edu, t.user_interest, t.user_skill)
