"""Data-quality views of the behavior log: repeated events, actors and
articles without records, id texts that disagree, and a per-check report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables
from tidemark.functions import nonempty, user_key
from tidemark.operators.spread import spread_by
from tidemark.plans.sql_common import sql_user_key

EVENT = ["uid", "behavior", "aid", "behavior_time"]
DEFAULT_AS_OF = "2016-06-01 00:00:00"


def _events(behavior: DataFrame) -> DataFrame:
    # Grouping treats NULL as equal to NULL, as the event definition asks.
    return (spread_by(behavior.select("seq", *EVENT), *EVENT).groupBy(*EVENT)
                    .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                         F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def behavior_dedup(behavior: DataFrame) -> DataFrame:
    """One row per distinct event: its lowest-seq copy."""
    return _events(behavior).select(F.col("first_seq").alias("seq"), *EVENT)


def duplicate_events(behavior: DataFrame) -> DataFrame:
    """Events stored more than once, with their count and first and last seq."""
    return (_events(behavior).where(F.col("n_rows") >= 2)
            .select("first_seq", *EVENT, "n_rows", "last_seq"))


def orphan_behavior(basic: DataFrame, behavior: DataFrame) -> DataFrame:
    """Behavior actors with no account record at all, summarized."""
    per_uid = (behavior.where(nonempty("uid")).groupBy("uid")
                       .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                            F.min("behavior_time").alias("first_time"),
                            F.max("behavior_time").alias("last_time")))
    known = basic.where(F.col("uid").isNotNull()).select("uid").distinct()
    return per_uid.join(known, "uid", "left_anti")


def unknown_articles(articles: DataFrame, behavior: DataFrame) -> DataFrame:
    """Behavior article ids with no article record, summarized."""
    per_aid = (behavior.where(nonempty("aid")).groupBy("aid")
                       .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                            F.count_distinct(F.when(nonempty("uid"), F.col("uid")))
                             .cast("bigint").alias("n_users"),
                            F.max("behavior_time").alias("last_time")))
    known = articles.where(F.col("aid").isNotNull()).select("aid").distinct()
    return per_aid.join(known, "aid", "left_anti")


CHECKS = ("null_uid", "empty_uid", "bad_user_key", "null_code", "unknown_code",
          "missing_aid", "null_time", "after_as_of", "unknown_user", "unknown_article",
          "repeated_event")


def behavior_quality_report(behavior: DataFrame, basic: DataFrame, articles: DataFrame,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows failing each of eleven checks (a row may fail several).

    Row-level checks share one aggregate. The lookups against the account and
    article tables are made per distinct id after a partial count, and the
    repeat check counts rows beyond the first per event.
    """
    uid, aid, b, t = F.col("uid"), F.col("aid"), F.col("behavior"), F.col("behavior_time")
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    row_checks = behavior.agg(
        F.count_if(uid.isNull()).alias("null_uid"),
        F.count_if(uid == "").alias("empty_uid"),
        F.count_if(nonempty(uid) & user_key(uid).isNull()).alias("bad_user_key"),
        F.count_if(b.isNull()).alias("null_code"),
        F.count_if(b.isNotNull() & ~b.isin(0, 1, 2)).alias("unknown_code"),
        F.count_if(~nonempty(aid)).alias("missing_aid"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if(t > cutoff).alias("after_as_of"))
    row_names = CHECKS[:8]
    stacked = F.stack(F.lit(len(row_names)),
                      *[x for c in row_names for x in (F.lit(c), F.col(c))])
    parts = [row_checks.select(stacked.alias("check_name", "n_rows"))]
    known_users = basic.where(uid.isNotNull()).select("uid").distinct()
    parts.append(behavior.where(nonempty(uid)).groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
                         .join(known_users, "uid", "left_anti")
                         .agg(F.lit("unknown_user").alias("check_name"), F.sum("n").alias("n_rows")))
    known_articles = articles.where(aid.isNotNull()).select("aid").distinct()
    parts.append(behavior.where(nonempty(aid)).groupBy("aid").agg(F.count(F.lit(1)).alias("n"))
                         .join(known_articles, "aid", "left_anti")
                         .agg(F.lit("unknown_article").alias("check_name"),
                              F.sum("n").alias("n_rows")))
    parts.append(_events(behavior).agg(F.lit("repeated_event").alias("check_name"),
                                       F.sum(F.col("n_rows") - 1).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def key_conflicts(basic: DataFrame, edu: DataFrame, interest: DataFrame) -> DataFrame:
    """User numbers written with more than one id text across the account,
    education and interest tables."""
    ids = (basic.select("uid").unionByName(edu.select("uid")).unionByName(interest.select("uid"))
                .where(nonempty("uid"))
                .select(user_key("uid").alias("user_key"), "uid")
                .where(F.col("user_key").isNotNull())
                .distinct())
    return (ids.groupBy("user_key")
               .agg(F.count(F.lit(1)).cast("bigint").alias("n_uids"),
                    F.array_sort(F.collect_list("uid")).alias("uids"))
               .where(F.col("n_uids") >= 2))


# ---- reference SQL (DuckDB) ----------------------------------------------

_EVENTS_SQL = """
SELECT uid, behavior, aid, behavior_time, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(count(*) AS BIGINT) AS n_rows
FROM user_behavior GROUP BY ALL
"""

BEHAVIOR_DEDUP_SQL = f"SELECT first_seq AS seq, uid, behavior, aid, behavior_time FROM ({_EVENTS_SQL})"

DUPLICATE_EVENTS_SQL = f"""
SELECT first_seq, uid, behavior, aid, behavior_time, n_rows, last_seq FROM ({_EVENTS_SQL})
WHERE n_rows >= 2
"""

ORPHAN_BEHAVIOR_SQL = """
SELECT uid, CAST(count(*) AS BIGINT) AS n_rows, min(behavior_time) AS first_time,
       max(behavior_time) AS last_time
FROM user_behavior
WHERE uid IS NOT NULL AND uid <> ''
  AND uid NOT IN (SELECT uid FROM user_basic WHERE uid IS NOT NULL)
GROUP BY uid
"""

UNKNOWN_ARTICLES_SQL = """
SELECT aid, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS BIGINT) AS n_users,
       max(behavior_time) AS last_time
FROM user_behavior
WHERE aid IS NOT NULL AND aid <> ''
  AND aid NOT IN (SELECT aid FROM article_info WHERE aid IS NOT NULL)
GROUP BY aid
"""

BEHAVIOR_QUALITY_REPORT_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT * FROM (VALUES
 ('null_uid', (SELECT count(*) FROM user_behavior WHERE uid IS NULL)),
 ('empty_uid', (SELECT count(*) FROM user_behavior WHERE uid = '')),
 ('bad_user_key', (SELECT count(*) FROM user_behavior
                   WHERE uid <> '' AND {sql_user_key('uid')} IS NULL)),
 ('null_code', (SELECT count(*) FROM user_behavior WHERE behavior IS NULL)),
 ('unknown_code', (SELECT count(*) FROM user_behavior WHERE behavior NOT IN (0, 1, 2))),
 ('missing_aid', (SELECT count(*) FROM user_behavior WHERE aid IS NULL OR aid = '')),
 ('null_time', (SELECT count(*) FROM user_behavior WHERE behavior_time IS NULL)),
 ('after_as_of', (SELECT count(*) FROM user_behavior
                  WHERE behavior_time > TIMESTAMP '{DEFAULT_AS_OF}')),
 ('unknown_user', (SELECT count(*) FROM user_behavior WHERE uid <> ''
                   AND uid NOT IN (SELECT uid FROM user_basic WHERE uid IS NOT NULL))),
 ('unknown_article', (SELECT count(*) FROM user_behavior WHERE aid <> ''
                      AND aid NOT IN (SELECT aid FROM article_info WHERE aid IS NOT NULL))),
 ('repeated_event', (SELECT coalesce(sum(n_rows - 1), 0) FROM e))
) t(check_name, n_rows)
"""

KEY_CONFLICTS_SQL = f"""
WITH ids AS (
  SELECT DISTINCT {sql_user_key('uid')} AS user_key, uid FROM (
    SELECT uid FROM user_basic UNION ALL SELECT uid FROM user_edu
    UNION ALL SELECT uid FROM user_interest)
  WHERE uid IS NOT NULL AND uid <> '')
SELECT user_key, CAST(count(*) AS BIGINT) AS n_uids, list_sort(list(uid)) AS uids
FROM ids WHERE user_key IS NOT NULL GROUP BY user_key HAVING count(*) >= 2
"""


# ---- runners over a table directory -------------------------------------

def behavior_dedup_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_dedup(Tables(spark, tables_dir).user_behavior)


def duplicate_events_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_events(Tables(spark, tables_dir).user_behavior)


def orphan_behavior_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_behavior(t.user_basic, t.user_behavior)


def unknown_articles_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unknown_articles(t.article_info, t.user_behavior)


def behavior_quality_report_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return behavior_quality_report(t.user_behavior, t.user_basic, t.article_info)


def key_conflicts_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return key_conflicts(t.user_basic, t.user_edu, t.user_interest)
