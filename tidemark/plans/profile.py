"""User profile: one row per active user with degree, interest, activity
counts and last activity time, plus the stages it is built from.

Plan shape: four scans, one aggregate per table (partial aggregation on the
map side, so a hot account does not skew the shuffle), then joins between
aggregates that hold one row per key. Nothing is collected to the driver.

Two join keys meet here on purpose: activity belongs to the exact uid text,
while education and interests belong to the user number (the user key), so
``X000000042`` education counts for ``U000000042``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, work_dir
from tidemark.functions import nonempty, user_key
from tidemark.operators.latest import latest_struct
from tidemark.plans.sql_common import sql_user_key as _sql_key

MAX_DEGREE = 15


def user_keys(basic: DataFrame, ordered: bool = False) -> DataFrame:
    """Every account record with an id, with its numeric user key; sorted by
    key only when ``ordered`` (a range shuffle, so only on request)."""
    out = (basic.where(nonempty("uid"))
                .select("seq", "uid", user_key("uid").alias("user_key")))
    return out.orderBy("user_key", "seq") if ordered else out


def clean_degree(edu: DataFrame, max_degree: int = MAX_DEGREE, ordered: bool = False) -> DataFrame:
    """Education records with a degree, keyed by user number; codes above
    ``max_degree`` become -1, all others (0 and negatives included) pass."""
    out = (edu.where(nonempty("uid") & F.col("degree").isNotNull())
              .select("seq", "uid", user_key("uid").alias("user_key"),
                      F.when(F.col("degree") > max_degree, F.lit(-1))
                       .otherwise(F.col("degree")).cast("int").alias("degree")))
    return out.orderBy("user_key", "seq") if ordered else out


def clean_interest(interest: DataFrame, ordered: bool = False) -> DataFrame:
    """Interest records with a name, keyed by user number; an empty name
    becomes the text ``null`` and every other name is kept as it is."""
    name = F.col("interest_name")
    out = (interest.where(nonempty("uid") & name.isNotNull())
                   .select("seq", "uid", user_key("uid").alias("user_key"),
                           F.when(name == "", F.lit("null")).otherwise(name)
                            .alias("interest_name")))
    return out.orderBy("user_key", "seq") if ordered else out


def behavior_flags(behavior: DataFrame) -> DataFrame:
    """Publish, view and comment flags per behavior record; unknown and NULL
    codes give three zeros and keep the row (its time still counts)."""
    b = F.col("behavior")

    def flag(code: int):
        return F.when(b == code, F.lit(1)).otherwise(F.lit(0)).cast("int")

    return (behavior.where(nonempty("uid"))
                    .select("seq", "uid", flag(0).alias("publish"), flag(1).alias("view"),
                            flag(2).alias("comment"), "behavior_time"))


def user_activity(behavior: DataFrame) -> DataFrame:
    """Per exact uid: publish, view and comment counts and the latest time
    over all of its rows, whatever the code."""
    b = F.col("behavior")
    return (behavior.where(nonempty("uid"))
                    .groupBy("uid")
                    .agg(F.count_if(b == 0).cast("bigint").alias("publish_count"),
                         F.count_if(b == 1).cast("bigint").alias("view_count"),
                         F.count_if(b == 2).cast("bigint").alias("comment_count"),
                         F.max("behavior_time").alias("last_time")))


def latest_per_user(basic: DataFrame, edu: DataFrame, interest: DataFrame,
                    max_degree: int = MAX_DEGREE) -> DataFrame:
    """Per user key: the uid, cleaned degree and cleaned interest of the
    newest record of each table (NULL where a table has none for the key).

    The three tables are unioned and reduced in a single aggregate, so this
    costs one shuffle rather than three aggregates and two outer joins.
    """
    k = user_keys(basic).select("user_key", "seq", F.lit(0).alias("_src"),
                                F.col("uid").alias("_uid"), F.lit(None).cast("int").alias("_degree"),
                                F.lit(None).cast("string").alias("_interest"))
    d = clean_degree(edu, max_degree).select(
        "user_key", "seq", F.lit(1).alias("_src"), F.lit(None).cast("string").alias("_uid"),
        F.col("degree").alias("_degree"), F.lit(None).cast("string").alias("_interest"))
    i = clean_interest(interest).select(
        "user_key", "seq", F.lit(2).alias("_src"), F.lit(None).cast("string").alias("_uid"),
        F.lit(None).cast("int").alias("_degree"), F.col("interest_name").alias("_interest"))
    src = F.col("_src")
    return (k.unionByName(d).unionByName(i)
             .where(F.col("user_key").isNotNull())
             .groupBy("user_key")
             .agg(latest_struct("seq", ["_uid"], src == 0).alias("b"),
                  latest_struct("seq", ["_degree"], src == 1).alias("e"),
                  latest_struct("seq", ["_interest"], src == 2).alias("i"))
             .select("user_key", F.col("b._uid").alias("uid"),
                     F.col("e._degree").alias("degree"),
                     F.col("i._interest").alias("interest_name")))


def chosen_uids(basic: DataFrame) -> DataFrame:
    """Per user key, the uid of its newest account record."""
    return (user_keys(basic).where(F.col("user_key").isNotNull())
                            .groupBy("user_key")
                            .agg(latest_struct("seq", ["uid"]).alias("b"))
                            .select(F.col("b.uid").alias("uid"), "user_key"))


def _behavior_uids(behavior: DataFrame) -> DataFrame:
    # Distinct first (partial aggregation), so the hot account is one row
    # per map task before any join sees it.
    return behavior.where(nonempty("uid")).select("uid").distinct()


def active_users(basic: DataFrame, behavior: DataFrame) -> DataFrame:
    """Chosen account ids with at least one behavior row under exactly that id."""
    return chosen_uids(basic).join(_behavior_uids(behavior), "uid", "left_semi")


def inactive_users(basic: DataFrame, behavior: DataFrame) -> DataFrame:
    """Chosen account ids with no behavior row under exactly that id."""
    return chosen_uids(basic).join(_behavior_uids(behavior), "uid", "left_anti")


def user_profile(basic: DataFrame, edu: DataFrame, interest: DataFrame,
                 behavior: DataFrame, max_degree: int = MAX_DEGREE) -> DataFrame:
    """One profile per active user: chosen uid, latest degree (-1 without
    education), latest interest (NULL without one), activity counts and the
    last activity time."""
    latest = latest_per_user(basic, edu, interest, max_degree).where(F.col("uid").isNotNull())
    return (latest.join(user_activity(behavior), "uid", "inner")
                  .select("uid",
                          F.coalesce(F.col("degree"), F.lit(-1)).cast("int").alias("degree"),
                          "interest_name", "publish_count", "view_count", "comment_count",
                          "last_time"))


def null_audit(basic: DataFrame, edu: DataFrame, interest: DataFrame) -> DataFrame:
    """Account, education and interest records whose user key or value is
    missing; these are the rows the profile drops."""
    def audit(df: DataFrame, source: str, value) -> DataFrame:
        k = user_key("uid")
        return (df.where(k.isNull() | value.isNull())
                  .select(F.lit(source).alias("source"), "seq", "uid",
                          value.cast("string").alias("value_text")))
    return (audit(basic, "user_basic", F.col("uid"))
            .unionByName(audit(edu, "user_edu", F.col("degree")))
            .unionByName(audit(interest, "user_interest", F.col("interest_name"))))


def stage_counts(basic: DataFrame, edu: DataFrame, interest: DataFrame,
                 behavior: DataFrame, include_profile: bool = True) -> DataFrame:
    """Row counts of the profile's stages, as one small DataFrame."""
    stages = [
        ("user_keys", user_keys(basic)),
        ("clean_degree", clean_degree(edu)),
        ("clean_interest", clean_interest(interest)),
        ("behavior_flags", behavior_flags(behavior)),
        ("user_activity", user_activity(behavior)),
    ]
    if include_profile:
        stages.append(("user_profile", user_profile(basic, edu, interest, behavior)))
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
               .select(F.lit(name).alias("stage"), "n_rows") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_job(basic: DataFrame, edu: DataFrame, interest: DataFrame, behavior: DataFrame,
                out_dir: str, max_degree: int = MAX_DEGREE) -> DataFrame:
    """Write the profile table to ``out_dir/user_profile`` and the stage row
    counts to ``out_dir/stage_counts``; return the stage counts.

    The profile's row count is observed while it is written, so the report
    does not compute the profile a second time; the other stages are cheap
    counts over single tables.
    """
    from pyspark.sql import Observation
    spark = behavior.sparkSession
    obs = Observation("user_profile")
    profile = user_profile(basic, edu, interest, behavior, max_degree)
    (profile.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("errorifexists").parquet(f"{out_dir}/user_profile"))
    observed = spark.createDataFrame([("user_profile", int(obs.get["rows"]))],
                                     "stage string, n_rows bigint")
    counts_path = f"{out_dir}/stage_counts"
    (stage_counts(basic, edu, interest, behavior, include_profile=False).unionByName(observed)
     .write.mode("errorifexists").parquet(counts_path))
    return spark.read.parquet(counts_path)


# ---- reference SQL (DuckDB) stating what the queries return ------------

USER_KEYS_SQL = f"""
SELECT seq, uid, {_sql_key('uid')} AS user_key
FROM user_basic WHERE uid IS NOT NULL AND uid <> ''
"""

CLEAN_DEGREE_SQL = f"""
SELECT seq, uid, {_sql_key('uid')} AS user_key,
       CAST(CASE WHEN degree > 15 THEN -1 ELSE degree END AS INTEGER) AS degree
FROM user_edu WHERE uid IS NOT NULL AND uid <> '' AND degree IS NOT NULL
"""

CLEAN_INTEREST_SQL = f"""
SELECT seq, uid, {_sql_key('uid')} AS user_key,
       CASE WHEN interest_name = '' THEN 'null' ELSE interest_name END AS interest_name
FROM user_interest WHERE uid IS NOT NULL AND uid <> '' AND interest_name IS NOT NULL
"""

BEHAVIOR_FLAGS_SQL = """
SELECT seq, uid,
       CAST(CASE WHEN behavior = 0 THEN 1 ELSE 0 END AS INTEGER) AS publish,
       CAST(CASE WHEN behavior = 1 THEN 1 ELSE 0 END AS INTEGER) AS view,
       CAST(CASE WHEN behavior = 2 THEN 1 ELSE 0 END AS INTEGER) AS comment,
       behavior_time
FROM user_behavior WHERE uid IS NOT NULL AND uid <> ''
"""

USER_ACTIVITY_SQL = """
SELECT uid,
       CAST(count(*) FILTER (WHERE behavior = 0) AS BIGINT) AS publish_count,
       CAST(count(*) FILTER (WHERE behavior = 1) AS BIGINT) AS view_count,
       CAST(count(*) FILTER (WHERE behavior = 2) AS BIGINT) AS comment_count,
       max(behavior_time) AS last_time
FROM user_behavior WHERE uid IS NOT NULL AND uid <> '' GROUP BY uid
"""

_LATEST_CTES = f"""
k AS (SELECT * FROM ({USER_KEYS_SQL}) WHERE user_key IS NOT NULL),
d AS (SELECT * FROM ({CLEAN_DEGREE_SQL}) WHERE user_key IS NOT NULL),
i AS (SELECT * FROM ({CLEAN_INTEREST_SQL}) WHERE user_key IS NOT NULL),
kb AS (SELECT user_key, arg_max(uid, seq) AS uid FROM k GROUP BY user_key),
kd AS (SELECT user_key, arg_max(degree, seq) AS degree FROM d GROUP BY user_key),
ki AS (SELECT user_key, arg_max(interest_name, seq) AS interest_name FROM i GROUP BY user_key),
keys AS (SELECT user_key FROM kb UNION SELECT user_key FROM kd UNION SELECT user_key FROM ki)
"""

LATEST_PER_USER_SQL = f"""
WITH {_LATEST_CTES}
SELECT keys.user_key, kb.uid, kd.degree, ki.interest_name
FROM keys LEFT JOIN kb USING (user_key) LEFT JOIN kd USING (user_key)
LEFT JOIN ki USING (user_key)
"""

ACTIVE_USERS_SQL = f"""
WITH {_LATEST_CTES}
SELECT uid, user_key FROM kb
WHERE uid IN (SELECT uid FROM user_behavior WHERE uid IS NOT NULL)
"""

INACTIVE_USERS_SQL = f"""
WITH {_LATEST_CTES}
SELECT uid, user_key FROM kb
WHERE uid NOT IN (SELECT uid FROM user_behavior WHERE uid IS NOT NULL)
"""

USER_PROFILE_SQL = f"""
WITH {_LATEST_CTES}, a AS ({USER_ACTIVITY_SQL})
SELECT kb.uid, CAST(coalesce(kd.degree, -1) AS INTEGER) AS degree, ki.interest_name,
       a.publish_count, a.view_count, a.comment_count, a.last_time
FROM kb JOIN a ON a.uid = kb.uid
LEFT JOIN kd ON kd.user_key = kb.user_key
LEFT JOIN ki ON ki.user_key = kb.user_key
"""

NULL_AUDIT_SQL = f"""
SELECT 'user_basic' AS source, seq, uid, uid AS value_text FROM user_basic
WHERE {_sql_key('uid')} IS NULL OR uid IS NULL
UNION ALL
SELECT 'user_edu', seq, uid, CAST(degree AS VARCHAR) FROM user_edu
WHERE {_sql_key('uid')} IS NULL OR degree IS NULL
UNION ALL
SELECT 'user_interest', seq, uid, interest_name FROM user_interest
WHERE {_sql_key('uid')} IS NULL OR interest_name IS NULL
"""

STAGE_COUNTS_SQL = f"""
SELECT 'user_keys' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM ({USER_KEYS_SQL})
UNION ALL SELECT 'clean_degree', CAST(count(*) AS BIGINT) FROM ({CLEAN_DEGREE_SQL})
UNION ALL SELECT 'clean_interest', CAST(count(*) AS BIGINT) FROM ({CLEAN_INTEREST_SQL})
UNION ALL SELECT 'behavior_flags', CAST(count(*) AS BIGINT) FROM ({BEHAVIOR_FLAGS_SQL})
UNION ALL SELECT 'user_activity', CAST(count(*) AS BIGINT) FROM ({USER_ACTIVITY_SQL})
UNION ALL SELECT 'user_profile', CAST(count(*) AS BIGINT) FROM ({USER_PROFILE_SQL})
"""


# ---- runners over a table directory -------------------------------------

def user_keys_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_keys(Tables(spark, tables_dir).user_basic)


def clean_degree_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_degree(Tables(spark, tables_dir).user_edu)


def clean_interest_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_interest(Tables(spark, tables_dir).user_interest)


def behavior_flags_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_flags(Tables(spark, tables_dir).user_behavior)


def user_activity_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity(Tables(spark, tables_dir).user_behavior)


def latest_per_user_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return latest_per_user(t.user_basic, t.user_edu, t.user_interest)


def active_users_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return active_users(t.user_basic, t.user_behavior)


def inactive_users_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inactive_users(t.user_basic, t.user_behavior)


def user_profile_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_profile(t.user_basic, t.user_edu, t.user_interest, t.user_behavior)


def stored_user_profile_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the profile job and return the profile table that it wrote."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "profile")
    profile_job(t.user_basic, t.user_edu, t.user_interest, t.user_behavior, root)
    return spark.read.parquet(f"{root}/user_profile")


def null_audit_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return null_audit(t.user_basic, t.user_edu, t.user_interest)


def stage_counts_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stage_counts(t.user_basic, t.user_edu, t.user_interest, t.user_behavior)
