"""Incremental profile refresh after behavior messages are merged.

A merge can change the activity of the users named by its new rows and of
those named by the rows that these replace. Their ids are written out before
the merge, because the replaced rows are gone after it, and stay waiting until
the profile table holds the result. A refresh takes every waiting id, so one
that stopped between any two writes is made good by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, materialize, work_dir
from tidemark.functions import nonempty
from tidemark.plans.messages import (
    behavior_table, merge_behavior_messages, routed_records, typed_from_fields, winning_records,
)
from tidemark.plans.profile import user_profile
from tidemark.schemas import BY_TABLE, USER_PROFILE
from tidemark.sources.keyed_table import KeyedTable
from tidemark.streaming.activity import profile_table

REFRESHED = "_REFRESHED"


def _waiting(spark: SparkSession, folder: str) -> list:
    """Complete lists of touched users that no refresh has finished yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    lists = [s.getPath() for s in fs.listStatus(path(folder))]
    return [p for p in lists if fs.exists(path(p, "_SUCCESS")) and not fs.exists(path(p, REFRESHED))]


def behavior_of(behavior: DataFrame, users: DataFrame) -> DataFrame:
    """The behavior rows of ``users`` (uid). Everybody else's rows stay out of the
    aggregates that follow; adaptive execution splits the rows of a hot account."""
    return behavior.join(users, "uid", "left_semi")


def refresh_profile(spark: SparkSession, behavior: KeyedTable, profile: KeyedTable,
                    basic: DataFrame, edu: DataFrame, interest: DataFrame,
                    messages: DataFrame, touched_root: str) -> dict:
    """Merge behavior messages into ``behavior``, then bring the profiles of the
    users that the merge touched up to date. ``touched_root`` keeps the lists of
    touched users and must be the same for every refresh of a profile table."""
    e = BY_TABLE["user_behavior"]
    incoming = typed_from_fields(
        winning_records(routed_records(messages).where(F.col("entity") == e.table)), e)
    replaced = behavior.lookup(incoming)
    (incoming.select("uid").unionByName(replaced.select("uid")).where(nonempty("uid")).distinct()
     .write.mode("errorifexists").parquet(f"{touched_root.rstrip('/')}/{uuid.uuid4().hex}"))
    merge_behavior_messages(behavior, messages)

    waiting = _waiting(spark, touched_root)
    users = spark.read.parquet(*[p.toString() for p in waiting]).distinct()
    rows = materialize(spark, user_profile(basic, edu, interest, behavior_of(behavior.read(), users)),
                       "refreshed-profiles")
    result = profile.merge(upserts=rows, deletes=users.join(rows, "uid", "left_anti"))
    for p in waiting:
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, REFRESHED), True).close()
    return result


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns one profile table into another: ``uid``, ``change`` (insert, update
    or delete) and the new values, for every profile that differs in any value."""
    values = [c for c in USER_PROFILE.names if c != "uid"]

    def side(profile: DataFrame, name: str) -> DataFrame:
        return profile.select("uid", F.struct(*values).alias(name))

    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (side(old, "old").join(side(new, "new"), "uid", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("uid", change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in values]))


def sync_profile(exported: KeyedTable, new: DataFrame) -> DataFrame:
    """Bring an exported profile table up to date by sending only what changed, and
    return the changes. The table takes all of them at once or none, and a rerun
    finds nothing left to send."""
    changes = materialize(new.sparkSession, profile_changes(exported.read(), new), "profile-changes")
    gone = F.col("change") == "delete"
    exported.merge(upserts=changes.where(~gone), deletes=changes.where(gone))
    return changes


def profile_sync_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the profile, merge the topic's behavior messages, and send the
    profiles that changed to the exported table."""
    t = Tables(spark, tables_dir)
    exported = profile_table(spark, work_dir(spark, "profile-export"))
    exported.merge(upserts=user_profile(t.user_basic, t.user_edu, t.user_interest, t.user_behavior))
    return sync_profile(exported, profile_incremental_at(spark, tables_dir))


def profile_incremental_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store behavior and its profile, merge the topic's behavior messages,
    refresh incrementally and return the profile."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "profile-incremental")
    behavior = behavior_table(spark, root)
    behavior.merge(upserts=t.user_behavior)
    profile = profile_table(spark, root)
    profile.merge(upserts=user_profile(t.user_basic, t.user_edu, t.user_interest, t.user_behavior))
    refresh_profile(spark, behavior, profile, t.user_basic, t.user_edu, t.user_interest,
                    t.ingest_messages, root + "/touched_users")
    return profile.read()


def _profile_incremental_sql() -> str:
    from tidemark.plans.messages import DETAIL_UPSERT_SQL
    from tidemark.plans.profile import USER_PROFILE_SQL
    return USER_PROFILE_SQL.replace(
        "FROM user_behavior WHERE", f"FROM ({DETAIL_UPSERT_SQL}) merged WHERE")


PROFILE_INCREMENTAL_SQL = _profile_incremental_sql()


def _profile_sync_sql() -> str:
    from tidemark.plans.profile import USER_PROFILE_SQL
    values = [c for c in USER_PROFILE.names if c != "uid"]
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in USER_PROFILE.names)
    return f"""
SELECT coalesce(o.uid, n.uid) AS uid,
       CASE WHEN o.uid IS NULL THEN 'insert' WHEN n.uid IS NULL THEN 'delete' ELSE 'update' END AS change,
       {", ".join("n." + c for c in values)}
FROM ({USER_PROFILE_SQL}) o FULL JOIN ({PROFILE_INCREMENTAL_SQL}) n ON o.uid = n.uid WHERE {differs}
"""


PROFILE_SYNC_SQL = _profile_sync_sql()
