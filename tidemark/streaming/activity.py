"""Per-user activity and the user profile, kept current as behavior streams in.

A stateful streaming aggregation holds, per uid, the three code counts and the
latest time; it has no watermark on purpose, because a late record must still
count and can never lower the latest time. In update mode each micro-batch
emits only the users whose aggregate changed, and those rows are upserted
into the sink table. State and source offsets share one checkpoint.

The profile stream keeps the activity table too. Each start reads the account,
education and interest tables again and brings the stored profiles up to date
with them, so new and changed accounts appear after a restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tidemark.functions import user_key
from tidemark.schemas import USER_PROFILE
from tidemark.sources.keyed_table import KeyedTable
from tidemark.plans.profile import latest_per_user, user_activity

USER_NUMBER_BITS = 18
UNNUMBERED_BUCKETS = 64


def user_bucket() -> Column:
    """A range of 2^18 user numbers, so that buckets grow in number, not in
    size, with the users; ids without a number are spread by hash."""
    spread = F.lit(-1) - F.pmod(F.xxhash64("uid"), F.lit(UNNUMBERED_BUCKETS))
    return F.coalesce(F.shiftright(user_key("uid"), USER_NUMBER_BITS).cast("bigint"), spread)


def activity_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = T.StructType([f for f in USER_PROFILE.fields if f.name not in ("degree", "interest_name")])
    return KeyedTable(spark, f"{root.rstrip('/')}/user_activity", schema, ["uid"],
                      user_bucket)


def profile_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root.rstrip('/')}/user_profile", USER_PROFILE, ["uid"],
                      user_bucket)


def start_user_activity(behavior: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True):
    """Keep per-user activity in the activity table under ``root``."""
    counts = user_activity(behavior)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            activity_table(batch.sparkSession, root).merge(upserts=batch)
        finally:
            batch.unpersist()

    w = (counts.writeStream.outputMode("update").foreachBatch(apply)
               .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def user_dimensions(spark: SparkSession, basic: DataFrame, edu: DataFrame, interest: DataFrame,
                    root: str) -> DataFrame:
    """Chosen uid, degree (-1 without education) and interest per user key,
    written to a new folder under ``root`` that every micro-batch joins against."""
    path = f"{root.rstrip('/')}/_dimensions/{uuid.uuid4().hex}"
    (latest_per_user(basic, edu, interest).where(F.col("uid").isNotNull())
     .select("uid", F.coalesce("degree", F.lit(-1)).cast("int").alias("degree"), "interest_name")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def start_user_profile(behavior: DataFrame, basic: DataFrame, edu: DataFrame,
                       interest: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True):
    """Keep the user profile in the profile table under ``root``: each
    micro-batch's changed activity rows are joined with the user dimensions
    (only chosen account ids are active users) and upserted by uid."""
    spark = behavior.sparkSession
    dims = user_dimensions(spark, basic, edu, interest, root)
    activity, profile = activity_table(spark, root), profile_table(spark, root)

    def profiles(counts: DataFrame) -> DataFrame:
        return counts.join(dims, "uid").select(*USER_PROFILE.names)

    if activity.exists():
        rows = profiles(activity.read())
        profile.merge(upserts=rows, deletes=profile.read().join(rows, "uid", "left_anti"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            activity.merge(upserts=batch)
            profile.merge(upserts=profiles(batch))
        finally:
            batch.unpersist()

    w = (user_activity(behavior).writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
