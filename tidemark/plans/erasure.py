"""Erasing users from the detail tables and the profile.

A user is known by number, however the id is written, so records under
``U000000042``, ``X000000042`` and ``U42`` go together.

The list of users is written before anything is deleted, because it can depend on
records that the erasure deletes. A run that stopped between any two tables is made
good by running the same request again: it takes the list from the first run,
erases what is left, and reports the rows of all its runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, work_dir, write_once
from tidemark.functions import nonempty, user_key
from tidemark.operators.latest import latest_struct
from tidemark.plans.ingest import detail_table
from tidemark.plans.profile import user_profile
from tidemark.plans.sql_common import sql_user_key
from tidemark.schemas import BY_TABLE
from tidemark.sources.keyed_table import KeyedTable
from tidemark.streaming.activity import profile_table

USER_TABLES = ["user_basic", "user_behavior", "user_edu", "user_interest", "user_skill"]
# The account status that asks for erasure.
ERASE_STATUS = "2"


def erasure_requests(basic: DataFrame, status: str = ERASE_STATUS) -> DataFrame:
    """The user keys whose newest account record has the ``status``."""
    keyed = basic.where(nonempty("uid")).withColumn("user_key", user_key("uid")).where(F.col("user_key").isNotNull())
    return (keyed.groupBy("user_key").agg(latest_struct("seq", ["status"]).alias("newest"))
                 .where(F.col("newest.status") == status).select("user_key"))


def rows_of_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows whose uid gives a user key in ``users``."""
    return rows.withColumn("user_key", user_key("uid")).join(users, "user_key", "left_semi").drop("user_key")


def erase_users(spark: SparkSession, tables: Mapping[str, KeyedTable], profile: KeyedTable,
                users: DataFrame, request: str) -> DataFrame:
    """Delete all rows of ``users`` (user_key) from the tables, which are keyed by
    ``seq``, and from the profile. ``request`` is a folder of this request alone.
    Returns the rows erased and kept per table."""
    users = write_once(spark, users.select("user_key").distinct(), f"{request}/users")
    report = []
    for name, table in tables.items():
        erased = f"{request}/erased/{name}"
        # Listed before they are deleted, so that a later run can still count them.
        rows_of_users(table.read().select("seq", "uid"), users).select("seq").write.parquet(f"{erased}/{uuid.uuid4().hex}")
        keys = spark.read.schema("seq bigint").option("recursiveFileLookup", "true").parquet(erased).distinct()
        table.merge(deletes=keys)
        report.append((name, keys.count(), table.read().count()))
    profile.merge(deletes=rows_of_users(profile.read().select("uid"), users))
    return spark.createDataFrame(report, "table_name string, n_erased bigint, n_kept bigint")


# ---- reference SQL (DuckDB) ----------------------------------------------

ERASE_USERS_SQL = f"""
WITH asked AS (
  SELECT user_key FROM (SELECT *, {sql_user_key('uid')} AS user_key FROM user_basic)
  WHERE user_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) = 1 AND status = '{ERASE_STATUS}'),
rows AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, {sql_user_key('uid')} AS k FROM {t}" for t in USER_TABLES)}),
names AS (SELECT unnest({USER_TABLES}) AS table_name)
SELECT table_name, count(k) FILTER (WHERE k IN (SELECT user_key FROM asked)) AS n_erased,
       count(r.table_name) - count(k) FILTER (WHERE k IN (SELECT user_key FROM asked)) AS n_kept
FROM names LEFT JOIN rows r USING (table_name) GROUP BY table_name
"""


# ---- runners over a table directory -------------------------------------

def erase_users_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the user tables and the profile, and erase the users whose newest
    account record asks for it."""
    t, root = Tables(spark, tables_dir), work_dir(spark, "erasure")
    tables = {name: detail_table(spark, root, BY_TABLE[name]) for name in USER_TABLES}
    for name, table in tables.items():
        table.merge(upserts=getattr(t, name))
    profile = profile_table(spark, root)
    profile.merge(upserts=user_profile(t.user_basic, t.user_edu, t.user_interest, t.user_behavior))
    return erase_users(spark, tables, profile, erasure_requests(tables["user_basic"].read()), f"{root}/requests/1")
