"""One id spelling per user in all user tables.

Joins compare ids as text, so ``U42`` and ``X000042`` look like two users. The right
spelling of a user is that of the newest account record. Correcting the accounts
doesn't change which spelling that is, so a run that stopped half way can simply
be repeated.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, work_dir, write_once
from tidemark.functions import nonempty, user_key
from tidemark.plans.erasure import USER_TABLES
from tidemark.plans.ingest import detail_table
from tidemark.plans.profile import chosen_uids
from tidemark.plans.sql_common import sql_user_key
from tidemark.schemas import BY_TABLE
from tidemark.sources.keyed_table import KeyedTable


def other_spellings(basic: DataFrame, uids: DataFrame) -> DataFrame:
    """The ids in ``uids`` (uid) that name a user of ``basic`` in another way than the
    user's newest account record: old_uid, new_uid."""
    right = chosen_uids(basic).select("user_key", F.col("uid").alias("new_uid"))
    # Distinct first, so that a user with many rows is one row in the join.
    old = uids.where(nonempty("uid")).select(F.col("uid").alias("old_uid")).distinct()
    return (old.withColumn("user_key", user_key("old_uid")).join(right, "user_key")
               .where(F.col("old_uid") != F.col("new_uid")).select("old_uid", "new_uid"))


def unify_user_ids(spark: SparkSession, tables: Mapping[str, KeyedTable], request: str) -> DataFrame:
    """Correct the ids in ``tables`` (keyed by seq, with user_basic among them) and
    return how many rows had each old spelling.

    ``request`` is a folder of this correction alone. After a crash, the same request
    completes the correction and reports the rows of all its runs; a new request on
    corrected tables changes nothing and reports nothing."""
    uids = reduce(DataFrame.unionByName, [t.read().select("uid") for t in tables.values()])
    spellings = write_once(spark, other_spellings(tables["user_basic"].read(), uids), f"{request}/spellings")
    report = []
    for name, table in tables.items():
        wrong = table.read().join(spellings, F.col("uid") == F.col("old_uid"))
        # Counted before they are corrected, so that a later run can still report them.
        counts = wrong.groupBy("old_uid", "new_uid").agg(F.count(F.lit(1)).alias("n_rows"))
        report.append(write_once(spark, counts, f"{request}/corrected/{name}")
                      .select(F.lit(name).alias("table_name"), "old_uid", "new_uid", "n_rows"))
        table.merge(upserts=wrong.withColumn("uid", F.col("new_uid")).select(*table.schema.names))
    return reduce(DataFrame.unionByName, report)


# ---- reference SQL (DuckDB) ----------------------------------------------

UNIFY_USER_IDS_SQL = f"""
WITH spelled AS (
  SELECT {sql_user_key('uid')} AS user_key, uid AS new_uid FROM user_basic
  WHERE uid <> '' AND {sql_user_key('uid')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) = 1),
rows AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, uid AS old_uid, {sql_user_key('uid')} AS user_key FROM {t}"
                             for t in USER_TABLES)})
SELECT table_name, old_uid, new_uid, count(*) AS n_rows
FROM rows JOIN spelled USING (user_key) WHERE old_uid <> new_uid GROUP BY ALL
"""


# ---- runners over a table directory -------------------------------------

def unify_user_ids_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the five user tables and give every user one spelling in them."""
    t, root = Tables(spark, tables_dir), work_dir(spark, "user-ids")
    tables = {name: detail_table(spark, root, BY_TABLE[name]) for name in USER_TABLES}
    for name, table in tables.items():
        table.merge(upserts=getattr(t, name))
    return unify_user_ids(spark, tables, f"{root}/requests/1")
