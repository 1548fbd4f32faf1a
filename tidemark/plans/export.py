"""Export of the user profile over JDBC into the table ``UserInfo``.

Columns keep the external table's names and types: counts become 32-bit
integers (a count that does not fit fails the job instead of wrapping) and
the last activity time becomes text with six fraction digits. Spark's JDBC
writer inserts in batches per task; a write error fails the task and, after
Spark's bounded task retries, the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables
from tidemark.functions import render_time6
from tidemark.plans.profile import user_profile

TABLE = "UserInfo"
INT_MAX = 2147483647
# Tasks that write to the database at the same time.
MAX_CONNECTIONS = 32
# Session setting naming the database to export to; without it the export
# goes to an embedded in-memory Derby database, which is only shared with
# the executors in local mode.
URL_SETTING = "spark.tidemark.jdbc.url"


def _int_or_fail(c: str) -> Column:
    v = F.col(c)
    return (F.when(v > INT_MAX, F.raise_error(F.lit(f"{c} does not fit a 32-bit integer")))
             .otherwise(v).cast("int"))


def user_info_rows(profile: DataFrame) -> DataFrame:
    """Profile rows renamed and retyped for ``UserInfo``."""
    return profile.select(
        F.col("uid").alias("Uid"), F.col("degree").cast("int").alias("Degree"),
        F.col("interest_name").alias("InterestName"),
        _int_or_fail("publish_count").alias("Publish"), _int_or_fail("view_count").alias("View"),
        _int_or_fail("comment_count").alias("Comment"),
        F.when(F.col("last_time").isNotNull(), render_time6("last_time")).alias("LastTime"))


def export_profile(rows: DataFrame, url: str, properties: dict[str, str] | None = None,
                   mode: str = "append", batch_size: int = 1000) -> None:
    """Append (default) or overwrite (replacing the table's rows, keeping the
    table) the rows of ``UserInfo``."""
    props = {"batchsize": str(batch_size), "numPartitions": str(MAX_CONNECTIONS), **(properties or {})}
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    rows.write.jdbc(url, TABLE, mode=mode, properties=props)


def read_exported(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The rows of ``UserInfo``, read over one connection per last digit of the
    user id and one for all other ids."""
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    uid = dialect.quoteIdentifier("Uid")
    parts = [f"{uid} LIKE '%{digit}'" for digit in range(10)]
    others = " AND ".join(f"{uid} NOT LIKE '%{digit}'" for digit in range(10))
    return spark.read.jdbc(url, TABLE, predicates=[*parts, f"{uid} IS NULL OR ({others})"],
                           properties=properties or {})


def profile_jdbc_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the profile and return the rows as the database holds them."""
    t = Tables(spark, tables_dir)
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        # An in-memory database is seen by one process only.
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(f"set {URL_SETTING} to a database that all executors can reach")
        url = f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:12]};create=true"
    rows = user_info_rows(user_profile(t.user_basic, t.user_edu, t.user_interest, t.user_behavior))
    export_profile(rows, url)
    return read_exported(spark, url).select(
        "Uid", F.col("Degree").cast("int").alias("Degree"), "InterestName",
        F.col("Publish").cast("int").alias("Publish"), F.col("View").cast("int").alias("View"),
        F.col("Comment").cast("int").alias("Comment"), "LastTime")


def _profile_jdbc_sql() -> str:
    from tidemark.plans.profile import USER_PROFILE_SQL
    return f"""
SELECT uid AS Uid, degree AS Degree, interest_name AS InterestName,
       CAST(publish_count AS INTEGER) AS Publish, CAST(view_count AS INTEGER) AS View,
       CAST(comment_count AS INTEGER) AS Comment,
       strftime(last_time, '%Y-%m-%d %H:%M:%S.%f') AS LastTime
FROM ({USER_PROFILE_SQL})
"""


PROFILE_JDBC_SQL = _profile_jdbc_sql()
