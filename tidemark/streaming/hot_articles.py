"""The hot list: at every full hour, the articles that most users viewed or commented
on in the 24 hours before it, kept current while behavior streams in.

Each micro-batch adds who acted on which article in which hour to a keyed table, and
then lists again the hours that it touches. A late row, however late, corrects the lists
that cover its time. The table is a set and the lists are computed from it, so a
micro-batch that runs again after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from tidemark.functions import nonempty
from tidemark.operators.ranking import top_k_per_group
from tidemark.sources.keyed_table import KeyedTable

HOURS = 24
LIST_LENGTH = 10
# Acts lie in buckets of 32 days, each split by user and article.
HOURS_PER_SPAN = 32 * 24
SPLITS = 8
# Counts of an article in one hour that one task lists.
ENTRIES_PER_TASK = 2_000_000

ACTS = T.StructType([T.StructField("aid", T.StringType()), T.StructField("uid", T.StringType()),
                     T.StructField("act_hour", T.LongType())])
LISTS = T.StructType([T.StructField("hour", T.TimestampNTZType()), T.StructField("hot_rank", T.IntegerType()),
                      T.StructField("aid", T.StringType()), T.StructField("n_users", T.LongType())])


def _span(hour: Column) -> Column:
    return F.floor(hour / HOURS_PER_SPAN)


def acts_table(spark: SparkSession, root: str, splits: int = SPLITS) -> KeyedTable:
    """Who acted on which article in which hour (counted from 1970). Rows of one key are
    copies, so the rank only says that they can be added without reading the others."""
    return KeyedTable(spark, f"{root.rstrip('/')}/article_users", ACTS, ACTS.names,
                      lambda: _span(F.col("act_hour")) * splits + F.pmod(F.xxhash64("aid", "uid"), F.lit(splits)),
                      rank=["act_hour"])


def lists_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root.rstrip('/')}/hot_articles", LISTS, ["hour", "hot_rank"], lambda: F.year("hour"))


def acts(behavior: DataFrame) -> DataFrame:
    """The distinct users, articles and hours of views and comments."""
    t = F.col("behavior_time")
    hour = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(t)
    return (behavior.where(F.col("behavior").isin(1, 2) & nonempty("uid") & nonempty("aid") & t.isNotNull())
                    .select("aid", "uid", hour.alias("act_hour")).distinct())


def hot_lists(acts: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """The lists of the given ``hours`` (list_hour; all if none) from distinct acts."""
    # An act counts in up to 24 lists; what one task holds mustn't grow with the table.
    tasks = max(int(acts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-acts.count() * HOURS // ENTRIES_PER_TASK))
    # Each act brings its user to the lists that the user's act before it doesn't reach,
    # so that no user is counted twice and no pairs need to be made distinct.
    before = F.lag("act_hour").over(Window.partitionBy("aid", "uid").orderBy("act_hour"))
    first = F.greatest(F.col("act_hour") + 1, F.coalesce(before + HOURS + 1, F.lit(-1 << 40)))
    # An article's count is the sum of its changes, so only these are shuffled, one per hour.
    changes = (acts.repartition(tasks, "aid", "uid").withColumn("_first", first)
                   .select("aid", F.explode(F.array(
                       F.struct(F.col("_first").alias("at"), F.lit(1).alias("change")),
                       F.struct((F.col("act_hour") + HOURS + 1).alias("at"), F.lit(-1).alias("change")))).alias("_c"))
                   .select("aid", "_c.*").repartition(tasks, "aid")
                   .groupBy("aid", "at").agg(F.sum("change").alias("change")))
    by_hour = Window.partitionBy("aid").orderBy("at")
    counts = (changes.select("aid", "at", F.lead("at").over(by_hour).alias("_next"),
                             F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("n_users"))
                     .where("n_users > 0")
                     .select("aid", "n_users", F.explode(F.sequence("at", F.col("_next") - 1)).alias("list_hour")))
    if hours is not None:
        counts = counts.join(hours, "list_hour", "left_semi")
    top = top_k_per_group(counts, ["list_hour"], [F.desc("n_users"), F.asc("aid")], LIST_LENGTH, "hot_rank")
    hour = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(cast(list_hour div 24 as int), cast(list_hour % 24 as int))")
    return top.select(hour.alias("hour"), "hot_rank", "aid", "n_users")


def apply_batch(behavior: DataFrame, root: str, splits: int = SPLITS) -> None:
    """Add a micro-batch of behavior and correct the lists that it touches."""
    spark = behavior.sparkSession
    table = acts_table(spark, root, splits)
    new = acts(behavior).persist()
    try:
        table.merge(upserts=new)
        # One row per hour.
        touched = new.select("act_hour").distinct().persist()
        near = [F.col("act_hour") - HOURS + 1, F.col("act_hour") + HOURS - 1]
        # At most one id per span of 32 days.
        spans = {r[0] for r in touched.select(F.explode(F.array(*[_span(h) for h in near]))).distinct().collect()}
        if spans:
            hours = touched.select(F.explode(F.sequence(F.col("act_hour") + 1, F.col("act_hour") + HOURS))
                                   .alias("list_hour")).distinct()
            known = table.read(only={span * splits + k for span in spans for k in range(splits)})
            # Counts only grow, so a list never gets shorter.
            lists_table(spark, root).merge(upserts=hot_lists(known, hours))
        touched.unpersist()
    finally:
        new.unpersist()


def start_hot_articles(behavior: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the lists under ``root`` current with a stream of behavior."""
    w = (behavior.writeStream.foreachBatch(lambda batch, _: apply_batch(batch, root))
                 .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# ---- reference SQL (DuckDB) ----------------------------------------------

STREAM_HOT_ARTICLES_SQL = f"""
WITH acts AS (
  SELECT DISTINCT uid, aid, date_trunc('hour', behavior_time) AS act_hour FROM user_behavior
  WHERE behavior IN (1, 2) AND uid <> '' AND aid <> '' AND behavior_time IS NOT NULL),
counts AS (
  SELECT act_hour + to_hours(k) AS hour, aid, count(DISTINCT uid) AS n_users
  FROM acts, (SELECT unnest(range(1, {HOURS + 1})) AS k) GROUP BY ALL)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY n_users DESC, aid) AS INTEGER) AS hot_rank, aid, n_users
FROM counts QUALIFY hot_rank <= {LIST_LENGTH}
"""
