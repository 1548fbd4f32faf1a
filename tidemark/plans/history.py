"""Every version of every record that came through the topic.

The messages of one record, in the order in which they were appended, give one
version per change of their text. A replay right after its equal changes nothing;
an old text that is sent again after a change is a new version.

All messages are sorted once, by record and time, into ranges of similar size. A
record with very many messages spreads over several ranges, and a summary with one
row per range carries what the next range must know.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.catalog import Tables, work_dir
from tidemark.functions import split_keep_empty
from tidemark.operators.ordinal import RANGE, position_in_order
from tidemark.plans.messages import ROUTED_MESSAGES_SQL, typed_from_fields
from tidemark.schemas import ENTITIES
from tidemark.sources.topic import record_fields, route_messages

RECORD = ["entity", "seq"]
APPENDED = ["timestamp", "partition", "offset", "topic"]


def record_history(messages: DataFrame) -> DataFrame:
    """One row per version of a record: entity, seq, version (from 1), value (the
    message text), valid_from, and valid_to (NULL for the last version)."""
    routed = (route_messages(messages).where(F.col("outcome") == "routed")
              .select(*RECORD, F.col("text").alias("value"), *APPENDED))
    order = [F.col(c) for c in [*RECORD, *APPENDED, "value"]]
    rows = position_in_order(routed, order, out="_at")

    here = Window.partitionBy(RANGE).orderBy("_at")
    ranges = Window.partitionBy("_all").orderBy(RANGE)

    def per_range(df: DataFrame, *summary) -> DataFrame:
        return df.groupBy(RANGE).agg(*summary).withColumn("_all", F.lit(0))

    message = F.struct(*RECORD, "value")
    ends = per_range(rows, F.max_by(message, "_at").alias("_end"))
    before = F.coalesce(F.lag(message).over(here), F.col("_range_before"))
    same_record = F.coalesce((F.col("_before.entity") == F.col("entity")) & (F.col("_before.seq") == F.col("seq")), F.lit(False))
    versions = (rows.join(ends.select(RANGE, F.lag("_end").over(ranges).alias("_range_before")), RANGE)
                    .withColumn("_before", before).withColumn("_first", ~same_record)
                    .where(F.col("_first") | (F.col("_before.value") != F.col("value")))
                    .select(*RECORD, "value", "timestamp", "_first", RANGE, "_at")
                    .withColumn("_n", F.row_number().over(here)))

    # Versions are counted through all ranges; a record's own count starts at its first one.
    start = F.struct(*RECORD, "timestamp")
    summary = per_range(versions, F.count(F.lit(1)).alias("_count"), F.min_by(start, "_at").alias("_start"),
                        F.max(F.when(F.col("_first"), F.col("_n"))).alias("_last_first"))
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_base", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
                      .withColumn("_first_before", F.max(F.col("_base") + F.col("_last_first")).over(earlier))
                      .select(RANGE, "_base", "_first_before", F.lead("_start").over(ranges).alias("_range_after")))
    number = F.col("_base") + F.col("_n")
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.coalesce(F.max(F.when(F.col("_first"), number)).over(so_far), F.col("_first_before"))
    after = F.coalesce(F.lead(start).over(here), F.col("_range_after"))
    return (versions.join(summary, RANGE)
                    .withColumn("_after", after)
                    .select(*RECORD, (number - first + 1).cast("bigint").alias("version"), "value",
                            F.col("timestamp").alias("valid_from"),
                            F.when((F.col("_after.entity") == F.col("entity")) & (F.col("_after.seq") == F.col("seq")),
                                   F.col("_after.timestamp")).alias("valid_to")))


def write_history(messages: DataFrame, path: str) -> DataFrame:
    """Write the history to ``path``, one folder per entity, and read it back."""
    history = record_history(messages)
    history.write.mode("errorifexists").partitionBy("entity").parquet(path)
    return messages.sparkSession.read.schema(history.schema).parquet(path).select(*history.columns)


def details_as_of(history: DataFrame, moment: dt.datetime) -> dict[str, DataFrame]:
    """The six typed detail tables as they stood at ``moment``."""
    at = F.lit(moment)
    valid = (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
                    .withColumn("fields", record_fields(split_keep_empty(F.col("value"), ","))))
    return {e.table: typed_from_fields(valid, e) for e in ENTITIES}


# ---- reference SQL (DuckDB) ----------------------------------------------

RECORD_HISTORY_SQL = f"""
WITH sent AS (
  SELECT entity, seq, text AS value, "timestamp", partition, "offset", topic,
         lag(text) OVER (PARTITION BY entity, seq ORDER BY "timestamp", partition, "offset", topic) AS before
  FROM ({ROUTED_MESSAGES_SQL}) WHERE outcome = 'routed')
SELECT entity, seq, row_number() OVER record AS version, value, "timestamp" AS valid_from,
       lead("timestamp") OVER record AS valid_to
FROM sent WHERE value IS DISTINCT FROM before
WINDOW record AS (PARTITION BY entity, seq ORDER BY "timestamp", partition, "offset", topic)
"""


# ---- runners over a table directory -------------------------------------

def record_history_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of the topic and, from it, the detail tables as they stood
    after the last message."""
    root = work_dir(spark, "record-history")
    history = write_history(Tables(spark, tables_dir).ingest_messages, f"{root}/history")
    latest = history.agg(F.max("valid_from")).first()[0]
    if latest is not None:
        for name, rows in details_as_of(history, latest).items():
            rows.write.mode("errorifexists").parquet(f"{root}/details/{name}")
    return history
