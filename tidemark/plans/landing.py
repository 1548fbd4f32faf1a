"""Queries over the landing lines: split fields, entity by path, line
numbers, change-point message keys, and publishing as topic messages, by file
or in the order of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, materialize, work_dir
from tidemark.functions import strict_time
from tidemark.operators.ordinal import RANGE, change_point_keys, position_in_order
from tidemark.plans.ingest import CLASSIFIED_LINES_SQL, TIME_OK_SQL, classify_numbered
from tidemark.schemas import BY_TABLE, ENTITIES
from tidemark.sources import raw_files as RF
from tidemark.sources.raw_files import SEPARATOR
from tidemark.sources.topic import route_messages


def message_value(tag: Column) -> Column:
    """A line as message text: its tag, fields and seq joined by commas, without
    escaping. A NULL tag becomes the text ``null``."""
    return F.concat(F.coalesce(tag.cast("string"), F.lit("null")), F.lit(","), F.translate("line", SEPARATOR, ","),
                    F.lit(","), F.col("seq").cast("string"))


def messages_of_lines(lines: DataFrame, range_bytes: int = RF.RANGE_BYTES) -> DataFrame:
    """``publish_messages`` for lines that have their ``seq`` already."""
    messages = RF.batch_keys(lines, range_bytes).select(
        "file_path", "seq", F.col("batch_key").cast("string").alias("key"), message_value(F.col("tag")).alias("value"))
    markers = (lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
                    .select("file_path", F.lit(None).cast("bigint").alias("seq"),
                            F.col("n").cast("string").alias("key"), F.lit("end").alias("value")))
    return messages.unionByName(markers)


def publish_messages(raw: DataFrame, range_bytes: int = RF.RANGE_BYTES) -> DataFrame:
    """One keyed text message per landing line, and an ``end`` marker after
    each file's lines.

    value is the tag (``null`` for a file that names no entity), the line's
    fields and its seq joined by commas, without escaping; key is the line's
    change-point batch key for behavior files and its seq otherwise; a
    marker's key is the file's line count and its seq is NULL.
    """
    return messages_of_lines(RF.stored_lines(raw, range_bytes), range_bytes)


def write_messages(messages: DataFrame, path: str | None = None, topic: str | None = None,
                   kafka_options: dict[str, str] | None = None, within: Sequence[str] = ("file_path",)) -> None:
    """Write messages as UTF-8 key and value bytes, in ``seq`` order ``within``
    each file, with the marker last.

    A message folder at ``path`` keeps this order if its files are read in name
    order. With ``topic`` the rows go to a Kafka topic (the connector must be on
    the classpath). Tasks send at the same time, and a topic keeps no order over
    its partitions, so its readers must sort by the seq that ends each value; only
    the markers are sure to come after all lines.
    """
    out = (messages.withColumn("_order", F.coalesce(F.col("seq"), F.lit((1 << 63) - 1)))
                   .repartitionByRange(*within, "_order").sortWithinPartitions(*within, "_order").drop("_order")
                   .withColumns({c: F.encode(c, "UTF-8") for c in ("key", "value")}))
    if topic is not None:
        out = materialize(messages.sparkSession, out, "outgoing-messages")
        for part in (F.col("seq").isNotNull(), F.col("seq").isNull()):
            (out.where(part).select("key", "value").write.format("kafka").option("topic", topic)
                .options(**(kafka_options or {})).save())
    else:
        out.write.mode("errorifexists").parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A message folder as ``file_path, seq, key, value`` text columns."""
    return (spark.read.parquet(path)
                 .select("file_path", "seq", F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value")))


def published_counts(messages: DataFrame) -> DataFrame:
    """Messages published per file (lines plus the marker)."""
    return messages.groupBy("file_path").agg(F.count(F.lit(1)).cast("bigint").alias("n_messages"))


def time_ordered_messages(raw: DataFrame) -> DataFrame:
    """The behavior log of all landing files in the order of events.

    Lines are ordered together by time, those without a valid time last, and
    ties by file and offset; ``seq`` is the place in this order. Keys are those
    of change-point batches along it. One row per line, no marker.
    """
    tag = BY_TABLE["user_behavior"].tag
    lines = (raw.where(RF.tag_of_path() == tag)
                .select("file_path", "byte_offset", "line", F.lit(tag).alias("tag"), RF.time_text().alias("_t")))
    ordered = position_in_order(lines, [strict_time("_t").asc_nulls_last(), F.col("file_path"), F.col("byte_offset")])
    keyed = change_point_keys(ordered, ["tag"], "seq", "_t", F.col(RANGE))
    return keyed.select("file_path", "byte_offset", "seq", F.col("batch_key").cast("string").alias("key"),
                        message_value(F.col("tag")).alias("value"))


def publish_time_ordered(raw: DataFrame, path: str) -> DataFrame:
    """Publish the behavior log in the order of events to the message folder
    ``path``, with one end marker, and return it as stored."""
    spark = raw.sparkSession
    messages = materialize(spark, time_ordered_messages(raw), "time-ordered-messages")
    marker = messages.agg(F.count(F.lit(1)).cast("string").alias("key")).withColumn("value", F.lit("end"))
    write_messages(messages.unionByName(marker, allowMissingColumns=True), path=path, within=())
    return spark.read.parquet(path).withColumns({c: F.col(c).cast("string") for c in ("key", "value")})


def publish_report(raw: DataFrame, out_dir: str) -> DataFrame:
    """Publish landing lines to ``out_dir/messages`` and compare, line by line, the
    checks that a batch load makes with those that readers of the messages make.

    Per file: messages written, messages that readers accept, valid lines that
    they reject (``n_lost``) and bad lines that they accept (``n_misread``). Both
    come from commas inside fields, which the message format doesn't escape.
    """
    spark = raw.sparkSession
    lines = RF.stored_lines(raw)
    write_messages(messages_of_lines(lines), path=f"{out_dir}/messages")
    written = (spark.read.parquet(f"{out_dir}/messages").where(F.col("seq").isNotNull())
                    .select("file_path", F.col("seq").alias("line_number"), "value"))
    accepted = route_messages(written).select(
        "file_path", "line_number", (F.col("outcome") == "routed").alias("accepted"))
    valid = classify_numbered(lines).select(
        "file_path", F.col("seq").alias("line_number"), F.col("reason").isNull().alias("valid"))
    counts = {"n_published": F.lit(True), "n_routed": F.col("accepted"), "n_lost": F.col("valid") & ~F.col("accepted"),
              "n_misread": ~F.col("valid") & F.col("accepted")}
    return (accepted.join(valid, ["file_path", "line_number"]).groupBy("file_path")
                    .agg(*[F.count_if(c).cast("bigint").alias(name) for name, c in counts.items()]))


def publish_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Publish landing lines to the message folder ``out_dir/messages``; write
    the messages per file, as stored, to ``out_dir/published`` and return them."""
    spark = raw.sparkSession
    write_messages(publish_messages(raw), path=f"{out_dir}/messages")
    published_counts(read_messages(spark, f"{out_dir}/messages")).write.parquet(f"{out_dir}/published")
    return spark.read.parquet(f"{out_dir}/published")


# ---- reference SQL (DuckDB) ----------------------------------------------

_TAG_SQL = "CASE " + " ".join(
    f"WHEN contains(file_path, '{e.file_token}') THEN {e.tag}" for e in ENTITIES) + " END"
_ENTITY_SQL = "CASE " + " ".join(
    f"WHEN contains(file_path, '{e.file_token}') THEN '{e.table}'" for e in ENTITIES) + " END"

SCAN_DELIMITED_SQL = """
SELECT file_path, byte_offset, string_split(line, chr(1)) AS fields,
       CAST(len(string_split(line, chr(1))) AS INTEGER) AS n_fields
FROM raw_lines
"""

TAG_BY_PATH_SQL = f"""
SELECT file_path, CAST({_TAG_SQL} AS INTEGER) AS tag, {_ENTITY_SQL} AS entity,
       CAST(count(*) AS BIGINT) AS n_lines
FROM raw_lines GROUP BY file_path
"""

SEQUENCE_NUMBERS_SQL = """
SELECT file_path, byte_offset,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS BIGINT) AS seq
FROM raw_lines
"""

_BATCHES_SQL = f"""
WITH n AS (
  SELECT file_path, byte_offset, line, {_TAG_SQL} AS tag,
         row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS seq,
         coalesce(string_split(line, chr(1))[4], '') AS t
  FROM raw_lines),
c AS (
  SELECT *, t <> coalesce(lag(t) OVER (PARTITION BY file_path ORDER BY seq), '') AS changed
  FROM n)
SELECT file_path, byte_offset, line, tag, CAST(seq AS BIGINT) AS seq,
       CAST(CASE WHEN tag = 2 THEN coalesce(
              min(CASE WHEN changed THEN seq END) OVER (
                PARTITION BY file_path ORDER BY seq
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
              max(seq) OVER (PARTITION BY file_path))
            ELSE seq END AS BIGINT) AS batch_key
FROM c
"""

CHANGE_BATCHES_SQL = f"""
SELECT file_path, byte_offset, seq, batch_key FROM ({_BATCHES_SQL}) WHERE tag IS NOT NULL
"""

PUBLISH_MESSAGES_SQL = f"""
SELECT file_path, seq, CAST(batch_key AS VARCHAR) AS key,
       coalesce(CAST(tag AS VARCHAR), 'null') || ',' || replace(line, chr(1), ',') || ','
         || CAST(seq AS VARCHAR) AS value
FROM ({_BATCHES_SQL})
UNION ALL
SELECT file_path, NULL, CAST(count(*) AS VARCHAR), 'end' FROM raw_lines GROUP BY file_path
"""

PUBLISH_TIME_ORDERED_SQL = f"""
WITH t AS (
  SELECT file_path, byte_offset, line, coalesce(string_split(line, chr(1))[4], '') AS t
  FROM raw_lines WHERE {_TAG_SQL} = 2),
o AS (
  SELECT *, row_number() OVER (ORDER BY CASE WHEN {TIME_OK_SQL.format(x='t')} THEN CAST(t AS TIMESTAMP) END
                               NULLS LAST, file_path, byte_offset) AS seq
  FROM t),
c AS (SELECT *, t <> coalesce(lag(t) OVER (ORDER BY seq), '') AS changed FROM o)
SELECT file_path, byte_offset, CAST(seq AS BIGINT) AS seq,
       CAST(coalesce(min(CASE WHEN changed THEN seq END) OVER (
                       ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                     max(seq) OVER ()) AS VARCHAR) AS key,
       '2,' || replace(line, chr(1), ',') || ',' || CAST(seq AS VARCHAR) AS value
FROM c
"""


def _publish_report_sql() -> str:
    from tidemark.plans.messages import ROUTED_MESSAGES_SQL
    return f"""
WITH lines AS ({CLASSIFIED_LINES_SQL}),
ingest_messages AS (
  SELECT file_path, reason IS NULL AS valid, 't' AS topic, 0 AS partition, seq AS "offset", NULL::BLOB AS key,
         encode(coalesce(CAST(tag AS VARCHAR), 'null') || ',' || replace(line, chr(1), ',') || ',' || seq) AS value,
         NULL::TIMESTAMPTZ AS timestamp, 1 AS timestamp_type
  FROM lines)
SELECT file_path, CAST(count(*) AS BIGINT) AS n_published, CAST(count(*) FILTER (WHERE outcome = 'routed') AS BIGINT)
         AS n_routed,
       CAST(count(*) FILTER (WHERE valid AND outcome = 'rejected') AS BIGINT) AS n_lost,
       CAST(count(*) FILTER (WHERE NOT valid AND outcome = 'routed') AS BIGINT) AS n_misread
FROM ({ROUTED_MESSAGES_SQL}) GROUP BY file_path
"""


PUBLISH_REPORT_SQL = _publish_report_sql()


# ---- runners over a table directory -------------------------------------

def scan_delimited_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RF.scan_delimited(Tables(spark, tables_dir).raw_lines)


def tag_by_path_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RF.tag_by_path(Tables(spark, tables_dir).raw_lines)


def sequence_numbers_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RF.sequence_numbers(Tables(spark, tables_dir).raw_lines)


def change_batches_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RF.change_batches(Tables(spark, tables_dir).raw_lines)


def publish_messages_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landing lines to a message folder and return what was written."""
    root = work_dir(spark, "messages")
    publish_job(Tables(spark, tables_dir).raw_lines, root)
    return read_messages(spark, root + "/messages")


def publish_time_ordered_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the behavior log in the order of events and return its lines' messages."""
    stored = publish_time_ordered(Tables(spark, tables_dir).raw_lines, work_dir(spark, "event-log") + "/messages")
    return stored.where(F.col("seq").isNotNull()).select("file_path", "byte_offset", "seq", "key", "value")


def publish_report_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_report(Tables(spark, tables_dir).raw_lines, work_dir(spark, "publish-report"))
