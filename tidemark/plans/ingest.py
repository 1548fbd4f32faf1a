"""Batch ingest of landing files into the six typed detail tables.

Every line is classified once: its entity comes from the file path, its
``seq`` from its position in the file, and the first failing check gives the
reject reason (unknown_entity, field_count, bad_integer, bad_time). Valid
lines become typed records; counters that are not numbers become NULL
without rejecting the line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, work_dir
from tidemark.functions import split_keep_empty
from tidemark.functions.records import expected_fields, reject_reason, typed_value
from tidemark.schemas import BY_TABLE, ENTITIES, INT32, INT64, TIME, Entity
from tidemark.sources.keyed_table import KeyedTable, seq_bucket
from tidemark.sources.raw_files import (
    RANGE_BYTES, SEPARATOR, entity_of_tag, numbered_lines, tag_of_path,
)

ROWS_PER_BUCKET = 1 << 20


def classify_lines(raw: DataFrame, range_bytes: int = RANGE_BYTES, start_seq: int = 0) -> DataFrame:
    """Every landing line with ``seq``, ``tag``, ``entity``, ``fields`` and
    ``reason`` (NULL for a line that loads). ``seq`` is the line number in
    its file plus ``start_seq``: 0 makes a reload of the same files replace
    the same records; a larger value appends them after existing records."""
    lines = numbered_lines(raw, range_bytes)
    if start_seq:
        lines = lines.withColumn("seq", F.col("seq") + F.lit(start_seq))
    return classify_numbered(lines)


def classify_numbered(lines: DataFrame) -> DataFrame:
    """``classify_lines`` for lines that have their ``seq`` already."""
    tag = tag_of_path()
    fields = split_keep_empty("line", SEPARATOR)
    out = lines.select("file_path", "byte_offset", "seq", "line", tag.alias("tag"),
                       fields.alias("fields"))
    t, f = F.col("tag"), F.col("fields")
    reason = (F.when(t.isNull(), F.lit("unknown_entity"))
               .when(F.size(f) != expected_fields(t), F.lit("field_count"))
               .otherwise(reject_reason(t, f)))
    return out.withColumn("entity", entity_of_tag(t)).withColumn("reason", reason)


def typed_records(classified: DataFrame, entity: Entity) -> DataFrame:
    """Valid lines of one entity as typed records keyed by (file_path, seq)."""
    rows = classified.where((F.col("tag") == entity.tag) & F.col("reason").isNull())
    typed = [typed_value(kind, F.get(F.col("fields"), i)).alias(name)
             for i, (name, kind) in enumerate(entity.fields)]
    return rows.select("file_path", "seq", *typed)


def raw_rejects(raw: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line that cannot be loaded, with the first reason it fails."""
    return (classify_lines(raw, range_bytes).where(F.col("reason").isNotNull())
            .select("file_path", "byte_offset", "entity", "reason", "line"))


def ingest_entity(raw: DataFrame, table: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Typed records of one entity from its landing files."""
    return typed_records(classify_lines(raw, range_bytes), BY_TABLE[table])


QUARANTINE_FILE_HASHES = 64


def _line_bucket():
    # A file hash and a 64 MiB range of byte offsets: one huge file with
    # many bad lines spreads over many buckets instead of one.
    return (F.pmod(F.xxhash64("file_path"), F.lit(QUARANTINE_FILE_HASHES)).cast("bigint")
            * F.lit(1 << 40) + F.expr(f"byte_offset div {RANGE_BYTES}"))


def detail_table(spark: SparkSession, root: str, entity: Entity) -> KeyedTable:
    """The keyed detail table of an entity under ``root``."""
    return KeyedTable(spark, f"{root.rstrip('/')}/{entity.table}", entity.schema(), ["seq"],
                      seq_bucket(ROWS_PER_BUCKET))


def line_quarantine(spark: SparkSession, root: str) -> KeyedTable:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("byte_offset", T.LongType()),
                           T.StructField("entity", T.StringType()),
                           T.StructField("reason", T.StringType()),
                           T.StructField("line", T.StringType())])
    return KeyedTable(spark, f"{root.rstrip('/')}/line_quarantine", schema,
                      ["file_path", "byte_offset"], _line_bucket)


def load_report(classified: DataFrame) -> DataFrame:
    """Per file: entity, lines, valid, rejected and stored lines. Where files
    of one entity give the same seq, the valid line of the file last in byte
    order of the path is the one stored."""
    valid = classified.where(F.col("reason").isNull())
    winners = (valid.groupBy("entity", "seq").agg(F.max("file_path").alias("file_path"))
                    .groupBy("file_path").agg(F.count(F.lit(1)).cast("bigint").alias("n_stored")))
    per_file = (classified.groupBy("file_path")
                          .agg(F.first("entity", ignorenulls=True).alias("entity"),
                               F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                               F.count_if(F.col("reason").isNull()).cast("bigint").alias("n_valid")))
    return (per_file.join(winners, "file_path", "left")
                    .select("file_path", "entity", "n_lines", "n_valid",
                            (F.col("n_lines") - F.col("n_valid")).alias("n_rejected"),
                            F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored")))


def load_raw_files(spark: SparkSession, raw: DataFrame, root: str,
                   range_bytes: int = RANGE_BYTES, start_seq: int = 0) -> DataFrame:
    """Load landing lines into the six detail tables under ``root`` and the
    rejects into its line quarantine; return the per-file report.

    The classification is written once to a staging table (cutting lineage,
    so the six table merges and the report read it instead of re-deriving
    line numbers). Rerunning the same load leaves every table unchanged.
    """
    stage = f"{root.rstrip('/')}/_staging/classified-{uuid.uuid4().hex}"
    # By tag, so that each entity reads its own lines alone.
    classify_lines(raw, range_bytes, start_seq).write.mode("errorifexists").partitionBy("tag").parquet(stage)
    classified = spark.read.parquet(stage)
    for e in ENTITIES:
        recs = typed_records(classified, e)
        # The line from the file last in path order wins a shared seq.
        ranked = recs.withColumn("_rank", F.col("file_path"))
        latest = (ranked.groupBy("seq")
                        .agg(F.max(F.struct("_rank", *[F.col(n) for n in e.field_names])).alias("w"))
                        .select("seq", *[F.col(f"w.{n}").alias(n) for n in e.field_names]))
        detail_table(spark, root, e).merge(upserts=latest)
    rejects = (classified.where(F.col("reason").isNotNull())
                         .select("file_path", "byte_offset", "entity", "reason", "line"))
    line_quarantine(spark, root).merge(upserts=rejects)
    report = _written(spark, load_report(classified), f"{root.rstrip('/')}/_load_reports/{uuid.uuid4().hex}")
    _remove_own(spark, stage)
    return report


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a small result as a table and read it back (cuts lineage, so the
    staging data it came from can be removed)."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this job created in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


# ---- reference SQL (DuckDB) ----------------------------------------------

def _sql_case(expr: str, pairs, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN {a} THEN {b}" for a, b in pairs)
    return f"CASE {expr} {whens} ELSE {default} END"


_TAG_SQL = "CASE " + " ".join(
    f"WHEN contains(file_path, '{e.file_token}') THEN {e.tag}" for e in ENTITIES) + " END"
_ENTITY_SQL = _sql_case("tag", [(e.tag, f"'{e.table}'") for e in ENTITIES])
_COUNT_SQL = _sql_case("tag", [(e.tag, e.n_fields) for e in ENTITIES])
_INT_OK = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
TIME_OK_SQL = ("(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:"
            "[0-9]{{2}}([.][0-9]{{1,6}})?') AND TRY_CAST({x} AS TIMESTAMP) IS NOT NULL "
            "AND substr({x}, 12, 2) < '24' AND substr({x}, 15, 2) < '60' "
            "AND substr({x}, 18, 2) < '60')")


def sql_field(kind: str, x: str) -> str:
    """A typed field in the reference SQL."""
    if kind == INT32:
        return f"CAST({x} AS INTEGER)"
    if kind == INT64:
        return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
    if kind == TIME:
        return f"CAST({x} AS TIMESTAMP)"
    return x


def sql_reason(items: str = "f", offset: int = 0) -> str:
    """The reject reason of a record with a known tag and the right count."""
    ints, times = [], []
    for e in ENTITIES:
        for i, (_, kind) in enumerate(e.fields):
            x = f"{items}[{offset + i + 1}]"
            if kind == INT32:
                ints.append(f"(tag = {e.tag} AND NOT {_INT_OK.format(x=x)})")
            elif kind == TIME:
                times.append(f"(tag = {e.tag} AND NOT {TIME_OK_SQL.format(x=x)})")
    return (f"CASE WHEN {' OR '.join(ints)} THEN 'bad_integer' "
            f"WHEN {' OR '.join(times)} THEN 'bad_time' END")


CLASSIFIED_LINES_SQL = f"""
SELECT *, {_ENTITY_SQL} AS entity,
       CASE WHEN tag IS NULL THEN 'unknown_entity'
            WHEN len(f) <> {_COUNT_SQL} THEN 'field_count'
            ELSE {sql_reason()} END AS reason
FROM (SELECT file_path, byte_offset, line, {_TAG_SQL} AS tag,
             string_split(line, chr(1)) AS f,
             row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS seq
      FROM raw_lines)
"""

RAW_REJECTS_SQL = f"""
SELECT file_path, byte_offset, entity, reason, line FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IS NOT NULL
"""


def ingest_entity_sql(table: str) -> str:
    e = BY_TABLE[table]
    cols = ", ".join(f"{sql_field(kind, f'f[{i + 1}]')} AS {name}"
                     for i, (name, kind) in enumerate(e.fields))
    return f"""
SELECT file_path, seq, {cols} FROM ({CLASSIFIED_LINES_SQL})
WHERE tag = {e.tag} AND reason IS NULL
"""


INGEST_SQL = {e.table: ingest_entity_sql(e.table) for e in ENTITIES}

LOAD_RAW_FILES_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}),
w AS (SELECT max(file_path) AS file_path FROM c WHERE reason IS NULL GROUP BY entity, seq)
SELECT file_path, any_value(entity) AS entity, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_rejected,
       CAST((SELECT count(*) FROM w WHERE w.file_path = c.file_path) AS BIGINT) AS n_stored
FROM c GROUP BY file_path
"""


# ---- runners over a table directory -------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).raw_lines


def raw_rejects_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_rejects(_raw(spark, tables_dir))


def ingest_article_info_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_entity(_raw(spark, tables_dir), "article_info")


def ingest_user_basic_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_entity(_raw(spark, tables_dir), "user_basic")


def ingest_user_behavior_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_entity(_raw(spark, tables_dir), "user_behavior")


def ingest_user_edu_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_entity(_raw(spark, tables_dir), "user_edu")


def ingest_user_interest_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_entity(_raw(spark, tables_dir), "user_interest")


def ingest_user_skill_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_entity(_raw(spark, tables_dir), "user_skill")


def load_raw_files_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_raw_files(spark, _raw(spark, tables_dir), work_dir(spark, "load"))
