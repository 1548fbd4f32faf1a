"""Landing files: one entity per file, one record per line, fields separated
by the byte 0x01 with no header, quoting or escaping.

Input is a DataFrame of ``file_path, byte_offset, line`` (one row per line;
``byte_offset`` orders lines within a file). The entity is named by the file
path; the line number within the file is the record key ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.catalog import materialize
from tidemark.functions import split_keep_empty
from tidemark.operators.ordinal import change_point_keys, position_within
from tidemark.schemas import BY_TABLE, ENTITIES

SEPARATOR = "\x01"
# Lines are numbered inside ranges of this many bytes of each file, so no
# task ever holds more than one range of one file.
RANGE_BYTES = 1 << 26


def tag_of_path(path: str | Column = "file_path") -> Column:
    """The tag of the first entity name found in the path (case-sensitive,
    tried in tag order); NULL when no name occurs."""
    p = F.col(path) if isinstance(path, str) else path
    expr = None
    for e in ENTITIES:
        cond = p.contains(e.file_token)
        expr = F.when(cond, F.lit(e.tag)) if expr is None else expr.when(cond, F.lit(e.tag))
    return expr.otherwise(F.lit(None)).cast("int")


def entity_of_tag(tag: str | Column = "tag") -> Column:
    """The table name of a tag; NULL for an unknown tag."""
    t = F.col(tag) if isinstance(tag, str) else tag
    expr = None
    for e in ENTITIES:
        expr = (F.when(t == e.tag, F.lit(e.table)) if expr is None
                else expr.when(t == e.tag, F.lit(e.table)))
    return expr.otherwise(F.lit(None).cast("string"))


def scan_delimited(raw: DataFrame) -> DataFrame:
    """Every line split on every separator, keeping empty fields."""
    fields = split_keep_empty("line", SEPARATOR)
    return raw.select("file_path", "byte_offset", fields.alias("fields"),
                      F.size(fields).cast("int").alias("n_fields"))


def tag_by_path(raw: DataFrame) -> DataFrame:
    """One row per file: its tag, entity and number of lines."""
    return (raw.groupBy("file_path").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
               .select("file_path", tag_of_path().alias("tag"),
                       entity_of_tag(tag_of_path()).alias("entity"), "n_lines"))


def _range_of_offset(range_bytes: int) -> Column:
    return F.expr(f"byte_offset div {int(range_bytes)}")


def sequence_numbers(raw: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Line numbers from 1 within each file, in byte order."""
    return position_within(raw.select("file_path", "byte_offset"), ["file_path"],
                           "byte_offset", _range_of_offset(range_bytes))


def numbered_lines(raw: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All columns of ``raw`` plus ``seq``."""
    return position_within(raw, ["file_path"], "byte_offset", _range_of_offset(range_bytes))


def stored_lines(raw: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``numbered_lines``, written once for jobs that go through them several times."""
    return materialize(raw.sparkSession, numbered_lines(raw, range_bytes), "numbered-lines")


BEHAVIOR_TIME_FIELD = 3


def time_text() -> Column:
    """The time field of a behavior line as it is written; empty if there is none."""
    return F.coalesce(F.get(split_keep_empty("line", SEPARATOR), BEHAVIOR_TIME_FIELD), F.lit(""))


def batch_keys(lines: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Numbered lines with ``tag`` (NULL for a file that names no entity) and
    ``batch_key``: for behavior files the ``seq`` of the line that ends its
    change-point batch of times, for all others the line's own ``seq``."""
    lines = lines.withColumn("tag", tag_of_path())
    is_behavior = F.col("tag").eqNullSafe(BY_TABLE["user_behavior"].tag)
    keyed = change_point_keys(lines.where(is_behavior).withColumn("_t", time_text()), ["file_path"], "seq", "_t",
                              _range_of_offset(range_bytes)).drop("_t")
    return keyed.unionByName(lines.where(~is_behavior).withColumn("batch_key", F.col("seq")))


def change_batches(raw: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The message key of every line of a tagged file: for behavior files the
    ``seq`` of the line that ends its change-point batch of behavior times
    (the fourth field), for other entities the line's own ``seq``."""
    lines = stored_lines(raw.where(tag_of_path().isNotNull()), range_bytes)
    return batch_keys(lines, range_bytes).select("file_path", "byte_offset", "seq", "batch_key")


def read_landing_files(spark, paths: str | list[str], range_bytes: int = RANGE_BYTES):
    """Read landing files from storage as ``file_path, byte_offset, line``.

    Lines are split on ``\\n`` only, so a carriage return before it stays in
    the line. Spark reads each file in splits; a line belongs to the split it
    starts in, and rows of one split arrive in file order. A line's byte
    offset is the byte length (UTF-8, plus the newline) of all earlier lines
    of its file: a running sum within each (file, split), plus the totals of
    the file's earlier splits from a one-row-per-split summary. No task ever
    holds more than one split.
    """
    from pyspark.sql import Window

    raw = (spark.read.option("lineSep", "\n").text(paths)
                .select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_pos"),
                        F.col("value").alias("line"))
                .withColumn("_bytes", F.octet_length("line") + 1))
    in_split = (Window.partitionBy("file_path", "_split").orderBy("_pos")
                      .rowsBetween(Window.unboundedPreceding, -1))
    local = raw.withColumn("_before", F.coalesce(F.sum("_bytes").over(in_split), F.lit(0)))
    earlier = (Window.partitionBy("file_path").orderBy("_split")
                     .rowsBetween(Window.unboundedPreceding, -1))
    splits = (raw.groupBy("file_path", "_split").agg(F.sum("_bytes").alias("_n"))
                 .withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                 .drop("_n"))
    return (local.join(splits, ["file_path", "_split"])
                 .select("file_path", (F.col("_base") + F.col("_before")).cast("bigint")
                         .alias("byte_offset"), "line"))
