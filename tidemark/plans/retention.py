"""Retention: archive behavior records older than 365 days, verify the
archive, then delete them from the behavior table. An archive can be restored
to typed rows.

The expiry test compares the stored time column bare against a literal
cutoff, so the filter reaches the Parquet scan (row groups outside it are
skipped). A record is expired when its time, cut to whole seconds, is more
than ``days`` x 24 h before the run time; for a bare comparison that is
``behavior_time < ceil_to_second(as_of - days)``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.catalog import Tables, path_exists as _exists, rename_path as _rename, work_dir
from tidemark.functions import render_time6, split_keep_empty, strict_int32, strict_time
from tidemark.plans.messages import behavior_table
from tidemark.sources.keyed_table import KeyedTable

DEFAULT_AS_OF = dt.datetime(2016, 6, 1)
DEFAULT_DAYS = 365


def expiry_cutoff(as_of: dt.datetime, days: int = DEFAULT_DAYS) -> dt.datetime:
    """The first time that is not expired: as_of minus ``days`` of 24 hours,
    rounded up to a whole second."""
    c = as_of - dt.timedelta(days=days)
    if c.microsecond:
        c = c.replace(microsecond=0) + dt.timedelta(seconds=1)
    return c


def _cutoff_literal(as_of: dt.datetime, days: int) -> F.Column:
    # Built from text so that no time zone (of the session or of this
    # process) can shift the zone-less cutoff.
    return F.lit(expiry_cutoff(as_of, days).isoformat(sep=" ")).cast("timestamp_ntz")


def expired(behavior: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
            days: int = DEFAULT_DAYS) -> DataFrame:
    """Behavior rows older than ``days`` at ``as_of``; NULL times never expire."""
    return behavior.where(F.col("behavior_time") < _cutoff_literal(as_of, days))


def split_expired(behavior: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = DEFAULT_DAYS) -> tuple[DataFrame, DataFrame]:
    """(expired, retained): the two parts of the table at ``as_of``."""
    keep = F.col("behavior_time").isNull() | (
        F.col("behavior_time") >= _cutoff_literal(as_of, days))
    return expired(behavior, as_of, days), behavior.where(keep)


def archive_lines(rows: DataFrame) -> DataFrame:
    """One archive line per row: uid, behavior, aid and time joined by
    spaces, NULL written as ``null``, the time with six fraction digits."""
    def text(c):
        return F.coalesce(c, F.lit("null"))
    line = F.concat_ws(" ", text(F.col("uid")), text(F.col("behavior").cast("string")),
                       text(F.col("aid")), text(render_time6("behavior_time")))
    return rows.select("seq", line.alias("line"))


def archive_name(as_of: dt.datetime) -> str:
    return "outdated_data_" + as_of.strftime("%Y%m%d_%H%M%S")


class ArchiveCheckFailed(RuntimeError):
    """The archive does not hold every row that would be deleted."""


def _lines_in(text: str) -> F.Column:
    """Archive lines that a row takes: line ends inside its fields begin new ones."""
    return F.size(split_keep_empty(text, "\r\n")).cast("bigint")


def write_archive(spark: SparkSession, rows: DataFrame, archive_root: str,
                  as_of: dt.datetime) -> str:
    """Write the archive folder for ``as_of`` (UTF-8 lines ending in CRLF) and
    a key list beside it, unless a committed archive for ``as_of`` exists.
    Returns the archive folder. A committed archive is never overwritten."""
    folder = f"{archive_root.rstrip('/')}/{archive_name(as_of)}"
    keys = folder + "_keys"
    lines = archive_lines(rows)
    # Each half is written to a folder of this attempt and renamed once it is
    # complete, so a failed attempt leaves nothing under the final names.
    attempt = f"{archive_root.rstrip('/')}/_attempts/{uuid.uuid4().hex}"
    if not _exists(spark, folder):
        lines.select("line").write.option("lineSep", "\r\n").text(attempt)
        _rename(spark, attempt, folder)
    if not _exists(spark, keys):
        lines.select("seq", _lines_in("line").alias("n_lines")).write.parquet(attempt + "_keys")
        _rename(spark, attempt + "_keys", keys)
    return folder


def verify_archive(spark: SparkSession, folder: str, pending: DataFrame) -> int:
    """Check that the archive is complete (as many lines as its rows take) and
    holds every pending row; returns the number of archived rows."""
    n_lines = spark.read.option("lineSep", "\r\n").text(folder).count()
    keys = spark.read.schema("seq bigint, n_lines bigint").parquet(folder + "_keys")
    n_keys, expected = keys.select(F.count("*"), F.coalesce(F.sum(F.coalesce("n_lines", F.lit(1))), F.lit(0))).first()
    if n_lines != expected:
        raise ArchiveCheckFailed(f"{folder}: {n_lines} lines, but its {n_keys} rows take {expected}")
    missing = pending.select("seq").join(keys, "seq", "left_anti").limit(1).count()
    if missing:
        raise ArchiveCheckFailed(f"{folder}: rows to delete are not in the archive")
    return n_keys


def run_retention(spark: SparkSession, table: KeyedTable, archive_root: str,
                  as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> dict:
    """Archive expired rows, verify the archive, then delete them.

    A rerun with the same ``as_of`` reuses the committed archive and deletes
    nothing new; a failure before the archive is verified deletes nothing.
    """
    pending = expired(table.read(), as_of, days)
    folder = write_archive(spark, pending, archive_root, as_of)
    n_archived = verify_archive(spark, folder, pending)
    # Delete exactly the archived keys (a superset of what is still pending
    # on a rerun; deleting an absent key changes nothing).
    result = table.merge(deletes=spark.read.parquet(folder + "_keys"))
    return {"archive": folder, "archived": n_archived, **result}


# ---- restoring an archive ------------------------------------------------

TIME_LENGTH = 26


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of an archive; only CRLF ends one."""
    return spark.read.option("lineSep", "\r\n").text(folder).select(F.col("value").alias("line"))


def parse_archive(lines: DataFrame) -> DataFrame:
    """``line`` and ``row``, the behavior record that it holds, or NULL.

    Fields may hold blanks, so a line can be read in several ways. The time is at
    its end; of the rest, the first item between two spaces that is a 32-bit
    integer or ``null`` is the behavior, with the uid before it and the aid after.
    """
    def value(text):
        return F.nullif(text, F.lit("null"))

    n = F.length("line")
    time = strict_time(F.substring(F.col("line"), n - TIME_LENGTH + 1, F.lit(TIME_LENGTH)))
    parsed = (lines.withColumn("_time", F.when(F.substring(F.col("line"), n - TIME_LENGTH, F.lit(1)) == " ", time))
                   .withColumn("_items", split_keep_empty(F.substring(F.col("line"), F.lit(1), n - TIME_LENGTH - 1), " ")))
    items = F.col("_items")
    is_behavior = F.transform(items, lambda item, k: (k > 0) & (k < F.size(items) - 1) & (
        (item == "null") | (~item.startswith("+") & strict_int32(item).isNotNull())))
    at = F.array_position(is_behavior, True).cast("int")
    row = F.struct(value(F.array_join(F.slice(items, 1, at - 1), " ")).alias("uid"),
                   strict_int32(F.get(items, at - 1)).alias("behavior"),
                   value(F.array_join(F.slice(items, at + 1, F.size(items) - at), " ")).alias("aid"),
                   F.col("_time").alias("behavior_time"))
    return parsed.select("line", F.when(F.col("_time").isNotNull() & (at > 0), row).alias("row"))


def restore_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The behavior rows of an archive, one per readable line, without ``seq``."""
    return parse_archive(read_archive(spark, folder)).where(F.col("row").isNotNull()).select("row.*")


def restore_report(spark: SparkSession, folder: str, original: DataFrame) -> DataFrame:
    """What an archive of the ``original`` rows doesn't give back: ``unreadable``
    lines, rows that are ``missing``, and rows that are ``added``, each with its text
    and how often. Empty for a perfect archive."""
    columns = ["uid", "behavior", "aid", "behavior_time"]
    unreadable = (parse_archive(read_archive(spark, folder)).where(F.col("row").isNull()).groupBy("line")
                  .agg(F.count(F.lit(1)).alias("n")).select(F.lit("unreadable").alias("problem"), "line", "n"))
    both = (restore_archive(spark, folder).withColumn("n", F.lit(1))
            .unionByName(original.select(*columns).withColumn("n", F.lit(-1))))
    differing = both.groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    rows = archive_lines(differing.withColumn("seq", F.col("n")))
    return unreadable.unionByName(rows.select(
        F.when(F.col("seq") < 0, "missing").otherwise("added").alias("problem"), "line", F.abs("seq").alias("n")))


# ---- reference SQL (DuckDB) ----------------------------------------------

_CUTOFF_SQL = f"TIMESTAMP '{expiry_cutoff(DEFAULT_AS_OF):%Y-%m-%d %H:%M:%S}'"

RETENTION_EXPIRED_SQL = f"SELECT * FROM user_behavior WHERE behavior_time < {_CUTOFF_SQL}"

RETENTION_ARCHIVE_SQL = f"""
SELECT seq, coalesce(uid, 'null') || ' ' || coalesce(CAST(behavior AS VARCHAR), 'null') || ' '
            || coalesce(aid, 'null') || ' '
            || coalesce(strftime(behavior_time, '%Y-%m-%d %H:%M:%S.%f'), 'null') AS line
FROM user_behavior WHERE behavior_time < {_CUTOFF_SQL}
"""

RETENTION_RETAINED_SQL = f"""
SELECT * FROM user_behavior WHERE behavior_time IS NULL OR behavior_time >= {_CUTOFF_SQL}
"""

# Archive lines end at CRLF only. An item is the behavior if it has a space on both sides.
ARCHIVE_RESTORE_SQL = f"""
WITH l AS (SELECT unnest(string_split(line, chr(13) || chr(10))) AS line FROM ({RETENTION_ARCHIVE_SQL})),
t AS (SELECT string_split(substr(line, 1, length(line) - 27), ' ') AS items, right(line, 26) AS time FROM l
      WHERE regexp_full_match(right(line, 27), ' [0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9:]{{8}}[.][0-9]{{6}}')),
p AS (SELECT *, list_filter(range(2, len(items)), lambda k: items[k] = 'null' OR (
        regexp_full_match(items[k], '-?[0-9]+') AND TRY_CAST(items[k] AS INTEGER) IS NOT NULL))[1] AS k FROM t)
SELECT nullif(array_to_string(items[1:k - 1], ' '), 'null') AS uid, TRY_CAST(items[k] AS INTEGER) AS behavior,
       nullif(array_to_string(items[k + 1:], ' '), 'null') AS aid, CAST(time AS TIMESTAMP) AS behavior_time
FROM p WHERE k IS NOT NULL
"""


# ---- runners over a table directory -------------------------------------

def retention_expired_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expired(Tables(spark, tables_dir).user_behavior)


def retention_archive_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render and write the archive for the default run time; return the lines."""
    rows = expired(Tables(spark, tables_dir).user_behavior)
    write_archive(spark, rows, work_dir(spark, "archive"), DEFAULT_AS_OF)
    return archive_lines(rows)


def retention_retained_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the behavior table in keyed form, run the retention job on it and
    return the table afterwards."""
    root = work_dir(spark, "retention")
    table = behavior_table(spark, root)
    table.merge(upserts=Tables(spark, tables_dir).user_behavior)
    run_retention(spark, table, root + "/archive")
    return table.read()


def archive_restore_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the expired rows, write a report of what differs when they are read
    back, and return the restored rows."""
    rows = expired(Tables(spark, tables_dir).user_behavior)
    root = work_dir(spark, "archive-restore")
    folder = write_archive(spark, rows, root, DEFAULT_AS_OF)
    restore_report(spark, folder, rows).write.parquet(root + "/differences")
    return restore_archive(spark, folder)
