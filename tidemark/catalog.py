"""Reading the detail tables and the raw inputs with explicit schemas.

A table directory holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are never inferred: every read states the registered schema, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import TABLE_SCHEMAS

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one registered table from a table directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).user_behavior`` is a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own outputs, under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``), so that written tables and
    stream checkpoints survive the loss of any executor."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach before running jobs that write tables")
    return f"{root.rstrip('/')}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared checkpoint directory
    and read it back: later stages reuse the written rows instead of
    re-deriving them, and the lineage is cut, so a lost executor costs at
    most the stage that was running."""
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Writes in this block remove their shuffle files when they end. Otherwise the files
    stay until the driver's garbage collector finds them unused, and those of a job's
    earlier steps fill the disks beside the later ones. For one thread at a time."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its name; fails if the name is taken."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, target) or not fs.rename(path(source), path(target)):
        raise RuntimeError(f"can't rename {source} to {target}")


def write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run has done so, and read it back.
    An attempt that stops half way leaves nothing under ``path``."""
    if not path_exists(spark, path):
        attempt = f"{path.rstrip('/')}-attempt-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(attempt)
        rename_path(spark, attempt, path)
    return spark.read.parquet(path)
