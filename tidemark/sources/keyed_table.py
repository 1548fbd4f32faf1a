"""Keyed Parquet tables with upsert and delete that rewrite only the buckets
holding touched keys.

Rows lie in buckets computed from the key (``seq div N`` for record numbers, a
hash for text keys), so an update never moves a row. A merge:

1. computes the new content of each touched bucket (old rows not replaced or
   deleted, plus the incoming winners),
2. writes it, one file per bucket, to a new data folder beside the old ones,
3. publishes it with one small version file, which names the data folder of
   every bucket and is renamed into place.

A merge into a table with a ``rank`` that deletes nothing reads no old rows at all:
its rows are added beside those of their buckets, and readers take the greatest
rank of each key. After ``MOST_ADDITIONS`` additions a bucket is rewritten as one.

Readers take the newest version file. Wherever a merge stops, they see either
the whole old table or the whole new one, and a merge that is run again gives
the same table. One writer per table is assumed.

Replaced bucket folders stay for one more merge, so reads planned before a
merge still work after it; then the process that wrote them removes them.
Folders left by an earlier process stay until somebody deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

BUCKET = "_bucket"
MOST_ADDITIONS = 16


def seq_bucket(rows_per_bucket: int) -> Callable[[], Column]:
    """Bucket of a record-number key: ``seq div rows_per_bucket``."""
    return lambda: F.expr(f"seq div {int(rows_per_bucket)}").cast("bigint")


def hash_bucket(cols: Sequence[str], n_buckets: int) -> Callable[[], Column]:
    """Bucket of a text key: a stable hash modulo ``n_buckets``."""
    return lambda: F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n_buckets)).cast("bigint")


class KeyedTable:
    """A Parquet table at ``path`` with unique ``keys``.

    ``rank`` (optional) names columns that decide between two versions of a
    key: the version with the greater ``struct(rank)`` wins, whether it is
    stored or incoming. Without ``rank``, incoming rows always win.
    """

    # Data folders written by this process, and its bucket folders that the
    # last merge of each table replaced.
    _written: set[str] = set()
    _replaced: dict[str, list[str]] = {}

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], bucket: Callable[[], Column],
                 rank: Sequence[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.bucket = bucket
        self.rank = list(rank) if rank else None

    # ---- reading -------------------------------------------------------

    def exists(self) -> bool:
        return self._version() > 0

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """The table's rows; with ``only``, those in the buckets of these ids."""
        return self._rows({b: f for b, f in self.buckets().items() if only is None or b in only})

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows with the given keys, read from their buckets alone."""
        keys = keys.select(*self.keys).distinct()
        # At most one id per bucket of the table, like the version file.
        wanted = {row[0] for row in keys.select(self._bucket()).distinct().collect()}
        return self._matching(self._rows({b: f for b, f in self.buckets().items() if b in wanted}), keys, "left_semi")

    def buckets(self) -> dict[int, list[str]]:
        """The data folders that hold each bucket of the current version."""
        version = self._version()
        if not version:
            return {}
        jvm = self.spark.sparkContext._jvm
        stream = self._fs().open(self._hadoop_path(self._version_file(version)))
        try:
            folders = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        buckets = defaultdict(list)
        for folder, held in folders.items():
            for bucket in held:
                buckets[bucket].append(folder)
        return dict(buckets)

    def _rows(self, buckets: dict[int, list[str]]) -> DataFrame:
        whole, added = [], []
        for bucket, folders in buckets.items():
            (whole if len(folders) == 1 else added).extend(self._bucket_path(f, bucket) for f in folders)
        parts = [self._files(whole)] if whole else []
        if added:
            parts.append(self._winners(self._files(added)))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def _files(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    # ---- writing -------------------------------------------------------

    def merge(self, upserts: DataFrame | None = None, deletes: DataFrame | None = None, few: bool = False) -> dict:
        """Upsert ``upserts`` (rows of the table schema) and delete the keys in
        ``deletes`` (a DataFrame holding the key columns). A key in both is
        upserted. Returns how many buckets were written and emptied. With ``few``,
        one task takes all upserts, which spares a small merge its shuffles."""
        current = self.buckets()
        if few and upserts is not None:
            upserts = upserts.coalesce(1)
        incoming = None if upserts is None else self._winners(upserts)
        if not current:
            if incoming is None:
                return {"buckets": 0, "emptied": 0}
            return self._commit(incoming, current, set(), few)
        if self.rank is not None and deletes is None:
            return self._add(incoming, current, few)
        # Both are used for the touched buckets and again for the new content.
        changes = [df.persist() for df in (incoming, None if deletes is None else
                                           deletes.select(*self.keys).distinct()) if df is not None]
        try:
            # At most one id per bucket of the table, like the version file.
            touched = {row[0] for df in changes
                       for row in df.select(self._bucket()).distinct().collect()}
            if not touched:
                return {"buckets": 0, "emptied": 0}
            kept = self._rows({b: folders for b, folders in current.items() if b in touched})
            if deletes is not None:
                kept = self._matching(kept, changes[-1], "left_anti")
            if incoming is None:
                new = kept
            elif self.rank is None:
                new = self._matching(kept, incoming, "left_anti").unionByName(incoming)
            else:
                new = self._winners(kept.unionByName(incoming))
            return self._commit(new, current, touched)
        finally:
            for df in changes:
                df.unpersist()

    def _bucket(self) -> Column:
        return F.coalesce(self.bucket(), F.lit(-1)).cast("bigint").alias(BUCKET)

    def _winners(self, incoming: DataFrame) -> DataFrame:
        cols = self.schema.names
        if self.rank is None:
            return incoming.dropDuplicates(self.keys).select(*cols)
        best = F.max(F.struct(*self.rank, *[F.col(c).alias(f"_v_{c}") for c in cols]))
        return (incoming.groupBy(*self.keys).agg(best.alias("_w"))
                        .select(*[F.col(f"_w._v_{c}").alias(c) for c in cols]))

    def _matching(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Rows whose key is in ``keys`` (left_semi) or isn't (left_anti); NULL key
        parts match NULL."""
        k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in self.keys])
        cond = F.lit(True)
        for c in self.keys:
            cond = cond & rows[c].eqNullSafe(k[f"_k_{c}"])
        return rows.join(k, cond, how)

    def _write(self, rows: DataFrame, one_task: bool = False) -> tuple[str, set[int]]:
        """Write rows, which may lie in one task already, to a new data folder;
        returns it and its buckets."""
        folder = f"data-{uuid.uuid4().hex}"
        self._written.add(f"{self.path}/{folder}")
        rows = rows.select("*", self._bucket())
        # One task per bucket, so every bucket is one file.
        ((rows if one_task else rows.repartition(BUCKET))
             .write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{self.path}/{folder}"))
        names = [s.getPath().getName() for s in
                 self._fs().listStatus(self._hadoop_path(f"{self.path}/{folder}"))]
        return folder, {int(n.removeprefix(BUCKET + "=")) for n in names if n.startswith(BUCKET + "=")}

    def _add(self, rows: DataFrame, current: dict[int, list[str]], one_task: bool) -> dict:
        """Publish ``rows`` beside the present ones, and rewrite buckets that have
        had enough additions."""
        folder, written = self._write(rows, one_task)
        if written:
            current = current | {b: [*current.get(b, []), folder] for b in written}
            self._publish(current)
        full = {b for b in written if len(current[b]) > MOST_ADDITIONS}
        if full:
            self._commit(self._rows({b: current[b] for b in full}), current, full)
        return {"buckets": len(written), "emptied": 0}

    def _commit(self, rows: DataFrame, current: dict[int, list[str]], touched: set[int], one_task: bool = False) -> dict:
        """Write ``rows`` as the new content of the touched buckets and publish it."""
        folder, written = self._write(rows, one_task)
        self._publish({b: f for b, f in current.items() if b not in touched} | {b: [folder] for b in written})
        self._clean([(b, f) for b in touched for f in current.get(b, [])])
        return {"buckets": len(written), "emptied": len(current.keys() & touched - written)}

    def _publish(self, buckets: dict[int, list[str]]) -> None:
        folders = defaultdict(list)
        for bucket, held in sorted(buckets.items()):
            for folder in held:
                folders[folder].append(bucket)
        target = self._version_file(self._version() + 1)
        draft = f"{self.path}/_versions/.{uuid.uuid4().hex}"
        out = self._fs().create(self._hadoop_path(draft), False)
        try:
            out.write(bytearray(json.dumps(folders).encode("utf-8")))
        finally:
            out.close()
        if not self._fs().rename(self._hadoop_path(draft), self._hadoop_path(target)):
            raise RuntimeError(f"can't publish {target}; does another writer use this table?")

    def _clean(self, replaced: list[tuple[int, str]]) -> None:
        for path in self._replaced.pop(self.path, []):
            self._fs().delete(self._hadoop_path(path), True)
        self._replaced[self.path] = [self._bucket_path(folder, bucket) for bucket, folder in replaced
                                     if f"{self.path}/{folder}" in self._written]

    # ---- files ---------------------------------------------------------

    def _version(self) -> int:
        """The number of the newest version file; 0 before the first merge."""
        folder = self._hadoop_path(f"{self.path}/_versions")
        if not self._fs().exists(folder):
            return 0
        names = [s.getPath().getName() for s in self._fs().listStatus(folder)]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}"

    def _bucket_path(self, folder: str, bucket: int) -> str:
        return f"{self.path}/{folder}/{BUCKET}={bucket}"

    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        return self._hadoop_path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
