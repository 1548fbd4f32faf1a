"""Exact nearest neighbours by cosine with a block matrix join.

Query and candidate vectors are dealt into bounded blocks, and every query
block meets every candidate block once. There the unit vectors, rounded to
8-bit integers, are multiplied as one tile. The rounding errors are known, so
each product gives a lower and an upper bound of the cosine. Only pairs whose
upper bound reaches the k-th best lower bound are computed again from the
original vectors in double precision, and a heap keeps the best k per query.

Vectors that are null, empty, zero, or hold a null or non-finite component
take no part, and so do rows without an id. Only vectors of equal length are
compared. Ties go to the smaller id. Repeated ids count as separate vectors,
but never as neighbours of the same id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.catalog import table_path

FOUND = "query_id long, vec_id long, score double"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in ascending order of id."""
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], values.reshape(len(ids), -1)[order]


def _quantized(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row, and the length of its error."""
    scale = np.abs(unit).max(axis=1) / 127
    tile = np.rint(unit / scale[:, None]).astype(np.int8)
    return tile, scale, np.linalg.norm(unit - tile * scale[:, None], axis=1)


def _repeats_beyond(vectors: np.ndarray, keep: int) -> np.ndarray:
    """Marks copies of a vector after its first ``keep``: ties go to smaller
    ids, so these can't be among a query's nearest."""
    _, group = np.unique(vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    first = np.searchsorted(group[order], group[order])
    beyond = np.empty(len(group), dtype=bool)
    beyond[order] = np.arange(len(group)) - first >= keep
    return beyond


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """The k nearest candidates of each query within one pair of blocks."""
    keep = ~_repeats_beyond(np.ascontiguousarray(vectors), k + 1)
    ids, vectors = ids[keep], vectors[keep].astype(np.float64)
    queries = queries.astype(np.float64)
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    tile, scale, error = _quantized(vectors / norms[:, None])
    query_tile, query_scale, query_error = _quantized(queries / query_norms[:, None])
    columns = tile.astype(np.float32).T
    found = []
    for start in range(0, len(query_ids), 256):
        part = slice(start, start + 256)
        # Sums of 8-bit products are exact in single precision up to 1,040 components.
        kind = np.float32 if tile.shape[1] <= 1040 else np.float64
        about = (query_tile[part].astype(kind) @ columns.astype(kind)).astype(np.float64)
        about *= query_scale[part, None] * scale[None, :]
        slack = query_error[part, None] + (1 + query_error[part, None]) * error[None, :] + 1e-12
        about[query_ids[part, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            floor = -np.partition(-(about - slack), k - 1, axis=1)[:, k - 1]
        else:
            floor = np.full(len(about), -np.inf)
        rows, cols = np.nonzero((about + slack >= floor[:, None]) & (about > -np.inf))
        exact = np.empty(len(rows))
        for a in range(0, len(rows), 50_000):
            r, c = rows[a:a + 50_000] + start, cols[a:a + 50_000]
            exact[a:a + 50_000] = (queries[r] * vectors[c]).sum(axis=1) / (query_norms[r] * norms[c])
        for r, a, b in zip(*_runs(rows)):
            best = heapq.nsmallest(k, zip((-exact[a:b]).tolist(), ids[cols[a:b]].tolist()))
            found += [(int(query_ids[start + r]), vec_id, -negative) for negative, vec_id in best]
    return found


def _runs(rows: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    values, first = np.unique(rows, return_index=True)
    return values.tolist(), first.tolist(), [*first[1:].tolist(), len(rows)]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = 4096,
                       candidate_block: int = 16384) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns query_id, rank, vec_id
    and score (cosine), ranks from 1."""
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("asks"))
            .where("""vec_id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)
                      AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
            .withColumn("length", F.size("vector")))
    counts = rows.agg(F.count_if("asks").alias("queries"), F.count("*").alias("all")).first()
    down, across = (max(1, -(-n // size)) for n, size in
                    ((counts["queries"], query_block), (counts["all"], candidate_block)))
    own = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").select(own(down, 1).alias("i"), every(across).alias("j"), "length", "vec_id", "vector")
    candidates = rows.select(own(across, 2).alias("j"), every(down).alias("i"), "length", "vec_id", "vector")

    def join(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        found = []
        if query_rows.num_rows and candidate_rows.num_rows:
            found = nearest_in_tile(*_matrix(query_rows), *_matrix(candidate_rows), k)
        q, v, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()),
                         "score": pa.array(s, pa.float64())})

    cell = ["i", "j", "length"]
    found = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(join, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
