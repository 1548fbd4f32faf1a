"""Groups of similar texts: a Jaccard join on word shingles with signature trees.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Equal sets are merged first. Sets that agree in
any of ``BANDS`` combinations of minimum hashes meet in a bucket; at the exact
threshold a pair misses all of them once in about 40 million cases, and more
similar pairs far less often. Within a bucket, a signature tree decides: its
nodes hold the OR of token bitmaps and the range of set sizes below them, and a
traversal of node pairs drops all whose largest possible overlap is too small.
What is left is compared exactly.

Only connectivity is wanted, so pairs that are already connected are skipped.
The first bands connect nearly all copies; later buckets are opened only if
they still hold several components. Large buckets are split into bounded cells
that together cover every pair of components.

Documents without words, or with null text, are linked with nothing. Rows with
the same id are one document. A row without an id takes the component of equal
texts, or null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path
from tidemark.llm.shingles import mix, shingle_sets

PERCENT = 75
BANDS, BAND_SIZE = 32, 3
FIRST_BANDS = 2
CELL_ROWS = 500
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * BAND_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FANOUT = 8


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band, combined from ``BAND_SIZE`` minimum hashes each."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[k:k + 4096, None] * _FACTORS).min(axis=0), out=low)
    keys = np.zeros(BANDS, dtype=np.uint64)
    for part in low.reshape(BANDS, BAND_SIZE).T:
        keys = mix(keys * np.uint64(31) + part)
    return keys


def _signatures(sets: list[np.ndarray], n_bits: int = 4096) -> np.ndarray:
    bits = np.zeros((len(sets), n_bits), dtype=bool)
    for k, s in enumerate(sets):
        bits[k, (s >> np.uint64(52)).astype(np.int64) % n_bits] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class SignatureTree:
    """Levels of nodes over sets in the given order; level 0 holds the sets."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray):
        sizes = np.array([len(s) for s in sets])
        bits = _signatures(sets)
        # Tokens beyond the first on each bit: they may overlap unseen.
        extra = sizes - np.bitwise_count(bits).sum(axis=1).astype(np.int64)
        self.levels = [(bits, sizes, sizes, extra, labels, labels)]
        while len(self.levels[-1][0]) > _FANOUT:
            bits, low, high, extra, first, last = self.levels[-1]
            cut = np.arange(0, len(bits), _FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(extra, cut),
                                np.minimum.reduceat(first, cut), np.maximum.reduceat(last, cut)))

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets that no bound excludes, in ascending order."""
        n = len(self.levels[-1][0])
        a, b = np.triu_indices(n)
        for depth in range(len(self.levels) - 1, -1, -1):
            kept = [self._possible(depth, a[k:k + 50_000], b[k:k + 50_000]) for k in range(0, len(a), 50_000)]
            keep = np.concatenate(kept) if kept else np.zeros(0, dtype=bool)
            a, b = a[keep], b[keep]
            if depth:
                child = np.arange(_FANOUT)
                a = (a[:, None, None] * _FANOUT + child[None, :, None] + 0 * child[None, None, :]).ravel()
                b = (b[:, None, None] * _FANOUT + child[None, None, :] + 0 * child[None, :, None]).ravel()
                n = len(self.levels[depth - 1][0])
                keep = (a <= b) & (b < n)
                a, b = a[keep], b[keep]
        keep = a < b
        a, b = a[keep], b[keep]
        order = np.lexsort((b, a))
        return a[order], b[order]

    def _possible(self, depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits, low, high, extra, first, last = self.levels[depth]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1) + np.minimum(extra[a], extra[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        # Of two sets, the shared part must be this share of both sizes together.
        enough = (100 + PERCENT) * overlap >= PERCENT * (low[a] + low[b])
        one_label = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
        return enough & ~one_label


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    if len(a) > len(b):
        a, b = b, a
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def link_labels(sets: list[np.ndarray], labels: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (larger, smaller) of labels that links between their sets connect."""
    order = np.lexsort(([len(s) for s in sets], labels))
    sets, labels = [sets[k] for k in order], labels[order]
    a, b = SignatureTree(sets, labels).candidates()
    group = labels.copy()
    cuts = np.flatnonzero(np.diff(a)) + 1
    for others in np.split(np.arange(len(a)), cuts) if len(a) else []:
        x = int(a[others[0]])
        for y in b[others].tolist():
            if group[x] != group[y] and similar(sets[x], sets[y]):
                low, high = sorted((group[x], group[y]))
                group[group == high] = low
    changed = group != labels
    return sorted(set(zip(labels[changed].tolist(), group[changed].tolist())))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the smallest node reachable, for every node
    of ``edges`` (a, b with a > b) but the components' own smallest ones.

    Neighbours are hooked to the smallest one in turn from above and from below
    until nothing changes, which takes a logarithmic number of steps. The smallest
    neighbours are written before they are joined, so that the join can split a
    node with very many neighbours over tasks."""
    edges = materialize(spark, edges.distinct(), "edges")
    state = None
    while True:
        new = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        state = new
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = materialize(spark, both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")),
                          "smallest-neighbours")
        down = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = materialize(spark, down, "edges-down")
        low = materialize(spark, down.groupBy("a").agg(F.min("b").alias("m")), "smallest-neighbours")
        hooked = (down.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .unionByName(low.select("a", F.col("m").alias("b"))))
        edges = materialize(spark, hooked.distinct(), "edges")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            sets = shingle_sets(part.column(1))
            prints = np.array([[s.sum(), mix(s ^ np.uint64(0x5555)).sum()] for s in sets], dtype=np.uint64).view(np.int64)
            keys = pa.array([band_keys(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]),
                 pa.array(prints[:, 1]), keys], names=["doc_id", "n_shingles", "print1", "print2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column(1))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["rep", "shingles"])


def _link_cell(rows: pa.Table) -> pa.Table:
    sets = [np.asarray(s.values).view(np.uint64) for s in rows.column("shingles").combine_chunks()]
    a, b = zip(*(link_labels(sets, rows.column("component").to_numpy()) or [((), ())]))
    return pa.table({"a": pa.array([x for x in a if x != ()], pa.int64()),
                     "b": pa.array([x for x in b if x != ()], pa.int64())})


def _cells(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Deals the members of buckets into cells of bounded size.

    Rows of a bucket's most frequent component need no comparison with each
    other: each lies in one part, and the other rows visit all parts. Those
    other rows also meet each other, again part by part."""
    sized = (members.join(buckets, ["band", "key"])
             .withColumn("main", F.col("component") == F.col("largest"))
             .withColumn("mains", F.ceil(F.col("n_main") / CELL_ROWS).cast("int"))
             .withColumn("rests", F.greatest(F.lit(1), F.ceil((F.col("n") - F.col("n_main")) / CELL_ROWS)).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("rep"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("rests"))).cast("int")))
    cells = F.expr(f"""CASE WHEN n <= {CELL_ROWS} THEN array(struct(0 AS kind, 0 AS x, 0 AS y))
        WHEN main THEN transform(sequence(0, rests - 1), q -> struct(0 AS kind, part AS x, q AS y))
        ELSE concat(transform(sequence(0, mains - 1), p -> struct(0 AS kind, p AS x, part AS y)),
                    transform(sequence(0, rests - 1), q -> struct(1 AS kind, least(part, q) AS x, greatest(part, q) AS y)))
        END""")
    return sized.select("band", "key", "rep", "component", F.explode(cells).alias("cell"))


def _first_cells(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Deals members into cells that share only the bucket's smallest row, which
    connects most copies in one pass, however many there are."""
    parts = members.join(buckets, ["band", "key"]).withColumn("parts", F.ceil(F.col("n") / CELL_ROWS).cast("int"))
    own = F.array(F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
    cell = F.explode(F.when(F.col("rep") == F.col("lowest"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own))
    return parts.select("band", "key", "rep", "component", cell.alias("cell"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (set size) and ``component_id`` (the smallest
    id reachable by links, or the document's own) for every document."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(spark, texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>"), "text-sketches")
    same = ["n_shingles", "print1", "print2"]
    groups = materialize(spark, sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands")).where("rep IS NOT NULL"), "equal-texts")
    keyed = groups.select("rep", F.posexplode("bands").alias("band", "key"))
    crowded = keyed.groupBy("band", "key").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b")
    crowded = materialize(spark, crowded.select("band", "key"), "crowded-buckets")
    members = materialize(spark, keyed.join(crowded, ["band", "key"]), "text-buckets")
    wanted = materialize(spark, members.select(F.col("rep").alias("doc_id")).distinct(), "similar-candidates")
    sets = materialize(spark, texts.join(wanted, "doc_id").mapInArrow(_sets, "rep long, shingles array<long>"),
                       "shingle-sets")
    known = wanted.select(F.col("doc_id").alias("rep"), F.col("doc_id").alias("component"))
    for first in (True, False):
        rows = members.where(F.col("band") < FIRST_BANDS) if first else members
        rows = rows.join(known, "rep")
        per_part = rows.groupBy("band", "key", "component").agg(
            F.count("*").alias("n"), F.min("rep").alias("lowest"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("mark"))
        buckets = per_part.groupBy("band", "key").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"), F.min("lowest").alias("lowest"),
            F.sum("mark").alias("mark"), F.count("*").alias("parts")).where("parts > 1")
        # Bands often repeat a bucket; one of each kind is enough.
        buckets = buckets.groupBy("n", "mark").agg(F.min(F.struct("band", "key", "top", "lowest")).alias("b")).select(
            "b.band", "b.key", "n", "b.lowest", F.col("b.top.n").alias("n_main"), F.col("b.top.component").alias("largest"))
        cells = (_first_cells if first else _cells)(buckets, rows).join(sets, "rep")
        links = cells.groupBy("band", "key", "cell").applyInArrow(_link_cell, "a long, b long")
        merged = connected_components(spark, links)
        known = materialize(spark, known.join(merged, F.col("component") == F.col("node"), "left").select(
            "rep", F.coalesce("smallest", "component").alias("component")), "components")
    named = groups.select(*same, "rep").join(known, "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component"))
    return sketches.drop("bands").join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_texts_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_texts(spark.read.parquet(table_path(tables_dir, "documents")))
