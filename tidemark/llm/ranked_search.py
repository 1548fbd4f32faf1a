"""Ranked search: the best documents for each of a set of query texts.

A document's score adds, over the terms of the query, a weight for how rare the
term is times a share that grows with its occurrences and shrinks with the length
of the document (BM25, in whole numbers).

Documents are first reduced to the terms that queries have. Each task then builds
trees of its documents: their terms, most frequent first, are paths, so documents
with the same common terms share nodes. The largest occurrence count of each term
below a node and the smallest length there bound every score in its subtree. The
search goes down the best branches first, for all queries together, and leaves a
branch as soon as no query could find one of its best documents there.

Terms are runs of ASCII letters and digits and all other characters beyond ASCII;
only A-Z are lower-cased. Null and empty texts have no terms: such documents are
not counted and such queries find nothing. Repeated rows are documents of their
own. Equal scores go by ascending ``doc_id``, null last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path
from tidemark.operators.ranking import top_k_per_group

BEST = 20
# Queries go to the tasks in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
TREE_DOCS = 8192
LEAF_DOCS = 32
_BETWEEN = r"[\x00-/:-@\[-`{-\x7f]+"


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text; an empty string can stand at either end."""
    # Lower-cased before the cast: Arrow garbles the lower case of a slice that was cast.
    return pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string()), _BETWEEN)


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text the number of all its terms; and for each text and term of
    ``terms`` in it, in order, the text's place, the term's place and its count."""
    words = split_terms(texts)
    text = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    flat = words.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    place = pc.fill_null(pc.index_in(flat, value_set=terms), -1).to_numpy().astype(np.int64)
    known = place >= 0
    pairs, count = np.unique(text[known] * max(1, len(terms)) + place[known], return_counts=True)
    return (np.bincount(text[real], minlength=len(texts)), *np.divmod(pairs, max(1, len(terms))), count)


def share(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * tf) // (1000 * tf + 12 * m)


class Queries:
    """The terms of all queries of a block, by rank from the most frequent, and for
    each term the queries that have it with their weights."""

    def __init__(self, query: np.ndarray, rank: np.ndarray, weight: np.ndarray, n_queries: int, n_terms: int):
        order = np.argsort(rank, kind="stable")
        self.query, self.term, self.weight = query[order], rank[order], weight[order]
        self.n, self.n_terms = n_queries, n_terms
        self.first = np.searchsorted(self.term, np.arange(n_terms + 1))

    def among(self, alive: np.ndarray) -> Queries:
        """Only the ``alive`` queries, under new numbers in the same order."""
        kept = alive[self.query]
        number = np.cumsum(alive) - 1
        return Queries(number[self.query[kept]], self.term[kept], self.weight[kept], int(alive.sum()), self.n_terms)

    def scores(self, doc: np.ndarray, term: np.ndarray, part: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores of documents (rows) for queries, from the share of each term."""
        low, count = self.first[term], self.first[term + 1] - self.first[term]
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        out = np.zeros(n_docs * self.n, dtype=np.int64)
        np.add.at(out, np.repeat(doc, count) * self.n + self.query[entry], np.repeat(part, count) * self.weight[entry])
        return out.reshape(n_docs, self.n)


class Best:
    """The best documents found so far for each query."""

    def __init__(self, n_queries: int, size: int):
        self.size = size
        self.rows = np.zeros((0, 3), dtype=np.int64)  # query, score, document's order
        self.least = np.ones(n_queries, dtype=np.int64)  # a document needs this score to matter

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.column_stack([query, score, doc])])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[place < self.size]
        full = rows[place == self.size - 1]
        self.least[full[:, 0]] = full[:, 1]


class TermTree:
    """Documents whose terms, by rank, are the paths of a tree. Its nodes are ranges
    of the documents in the order of their paths."""

    def __init__(self, doc: np.ndarray, rank: np.ndarray, tf: np.ndarray, m: np.ndarray):
        """``doc`` ascends, and so does ``rank`` within each document."""
        first = np.searchsorted(doc, np.arange(len(m) + 1))
        raw = rank.astype(">u4").tobytes()
        paths = [raw[4 * a:4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        self.order = np.array(sorted(range(len(m)), key=paths.__getitem__), dtype=np.int64)
        size = np.diff(first)[self.order]
        self.first = np.concatenate([[0], np.cumsum(size)])
        entry = np.repeat(first[self.order] - self.first[:-1], size) + np.arange(self.first[-1])
        self.term, self.tf, self.m = rank[entry], tf[entry], m[self.order]

    def bound(self, low: int, high: int, queries: Queries) -> np.ndarray:
        """No document of the range scores higher than this for any query."""
        a, b = self.first[low], self.first[high]
        most = np.zeros(queries.n_terms, dtype=np.int64)
        np.maximum.at(most, self.term[a:b], self.tf[a:b])
        term = np.flatnonzero(most)
        return queries.scores(np.zeros_like(term), term, share(most[term], self.m[low:high].min()), 1)[0]

    def children(self, low: int, high: int, depth: int) -> Iterator[tuple[int, int, int]]:
        """Ranges of documents with the same next term. Small neighbours stay together."""
        at = self.first[low:high] + depth
        ends = at >= self.first[low + 1:high + 1]
        following = np.where(ends, -1, self.term[np.minimum(at, len(self.term) - 1)])
        cuts = [*(np.flatnonzero(np.diff(following)) + low + 1).tolist(), high]
        start = previous = low
        for cut in cuts:
            if cut - start > LEAF_DOCS and previous > start:
                yield start, previous, depth
                start = previous
            if cut - start > LEAF_DOCS:
                yield start, cut, depth + 1
                start = cut
            previous = cut
        if start < high:
            yield start, high, depth

    def search(self, queries: Queries, best: Best, doc_order: np.ndarray) -> None:
        """Adds this tree's documents to ``best``. ``doc_order`` numbers documents."""
        stack = [(0, len(self.m), 0, np.ones(queries.n, dtype=bool), self.bound(0, len(self.m), queries))]
        while stack:
            low, high, depth, alive, bound = stack.pop()
            alive = alive & (bound >= best.least)
            if not alive.any():
                continue
            ids = np.flatnonzero(alive)
            part = queries.among(alive)
            same_path = (depth >= np.diff(self.first[low:high + 1])).all()
            if high - low <= LEAF_DOCS or same_path:
                for k in range(low, high, LEAF_DOCS):
                    self._score(k, min(high, k + LEAF_DOCS), part, ids, best, doc_order)
                continue
            below = []
            for a, b, deeper in self.children(low, high, depth):
                limit = np.zeros(queries.n, dtype=np.int64)
                limit[ids] = self.bound(a, b, part)
                below.append((a, b, deeper, alive, limit))
            stack += sorted(below, key=lambda node: int(node[4].sum()))  # the most promising comes last

    def _score(self, low: int, high: int, part: Queries, ids: np.ndarray, best: Best, doc_order: np.ndarray) -> None:
        a, b = self.first[low], self.first[high]
        doc = np.repeat(np.arange(high - low), np.diff(self.first[low:high + 1]))
        scores = part.scores(doc, self.term[a:b], share(self.tf[a:b], self.m[low:high][doc]), high - low)
        row, query = np.nonzero(scores >= best.least[ids])
        if len(row):
            best.add(ids[query], scores[row, query], doc_order[self.order[low + row]])


def _search_block(docs: DataFrame, items: list[tuple[int, str | None]], best: int) -> DataFrame:
    """``item`` (a place in ``items``), ``doc_id`` and ``score`` of each task's best."""
    spark = docs.sparkSession
    texts = pa.array([text for _, text in items], pa.large_string())
    terms = pc.unique(split_terms(texts).flatten())
    terms = terms.filter(pc.not_equal(terms, ""))
    shared = spark.sparkContext.broadcast(terms)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                n, doc, term, tf = count_terms(part.column(1), shared.value)
                first = pa.array(np.searchsorted(doc, np.arange(len(n) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.ListArray.from_arrays(first, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(first, pa.array(tf, pa.int32()))], names=["doc_id", "n", "terms", "tf"])

    reduced = materialize(spark, docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                          .mapInArrow(reduce, "doc_id long, n long, terms array<int>, tf array<int>"), "query-terms")
    n_docs, n_terms = reduced.where("n > 0").select(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = reduced.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(terms), dtype=np.int64)
    df[counted["term"].to_numpy()] = counted["count"].to_numpy()
    rank = np.empty(len(terms), dtype=np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    _, query, term, repeats = count_terms(texts, terms)
    queries = Queries(query, rank[term], weight[term] * repeats, len(items), len(terms))
    known = spark.sparkContext.broadcast((queries, rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rank = known.value
        top, ids = Best(queries.n, best), np.zeros((0, 2), dtype=np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(k, TREE_DOCS)
                size = part.column(2).value_lengths().to_numpy()
                doc = np.repeat(np.arange(len(size)), size)
                term, tf = rank[part.column(2).flatten().to_numpy()], part.column(3).flatten().to_numpy().astype(np.int64)
                order = np.lexsort((term, doc))
                m = 75 + 25 * part.column(1).to_numpy() * n_docs // max(1, n_terms)
                # Documents are numbered by id, so that ties go to the smaller one.
                new = np.column_stack([part.column(0).is_null().to_numpy(zero_copy_only=False),
                                       part.column(0).fill_null(0).to_numpy()])
                used = np.unique(top.rows[:, 2])
                top.rows[:, 2] = np.searchsorted(used, top.rows[:, 2])
                ids = np.concatenate([ids[used], new])
                by_id = np.lexsort((ids[:, 1], ids[:, 0]))
                number = np.empty(len(ids), dtype=np.int64)
                number[by_id] = np.arange(len(ids))
                top.rows[:, 2] = number[top.rows[:, 2]]
                ids = ids[by_id]
                TermTree(doc, term[order], tf[order], m).search(queries, top, number[len(used):])
        if len(top.rows):
            query, score, doc = top.rows.T
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(ids[doc, 1], mask=ids[doc, 0] == 1), pa.array(score)],
                names=["item", "doc_id", "score"])

    return reduced.mapInArrow(search, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``best`` documents
    (doc_id, text) with a score above 0 for every item (item_id, text)."""
    spark = docs.sparkSession
    n_bytes = items.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = n_bytes // BLOCK_BYTES + 1
    dealt = materialize(spark, items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string"),
        F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).alias("block")), "search-items")
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(n_blocks):
        rows = [(r["item_id"], r["text"]) for r in dealt.where(F.col("block") == block).collect()]
        ids = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(rows)], "item long, item_id long")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        top = top_k_per_group(_search_block(docs, rows, best), ["item"], order, best, "rank")
        found = found.unionByName(top.join(F.broadcast(ids), "item").select(found.columns))
    return found


def ranked_search_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return ranked_search(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.read.parquet(table_path(tables_dir, "benchmark")))
