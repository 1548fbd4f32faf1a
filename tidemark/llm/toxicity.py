"""Toxicity by a classifier chain of linear models over words and word stems.

Categories are predicted in a fixed order. Each has a sparse logistic
regression over the words of a text and over the probabilities of all earlier
categories. While the chain is trained, those probabilities come from models
that have not seen the row (out-of-fold), so later models don't learn to trust
an overconfident input. The out-of-fold probabilities of the last category
also give its cut: the one with the best F1.

The models are fitted on a bounded sample of labelled rows and applied to all
documents where they lie. Null or empty text has no words. Rows with a null
label are not used for training; of repeated labels all count. Without labelled
rows, or with one class only, nothing is marked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path

FOLDS = 3
SAMPLE_ROWS = 8_000
STEM = 6
_WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """The distinct words, and the stems that begin one or several of them."""
    words = set(_WORD.findall((text or "").lower()))
    stems = Counter([w[:STEM] for w in words if len(w) > STEM])
    return words.union([f"{s}*" for s in stems], [f"{s}**" for s, n in stems.items() if n > 1])


@dataclass
class LinearModel:
    """Weights of features, of the earlier categories, and a constant."""

    words: dict[str, float]
    earlier: list[float]
    constant: float


@dataclass
class Chain:
    categories: list[str]
    models: list[LinearModel]
    cut: float

    def probabilities(self, text: str | None) -> list[float]:
        features, out = text_features(text), []
        for m in self.models:
            z = m.constant + sum(w * p for w, p in zip(m.earlier, out))
            z += sum([m.words[f] for f in features & m.words.keys()])
            out.append(float(1 / (1 + np.exp(-min(max(z, -30), 30)))))
        return out


def fit_logistic(rows: np.ndarray, columns: np.ndarray, n_columns: int, earlier: np.ndarray, labels: np.ndarray,
                 penalty: float = 0.0002, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression with an L1 penalty on words, by
    accelerated proximal gradient steps. ``rows`` and ``columns`` say which row
    has which word. Returns word weights, then those of ``earlier`` and 1."""
    n = len(labels)
    dense = np.column_stack([earlier, np.ones(n)])

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=w[columns], minlength=n) + dense @ w[n_columns:]

    def back(r: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(columns, weights=r[rows], minlength=n_columns), dense.T @ r])

    v = np.ones(n_columns + dense.shape[1])
    for _ in range(10):
        v = back(forward(v / np.linalg.norm(v)))
    step = 4 * n / (np.linalg.norm(v) * 1.1)
    w = ahead = np.zeros_like(v)
    t = 1.0
    for _ in range(steps):
        z = np.clip(forward(ahead), -30, 30)
        new = ahead - step * back(1 / (1 + np.exp(-z)) - labels) / n
        new[:n_columns] = np.sign(new[:n_columns]) * np.maximum(np.abs(new[:n_columns]) - step * penalty, 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / t_new * (new - w)
        w, t = new, t_new
    return w


def best_cut(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on marking rows has the best F1, but at least
    twice the share of positive rows (0.5 at most), so that a chain which has
    learned nothing marks nothing."""
    order = np.argsort(-probabilities, kind="stable")
    p, hits = probabilities[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + labels.sum())
    after = np.append(p[1:], 0.0)
    k = int(np.argmax(np.where(after < p, f1, -1)))
    return max(float((p[k] + after[k]) / 2), min(0.5, 2 * float(labels.mean())))


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS,
                least_rows: int = 5, largest_share: float = 0.2) -> Chain | None:
    """Fits a chain on ``labels`` (doc_id and one 0/1 column per category).

    The sample is the ``sample_rows`` labelled rows with the smallest hashed
    ids. Features in under ``least_rows`` sampled texts, or in more than
    ``largest_share`` of them, are left out."""
    spark = docs.sparkSession
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    chosen = materialize(spark, known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "toxicity-labels")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(text_features(t)) for t in batch.column(1).to_pylist()],
                                           pa.list_(pa.string()))], names=["doc_id", "features"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen.select("doc_id").distinct(), "doc_id")
    found = materialize(spark, texts.mapInArrow(features, "doc_id long, features array<string>")
                        .select("doc_id", F.explode("features").alias("feature")), "toxicity-features")
    usual = found.groupBy("feature").agg(F.count("*").alias("n")).where(
        (F.col("n") >= least_rows) & (F.col("n") <= largest_share * chosen.count()))
    usual = materialize(spark, usual.select("feature", F.xxhash64("feature").alias("key")), "toxicity-words")
    # Only numbers of the bounded sample reach the driver, besides the words once.
    pairs = found.join(usual, "feature").select("doc_id", "key").toArrow().to_pandas()
    names = usual.toArrow().to_pydict()
    names = dict(zip(names["key"], names["feature"]))
    known = chosen.toPandas()
    y = known[categories].to_numpy()
    if not len(y) or (y.min(axis=0) == y.max(axis=0)).any():
        return None
    words, columns = np.unique(pairs["key"].to_numpy(), return_inverse=True)
    known["row"] = np.arange(len(known))
    pairs["column"] = columns
    pairs = pairs.merge(known[["doc_id", "row"]], on="doc_id")
    rows, columns = pairs["row"].to_numpy(), pairs["column"].to_numpy()
    fold = np.random.default_rng(0).permutation(len(y)) % FOLDS
    models, unseen = [], np.zeros((len(y), 0))
    for k in range(len(categories)):
        w = fit_logistic(rows, columns, len(words), unseen, y[:, k])
        kept = np.flatnonzero(w[:len(words)])
        models.append(LinearModel({names[k]: x for k, x in zip(words[kept].tolist(), w[kept].tolist())},
                                  w[len(words):-1].tolist(), float(w[-1])))
        p = np.empty(len(y))
        for f in range(FOLDS):
            seen = fold != f
            place = np.cumsum(seen) - 1
            use = seen[rows]
            w = fit_logistic(place[rows[use]], columns[use], len(words), unseen[seen], y[seen, k])
            z = (np.bincount(rows, weights=w[columns], minlength=len(y))
                 + np.column_stack([unseen, np.ones(len(y))]) @ w[len(words):])
            p[~seen] = 1 / (1 + np.exp(-np.clip(z[~seen], -30, 30)))
        unseen = np.column_stack([unseen, p])
    return Chain(categories, models, best_cut(unseen[:, -1], y[:, -1]))


def score_toxicity(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """Adds ``toxicity``, a struct of the probability per category and the
    decision ``toxic``, to the columns ``doc`` (the whole row) of the result."""
    rows = docs.select(F.struct("*").alias("doc"))
    if chain is None:
        return rows.select("doc", F.struct(F.lit(False).alias("toxic")).alias("toxicity"))
    model = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.probabilities(t) for t in texts], columns=model.value.categories)

    scored = rows.withColumn("p", score("doc.text"))
    return scored.select("doc", F.struct(
        (F.col("p")[chain.categories[-1]] >= chain.cut).alias("toxic"), "p.*").alias("toxicity"))


def fit_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Chain | None:
    """The chain of the labels table: low quality first, then toxicity."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return train_chain(docs, labels.select("doc_id", (1 - F.col("quality")).alias("p_low_quality"),
                                           F.col("toxic").alias("p_toxic")), ["p_low_quality", "p_toxic"])


def toxicity_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: the decision and its probabilities."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = score_toxicity(docs.select("doc_id", "text"), fit_on_labels(spark, docs, tables_dir))
    return scored.select("doc.doc_id", "toxicity.*")
