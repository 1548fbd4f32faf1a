"""From raw documents to a training corpus.

Each stage takes the documents that the one before it kept, and its decisions
take effect: toxic documents go, one document of each group of similar texts
stays, documents that contain benchmark items go, sources are repeated or
thinned to their target weights, and the token archive is written.

Stages decide on rows, not on ids, which may be missing or repeated. All columns of
the documents pass through unchanged. Null and empty texts are never toxic, similar
to others or leaked; they stay, and are archived as empty documents. An empty table
gives an empty archive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path
from tidemark.llm import benchmark_leaks, mixing, similar_texts, token_archive, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't mark as toxic."""
    chain = toxicity.fit_on_labels(spark, docs, sf_dir)
    return toxicity.score_toxicity(docs, chain).where(~F.col("toxicity.toxic")).select("doc.*")


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents, each as ``doc`` with a ``row_key``, since ids can be missing or
    repeated, and their texts with that key as id. Written, so that keys stay."""
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_key"))
    rows = materialize(spark, rows, "numbered-documents")
    return rows, rows.select(F.col("row_key").alias("doc_id"), "doc.text")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of similar texts, the one with the smallest id."""
    rows, texts = _numbered(spark, docs)
    groups = similar_texts.similar_texts(texts).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = (groups.join(rows.select("row_key", "doc.doc_id"), "row_key").groupBy("component_id")
            .agg(F.min(order).alias("first")).select("first.row_key"))
    return rows.join(materialize(spark, kept, "kept-documents"), "row_key", "left_semi").select("doc.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    rows, texts = _numbered(spark, docs)
    leaks = benchmark_leaks.find_leaks(texts, spark.read.parquet(table_path(sf_dir, "benchmark")))
    leaked = materialize(spark, leaks.select(F.col("doc_id").alias("row_key")).distinct(), "leaked-documents")
    return rows.join(leaked, "row_key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token archive of the corpus, as read back from its files."""
    return token_archive.tokenized_digest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar texts", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", mix_sources),
    ("token archive", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each to the written result of
    the one before."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
