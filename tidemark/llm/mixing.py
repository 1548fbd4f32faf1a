"""Mixing document sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the text,
divided by its present share. Each document is then repeated as often as a
Poisson distribution with that mean says, inverted at a uniform number hashed
from the document, and the copies are shuffled over all partitions. The same
seed always gives the same mixture, whatever the partitioning.

A null source is a source of its own. Null or empty text adds nothing to a
source's size; a source without any text, or without a target weight, is left
out. Equal rows repeat equally often. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path

# A larger mean is drawn as a sum of independent draws of at most this mean,
# which has the same distribution and keeps the tables below short.
_LARGEST_MEAN = 8.0
_TABLE_LENGTH = 64


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text per source, over all documents."""
    return docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights proportional to size to the power ``exponent``: 1 keeps
    the present shares, 0 makes all sources equal."""
    return sizes.where("size > 0").select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Per source the number of draws and the cumulative distribution of one.

    The expected length of the mixture equals that of the input."""
    both = (sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"))
            .where("s.size > 0 AND w.weight > 0").select("s.source", "s.size", "w.weight"))
    total = both.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    # Terms of the Poisson distribution: mean^k * exp(-mean) / k!, summed up.
    terms = F.expr(f"""transform(sequence(0, {_TABLE_LENGTH}), k ->
        exp(k * ln(mean) - mean - aggregate(sequence(1, greatest(k, 1)), 0D, (a, i) -> a + ln(i))))""")
    summed = F.expr("""transform(sequence(1, size(terms)), n ->
        aggregate(slice(terms, 1, n), 0D, (a, t) -> a + t))""")
    return (both.join(total).withColumn("rate", rate)
            .withColumn("draws", F.ceil(F.col("rate") / _LARGEST_MEAN).cast("int"))
            .withColumn("mean", F.col("rate") / F.col("draws"))
            .withColumn("terms", terms)
            .select(F.col("source").alias("rate_source"), "rate", "draws", summed.alias("cumulative")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """Repeats or drops documents so that sources reach their target weights.

    ``weights`` has ``source`` and ``weight``; without it, sources are tempered.
    Returns rows with the columns of ``docs``, in random order."""
    spark = docs.sparkSession
    sizes = materialize(spark, source_sizes(docs), "source-sizes")
    rates = materialize(spark, repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights),
                        "source-rates")
    row = docs.select(F.struct("*").alias("doc"))
    identity = f"xxhash64({seed}, doc.doc_id, doc.source, doc.text)"
    # 52 hashed bits, centred, give a uniform number strictly between 0 and 1.
    copies = F.expr("""aggregate(sequence(1, draws), 0, (n, i) -> n + size(filter(cumulative, c ->
        c < (shiftrightunsigned(xxhash64(identity, i), 12) + 0.5D) / 4503599627370496D)))""")
    return (row.withColumn("identity", F.expr(identity))
            .join(rates, F.expr("doc.source <=> rate_source"))
            .withColumn("copies", copies).where("copies > 0")
            .select("doc", "identity", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("place", F.xxhash64("identity", "copy", F.lit("place")))
            .repartition("place").sortWithinPartitions("place")
            .select("doc.*"))


def mix_sources_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that small sources gain and large ones lose."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
