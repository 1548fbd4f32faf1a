"""Repeated runs of lines, found with a suffix array over line ids.

Every position of a document begins a suffix of lines. Prefix doubling sorts
all suffixes of the corpus: ranks by the first line, then by the first two
lines as pairs of ranks, then four, and so on. Suffixes that begin with the
same run are neighbours in this order and form an interval with that common
prefix; the first one in the corpus stays, and the run is deleted at all others.

A run counts from ``least_words`` words on, so that short lines that recur by
chance stay. Of each line, the shortest run that begins there and the shortest
that ends there are compared. Together they cover every longer repeat from its
first to its last line, so sorting ends once prefixes are that long. Lines that
occur once can't be part of a repeat and leave the sort early.

Blank lines have no words: they are skipped in runs and never deleted. Null
text stays null. Rows that share an id are documents of their own, in the order
that they are read in, and a row without an id keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path

LEAST_WORDS = 5
DOC = ["doc_id", "row"]


def _ranked(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replaces ``keys`` by ``rank``, their place in sorted order, and drops
    rows whose keys occur once. Counting first keeps frequent keys small."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranks = materialize(spark, repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("place", F.monotonically_increasing_id()), "line-ranks")
    return materialize(spark, rows.join(ranks, keys).drop(*keys).withColumnRenamed("place", "rank"), "line-suffixes")


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``row``, ``line`` (from 0) and ``n_lines``, where the run of that
    many lines with words repeats an earlier one. ``docs`` has a ``row`` number that
    tells rows with the same ``doc_id`` apart."""
    spark = docs.sparkSession

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                out, sizes = [[], [], [], [], []], []
                for doc_id, row, text in zip(*(c[k:k + 1000].to_pylist() for c in batch.columns)):
                    full = [(line, n) for line in text.split("\n") if (n := len(line.split()))]
                    total = np.cumsum([0] + [n for _, n in full])
                    place = np.arange(len(full))
                    ends = np.searchsorted(total, total[:-1] + least_words)
                    starts = np.searchsorted(total, total[1:] - least_words, side="right") - 1
                    # Where too few words follow or precede a line, it has no such run.
                    runs = np.unique(np.concatenate([
                        np.column_stack([place, ends - place])[ends < len(total)],
                        np.column_stack([starts, place + 1 - starts])[starts >= 0]]) @ [least_words + 1, 1])
                    out[0] += [doc_id] * len(full)
                    out[1] += [row] * len(full)
                    out[2] += range(len(full))
                    out[3] += [xxhash.xxh3_128_digest(line.encode()) for line, _ in full]
                    out[4] += (runs % (least_words + 1)).tolist()
                    sizes += np.bincount(runs // (least_words + 1), minlength=len(full)).tolist()
                columns = [pa.array(c, t) for c, t in zip(
                    out, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32()))]
                columns[4] = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + sizes), pa.int32()), columns[4])
                yield pa.RecordBatch.from_arrays(columns, names=[*DOC, "line", "content", "runs"])

    texts = docs.select(*DOC, "text").dropna()
    suffixes = texts.mapInArrow(lines, "doc_id long, row long, line int, content binary, runs array<int>")
    suffixes = _ranked(spark, suffixes, ["content"])
    intervals, length = None, 1
    while length <= least_words:
        ahead = suffixes.select(*DOC, F.col("line").alias("next_line"), F.col("rank").alias("next_rank"))
        # A run of 1 to 2 times this length is two overlapping prefixes.
        done = suffixes.select(*DOC, "line", "rank", F.explode("runs").alias("n_lines")).where(
            F.col("n_lines").between(length, 2 * length - 1)).withColumn(
            "next_line", F.col("line") + F.col("n_lines") - length)
        done = done.join(ahead, [*DOC, "next_line"]).select(*DOC, "line", "n_lines", "rank", "next_rank")
        intervals = done if intervals is None else intervals.unionByName(done)
        if 2 * length <= least_words:
            longer = suffixes.withColumn("next_line", F.col("line") + length).join(ahead, [*DOC, "next_line"])
            suffixes = _ranked(spark, longer.drop("next_line"), ["rank", "next_rank"])
        length *= 2
    intervals = materialize(spark, intervals, "line-intervals")
    same = ["n_lines", "rank", "next_rank"]
    first = intervals.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct(*DOC, "line")).alias("first"))
    # Read back from a table, so that the join can split a frequent run over tasks.
    first = materialize(spark, first.where("n > 1").drop("n"), "first-runs")
    return (intervals.join(first, same).where(F.struct(*DOC, "line") > F.col("first"))
            .select(*DOC, "line", "n_lines"))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, the ``text`` without later copies of repeated runs, and
    ``n_deleted``, the number of lines deleted."""
    # Written, so that the numbers stay.
    docs = materialize(docs.sparkSession, docs.select(
        F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")), "numbered-texts")
    runs = repeated_runs(docs, least_words)
    copies = (runs.select(*DOC, F.explode(F.sequence("line", F.col("line") + F.col("n_lines") - 1)).alias("line"))
              .groupBy(*DOC).agg(F.collect_set("line").alias("copies")))

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, copies in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if copies and text is not None:
                    copies, kept, place = set(copies), [], -1
                    for line in text.split("\n"):
                        place += bool(line.strip())
                        if not line.strip() or place not in copies:
                            kept.append(line)
                    text = "\n".join(kept)
                texts.append(text)
                counts.append(len(copies or ()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=["doc_id", "text", "n_deleted"])

    return (docs.join(copies, DOC, "left").select("doc_id", "text", "copies")
            .mapInArrow(delete, "doc_id long, text string, n_deleted long"))


def drop_repeated_lines_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the repeated runs of lines of earlier ones."""
    return drop_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
