"""Allow and block verdicts on URLs: rules first, then naive Bayes on words.

A rule names a host, with all its subdomains, and the start of a path; of the rules
that fit a URL the longest decides. URLs without a rule are judged by their words:
names such as ``cheapwatches`` are split into the most likely sequence of words, by
a unigram model of the pages' own texts, and a multinomial naive Bayes model that
has learned from the URLs with a rule scores the words of host and path. A tie is
an allow, and so is everything if no URL has a rule.

Both models are bounded, however large the corpus. Words share ``WORD_CELLS`` cells
by hash, where the most frequent word of each cell stands; the words of URLs share
``TOKEN_CELLS`` counters. All pages count for both. Splitting and scoring need no
shuffle, so a host with very many pages is like any other.

The host is what stands between ``://`` and the next ``/``, ``?``, ``#`` or the end,
with A-Z lower-cased; a port or user name stays part of it. A null URL, or one
without ``://``, has an empty host and path. Each row is judged, repeated ones too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path

WORD_CELLS = TOKEN_CELLS = 1 << 18
LONGEST_WORD = 20
# Verdict, host and path of the rules that the registered job applies.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]

_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>"
_PARTS = re.compile("[a-z]+|[0-9]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null.
    Of equally long rules the first decides. Each rule becomes a condition, so
    the list should be one that people keep by hand."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in ordered], F.lit(None).cast("struct<rule:string,verdict:string>"))


class WordModel:
    """Splits names into the most likely words."""

    def __init__(self, counts: dict[str, int], total: int):
        self.score = {word: math.log(n / total) for word, n in counts.items()}
        # An unknown piece costs more the longer it is, and each new piece costs something.
        self.unknown = [-math.log(total + 2) - k * math.log(10) for k in range(LONGEST_WORD + 1)]

    def split(self, name: str) -> list[str]:
        best, starts = [0.0], [0]
        for end in range(1, len(name) + 1):
            score, start = max((best[k] + self.score.get(name[k:end], self.unknown[end - k]), k)
                               for k in range(max(0, end - LONGEST_WORD), end))
            best.append(score)
            starts.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[starts[end]:end])
            end = starts[end]
        return words[::-1]


def learn_words(texts: DataFrame, html: str) -> WordModel:
    """The unigram model of the words in all pages. Only words of a-z count, as
    only they can stand in host names."""
    words = F.explode(F.split(F.lower(F.regexp_replace(html, _MARKUP, " ")), r"[^\p{L}]+")).alias("word")
    counts = (texts.select(words).where(F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$"))
              .groupBy("word").agg(F.count("*").alias("n")))
    # At most one word per cell goes to the driver.
    cells = (counts.groupBy(F.pmod(F.xxhash64("word"), F.lit(WORD_CELLS)))
             .agg(F.max(F.struct("n", "word")).alias("top"), F.sum("n").alias("total"))
             .select("top.word", "top.n", "total").toArrow().to_pydict())
    return WordModel(dict(zip(cells["word"], cells["n"])), sum(cells["total"]))


def url_tokens(host: str, path: str, split) -> list[str]:
    """The words of the host, and those of the path after a slash. Numbers are all
    the same token."""
    words = [w for part in _PARTS.findall(host) for w in (split(part) if part.isalpha() else ["0"])]
    return words + ["/" + (part if part.isalpha() else "0") for part in _PARTS.findall(path.lower())]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page
    (page_id, url, html). The score is the log odds of a block by the URL's words."""
    spark = pages.sparkSession
    model = spark.sparkContext.broadcast(learn_words(pages, "html"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = lru_cache(50_000)(model.value.split)
        for batch in batches:
            cells = [[crc32(t.encode()) % TOKEN_CELLS for t in url_tokens(host, path, split)]
                     for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cells"])

    host, path = host_and_path(F.col("url"))
    urls = (pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "fit.rule", "fit.verdict"))
    columns = "page_id long, host string, path string, rule string, verdict string"
    urls = materialize(spark, urls.mapInArrow(tokenize, columns + ", cells array<int>"), "url-words")

    ruled = urls.where("rule IS NOT NULL")
    is_block = F.col("verdict") == "block"
    classes = dict(map(tuple, ruled.groupBy(is_block).count().collect()))
    counts = (ruled.select(is_block.alias("block"), F.explode("cells").alias("cell")).groupBy("cell")
              .agg(F.count_if(~F.col("block")).alias("allow"), F.count_if("block").alias("block")).toArrow())
    # One more than counted, so that no word decides alone. Words that no ruled URL has say nothing.
    allow, block = (counts[name].to_numpy() + 1.0 for name in ("allow", "block"))
    odds = np.zeros(TOKEN_CELLS)
    odds[counts["cell"].to_numpy()] = np.log(block / block.sum()) - np.log(allow / allow.sum())
    prior = math.log((classes.get(True, 0) + 1) / (classes.get(False, 0) + 1)) if classes else 0.0
    learned = spark.sparkContext.broadcast((odds, prior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, prior = learned.value
        for batch in batches:
            cells = batch.column(5)
            row = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
            total = prior + np.bincount(row, odds[cells.flatten().to_numpy()], len(cells))
            verdict = [v or ("block" if s > 0 else "allow") for v, s in zip(batch.column(4).to_pylist(), total)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(verdict, pa.string()), pa.array(total)],
                                             names=[*batch.schema.names[:5], "score"])

    return urls.mapInArrow(score, columns + ", score double")


def judge_urls_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL by ``RULES`` and words."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), RULES)
