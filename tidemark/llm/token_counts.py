"""Token counts under a unigram model, computed once per shared word prefix.

A unigram tokenizer splits each pre-token so that the scores of its pieces add
up to the most. The best score up to a position depends only on the bytes
before it, so distinct pre-tokens are put in a trie and every node gets its
forward score once, for all words that begin that way. The count of pieces at a
word's last node is its number of tokens; a document's count is the sum over
its pre-tokens.

Pieces come from a published byte-level vocabulary of ranked tokens. Their
scores follow Zipf's law over the ranks; single bytes, which make every text
divisible, score lowest. Of equally good splits, the one found first with the
longest last piece counts. Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import table_path
from tidemark.llm.token_archive import PIECE

# The split pattern that the vocabulary was made with.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LONG_WORD = 64
_MOST_NODES = 500_000
_MOST_PIECES = 1_000_000


def read_scores(ranks_path: str) -> dict[bytes, float]:
    """Pieces and scores from a file of base64 tokens and ranks."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lowest = len(ranks)
    return {token: -math.log(2.7 + (rank if len(token) > 1 else lowest)) for token, rank in ranks.items()}


class UnigramTrie:
    """Pre-tokens by prefix, with the forward score and piece count per node."""

    def __init__(self, scores: dict[bytes, float]):
        self._scores = scores
        self._longest = max(map(len, scores))
        self._clear()

    def _clear(self) -> None:
        self._next: dict[tuple[int, int], int] = {}
        self._best, self._count = [0.0], [0]

    def _forward(self, word: bytes, end: int, best: list[float], count: list[int], path: list[int]) -> tuple[float, int]:
        """Score and pieces of ``word[:end]``; ``path`` leads to earlier ones."""
        top, pieces = -math.inf, 0
        for start in range(max(0, end - self._longest), end):
            score = self._scores.get(word[start:end])
            if score is not None and best[path[start]] + score > top:
                top, pieces = best[path[start]] + score, count[path[start]] + 1
        return top, pieces

    def tokens(self, word: bytes) -> int:
        """The number of tokens of one pre-token."""
        if len(word) > _LONG_WORD:  # not worth keeping: rarely shares a prefix
            best, count = [0.0], [0]
            path = range(len(word) + 1)
            for end in range(1, len(word) + 1):
                top, pieces = self._forward(word, end, best, count, path)
                best.append(top)
                count.append(pieces)
            return count[-1]
        if len(self._best) > _MOST_NODES:
            self._clear()
        path, node = [0], 0
        for end, byte in enumerate(word, 1):
            child = self._next.get((node, byte))
            if child is None:
                top, pieces = self._forward(word, end, self._best, self._count, path)
                child = self._next[node, byte] = len(self._best)
                self._best.append(top)
                self._count.append(pieces)
            node = child
            path.append(node)
        return self._count[node]


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of short pieces."""

    def __init__(self, scores: dict[bytes, float]):
        self._trie = UnigramTrie(scores)
        self._known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        known, total = self._known, 0
        if len(known) > _MOST_PIECES:
            known.clear()
        for piece in PIECE.findall(text or ""):
            n = known.get(piece)
            if n is None:
                n = sum(self._trie.tokens(w.encode()) for w in PRE_TOKEN.findall(piece))
                if len(piece) <= _LONG_WORD:
                    known[piece] = n
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(ranks_path: str) -> TokenCounter:
    return TokenCounter(read_scores(ranks_path))


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks_path)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["doc_id", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long"))


def token_counts_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
