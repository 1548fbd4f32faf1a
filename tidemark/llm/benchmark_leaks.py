"""Benchmark passages in documents, by embedded windows and edit distance.

Texts are sequences of lower-case words; in scripts that don't put spaces between
words, each character counts as one. A benchmark item counts as found where
a passage can be turned into it with edits of at most a quarter of its words.
With so few edits, some run of two or three consecutive words must stay whole,
so item-sized windows are taken wherever a document has such a run at its place
in the item. The CGK random walk embeds windows and items: it reads a sequence
word by word and moves on, or stays, as random bits of the word say, which maps
edit distance to Hamming distance. Samples of a few embedded positions serve as
keys, and a window that shares any key with its item is verified by exact edit
distance. Positions are sampled from the part of the walk that the item fills, since
past its end all walks look alike. Over 16 walks a window with as many edits as
allowed shares a key in about 99% of cases, while one that has only a phrase of
an item of 20 words does in about 3%. Windows with too few of the item's words for
any match don't enter the walks at all.

Null and empty texts contain nothing. Items of under five words are found only
where a text has exactly these words in a row. Repeated rows are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path

LEAST_WORDS = 5
ITEM_BLOCK = 10_000
WALKS, SAMPLES, SAMPLE_SIZE = 16, 48, 5
TABLE_CELLS = 1_000_000
_PRIME = np.int64((1 << 31) - 1)
# Thai to Myanmar, Khmer, Tai scripts, and Chinese and Japanese with their punctuation.
_UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u2e80-\u2fdf\u3001-\u312f\u31a0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua9e0-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff]")


def split_words(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).split()


def edits_allowed(n_words: int) -> int:
    return n_words // 4 if n_words >= LEAST_WORDS else 0


def _run_length(n_words: int) -> int:
    """Consecutive words that stay whole under the allowed edits: 2 or more."""
    d = edits_allowed(n_words)
    return min(3, -(-(n_words - d) // (d + 1)))


def fewest_edits(items: np.ndarray, lengths: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """For each row the smallest edit distance between the item, of the given
    length, and any part of the passage. Both are padded with different numbers
    that no word has."""
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(steps)), dtype=np.int32)
    fewest = np.zeros(len(items), dtype=np.int32)
    for k in range(int(lengths.max(initial=0))):
        new = np.full_like(row, k + 1)
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (passages != items[:, k:k + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        done = lengths == k + 1
        fewest[done] = row[done].min(axis=1)
    return fewest


def by_length(lengths: np.ndarray, cells: int = 1) -> Iterator[np.ndarray]:
    """Places of rows of similar length, so many at once that a table of them, as
    wide as the longest and with so many ``cells`` per word, has a bounded size. One
    long row doesn't widen the others."""
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        size = max(1, TABLE_CELLS // (cells * max(1, int(lengths[order[at]]))))
        yield order[at:at + size]
        at += size


def padded(words: np.ndarray, start: np.ndarray, end: np.ndarray, filler: int) -> np.ndarray:
    """Rows ``words[start:end]``, filled up to the longest."""
    place = start[:, None] + np.arange(int((end - start).max(initial=0)))
    return np.where(place < end[:, None], words[np.minimum(place, len(words) - 1)], filler)


class Walks:
    """Random walks over sequences of up to ``longest`` words, taken side by side, and
    the places of their outputs that are sampled."""

    def __init__(self, longest: int):
        rng = np.random.default_rng(0)
        self.bits = rng.integers(0, 1 << 62, (3 * longest, WALKS), dtype=np.int64) * 2 + 1
        self.places = rng.random((SAMPLE_SIZE, WALKS, SAMPLES))
        self.factors = rng.integers(0, 1 << 62, SAMPLE_SIZE, dtype=np.int64) * 2 + 1

    def embed(self, words: np.ndarray, steps: int) -> np.ndarray:
        """The output of each row and walk. Rows end in -1, where walks come to rest."""
        out = np.empty((len(words), WALKS, steps), dtype=np.int32)
        row, place = np.arange(len(words))[:, None], np.zeros((len(words), WALKS), dtype=np.int64)
        for k in range(steps):
            word = words[row, place]
            out[:, :, k] = word
            place = np.minimum(place + ((word + 2) * self.bits[k] < 0), words.shape[1] - 1)
        return out

    def keys(self, out: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``SAMPLES`` keys per row and walk, from places before the given ends."""
        key = np.zeros((*ends.shape, SAMPLES), dtype=np.int64)
        for places, factor in zip(self.places, self.factors):
            at = (places * ends[:, :, None]).astype(np.int32)
            key += np.take_along_axis(out, at, axis=2) * factor
        return (key >> 32).astype(np.int32)


class ItemIndex:
    """Items of one block as word numbers, their runs and their keys."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = [(i, w) for i, t in items if (w := split_words(t))]
        self.ids = [i for i, _ in words]
        self.number = {w: n for n, w in enumerate(sorted({w for _, ws in words for w in ws}), 1)}
        self.items = [np.array([self.number[w] for w in ws], dtype=np.int64) for _, ws in words]
        self.lengths = np.array([len(w) for w in self.items], dtype=np.int64)
        # 0 stands for every word that no item has.
        self.words = np.concatenate([*self.items, np.zeros(1, dtype=np.int64)])
        self.first = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        # Which words each item has.
        self.has = np.unique(np.repeat(np.arange(len(self.items)), self.lengths) * (len(self.number) + 1) + self.words[:-1])
        # By size, and whether the run is a whole short item.
        runs = {(2, False): [], (3, False): []} | {(size, True): [] for size in range(1, LEAST_WORDS)}
        for k, item in enumerate(self.items):
            whole = len(item) < LEAST_WORDS
            size = len(item) if whole else _run_length(len(item))
            key = self.run_keys(item, size)
            runs[size, whole].append(np.column_stack([key, np.full(len(key), k), np.arange(len(key))]))
        self.runs = {}
        for kind, parts in runs.items():
            table = np.concatenate(parts) if parts else np.zeros((0, 3), dtype=np.int64)
            self.runs[kind] = table[np.argsort(table[:, 0], kind="stable")]
        self.walks = Walks(int(self.lengths.max(initial=1)))
        self.ends = np.zeros((len(self.items), WALKS), dtype=np.int32)
        self.keys = np.zeros((len(self.items), WALKS, SAMPLES), dtype=np.int32)
        for part in by_length(self.lengths, 3 * WALKS):
            out = self.walks.embed(self.item_rows(part, 1), 3 * int(self.lengths[part].max()))
            self.ends[part] = (out >= 0).sum(axis=2)
            self.keys[part] = self.walks.keys(out, self.ends[part])

    def item_rows(self, item: np.ndarray, extra: int = 0) -> np.ndarray:
        """Padded rows of items, with ``extra`` columns of -1, which ends a sequence."""
        rows = padded(self.words, self.first[item], self.first[item + 1], -1)
        return np.pad(rows, ((0, 0), (0, extra)), constant_values=-1)

    @staticmethod
    def run_keys(words: np.ndarray, size: int) -> np.ndarray:
        """A number per run of ``size`` words, and -1 where a word is unknown."""
        n = max(0, len(words) - size + 1)
        key, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for k in range(size):
            part = words[k:k + n]
            key, known = (key * _PRIME + part) & 0x7FFFFFFFFFFFFFFF, known & (part > 0)
        return np.where(known, key, -1)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for the best passage of every item found."""
        get, sequences = self.number.get, []
        for t in texts:
            sequences.append(np.array([get(w, 0) for w in split_words(t)] + [-1], dtype=np.int64))
        words = np.concatenate(sequences)
        first = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
        windows, best = [], {}
        for (size, whole), table in self.runs.items():
            if not len(table):
                continue
            key = self.run_keys(words, size)
            at = np.flatnonzero(key >= 0)
            low, high = (np.searchsorted(table[:, 0], key[at], side=s) for s in ("left", "right"))
            count = high - low
            at, low, count = at[count > 0], low[count > 0], count[count > 0]
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(at, count)
            item, text = table[entry, 1], np.searchsorted(first, at, side="right") - 1
            if whole:
                same = (words[at[:, None] + np.arange(size)] == self.words[self.first[item][:, None] + np.arange(size)]).all(axis=1)
                best |= dict.fromkeys(zip(text[same].tolist(), item[same].tolist()), 0)
            else:
                windows.append(np.column_stack([at - table[entry, 2], item, text]))
        windows = np.unique(np.concatenate(windows), axis=0) if windows else np.zeros((0, 3), dtype=np.int64)
        for part in by_length(self.lengths[windows[:, 1]]):
            start, item, text = self._alike(words, first, self._enough_words(words, first, windows[part])).T
            if len(start):
                low, high = self._passages(first, start, item, text)
                edits = fewest_edits(self.item_rows(item), self.lengths[item], padded(words, low, high, -2))
                for t, k, n in zip(text.tolist(), item.tolist(), edits.tolist()):
                    if n <= edits_allowed(len(self.items[k])) and n < best.get((t, k), n + 1):
                        best[t, k] = n
        for (text, item), edits in sorted(best.items()):
            yield text, item, edits

    def _passages(self, first: np.ndarray, start: np.ndarray, item: np.ndarray, text: np.ndarray):
        """Where the passages begin and end that windows can match with edits."""
        n = self.lengths[item]
        d = np.where(n >= LEAST_WORDS, n // 4, 0)
        return np.maximum(start - d, first[text]), np.minimum(start + n + d, first[text + 1] - 1)

    def _enough_words(self, words: np.ndarray, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The windows whose passage has enough of the item's words: each edit can
        replace one. This loses nothing, and parts texts that share only a phrase."""
        start, item, text = windows.T
        low, high = self._passages(first, start, item, text)
        code = padded(words, low, high, 0)
        code = np.where(code > 0, item[:, None] * (len(self.number) + 1) + code, -1)
        at = np.minimum(np.searchsorted(self.has, code), len(self.has) - 1)
        known = (self.has[at] == code).sum(axis=1)
        return windows[known >= self.lengths[item] - self.lengths[item] // 4]

    def _alike(self, words: np.ndarray, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The windows that share a key with their item."""
        found = np.zeros(len(windows), dtype=bool)
        for part in by_length(self.lengths[windows[:, 1]], 3 * WALKS):
            start, item, text = windows[part].T
            # A window that begins before its text has no words there.
            end = np.minimum(start + self.lengths[item] + self.lengths[item] // 4, first[text + 1] - 1)
            place = start[:, None] + np.arange(int((end - start).max()) + 1)
            inside = (place >= first[text][:, None]) & (place < end[:, None])
            rows = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.where(place < end[:, None], 0, -1))
            ends = self.ends[item]
            keys = self.walks.keys(self.walks.embed(rows, int(ends.max())), ends)
            found[part] = (keys == self.keys[item]).any(axis=(1, 2))
        return windows[found]


def in_blocks(items: DataFrame) -> tuple[DataFrame, int]:
    """Items with a ``block`` of about ``ITEM_BLOCK`` rows, and the number of
    blocks. Hashes deal the items out, so no task has to see them all."""
    n_blocks = -(-items.count() // ITEM_BLOCK)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, n_blocks)))
    return items.select(F.col("item_id").cast("long"), "text", block.alias("block")), n_blocks


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``similarity`` (1 less edits per
    item word) for every item found in a document.

    Items go to the tasks in blocks of ``ITEM_BLOCK`` rows, one after another,
    so that any number of them takes bounded memory."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    dealt, n_blocks = in_blocks(items)
    dealt = materialize(spark, dealt, "benchmark-items")
    schema = "doc_id long, item_id long, edits long, similarity double"
    found = spark.createDataFrame([], schema)
    for block in range(n_blocks):
        rows = [(r["item_id"], r["text"]) for r in dealt.where(F.col("block") == block).collect()]
        shared = spark.sparkContext.broadcast(rows)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                for k in range(0, batch.num_rows if index.items else 0, 1000):
                    part = batch.slice(k, 1000)
                    ids = part.column(0).to_pylist()
                    hits = [(ids[text], index.ids[item], edits, 1 - edits / len(index.items[item]))
                            for text, item, edits in index.search(part.column(1).to_pylist())]
                    if hits:
                        columns = [pa.array(c, t) for c, t in zip(zip(*hits), [pa.int64()] * 3 + [pa.float64()])]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "edits", "similarity"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def benchmark_leaks_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or nearly."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")),
                      spark.read.parquet(table_path(tables_dir, "benchmark")))
