"""Similar texts, nearest neighbours, repeated lines, benchmark leaks and source
mixing against brute force. All rows are made up for the tests."""

import random
import time
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import benchmark_leaks, mixing, nearest, repeated_lines, similar_texts


def _words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def _shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_similar_texts_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "CELL_ROWS", 8)  # so that one group fills many cells
    rng, texts = random.Random(3), [None, "", "two words", "Two  WORDS", "alone"]
    for size in (40, 3, 2):
        base = _words(rng, 60)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 30)) for _ in range(20)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows] + [(len(rows) - 1, texts[-1], 1)],
                                 "doc_id long, text string, component_id long")
    group = {i: i for i, _ in rows}
    sets = {i: _shingles(t) for i, t in rows}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i, _ in rows}
    assert similar_texts.similar_texts(docs.where("doc_id < 0")).count() == 0


def test_texts_of_one_template_are_told_apart_by_bounds():
    rng = np.random.default_rng(2)
    template = rng.integers(0, (1 << 64) - 1, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([template, rng.integers(0, (1 << 64) - 1, 90, dtype=np.uint64)])) for _ in range(500)]
    assert len(similar_texts.SignatureTree(sets, np.arange(500)).candidates()[0]) < 500


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] + [1.0] * 15), (1003, [None] + [1.0] * 15), (1004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, query_block=3, candidate_block=70).collect()
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for q in range(0, 300, 50):
        order = sorted((-round(float(s), 9), i) for i, s in enumerate(unit @ unit[q]) if i != q)[:5]
        got = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert got == [(k, i) for k, (_, i) in enumerate(order, 1)]
    assert len(found) == 30
    assert nearest.nearest_neighbours(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_repeated_runs_are_deleted_after_their_first_copy(spark):
    notice = "All rights to this text\nare reserved"
    docs = spark.createDataFrame(
        [(1, f"one\n{notice}\nend"), (2, f"{notice}\n\nnew words"), (3, "one\nend"), (4, None), (5, ""),
         (None, notice), (6, f"a b c d e f\na b c d e f\n{notice}")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_deleted) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"one\n{notice}\nend", 0), 2: ("\nnew words", 2), 3: ("one\nend", 0), 4: (None, 0),
                   5: ("", 0), None: (notice, 0), 6: ("a b c d e f", 3)}


def test_rows_with_one_id_lose_only_their_own_repeats(spark):
    copy, own = "one two three four five", "six seven eight nine ten"
    docs = spark.createDataFrame([(1, copy), (7, copy), (7, own), (7, own)], "doc_id long, text string").coalesce(1)
    got = sorted(map(tuple, repeated_lines.drop_repeated_lines(docs).collect()))
    assert got == [(1, copy, 0), (7, "", 1), (7, "", 1), (7, own, 0)]
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeats_are_deleted_to_their_last_line(spark):
    rng = random.Random(4)
    lines = ["x", "y z", "a b c", "d e f g", "one two three four five six"]
    docs = [[rng.choice(lines) for _ in range(rng.randrange(1, 9))] for _ in range(40)]
    seen, expected = set(), {}
    for i, doc in enumerate(docs):
        copies = set()
        for k in range(len(doc)):
            for end in range(k + 1, len(doc) + 1):
                run = tuple(doc[k:end])
                if len(" ".join(run).split()) >= 5:
                    copies |= set(range(k, end)) if run in seen else set()
                    seen.add(run)
        expected[i] = ("\n".join(line for k, line in enumerate(doc) if k not in copies), len(copies))
    table = spark.createDataFrame([(i, "\n".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_deleted) for r in repeated_lines.drop_repeated_lines(table).collect()} == expected


def test_leaks_with_few_edits_are_found(spark):
    rng = random.Random(8)
    items = [_words(rng, n) for n in (5, 8, 16, 40, 59)]
    rows, expected = [(0, None), (1, ""), (2, " ".join(_words(rng, 300)))], set()
    for item_id, item in enumerate(items):
        for edits in {0, len(item) // 10}:
            passage = list(item)
            for k in rng.sample(range(len(item)), edits):
                passage[k] = "edited"
            rows.append((len(rows), " ".join(_words(rng, 50) + passage + _words(rng, 50)).upper()))
            expected.add((len(rows) - 1, item_id, edits))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (7, None), (8, "too short")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert got == expected
    assert benchmark_leaks.find_leaks(docs, bench.where("item_id > 90")).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    question = "春天的河水为什么比冬天的河水流得更快一些？"
    docs = spark.createDataFrame(
        [(1, "He said: name the capital now"), (2, "name a capital"), (3, f"前言。{question}后来下雨了。"),
         (4, "前言。" + question.replace("冬", "秋") + "后来"), (5, "河水"), (6, "Capital")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Name the capital"), (2, question), (3, "capital"), (4, "下雨"), (5, " ")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert got == {(1, 1, 0), (1, 3, 0), (2, 3, 0), (6, 3, 0), (3, 2, 0), (3, 4, 0), (4, 2, 1)}


def test_items_are_dealt_to_blocks_without_a_global_order(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "ITEM_BLOCK", 10)
    bench = spark.range(95).select(F.col("id").alias("item_id"), F.concat(F.lit("item number "), "id").alias("text"))
    dealt, n_blocks = benchmark_leaks.in_blocks(bench)
    assert n_blocks == 10 and "Window" not in dealt._jdf.queryExecution().toString()
    docs = bench.select(F.col("item_id").alias("doc_id"), "text")
    got = sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, bench).collect())
    assert got == [(i, i) for i in range(95)]


def test_mixture_reaches_its_weights_and_is_repeatable(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.lit(0).alias("copies"),
        F.when(F.col("id") < 5000, "big").when(F.col("id") < 5990, "mid").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("mid", 2.0), (None, 0.1)], "source string, weight double")
    first = mixing.mix_sources(docs, weights)
    assert first.columns == docs.columns
    count = {r.source: r["count"] for r in first.groupBy("source").count().collect()}
    assert abs(count["big"] - 6000 / 3.1) < 250 and abs(count["mid"] - 12000 / 3.1) < 350 and 100 < count[None] < 290
    again = mixing.mix_sources(docs.repartition(5), weights)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    zero = np.mean([r.n == 0 for r in docs.where("source = 'big'").join(
        first.groupBy("doc_id").agg(F.count("*").alias("n")), "doc_id", "left").fillna(0).select("n").collect()])
    assert abs(zero - np.exp(-6000 / 3.1 / 5000)) < 0.03
    assert mixing.mix_sources(docs.where("doc_id < 0")).count() == 0


def test_leaks_equal_a_search_of_all_passages():
    rng = random.Random(6)
    items = [(k, " ".join(_words(rng, n))) for k, n in enumerate([5, 6, 9, 14, 30] * 6)]
    texts = []
    for k in range(60):
        passage = items[k % 30][1].split()
        for _ in range(rng.randrange(len(passage) // 4 + 3)):
            at = rng.randrange(len(passage))
            passage[at:at + rng.randrange(2)] = ["new"] * rng.randrange(2)
        texts.append(" ".join(_words(rng, 30) + passage + _words(rng, 30)))

    def edits(item, text):
        row = [0] * (len(text) + 1)
        for k, word in enumerate(item, 1):
            new = [k]
            for j, other in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
            row = new
        return min(row)

    expected = {(t, k, n) for t, text in enumerate(texts) for k, item in items
                if (n := edits(item.split(), text.split())) <= len(item.split()) // 4}
    found = set(benchmark_leaks.ItemIndex(items).search(texts))
    assert found <= expected and len(found) >= 0.95 * len(expected)


def test_common_phrases_and_one_long_item_stay_cheap():
    rng = random.Random(9)
    ask = "which of the following"
    items = [(k, " ".join([ask, *_words(rng, 16)])) for k in range(500)]
    texts = [" ".join(f"{ask} {' '.join(_words(rng, 16))}" for _ in range(20)) for _ in range(10)]
    started = time.perf_counter()
    index = benchmark_leaks.ItemIndex(items)
    assert not list(index.search(texts))
    assert time.perf_counter() - started < 5
    # Memory is measured apart, since measuring it takes time.
    tracemalloc.start()
    long = benchmark_leaks.ItemIndex([*items, (500, " ".join(_words(rng, 10_000)))])
    assert not list(long.search(texts)) and tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    # Nearly all windows that share only the phrase are told apart before any edit distance.
    text = np.array([index.number.get(w, 0) for w in texts[0].split()] + [-1])
    windows = np.array([(at, k, 0) for at in range(0, 400, 20) for k in range(500)])
    assert len(index._enough_words(text, np.array([0, len(text)]), windows)) < 0.1 * len(windows)


def test_sampled_keys_part_edited_passages_from_unrelated_windows():
    rng = random.Random(3)
    items = [(k, " ".join(_words(rng, n))) for k, n in enumerate([20, 30, 45, 60] * 50)]
    index = benchmark_leaks.ItemIndex(items)
    texts, unrelated, windows = [], [], []
    for k, (_, text) in enumerate(items):
        item = text.split()
        passage = list(item)
        for _ in range(len(item) // 4):
            at = rng.randrange(len(passage))
            passage[at:at + rng.randrange(2)] = ["new"] * rng.randrange(2)
        texts.append(" ".join(_words(rng, 20) + passage + _words(rng, 20)))
        # Other words, but for a phrase of three at its place in the item.
        other, at = _words(rng, len(item)), rng.randrange(len(item) - 2)
        other[at:at + 3] = item[at:at + 3]
        windows.append((len(unrelated), k, 0))
        unrelated += other
    found = {(text, item) for text, item, _ in index.search(texts)}
    assert sum((k, k) in found for k in range(len(items))) >= 0.95 * len(items)
    words = np.array([index.number.get(w, 0) for w in unrelated] + [-1])
    assert len(index._alike(words, np.array([0, len(words)]), np.array(windows))) < 0.1 * len(windows)
