"""Ranked search against a plain loop over all documents. Texts are made up for the tests."""

import math
import random
import re

import pytest

from tidemark.llm import ranked_search as R

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def brute_force(docs, items, best):
    terms = [(i, TERMS.findall((t or "").translate(LOWER))) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    df = {}
    for _, t in terms:
        for w in set(t):
            df[w] = df.get(w, 0) + 1
    out = []
    for item, text in items:
        query, scored = TERMS.findall((text or "").translate(LOWER)), []
        for i, t in terms:
            if t:
                m = 100 - 25 + 25 * len(t) * n_docs // total
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(w, 0) + 1)))
                            * (1000000000 * t.count(w) // (1000 * t.count(w) + 12 * m)) for w in query)
                if score > 0:
                    scored.append((-score, i is None, i or 0))
        out += [(item, k, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("leaf", [2, 32])
def test_search_equals_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(R, "LEAF_DOCS", leaf)
    monkeypatch.setattr(R, "TREE_DOCS", 100)
    rng = random.Random(leaf)
    words = [rng.choice(["", "Ü", "é", "日"]) + f"{'AbC'[k % 3]}{k}" for k in range(150)]

    def text(n):
        return "".join(words[min(149, int(rng.expovariate(0.05)))] + rng.choice([" ", ".", "--", "\n"]) for _ in range(n))

    docs = [(i, text(rng.choice([0, 1, 5, 40, 40, 300]))) for i in rng.sample(range(-9, 3000), 500)]
    docs += [(5000 + k, docs[3][1] + "the same text") for k in range(60)] + [(5001, "the same text"), (None, docs[4][1]), (7, None)]
    items = [(k, text(n)) for k, n in enumerate([0, 1, 3, 10, 10, 30, 30, 200])] + [(3, "the same same text"), (None, "A0"), (9, None)]
    tables = (spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score long"),
              spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(map(tuple, R.ranked_search(*tables, best=7).collect()), key=repr)
    assert got == brute_force(docs, items, 7)


def test_many_texts_without_nulls_in_one_task(spark):
    docs = [(i, f"Térm{i % 7} " * (i % 5 + 1) + f"Rare{i} end") for i in range(1200)]
    items = [(1, "Rare700 térm3"), (2, "RARE1100 end térm5 term5")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
              spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(map(tuple, R.ranked_search(*tables).collect()), key=repr)
    assert got == brute_force(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert R.ranked_search(docs, items).count() == 1
    assert R.ranked_search(docs.limit(0), items).count() == 0
    assert R.ranked_search(docs, items.limit(0)).count() == 0
