"""Learned and drawn results against what they should be: accuracy on rows that
were held out, draws repeated one by one, and pages put together from known parts.
All texts are made up for the tests."""

import html
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, main_text, mixing, token_counts, toxicity


def _sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_toxic_documents_that_were_held_out(spark):
    rng = random.Random(1)
    plain = [f"plain{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)]
    vile, poor = ["vileword", "foulname", "baseslur"], ["clickhere", "winprize"]
    rows = []
    for i in range(1200):
        words = _sentence(rng, plain, rng.randrange(5, 60)).split()
        toxic, bad = rng.random() < 0.15, rng.random() < 0.3
        words += [rng.choice(vile)] * toxic + [rng.choice(poor)] * bad
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int, toxic int")
    chain = toxicity.train_chain(docs, docs.where("doc_id < 800").select("doc_id", "bad", "toxic"), ["bad", "toxic"])
    scored = toxicity.score_toxicity(docs.where("doc_id >= 800"), chain).collect()
    assert sum(r.toxicity.toxic != bool(r.doc.toxic) for r in scored) <= 0.02 * len(scored)
    # Rows that share an id are judged by their own texts.
    twice = spark.createDataFrame([(1, "plainaa vileword"), (1, "plainaa")], "doc_id long, text string")
    assert {r.doc.text: r.toxicity.toxic for r in toxicity.score_toxicity(twice, chain).collect()} == {
        "plainaa vileword": True, "plainaa": False}


def test_languages_that_were_held_out_and_ties(spark):
    rng = random.Random(2)
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(300)]
             for lang, letters in (("aa", "abcdefghij"), ("bb", "efghijklmn"), ("cc", "абвгдежз"))}
    rows = [(i, _sentence(rng, words[lang], rng.choice([8, 30, 900])), lang) for i, lang in enumerate([*words] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language.fit_dictionaries(docs.where("doc_id % 4 > 0"))
    held_out = docs.where("doc_id % 4 = 0")
    right = language.predict_language(held_out, dictionaries).join(docs, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.97 * held_out.count()
    tie = language.predict_language(docs.limit(5), {"first": b"same words", "second": b"same words"}).collect()
    assert {(r.lang_pred, r.score, r.reliable) for r in tie} == {("first", 0.0, False)}


def test_copies_equal_draws_made_one_by_one(spark):
    docs = spark.range(800).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                   F.when(F.col("id") < 20, "rare").otherwise("usual").alias("source"))
    weights = spark.createDataFrame([("rare", 1.0), ("usual", 1.0)], "source string, weight double")
    rates = {"rare": 20.0, "usual": 400 / 780}  # half of all 800 texts each

    def poisson(mean, uniform):
        n, term = 0, math.exp(-mean)
        summed = term
        while summed < uniform:
            n += 1
            term *= mean / n
            summed += term
        return n

    identity = F.xxhash64(F.lit(1), "doc_id", "source", "text")
    uniforms = docs.select("doc_id", "source", *((F.shiftrightunsigned(F.xxhash64(identity, F.lit(k)), 12)).alias(f"u{k}")
                                                 for k in (1, 2, 3))).collect()
    expected = {}
    for doc_id, source, *hashes in uniforms:
        draws = math.ceil(rates[source] / 8)
        n = sum(poisson(rates[source] / draws, (h + 0.5) / 2 ** 52) for h in hashes[:draws])
        if n:
            expected[doc_id] = n
    mixed = mixing.mix_sources(docs, weights)
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == expected


@pytest.mark.parametrize("start, end", [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<div class='content'>", "</div>"), ("<div><div>", "</div></div>")])
def test_pages_put_together_from_known_parts(start, end):
    rng = random.Random(5)
    words = ["harbour", "boat", "wind", "Möwe", "R&D", "1 < 2", "sea", "morning", "“quiet”"]
    links = "<ul>" + "<li><a href='/x'>More news</a></li>" * 6 + "</ul>"
    beside = [
        "<nav>{links}</nav>", "<div class='sidebar'><p>{text}</p>{links}</div>", "<aside>{text}</aside>", "<div>{links}</div>",
        "<div class='cookie-notice'>{text}</div>", "<script>var a = '<p>{text}</p>';</script>", "<!-- <p>{text}</p> -->",
        "<form><label>{text}</label><input></form>", "<div id='comments'><p>{text}</p></div>", "<style>p {{ }}</style>"]
    for _ in range(100):
        blocks, page = [], ""

        def block(tag, least, most):
            blocks.append(_sentence(rng, words, rng.randrange(least, most)))
            space = rng.choice([" ", "\n  ", " <b></b>"])
            return f"<{tag}>{html.escape(blocks[-1]).replace(' ', space)}</{tag}>"

        for _ in range(rng.randrange(1, 5)):
            part = block("h2", 1, 6) + block("p", 20, 60)
            for _ in range(rng.randrange(5)):
                tag = rng.choice(["p", "p", "li", "blockquote", "div"])
                part += {"li": "<ul>{}</ul>", "div": "<div>{}</div>"}.get(tag, "{}").format(
                    block("p" if tag == "div" else tag, 4, 40))
            page += rng.choice(["<section>{}</section>", "{}"]).format(part)
        other = [rng.choice(beside).format(text=_sentence(rng, words[:3], 5), links=links) for _ in range(6)]
        page = (f"<html><head><title>T</title></head><body><header>Site</header>{''.join(other[:3])}"
                f"{start}{page}{end}{''.join(other[3:])}<footer>End</footer></body></html>")
        assert main_text.main_text(page) == "\n\n".join(blocks)


def test_comments_longer_than_the_article():
    comments = "<div class='comments'>" + "<div><p>I have read all of this and agree with it.</p></div>" * 30 + "</div>"
    assert main_text.main_text(f"<body><article><p>A short note.</p></article>{comments}</body>") == "A short note."


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "en", 0)], "doc_id long, text string, lang string, toxic int").limit(0)
    chain = toxicity.train_chain(docs, docs.select("doc_id", "toxic"), ["toxic"])
    assert chain is None and toxicity.score_toxicity(docs, chain).count() == 0
    dictionaries = language.fit_dictionaries(docs)
    assert dictionaries == {} and language.predict_language(docs, dictionaries).count() == 0
    ranks = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    assert token_counts.count_tokens(docs, ranks).count() == 0
    pages = spark.createDataFrame([(1, "u", "<p>x</p>")], "page_id long, url string, html string").limit(0)
    assert main_text.extract_main_text(pages).count() == 0
