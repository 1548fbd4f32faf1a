"""Stages of the corpus pipeline on rows with missing and repeated ids.
All texts are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_decide_per_row(spark, tmp_path):
    copy, other = "one two three four five six seven", "a quite different text about boats and rivers"
    leak = "which river is the longest of all rivers in the north"
    rows = [(1, copy), (1, copy), (None, copy), (2, copy), (2, other), (None, leak), (3, leak), (3, "clean words only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, copy), (2, other), (3, "clean words only"), (3, leak)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_leaked(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(
        str(r) for r in rows if r[1] != leak)


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", "mine", 5)], "doc_id long, text string, row_key string, doc int")
    spark.createDataFrame([(1, "other")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_leaked):
        assert stage(spark, docs, str(tmp_path)).collect() == docs.collect()


def test_whole_run_and_an_empty_table(spark, tmp_path):
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit("src").alias("source"), F.lit("en").alias("lang"),
        F.concat(F.expr("array_join(transform(sequence(1, 12), k -> concat('w', id * 20 + k)), ' ')"),
                 F.when(F.col("id") % 5 == 0, " vileword").otherwise(" calm")).alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(900, None, None, None), (901, "src", "en", "")],
                                                  "doc_id long, source string, lang string, text string"))
    # The chain learns only where both labels have both values.
    labels = docs.where("doc_id < 290").select("doc_id", (F.col("doc_id") % 7 > 0).cast("int").alias("quality"),
                                               (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    items = docs.where("doc_id = 7").select(F.lit(1).alias("item_id"), "text")
    for name, rows in (("full", docs), ("empty", docs.limit(0))):
        for table, df in (("documents", rows), ("labels", labels), ("benchmark", items)):
            df.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()}
    assert 7 not in kept and not any(i % 5 == 0 for i in kept if i < 300) and len(kept) > 100
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
