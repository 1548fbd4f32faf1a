import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import keyed_table
from tidemark.sources.keyed_table import KeyedTable, hash_bucket, seq_bucket

SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("v", T.StringType())])


def _rows(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _content(table):
    return {r.seq: r.v for r in table.read().collect()}


def test_merge_rewrites_touched_buckets_and_empties_drained_ones(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "keyed-buckets"), SCHEMA, ["seq"], seq_bucket(10))
    table.merge(upserts=spark.range(0, 35).select(F.col("id").alias("seq"),
                                                   F.col("id").cast("string").alias("v")))
    assert table.read().count() == 35
    before = table.buckets()
    assert set(before) == {0, 1, 2, 3}
    # Delete all of bucket 1, replace one row of bucket 2, add a row in bucket 5.
    out = table.merge(upserts=_rows(spark, (25, "x"), (55, "y")),
                      deletes=spark.range(10, 20).select(F.col("id").alias("seq")))
    assert out == {"buckets": 2, "emptied": 1}
    got = _content(table)
    assert set(got) == (set(range(35)) - set(range(10, 20))) | {55}
    assert got[25] == "x" and got[55] == "y"
    after = table.buckets()
    assert set(after) == {0, 2, 3, 5}
    assert (after[0], after[3]) == (before[0], before[3]) and after[2] != before[2]


@pytest.mark.parametrize("step", ["_commit", "_publish", "_clean"])
def test_a_stopped_merge_leaves_the_old_or_the_new_table(spark, scratch, monkeypatch, step):
    table = KeyedTable(spark, os.path.join(scratch, "keyed-stop" + step), SCHEMA, ["seq"], seq_bucket(10))
    table.merge(upserts=spark.range(0, 30).select(F.col("id").alias("seq"), F.lit("a").alias("v")))
    old = {i: "a" for i in range(30)}
    new = {i: "b" if i == 5 else "a" for i in range(20)}

    def merge():
        table.merge(upserts=_rows(spark, (5, "b")), deletes=spark.range(20, 30).select(F.col("id").alias("seq")))

    def stop(self, *args):
        raise OSError("stopped during the merge")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, step, stop)
        with pytest.raises(OSError):
            merge()
    assert _content(table) == (new if step == "_clean" else old)
    merge()
    assert _content(table) == new


def test_a_read_planned_before_a_merge_still_works_after_it(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "keyed-read"), SCHEMA, ["seq"], seq_bucket(10))
    for text in "abc":
        table.merge(upserts=_rows(spark, (1, text)))
    planned = table.read()
    table.merge(upserts=_rows(spark, (1, "d")))
    assert [r.v for r in planned.collect()] == ["c"]
    assert _content(table) == {1: "d"}


def test_null_key_parts_match_null(spark, scratch):
    st = T.StructType([T.StructField("entity", T.StringType()), T.StructField("reason", T.StringType()),
                       T.StructField("n", T.LongType())])
    table = KeyedTable(spark, os.path.join(scratch, "keyed-nulls"), st, ["entity", "reason"],
                       hash_bucket(["reason"], 4))
    schema = "entity string, reason string, n bigint"
    table.merge(upserts=spark.createDataFrame([(None, None, 1), ("a", None, 2), ("a", "x", 3)], schema))
    table.merge(upserts=spark.createDataFrame([(None, None, 10), ("a", None, 20)], schema))
    got = sorted(((r.entity or ""), (r.reason or ""), r.n) for r in table.read().collect())
    assert got == [("", "", 10), ("a", "", 20), ("a", "x", 3)]
    table.merge(deletes=spark.createDataFrame([(None, None)], "entity string, reason string"))
    assert sorted(r.n for r in table.read().collect()) == [3, 20]


def test_merge_that_empties_every_touched_bucket(spark, scratch):
    schema = spark.createDataFrame([], "seq bigint, v string").schema
    table = KeyedTable(spark, os.path.join(scratch, "keyed-emptied"), schema, ["seq"], seq_bucket(10))
    table.merge(upserts=spark.createDataFrame([(1, "a"), (2, "b")], "seq bigint, v string"))
    keys = spark.createDataFrame([(1,), (2,)], "seq bigint")
    table.merge(deletes=keys)
    assert table.read().count() == 0
    table.merge(deletes=keys)
    assert table.read().count() == 0


def test_small_merges_add_to_buckets_until_one_is_rewritten(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_ADDITIONS", 3)
    table = KeyedTable(spark, os.path.join(scratch, "keyed-added"), SCHEMA, ["seq"], seq_bucket(10), rank=["v"])
    table.merge(upserts=_rows(spark, *[(k, "b") for k in range(20)]))
    base = table.buckets()
    want = {k: "b" for k in range(20)}
    for n, (key, text) in enumerate([(1, "c"), (1, "a"), (12, "a"), (2, "d"), (3, "e")]):
        table.merge(upserts=_rows(spark, (key, text), (key, text)))
        want[key] = max(want[key], text)
        assert _content(table) == want and table.read().count() == 20
        assert (table.buckets()[0][0] == base[0][0]) == (n < 3) and table.buckets()[1][0] == base[1][0]
    # With its third addition bucket 0 had four folders, and was rewritten; then one more came.
    assert [len(table.buckets()[b]) for b in (0, 1)] == [2, 2]
    table.merge(upserts=_rows(spark, (5, "z")), deletes=_rows(spark, (1, ""), (12, "")))
    want = {k: v for k, v in want.items() if k not in (1, 12)} | {5: "z"}
    assert _content(table) == want


def test_lookup_reads_only_the_buckets_of_its_keys(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "keyed-lookup"), SCHEMA, ["seq"], seq_bucket(10))
    table.merge(upserts=_rows(spark, *[(k, str(k)) for k in range(50)]))
    found = table.lookup(spark.createDataFrame([(7,), (7,), (31,), (999,)], "seq bigint"))
    assert sorted(map(tuple, found.collect())) == [(7, "7"), (31, "31")]
    assert sorted(f.split("_bucket=")[1].split("/")[0] for f in found.inputFiles()) == ["0", "3"]


def test_merging_few_rows_takes_one_job_and_gives_the_same_table(spark, tmp_path):
    def merged(name, **how):
        t = KeyedTable(spark, str(tmp_path / name), T.StructType().add("seq", "long").add("v", "long"), ["seq"], seq_bucket(10), rank=["v"])
        for k in range(3):
            rows = spark.range(40).selectExpr("id % 25 as seq", f"(id * 7 + {k}) % 11 as v").repartition(4).persist()
            rows.count()
            spark.sparkContext.setJobGroup(f"{name}-{k}", "merge")
            t.merge(upserts=rows, **how)
            jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{name}-{k}"))
            spark.sparkContext.setJobGroup("", "")
            rows.unpersist()
        return sorted(map(tuple, t.read().collect())), jobs
    few, jobs = merged("few", few=True)
    assert jobs == 1 and few == merged("many")[0] and len(few) == 25
