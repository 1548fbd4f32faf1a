"""Hot articles by the hour. Rows in the small cases are made up for the tests."""

import datetime as dt
import re

import pytest
from tests.sqlcheck import rows_of
from tidemark.catalog import Tables
from tidemark.streaming import hot_articles as H

SCHEMA = "uid string, behavior int, aid string, behavior_time timestamp_ntz"


def _behavior(spark, rows):
    return spark.createDataFrame([(u, b, a, t and dt.datetime.fromisoformat(t)) for u, b, a, t in rows], SCHEMA)


def test_a_list_covers_its_first_moment_but_not_its_own_hour(spark):
    got = rows_of(H.hot_lists(H.acts(_behavior(spark, [
        ("U1", 1, "A", "2015-03-01 10:00:00"), ("U1", 2, "A", "2015-03-01 12:59:59.999999"), ("U2", 2, "B", "2015-03-01 12:00:00"),
        ("U3", 1, "B", "2015-03-01 12:30:00"), ("U3", 0, "A", "2015-03-01 12:30:00"), ("", 1, "A", "2015-03-01 12:30:00"),
        ("U4", 1, "A", None)]))))
    hour = lambda h: dt.datetime(2015, 3, 1) + dt.timedelta(hours=h)
    alone = [(hour(h), 1, "A", 1) for h in (11, 12)]
    both = [row for h in range(13, 37) for row in ((hour(h), 1, "B", 2), (hour(h), 2, "A", 1))]
    assert got == sorted(alone + both)


def test_late_and_repeated_batches_give_the_lists_of_all_rows(spark, data_root, tmp_path):
    behavior = Tables(spark, f"{data_root}/sf0.001").user_behavior
    # The third part comes last, though its times lie between the others.
    for part in (0, 1, 1, 2):
        H.apply_batch(behavior.where(f"seq % 3 = {part}"), str(tmp_path))
    assert rows_of(H.lists_table(spark, str(tmp_path)).read()) == rows_of(H.hot_lists(H.acts(behavior)))


def test_a_batch_without_acts(spark, tmp_path):
    H.apply_batch(_behavior(spark, [("U1", 0, "A", "2015-03-01 10:00:00")]), str(tmp_path))
    assert H.lists_table(spark, str(tmp_path)).read().collect() == []


def test_counts_are_dealt_to_as_many_tasks_as_acts_need(spark, monkeypatch):
    monkeypatch.setattr(H, "ENTRIES_PER_TASK", 24)
    acts = spark.createDataFrame([(f"a{k % 3}", f"u{k}", 400_000 + k) for k in range(40)], H.ACTS)
    plan = H.hot_lists(acts)._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan)} == {40}
