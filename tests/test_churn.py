"""Churn scores: what they learn from, and how well they rank. Rows are made up for
the tests, except where the given behavior is used."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import _data_root
from tidemark.catalog import read_table
from tidemark.plans import churn as C

SCHEMA = "seq bigint, uid string, behavior int, aid string, behavior_time timestamp_ntz"


def test_activity_by_hand(spark):
    t = dt.datetime
    rows = [("U1", 0, t(2015, 11, 30, 23)), ("U1", 1, t(2015, 11, 1)), ("U1", None, t(2015, 1, 1)), ("U1", 1, None),
            ("U1", 2, t(2015, 12, 31)), ("U2", 1, t(2015, 11, 30)), ("U2", 1, t(2015, 12, 30, 23, 59, 59)),
            ("U3", 2, t(2015, 12, 1)), ("", 1, t(2015, 1, 1)), (None, 1, t(2015, 1, 1))]
    df = spark.createDataFrame([(k, uid, b, "A", at) for k, (uid, b, at) in enumerate(rows)], SCHEMA)
    got = {r.uid: (r.n_rows, r.n_published, r.n_viewed, r.n_commented, r.n_7, r.n_30, r.n_90, r.days_since_last,
                   r.days_since_first, r.active_weeks, r.went_silent) for r in C.activity_until(df, C.DEFAULT_AS_OF).collect()}
    assert got == {"U1": (3, 1, 1, 0, 1, 2, 2, 1, 334, 2, True), "U2": (1, 0, 1, 0, 1, 1, 1, 1, 1, 1, False)}


def _chance(silent, others):
    """That a random silent user scores above a random other one."""
    others = np.sort(others)
    return (np.searchsorted(others, silent, "left") + np.searchsorted(others, silent, "right")).mean() / 2 / len(others)


def test_scores_rank_at_least_as_well_as_counts_and_ignore_the_future(spark):
    behavior = read_table(spark, os.path.join(_data_root(), "sf0.01"), "user_behavior")
    rows = C.churn_scores(behavior).toPandas().set_index("uid")
    assert rows.index.is_unique and rows.churn_score.between(0, 1).all()
    counts = C.activity_until(behavior, C.DEFAULT_AS_OF).select("uid", "n_rows").toPandas().set_index("uid").n_rows
    silent, others = rows.index[rows.went_silent], rows.index[~rows.went_silent]
    by_score = _chance(rows.churn_score[silent].to_numpy(), rows.churn_score[others].to_numpy())
    by_count = _chance(-counts[silent].to_numpy(), -counts[others].to_numpy())
    assert by_score >= by_count - 0.02, (by_score, by_count)
    past = behavior.where(F.col("behavior_time") < F.lit("2015-12-01").cast("timestamp_ntz"))
    again = C.churn_scores(past).toPandas().set_index("uid")
    assert np.allclose(again.churn_score[rows.index], rows.churn_score, atol=1e-6) and again.went_silent.all()


@pytest.mark.parametrize("rows", [[], [(1, "U1", 1, "A", dt.datetime(2015, 11, 20))],
                                  [(1, "U1", 1, "A", dt.datetime(2015, 1, 1))]])
def test_few_rows_still_give_a_score(spark, rows):
    got = C.churn_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and all(0 <= r.churn_score <= 1 for r in got)
