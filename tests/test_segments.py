"""User segments against many independent groupings."""

import os

import numpy as np

from tests.conftest import _data_root
from tidemark.catalog import read_table
from tidemark.plans import segments as S
from tidemark.plans.profile import user_activity


def _cost(points, labels):
    return sum(((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum() for k in np.unique(labels))


def _grouping(points, k, rng):
    centers = points[rng.choice(len(points), k, replace=False)]
    for _ in range(40):
        labels = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.array([points[labels == j].mean(axis=0) if (labels == j).any() else points[rng.integers(len(points))]
                            for j in range(k)])
    return _cost(points, labels)


def test_segments_are_close_to_the_best_grouping(spark):
    activity = user_activity(read_table(spark, os.path.join(_data_root(), "sf0.01"), "user_behavior")).persist()
    rows = S.user_segments(activity, S.find_centers(activity)).toPandas()
    assert len(rows) == activity.count() and rows.segment.nunique() == 5
    assert rows.groupby(S.COUNTS).segment.nunique().max() == 1
    points, rng = np.log1p(rows[S.COUNTS].to_numpy(float)), np.random.default_rng(1)
    assert _cost(points, rows.segment.to_numpy()) <= 1.05 * min(_grouping(points, 5, rng) for _ in range(30))


def test_few_positions_and_no_users(spark):
    schema = "uid string, publish_count bigint, view_count bigint, comment_count bigint"
    activity = spark.createDataFrame([("a", 0, 1, 0), ("b", 0, 1, 0), ("c", 9, 1, 0)], schema)
    segments = S.user_segments(activity, S.find_centers(activity))
    assert {r.uid: r.segment for r in segments.collect()} == {"a": 0, "b": 0, "c": 1}
    assert {r.segment: (r.n_users, r.mean_publish_count) for r in S.segment_report(segments).collect()} == {0: (2, 0), 1: (1, 9)}
    for few in (activity.limit(1), activity.limit(0)):
        assert S.user_segments(few, S.find_centers(few)).count() == few.count()
