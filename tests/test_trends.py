import datetime as dt

import pytest

from tests.conftest import _data_root, table_dirs
from tests.sqlcheck import assert_matches_sql
from tidemark.plans import trends

CASES = [
    (trends.user_sessions_at, trends.USER_SESSIONS_SQL),
    (trends.user_cohorts_at, trends.USER_COHORTS_SQL),
    (trends.article_daily_trend_at, trends.ARTICLE_DAILY_TREND_SQL),
]


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, run, sql):
    assert_matches_sql(run(spark, tables_dir), tables_dir, sql)


def _behavior(spark, rows):
    times = [(u, b, a, t and dt.datetime.fromisoformat(t)) for u, b, a, t in rows]
    return spark.createDataFrame(times, "uid string, behavior int, aid string, behavior_time timestamp_ntz")


def test_sessions_cross_midnight_and_end_at_exactly_thirty_minutes(spark):
    behavior = _behavior(spark, [
        ("U1", 1, "A", "2015-03-01 23:20:00"), ("U1", 1, "A", "2015-03-01 23:49:59.999999"),
        ("U1", 9, "A", "2015-03-02 00:10:00"), ("U1", 9, "A", "2015-03-02 00:10:00"),
        ("U1", None, None, "2015-03-02 00:40:00"), ("U1", 1, "A", "2015-03-02 12:00:00.5"),
        ("U1", 1, "A", "2015-03-02 12:00:02"), ("U1", 1, "A", "2015-03-02 20:00:00"),
        ("", 1, "A", "2015-03-02 20:00:00"), (None, 1, "A", "2015-03-02 20:00:00"), ("U2", 1, "A", None)])
    got = sorted(tuple(r) for r in trends.user_sessions(behavior).collect())
    assert got == [("U1", dt.date(2015, 3, 1), 1, 3000.0, 3000.0), ("U1", dt.date(2015, 3, 2), 3, 1.5, 1.5)]


def test_session_over_several_days(spark):
    start = dt.datetime(2015, 3, 1, 12)
    rows = [("U1", 1, "A", (start + dt.timedelta(minutes=29 * k)).isoformat()) for k in range(150)]
    got = [tuple(r) for r in trends.user_sessions(_behavior(spark, rows)).collect()]
    assert got == [("U1", dt.date(2015, 3, 1), 1, 149 * 29 * 60.0, 149 * 29 * 60.0)]


def test_cohorts_of_three_users(spark):
    behavior = _behavior(spark, [
        ("U1", 1, "A", "2015-01-31 23:59:59"), ("U1", 1, "A", "2015-03-01 00:00:00"),
        ("U2", 1, "A", "2015-01-01 00:00:00"), ("U3", 1, "A", "2015-03-05 00:00:00"), ("U3", 1, "A", None)])
    jan, mar = dt.date(2015, 1, 1), dt.date(2015, 3, 1)
    got = sorted(tuple(r) for r in trends.user_cohorts(behavior).collect())
    assert got == [(jan, jan, 2, 2), (jan, mar, 2, 1), (mar, mar, 1, 1)]


def test_trend_of_one_article(spark):
    behavior = _behavior(spark, [
        ("U1", 1, "A", "2015-01-31 23:59:59"), ("U1", 1, "A", "2015-01-31 23:59:59"), ("", 2, "A", "2015-01-31 01:00:00"),
        ("U2", 0, "A", "2015-02-01 00:00:00"), ("U2", 1, "", "2015-02-01 00:00:00"), ("U2", 1, "A", None)])
    got = sorted(tuple(r) for r in trends.article_daily_trend(behavior).collect())
    assert got == [("A", dt.date(2015, 1, 31), 2, 1, 1), ("A", dt.date(2015, 2, 1), 0, 0, 1)]
