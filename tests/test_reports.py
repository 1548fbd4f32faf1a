import math

import pytest

from tests.conftest import _data_root, table_dirs
from tests.sqlcheck import assert_matches_sql, duck
from tidemark.plans import quality as Q
from tidemark.plans import reports as R
from tidemark.plans import snapshots as S

CASES = [
    (R.daily_activity_at, R.DAILY_ACTIVITY_SQL),
    (R.monthly_active_users_at, R.MONTHLY_ACTIVE_USERS_SQL),
    (R.article_engagement_at, R.ARTICLE_ENGAGEMENT_SQL),
    (R.article_counter_reconcile_at, R.ARTICLE_COUNTER_RECONCILE_SQL),
    (R.type_engagement_at, R.TYPE_ENGAGEMENT_SQL),
    (R.degree_activity_at, R.DEGREE_ACTIVITY_SQL),
    (R.interest_popularity_at, R.INTEREST_POPULARITY_SQL),
    (R.skill_popularity_at, R.SKILL_POPULARITY_SQL),
    (R.top_articles_at, R.TOP_ARTICLES_SQL),
    (R.top_users_at, R.TOP_USERS_SQL),
    (Q.behavior_dedup_at, Q.BEHAVIOR_DEDUP_SQL),
    (Q.duplicate_events_at, Q.DUPLICATE_EVENTS_SQL),
    (Q.orphan_behavior_at, Q.ORPHAN_BEHAVIOR_SQL),
    (Q.unknown_articles_at, Q.UNKNOWN_ARTICLES_SQL),
    (Q.behavior_quality_report_at, Q.BEHAVIOR_QUALITY_REPORT_SQL),
    (Q.key_conflicts_at, Q.KEY_CONFLICTS_SQL),
    (S.user_snapshot_at, S.USER_SNAPSHOT_SQL),
    (S.article_snapshot_at, S.ARTICLE_SNAPSHOT_SQL),
    (S.user_dimension_at, S.USER_DIMENSION_SQL),
]


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, run, sql):
    assert_matches_sql(run(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_article_reach_within_five_percent(spark, tables_dir):
    got = {r.aid: r.approx_users for r in R.article_reach_approx_at(spark, tables_dir).collect()}
    exact = dict(duck(tables_dir).execute(
        "SELECT aid, count(DISTINCT CASE WHEN uid <> '' THEN uid END) FROM user_behavior "
        "WHERE aid <> '' GROUP BY aid").fetchall())
    assert set(got) == set(exact)
    for aid, n in exact.items():
        assert abs(got[aid] - n) <= 0.05 * n, (aid, got[aid], n)


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_daily_users_within_five_percent(spark, tables_dir):
    got = {r.day: r.approx_users for r in R.daily_active_users_approx_at(spark, tables_dir).collect()}
    exact = dict(duck(tables_dir).execute(
        "SELECT CAST(behavior_time AS DATE), count(DISTINCT CASE WHEN uid <> '' THEN uid END) "
        "FROM user_behavior WHERE behavior_time IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_activity_quantiles_rank_bound(spark, tables_dir):
    rows = {r.behavior: r for r in R.activity_quantiles_at(spark, tables_dir).collect()}
    assert sorted(rows) == [0, 1, 2]
    con = duck(tables_dir)
    for code in (0, 1, 2):
        values = sorted(v for (v,) in con.execute(
            "SELECT count(*) FROM user_behavior WHERE behavior = ? AND uid <> '' GROUP BY uid",
            [code]).fetchall())
        n = len(values)
        assert rows[code].n_users == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, rows[code].q50), (0.9, rows[code].q90), (0.99, rows[code].q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (code, q, got)
            assert min(abs(r - target) for r in ranks) <= tol, (code, q, got)
