"""Reports, quality checks, snapshots and recommendations on a few made-up rows,
with results worked out by hand."""

import datetime as dt

import pytest

from tidemark.plans import quality, reports, snapshots
from tidemark.schemas import BY_TABLE


def _at(text):
    return dt.datetime.fromisoformat(text)


JAN, FEB, LATE = _at("2015-01-05 10:00"), _at("2015-02-01 00:00"), _at("2016-07-01 00:00")
HOUR = dt.timedelta(hours=1)
ROWS = {
    "user_behavior": [
        (1, "U1", 0, "A", JAN), (2, "U1", 1, "A", JAN + HOUR), (3, "U1", 1, "A", JAN + HOUR), (4, "U2", 1, "A", FEB),
        (5, "U2", 2, "B", FEB + 9 * HOUR), (6, "", 1, "B", FEB + 10 * HOUR), (7, None, 1, "B", None),
        (8, "X9", 7, "Z", LATE), (9, "U1", None, None, FEB + 24 * HOUR), (10, "Ux", 1, "", FEB + 24 * HOUR)],
    "article_info": [
        (1, "A", 0, 0, 5, 0, "1", "0", "1"), (2, "A", 0, 0, 9, 1, "2", "0", "1"), (3, "B", 0, 0, None, 3, None, "0", "1"),
        (4, "C", 0, 0, 2, 0, "2", "0", "1"), (5, None, 0, 0, 1, 1, "2", "0", "1")],
    "user_basic": [
        (1, "U1", "f", "1", 1, 2, 3), (2, "U2", "m", "1", 4, 4, 4), (3, "U2", "m", "0", 5, 5, 5),
        (4, "X2", "m", "0", None, 5, 6), (5, None, "m", "0", 0, 0, 0)],
    "user_edu": [(1, "U01", 3, "North School", "Maths"), (2, "U1", 20, "South School", "Maths")],
    "user_interest": [(1, "U1", "Java"), (2, "U1", " java"), (3, "U2", "JAVA　"), (4, "U2", "深度  学习"),
                      (5, "", "java"), (6, "U3", ""), (7, "U3", None)],
    "user_skill": [(1, "U1", "SQL;sql; Go "), (2, "U2", "go;;"), (3, None, "go"), (4, "U3", ";")],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {name: spark.createDataFrame(rows, BY_TABLE[name].schema()) for name, rows in ROWS.items()}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _is(df, *expected):
    assert _rows(df) == sorted(expected, key=str)


def test_activity_by_day_and_month(tables):
    behavior = tables["user_behavior"]
    jan, feb = JAN.date(), FEB.date()
    _is(reports.daily_activity(behavior), (jan, 0, 1, 1), (jan, 1, 2, 1), (feb, 1, 2, 1), (feb, 2, 1, 1),
        (dt.date(2015, 2, 2), None, 1, 1), (dt.date(2015, 2, 2), 1, 1, 1), (LATE.date(), 7, 1, 1))
    _is(reports.monthly_active_users(behavior), (dt.date(2015, 1, 1), 1, 1), (feb, 3, 2), (LATE.date(), 1, 1))


def test_engagement_by_article_and_type(tables):
    behavior, articles = tables["user_behavior"], tables["article_info"]
    _is(reports.article_engagement(behavior, articles), ("A", 1, 3, 0, 2, JAN, FEB, "2"),
        ("B", 0, 2, 1, 1, FEB + 9 * HOUR, FEB + 10 * HOUR, None), ("Z", 0, 0, 0, 1, LATE, LATE, None))
    _is(reports.article_counter_reconcile(articles, behavior),
        ("A", 9, 3, 6, 1, 0, 1), ("B", None, 2, None, 3, 1, 2), ("C", 2, 0, 2, 0, 0, 0))
    _is(reports.type_engagement(articles, behavior), ("2", 1, 3, 0, 2), (None, 0, 2, 1, 1))


def test_ranks_of_articles_and_users(tables):
    behavior = tables["user_behavior"]
    _is(reports.top_articles(behavior), (1, "A", 3, 2), (2, "B", 2, 0))
    _is(reports.top_articles(behavior, 1), (1, "A", 3, 2))
    _is(reports.top_users(behavior), (1, "U1", 3, 1), (2, "U2", 2, 2), (3, "Ux", 1, 0))


def test_popular_tags(tables):
    _is(reports.interest_popularity(tables["user_interest"]), ("java", 2), ("深度 学习", 1))
    _is(reports.skill_popularity(tables["user_skill"]), ("sql", 1), ("go", 2))


def test_activity_by_degree_leaves_out_users_whose_latest_id_is_silent(tables):
    # User number 2 was last written X2, and nothing was logged under that id.
    _is(reports.degree_activity(*(tables[t] for t in ("user_basic", "user_edu", "user_interest", "user_behavior"))),
        (-1, 1, 1, 2, 0))


def test_repeats_and_unknown_ids(tables):
    behavior = tables["user_behavior"]
    assert {r.seq for r in quality.behavior_dedup(behavior).collect()} == set(range(1, 11)) - {3}
    _is(quality.duplicate_events(behavior), (2, "U1", 1, "A", JAN + HOUR, 2, 3))
    _is(quality.orphan_behavior(tables["user_basic"], behavior), ("X9", 1, LATE, LATE),
        ("Ux", 1, FEB + 24 * HOUR, FEB + 24 * HOUR))
    _is(quality.unknown_articles(tables["article_info"], behavior), ("Z", 1, 1, LATE))
    _is(quality.key_conflicts(tables["user_basic"], tables["user_edu"], tables["user_interest"]),
        (1, 2, ["U01", "U1"]), (2, 2, ["U2", "X2"]))


def test_every_quality_check(tables):
    report = quality.behavior_quality_report(tables["user_behavior"], tables["user_basic"], tables["article_info"])
    assert dict(map(tuple, report.collect())) == {
        "null_uid": 1, "empty_uid": 1, "bad_user_key": 1, "null_code": 1, "unknown_code": 1, "missing_aid": 2,
        "null_time": 1, "after_as_of": 1, "unknown_user": 2, "unknown_article": 1, "repeated_event": 1}


def test_newest_records(tables):
    assert {(r.uid, r.seq) for r in snapshots.user_snapshot(tables["user_basic"]).collect()} == {
        ("U1", 1), ("U2", 3), ("X2", 4)}
    assert {(r.aid, r.seq, r.view_count) for r in snapshots.article_snapshot(tables["article_info"]).collect()} == {
        ("A", 2, 9), ("B", 3, None), ("C", 4, 2)}
    _is(snapshots.user_dimension(*(tables[t] for t in ("user_basic", "user_edu", "user_interest", "user_skill"))),
        (1, "U1", "f", "1", 1, 2, 3, -1, ["java"], ["go", "sql"]),
        (2, "X2", "m", "0", None, 5, 6, None, ["java", "深度 学习"], ["go"]))
