import datetime as dt

import pytest

from tests.conftest import _data_root, table_dirs
from tests.sqlcheck import assert_matches_sql
from tidemark.plans import export as X
from tidemark.plans import incremental as INC


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_profile_jdbc_round_trip(spark, tables_dir):
    assert_matches_sql(X.profile_jdbc_at(spark, tables_dir), tables_dir, X.PROFILE_JDBC_SQL)


def test_jdbc_non_ascii_and_overwrite(spark):
    # Made-up profile rows, one with Chinese text and one with a NULL interest.
    rows = spark.createDataFrame(
        [("U77", 4, "编程", 3, 25, 8, dt.datetime(2015, 7, 9, 10, 11, 12, 5)),
         ("124", -1, None, 0, 2, 0, None)],
        "uid string, degree int, interest_name string, publish_count bigint, view_count bigint, "
        "comment_count bigint, last_time timestamp_ntz")
    url = "jdbc:derby:memory:tidemark_test_rt;create=true"
    out = X.user_info_rows(rows)
    X.export_profile(out, url)
    X.export_profile(out, url)
    assert X.read_exported(spark, url).count() == 4
    X.export_profile(out, url, mode="overwrite")
    got = sorted(tuple(r) for r in X.read_exported(spark, url).collect())
    assert got == [("124", -1, None, 0, 2, 0, None),
                   ("U77", 4, "编程", 3, 25, 8, "2015-07-09 10:11:12.000005")]


def test_count_overflow_fails(spark):
    rows = spark.createDataFrame([("u", 1, None, 2147483648, 0, 0, None)],
                                 "uid string, degree int, interest_name string, publish_count bigint, "
                                 "view_count bigint, comment_count bigint, last_time timestamp_ntz")
    with pytest.raises(Exception):
        X.user_info_rows(rows).collect()


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_profile_incremental(spark, tables_dir):
    assert_matches_sql(INC.profile_incremental_at(spark, tables_dir), tables_dir,
                       INC.PROFILE_INCREMENTAL_SQL)


def test_only_rows_of_touched_users_are_aggregated(spark):
    from tidemark.plans.profile import user_activity
    behavior = spark.createDataFrame([(1, "U1", 1, "A1", None)],
                                     "seq bigint, uid string, behavior int, aid string, behavior_time timestamp_ntz")
    users = spark.createDataFrame([("U1",)], "uid string")
    plan = user_activity(INC.behavior_of(behavior, users))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.index("LeftSemi")


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_profile_sync_matches_its_sql(spark, tables_dir):
    assert_matches_sql(INC.profile_sync_at(spark, tables_dir), tables_dir, INC.PROFILE_SYNC_SQL)


def test_sync_sends_differences_once(spark, tmp_path, monkeypatch):
    from tidemark.sources.keyed_table import KeyedTable
    from tidemark.streaming.activity import profile_table
    at = dt.datetime(2015, 1, 1)
    exported = profile_table(spark, str(tmp_path))
    # Made-up profiles: one stays, one loses its interest, one goes and one is new.
    same, gone = ("U1", 1, None, 1, 2, 3, at), ("U3", 1, "x", 1, 2, 3, None)
    exported.merge(upserts=spark.createDataFrame([same, ("U2", 1, "x", 1, 2, 3, at), gone], exported.schema))
    new = spark.createDataFrame([same, ("U2", 1, None, 1, 2, 3, at), ("U4", 1, "x", 1, 2, 3, at)], exported.schema)

    def stop(self, *args):
        raise OSError("stopped before the new version had a name")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_publish", stop)
        with pytest.raises(OSError):
            INC.sync_profile(exported, new)
    assert gone in set(map(tuple, exported.read().collect()))
    sent = sorted(map(tuple, INC.sync_profile(exported, new).collect()))
    assert sent == [("U2", "update", 1, None, 1, 2, 3, at), ("U3", "delete", *[None] * 6),
                    ("U4", "insert", 1, "x", 1, 2, 3, at)]
    assert sorted(exported.read().collect()) == sorted(new.collect())
    assert INC.sync_profile(exported, new).count() == 0
