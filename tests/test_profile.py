import datetime as dt

import pytest

from tests.conftest import table_dirs, _data_root
from tests.sqlcheck import assert_matches_sql
from tidemark.plans import profile as P

CASES = [
    (P.user_keys_at, P.USER_KEYS_SQL),
    (P.clean_degree_at, P.CLEAN_DEGREE_SQL),
    (P.clean_interest_at, P.CLEAN_INTEREST_SQL),
    (P.behavior_flags_at, P.BEHAVIOR_FLAGS_SQL),
    (P.user_activity_at, P.USER_ACTIVITY_SQL),
    (P.latest_per_user_at, P.LATEST_PER_USER_SQL),
    (P.active_users_at, P.ACTIVE_USERS_SQL),
    (P.inactive_users_at, P.INACTIVE_USERS_SQL),
    (P.user_profile_at, P.USER_PROFILE_SQL),
    (P.null_audit_at, P.NULL_AUDIT_SQL),
    (P.stage_counts_at, P.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, run, sql):
    assert_matches_sql(run(spark, tables_dir), tables_dir, sql)


def _edge_tables(spark):
    basic = spark.createDataFrame(
        [(1, "U001"), (2, "U002"), (3, "U003"), (4, "U004"), (5, "U005"), (6, "U006"),
         (7, "U6"), (8, "")], "seq bigint, uid string")
    edu = spark.createDataFrame(
        [(1, "U001", 3), (2, "U001", 15), (3, "X4", -7), (9, "U002", 4), (10, "U002", 16)],
        "seq bigint, uid string, degree int")
    interest = spark.createDataFrame(
        [(1, "U001", "java"), (2, "U001", "我"), (3, "U002", "")],
        "seq bigint, uid string, interest_name string")
    t = dt.datetime
    behavior = spark.createDataFrame(
        [(1, "U001", 0, t(2015, 1, 1, 10, 0, 0, 123000)), (2, "U001", 1, t(2015, 6, 1)),
         (3, "U001", 1, t(2015, 6, 1)), (4, "U001", 2, t(2015, 2, 1)),
         (5, "U002", 9, t(2015, 3, 1)), (6, "U003", 1, t(2015, 4, 1)),
         (7, "U004", 2, t(2015, 5, 1)), (8, "U006", 1, t(2015, 5, 1)),
         (9, "U099", 1, t(2015, 5, 1)), (10, "", 1, t(2015, 5, 1))],
        "seq bigint, uid string, behavior int, behavior_time timestamp_ntz")
    return basic, edu, interest, behavior


def test_profile_edge_cases(spark):
    rows = {r.uid: tuple(r) for r in P.user_profile(*_edge_tables(spark)).collect()}
    t = dt.datetime
    assert rows == {
        "U001": ("U001", 15, "我", 1, 2, 1, t(2015, 6, 1)),
        "U002": ("U002", -1, "null", 0, 0, 0, t(2015, 3, 1)),
        "U003": ("U003", -1, None, 0, 1, 0, t(2015, 4, 1)),
        "U004": ("U004", -7, None, 0, 0, 1, t(2015, 5, 1)),
    }


def test_user_key_shapes(spark):
    from tidemark.functions import user_key
    ids = ["U000000042", "X000000042", "U42", "guest", "U 42", "U99999999999", "U+7",
           "U-7", "U", "", None, "U42\r", "u0", "U2147483647", "U2147483648"]
    df = spark.createDataFrame([(i,) for i in ids], "uid string")
    got = dict((r.uid, r.k) for r in df.select("uid", user_key("uid").alias("k")).collect())
    assert got == {"U000000042": 42, "X000000042": 42, "U42": 42, "guest": None, "U 42": None,
                   "U99999999999": None, "U+7": 7, "U-7": -7, "U": None, "": None, None: None,
                   "U42\r": None, "u0": 0, "U2147483647": 2147483647, "U2147483648": None}


def test_profile_job_writes_table_and_stage_report(spark, scratch):
    import os

    from tests.sqlcheck import sql_rows
    from tidemark.catalog import read_table
    tables_dir = table_dirs(_data_root())[1]
    t = {n: read_table(spark, tables_dir, n) for n in
         ("user_basic", "user_edu", "user_interest", "user_behavior")}
    out = os.path.join(scratch, "profile-job")
    counts = P.profile_job(t["user_basic"], t["user_edu"], t["user_interest"],
                           t["user_behavior"], out)
    assert sorted(tuple(r) for r in counts.collect()) == sorted(
        sql_rows(tables_dir, P.STAGE_COUNTS_SQL))
    assert spark.read.parquet(out + "/user_profile").count() == dict(
        (r.stage, r.n_rows) for r in counts.collect())["user_profile"]
