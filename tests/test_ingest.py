import os

import pytest

from tests.conftest import _data_root, table_dirs
from tests.sqlcheck import assert_matches_sql, rows_of, sql_rows
from tidemark.catalog import read_table
from tidemark.plans import ingest as I
from tidemark.schemas import ENTITIES

RUNNERS = {
    "article_info": I.ingest_article_info_at,
    "user_basic": I.ingest_user_basic_at,
    "user_behavior": I.ingest_user_behavior_at,
    "user_edu": I.ingest_user_edu_at,
    "user_interest": I.ingest_user_interest_at,
    "user_skill": I.ingest_user_skill_at,
}


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
@pytest.mark.parametrize("table", [e.table for e in ENTITIES])
def test_ingest_matches_reference_sql(spark, tables_dir, table):
    assert_matches_sql(RUNNERS[table](spark, tables_dir), tables_dir, I.INGEST_SQL[table])


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_rejects_match_reference_sql(spark, tables_dir):
    assert_matches_sql(I.raw_rejects_at(spark, tables_dir), tables_dir, I.RAW_REJECTS_SQL)


def test_made_up_rejects(spark):
    # Made-up landing lines covering each reject reason.
    s = "\x01"
    rows = [
        ("/l/userBehavior.txt", 0, s.join(["U1", "1", "A1", "2015-01-01 10:00:00"])),
        ("/l/userBehavior.txt", 10, s.join(["U1", " 5", "A1", "2015-01-01 10:00:00"])),
        ("/l/userBehavior.txt", 20, s.join(["U1", "5.0", "A1", "2015-01-01 10:00:00"])),
        ("/l/userBehavior.txt", 30, s.join(["U1", "1", "A1", "2015/03/01 10:00:00"])),
        ("/l/userBehavior.txt", 40, s.join(["U1", "1", "A1", "2015-13-01 10:00:00"])),
        ("/l/userBehavior.txt", 50, s.join(["U1", "1", "A1", "2015-01-01 10:00:00\r"])),
        ("/l/userBehavior.txt", 60, s.join(["U1", "1", "A1", "2015-01-01 10:00:00.5"])),
        ("/l/userBehavior.txt", 70, s.join(["U1", "99999999999", "A1", "2015-01-01 10:00:00"])),
        ("/l/userBehavior.txt", 80, s.join(["U1", "1", "A1"])),
        ("/l/userbehavior.txt", 0, s.join(["U1", "1", "A1", "2015-01-01 10:00:00"])),
        ("/l/userBasic.txt", 0, s.join(["U1", "1", "0", "abc", "5.0", "7\r"])),
    ]
    raw = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    got = {(r.file_path, r.byte_offset): r.reason for r in I.raw_rejects(raw).collect()}
    assert got == {
        ("/l/userBehavior.txt", 10): "bad_integer",
        ("/l/userBehavior.txt", 20): "bad_integer",
        ("/l/userBehavior.txt", 30): "bad_time",
        ("/l/userBehavior.txt", 40): "bad_time",
        ("/l/userBehavior.txt", 50): "bad_time",
        ("/l/userBehavior.txt", 70): "bad_integer",
        ("/l/userBehavior.txt", 80): "field_count",
        ("/l/userbehavior.txt", 0): "unknown_entity",
    }
    basic = I.ingest_entity(raw, "user_basic").collect()
    assert [(r.follow_num, r.fans_num, r.friend_num) for r in basic] == [(None, None, None)]
    beh = sorted(I.ingest_entity(raw, "user_behavior").collect(), key=lambda r: r.seq)
    assert [r.seq for r in beh] == [1, 7]
    assert beh[1].behavior_time.microsecond == 500000


def test_load_raw_files(spark, scratch):
    tables_dir = os.path.join(_data_root(), "sf0.01")
    raw = read_table(spark, tables_dir, "raw_lines")
    root = os.path.join(scratch, "load1")
    report = I.load_raw_files(spark, raw, root)
    assert rows_of(report) == sql_rows(tables_dir, I.LOAD_RAW_FILES_SQL)
    stored = {}
    for e in ENTITIES:
        stored[e.table] = rows_of(I.detail_table(spark, root, e).read())
        winners = sql_rows(tables_dir, f"""
            SELECT seq, {', '.join(e.field_names)} FROM ({I.INGEST_SQL[e.table]})
            QUALIFY row_number() OVER (PARTITION BY seq ORDER BY file_path DESC) = 1""")
        assert stored[e.table] == winners, e.table
    n_rejects = I.line_quarantine(spark, root).read().count()
    assert n_rejects == len(sql_rows(tables_dir, I.RAW_REJECTS_SQL))
    # Rerunning the same load leaves every table unchanged.
    I.load_raw_files(spark, raw, root)
    for e in ENTITIES:
        assert rows_of(I.detail_table(spark, root, e).read()) == stored[e.table]
    assert I.line_quarantine(spark, root).read().count() == n_rejects


def test_start_seq_appends_after_existing_records(spark, scratch):
    s = "\x01"
    # Made-up landing lines for two loads of the same file name.
    raw = spark.createDataFrame([("/l/userSkill.txt", 0, s.join(["U1", "java"])),
                                 ("/l/userSkill.txt", 8, s.join(["U2", "sql"]))],
                                "file_path string, byte_offset bigint, line string")
    root = os.path.join(scratch, "load-append")
    I.load_raw_files(spark, raw, root)
    I.load_raw_files(spark, raw, root, start_seq=2)
    from tidemark.schemas import BY_TABLE
    got = sorted(tuple(r) for r in I.detail_table(spark, root, BY_TABLE["user_skill"]).read().collect())
    assert got == [(1, "U1", "java"), (2, "U2", "sql"), (3, "U1", "java"), (4, "U2", "sql")]
