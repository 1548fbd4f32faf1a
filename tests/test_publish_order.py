"""Publishing in the order of events, and the report on what messages lose.
The landing lines are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import _data_root, table_dirs
from tests.sqlcheck import assert_matches_sql
from tidemark.operators.ordinal import RANGE, position_in_order
from tidemark.plans import landing as L
from tidemark.sources import raw_files as RF

RAW = "file_path string, byte_offset bigint, line string"


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_matches_reference_sql(spark, tables_dir):
    assert_matches_sql(L.publish_time_ordered_at(spark, tables_dir), tables_dir, L.PUBLISH_TIME_ORDERED_SQL)
    assert_matches_sql(L.publish_report_at(spark, tables_dir), tables_dir, L.PUBLISH_REPORT_SQL)


def _behavior(*times):
    return [(offset, "\x01".join(["U1", "1", "A1", *([t] if t is not None else [])])) for offset, t in enumerate(times)]


def test_events_of_two_files_by_hand(spark, tmp_path):
    first = _behavior("2015-01-01 00:00:02", "2015-01-01 00:00:01", "bad", None)
    second = _behavior("2015-01-01 00:00:01", "2015-01-01 00:00:01.5", "2015-01-01 00:00:01.50")
    raw = spark.createDataFrame([("a/userBehavior", *r) for r in first] + [("b/userBehavior", *r) for r in second]
                                + [("b/userSkill", 0, "U1\x01java")], RAW)
    stored = L.publish_time_ordered(raw, str(tmp_path / "log"))
    got = {r.seq: (r.file_path, r.byte_offset, r.key) for r in stored.collect()}
    # As text the times are 01, 01, 01.5, 01.50, 02, bad and none; each change ends a batch.
    a, b = "a/userBehavior", "b/userBehavior"
    assert got == {1: (a, 1, "1"), 2: (b, 0, "3"), 3: (b, 1, "3"), 4: (b, 2, "4"), 5: (a, 0, "5"),
                   6: (a, 2, "6"), 7: (a, 3, "7"), None: (None, None, "7")}
    assert stored.where("seq = 7").first().value == "2,U1,1,A1,7"


def test_many_equal_times_are_cut_into_several_ranges(spark):
    rng = random.Random(3)
    rows = [(f"{rng.choice('abc')}/userBehavior", k, f"U{k}\x011\x01A\x012015-01-01 00:00:0{max(0, rng.randrange(-9, 4))}")
            for k in range(4000)]
    raw = spark.createDataFrame(rows, RAW)
    expected = sorted((line[-2:], path, k) for path, k, line in rows)
    ordered = L.time_ordered_messages(raw).orderBy("seq").collect()
    assert [(r.file_path, r.byte_offset) for r in ordered] == [e[1:] for e in expected]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # the rows are few
    try:
        ranges = position_in_order(raw, [RF.tag_of_path(), F.col("byte_offset"), F.col("file_path")])
        ranges = ranges.groupBy(RANGE).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(ranges) > 1 and max(r["count"] for r in ranges) < 2000


def test_commas_lose_and_let_in_lines(spark, tmp_path):
    lines = ["U1\x013\x01School\x01Maths",            # accepted by both
             "U1\x013\x01School, North\x01Maths",     # lost: one field too many
             "U1\x013\x01School,Maths",               # misread: the comma makes up for a missing field
             "U1\x01x\x01School\x01Maths", ""]         # rejected by both
    raw = spark.createDataFrame([("userEdu", k, line) for k, line in enumerate(lines)] + [("other", 0, "a")], RAW)
    got = {r.file_path: tuple(r)[1:] for r in L.publish_report(raw, str(tmp_path)).collect()}
    assert got == {"userEdu": (5, 2, 1, 1), "other": (1, 0, 0, 0)}
