"""Plan checks: built-in expressions only, no single-partition window over a
detail table, and the retention filter pushed into the Parquet scan."""

import datetime as dt
import re

import pytest

from tests.conftest import _data_root, table_dirs
from tidemark.plans import (
    landing, profile, quality, reports, retention, snapshots,
)

SF = table_dirs(_data_root())[0]

QUERIES = [
    profile.user_profile_at, profile.latest_per_user_at, profile.stage_counts_at,
    reports.type_engagement_at, reports.monthly_active_users_at, reports.top_articles_at,
    quality.behavior_quality_report_at, snapshots.user_dimension_at,
    landing.change_batches_at, landing.sequence_numbers_at,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> int:
    """Top-level [...] groups at the start of a plan node's arguments."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
        elif depth == 0 and ch not in ", ":
            break
    return groups


def _unpartitioned_windows(plan: str) -> int:
    n = 0
    for line in plan.splitlines():
        i = line.find("Window [")
        if i >= 0 and _bracket_groups(line[i + len("Window "):]) == 2:
            n += 1
    return n


@pytest.mark.parametrize("run", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_single_partition_window(spark, run):
    plan = _plan(run(spark, SF))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A window without partitioning runs in one task; it is allowed only over
    # the k rows of a global top-k.
    if _unpartitioned_windows(plan):
        assert "TakeOrderedAndProject" in plan


def test_retention_filter_is_pushed_down(spark):
    df = retention.retention_expired_at(spark, SF)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(behavior_time), LessThan(behavior_time," in plan


def test_split_expired_partitions_the_table(spark):
    from tidemark.catalog import read_table
    b = read_table(spark, SF, "user_behavior")
    exp, kept = retention.split_expired(b, dt.datetime(2016, 6, 1))
    assert exp.count() + kept.count() == b.count()
    assert exp.join(kept, "seq").count() == 0


def test_key_extract_sorted_on_request(spark):
    from tidemark.catalog import read_table
    rows = profile.user_keys(read_table(spark, SF, "user_basic"), ordered=True).collect()
    keys = [r.user_key for r in rows if r.user_key is not None]
    assert keys == sorted(keys)
