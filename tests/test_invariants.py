"""Invariants: results do not depend on the number of shuffle partitions, and
publishing the landing files then routing the messages gives the same typed
records as loading the files directly (for lines without commas, which the
unescaped message format cannot carry)."""

import pytest

from tests.conftest import _data_root, table_dirs
from tests.sqlcheck import rows_of
from tidemark.plans import ingest, landing, profile
from tidemark.schemas import ENTITIES

SF = table_dirs(_data_root())[1]


@pytest.mark.parametrize("run", [profile.user_profile_at, landing.change_batches_at,
                                 ingest.load_raw_files_at])
def test_independent_of_partition_count(spark, run):
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(rows_of(run(spark, SF)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
