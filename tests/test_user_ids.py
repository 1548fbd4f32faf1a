"""One spelling per user. All rows are made up for the tests."""

import pytest

from tests.conftest import _data_root, table_dirs
from tests.sqlcheck import assert_matches_sql
from tidemark.plans import user_ids as U
from tidemark.plans.ingest import detail_table
from tidemark.schemas import BY_TABLE
from tidemark.sources.keyed_table import KeyedTable


@pytest.mark.parametrize("tables_dir", table_dirs(_data_root()))
def test_matches_reference_sql(spark, tables_dir):
    assert_matches_sql(U.unify_user_ids_at(spark, tables_dir), tables_dir, U.UNIFY_USER_IDS_SQL)


@pytest.mark.parametrize("stop_at", [None, 1, 2])
def test_a_rerun_completes_and_a_new_run_finds_nothing(spark, tmp_path, monkeypatch, stop_at):
    rows = {"user_basic": [(1, "U42"), (2, "X000042"), (3, "U7"), (4, ""), (5, None), (6, "guest")],
            "user_skill": [(1, "U42"), (2, "u42"), (3, "X000042"), (4, "U0007"), (5, "U0007"), (6, "U9"), (7, None)]}
    tables = {}
    for name, data in rows.items():
        schema = BY_TABLE[name].schema()
        some = spark.createDataFrame(data, "seq bigint, uid string")
        tables[name] = detail_table(spark, str(tmp_path), BY_TABLE[name])
        tables[name].merge(upserts=spark.createDataFrame([], schema).unionByName(some, allowMissingColumns=True))

    def unify(request):
        return sorted(tuple(r) for r in U.unify_user_ids(spark, tables, f"{tmp_path}/{request}").collect())

    merge, merges = KeyedTable.merge, []

    def stopping(self, **changes):
        merges.append(self)
        if len(merges) == stop_at:
            raise OSError("stopped between two tables")
        return merge(self, **changes)

    if stop_at:
        with monkeypatch.context() as m:
            m.setattr(KeyedTable, "merge", stopping)
            with pytest.raises(OSError):
                unify("first")
    assert unify("first") == [("user_basic", "U42", "X000042", 1), ("user_skill", "U0007", "U7", 2),
                              ("user_skill", "U42", "X000042", 1), ("user_skill", "u42", "X000042", 1)]
    got = {name: [r.uid for r in t.read().orderBy("seq").collect()] for name, t in tables.items()}
    assert got == {"user_basic": ["X000042", "X000042", "U7", "", None, "guest"],
                   "user_skill": ["X000042", "X000042", "X000042", "U7", "U7", "U9", None]}
    assert unify("second") == []
