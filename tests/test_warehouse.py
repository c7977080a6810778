"""Tests for atomic commits and snapshot isolation in the warehouse."""

import pytest
from pyspark.errors import PySparkException

from tests.support import frame, collect_sorted
from tillbook.jobs.tables import compact_table
from tillbook.sources.warehouse import ConcurrentCommitError


def create_key_value_df(spark, *rows):
    return frame(spark, rows, key="bigint", value="string")


def test_failed_write_leaves_tables_and_marks_unchanged(spark, warehouse):
    warehouse.store("a", create_key_value_df(spark, (1, "old")))
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('disk full'), id) AS key"
    )
    with pytest.raises(
        PySparkException, match="disk full"
    ), warehouse.commit() as commit:
        commit.replace("a", create_key_value_df(spark, (1, "new")))
        commit.replace("b", failing_df)
        commit.mark("done", True)
    snapshot = warehouse.snapshot()
    assert collect_sorted(snapshot.read("a")) == [(1, "old")]
    assert not snapshot.has("b")
    assert snapshot.marks == {}


def test_overwriting_a_table_from_itself_does_not_affect_existing_readers(
    spark, warehouse
):
    original_df = warehouse.store("a", create_key_value_df(spark, (1, "x")))
    assert collect_sorted(
        warehouse.store("a", original_df.selectExpr("key + 1 AS key", "value"))
    ) == [(2, "x")]
    assert (
        collect_sorted(original_df)
        == collect_sorted(warehouse.snapshot(1).read("a"))
        == [(1, "x")]
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    df = create_key_value_df(spark, (1, "a"), (2, "b"), (15, "c"), (None, "d"))
    with warehouse.commit() as commit:
        commit.replace("a", df, partition_by="key DIV 10")
    before = warehouse.snapshot().tables["a"].folders
    with warehouse.commit() as commit:
        commit.upsert("a", create_key_value_df(spark, (2, None), (31, "e")), ["key"])
    after = warehouse.snapshot().tables["a"].folders
    assert collect_sorted(warehouse.read("a")) == [
        (1, "a"),
        (2, None),
        (15, "c"),
        (31, "e"),
        (None, "d"),
    ]
    assert {
        partition for partition in after if after[partition] != before.get(partition)
    } == {"0", "3"}


def test_compaction_merges_appends_and_preserves_rows_and_marks(spark, warehouse):
    for key in range(4):
        with warehouse.commit() as commit:
            commit.ensure("a", "key bigint, value string", "key % 2")
            commit.append("a", create_key_value_df(spark, (key, "x")))
            commit.mark("last", key)
    assert collect_sorted(compact_table(warehouse, "a"), "key") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    snapshot = warehouse.snapshot()
    assert [len(folders) for folders in snapshot.tables["a"].folders.values()] == [1, 1]
    assert snapshot.marks == {"last": 3}


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.store("a", create_key_value_df(spark, (1, "x")))
    with pytest.raises(ValueError, match="columns"), warehouse.commit() as commit:
        commit.append("a", frame(spark, [(2, 2)], key="bigint", value="int"))


def test_second_concurrent_commit_fails(warehouse):
    base = warehouse.snapshot()
    with warehouse.commit(base) as commit:
        commit.mark("winner", "first")
    with pytest.raises(ConcurrentCommitError), warehouse.commit(base) as commit:
        commit.mark("winner", "second")
    assert warehouse.snapshot().marks == {"winner": "first"}


def test_latest_version_is_found_after_any_number_of_commits(warehouse):
    for version in range(1, 20):
        with warehouse.commit() as commit:
            commit.mark("count", version)
        assert warehouse.snapshot().marks == {"count": version}


def test_latest_version_is_found_without_earlier_manifests(warehouse):
    warehouse.publish(40, '{"tables": {}, "marks": {"kept": true}}')
    assert warehouse.snapshot().marks == {"kept": True}


def test_unknown_table_or_version_raises(warehouse):
    with pytest.raises(ValueError, match="no table"):
        warehouse.read("a")
    with pytest.raises(ValueError, match="no version"):
        warehouse.snapshot(4)
