"""Tests for the insert, delete, update and upsert operators."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted
from tillbook.operators import mutations
from tillbook.schemas import SchemaError


@pytest.fixture
def target(spark):
    return frame(
        spark, [(1, 10, 20), (2, None, 5), (None, 7, 8)], key="bigint", a="int", b="int"
    )


def test_insert_fills_missing_columns_and_preserves_target_types(spark, target):
    result_df = mutations.insert_rows(
        target, frame(spark, [(9, 3)], b="bigint", key="int")
    )
    assert result_df.dtypes == target.dtypes
    assert collect_sorted(result_df) == [
        (1, 10, 20),
        (2, None, 5),
        (3, None, 9),
        (None, 7, 8),
    ]


def test_unknown_columns_raise_schema_error(spark, target):
    with pytest.raises(SchemaError, match="typo"):
        mutations.insert_rows(target, frame(spark, [(1,)], typo="int"))
    with pytest.raises(SchemaError, match="typo"):
        mutations.update_where(target, F.lit(True), {"typo": F.lit(1)})


def test_delete_keeps_rows_where_condition_is_null(target):
    assert collect_sorted(mutations.delete_where(target, F.col("a") > 8)) == [
        (2, None, 5),
        (None, 7, 8),
    ]


def test_update_evaluates_assignments_against_original_row(target):
    swapped_df = mutations.update_where(
        target, F.col("a") > 8, {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted(swapped_df) == [(1, 20, 10), (2, None, 5), (None, 7, 8)]


def test_upsert_overwrites_with_nulls_and_never_matches_null_keys(spark, target):
    source_df = frame(
        spark, [(None, 1, 1), (3, 3, 3), (4, 4, None)], a="int", b="int", key="bigint"
    )
    assert collect_sorted(mutations.upsert(target, source_df, ["key"])) == [
        (1, None, 1),
        (2, None, 5),
        (3, 3, 3),
        (None, 4, 4),
        (None, 7, 8),
    ]


@pytest.mark.parametrize("stored_rows", [0, 3])
def test_upsert_rejects_duplicate_source_keys(spark, target, stored_rows):
    source_df = frame(spark, [(3, 1, 1), (3, 2, 2)], key="bigint", a="int", b="int")
    with pytest.raises(PySparkException, match='duplicate key in upsert: {"key":3}'):
        mutations.upsert(target.limit(stored_rows), source_df, ["key"]).count()


def test_get_latest_per_key_treats_nulls_as_oldest(spark):
    rows = [("x", None, None), ("x", 1, 9), ("x", 2, 0), ("x", 2, 1), ("y", None, None)]
    df = frame(spark, rows, key="string", day="int", turn="int")
    latest_df = mutations.get_latest_per_key(df, ["key"], ["day", "turn"])
    assert collect_sorted(latest_df) == [("x", 2, 1), ("y", None, None)]
