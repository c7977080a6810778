"""Test that slicing, salted joins and running aggregates stay correct and balanced under skew."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import configured, frame, get_physical_plan, collect_sorted
from tillbook import settings
from tillbook.operators.joins import KeyRange, join_lookup, join_many_to_many
from tillbook.operators.quantiles import lower_median
from tillbook.operators.running import (
    group_sum,
    last_preceding,
    max_preceding,
    row_number,
    add_running_aggregates,
    cumulative_sum,
)
from tillbook.operators.slicing import MAX_SLICES, plan_slices

pytestmark = pytest.mark.usefixtures("large_data_plans")

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 7 in a third of the rows, null keys in a sixth, and mostly null values."""
    return spark.range(ROWS, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS key",
        "IF(id % 331 < 2, pmod(hash(id), 100) - 50, NULL) AS value",
    )


@pytest.fixture
def fixed_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def get_max_group_share(df, *group_cols):
    group_sizes = [row["count"] for row in df.groupBy(*group_cols).count().collect()]
    return max(group_sizes) / sum(group_sizes)


def get_max_partition_share(df):
    return get_max_group_share(df.select(F.spark_partition_id().alias("task")), "task")


def test_only_large_groups_are_split_into_small_slices(skewed):
    slice_plan = plan_slices(skewed, ["key"], ["id"])
    split_groups_df = slice_plan.number_slices(skewed, "slice", cut_only=True)
    assert collect_sorted(split_groups_df.select("key").distinct()) == [(7,), (None,)]
    assert (
        get_max_group_share(slice_plan.number_slices(skewed, "slice"), "key", "slice")
        < 0.05
    )


def test_split_point_count_does_not_grow_with_input_size(spark):
    assert plan_slices(spark.range(2_000_000), ["id < 0"], ["id"]).cut_count < 2 * 8 * 8


def test_physical_plan_stays_small_at_max_slices(spark, capsys):
    df = spark.range(600_000)
    with configured(spark, {"spark.sql.shuffle.partitions": "20000"}):
        slice_plan = plan_slices(df, ["id < 0"], ["id"])
    last_slice_df = slice_plan.number_slices(df, "slice").filter(
        f"slice = {slice_plan.cut_count}"
    )
    assert MAX_SLICES / 2 < slice_plan.cut_count < 2 * MAX_SLICES
    assert len(get_physical_plan(last_slice_df, capsys)) < 20_000
    assert collect_sorted(last_slice_df, "max(id)") == [(599_999,)]


def test_small_inputs_are_not_split(spark):
    assert plan_slices(spark.range(15), ["id < 0"], ["id"]).cut_count == 0


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("sampled", ["once stored", "directly", "from other rows"])
def test_running_aggregates_match_native_window_functions(skewed, key, sampled):
    partition_clause = "PARTITION BY key" if key else ""
    preceding_window = f"OVER ({partition_clause} ORDER BY id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY id DESC)",
        f"coalesce(sum(value) OVER ({partition_clause} ORDER BY id DESC), 0)",
        f"coalesce(sum(value) OVER ({partition_clause}), 0)",
        f"last(value, true) {preceding_window}",
        f"max(value) {preceding_window}",
    )
    actual_df = add_running_aggregates(
        skewed,
        key,
        order=["~id"],
        like={"directly": skewed, "from other rows": skewed.filter("id < 1000")}.get(
            sampled
        ),
        place=row_number(),
        so_far=cumulative_sum("value"),
        total=group_sum("value"),
        latest=last_preceding("value"),
        greatest=max_preceding("value"),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS found")
    assert collect_sorted(join_lookup(skewed, lookup_df, "key", how)) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_salting_spreads_duplicate_hot_key_rows_across_partitions(spark):
    hot_key_df = spark.range(ROWS, numPartitions=60).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(ROWS).selectExpr("id AS key")
    assert get_max_partition_share(hot_key_df.join(lookup_df, "key")) > 0.5
    assert get_max_partition_share(join_lookup(hot_key_df, lookup_df, "key")) < 0.3
    key_counts_df = hot_key_df.groupBy("key").count()
    assert (
        get_max_partition_share(
            join_lookup(hot_key_df, lookup_df, "key", sizes=key_counts_df)
        )
        < 0.3
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_many_to_many_join_is_complete_when_both_sides_have_hot_keys(spark):
    left_df = spark.range(600).selectExpr(
        "IF(id % 4 = 0, 1, IF(id % 4 = 1, 2, id)) k", "id"
    )
    right_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 1, IF(id % 3 = 1, 3, id)) k", "id other"
    )
    joined_df = join_many_to_many(left_df, right_df, "k")
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "k"))
    assert get_max_partition_share(joined_df) < 0.3


def test_lookup_is_broadcast_only_when_row_count_is_within_threshold(
    spark, skewed, capsys
):
    lookup_df = spark.range(400).selectExpr("id AS key")
    with configured(spark, {settings.BROADCAST_ROWS.name: "400"}):
        for row_count, strategy in [
            (400, "BroadcastHash"),
            (401, "SortMerge"),
            (None, "SortMerge"),
        ]:
            joined_df = join_lookup(skewed, lookup_df, "key", lookup_rows=row_count)
            assert (
                re.search(r"(\w+)Join", get_physical_plan(joined_df, capsys))[1]
                == strategy
            )


def test_mismatched_join_key_types_are_rejected(spark, skewed):
    with pytest.raises(TypeError, match="same type"):
        join_lookup(skewed, frame(spark, [(7,)], key="int"), "key")


def test_empty_key_range_prunes_all_rows(skewed):
    assert KeyRange.of(skewed.filter("key IS NULL"), "key").prune(skewed).count() == 0


def test_lower_median_returns_smaller_middle_value(spark):
    rows = [
        (1, 5),
        (1, 9),
        (2, 4),
        (2, 4),
        (2, 1),
        *((3, value) for value in range(1000)),
    ]
    df = frame(spark, rows, key="int", value="int")
    assert collect_sorted(lower_median(df, ["key"], "value")) == [
        (1, 5, 2),
        (2, 4, 3),
        (3, 499, 1000),
    ]
