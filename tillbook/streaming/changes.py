"""Streaming jobs that consume the product change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.catalog import LAST_SEQ_KEY
from tillbook.operators.joins import KeyRange
from tillbook.operators.running import max_preceding, add_running_aggregates
from tillbook.plans import catalog
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import get_table_ddl
from tillbook.session import run_concurrently, materialize
from tillbook.sources.amendments import DELETED_COLUMN
from tillbook.sources.keyed import (
    MatchedRows,
    append_change_log,
    append_bucketed,
    overwrite_bucketed,
    unseen,
)
from tillbook.sources.tables import TableSource, load_table
from tillbook.sources.warehouse import Commit, Warehouse
from tillbook.streaming.sink import merge_increments, start_transactional_stream

_OUTCOMES_SCHEMA = f"{get_table_ddl('product_changes')}, status string, error_code int"
_ACTIVITY_SCHEMA = (
    "window_start timestamp_ntz, change_count bigint, "
    "weekday_inserts bigint, weekday_deletes bigint, price_updates bigint"
)


def guard_change_stream(
    changes: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    *,
    by_delivery: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Apply valid changes to ``products`` and record each change once in ``change_outcomes``.

    A change that arrives after a higher ``seq`` has been processed is marked ``OUT_OF_ORDER`` and
    is not applied. With ``by_delivery``, ``batch_no`` defines arrival order, so outcomes stay the
    same when a backlog puts several input batches in one micro-batch.
    """

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        write_outcomes(
            commit, *validate_change_batch(commit, batch_df, rules, by_delivery)
        )

    return start_transactional_stream(
        changes,
        warehouse,
        "guard_changes",
        open_tables=lambda commit: init_catalog_state(
            commit, load_table(source, "products")
        ),
        apply_batch=apply_batch,
        every=every,
    )


def change_activity_stream(
    changes: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Count attempted changes in ``change_activity``, in 24-hour windows sliding every 6 hours.

    A late change updates the windows it falls in, however old they are.
    """

    def init_tables(commit: Commit) -> None:
        commit.ensure("counted_changes", "seq bigint")
        commit.ensure("change_activity", _ACTIVITY_SCHEMA)

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        attempts_df = batch_df.selectExpr("seq", "changed_at", "op", "sets_price")
        new_df = materialize(unseen(commit.base, "counted_changes", attempts_df, "seq"))
        counts_df = merge_increments(
            commit.base.read("change_activity"),
            _aggregate_change_activity(new_df, rules),
            ["window_start"],
        )
        append_bucketed(commit, "counted_changes", new_df.select("seq"), "seq")
        commit.replace("change_activity", counts_df)

    return start_transactional_stream(
        changes, warehouse, "change_activity", init_tables, apply_batch, every
    )


def init_catalog_state(commit: Commit, products_df: DataFrame) -> None:
    """Stage the initial state required by :func:`validate_change_batch`."""
    overwrite_bucketed(commit, "products", products_df, "product_id")
    commit.ensure("change_outcomes", _OUTCOMES_SCHEMA)
    commit.mark(LAST_SEQ_KEY, None)


def validate_change_batch(
    commit: Commit, batch_df: DataFrame, rules: Rules, by_delivery: bool
) -> tuple[MatchedRows, DataFrame]:
    """Validate the batch's new changes and return the matched products and change outcomes."""
    snapshot = commit.base
    last_seq = snapshot.marks[LAST_SEQ_KEY]
    seq_range, matched_products = run_concurrently(
        snapshot.spark,
        lambda: KeyRange.of(batch_df, "seq"),
        lambda: MatchedRows(snapshot, "products", batch_df, "product_id"),
    )

    in_order_df, late_df = batch_df, batch_df.limit(0)
    if seq_range.rows and last_seq is not None and seq_range.low <= last_seq:
        in_order_df = batch_df.filter(f"seq > {last_seq}")
        late_df = unseen(
            snapshot, "change_outcomes", batch_df.filter(f"seq <= {last_seq}"), "seq"
        )
    if by_delivery:
        in_order_df, out_of_order_df = _split_out_of_order(in_order_df)
        late_df = late_df.unionByName(out_of_order_df)

    outcomes_df = materialize(
        catalog.guard_changes(matched_products.rows, in_order_df, rules)
        .drop("is_weekday")
        .unionByName(
            late_df.selectExpr("*", "'OUT_OF_ORDER' AS status"),
            allowMissingColumns=True,
        )
    )
    commit.mark(LAST_SEQ_KEY, max({last_seq, seq_range.high} - {None}, default=None))
    return matched_products, outcomes_df


def write_outcomes(
    commit: Commit, matched_products: MatchedRows, outcomes_df: DataFrame
) -> None:
    """Append the outcomes and write change log entries for products whose values changed."""
    changed_df = (
        catalog.get_old_and_new_values(matched_products.rows, outcomes_df)
        .filter("NOT old <=> new")
        .selectExpr("product_id", "new.*", f"new IS NULL AS {DELETED_COLUMN}")
    )
    append_bucketed(commit, "change_outcomes", outcomes_df, "seq")
    append_change_log(
        commit, "products", changed_df, ["product_id"], matched_products.batch_rows
    )


def _split_out_of_order(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate changes and split them into in-order and out-of-order DataFrames.

    A change is out of order if an earlier input batch contains a higher ``seq``.
    """
    running_max_df = add_running_aggregates(
        changes.distinct(),
        key=[],
        order=["batch_no", "seq"],
        greatest=max_preceding("seq"),
    )
    return (
        running_max_df.filter("greatest IS NULL OR seq > greatest").drop("greatest"),
        running_max_df.filter("seq < greatest").drop("greatest"),
    )


def _aggregate_change_activity(changes: DataFrame, rules: Rules) -> DataFrame:
    return (
        catalog.flag_weekdays(changes, rules)
        .groupBy(F.window("changed_at", "24 hours", "6 hours"))
        .agg(
            F.expr("count(*) AS change_count"),
            F.expr("count_if(is_weekday AND op = 'INSERT') AS weekday_inserts"),
            F.expr("count_if(is_weekday AND op = 'DELETE') AS weekday_deletes"),
            F.expr(f"count_if({catalog.IS_PRICE_UPDATE}) AS price_updates"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
