"""Conditional inserts, updates and deletes on products, subject to weekday and repricing rules."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs.catalog import overlay_warehouse_tables, stage_repricing
from tillbook.operators.mutations import update_where
from tillbook.plans import catalog
from tillbook.plans.repricing import SalesLedger, evaluate_price_updates
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import MONEY_TYPE, TABLE_SCHEMAS, TOTAL_TYPE, columns
from tillbook.session import materialize
from tillbook.sources.tables import TableSource, load_validated_source
from tillbook.sources.warehouse import Commit, Warehouse

INPUT_TABLES = ("receipts", "receipt_lines", "products")

_VERDICT_SCHEMA = {
    "average_before": TOTAL_TYPE,
    "qualifies": "boolean",
    "lines_repriced": "bigint",
}
_OUTCOME_SCHEMA = {
    "run_id": "string",
    "statement_no": "int",
    "product_id": "bigint",
    "status": "string",
    "error_code": "int",
    "unit_price": MONEY_TYPE,
    **_VERDICT_SCHEMA,
}


class BlockedStatementError(ValueError):
    """Raised when a statement tries to insert or delete products on a protected day."""

    def __init__(self, statement_no: int, error_code: int) -> None:
        super().__init__(
            f"statement {statement_no} is blocked by the weekday rule ({error_code})"
        )
        self.statement_no = statement_no
        self.error_code = error_code


@dataclass(frozen=True)
class Statement:
    """An ``INSERT`` of one product, or an ``UPDATE`` or ``DELETE`` of the matching products.

    Attributes:
        at: Local timestamp, which determines the weekday and the year used for the receipt average.
        where: SQL predicate on the columns of ``products``. Subqueries may read ``products`` and
            ``receipt_lines``. Rows for which it evaluates to null do not match.
        values: SQL expression for each column's new value, evaluated against the original row.
    """

    op: str
    at: datetime
    where: str = "true"
    values: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        assignable_cols = {
            "INSERT": columns("products"),
            "UPDATE": ["description", "unit_price"],
        }
        if self.op not in (*assignable_cols, "DELETE"):
            raise ValueError(f"op must be INSERT, UPDATE or DELETE, not {self.op!r}")
        if invalid_cols := set(self.values) - set(assignable_cols.get(self.op, ())):
            raise ValueError(
                f"{self.op} cannot assign {', '.join(sorted(invalid_cols))}"
            )
        if self.op == "INSERT" and "product_id" not in self.values:
            raise ValueError("INSERT needs a product_id")


def parse_statements(text: str) -> list[Statement]:
    """Parse a JSON array of objects with :class:`Statement` fields and ISO 8601 timestamps."""
    return [
        Statement(**fields | {"at": datetime.fromisoformat(fields.get("at", ""))})
        for fields in json.loads(text)
    ]


def run_statements(
    source: TableSource,
    warehouse: Warehouse,
    statements: Sequence[Statement],
    run_id: str,
    rules: Rules = DEFAULT_RULES,
    *,
    fail_fast: bool = False,
) -> DataFrame:
    """Run statements on products in order and return the outcome for each matched product.

    Each statement is committed atomically with its repricing. If one of its products is rejected,
    the others are ``CANCELLED``. Updates process products in ascending id order. Restarting with
    the same ``run_id`` resumes the job.

    With ``fail_fast``, the first blocked statement raises :class:`BlockedStatementError`. Earlier
    statements remain committed, and later ones do not run.
    """
    source = load_validated_source(
        overlay_warehouse_tables(warehouse.snapshot(), source), *INPUT_TABLES
    )
    ledger_cache: dict[int, SalesLedger] = {}
    for statement_no, statement in enumerate(statements, start=1):
        snapshot = warehouse.snapshot()
        marker_key = f"statements/{run_id}/{statement_no}"
        if marker_key in snapshot.marks:
            committed_repr, error_code = snapshot.marks[marker_key]
            if committed_repr != repr(statement):
                raise ValueError(
                    f"run id {run_id!r} was already used for {committed_repr}"
                )
        else:
            with warehouse.commit(snapshot) as commit:
                outcomes_df, error_code = _stage_statement(
                    commit, source, statement, ledger_cache, rules
                )
                id_cols = {"run_id": F.lit(run_id), "statement_no": F.lit(statement_no)}
                _ensure_outcomes_table(commit)
                commit.append(
                    "statement_outcomes",
                    outcomes_df.withColumns(id_cols).select(*_OUTCOME_SCHEMA),
                )
                commit.mark(marker_key, [repr(statement), error_code])
        if fail_fast and error_code:
            _copy_unchanged_tables(source, warehouse)
            raise BlockedStatementError(statement_no, error_code)
    _copy_unchanged_tables(source, warehouse)
    return (
        warehouse.read("statement_outcomes")
        .filter(F.col("run_id") == run_id)
        .drop("run_id")
    )


def _stage_statement(
    commit: Commit,
    source: TableSource,
    statement: Statement,
    ledger_cache: dict[int, SalesLedger],
    rules: Rules,
) -> tuple[DataFrame, int | None]:
    """Stage a statement's writes and return its outcomes and, if it is blocked, its error code.

    ``ledger_cache`` is keyed by statement year and updated in place for reuse by later statements.
    """
    tables = overlay_warehouse_tables(commit.base, source)
    products_df = tables.read("products")
    lines_df = tables.read("receipt_lines")
    changes_df = materialize(_to_change_feed(statement, products_df, lines_df))
    validated_df = materialize(catalog.guard_changes(products_df, changes_df, rules))

    repricing, year = None, statement.at.year
    if statement.op == "UPDATE" and "unit_price" in statement.values:
        if year not in ledger_cache:
            ledger_cache[year] = SalesLedger.build(
                tables.read("receipts"), lines_df, statement.at
            )
        repricing = evaluate_price_updates(
            catalog.price_updates(validated_df), ledger_cache[year], rules
        )
        validated_df = repricing.with_overflows(validated_df)

    rejected_count, error_code = validated_df.selectExpr(
        f"count_if(NOT {catalog.IS_APPLIED})", "max(error_code)"
    ).first()
    null_verdict_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in _VERDICT_SCHEMA.items()
    }
    if rejected_count:
        status = F.expr(f"IF({catalog.IS_APPLIED}, 'CANCELLED', status)")
        return (
            validated_df.withColumns({"status": status, **null_verdict_cols}),
            error_code,
        )

    unchanged_df = products_df.join(changes_df, "product_id", "left_anti")
    upserts_df = changes_df.filter("op != 'DELETE'").select(*products_df.columns)
    commit.replace("products", unchanged_df.unionByName(upserts_df))
    if repricing is None:
        return validated_df.withColumns(null_verdict_cols), None
    if repricing.qualifying.count:
        stage_repricing(commit, lines_df, repricing.qualifying)
        ledger_cache.clear()
        ledger_cache[year] = repricing.ledger_after()
    return (
        validated_df.join(repricing.verdicts().select("seq", *_VERDICT_SCHEMA), "seq"),
        None,
    )


def _to_change_feed(
    statement: Statement, products_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Convert a statement to change feed rows, each with the product's full post-image."""
    spark = products_df.sparkSession
    assignments = {
        name: F.expr("NULL" if value is None else str(value))
        for name, value in statement.values.items()
    }
    if statement.op == "INSERT":
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in TABLE_SCHEMAS["products"].items()
        )
        matched_df = spark.range(1, numPartitions=1).selectExpr(*null_exprs)
        missing_id_error = F.raise_error("INSERT needs a product_id")
        assignments["product_id"] = F.coalesce(
            assignments["product_id"], missing_id_error
        )
    else:
        condition = statement.where.replace("{", "{{").replace("}", "}}")
        matched_df = spark.sql(
            "WITH products AS (FROM {products}), receipt_lines AS (FROM {lines})"
            f" SELECT * FROM products AS products WHERE ({condition})",
            products=products_df,
            lines=lines_df,
        )
    if statement.op == "DELETE":
        assignments = {"unit_price": F.lit(None)}
    return update_where(matched_df, F.lit(True), assignments).selectExpr(
        "*",
        "product_id AS seq",
        f"TIMESTAMP_NTZ '{statement.at.replace(tzinfo=None)}' AS changed_at",
        f"'{statement.op}' AS op",
        f"{'unit_price' in statement.values} AS sets_price",
    )


def _ensure_outcomes_table(commit: Commit) -> None:
    commit.ensure(
        "statement_outcomes", ", ".join(map(" ".join, _OUTCOME_SCHEMA.items()))
    )


def _copy_unchanged_tables(source: TableSource, warehouse: Warehouse) -> None:
    """Write any output tables that are still missing because no statement modified them."""
    snapshot = warehouse.snapshot()
    if not all(map(snapshot.has, ("products", "receipt_lines", "statement_outcomes"))):
        with warehouse.commit(snapshot) as commit:
            _ensure_outcomes_table(commit)
            for table in {"products", "receipt_lines"} - set(snapshot.tables):
                commit.replace(table, source.read(table))
