"""Validate product changes and apply them to the catalog.

Changes are applied in ascending ``seq`` order, regardless of ``changed_at``. Inserts and deletes
are allowed only on unprotected days (weekends by default); updates are allowed on any day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates
from tillbook.operators.running import last_preceding, add_running_aggregates
from tillbook.rules import DEFAULT_RULES, Rules

# Error codes for changes blocked on a protected day.
BLOCKED_INSERT_ERROR_CODE = -20501
BLOCKED_DELETE_ERROR_CODE = -20500

IS_APPLIED = "status = 'APPLIED'"
IS_PRICE_UPDATE = "op = 'UPDATE' AND sets_price"
AFFECTS_PRICE = "(op != 'UPDATE' OR sets_price)"


def flag_weekdays(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_weekday``: whether the change was made on a protected day."""
    return changes.withColumn(
        "is_weekday", dates.is_on_weekdays("changed_at", rules.protected_days)
    )


def guard_changes(
    products: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate changes and add a ``status``, plus an ``error_code`` for ``BLOCKED`` ones.

    On an unprotected day, a product always exists after an insert and never after a delete,
    whether or not the change is applied. The last such change therefore determines existence,
    so no status depends on another. Existing products are seeded as rows that sort before all
    of their changes.
    """
    changes_df = flag_weekdays(changes.distinct(), rules).selectExpr(
        "*",
        "IF(is_weekday, NULL, map('INSERT', true, 'DELETE', false)[op]) AS exists_after",
    )
    existing_df = products.selectExpr("product_id", "true AS exists_after")
    history_df = add_running_aggregates(
        changes_df.unionByName(existing_df, allowMissingColumns=True),
        key=["product_id"],
        order=["seq"],
        like=changes,
        existed=last_preceding("exists_after"),
    )
    return history_df.filter("seq IS NOT NULL").selectExpr(
        *changes.columns,
        "is_weekday",
        """CASE WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'INVALID'
                WHEN op != 'INSERT' AND existed IS NOT TRUE THEN 'NO_ROW'
                WHEN op != 'UPDATE' AND is_weekday THEN 'BLOCKED'
                WHEN op = 'INSERT' AND existed THEN 'DUPLICATE_KEY'
                ELSE 'APPLIED' END AS status""",
        f"""CASE WHEN status = 'BLOCKED'
                 THEN IF(op = 'INSERT', {BLOCKED_INSERT_ERROR_CODE}, {BLOCKED_DELETE_ERROR_CODE}) END AS error_code""",
    )


def rejected_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the changes that were not applied."""
    return validated_changes.filter(f"NOT {IS_APPLIED}")


def price_updates(validated_changes: DataFrame) -> DataFrame:
    """Return the applied updates that set a price, even a null or unchanged one."""
    applied_df = validated_changes.filter(f"{IS_APPLIED} AND {IS_PRICE_UPDATE}")
    return applied_df.selectExpr("seq", "product_id", "unit_price")


def get_price_events(validated_changes: DataFrame) -> DataFrame:
    """Return applied changes that set or end a list price; deletes have a null ``unit_price``."""
    return validated_changes.filter(f"{IS_APPLIED} AND {AFFECTS_PRICE}").selectExpr(
        "product_id",
        "seq",
        "changed_at",
        "op",
        "IF(op = 'DELETE', NULL, unit_price) AS unit_price",
    )


def get_old_and_new_values(
    products: DataFrame, validated_changes: DataFrame
) -> DataFrame:
    """Return each product's description and price as ``old`` and ``new`` structs, null if absent.

    Each column takes its latest assigned value. An insert sets both columns, so a reinserted
    product retains none of its previous values.
    """
    latest_values_df = (
        validated_changes.filter(IS_APPLIED)
        .groupBy("product_id")
        .agg(
            F.expr("max_by(op = 'DELETE', seq) AS removed"),
            F.expr(
                f"max_by(struct(unit_price), seq) FILTER (WHERE {AFFECTS_PRICE}) AS priced"
            ),
            F.expr(
                "max_by(struct(description), seq)"
                " FILTER (WHERE op = 'INSERT' OR description IS NOT NULL) AS described"
            ),
        )
    )
    existing_df = products.selectExpr(
        "product_id", "struct(description, unit_price) AS old"
    )
    return existing_df.join(latest_values_df, "product_id", "full").selectExpr(
        "product_id",
        "old",
        """IF(removed, NULL, struct(
               IF(described IS NULL, old.description, described.description) AS description,
               IF(priced IS NULL, old.unit_price, priced.unit_price) AS unit_price
           )) AS new""",
    )


def apply_product_changes(
    products: DataFrame, validated_changes: DataFrame
) -> DataFrame:
    """Return the products table with the accepted changes applied."""
    remaining_df = get_old_and_new_values(products, validated_changes).filter(
        "new IS NOT NULL"
    )
    return remaining_df.selectExpr("product_id", "new.*")


def find_unlisted_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the IDs of products that were sold but are missing from the catalog."""
    sold_ids_df = lines.select("product_id").filter("product_id IS NOT NULL").distinct()
    return sold_ids_df.join(products, "product_id", "left_anti")
