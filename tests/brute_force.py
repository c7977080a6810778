"""Brute-force reference implementation of the product rules.

Applies changes one at a time and rescans all receipt lines for every average.
"""

import math
from collections import Counter
from dataclasses import dataclass, field
from fractions import Fraction

from tests.support import to_typed_rows


@dataclass
class ReplayState:
    products: dict[int, tuple]
    lines: list[tuple]
    statuses: dict[int, str] = field(default_factory=dict)
    verdicts: list[tuple] = field(default_factory=list)


def average_receipt(
    receipts: list[tuple], lines: list[tuple], year: int = 2023
) -> int | None:
    receipt_counts = Counter(
        receipt_id
        for receipt_id, _, issued_at in receipts
        if issued_at and issued_at.year == year
    )
    totals = [
        total * receipt_counts[receipt_id]
        for receipt_id, _, _, total in lines
        if receipt_id in receipt_counts and total is not None
    ]
    if not receipt_counts:
        return 0
    if not totals:
        return None
    exact_avg = Fraction(sum(totals)) / len(receipt_counts)
    return math.floor(abs(exact_avg) + Fraction(1, 2)) * (1 if exact_avg >= 0 else -1)


def replay(tables: dict[str, list[tuple]]) -> ReplayState:
    receipts, lines, products, changes = (
        to_typed_rows(name, tables[name])
        for name in ("receipts", "receipt_lines", "products", "product_changes")
    )
    state = ReplayState({product[0]: product for product in products}, lines)
    for seq, changed_at, op, product_id, sets_price, price, description, _ in sorted(
        set(changes)
    ):
        state.statuses[seq] = _get_change_status(
            op, product_id in state.products, weekend=changed_at.weekday() >= 5
        )
        if state.statuses[seq] != "APPLIED":
            continue
        if op == "INSERT":
            state.products[product_id] = (product_id, description, price)
        elif op == "DELETE":
            del state.products[product_id]
        else:
            _, old_description, old_price = state.products[product_id]
            new_description = old_description if description is None else description
            state.products[product_id] = (
                product_id,
                new_description,
                price if sets_price else old_price,
            )
            if sets_price:
                _apply_repricing(state, receipts, seq, product_id, price)
    return state


def _get_change_status(op: str, exists: bool, weekend: bool) -> str:
    if op == "UPDATE":
        return "APPLIED" if exists else "NO_ROW"
    if op == "DELETE":
        return "NO_ROW" if not exists else "APPLIED" if weekend else "BLOCKED"
    if op == "INSERT":
        return "BLOCKED" if not weekend else "DUPLICATE_KEY" if exists else "APPLIED"
    return "INVALID"


def _apply_repricing(
    state: ReplayState, receipts: list[tuple], seq: int, product_id: int, price
) -> None:
    avg_before = average_receipt(receipts, state.lines)
    qualifies = (
        price is not None and avg_before is not None and 10 * price > 11 * avg_before
    )
    updated_count = 0
    for index, (receipt_id, line_product_id, quantity, _) in enumerate(state.lines):
        if qualifies and line_product_id == product_id:
            total = None if quantity is None else quantity * price
            state.lines[index] = (receipt_id, line_product_id, quantity, total)
            updated_count += 1
    avg_after = average_receipt(receipts, state.lines)
    state.verdicts.append(
        (seq, product_id, price, avg_before, qualifies, updated_count, avg_after)
    )
