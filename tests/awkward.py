"""Synthetic edge-case tables that still satisfy their key constraints. All names and text are fictional.

Every nullable column contains nulls, and rows are duplicated. Keys are skewed: one seller, product
and receipt each account for a third of their table. Amounts can be negative or very large, IDs reach
the 64-bit limits, and timestamps fall on year boundaries and in a DST gap of the session time zone.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any

EDGE_EMPLOYEE_IDS = [-(2**63), *range(1, 39), 2**63 - 1]
EDGE_PRODUCT_IDS = [-5, *range(1, 24), 2**63 - 1]

EDGE_TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 9, 3, 0, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 5, 4),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
]

# Synthetic strings covering case, whitespace, Unicode and escaping edge cases.
EDGE_STRINGS = [
    "Ana",
    "ana",
    " Bo ",
    "",
    " ",
    "Jos\u00e9",
    "Jose\u0301",
    "\U0001d518" * 39,
    'say "hi", twice',
    '""',
    "two\nlines",
    "cr\rand\r\nlf",
    "back\\slash\\",
    "#hash\ttab",
    "NULL",
]
VALID_DATE_STRINGS = ["2015-03-11", " 1900-01-01 ", "2024-02-29", "", "  ", None]
INVALID_DATE_STRINGS = [
    "1899-12-31",
    "2023-02-29",
    "2019-3-4",
    "2015-03-11\n",
    "\t2015-03-11",
    "soon",
]
VALID_AMOUNT_STRINGS = ["715900", " 700310.5 ", "-0.05", "0000000000000012", "", None]
INVALID_AMOUNT_STRINGS = [
    "1.250.000",
    "6.2e5",
    "+5",
    "5.",
    ".5",
    "1.005",
    "1" * 17,
    "NaN",
]
VALID_CODE_STRINGS = ["1", "5", " 20", "030", "999999999", "", None]
INVALID_CODE_STRINGS = ["-1", "\uff15", "1.0", "1234567890", "\u00a01"]


class _RandomDataGenerator(Random):
    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.08 else value

    def skewed(self, values: list[int]) -> int:
        return values[1] if self.random() < 1 / 3 else self.choice(values)

    def amount(self, low: int, high: int) -> Decimal:
        return Decimal(self.randrange(low * 4, high * 4)) / 4

    def time(self, start: datetime, days: int) -> datetime:
        if self.random() < 0.1:
            return self.choice(EDGE_TIMESTAMPS)
        return start + timedelta(microseconds=self.randrange(days * 86_400_000_000))

    def keyed(self, valid_values: list, invalid_values: list) -> str | None:
        return self.choice(invalid_values if self.random() < 0.15 else valid_values)

    def resent(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + [rows[7]] * (len(rows) // 3)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def make_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = _RandomDataGenerator(seed)
    return {
        "receipts": rng.resent(
            [_make_receipt(rng, receipt_id) for receipt_id in range(300)]
        ),
        "receipt_lines": rng.resent([_make_receipt_line(rng) for _ in range(900)]),
        "employees": [
            _make_employee(rng, employee_id) for employee_id in EDGE_EMPLOYEE_IDS
        ],
        "products": [
            _make_product(rng, product_id)
            for product_id in EDGE_PRODUCT_IDS
            if product_id != 20
        ],
        "product_changes": rng.resent(
            [_make_product_change(rng, index) for index in range(200)]
        ),
        "employee_entries": rng.resent(
            [_make_employee_entry(rng, entry_id) for entry_id in range(150)]
        ),
        "payroll": _make_payroll_rows(rng),
        "error_log": [_error(rng, error_id) for error_id in range(-40, 400, 3)],
        "seniority_bands": [
            (-(2**31), -2, "1.5"),
            (1, 7, "3.3333"),
            (7, 12, "6.25"),
            (14, 15, None),
            (16, 17, "-2"),
            (18, 18, 5),
            (18, 18, 5),
            (19, 2**31 - 1, "9.125"),
            (30, 20, 18),
            (None, 3, 4),
        ],
        "education_rates": [
            (1, "0.5"),
            (20, "3.3333"),
            (30, None),
            (40, 7),
            (40, 8),
            (None, 2),
        ],
        "payroll_calls": [
            ("z", "2022-01-05 08:00:00", 2022, 1),
            ("b", "2024-01-03 09:00:00", 2023, 12),
            ("c", "2023-12-28 09:00:00", 2023, 12),
            ("o'clock \"\\", "2024-05-30 18:00:00", 2024, 5),
            ("Z", "2024-05-30 18:00:00", 2024, 5),
            ("\u00e9", "2031-01-01 00:00:00", 2024, 13),
        ],
    }


def _make_receipt(rng: _RandomDataGenerator, receipt_id: int) -> tuple:
    seller_id = rng.maybe(rng.skewed([*EDGE_EMPLOYEE_IDS[:12], 404]))
    return receipt_id, seller_id, rng.maybe(rng.time(datetime(2022, 1, 1), days=911))


def _make_receipt_line(rng: _RandomDataGenerator) -> tuple:
    quantity = rng.choice([-2, 0, 1, 1, 2, 3, 8])
    total = rng.amount(-50, 400) * (quantity or 1) + rng.choice([0, 0, Decimal("0.01")])
    return (
        rng.maybe(rng.skewed(list(range(20, 310)))),
        rng.maybe(rng.skewed([*EDGE_PRODUCT_IDS[:-3], 404])),
        rng.maybe(quantity),
        rng.maybe(total),
    )


def _make_employee(rng: _RandomDataGenerator, employee_id: int) -> tuple:
    salary = rng.choice(
        [0, -1000, 9_999_999, 10**7, 10**14, *[rng.amount(10**5, 10**6)] * 15]
    )
    return (
        employee_id,
        *(rng.maybe(rng.choice(EDGE_STRINGS)) for _ in range(3)),
        rng.maybe(date(1995, 1, 1) + timedelta(days=rng.randrange(12_000))),
        rng.maybe(salary),
        rng.maybe(rng.choice([1, 20, 20, 30, 40, 50])),
        rng.maybe(rng.choice([1, 1, 2])),
        rng.maybe(rng.choice([5, 5, 5, 5, 3, employee_id % 100])),
    )


def _make_product(rng: _RandomDataGenerator, product_id: int) -> tuple:
    return (
        product_id,
        rng.maybe(rng.choice(EDGE_STRINGS)),
        rng.maybe(rng.amount(-100, 4000)),
    )


def _make_product_change(rng: _RandomDataGenerator, index: int) -> tuple:
    return (
        {0: -(2**63), 199: 2**63 - 1}.get(index, 7 * index - 300),
        rng.time(datetime(2024, 5, 3), days=4)
        + timedelta(weeks=rng.choice([0, 0, 0, -4, 3])),
        rng.choice(["UPDATE"] * 14 + ["INSERT"] * 5 + ["DELETE"] * 2 + ["update"]),
        rng.skewed([*EDGE_PRODUCT_IDS, 404, 405]),
        rng.maybe(rng.random() < 0.8),
        rng.maybe(rng.amount(-100, 10 ** rng.randint(2, 4 + index // 50))),
        rng.choice([None, None, rng.choice(EDGE_STRINGS)]),
        index // 30 + rng.choice([0] * 12 + [1, 2]),
    )


def _make_employee_entry(rng: _RandomDataGenerator, entry_id: int) -> tuple:
    return (
        entry_id,
        datetime(2024, 6, rng.randint(1, 9)),
        rng.maybe(rng.skewed([*EDGE_EMPLOYEE_IDS, 404, 405, 406])),
        *(rng.maybe(rng.choice(EDGE_STRINGS)) for _ in range(3)),
        rng.keyed(VALID_DATE_STRINGS, INVALID_DATE_STRINGS),
        rng.keyed(VALID_AMOUNT_STRINGS, INVALID_AMOUNT_STRINGS),
        *(rng.keyed(VALID_CODE_STRINGS, INVALID_CODE_STRINGS) for _ in range(3)),
    )


def _make_payroll_rows(rng: _RandomDataGenerator) -> list[tuple]:
    recent_periods = [
        (2023, 11),
        (2023, 12),
        (2023, 13),
        (2024, 0),
        *((2024, m) for m in range(1, 7)),
    ]
    keys = [
        (period, emp_id)
        for period in recent_periods
        for emp_id in [*EDGE_EMPLOYEE_IDS[:-4], 404]
    ]
    keys += [
        ((year, month), 1) for year in [0, *range(2010, 2023)] for month in range(1, 13)
    ]
    rows = []
    for (year, month), employee_id in rng.sample(keys, len(keys) * 4 // 5):
        pay_components = [
            rng.choice([1000, 1000, 1100, 1101, -1000]),
            rng.choice([0, 0, 5]),
            0,
        ]
        amounts = map(
            rng.maybe,
            [*pay_components, sum(pay_components) + rng.choice([0] * 9 + [1])],
        )
        rows.append(
            (month, year, employee_id, rng.maybe(rng.choice(EDGE_STRINGS)), *amounts)
        )
    return rows


def _error(rng: _RandomDataGenerator, error_id: int) -> tuple:
    return (
        error_id,
        rng.choice(["payroll", "Payroll", "education_lookup"]),
        rng.choice(["NO_MATCH", "INVALID_ROW"]),
        rng.maybe(rng.choice(EDGE_STRINGS)),
        rng.maybe(rng.skewed(EDGE_EMPLOYEE_IDS[:8])),
        rng.maybe(rng.choice(["a", "A", "b", "june-1"])),
    )


TABLES = make_tables(seed=1)
