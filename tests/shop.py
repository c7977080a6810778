"""Test data for a fictional shop, small enough to calculate every expected value by hand.

The 40 receipts from 2023 total 68,000 pesos, so the average receipt is 1,700. Sales must exceed
10,000 pesos to pass the sales threshold, and a price above 1,870 triggers repricing.
"""

from datetime import date

from tillbook import PayRun

JUNE_RUN = PayRun(2024, 6, date(2024, 6, 30), "june-1")
MONDAY = "2024-06-03 10:00:00"
SATURDAY = "2024-06-08 10:00:00"

RECEIPTS = [
    (1, 1, "2023-01-01 00:00:00"),
    (2, 2, "2023-12-31 23:59:59"),
    (3, 3, "2023-06-15 12:00:00"),
    (4, 4, "2023-06-15 12:00:00"),
    (5, 5, "2023-06-15 12:00:00"),
    (6, 6, "2022-12-31 23:59:59"),
    (7, 6, "2024-01-01 00:00:00"),
    *((receipt_id, 7, "2023-03-01 12:00:00") for receipt_id in range(101, 136)),
]
LINES = [
    (1, 19, 2, 4500),
    (1, 1, 1, 10000),
    (2, 1, 1, 14500),
    (3, 1, 1, 14500),
    (4, 1, 1, 14500),
    (5, 1, 1, 10000),
    (6, 19, 3, 90000),
    (7, 19, 1, 90000),
]
EMPLOYEES = [
    (1, "A", "B", "C", "2019-12-31", 500020, 20, 1, 5),
    (2, "A", None, "C", "2014-05-01", 600000, 40, 1, 5),
    (3, "A", "B", "C", "2004-05-01", 450000, 70, 2, 5),
    (4, "A", "B", "C", "2007-05-01", 700000, 50, 1, 2),
    (5, "A", "B", "C", "2004-05-01", 400000, 10, 1, 5),
    (6, "A", "B", "C", "2000-05-01", None, 30, 2, 5),
    (7, "A", "B", "C", None, 350000, 60, None, 1),
]
SENIORITY_BANDS = [(1, 5, 4), (6, 10, 6), (10, 15, 7), (16, 19, None), (21, 30, 10)]
EDUCATION_RATES = [(10, 1), (20, "2.5"), (30, 4), (40, 5), (40, 5), (50, None), (60, 8)]
PRODUCTS = [(1, "one", 500), (19, "nineteen", 800)]
PRODUCT_CHANGES = [
    (1, MONDAY, "INSERT", 33, None, 1000, "thirty-three", 1),
    (2, MONDAY, "DELETE", 1, None, None, None, 1),
    (3, MONDAY, "UPDATE", 19, True, 1000, None, 1),
    (4, MONDAY, "UPDATE", 19, True, 10000, None, 1),
    (5, MONDAY, "UPDATE", 1, True, 2000, None, 1),
    (6, MONDAY, "UPDATE", 19, True, 900, None, 1),
    (7, MONDAY, "DELETE", 99, None, None, None, 1),
    (8, SATURDAY, "INSERT", 33, None, 1000, "thirty-three", 1),
    (9, SATURDAY, "DELETE", 1, None, None, None, 1),
]
PAYROLL = [
    (5, 2024, 1, "A B C", 480000, 0, 0, 480000),
    (6, 2024, 1, "draft", 1, 0, 0, 1),
    (6, 2024, 99, "departed", 300000, 0, 0, 300000),
]
ERROR_LOG = [(70, "payroll", "INVALID_ROW", "from an earlier run", 99, "may-1")]

JUNE_PAYSLIPS = [
    (6, 2024, 1, "A B C", 500020, 20001, 12501, 532522),
    (6, 2024, 2, "A  C", 600000, 0, 0, 600000),
    (6, 2024, 3, "A B C", 450000, 0, 0, 450000),
    (6, 2024, 4, "A B C", 700000, 0, 0, 700000),
    (6, 2024, 5, "A B C", 400000, 0, 4000, 404000),
    (6, 2024, 6, "A B C", None, None, 0, None),
    (6, 2024, 7, "A B C", 350000, 0, 0, 350000),
]

TABLES = {
    "receipts": RECEIPTS,
    "receipt_lines": LINES,
    "employees": EMPLOYEES,
    "seniority_bands": SENIORITY_BANDS,
    "education_rates": EDUCATION_RATES,
    "products": PRODUCTS,
    "product_changes": PRODUCT_CHANGES,
    "payroll": PAYROLL,
    "error_log": ERROR_LOG,
}
