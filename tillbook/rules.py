"""Business parameters: pay and pricing rules, and the definition of a payroll run."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Pay and pricing policy.

    Attributes:
        anchor_year: Years of service are counted up to this year, regardless of the pay period.
        sales_share: This share of an employee's yearly sales must exceed the average receipt
            for the seniority allowance to be paid. This is the *sales eligibility* check.
        public_health_code: Only members of this health plan get the education allowance.
        seller_type: The employee type of sellers.
        protected_days: Weekdays on which products cannot be inserted or deleted; Monday is 0.
        price_factor: A new price above this multiple of the average receipt triggers a rewrite
            of the product's receipt lines.
        max_name_length: The maximum name length in the payroll table, in code points.
        gross_limit: The exclusive upper bound on absolute gross pay in the payroll table.
    """

    anchor_year: int = 2024
    sales_share: Decimal = Decimal("0.17")
    public_health_code: int = 1
    seller_type: int = 5
    protected_days: tuple[int, ...] = (0, 1, 2, 3, 4)
    price_factor: Decimal = Decimal("1.1")
    max_name_length: int = 80
    gross_limit: Decimal = Decimal(10_000_000)

    def __post_init__(self) -> None:
        for name in ("sales_share", "price_factor", "gross_limit"):
            if not isinstance(getattr(self, name), Decimal):
                raise TypeError(
                    f"{name} must be a Decimal: a float would misjudge exact ties"
                )
        if self.price_factor <= 0:
            raise ValueError("price_factor must be positive")
        if not set(self.protected_days) < set(range(7)):
            raise ValueError(
                "protected_days must be weekdays 0 to 6 and leave one day open"
            )


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class PayRun:
    """A payroll run for the period ``year``/``month``, with ``as_of`` as the current date.

    ``run_id`` identifies the run in the error log. Restarting with the same id resumes the run;
    a new id reprocesses the period from scratch.
    """

    year: int
    month: int
    as_of: date
    run_id: str

    @property
    def sales_year(self) -> int:
        """The year used for employee sales: the year before the pay period."""
        return self.year - 1

    @property
    def average_year(self) -> int:
        """The year used for the average receipt: the year before ``as_of``."""
        return self.as_of.year - 1
