"""Configurable lending rules and status values for a library network."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# The two `copies.status` values that the circulation desk handles. Any other value means out of circulation.
AVAILABLE = "Disponible"
ON_LOAN = "Prestado"

# Reporting period for the named queries: the history start date and the default as-of date.
HISTORY_START = date(2024, 1, 1)
DEFAULT_AS_OF = date(2026, 5, 31)


@dataclass(frozen=True)
class Policy:
    """The maximum number of open loans per member and the fine per overdue day."""

    max_open_loans: int = 3
    daily_fine: Decimal = Decimal("1.00")

    def __post_init__(self) -> None:
        if self.max_open_loans < 1:
            raise ValueError("max_open_loans must be at least 1")
        if self.daily_fine < 0:
            raise ValueError("daily_fine must not be negative")


DEFAULT_POLICY = Policy()
