"""Business rules for loans and fines, as column expressions over the source tables' column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecard.policy import Policy
from duecard.schema import MONEY, MONEY_TOTAL


def is_returned_late() -> Column:
    """Return whether the return date is strictly after the due date, or null for an open loan."""
    return F.expr("return_date > due_date")


def was_out_overnight() -> Column:
    """Return whether the loan is open or lasted at least one day. The loan period excludes the return date."""
    return F.expr("return_date IS NULL OR return_date > loan_date")


def is_unpaid() -> Column:
    """Return whether the fine is explicitly unpaid. A null `paid` counts as neither paid nor unpaid."""
    return F.expr("paid = false")


def late_fine(
    returned_on: Column | str, policy: Policy, due_on: str = "due_date"
) -> Column:
    """Calculate the fine for a return on `returned_on`, with no cap or grace period. Return null if not late."""
    days_late = F.datediff(returned_on, due_on)
    return F.when(days_late > 0, (days_late * F.lit(policy.daily_fine)).cast(MONEY))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
