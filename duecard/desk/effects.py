"""Side effects of new loans and returns on other tables. No rules are enforced here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.functions.lending import late_fine, is_returned_late
from duecard.operators.keyed import filter_by_keys, update_where
from duecard.plans.common import open_loans
from duecard.policy import AVAILABLE, DEFAULT_POLICY, ON_LOAN, Policy
from duecard.sources.library import Library


def mark_copies_loaned(copies: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Return all copies, marking those in `new_loans` as on loan regardless of their previous status."""
    return update_where(copies, new_loans.select("copy_id"), {"status": F.lit(ON_LOAN)})


def mark_copies_returned(
    copies: DataFrame, loans: DataFrame, new_returns: DataFrame
) -> DataFrame:
    """Return all copies, marking returned ones as available even if they have another open loan."""
    returned_loans = filter_by_keys(loans, new_returns, "loan_id")
    return update_where(
        copies, returned_loans.select("copy_id"), {"status": F.lit(AVAILABLE)}
    )


def rebuild_copy_status(library: Library) -> DataFrame:
    """Recompute every copy's status to repair drift: on loan if it has an open loan, otherwise available."""
    return mark_copies_loaned(
        library.copies.withColumn("status", F.lit(AVAILABLE)), open_loans(library)
    )


def late_fines(
    loans: DataFrame, new_returns: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute an unpaid fine (return_id, amount, paid) for each late return."""
    return compute_return_fines(new_returns.join(loans, "loan_id"), policy)


def compute_return_fines(
    returns: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute fines as in `late_fines`, for returns that already include the loan's `due_date`."""
    late_returns = returns.filter(is_returned_late())
    return late_returns.select(
        "return_id",
        late_fine("return_date", policy).alias("amount"),
        F.lit(False).alias("paid"),
    )
