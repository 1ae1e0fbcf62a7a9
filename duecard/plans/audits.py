"""Read-only audits that report lending rule violations in the recorded history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecard.functions.lending import (
    was_out_overnight,
    late_fine,
    is_returned_late,
    is_unpaid,
)
from duecard.operators.keyed import skew_join, union_all
from duecard.operators.ordered import (
    MergeableAggregate,
    find_hot_keys,
    lowest,
    with_running_aggregates_by_key,
    total,
)
from duecard.operators.timeline import as_of_join
from duecard.plans.common import fines_with_loans, loans_with_returns
from duecard.policy import DEFAULT_POLICY, Policy
from duecard.schema import MONEY, MONEY_TOTAL
from duecard.sources.library import Library


def fine_reconciliation(library: Library, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find returns whose stored fine does not match the late-fee rule.

    `finding` is 'missing_fine', 'not_late' (fined despite an on-time return) or 'amount_differs'.
    """
    returns = library.loan_returns.join(library.fines, "return_id", "left").join(
        library.loans, "loan_id"
    )
    expected = F.zeroifnull(late_fine("return_date", policy)).cast(MONEY)
    stored = F.col("amount")
    finding = (
        F.when(is_returned_late() & stored.isNull(), "missing_fine")
        .when(~is_returned_late() & stored.isNotNull(), "not_late")
        .when(stored != expected, "amount_differs")
    )
    amount_cols = (expected.alias("expected_amount"), stored.alias("stored_amount"))
    return returns.select(
        "return_id", "loan_id", finding.alias("finding"), *amount_cols
    ).filter("finding IS NOT NULL")


def loan_limit_audit(library: Library, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find loans issued to members at or above the loan limit, with their prior open loan count."""
    loans = _with_prior_open_loans(library, "member_id").filter(
        F.col("earlier_out") >= policy.max_open_loans
    )
    return loans.selectExpr(
        "loan_id", "member_id", "loan_date", "earlier_out AS held_before"
    )


def unpaid_fine_audit(library: Library) -> DataFrame:
    """Find loans issued to members with unpaid fines, with the count and total amount of those fines.

    Payments have no date, so only fines that are still unpaid are known to have been owed at checkout.
    A fine counts from the day after its return date.
    """
    fine_events = (
        fines_with_loans(library)
        .filter(is_unpaid())
        .selectExpr("member_id", "return_date AS day", "amount")
    )
    loan_events = library.loans.selectExpr("member_id", "loan_date AS day")
    # Pre-aggregate by member and day so each window partition is bounded by the number of calendar days.
    daily = union_all([fine_events, loan_events]).groupBy("member_id", "day")
    daily = daily.agg(F.count("amount").alias("fines"), F.sum("amount").alias("amount"))
    prior_days_window = (
        Window.partitionBy("member_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    balances = daily.select(
        "member_id",
        F.col("day").alias("loan_date"),
        F.sum("fines").over(prior_days_window).alias("fines_owed"),
        F.sum("amount").over(prior_days_window).cast(MONEY_TOTAL).alias("amount_owed"),
    )
    loans = skew_join(
        library.loans,
        balances.filter("fines_owed > 0"),
        ["member_id", "loan_date"],
        "inner",
    )
    return loans.select("loan_id", *balances.columns)


def overlapping_loans(library: Library) -> DataFrame:
    """Find loans issued while their copy was already on loan, with the earliest blocking loan."""
    oldest_loan = lowest(F.expr("if(step = 1, struct(loan_date, loan_id), NULL)"))
    loans = _with_prior_open_loans(library, "copy_id", oldest=oldest_loan).filter(
        "earlier_out > 0"
    )
    return loans.selectExpr(
        "loan_id",
        "copy_id",
        "loan_date",
        "earlier_out AS blocking_loans",
        "oldest.loan_id AS first_blocking_loan_id",
    )


def reservation_audit(library: Library) -> DataFrame:
    """Validate each reservation against the copy's latest loan as of the reservation date.

    `finding` is the first match among 'no_loan', 'already_back', 'own_loan' and 'ok'.
    """
    reservations = as_of_join(
        library.reservations,
        library.loans,
        ["copy_id"],
        day="reservation_date",
        event_day="loan_date",
        event_id="loan_id",
    )
    loans = loans_with_returns(library).selectExpr(
        "loan_id", "member_id AS borrower_id", "return_date"
    )
    finding = """
        CASE WHEN loan_id IS NULL THEN 'no_loan'
             WHEN return_date < reservation_date THEN 'already_back'
             WHEN borrower_id = member_id THEN 'own_loan'
             ELSE 'ok' END"""
    return skew_join(reservations, loans, "loan_id").selectExpr(
        "reservation_id", "loan_id", f"{finding} AS finding"
    )


def _with_prior_open_loans(
    library: Library, key: str, **aggregates: MergeableAggregate
) -> DataFrame:
    """Return each loan with `earlier_out`, the count of earlier loans (by date and id) then open for the same key.

    Runs a sweep line in reverse chronological order. Each loan emits +1 at its end and -1 at its start,
    so the running total at a loan's start counts loans that started earlier and end later. Additional
    `aggregates` run over the same events, where `step` = 1 marks an end. Within a day, returns are
    treated as occurring before checkouts.
    """
    loans = loans_with_returns(library).withColumn(
        "was_out", was_out_overnight().cast("int")
    )
    events = loans.selectExpr(
        key,
        "loan_id",
        "loan_date",
        "stack(2, loan_date, true, -was_out, return_date, false, was_out) AS (day, is_start, step)",
    ).filter("is_start OR step = 1")
    reverse_order = (F.desc_nulls_first("day"), F.desc("is_start"), F.desc("loan_id"))
    running_totals = with_running_aggregates_by_key(
        events,
        key,
        reverse_order,
        find_hot_keys(library.loans, key),
        out=total(F.col("step")),
        **aggregates,
    )
    return running_totals.filter("is_start").withColumn(
        "earlier_out", F.expr("out + step")
    )
