"""End-of-day close: apply the desk log day by day and maintain a ledger of totals and balances."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecard.desk.balances import open_loans_in
from duecard.desk.decisions import (
    ACCEPTED,
    CHECKOUT,
    PAYMENT,
    RESERVATION,
    RETURN,
    Decisions,
)
from duecard.desk.handover import BatchState
from duecard.desk.jobs import unanswered
from duecard.desk.serving import Desk
from duecard.functions.lending import is_unpaid
from duecard.operators.keyed import union_all
from duecard.policy import DEFAULT_POLICY, ON_LOAN, Policy
from duecard.schema import MONEY_TOTAL
from duecard.sources.scratch import scratch_scope
from duecard.sources.warehouse import Append, JobTable, Snapshot, Warehouse

_TOTAL_COLUMNS = ("loans_opened", "reservations_made", "returns_taken", "rejected")
_BALANCE_COLUMNS = ("open_loans", "copies_on_loan", "unpaid_amount")
_LAST_CLOSED_DAY_KEY = "last_closed_day"

# One row per closed day, with accepted and rejected request counts and closing balances.
LEDGER = JobTable(
    "daily_ledger",
    "business_day date, loans_opened bigint, reservations_made bigint, returns_taken bigint, rejected bigint, "
    f"open_loans bigint, copies_on_loan bigint, unpaid_amount {MONEY_TOTAL}",
)


def close_days(
    warehouse: Warehouse,
    requests: DataFrame,
    through: date | None = None,
    policy: Policy = DEFAULT_POLICY,
    fixed_horizon: bool = True,
) -> Snapshot:
    """Close each day in the log after the last closed day, up to and including `through` if given.

    The tables, the ledger and the last closed day are committed atomically. Closed days are never reopened:
    late-arriving requests (see `get_late_requests`) must be processed with `apply_requests`.

    With `fixed_horizon`, returns and payments can only reference records stored before the first close. All
    days are then processed in one batch, so backfilling a month takes no more steps than closing a single
    day. Otherwise, each day is a separate batch and can reference records created on earlier days.
    """
    snapshot = warehouse.latest()
    batch_state = BatchState("daily_close", fixed_horizon)
    days = sorted(
        row[0]
        for row in _get_pending_requests(snapshot, requests, through)
        .select(_business_day())
        .distinct()
        .collect()
    )
    for last_day in days[-1:] if fixed_horizon else days:
        with scratch_scope(warehouse.spark):
            desk = batch_state.open_desk(snapshot, policy)
            decisions = desk.decide(
                _get_pending_requests(snapshot, requests, last_day),
                order=(F.to_date("requested_at"), "seq"),
            )
            update = batch_state.close_desk(snapshot, desk, decisions)
            snapshot = snapshot.commit(
                {
                    LEDGER.name: Append(_build_ledger_rows(desk, decisions)),
                    **update.changes,
                },
                {_LAST_CLOSED_DAY_KEY: last_day.isoformat(), **update.progress},
            )
    return snapshot


def get_late_requests(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the distinct unprocessed requests that arrived after their business day was closed."""
    last_closed_day = F.lit(snapshot.progress.get(_LAST_CLOSED_DAY_KEY)).cast("date")
    return unanswered(
        snapshot, requests.filter(_business_day() <= last_closed_day)
    ).distinct()


def _business_day() -> Column:
    return F.to_date("requested_at").alias("business_day")


def _get_pending_requests(
    snapshot: Snapshot, requests: DataFrame, through: date | None
) -> DataFrame:
    if last_closed_day := snapshot.progress.get(_LAST_CLOSED_DAY_KEY):
        requests = requests.filter(
            _business_day() > date.fromisoformat(last_closed_day)
        )
    if through:
        requests = requests.filter(_business_day() <= through)
    return unanswered(snapshot, requests)


def _build_ledger_rows(desk: Desk, decisions: Decisions) -> DataFrame:
    """Build one row per day, adding cumulative deltas to the opening balances (which have a null `business_day`)."""
    deltas = [
        _compute_request_deltas(decisions),
        _compute_copy_deltas(desk, decisions),
        _compute_payment_deltas(desk, decisions),
    ]
    by_day = union_all([*_compute_opening_balances(desk), *deltas]).groupBy(
        "business_day"
    )
    daily_totals = by_day.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in _TOTAL_COLUMNS + _BALANCE_COLUMNS
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy(F.asc_nulls_first("business_day"))
    ledger = daily_totals.withColumns(
        {name: F.sum(name).over(running_window) for name in _BALANCE_COLUMNS}
    ).filter("business_day IS NOT NULL")
    return ledger.withColumn("unpaid_amount", F.col("unpaid_amount").cast(MONEY_TOTAL))


def _compute_opening_balances(desk: Desk) -> list[DataFrame]:
    return [
        open_loans_in(desk.balances).selectExpr("1 AS open_loans"),
        desk.library.copies.filter(F.col("status") == ON_LOAN).selectExpr(
            "1 AS copies_on_loan"
        ),
        desk.library.fines.filter(is_unpaid()).selectExpr("amount AS unpaid_amount"),
    ]


def _compute_request_deltas(decisions: Decisions) -> DataFrame:
    def accepted_flag_sql(kind: str) -> str:
        return f"int(outcome = '{ACCEPTED}' AND kind = '{kind}')"

    return decisions.rows.select("*", _business_day()).selectExpr(
        "business_day",
        f"{accepted_flag_sql(CHECKOUT)} AS loans_opened",
        f"{accepted_flag_sql(RESERVATION)} AS reservations_made",
        f"{accepted_flag_sql(RETURN)} AS returns_taken",
        f"int(outcome != '{ACCEPTED}') AS rejected",
        f"{accepted_flag_sql(CHECKOUT)} - {accepted_flag_sql(RETURN)} AS open_loans",
        "fine_amount AS unpaid_amount",
    )


def _compute_copy_deltas(desk: Desk, decisions: Decisions) -> DataFrame:
    states = decisions.copy_states(_business_day()).join(desk.library.copies, "copy_id")
    prev_on_loan = F.lag("on_loan").over(
        Window.partitionBy("copy_id").orderBy("business_day")
    )
    states = states.withColumn(
        "was_on_loan", F.coalesce(prev_on_loan, F.col("status") == ON_LOAN)
    )
    return states.selectExpr(
        "business_day", "int(on_loan) - int(was_on_loan) AS copies_on_loan"
    )


def _compute_payment_deltas(desk: Desk, decisions: Decisions) -> DataFrame:
    first_payments = (
        decisions.accepted(PAYMENT)
        .groupBy("fine_id")
        .agg(F.min("requested_at").alias("requested_at"))
    )
    settled_fines = desk.library.fines.filter(is_unpaid()).join(
        first_payments, "fine_id"
    )
    return settled_fines.select(
        _business_day(), (-F.col("amount")).alias("unpaid_amount")
    )
