"""Reservation queues and wait times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.operators.keyed import skew_join
from duecard.operators.ordered import (
    find_hot_keys,
    with_running_aggregates_by_key,
    total,
)
from duecard.operators.timeline import as_of_join
from duecard.plans.common import open_loans, with_book_id
from duecard.sources.library import Library
from duecard.sources.scratch import materialize


def reservation_queues(library: Library) -> DataFrame:
    """Rank the members who reserved each copy since its latest open loan began, by their earliest reservation."""
    latest_checkouts = (
        open_loans(library)
        .groupBy("copy_id")
        .agg(F.max("loan_date").alias("out_since"))
    )
    pending = (
        skew_join(library.reservations, latest_checkouts, "copy_id", "inner")
        .filter("reservation_date >= out_since")
        .groupBy("copy_id", "member_id")
        .agg(F.min(F.struct("reservation_date", "reservation_id")).alias("first"))
        .select(
            "copy_id", "member_id", "first.reservation_id", "first.reservation_date"
        )
    )
    hot_keys = find_hot_keys(library.reservations, "copy_id")
    order_cols = ["reservation_date", "reservation_id"]
    ranked = with_running_aggregates_by_key(
        pending, "copy_id", order_cols, hot_keys, ahead=total(F.lit(1))
    )
    return ranked.selectExpr(*pending.columns, "int(ahead + 1) AS queue_place")


def reservation_waits(library: Library) -> DataFrame:
    """Compute the days from each reservation until the member borrowed any copy of the book. Null if unfulfilled."""
    # Materialize this join: it is read three times, and would get only one or two tasks if planned
    # alongside the much larger loans table.
    reservations = materialize(with_book_id(library.reservations, library))
    joined = as_of_join(
        reservations,
        with_book_id(library.loans, library),
        ["member_id", "book_id"],
        day="reservation_date",
        event_day="loan_date",
        event_id="loan_id",
        forward=True,
    )
    wait_days = F.datediff("loan_date", "reservation_date")
    return joined.select(
        "reservation_id", "book_id", "loan_id", wait_days.alias("wait_days")
    )
