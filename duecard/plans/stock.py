"""Inventory analyses: availability, peak demand, utilization and idle books."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecard.operators.keyed import top_n_per_group
from duecard.operators.timeline import count_daily_active_spans
from duecard.plans.common import loans_with_returns, open_loans, with_book_id
from duecard.policy import AVAILABLE, ON_LOAN
from duecard.sources.library import Library


def book_availability(library: Library) -> DataFrame:
    """Count each book's copies by stored status, and find the earliest due date among its open loans."""
    due_dates = (
        open_loans(library).groupBy("copy_id").agg(F.min("due_date").alias("due_date"))
    )
    status = F.col("status")
    per_book = (
        library.copies.join(due_dates, "copy_id", "left")
        .groupBy("book_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.count_if(status == AVAILABLE).alias("available"),
            F.count_if(status == ON_LOAN).alias("on_loan"),
            F.count_if(~status.isin(AVAILABLE, ON_LOAN)).alias("other_status"),
            F.min("due_date").alias("next_due_date"),
        )
    )
    return library.books.select("book_id").join(per_book, "book_id", "left").fillna(0)


def book_peak_demand(library: Library) -> DataFrame:
    """Return each book's peak number of concurrent loans, the first date of that peak and its copy count."""
    loans = with_book_id(loans_with_returns(library), library)
    daily_counts = count_daily_active_spans(
        loans, ["book_id"], peak_loans=(F.col("loan_date"), F.col("return_date"))
    )
    peaks = top_n_per_group(
        daily_counts.filter("peak_loans > 0"),
        ["book_id"],
        [F.desc("peak_loans"), "day"],
        1,
    )
    copy_counts = library.copies.groupBy("book_id").agg(
        F.count("*").alias("copy_count")
    )
    return peaks.join(copy_counts, "book_id").selectExpr(
        "book_id", "peak_loans", "day AS peak_date", "copy_count"
    )


def copy_utilization(
    library: Library, as_of: date, lookback_days: int = 365
) -> DataFrame:
    """Compute each copy's days on loan and utilization over the `lookback_days` days ending on `as_of`.

    Days covered by overlapping loans count once.
    """
    end = as_of + timedelta(days=1)
    spans = loans_with_returns(library).select(
        "copy_id",
        F.greatest("loan_date", F.lit(end - timedelta(lookback_days))).alias("start"),
        F.least("return_date", F.lit(end)).alias("stop"),
    )
    # Keep the longest span per copy and start date so each window partition has at most `lookback_days` rows.
    longest = (
        spans.filter("start < stop")
        .groupBy("copy_id", "start")
        .agg(F.max("stop").alias("stop"))
    )
    prior_spans_window = (
        Window.partitionBy("copy_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_days = F.greatest(
        F.datediff("stop", F.greatest("start", F.max("stop").over(prior_spans_window))),
        F.lit(0),
    )
    usage = (
        longest.withColumn("new_days", new_days)
        .groupBy("copy_id")
        .agg(F.expr("int(sum(new_days)) AS days_out"))
    )
    copies = (
        library.copies.select("copy_id", "book_id")
        .join(usage, "copy_id", "left")
        .fillna({"days_out": 0})
    )
    return copies.withColumn("utilization", F.col("days_out") / lookback_days)


def idle_books(library: Library, as_of: date, lookback_days: int = 365) -> DataFrame:
    """Find stocked books with no open loans, and no checkouts or reservations in the last `lookback_days` days."""
    start_date = as_of - timedelta(lookback_days - 1)
    loan_activity = (
        loans_with_returns(library)
        .groupBy("copy_id")
        .agg(
            F.max("loan_date").alias("loan_date"),
            F.bool_or(F.isnull("return_date")).alias("is_out"),
        )
    )
    recent_reservations = library.reservations.filter(
        F.col("reservation_date") >= start_date
    )
    reserved_copies = (
        recent_reservations.select("copy_id")
        .distinct()
        .withColumn("reserved", F.lit(True))
    )
    in_demand = F.col("is_out") | F.col("reserved") | (F.col("loan_date") >= start_date)
    per_book = (
        library.copies.join(loan_activity, "copy_id", "left")
        .join(reserved_copies, "copy_id", "left")
        .groupBy("book_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.max("loan_date").alias("last_loan_date"),
            F.count_if(in_demand).alias("copies_in_demand"),
        )
    )
    idle = per_book.filter("copies_in_demand = 0").join(library.books, "book_id")
    return idle.select("book_id", "title", "copy_count", "last_loan_date")
