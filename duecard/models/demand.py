"""Forecasts daily loans per category for staffing and inventory planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.functions.dates import explode_date_range
from duecard.plans.common import with_book
from duecard.sources.library import Library
from duecard.sources.scratch import materialize

# Use whole weeks so that every comparison has the same mix of weekdays.
_RECENT_WINDOW = timedelta(weeks=4)
_YEAR = timedelta(weeks=52)
# Shrinks last year's seasonal factor towards 1 unless it is based on far more loans than this.
_SEASON_DAMPING = 1_000


def forecast_loans(library: Library, start_date: date, end_date: date) -> DataFrame:
    """Return (category_id, calendar_day, actual_loans, forecast_loans), training only on loans before `start_date`.

    Total loan volume over the last four weeks is scaled by last year's seasonal factor, then allocated
    to weekdays and categories by their shares over the past year. Pooling the categories keeps the
    forecasts for small ones from overfitting to noise.
    """
    loans = with_book(library.loans.filter(F.col("loan_date") <= end_date), library)
    daily_counts = materialize(
        loans.groupBy("category_id", F.col("loan_date").alias("calendar_day")).count()
    )
    day = F.col("calendar_day")
    history = daily_counts.filter(day < start_date)

    def count_loans(
        window_start: date, duration: timedelta, condition: Column | bool = True
    ) -> Column:
        return F.zeroifnull(
            F.sum(
                F.when(
                    (day >= window_start) & (day < window_start + duration) & condition,
                    F.col("count"),
                )
            )
        )

    year_ago = start_date - _YEAR
    (
        first_loan_date,
        recent_count,
        last_year_before,
        last_year_after,
        *weekday_counts,
    ) = history.agg(
        F.min(day),
        count_loans(start_date - _RECENT_WINDOW, _RECENT_WINDOW),
        count_loans(year_ago - _RECENT_WINDOW, _RECENT_WINDOW),
        count_loans(year_ago, _RECENT_WINDOW),
        *(
            count_loans(year_ago, _YEAR, F.weekday(day) == weekday)
            for weekday in range(7)
        ),
    ).first()
    has_seasonal_history = (
        first_loan_date is not None and first_loan_date <= year_ago - _RECENT_WINDOW
    )
    seasonal_factor = (
        (last_year_after + _SEASON_DAMPING) / (last_year_before + _SEASON_DAMPING)
        if has_seasonal_history
        else 1.0
    )
    weekly_forecast = (
        recent_count * seasonal_factor * (timedelta(weeks=1) / _RECENT_WINDOW)
    )
    last_year_total = max(sum(weekday_counts), 1)
    weekday_forecasts = F.lit(
        [
            weekly_forecast * loan_count / last_year_total
            for loan_count in weekday_counts
        ]
    )

    category_shares = history.groupBy("category_id").agg(
        (count_loans(year_ago, _YEAR) / last_year_total).alias("share")
    )
    date_spine = category_shares.withColumn(
        "calendar_day", explode_date_range(start_date, end_date)
    )
    return date_spine.join(
        daily_counts, ["category_id", "calendar_day"], "left"
    ).select(
        "category_id",
        "calendar_day",
        F.zeroifnull("count").alias("actual_loans"),
        (F.col("share") * weekday_forecasts[F.weekday(day)]).alias("forecast_loans"),
    )
