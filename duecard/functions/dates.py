"""Calendar helpers."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each row into one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def add_months(day: date, months: int) -> date:
    """Shift a date forward or backward by `months`, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
