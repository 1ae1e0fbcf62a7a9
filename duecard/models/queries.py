"""Named queries for the models. Each holds out the most recent history so that its results can be evaluated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecard.functions.dates import add_months
from duecard.models import categories, demand, lateness, recommendations, segments
from duecard.policy import DEFAULT_AS_OF
from duecard.registry import named_query
from duecard.sources.warehouse import open_library


@named_query
def late_return_risk(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score this year's loans for late return risk, training on earlier years."""
    return lateness.predict_late_return_risk(
        open_library(spark, folder), date(as_of.year, 1, 1), as_of
    )


@named_query
def book_recommendations(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Recommend ten unread books per borrower, training on all but the last three calendar months."""
    return recommendations.recommend_books(
        open_library(spark, folder), add_months(as_of.replace(day=1), -2)
    )


@named_query
def loan_demand_forecast(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast this month's daily loans per category from earlier months, alongside the actual counts."""
    return demand.forecast_loans(
        open_library(spark, folder), as_of.replace(day=1), as_of
    )


@named_query
def member_segments(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster the borrowers into five segments by borrowing behaviour."""
    return segments.segment_members(open_library(spark, folder), as_of)


@named_query
def category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each book's category from its title, training on the other books."""
    return categories.suggest_categories(open_library(spark, folder))
