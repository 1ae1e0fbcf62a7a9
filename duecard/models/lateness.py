"""Predicts at checkout whether a loan will miss its due date, so that reminders can be targeted."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.operators.keyed import skew_join
from duecard.plans.common import loans_with_returns, with_book
from duecard.sources.library import Library
from duecard.sources.scratch import materialize

# Prior strength, in loans, for smoothing category and loan term late rates towards the overall rate.
_CONTEXT_PRIOR_LOANS = 200


def predict_late_return_risk(
    library: Library, cutoff: date, end_date: date
) -> DataFrame:
    """Score the loans issued and due from `cutoff` to `end_date`, training on those due before `cutoff`.

    The member, category and loan term each adjust the baseline log-odds according to their own late
    rate, shrunk towards the overall rate when history is sparse. Unseen values contribute no
    adjustment. Returns (loan_id, was_late, risk); loans that are still open count as late.
    """
    loans = with_book(loans_with_returns(library), library, "left").selectExpr(
        "loan_id",
        "loan_date",
        "due_date",
        "member_id",
        "category_id",
        "datediff(due_date, loan_date) AS term_days",
        "(return_date <= due_date) IS NOT TRUE AS was_late",
    )
    loans = materialize(loans.filter(F.col("due_date") <= end_date))
    history = loans.filter(F.col("due_date") < cutoff)

    def count_outcomes(*keys: str) -> DataFrame:
        return history.groupBy(*keys).agg(
            F.count("*").alias("loans"), F.count_if("was_late").alias("late")
        )

    overall_rate = count_outcomes().selectExpr("(late + 1) / (loans + 2)").first()[0]
    prior_strengths = {
        "member_id": _estimate_member_prior_strength(
            count_outcomes("member_id"), overall_rate
        ),
        "category_id": _CONTEXT_PRIOR_LOANS,
        "term_days": _CONTEXT_PRIOR_LOANS,
    }
    scored = loans.filter(
        F.col("loan_date").between(cutoff, end_date) & (F.col("due_date") >= cutoff)
    )
    log_odds = baseline = _logit(F.lit(overall_rate))
    for key, prior_strength in prior_strengths.items():
        smoothed_rate = (F.col("late") + prior_strength * overall_rate) / (
            F.col("loans") + prior_strength
        )
        scored = skew_join(
            scored,
            count_outcomes(key).select(
                key, (_logit(smoothed_rate) - baseline).alias(f"{key}_shift")
            ),
            key,
        )
        log_odds += F.zeroifnull(f"{key}_shift")
    return scored.select(
        "loan_id", "was_late", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def _estimate_member_prior_strength(
    member_counts: DataFrame, overall_rate: float
) -> float:
    """Estimate the number of loans beyond which a member's own history outweighs the overall late rate.

    Uses the beta-binomial method-of-moments estimate, based on the within-member correlation of
    outcomes. Weights are capped at ten so that a single institutional member cannot dominate.
    """
    loan_count = F.col("loans").cast("double")
    late_count = F.col("late")
    sum_of_squares = (
        late_count * (1 - overall_rate) ** 2
        + (loan_count - late_count) * overall_rate**2
    )
    covariance = ((late_count - loan_count * overall_rate) ** 2 - sum_of_squares) / (
        loan_count * (loan_count - 1)
    )
    weight = F.least(loan_count - 1, F.lit(10))
    mean_covariance = (
        member_counts.filter("loans > 1")
        .agg(F.sum(weight * covariance) / F.sum(weight))
        .first()[0]
        or 0.0
    )
    correlation = min(
        max(mean_covariance / (overall_rate * (1 - overall_rate)), 0.001), 0.9
    )
    return 1 / correlation - 1


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
