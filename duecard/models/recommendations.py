"""Recommends books using association rules mined from members' consecutive loans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.operators.keyed import skew_join, top_n_per_group, union_all
from duecard.operators.ordered import number_rows
from duecard.parallel import run_concurrently
from duecard.plans.common import with_book_id
from duecard.plans.trends import book_moves
from duecard.sources.library import Library
from duecard.sources.scratch import materialize

# Added to a book's total co-occurrence count so that rarely borrowed books cannot produce high-confidence rules.
_CONFIDENCE_DAMPING = 10
_POPULARITY_WEIGHT = 0.5
_RANKS_PER_ROW = 10_000


def recommend_books(
    library: Library, cutoff: date, top_n: int = 10, min_confidence: float = 0.01
) -> DataFrame:
    """Return (member_id, place, book_id, score): the `top_n` unread books per member who borrowed before `cutoff`.

    A book's score is its weighted popularity plus the mean confidence of the rules that lead to it from
    the member's books. Books with no matching rule are ranked by popularity alone, so the rule-based
    candidates and the member's most popular unread books are guaranteed to contain the top results.

    A rule must cover at least `min_confidence` of a book's co-occurrences, so each book has at most
    1 / `min_confidence` rules. With 0, every pair of books borrowed consecutively more than once is a rule.
    """
    loans = library.loans.filter(F.col("loan_date") < cutoff)

    def compute_readership() -> tuple[DataFrame, DataFrame]:
        interactions = materialize(
            with_book_id(loans, library).select("member_id", "book_id").distinct()
        )
        return interactions, _rank_books_by_popularity(interactions)

    (interactions, ranked_books), rules = run_concurrently(
        loans.sparkSession,
        compute_readership,
        lambda: _mine_association_rules(book_moves(loans, library)),
    )
    member_counts = interactions.groupBy("member_id").agg(
        F.count("*").alias("books_read")
    )
    rules = rules.filter(F.col("confidence") >= min_confidence)
    rules = rules.join(
        ranked_books.selectExpr("book_id AS next_book_id", "popularity"), "next_book_id"
    )
    rule_matches = skew_join(interactions, rules, "book_id", "inner")
    candidates = [
        rule_matches.selectExpr(
            "member_id", "next_book_id AS book_id", "popularity", "confidence"
        ),
        _popular_candidates(interactions, ranked_books, member_counts, top_n),
        interactions.withColumn("is_read", F.lit(True)),
    ]
    unread = (
        union_all(candidates)
        .groupBy("member_id", "book_id")
        .agg(
            F.max("popularity").alias("popularity"),
            F.sum("confidence").alias("pull"),
            F.max("is_read").alias("is_read"),
        )
        .filter("is_read IS NULL")
    )
    score = F.expr(
        f"{_POPULARITY_WEIGHT} * popularity + double(zeroifnull(pull)) / (books_read + 1)"
    )
    scored = skew_join(unread, member_counts, "member_id", "inner").withColumn(
        "score", score
    )
    recommendations = top_n_per_group(
        scored, ["member_id"], [F.desc("score"), "book_id"], top_n
    )
    return recommendations.select("member_id", "place", "book_id", "score")


def _rank_books_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return (book_id, popularity, rank), ranked by descending popularity."""
    book_popularity = interactions.groupBy("book_id").agg(
        (F.count("*") / max(interactions.count(), 1)).alias("popularity")
    )
    return materialize(
        number_rows(book_popularity, [F.desc("popularity"), "book_id"], "rank")
    )


def _mine_association_rules(transitions: DataFrame) -> DataFrame:
    """Return (book_id, next_book_id, confidence) for pairs borrowed consecutively more than once, in either order."""
    symmetric_pairs_sql = "stack(2, book_id, next_book_id, next_book_id, book_id) AS (book_id, next_book_id)"
    pair_counts = (
        transitions.selectExpr(symmetric_pairs_sql)
        .groupBy("book_id", "next_book_id")
        .agg(F.count("*").alias("together"))
    )
    pair_counts = materialize(pair_counts)
    book_totals = pair_counts.groupBy("book_id").agg(
        F.sum("together").alias("neighbours")
    )
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    confidence_sql = f"CAST((together - 1) / (neighbours + {_CONFIDENCE_DAMPING}) AS decimal(8,7)) AS confidence"
    rules = skew_join(
        pair_counts.filter("together > 1"), book_totals, "book_id", "inner"
    )
    return rules.selectExpr("book_id", "next_book_id", confidence_sql)


def _popular_candidates(
    interactions: DataFrame,
    ranked_books: DataFrame,
    member_counts: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return enough of the most popular books for each member to include `top_n` that they have not read."""
    ranked_interactions = skew_join(
        interactions.join(ranked_books, "book_id"), member_counts, "member_id", "inner"
    )
    rank_limits = ranked_interactions.groupBy("member_id").agg(
        F.expr(f"count_if(rank <= books_read + {top_n}) + {top_n} AS depth")
    )
    # A member who has read most of the catalog needs a long candidate list, so split it into chunks across tasks.
    ranks = (
        rank_limits.selectExpr(
            "*", f"explode(sequence(1, depth, {_RANKS_PER_ROW})) AS start"
        )
        .repartition("member_id", "start")
        .selectExpr(
            "member_id",
            f"explode(sequence(start, least(depth, start + {_RANKS_PER_ROW - 1}))) AS rank",
        )
    )
    return ranks.join(ranked_books, "rank", "left").dropna().drop("rank")
