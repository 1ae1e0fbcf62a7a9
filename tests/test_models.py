"""Test that each model outperforms a naive baseline on held-out data and has no target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pytest

from duecard.models import queries
from tests.support.tables import assert_same_rows, read_tables, records, run_sql

LOANS_SQL = """
    SELECT *, (return_date <= due_date) IS NOT TRUE AS was_late
    FROM loans LEFT JOIN loan_returns USING (loan_id) LEFT JOIN copies USING (copy_id) LEFT JOIN books USING (book_id)
"""


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def books_read(folder, condition):
    books_by_member = defaultdict(set)
    for row in run_sql(
        folder, f"FROM loans JOIN copies USING (copy_id) WHERE {condition}"
    ).to_pylist():
        books_by_member[row["member_id"]].add(row["book_id"])
    return books_by_member


def test_risk_outperforms_overall_and_per_member_late_rates(spark, sample_folder):
    loans = run_sql(sample_folder, LOANS_SQL).to_pandas()
    history = loans[loans.due_date < date(2026, 1, 1)]
    overall_rate = history.was_late.mean()

    scored = (
        queries.late_return_risk(spark, sample_folder)
        .toPandas()
        .merge(loans[["loan_id", "member_id"]])
    )

    member_rate = scored.member_id.map(
        history.groupby("member_id").was_late.mean()
    ).fillna(overall_rate)
    assert ((scored.risk - scored.was_late) ** 2).mean() < (
        (overall_rate - scored.was_late) ** 2
    ).mean()
    assert area_under_curve(scored.was_late, scored.risk) > area_under_curve(
        scored.was_late, member_rate
    )


def test_every_loan_in_scoring_period_gets_a_risk_score(spark, any_folder):
    scored = records(queries.late_return_risk(spark, any_folder))
    period = "loan_date >= '2026-01-01' AND due_date <= '2026-05-31'"
    assert all(0 < row.pop("risk") < 1 for row in scored)
    assert_same_rows(
        scored,
        run_sql(
            any_folder, f"SELECT loan_id, was_late FROM ({LOANS_SQL}) WHERE {period}"
        ).to_pylist(),
    )


def test_risk_ignores_returns_of_scored_loans(spark, odd_folder, make_folder):
    tables = read_tables(odd_folder)
    training_ids = {
        row["loan_id"] for row in tables["loans"] if row["due_date"] < date(2026, 1, 1)
    }
    tables["loan_returns"] = [
        row for row in tables["loan_returns"] if row["loan_id"] in training_ids
    ]
    folders = (odd_folder, make_folder(**tables))
    assert_same_rows(
        *(
            records(queries.late_return_risk(spark, folder).drop("was_late"))
            for folder in folders
        )
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_folder):
    train, holdout = (
        books_read(sample_folder, f"loan_date {op} '2026-03-01'") for op in ("<", ">=")
    )
    reader_counts = Counter(book for books in train.values() for book in books)
    ranking = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    baseline = {
        member: list(islice(filterfalse(books.__contains__, ranking), 10))
        for member, books in train.items()
    }

    recommended = records(queries.book_recommendations(spark, sample_folder))

    hits = sum(row["book_id"] in holdout[row["member_id"]] for row in recommended)
    assert hits > sum(
        len(holdout[member].intersection(books)) for member, books in baseline.items()
    )


def test_recommends_up_to_ten_unread_books_per_member(spark, any_folder, monkeypatch):
    monkeypatch.setattr("duecard.models.recommendations._RANKS_PER_ROW", 7)
    books_by_member = books_read(any_folder, "loan_date < '2026-03-01'")
    known_books = set().union(*books_by_member.values())
    recommendations = defaultdict(list)
    for row in records(
        queries.book_recommendations(spark, any_folder).orderBy("place")
    ):
        recommendations[row["member_id"]].append(row)

    assert recommendations.keys() <= books_by_member.keys()
    for member, books in books_by_member.items():
        ranks, book_ids, scores = (
            [row[col] for row in recommendations[member]]
            for col in ("place", "book_id", "score")
        )
        assert ranks == list(range(1, min(10, len(known_books - books)) + 1))
        assert (
            len(set(book_ids)) == len(book_ids) and set(book_ids) <= known_books - books
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_ignore_loans_after_training_period(
    spark, odd_folder, make_folder
):
    tables = read_tables(odd_folder)
    tables["loans"] = [
        row for row in tables["loans"] if row["loan_date"] < date(2026, 3, 1)
    ]
    folders = (odd_folder, make_folder(**tables))
    assert_same_rows(
        *(records(queries.book_recommendations(spark, folder)) for folder in folders)
    )


def test_forecast_outperforms_recent_daily_mean(spark, sample_folder):
    loans = run_sql(
        sample_folder,
        f"FROM ({LOANS_SQL}) WHERE loan_date BETWEEN '2026-04-03' AND '2026-04-30'",
    ).to_pandas()
    daily = queries.loan_demand_forecast(spark, sample_folder).toPandas()
    recent_mean = daily.category_id.map(
        loans.groupby("category_id").size() / 28
    ).fillna(0)
    assert (daily.forecast_loans - daily.actual_loans).abs().sum() < (
        recent_mean - daily.actual_loans
    ).abs().sum()


def test_forecast_covers_every_day_without_target_leakage(
    spark, any_folder, make_folder
):
    loans = run_sql(
        any_folder, f"FROM ({LOANS_SQL}) WHERE category_id IS NOT NULL"
    ).to_pylist()
    actual_counts = Counter((row["category_id"], row["loan_date"]) for row in loans)
    horizon = [date(2026, 5, 1) + timedelta(n) for n in range(31)]
    keys = sorted(
        {
            (category, day)
            for category, loan_date in actual_counts
            if loan_date < horizon[0]
            for day in horizon
        }
    )
    tables = read_tables(any_folder)
    tables["loans"] = [row for row in tables["loans"] if row["loan_date"] < horizon[0]]

    with_holdout, without_holdout = (
        queries.loan_demand_forecast(spark, folder)
        .orderBy("category_id", "calendar_day")
        .collect()
        for folder in (any_folder, make_folder(**tables))
    )

    assert [tuple(row)[:3] for row in with_holdout] == [
        (*key, actual_counts[key]) for key in keys
    ]
    assert [row.forecast_loans for row in with_holdout] == [
        row.forecast_loans for row in without_holdout
    ]
    assert all(row.forecast_loans >= 0 for row in with_holdout)


def assert_compact_segments(members):
    features = pd.concat(
        [np.log(members.loan_count), members.late_share, members.idle_days], axis=1
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(members.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(members)), members.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert assigned_sq_distances.sum() <= (features.to_numpy() ** 2).sum() / 2


def test_segments_are_compact_and_features_match_sql(spark, any_folder):
    features_sql = f"""
        SELECT member_id, count(*) AS loan_count, count(*) FILTER (return_date > due_date) / count(*) AS late_share,
               DATE '2026-05-31' - max(loan_date) AS idle_days
        FROM ({LOANS_SQL}) GROUP BY member_id"""
    segments_df = queries.member_segments(spark, any_folder)

    assert_same_rows(
        records(segments_df.drop("segment")),
        run_sql(any_folder, features_sql).to_pylist(),
    )
    if not segments_df.isEmpty():
        assert_compact_segments(segments_df.toPandas())


@pytest.mark.parametrize("distinct_points", [5, 6])
def test_no_segment_is_empty_when_most_members_have_identical_features(
    spark, make_folder, distinct_points
):
    days = [
        date(2026, 1, 1) + timedelta(n if n < distinct_points else 0)
        for n in range(500)
    ]
    folder = make_folder(loans=[(n, day, day, n, 1, 1) for n, day in enumerate(days)])
    assert_compact_segments(queries.member_segments(spark, folder).toPandas())


def test_suggestions_outperform_majority_class_baseline(spark, sample_folder):
    books = queries.category_suggestions(spark, sample_folder).toPandas()
    misclassified = books.suggested_category_id != books.category_id
    assert misclassified.mean() <= 0.75 * (
        1 - books.category_id.value_counts(normalize=True).max()
    )
    assert (
        books.confidence[misclassified].mean() < books.confidence[~misclassified].mean()
    )


def test_every_book_gets_a_suggestion(spark, any_folder):
    category_by_book = {
        row["book_id"]: row["category_id"] for row in read_tables(any_folder)["books"]
    }
    books = queries.category_suggestions(spark, any_folder).collect()
    assert sorted((row.book_id, row.category_id) for row in books) == sorted(
        category_by_book.items()
    )
    assert all(
        row.suggested_category_id in set(category_by_book.values())
        and 0 <= row.confidence <= 1
        for row in books
    )


def test_suggestion_ignores_own_category_and_title_case_and_whitespace(
    spark, sample_folder, make_folder
):
    book, *other_books = read_tables(sample_folder)["books"]
    modified_book = book | {
        "category_id": -1,
        "title": f"  {book['title'].lower().replace(' ', '  ')}",
    }

    def get_suggestion(folder):
        suggestions_df = queries.category_suggestions(spark, folder)
        return records(
            suggestions_df.where(f"book_id = {book['book_id']}").drop("category_id")
        )

    assert_same_rows(
        get_suggestion(sample_folder),
        get_suggestion(make_folder(books=[modified_book, *other_books])),
    )


def test_single_book_gets_a_suggestion_with_zero_confidence(spark, make_folder):
    folder = make_folder(books=[(1, "", 2000, 7, 1)])
    assert tuple(queries.category_suggestions(spark, folder).first()) == (1, 7, 7, 0.0)
