"""Predicts each book's category from its title, to assist cataloguers and detect misclassified books."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecard.functions.text import words
from duecard.sources.library import Library
from duecard.sources.scratch import materialize

_NUM_FOLDS = 10
# Smoothing pseudo-count per word, in books, distributed according to the category priors.
_PRIOR_BOOKS = 5.0
# Token added to every title. Its counts give the number of books in each category.
_BIAS_TOKEN = ""


def suggest_categories(library: Library) -> DataFrame:
    """Return (book_id, category_id, suggested_category_id, confidence) using naive Bayes on title words.

    Titles are hashed into ten folds and scored out-of-fold, so labels cannot leak from a book or others
    with the same title. Each fold's model is the overall counts minus its own, so all ten are trained
    in one pass. Without training data, the lowest category id is suggested with confidence 0.
    """
    tokens = materialize(_tokenize_titles(library.books))
    scores = (
        tokens.drop("category_id")
        .join(_word_weights(tokens), ["fold", "word"])
        .groupBy("book_id", "category_id")
        .agg(F.sum("weight").cast("double").alias("score"))
    )
    relative_odds = scores.withColumn(
        "odds",
        F.exp(F.col("score") - F.max("score").over(Window.partitionBy("book_id"))),
    )
    predictions = relative_odds.groupBy("book_id").agg(
        F.expr("min(category_id) FILTER (WHERE odds = 1) AS best_id"),
        F.expr("1 / sum(odds) AS confidence"),
    )
    fallback_category = library.books.agg(F.min("category_id")).scalar()
    return library.books.join(predictions, "book_id", "left").select(
        "book_id",
        "category_id",
        F.coalesce("best_id", fallback_category).alias("suggested_category_id"),
        F.zeroifnull("confidence").alias("confidence"),
    )


def _tokenize_titles(books: DataFrame) -> DataFrame:
    """Return (book_id, category_id, fold, word) for each distinct word in each title."""
    # Rebalance first, since token and score rows far outnumber the books.
    titles = books.hint("rebalance").withColumn("words", words("title"))
    return titles.selectExpr(
        "book_id",
        "category_id",
        f"int(pmod(xxhash64(words), {_NUM_FOLDS})) AS fold",
        f"explode(array_union(words, array('{_BIAS_TOKEN}'))) AS word",
    )


def _word_weights(tokens: DataFrame) -> DataFrame:
    """Return (fold, word, category_id, weight): each word's out-of-fold contribution to a category's log-odds."""
    out_of_fold_counts = F.array(
        *(F.count_if(F.col("fold") != fold) for fold in range(_NUM_FOLDS))
    )
    counts = materialize(
        tokens.groupBy("word", "category_id").agg(out_of_fold_counts.alias("books"))
    )
    counts = counts.selectExpr(
        "word", "category_id", "posexplode(books) AS (fold, books)"
    ).filter("books > 0")
    category_priors = counts.filter(F.col("word") == _BIAS_TOKEN).selectExpr(
        "fold", "category_id", "books / sum(books) OVER (PARTITION BY fold) AS share"
    )
    weight = F.expr(
        f"if(word = '{_BIAS_TOKEN}', ln(share), log1p(books / ({_PRIOR_BOOKS} * share)))"
    )
    counts_with_priors = counts.join(category_priors, ["fold", "category_id"], "left")
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    return materialize(
        counts_with_priors.select(
            "fold", "word", "category_id", weight.cast("decimal(8,6)").alias("weight")
        )
    )
