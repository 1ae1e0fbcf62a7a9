"""Detects person names by joining against a given-name lookup table of any size, using only built-in functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecard.llm.entities import CAPITALISED_RUN, normalize_name
from duecard.llm.frames import ROW_KEY, select_keyed_texts
from duecard.operators.keyed import skew_join


def find_people_by_given_name(docs: DataFrame, given_names: DataFrame) -> DataFrame:
    """Return (doc_id, row_hash, people) for texts in which a listed given name precedes another capitalised word.

    `given_names` has the columns `name` (a single word, matched ignoring case and accents) and `gender`.
    `people` has the same format as in `entities.extract_person_names`, and contains the words from the given name
    to the end of its capitalised run. A name listed as both 'female' and 'male', or as neither, is assigned no
    gender. Null names never match, and duplicates count once. Only the words of capitalised runs are shuffled.
    """
    gender = F.when(F.col("gender").isin("female", "male"), F.col("gender"))
    role = F.when(F.min(gender) == F.max(gender), F.min(gender)).otherwise("surname")
    role_lookup = given_names.groupBy(normalize_name(F.col("name")).alias("key")).agg(
        role.alias("role")
    )

    runs = select_keyed_texts(docs).select(
        *ROW_KEY, F.posexplode(_runs(F.col("text"))).alias("run", "words")
    )
    words = runs.select(
        *ROW_KEY,
        "run",
        F.size("words").alias("size"),
        F.posexplode("words").alias("place", "word")
    )
    words_with_roles = skew_join(
        words.distinct().withColumn("key", normalize_name(F.col("word"))),
        role_lookup,
        "key",
    )
    has_given_name = F.expr("bool_or(role IS NOT NULL AND place < size - 1)")
    flagged_words = words_with_roles.withColumn(
        "is_name",
        has_given_name.over(Window.partitionBy(*ROW_KEY, "run").orderBy("place")),
    )
    person = F.struct("word", F.coalesce("role", F.lit("surname")).alias("role"))
    return (
        flagged_words.filter("is_name")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(person).alias("people"))
    )


def _runs(text: Column) -> Column:
    runs = F.array_distinct(F.regexp_extract_all(text, F.lit(CAPITALISED_RUN), 0))
    return F.transform(runs, lambda run: F.split(run, " +|-"))
