"""Five cheap quality rules for documents, in built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.llm.frames import sanitize_text, unique_column_name
from duecard.operators.keyed import with_group_aggregates
from duecard.sources.scratch import materialize

RULES = ("too_short", "repetitive", "shouting", "has_symbols", "repeated")

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#$%&*|]"


def evaluate_quality_rules(docs: DataFrame, *carried: str) -> DataFrame:
    """For each row its `doc_id`, the `carried` columns, and by the name of each of the `RULES` whether it fails.

    * `too_short`: under `MIN_WORDS` words, which are the runs between ASCII white space.
    * `repetitive`: under `MIN_DISTINCT_PERCENT` of the words are distinct. Case counts.
    * `shouting`: over `MAX_CAPITALS_PERCENT` of the code points are A to Z.
    * `has_symbols`: holds one of `#$%&*|`.
    * `repeated`: a row with a smaller id has the same text.

    Texts are read whole at any length, and a null one is empty, which is only too short or repeated. Ids that
    tie are not smaller than each other, and a null id is neither smaller nor larger than any. A carried
    column with the name of a rule is replaced.
    """
    given = docs.select("doc_id", *carried)
    words, digest, first_id = (
        unique_column_name(docs, name) for name in ("words", "digest", "first_id")
    )
    text = sanitize_text()
    word_count = F.size(words).cast("bigint")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    judged = {
        "too_short": word_count < MIN_WORDS,
        "repetitive": F.size(F.array_distinct(words)).cast("bigint") * 100
        < word_count * MIN_DISTINCT_PERCENT,
        "shouting": capitals * 100
        > F.length(text).cast("bigint") * MAX_CAPITALS_PERCENT,
        "has_symbols": text.rlike(_SYMBOL_PATTERN),
        digest: F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)),
    }
    passed_on = given.drop(*RULES).columns
    split = docs.withColumn(words, F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    narrow = materialize(
        split.select(*passed_on, *(value.alias(name) for name, value in judged.items()))
    )
    grouped = with_group_aggregates(
        narrow, digest, "doc_id", **{first_id: F.min("doc_id")}
    )
    return grouped.withColumn(
        "repeated", F.expr(f"({first_id} < doc_id) IS TRUE")
    ).select(*passed_on, *RULES)
