"""Strict parsers for staged string columns. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecard.schema import ID, MONEY

# The only format accepted for each type. Spark's casts alone would also accept ' 7', '1e3', '2025-1' or 'yes'.
_TYPE_PATTERNS = {
    ID: r"-?[0-9]+",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"-?[0-9]+",
    MONEY: r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"(true|false)",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# The JSON parser rejects keys over 50,000 characters, and the limit is not configurable. No column name is that long,
# so keys over this length are truncated. The pattern's second alternative matches all other strings whole to skip them.
_MAX_JSON_KEY_LENGTH = 10_000
_JSON_KEY_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_LONG_JSON_KEY_PATTERN = rf"""("{_JSON_KEY_CHAR_PATTERN}{{{_MAX_JSON_KEY_LENGTH}}}+){_JSON_KEY_CHAR_PATTERN}++("\s*+:)|("(?:[^"\\]++|\\.)*+"?)"""


def try_cast_strict(text: Column, spark_type: str) -> Column:
    """Cast `text` to a non-string type, returning null if it is malformed or out of range.

    Monetary amounts are rounded to the nearest cent, with ties away from zero.
    """
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[spark_type]}\z"), text.try_cast(spark_type)
    )


def enforce_max_length(text: Column, max_length: Column) -> Column:
    """Limit `text` to `max_length` code points, truncating only trailing spaces. Return null if still too long."""
    return F.when(F.length(F.rtrim(text)) <= max_length, F.left(text, max_length))


def parse_json_object(text: Column) -> Column:
    """Parse `text` into a map, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is wrapped
    in an array ending with a sentinel, which is the second element only if nothing follows the object.
    """
    sentinel = F.xxhash64(text).cast("string")
    with_truncated_keys = F.regexp_replace(text, _LONG_JSON_KEY_PATTERN, "$1$2$3")
    parsable = F.when(
        F.octet_length(text) > _MAX_JSON_KEY_LENGTH, with_truncated_keys
    ).otherwise(text)
    wrapped = F.concat(F.lit("["), parsable, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_if_valid(items: Column) -> Column:
        return F.when(F.get(items, 1)["end"] == sentinel, F.get(items, 0))

    return F.transform(F.array(parsed), extract_if_valid)[0]
