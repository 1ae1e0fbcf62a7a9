"""Text normalization for matching names, titles and contact details."""

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Shorter digit strings are placeholders such as '0', not phone numbers.
MIN_PHONE_DIGITS = 7


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def normalize_nfd(text: Column | str) -> Column:
    """Apply Unicode NFD normalization, using an Arrow UDF because Spark has no built-in equivalent."""
    return F.arrow_udf(lambda texts: pc.utf8_normalize(texts, "NFD"), "string")(text)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if fewer than `MIN_PHONE_DIGITS` digits remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def words(text: Column | str) -> Column:
    """Tokenize text into case-folded runs of Unicode letters and digits. The German sharp s folds to "ss"."""
    return F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
