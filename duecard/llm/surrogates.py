"""Spark column expressions that derive a surrogate for an entity from a secret key.

Surrogates are format-preserving: each letter keeps its script and case, vowels map to vowels,
check digits are valid, and names keep their gender.
"""

import hashlib
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecard.llm.entities import GIVEN_NAMES, API_KEY_PREFIX, luhn_sum

# From this attempt on, given names are synthesized instead of sampled from the list.
NAME_LIST_ATTEMPTS = 3

# From this attempt on, surrogates grow longer, since the format's value space may be exhausted.
STRICT_ATTEMPTS = 6


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each class of lowercase characters. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsThai}": _char_range("ก", "ร"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHan}": _char_range("一", "乗"),
    r"\p{IsHangul}": _char_range("가", "걓"),
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Suffixes that mark a surname's gender, and suffixes for synthetic given names by gender and script.
_SURNAME_ENDING = (
    "(?<=..)(?:ова|ева|ина|ская|ский|ов|ев|ин|ος|ης|ας|ου|ova|ska|ski|ov)$"
)
_GIVEN_NAME_ENDINGS = {
    ("female", "Latin"): "a",
    ("male", "Latin"): "o",
    ("female", "Cyrillic"): "а",
    ("male", "Cyrillic"): "ий",
    ("female", "Greek"): "α",
    ("male", "Greek"): "ος",
}

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


def hmac_seed(key: bytes, *parts: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of the colon-joined `parts`."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    message = F.concat_ws(":", *parts).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def propose_surrogate(
    kind: Column, entity: Column, role: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a candidate surrogate in the entity's canonical form. Change `seed` to get another candidate."""
    extra_length = F.greatest(attempt - STRICT_ATTEMPTS + 1, F.lit(0))
    # Preserve API key prefixes, card networks, country codes, top-level domains and surname suffixes.
    prefix = _switch_on_kind(
        kind,
        "",
        secret=F.regexp_extract(entity, f"^(?:{API_KEY_PREFIX})", 0),
        iban=F.left(entity, F.lit(4)),
        **dict.fromkeys(["card", "phone", "ssn"], F.left(entity, F.lit(1))),
    )
    suffix = _switch_on_kind(
        kind,
        "",
        email=F.regexp_extract(entity, r"\.[^.]+$", 0),
        name=F.regexp_extract(entity, _SURNAME_ENDING, 0),
    )
    body = F.substr(
        entity,
        F.length(prefix) + 1,
        F.length(entity) - F.length(prefix) - F.length(suffix),
    )
    pad_char = F.lower(
        F.coalesce(F.regexp_substr(body, F.lit(_ALPHANUMERIC_PATTERN)), F.lit("0"))
    )
    body = F.overlay(body, F.repeat(pad_char, extra_length), 2, 0)
    is_hex_entity = (kind == "ipv6") | (kind == "secret") & entity.rlike(
        r"^\p{XDigit}+$"
    )

    def apply_kind_rules(randomized: Column) -> Column:
        return _switch_on_kind(
            kind,
            randomized,
            card=_append_luhn_digit(F.left(randomized, F.length(randomized) - 1)),
            iban=_set_iban_check_digits(randomized),
            ipv4=_generate_ipv4_address(entity, seed, extra_length > 0),
            name=F.coalesce(
                _generate_given_name(randomized, role, seed, attempt), randomized
            ),
        )

    return _let(
        F.concat(
            prefix,
            _let(is_hex_entity, lambda is_hex: _randomize_chars(body, seed, is_hex)),
            suffix,
        ),
        apply_kind_rules,
    )


def match_mention_format(surrogate: Column, kind: Column, mention: Column) -> Column:
    """Format a surrogate with the separators and case of `mention`.

    The surrogate's letters and digits replace the mention's, aligned from the right. Extra characters in
    the mention, such as a country code, are kept. Extra characters in the surrogate are prepended.
    """
    alnum_chars = F.regexp_replace(surrogate, f"[^{_ALPHANUMERIC_PATTERN[1:-1]}]", "")

    def count_alnum(text: Column) -> Column:
        return F.regexp_count(text, F.lit(_ALPHANUMERIC_PATTERN))

    def replace_char(char: Column, index: Column) -> Column:
        pos_from_right = count_alnum(F.substr(mention, index + 1))
        replacement = F.substr(alnum_chars, -pos_from_right, F.lit(1))
        cased = F.when(char == F.lower(char), replacement).otherwise(
            F.upper(replacement)
        )
        return F.when(
            char.rlike(_ALPHANUMERIC_PATTERN)
            & (pos_from_right <= F.length(alnum_chars)),
            cased,
        ).otherwise(char)

    extra_chars = F.left(alnum_chars, F.length(alnum_chars) - count_alnum(mention))
    formatted = F.concat_ws(
        "", extra_chars, F.transform(_split_chars(mention), replace_char)
    )
    return (
        F.when(kind == "email", _match_case(surrogate, mention))
        .when((kind == "name") & (mention == F.upper(mention)), F.upper(surrogate))
        .when(kind.isin("ipv4", "name", "secret"), surrogate)
        .otherwise(formatted)
    )


def _match_case(text: Column, template: Column) -> Column:
    """Apply the capitalization of `template` to lowercase `text`, aligned from the right."""

    def copy_case(char: Column, template_char: Column) -> Column:
        return F.when(template_char != F.lower(template_char), F.upper(char)).otherwise(
            char
        )

    return F.concat_ws(
        "",
        F.reverse(
            F.zip_with(
                F.reverse(_split_chars(text)),
                F.reverse(_split_chars(template)),
                copy_case,
            )
        ),
    )


def _switch_on_kind(kind: Column, default: Column | str, **values: Column) -> Column:
    return F.coalesce(
        *(F.when(kind == name, value) for name, value in values.items()), F.lit(default)
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_randint(seed: Column, index: Column, upper_bound: Column) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`) that is unpredictable without the seed."""
    return F.pmod(
        F.xxhash64(F.sha2(F.concat_ws(":", seed, index), 256)), upper_bound
    ).cast("int")


def _randomize_chars(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        branches = (
            F.when(F.lower(char).rlike(pattern), letters)
            for pattern, letters in _ALPHABETS.items()
        )
        alphabet = F.coalesce(
            F.when(is_hex & char.rlike("[a-fA-F]"), "abcdef"), *branches
        )
        replacement = _let(
            alphabet,
            lambda letters: F.substr(
                letters, 1 + _seeded_randint(seed, index, F.length(letters)), F.lit(1)
            ),
        )
        cased = _let(
            replacement,
            lambda letter: F.when(char == F.lower(char), letter).otherwise(
                F.upper(letter)
            ),
        )
        return F.when(char.rlike(_ALPHANUMERIC_PATTERN), cased).otherwise(char)

    return F.concat_ws("", F.transform(_split_chars(text), replace_char))


def _generate_given_name(
    randomized: Column, role: Column, seed: Column, attempt: Column
) -> Column:
    """Sample or synthesize a name of gender `role` in the script of `randomized`. Null if no name list matches."""
    stem = F.regexp_replace(randomized, "(?<=.)[aeiouаеиоуαεηιου]+$", "")
    branches = []
    for (gender, script), names in GIVEN_NAMES.items():
        sampled_name = F.split(F.lit(names), " ")[
            _seeded_randint(seed, F.lit(-1), F.lit(len(names.split())))
        ]
        synthetic_name = F.concat(stem, F.lit(_GIVEN_NAME_ENDINGS[gender, script]))
        name = F.when(attempt < NAME_LIST_ATTEMPTS, sampled_name).otherwise(
            synthetic_name
        )
        branches.append(
            F.when((role == gender) & randomized.rlike(rf"^\p{{Is{script}}}"), name)
        )
    return F.coalesce(*branches)


def _generate_ipv4_address(
    entity: Column, seed: Column, allow_any_length: Column
) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless `allow_any_length` is true."""

    def replace_octet(octet: Column, index: Column) -> Column:
        num_digits = F.when(allow_any_length, 0).otherwise(F.length(octet))
        lower_bound = F.lit([1, 1, 10, 100])[num_digits]
        upper_bound = F.lit([255, 10, 100, 255])[num_digits]
        return (
            lower_bound + _seeded_randint(seed, index, upper_bound - lower_bound)
        ).cast("string")

    return F.concat_ws(".", F.transform(F.split(entity, r"\."), replace_octet))


def _append_luhn_digit(digits: Column) -> Column:
    return F.concat(
        digits,
        F.pmod(-luhn_sum(F.concat(digits, F.lit("0"))), F.lit(10)).cast("string"),
    )


def _set_iban_check_digits(iban: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(2)), F.lit("00"))
    return F.overlay(
        iban,
        F.lpad(
            (98 - F.aggregate(_split_chars(rotated), F.lit(0), update_mod97)).cast(
                "string"
            ),
            2,
            "0",
        ),
        3,
    )
