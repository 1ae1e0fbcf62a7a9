"""Regex-based PII detection, implemented as Spark column expressions.

Person names are detected by a title, by a known given name (ignoring case and accents) before a surname, or by
`name_cues`: context words and surname patterns. Each word of a detected name is a separate entity and is then
matched throughout the text, so that "Anna Berg" and a later "Berg" corefer. Entities are matched in full
regardless of length, except that a cue after a name only looks back `CUE_WINDOW_WORDS` words.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecard.llm import name_cues

# Maximum words covered by a suffix cue. Without a limit, a long run of capitalised words would take quadratic time.
CUE_WINDOW_WORDS = 6

# Common given names by gender and script, used both for detection and as replacement names.
GIVEN_NAMES = {
    (
        "female",
        "Latin",
    ): "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Greta Hannah Isabel "
    "Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Monika Olivia Petra Sarah Sofia Sophie Susan",
    (
        "male",
        "Latin",
    ): "Antonio Carlos Daniel David Diego George Hans Jacques James Javier John Jose Joseph Juan Klaus "
    "Louis Lucas Luis Michael Miguel Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
    (
        "female",
        "Cyrillic",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("female", "Greek"): "Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    ("male", "Greek"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος",
}

# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta",
    "male": "Herr Monsieur Mr Señor Sir Sr",
    "unknown": "Dr Prof",
}

# Service-specific API key prefixes.
API_KEY_PREFIX = r"A[KS]IA|gh[opsu]_|sk-|sk_live_|xox[abp]-"

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{M}\p{N}_])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_CAPITALISED_WORD = (
    rf"(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{Ll}}\p{{M}}][\p{{L}}\p{{M}}]*+{_END}"
)
_UPPERCASE_WORD = rf"(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{Lu}}\p{{M}}]++{_END}"

# Accented variants accepted when matching given names.
_ACCENT_VARIANTS = {
    "a": "áàâäã",
    "c": "ç",
    "e": "éèêë",
    "i": "íìîï",
    "n": "ñ",
    "o": "óòôöõ",
    "u": "úùûü",
}

# Prefixes that introduce a secret: a config key, an authorization scheme, or a private key header.
_SECRET_ASSIGNMENT = (
    r"""(?=\w++(?:-\w++)?["']? ?[=:])(?i:(?:\w*_)?(?:passw(?:or)?d["']? ?[=:] ?["']?"""
    r"""|(?:secret|token|(?:access|api|private|secret)[_-]?key)["']? ?(?:= ?["']?|: ?["'])))"""
)
_BEARER_PREFIX = "Bearer "
_PRIVATE_KEY_HEADER = r"BEGIN (?:[A-Z]++ )?PRIVATE KEY-----\s*+"

# The label is part of the match but is not replaced.
SECRET_LABEL = f"(?:{_SECRET_ASSIGNMENT}|{_BEARER_PREFIX}|{_PRIVATE_KEY_HEADER})"

# Patterns by entity type. If several match at the same position, the first takes precedence.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}][._%+-])[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-][\p{L}\p{N}.-]*(?<!\.)\.\p{L}{2,}",
    "secret": rf"""{_SECRET_ASSIGNMENT}[^\s"']{{5,}}[\p{{L}}\p{{N}}=_]|(?:{API_KEY_PREFIX})[A-Za-z0-9_-]{{16,}}+"""
    rf"|{_BEARER_PREFIX}[\w.~+/=-]{{19,}}[\w=]|{_PRIVATE_KEY_HEADER}[\w+/=]++(?:\r?\n[ \t]*+[\w+/=]++)*+",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{4}\d[A-Z0-9]{6,25}|(?: [A-Z0-9]{4})(?: \d[A-Z0-9]{3}){2,6}(?: \d{1,3})?)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?=\p{{XDigit}}*\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"[2-6]\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"
    r"|0[1-9]\d{0,3}[ -]\d{3,4}[ -]\d{4}|0[1-9](?:[ .]\d\d){4}",
}

_GIVEN_NAME_PATTERN = "".join(
    f"[{letter}{_ACCENT_VARIANTS[letter]}]" if letter in _ACCENT_VARIANTS else letter
    for letter in " ".join(GIVEN_NAMES.values()).lower().replace(" ", "|")
)
_TITLE_PATTERN = " ".join(TITLES.values()).replace(" ", "|")
_NAME_WORD = rf"(?!(?i:{name_cues.NAME_STOPWORDS}|{_TITLE_PATTERN}){_END})(?:{_CAPITALISED_WORD}|{_UPPERCASE_WORD})"
_NEXT_WORD = rf"(?:(?: ++|-){_NAME_WORD})"
_NAME_CUE_PATTERN = (
    rf"(?:(?={_CAPITALISED_WORD} (?:{name_cues.SURNAME}){_END})"
    rf"|(?={_CAPITALISED_WORD}(?:(?: ++|-){_CAPITALISED_WORD}){{1,{CUE_WINDOW_WORDS - 1}}}+(?:{name_cues.SUFFIX_CUES}))"
    rf"|(?<={_START}(?iu:{name_cues.PREFIX_CUES})\s{{1,2}})){_NAME_WORD}{_NEXT_WORD}++(?! \p{{Lu}}\p{{Ll}})"
)
_ARABIC_NAME = rf"(?=[ء-ي])(?<={_START}(?:{name_cues.ARABIC_PREFIX_CUES}) )[ء-ي]{{2,}}+(?: [ء-ي]{{3,}}+)?"
# Han script is written without spaces, so these names have no word boundaries.
_HAN = "[一-鿿]"
_HAN_NAME = (
    rf"(?={_HAN})(?:{name_cues.HAN_SURNAME}){_HAN}{{0,2}}?(?={name_cues.HAN_HONORIFIC})"
)
_PERSON = (
    rf"(?=\p{{Lu}}\p{{L}}++\.? \p{{Lu}})(?:(?:(?:(?:{_TITLE_PATTERN})\.? )++|(?iu:{_GIVEN_NAME_PATTERN}) ){_CAPITALISED_WORD}(?:[ -]{_CAPITALISED_WORD})*+"
    rf"|(?={_UPPERCASE_WORD})(?iu:{_GIVEN_NAME_PATTERN})(?:[ -]{_UPPERCASE_WORD})++)"
    rf"|(?=\p{{Lu}}[\p{{L}}\p{{M}}'’]++(?: ++|-)\p{{Lu}}){_NAME_CUE_PATTERN}|{_ARABIC_NAME}"
)
_STRUCTURED_ENTITY_PATTERN = "|".join(PATTERNS.values())

# Two or more consecutive capitalised words.
CAPITALISED_RUN = rf"{_START}{_CAPITALISED_WORD}(?:(?: ++|-){_CAPITALISED_WORD})++"


def has_entities(text: Column) -> Column:
    return text.rlike(
        f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{_PERSON}){_END}|{_HAN_NAME}"
    )


def extract_person_names(text: Column) -> Column:
    """Extract the words of person names as (word, role) structs. The role is 'female', 'male' or 'surname'."""

    def parse_name(full_name: Column) -> Column:
        words = F.array_except(
            F.split(full_name, r"\.? +|-"), F.lit(_TITLE_PATTERN.split("|"))
        )
        title_genders = (
            F.when(full_name.rlike(rf"^(?:{TITLES[g].replace(' ', '|')})\b"), g)
            for g in ("female", "male")
        )
        gender = F.coalesce(*title_genders)

        def infer_role(word: Column, index: Column) -> Column:
            return F.coalesce(
                _infer_gender(word),
                F.when(index < F.size(words) - 1, gender),
                F.lit("surname"),
            )

        return F.transform(
            words,
            lambda word, index: F.struct(
                word.alias("word"), infer_role(word, index).alias("role")
            ),
        )

    full_names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"{_START}(?:{_PERSON}){_END}|{_HAN_NAME}"), 0)
    )
    # Skip single-character names, which would also match inside many other words.
    words = F.transform(
        F.filter(full_names, lambda full_name: F.length(full_name) > 1), parse_name
    )
    return F.array_distinct(F.flatten(words))


def resolve_name_role(
    word: Column, preceding_text: Column, person_names: Column
) -> Column:
    """Return the role for a mention of a word from `extract_person_names`, disambiguated by a directly preceding title."""
    roles = F.filter(person_names, lambda name: name["word"] == word)["role"]
    title_genders = (
        F.when(
            F.array_contains(roles, gender)
            & preceding_text.rlike(rf"\b(?:{'|'.join(titles.split())})\.? \z"),
            gender,
        )
        for gender, titles in TITLES.items()
    )
    return F.coalesce(*title_genders, F.array_min(roles), F.lit(""))


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches all structured entities and every mention of `name_words`."""
    alternatives = F.concat_ws("|", F.lit(_STRUCTURED_ENTITY_PATTERN), name_words)
    han_names_longest_first = F.sort_array(
        F.filter(name_words, lambda word: word.rlike(f"^{_HAN}")), asc=False
    )
    return F.concat_ws(
        "|",
        F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}")),
        han_names_longest_first,
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a `build_mention_pattern` match, or null for a bare number that fails the Luhn check."""
    structured_types = (
        F.when(mention.rlike(f"^(?:{pattern})$"), entity_type)
        for entity_type, pattern in PATTERNS.items()
    )
    fails_luhn_check = F.when(
        mention.rlike(r"^\d+$"), luhn_sum(mention) % 10 != 0
    ).otherwise(False)
    return F.when(~fails_luhn_check, F.coalesce(*structured_types, F.lit("name")))


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""

    def compute_digit_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), 0)
    return F.aggregate(
        F.transform(reversed_digits, compute_digit_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def canonicalize_entity(entity_type: Column, mention: Column) -> Column:
    """Return the canonical form of an entity mention. Phone numbers are identified by their last ten digits."""
    alphanumeric = F.regexp_replace(mention, "[^A-Z0-9]", "")
    return (
        F.when(entity_type.isin("email", "ipv6"), F.lower(mention))
        .when(entity_type.isin("card", "iban", "ssn"), alphanumeric)
        .when(entity_type == "phone", F.right(alphanumeric, F.lit(10)))
        .when(
            (entity_type == "name") & (mention == F.upper(mention)), F.initcap(mention)
        )
        .otherwise(mention)
    )


def normalize_name(word: Column) -> Column:
    """Lowercase a name and strip common accents."""
    base_letters = "".join(
        letter * len(variants) for letter, variants in _ACCENT_VARIANTS.items()
    )
    return F.translate(
        F.lower(F.regexp_replace(word, r"\p{M}", "")),
        "".join(_ACCENT_VARIANTS.values()),
        base_letters,
    )


def _infer_gender(word: Column) -> Column:
    genders = (
        F.when(normalize_name(word).isin(names.lower().split()), gender)
        for (gender, _), names in GIVEN_NAMES.items()
    )
    return F.coalesce(*genders)
