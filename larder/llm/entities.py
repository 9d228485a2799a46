"""Spark SQL expressions for detecting PII and credentials in text."""

from typing import NamedTuple

from larder.functions.sql import case_when, literal


class EntityPattern(NamedTuple):
    """Regex for an entity type. ``lead`` and ``tail`` match a non-identifying prefix and suffix that are preserved."""

    pattern: str
    lead: str = ""
    tail: str = ""


# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Isabel "
    "Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Andreas Antonio Bob Carlos Charles Daniel David George Hans Jacques James Javier John José "
    "Joseph Juan Klaus Louis Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics that precede a person name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora"
# Particles that may appear between the parts of a name.
SURNAME_PARTICLES = "da de del della der di du la le van von zu"
# Country codes grouped by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE GI IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES.split())})\.? "
_NAME_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_IPV4_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_DIGIT = r"\p{XDigit}"
_IPV6_GROUP = f"(?::{_HEX_DIGIT}{{1,4}})"
# First group of a public, private or link-local IPv6 address. Avoids false positives on code such as "add::face".
_IPV6_PREFIX = f"(?:[23]{_HEX_DIGIT}|[fF][c-eC-E]){_HEX_DIGIT}{{2}}"
_IBAN_PATTERN = "|".join(
    rf"(?:{'|'.join(codes.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
)
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)
_API_KEY_PREFIX = r"(?:AKIA|ASIA|gh[opsu]_|sk[_-](?:live_|test_)?|xox[abp]-)"
_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"

# Order matters: if several patterns match a mention, the first takes precedence.
ENTITY_PATTERNS = {
    "secret": EntityPattern(
        _SECRET_ASSIGNMENT
        + r"""(?:(?<![:\s])|(?=\p{L}{0,255}\d))[^\s"',;]{5,}[\p{L}\p{N}]""",
        lead=_SECRET_ASSIGNMENT,
    ),
    "email": EntityPattern(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    "access_key": EntityPattern(
        _API_KEY_PREFIX + r"[A-Za-z0-9][A-Za-z0-9_-]{15,}", lead=_API_KEY_PREFIX
    ),
    "bank_account": EntityPattern(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})"),
    "card": EntityPattern(r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}"),
    "ip_address": EntityPattern(
        rf"(?<!\d\.){_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}(?!\.\d)"
    ),
    "ipv6_address": EntityPattern(
        f"{_IPV6_PREFIX}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})",
        lead=_IPV6_PREFIX,
    ),
    "hardware_address": EntityPattern(f"{_HEX_DIGIT}{{2}}(?::{_HEX_DIGIT}{{2}}){{5}}"),
    "social_security": EntityPattern(r"\d{3}-\d{2}-\d{4}"),
    "phone": EntityPattern(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\(?\d\)?){6,13}\d",
        lead=r"\+?[\d .-]*?\(?(?=(?:\d\D*){1,10}$)",
    ),
}
# Names are detected from context, so these patterns only distinguish given names from surnames.
# The tail matches gendered surname suffixes.
NAME_PATTERNS = {
    "given_name": EntityPattern(_GIVEN_NAME_PATTERN),
    "surname": EntityPattern(
        _NAME_PATTERN, tail="(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|ος|ου|ης|ας|sk[ai])?"
    ),
}
# Entity types in which spaces and punctuation are only formatting.
GROUPED_KINDS = ("bank_account", "card", "social_security", "phone")
HEX_KINDS = ("ipv6_address", "hardware_address")
CASE_INSENSITIVE_KINDS = ("email", *HEX_KINDS, *NAME_PATTERNS)


def extract_person_names(text: str) -> str:
    """Return SQL that extracts the words of all person names as a regex alternation for ``build_mention_pattern``.

    A name starts after a title, or with a common given name followed by another name part. It has up
    to three parts; initials and particles between them are skipped.
    """
    next_part = rf"(?: (?:\p{{Lu}}\. ?|(?:{'|'.join(SURNAME_PARTICLES.split())}) ){{0,2}}(?!{_TITLE_PATTERN}){_NAME_PATTERN}{_AFTER})"
    name_start = f"(?:(?:{_TITLE_PATTERN})++|(?=(?:{_GIVEN_NAME_PATTERN}){next_part}))"
    person_pattern = (
        rf"(?=\p{{Lu}}){_BEFORE}{name_start}({_NAME_PATTERN}{_AFTER}{next_part}{{0,2}})"
    )
    matched_names = (
        f"array_join(regexp_extract_all({text}, {literal(person_pattern)}, 1), ' ')"
    )
    words = f"regexp_extract_all({matched_names}, {literal(_NAME_PATTERN)}, 0)"
    # Sort descending so that a hyphenated name is tried before its first component.
    return f"nullif(array_join(sort_array(array_distinct({words}), false), '|'), '')"


def build_mention_pattern(person_names: str) -> str:
    """Return SQL for a regex matching all entity mentions, including each word from ``extract_person_names``."""
    structured_pattern = "|".join(entity.pattern for entity in ENTITY_PATTERNS.values())
    return f"concat({literal(_BEFORE)}, '(?:', concat_ws('|', {literal(structured_pattern)}, {person_names}), ')', {literal(_AFTER)})"


def classify_mention(mention: str) -> str:
    """Return SQL for a mention's entity type, or null for a card number or IBAN that fails its checksum."""
    digits = f"regexp_replace({mention}, '[ -]', '')"
    results = {name: literal(name) for name in ENTITY_PATTERNS | NAME_PATTERNS}
    results["card"] = f"IF({luhn_checksum(digits)} = 0, 'card', NULL)"
    results["bank_account"] = f"IF({iban_checksum(digits)} = 1, 'bank_account', NULL)"
    patterns = {
        name: literal(f"^(?:{entity.pattern})$")
        for name, entity in (ENTITY_PATTERNS | NAME_PATTERNS).items()
    }
    return case_when(
        {
            f"{mention} RLIKE {patterns[name]}": result
            for name, result in results.items()
        }
    )


def extract_mention_part(mention: str, entity_type: str, group: int) -> str:
    """Return SQL that extracts a mention's prefix (group 1), identifying value (2) or suffix (3)."""
    branches = {}
    for name, (_, prefix, suffix) in (ENTITY_PATTERNS | NAME_PATTERNS).items():
        parts_pattern = literal(f"(?s)^({prefix})(.+?)({suffix})$")
        branches[f"{entity_type} = {literal(name)}"] = (
            f"regexp_extract({mention}, {parts_pattern}, {group})"
        )
    return case_when(branches)


def luhn_checksum(digits: str) -> str:
    """Return SQL for the Luhn checksum of a digit string, which is 0 for a valid number."""
    double_alternate_digits = "(digit, i) -> IF(i % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0))"
    return f"aggregate(transform(split(reverse({digits}), ''), {double_alternate_digits}), 0, (total, term) -> total + term) % 10"


def iban_checksum(iban: str) -> str:
    """Return SQL for the mod-97 checksum of an IBAN without spaces, which is 1 if valid. A-Z map to 10-35."""
    rotated = f"split(concat(substr({iban}, 5), left({iban}, 4)), '')"
    return f"aggregate({rotated}, 0, (rest, sign) -> (rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97)"
