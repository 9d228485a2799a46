"""The Porter stemmer ("An algorithm for suffix stripping", 1980) as a Spark SQL expression.

A ``y`` that acts as a consonant is first marked as ``Y``. Vowels and consonants then become simple
character classes, so the paper's stem conditions can be expressed as regular expressions.
"""

from collections.abc import Mapping

from larder.functions.sql import case_when, let

_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_MEASURE_ABOVE_0 = f"'{_VOWEL}{_CONSONANT}'"
_MEASURE_ABOVE_1 = f"'{_VOWEL}{_CONSONANT}.*{_VOWEL}{_CONSONANT}'"
_SHORT_SYLLABLE = f"'^{_CONSONANT}+{_VOWEL}[^aeiouywxY]$'"

# Suffixes for steps 2, 3 and 4 of the paper, including Porter's later rules for "bli" and "logi".
_STEP2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_STEP3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP4_SUFFIXES = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"

# Tokens whose UTF-8 byte length is outside this range are not stemmed.
MIN_BYTES, MAX_BYTES = 3, 64


def stem(token: str) -> str:
    """Stem a lowercase token, e.g. ``tomatoes`` to ``tomato`` and ``running`` to ``run``."""
    steps = (
        "regexp_replace(word, '(?<=ss|i)es$|(?<!s)s$', '')",
        _strip_verb_suffix(),
        f"regexp_replace(word, '({_VOWEL}.*)[yY]$', '$1i')",
        _replace_suffix(_STEP2_SUFFIXES),
        _replace_suffix(_STEP3_SUFFIXES),
        _apply_suffix_rule(_STEP4_SUFFIXES, f"base RLIKE {_MEASURE_ABOVE_1}", "base"),
        _apply_suffix_rule(
            "e",
            f"base RLIKE {_MEASURE_ABOVE_0} AND base NOT RLIKE {_SHORT_SYLLABLE}",
            "base",
        ),
        _apply_suffix_rule("(?<=l)l", f"base RLIKE {_MEASURE_ABOVE_1}", "base"),
    )
    word = f"regexp_replace({token}, '(^|{_VOWEL})y', '$1Y')"
    for step in steps:
        word = let("word", word, step)
    return f"IF(octet_length({token}) BETWEEN {MIN_BYTES} AND {MAX_BYTES}, replace({word}, 'Y', 'y'), {token})"


def _apply_suffix_rule(suffix_pattern: str, condition: str, result: str) -> str:
    """Strip the longest matching suffix from ``word`` and bind the remainder to ``base``.

    Return ``result`` if a suffix matched and ``condition`` holds, otherwise ``word`` unchanged.
    """
    base = f"regexp_replace(word, '(?:{suffix_pattern})$', '')"
    return let("base", base, f"IF(base <> word AND {condition}, {result}, word)")


def _replace_suffix(replacements: Mapping[str, str]) -> str:
    map_entries = ", ".join(
        f"'{suffix}', '{replacement}'" for suffix, replacement in replacements.items()
    )
    result = f"concat(base, map({map_entries})[substr(word, length(base) + 1)])"
    return _apply_suffix_rule(
        "|".join(replacements), f"base RLIKE {_MEASURE_ABOVE_0}", result
    )


def _strip_verb_suffix() -> str:
    adjusted_base = case_when(
        {
            f"base RLIKE '(?:at|bl|iz)$' OR base RLIKE {_SHORT_SYLLABLE}": "concat(base, 'e')"
        },
        r"regexp_replace(base, r'([^aeiouylsz])\1$', '$1')",
    )
    return case_when(
        {
            "endswith(word, 'eed')": _apply_suffix_rule(
                "eed", f"base RLIKE {_MEASURE_ABOVE_0}", "concat(base, 'ee')"
            )
        },
        _apply_suffix_rule("ed|ing", f"base RLIKE '{_VOWEL}'", adjusted_base),
    )
