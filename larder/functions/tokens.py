"""Text tokenization for search."""

import unicodedata

from larder.functions.sql import case_when, literal


def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments that map accented Latin letters to base letters and drop combining marks."""
    decomposed = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in map(chr, range(0xC0, 0x1F00))
    }
    base_letters = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if "a" <= parts[0] <= "z"
    }
    combining_marks = "".join(map(chr, range(0x300, 0x370)))
    return "".join(base_letters) + combining_marks, "".join(base_letters.values())


_ACCENTED, _PLAIN = _build_accent_translation()


def tokens(text: str) -> str:
    """Split text into lowercase alphanumeric tokens with Latin accents removed.

    ``2% Low-Fat Crème`` yields 2, low, fat, creme. Null yields an empty array. Most text is ASCII
    and takes a fast path that skips accent folding.
    """
    folded = f"translate(lower({text}), {literal(_ACCENTED)}, {literal(_PLAIN)})"
    return case_when(
        {
            f"{text} IS NULL": "CAST(array() AS array<string>)",
            f"length({text}) = octet_length({text})": f"regexp_extract_all(lower({text}), '[a-z0-9]+', 0)",
        },
        rf"regexp_extract_all({folded}, r'[\p{{L}}\p{{N}}\p{{Co}}]+', 0)",
    )
