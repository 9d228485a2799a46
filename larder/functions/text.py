"""SQL expressions for normalizing whitespace, handling blank values and building display text."""

from larder.functions.sql import literal

# All characters with the Unicode White_Space property. Spark's trim only removes spaces by default.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
CAPTION_SEPARATOR = " • "
SEARCH_TEXT_SEPARATOR = " | "


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def nonblank(text: str) -> str:
    """Return the text unchanged, or null if it is empty or only whitespace."""
    return f"IF(trim(LEADING {literal(WHITE_SPACE)} FROM {text}) <> '', {text}, NULL)"


def normalize_text(text: str) -> str:
    """Trim and lowercase text so that comparisons ignore case and surrounding whitespace."""
    return f"lower({strip(text)})"


def normalize_and_collapse_spaces(text: str) -> str:
    """Normalize text like ``normalize_text`` and collapse each run of inner whitespace to a single space."""
    return rf"trim(regexp_replace(lower({text}), r'\p{{IsWhite_Space}}+', ' '))"


def build_caption(*parts: str) -> str:
    """Join the non-blank parts with bullets, without trimming them."""
    return f"concat_ws({literal(CAPTION_SEPARATOR)}, {', '.join(map(nonblank, parts))})"


def search_text(*parts: str) -> str:
    """Trim and lowercase the non-blank parts and join them with pipes. Return an empty string if there are none."""
    normalized_parts = ", ".join(normalize_text(nonblank(part)) for part in parts)
    return f"concat_ws({literal(SEARCH_TEXT_SEPARATOR)}, {normalized_parts})"


def normalize_barcode(text: str) -> str:
    """Remove whitespace, hyphens and leading zeros from a barcode. Return null if it is not numeric."""
    digits = rf"regexp_replace({text}, r'[\p{{IsWhite_Space}}-]', '')"
    return rf"nullif(regexp_extract({digits}, r'\A0*+([0-9]+)\z', 1), '')"
