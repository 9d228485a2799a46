"""RFC 4180 parsing of a single CSV record or line stored in a column.

``from_csv`` silently accepts malformed quoting and requires the same column order for all rows.
Neither suits raw records: malformed ones must be detected, and each archived file has its own header.
"""

import re

from larder.functions.sql import case_when

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNCLOSED_QUOTED_FIELD = '"(?:[^"]++|"")*+'
_STRICT_FIELD = rf'(?>{_UNCLOSED_QUOTED_FIELD}"|[^",\r\n]*+)'
_LENIENT_FIELD = f'(?>{_UNCLOSED_QUOTED_FIELD}"|(?!")[^,]*+)'

# Parser state at the end of a line: complete record, inside a quoted field, or malformed quoting.
WHOLE, OPEN, BROKEN = range(3)


def split_raw_fields(record: str, lenient: bool = False) -> str:
    """Split a record into fields, preserving their quotes. Return null unless it is a single valid record.

    If ``lenient``, quotes and carriage returns inside an unquoted field are treated as literal text.
    """
    field_pattern = _LENIENT_FIELD if lenient else _STRICT_FIELD
    is_unquoted = (
        f"""NOT contains({record}, '"')"""
        if lenient
        else rf"""{record} NOT RLIKE r'["\r\n]'"""
    )
    fields = f"regexp_extract_all(concat(',', {record}), r',({field_pattern})', 1)"
    return case_when(
        {
            is_unquoted: f"split({record}, ',', -1)",
            _is_valid_record(record, field_pattern): fields,
        }
    )


def classify_line_ending(line: str, in_quotes: bool) -> str:
    """Return the parser state at the end of a line, using lenient parsing.

    The line continues a quoted field if ``in_quotes`` is set, and starts a new record otherwise.
    """
    text = (
        f"""concat('"', {strip_trailing_cr(line)})"""
        if in_quotes
        else strip_trailing_cr(line)
    )
    branches = {
        f"""NOT contains({line}, '"')""": OPEN if in_quotes else WHOLE,
        _is_valid_record(text, _LENIENT_FIELD): WHOLE,
        rf"{text} RLIKE r'\A(?:{_LENIENT_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z'": OPEN,
    }
    return f"tinyint({case_when(branches, BROKEN)})"


def strip_trailing_cr(line: str) -> str:
    """Remove a single trailing carriage return, if present."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def unquote(field: str) -> str:
    """Remove a raw field's enclosing quotes and unescape its doubled quotes."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, {field})"""


def extract_header_names(header_line: str) -> str:
    """Extract a header's column names, ignoring any byte order mark. Malformed quoting yields an empty array."""
    fields = split_raw_fields(rf"regexp_replace({header_line}, r'\A\x{{FEFF}}', '')")
    return f"coalesce(transform({fields}, name -> {unquote('name')}), array())"


def parse_header(line: str) -> list[str]:
    """Parse a single header line in Python; the local counterpart of ``extract_header_names``."""
    if not re.fullmatch(f"{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+", line):
        return []
    fields = re.findall(f",({_STRICT_FIELD})", f",{line}")
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in fields
    ]


def _is_valid_record(text: str, field_pattern: str) -> str:
    return rf"{text} RLIKE r'\A{field_pattern}(?:,{field_pattern})*+\z'"
