"""SQL expressions for parsing and formatting numbers."""

from collections.abc import Iterable

from larder.functions.sql import case_when, let

_SIMPLE_INTEGER_PATTERN = r"r'\A-?[0-9]{1,18}(?:\.0*)?\z'"
_NUMBER_PATTERN = (
    r"r'\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"
)
_LIMB_BASE = 10**18


def is_finite(number: str) -> str:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def parse_number(text: str) -> str:
    """Parse a finite decimal such as ``.5`` or ``1.5E-2``. Return null for ``1,5``, ``trace`` or ``inf``."""
    return f"IF({text} <> '' AND {text} RLIKE {_NUMBER_PATTERN}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_integer(text: str, integer_type: str) -> str:
    """Parse an integer within the type's range, accepting forms such as ``71.0`` and ``7.1E1``.

    Casts via decimal because a double would lose precision for IDs above 2**53. A 64-bit integer has
    at most 19 significant digits, so input with more is rejected before the decimal cast can round it.
    """
    n_digits = "length(btrim(regexp_replace(numeral, '[eE].*|[^0-9]', ''), '0'))"
    decimal_value = "try_cast(numeral AS decimal(38, 19))"
    slow_path = case_when(
        {
            f"numeral NOT RLIKE {_NUMBER_PATTERN} OR {n_digits} > 19": "NULL",
            f"{n_digits} = 0": "0",
            "abs(double(numeral)) NOT BETWEEN 1 AND 1e19": "NULL",
            f"{decimal_value} % 1 = 0": f"try_cast({decimal_value} AS {integer_type})",
        }
    )
    # A failed cast throws internally, which is expensive, so only cast input that is known to fit.
    direct_cast = f"try_cast(substring_index({text}, '.', 1) AS {integer_type})"
    fast_paths = {
        f"{text} IS NULL OR {text} = ''": "NULL",
        f"{text} RLIKE {_SIMPLE_INTEGER_PATTERN}": direct_cast,
    }
    return case_when(fast_paths, let("numeral", text, slow_path))


def format_plain_decimal(number: str) -> str:
    """Format a positive number as the shortest decimal string that round-trips, without an exponent."""
    # Java rounds large numbers twice when formatting them, so round them as exact decimals instead.
    rounded = (
        f"string(round(CAST(bigint({number}) AS decimal(19, 0)), {scale}))"
        for scale in range(-4, 1)
    )
    scientific = _first_round_trip_format(
        number, (f"format_string('%.{scale}e', {number})" for scale in (14, 15, 16))
    )
    digits = "trim(TRAILING '0' FROM replace(substring_index(scientific, 'e', 1), '.'))"
    point_pos = "(int(substring_index(scientific, 'e', -1)) + 1)"
    padded = f"concat(repeat('0', 1 - {point_pos}), {digits}, repeat('0', {point_pos} - length({digits})))"
    formatted = case_when(
        {
            f"{number} >= 1e-3 AND {number} < 1e7": f"trim(TRAILING '0' FROM string({number}))",
            f"{number} >= 1e16 AND {number} < pow(2, 63)": _first_round_trip_format(
                number, rounded
            ),
        },
        let(
            "scientific",
            scientific,
            f"overlay({padded} PLACING '.' FROM greatest({point_pos}, 1) + 1 FOR 0)",
        ),
    )
    return f"trim(TRAILING '.' FROM {formatted})"


def format_fixed_point(number: str, decimals: int) -> str:
    """Format a number with ``decimals`` places (at most two), rounding its exact binary value half to even.

    ``format_number`` uses the same rounding but only a double's first 17 digits, so the integer part
    of a very large number is formatted separately.
    """
    fraction_pattern = "." + "0" * decimals if decimals else ""
    magnitude = f"abs({number})" if decimals else f"rint(abs({number}))"
    sign = f"IF({number} < 0, '-', '')"
    fractional_part = (
        f"substr(format_number({magnitude} % 1, '0{fraction_pattern}'), 2)"
    )
    return case_when(
        {
            f"{number} IS NULL OR {magnitude} < pow(2, 46)": f"format_number({number}, '0{fraction_pattern}')",
            is_finite(
                number
            ): f"concat({sign}, {_format_integer_part(magnitude)}, {fractional_part})",
            f"isnan({number})": "'nan'",
        },
        f"concat({sign}, 'inf')",
    )


def _first_round_trip_format(number: str, candidates: Iterable[str]) -> str:
    return case_when({f"double({text}) = {number}": text for text in candidates})


def _format_integer_part(magnitude: str) -> str:
    """Format the integer part exactly: halve it until it fits a bigint, then double it back in 18-digit limbs."""
    shift = f"greatest(int(log2({magnitude})) - 57, 0)"
    initial_limbs = (
        f"array_append(array_repeat(0L, 17), bigint({magnitude} / pow(2, {shift})))"
    )
    doubled = f"transform(limbs, (limb, i) -> limb * 2 % {_LIMB_BASE} + IF(get(limbs, i + 1) * 2 >= {_LIMB_BASE}, 1, 0))"
    limbs = f"aggregate(array_repeat(0, {shift}), {initial_limbs}, (limbs, unused) -> {doubled})"
    return f"trim(LEADING '0' FROM array_join(transform({limbs}, limb -> lpad(string(limb), 18, '0')), ''))"
