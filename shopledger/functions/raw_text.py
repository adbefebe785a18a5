"""Parsing of raw export fields: null handling, whitespace trimming and validation.

The parsers return null for invalid input, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.functions.amounts import MONEY_TYPE

# Strings that spreadsheets and data tools use for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (highest code point U+3000), plus the separators U+001C to U+001F.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
)
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE]{_INTEGER_PATTERN})?"
_BOUNDED_EXPONENT_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?"


def raw_field(name: str) -> Column:
    """Return the field unchanged, or null if missing. Used for IDs, which are never trimmed.

    Null markers must match exactly, so a marker with surrounding whitespace is treated as text.
    """
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(f"CASE WHEN `{name}` NOT IN ({markers}) THEN `{name}` END")


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def stripped_field(name: str) -> Column:
    """Return the trimmed field, or null if missing. Whitespace-only values become empty strings."""
    return strip(raw_field(name))


def timestamp_field(name: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, with an optional ``HH:mm:ss`` after a space or ``T``."""
    return _extract_full_match(name, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def integer_field(name: str) -> Column:
    return _extract_full_match(name, _INTEGER_PATTERN).try_cast("int")


def parse_double_field(name: str) -> Column:
    """Parse an ASCII number as a double. Literals such as ``inf`` and ``NaN`` return null."""
    return _extract_full_match(name, _NUMBER_PATTERN).try_cast("double")


def price_field(name: str) -> Column:
    """Parse an ASCII number as ``MONEY_TYPE``, rounded half up to cents, or null on overflow."""
    # The decimal cast would expand 1e-999999999 to a billion digits, and it rejects 0e99.
    # Both round to zero cents, which is cheap to detect by parsing them as doubles.
    return F.coalesce(
        _extract_full_match(name, _BOUNDED_EXPONENT_NUMBER_PATTERN).try_cast(
            MONEY_TYPE
        ),
        F.when(parse_double_field(name) == 0, F.lit(0).cast(MONEY_TYPE)),
    )


def _extract_full_match(name: str, pattern: str) -> Column:
    """Return the trimmed field if it fully matches ``pattern``, otherwise an empty string."""
    whitespace = (
        "[" + "".join(f"\\u{ord(char):04x}" for char in WHITESPACE_CHARS) + "]*+"
    )
    return F.regexp_extract(name, rf"\A{whitespace}({pattern}){whitespace}\z", 1)
