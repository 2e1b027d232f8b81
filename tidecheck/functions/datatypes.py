"""SQL predicates and conversions for the catalog's data types, applied to cleaned text.

Cells remain strings so that invalid values can be reported as entered. Spark's casts are too
lenient for validation (``1d`` casts to a double and ``2021`` to a date), so a regex guards each.
"""

import re
from collections.abc import Callable, Mapping
from types import MappingProxyType

from tidecheck.functions.text import first_match, is_full_match

TypePredicate = Callable[[str], str]
"""Builds the SQL type check for a non-missing cell. A null result is treated as false."""

NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER = r"[+-]?[0-9]++"

# Gregorian dates from year 1 onward: days valid in every year, plus 29 February in leap years.
_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
DATE = f"(?:(?!0000)[0-9]{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"

_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE = r"[0-5][0-9]"
DATETIME = rf"{DATE}T{_HOUR}:{_MINUTE}(?:Z|[+-]{_HOUR}:?{_MINUTE})?"
RANGE = rf"\A(?=[^-]*+-[^-]*+\z)({NUMBER})\s*+-\s*+({NUMBER})\z"
ABSOLUTE_URI = r"[A-Za-z][A-Za-z0-9+.-]*+:\S++"
REGISTRY_ID = r"[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}[0-9X]"


def is_number(text: str) -> str:
    """Check for a decimal number in ASCII digits, with an optional exponent."""
    return is_full_match(text, NUMBER)


def to_number(text: str) -> str:
    """Parse the text as a double, or return null if it is invalid."""
    return f"if({is_number(text)}, try_cast({text} AS double), NULL)"


def is_integer(text: str) -> str:
    """Check for an integer of any length; ``7.0`` is rejected."""
    return is_full_match(text, INTEGER)


def is_boolean(text: str) -> str:
    """Check for ``true``, ``false``, ``1`` or ``0``, ignoring ASCII case."""
    return is_full_match(text, "(?i)true|false|1|0")


def to_boolean(text: str) -> str:
    """Parse the text as a boolean, or return null if it is invalid."""
    return f"if({is_boolean(text)}, {is_full_match(text, '(?i)true|1')}, NULL)"


def is_date(text: str) -> str:
    """Check for a valid calendar date in ``YYYY-MM-DD`` format."""
    return is_full_match(text, DATE)


def to_date(text: str) -> str:
    """Parse the text as a date, or return null if it is invalid."""
    return f"if({is_date(text)}, try_cast({text} AS date), NULL)"


def parse_leading_date(raw_text: str) -> str:
    """Parse a raw cell's leading date, ignoring whitespace and trailing text; null if absent."""
    date_prefix = first_match(raw_text, rf"\A\s*+({DATE})", 1)
    return f"try_cast({date_prefix} AS date)"


def to_date_literal(text: str) -> str:
    """Convert a ``YYYY-MM-DD`` string to a SQL date literal; raise ``ValueError`` otherwise."""
    if not isinstance(text, str) or not re.fullmatch(DATE, text):
        raise ValueError(f"{text!r} is not a date written YYYY-MM-DD")
    return f"DATE '{text}'"


def is_datetime(text: str) -> str:
    """Check for a valid date and time with minute precision and an optional UTC offset."""
    return is_full_match(text, DATETIME)


def parse_range_bounds(text: str) -> tuple[str, str]:
    """Parse the bounds around the text's only hyphen; both are null unless both are numeric."""
    low, high = (
        f"try_cast({first_match(text, RANGE, group)} AS double)" for group in (1, 2)
    )
    return low, high


def is_range(text: str) -> str:
    """Check for two ascending numbers separated by the only hyphen, such as ``0.2 - 3``."""
    low, high = parse_range_bounds(text)
    return f"({low} < {high})"


def is_list(text: str) -> str:
    """Check that the text has no commas, since list items are separated by semicolons."""
    return f"(NOT contains({text}, ','))"


def is_uri(text: str) -> str:
    """Check for a scheme and a colon followed only by non-whitespace characters."""
    return is_full_match(text, ABSOLUTE_URI)


def has_base_uri(text: str, base_uri: str) -> str:
    """Check whether the lowercased URI starts with ``base_uri``, which must be lowercase."""
    return f"startswith(lower({text}), {base_uri})"


def is_registry_id(text: str) -> str:
    """Check for 15 digits plus a valid ISO 7064 MOD 11-2 check character, in four groups."""
    digits = f"split(replace(left({text}, 18), '-'), '')"
    total = f"aggregate({digits}, 0, (total, digit) -> (total + try_cast(digit AS int)) * 2)"
    check_char = f"substr('0123456789X', (12 - {total} % 11) % 11 + 1, 1)"
    return f"CASE WHEN {is_full_match(text, REGISTRY_ID)} THEN endswith({text}, {check_char}) END"


URI_TYPE = "xsd:anyuri"

# Type names allowed in a catalog. Any text is a valid string, so that type has no predicate.
BUILT_IN_TYPES: Mapping[str, TypePredicate | None] = MappingProxyType(
    {
        "xsd:string": None,
        "xsd:float": is_number,
        "xsd:double": is_number,
        "xsd:integer": is_integer,
        "xsd:boolean": is_boolean,
        "xsd:date": is_date,
        "xsd:datetime": is_datetime,
        URI_TYPE: is_uri,
        "xsd:list": is_list,
        "range": is_range,
    }
)
