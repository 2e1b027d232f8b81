"""Stripping, missing values and whole-text patterns."""

import re
import string

from tidecheck.functions.quoting import literal

# Unicode whitespace plus the four ASCII separators. The zero-width space is not whitespace.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings treated as missing values. The last is Greek capital Nu and Alpha.
NULL_MARKERS = ("", "nan", "NA", "ΝΑ")

_UNICODE_CLASSES = {
    r"\s": r"[\p{IsWhite_Space}\x1c-\x1f]",
    r"\S": r"[^\p{IsWhite_Space}\x1c-\x1f]",
    r"\d": r"\p{Nd}",
    r"\D": r"\P{Nd}",
}


def _has_visible_ascii_ends(text: str) -> str:
    """Check whether text starts and ends with a visible ASCII character, as nearly all cells do.

    Trimming by a character set is slow; checking two bytes first is several times faster.
    """
    last_byte = f"substr(binary({text}), -1)"
    return f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"


def _trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"if({_has_visible_ascii_ends(text)}, {text}, {_trim_whitespace(text)})"


def is_present(stripped_text: str) -> str:
    """Check that stripped text is not a null marker. Null input returns null."""
    return f"(NOT array_contains({literal(NULL_MARKERS)}, {stripped_text}))"


def missing_to_null(stripped_text: str) -> str:
    """Convert stripped text to null if it is a null marker."""
    return f"if({is_present(stripped_text)}, {stripped_text}, NULL)"


def clean_cell(text: str) -> str:
    """Strip whitespace and convert null markers to null."""
    return f"if({_has_visible_ascii_ends(text)}, {missing_to_null(text)}, {missing_to_null(_trim_whitespace(text))})"


def is_missing(raw_text: str) -> str:
    """Check whether ``clean_cell`` would return null, without stripping. Null for null input."""
    marker_pattern = "|".join(filter(None, NULL_MARKERS))
    return is_full_match(raw_text, rf"\s*+(?:{marker_pattern})?\s*+")


def null_to_empty(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def empty_to_null(text: str) -> str:
    """Replace an empty string with null."""
    return f"nullif({text}, '')"


def is_non_empty(text: str) -> str:
    """Check that raw text is neither null nor empty. Never returns null."""
    return f"({null_to_empty(text)} != '')"


def ascii_lower(text: str) -> str:
    """Lowercase A to Z only, preserving the length and all other characters."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def regex_literal(pattern: str) -> str:
    r"""Render a Java regex as SQL, with ``\s`` as ``WHITE_SPACE``, ``\d`` as any Unicode digit."""
    unicode_pattern = re.sub(
        r"\\.", lambda match: _UNICODE_CLASSES.get(match[0], match[0]), pattern
    )
    return literal(unicode_pattern)


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches a ``regex_literal`` pattern in DOTALL mode."""
    anchored_pattern = regex_literal(rf"(?s)\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def first_match(text: str, pattern: str, group: int = 0) -> str:
    """Extract a group from the first ``regex_literal`` match; null if absent or empty."""
    return empty_to_null(f"regexp_extract({text}, {regex_literal(pattern)}, {group})")


def replace_matches(text: str, pattern: str, replacement: str) -> str:
    """Replace all matches of a ``regex_literal`` pattern; ``$1`` refers to its first group."""
    return f"regexp_replace({text}, {regex_literal(pattern)}, {literal(replacement)})"


def to_format_mask(text: str) -> str:
    """Replace each run of ASCII digits with ``9`` and each run of letters with ``a``."""
    return replace_matches(replace_matches(text, r"\p{L}+", "a"), "[0-9]+", "9")


def fill_template(template: str, **parts: str) -> str:
    """Substitute SQL expressions for ``{name}`` placeholders. Returns null if any part is null."""
    concat_args = []
    for literal_text, field_name, _, _ in string.Formatter().parse(template):
        if literal_text:
            concat_args.append(literal(literal_text))
        if field_name:
            concat_args.append(parts[field_name])
    return f"concat({', '.join(concat_args)})"
