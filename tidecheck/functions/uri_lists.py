"""SQL expressions that convert semicolon-separated IDs and ontology terms to lists of URIs.

A list is converted only if every item is convertible, so a repair never drops part of a cell.
"""

import re

from tidecheck.functions.text import is_full_match, replace_matches

# Captures a minus sign unless the number is zero, then the digits without leading zeros.
_INTEGER_ITEM = r"\s*+(?:(-)(?=0*+[1-9])|[+-])?+(?:0(?=[0-9]))*+([0-9]++)\s*+"


def _convert_items(text: str, item_pattern: str, prefix: str, group_refs: str) -> str:
    """Replace each item with the prefix and its capture groups; null if any item does not match."""
    escaped_prefix = prefix.replace("\\", "\\\\").replace("$", "\\$")
    full_item_pattern = rf"{item_pattern}(?![^;])"
    all_items_match = is_full_match(
        text, rf"(?>{full_item_pattern})(?:;{full_item_pattern})*+"
    )
    return f"if({all_items_match}, {replace_matches(text, full_item_pattern, escaped_prefix + group_refs)}, NULL)"


def integers_to_uris(text: str, prefix: str) -> str:
    """Convert integers of any length to URIs: ``12; 007`` becomes ``{prefix}12;{prefix}7``."""
    return _convert_items(text, _INTEGER_ITEM, prefix, "$1$2")


def terms_to_uris(text: str, ontology: str, prefix: str) -> str:
    """Convert each item's last term: ``mud [{ontology}:0042]`` becomes ``{prefix}0042``."""
    item_pattern = rf"[^;]*\[{re.escape(ontology)}[:_]([0-9]++)\]\s*+"
    return _convert_items(text, item_pattern, prefix, "$1")
