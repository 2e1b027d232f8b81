"""SQL escaping for identifiers and literals. All text from arguments or data goes through here."""

from collections.abc import Mapping

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'"})


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Render a string, number, boolean, ``None``, or mapping or sequence of these as SQL."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # An unescaped "${" would trigger Spark's variable substitution.
        return "'" + value.translate(_ESCAPES).replace("${", "$\\{") + "'"
    if isinstance(value, int | float):
        return repr(value)
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(item) for entry in value.items() for item in entry)})"
    return f"array({', '.join(map(literal, value))})"
