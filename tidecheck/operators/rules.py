"""Rule types run by ``validate``, and factory functions for common rules.

Rules run on cleaned cells, where missing values are null. Conditions are Spark SQL expressions and
may call any function registered with the session.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidecheck.functions.datatypes import is_date, to_number
from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import is_full_match, null_to_empty
from tidecheck.layout import HABITATS, Sheets
from tidecheck.operators.cleaning import IS_BLANK

OBSERVATORY = "_observatory"
HAS_OBSERVATORY = f"{OBSERVATORY} IS NOT NULL"


@dataclass(frozen=True)
class CellRule:
    """Flags ``column`` in each row of a tab where ``fails`` is true.

    ``fails``, ``message`` and ``repair`` are SQL expressions over the row; the last two are
    evaluated only for flagged cells. They can use ``observatory_field`` to read the
    ``observatory_cells`` of the site's first observatory row.
    """

    name: str
    tab: str
    column: str
    fails: str
    diagnosis: str
    message: str | None = None
    repair: str | None = None
    habitats: tuple[str, ...] = HABITATS
    observatory_cells: tuple[str, ...] = ()

    def flags(self) -> str:
        """Return the ``fails`` condition, restricted to the rule's habitats."""
        if set(self.habitats) == set(HABITATS):
            return f"({self.fails})"
        return f"(habitat IN ({', '.join(map(literal, self.habitats))}) AND ({self.fails}))"


@dataclass(frozen=True)
class NamePair:
    """Two columns of a tab that hold an authority's id and the corresponding name."""

    authority: str
    tab: str
    id_column: str
    name_column: str


@dataclass(frozen=True)
class NameRule:
    """Flags a name that differs from the authority's official name. Unknown ids are not flagged.

    ``message`` may contain ``{id}`` and ``{name}`` (the official name) as placeholders. All name
    rules share one join.
    """

    name: str
    pair: NamePair
    diagnosis: str
    message: str

    @property
    def tab(self) -> str:
        """The tab that the rule checks."""
        return self.pair.tab


@dataclass(frozen=True)
class TableRule:
    """A rule that reads any of the sheets, with blank rows removed, and returns its findings.

    Findings must have ``site_id``, ``sheet``, ``row_no``, ``column_name`` and ``diagnosis``, and
    may have ``value``, ``extended_diagnosis``, ``repair`` and additional custom columns.
    """

    name: str
    find: Callable[[Sheets], DataFrame]


Rule = CellRule | NameRule | TableRule


def observatory_field(name: str) -> str:
    """Return SQL for a field of the first observatory row with the same site and habitat."""
    return f"{OBSERVATORY}.{quoted(name)}"


def is_missing_cell(column: str) -> str:
    """Return a SQL condition that is true when ``column`` is null in a non-blank row."""
    return f"({quoted(column)} IS NULL AND NOT {IS_BLANK})"


def _format_message(message: str, value_expr: str) -> str:
    return f"concat({literal(message + ' (')}, {value_expr}, ')')"


def _is_present_without(column: str, other_column: str) -> str:
    return f"{quoted(column)} IS NOT NULL AND {quoted(other_column)} IS NULL"


def must_match(tab: str, column: str, pattern: str, description: str) -> CellRule:
    """Require non-null cells to fully match ``pattern``, explained to users by ``description``."""
    is_mismatch = f"NOT {is_full_match(quoted(column), pattern)}"
    message = literal(f"{column} should be {description}")
    return CellRule(column, tab, column, is_mismatch, "pattern mismatch", message)


def must_be_one_of(
    tab: str,
    column: str,
    allowed_values: Sequence[str],
    habitats: tuple[str, ...] = HABITATS,
) -> CellRule:
    """Require non-null cells to exactly match one of ``allowed_values``."""
    is_invalid = f"{quoted(column)} NOT IN ({', '.join(map(literal, allowed_values))})"
    message = literal(f"{column} should be one of {', '.join(allowed_values)}")
    return CellRule(
        column, tab, column, is_invalid, "unknown term", message, habitats=habitats
    )


def must_follow(tab: str, later: str, earlier: str, strict: bool = False) -> CellRule:
    """Require ``later`` >= ``earlier`` (> if ``strict``) when both cells are valid dates."""
    later_expr = quoted(later)
    earlier_expr = quoted(earlier)
    fail_operator, relation = ("<=", "after") if strict else ("<", "on or after")
    # Valid dates sort lexicographically, so only the few out-of-order rows need the date checks.
    is_out_of_order = f"{later_expr} {fail_operator} {earlier_expr} AND {is_date(later_expr)} AND {is_date(earlier_expr)}"
    message = _format_message(f"{later} should be {relation} {earlier}", earlier_expr)
    return CellRule(
        f"{later}_after_{earlier}",
        tab,
        later,
        is_out_of_order,
        "date order error",
        message,
    )


def must_be_present_together(
    name: str, tab: str, column_a: str, column_b: str
) -> list[CellRule]:
    """Require two cells to be both null or both non-null. The null cell is flagged."""
    return [
        CellRule(
            name, tab, missing, _is_present_without(present, missing), "incomplete pair"
        )
        for missing, present in ((column_a, column_b), (column_b, column_a))
    ]


def must_have_dependency(
    tab: str, column: str, required_column: str, diagnosis: str, message: str
) -> CellRule:
    """Flag ``column`` when it is non-null and ``required_column`` is null."""
    lacks_dependency = _is_present_without(column, required_column)
    return CellRule(column, tab, column, lacks_dependency, diagnosis, literal(message))


def must_not_exceed(
    tab: str, column: str, bound_column: str, diagnosis: str, as_text: bool = False
) -> CellRule:
    """Require a number not to exceed the observatory's bound. Passes if either is non-numeric.

    With ``as_text``, the cells are compared lexicographically and a null bound is treated as empty.
    """
    value = quoted(column)
    bound = null_to_empty(observatory_field(bound_column))
    if as_text:
        exceeds_bound = f"{HAS_OBSERVATORY} AND {value} > {bound}"
    else:
        exceeds_bound = f"{to_number(value)} > {to_number(bound)}"
    message = _format_message(
        f"{column} must be less than or equal to {bound_column}", bound
    )
    return CellRule(
        column,
        tab,
        column,
        exceeds_bound,
        diagnosis,
        message,
        observatory_cells=(bound_column,),
    )


def must_be_rewritten(
    tab: str, column: str, rewrite: Callable[[str], str], diagnosis: str, message: str
) -> CellRule:
    """Flag every non-null cell and use the result of ``rewrite`` as its repair, unless null."""
    is_not_null = f"{quoted(column)} IS NOT NULL"
    repair = rewrite(quoted(column))
    return CellRule(
        column, tab, column, is_not_null, diagnosis, literal(message), repair
    )
