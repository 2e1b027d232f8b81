"""Select one repair per cell and apply it to the sheets.

Repairs are first attached to each row as ``REPAIRS``, a map from column name to replacement text,
and the cells are then overwritten from that map. Repairs never add rows or columns.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import empty_to_null, is_non_empty
from tidecheck.layout import (
    CELL_KEY,
    HABITATS,
    ROW_KEY,
    Sheets,
    get_cell_columns,
    habitat_from_alias,
    map_cells,
)
from tidecheck.operators.picking import max_row_per_key
from tidecheck.operators.rules import OBSERVATORY, CellRule, Rule, TableRule
from tidecheck.operators.validation import with_observatory

REPAIRS = "_repairs"

# When a cell has several repairs, the one with the greatest values in these columns is applied.
WITHIN_RUN_PRECEDENCE = ("rule_seq", "repair")
CROSS_RUN_PRECEDENCE = ("run_at", *WITHIN_RUN_PRECEDENCE)


def has_repair() -> Column:
    """Return a condition that is true for findings that can be repaired automatically."""
    return F.expr(is_non_empty("repair"))


def select_cell_repairs(
    findings: DataFrame, precedence: Sequence[str] = CROSS_RUN_PRECEDENCE
) -> DataFrame:
    """Select the cell key and ``precedence`` columns of findings that repair a single cell."""
    return findings.filter((F.col("repair") != "") & F.isnotnull("row_no")).select(
        *CELL_KEY, *precedence
    )


def resolve_repair_conflicts(
    findings: DataFrame, precedence: Sequence[str] = CROSS_RUN_PRECEDENCE
) -> DataFrame:
    """Return the highest-precedence repair for each cell."""
    return max_row_per_key(
        select_cell_repairs(findings, precedence), CELL_KEY, precedence
    )


def group_repairs_by_row(
    resolved_repairs: DataFrame,
    tab: str,
    columns: Sequence[str],
    map_value: Column | str = "repair",
) -> DataFrame:
    """Aggregate a tab's repairs into one ``REPAIRS`` map per row, from column to ``map_value``."""
    sheet_aliases = [habitat[0] + tab[0] for habitat in HABITATS]
    repair_map = F.map_from_entries(F.collect_list(F.struct("column_name", map_value)))
    return (
        resolved_repairs.filter(
            F.col("sheet").isin(*sheet_aliases) & F.col("column_name").isin(*columns)
        )
        .withColumn("habitat", habitat_from_alias("sheet"))
        .groupBy(*ROW_KEY)
        .agg(repair_map.alias(REPAIRS))
    )


def with_stored_repairs(
    sheets: Sheets, resolved_repairs: DataFrame
) -> dict[str, DataFrame]:
    """Attach the output of ``resolve_repair_conflicts`` with one join on the unique row key."""
    return {
        tab: df.join(
            group_repairs_by_row(resolved_repairs, tab, get_cell_columns(df)),
            list(ROW_KEY),
            "left",
        )
        for tab, df in sheets.items()
    }


def with_rule_repairs(sheets: Sheets, rules: Sequence[Rule]) -> dict[str, DataFrame]:
    """Attach cell rule repairs to each cleaned row, computing them inline instead of by a join."""
    sheets_with_repairs = {}
    for tab in sheets:
        repair_rules = [
            rule
            for rule in reversed(rules)
            if isinstance(rule, CellRule)
            and rule.tab == tab
            and rule.repair is not None
        ]
        candidates = defaultdict(list)
        for rule in repair_rules:
            candidates[rule.column].append(
                empty_to_null(f"if({rule.flags()}, {rule.repair}, NULL)")
            )
        entries = (
            f"{literal(name)}, coalesce({', '.join(candidates[name])})"
            for name in candidates
        )
        repair_map = (
            f"cast(map({', '.join(entries)}) AS map<string, string>) AS {REPAIRS}"
        )
        df = with_observatory(sheets, tab, repair_rules)
        sheets_with_repairs[tab] = df.selectExpr("*", repair_map).drop(OBSERVATORY)
    return sheets_with_repairs


def with_run_repairs(
    sheets: Sheets, rules: Sequence[Rule], findings: DataFrame
) -> dict[str, DataFrame]:
    """Attach to each cleaned row the repairs in the ``findings`` that ``rules`` just produced.

    Only table rule repairs need to be joined back to the rows. Without a table rule, the sheets are
    not shuffled, even though nearly every sampling row has a repair.
    """
    if any(isinstance(rule, TableRule) for rule in rules):
        return with_stored_repairs(
            sheets, resolve_repair_conflicts(findings, WITHIN_RUN_PRECEDENCE)
        )
    return with_rule_repairs(sheets, rules)


def overwrite_cells(df: DataFrame) -> DataFrame:
    """Overwrite each cell that has an entry in ``REPAIRS`` with that text, verbatim."""
    return map_cells(
        df, lambda name: f"coalesce({REPAIRS}[{literal(name)}], {quoted(name)})"
    )
