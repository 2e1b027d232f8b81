"""Evaluate validation rules on cleaned sheets to produce one table of cell-level findings.

Rules are batched to avoid a scan per rule. A tab's cell rules are evaluated in a single pass with
no shuffle. Rules that need the site's observatory share a second pass, and name rules a third.
Both read only a few columns, so full rows never go through a join.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import fill_template
from tidecheck.layout import (
    CELL_KEY,
    ISSUE_KEY,
    SHEET_ROW_KEY,
    SITE_HABITAT_KEY,
    Sheets,
    sheet_row_key_columns,
    union_all,
)
from tidecheck.operators.cleaning import drop_blank_rows, get_first_rows
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.rules import (
    OBSERVATORY,
    CellRule,
    NamePair,
    NameRule,
    Rule,
    TableRule,
)

FINDING_COLUMNS = (*ISSUE_KEY, "diagnosis", "value", "extended_diagnosis", "repair")
FINDING_SCHEMA = (
    "site_id bigint, sheet string, row_no bigint, column_name string, rule_name string, "
    "diagnosis string, value string, extended_diagnosis string, repair string, rule_seq int"
)
AUTHORITY_KEY = ("authority", "lookup_id")


def validate(
    sheets: Sheets,
    rules: Sequence[Rule],
    names: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the findings of all rules, in ``FINDING_SCHEMA`` plus any columns table rules add.

    ``sheets`` is the output of ``clean_sheets``; rules for tabs not in it are skipped.
    ``names`` maps each ``authority`` and ``lookup_id`` to a ``name`` and is required by name rules.
    Cell rule findings also include the ``keep`` columns of their source rows.

    Findings are not deduplicated, so a cell can be flagged several times. ``rule_seq`` is the
    rule's index in ``rules``.
    """

    def index_rules(rule_type: type) -> dict:
        return {
            rule_seq: rule
            for rule_seq, rule in enumerate(rules)
            if isinstance(rule, rule_type)
        }

    finding_dfs = [
        _evaluate_table_rule(sheets, rule_seq, rule)
        for rule_seq, rule in index_rules(TableRule).items()
    ]
    rule_batches = defaultdict(dict)
    for rule_seq, rule in index_rules(CellRule).items():
        rule_batches[rule.tab, bool(rule.observatory_cells)][rule_seq] = rule
    for (tab, _), batch in rule_batches.items():
        if tab in sheets:
            finding_dfs.append(_evaluate_cell_rules(sheets, tab, batch, keep))
    if name_rules := {
        rule_seq: rule
        for rule_seq, rule in index_rules(NameRule).items()
        if rule.tab in sheets
    }:
        finding_dfs.append(_evaluate_name_rules(sheets, name_rules, names))
    if not finding_dfs:
        empty_df = next(iter(sheets.values())).filter("false")
        empty_findings_expr = f"inline(cast(NULL AS array<struct<{FINDING_SCHEMA}>>))"
        finding_dfs.append(empty_df.selectExpr(empty_findings_expr, *keep))
    return union_findings(*finding_dfs)


def union_findings(*dfs: DataFrame) -> DataFrame:
    """Union findings by column name, filling missing optional columns with null."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    optional_cols = ("value", "extended_diagnosis", "repair")
    missing_cols = {
        name: F.expr("string(NULL)")
        for name in optional_cols
        if name not in combined.columns
    }
    extra_cols = [name for name in combined.columns if name not in FINDING_COLUMNS]
    return combined.withColumns(missing_cols).select(*FINDING_COLUMNS, *extra_cols)


def extract_name_entries(sheets: Sheets, pairs: Sequence[NamePair]) -> DataFrame:
    """Unpivot to one row per sheet row and pair: the row key, ``lookup_id`` and ``entered_name``.

    Also adds the pair's index as ``pair_no`` and its ``authority``. The id and name may be null.
    """
    entries = []
    for tab, df in sheets.items():
        pair_structs = [
            f"struct({pair_no} AS pair_no, {literal(pair.authority)} AS authority, "
            f"{quoted(pair.id_column)} AS lookup_id, {quoted(pair.name_column)} AS entered_name)"
            for pair_no, pair in enumerate(pairs)
            if pair.tab == tab
        ]
        if pair_structs:
            exploded = F.expr(f"inline(array({', '.join(pair_structs)}))")
            entries.append(df.select(*sheet_row_key_columns(tab), exploded))
    return union_all(entries)


def extract_complete_name_entries(
    sheets: Sheets, pairs: Sequence[NamePair]
) -> DataFrame:
    """Return the name entries that have both an id and a name, and therefore need a lookup."""
    return extract_name_entries(sheets, pairs).dropna(
        subset=["lookup_id", "entered_name"]
    )


def with_observatory(sheets: Sheets, tab: str, rules: Sequence[CellRule]) -> DataFrame:
    """Return a tab's rows, joined with any observatory columns that the rules reference."""
    required_cols = sorted({name for rule in rules for name in rule.observatory_cells})
    if not required_cols:
        return sheets[tab]
    observatories = get_first_rows(sheets["observatory"], required_cols).select(
        *SITE_HABITAT_KEY, F.struct(*map(quoted, required_cols)).alias(OBSERVATORY)
    )
    return join_lookup(sheets[tab], observatories, SITE_HABITAT_KEY)


def _evaluate_cell_rules(
    sheets: Sheets, tab: str, rules_by_seq: Mapping[int, CellRule], keep: Sequence[str]
) -> DataFrame:
    rules = list(rules_by_seq.values())
    flags_expr = f"posexplode(array({', '.join(rule.flags() for rule in rules)})) AS (_at, _flagged)"
    details_expr = f"""
        inline(array(struct(
            {_choose_by_rule_index([quoted(rule.column) for rule in rules])} AS value,
            {_choose_by_rule_index([rule.message for rule in rules])} AS extended_diagnosis,
            {_choose_by_rule_index([rule.repair for rule in rules])} AS repair
        )))
    """
    # Using a generator makes codegen put the details in a separate method, keeping the hot loop small.
    return (
        with_observatory(sheets, tab, rules)
        .selectExpr("*", flags_expr)
        .filter("_flagged")
        .select(*sheet_row_key_columns(tab), "_at", F.expr(details_expr), *keep)
        .selectExpr(
            "*", *_rule_metadata_columns(rules_by_seq, [rule.column for rule in rules])
        )
        .drop("_at")
    )


def _evaluate_name_rules(
    sheets: Sheets, rules_by_seq: Mapping[int, NameRule], names: DataFrame | None
) -> DataFrame:
    if names is None:
        raise ValueError("name rules need the table of official names")
    rules = list(rules_by_seq.values())
    entries = extract_complete_name_entries(
        sheets, [rule.pair for rule in rules]
    ).withColumnRenamed("pair_no", "_at")
    messages = [
        fill_template(rule.message, id="lookup_id", name="name") for rule in rules
    ]
    return (
        join_lookup(
            entries, names.select(*AUTHORITY_KEY, "name"), AUTHORITY_KEY, "inner"
        )
        .filter("entered_name != name")
        .selectExpr(
            *SHEET_ROW_KEY,
            *_rule_metadata_columns(
                rules_by_seq, [rule.pair.name_column for rule in rules]
            ),
            "entered_name AS value",
            f"{_choose_by_rule_index(messages)} AS extended_diagnosis",
        )
    )


def _evaluate_table_rule(sheets: Sheets, rule_seq: int, rule: TableRule) -> DataFrame:
    findings = rule.find({tab: drop_blank_rows(df) for tab, df in sheets.items()})
    missing_cols = [
        name for name in (*CELL_KEY, "diagnosis") if name not in findings.columns
    ]
    if missing_cols:
        raise ValueError(
            f"the findings of rule {rule.name!r} lack the columns {missing_cols}"
        )
    return findings.withColumns(
        {"rule_name": F.lit(rule.name), "rule_seq": F.lit(rule_seq)}
    )


def _rule_metadata_columns(
    rules_by_seq: Mapping[int, CellRule | NameRule], columns: Sequence[str]
) -> list[str]:
    """Build SQL expressions for the constant metadata columns of the rule at index ``_at``."""
    metadata = {
        "column_name": columns,
        "rule_name": [rule.name for rule in rules_by_seq.values()],
        "diagnosis": [rule.diagnosis for rule in rules_by_seq.values()],
        "rule_seq": list(rules_by_seq),
    }
    return [f"{literal(values)}[_at] AS {name}" for name, values in metadata.items()]


def _choose_by_rule_index(exprs: Sequence[str | None]) -> str:
    """Build SQL that evaluates only the expression at index ``_at`` and returns it as a string."""
    distinct_exprs = list(dict.fromkeys(expr or "NULL" for expr in exprs))
    positions = [distinct_exprs.index(expr or "NULL") + 1 for expr in exprs]
    return f"elt({literal(positions)}[_at], {', '.join(distinct_exprs)})"
