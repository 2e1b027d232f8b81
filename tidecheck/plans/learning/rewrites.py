"""Generalisation of logged repairs into rewrite rules that apply to values not yet repaired.

A value is tokenised into *slots* and the literal text between them: ``14/08/2022`` has three slots
and the *frame* ``{}/{}/{}``. Its repair is expressed in terms of those slots, as ``{3}-{2}-{1}``.
That *template* fits every value with the same frame, so applying the rules is an equi-join.

A rewrite must preserve a value's meaning. A template may therefore drop only the exact words that
it dropped from its training examples, and it applies to other columns only if it drops nothing. A
separator before exactly three digits could be a thousands separator or a decimal mark, so such
values use only examples of the same kind from the same column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.quoting import literal
from tidecheck.functions.text import clean_cell, replace_matches
from tidecheck.layout import CELL_KEY, ISSUE_KEY, Sheets, decode
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.cleaning import clean_sheets
from tidecheck.operators.joins import join_lookup, anti_join
from tidecheck.operators.picking import with_column_no_inline, max_row_per_key
from tidecheck.operators.repairs import (
    CROSS_RUN_PRECEDENCE,
    REPAIRS,
    has_repair,
    overwrite_cells,
    with_stored_repairs,
)
from tidecheck.operators.reporting import with_column_declaration
from tidecheck.plans.validation.stage import Standards, read_cleaned_sheets
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_sheets, read_table

# The regex for each slot type, ordered from the most specific kind of rewrite to the most general.
SLOT_PATTERNS = {
    "value": "(?!)",
    "numbers": "[0-9]+",
    "words": r"[0-9]+|\p{L}[\p{L}\p{M}]*",
}

# Case conversions that a template can apply to a slot, keyed by the placeholder's suffix.
CASINGS = {
    "": "slot",
    ":title": "initcap(slot)",
    ":lower": "lower(slot)",
    ":upper": "upper(slot)",
}

# A general rewrite must reproduce this many logged repairs, and this share of those in its frame.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.6

# Matches a number that may contain a thousands separator, such as 12,000.
_THOUSANDS_SEPARATOR_PATTERN = (
    r"(?<![0-9])[1-9][0-9]{0,2}[^\p{L}\p{N}/:-][0-9]{3}(?![0-9])"
)

_FRAME_KEY = ("scope", "slots_are", "frame", "may_be_grouped")
_EVIDENCE_COLUMNS = ("frame", "template", "support", "confidence")


def _escape_braces(text: str) -> str:
    """Escape literal braces in a frame or template by doubling them."""
    return replace_matches(text, "[{}]", "$0$0")


def _with_frames(values: DataFrame) -> DataFrame:
    """Explode to one row per value and slot type, and add the value's ``frame``."""
    slot_types = f"explode({literal(SLOT_PATTERNS)}) AS (slots_are, slot_pattern)"
    frame = f"regexp_replace({_escape_braces('value')}, slot_pattern, '{{}}') AS frame"
    has_separator = (
        f"value RLIKE {literal(_THOUSANDS_SEPARATOR_PATTERN)} AS may_be_grouped"
    )
    return values.selectExpr("*", slot_types).selectExpr("*", frame, has_separator)


def _with_slots(framed: DataFrame) -> DataFrame:
    """Add the value's ``slots``, their placeholders (``marks``) and substitutions (``texts``)."""
    placeholders = (
        f"transform(slots, (slot, n) -> '{{' || (n + 1) || '{suffix}}}')"
        for suffix in CASINGS
    )
    substitutions = (
        f"transform(slots, slot -> {casing_sql})" for casing_sql in CASINGS.values()
    )
    tokenized = with_column_no_inline(
        framed, "slots", "regexp_extract_all(value, slot_pattern, 0)"
    )
    with_placeholders = with_column_no_inline(
        tokenized, "marks", f"concat({', '.join(placeholders)})"
    )
    return with_column_no_inline(
        with_placeholders, "texts", f"concat({', '.join(substitutions)})"
    )


def _translate_and_join(
    tokens: str, sources: str, targets: str, default: str
) -> Column:
    """Map each token from ``sources`` to ``targets``, or else to ``default``, and concatenate."""
    replacement = f"get({targets}, int(array_position({sources}, piece)) - 1)"
    translated = f"transform({tokens}, piece -> coalesce({replacement}, {default}))"
    return F.expr(f"array_join({translated}, '')")


def _infer_repair_template() -> Column:
    """Express the row's repair as a template. Text that matches no slot is kept as a literal."""
    token_pattern = "concat('(?s)', slot_pattern, '|(?:(?!', slot_pattern, ').)++')"
    tokens = f"regexp_extract_all(repair, {token_pattern}, 0)"
    return _translate_and_join(tokens, "texts", "marks", _escape_braces("piece"))


def _render_template() -> Column:
    """Substitute the row's slot values into its template."""
    token_pattern = literal(r"\{\{|\}\}|\{[^{}]+\}|[^{}]+")
    unescaped = "if(piece IN ('{{', '}}'), left(piece, 1), piece)"
    tokens = f"regexp_extract_all(template, {token_pattern}, 0)"
    return _translate_and_join(tokens, "marks", "texts", unescaped)


def _unused_slots() -> Column:
    """Return the slots that the row's template does not use, joined with spaces."""
    is_used = "template RLIKE '[{]' || (n + 1) || '[:}]'"
    return F.expr(f"array_join(filter(slots, (slot, n) -> NOT {is_used}), ' ')")


def learn_rewrites(examples: DataFrame) -> DataFrame:
    """Learn a reliable ``template`` per frame, given one ``repair`` per ``scope`` and ``value``.

    A frame's most frequent template is evaluated on its examples, separately for each set of
    ``discarded`` words: ``support`` counts the examples it reproduces, and ``confidence`` is their
    share. One example is enough for an exact-match rewrite, unless the value contains digits: that
    330 was once a typo for 39 says nothing about the next 330.
    """
    framed = checkpoint(_with_slots(_with_frames(examples)))
    template_counts = framed.groupBy(
        *_FRAME_KEY, _infer_repair_template().alias("template")
    ).count()
    top_templates = max_row_per_key(template_counts, _FRAME_KEY, ["count", "template"])
    is_exact_text = (F.col("slots_are") == "value") & ~F.col("frame").rlike("[0-9]")
    is_reproduced = _render_template() == F.col("repair")
    return (
        join_lookup(framed, top_templates, _FRAME_KEY, "inner")
        .groupBy(*_FRAME_KEY, "template", _unused_slots().alias("discarded"))
        .agg(F.count_if(is_reproduced).alias("support"), F.count("*").alias("examples"))
        .withColumn("confidence", F.col("support") / F.col("examples"))
        .filter(is_exact_text | (F.col("support") >= MIN_SUPPORT))
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
        .drop("examples")
    )


def apply_rewrites(values: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Return a ``repair`` per ``scope`` and ``value``, from the most specific matching rewrite."""
    specificity = -F.array_position(F.lit(list(SLOT_PATTERNS)), F.col("slots_are"))
    framed = _with_frames(values.select("scope", "value").distinct())
    templates = rewrites.select(*_FRAME_KEY, "template").distinct()
    matched = _with_slots(join_lookup(framed, templates, _FRAME_KEY, "inner"))
    rewrite_key = [*_FRAME_KEY, "template", "discarded"]
    candidates = (
        join_lookup(
            matched.withColumn("discarded", _unused_slots()),
            rewrites,
            rewrite_key,
            "inner",
        )
        .withColumns({"repair": _render_template(), "literalness": specificity})
        .filter(F.col("repair") != F.col("value"))
        .select("scope", "value", "repair", *_EVIDENCE_COLUMNS, "literalness")
    )
    return max_row_per_key(candidates, ["scope", "value"], ["literalness"]).drop(
        "literalness"
    )


def _with_scopes(cells: DataFrame, schemas: SheetSchemas) -> DataFrame:
    """Explode each cell by ``scope``: its own column, and all columns with its type predicate."""
    canonical_types = {
        check: name for name, check in reversed(schemas.types.items()) if check
    }
    type_scopes = {
        name: f"type {canonical_types[check]}"
        for name, check in schemas.types.items()
        if check
    }
    scopes = F.array(
        decode("data_type", type_scopes), F.concat(F.lit("column "), "column_name")
    )
    declared = with_column_declaration(cells, schemas)
    scoped = declared.select(
        *cells.columns, F.posexplode(scopes).alias("is_own", "scope")
    )
    return scoped.filter(F.isnotnull("scope"))


def learn_rewrites_from_log(log: DataFrame, schemas: SheetSchemas) -> DataFrame:
    """Run ``learn_rewrites`` on the latest logged repair of each value."""
    logged = log.select(
        "sheet",
        "column_name",
        F.expr(clean_cell("value")).alias("value"),
        *CROSS_RUN_PRECEDENCE,
    )
    repaired = logged.filter(has_repair() & (F.col("value") != F.col("repair")))
    scoped = _with_scopes(repaired, schemas).select(
        "scope", "value", *CROSS_RUN_PRECEDENCE
    )
    return learn_rewrites(
        max_row_per_key(scoped, ["scope", "value"], CROSS_RUN_PRECEDENCE)
    )


def propose_repairs(
    cells: DataFrame, rewrites: DataFrame, schemas: SheetSchemas
) -> DataFrame:
    """Return the cells whose ``value`` matches a rewrite, with the ``repair`` and its evidence.

    Rewrites learnt from other columns apply only if they just rearrange the value: the repair has
    the same length, letters and digits, and the value has no possible thousands separator.
    """

    def sorted_alphanumerics(text: str) -> Column:
        return F.sort_array(
            F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]"), 0)
        )

    key = ["sheet", "column_name", "value"]
    values = checkpoint(_with_scopes(cells.select(*key).distinct(), schemas))
    is_permutation = (F.length("value") == F.length("repair")) & (
        sorted_alphanumerics("value") == sorted_alphanumerics("repair")
    )
    is_permutation &= ~F.col("value").rlike(_THOUSANDS_SEPARATOR_PATTERN)
    candidates = join_lookup(
        values, apply_rewrites(values, rewrites), ["scope", "value"], "inner"
    )
    best = max_row_per_key(
        candidates.filter((F.col("is_own") == 1) | is_permutation), key, ["is_own"]
    )
    return join_lookup(
        cells, best.select(*key, "repair", *_EVIDENCE_COLUMNS), key, "inner"
    )


def _revalidate_proposals(
    raw_sheets: Sheets, proposals: DataFrame, standards: Standards
) -> DataFrame:
    """Apply the proposals, revalidate the affected rows and return the findings with no repair."""
    repairs = proposals.select(*CELL_KEY, "repair").distinct()
    patched = {}
    for tab, rows in with_stored_repairs(raw_sheets, repairs).items():
        affected = rows if tab == "observatory" else rows.filter(F.isnotnull(REPAIRS))
        patched[tab] = checkpoint(overwrite_cells(affected).drop(REPAIRS))
    return standards.check(clean_sheets(patched)).filter(~has_repair())


def learn_repair_rewrites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Use learnt rewrites to propose repairs for the current findings that have none.

    The rows are revalidated with the proposals applied, and a proposal is kept only if its cell
    then needs no manual fix. Publishes ``proposals`` and ``rewrites``; no sheet is modified.
    """
    standards = standards or Standards.read(spark, data_dir, output_dir)
    log = read_table(spark, data_dir, "finding_log")
    current_findings = standards.check(read_cleaned_sheets(spark, data_dir))
    unrepaired = current_findings.filter(~has_repair() & F.isnotnull("value")).select(
        *ISSUE_KEY, "value"
    )

    with publish(spark, output_dir, "learn_repair_rewrites") as edition:
        rewrites, findings = run_concurrently(
            spark,
            lambda: edition.write(
                "rewrites", learn_rewrites_from_log(log, standards.schemas)
            ),
            lambda: checkpoint(unrepaired),
        )
        proposals = checkpoint(propose_repairs(findings, rewrites, standards.schemas))
        failed = _revalidate_proposals(
            read_sheets(spark, data_dir), proposals, standards
        )
        return edition.write("proposals", anti_join(proposals, failed, CELL_KEY))
