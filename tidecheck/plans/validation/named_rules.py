"""Standalone jobs, one for each group of named rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidecheck.layout import ISSUE_KEY
from tidecheck.operators.cleaning import clean_sheets
from tidecheck.operators.rules import CellRule
from tidecheck.operators.validation import validate
from tidecheck.plans.authorities.keys import (
    PERSON_PAIRS,
    TAXON_PAIR,
    log_unresolved_people,
    read_name_pairs,
)
from tidecheck.plans.authorities.names import PERSON, TAXON, read_names
from tidecheck.plans.validation import rulebook
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_rows

RULE_COLUMNS = (*ISSUE_KEY, "value", "diagnosis", "extended_diagnosis")

# Read all columns, since detecting a blank row requires every one of its cells.
_ALL_HABITATS = None


def _run(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[CellRule],
    **cells: Sequence[str] | None
) -> DataFrame:
    """Run rules on the given columns of each tab. Include ``repair`` if any rule defines one."""
    sheets = {
        tab: read_rows(spark, data_dir, tab, columns) for tab, columns in cells.items()
    }
    repair_columns = ["repair"] if any(rule.repair for rule in rules) else []
    return validate(clean_sheets(sheets), rules).select(*RULE_COLUMNS, *repair_columns)


def rule_measured_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find biomass and chemical administration cells that do not match their required pattern."""
    rules = rulebook.pattern_rules()
    return _run(spark, data_dir, rules, measured=[rule.column for rule in rules])


def rule_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipping and arrival dates that are earlier than the preceding custody step."""
    return _run(
        spark,
        data_dir,
        rulebook.date_order_rules(),
        sampling=rulebook.CUSTODY_DATE_COLUMNS,
    )


def rule_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sediment samples whose community is not one of the four allowed values."""
    return _run(spark, data_dir, rulebook.community_rules(), sampling=["comm_samp"])


def rule_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose depth exceeds their site's water column depth."""
    return _run(
        spark,
        data_dir,
        rulebook.depth_rules(),
        sampling=["depth"],
        observatory=_ALL_HABITATS,
    )


def rule_depth_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the depth rule with string comparison, to reconcile reports produced that way."""
    rules = rulebook.depth_rules(as_text=True)
    return _run(spark, data_dir, rules, sampling=["depth"], observatory=_ALL_HABITATS)


def rule_sample_id(
    spark: SparkSession, data_dir: str, id_prefix: str = rulebook.DEFAULT_ID_PREFIX
) -> DataFrame:
    """Find sample ids that are missing or differ from the id derived from row and observatory."""
    rules = rulebook.sample_id_rules(id_prefix)
    return _run(
        spark, data_dir, rules, sampling=_ALL_HABITATS, observatory=_ALL_HABITATS
    )


def rule_taxon_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scientific names that do not match the taxonomy, and incomplete id/name pairs."""
    sheets = read_name_pairs(spark, data_dir, [TAXON_PAIR])
    official_names = read_names(spark, data_dir, [TAXON])
    return validate(sheets, rulebook.taxon_rules(), official_names).select(
        *RULE_COLUMNS
    )


def rule_person_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find names that do not match the registry, and ids without a name. Log unresolved ids."""
    sheets = read_name_pairs(spark, data_dir, PERSON_PAIRS)
    official_names = stage(read_names(spark, data_dir, [PERSON]))
    with publish(spark, output_dir, "rule_person_name") as edition:
        log_unresolved_people(edition, sheets, official_names)
    return validate(sheets, rulebook.person_rules(), official_names).select(
        *RULE_COLUMNS
    )


def rule_organization_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every list of organisation ids, with the matching URIs as the repair if possible."""
    return _run(
        spark,
        data_dir,
        rulebook.organization_rules(),
        observatory=["organization_edmoid"],
    )


def rule_environment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every list of environment terms, with the matching URIs as the repair if possible."""
    return _run(spark, data_dir, rulebook.environment_rules(), **rulebook.TERM_COLUMNS)
