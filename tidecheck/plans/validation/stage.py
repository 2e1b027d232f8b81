"""The validation stage: apply the schema checks and named rules to all sheets at once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidecheck.concurrency import run_concurrently
from tidecheck.layout import STANDARD_CELL_COLUMNS, Sheets
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.cleaning import clean_sheets
from tidecheck.operators.reporting import annotate
from tidecheck.operators.rules import Rule
from tidecheck.operators.schema_checks import (
    find_missing_table_columns,
    build_schema_rules,
)
from tidecheck.operators.validation import union_findings, validate
from tidecheck.plans.authorities.fetching import read_fetched_names
from tidecheck.plans.authorities.keys import log_unresolved_people
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.plans.validation.rulebook import logsheet_rules
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_sheets


@dataclass(frozen=True)
class Standards:
    """The schemas, named rules and official names that sheets are validated against.

    ``rule_cells`` maps each tab to the columns of a pushed file that the named rules can read.
    """

    schemas: SheetSchemas
    rules: Sequence[Rule] = ()
    names: DataFrame | None = None
    rule_cells: Mapping[str, Sequence[str]] = field(
        default_factory=STANDARD_CELL_COLUMNS.copy
    )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        rules: Sequence[Rule] | None = None,
    ) -> "Standards":
        """Load the catalog and official names from ``data_dir``. Rules default to the network's.

        Authority responses fetched into ``output_dir`` are included. The names are staged so that
        the responses are parsed only once, however often they are used.
        """
        schemas, official_names = run_concurrently(
            spark,
            lambda: read_schemas(spark, data_dir),
            lambda: stage(read_fetched_names(spark, data_dir, output_dir)),
        )
        return cls(
            schemas, logsheet_rules() if rules is None else rules, official_names
        )

    def check(self, sheets: Sheets) -> DataFrame:
        """Validate cleaned row tables and return all findings."""
        return union_findings(
            validate(
                sheets,
                [*self.rules, *build_schema_rules(self.schemas, sheets)],
                self.names,
            ),
            find_missing_table_columns(self.schemas, sheets),
        )


def read_cleaned_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three row tables and clean them for validation."""
    return clean_sheets(read_sheets(spark, data_dir, spread=True))


def validate_logsheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Validate all sheets with no threshold date filter, then write and return the ``findings``.

    Ids whose names could not be checked are written to ``unresolved_person_ids``.
    """
    standards = standards or Standards.read(spark, data_dir, output_dir)
    sheets = read_cleaned_sheets(spark, data_dir)
    findings = annotate(standards.check(sheets), standards.schemas)
    with publish(spark, output_dir, "validate_logsheets") as edition:
        stored_findings, _ = run_concurrently(
            spark,
            lambda: edition.write("findings", findings),
            lambda: log_unresolved_people(edition, sheets, standards.names),
        )
    return stored_findings.drop("rule_seq")
