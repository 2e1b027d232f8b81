"""Test custom rules, custom data types and the options of the built-in rules."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_multiset, create_df, make_sheet_row
from tidecheck.functions.datatypes import BUILT_IN_TYPES, is_number
from tidecheck.operators.catalog import DeclaredColumn, SheetSchemas
from tidecheck.operators.cleaning import clean_sheets
from tidecheck.operators.repairs import overwrite_cells, with_run_repairs
from tidecheck.operators.rules import CellRule, TableRule
from tidecheck.operators.schema_checks import build_schema_rules
from tidecheck.operators.validation import validate
from tidecheck.plans.validation import rulebook
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources.tables import SCHEMAS


def column(name, *values):
    return [
        make_sheet_row(row_no, **{name: value})
        for row_no, value in enumerate(values, start=1)
    ]


def make_clean_sheets(spark, **tabs):
    return clean_sheets(
        {tab: create_df(spark, tabs[tab], SCHEMAS[f"{tab}_rows"]) for tab in tabs}
    )


def make_notes_catalog(spark, data_type):
    entry = (1, "water", "sampling", "notes", data_type, "optional")
    return create_df(spark, [entry], SCHEMAS["schema_catalog"])


def get_flagged_rows(sheets, rules):
    return sorted(row.row_no for row in validate(sheets, rules).collect())


def test_rulebook_has_nineteen_distinct_rule_names():
    assert len({rule.name for rule in rulebook.logsheet_rules()}) == 19


def test_depths_can_be_compared_as_text(spark):
    sheets = make_clean_sheets(
        spark,
        sampling=column("depth", "9", "100", "50.0"),
        observatory=column("tot_depth_water_col", None, "50", "1"),
    )
    assert get_flagged_rows(sheets, rulebook.depth_rules()) == [2]
    assert get_flagged_rows(sheets, rulebook.depth_rules(as_text=True)) == [1, 3]


def test_equal_dates_fail_only_when_strict(spark):
    same_day_row = make_sheet_row(1, ship_date="2021-06-08", arr_date_hq="2021-06-08")
    sheets = make_clean_sheets(spark, sampling=[same_day_row])
    assert get_flagged_rows(sheets, rulebook.date_order_rules()) == []
    assert get_flagged_rows(sheets, rulebook.date_order_rules(strict=True)) == [1]


def test_catalog_supports_custom_type_validated_by_pandas_udf(spark):
    @F.pandas_udf("boolean")
    def is_uppercase(values: pd.Series) -> pd.Series:
        return values.str.isupper()

    spark.udf.register("is_shouted", is_uppercase)
    custom_types = {"shouted": "is_shouted({})".format}
    schemas = SheetSchemas.from_catalog(
        make_notes_catalog(spark, "Shouted"), custom_types
    )
    sheets = make_clean_sheets(spark, sampling=column("notes", "OK", "ok", None))
    assert get_flagged_rows(sheets, build_schema_rules(schemas, sheets)) == [2]
    assert "shouted" not in BUILT_IN_TYPES


def test_unknown_types_are_logged_and_pass_validation(spark, caplog):
    schemas = SheetSchemas.from_catalog(make_notes_catalog(spark, "mystery"))
    assert "ws.notes" in caplog.text and "mystery" in caplog.text
    assert (
        Standards(schemas)
        .check(make_clean_sheets(spark, sampling=column("notes", "x")))
        .count()
        == 0
    )


def test_built_in_type_cannot_be_overridden():
    with pytest.raises(ValueError, match="exists already"):
        SheetSchemas(()).with_type("xsd:date", is_number)


def test_supports_special_characters_in_column_names(spark):
    name = "it's `a.b` c"
    df = create_df(spark, column("notes", " x "), SCHEMAS["sampling_rows"])
    sheets = clean_sheets({"sampling": df.withColumnRenamed("notes", name)})
    schemas = SheetSchemas((DeclaredColumn("ws", name, "xsd:date", False),))
    findings_df = Standards(schemas).check(sheets)
    assert_same_rows(
        to_multiset(findings_df.select("column_name", "value")), [(name, "x")]
    )


def test_table_rule_missing_required_columns_raises(spark):
    sheets = make_clean_sheets(spark, sampling=column("notes", "x"))
    with pytest.raises(ValueError, match="column_name"):
        validate(sheets, [TableRule("careless", lambda tables: tables["sampling"])])


@pytest.mark.parametrize("with_table_rule", [False, True])
def test_last_rule_with_a_repair_takes_precedence(spark, with_table_rule):
    def flag_second_row(tables):
        literals = {
            "sheet": "ws",
            "column_name": "notes",
            "diagnosis": "odd",
            "repair": "table",
        }
        row_df = tables["sampling"].where("row_no = 2").select("site_id", "row_no")
        return row_df.withColumns(
            {name: F.lit(value) for name, value in literals.items()}
        )

    rules = [
        CellRule(
            "first",
            "sampling",
            "notes",
            "notes IS NOT NULL",
            "odd",
            repair="upper(notes)",
        ),
        CellRule("second", "sampling", "notes", "notes = 'c'", "odd", repair="'A'"),
        CellRule("empty", "sampling", "notes", "notes IS NOT NULL", "odd", repair="''"),
        *[TableRule("table", flag_second_row)] * with_table_rule,
    ]
    sheets = make_clean_sheets(spark, sampling=column("notes", *"abc"))
    repaired_df = with_run_repairs(sheets, rules, validate(sheets, rules))["sampling"]
    expected = [(1, "A"), (2, "table" if with_table_rule else "B"), (3, "A")]
    assert_same_rows(
        to_multiset(overwrite_cells(repaired_df).select("row_no", "notes")), expected
    )
