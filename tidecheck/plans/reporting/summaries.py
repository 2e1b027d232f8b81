"""Network-wide data quality summaries, computed by revalidating all sheets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecheck.layout import ISSUE_KEY, SHEET_ROW_KEY, get_cell_columns
from tidecheck.operators.cleaning import IS_BLANK
from tidecheck.operators.repairs import has_repair
from tidecheck.operators.rules import CellRule
from tidecheck.plans.validation.rulebook import DEFAULT_ID_PREFIX, logsheet_rules
from tidecheck.plans.validation.stage import Standards, read_cleaned_sheets
from tidecheck.sources.scratch import checkpoint

_CHECKED_ROW_MARKER = "checked row"


def findings_rollup(
    spark: SparkSession, data_dir: str, id_prefix: str = DEFAULT_ID_PREFIX
) -> DataFrame:
    """Count findings, sites and rows by sheet, column and rule, with subtotals and a grand total.

    Distinct counts are exact. Flagging the first finding in each row and each cell turns them into
    sums, so the findings are shuffled once and the rollup levels are built from per-site counts.
    """
    standards = Standards.read(spark, data_dir, rules=logsheet_rules(id_prefix))
    findings = standards.check(read_cleaned_sheets(spark, data_dir))
    rollup_columns = ("sheet", "column_name", "rule_name")
    row_window = Window.partitionBy(*SHEET_ROW_KEY).orderBy("column_name")
    row_no = F.col("row_no")
    detail_level = F.col("detail")
    counts_by_rule = (
        findings.select(*ISSUE_KEY, has_repair().alias("repairable"))
        .withColumn("column_before", F.lag("column_name").over(row_window))
        .groupBy("site_id", *rollup_columns)
        .agg(
            F.count("*").alias("findings"),
            F.count_if("repairable").alias("repairable"),
            F.count(row_no).alias("of_rule"),
            F.count(
                F.when(~F.equal_null("column_before", "column_name"), row_no)
            ).alias("of_cell"),
            F.count(F.when(F.isnull("column_before"), row_no)).alias("of_row"),
        )
    )
    totals = [F.sum(name).alias(name) for name in ("findings", "repairable")]
    distinct_row_count = F.expr(
        "CASE detail WHEN 3 THEN of_rule WHEN 2 THEN of_cell ELSE of_row END"
    )
    return (
        counts_by_rule.withColumn("detail", F.explode(F.lit([0, 1, 2, 3])))
        .withColumns(
            {
                name: F.when(detail_level > i, F.col(name))
                for i, name in enumerate(rollup_columns)
            }
        )
        .groupBy(detail_level, *rollup_columns, "site_id")
        .agg(*totals, F.sum(distinct_row_count).alias("rows"))
        .groupBy(detail_level, *rollup_columns)
        .agg(*totals, F.count("*").alias("sites"), F.sum("rows").alias("flagged_rows"))
    )


def site_quality_scorecard(
    spark: SparkSession, data_dir: str, id_prefix: str = DEFAULT_ID_PREFIX
) -> DataFrame:
    """Rank sites by their share of rows that need no manual fix, and report their worst column.

    An extra marker rule flags every non-blank row, so the validation pass also yields row counts.
    """
    sheets = read_cleaned_sheets(spark, data_dir)
    row_count_rules = (
        CellRule(
            _CHECKED_ROW_MARKER,
            tab,
            get_cell_columns(df)[0],
            f"NOT {IS_BLANK}",
            _CHECKED_ROW_MARKER,
        )
        for tab, df in sheets.items()
    )
    rules = [*logsheet_rules(id_prefix), *row_count_rules]
    findings = Standards.read(spark, data_dir, rules=rules).check(sheets)
    clean_permille = F.expr(
        "int(1000 * (checked_rows - flagged_rows) div checked_rows)"
    )
    scores = checkpoint(
        _count_findings_by_site(findings).withColumn("clean_permille", clean_permille)
    )
    return scores.join(F.broadcast(_ranks(scores)), "clean_permille").select(
        "site_id",
        "checked_rows",
        "flagged_rows",
        "open_findings",
        "clean_permille",
        "site_rank",
        "worst_column",
    )


def _count_findings_by_site(findings: DataFrame) -> DataFrame:
    """Aggregate per site, counting open findings by row and column, and row markers separately."""
    is_open = F.col("rule_name") != _CHECKED_ROW_MARKER
    count_type = F.col("tally")
    count_types = F.when(is_open, F.lit(["row", "column"])).otherwise(
        F.lit([_CHECKED_ROW_MARKER])
    )
    is_row_count = count_type == "row"
    is_column_count = count_type == "column"
    count = F.col("count")
    worst_column = F.min_by(
        "column_name", F.when(is_column_count, F.struct(-count, "column_name"))
    )
    return (
        findings.filter(~has_repair() & F.isnotnull("row_no"))
        .withColumn("tally", F.explode(count_types))
        .groupBy(
            "site_id",
            count_type,
            *(F.when(is_row_count, F.col(name)) for name in ("sheet", "row_no")),
            F.when(is_column_count, F.col("column_name")).alias("column_name"),
        )
        .count()
        .groupBy("site_id")
        .agg(
            F.sum(F.when(count_type == _CHECKED_ROW_MARKER, count)).alias(
                "checked_rows"
            ),
            F.count_if(is_row_count).alias("flagged_rows"),
            F.sum(F.when(is_column_count, count).otherwise(0)).alias("open_findings"),
            worst_column.alias("worst_column"),
        )
    )


def _ranks(scores: DataFrame) -> DataFrame:
    """Rank the distinct scores. There are at most 1,001, which avoids a global sort of sites."""
    higher_scores_window = Window.orderBy(F.desc("clean_permille")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.zeroifnull(F.sum("count").over(higher_scores_window)) + 1
    return (
        scores.groupBy("clean_permille")
        .count()
        .withColumn("site_rank", rank)
        .drop("count")
    )
