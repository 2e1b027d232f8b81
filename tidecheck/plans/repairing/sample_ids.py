"""Correct sample ids from their row values while preserving referential integrity.

The id is the only reference from a measured row to its sample. An id is therefore changed only if
that neither splits the rows that share it nor merges them with others, and the change cascades to
the measured rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import is_date, is_number
from tidecheck.functions.quoting import literal
from tidecheck.functions.text import is_full_match
from tidecheck.layout import (
    ROW_KEY,
    SITE_HABITAT_KEY,
    Sheets,
    sheet_row_key_columns,
    union_all,
)
from tidecheck.operators.cleaning import clean_sheets, drop_blank_rows
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.rules import observatory_field
from tidecheck.operators.validation import with_observatory
from tidecheck.plans.validation.rulebook import (
    COMMUNITIES,
    DEFAULT_ID_PREFIX,
    expected_sample_id_sql,
    sample_id_rules,
)
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_sheets

_CHANGE_COLUMNS = ("status", "old_id", "new_id")


def compute_id_changes(
    sheets: Sheets, id_prefix: str = DEFAULT_ID_PREFIX
) -> dict[str, DataFrame]:
    """Return the ``status``, ``old_id`` and ``new_id`` of the affected rows, keyed by tab.

    Expects cleaned sheets. A sampling row with a wrong or missing id gets the first matching status:

    * ``no target``: an id component is missing or invalid in the row or its observatory;
    * ``shared``: its id is also used by a row that has a different target id, or no target;
    * ``taken``: its target id is the current or target id of a row with a different id;
    * ``corrected``: the id is replaced. Measured rows with the old id get the status ``moved``.
    """
    ids = stage(_with_target_ids(sheets, id_prefix))

    def find_conflicts(
        df: DataFrame, key_col: str, value_col: str, flag_col: str
    ) -> DataFrame:
        """Return the keys that have more than one ``value_col`` value. Nulls compare as equal."""
        value = F.coalesce(value_col, F.lit(""))
        groups = df.dropna(subset=key_col).groupBy(*SITE_HABITAT_KEY, key_col)
        return groups.agg((F.min(value) != F.max(value)).alias(flag_col)).filter(
            flag_col
        )

    old_and_target_ids = ids.withColumn(
        "target", F.explode(F.array_distinct(F.array("old_id", "target")))
    )
    shared_ids = find_conflicts(ids, "old_id", "target", "is_shared")
    taken_ids = find_conflicts(old_and_target_ids, "target", "old_id", "is_taken")
    invalid_ids = join_lookup(
        ids.filter("is_wrong"), shared_ids, [*SITE_HABITAT_KEY, "old_id"]
    )
    status = (
        F.when(F.isnull("target"), "no target")
        .when(F.col("is_shared"), "shared")
        .when(F.col("is_taken"), "taken")
        .otherwise("corrected")
    )
    sample_changes = stage(
        join_lookup(invalid_ids, taken_ids, [*SITE_HABITAT_KEY, "target"])
        .withColumns(
            {"status": status, "new_id": F.when(status == "corrected", F.col("target"))}
        )
        .select(*ROW_KEY, *_CHANGE_COLUMNS)
    )
    id_mapping = (
        sample_changes.select(*SITE_HABITAT_KEY, "old_id", "new_id").dropna().distinct()
    )
    measured = sheets["measured"].selectExpr(
        *ROW_KEY, "'moved' AS status", "source_mat_id old_id"
    )
    measured_changes = join_lookup(
        measured, id_mapping, [*SITE_HABITAT_KEY, "old_id"], "inner"
    )
    return {"sampling": sample_changes, "measured": stage(measured_changes)}


def _with_target_ids(sheets: Sheets, id_prefix: str) -> DataFrame:
    """Return each sampling row's ``old_id``, derived ``target`` id and ``is_wrong`` flag."""
    has_valid_components = f"""
        {is_date("collection_date")} AND {is_full_match("replicate", "[1-9][0-9]*+")} AND if(
            habitat = 'sediment',
            {observatory_field("so_id")} IS NOT NULL
                AND array_contains({literal(COMMUNITIES)}, comm_samp),
            {observatory_field("wa_id")} IS NOT NULL AND {is_number("size_frac_up")}
        )
    """
    rules = sample_id_rules(id_prefix)
    return with_observatory(sheets, "sampling", rules).selectExpr(
        *ROW_KEY,
        "source_mat_id AS old_id",
        f"if({has_valid_components}, {expected_sample_id_sql(id_prefix)}, NULL) AS target",
        f"({' OR '.join(rule.flags() for rule in rules)}) IS TRUE AS is_wrong",
    )


def correct_sample_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = DEFAULT_ID_PREFIX,
) -> DataFrame:
    """Replace wrong or missing sample ids in both samples and measurements, where safe.

    Publishes the cleaned sheets with the new ids as ``corrected/{tab}``, and the result of
    ``compute_id_changes`` as ``changes``. Returns the changes.
    """
    sheets = clean_sheets(read_sheets(spark, data_dir, spread=True))
    changes = compute_id_changes(sheets, id_prefix)
    corrected_sheets = {
        tab: drop_blank_rows(sheets[tab])
        .join(
            df.dropna(subset="new_id").selectExpr(*ROW_KEY, "new_id _id"),
            [*ROW_KEY],
            "left",
        )
        .withColumn("source_mat_id", F.coalesce("_id", "source_mat_id"))
        .drop("_id")
        for tab, df in changes.items()
    }
    change_dfs = (
        df.select(*sheet_row_key_columns(tab), *_CHANGE_COLUMNS)
        for tab, df in changes.items()
    )
    with publish(spark, output_dir, "correct_sample_ids") as output_version:
        output_version.write_sheets("corrected", corrected_sheets)
        return output_version.write("changes", union_all(change_dfs))
