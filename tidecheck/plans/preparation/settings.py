"""Site settings that determine which sites and habitats are validated, and up to which date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import to_date
from tidecheck.functions.text import is_non_empty
from tidecheck.layout import (
    HABITATS,
    SHEETS,
    SITE_HABITAT_KEY,
    TABS,
    Sheets,
    decode,
    union_all,
)
from tidecheck.operators.joins import semi_join, anti_join
from tidecheck.sources.tables import read_table

ACCEPTED = "accepted"
ALL_HABITATS = "all"

# Maps each settings error to the plan column that is null when the error applies.
_REQUIRED_COLUMN_BY_ERROR = {"invalid threshold": "threshold", "no habitat": "habitat"}


def _settings_errors() -> list[Column]:
    return [
        F.when(F.isnull(column), error)
        for error, column in _REQUIRED_COLUMN_BY_ERROR.items()
    ]


def plan_runs(settings: DataFrame) -> DataFrame:
    """Build a run plan from each site's settings. Any non-empty logsheet URL enables a habitat."""
    has_sediment, has_water = (
        F.expr(is_non_empty(f"{habitat}_logsheet_url")) for habitat in HABITATS
    )
    habitat = (
        F.when(has_sediment & has_water, ALL_HABITATS)
        .when(has_sediment, "sediment")
        .when(has_water, "water")
    )
    status = F.coalesce(*_settings_errors(), F.lit(ACCEPTED))
    sheets_by_habitat = {
        name: ",".join(name[0] + tab[0] for tab in TABS) for name in HABITATS
    }
    sheets_by_habitat[ALL_HABITATS] = ",".join(SHEETS)
    plan_columns = {"habitat": habitat, "threshold": F.expr(to_date("threshold_date"))}
    return settings.withColumns(plan_columns).select(
        "site_id",
        status.alias("status"),
        *plan_columns,
        decode("habitat", sheets_by_habitat).alias("sheets"),
    )


def _explode_habitats(plans: DataFrame) -> DataFrame:
    habitats = F.when(
        F.col("habitat") == ALL_HABITATS, F.lit(list(HABITATS))
    ).otherwise(F.array("habitat"))
    return plans.select("site_id", F.explode(habitats).alias("habitat"), "threshold")


def get_enabled_habitats(plans: DataFrame) -> DataFrame:
    """Return one row per accepted site and enabled ``habitat``, with the site's ``threshold``."""
    return _explode_habitats(plans.filter(F.col("status") == ACCEPTED))


def get_required_sheets(plans: DataFrame) -> DataFrame:
    """Return one row per site and required ``sheet``, with the site's ``threshold`` if valid."""
    return plans.select(
        "site_id", F.explode(F.split("sheets", ",")).alias("sheet"), "threshold"
    )


def get_loaded_habitats(sheets: Sheets) -> DataFrame:
    """Return the distinct site and habitat pairs present in the row tables."""
    return union_all(df.select(*SITE_HABITAT_KEY) for df in sheets.values()).distinct()


def find_rejected_settings(plans: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return one ``reason`` per settings error, including ``delivered`` sites with no settings."""
    errors = plans.select(
        "site_id", F.explode(F.array(*_settings_errors())).alias("reason")
    ).dropna()
    unconfigured_sites = anti_join(
        delivered.select("site_id").distinct(), plans, ["site_id"]
    )
    return errors.union(unconfigured_sites.withColumn("reason", F.lit("no settings")))


def get_sites_without_rows(plans: DataFrame, loaded_habitats: DataFrame) -> DataFrame:
    """Return the sites whose enabled habitats all lack rows, with that as the ``reason``.

    ``loaded_habitats`` is the result of ``get_loaded_habitats``.
    """
    habitats_with_rows = semi_join(
        _explode_habitats(plans), loaded_habitats, SITE_HABITAT_KEY
    )
    empty_sites = anti_join(
        plans.filter(F.isnotnull("habitat")), habitats_with_rows, ["site_id"]
    )
    return empty_sites.select(
        "site_id", F.lit("no rows in its chosen sheets").alias("reason")
    )


def plan_site_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's status, habitats, threshold date and sheets.

    A site with invalid settings is rejected without affecting the other sites.
    """
    return plan_runs(read_table(spark, data_dir, "site_settings"))
