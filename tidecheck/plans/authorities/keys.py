"""Extract the lookup keys referenced by the sheets and find those with no known name."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.layout import Sheets
from tidecheck.operators.cleaning import clean_rows
from tidecheck.operators.rules import NamePair
from tidecheck.operators.validation import AUTHORITY_KEY, extract_complete_name_entries
from tidecheck.plans.authorities.names import PERSON, TAXON, read_names
from tidecheck.sources.editions import Edition
from tidecheck.sources.tables import read_rows

# Authority id columns, each paired with its name column.
TAXON_PAIR = NamePair(TAXON, "sampling", "tax_id", "scientific_name")
PERSON_PAIRS = (
    NamePair(PERSON, "observatory", "contact_orcid", "contact_name"),
    NamePair(PERSON, "sampling", "other_person_orcid", "other_person"),
    NamePair(PERSON, "sampling", "sampl_person_orcid", "sampl_person"),
    NamePair(PERSON, "sampling", "store_person_orcid", "store_person"),
)
ALL_PAIRS = (TAXON_PAIR, *PERSON_PAIRS)

_log = logging.getLogger(__name__)


def read_name_pairs(
    spark: SparkSession, data_dir: str, pairs: Sequence[NamePair]
) -> Sheets:
    """Read and clean the row tables, pruning their cell columns to those of the given pairs."""
    columns_by_tab: dict[str, list[str]] = {}
    for pair in pairs:
        columns_by_tab.setdefault(pair.tab, []).extend(
            (pair.id_column, pair.name_column)
        )
    return {
        tab: clean_rows(read_rows(spark, data_dir, tab, columns))
        for tab, columns in columns_by_tab.items()
    }


def get_referenced_keys(
    sheets: Sheets, pairs: Sequence[NamePair] = ALL_PAIRS
) -> DataFrame:
    """Return each id entered with a name in cleaned sheets, with its ``uses`` and ``sites`` counts."""
    return (
        extract_complete_name_entries(sheets, pairs)
        .groupBy(*AUTHORITY_KEY)
        .agg(F.count("*").alias("uses"), F.count_distinct("site_id").alias("sites"))
    )


def find_unresolved_keys(keys: DataFrame, names: DataFrame) -> DataFrame:
    """Return the keys that have no name, with the ``reason`` and the time of the last fetch."""
    reason = F.when(F.isnull("last_fetched_at"), "never fetched").otherwise(
        "no usable answer"
    )
    return (
        keys.join(names, list(AUTHORITY_KEY), "left")
        .filter(F.isnull("name"))
        .select(*keys.columns, reason.alias("reason"), "last_fetched_at")
    )


def log_unresolved_people(edition: Edition, sheets: Sheets, names: DataFrame) -> None:
    """Write ids whose names could not be validated to ``unresolved_person_ids``, and warn if any."""
    table = "unresolved_person_ids"
    unresolved = edition.write(
        table, find_unresolved_keys(get_referenced_keys(sheets, PERSON_PAIRS), names)
    )
    if count := unresolved.count():
        _log.warning(
            "%d person ids have no official name; see %s", count, edition.path(table)
        )


def distinct_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct taxon and person ids that the rules need to look up."""
    return get_referenced_keys(read_name_pairs(spark, data_dir, ALL_PAIRS))


def unresolved_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referenced ids that were never fetched or have no response containing a name."""
    return find_unresolved_keys(
        distinct_lookup_keys(spark, data_dir), read_names(spark, data_dir)
    )
