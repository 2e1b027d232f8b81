"""Logsheet naming conventions and the keys that identify rows and cells.

A *sheet* is one site's spreadsheet for a habitat and a tab; its *alias* is their two initials. Each
tab has one *row table* that holds the sheets of all sites and habitats. Its columns are the row
key followed by the *cell* columns.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.quoting import literal, quoted

HABITATS = ("sediment", "water")
TABS = ("measured", "observatory", "sampling")
SHEETS = {habitat[0] + tab[0]: (habitat, tab) for habitat in HABITATS for tab in TABS}
FILE_NAMES = {alias: f"{habitat}_{tab}.csv" for alias, (habitat, tab) in SHEETS.items()}

# Keys within a single row table.
SITE_HABITAT_KEY = ("site_id", "habitat")
ROW_KEY = (*SITE_HABITAT_KEY, "row_no")
SAMPLE_KEY = (*SITE_HABITAT_KEY, "source_mat_id")

# Keys across all row tables.
SHEET_KEY = ("site_id", "sheet")
SHEET_ROW_KEY = (*SHEET_KEY, "row_no")
CELL_KEY = (*SHEET_ROW_KEY, "column_name")
ISSUE_KEY = (*CELL_KEY, "rule_name")

# Cell columns of the network's standard sheets. Row tables and files may have extra columns.
STANDARD_CELL_COLUMNS = {
    "measured": (
        "source_mat_id biomass chem_administration ph temperature salinity oxygen cell_count"
    ).split(),
    "observatory": (
        "so_id wa_id tot_depth_water_col latitude longitude region_uri contact_name contact_orcid "
        "organization_edmoid env_broad_biome env_local"
    ).split(),
    "sampling": (
        "source_mat_id collection_date samp_start depth replicate comm_samp size_frac size_frac_up "
        "samp_store_date ship_date arr_date_hq ship_date_seq arr_date_seq tax_id scientific_name "
        "sampl_person sampl_person_orcid store_person store_person_orcid other_person "
        "other_person_orcid env_material failure protocol_uri notes"
    ).split(),
}

# Columns of the measured tab that describe water properties.
MEASUREMENT_COLUMNS = ("ph", "temperature", "salinity", "oxygen")

Sheets = Mapping[str, DataFrame]
"""Row tables keyed by tab."""


def get_cell_columns(df: DataFrame) -> list[str]:
    """Return all columns except the row key, ``received_at`` and ``_``-prefixed helper columns."""
    metadata_columns = (*ROW_KEY, "received_at")
    return [
        name
        for name in df.columns
        if name not in metadata_columns and not name.startswith("_")
    ]


def cell_array(column_names: Iterable[str]) -> str:
    """Build a SQL expression that combines the given cell columns into a string array."""
    return f"cast(array({', '.join(map(quoted, column_names))}) AS array<string>)"


def map_cells(df: DataFrame, build_expr: Callable[[str], str]) -> DataFrame:
    """Replace each cell column with the SQL expression ``build_expr`` returns for its name."""
    cell_exprs = {
        name: f"{build_expr(name)} AS {quoted(name)}" for name in get_cell_columns(df)
    }
    return df.selectExpr(*(cell_exprs.get(name, quoted(name)) for name in df.columns))


def decode(key_expr: str, lookup: Mapping[str, str]) -> Column:
    """Look up a SQL expression in a small static map; unknown keys return null."""
    return F.expr(f"cast({literal(lookup)} AS map<string, string>)[{key_expr}]")


def sheet_alias(tab: str) -> Column:
    """Build the ``sheet`` alias column for a tab's row table."""
    return F.expr(f"concat(left(habitat, 1), {literal(tab[0])}) AS sheet")


def sheet_row_key_columns(tab: str) -> list[Column | str]:
    """Return the ``SHEET_ROW_KEY`` columns for a tab's row table."""
    return ["site_id", sheet_alias(tab), "row_no"]


def habitat_from_alias(alias: str) -> Column:
    """Return the habitat for an alias's first letter, or null if it is unknown."""
    return decode(
        f"substr({alias}, 1, 1)", {habitat[0]: habitat for habitat in HABITATS}
    )


def tab_from_alias(alias: str) -> Column:
    """Return the tab for an alias's second letter, or null if it is unknown."""
    return decode(f"substr({alias}, 2, 1)", {tab[0]: tab for tab in TABS})


def alias_from_file_name(file_name: str = "file_name") -> Column:
    """Return the sheet alias for a file name, or null if it is not a sheet file."""
    return decode(file_name, {name: alias for alias, name in FILE_NAMES.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
