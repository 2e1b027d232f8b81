"""Readers for logsheets and the catalog as plain CSV files in a site's own folder layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.sources.text_formats import scan_csv

# Maps catalog CSV headers to catalog table column names.
CATALOG_COLUMN_MAPPING = {
    "LogsheetType": "logsheet_type",
    "LogsheetTab": "logsheet_tab",
    "LogsheetColumnTitle": "logsheet_column_title",
    "DataTypeOut": "data_type_out",
    "Requirement": "requirement",
    "BaseURI": "base_uri",
}


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV file as a catalog table, ignoring unmapped columns."""
    columns = (
        F.col(source).alias(target) for source, target in CATALOG_COLUMN_MAPPING.items()
    )
    return scan_csv(spark, path).select(F.col("row_no").alias("entry_no"), *columns)


def scan_folders(spark: SparkSession, folder_glob: str) -> DataFrame:
    """Read the CSV files in folders matching a glob as pushed files, without a ``site_id``.

    ``folder`` is each file's parent directory, and ``pushed_at`` is the file's modification time.
    """
    return spark.read.load(
        folder_glob, "binaryFile", pathGlobFilter="*.csv"
    ).selectExpr(
        "xxhash64(path) AS file_id",
        "regexp_replace(path, '/[^/]*$', '') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "cast(modificationTime AS timestamp_ntz) AS pushed_at",
        "make_valid_utf8(string(content)) AS content",
    )
