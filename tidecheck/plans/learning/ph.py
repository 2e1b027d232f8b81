"""Imputation of pH by linear regression on the other readings of the same row."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import is_number
from tidecheck.layout import HABITATS, ROW_KEY
from tidecheck.operators.cleaning import clean_rows
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.sources.tables import read_rows

# The inclusive bounds within which a reading is physically possible.
VALID_RANGES = {
    "temperature": (-5, 45),
    "salinity": (0, 50),
    "oxygen": (0, 20),
    "ph": (0, 14),
}
PREDICTORS = ("temperature", "salinity", "oxygen")

_VARIABLES = (*PREDICTORS, "ph")
_COLLINEARITY_TOLERANCE = 1e-12


def learn_ph_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a least-squares estimate for rows with a missing or invalid pH but valid predictors.

    The fit needs only means and covariances, which come from a single aggregation, so just one row
    per habitat is collected to the driver.
    """
    rows = clean_rows(read_rows(spark, data_dir, "measured", _VARIABLES, spread=True))
    valid_fields = ", ".join(
        f"{_valid_value_or_null(name)} AS {name}" for name in _VARIABLES
    )
    readings = (
        with_column_no_inline(rows, "usable", f"struct({valid_fields})")
        .select(*ROW_KEY, F.col("ph").alias("value"), "usable.*")
        .dropna(subset=list(PREDICTORS))
    )
    estimate = F.lit(None).cast("double")
    training_rows = F.lit(0).cast("bigint")
    for moments in _compute_moments(readings.filter(F.isnotnull("ph"))).collect():
        in_habitat = F.col("habitat") == moments["habitat"]
        estimate = F.when(in_habitat, _fit_linear_model(moments)).otherwise(estimate)
        training_rows = F.when(in_habitat, moments["rows"]).otherwise(training_rows)
    return readings.filter(F.isnull("ph")).select(
        *ROW_KEY,
        "value",
        estimate.alias("estimated_ph"),
        training_rows.alias("training_rows"),
    )


def _valid_value_or_null(name: str) -> str:
    low, high = VALID_RANGES[name]
    number = f"try_cast({name} AS double)"
    return (
        f"if({is_number(name)} AND {number} BETWEEN {low} AND {high}, {number}, NULL)"
    )


def _compute_moments(training: DataFrame) -> DataFrame:
    pairs = combinations_with_replacement(_VARIABLES, 2)
    return (
        training.filter(F.col("habitat").isin(*HABITATS))
        .groupBy("habitat")
        .agg(
            F.count("*").alias("rows"),
            F.array(*map(F.avg, _VARIABLES)).alias("means"),
            F.array(*(F.covar_pop(*pair) for pair in pairs)).alias("covariances"),
        )
    )


def _fit_linear_model(moments: Row) -> Column | None:
    """Return the prediction expression, or None if any predictor is constant or collinear."""
    covariance = np.zeros((len(_VARIABLES),) * 2)
    upper = np.triu_indices_from(covariance)
    covariance[upper] = covariance.T[upper] = moments["covariances"]
    stddev = np.sqrt(covariance.diagonal()[:-1])
    if not stddev.all():
        return None
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
    *predictor_means, mean_ph = moments["means"]
    terms = zip(PREDICTORS, predictor_means, slopes.tolist())
    return sum(
        ((F.col(name) - mean) * slope for name, mean, slope in terms), F.lit(mean_ph)
    )
