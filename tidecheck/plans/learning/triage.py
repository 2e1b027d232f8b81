"""Prediction of which findings a curator will dismiss as false positives.

The model is logistic, with a base rate per rule and a random effect per site, since some sites'
curators dismiss more than others. It is fitted from one table of counts per site and rule. The
between-site variance is also estimated; if it is zero, the prediction is just the rule's base rate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import to_date_literal
from tidecheck.operators.joins import join_lookup
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_table

FINDING_KEY = ("site_id", "run_at", "sheet", "row_no", "column_name", "rule_name")

# Each rule's rate is smoothed with this many pseudo-observations at the overall rate.
PRIOR_PSEUDOCOUNT = 2

# Caps the site effect, a first-order estimate that overshoots when a rule is rarely dismissed.
MAX_SITE_EFFECT = 5.0


def learn_finding_triage(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01"
) -> DataFrame:
    """Train on reviewed findings before the ``cutoff`` date and score findings on or after it."""
    log = read_table(spark, data_dir, "finding_log")
    is_before_cutoff = F.expr(f"run_at < {to_date_literal(cutoff)}")
    counts = checkpoint(
        log.filter(is_before_cutoff & F.isnotnull("dismissed"))
        .groupBy(*FINDING_KEY)
        .agg(F.bool_or("dismissed").alias("dismissed"))
        .groupBy("site_id", "rule_name")
        .agg(F.count("*").alias("judged"), F.count_if("dismissed").alias("dismissed"))
    )
    dismissed = F.sum("dismissed")
    reviewed = F.sum("judged")
    overall_rate = counts.select(F.coalesce(dismissed / reviewed, F.lit(0.5))).first()[
        0
    ]
    smoothed_rate = (dismissed + PRIOR_PSEUDOCOUNT * overall_rate) / (
        reviewed + PRIOR_PSEUDOCOUNT
    )
    rule_rates = counts.groupBy("rule_name").agg(smoothed_rate.alias("rate"))

    recent = join_lookup(
        log.filter(~is_before_cutoff).select(*FINDING_KEY).distinct(),
        rule_rates,
        ["rule_name"],
    )
    rate = F.coalesce("rate", F.lit(overall_rate))
    scaled_rate = rate * F.exp(F.zeroifnull("effect"))
    return join_lookup(
        recent, _estimate_site_effects(counts, rule_rates), ["site_id"]
    ).select(
        *FINDING_KEY,
        (scaled_rate / (scaled_rate + (1 - rate))).alias("dismiss_probability"),
    )


def _estimate_site_effects(counts: DataFrame, rule_rates: DataFrame) -> DataFrame:
    """Estimate each site's log-odds shift from its excess dismissals, shrunk towards zero."""
    rate, reviewed = F.col("rate"), F.col("judged")
    site_stats = checkpoint(
        join_lookup(counts, rule_rates, ["rule_name"], "inner")
        .groupBy("site_id")
        .agg(
            F.sum(F.col("dismissed") - reviewed * rate).alias("excess"),
            F.sum(reviewed * rate * (1 - rate)).alias("by_chance"),
        )
    )
    residual = F.col("excess")
    binomial_var = F.col("by_chance")
    # A method-of-moments estimate, weighted so that the largest site does not dominate it.
    weight = 1 / (binomial_var + 1) ** 2
    moment_estimate = F.try_divide(
        F.sum(weight * (residual**2 - binomial_var)), F.sum(weight * binomial_var**2)
    )
    between_site_var = site_stats.select(
        F.greatest(moment_estimate, F.lit(0.0))
    ).first()[0]
    effect = between_site_var * residual / (between_site_var * binomial_var + 1)
    clipped = F.signum(effect) * F.least(F.abs(effect), F.lit(MAX_SITE_EFFECT))
    return site_stats.select("site_id", clipped.alias("effect"))
