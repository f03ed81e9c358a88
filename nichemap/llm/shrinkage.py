"""Empirical Bayes estimates of per-group failure rates under a beta-binomial model.

The `groups` DataFrame has the columns `trials`, `failures` and `prior_mean`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt

# Bounds on the prior strength, in pseudo-trials. The upper bound lets a group with strong evidence of its own
# stand out even when all other groups are alike.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1000.0


def estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength (alpha + beta) from the overdispersion of groups around their prior means.

    Uses the method of moments. With n trials, a group's expected squared standardised residual is
    1 + (n - 1) / (alpha + beta + 1). Each term is divided by n so that a single large group does not dominate.
    """
    trials = col("trials")
    mean = col("prior_mean")
    squared_residual = (col("failures") - trials * mean) ** 2 / (
        trials * mean * (1 - mean)
    )
    informative = groups.where((trials > 1) & (mean > 0) & (mean < 1))
    correlation = informative.agg(
        F.sum((squared_residual - 1) / trials) / F.sum((trials - 1) / trials)
    ).first()[0]
    if not correlation or correlation < 0:
        return STRONGEST_PRIOR
    return min(max(round(1 / correlation - 1, 6), WEAKEST_PRIOR), STRONGEST_PRIOR)


def estimate_pooled_rate(groups: DataFrame) -> float:
    """Return the weighted mean failure rate for use as a common prior mean, or 0 if there are no trials.

    A group's weight grows with its trials but never exceeds 1, so that a single large group does not dominate.
    """
    trials = col("trials")
    rate = F.sum(col("failures") / (trials + 1)) / F.sum(trials / (trials + 1))
    return round(groups.where(trials > 0).agg(rate).first()[0] or 0.0, 12)


def with_posterior(groups: DataFrame) -> DataFrame:
    """Fit the prior, then add each group's posterior mean as `rate` and posterior alpha + beta as `evidence`."""
    prior_strength = estimate_prior_strength(groups)
    evidence = col("trials") + prior_strength
    rate = (col("failures") + prior_strength * col("prior_mean")) / evidence
    return groups.withColumns({"rate": rate, "evidence": evidence})


def lower_bound(z: float) -> Column:
    """Return a lower credible bound for `rate` at `z` standard deviations.

    Uses the Wilson score formula with the beta posterior variance, so the bound stays between 0 and the rate.
    """
    rate = col("rate")
    correction = z**2 / (col("evidence") + 1)
    margin = sqrt(correction * rate * (1 - rate) + correction**2 / 4)
    return greatest((rate + correction / 2 - margin) / (1 + correction), lit(0.0))
