"""Closed-form statistics and deterministic sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike, as_column


def deterministic_uniform(identifier: ColumnLike, seed: int = 0) -> Column:
    """Hash an ID to a uniform value from 0 to 1 that, unlike `rand`, is stable on any run or retry."""
    return F.xxhash64(identifier, F.lit(seed)) / 2.0**64 + 0.5


def coefficient_of_variation(value: ColumnLike) -> Column:
    """Compute a group's sample standard deviation divided by its mean; null for a single value."""
    return F.try_divide(F.stddev_samp(value), F.avg(value))


def correlation(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute a group's Pearson correlation; null for a constant series, where `corr` fails."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = F.stddev_samp(left) * F.stddev_samp(right)
    return F.when(both_vary, F.try_divide(F.covar_samp(left, right), stddev_product))


def wilson_interval(
    successes: ColumnLike, trials: ColumnLike, z: float
) -> tuple[Column, Column]:
    """Return a proportion's lower and upper Wilson score bounds, exactly 0 and 1 at the extremes."""
    k, n = as_column(successes), as_column(trials)
    centre = (k + z * z / 2) / (n + z * z)
    margin = z * F.sqrt(k / n * (n - k) + z * z / 4) / (n + z * z)
    return (
        F.when(k == 0, 0.0).otherwise(centre - margin),
        F.when(k == n, 1.0).otherwise(centre + margin),
    )


def poisson_log_tail(observed: ColumnLike, expected: ColumnLike) -> Column:
    """Return the log of a tight upper bound on the Poisson tail probability P(X >= observed).

    Stirling's formula bounds the first term of the tail, and a geometric series bounds the rest.
    Log space keeps very strong signals distinguishable when their probabilities would underflow.
    """
    n, mean = as_column(observed), as_column(expected)
    log_first_term = n - mean - n * F.log(n / mean) - F.log(2 * math.pi * n) / 2
    log_bound = log_first_term + F.log((n + 1) / (n + 1 - mean))
    return F.when(n > mean, F.least(log_bound, F.lit(0.0))).otherwise(0.0)
