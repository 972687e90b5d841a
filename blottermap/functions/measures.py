"""Totals, rates and statistics that return null, rather than NaN or an error, when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences beyond this many decimal places are floating-point noise caused by summation order.
SIGNIFICANT_DECIMALS = 9
RELATIVE_TOLERANCE = 1e-13


def offense_total() -> Column:
    """Aggregate: sum ``offense_count``, treating null (unparseable) counts as 0."""
    return F.sum(F.coalesce("offense_count", F.lit(0)))


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero after removing floating-point noise. Return a bigint if ``decimals`` is 0."""
    rounded = F.round(F.round(value, SIGNIFICANT_DECIMALS), decimals)
    return rounded.cast("bigint") if decimals == 0 else rounded


def rate_per_thousand(total: Column, population: Column) -> Column:
    """Return offenses per 1,000 residents, or null if the population is missing or not positive."""
    return F.when(population > 0, 1000.0 * total / population)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change to one decimal place, or null if the previous value is null or 0."""
    return round_half_away(F.try_divide(100.0 * (current - previous), previous), 1)


def varies(value: Column) -> Column:
    """Aggregate: check whether the values differ by more than floating-point noise."""
    low, high = F.min(value), F.max(value)
    return high - low > RELATIVE_TOLERANCE * F.greatest(F.abs(low), F.abs(high))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: return Pearson's r over non-null pairs, or null for fewer than two pairs or a constant column.

    On a constant column, the built-in ``corr`` fails in ANSI mode or returns a spurious value from rounding noise.
    """
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(
        varies(F.when(y.isNotNull(), x)) & varies(F.when(x.isNotNull(), y)), r
    )


def padded_sum_of_squares(
    count: Column, mean: Column, variance: Column, length: int
) -> Column:
    """Compute the sum of squared deviations of a series zero-padded to ``length`` values.

    ``count``, ``mean`` and ``variance`` (population variance) describe the unpadded values, so the zeros never need
    to be materialized as rows. The result is exactly 0 for a constant series.
    """
    between_group_term = F.try_divide(mean * mean * (length - count), F.lit(length))
    return F.coalesce(count * (variance + between_group_term), F.lit(0.0))
