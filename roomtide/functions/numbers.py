"""Numeric expressions that safely handle nulls, NaN and division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    covar_pop,
    floor,
    get,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    log1p,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

# Correlations closer to zero than this are floating-point noise.
CORRELATION_EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def all_finite(columns: Iterable[Column | str]) -> Column:
    return all_of(is_finite(column) for column in columns)


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def is_above(value: Column | str, threshold: float) -> Column:
    """Return ``value > threshold``, or null for NaN, which Spark sorts above every number."""
    return when(~isnan(value), as_column(value) > threshold)


def correlation_from_moments(
    covariance: Column, variance_a: Column, variance_b: Column
) -> Column:
    """Compute Pearson's r, rounding floating-point noise to zero. Null if either variance is zero."""
    coefficient = try_divide(covariance, sqrt(variance_a) * sqrt(variance_b))
    return (
        when(F.abs(coefficient) < CORRELATION_EPSILON, 0.0)
        .when(F.abs(coefficient) > 1, signum(coefficient))
        .otherwise(coefficient)
    )


def pearson(col_a: str, col_b: str) -> Column:
    """Compute the Pearson correlation as an aggregate, or null if either column is constant.

    The columns must be null in the same rows. Spark's built-in ``corr`` is avoided because it
    raises on a constant column in ANSI mode.
    """
    both_vary = (F.min(col_a) < F.max(col_a)) & (F.min(col_b) < F.max(col_b))
    return when(
        both_vary,
        correlation_from_moments(
            covar_pop(col_a, col_b), var_pop(col_a), var_pop(col_b)
        ),
    )


def signed_log(value: Column | str) -> Column:
    """Log-scale values that span many orders of magnitude (e.g. light), preserving sign and order."""
    return signum(value) * log1p(F.abs(value))


def clip(value: Column | str, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def lower_median(value: Column | str) -> Column:
    """Aggregate to the ceil(n/2)-th smallest of n values. For small groups only, e.g. one minute."""
    sorted_values = sort_array(collect_list(value))
    return get(sorted_values, floor((count(value) - 1) / 2).cast("int"))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for fractions between 0 and 1, for counts below 2**60.

    Doubles cannot distinguish adjacent fractions once the denominators exceed about 10**8.
    The key holds the first 120 bits of the quotient, computed by long division in two steps.
    """

    def compute_next_bits(remainder: Column) -> tuple[Column, Column]:
        shifted = remainder.cast("decimal(19,0)") * lit(2**60).cast("decimal(19,0)")
        return call_function("div", shifted, denominator), shifted % denominator

    high_bits, remainder = compute_next_bits(numerator)
    low_bits, _ = compute_next_bits(remainder)
    return struct(high_bits.alias("high"), low_bits.alias("low"))
