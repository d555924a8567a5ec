"""Statistical expressions whose outcomes are independent of aggregation order.

Whether an alert fires must not depend on partitioning. Means that get rounded are therefore
summed in fixed point, and comparisons against a standard deviation treat values that differ only
by floating-point error as equal.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

MILLION = 1_000_000

# Relative tolerance for floating-point comparisons.
ROUNDING_ERROR = 1e-12


def next_double(col_name: str) -> Column:
    """Return the smallest double above the value, to convert an inclusive upper bound to an exclusive one.

    See Rump, Zimmermann, Boldo and Melquiond, "Computing predecessor and successor in rounding to
    nearest" (2009).
    """
    step = F.abs(col_name) * math.nextafter(2.0**-53, 1) + math.ulp(0.0)
    return nanvl(col(col_name) + step, col_name)


def to_millionths(col_name: str) -> Column:
    """Convert a column to fixed-point millionths so that it can be summed exactly.

    The result is a double: sums are exact up to 2**53 and only lose precision beyond that,
    whereas a long could overflow and fail the job.
    """
    return rint(col(col_name) * MILLION)


def mean_in_hundredths(total_millionths: Column, count: Column) -> Column:
    """Return the exact mean in whole hundredths, rounding half away from zero; null if there are no values."""
    return F.round(try_divide(total_millionths, count * (MILLION / 100)))


def within_deviations(
    value: Column, mean: Column, stddev: Column, multiplier: Column | float
) -> Column:
    """Check whether the value is within `multiplier` standard deviations of the mean; false if `stddev` is null."""
    threshold = stddev * multiplier + (F.abs(mean) + stddev) * ROUNDING_ERROR
    return coalesce(F.abs(value - mean) <= threshold, lit(False))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the absolute z-score, or null if `stddev` is null or zero."""
    return try_divide(F.abs(value - mean), stddev)


def exceeds_threshold(score: Column, threshold: Column | float) -> Column:
    """Check whether a score exceeds a positive threshold by more than floating-point error."""
    return score > threshold * (1 + ROUNDING_ERROR)


def least_squares_slope(x: Column, y: Column) -> Column:
    """Return an aggregate for the least-squares slope of integer y on integer x, ignoring rows with null y.

    The sums are exact and divided only once, so a slope of exactly 1/2 never evaluates above 0.5.
    The result is null with fewer than two distinct x values.
    """
    x = when(y.isNotNull(), x.cast("long"))
    n, sum_x = F.count(y), F.sum(x)
    return try_divide(
        n * F.sum(x * y) - sum_x * F.sum(y), n * F.sum(x * x) - sum_x * sum_x
    )


def moments(integer_col: str) -> list[Column]:
    """Return the aggregates `n`, `total` and `squares`, which are additive across groups.

    Uses exact decimals, because doubles suffer catastrophic cancellation in the variance of large, similar values.
    """
    value = col(integer_col).cast("decimal(18,0)")
    return [
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    ]


def merge_moments(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregates that merge partial `moments`, within a group or over a window."""
    return [
        (F.sum(name).over(window) if window else F.sum(name)).alias(name)
        for name in ("n", "total", "squares")
    ]


def mean_from_moments() -> Column:
    return try_divide(col("total").cast("double"), "n")


def stddev_from_moments() -> Column:
    """Return the sample standard deviation: null for a single value, and exactly 0 if all values are equal."""
    n, total = col("n"), col("total")
    numerator = try_multiply(n, "squares") - try_multiply(total, total)
    return sqrt(try_divide(numerator.cast("double"), n.cast("double") * (n - 1)))
