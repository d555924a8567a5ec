"""Per-cat Huber regression that scales to any number of points per cat."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    first,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from boxwatch.functions.fits import fit_huber_regression
from boxwatch.operators.joins import lookup_join
from boxwatch.sources.scratch import materialize

_RESULT_COLUMNS = ["cat_id", "n_readings", "slope", "intercept", "loss"]


def huber_lines(
    readings: DataFrame,
    delta: float,
    min_distinct_x: int,
    tolerance: float = 5e-4,
    task_limit: int = 100_000,
) -> DataFrame:
    """Regress `y` on `x` per cat. The loss is quadratic for residuals up to `delta` and linear beyond it.

    Each fit's loss is guaranteed to be within a relative `tolerance` of the minimum.
    Cats with up to `task_limit` distinct points are fitted in a single task. The rest use the same
    method, iteratively reweighted least squares (IRLS), with one distributed aggregation per iteration.
    """
    points = materialize(
        readings.groupBy("cat_id", "x", "y").agg(count("*").alias("n")), "points"
    )
    group_sizes = points.groupBy("cat_id").agg(
        count("*").alias("size"), avg("x").alias("pivot")
    )
    large_groups = group_sizes.filter(col("size") > task_limit).drop("size")
    if large_groups.isEmpty():
        return _fit_single_task(points, delta, min_distinct_x, tolerance)
    points_with_pivot = lookup_join(
        points, materialize(large_groups, "large-cats"), ["cat_id"], "left"
    )
    small_group_fits = _fit_single_task(
        points_with_pivot.filter(col("pivot").isNull()),
        delta,
        min_distinct_x,
        tolerance,
    )
    large_group_points = materialize(
        points_with_pivot.dropna(subset="pivot"), "large-points"
    )
    return small_group_fits.unionByName(
        _fit_distributed(large_group_points, delta, min_distinct_x, tolerance)
    )


def _fit_single_task(
    points: DataFrame, delta: float, min_distinct_x: int, tolerance: float
) -> DataFrame:
    return (
        points.groupBy("cat_id")
        .agg(
            collect_list(struct("x", "y", "n")).alias("points"),
            F.sum("n").alias("n_readings"),
        )
        .filter(size(array_distinct("points.x")) >= min_distinct_x)
        .withColumn(
            "line", fit_huber_regression(sort_array("points"), delta, tolerance)
        )
        .select("cat_id", "n_readings", "line.*")
    )


def _fit_distributed(
    points: DataFrame, delta: float, min_distinct_x: int, tolerance: float
) -> DataFrame:
    """Run IRLS to convergence, tracking each cat's `current` fit and the `earlier` fit whose residuals weighted it."""
    null_fit = lit(None).cast("struct<slope: double, level: double>")
    initial_state = (
        points.groupBy("cat_id")
        .agg(count_distinct("x").alias("distinct_x"))
        .filter(col("distinct_x") >= min_distinct_x)
        .select("cat_id", null_fit.alias("earlier"), null_fit.alias("current"))
        .withColumn("earlier_loss", lit(None).cast("double"))
    )
    converged, pending = [], initial_state
    while not converged or not pending.isEmpty():
        fits = materialize(
            _run_irls_iteration(
                lookup_join(points, pending, ["cat_id"]), delta, tolerance
            ),
            "lines",
        )
        converged.append(fits.filter(~col("goes_on")).select(_RESULT_COLUMNS))
        pending = (
            fits.filter("goes_on")
            .select("cat_id", "current", "next", "loss")
            .toDF(*initial_state.columns)
        )
    return reduce(DataFrame.unionByName, converged)


def _run_irls_iteration(points: DataFrame, delta: float, tolerance: float) -> DataFrame:
    """Check each cat's current fit for convergence and compute the next. `level` is the fitted value at `pivot`."""
    x, y = col("x") - col("pivot"), col("y")

    def abs_residual(fit: str) -> Column:
        return F.abs(y - col(fit)["level"] - col(fit)["slope"] * x)

    def huber_weight(fit: str) -> Column:
        return delta / greatest(abs_residual(fit), lit(delta))

    def total(value: Column) -> Column:
        return F.sum(col("n") * value)

    def weighted_mean(value: Column) -> Column:
        return total(huber_weight("current") * value) / total(huber_weight("current"))

    residual = abs_residual("current")
    influence = huber_weight("earlier") * abs_residual("current")
    loss = total(
        when(residual <= delta, residual * residual / 2).otherwise(
            delta * (residual - delta / 2)
        )
    )
    scale = delta / greatest(F.max(influence), lit(delta))
    lower_bound = (
        scale * total(influence * residual)
        - scale * scale * total(influence * influence) / 2
    )
    has_converged = (loss <= lower_bound * (1 + tolerance)) | (
        loss >= first("earlier_loss")
    )
    slope = (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)) / (
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x)
    )
    return points.groupBy("cat_id", "pivot", "current").agg(
        F.sum("n").alias("n_readings"),
        col("current.slope").alias("slope"),
        (col("current.level") - col("current.slope") * col("pivot")).alias("intercept"),
        loss.alias("loss"),
        (~has_converged.eqNullSafe(True)).alias("goes_on"),
        struct(
            slope.alias("slope"),
            (weighted_mean(y) - slope * weighted_mean(x)).alias("level"),
        ).alias("next"),
    )
