"""Iterative fitting algorithms as Arrow UDFs over one small array per cat or account.

Spark collects the arrays in a single shuffle and all iterations run inside the task, which avoids
a shuffle per iteration. Each UDF is vectorized over a batch: it flattens the arrays and tracks
each element's source row with a group index, so there is no Python loop over cats or accounts.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from boxwatch.functions.stats import MILLION, ROUNDING_ERROR

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HUNDREDTH = MILLION // 100


def sigma_clipped_stats(weight_counts: Column, multiplier: float) -> Column:
    """Drop weights beyond `multiplier` standard deviations until convergence, and summarize the rest.

    `weight_counts` is an array of structs with `weight` and its count `n`.
    """

    @arrow_udf(
        "n_readings long, n_kept long, rounds int, mean_weight double, min_weight double, max_weight double"
    )
    def sigma_clip_udf(weight_lists: pa.Array) -> pa.Array:
        group_idx, (weight, n) = _flatten(weight_lists, "weight", "n")
        starts = _group_starts(group_idx)
        inlier_counts = n.copy()
        iterations = np.zeros(len(weight_lists), np.int32)
        while True:
            count = np.add.reduceat(inlier_counts, starts)
            mean = np.add.reduceat(inlier_counts * weight, starts) / count
            distance = np.abs(weight - mean[group_idx])
            stddev = np.sqrt(
                np.add.reduceat(inlier_counts * distance**2, starts)
                / np.maximum(count - 1, 1)
            )
            threshold = multiplier * stddev + ROUNDING_ERROR * (np.abs(mean) + stddev)
            is_outlier = (inlier_counts > 0) & (distance > threshold[group_idx])
            if not is_outlier.any():
                break
            inlier_counts[is_outlier] = 0
            iterations += np.logical_or.reduceat(is_outlier, starts)
        inlier_weights = np.where(inlier_counts > 0, weight, np.nan)
        return _to_struct_array(
            n_readings=np.add.reduceat(n, starts),
            n_kept=count,
            rounds=iterations,
            mean_weight=mean,
            min_weight=np.fmin.reduceat(inlier_weights, starts),
            max_weight=np.fmax.reduceat(inlier_weights, starts),
        )

    return sigma_clip_udf(weight_counts)


def refine_centroids(
    cats: Column, weight_counts: Column, reach: int, max_iterations: int
) -> Column:
    """Run 1-D k-means on the weights, assigning each to the nearest centroid within distance `reach`.

    Stops at convergence or after `max_iterations`. `cats` is an array of (`cat_id`, `centre`) sorted
    by id, and `weight_counts` is an array of (`weight`, `n`). Weights are in millionths. Returns each
    cat's `cat_id`, final `centre` and `n_readings` from the last iteration.
    """

    @arrow_udf("array<struct<cat_id: long, centre: long, n_readings: long>>")
    def refine_centroids_udf(cat_lists: pa.Array, weight_lists: pa.Array) -> pa.Array:
        cat_group, (cat_id, centroid) = _flatten(cat_lists, "cat_id", "centre")
        weight_group, (weight, n) = _flatten(weight_lists, "weight", "n")
        for _ in range(max_iterations):
            labels = _find_nearest_centroid(
                cat_group, centroid, weight_group, weight, reach
            )
            prev_centroid, (centroid, count) = centroid, _update_centroids(
                centroid, labels, weight, n, divisor=1
            )
            if np.array_equal(centroid, prev_centroid):
                break
        return _to_list_array(
            cat_group,
            _to_struct_array(cat_id=cat_id, centre=centroid, n_readings=count),
        )

    return refine_centroids_udf(cats, weight_counts)


def track_bands(cats: Column, weight_counts: Column, n_days: int) -> Column:
    """Track weight bands daily, moving each centroid halfway to the mean of its assigned weights.

    `cats` is an array of (`cat_id`, `centre`, `reach`) sorted by id. `weight_counts` is an array of
    (`weight`, `n`, `day`) sorted by weight, where `day` is zero-based. Weights are in millionths.
    Returns the `centre` in effect and its `n_readings` for each `cat_id` and `day`.
    """

    @arrow_udf("array<struct<cat_id: long, day: long, centre: long, n_readings: long>>")
    def track_bands_udf(cat_lists: pa.Array, weight_lists: pa.Array) -> pa.Array:
        cat_group, (cat_id, centroid, reach) = _flatten(
            cat_lists, "cat_id", "centre", "reach"
        )
        weight_group, (weight, n, day) = _flatten(weight_lists, "weight", "n", "day")
        daily_centroids, daily_counts = np.empty((2, len(centroid), n_days), np.int64)
        for day_idx in range(n_days):
            mask = day == day_idx
            labels = _find_last_containing_band(
                cat_group,
                centroid - reach,
                centroid + reach,
                weight_group[mask],
                weight[mask],
            )
            daily_centroids[:, day_idx] = centroid
            centroid, daily_counts[:, day_idx] = _update_centroids(
                centroid, labels, weight[mask], n[mask], divisor=2
            )
        daily_bands = _to_struct_array(
            cat_id=np.repeat(cat_id, n_days),
            day=np.tile(np.arange(n_days), len(cat_id)),
            centre=daily_centroids.ravel(),
            n_readings=daily_counts.ravel(),
        )
        return _to_list_array(np.repeat(cat_group, n_days), daily_bands)

    return track_bands_udf(cats, weight_counts)


def fit_huber_regression(points: Column, delta: float, tolerance: float) -> Column:
    """Fit a line by minimizing the Huber loss, and return its `slope`, `intercept` and `loss`.

    `points` is an array of structs with `x`, `y` and their count `n`, with at least two distinct `x`.
    Uses iteratively reweighted least squares (IRLS). Each iteration also yields a lower bound on the
    loss from the dual problem; a group converges once its relative duality gap is within `tolerance`.
    """

    @arrow_udf("slope double, intercept double, loss double")
    def fit_huber_udf(point_lists: pa.Array) -> pa.Array:
        group_idx, (x, y, n) = _flatten(point_lists, "x", "y", "n")
        weights, fits = np.ones(len(x)), np.full((3, len(point_lists)), np.inf)
        while len(group_idx):
            active_groups, starts, inverse = np.unique(
                group_idx, return_index=True, return_inverse=True
            )

            def group_sum(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(n * values, starts)

            mean_x = group_sum(weights * x) / group_sum(weights)
            mean_y = group_sum(weights * y) / group_sum(weights)
            dx, dy = x - mean_x[inverse], y - mean_y[inverse]
            slope = group_sum(weights * dx * dy) / group_sum(weights * dx * dx)
            abs_error = np.abs(dy - slope[inverse] * dx)
            loss = group_sum(
                np.where(
                    abs_error <= delta,
                    abs_error**2 / 2,
                    delta * (abs_error - delta / 2),
                )
            )
            dual = weights * abs_error
            dual *= (delta / np.maximum(np.maximum.reduceat(dual, starts), delta))[
                inverse
            ]
            is_active = (
                loss > group_sum(dual * abs_error - dual**2 / 2) * (1 + tolerance)
            ) & (loss < fits[2, active_groups])
            fits[:, active_groups] = slope, mean_y - slope * mean_x, loss
            weights = delta / np.maximum(abs_error, delta)
            group_idx, x, y, n, weights = (
                values[is_active[inverse]] for values in (group_idx, x, y, n, weights)
            )
        return _to_struct_array(slope=fits[0], intercept=fits[1], loss=fits[2])

    return fit_huber_udf(points)


def _find_nearest_centroid(
    cat_group, centroid, weight_group, weight, reach: int
) -> np.ndarray:
    """Return the index of each weight's nearest centroid in its account, or -1 if none is within `reach`.

    Ties resolve to the highest index.
    """
    order = np.argsort(_sort_key(cat_group, centroid), kind="stable")
    sorted_keys = _sort_key(cat_group, centroid)[order]
    is_last_occurrence = np.append(sorted_keys[1:] != sorted_keys[:-1], True)
    order = order[is_last_occurrence]
    sorted_keys = sorted_keys[is_last_occurrence]
    insert_idx = np.searchsorted(sorted_keys, _sort_key(weight_group, weight))
    neighbours = order[np.clip([insert_idx - 1, insert_idx], 0, len(order) - 1)]
    distance = np.where(
        cat_group[neighbours] == weight_group,
        np.abs(weight - centroid[neighbours]),
        reach + 1,
    )
    return np.where(
        distance <= np.minimum(distance.min(axis=0), reach), neighbours, -1
    ).max(axis=0)


def _find_last_containing_band(
    cat_group, lower, upper, weight_group, weight
) -> np.ndarray:
    """Return the index of the last band in the same account that contains each weight, or -1.

    Weights must be sorted. Uses a reverse sparse table: each band is recorded on two blocks of 2^k
    weights that cover it, and each block propagates its maximum band index down to its halves.
    """
    sorted_keys = _sort_key(weight_group, weight)
    start = np.searchsorted(sorted_keys, _sort_key(cat_group, lower), side="left")
    end = np.searchsorted(sorted_keys, _sort_key(cat_group, upper), side="right")
    labels = np.full(len(weight), -1)
    for block_size in (
        2 ** np.arange(int(np.max(end - start, initial=0)).bit_length())[::-1]
    ):
        labels[block_size:] = np.maximum(labels[block_size:], labels[:-block_size])
        band_idx = np.flatnonzero((end - start) // block_size == 1)
        np.maximum.at(
            labels,
            np.append(start[band_idx], end[band_idx] - block_size),
            np.tile(band_idx, 2),
        )
    return labels


def _update_centroids(
    centroid, labels, weight, n, divisor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Move each centroid 1/`divisor` of the way to its cluster mean, rounding to hundredths.

    Returns the updated centroids and the number of readings assigned to each.
    """
    is_assigned = labels >= 0
    cat_idx = labels[is_assigned]
    count = np.zeros_like(centroid)
    residual_sum = np.zeros_like(centroid)
    np.add.at(count, cat_idx, n[is_assigned])
    np.add.at(
        residual_sum,
        cat_idx,
        n[is_assigned] * (weight[is_assigned] - centroid[cat_idx]),
    )
    target = centroid + residual_sum // np.maximum(count * divisor, 1)
    return (
        np.where(
            count > 0, (target + _HUNDREDTH // 2) // _HUNDREDTH * _HUNDREDTH, centroid
        ),
        count,
    )


def _sort_key(group_idx: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Build a (group, weight) sort key, relying on NumPy's lexicographic ordering of complex numbers."""
    return group_idx + 1j * weight


def _flatten(list_array: pa.Array, *fields: str) -> tuple[np.ndarray, list[np.ndarray]]:
    group_idx = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().to_numpy()
    )
    return group_idx, [list_array.flatten().field(name).to_numpy() for name in fields]


def _group_starts(group_idx: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(group_idx, prepend=-1))


def _to_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(group_idx: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(_group_starts(group_idx), len(group_idx)), values
    )
