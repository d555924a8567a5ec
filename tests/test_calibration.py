"""Test the iterative calibration jobs against step-by-step reference implementations using exact fractions."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from boxwatch.operators.robust_lines import huber_lines
from boxwatch.plans import calibration
from tests.building import at, make_cat, weight
from tests.comparing import collect_sorted_rows

ACCOUNTS = range(12)
DAYS = range(-20, 1)


def exact(pounds: float) -> Fraction:
    return Fraction(str(pounds))


def round_to_hundredths(pounds: Fraction) -> Fraction:
    return Fraction(math.floor(pounds * 100 + Fraction(1, 2)), 100)


@pytest.fixture
def households(fleet):
    """Return cats with duplicate, nearby and null weight bands, readings by account and day, and the data folder."""
    rng = random.Random(5)
    centres = [8, 8, 8.5, 9.25, 10, 12, 30, None]
    weight_ranges = [0, 0.3, 1, 1, -1, None]
    cats = [
        make_cat(
            n, "Tom", rng.choice(centres), rng.choice(weight_ranges), n % len(ACCOUNTS)
        )
        for n in range(50)
    ]
    readings = defaultdict(list)
    for _ in range(1500):
        readings[rng.choice(ACCOUNTS[1:]), rng.choice(DAYS)].append(
            round(rng.gauss(9.5, 1.5) * 20) / 20
        )
    log = [
        weight(at(day, "12:00"), w, account=account)
        for (account, day), weights in readings.items()
        for w in weights
    ]
    log += [
        weight(None, 9),
        weight(at(-3), "n/a", account=0),
        weight(at(-3), "9" * 400),
        weight(at(-3), 9, account=99),
    ]
    return cats, readings, fleet(cats=cats, activity_log=log)


def test_recalibration_matches_k_means_with_max_distance(spark, households):
    cats, readings, folder = households
    expected = []
    for account in ACCOUNTS:
        initial = {
            c["cat_id"]: exact(c["avg_weight"])
            for c in cats
            if c["account_id"] == account and c["avg_weight"]
        }
        centres = dict(initial)
        for _ in range(20):
            assigned = defaultdict(list)
            for pounds in (
                exact(pounds) for day in DAYS for pounds in readings[account, day]
            ):
                nearest = min(
                    centres, key=lambda cat_id: (abs(centres[cat_id] - pounds), -cat_id)
                )
                if abs(centres[nearest] - pounds) <= 2:
                    assigned[nearest].append(pounds)
            centres |= {
                cat_id: round_to_hundredths(statistics.mean(weights))
                for cat_id, weights in assigned.items()
            }
        expected += [
            (n, float(centre), float(centre - initial[n]), len(assigned[n]))
            for n, centre in centres.items()
        ]
    assert collect_sorted_rows(calibration.recalibrate_bands(spark, folder)) == sorted(
        expected
    )


def test_tracked_bands_move_halfway_to_daily_mean(spark, households):
    cats, readings, folder = households
    expected = []
    for account in ACCOUNTS:
        account_cats = [
            c for c in cats if c["account_id"] == account and None not in c.values()
        ]
        centres = {c["cat_id"]: exact(c["avg_weight"]) for c in account_cats}
        weight_ranges = {c["cat_id"]: exact(c["weight_range"]) for c in account_cats}
        for day in DAYS:
            assigned = defaultdict(list)
            for pounds in map(exact, readings[account, day]):
                if matching_ids := [
                    n for n in centres if abs(centres[n] - pounds) <= weight_ranges[n]
                ]:
                    assigned[max(matching_ids)].append(pounds)
            expected += [
                (n, at(day).date(), float(centre), len(assigned.get(n, [])))
                for n, centre in centres.items()
            ]
            centres |= {
                n: round_to_hundredths((centres[n] + statistics.mean(weights)) / 2)
                for n, weights in assigned.items()
            }
    assert collect_sorted_rows(calibration.track_weight_bands(spark, folder)) == sorted(
        expected
    )


def test_outlier_removal_iterates_until_convergence(spark, fleet):
    rng = random.Random(6)
    exactly_two_stddevs = [9.9, 10.1] + [10.0] * 7
    samples = [[10.0], [10.1] * 5, exactly_two_stddevs]
    samples += [
        [round(rng.gauss(10, rng.choice([0.1, 0.1, 1])), 2) for _ in range(60)]
        for _ in range(20)
    ]
    expected = []
    for cat_id, sample in enumerate(samples):
        inliers, iterations = list(map(exact, sample)), 0
        while len(inliers) > 1:
            mean, variance = statistics.mean(inliers), statistics.variance(inliers)
            filtered = [
                pounds for pounds in inliers if (pounds - mean) ** 2 <= 4 * variance
            ]
            if filtered == inliers:
                break
            inliers, iterations = filtered, iterations + 1
        summary = (statistics.mean(inliers), min(inliers), max(inliers))
        expected.append(
            pytest.approx(
                (cat_id, len(sample), len(inliers), iterations, *map(float, summary)),
                rel=1e-12,
            )
        )
    cats = [make_cat(n, reach=9, account=n) for n in range(len(samples) + 1)]
    log = [
        weight(at(0), pounds, account=n)
        for n, sample in enumerate(samples)
        for pounds in sample
    ]
    assert (
        collect_sorted_rows(
            calibration.iterative_weight_cleaning(
                spark, fleet(cats=cats, activity_log=log)
            )
        )
        == expected
    )


def huber_loss(x: np.ndarray, y: np.ndarray, slope: float, intercept: float) -> float:
    abs_residual = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residual <= 0.2, abs_residual**2 / 2, 0.2 * (abs_residual - 0.1)
    ).sum()


def find_min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Find the minimum Huber loss by nested ternary search, which is valid because the loss is convex."""

    def minimize(objective, low: float, high: float) -> float:
        for _ in range(50):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return minimize(
        lambda slope: minimize(
            lambda intercept: huber_loss(x, y, slope, intercept), -30, 50
        ),
        -2,
        2,
    )


def generate_weight_loss_series(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return day offsets and declining weights, about 20% of which are low outliers."""
    rng = np.random.default_rng(seed)
    x = rng.choice(14 * 24, size, replace=False) / 24
    return x, np.round(
        12 - 0.05 * x + rng.normal(0, 0.1, size) - 3 * (rng.random(size) < 0.2), 2
    )


def test_robust_trend_has_near_minimum_huber_loss(spark, fleet):
    too_few_timestamps = (np.repeat(np.arange(9.0), 3), np.full(27, 10.0))
    samples = [
        generate_weight_loss_series(1, 10),
        generate_weight_loss_series(2, 80),
        (np.arange(12.0), np.full(12, 10.1)),
        too_few_timestamps,
    ]
    log = [
        weight(at(-14) + timedelta(days=day), pounds, account=n)
        for n, sample in enumerate(samples)
        for day, pounds in zip(*sample)
    ]
    folder = fleet(
        cats=[make_cat(n, reach=5, account=n) for n in range(4)], activity_log=log
    )
    fits = collect_sorted_rows(calibration.robust_weight_trend(spark, folder))
    for (_, n_readings, slope, intercept, loss), (x, y) in zip(
        fits, samples[:3], strict=True
    ):
        assert n_readings == len(x)
        assert loss == pytest.approx(huber_loss(x, y, slope, intercept))
        assert loss <= find_min_huber_loss(x, y) * 1.001 + 1e-9


def test_huber_fit_stays_accurate_for_groups_above_task_limit(spark):
    samples = [generate_weight_loss_series(3, 20), generate_weight_loss_series(4, 200)]
    points = [
        (n, float(x), float(y))
        for n, sample in enumerate(samples)
        for x, y in zip(*sample)
    ]
    fits_df = huber_lines(
        spark.createDataFrame(points, "cat_id long, x double, y double"),
        0.2,
        10,
        task_limit=50,
    )
    for (_, _, slope, intercept, loss), (x, y) in zip(
        collect_sorted_rows(fits_df), samples, strict=True
    ):
        assert loss == pytest.approx(huber_loss(x, y, slope, intercept))
        assert loss <= find_min_huber_loss(x, y) * 1.001


def test_oversized_reading_is_ignored_but_oversized_band_raises(spark, fleet):
    log = [weight(at(0), 10.5), weight(at(0), "9" * 30)]
    recalibrated_df = calibration.recalibrate_bands(
        spark, fleet(activity_log=log, cats=[make_cat(1)])
    )
    assert collect_sorted_rows(recalibrated_df, "centre", "n_readings") == [(10.5, 1)]
    with pytest.raises(Exception, match="weight_range of cat 1 is too large"):
        calibration.track_weight_bands(
            spark, fleet(activity_log=log, cats=[make_cat(1, reach=1e30)])
        ).collect()
