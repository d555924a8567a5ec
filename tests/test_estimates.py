"""Test that sketch-based estimates stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from boxwatch.plans import estimates
from boxwatch.plans.common_sql import with_events
from tests.building import at, make_cat, entry, status, weight
from tests.comparing import collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    ("job", "all_values", "levels", "error"),
    [
        (
            estimates.approx_duration_quantiles,
            """SELECT coalesce(model, 'unknown'), start_time::DATE, list(duration_s)
            FROM visits LEFT JOIN devices USING (device_id) GROUP BY ALL""",
            (0.5, 0.9, 0.99),
            0.005,
        ),
        (
            estimates.approx_weight_spread,
            "SELECT cat_id, list(weight) FROM readings GROUP BY ALL",
            (0.05, 0.5, 0.95),
            0.01,
        ),
        (
            estimates.approx_ingest_lag,
            """SELECT fetched_at::DATE, list(date_diff('second', ts, fetched_at))
            FROM log WHERE ts IS NOT NULL GROUP BY ALL""",
            (0.5, 0.95, 0.99),
            0.005,
        ),
    ],
    ids=["durations", "weights", "lags"],
)
def test_quantiles_are_observed_values_within_rank_error(
    spark, large_fleet, job, all_values, levels, error
):
    exact_rows = [
        tuple(row.values())
        for row in run_sql(f"{with_events()} {all_values}", large_fleet).to_pylist()
    ]
    for actual, (*key, group_values) in zip(
        collect_sorted_rows(job(spark, large_fleet)), sorted(exact_rows), strict=True
    ):
        assert actual[: len(key) + 1] == (*key, len(group_values))
        group = np.array(group_values)
        for level, estimate in zip(levels, actual[-3:]):
            assert estimate in group
            assert (
                np.mean(group < estimate) - error
                <= level
                <= np.mean(group <= estimate) + error
            )


def test_active_cats_approximates_daily_and_weekly_distinct_counts(spark, fleet):
    active_by_day = {
        -9: range(30_000),
        -3: range(20_000, 45_000),
        -2: range(3),
        0: range(1),
    }
    log = [
        weight(at(day), 10, account=n, device=n // 2)
        for day, cat_ids in active_by_day.items()
        for n in cat_ids
    ]
    cats = [make_cat(n, account=n) for n in range(45_000)]
    folder = fleet(
        activity_log=[*log, *log[:99], weight(at(-1), 99), weight(None, 10)], cats=cats
    )
    for (date, *actual), day in zip(
        collect_sorted_rows(estimates.approx_active_cats(spark, folder)),
        active_by_day,
        strict=True,
    ):
        weekly_ids = {
            n
            for window_day in range(day - 6, day + 1)
            for n in active_by_day.get(window_day, [])
        }
        expected = [
            count
            for ids in (active_by_day[day], weekly_ids)
            for count in (len(ids), len({n // 2 for n in ids}))
        ]
        assert (date, actual) == (at(day).date(), pytest.approx(expected, rel=0.05))


def test_finds_frequent_patterns_among_many_rare_texts(spark, fleet):
    rare_texts = [f"note {chr(0x4E00 + n)}" for n in range(9000)]
    texts = [
        *rare_texts,
        *[f"Fan {n} at {n}.5" for n in range(800)],
        *[""] * 160,
        *["seldom"] * 40,
    ]
    log = [entry(None, "text", text) for text in [*texts, None]] + [
        weight(at(0), 10),
        status(at(0), "ODD"),
    ] * 500
    actual = dict(
        collect_sorted_rows(
            estimates.frequent_unparsed_texts(spark, fleet(activity_log=log))
        )
    )
    assert actual == pytest.approx(
        {"Fan # at #.#": 800, "": 160}, abs=0.005 * len(texts)
    )


def test_noisy_devices_reports_only_heavy_hitters(spark, large_fleet):
    exact_counts = defaultdict(Counter)
    sql = f"{with_events()} SELECT ts::DATE AS day, device_id, count(*) AS n FROM log WHERE ts IS NOT NULL GROUP BY ALL"
    for row in run_sql(sql, large_fleet).to_pylist():
        exact_counts[row["day"]][row["device_id"]] = row["n"]
    actual = {
        (day, device): n
        for day, device, n in collect_sorted_rows(
            estimates.approx_noisy_devices(spark, large_fleet)
        )
    }
    assert actual
    for day, counts in exact_counts.items():
        error_bound = 0.0025 * counts.total()
        for device, n in counts.items():
            if (day, device) in actual:
                assert n >= error_bound and abs(actual[day, device] - n) <= error_bound
            else:
                assert n < 2 * error_bound
