"""Test edge cases of the five detection rules. Each case is an account with one cat named after the case."""

import math
from datetime import timedelta

import pytest

from boxwatch.plans import detections, runs, usage
from boxwatch.settings import Settings
from tests.building import at, make_cat, status, visit, weight
from tests.comparing import collect_sorted_rows, values


@pytest.fixture
def cases(fleet):
    def write_cases(accounts=(), **logs: list[dict]) -> str:
        cats = [make_cat(n, name, reach=5, account=n) for n, name in enumerate(logs)]
        log = [
            entry | {"account_id": n}
            for n, entries in enumerate(logs.values())
            for entry in entries
        ]
        return fleet(cats=cats, activity_log=log, accounts=list(accounts))

    return write_cases


def build_weight_readings(*timestamps) -> list[dict]:
    return [weight(ts, 10) for ts in timestamps]


def build_daily_visits(counts_by_day: dict[int, int]) -> list[dict]:
    return build_weight_readings(
        *[
            at(day, "12:00")
            for day, count in counts_by_day.items()
            for _ in range(count)
        ]
    )


def test_lookback_halves_have_inclusive_midnight_bounds(spark, cases):
    def build_weight_drop(early_ts, late_ts) -> list[dict]:
        return [weight(early_ts, 11), weight(late_ts, 10)]

    folder = cases(
        first_instants=build_weight_drop(at(-6), at(-3)),
        last_instants=build_weight_drop(at(-4), at(-1)),
        before_the_lookback=build_weight_drop(at(-7, "23:59:59"), at(-3)),
        between_the_halves=build_weight_drop(at(-4, "00:00:00.000001"), at(-3)),
        after_the_late_half=build_weight_drop(at(-6), at(-1, "00:00:01")),
        lone_reading=build_weight_readings(at(-5)),
    )
    assert values(detections.weight_drop_alerts(spark, folder), "details") == [
        "first_instants weight changed by 1.0, from 11.0 to 10.0",
        "last_instants weight changed by 1.0, from 11.0 to 10.0",
    ]


def test_weight_drop_uses_exact_arithmetic_and_ignores_outliers(spark, cases):
    def build_lookback_readings(early: list[float], late: list[float]) -> list[dict]:
        return [weight(at(-5), pounds) for pounds in early] + [
            weight(at(-2), pounds) for pounds in late
        ]

    folder = cases(
        exactly_the_threshold=build_lookback_readings([8.05], [7.55]),
        half_rounds_up=build_lookback_readings([10.5, 10.51], [10, 10]),
        one_misreading=build_lookback_readings([10] * 5, [10] * 4 + [5]),
        level=build_lookback_readings([10.1] * 3, [10.1] * 3),
        gain=build_lookback_readings([9], [10]),
    )
    alerts_df = detections.weight_drop_alerts(spark, folder)
    assert collect_sorted_rows(alerts_df, "cat_name", "past_average", "difference") == [
        ("half_rounds_up", 10.51, 0.51)
    ]


def test_only_overlapping_windows_detect_spike_across_window_boundary(spark, cases):
    folder = cases(
        four=build_weight_readings(
            at(0, "02:00"), at(0, "02:00"), at(0, "03:00"), at(0, "03:59:59")
        ),
        three=build_weight_readings(
            at(0, "02:00"), at(0, "02:30"), at(0, "03:00"), at(0, "04:00")
        ),
        across=build_weight_readings(
            at(0, "03:40"), at(0, "03:50"), at(0, "04:00"), at(0, "04:10")
        ),
    )
    assert collect_sorted_rows(
        detections.usage_spike_alerts(spark, folder), "window_start", "details"
    ) == [(at(0, "02:00"), "over 2 hours, four used the litter box 4 times")]
    sliding_df = usage.usage_spike_sliding(spark, folder)
    assert collect_sorted_rows(sliding_df, "cat_id", "window_start") == [
        (0, at(0, "02:00")),
        (2, at(0, "03:00")),
    ]
    rolling_df = usage.usage_spike_episodes(spark, folder)
    assert collect_sorted_rows(rolling_df, "cat_id", "first_at") == [
        (0, at(0, "03:59:59")),
        (2, at(0, "04:10")),
    ]


def test_usage_trend_skips_inactive_days_and_requires_two_active_days(spark, cases):
    folder = cases(
        rising=build_daily_visits({-6: 1, -5: 2, -4: 3}),
        exactly_the_threshold=build_daily_visits({-6: 1, -4: 2, -2: 3}),
        one_day=build_daily_visits({-1: 9}),
        busy_only_today=build_daily_visits({-2: 1, -1: 1, 0: 9}),
    )
    assert collect_sorted_rows(
        detections.usage_trend_alerts(spark, folder), "slope", "details"
    ) == [(1.0, "rising has been using the litter box more over the past 6 days")]


def test_missed_day_alerts_when_no_weight_reading_since_midnight(spark, cases):
    folder = cases(
        at_midnight=build_weight_readings(at(0)),
        clock_ahead=build_weight_readings(at(1, "08:00")),
        yesterday=build_weight_readings(at(-1, "23:59:59")),
        unweighed=[status(at(0, "08:00"), "CAT_DETECTED")],
        never=[],
    )
    assert values(detections.missed_day_alerts(spark, folder), "cat_name") == [
        "never",
        "unweighed",
        "yesterday",
    ]


def test_local_days_follow_dst_and_unknown_time_zones_default_to_utc(spark, cases):
    accounts = [
        {"account_id": 0, "time_zone": "America/New_York"},
        {"account_id": 1, "time_zone": "+05:00"},
    ]
    dst_transition_readings = build_weight_readings(at(-12, "04:30"), at(-11, "04:30"))
    folder = cases(
        accounts, eastern=dst_transition_readings, unzoned=dst_transition_readings
    )
    missed_df = usage.missed_day_local(spark, folder, at(-13).date(), at(-11).date())
    assert collect_sorted_rows(missed_df) == [
        (0, at(-12).date(), "America/New_York", at(-12, "04:30")),
        (1, at(-13).date(), "UTC", None),
    ]


@pytest.mark.usefixtures("at_any_scale")
def test_duration_alert_requires_nonzero_baseline_variance(spark, cases):
    def build_visits(
        baseline_durations: list[int], current_duration: int
    ) -> list[dict]:
        baseline = [
            entry
            for day, seconds in enumerate(baseline_durations, 1)
            for entry in visit(at(-day, "09:00"), seconds)
        ]
        return baseline + visit(at(0, "09:00"), current_duration)

    folder = cases(
        long=build_visits([50, 60, 70], 90),
        negative=build_visits([50, 60, 70], -20),
        exactly_the_threshold=build_visits([50, 60, 70], 80),
        no_spread=build_visits([60, 60], 600),
        one_earlier_visit=build_visits([60], 600),
        no_earlier_visit=build_visits([], 600),
    )
    assert collect_sorted_rows(
        detections.visit_duration_alerts(spark, folder), "z_score", "details"
    ) == [
        (3.0, "long was in the litter box for an anomalous duration of 90 seconds"),
        (
            8.0,
            "negative was in the litter box for an anomalous duration of -20 seconds",
        ),
    ]


def test_extreme_cycle_delay_does_not_change_z_scores(spark, cases):
    log = [
        entry
        for day, seconds in {-3: 50, -2: 60, -1: 70, 0: 90}.items()
        for entry in visit(at(day), seconds)
    ]
    folder = cases([{"account_id": 0, "cycle_delay": 2**31 - 1}], absurd=log, usual=log)
    assert values(detections.visit_duration_alerts(spark, folder), "z_score") == [
        3.0,
        3.0,
    ]


def test_applies_only_valid_setting_overrides_per_account(spark, cases):
    overrides = [
        {"spike_window": "30 minutes", "spike_visit_threshold": 1},
        {"lookback_days": 2**31 - 1, "weight_stddev_multiplier": 1e308},
        {
            "spike_window": "2 Hours",
            "spike_visit_threshold": 0,
            "weight_drop_threshold": math.nan,
        },
    ]
    log = build_daily_visits({-30: 1, -29: 3}) + build_weight_readings(
        at(0, "08:00"), at(0, "08:00") + timedelta(minutes=5)
    )
    accounts = [
        {"account_id": n, "detections": override}
        for n, override in enumerate(overrides)
    ]
    folder = cases(accounts, strict=log, far_sighted=log, mistaken=log, unlisted=log)
    assert collect_sorted_rows(
        runs.account_settings_run(spark, folder), "run_mode", "details"
    ) == [
        (
            "daily",
            "far_sighted has been using the litter box more over the past 2147483647 days",
        ),
        ("hourly", "over 30 minutes, strict used the litter box 2 times"),
    ]
    assert collect_sorted_rows(
        detections.effective_settings(spark, folder),
        "account_id",
        "spike_window",
        "invalid_fields",
    ) == [
        (0, "30 minutes", ""),
        (1, "2 hours", ""),
        (2, "2 hours", "spike_visit_threshold,spike_window,weight_drop_threshold"),
    ]


@pytest.mark.parametrize(
    "wish",
    [
        {"lookback_days": 0},
        {"lookback_days": 1.5},
        {"weight_drop_threshold": math.nan},
        {"spike_window": "2h"},
    ],
)
def test_rejects_invalid_fleet_settings(wish):
    with pytest.raises(ValueError, match="invalid setting"):
        Settings(**wish)
