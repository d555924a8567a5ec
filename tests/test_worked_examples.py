"""Tests that check reports on small inputs against hand-calculated results."""

from datetime import UTC, datetime

import pytest

from boxwatch.operators.parsing import CAT_DETECTED_EVENT, CYCLE_COMPLETE_EVENT
from boxwatch.operators.sessions import get_attributed_visits
from boxwatch.plans import backtests, generic, ingest, rosters, usage, visits, weights
from boxwatch.settings import Settings
from boxwatch.sources import schemas
from boxwatch.sources.tables import Tables
from tests.building import at, make_cat, fetch, status, visit, weight
from tests.comparing import collect_sorted_rows


def test_duration_anomaly_requires_baseline_variance_and_z_score_above_two(
    spark, fleet
):
    durations = {
        10: {-15: 999, -14: 50, -2: 60, -1: 70, 0: 80, 1: 39},
        4: {-2: 60, -1: 60, 0: 500},
        20: {0: 60},
    }
    log = [
        entry
        for pounds, duration_by_day in durations.items()
        for day, seconds in duration_by_day.items()
        for entry in visit(at(day), seconds, pounds, device=pounds)
    ]
    scores_df = visits.visit_duration_scores(
        spark, fleet(activity_log=log, cats=[make_cat(n, pounds=n) for n in durations])
    )
    assert collect_sorted_rows(
        scores_df.drop("account_id", "device_id", "start_time")
    ) == [
        (4, 500, 2, 60, 0, None, False),
        (10, 39, 3, 60, 10, 2.1, True),
        (10, 80, 3, 60, 10, 2, False),
        (20, 60, 0, None, None, None, False),
    ]


def test_calendar_week_averages_round_half_up_and_exclude_single_reading(spark, fleet):
    readings = [
        (-15, 9),
        (-14, 10.5),
        (-8, 10.51),
        (-7, 10),
        (-1, 10),
        (0, 9),
        (-8, 20.5),
        (-1, 20),
        (-3, 4),
    ]
    log = [weight(at(day), lbs) for day, lbs in readings]
    data_dir = fleet(
        activity_log=log, cats=[make_cat(n, pounds=n) for n in (4, 10, 20)]
    )
    assert collect_sorted_rows(weights.weight_drop_calendar(spark, data_dir)) == [
        (4, None, None, None, None),
        (10, 10.51, 10, 0.51, True),
        (20, 20.5, 20, 0.5, False),
    ]


def test_rolling_mean_begins_at_period_start_and_spans_seven_days(spark, fleet):
    log = [
        weight(at(day), 10)
        for day, n in {-21: 9, -20: 5, -19: 4}.items()
        for _ in range(n)
    ]
    daily_counts = collect_sorted_rows(
        usage.daily_visit_counts(spark, fleet(activity_log=log, cats=[make_cat(1)]))
    )
    assert len(daily_counts) == 21
    assert [daily_counts[n][2:] for n in (0, 1, 2, 6, 7)] == [
        (5, True, 5),
        (4, False, 4.5),
        (0, False, 3),
        (0, False, 9 / 7),
        (0, False, 4 / 7),
    ]


def test_slope_equal_to_threshold_is_not_an_upward_trend(spark, fleet):
    counts_by_weight = {10: [0, 0, 1], 20: [1, 0, 3], 30: [2, 2, 2], 40: [0, 0, 0]}
    log = [
        weight(at(day - 3), lbs)
        for lbs, counts in counts_by_weight.items()
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    data_dir = fleet(
        activity_log=log, cats=[make_cat(n, pounds=n) for n in counts_by_weight]
    )
    assert collect_sorted_rows(
        usage.usage_trend_zero_filled(
            spark, data_dir, settings=Settings(lookback_days=3)
        )
    ) == [
        (10, 0.5, pytest.approx(-1 / 6), 1, None, False),
        (20, 1, pytest.approx(1 / 3), 2, 1, True),
        (30, 0, 2, 3, 0, False),
        (40, 0, 0, 0, None, False),
    ]


def test_generic_rules_flag_only_matching_users(spark, fleet):
    views = [
        (1, 17, 10),
        (1, 25, 9.49),
        (1, 30, 1),
        (2, 17, 10),
        (2, 25, 9.5),
        (2, 30, float("nan")),
    ]
    views += [(3, 20, 1), (3, 21, 1), (3, 21, 1), (3, 30, 1), (None, 29, 1)]
    events = [
        {
            "user_id": user,
            "ts": datetime(2024, 1, day, 8),
            "event_type": "view",
            "value": n,
        }
        for user, day, n in views
    ]
    detections_df = generic.generic_daily_detections(
        spark, fleet(events=[*events, {"user_id": 4}])
    )
    assert collect_sorted_rows(detections_df) == [
        (1, "drop", 0.51),
        (2, "missing", None),
        (3, "trend", 1),
        (4, "missing", None),
    ]


def test_flatten_fetches_indexes_all_entries_including_nulls_and_duplicates(
    spark, fleet
):
    ready_entry = status(at(-1), "READY")
    fetches = [
        fetch(1, at(0), None),
        fetch(2, at(0), []),
        fetch(3, at(0), [ready_entry, None, ready_entry], device=7),
    ]
    flattened_df = ingest.flatten_fetches(spark, fleet(fetches=fetches)).select(
        "fetch_id", "entry_no", "device_id", "action"
    )
    assert collect_sorted_rows(flattened_df) == [
        (3, 1, 7, "READY"),
        (3, 2, 7, None),
        (3, 3, 7, "READY"),
    ]


def test_threshold_sweep_uses_strict_inequality_and_includes_zero_counts(spark, fleet):
    log = [weight(at(0, "01:59"), 10)] * 5 + [
        weight(at(0, "02:00"), pounds) for pounds in (4, 10)
    ] * 3
    log += [weight(at(-6), 10.75), weight(at(-2), 10)]
    sweep_rows = collect_sorted_rows(
        backtests.threshold_sweep(
            spark, fleet(activity_log=log, cats=[make_cat(1), make_cat(2, "Kit", 4)])
        )
    )
    assert len(sweep_rows) == 16
    assert [row for row in sweep_rows if any(row[2:])] == [
        ("sudden_usage_spike_detection", 2, 3, 2, 1),
        ("sudden_usage_spike_detection", 3, 1, 1, 1),
        ("sudden_usage_spike_detection", 4, 1, 1, 1),
        ("weight_trajectory_detection", 0.25, 1, 1, 1),
        ("weight_trajectory_detection", 0.5, 1, 1, 1),
    ]


def test_alert_matches_vet_checks_one_to_three_days_later(spark, fleet):
    log = [weight(at(day, "08:00"), 10) for day in range(-20, 1) if day != -5]
    findings = [
        (1, -5, True),
        (1, -4, True),
        (1, -2, False),
        (1, -2, None),
        (1, -1, False),
        (9, -4, True),
    ]
    checks = [
        {"cat_id": cat_id, "checked_on": at(day).date(), "unwell": unwell}
        for cat_id, day, unwell in findings
    ]
    assert collect_sorted_rows(
        backtests.alert_vet_agreement(
            spark, fleet(activity_log=log, cats=[make_cat(1)], vet_checks=checks)
        )
    ) == [
        ("missed_day_detection", 1, 1, 1, 1, 0.5, 0.5),
        ("upward_usage_trend_detection", 0, 0, 2, 2, None, 0),
        ("weight_trajectory_detection", 0, 0, 2, 2, None, 0),
    ]


def test_weekly_report_interpolates_medians_and_ranks_within_one_pound(spark, fleet):
    log = (
        visit(at(-7), 40, 10)
        + visit(at(-1), 65, 10.5)
        + visit(at(-8), 99, 9)
        + visit(at(0), 99, 9)
    )
    cats = [make_cat(1), make_cat(2, account=2), make_cat(3, account=3)]
    data_dir = fleet(activity_log=[*log, weight(at(-3), 10.9, account=2)], cats=cats)
    assert collect_sorted_rows(usage.cat_weekly_report(spark, data_dir)) == [
        (1, 2, 1, 10.25, 52.5, 0.5),
        (2, 1, 0, 10.9, None, 0),
        (3, 0, 0, None, None, None),
    ]


def test_local_hours_follow_daylight_saving(spark, fleet):
    log = [
        weight(datetime(2025, 3, day, hour, tzinfo=UTC), 10)
        for day, hour in [(8, 12), (9, 12), (10, 3)]
    ]
    data_dir = fleet(
        activity_log=log,
        cats=[make_cat(1)],
        accounts=[{"account_id": 1, "time_zone": "America/New_York"}],
    )
    hourly_rows = collect_sorted_rows(
        usage.hourly_usage_profile(spark, data_dir),
        "local_hour",
        "visits",
        "seen_by_share",
    )
    assert hourly_rows == [
        (hour, int(hour in (7, 8, 23)), 0 if hour < 7 else 0.5 if hour == 7 else 1)
        for hour in range(24)
    ]


def test_attribution_coverage_counts_matching_weight_ranges_per_reading(spark, fleet):
    log = [weight(at(0), lbs) for lbs in ("n/a", 8.99, 9, 9, 11, 13)] + [
        weight(None, 10),
        weight(at(0), 10, account=2),
    ]
    cats = [make_cat(1), make_cat(2, pounds=12), make_cat(3, pounds=9, reach=-1)]
    assert collect_sorted_rows(
        rosters.attribution_coverage(spark, fleet(activity_log=log, cats=cats))
    ) == [
        (1, 6, 1, 1, 3, 1),
        (2, 1, 0, 1, 0, 0),
    ]


def test_funnel_drops_one_session_at_each_stage(spark, fleet):
    log = visit(at(-5), 60) * 2 + visit(at(-4), 0) + visit(at(-3), 60, 77)
    log += visit(at(-2), 60)[::2] + visit(at(-1), 60)[:2]
    data_dir = fleet(
        activity_log=[*log, status(None, "CAT_DETECTED", device=2)], cats=[make_cat(1)]
    )
    assert collect_sorted_rows(visits.session_funnel(spark, data_dir)) == [
        (1, 1, 5, 4, 3, 2, 1)
    ]


def test_all_status_codes_sharing_a_label_act_as_visit_markers(spark, fleet):
    labels = {
        "CAT_DETECTED": CAT_DETECTED_EVENT,
        "CAT_SEEN": CAT_DETECTED_EVENT,
        "CLEAN_CYCLE_COMPLETE": CYCLE_COMPLETE_EVENT,
    }
    status_codes_df = spark.createDataFrame(
        [(*pair, "visit") for pair in labels.items()], schemas.STATUS_CODES
    )
    log = [*visit(at(-1), 60), status(at(0), "CAT_SEEN"), *visit(at(0), 90)[1:]]
    tables = Tables(
        spark, fleet(activity_log=log, cats=[make_cat(1)]), status_codes=status_codes_df
    )
    assert collect_sorted_rows(
        get_attributed_visits(tables.activity_log, tables), "duration_s"
    ) == [(60,), (90,)]
