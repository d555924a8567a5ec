"""Test reports and backtests on small edge-case datasets."""

import pytest

from boxwatch.plans import backtests, devices, weights
from tests.building import at, make_cat, status, visit, weight
from tests.comparing import collect_sorted_rows
from tests.crashing import run_with_crashes


def test_fault_rates_handle_unregistered_devices_and_empty_fleets(spark, fleet):
    log = [status(at(0), "PINCH_DETECT")] * 2 + [
        status(at(day), "CLEAN_CYCLE", device=2) for day in (-1, 0)
    ]
    folder = fleet(
        activity_log=log, devices=[{"device_id": 2, "account_id": 1, "model": "tub"}]
    )
    assert collect_sorted_rows(
        devices.fault_rates(spark, folder).filter("grain != 'model'")
    ) == [
        ("firmware", "tub", "unknown", 1, 2, 0, 0),
        ("firmware", "unknown", "unknown", 1, 0, 1, None),
        ("fleet", None, None, 2, 2, 1, 500),
    ]
    assert collect_sorted_rows(devices.fault_rates(spark, fleet())) == [
        ("fleet", None, None, 0, 0, 0, None)
    ]


def test_cleaning_keeps_identical_readings_and_rejects_single_reading(spark, fleet):
    folder = fleet(
        activity_log=[weight(at(-1), 4)] + [weight(at(-1), 10.1)] * 3,
        cats=[make_cat(1, pounds=4), make_cat(2)],
    )
    cleaned_df = weights.clean_weight_readings(spark, folder)
    assert (
        collect_sorted_rows(cleaned_df, "cat_id", "sd_weight", "kept")
        == [(1, None, False)] + [(2, 0, True)] * 3
    )


def test_change_point_ties_resolve_to_earliest_date(spark, fleet):
    log = [
        weight(at(day), pounds)
        for day, pounds in {-3: 10.1, -2: 10.4, -1: 10.1}.items()
    ] * 5
    change_points_df = weights.weight_change_points(
        spark, fleet(activity_log=log, cats=[make_cat(1)])
    )
    assert collect_sorted_rows(change_points_df) == [
        (1, at(-2).date(), 5, 10.1, 10, 10.25)
    ]


def test_late_reading_is_upserted_into_daily_summary_exactly_once(spark, fleet, home):
    log = [weight(at(-5, "09:00"), 10), weight(at(-5, "08:00"), 11, fetched_at=at(0))]
    folder = fleet(activity_log=log, cats=[make_cat(1)])
    summary_df = run_with_crashes(
        lambda: weights.cat_daily_summary_upsert(spark, folder, home), committed=True
    )
    assert collect_sorted_rows(summary_df) == [
        (1, at(-5).date(), 2, 10, 11, 10.5, 10, at(0))
    ]


def test_reading_fetched_at_midnight_counts_as_late(spark, fleet):
    log = [
        weight(at(-2, "08:00"), 10, fetched_at=at(-2, "23:59:59")),
        weight(at(-1, "08:00"), 10, fetched_at=at(0)),
    ]
    revisions_df = backtests.late_data_revisions(
        spark, fleet(activity_log=log, cats=[make_cat(1)])
    )
    assert collect_sorted_rows(revisions_df) == [
        (at(-1).date(), 1, "missed_day_detection", "withdrawn")
    ]


@pytest.mark.usefixtures("at_any_scale")
def test_replay_includes_alert_withdrawn_by_late_arriving_visit(spark, fleet):
    log = (
        visit(at(-3), 50)
        + visit(at(-2), 60)
        + visit(at(0, "01:00"), 200, fetched_at=at(0, "02:00"))
    )
    log += visit(at(-5), 300, fetched_at=at(0, "05:00:01"))
    replay_df = backtests.hourly_replay(
        spark, fleet(activity_log=log, cats=[make_cat(1)])
    )
    assert collect_sorted_rows(replay_df.drop("cat_id", "rule_triggered")) == [
        (at(0, "01:00"), at(0, "02:00"), at(0, "05:00"), 4)
    ]
