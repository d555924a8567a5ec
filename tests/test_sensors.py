"""Tests for the clock health, scale offset and overdue refresh reports."""

from boxwatch.plans import sensors
from tests.building import at, make_cat, fetch, status, weight
from tests.comparing import collect_sorted_rows


def test_each_invalid_timestamp_is_counted_in_one_category(spark, fleet):
    timestamps = [None, at(1), at(-30), at(-1), at(-1, "08:15")]
    log = [status(ts, "READY", fetched_at=at(0, "12:00")) for ts in timestamps]
    log += [
        status(at(0, "08:15:01"), "READY", device=2),
        status(at(0, "08:15:00.5"), "READY", device=3),
    ]
    health_df = sensors.box_clock_health(
        spark, fleet(activity_log=[*log, status(None, "READY", device=4)])
    )
    assert collect_sorted_rows(health_df.drop("account_id")) == [
        (1, "minute", 5, 1, 1, 1, 1, 0.8),
        (2, "second", 1, 0, 0, 0, 0, 0),
        (3, "finer", 1, 0, 0, 0, 0, 0),
        (4, None, 1, 1, 0, 0, 0, 1),
    ]


def test_outlier_scale_is_flagged_with_three_devices_but_undecided_with_two(
    spark, fleet
):
    weight_by_device = {(1, 1): 10, (1, 2): 10, (1, 3): 8.5, (2, 4): 10, (2, 5): 9.5}
    log = [
        weight(at(day), pounds, account=account, device=device)
        for (account, device), pounds in weight_by_device.items()
        for day in range(-10, 0)
    ]
    cats = [make_cat(1), make_cat(2, pounds=4), make_cat(3, account=2)]
    offsets_df = sensors.scale_offsets(
        spark, fleet(activity_log=[*log, weight(at(0), 9, device=6)], cats=cats)
    )
    assert collect_sorted_rows(offsets_df.drop("account_id")) == [
        (1, 10, 10, 0, "ok"),
        (2, 10, 10, 0, "ok"),
        (3, 10, 10, -1.5, "off"),
        (4, 10, 0, 0.5, "undecided"),
        (5, 10, 0, -0.5, "undecided"),
        (6, 0, 0, None, "undecided"),
    ]


def test_refresh_due_ignores_failed_fetches_and_flags_lag_only_for_unstored_entries(
    spark, fleet
):
    log = [
        status(at(day), "READY", account=account)
        for account, day in {1: -8, 2: -5, 3: -5, 4: -5, 5: -5}.items()
    ]
    responses = {2: None, 3: [], 4: [log[3]], 5: [log[4], status(at(-1), "OFF")]}
    fetches = [
        fetch(account, at(0), entries, account=account)
        for account, entries in responses.items()
    ]
    due_df = sensors.refresh_due(
        spark, fleet(activity_log=log, fetches=fetches, accounts=[{"account_id": 6}])
    )
    assert collect_sorted_rows(
        due_df, "account_id", "hours_left", "is_due", "store_lags"
    ) == [
        (1, -48, True, False),
        (2, 24, True, False),
        (3, 144, False, False),
        (4, 144, False, False),
        (5, 144, False, True),
        (6, None, True, False),
    ]
