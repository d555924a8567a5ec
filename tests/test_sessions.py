"""Tests for marker-based visit sessionization and other per-device event sequence reports."""

import math
import random
from datetime import timedelta

import pytest

from boxwatch.plans import devices, generic, visits
from tests.building import at, make_cat, entry, status, visit, weight
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("at_any_scale")

ENTERED = "CAT_DETECTED"
COMPLETE = "CLEAN_CYCLE_COMPLETE"


def test_sessions_are_bounded_by_consecutive_start_markers(spark, fleet):
    log = [
        status(at(-1, "07:00"), COMPLETE),
        status(at(-1, "08:00"), ENTERED),
        status(at(-1, "23:55:00.9"), ENTERED),
        status(at(-1, "23:55:00.9"), ENTERED),
        weight(at(-1, "23:56"), "n/a"),
        weight(at(-1, "23:57"), 10.5),
        weight(at(-1, "23:57"), 10.25),
        weight(at(-1, "23:58"), 9),
        status(at(0, "00:04"), COMPLETE),
        status(at(0, "00:05:00.1"), COMPLETE),
        *visit(at(0, "00:01"), -30, pounds=20, device=2),
        *visit(at(0, "00:01"), 0, account=2),
    ]
    data_dir = fleet(
        activity_log=log,
        cats=[make_cat(1)],
        accounts=[{"account_id": 2, "cycle_delay": 3}],
    )
    assert collect_sorted_rows(
        visits.visit_sessions(spark, data_dir).drop("end_time")
    ) == [
        (1, 1, at(-1, "23:55:00.9"), 10.25, 1, 120),
        (1, 2, at(0, "00:01"), 20, None, -30),
        (2, 1, at(0, "00:01"), 10, None, 300),
    ]


def test_sessions_match_sequential_reference_implementation(spark, fleet):
    rng = random.Random(4)

    def generate_timestamps(count: int) -> list:
        return [
            at(-9) + timedelta(minutes=20 * rng.randrange(600)) for _ in range(count)
        ]

    starts = generate_timestamps(150)
    ends = generate_timestamps(200)
    weights = [(ts, rng.randrange(5, 15)) for ts in generate_timestamps(200)]
    expected, bounds = [], sorted(set(starts))
    for start, next_start in zip(bounds, [*bounds[1:], at(9)]):
        if completions := [ts for ts in ends if start <= ts < next_start]:
            _, pounds = min(
                (reading for reading in weights if start <= reading[0] < next_start),
                default=(None, None),
            )
            expected.append((start, max(completions), pounds))
    log = [status(ts, ENTERED) for ts in starts] + [status(ts, COMPLETE) for ts in ends]
    data_dir = fleet(activity_log=log + [weight(*reading) for reading in weights])
    assert (
        collect_sorted_rows(
            visits.visit_sessions(spark, data_dir), "start_time", "end_time", "weight"
        )
        == expected
    )
    event_sessions = collect_sorted_rows(
        visits.event_session_numbers(spark, data_dir), "ts", "session_id"
    )
    assert len(event_sessions) == 550
    assert all(
        session_id == sum(start <= ts for start in starts)
        for ts, session_id in event_sessions
    )


def test_unkeyed_table_is_sessionized_globally(spark, fleet):
    event_specs = [
        ("01:00", "signup", None),
        ("01:00", "signup", None),
        ("01:10", "view", math.nan),
        ("03:00", "view", 19.0),
        ("05:00", "purchase", 1.0),
        ("06:00", "signup", None),
        ("06:00", "purchase", 1.0),
    ]
    events = [
        {
            "event_id": n,
            "user_id": n,
            "ts": at(0, time).replace(tzinfo=None),
            "event_type": event_type,
            "value": value,
        }
        for n, (time, event_type, value) in enumerate(event_specs)
    ]
    sessions_df = generic.unkeyed_marker_sessions(spark, fleet(events=events))
    assert collect_sorted_rows(sessions_df, "session_id", "band", "duration_s") == [
        (2, "mid", 4 * 3600 - 480),
        (3, None, -480),
    ]


def test_outage_ends_at_first_timestamp_without_down_status(spark, fleet):
    statuses = [
        ("01:00", "OFFLINE"),
        ("02:00", "OFF"),
        ("02:00", "READY"),
        ("03:00:00.5", "READY"),
        ("04:00", "OFF"),
    ]
    outages_df = devices.device_outages(
        spark,
        fleet(activity_log=[status(at(0, time), code) for time, code in statuses]),
    )
    assert collect_sorted_rows(outages_df, "down_at", "down_seconds") == [
        (at(0, "01:00"), 7200.5),
        (at(0, "04:00"), None),
    ]


def test_counter_reset_adds_no_cycles(spark, fleet):
    readings = {
        at(-2, "08:00"): 100,
        at(0, "08:00"): 104,
        at(0, "09:00"): 0,
        at(0, "10:00"): 3,
    }
    log = [
        entry(ts, "text", f"Clean Cycles: {count}") for ts, count in readings.items()
    ]
    usage_df = devices.cycle_counter_usage(
        spark, fleet(activity_log=log + [status(at(0, "08:30"), COMPLETE)] * 2)
    )
    assert collect_sorted_rows(
        usage_df, "counted_cycles", "n_resets", "last_counter", "logged_cycles"
    ) == [
        (0, 0, 100, 0),
        (7, 1, 3, 1),
    ]


def test_drawer_wait_excludes_visits_on_interval_boundaries(spark, fleet):
    log = [
        status(at(0, time), ENTERED)
        for time in ("01:00", "02:00", "02:00", "03:00", "04:00", "05:00")
    ]
    log += [status(at(0, time), "DRAWER_FULL") for time in ("01:00", "03:00")]
    waits_df = devices.drawer_full_waits(
        spark, fleet(activity_log=[*log, status(at(0, "03:00"), "EMPTY_CYCLE")])
    )
    assert collect_sorted_rows(
        waits_df, "full_at", "wait_seconds", "visits_meanwhile"
    ) == [
        (at(0, "01:00"), 7200, 1),
        (at(0, "03:00"), None, 2),
    ]
