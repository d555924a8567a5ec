"""Test merging fetched entries into the history table, and table maintenance."""

import pytest

from boxwatch.plans import ingest
from boxwatch.sources.history import History
from tests.building import at, fetch, status
from tests.comparing import collect_sorted_rows, values
from tests.crashing import run_with_crashes


@pytest.fixture
def overlapping(fleet):
    """Write fetches that overlap the history, with each entry's action describing how it relates to stored rows."""
    stored = [status(at(-3), "stored"), status(None, "stored undated")]
    first_batch = [
        *stored,
        status(at(-3), "same instant"),
        status(None, "also undated"),
        *[status(at(-2), "twice")] * 2,
    ]
    second_batch = [
        status(at(-2), "twice"),
        status(at(-2), "corrected"),
        status(at(-1), "new"),
    ]
    fetches = [
        fetch(1, at(-1), first_batch),
        fetch(2, at(0), second_batch),
        fetch(3, at(0), None),
        fetch(4, at(0), []),
        fetch(5, at(0), [status(at(-3), "other account")], account=2),
    ]
    return fleet(activity_log=stored, fetches=fetches)


@pytest.mark.parametrize(
    ("refresh", "appended"),
    [
        (ingest.refresh_history, ["new", "other account", "twice", "twice"]),
        (
            ingest.refresh_history_strict,
            [
                "also undated",
                "corrected",
                "new",
                "other account",
                "same instant",
                "twice",
            ],
        ),
    ],
)
def test_refresh_appends_new_entries_exactly_once(
    spark, overlapping, home, refresh, appended
):
    assert (
        values(run_with_crashes(lambda: refresh(spark, overlapping, home)), "action")
        == appended
    )
    assert refresh(spark, overlapping, home).isEmpty()
    assert values(History(spark, f"{home}/history").read(), "action") == sorted(
        ["stored", "stored undated", *appended]
    )


def test_audit_reports_entries_dropped_by_timestamp_merge(spark, overlapping):
    assert collect_sorted_rows(
        ingest.merge_loss_audit(spark, overlapping), "action", "blocked_by"
    ) == [
        ("also undated", "store"),
        ("corrected", "earlier_fetch"),
        ("same instant", "store"),
    ]


@pytest.mark.usefixtures("at_any_scale")
def test_history_cap_keeps_latest_entries_across_split_responses(spark, fleet):
    fetches = [
        fetch(1, at(0), [None, status(at(-2), "b"), status(at(-1), "newest")]),
        fetch(
            2,
            at(0),
            [status(at(-2), "a"), status(at(-2), "a"), status(None, "undated")],
        ),
    ]
    capped_df = ingest.history_cap(spark, fleet(fetches=fetches), cap=5)
    assert collect_sorted_rows(capped_df, "recency", "action") == [
        (1, "newest"),
        (2, "a"),
        (3, "a"),
        (4, "b"),
        (5, "undated"),
    ]


def test_compaction_keeps_earliest_duplicate_and_is_idempotent(spark, fleet, home):
    log = [
        status(ts, "READY", fetched_at=at(day))
        for ts in (None, at(-5))
        for day in (-2, -1)
    ]
    folder = fleet(activity_log=log)
    report_df = run_with_crashes(lambda: ingest.compact_history(spark, folder, home))
    assert collect_sorted_rows(report_df) == [
        (None, 2, 1, at(-2)),
        (at(-5).date(), 2, 1, at(-2)),
    ]
    assert collect_sorted_rows(
        ingest.compact_history(spark, folder, home), "rows_before", "rows_after"
    ) == [(1, 1), (1, 1)]


def test_reports_gap_only_after_more_than_a_week_without_successful_fetch(spark, fleet):
    fetches = [
        fetch(1, at(-13), []),
        fetch(2, at(-9), None),
        fetch(3, at(-6, "01:30"), []),
    ]
    gaps_df = ingest.refresh_gaps(
        spark, fleet(activity_log=[status(at(-20), "READY")], fetches=fetches)
    )
    assert collect_sorted_rows(gaps_df) == [(1, at(-13), at(-13, "01:30"), 1.5)]
