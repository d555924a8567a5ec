"""Tests for attributing readings to cats by weight band and for roster maintenance."""

import math
import random

import pytest

from boxwatch.operators.parsing import weights
from boxwatch.operators.roster_history import attribute_as_of
from boxwatch.plans import rosters
from boxwatch.sources.tables import Tables
from tests.building import at, make_cat, make_edit, status, weight
from tests.comparing import collect_sorted_rows
from tests.crashing import run_with_crashes


def match_cat_brute_force(
    cats: list[dict], account_id: int, pounds: float
) -> int | None:
    """Scan all cats and return the account's highest cat ID whose band contains the weight, or None."""
    matching_ids = [
        cat["cat_id"]
        for cat in cats
        if cat["account_id"] == account_id
        and cat["avg_weight"] - cat["weight_range"]
        <= pounds
        <= cat["avg_weight"] + cat["weight_range"]
    ]
    return max(matching_ids, default=None)


def test_band_bounds_are_inclusive_and_highest_cat_id_breaks_ties(spark, fleet):
    cats = [
        make_cat(1, "Tom", 10),
        make_cat(2, "Unknown", 12),
        make_cat(3, pounds=None),
        make_cat(4, reach=None),
        make_cat(5, reach=-1),
    ]
    events = [
        weight(at(0), pounds) for pounds in (8.99, 9, 9, 10.99, 11, 13, 13.01, "n/a")
    ]
    events += [weight(None, 10), weight(at(0), 10, account=2)]
    attributed_df = rosters.attribute_readings(
        spark, fleet(activity_log=events, cats=cats)
    )
    assert collect_sorted_rows(attributed_df, "weight", "cat_name") == [
        (9, "Tom"),
        (9, "Tom"),
        (10.99, "Tom"),
        (11, "Unknown"),
        (13, "Unknown"),
    ]


@pytest.mark.usefixtures("at_any_scale")
def test_attribution_matches_brute_force(spark, fleet):
    rng = random.Random(2)
    weight_ranges = [0, 0.1, 0.5, 1, 1, 3, 60, -1, math.inf, math.nan]
    cats = [
        make_cat(
            n, "Tom", rng.randrange(-20, 500) / 10, rng.choice(weight_ranges), n % 40
        )
        for n in range(240)
    ]
    readings = [
        (account_id, tenths / 10) for account_id in range(41) for tenths in range(550)
    ]
    events = [
        weight(at(0), pounds, account=account_id) for account_id, pounds in readings
    ]
    attributed_df = rosters.attribute_readings(
        spark, fleet(activity_log=events, cats=cats)
    )
    expected = [
        (*reading, match_cat_brute_force(cats, *reading)) for reading in readings
    ]
    assert collect_sorted_rows(attributed_df, "account_id", "weight", "cat_id") == [
        row for row in expected if row[-1] is not None
    ]


def test_attribution_handles_thousands_of_bands_in_one_bucket(spark, fleet):
    rng = random.Random(4)
    cats = [
        make_cat(
            n,
            pounds=rng.uniform(10.5, 11.5),
            reach=rng.random() * (1 - n / 8000) ** 4 / 2,
        )
        for n in range(8000)
    ]
    readings = [round(rng.uniform(10, 12), 4) for _ in range(300)]
    attributed_df = rosters.attribute_readings(
        spark,
        fleet(activity_log=[weight(at(0), pounds) for pounds in readings], cats=cats),
    )
    expected = [
        (pounds, match_cat_brute_force(cats, 1, pounds)) for pounds in sorted(readings)
    ]
    assert collect_sorted_rows(attributed_df, "weight", "cat_id") == [
        row for row in expected if row[-1] is not None
    ]


@pytest.mark.parametrize("longest_list", [1, 100])
def test_as_of_attribution_matches_edit_replay(spark, fleet, longest_list):
    rng = random.Random(3)

    def make_random_cat(cat_id: int) -> dict:
        return make_cat(cat_id, pounds=rng.randrange(8, 14), account=rng.randrange(2))

    cats = [make_random_cat(cat_id) for cat_id in range(5)]
    edits = [
        make_edit(
            n,
            at(-rng.randrange(9)),
            make_random_cat(rng.randrange(8)),
            rng.random() < 0.3,
        )
        for n in range(30)
    ]
    expected, events = [], []
    for ts in map(at, range(-10, 1)):
        applied_edits = sorted(
            (e for e in edits if e["edited_at"] <= ts),
            key=lambda e: (e["edited_at"], e["edit_id"]),
        )
        roster = [
            cat
            for cat in {e["cat_id"]: e for e in cats + applied_edits}.values()
            if not cat.get("removed")
        ]
        events += [weight(ts, pounds) for pounds in range(6, 16)]
        expected += [
            (ts, pounds, match_cat_brute_force(roster, 1, pounds))
            for pounds in range(6, 16)
        ]
    tables = Tables(
        spark, fleet(activity_log=events, cats=cats, roster_edits=edits + edits[:5])
    )
    attributed_df = attribute_as_of(
        weights(tables.activity_log), tables.cats, tables.roster_edits, longest_list
    )
    assert collect_sorted_rows(attributed_df, "ts", "weight", "cat_id") == [
        row for row in expected if row[-1] is not None
    ]


def test_adjacent_bands_are_grouped_and_can_jointly_shadow_a_cat(spark, fleet):
    cats = [
        make_cat(1, pounds=10),
        make_cat(2, pounds=9),
        make_cat(3, pounds=11),
        make_cat(4, pounds=13),
        make_cat(5, pounds=15.5),
    ]
    groups_df = rosters.confusable_cat_groups(
        spark, fleet(cats=[*cats, make_cat(6, reach=-1)])
    )
    assert collect_sorted_rows(groups_df.drop("account_id")) == [
        (1, 1, 4, 8, 14, True),
        (2, 1, 4, 8, 14, False),
        (3, 1, 4, 8, 14, False),
        (4, 1, 4, 8, 14, False),
        (5, 5, 1, 14.5, 16.5, False),
    ]


def test_upsert_ignores_late_arriving_stale_edits(spark, fleet, home):
    edits = [
        make_edit(1, at(-2), make_cat(1), removed=True),
        make_edit(2, at(-2), make_cat(2, "Newer")),
        make_edit(8, at(-5), make_cat(1, "Back")),
        make_edit(9, at(-5), make_cat(2, "Older")),
        make_edit(10, at(-1), make_cat(4, "Kitten")),
    ]
    data_dir = fleet(cats=[make_cat(1), make_cat(2), make_cat(3)], roster_edits=edits)
    roster_df = run_with_crashes(lambda: rosters.roster_upsert(spark, data_dir, home))
    assert collect_sorted_rows(roster_df, "cat_id", "cat_name") == [
        (2, "Newer"),
        (3, "Tom"),
        (4, "Kitten"),
    ]


def test_missed_days_report_first_matching_cause(spark, fleet):
    cats = [
        make_cat(1, pounds=None),
        *[make_cat(n, account=n) for n in range(2, 7)],
        make_cat(7, account=4),
    ]
    events = [
        status(at(-1), "OFFLINE", account=2),
        weight(at(-1), 10, account=3),
        weight(at(0), 10, account=4),
        weight(at(0), 20, account=5),
        status(at(0), "READY", account=6),
    ]
    assert collect_sorted_rows(
        rosters.missed_day_causes(spark, fleet(activity_log=events, cats=cats)).drop(
            "account_id"
        )
    ) == [
        (1, "no_band", None),
        (2, "box_down", None),
        (3, "no_data", at(-1)),
        (4, "shadowed", None),
        (5, "unmatched_weight", None),
        (6, "unexplained", None),
    ]
