"""Test alert digests, email spooling and alert history. All names, texts and addresses are synthetic."""

import email
import email.policy

from boxwatch.plans import alerts
from tests.building import alert, at
from tests.comparing import collect_sorted_rows
from tests.crashing import run_with_crashes


def test_digest_groups_by_cat_in_order_of_first_alert(spark, fleet):
    log = [
        alert(3, at(0), "tom", None, "second"),
        alert(2, at(0), "Zoë", "quiet", ""),
        alert(1, at(0), "tom", "spike", "first"),
        alert(4, at(1), " Tom", "spike", "ends in space "),
    ]
    assert collect_sorted_rows(
        alerts.alert_digest(spark, fleet(alert_log=log)), "n_alerts", "subject", "body"
    ) == [
        (
            1,
            "Litter box alert:  Tom (1 total)",
            "Tom (1 alert):\n  - spike: ends in space",
        ),
        (
            3,
            "Litter box alert: Zoë, tom (3 total)",
            "tom (2 alerts):\n  - spike: first\n  - None: second\n\nZoë (1 alert):\n  - quiet",
        ),
    ]


def test_each_digest_is_spooled_once_and_round_trips_through_mime(spark, fleet, home):
    # One of these names attempts email header injection.
    names = [
        "Tom",
        "Mürmel 🐈" * 30,
        "Tom\r\nBcc: thief@example.com",
        "=?utf-8?b?eA==?=",
        "x" * 2000,
    ]
    log = [
        alert(n, at(-n), name, details="two\nlines " * 40)
        for n, name in enumerate(names)
    ]
    accounts = [
        {
            "account_id": 1,
            "sender": "box@example.com",
            "recipient": "owner@example.com",
        },
        {"account_id": 2, "sender": "box@example.com", "recipient": ""},
    ]
    folder = fleet(
        alert_log=[*log, alert(8, at(0), account=2), alert(9, at(0), account=3)],
        accounts=accounts,
    )
    spool_df = run_with_crashes(lambda: alerts.mail_spool(spark, folder, home))

    assert (
        collect_sorted_rows(spool_df.filter("account_id > 1"), "status", "message")
        == [("no_address", None)] * 2
    )
    digests = collect_sorted_rows(
        alerts.alert_digest(spark, folder).filter("account_id = 1"),
        "run_at",
        "subject",
        "body",
    )
    spooled = collect_sorted_rows(
        spool_df.filter("status = 'spooled'"), "run_at", "message"
    )
    for (_, subject, body), (_, raw_message) in zip(digests, spooled, strict=True):
        message = email.message_from_string(raw_message, policy=email.policy.default)
        assert (message["From"], message["To"], message["Bcc"]) == (
            "box@example.com",
            "owner@example.com",
            None,
        )
        assert (message["Subject"], message.get_content()) == (subject, body)
        assert raw_message.isascii() and max(map(len, raw_message.splitlines())) <= 998


def test_duplicate_alerts_are_counted_once_across_batches_and_restarts(
    spark, fleet, home
):
    log = [alert(9 - hour, at(0, f"0{hour}:00"), rule=None) for hour in (1, 2, 8)] + [
        alert(20, at(0, "08:00"))
    ]
    folder = fleet(alert_log=log)
    history_df = run_with_crashes(
        lambda: alerts.alert_dedup(spark, folder, home), committed=True
    )
    assert collect_sorted_rows(history_df, "alert_id", "repeats", "last_run_at") == [
        (8, 2, at(0, "08:00")),
        (20, 0, at(0, "08:00")),
    ]


def test_day_without_alerts_ends_episode(spark, fleet):
    day_rule_pairs = [(-5, "b"), (-4, "a"), (-4, "a"), (-2, None)]
    log = [alert(n, at(day), rule=rule) for n, (day, rule) in enumerate(day_rule_pairs)]
    episodes_df = alerts.alert_episodes(spark, fleet(alert_log=log))
    assert collect_sorted_rows(episodes_df, "n_days", "n_rows", "rule_names") == [
        (1, 1, ""),
        (2, 3, "a,b"),
    ]
