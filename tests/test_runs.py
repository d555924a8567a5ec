"""End-to-end tests for the scheduled job, backfills and the CLI."""

import email
import inspect
import json
from datetime import datetime
from email.policy import default

import pytest

from boxwatch import catalog
from boxwatch.cli import main
from boxwatch.plans.backtests import backfill_daily_alerts
from boxwatch.plans.periods import RUN_DATE
from boxwatch.plans.runs import Monitor, daily_run, hourly_run
from boxwatch.plans.runs_sql import REFRESH_RUN
from boxwatch.sources.tables import Tables
from tests.building import at, make_cat, fetch, weight
from tests.comparing import assert_matches_sql, collect_sorted_rows, values
from tests.crashing import run_with_crashes, with_failing_tasks

CATS = [make_cat(1, "Tom", 10), make_cat(2, "Kit", 4)]


def test_rejects_unknown_mode(spark, home):
    with pytest.raises(ValueError, match="weekly"):
        Monitor(Tables(spark), home).run(RUN_DATE, mode="weekly")


@pytest.mark.parametrize("mode", ["daily", "hourly"])
def test_run_without_alerts_produces_no_messages(spark, fleet, home, mode):
    result = Monitor(Tables(spark, fleet()), home).run(RUN_DATE, mode=mode)
    assert (
        collect_sorted_rows(result.alerts, "cat_id", "rule_triggered", "details") == []
    )
    assert collect_sorted_rows(result.messages, "subject", "body") == []


def test_restarted_refresh_writes_entries_and_messages_exactly_once(spark, fleet, home):
    stored_entry = weight(at(-1, "08:00"), 4)
    new_entry = weight(at(0, "08:00"), 10)
    tables = Tables(
        spark,
        fleet(
            cats=CATS,
            activity_log=[stored_entry],
            fetches=[fetch(1, at(0, "09:00"), [new_entry, stored_entry])],
        ),
    )
    run_with_crashes(lambda: Monitor(tables, home).run(RUN_DATE, refresh=True).alerts)

    monitor = Monitor(tables, home)
    assert monitor.run(RUN_DATE, refresh=True).posted.isEmpty()
    assert values(monitor.history.read(), "ts") == [stored_entry["ts"], new_entry["ts"]]
    assert values(monitor.outbox.read(), "body") == [
        "Kit (1 alert):\n  - missed_day_detection: Kit was not seen using the litter box today"
    ]


@pytest.mark.parametrize("job", [daily_run, hourly_run])
def test_rerun_returns_same_messages_without_outbox_duplicates(spark, fleet, home, job):
    data_dir = fleet(cats=CATS, activity_log=[weight(at(0), 10)] * 4)
    first_messages = collect_sorted_rows(job(spark, data_dir, home=home))
    assert collect_sorted_rows(job(spark, data_dir, home=home)) == first_messages
    assert (
        Monitor(Tables(spark), home).outbox.read().count() == len(first_messages) == 1
    )


def test_landed_json_produces_one_email_and_one_logged_alert_across_restarts(
    spark, fleet, home, tmp_path
):
    # The addresses are made up for the test.
    accounts = [
        {"account_id": 1, "sender": "box@example.org", "recipient": "owner@example.org"}
    ]
    (landing_dir := tmp_path / "landing").mkdir()
    response = fetch(1, at(0, "09:00"), [weight(at(0, "08:00"), 10)])
    (landing_dir / "1.json").write_text(
        json.dumps(response, default=datetime.isoformat)
    )
    monitor = Monitor(
        Tables(spark, fleet(cats=CATS, accounts=accounts)),
        home,
        landing=str(landing_dir),
    )
    monitor.run(RUN_DATE, refresh=True)
    run_with_crashes(
        lambda: monitor.dispatch(RUN_DATE, "daily", at(0, "20:00")), at_writes="/spool/"
    )
    monitor.run(RUN_DATE, refresh=True)
    assert monitor.dispatch(RUN_DATE, "daily", at(0, "20:00")).isEmpty()

    (message,) = [
        email.message_from_string(text, policy=default)
        for text in values(monitor.spool.read(), "message")
    ]
    assert (message["To"], message["Subject"]) == (
        "owner@example.org",
        "Litter box alert: Kit (1 total)",
    )
    assert "Kit was not seen" in message.get_content()
    assert collect_sorted_rows(monitor.alert_log.read(), "run_at", "cat_name") == [
        (at(0, "20:00"), "Kit")
    ]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tiny_fleet, home, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(spark, tiny_fleet)
    flaky_tables = {
        name: with_failing_tasks(tables.read(name))
        for name in ("activity_log", "fetches", "cats")
    }
    monitor = Monitor(tables.using(**flaky_tables), home)
    alerts_df = monitor.run(RUN_DATE, refresh=True).alerts.unionByName(
        monitor.run(RUN_DATE, mode="hourly").alerts
    )
    assert assert_matches_sql(alerts_df, REFRESH_RUN, tiny_fleet) > 0


def test_first_run_fetches_automatically_and_later_runs_require_refresh(
    spark, fleet, home
):
    fetches = [
        fetch(1, at(0, "09:00"), [weight(at(0, "08:00"), 10)]),
        fetch(2, at(0, "11:00"), [weight(at(0), 4)]),
    ]
    tables = Tables(
        spark, fleet(cats=[*CATS, make_cat(3, "Stranger", account=2)], fetches=fetches)
    )
    monitor = Monitor(tables, home, adopt_log=False)
    assert values(
        run_with_crashes(lambda: monitor.run(RUN_DATE).alerts, at_writes="/history/"),
        "cat_name",
    ) == ["Kit"]
    assert values(monitor.run(RUN_DATE).alerts, "cat_name") == ["Kit"]
    assert monitor.run(RUN_DATE, refresh=True).alerts.isEmpty()


def test_first_run_with_refresh_ingests_all_pending_fetches(spark, fleet, home):
    fetches = [
        fetch(1, at(0, "09:00"), [weight(at(0, "08:00"), 10)]),
        fetch(2, at(0, "11:00"), [weight(at(0), 4)]),
    ]
    monitor = Monitor(
        Tables(spark, fleet(cats=CATS, fetches=fetches)), home, adopt_log=False
    )
    assert monitor.run(RUN_DATE, refresh=True).alerts.isEmpty()


def test_existing_spike_with_higher_count_is_not_reported_as_new(spark, fleet, home):
    def run_hourly(log: list[dict]):
        monitor = Monitor(Tables(spark, fleet(cats=CATS, activity_log=log)), home)
        return monitor.run(RUN_DATE, mode="hourly", only_new=True)

    assert values(run_hourly([weight(at(0), 10)] * 4).messages, "subject") == [
        "Litter box alert: Tom (1 total)"
    ]
    alerts_df, messages_df, _ = run_hourly(
        [weight(at(0), 10)] * 5 + [weight(at(0), 4)] * 4
    )
    assert values(alerts_df, "cat_name") == ["Kit", "Tom"]
    assert values(messages_df, "subject") == ["Litter box alert: Kit (1 total)"]


def test_backfill_resumes_and_rerun_overwrites_only_its_date_range(spark, fleet, home):
    def run_backfill(data_dir: str, start_day: int, end_day: int, **options):
        return backfill_daily_alerts(
            spark,
            data_dir,
            at(start_day).date(),
            at(end_day).date(),
            home=home,
            **options,
        )

    no_activity_dir = fleet(cats=[make_cat(1)])
    daily_activity_dir = fleet(
        cats=[make_cat(1)],
        activity_log=[weight(at(day, "08:00"), 10) for day in (-2, -1, 0)],
    )
    resume_options = {"resume_as": "march", "days_per_step": 2}
    assert (
        run_with_crashes(
            lambda: run_backfill(no_activity_dir, -2, 0, **resume_options),
            committed=True,
        ).count()
        == 3
    )
    assert run_backfill(daily_activity_dir, -1, -1).isEmpty()
    assert values(
        run_backfill(daily_activity_dir, -2, 0, **resume_options), "alert_date"
    ) == [at(-2).date(), at(0).date()]


def test_cli_runs_monitor(spark, fleet, home, capsys):
    data_dir = fleet(cats=CATS, activity_log=[weight(at(-3, "08:00"), 10)] * 2)
    options = [
        "--date",
        "2025-03-18",
        "--mode",
        "hourly",
        "--settings",
        '{"spike_visit_threshold": 1}',
    ]
    main(["monitor", data_dir, home, *options])
    assert (
        capsys.readouterr().out
        == "hourly run for 2025-03-18: 1 alerts, 1 new messages, 0 new e-mails\n"
    )


def test_cli_runs_job_with_options(spark, fleet, home):
    data_dir = fleet(cats=CATS, activity_log=[weight(at(-3, "08:00"), 10)])
    main(
        [
            "job",
            "missed_day_alerts",
            data_dir,
            "--run-date",
            "2025-03-18",
            "--output",
            home,
        ]
    )
    assert values(spark.read.parquet(home), "cat_name") == ["Kit"]


def test_cli_run_date_defaults_to_today(spark, fleet, home, monkeypatch):
    monkeypatch.setattr("boxwatch.cli._now", lambda: at(400))
    data_dir = fleet(cats=CATS, activity_log=[weight(at(400), 10), weight(at(399), 4)])
    main(["job", "missed_day_alerts", data_dir, "--output", home])
    assert collect_sorted_rows(spark.read.parquet(home), "alert_date", "cat_name") == [
        (at(400).date(), "Kit")
    ]


def test_cli_reports_invalid_setting(capsys):
    with pytest.raises(SystemExit):
        main(["monitor", "data", "home", "--settings", '{"lookback_days": -1}'])
    assert "invalid setting lookback_days" in capsys.readouterr().err


def test_every_job_has_docstring_and_option_defaults():
    for job in catalog.discover_jobs().values():
        assert inspect.getdoc(job)
        assert all(
            option.default is not option.empty
            for option in catalog.get_job_options(job)
        )
