"""The scheduled job: refresh the history, run the detections, and post one message per account."""

from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from boxwatch.functions.clock import days_before
from boxwatch.operators import digest, merging, rules
from boxwatch.operators.detections import Detector
from boxwatch.operators.joins import lookup_join, null_safe_filter_join
from boxwatch.operators.policy import OwnerPolicy, Policy
from boxwatch.plans.periods import RUN_DATE
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources import schemas
from boxwatch.sources.history import History, MergeFn
from boxwatch.sources.landing import LandedResponses
from boxwatch.sources.scratch import new_scratch_path, resolve_table_path
from boxwatch.sources.store import AppendTable
from boxwatch.sources.tables import Tables

MODES = {"daily": Detector.daily_alerts, "hourly": Detector.hourly_alerts}

_RUN_ALERT_SCHEMA = f"run_mode string, {rules.ALERT_SCHEMA}, started_at timestamp"
_OUTBOX_SCHEMA = """
    run_date date, run_mode string, account_id bigint, sender string, recipient string,
    n_alerts bigint, subject string, body string"""
_MESSAGE_DEDUP_KEYS = ["run_date", "run_mode", "account_id", "body"]

# These keys identify an alert within a date, even if its count or duration changes between runs.
_ALERT_DEDUP_KEYS = ["cat_id", "rule_triggered", "started_at"]
_NOTIFIED_ALERT_SCHEMA = "cat_id bigint, rule_triggered string, started_at timestamp"


class RunResult(NamedTuple):
    """A run's alerts, its messages as stored in the outbox, and the subset that was newly `posted`."""

    alerts: DataFrame
    messages: DataFrame
    posted: DataFrame


class Monitor:
    """A deployment of the monitoring job: its inputs and the tables it maintains under `home`.

    - `history`: the raw entries. The input `activity_log` is used instead until the first refresh.
    - `alerts`: the alerts from the latest run of each date and mode.
    - `outbox`: the messages to deliver. The job itself never sends email.
    - `spool` and `alert_log`: the rendered emails and the alerts from all runs; see `dispatch`.

    If `landing` is set, fetch responses are loaded from the JSON Lines files in that directory.

    If `adopt_log` is false or there is no `activity_log`, the history is bootstrapped from the fetches
    and only accounts with at least one fetch are monitored.
    """

    def __init__(
        self,
        tables: Tables,
        home: str,
        policy: Policy | None = None,
        adopt_log: bool = True,
        merge: MergeFn = merging.new_by_timestamp,
        landing: str | None = None,
    ):
        spark = tables.spark
        self.history = History(spark, f"{home}/history")
        self.outbox = AppendTable(spark, f"{home}/outbox", _OUTBOX_SCHEMA)
        self.spool = AppendTable(
            spark, f"{home}/spool", f"{_OUTBOX_SCHEMA}, message string"
        )
        self.alert_log = AppendTable(spark, f"{home}/alert_log", schemas.ALERT_LOG)
        self._enrolled = AppendTable(spark, f"{home}/enrolled", "account_id bigint")
        self._tables = tables
        self._home = home
        self._policy = policy or Policy()
        self._adopts_log = adopt_log and tables.has("activity_log")
        self._merge = merge
        self._landing = landing

    def run(
        self,
        run_date: date,
        refresh: bool = False,
        mode: str = "daily",
        only_new: bool = False,
    ) -> RunResult:
        """Run the detections for `mode`, first merging the fetches if `refresh` is set or there is no history.

        Runs are idempotent and can be restarted at any point: history entries are never written twice,
        and outbox messages are deduplicated per date and mode. A message lists all of the date's
        alerts or, with `only_new`, those not posted by an earlier `only_new` run.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
        if not self._adopts_log and not self.history.exists():
            self._start_from_fetches()
        if refresh:
            self._refresh()
        detected = MODES[mode](
            Detector(self._current_tables(run_date), run_date, self._policy)
        )
        alerts = self.alerts(run_date, mode).rewrite(
            detected.withColumn("run_mode", lit(mode))
        )
        post_fn = self._post_new if only_new else self._post
        return RunResult(alerts.drop("started_at"), *post_fn(alerts, run_date, mode))

    def dispatch(self, run_date: date, mode: str, run_at: datetime) -> DataFrame:
        """Log a run's alerts with timestamp `run_at`, spool its messages as emails, and return the new emails.

        Both writes are idempotent. No email is spooled for an account with a missing address.
        """
        first_id = (self.alert_log.read().agg(F.max("alert_id")).first()[0] or 0) + 1
        alerts = (
            self.alerts(run_date, mode)
            .read()
            .repartition("account_id")
            .sortWithinPartitions(_alert_sort_key())
        )
        with_ids = alerts.withColumns(
            {
                "alert_id": monotonically_increasing_id() + first_id,
                "run_at": lit(run_at),
            }
        )
        self.alert_log.append(
            with_ids, f"{run_date}_{mode}_{run_at.astimezone(UTC):%Y%m%dT%H%M%S}"
        )
        messages = self.outbox.read().filter(
            (col("run_date") == run_date) & (col("run_mode") == mode)
        )
        return self.spool.append_new(
            digest.render_emails(messages), _MESSAGE_DEDUP_KEYS
        )

    def alerts(self, run_date: date, mode: str) -> AppendTable:
        """Return the table of alerts from the latest run of this date and mode."""
        return AppendTable(
            self._tables.spark,
            f"{self._home}/alerts/{run_date}/{mode}",
            _RUN_ALERT_SCHEMA,
        )

    def _fetches(self) -> DataFrame:
        if self._landing is None:
            return self._tables.fetches
        responses = LandedResponses(self._tables.spark, f"{self._home}/landed")
        responses.load(self._landing)
        return responses.read()

    def _start_from_fetches(self) -> None:
        fetches = self._fetches()
        # Write the history last, because its existence marks the bootstrap as complete.
        self._enrol(fetches)
        self.history.create(
            merging.explode_fetches(merging.get_first_refreshes(fetches))
        )

    def _refresh(self) -> None:
        if not self.history.exists():
            self.history.create(self._tables.activity_log)
        fetches = self._fetches()
        self.history.refresh(merging.explode_fetches(fetches), self._merge)
        if self._enrolled.exists():
            self._enrol(fetches)

    def _enrol(self, fetches: DataFrame) -> None:
        self._enrolled.append_new(
            fetches.select("account_id").distinct(), ["account_id"]
        )

    def _current_tables(self, run_date: date) -> Tables:
        tables = self._tables
        if self.history.exists():
            lookback_start = days_before(run_date, self._policy.longest_lookback)
            tables = tables.using(activity_log=self.history.read(lookback_start))
        if self._enrolled.exists():
            enrolled_cats = lookup_join(
                tables.cats, self._enrolled.read(), ["account_id"], "left_semi"
            )
            tables = tables.using(cats=enrolled_cats)
        return tables

    def _post(
        self, alerts: DataFrame, run_date: date, mode: str
    ) -> tuple[DataFrame, DataFrame]:
        messages = digest.with_email_addresses(
            digest.digests(alerts, ["account_id"], _alert_sort_key()),
            self._tables.accounts,
        )
        outbox_rows = messages.withColumns(
            {"run_date": lit(run_date), "run_mode": lit(mode)}
        )
        is_first_write = not self.outbox.exists()
        posted = self.outbox.append_new(outbox_rows, _MESSAGE_DEDUP_KEYS)
        stored = (
            posted
            if is_first_write
            else null_safe_filter_join(
                self.outbox.read(), outbox_rows, _MESSAGE_DEDUP_KEYS, "left_semi"
            )
        )
        return stored.drop("run_date", "run_mode"), posted.drop("run_date", "run_mode")

    def _post_new(
        self, alerts: DataFrame, run_date: date, mode: str
    ) -> tuple[DataFrame, DataFrame]:
        notified_alerts = AppendTable(
            self._tables.spark, f"{self._home}/told/{run_date}", _NOTIFIED_ALERT_SCHEMA
        )
        new_alerts = null_safe_filter_join(
            alerts, notified_alerts.read(), _ALERT_DEDUP_KEYS, "left_anti"
        )
        # If the job fails between these two writes, a retry builds the same messages and the outbox deduplicates them.
        messages = self._post(new_alerts, run_date, mode)
        notified_alerts.append(new_alerts)
        return messages


def _alert_sort_key() -> Column:
    return struct(rules.rule_rank(), "cat_id", "started_at")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home: str | None = None,
) -> DataFrame:
    """Post one message per account covering its cats' weight drops, rising usage and missed days."""
    return (
        Monitor(Tables(spark, data_dir), home or new_scratch_path(spark, "daily"))
        .run(run_date)
        .messages
    )


def hourly_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home: str | None = None,
) -> DataFrame:
    """Post one message per account covering the run date's usage spikes and unusually long or short visits."""
    return (
        Monitor(Tables(spark, data_dir), home or new_scratch_path(spark, "hourly"))
        .run(run_date, mode="hourly")
        .messages
    )


def refresh_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home: str | None = None,
) -> DataFrame:
    """Merge the fetches into the history, run both modes on it, and return all their alerts."""
    monitor = Monitor(
        Tables(spark, data_dir), home or new_scratch_path(spark, "refresh")
    )
    hourly = monitor.run(run_date, refresh=True, mode="hourly")
    return hourly.alerts.unionByName(monitor.run(run_date).alerts)


def first_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home: str | None = None,
) -> DataFrame:
    """Bootstrap the history from each account's first fetched week, and return the daily alerts."""
    monitor = Monitor(
        Tables(spark, data_dir),
        home or new_scratch_path(spark, "first"),
        adopt_log=False,
    )
    return monitor.run(run_date).alerts.drop("run_mode")


def account_settings_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home: str | None = None,
    defaults: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate all five rules with per-account settings, then store and return the alerts."""
    tables = Tables(spark, data_dir)
    detector = Detector(
        tables, run_date, OwnerPolicy(tables.cats, tables.accounts, defaults)
    )
    daily, hourly = (
        detect(detector).withColumn("run_mode", lit(mode))
        for mode, detect in MODES.items()
    )
    table = AppendTable(
        spark,
        resolve_table_path(spark, home, f"owner_alerts/{run_date}"),
        _RUN_ALERT_SCHEMA,
    )
    return table.rewrite(daily.unionByName(hourly)).drop("started_at")
