"""Generate alerts from raw log entries, for all accounts at once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, lit, when

from boxwatch.functions.clock import (
    days_before,
    explode_date_range,
    utc_midnight,
    in_date_range,
    period_start,
    utc_date,
)
from boxwatch.operators import lookback, rules, sessions
from boxwatch.operators.bands import get_cat_readings
from boxwatch.operators.parsing import weights
from boxwatch.operators.policy import Policy, window_seconds
from boxwatch.operators.rules import ALERT_COLUMNS, Rule, generate_alerts
from boxwatch.operators.spreading import repartition_by_key
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables


def measure_cats(
    tallies: DataFrame, policy: Policy, further_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute daily metrics per cat and `alert_date` from weight counts that include that column.

    Input that is already partitioned by cat is not shuffled again.
    """
    keys = ["cat_id", "alert_date", *further_keys]
    lookback_count = when(lookback.is_in_lookback(), col("n"))
    with_stats = lookback.with_weighted_mean_stddev(
        policy.attach(tallies), keys, "weight", lookback_count
    )
    flagged = with_stats.withColumn(
        "typical", lookback.is_inlier("weight", col("weight_stddev_multiplier"))
    )
    return lookback.compute_daily_metrics(flagged, keys, "weight")


class Detector:
    """Runs the detections for one run date. "Today" is everything from that date's midnight UTC on.

    Each method reads only the log dates and tables that it needs.
    """

    def __init__(self, tables: Tables, run_date: date, policy: Policy | None = None):
        self._tables = tables
        self._run_date = run_date
        self._policy = policy or Policy()
        self._today = utc_midnight(run_date)
        self._recent = self._policy.recent(tables.activity_log, run_date)

    def daily_alerts(self) -> DataFrame:
        """Detect weight drops, rising usage and missed days in a single pass over the log."""
        metrics = self._daily_measures(self._recent)
        return self._alerts(
            metrics, rules.DAILY_RULES, lit(None).cast("timestamp").alias("started_at")
        )

    def hourly_alerts(self) -> DataFrame:
        """Detect usage spikes and unusual visits. `started_at` is the start of the window or the visit."""
        spikes = self.usage_spikes().select(
            *ALERT_COLUMNS, col("window_start").alias("started_at")
        )
        visits = self.unusual_visits().select(
            *ALERT_COLUMNS, col("start_time").alias("started_at")
        )
        return spikes.unionByName(visits)

    def weight_drops(self) -> DataFrame:
        """Detect cats whose average weight, excluding outliers, fell between the two halves of the lookback."""
        detail_cols = ["past_average", "current_average", "difference"]
        return self._alerts(self.lookback_measures(), [rules.WEIGHT_DROP], *detail_cols)

    def usage_trends(self) -> DataFrame:
        """Detect cats whose visits per day have been rising over the lookback."""
        return self._alerts(self.lookback_measures(), [rules.USAGE_TREND], "slope")

    def missed_days(self) -> DataFrame:
        """Detect registered cats with no reading today, regardless of the cause."""
        seen_today = (
            self._todays_readings().select("cat_id", lit(True).alias("seen")).distinct()
        )
        return self._alerts(seen_today, [rules.MISSED_DAY])

    def usage_spikes(self) -> DataFrame:
        """Detect today's windows in which a cat had too many readings."""
        return self._alerts(
            self.window_counts(), [rules.USAGE_SPIKE], "window_start", "activity_count"
        )

    def unusual_visits(self) -> DataFrame:
        """Detect today's visits that were much longer or shorter than the cat's visits in the lookback."""
        return self._alerts(
            self.visit_scores(),
            [rules.VISIT_DURATION],
            "start_time",
            "duration_s",
            "z_score",
        )

    def lookback_measures(self) -> DataFrame:
        """Compute each cat's weight averages and usage slope over the lookback."""
        return self._daily_measures(self._recent.filter(col("ts") <= self._today)).drop(
            "seen"
        )

    def window_counts(self) -> DataFrame:
        """Count today's readings per cat and tumbling spike window."""
        readings = self._policy.attach(self._todays_readings(), many_per_cat=True)
        window_start = period_start("ts", window_seconds("spike_window")).alias(
            "window_start"
        )
        return readings.groupBy("cat_id", window_start).agg(
            count("*").alias("activity_count")
        )

    def visit_scores(self) -> DataFrame:
        """Return today's visits with their z-scores. All boxes of an account are sessionized together."""
        account_visits = sessions.get_attributed_visits(
            self._recent, self._tables, ["account_id"]
        )
        visits = self._policy.attach(account_visits, many_per_cat=True)
        recent_visits = visits.filter(
            datediff(lit(self._run_date), utc_date("start_time"))
            <= col("lookback_days")
        )
        return score_today(
            recent_visits.select("cat_id", "start_time", "duration_s"), self._run_date
        )

    def _todays_readings(self) -> DataFrame:
        return get_cat_readings(
            self._tables.activity_log.filter(col("ts") >= self._today),
            self._tables.cats,
        )

    def _daily_measures(self, entries: DataFrame) -> DataFrame:
        weight_counts = lookback.count_daily_weights(
            get_cat_readings(entries, self._tables.cats)
        ).repartition("cat_id")
        return measure_cats(
            weight_counts.withColumn("alert_date", lit(self._run_date)), self._policy
        ).drop("alert_date")

    def _alerts(
        self,
        metrics: DataFrame,
        alert_rules: Sequence[Rule],
        *detail_cols: str | Column
    ) -> DataFrame:
        cats = self._policy.attach(self._tables.cats).withColumn(
            "alert_date", lit(self._run_date)
        )
        return generate_alerts(
            cats.join(metrics, "cat_id", "left"), alert_rules
        ).select(*ALERT_COLUMNS, *detail_cols)


def score_today(visits: DataFrame, run_date: date) -> DataFrame:
    """Score each cat's visits on or after the run date against a baseline of all its earlier visits."""
    visits = materialize(visits, "visits")
    is_today = col("start_time") >= utc_midnight(run_date)
    baselines = sessions.compute_duration_baselines(
        visits.filter(~is_today), ["cat_id"]
    )
    return sessions.score_durations(visits.filter(is_today), baselines, ["cat_id"])


def weight_counts_by_alert_date(
    entries: DataFrame,
    cats: DataFrame,
    first: date,
    last: date,
    days: int,
    *further_keys: Column,
    copies: int = 1
) -> DataFrame:
    """Return weight counts per cat, exploded to each `alert_date` in the range whose lookback includes them.

    `days` is the lookback length. Rows are exploded only after the final shuffle, whose partitions are
    sized for `copies` times the result.
    """
    entries = entries.filter(in_date_range("ts", days_before(first, days), last))
    weight_counts = lookback.count_daily_weights(
        get_cat_readings(entries, cats), *further_keys
    )
    estimated_rows = weights(entries).count() * (min(days, (last - first).days) + 1)
    return lookback.explode_alert_dates(
        repartition_by_key(weight_counts, ["cat_id"], estimated_rows * copies),
        days,
        first,
        last,
    )


def daily_alerts_between(
    entries: DataFrame, cats: DataFrame, first: date, last: date, policy: Policy
) -> DataFrame:
    """Compute the daily alerts for every date in a range, as if run at the end of each date."""
    metrics = measure_cats(
        weight_counts_by_alert_date(
            entries, cats, first, last, policy.longest_lookback
        ),
        policy,
    )
    cat_dates = policy.attach(cats).withColumn(
        "alert_date", explode_date_range(first, last)
    )
    cat_metrics = cat_dates.join(metrics, ["cat_id", "alert_date"], "left")
    return generate_alerts(cat_metrics, rules.DAILY_RULES).select(ALERT_COLUMNS)
