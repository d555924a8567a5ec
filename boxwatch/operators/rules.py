"""Trigger conditions and message templates for the five alert rules.

Each rule is evaluated against a row containing a cat, its settings and its metrics.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from boxwatch.functions.stats import exceeds_threshold
from boxwatch.functions.text import pounds_text

ALERT_SCHEMA = """
    alert_date date, account_id bigint, cat_id bigint, cat_name string, rule_triggered string, details string"""
ALERT_COLUMNS = [
    "alert_date",
    "account_id",
    "cat_id",
    "cat_name",
    "rule_triggered",
    "details",
]


class Rule(NamedTuple):
    """An alert rule. `name` and the `wording` template are shown to owners; `values` supplies the format arguments."""

    name: str
    fires: Callable[[], Column]
    wording: str
    values: Callable[[], list[Column | str]]


# Do not change the names or message templates: owners' email filters and stored alerts depend on them.
WEIGHT_DROP = Rule(
    name="weight_trajectory_detection",
    fires=lambda: col("difference") > col("weight_drop_threshold"),
    wording="%s weight changed by %s, from %s to %s",
    values=lambda: [
        "cat_name",
        *map(pounds_text, ("difference", "past_average", "current_average")),
    ],
)
USAGE_TREND = Rule(
    name="upward_usage_trend_detection",
    fires=lambda: col("slope") > col("usage_increase_threshold"),
    wording="%s has been using the litter box more over the past %s days",
    values=lambda: ["cat_name", "lookback_days"],
)
MISSED_DAY = Rule(
    name="missed_day_detection",
    fires=lambda: ~col("seen").eqNullSafe(True),
    wording="%s was not seen using the litter box today",
    values=lambda: ["cat_name"],
)
USAGE_SPIKE = Rule(
    name="sudden_usage_spike_detection",
    fires=lambda: col("activity_count") > col("spike_visit_threshold"),
    wording="over %s, %s used the litter box %s times",
    values=lambda: ["spike_window", "cat_name", "activity_count"],
)
VISIT_DURATION = Rule(
    name="visit_duration_anomaly_detection",
    fires=lambda: exceeds_threshold(col("z_score"), col("duration_stddev_multiplier")),
    wording="%s was in the litter box for an anomalous duration of %s seconds",
    values=lambda: ["cat_name", "duration_s"],
)

# Rules by cadence, in the order their alerts appear in a message.
DAILY_RULES = (WEIGHT_DROP, USAGE_TREND, MISSED_DAY)
HOURLY_RULES = (USAGE_SPIKE, VISIT_DURATION)


def generate_alerts(cat_metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode each row into one row per triggered rule, adding `rule_triggered` and `details`."""

    def build_alert(rule: Rule) -> Column:
        details = format_string(rule.wording, *rule.values())
        return when(
            rule.fires(),
            struct(lit(rule.name).alias("rule_triggered"), details.alias("details")),
        )

    triggered = cat_metrics.filter(reduce(or_, [rule.fires() for rule in rules]))
    return triggered.select(
        "*", inline(array_compact(array([build_alert(rule) for rule in rules])))
    )


def fired_rules(rules: Sequence[Rule]) -> Column:
    """Return an array of the names of the rules that a row triggers."""
    return array_compact(array([when(rule.fires(), rule.name) for rule in rules]))


def rule_rank() -> Column:
    """Return the sort position of an alert's rule within a message."""
    return array_position(
        lit([rule.name for rule in HOURLY_RULES + DAILY_RULES]), col("rule_triggered")
    )
