"""Standalone jobs for each detection, returning alerts with their supporting metrics."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxwatch.operators.detections import Detector
from boxwatch.operators.policy import Policy, resolve_settings
from boxwatch.plans.periods import RUN_DATE
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.tables import Tables


def weight_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag cats whose average weight, excluding outliers, fell between the two halves of the lookback window."""
    return Detector(Tables(spark, data_dir), run_date, Policy(settings)).weight_drops()


def usage_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag cats whose visit count exceeds the spike threshold in one of today's windows."""
    return Detector(Tables(spark, data_dir), run_date, Policy(settings)).usage_spikes()


def usage_trend_alerts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag cats whose daily visits trend upward over the lookback window, based on a least-squares slope."""
    return Detector(Tables(spark, data_dir), run_date, Policy(settings)).usage_trends()


def missed_day_alerts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag registered cats with no weight reading today. Early in the day, this includes most cats."""
    return Detector(Tables(spark, data_dir), run_date).missed_days()


def visit_duration_alerts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag today's visits that were unusually long or short for the cat."""
    return Detector(
        Tables(spark, data_dir), run_date, Policy(settings)
    ).unusual_visits()


def effective_settings(
    spark: SparkSession, data_dir: str, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's effective settings and the names of any overrides rejected as invalid."""
    settings = resolve_settings(Tables(spark, data_dir).accounts, defaults)
    return settings.select("account_id", *asdict(defaults), "invalid_fields")
