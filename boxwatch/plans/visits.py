"""Visit sessionization based on cat-detected and cleaning events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from boxwatch.functions.clock import days_before, utc_midnight
from boxwatch.functions.stats import exceeds_threshold
from boxwatch.operators import sessions
from boxwatch.operators.bands import assign_cat_ids
from boxwatch.operators.detections import score_today
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.parsing import DEVICE_KEYS, CAT_DETECTED_EVENT, get_typed_events
from boxwatch.plans.periods import RUN_DATE
from boxwatch.settings import DEFAULTS
from boxwatch.sources.tables import Tables


def visit_sessions(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Return completed visits per device with their weight, cat and duration, optionally from `since` onward."""
    tables = Tables(spark, data_dir)
    entries = (
        tables.activity_log.filter(col("ts") >= utc_midnight(since))
        if since
        else tables.activity_log
    )
    visits = sessions.get_attributed_visits(entries, tables, keep_unmatched=True)
    return visits.select(
        *DEVICE_KEYS, "start_time", "end_time", "weight", "cat_id", "duration_s"
    )


def event_session_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a session ID: the running count of cat-detected events across the account's devices."""
    tables = Tables(spark, data_dir)
    account_keys = ["account_id"]
    events = get_typed_events(tables.activity_log, tables.status_codes)
    is_start = col("event_type") == CAT_DETECTED_EVENT
    sessionized = sessions.with_session_ids(
        events, account_keys, is_start, HotKeys(tables.activity_log, account_keys)
    )
    return sessionized.select(*DEVICE_KEYS, "ts", "event_type", "session_id")


def visit_duration_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    baseline_days: int = 14,
    threshold: float = DEFAULTS.duration_stddev_multiplier,
) -> DataFrame:
    """Compute duration z-scores for each device's visits on the run date against the cat's prior `baseline_days`."""
    visits = visit_sessions(
        spark, data_dir, days_before(run_date, baseline_days)
    ).dropna(subset="cat_id")
    is_anomalous = exceeds_threshold(col("z_score"), threshold).eqNullSafe(True)
    return score_today(visits, run_date).select(
        *DEVICE_KEYS,
        "start_time",
        "cat_id",
        "duration_s",
        "baseline_n",
        "baseline_mean",
        "baseline_sd",
        "z_score",
        is_anomalous.alias("anomalous"),
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's sessions by funnel stage: started, completed, weighed, attributed and plausible."""
    tables = Tables(spark, data_dir)
    started_sessions = sessions.sessionize_entries(
        tables.activity_log, tables.status_codes
    )
    hot_keys = HotKeys(tables.activity_log, ["account_id"])
    timed_visits = sessions.sessions_to_visits(
        started_sessions, tables.accounts, hot_keys
    )
    visits = assign_cat_ids(
        timed_visits, tables.cats, keep_unmatched=True, hot_keys=hot_keys
    )
    is_completed = col("end_time").isNotNull()
    is_attributed = is_completed & col("cat_id").isNotNull()
    return visits.groupBy(*DEVICE_KEYS).agg(
        count("*").alias("n_started"),
        count_if(is_completed).alias("n_completed"),
        count_if(is_completed & col("weight").isNotNull()).alias("n_weighed"),
        count_if(is_attributed).alias("n_attributed"),
        count_if(is_attributed & (col("duration_s") > 0)).alias("n_plausible"),
    )
