"""Jobs that rerun the detections over past dates, other thresholds or earlier states of the data."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from boxwatch.functions.clock import explode_date_range, utc_date
from boxwatch.functions.stats import exceeds_threshold
from boxwatch.operators import rules
from boxwatch.operators.detections import (
    Detector,
    daily_alerts_between,
    weight_counts_by_alert_date,
    measure_cats,
)
from boxwatch.operators.policy import Policy
from boxwatch.operators.reruns import replay_hourly_alerts
from boxwatch.plans.periods import FIRST_FULL_LOOKBACK, RUN_DATE
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.scratch import resolve_table_path
from boxwatch.sources.store import KeyedTable
from boxwatch.sources.tables import Tables

SWEPT_THRESHOLDS = {
    rules.WEIGHT_DROP.name: (0.25, 0.5, 0.75, 1.0),
    rules.USAGE_TREND.name: (0.25, 0.5, 0.75, 1.0),
    rules.USAGE_SPIKE.name: (2.0, 3.0, 4.0, 5.0),
    rules.VISIT_DURATION.name: (1.5, 2.0, 2.5, 3.0),
}


def backfill_daily_alerts(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_FULL_LOOKBACK,
    last: date = RUN_DATE,
    settings: Settings = DEFAULTS,
    home: str | None = None,
    resume_as: str | None = None,
    days_per_step: int = 16,
) -> DataFrame:
    """Recompute the daily alerts for a date range, overwriting the stored alerts for those dates only.

    Each batch of `days_per_step` dates is committed separately. If `resume_as` is set, batches
    already committed by an earlier attempt with the same label are skipped.
    """
    tables = Tables(spark, data_dir)
    key_cols = ["alert_date", "cat_id", "rule_triggered"]
    table = KeyedTable(
        spark,
        resolve_table_path(spark, home, "daily_alerts"),
        rules.ALERT_SCHEMA,
        key_cols,
        "alert_date",
    )
    for offset in range(0, (last - first).days + 1, days_per_step):
        start = first + timedelta(days=offset)
        end = min(last, start + timedelta(days=days_per_step - 1))
        batch_name = resume_as and f"{resume_as}_{start}_{end}"
        if batch_name not in table.names():
            alerts = daily_alerts_between(
                tables.activity_log, tables.cats, start, end, Policy(settings)
            )
            table.replace(
                table.read().filter(col("alert_date").between(start, end)),
                alerts,
                batch_name,
            )
    return table.read().filter(col("alert_date").between(first, last))


def hourly_replay(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay a day's hourly runs and return each alert's first and last run time and number of runs."""
    alerts = replay_hourly_alerts(Tables(spark, data_dir), run_date, settings)
    return alerts.groupBy("cat_id", "rule_triggered", "started_at").agg(
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
        count("*").cast("int").alias("n_runs"),
    )


def late_data_revisions(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_FULL_LOOKBACK,
    last: date = RUN_DATE - timedelta(days=1),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the daily alerts 'withdrawn' or 'added' by late-arriving entries, stored after the end of the day."""
    tables = Tables(spark, data_dir)
    policy = Policy(settings)
    stored_on = utc_date("fetched_at").alias("stored_on")
    weight_counts = weight_counts_by_alert_date(
        tables.activity_log,
        tables.cats,
        first,
        last,
        settings.lookback_days,
        stored_on,
        copies=2,
    )
    views = when(
        col("stored_on") <= col("alert_date"), lit(["timely", "final"])
    ).otherwise(lit(["final"]))
    metrics = policy.attach(
        measure_cats(weight_counts.withColumn("view", explode(views)), policy, ["view"])
    )

    def get_fired_rules(view: str):
        # A cat with no readings in a view has no row for it, so default to the missed-day rule.
        fired = F.first(
            when(col("view") == view, rules.fired_rules(rules.DAILY_RULES)),
            ignorenulls=True,
        )
        return coalesce(fired, lit([rules.MISSED_DAY.name])).alias(view)

    changed_rules = concat(
        array_except("timely", "final"), array_except("final", "timely")
    )
    revision = when(array_contains("final", col("rule_triggered")), "added").otherwise(
        "withdrawn"
    )
    return (
        metrics.groupBy("cat_id", "alert_date")
        .agg(get_fired_rules("timely"), get_fired_rules("final"))
        .withColumn("rule_triggered", explode(changed_rules))
        .select("alert_date", "cat_id", "rule_triggered", revision.alias("revision"))
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    thresholds: dict[str, tuple[float, ...]] = SWEPT_THRESHOLDS,
) -> DataFrame:
    """Count the alerts and the affected cats and accounts for each rule and candidate threshold."""
    tables = Tables(spark, data_dir)
    detector = Detector(tables, run_date)

    def unpivot_scores(
        metrics: DataFrame, score_cols: dict[rules.Rule, str]
    ) -> DataFrame:
        scores_by_rule = create_map(
            [
                expr
                for rule, column in score_cols.items()
                for expr in (lit(rule.name), col(column))
            ]
        )
        return metrics.select(
            "cat_id", explode(scores_by_rule).alias("rule_triggered", "score")
        )

    scores = reduce(
        DataFrame.unionByName,
        [
            unpivot_scores(
                detector.lookback_measures(),
                {rules.WEIGHT_DROP: "difference", rules.USAGE_TREND: "slope"},
            ),
            unpivot_scores(
                detector.window_counts(), {rules.USAGE_SPIKE: "activity_count"}
            ),
            unpivot_scores(detector.visit_scores(), {rules.VISIT_DURATION: "z_score"}),
        ],
    )
    threshold_grid = array(
        [
            struct(lit(rule).alias("rule"), lit(float(threshold)).alias("threshold"))
            for rule, candidates in thresholds.items()
            for threshold in candidates
        ]
    )
    alert_counts = (
        scores.select("*", inline(threshold_grid))
        .filter(
            (col("rule") == col("rule_triggered"))
            & exceeds_threshold(col("score"), col("threshold"))
        )
        .groupBy("rule", "threshold", "cat_id")
        .count()
        .join(tables.cats, "cat_id")
    )
    placeholder_rows = spark.range(1).select(inline(threshold_grid))
    return (
        alert_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(col("rule").alias("rule_triggered"), "threshold")
        .agg(
            zeroifnull(F.sum("count")).alias("n_alerts"),
            count("cat_id").alias("n_cats"),
            count_distinct("account_id").alias("n_accounts"),
        )
    )


def alert_vet_agreement(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_FULL_LOOKBACK,
    last: date = RUN_DATE,
    settings: Settings = DEFAULTS,
    lead_days: int = 3,
) -> DataFrame:
    """Compute each daily rule's precision and recall against vet checks, using alerts from the prior `lead_days`."""
    tables = Tables(spark, data_dir)
    alerts = daily_alerts_between(
        tables.activity_log, tables.cats, first, last, Policy(settings)
    )
    predictions = (
        alerts.withColumn(
            "checked_on",
            explode_date_range(
                date_add("alert_date", 1), date_add("alert_date", lead_days)
            ),
        )
        .groupBy("cat_id", "checked_on")
        .agg(collect_set("rule_triggered").alias("warned_by"))
    )
    labels = tables.vet_checks.dropna(subset="unwell").join(
        tables.cats, "cat_id", "left_semi"
    )

    def build_confusion_matrix(rule: rules.Rule):
        is_flagged = array_contains("warned_by", rule.name).eqNullSafe(True)
        is_unwell = col("unwell")
        return struct(
            lit(rule.name).alias("rule_triggered"),
            count_if(is_flagged & is_unwell).alias("true_pos"),
            count_if(is_flagged & ~is_unwell).alias("false_pos"),
            count_if(~is_flagged & is_unwell).alias("false_neg"),
            count_if(~is_flagged & ~is_unwell).alias("true_neg"),
        )

    true_pos = col("true_pos")
    return (
        labels.join(predictions, ["cat_id", "checked_on"], "left")
        .agg(
            array([build_confusion_matrix(rule) for rule in rules.DAILY_RULES]).alias(
                "per_rule"
            )
        )
        .select(inline("per_rule"))
        .withColumn(
            "alert_precision", try_divide(true_pos, true_pos + col("false_pos"))
        )
        .withColumn("alert_recall", try_divide(true_pos, true_pos + col("false_neg")))
    )
