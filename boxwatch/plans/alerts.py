"""Alert log jobs: digests, e-mail spooling, deduplication and episodes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    row_number,
    sort_array,
    struct,
    unix_date,
)

from boxwatch.operators import digest
from boxwatch.sources.increments import IncrementalSource
from boxwatch.sources.scratch import resolve_table_path
from boxwatch.sources.store import AppendTable, KeyedTable
from boxwatch.sources.tables import Tables

_RUN_KEYS = ["account_id", "run_at", "run_mode"]
_RUN_SCHEMA = "account_id bigint, run_at timestamp, run_mode string"
_DIGEST_SCHEMA = f"{_RUN_SCHEMA}, n_alerts bigint, subject string, body string"
_SPOOL_SCHEMA = f"{_RUN_SCHEMA}, sender string, recipient string, message string"
_LEDGER_SCHEMA = (
    f"{_RUN_SCHEMA}, sender string, recipient string, status string, message string"
)

_ALERT_DEDUP_KEYS = [
    "account_id",
    "alert_date",
    "cat_name",
    "rule_triggered",
    "details",
]
_DEDUPED_ALERT_SCHEMA = """
    alert_id bigint, account_id bigint, run_at timestamp, alert_date date, cat_name string,
    rule_triggered string, details string, repeats bigint, last_run_at timestamp"""


def alert_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one digest per account and run, grouped by cat, with the cat names and alert count in the subject."""
    digests = digest.digests(
        Tables(spark, data_dir).alert_log, _RUN_KEYS, col("alert_id")
    )
    return AppendTable(
        spark, resolve_table_path(spark, output_dir, "digests"), _DIGEST_SCHEMA
    ).rewrite(digests)


def mail_spool(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently spool each run's digest as an e-mail and return the delivery ledger.

    The spool is written before the ledger, so that the ledger never records a message that a
    mail relay can't find. No mail server is contacted.
    """
    tables = Tables(spark, data_dir)
    spool = AppendTable(
        spark, resolve_table_path(spark, output_dir, "spool"), _SPOOL_SCHEMA
    )
    ledger = AppendTable(
        spark, resolve_table_path(spark, output_dir, "ledger"), _LEDGER_SCHEMA
    )
    pending_alerts = tables.alert_log.join(ledger.read(), _RUN_KEYS, "left_anti")
    messages = digest.with_email_addresses(
        digest.digests(pending_alerts, _RUN_KEYS, col("alert_id")), tables.accounts
    )
    spool.append_new(digest.render_emails(messages), _RUN_KEYS)

    spooled_runs = spool.read().withColumn("status", lit("spooled"))
    unspooled_runs = (
        pending_alerts.select(_RUN_KEYS)
        .distinct()
        .join(spooled_runs, _RUN_KEYS, "left_anti")
    )
    no_address_runs = digest.with_email_addresses(
        unspooled_runs, tables.accounts
    ).withColumn("status", lit("no_address"))
    ledger.append_new(
        spooled_runs.unionByName(no_address_runs, allowMissingColumns=True), _RUN_KEYS
    )
    return ledger.read()


def alert_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Incrementally deduplicate alerts, keeping the first occurrence with its repeat count and last run time."""
    target = KeyedTable(
        spark,
        resolve_table_path(spark, output_dir, "raised_alerts"),
        _DEDUPED_ALERT_SCHEMA,
        _ALERT_DEDUP_KEYS,
        "alert_date",
    )
    source = IncrementalSource(
        Tables(spark, data_dir),
        "alert_log",
        resolve_table_path(spark, output_dir, "raised_alerts_inbox"),
    )
    for batch_name, batch in source.increments(
        "run_at", n_batches, done=target.names()
    ):
        target.merge(
            batch.withColumns({"repeats": lit(0), "last_run_at": col("run_at")}),
            _deduplicate_alerts,
            batch_name,
        )
    return target.read()


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cat's consecutive alert dates into episodes, to identify persistent and multi-rule problems."""
    cat_keys = ["account_id", "cat_name"]
    daily_summary = (
        Tables(spark, data_dir)
        .alert_log.groupBy(*cat_keys, "alert_date")
        .agg(count("*").alias("n_rows"), collect_set("rule_triggered").alias("rules"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    episode_id = unix_date("alert_date") - row_number().over(
        Window.partitionBy(*cat_keys).orderBy("alert_date")
    )
    return (
        daily_summary.withColumn("episode", episode_id)
        .groupBy(*cat_keys, "episode")
        .agg(
            F.min("alert_date").alias("first_date"),
            F.max("alert_date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
            F.sum("n_rows").alias("n_rows"),
            array_join(
                sort_array(array_distinct(flatten(collect_list("rules")))), ","
            ).alias("rule_names"),
        )
        .drop("episode")
    )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    deduplicated = alerts.groupBy(*_ALERT_DEDUP_KEYS).agg(
        F.min(struct("run_at", "alert_id")).alias("first"),
        (F.sum(col("repeats") + 1) - 1).alias("repeats"),
        F.max("last_run_at").alias("last_run_at"),
    )
    return deduplicated.select(*_ALERT_DEDUP_KEYS, "first.*", "repeats", "last_run_at")
