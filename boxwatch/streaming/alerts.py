"""Throttle a stream of alerts by suppressing repeat notifications during a cooldown."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from boxwatch.functions.clock import HOUR, add_seconds
from boxwatch.operators.joins import null_safe_filter_join
from boxwatch.sources.scratch import cached, resolve_table_path
from boxwatch.sources.store import AppendTable, KeyedTable
from boxwatch.sources.tables import Tables
from boxwatch.streaming.live import StreamingTable

_COOLDOWN_KEYS = ["account_id", "cat_name", "rule_triggered"]
_COOLDOWN_KEY_SCHEMA = "account_id bigint, cat_name string, rule_triggered string"
_COOLDOWN_STATE_SCHEMA = f"{_COOLDOWN_KEY_SCHEMA}, quiet_until timestamp, muted bigint"
_OUTBOX_SCHEMA = f"alert_id bigint, {_COOLDOWN_KEY_SCHEMA}, run_at timestamp, details string, muted_before bigint"


class StreamingOutbox(StreamingTable):
    """An outbox of alerts, limited to one per account, cat and rule every `cooldown_hours`.

    Emitted alerts are never retracted, so a late alert is suppressed if a newer one with the same key has
    already been emitted. Alerts are pre-aggregated by run before the shuffle, so each key's cooldown state
    is updated once per run rather than once per alert.
    """

    source = "alert_log"
    arrival = "run_at"

    def __init__(self, tables: Tables, home: str, cooldown_hours: int = 72):
        if cooldown_hours <= 0:
            raise ValueError("the cooldown must be above zero")
        super().__init__(tables, home)
        self._cooldown_seconds = cooldown_hours * HOUR
        self._outbox = AppendTable(self._spark, f"{home}/outbox", _OUTBOX_SCHEMA)
        self._waits = KeyedTable(
            self._spark, f"{home}/waits", _COOLDOWN_STATE_SCHEMA, _COOLDOWN_KEYS
        )

    def read(self) -> DataFrame:
        return self._outbox.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("alert_id", *_COOLDOWN_KEYS, "run_at", "details")

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        runs = batch_df.groupBy(*_COOLDOWN_KEYS, "run_at").agg(
            struct(
                "run_at", F.min("alert_id").alias("alert_id"), count("*").alias("n")
            ).alias("run")
        )
        cooldowns = null_safe_filter_join(
            self._waits.read(),
            batch_df.select(_COOLDOWN_KEYS).distinct(),
            _COOLDOWN_KEYS,
            "left_semi",
        )
        runs_by_key = (
            runs.unionByName(cooldowns, allowMissingColumns=True)
            .groupBy(*_COOLDOWN_KEYS)
            .agg(
                sort_array(collect_list("run")).alias("runs"),
                F.max("quiet_until").alias("quiet_until"),
                zeroifnull(F.max("muted")).alias("muted"),
            )
        )
        empty_alerts = array().cast(
            "array<struct<alert_id: bigint, muted_before: bigint>>"
        )
        final_state = aggregate(
            "runs",
            _cooldown_state(col("quiet_until"), col("muted"), empty_alerts),
            self._step,
        )
        # Write the cooldown state last, so that a retried micro-batch starts from the same state.
        with cached(
            runs_by_key.select(*_COOLDOWN_KEYS, final_state.alias("wait"))
        ) as state_df:
            self._outbox.append(
                batch_df.join(state_df.select(inline("wait.passed")), "alert_id"),
                batch_name,
            )
            self._waits.upsert(state_df.select(*_COOLDOWN_KEYS, "wait.*"), batch_name)

    def _step(self, state: Column, run: Column) -> Column:
        alert = struct(
            run["alert_id"].alias("alert_id"), state["muted"].alias("muted_before")
        )
        suppressed_state = _cooldown_state(
            state["quiet_until"], state["muted"] + run["n"], state["passed"]
        )
        cooldown_end = add_seconds(run["run_at"], self._cooldown_seconds)
        emitted_state = _cooldown_state(
            cooldown_end, run["n"] - 1, array_append(state["passed"], alert)
        )
        return when(run["run_at"] < state["quiet_until"], suppressed_state).otherwise(
            emitted_state
        )


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    cooldown_hours: int = 72,
) -> DataFrame:
    """Stream the alert log into an outbox, suppressing repeats for the same cat and rule during the cooldown."""
    return StreamingOutbox(
        Tables(spark, data_dir),
        resolve_table_path(spark, home, "live_outbox"),
        cooldown_hours,
    ).catch_up()


def _cooldown_state(
    cooldown_end: Column, suppressed_count: Column, emitted_alerts: Column
) -> Column:
    return struct(
        cooldown_end.alias("quiet_until"),
        suppressed_count.alias("muted"),
        emitted_alerts.alias("passed"),
    )
