"""Streaming ingestion of fetch responses and landed JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from boxwatch.operators import merging
from boxwatch.operators.decoding import decode_lines
from boxwatch.operators.parsing import EVENT_SCHEMA, parse_entries
from boxwatch.sources import schemas
from boxwatch.sources.history import History
from boxwatch.sources.scratch import cached, resolve_table_path
from boxwatch.sources.store import AppendTable
from boxwatch.sources.tables import Tables
from boxwatch.streaming.live import StreamingTable


class StreamingHistory(StreamingTable):
    """Deduplicated log entries from a stream of overlapping fetch responses.

    Duplicates can arrive arbitrarily late, so streaming deduplication would keep a second copy of the full
    history in the state store. Each micro-batch is instead deduplicated against the affected date partitions.
    """

    source = "fetches"

    def __init__(self, tables: Tables, home: str):
        super().__init__(tables, home)
        self._history = History(self._spark, f"{home}/history")

    def read(self) -> DataFrame:
        return self._history.read().select(merging.ENTRY_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return merging.explode_fetches(stream).select(*merging.ENTRY_KEYS, "fetched_at")

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        self._history.refresh(batch_df, merging.new_by_entry, batch_name)


class StreamingEvents(StreamingTable):
    """Typed events parsed from a stream of landed lines. Rejected lines go to `quarantine` with a reason."""

    source = "landing_lines"
    arrival = "line_id"

    def __init__(self, tables: Tables, home: str):
        super().__init__(tables, home)
        self._events = AppendTable(
            self._spark, f"{home}/events", f"line_id bigint, {EVENT_SCHEMA}"
        )
        self.quarantine = AppendTable(
            self._spark, f"{home}/quarantine", f"{schemas.LANDING_LINES}, reason string"
        )

    def read(self) -> DataFrame:
        return self._events.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed_df = parse_entries(decode_lines(stream), self._tables.status_codes)
        return parsed_df.withColumn(
            "reason", coalesce(nullif("verdict", lit("ok")), "reason")
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df) as parsed_df:
            self._events.append(parsed_df.filter(col("reason").isNull()), batch_name)
            self.quarantine.append(
                parsed_df.filter(col("reason").isNotNull()), batch_name
            )


def stream_refresh_dedup(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the fetch responses into a deduplicated history table."""
    return StreamingHistory(
        Tables(spark, data_dir), resolve_table_path(spark, home, "live_history")
    ).catch_up()


def stream_landing_events(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the landed JSON lines into the typed event table."""
    return StreamingEvents(
        Tables(spark, data_dir), resolve_table_path(spark, home, "live_events")
    ).catch_up()
