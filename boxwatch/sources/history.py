"""Persistent raw activity history for all accounts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxwatch.functions.clock import utc_date
from boxwatch.operators import merging
from boxwatch.operators.joins import prefilter_by_keys
from boxwatch.sources import schemas
from boxwatch.sources.pruning import date_pruning_filter
from boxwatch.sources.scratch import Workspace
from boxwatch.sources.store import AppendTable

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


class History:
    """A table of raw log entries, partitioned by UTC event date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark, path, f"{schemas.ACTIVITY_LOG}, event_date date", "event_date"
        )

    def exists(self) -> bool:
        """Return whether the history table has a committed write."""
        return self._table.exists()

    def create(self, entries: DataFrame) -> None:
        """Initialize the history with the given entries, unmodified. Repeated calls are no-ops."""
        self._append(entries, "initial")

    def read(self, since: date | None = None) -> DataFrame:
        """Read all entries, or only the partitions on or after `since`."""
        stored = self._table.read()
        return (stored.filter(col("event_date") >= since) if since else stored).drop(
            "event_date"
        )

    def refresh(
        self, fetched: DataFrame, merge_fn: MergeFn, batch_name: str | None = None
    ) -> DataFrame:
        """Append the fetched entries that `merge_fn` identifies as new, and return the written rows.

        The history scan is pruned to the event dates in `fetched`. Unless there are too many fetched
        accounts, it is also prefiltered to those accounts to reduce the shuffle.
        """
        if not self.exists():
            return self._append(merge_fn(fetched, self._table.read()), batch_name)
        with Workspace(fetched.sparkSession, "refresh") as workspace:
            batch_keys = workspace.step(
                _with_event_date(fetched).select("account_id", "event_date").distinct()
            )
            stored = self._table.read().filter(
                date_pruning_filter(col("event_date"), batch_keys.select("event_date"))
            )
            return self._append(
                merge_fn(
                    fetched, prefilter_by_keys(stored, batch_keys, ["account_id"])
                ),
                batch_name,
            )

    def compact(self, entries: DataFrame | None = None) -> None:
        """Atomically overwrite the history with a deduplicated copy of itself, or of `entries` if given."""
        self._table.rewrite(
            _with_event_date(
                merging.deduplicate_entries(self.read() if entries is None else entries)
            )
        )

    def _append(self, entries: DataFrame, batch_name: str | None) -> DataFrame:
        return self._table.append(_with_event_date(entries), batch_name).drop(
            "event_date"
        )


def _with_event_date(entries: DataFrame) -> DataFrame:
    return entries.withColumn("event_date", utc_date("ts"))
