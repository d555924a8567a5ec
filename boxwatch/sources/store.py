"""Parquet tables that a restarted job can write to without losing or duplicating rows.

A plain Parquet append is neither atomic nor idempotent. Here each write goes to its own directory
and is committed by adding an empty marker file. Partial writes are invisible to readers, and a
write whose batch name is already committed is skipped. Files are never overwritten or deleted.
Each table supports only one writer at a time.
"""

import re
from collections.abc import Callable
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from boxwatch.operators.joins import null_safe_filter_join
from boxwatch.sources import files
from boxwatch.sources.pruning import date_pruning_filter
from boxwatch.sources.schemas import create_empty_df
from boxwatch.sources.scratch import cached

_APPEND_COMMIT_MARKER = "_COMMIT_ADDS"
_REPLACE_COMMIT_PREFIX = "_COMMIT_REPLACES_FROM_"


class Batch(NamedTuple):
    """A committed write that covers batch numbers `first` through `number`."""

    number: int
    name: str
    folder: str
    first: int


class AppendTable:
    """A table written in atomic batches, optionally partitioned by a date column.

    Rows are rebalanced by the partition column before writing, to produce few, evenly sized files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._known: list[Batch] = []

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return bool(self._committed())

    def names(self) -> set[str]:
        """Return the names of all committed batches."""
        return {batch.name for batch in self._committed()}

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append `df` unless a batch with this name exists, and return the committed batch's rows."""
        return self._commit(df, name, _APPEND_COMMIT_MARKER)

    def append_new(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Append the rows whose key is not yet in the table, and return them as written."""
        return self.append(
            null_safe_filter_join(df, self.read(), key, "left_anti")
            if self.exists()
            else df
        )

    def rewrite(
        self, df: DataFrame, name: str | None = None, first: int = 0
    ) -> DataFrame:
        """Atomically replace the batches numbered `first` and later with `df`, which may be derived from them."""
        return self._commit(df, name, f"{_REPLACE_COMMIT_PREFIX}{first}")

    def read(self, without: str | None = None) -> DataFrame:
        """Read all rows, optionally excluding the batch named by `without`."""
        return self.read_batches(
            [batch for batch in self.live_batches() if batch.name != without]
        ).drop("batch")

    def read_stream(self) -> DataFrame:
        """Stream the batches committed so far. The streaming query must run between writes."""
        committed_ids = [
            batch.folder.rsplit("/batch=", 1)[1] for batch in self._committed()
        ]
        stream = self._spark.readStream.schema(f"{self._schema}, batch string").parquet(
            self._path
        )
        return stream.filter(col("batch").isin(committed_ids)).drop("batch")

    def live_batches(self) -> list[Batch]:
        """Return the batches not superseded by a later rewrite, oldest first."""
        live = []
        for batch in reversed(self._committed()):
            if not live or batch.number < live[-1].first:
                live.append(batch)
        return live[::-1]

    def read_batches(self, batches: list[Batch]) -> DataFrame:
        """Read the given batches, with a `batch` column that sorts in commit order."""
        schema = f"{self._schema}, batch string"
        if not batches:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*[batch.folder for batch in batches]).select(
            StructType.fromDDL(schema).names
        )

    def _committed(self) -> list[Batch]:
        """Return all committed batches. Commits are permanent, so later listings check only for new batch numbers."""
        while new_batches := self._listed(
            f"{self._known[-1].number + 1:010d}.*" if self._known else "*"
        ):
            self._known += new_batches
        return self._known

    def _listed(self, pattern: str) -> list[Batch]:
        batches = []
        for path in files.glob(self._spark, f"{self._path}/batch={pattern}/_COMMIT_*"):
            batch_dir, marker = path.rsplit("/", 1)
            number, name, _attempt = batch_dir.rsplit("/batch=", 1)[1].split(".")
            first = (
                number
                if marker == _APPEND_COMMIT_MARKER
                else marker[len(_REPLACE_COMMIT_PREFIX) :] or 0
            )
            batches.append(Batch(int(number), name, batch_dir, int(first)))
        return batches

    def _commit(self, df: DataFrame, name: str | None, marker: str) -> DataFrame:
        if name is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"a batch name holds only letters, digits, '_' and '-': {name!r}"
            )
        committed = self._committed()
        batch = next((batch for batch in committed if batch.name == name), None)
        if batch is None:
            number = committed[-1].number + 1 if committed else 0
            batch_dir = (
                f"{self._path}/batch={number:010d}.{name or ''}.{uuid4().hex[:12]}"
            )
            self._write(df.select(StructType.fromDDL(self._schema).names), batch_dir)
            files.touch(self._spark, f"{batch_dir}/{marker}")
            batch = self._committed()[-1]
        return self.read_batches([batch]).drop("batch")

    def _write(self, df: DataFrame, batch_dir: str) -> None:
        if self._partition_by:
            # Unlike repartitioning, rebalancing also splits a skewed date partition across tasks.
            df = df.hint("rebalance", self._partition_by)
        df.write.parquet(batch_dir, partitionBy=self._partition_by, compression="zstd")


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the affected rows, and readers select the latest version of each key.
    At `max_batches` live batches, recent ones are compacted into one to keep reads fast. Compaction rewrites
    only the rows affected by those upserts. `partition_by` must be a date column that is part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        partition_by: str | None = None,
        max_batches: int = 24,
    ):
        self._versions = AppendTable(
            spark, path, f"{schema}, withdrawn boolean", partition_by
        )
        self._key = key
        self._partition_by = partition_by
        self._max_batches = max_batches

    def names(self) -> set[str]:
        """Return the names of all committed batches."""
        return self._versions.names()

    def read(self) -> DataFrame:
        """Read the current rows. Spark pushes filters on key columns below the deduplication window."""
        return (
            self._newest(self._versions.live_batches())
            .filter(~col("withdrawn"))
            .drop("withdrawn")
        )

    def read_near(self, dates: DataFrame, days_around: int = 0) -> DataFrame:
        """Read at least the current rows within `days_around` days of the dates in a single-column DataFrame."""
        return self.read().filter(
            date_pruning_filter(col(self._partition_by), dates, days_around)
        )

    def read_from(self, first: date | None) -> DataFrame:
        """Read the current rows with a null date, plus those dated on or after `first` if it is given."""
        return self.read().filter(
            col(self._partition_by).isNull() | (col(self._partition_by) >= first)
        )

    def upsert(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Upsert rows with unique keys, once per batch name. Rows with `withdrawn` set to true are deleted."""
        if len(batches := self._versions.live_batches()) >= max(3, self._max_batches):
            self._fold_recent(batches)
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", lit(False))
        return self._versions.append(df, name)

    def replace(
        self, stale_df: DataFrame, new_df: DataFrame, name: str | None = None
    ) -> None:
        """Atomically delete the keys in `stale_df` and upsert `new_df`."""
        tombstones = stale_df.select(*self._key, lit(True).alias("withdrawn"))
        upserts = new_df.withColumn("withdrawn", lit(False))
        self.upsert(upserts.unionByName(tombstones, allowMissingColumns=True), name)

    def merge(
        self, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame], name: str
    ) -> None:
        """Aggregate `df` with the existing rows for its keys and upsert the result, once per batch name.

        `aggregate_fn` must return one row per key and accept its own output as input.
        """
        if not self.names():
            self.upsert(aggregate_fn(df), name)
            return
        with cached(aggregate_fn(df)) as updates:
            existing_df = (
                self.read_near(updates.select(self._partition_by))
                if self._partition_by
                else self.read()
            )
            matched_df = null_safe_filter_join(
                existing_df, updates, self._key, "left_semi"
            )
            self.upsert(aggregate_fn(matched_df.unionByName(updates)), name)

    def _newest(self, batches: list[Batch]) -> DataFrame:
        versions = self._versions.read_batches(batches)
        if len(batches) > 1:
            version_window = Window.partitionBy(*self._key).orderBy(
                desc("batch"), "withdrawn"
            )
            versions = versions.withColumn(
                "place", row_number().over(version_window)
            ).filter(col("place") == 1)
        return versions.drop("batch", "place")

    def _fold_recent(self, batches: list[Batch]) -> None:
        """Compact recent batches into one, always excluding the initial load.

        A compacted batch is included again only once it is followed by at least as many upserts as it covers.
        """
        candidates = batches[1:-2]
        to_compact = batches[-2:]
        while (
            candidates
            and candidates[-1].number - candidates[-1].first
            <= to_compact[-1].number - to_compact[0].first
        ):
            to_compact.insert(0, candidates.pop())
        self._versions.rewrite(self._newest(to_compact), first=to_compact[0].first)
