"""Incremental, exactly-once ingestion of a growing table."""

from collections.abc import Collection, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from boxwatch.sources import schemas
from boxwatch.sources.store import AppendTable
from boxwatch.sources.tables import FILE_LIST_SCHEMA, Tables


class IncrementalSource:
    """Ingests the rows of an input table that match `predicate` and stores them in batches under `path`.

    New rows are detected by set difference rather than a high-water mark, so ties and late arrivals are safe.
    A manifest tracks ingested files so that only new ones are read. If an ingested file was rewritten or removed,
    or the table is not file-backed, the full table is diffed against the ingested rows, preserving duplicates.
    """

    def __init__(
        self, tables: Tables, source: str, path: str, predicate: Column | None = None
    ):
        self._tables = tables
        self._source = source
        self._relevant = lit(True) if predicate is None else predicate
        self._rows = AppendTable(tables.spark, f"{path}/rows", schemas.TABLES[source])
        self._files = AppendTable(tables.spark, f"{path}/files", FILE_LIST_SCHEMA)

    def increments(
        self, order_col: str, max_batches: int, done: Collection[str] = ()
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield (name, DataFrame) for each stored batch not in `done`, then for each new batch from `receive`."""
        for batch in self._rows.live_batches():
            if batch.name not in done:
                yield batch.name, self._rows.read_batches([batch]).drop("batch")
        yield from self.receive(order_col, max_batches)

    def receive(
        self, order_col: str, max_batches: int
    ) -> Iterator[tuple[str, DataFrame]]:
        """Ingest new rows in up to `max_batches` batches by ascending `order_col`, yielding each once stored."""
        files = self._tables.files(self._source)
        new_files = self._added(files)
        if new_files == []:
            return
        for batch_df in spans(self._unseen(new_files), order_col, max_batches):
            batch_name = f"delivery_{len(self._rows.names())}"
            yield batch_name, self._rows.append(batch_df, batch_name)
        if files is not None:
            # Write the manifest last. Its name records how many batches its files cover.
            self._files.rewrite(
                files, f"{len(self._rows.names())}_{len(self._files.names())}"
            )

    def stream(self) -> DataFrame | None:
        """Return the ingested batches as a streaming DataFrame, or None if there are none."""
        return self._rows.read_stream() if self._rows.exists() else None

    def _added(self, files: DataFrame | None) -> list[str] | None:
        """Return the paths of files added since the last ingestion, or None if a full diff is required."""
        if (
            files is None
            or not self._files.exists()
            or not self._files.read().subtract(files).isEmpty()
        ):
            return None
        return [file.path for file in files.subtract(self._files.read()).collect()]

    def _unseen(self, new_files: list[str] | None) -> DataFrame:
        source_df = self._tables.read(self._source)
        ingested_batches = self._rows.live_batches()
        if new_files:
            source_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
                *new_files
            )
            ingested_batches = ingested_batches[
                int(self._files.live_batches()[-1].name.split("_")[0]) :
            ]
        ingested_df = self._rows.read_batches(ingested_batches).drop("batch")
        source_df = source_df.filter(self._relevant).select(ingested_df.columns)
        return source_df.exceptAll(ingested_df) if ingested_batches else source_df


def spans(df: DataFrame, order_col: str, max_batches: int) -> Iterator[DataFrame]:
    """Split `df` into up to `max_batches` equal-width ranges of a timestamp or ID column. Nulls go in the first."""
    is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
    position = unix_micros(order_col) if is_timestamp else col(order_col)

    def is_at_most(bound: int) -> Column:
        return col(order_col) <= (
            timestamp_micros(lit(bound)) if is_timestamp else lit(bound)
        )

    n_rows, start, end = df.agg(
        count("*"), zeroifnull(F.min(position)), zeroifnull(F.max(position))
    ).first()
    if n_rows:
        upper_bounds = sorted(
            {
                start + (end - start) * i // max_batches
                for i in range(1, max_batches + 1)
            }
        )
        yield df.filter(is_at_most(upper_bounds[0]) | col(order_col).isNull())
        for lower, upper in pairwise(upper_bounds):
            yield df.filter(~is_at_most(lower) & is_at_most(upper))
