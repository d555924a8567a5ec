"""Base class and helpers for streaming tables.

Devices upload events days late, and their clocks can jump backward or forward. A watermark would drop
late events and be advanced by future timestamps, so none is used and late rows are always processed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from boxwatch.sources.increments import IncrementalSource
from boxwatch.sources.tables import Tables


class StreamingTable(ABC):
    """A table stored under `home` and maintained by a streaming query. `tables` supplies the static inputs.

    Writes are idempotent because each is named after its micro-batch. When Spark replays a micro-batch
    after a restart, committed writes are skipped and the remaining ones are run.

    Attributes:
        source: Name of the input table whose rows are streamed.
        arrival: Source column that increases with arrival order.
        output_mode: Spark output mode for the result of `transform`.
    """

    source = "activity_log"
    arrival = "fetched_at"
    output_mode = "append"

    def __init__(self, tables: Tables, home: str):
        self._spark = tables.spark
        self._tables = tables
        self._home = home

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def is_relevant(self) -> Column:
        """Return a predicate selecting the source rows that can affect the table."""
        return lit(True)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the filtered source rows inside the streaming query."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply one micro-batch of transformed rows to the table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. By default, it stops after processing all available input."""
        return (
            self.transform(stream_df.filter(self.is_relevant()))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.absorb(
                    batch_df, f"micro_batch_{batch_id}"
                )
            )
            .option("checkpointLocation", f"{self._home}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, n_batches: int = 2) -> DataFrame:
        """Process the source rows added since the last call and return the updated table.

        Spark can't split a file into micro-batches or sort files by row arrival, so relevant new rows are staged
        in an inbox directory in `n_batches` batches. Use either this method or `start` for a given `home`, not both.
        """
        inbox = IncrementalSource(
            self._tables, self.source, f"{self._home}/inbox", self.is_relevant()
        )
        if (pending_stream := inbox.stream()) is not None:
            self.start(pending_stream).awaitTermination()
        for _ in inbox.receive(self.arrival, n_batches):
            self.start(inbox.stream()).awaitTermination()
        return self.read()


def advance_state(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch whose output is already stored to the noop sink, so Spark updates its state."""
    batch_df.write.format("noop").mode("append").save()
