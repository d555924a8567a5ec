"""Ingest fetch responses that a collector writes to a landing directory as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    col,
    length,
    lit,
    transform,
    zeroifnull,
)

from boxwatch.sources import files, schemas

# Timestamps are ISO 8601 with a UTC offset and up to six fractional digits.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_LANDED_SCHEMA = f"{schemas.FETCHES}, damaged_line string"


class LandedResponses:
    """A table of all responses ingested from the landing directory.

    Spark's file source and file sink both track the files they have processed, so loads are idempotent
    across reruns and restarts. Input files must appear atomically and must not be modified afterwards.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def load(self, landing_dir: str) -> None:
        """Append the responses from all files under `landing_dir` that have not been loaded yet."""
        reader = self._spark.readStream.schema(_LANDED_SCHEMA).options(
            **files.STREAM_FILES_OF_ANY_AGE
        )
        lines = reader.json(
            landing_dir,
            timestampFormat=_TIMESTAMP_FORMAT,
            recursiveFileLookup=True,
            columnNameOfCorruptRecord="damaged_line",
        )
        writer = lines.writeStream.option(
            "checkpointLocation", f"{self._path}/checkpoint"
        ).trigger(availableNow=True)
        writer.start(f"{self._path}/responses", format="parquet").awaitTermination()

    def read(self) -> DataFrame:
        return self._loaded().filter(col("damaged_line").isNull()).drop("damaged_line")

    def damaged_lines(self) -> DataFrame:
        """Return the corrupt records that did not match the schema. They are quarantined and never fail a load."""
        return self._loaded().select("damaged_line").dropna()

    def _loaded(self) -> DataFrame:
        return self._spark.read.schema(_LANDED_SCHEMA).parquet(
            f"{self._path}/responses"
        )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's size and time range, for reconciling a load with what the collector sent."""
    action_lengths = transform(
        col("activities.action"), lambda action: zeroifnull(length(action))
    )
    return responses.select(
        "fetch_id",
        "account_id",
        "device_id",
        "fetched_at",
        array_size("activities").alias("n_entries"),
        array_min("activities.ts").alias("first_ts"),
        array_max("activities.ts").alias("last_ts"),
        zeroifnull(
            aggregate(action_lengths, lit(0).cast("long"), lambda acc, x: acc + x)
        ).alias("action_chars"),
    )
