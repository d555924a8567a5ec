"""Input tables for a fleet of litter boxes."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from boxwatch.sources import files, schemas
from boxwatch.sources.statuses import create_status_codes_df

FILE_LIST_SCHEMA = "path string, length bigint, modified_at timestamp"


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name))


class Tables:
    """Input tables, loaded lazily from `<data_dir>/<name>.parquet` with their declared schemas.

    DataFrames passed by table name override the files, so jobs can run against
    any source: `Tables(spark, activity_log=spark.table("raw.log"), cats=my_cats)`.

    Two tables are optional. Without `status_codes` the built-in statuses apply, and without
    `accounts` every account has the default settings and no email addresses.
    """

    activity_log = _table_property("activity_log")
    fetches = _table_property("fetches")
    landing_lines = _table_property("landing_lines")
    cats = _table_property("cats")
    roster_edits = _table_property("roster_edits")
    devices = _table_property("devices")
    alert_log = _table_property("alert_log")
    vet_checks = _table_property("vet_checks")
    reading_tags = _table_property("reading_tags")
    events = _table_property("events")

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: DataFrame
    ):
        if unknown_tables := overrides.keys() - schemas.TABLES.keys():
            raise ValueError(
                f"no input table is called {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._folder = data_dir
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}

    @property
    def accounts(self) -> DataFrame:
        return (
            self.read("accounts")
            if self.has("accounts")
            else schemas.create_empty_df(self.spark, schemas.ACCOUNTS)
        )

    @property
    def status_codes(self) -> DataFrame:
        return (
            self.read("status_codes")
            if self.has("status_codes")
            else create_status_codes_df(self.spark)
        )

    def using(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self._folder, **(self._given | overrides))

    def has(self, name: str) -> bool:
        return name in self._given or bool(
            self._folder and files.exists(self.spark, self._path(name))
        )

    def read(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(schemas.TABLES[name]).parquet(
                self._path(name)
            )
        return self._opened[name]

    def files(self, name: str) -> DataFrame | None:
        """List the table's input files using `FILE_LIST_SCHEMA`, or return None if it was passed as a DataFrame."""
        if name in self._given:
            return None
        if not (paths := [unquote(path) for path in self.read(name).inputFiles()]):
            return schemas.create_empty_df(self.spark, FILE_LIST_SCHEMA)
        files_df = self.spark.read.format("binaryFile").load(paths)
        return files_df.select(
            "path", "length", files_df["modificationTime"].alias("modified_at")
        )

    def file_stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream. The table must be stored as a directory."""
        reader = self.spark.readStream.schema(schemas.TABLES[name]).options(
            **files.STREAM_FILES_OF_ANY_AGE
        )
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self._path(name)
        )

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise LookupError(
                f"the table {name} was not given, and there is no folder to read it from"
            )
        return f"{self._folder}/{name}.parquet"
