"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# By default, a file stream ignores new files that are more than a week older than its newest file.
STREAM_FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create a new empty file and any missing parent directories."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def delete_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for scratch directories that the caller created in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
