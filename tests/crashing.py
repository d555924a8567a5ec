"""Fault injection helpers that simulate node loss by failing jobs or tasks mid-run."""

from collections.abc import Callable

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from boxwatch.sources import files


class SimulatedCrash(Exception):
    pass


def run_with_crashes(
    job: Callable[[], DataFrame], at_writes: str = "", committed: bool = False
) -> DataFrame:
    """Restart the job until it succeeds, injecting one crash at each write whose path contains `at_writes`.

    The crash occurs after the data is written: just after the commit if `committed` is true, otherwise just before it.
    """
    original_touch = files.touch
    crashed_writes = set()

    def crash_once(spark, marker_path: str) -> None:
        write_path, _attempt = marker_path.rsplit(".", 1)
        should_crash = at_writes in write_path and write_path not in crashed_writes
        if committed or not should_crash:
            original_touch(spark, marker_path)
        if should_crash:
            crashed_writes.add(write_path)
            raise SimulatedCrash(write_path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(files, "touch", crash_once)
        while True:
            n_crashes = len(crashed_writes)
            try:
                result = job()
            except (SimulatedCrash, StreamingQueryException):
                if len(crashed_writes) == n_crashes:
                    raise
            else:
                assert crashed_writes, "the job made no write to crash at"
                return result


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return the same rows, with each task failing its first attempt after emitting all of its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)
