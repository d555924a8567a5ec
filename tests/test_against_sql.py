"""Compare every batch job that has reference SQL against DuckDB on a full fleet dataset."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

import pytest

from boxwatch import catalog
from tests.comparing import assert_matches_sql

JOBS = catalog.discover_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_fleet):
    """Run the selected comparisons concurrently in a non-UTC session and yield their futures by job name."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")

    def compare(job_name: str) -> int:
        return assert_matches_sql(
            JOBS[job_name](session, small_fleet),
            get_reference_sql(job_name),
            small_fleet,
        )

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {job_name: pool.submit(compare, job_name) for job_name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql_in_non_utc_session(comparisons, name):
    assert comparisons[name].result() > 0


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "hourly_replay",
        "event_session_numbers",
        "device_outages",
        "cycle_counter_usage",
        "drawer_full_waits",
    ],
)
def test_hot_key_splitting_preserves_results(spark, tiny_fleet, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, tiny_fleet), get_reference_sql(name), tiny_fleet
        )
        > 0
    )
