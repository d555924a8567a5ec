"""Incremental jobs process each new row exactly once, regardless of its timestamp or source file."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from boxwatch import catalog
from boxwatch.plans import alerts_sql, rosters_sql, weights_sql
from boxwatch.sources import schemas
from boxwatch.sources.increments import IncrementalSource
from boxwatch.sources.tables import Tables
from boxwatch.streaming import results_sql
from tests.building import write_rows
from tests.comparing import assert_matches_sql, values

REFERENCE_QUERIES = {
    name: getattr(results_sql, name.upper())
    for name in catalog.discover_jobs()
    if name.startswith("stream_")
} | {
    "alert_dedup": alerts_sql.ALERT_DEDUP,
    "cat_daily_summary_upsert": weights_sql.CAT_DAILY_SUMMARY_UPSERT,
    "roster_upsert": rosters_sql.ROSTER_UPSERT,
}
APPEND_ONLY_TABLES = [
    "activity_log",
    "fetches",
    "landing_lines",
    "alert_log",
    "roster_edits",
]


def flag_late_rows(table: str, rows) -> list[bool]:
    """Flag every third row as late to produce tied and out-of-order arrivals. Alerts stay in order per account."""
    if table != "alert_log":
        return [index % 3 == 0 for index in range(len(rows))]
    ranks = pc.sort_indices(
        pc.sort_indices(rows, [("run_at", "ascending"), ("alert_id", "ascending")])
    ).to_pylist()
    return [
        account_id % 2 == 0 or rank > len(rows) / 2
        for account_id, rank in zip(rows["account_id"].to_pylist(), ranks)
    ]


def run_twice(spark, name: str, source: str, folder: Path) -> int:
    for table in schemas.TABLES:
        (folder / f"{table}.parquet").mkdir()
    for is_late in (False, True):
        for table in APPEND_ONLY_TABLES if is_late else schemas.TABLES:
            rows = pq.read_table(f"{source}/{table}.parquet")
            if table in APPEND_ONLY_TABLES:
                rows = rows.filter(
                    [flag == is_late for flag in flag_late_rows(table, rows)]
                )
            pq.write_table(rows, folder / f"{table}.parquet" / f"{is_late}.parquet")
        result_df = catalog.discover_jobs()[name](
            spark, str(folder), str(folder / "home")
        )
    assert len(list(folder.glob("home/**/rows/batch=*"))) == 4
    return assert_matches_sql(result_df, REFERENCE_QUERIES[name], str(folder))


@pytest.fixture(scope="module")
def resumed(request, spark, tiny_fleet, tmp_path_factory):
    """Run the selected jobs concurrently and yield their futures by job name."""
    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "resumed" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            run_twice, spark, name, tiny_fleet, tmp_path_factory.mktemp(name)
        )
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_incremental_run_with_tied_and_late_rows_matches_full_run(resumed, name):
    assert resumed[name].result() > 0


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a landing_lines file with the given line IDs."""
    (tmp_path / "landing_lines.parquet").mkdir()

    def write_file(name: str, line_ids) -> None:
        write_rows(
            tmp_path / "landing_lines.parquet" / name,
            "landing_lines",
            [{"line_id": n} for n in line_ids],
        )

    return write_file


@pytest.fixture
def inbox(spark, tmp_path, home):
    return lambda: IncrementalSource(
        Tables(spark, str(tmp_path)), "landing_lines", home
    )


def get_line_ids(batches) -> list[list]:
    return [values(batch_df, "line_id") for _, batch_df in batches]


def test_batches_cover_each_row_once_across_runs(land, inbox):
    land("a.parquet", range(5))
    land("b.parquet", range(5, 10))
    assert get_line_ids(inbox().receive("line_id", 3)) == [
        [0, 1, 2, 3],
        [4, 5, 6],
        [7, 8, 9],
    ]
    assert get_line_ids(inbox().receive("line_id", 3)) == []
    land("c d.parquet", [None, 0, 9, 9])
    assert get_line_ids(inbox().receive("line_id", 1)) == [[None, 0, 9, 9]]


def test_overwritten_file_yields_only_new_rows(land, inbox):
    land("a.parquet", [1, 2])
    assert get_line_ids(inbox().receive("line_id", 1)) == [[1, 2]]
    land("a.parquet", [0, 1, 2, 2])
    assert get_line_ids(inbox().receive("line_id", 1)) == [[0, 2]]


def test_restart_between_batches_loses_no_rows_when_new_files_arrive(land, inbox):
    land("a.parquet", [1, 2, 3, 4])
    next(inbox().receive("line_id", 2))
    land("b.parquet", [1])
    assert get_line_ids(inbox().increments("line_id", 1)) == [[1, 2], [1, 3, 4]]
    assert get_line_ids(inbox().increments("line_id", 1, done={"delivery_0"})) == [
        [1, 3, 4]
    ]
