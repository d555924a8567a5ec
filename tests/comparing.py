"""Helpers for collecting Spark results and comparing them with DuckDB results on the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first. Timestamps are timezone-aware."""
    rows = [
        tuple(row.values())
        for row in df.select(list(columns) or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        values(
            df.select(spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB result, ignoring row order, and return the row count."""
    actual = df.toArrow()
    assert_same_tables(actual, run_sql(sql, data_dir))
    return actual.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- expected:\n{expected.schema}"
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row}\n-- expected:\n{expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and sort rows by all columns, with floating-point columns as the last sort keys."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
